"""Order-dependent operations that avoid sending a whole table or a hot key to one task.

Rows are range-partitioned by their sort order. Each partition is processed independently, and
only one aggregate value is carried over to later partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    from_json,
    isnotnull,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    sequence,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)

from reelbase.plans.rows import get_parallelism
from reelbase.sources.scratch import materialise


def sorted_by(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Sort by ``order_by``, using all columns as tie-breakers.

    A sort sends equal keys to the same partition. The tie-breakers let it split a skewed value
    across partitions, and they make the order deterministic.
    """
    return df.orderBy(*order_by, *df.columns)


def sorted_distinct(df: DataFrame, *order_by: Column | str) -> DataFrame:
    """Deduplicate rows and sort them like :func:`sorted_by`, using a single shuffle."""
    sort_cols = (*order_by, *df.columns)
    return df.repartitionByRange(*sort_cols).distinct().sortWithinPartitions(*sort_cols)


def sort_and_expand_runs(
    runs_df: DataFrame, count_col: str, *order_by: Column | str
) -> DataFrame:
    """Sort the output of :func:`reelbase.plans.rows.split_into_runs`, then expand by ``count_col``.

    The partition count is fixed because the input size is a poor estimate of the output size.
    """
    sort_cols = (*order_by, *runs_df.columns)
    sorted_df = runs_df.repartitionByRange(
        get_parallelism(runs_df.sparkSession), *sort_cols
    ).sortWithinPartitions(*sort_cols)
    return sorted_df.withColumn(count_col, explode(sequence(lit(1), count_col))).drop(
        count_col, "_run"
    )


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add consecutive row numbers starting at 1. ``order_by`` should uniquely identify each row."""
    sorted_df = df.orderBy(*order_by).withColumns(
        {"_slice": spark_partition_id(), "_position": monotonically_increasing_id()}
    )
    # Partition bounds are sampled, so materialise to give both reads the same partitioning.
    sorted_df = materialise(sorted_df)
    # Collects only one row per partition, regardless of table size.
    partition_stats = (
        sorted_df.groupBy("_slice").agg(F.min("_position"), count("*")).collect()
    )

    offsets = [0] * (
        1 + max((partition_id for partition_id, _, _ in partition_stats), default=0)
    )
    next_row_number = 1
    for partition_id, first_position, row_count in sorted(partition_stats):
        offsets[partition_id] = next_row_number - first_position
        next_row_number += row_count
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("_slice")]
    return sorted_df.select((col("_position") + offset).alias(output_col), *df.columns)


def with_previous(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the last non-null ``value_col`` from the preceding rows with the same non-null ``key``.

    ``order_by`` must be unique within each key. A hot key spans multiple partitions.
    """
    partition_agg = max_by(
        value_col, when(col(value_col).isNotNull(), struct(*order_by))
    )
    running_agg = last(value_col, ignorenulls=True)
    partitioned_df, local_value = _split_running_aggregate(
        df, key, order_by, partition_agg.alias(value_col), running_agg
    )
    return partitioned_df.select(
        *df.columns, coalesce(local_value, "_carried").alias(output_col)
    )


def with_preceding_sum(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the sum of ``value_col`` over the preceding rows with the same non-null ``key``, or 0."""
    partitioned_df, local_sum = _split_running_aggregate(
        df, key, order_by, F.sum(value_col).alias(value_col), F.sum(value_col)
    )
    total = zeroifnull(local_sum) + zeroifnull("_carried")
    return partitioned_df.select(*df.columns, total.alias(output_col))


def _split_running_aggregate(
    df: DataFrame,
    key: str,
    order_by: Sequence[str],
    partition_agg: Column,
    running_agg: Column,
) -> tuple[DataFrame, Column]:
    """Split ``running_agg`` over a key's preceding rows into cross-partition and local parts.

    Returns the rows with the aggregate of earlier partitions in ``_carried``, and an expression for
    the aggregate within the current partition. ``partition_agg`` aggregates one key within one
    partition and must be aliased to the column that ``running_agg`` reads.
    """
    partitioned_df = materialise(
        df.repartitionByRange(key, *order_by).withColumn("_slice", spark_partition_id())
    )

    def aggregate_preceding(
        partition_cols: Sequence[str], sort_cols: Sequence[str]
    ) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*sort_cols)
        return running_agg.over(window.rowsBetween(Window.unboundedPreceding, -1))

    partition_aggs_df = partitioned_df.groupBy(key, "_slice").agg(partition_agg)
    carryover_df = partition_aggs_df.select(
        key, "_slice", aggregate_preceding([key], ["_slice"]).alias("_carried")
    )
    # Only a partition's first key can have earlier rows, so at most one row per partition remains.
    carryover_df = broadcast(carryover_df.filter(isnotnull("_carried")))
    return partitioned_df.join(
        carryover_df, [key, "_slice"], "left"
    ), aggregate_preceding([key, "_slice"], order_by)

"""Helpers to deduplicate, replicate, union and diff rows."""

from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    isnull,
    least,
    lit,
    sequence,
    struct,
)

COPIES_PER_PIECE = 50_000


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for work whose cost cannot be estimated from its input size."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def has_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true if any of the columns is null."""
    return reduce(lambda a, b: a | b, map(isnull, columns))


def create_single_row_df(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame from the given values."""
    columns = (lit(value).alias(name) for name, value in values.items())
    return spark.range(1, numPartitions=1).select(*columns)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)


def first_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    descending: Collection[str] = (),
) -> DataFrame:
    """Return the first row for each key, with all its columns.

    Rows are ordered by ``order_by`` with nulls last, then by the remaining columns, so the result
    never depends on input order. ``descending`` lists the numeric columns to sort descending. Uses
    an aggregation instead of a window, so each task shuffles one candidate per key despite skew.
    """
    return _extreme_per_key(F.min, rows, keys, order_by, descending)


def last_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    descending: Collection[str] = (),
) -> DataFrame:
    """Return the last row for each key, using the same ordering as :func:`first_per_key`."""
    return _extreme_per_key(F.max, rows, keys, order_by, descending)


def _extreme_per_key(
    agg_fn: Callable[[Column], Column],
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    descending: Collection[str],
) -> DataFrame:
    fields = []
    for name in order_by:
        fields.append(isnull(name).alias(f"_no_{name}"))
        if name in descending:
            fields.append((-col(name).cast("double")).alias(f"_minus_{name}"))
        fields.append(name)
    fields += [name for name in rows.columns if name not in (*keys, *order_by)]
    deduplicated_df = rows.groupBy(*keys).agg(agg_fn(struct(*fields)).alias("_row"))
    return deduplicated_df.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )


def split_into_runs(rows: DataFrame, count_col: str, max_run_length: int) -> DataFrame:
    """Split each positive ``count_col`` into runs of up to ``max_run_length``, keyed by ``_run``."""
    count = col(count_col)
    runs_df = rows.withColumn(
        "_run", explode(sequence(lit(0), count - 1, lit(max_run_length)))
    )
    return runs_df.withColumn(
        count_col, least(count - col("_run"), lit(max_run_length))
    )


def repeat_rows(rows: DataFrame, count_col: str, index_col: str) -> DataFrame:
    """Replicate each row ``count_col`` times, numbering the copies from 1 in ``index_col``.

    Large counts are split into chunks and repartitioned across the cluster before being exploded.
    """
    chunk_start = explode(
        sequence(lit(1).cast("bigint"), count_col, lit(COPIES_PER_PIECE))
    )
    chunks_df = rows.filter(col(count_col) > 0).withColumn("_first", chunk_start)
    chunks_df = chunks_df.repartition(
        get_parallelism(rows.sparkSession), *chunks_df.columns
    )
    chunk_end = least(col("_first") + (COPIES_PER_PIECE - 1), col(count_col))
    return chunks_df.withColumn(index_col, explode(sequence("_first", chunk_end))).drop(
        "_first", count_col
    )


def diff_rows(
    before_df: DataFrame, after_df: DataFrame, *, local: bool = False
) -> DataFrame:
    """Return each distinct row whose count changed, with the signed difference in ``copies``.

    Set ``local`` to avoid a shuffle when the data is small enough for a single task.
    """
    signed_df = union_all(
        [before_df.withColumn("_sign", lit(-1)), after_df.withColumn("_sign", lit(1))]
    )
    if local:
        signed_df = signed_df.coalesce(1)
    deltas_df = signed_df.groupBy(*before_df.columns).agg(
        F.sum("_sign").alias("copies")
    )
    return deltas_df.filter(col("copies") != 0)


def has_same_rows(left_df: DataFrame, right_df: DataFrame) -> bool:
    """Return whether both DataFrames contain the same rows, including duplicate counts."""
    return diff_rows(left_df, right_df).isEmpty()


def row_counts(tables: Mapping[str, DataFrame], name: str, count: str) -> DataFrame:
    """Return the name and row count of each table, including empty tables."""
    # A count from Parquet footers is null for empty files, and Spark would optimise away a coalesce.
    row_count = greatest(F.count("*"), lit(0)).alias(count)
    return union_all(
        df.select(lit(table_name).alias(name), row_count)
        for table_name, df in tables.items()
    )

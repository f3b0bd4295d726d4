"""Test that query plan helpers match native Spark results and distribute hot keys across tasks."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    last,
    lit,
    nullifzero,
    row_number,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from reelbase.plans import rows, tiles
from reelbase.plans.joins import fan_out_join, lookup, rows_not_in, salted_lookup
from reelbase.plans.ordering import (
    sorted_by,
    sort_and_expand_runs,
    with_preceding_sum,
    with_previous,
    with_row_number,
)
from reelbase.plans.parallel import run_concurrently
from reelbase.plans.rows import (
    first_per_key,
    last_per_key,
    repeat_rows,
    row_counts,
    has_same_rows,
)
from reelbase.session import is_skew_join_enabled
from tests.compare import collect_multiset, get_physical_plan, collect_rows


def create_skewed_df(spark, num_rows):
    """Create rows with a unique ``id`` and a skewed ``key``: a third are 0 and a few are null."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 50 != 1, col("id") % 997)
    return spark.range(num_rows, numPartitions=16).withColumn("key", key)


def largest_task_share(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_uses_aqe_skew_join_between_aggregations(spark, as_if_large, how):
    facts = create_skewed_df(spark, 60_000).withColumn("noise", xxhash64("id"))
    lookup_df = facts.filter("key < 900").groupBy("key").count()
    result = lookup(facts, lookup_df, "key", how).groupBy("key").max()
    assert collect_multiset(result) == collect_multiset(
        facts.join(lookup_df, "key", how).groupBy("key").max()
    )
    assert "skew=true" in get_physical_plan(result)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_salts_hot_key_when_aqe_is_disabled(
    spark, as_if_large, configure, monkeypatch, how
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "32"}
    )
    monkeypatch.setattr(tiles, "PAIRS_PER_TILE", 50)
    facts = create_skewed_df(spark, 9000).withColumn("part", col("key") % 2)
    lookup_df = facts.filter("key < 500").groupBy("key", "part").count()
    result = lookup(facts, lookup_df, ["key", "part"], how)
    assert collect_multiset(result) == collect_multiset(
        facts.join(lookup_df, ["key", "part"], how)
    )
    assert largest_task_share(result) < 0.15


def test_salted_lookup_broadcasts_small_table_without_shuffle(spark, monkeypatch):
    monkeypatch.setattr(tiles, "PAIRS_PER_TILE", 50)
    plan = get_physical_plan(
        salted_lookup(create_skewed_df(spark, 9000), spark.range(5).toDF("key"), "key")
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_runs_are_sorted_before_parallel_expansion(spark):
    keys = create_skewed_df(spark, 9000).select((col("key") % 3).alias("key"))
    result = sort_and_expand_runs(
        rows.split_into_runs(keys.groupBy("key").count(), "count", 70), "count", "key"
    )
    assert result.collect() == keys.orderBy("key").collect()
    assert largest_task_share(result) < 0.25
    plan = get_physical_plan(result)
    assert plan.index("Generate") < plan.index("Sort")


def test_skew_join_detection_with_many_shuffle_partitions(
    spark, configure, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "20000"})
    assert is_skew_join_enabled(spark)
    monkeypatch.setattr(spark.sparkContext, "getConf", dict)
    assert not is_skew_join_enabled(spark)


def test_lookup_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        lookup(spark.range(3), spark.range(3).select(col("id").cast("int")), "id")


def test_rows_not_in_keeps_null_keys(spark):
    batch_df = create_skewed_df(spark, 300)
    existing_df = create_skewed_df(spark, 100)
    expected = batch_df.join(existing_df, "key", "left_anti")
    assert collect_multiset(
        rows_not_in(batch_df, existing_df, ["key"]), "id"
    ) == collect_multiset(expected, "id")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("identical", [False, True])
def test_fan_out_join_tiles_key_skewed_on_both_sides(
    spark, monkeypatch, how, identical
):
    monkeypatch.setattr(tiles, "PAIRS_PER_TILE", 500)
    left = create_skewed_df(spark, 900).select(
        "key", (lit(1) if identical else col("id")).alias("a")
    )
    right = create_skewed_df(spark, 450).select(
        "key", (lit(1) if identical else col("id")).alias("b")
    )
    joined = fan_out_join(left, right, "key", how)
    assert collect_multiset(joined) == collect_multiset(left.join(right, "key", how))
    assert largest_task_share(joined) < 0.35


@pytest.mark.parametrize("left_key", [5, -1, None])
def test_fan_out_join_distributes_key_skewed_on_left_only(spark, monkeypatch, left_key):
    monkeypatch.setattr(tiles, "PAIRS_PER_TILE", 500)
    left = spark.range(20_000).select(lit(left_key).cast("bigint").alias("key"))
    joined = fan_out_join(left, create_skewed_df(spark, 450), "key", "left")
    assert joined.count() == 20_000
    assert largest_task_share(joined) < 0.35


def test_tile_assignment_is_deterministic_across_task_retries(spark, monkeypatch):
    monkeypatch.setattr(tiles, "PAIRS_PER_TILE", 500)

    def get_partition_assignments(ids):
        left = ids.select(lit(0).cast("bigint").alias("key"), col("id").alias("a"))
        joined = fan_out_join(left, create_skewed_df(spark, 450), "key")
        return collect_multiset(joined.withColumn("task", spark_partition_id()))

    assert get_partition_assignments(
        spark.range(0, 100, 1, 1)
    ) == get_partition_assignments(spark.range(99, -1, -1, 1))


def test_sort_splits_hot_key_across_partitions(spark, as_if_large):
    assert largest_task_share(sorted_by(create_skewed_df(spark, 30_000), "key")) < 0.25


def test_row_numbers_follow_global_order_across_partitions(spark, as_if_large):
    df = create_skewed_df(spark, 20_000)
    expected = df.withColumn("n", row_number().over(Window.orderBy("key", "id")))
    numbered = with_row_number(df, ["key", "id"], "n")
    assert collect_multiset(numbered, "id", "n") == collect_multiset(
        expected, "id", "n"
    )
    assert largest_task_share(numbered) < 0.25


@pytest.mark.parametrize("gap", [2, 9001])
def test_previous_value_propagates_across_partitions(spark, as_if_large, gap):
    df = create_skewed_df(spark, 30_000).dropna().withColumn("key", col("key") % 2)
    df = df.withColumn("value", when(col("id") % gap == 1, col("id")))
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumn(
        "before", last("value", ignorenulls=True).over(preceding_window)
    )
    assert collect_multiset(
        with_previous(df, "key", ["id"], "value", "before")
    ) == collect_multiset(expected)


def test_preceding_sum_accumulates_across_partitions(spark, as_if_large):
    df = (
        create_skewed_df(spark, 30_000)
        .dropna()
        .withColumn("value", nullifzero(col("id") % 4))
    )
    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = df.withColumn(
        "before", zeroifnull(F.sum("value").over(preceding_window))
    )
    assert collect_multiset(
        with_preceding_sum(df, "key", ["id"], "value", "before")
    ) == collect_multiset(expected)


def test_first_and_last_per_key_return_whole_rows_and_sort_nulls_last(spark):
    df = spark.sql(
        "VALUES (1, 5, 'b'), (1, 5, NULL), (1, 4, 'a'), (1, NULL, 'a') t(k, n, text)"
    )
    assert collect_rows(first_per_key(df, ["k"], ["n", "text"], ["n"])) == [(1, 5, "b")]
    assert collect_rows(last_per_key(df, ["k"], ["n", "text"], ["n"])) == [
        (1, None, "a")
    ]
    assert collect_rows(first_per_key(df, ["k"], ["text", "n"])) == [(1, 4, "a")]


def test_repeat_rows_distributes_large_repeat_count_across_tasks(spark, monkeypatch):
    monkeypatch.setattr(rows, "COPIES_PER_PIECE", 10)
    counts_df = spark.sql("VALUES ('a', 2001L), ('b', 10L), ('c', 0L) t(name, copies)")
    repeated = repeat_rows(counts_df, "copies", "n")
    expected = [("a", n) for n in range(1, 2002)] + [("b", n) for n in range(1, 11)]
    assert sorted(collect_rows(repeated)) == expected
    assert largest_task_share(repeated) < 0.25


def test_has_same_rows_counts_duplicates(spark):
    unique_df = spark.sql("VALUES 1, NULL")
    duplicated_df = spark.sql("VALUES 1, NULL, NULL")
    assert has_same_rows(duplicated_df, duplicated_df.repartition(3))
    assert not has_same_rows(unique_df, duplicated_df)


def test_row_counts_include_empty_tables(spark):
    counts = row_counts(
        {"some": spark.range(3), "none": spark.range(0)}, "name", "rows"
    )
    assert dict(collect_rows(counts)) == {"some": 3, "none": 0}


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, range(20), lambda n: completed.append(1 / n))
    assert len(completed) == 19

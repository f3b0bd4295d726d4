"""Test that large-table optimisations preserve results and reduce shuffling."""

import pytest
from pyspark.sql.functions import asc_nulls_last, col, desc

from reelbase.jobs import loading, maintenance, publishing, requests
from reelbase.operators import constraints, reports
from reelbase.operators.database import Database
from reelbase.plans import blocks, joins, ranges, tiles
from reelbase.plans.ordering import sorted_by, sorted_distinct
from reelbase.plans.patch import Patch
from reelbase.plans.rows import diff_rows
from reelbase.storage.warehouse import Warehouse
from tests.compare import (
    assert_matches_sql,
    collect_multiset,
    get_physical_plan,
    collect_rows,
    get_reference_sql,
)
from tests.tables import feed, write_inputs
from tests.test_plans import create_skewed_df, largest_task_share
from tests.work import count_rows_read


@pytest.fixture
def small_parts(monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 20)
    monkeypatch.setattr(blocks, "ROWS_PACKED_AT_ONCE", 50)
    monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 50)
    monkeypatch.setattr(ranges, "MAX_RANGES", 8)


def test_refresh_with_blocks_and_ranges_matches_reference_sql(
    spark, odd_dir, configure, small_parts
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    refresh_stats = publishing.refresh_reports(spark, odd_dir)
    assert_matches_sql(refresh_stats, get_reference_sql("refresh_reports"), odd_dir)


def test_block_based_reports_preserve_rows_and_order(
    spark, odd_dir, store, monkeypatch
):
    loading.normalise_database(spark, odd_dir, store)
    db = Database(Warehouse(spark, store))
    builders = (
        reports.movie_director_credits,
        reports.movie_star_credits,
        reports.movie_genre_tags,
    )
    baseline_reports = [build(db) for build in builders]
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 20)
    for build, expected in zip(builders, baseline_reports):
        report = build(db)
        assert "MapInArrow" in get_physical_plan(
            report
        ) and "MapInArrow" not in get_physical_plan(expected)
        assert report.dtypes == expected.dtypes
        assert collect_rows(report) == collect_rows(expected)


def test_block_plan_distributes_hot_key(spark, as_if_large):
    facts = create_skewed_df(spark, 9000).coalesce(2)
    lookup_df = (
        facts.filter("key < 500 OR key IS NULL").groupBy("key").count().coalesce(1)
    )
    block_plan = blocks.Blocks(12, facts.filter("id % 7 = 0"))
    joined = block_plan.lookup(facts, lookup_df, "key")
    assert collect_multiset(joined) == collect_multiset(facts.join(lookup_df, "key"))
    assert largest_task_share(joined.filter("key = 0")) < 0.5
    assert block_plan.lookup(facts, lookup_df.limit(0), "key").isEmpty()

    expected = collect_rows(facts.orderBy(asc_nulls_last("key"), "id"))
    sorted_df = block_plan.sort(facts, block_plan.sample.select("key", "id"))
    assert collect_rows(sorted_df) == expected
    assert largest_task_share(sorted_df) < 0.15
    assert (
        collect_rows(block_plan.sort(facts, facts.select("key", "id").limit(0)))
        == expected
    )


@pytest.mark.parametrize("kept", ["true", "key > 0", "key IS NULL", "false"])
def test_range_diff_counts_duplicate_rows(spark, small_parts, kept):
    def create_snapshot(num_rows):
        return (
            create_skewed_df(spark, num_rows)
            .filter(kept)
            .select("key", (col("id") % 2).alias("odd"))
        )

    before = create_snapshot(3000)
    after = create_snapshot(4000).filter("NOT key % 5 <=> 1")
    differences = ranges.diff_sorted_tables(before, after, "key")
    assert collect_multiset(differences) == collect_multiset(diff_rows(before, after))


def test_range_diff_runs_in_parallel_without_per_range_shuffles(spark, small_parts):
    differences = ranges.diff_sorted_tables(
        spark.range(0, 9000, 2), spark.range(9000), "id"
    )
    assert get_physical_plan(differences).count("hashpartitioning") == 1
    assert largest_task_share(differences) < 0.3


@pytest.mark.parametrize("words", [1, joins.BITMAP_WORDS])
def test_hash_collisions_do_not_affect_key_matching(
    spark, as_if_large, monkeypatch, words
):
    monkeypatch.setattr(joins, "BITMAP_WORDS", words)
    df = create_skewed_df(spark, 3000)
    keys = create_skewed_df(spark, 60).select("key").distinct()
    matched_df = joins.filter_by_keys(df, keys, sparse=True)
    unmatched_df = Patch(remove=keys).apply(df)
    assert collect_multiset(matched_df) == collect_multiset(
        df.join(keys, "key", "left_semi"), *df.columns
    )
    assert collect_multiset(unmatched_df) == collect_multiset(
        df.join(keys, "key", "left_anti"), *df.columns
    )


def test_split_by_keys_prunes_non_matching_rows(spark, as_if_large):
    candidates, pruned = joins.split_by_keys(spark.range(50_000), spark.range(1000))
    assert candidates.count() < 1010
    assert candidates.count() + pruned.count() == 50_000


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_changed_movies_are_looked_up_once(
    spark, tmp_path, store, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    movies = [{"movie_id": f"m{i}"} for i in range(2000)]
    changes = feed(
        "action movie_id rating", ("DELETE", "m1", None), ("UPDATE_RATING", "m2", 3.0)
    )
    input_dir = write_inputs(
        tmp_path, {"movie_listings": movies, "movie_changes": changes}
    )
    loading.table_scan(spark, input_dir, store)
    rows_read = count_rows_read(
        spark, lambda: maintenance.replay_movie_changes(spark, input_dir, store)
    )
    # Expect three scans: look up the changed movies, rewrite the table, and validate its keys.
    assert rows_read // len(movies) == 3


def test_table_subsets_lose_no_rows_with_nulls_duplicates_and_hash_collisions(
    spark, odd_dir, store, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "BITMAP_WORDS", 1)
    answers = requests.answer_after_maintenance(spark, odd_dir, store)
    assert_matches_sql(answers, get_reference_sql("answer_after_maintenance"), odd_dir)
    job_by_table = {
        "imdb_movies": "replay_movie_changes",
        "movie_stars": "remove_star_from_movie",
        "nominees": "apply_nominee_changes",
        "audit_log": "audit_history",
    }
    for table, job in job_by_table.items():
        assert_matches_sql(
            Warehouse(spark, store)[table], get_reference_sql(job), odd_dir
        )


def test_bucketed_key_validation_detects_all_duplicates_and_nulls(
    spark, as_if_large, monkeypatch
):
    monkeypatch.setattr(constraints, "KEYS_PER_BUCKET", 10)
    valid_df = spark.range(5000).toDF("log_id")
    invalid_df = valid_df.union(spark.sql("VALUES 7L, 7L, 4000L, NULL"))
    constraints.require_keys({"audit_log": valid_df})
    violations = constraints.find_key_violations({"audit_log": invalid_df})
    assert collect_rows(violations) == [("audit_log", "primary_key", 4)]


@pytest.mark.parametrize("how, pairs", [("inner", 50), ("left", 50), ("left", 10**6)])
def test_join_distinct_deduplicates_with_and_without_hot_keys(
    spark, monkeypatch, how, pairs
):
    monkeypatch.setattr(tiles, "PAIRS_PER_TILE", pairs)
    left = create_skewed_df(spark, 3000).select("key", (col("id") % 2).alias("a"))
    right = create_skewed_df(spark, 450).select("key", (col("id") % 70).alias("b"))
    expected = left.distinct().join(right.distinct(), "key", how)
    assert collect_multiset(
        joins.join_distinct(left, right, "key", how)
    ) == collect_multiset(expected)


def test_sorted_distinct_uses_single_shuffle(spark, as_if_large):
    keys = create_skewed_df(spark, 9000).select("key")
    result = sorted_distinct(keys, desc("key"))
    assert get_physical_plan(result).count("partitioning(") == 1
    assert collect_rows(result) == collect_rows(sorted_by(keys.distinct(), desc("key")))

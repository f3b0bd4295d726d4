import subprocess
import sys
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, raise_error

from reelbase.operators.constraints import require_keys
from reelbase.plans.patch import Patch
from reelbase.sources.files import Location
from reelbase.sources.inputs import Inputs, SchemaMismatch
from reelbase.sources.scratch import (
    materialise_and_clean_up,
    materialise,
    scratch_scope,
    get_scratch_root,
)
from reelbase.storage import warehouse as warehouse_module
from reelbase.storage.warehouse import ConcurrentCommit, Warehouse
from tests.compare import collect_multiset
from tests.work import count_rows_read


def ids(df):
    return sorted(row.id for row in df.collect())


def test_only_temporary_warehouse_is_deleted_on_application_exit(tmp_path):
    script = f"""
from reelbase.session import build_session
from reelbase.storage.warehouse import Warehouse

spark = build_session(master="local[1]", settings={{"spark.checkpoint.dir": "{tmp_path}"}})
for root in (None, "{tmp_path}/named"):
    Warehouse(spark, root).commit({{"t": spark.range(3)}})
"""
    # The JVM inherits the captured output pipes, so this also waits for the JVM to exit.
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[1],
        capture_output=True,
        check=True,
        timeout=120,
    )
    assert [commits_dir.parent.name for commits_dir in tmp_path.rglob("_commits")] == [
        "named"
    ]


def test_patches_apply_in_order(spark, store):
    warehouse = Warehouse(spark, store)
    warehouse.commit({"t": spark.range(4)})
    warehouse.commit({"t": Patch(remove=spark.range(1, 3))})
    warehouse.commit({"t": Patch(add=spark.range(2, 3))})
    warehouse.commit({"t": Patch(remove=spark.range(3, 9), add=spark.range(8, 9))})
    assert ids(Warehouse(spark, store)["t"]) == [0, 2, 8]


def test_empty_patch_creates_no_folder(spark, store):
    warehouse = Warehouse(spark, store)
    empty_df = spark.range(3).filter("id > 5")
    warehouse.commit({"t": Patch(add=empty_df)})
    warehouse.commit({"t": Patch(add=empty_df, remove=empty_df)})
    assert (
        ids(warehouse["t"])
        == warehouse.folders("t")
        == list(Path(store).glob("t/*"))
        == []
    )


def test_table_is_compacted_when_max_folders_is_exceeded(spark, store, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_FOLDERS", 2)
    warehouse = Warehouse(spark, store)
    for row_id in range(3):
        warehouse.commit({"t": Patch(add=spark.range(row_id, row_id + 1))})
    assert ids(warehouse["t"]) == [0, 1, 2]
    assert len(warehouse.folders("t")) == 1


def test_row_counts_reflect_commits_and_include_nulls_and_duplicates(spark, store):
    warehouse = Warehouse(spark, store)
    df = spark.sql("VALUES 1L, 1L, 2L, NULL AS t(id)")
    warehouse.commit(
        {"t": df, "no_rows": df.limit(0), "no_folder": Patch(add=df.limit(0))}
    )
    counts_df = warehouse.row_counts(
        {name: name for name in warehouse.names()}, "name", "rows"
    )
    warehouse.commit({"t": Patch(add=df)})
    assert [warehouse.row_count(name) for name in ("t", "no_rows", "no_folder")] == [
        8,
        0,
        0,
    ]
    warehouse.commit({"t": Patch(remove=spark.range(2, 3))})
    assert warehouse.row_count(*warehouse.names()) == 6
    assert collect_multiset(counts_df) == {
        ("t", 4): 1,
        ("no_rows", 0): 1,
        ("no_folder", 0): 1,
    }
    assert counts_df.sparkSession is spark
    assert spark.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_key_validation_scans_valid_table_once(spark, store, as_if_large):
    def assert_single_scan(staged_tables):
        assert (
            1000 <= count_rows_read(spark, lambda: require_keys(staged_tables)) < 1010
        )

    audit_log_df = spark.range(1000, numPartitions=2).toDF("log_id")
    Warehouse(spark, store).commit(
        {"audit_log": audit_log_df}, check=assert_single_scan
    )


def test_reader_snapshot_is_isolated_from_later_commits(spark, store):
    Warehouse(spark, store).commit({"t": spark.range(1)})
    reader = Warehouse(spark, store)
    Warehouse(spark, store).commit({"t": spark.range(2)})
    assert ids(reader["t"]) == [0]
    assert ids(Warehouse(spark, store)["t"]) == [0, 1]


def test_failed_table_write_rolls_back_entire_commit(spark, store):
    warehouse = Warehouse(spark, store)
    warehouse.commit({"good": spark.range(1)})
    failing_df = spark.range(1).select(raise_error("stop").cast("bigint").alias("id"))
    with pytest.raises(PySparkException):
        warehouse.commit(
            {"good": spark.range(5), "bad": failing_df}, marks={"done": True}
        )

    reopened = Warehouse(spark, store)
    assert (reopened.names(), ids(reopened["good"]), reopened.mark("done")) == (
        ["good"],
        [0],
        None,
    )
    assert [f"file:{path}" for path in Path(store).glob("good/*")] == reopened.folders(
        "good"
    )


def test_commit_check_sees_staged_state_and_can_reject_it(spark, store):
    def require_at_most_two_rows(staged_tables):
        if staged_tables["t"].count() > 2:
            raise ValueError("too many")

    warehouse = Warehouse(spark, store)
    warehouse.commit({"t": spark.range(2)}, check=require_at_most_two_rows)
    with pytest.raises(ValueError):
        warehouse.commit(
            {"t": Patch(add=spark.range(1))}, check=require_at_most_two_rows
        )
    assert ids(Warehouse(spark, store)["t"]) == [0, 1]


def test_concurrent_commit_is_rejected(spark, store):
    first_writer = Warehouse(spark, store)
    second_writer = Warehouse(spark, store)
    first_writer.commit({"t": spark.range(1)})
    with pytest.raises(ConcurrentCommit):
        second_writer.commit({"t": spark.range(2)})
    assert ids(Warehouse(spark, store)["t"]) == [0]


def test_refresh_builds_only_missing_or_stale_tables(spark, store):
    def refresh_and_count(names, num_rows, source_version):
        Warehouse(spark, store).refresh(
            {name: lambda: spark.range(num_rows) for name in names}, source_version
        )
        return [Warehouse(spark, store)[name].count() for name in names]

    assert refresh_and_count("a", 1, "monday") == [1]
    assert refresh_and_count("ab", 2, "monday") == [1, 2]
    assert refresh_and_count("ab", 3, "tuesday") == [3, 3]


def test_scratch_files_use_shared_root_and_are_deleted_on_scope_exit(spark):
    unscoped_df = materialise(spark.range(3))
    with scratch_scope(spark):
        scoped_file = materialise(spark.range(3)).inputFiles()[0]
        assert get_scratch_root(spark).removeprefix("file:") in scoped_file
    assert not Location(spark, scoped_file).exists()
    assert ids(unscoped_df) == [0, 1, 2]


def test_cleanup_keeps_result_and_deletes_intermediate_files(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialise(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert ids(materialise_and_clean_up(spark, compute)) == [1, 2]
    assert not Location(spark, intermediate_dfs[0].inputFiles()[0]).exists()


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    sc = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(SimpleNamespace(conf={}, sparkContext=sc))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=sc
    )
    assert get_scratch_root(configured_session) == "hdfs:///shared"


def test_schema_validation_reports_all_mismatched_columns(spark, example_dir, tmp_path):
    listings_df = Inputs(spark, example_dir)["movie_listings"]
    mismatched_df = listings_df.drop("genre").withColumn(
        "year", col("year").cast("string")
    )
    mismatched_df.write.parquet(str(tmp_path / "movie_listings.parquet"))
    with pytest.raises(
        SchemaMismatch, match="year must be int but is string; genre .* missing"
    ):
        Inputs(spark, str(tmp_path)).verify("movie_listings")

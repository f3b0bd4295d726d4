"""Tests that streaming and batch results match regardless of micro-batch boundaries or restarts."""

import random
import threading
import time

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelbase.registry import JOBS
from reelbase.sources.inputs import Inputs
from reelbase.storage.warehouse import Warehouse
from reelbase.streaming.audit import stream_audit_activity
from reelbase.streaming.runner import TriggerConfig
from tests.compare import (
    assert_matches_sql,
    collect_multiset,
    collect_rows,
    get_reference_sql,
)
from tests.faults import stopping_at_commit
from tests.samples import generate_edge_case_tables
from tests.tables import add_input_file, timestamp_at, write_inputs

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)


def run_stream_with_restarts(spark, tmp_path, store, job_name, table_name):
    """Stream ``table_name`` as four files, crashing once before and once after a commit.

    Rows arrive in random order. The later files are a backfill dated a month before the first.
    """
    job = JOBS[job_name]
    tables = generate_edge_case_tables(seed=2)
    rows = random.Random(3).sample(tables[table_name], len(tables[table_name]))
    first_chunk, *backfill_chunks = (rows[start::4] for start in range(4))
    input_dir = write_inputs(tmp_path, tables | {table_name: first_chunk})
    job(spark, input_dir, store)

    for chunk in backfill_chunks:
        add_input_file(input_dir, table_name, chunk, days_old=30)
    for published in (False, True):
        with stopping_at_commit(1, published=published), pytest.raises(
            StreamingQueryException
        ):
            job(spark, input_dir, store, pace=ONE_FILE_PER_BATCH)
    result_df = job(spark, input_dir, store, pace=ONE_FILE_PER_BATCH)
    assert_matches_sql(result_df, get_reference_sql(job_name), input_dir)
    return result_df, Inputs(spark, input_dir), Warehouse(spark, store)


def test_ratings(spark, tmp_path, store):
    _, inputs, warehouse = run_stream_with_restarts(
        spark, tmp_path, store, "stream_movie_ratings", "movie_changes"
    )
    invalid_df = inputs["movie_changes"].filter(
        "action = 'UPDATE_RATING' AND abs(rating) >= 9.95"
    )
    assert collect_multiset(
        warehouse["refused_ratings"], "change_id"
    ) == collect_multiset(invalid_df.distinct(), "change_id")


def test_new_credits(spark, tmp_path, store):
    new_credits_df, inputs, warehouse = run_stream_with_restarts(
        spark, tmp_path, store, "stream_new_credits", "listing_deliveries"
    )
    for role in ("director", "star"):
        batch_credits = collect_multiset(
            JOBS[f"build_movie_{role}s"](spark, inputs.folder)
        )
        streamed_credits = collect_multiset(
            new_credits_df.filter(col("role") == role), "movie_id", "person_id"
        )
        assert (
            collect_multiset(warehouse[f"movie_{role}s"])
            == batch_credits + streamed_credits
        )
    invalid_df = inputs["listing_deliveries"].filter("movie_id IS NULL").distinct()
    assert collect_multiset(
        warehouse["rejected_deliveries"].drop("reason")
    ) == collect_multiset(invalid_df)


def test_genre_awards(spark, tmp_path, store):
    run_stream_with_restarts(
        spark, tmp_path, store, "stream_genre_awards", "award_entries"
    )


def test_guarded_deletes(spark, tmp_path, store):
    films_df, inputs, warehouse = run_stream_with_restarts(
        spark, tmp_path, store, "stream_guarded_deletes", "award_changes"
    )
    (logged_count,) = films_df.agg(F.sum("entries_logged")).first()
    (max_log_id,) = inputs["audit_log"].agg(F.max("log_id")).first()
    new_ids = collect_rows(warehouse["audit_log"].filter("status = 'FAILED'"), "log_id")
    assert logged_count > 0
    assert sorted(new_ids) == [
        (max_log_id + offset,) for offset in range(1, logged_count + 1)
    ]


def test_audit_activity(spark, tmp_path, store):
    run_stream_with_restarts(
        spark, tmp_path, store, "stream_audit_activity", "audit_log"
    )


def test_running_stream_picks_up_new_files(spark, tmp_path, store):
    def wait_for_entries(count):
        deadline = time.monotonic() + 120
        while time.monotonic() < deadline:
            warehouse = Warehouse(spark, store)
            if warehouse.version and collect_rows(
                warehouse["audit_activity"], "entries"
            ) == [(count,)]:
                return
            time.sleep(0.2)
        pytest.fail(f"The daily table never showed {count} entries.")

    input_dir = write_inputs(
        tmp_path, {"audit_log": [{"log_id": 1, "log_time": timestamp_at(5)}]}
    )
    trigger = TriggerConfig(interval="200 milliseconds")
    stream_thread = threading.Thread(
        target=lambda: stream_audit_activity(spark, input_dir, store, pace=trigger)
    )
    stream_thread.start()
    try:
        wait_for_entries(1)
        add_input_file(
            input_dir, "audit_log", [{"log_id": 2, "log_time": timestamp_at(1)}]
        )
        wait_for_entries(2)
    finally:
        for query in spark.streams.active:
            query.stop()
        stream_thread.join()

"""Streaming jobs for rating changes and listing deliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, isnull, lit

from reelbase.jobs.loading import build_quarantine_patch
from reelbase.jobs.stored import open_inputs_and_warehouse, ensure_database_loaded
from reelbase.operators import deliveries
from reelbase.operators.changes import ORDER
from reelbase.operators.constraints import first_violated_rule, rating_in_range
from reelbase.operators.database import Database, DerivedDatabase
from reelbase.operators.movie_changes import UPDATE_RATING, rounded_rating
from reelbase.operators.normalise import ROLES
from reelbase.plans.joins import filter_by_keys, rows_not_in
from reelbase.plans.patch import Patch
from reelbase.plans.rows import last_per_key, union_all
from reelbase.schemas import STREAM_TABLES
from reelbase.sources.inputs import cast_to_schema
from reelbase.sources.scratch import materialise
from reelbase.streaming.runner import (
    AVAILABLE_NOW,
    Changes,
    TriggerConfig,
    read_table_or_empty,
    run_stream,
)


def stream_movie_ratings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert the latest valid rating update for each listed movie into ``movie_ratings``.

    Updates are ordered by event time, so late or duplicate events never overwrite newer ones.
    Out-of-range ratings are quarantined in ``refused_ratings``.
    """
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    builders = {"listed_movies": DerivedDatabase(inputs).movies}
    warehouse.refresh(builders, source=inputs.fingerprint("movie_listings"))

    def upsert_ratings(batch_df: DataFrame) -> Changes:
        checked_df = batch_df.withColumn(
            "reason", first_violated_rule(rating_in_range())
        )
        rejected_df = checked_df.filter(isnotnull("reason")).distinct()
        quarantined_df = warehouse.table_or_empty("refused_ratings", rejected_df.schema)

        valid_df = cast_to_schema(
            checked_df.filter(isnull("reason")), STREAM_TABLES["movie_ratings"]
        )
        existing_df = filter_by_keys(
            read_table_or_empty(warehouse, "movie_ratings"), valid_df.select("movie_id")
        )
        latest_df = last_per_key(valid_df.unionByName(existing_df), ["movie_id"], ORDER)
        latest_df = materialise(latest_df.join(warehouse["listed_movies"], "movie_id"))
        return {
            "movie_ratings": Patch(remove=latest_df.select("movie_id"), add=latest_df),
            "refused_ratings": Patch(
                add=rows_not_in(rejected_df, quarantined_df, ["change_id"])
            ),
        }

    changes_df = inputs.stream("movie_changes", pace.files_per_batch)
    updates_df = changes_df.filter(col("action") == UPDATE_RATING)
    updates_df = updates_df.select("movie_id", rounded_rating().alias("rating"), *ORDER)
    run_stream("movie_ratings", updates_df, warehouse, upsert_ratings, pace)
    return read_table_or_empty(warehouse, "movie_ratings")


def stream_new_credits(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Append new credits from deliveries to the link tables and return all those added so far.

    Deliveries without a movie ID are quarantined in ``rejected_deliveries``.
    """
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    ensure_database_loaded(inputs, warehouse, ["movie_directors", "movie_stars"])

    def append_credits(batch_df: DataFrame) -> Changes:
        db = Database(warehouse)
        new_credits_df = materialise(
            union_all(
                deliveries.new_credits(db, batch_df, role).select(
                    "movie_id",
                    lit(role).alias("role"),
                    col(f"{role}_id").alias("person_id"),
                )
                for role in ROLES
            )
        )
        changes = {
            "streamed_credits": Patch(add=new_credits_df),
            **build_quarantine_patch(warehouse, batch_df),
        }
        for role in ROLES:
            role_credits_df = new_credits_df.filter(col("role") == role).drop("role")
            changes[f"movie_{role}s"] = Patch(
                add=role_credits_df.toDF("movie_id", f"{role}_id")
            )
        return changes

    deliveries_df = inputs.stream("listing_deliveries", pace.files_per_batch)
    run_stream("new_credits", deliveries_df, warehouse, append_credits, pace)
    return read_table_or_empty(warehouse, "streamed_credits")

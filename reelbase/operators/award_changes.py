"""Nominee inserts and renames, and film deletes with a referential integrity check."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from reelbase.operators import audit
from reelbase.operators.changes import ORDER, Effect, outcomes
from reelbase.operators.constraints import first_violated_rule, within_width
from reelbase.operators.database import Database
from reelbase.plans.joins import fits_broadcast, lookup, filter_by_keys, salted_lookup
from reelbase.plans.patch import Patch
from reelbase.plans.rows import union_all
from reelbase.sources.scratch import materialise

ADD_NOMINEE = "ADD_NOMINEE"
RENAME_NOMINEE = "RENAME_NOMINEE"
DELETE_FILM = "DELETE_FILM"


def nominee_rejection_reason() -> Column:
    """Return the first constraint that a nominee insert violates, or null if it is valid."""
    return first_violated_rule(within_width("nomineeids", "nominee_type"))


def change_nominees(db: Database, changes: DataFrame) -> Effect:
    """Insert nominees, allowing duplicates, and apply renames by ``nomineeids``.

    Only the latest rename per id matters. It applies to existing rows and to earlier inserts.
    """
    nominees = db["nominees"]
    action = col("action")
    order_key = struct(*ORDER)
    reason = when(action == ADD_NOMINEE, nominee_rejection_reason())
    reason = reason.when(action != RENAME_NOMINEE, "unknown_action")

    renames = changes.filter((action == RENAME_NOMINEE) & isnotnull("nomineeids"))
    renames = materialise(
        renames.groupBy("nomineeids").agg(
            F.max(order_key).alias("renamed"),
            max_by("name", order_key).alias("new_name"),
        )
    )
    inserts = changes.filter((action == ADD_NOMINEE) & reason.isNull())
    inserts = inserts.select(*nominees.columns, order_key.alias("added"))
    # Duplicate nominees compress so well that Spark could mistake them for the smaller join side.
    new_names = broadcast(renames) if fits_broadcast(renames) else renames
    existing = salted_lookup(nominees, new_names, "nomineeids")
    affected = union_all([existing, lookup(inserts, renames, "nomineeids", "left")])
    should_rename = isnull("added") | (col("added") < col("renamed"))
    name = when(should_rename, col("new_name")).otherwise(col("name"))
    updated = affected.withColumn("name", name).select(*nominees.columns)
    patch = Patch(remove=renames.select("nomineeids"), add=updated, repeats=True)

    outcome = when(reason.isNull(), "applied").otherwise("invalid")
    return Effect(
        outcomes(changes, "nominees", "nomineeids", outcome, reason),
        {"nominees": patch},
    )


def delete_films(db: Database, changes: DataFrame) -> Effect:
    """Delete film rows by ``filmid`` unless a nomination references them.

    Every attempt on a nominated film is ``blocked`` and logs one entry per film row. The first
    attempt on any other existing film is ``deleted`` and logs nothing. The rest are ``not_found``.
    Only rows with ids in ``changes`` are aggregated, so a small batch shuffles neither table.
    """
    attempts = changes.select(*ORDER, "filmid")
    first_attempts = attempts.groupBy("filmid").agg(
        min_by("change_id", struct(*ORDER)).alias("first")
    )

    film_ids = changes.select("filmid")
    row_counts = db.rows_for("films", film_ids, repeats=True).groupBy("filmid").count()
    nominations = filter_by_keys(
        db["nominations"].select("filmid"), film_ids, repeats=True
    )
    nominated = nominations.distinct().withColumn("nominated", lit(True))
    films = first_attempts.join(row_counts, "filmid").join(nominated, "filmid", "left")

    outcome = (
        when(col("nominated"), "blocked")
        .when(col("change_id") == col("first"), "deleted")
        .otherwise("not_found")
    )
    film_rows = when(outcome == "not_found", 0).otherwise(col("count"))
    resolved = lookup(attempts, films, "filmid", "left")
    resolved = materialise(
        resolved.select(
            *attempts.columns, outcome.alias("outcome"), film_rows.alias("film_rows")
        )
    )

    is_blocked = col("outcome") == "blocked"
    reason = when(is_blocked, "film_has_nominations")
    deleted = resolved.filter(col("outcome") == "deleted").select("filmid")
    return Effect(
        outcomes(resolved, "films", "filmid", col("outcome"), reason, col("film_rows")),
        {"films": Patch(remove=deleted, repeats=True)},
        audit.build_pending_entries(
            resolved.filter(is_blocked), audit.DELETE_BLOCKED, col("film_rows")
        ),
    )


def get_delete_attempts(recorded_outcomes: DataFrame) -> DataFrame:
    """Return the recorded film delete attempts with their deleted and logged row counts."""

    def matched_rows_if(outcome: str) -> Column:
        return when(col("outcome") == outcome, col("matched_rows")).otherwise(0)

    return recorded_outcomes.filter(col("table_name") == "films").select(
        "change_id",
        col("subject").alias("filmid"),
        "outcome",
        matched_rows_if("deleted").alias("rows_deleted"),
        matched_rows_if("blocked").alias("entries_logged"),
    )

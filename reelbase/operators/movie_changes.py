"""Inserts, rating updates and deletes on the movie table. Nothing cascades to other tables."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, max_by, struct, when

from reelbase.operators import audit
from reelbase.operators.changes import ORDER, Effect, delete_rows, insert_rows, outcomes
from reelbase.operators.constraints import (
    Rules,
    first_violated_rule,
    not_null,
    rating_in_range,
    within_width,
)
from reelbase.operators.database import Database
from reelbase.plans.joins import with_match_flag
from reelbase.plans.ordering import with_previous
from reelbase.plans.patch import Patch
from reelbase.plans.rows import last_per_key
from reelbase.schemas import MOVIE_COLUMNS
from reelbase.sources.inputs import cast_to_schema
from reelbase.sources.scratch import materialise

INSERT = "INSERT"
UPDATE_RATING = "UPDATE_RATING"
DELETE = "DELETE"

_TABLE = "imdb_movies"


def rounded_rating() -> Column:
    """Round the rating to its stored precision: one decimal place, half away from zero."""
    return F.round("rating", 1)


def insert_movies(db: Database, changes: DataFrame, *, audited: bool = True) -> Effect:
    """Insert movies, rejecting invalid rows and duplicate ids. Log each success if ``audited``."""
    new_movies = changes.withColumn("rating", rounded_rating())
    effect, inserted = insert_rows(db, _TABLE, new_movies, _build_insert_rules())
    return (
        replace(effect, log=_build_insert_audit_entries(inserted))
        if audited
        else effect
    )


def update_ratings(db: Database, changes: DataFrame) -> Effect:
    """Apply the latest valid rating update for each ``movie_id``. Null is a valid new rating."""
    movies = _get_affected_movies(db, changes)
    updates = changes.select(*ORDER, "movie_id", rounded_rating().alias("rating"))
    flagged_updates = materialise(
        with_match_flag(updates, movies, ["movie_id"], "stored")
    )
    violation = first_violated_rule(rating_in_range())
    outcome = (
        when(violation.isNotNull(), "invalid")
        .when(col("stored"), "updated")
        .otherwise("not_found")
    )
    latest_updates = last_per_key(
        flagged_updates.filter(outcome == "updated"), ["movie_id"], ORDER
    )
    updated_movies = movies.drop("rating").join(latest_updates, "movie_id")
    patch = Patch(
        remove=latest_updates.select("movie_id"),
        add=cast_to_schema(updated_movies, movies.schema),
    )
    return Effect(
        outcomes(flagged_updates, _TABLE, "movie_id", outcome, violation),
        {_TABLE: patch},
    )


def delete_movies(db: Database, changes: DataFrame) -> Effect:
    """Delete movies by ``movie_id``. Nominations do not block deletion, and credits are retained."""
    return delete_rows(db, _TABLE, changes)


def replay(db: Database, changes: DataFrame) -> Effect:
    """Apply a mix of inserts, rating updates and deletes in order, logging each accepted insert."""
    movies = _get_affected_movies(db, changes)
    events = resolve_change_outcomes(movies, changes)
    violation = _violated_rule()
    duplicate_reason = when(col("outcome") == "duplicate", "duplicate_key")
    rejected_changes = changes.withColumn("rating", rounded_rating()).filter(
        ~_is_valid_change()
    )
    rejected_outcome = when(violation.isNull(), "not_found").otherwise("invalid")
    all_outcomes = outcomes(
        events, _TABLE, "movie_id", col("outcome"), duplicate_reason
    ).union(outcomes(rejected_changes, _TABLE, "movie_id", rejected_outcome, violation))
    audit_log = _build_insert_audit_entries(events.filter(col("outcome") == "inserted"))
    return Effect(all_outcomes, {_TABLE: _build_net_patch(movies, events)}, audit_log)


def resolve_change_outcomes(movies: DataFrame, changes: DataFrame) -> DataFrame:
    """Return the valid changes with the ``outcome`` each has when applied in order.

    No sequential processing is needed. A movie always exists after a valid insert and never after
    a delete, even if the operation was a no-op. The most recent preceding insert or delete
    therefore determines whether the movie exists, falling back to ``movies`` if there is none.
    """
    action = col("action")
    exists_before = coalesce("left_present", "stored")
    rounded_changes = changes.select(*ORDER, "action", *MOVIE_COLUMNS).withColumn(
        "rating", rounded_rating()
    )
    exists_after = when(action == INSERT, True).when(action == DELETE, False)
    events = rounded_changes.filter(_is_valid_change()).withColumn(
        "leaves_present", exists_after
    )
    events = with_previous(events, "movie_id", ORDER, "leaves_present", "left_present")
    outcome = (
        when(action == INSERT, when(exists_before, "duplicate").otherwise("inserted"))
        .when(~exists_before, "not_found")
        .when(action == DELETE, "deleted")
        .otherwise("updated")
    )
    events = with_match_flag(events, movies, ["movie_id"], "stored")
    return materialise(events.select(*ORDER, *MOVIE_COLUMNS, outcome.alias("outcome")))


def _violated_rule() -> Column:
    action = col("action")
    return (
        when(action == INSERT, first_violated_rule(_build_insert_rules()))
        .when(action == UPDATE_RATING, first_violated_rule(rating_in_range()))
        .when(action != DELETE, "unknown_action")
    )


def _is_valid_change() -> Column:
    return _violated_rule().isNull() & isnotnull("movie_id")


def _get_affected_movies(db: Database, changes: DataFrame) -> DataFrame:
    """Return a superset of the stored movies referenced by the changes."""
    return db.rows_for(_TABLE, changes.select("movie_id"))


def _build_net_patch(movies: DataFrame, events: DataFrame) -> Patch:
    """Build a patch with the net change for each movie.

    The last applied change determines whether the movie exists and what its rating is. The other
    columns come from the last accepted insert, falling back to the stored row.
    """
    outcome = col("outcome")
    sort_key = struct(*ORDER)
    detail_cols = [name for name in MOVIE_COLUMNS if name not in ("movie_id", "rating")]
    applied_events = events.filter(outcome.isin("inserted", "updated", "deleted"))
    final_states = applied_events.groupBy("movie_id").agg(
        max_by(struct("outcome", "rating"), sort_key).alias("last"),
        max_by(struct(*detail_cols), when(outcome == "inserted", sort_key)).alias(
            "inserted"
        ),
    )
    remaining = final_states.filter(col("last.outcome") != "deleted")
    stored = movies.select("movie_id", struct(*detail_cols).alias("stored"))
    merged = remaining.join(stored, "movie_id", "left").withColumn(
        "details", coalesce("inserted", "stored")
    )
    upserts = cast_to_schema(
        merged.select("movie_id", "last.rating", "details.*"), movies.schema
    )
    return Patch(remove=final_states.select("movie_id"), add=upserts)


def _build_insert_rules() -> Rules:
    string_cols = ("movie_id", "movie_name", "certificate", "runtime")
    return not_null("movie_id") | rating_in_range() | within_width(*string_cols)


def _build_insert_audit_entries(inserted: DataFrame) -> DataFrame:
    return audit.build_pending_entries(inserted, audit.MOVIE_INSERTED, lit(1))

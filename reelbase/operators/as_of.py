"""Point-in-time (as-of) lookups of movies and nominees.

Requests are unioned with the changes for their key, sorted by time and forward-filled with the
preceding state. This avoids joining a hot key's requests to its changes and spreads them across
many tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, lit, struct, when

from reelbase.operators.award_changes import (
    ADD_NOMINEE,
    RENAME_NOMINEE,
    nominee_rejection_reason,
)
from reelbase.operators.database import Database
from reelbase.operators.movie_changes import resolve_change_outcomes
from reelbase.plans.joins import fan_out_join, lookup, filter_by_keys
from reelbase.plans.ordering import with_preceding_sum, with_previous
from reelbase.plans.parallel import run_concurrently
from reelbase.plans.rows import union_all
from reelbase.schemas import MOVIE_COLUMNS, RATING_TYPE
from reelbase.sources.scratch import materialise_and_clean_up, materialise

_MOVIE_DETAIL_COLUMNS = (
    "movie_name",
    "certificate",
    "runtime",
    "votes",
    "gross_in_dollars",
)


def lookup_as_of(
    db: Database,
    movie_changes: DataFrame,
    award_changes: DataFrame,
    requests: DataFrame,
) -> DataFrame:
    """Return the distinct rows matching each movie or nominee request as of its request time.

    ``stored_rows`` is the number of identical rows. An unmatched request returns a single row
    with a count of 0.
    """

    def compute() -> DataFrame:
        unique_requests = materialise(
            requests.filter(col("kind").isin("movie", "nominee")).distinct()
        )
        keyed = unique_requests.filter(isnotnull("lookup_key")).withColumnRenamed(
            "lookup_key", "key"
        )
        keyed = keyed.select(
            "kind",
            "key",
            "request_id",
            _event_order_key("requested_at", "request_id", 1),
        )
        lookups_by_kind = {
            "movie": lambda df: _movies(
                db["imdb_movies"], movie_changes.distinct(), df
            ),
            "nominee": lambda df: _count_nominee_matches(
                db["nominees"], award_changes.distinct(), df
            ),
        }

        def run_lookup(kind: str) -> DataFrame:
            return materialise(
                lookups_by_kind[kind](keyed.filter(col("kind") == kind).drop("kind"))
            )

        matched = union_all(
            run_concurrently(requests.sparkSession, lookups_by_kind, run_lookup)
        )
        unmatched = unique_requests.join(
            matched.select("request_id").distinct(), "request_id", "left_anti"
        )
        results = union_all(
            [lookup(matched, unique_requests, "request_id"), unmatched]
        ).fillna({"stored_rows": 0})
        output_columns = ("name", *MOVIE_COLUMNS[2:], "nominee_type", "stored_rows")
        return results.select("request_id", "kind", "lookup_key", *output_columns)

    return materialise_and_clean_up(requests.sparkSession, compute)


def _event_order_key(time_column: str, id_column: str, tiebreaker: int) -> Column:
    """Build an event sort key. Changes precede requests at the same time, and nulls sort first."""
    fields = (
        col(time_column).alias("time"),
        lit(tiebreaker).alias("turn"),
        col(id_column).alias("number"),
    )
    return struct(*fields).alias("moment")


def _movies(movies: DataFrame, changes: DataFrame, requests: DataFrame) -> DataFrame:
    requested_keys = requests.select(col("key").alias("movie_id"))
    movies = materialise(filter_by_keys(movies, requested_keys))
    outcome = col("outcome")
    resolved = resolve_change_outcomes(movies, filter_by_keys(changes, requested_keys))
    applied = resolved.filter(outcome.isin("inserted", "updated", "deleted"))
    applied = applied.select("*", _event_order_key("changed_at", "change_id", 0))
    states = union_all([applied, movies.withColumn("outcome", lit("inserted"))]).select(
        col("movie_id").alias("key"),
        "moment",
        struct((outcome != "deleted").alias("present"), "rating").alias("state"),
        when(outcome == "inserted", struct(*_MOVIE_DETAIL_COLUMNS)).alias("details"),
    )
    timeline = with_previous(
        union_all([states, requests]), "key", ["moment"], "state", "seen"
    )
    timeline = with_previous(timeline, "key", ["moment"], "details", "movie")
    matched = timeline.filter(isnotnull("request_id") & col("seen.present"))
    matched = matched.select(
        "request_id", "seen.rating", "movie.*", lit(1).alias("stored_rows")
    )
    rating = col("rating").cast(RATING_TYPE)
    return matched.withColumn("rating", rating).withColumnRenamed("movie_name", "name")


def _count_nominee_matches(
    nominees: DataFrame, changes: DataFrame, requests: DataFrame
) -> DataFrame:
    """Count the nominee rows matching each request, split at the latest preceding ``rename``.

    Rows added after the rename keep their own names. Earlier rows are counted under the new name.
    """
    requested_keys = requests.select("key")
    action = col("action")
    rename = col("rename")
    existing_counts = nominees.groupBy(
        col("nomineeids").alias("key"), "name", "nominee_type"
    ).count()
    is_valid_insert = (action == ADD_NOMINEE) & nominee_rejection_reason().isNull()
    order_key = _event_order_key("changed_at", "change_id", 0)
    events = changes.filter(is_valid_insert | (action == RENAME_NOMINEE)).select(
        col("nomineeids").alias("key"),
        "name",
        "nominee_type",
        order_key,
        when(is_valid_insert, 1).alias("count"),
        when(~is_valid_insert, struct(order_key, "name")).alias("renames"),
    )
    timeline = union_all(
        [filter_by_keys(union_all([events, existing_counts]), requested_keys), requests]
    )
    timeline = materialise(
        with_previous(timeline, "key", ["moment"], "renames", "rename")
    )

    def build_scope_key(since_rename: bool) -> Column:
        since = when(lit(since_rename), rename).alias("since")
        return struct("key", lit(since_rename).alias("by_name"), since).alias("scope")

    nominee_rows = timeline.filter(isnotnull("count"))
    request_rows = timeline.filter(isnotnull("request_id"))
    inserts = union_all(
        [
            nominee_rows.select(
                build_scope_key(True), "moment", "nominee_type", "count", "name"
            ),
            nominee_rows.select(
                build_scope_key(False), "moment", "nominee_type", "count"
            ),
        ]
    )
    after_rename = request_rows.filter(rename.isNotNull()).withColumn(
        "new_name", rename["name"]
    )
    probes = union_all(
        [
            request_rows.select(build_scope_key(True), "request_id", "moment"),
            after_rename.select(
                build_scope_key(False), "request_id", "rename.moment", "new_name"
            ),
        ]
    )
    counts = _count_prior_inserts(probes, inserts).withColumn(
        "name", coalesce("name", "new_name")
    )
    grouped = counts.groupBy("request_id", "name", "nominee_type")
    return grouped.agg(F.sum("earlier").alias("stored_rows"))


def _count_prior_inserts(probes: DataFrame, inserts: DataFrame) -> DataFrame:
    """Count the inserts preceding each probe in its scope, by name and type, as ``earlier``."""
    group_columns = ("scope", "name", "nominee_type")
    first_inserts = inserts.groupBy(*group_columns).agg(
        F.min(struct("moment")).alias("first")
    )
    matched = fan_out_join(probes, first_inserts, "scope").filter(
        col("first") < struct("moment")
    )
    timeline = union_all([inserts, matched.drop("first")]).withColumn(
        "group", struct(*group_columns)
    )
    counts = with_preceding_sum(
        timeline, "group", ["moment", "request_id"], "count", "earlier"
    )
    return counts.filter(isnotnull("request_id"))

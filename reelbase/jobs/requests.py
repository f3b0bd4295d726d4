"""Lookup jobs for the keys in ``lookup_requests``, or for a single ``key``.

If ``database`` is given, a job reads that warehouse's current state instead of the raw tables.
Each ``get_`` job also registers a SQL function of the same name in the session.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, lit

from reelbase.jobs.dashboard import read_filmography_rows, get_search_views
from reelbase.jobs.feeds import apply_feeds
from reelbase.jobs.maintenance import ALL_STEPS
from reelbase.jobs.stored import (
    derive_database,
    open_database,
    open_inputs_and_warehouse,
    ensure_database_loaded,
)
from reelbase.operators import as_of, lookups, people, routines, search
from reelbase.operators.credit_changes import REMOVE_STAR
from reelbase.operators.filters import DEFAULT_FILTERS, Filters
from reelbase.plans.joins import filter_by_keys
from reelbase.plans.rows import create_single_row_df, union_all
from reelbase.schemas import INPUT_SCHEMAS
from reelbase.sources.inputs import Inputs, cast_to_schema


def get_nomination_count(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Return the nomination count for each movie request."""
    db = open_database(spark, data_dir, database)
    routines.register_nomination_count(db)
    requests_df = _get_requests(Inputs(spark, data_dir), "movie", key).filter(
        col("kind") == "movie"
    )
    requested_films_df = requests_df.select(
        "request_id", col("lookup_key").alias("filmid")
    ).distinct()
    return lookups.add_nomination_counts(db, requested_films_df)


def get_movies_by_director(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Return all movies for the requested director ids."""
    db = open_database(spark, data_dir, database)
    routines.register_movies_by_director(db)
    keys_df = _get_requested_keys(
        Inputs(spark, data_dir), "director_id", "director_id", key
    )
    return lookups.find_movies_by_director(db, keys_df)


def get_movie_stars(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Return the cast of each requested movie."""
    db = open_database(spark, data_dir, database)
    routines.register_movie_stars(db)
    return lookups.movie_stars(
        db, _get_requested_keys(Inputs(spark, data_dir), "movie", "movie_id", key)
    )


def get_oscar_winners(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Return the winning films with the categories they won."""
    db = open_database(spark, data_dir, database)
    routines.register_oscar_winners(db)
    return lookups.oscar_winners(db)


def lookup_by_key(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Look up the requested movies and nominees, and the cast credits the change feed removes.

    If ``key`` is given, return the full movie record with all its cast credits, or the matching
    nominees.
    """
    inputs = Inputs(spark, data_dir)
    db = open_database(spark, data_dir, database)
    movie_keys_df = _get_requested_keys(inputs, "movie", "movie_id", key)
    movies_df = db["imdb_movies"]
    credit_keys_df = movie_keys_df
    if key is None:
        removals_df = inputs["credit_changes"].filter(col("action") == REMOVE_STAR)
        credit_keys_df = removals_df.select(
            "movie_id", col("person_id").alias("star_id")
        )
        movies_df = db.movies("movie_name")
    nominee_keys_df = _get_requested_keys(inputs, "nominee", "nomineeids", key)
    matches_by_table = {
        "movie_stars": filter_by_keys(db["movie_stars"], credit_keys_df),
        "nominees": filter_by_keys(
            db["nominees"].drop("nominee_type"), nominee_keys_df, repeats=True
        ),
        "imdb_movies": filter_by_keys(movies_df, movie_keys_df),
    }
    column_mapping = {
        "movie_id": "found_key",
        "nomineeids": "found_key",
        "movie_name": "name",
    }
    return union_all(
        df.select(lit(name).alias("table_name"), "*").withColumnsRenamed(column_mapping)
        for name, df in matches_by_table.items()
    )


def lookup_at_request_time(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str | None = None,
    kind: str = "movie",
    at: str = "9999-12-31",
) -> DataFrame:
    """Run a point-in-time lookup for each requested movie or nominee.

    Results reflect all changes with an event time at or before the request time, including
    late-arriving ones. Pass ``key`` and ``kind`` (movie or nominee) to look up a single key as of
    the timestamp ``at``.
    """
    inputs = Inputs(spark, data_dir)
    db = derive_database(spark, data_dir)
    requests_df = _get_requests(inputs, kind, key, at)
    return as_of.lookup_as_of(
        db, inputs["movie_changes"], inputs["award_changes"], requests_df
    )


def answer_after_maintenance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    movie_id: str | None = None,
    director_id: str | None = None,
    title: str | None = None,
) -> DataFrame:
    """Apply the pending changes, then run all requests through the four SQL functions.

    The functions stay registered and reflect the session's later commits to this warehouse. If
    ``movie_id``, ``director_id`` or ``title`` is given, only those lookups run, against the stored
    database and without applying pending changes.
    """
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    db = ensure_database_loaded(inputs, warehouse)
    if (movie_id, director_id, title) == (None, None, None):
        apply_feeds(inputs, warehouse, ALL_STEPS)
        return routines.call_all_routines(warehouse, inputs["lookup_requests"])

    keys_by_kind = {"movie": movie_id, "director_id": director_id}
    requests_df = union_all(
        _build_single_request(spark, kind, key) for kind, key in keys_by_kind.items()
    )
    result_dfs = [
        routines.call_all_routines(warehouse, requests_df).filter(isnotnull("argument"))
    ]
    if title is not None:
        matches_df = search.search_listings(
            db.movies("movie_name"), get_search_views(inputs, title)
        )
        matches_df = matches_df.select(
            lit("search_titles"), lit(title), "movie_id", "movie_name"
        )
        result_dfs.append(matches_df.toDF("routine", "argument", "item", "name"))
    return union_all(result_dfs)


def movie_detail(
    spark: SparkSession, data_dir: str, *, key: str | None = None
) -> DataFrame:
    """Return the details of the requested movies."""
    inputs = Inputs(spark, data_dir)
    keys_df = _get_requested_keys(inputs, "movie", "movie_id", key)
    return search.get_movie_details(inputs["movie_listings"], keys_df)


def movie_awards(
    spark: SparkSession, data_dir: str, *, key: str | None = None
) -> DataFrame:
    """Return the awards won by the requested movies, matched by title."""
    inputs = Inputs(spark, data_dir)
    keys_df = _get_requested_keys(inputs, "movie", "movie_id", key)
    return search.movie_awards(
        inputs["movie_listings"], inputs["award_entries"], keys_df
    )


def director_filmography(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str | None = None,
    filters: Filters = DEFAULT_FILTERS,
) -> DataFrame:
    """Return the requested directors' movies that match the filters, newest first."""
    inputs = Inputs(spark, data_dir)
    keys_df = _get_requested_keys(inputs, "director", "director", key)
    return people.build_director_filmographies(
        read_filmography_rows(inputs, filters, "director"), keys_df
    )


def actor_filmography(
    spark: SparkSession,
    data_dir: str,
    *,
    key: str | None = None,
    filters: Filters = DEFAULT_FILTERS,
) -> DataFrame:
    """Return the requested actors' movies that match the filters, newest first."""
    inputs = Inputs(spark, data_dir)
    keys_df = _get_requested_keys(inputs, "actor", "actor", key)
    return people.build_actor_filmographies(
        read_filmography_rows(inputs, filters, "star"), keys_df
    )


def run_sql(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None, *, query: str
) -> DataFrame:
    """Run a SQL query with access to the twelve stored tables and the four ``get_`` functions."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    ensure_database_loaded(inputs, warehouse)
    return routines.run_sql(warehouse, query)


def _get_requests(
    inputs: Inputs, kind: str, key: str | None, at: str | None = None
) -> DataFrame:
    return (
        inputs["lookup_requests"]
        if key is None
        else _build_single_request(inputs.spark, kind, key, at)
    )


def _build_single_request(
    spark: SparkSession, kind: str, key: str | None, at: str | None = None
) -> DataFrame:
    request_df = create_single_row_df(
        spark, request_id=0, requested_at=at, kind=kind, lookup_key=key
    )
    return cast_to_schema(request_df, INPUT_SCHEMAS["lookup_requests"])


def _get_requested_keys(
    inputs: Inputs, kind: str, name: str, key: str | None
) -> DataFrame:
    return lookups.get_requested_keys(_get_requests(inputs, kind, key), kind, name)

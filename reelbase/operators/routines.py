"""Expose the database's tables and lookups to Spark SQL.

The functions have SQL bodies, so Spark inlines them and rewrites per-row calls as joins::

    SELECT filmid, get_nomination_count(filmid) FROM films
    SELECT * FROM get_movies_by_director('d1')
    SELECT * FROM imdb_movies m, LATERAL get_movie_stars(m.movie_id)
    SELECT DISTINCT * FROM get_oscar_winners()

All views and functions are session-scoped, and registering them again replaces them.
"""

import threading
from contextvars import Context

from pyspark.sql import DataFrame

from reelbase.operators import lookups
from reelbase.operators.database import Database
from reelbase.plans.joins import lookup
from reelbase.schemas import TABLES
from reelbase.storage.warehouse import Warehouse

_ALL_CALLS_SQL = """
WITH asked AS (
    SELECT DISTINCT kind, lookup_key AS argument FROM {requests} WHERE lookup_key IS NOT NULL
)
SELECT 'get_nomination_count' AS routine, argument, NULL AS item, NULL AS name,
       get_nomination_count(argument) AS total
FROM asked WHERE kind = 'movie'
UNION ALL
SELECT 'get_movie_stars', argument, star_id, star_name, NULL
FROM asked, LATERAL get_movie_stars(argument) WHERE kind = 'movie'
UNION ALL
SELECT 'get_movies_by_director', argument, movie_id, movie_name, NULL
FROM asked, LATERAL get_movies_by_director(argument) WHERE kind = 'director_id'
UNION ALL
SELECT 'get_oscar_winners', NULL, category, film, count(*)
FROM get_oscar_winners() GROUP BY category, film
"""

# Prevents another thread from replacing a view between its creation and the query that uses it.
_temp_view_lock = threading.RLock()


def run_sql(warehouse: Warehouse, query: str, **tables: DataFrame) -> DataFrame:
    """Run a SQL query against a warehouse, leaving its tables and functions registered.

    They are re-registered whenever this session commits a change to one of the tables.
    """
    with _temp_view_lock:
        _refresh_on_commit(warehouse, list(TABLES))
        warehouse.watch(_refresh_on_commit)
        return warehouse.spark.sql(query, **tables)


def call_all_routines(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Call the four SQL functions with each applicable distinct key in ``requests``."""
    return run_sql(warehouse, _ALL_CALLS_SQL, requests=requests)


def register_view(name: str, df: DataFrame, *, cache: bool = False) -> DataFrame:
    """Register ``df`` as the temp view ``name``, optionally caching it for all readers."""
    spark = df.sparkSession
    df.createOrReplaceTempView(name)
    if cache:
        spark.catalog.cacheTable(name)
    return spark.table(name)


def register_database(db: Database) -> None:
    """Register the twelve tables as temp views, along with all four SQL functions."""
    for name in TABLES:
        register_view(name, db[name])
    register_nomination_count(db)
    register_movies_by_director(db)
    register_movie_stars(db)
    register_oscar_winners(db)


def register_nomination_count(db: Database) -> None:
    """Register ``get_nomination_count(film id)``, which returns 0 for a null or unknown id."""
    _create_sql_function(
        "get_nomination_count",
        "(wanted STRING) RETURNS INT",
        "(SELECT CAST(coalesce(sum(count), 0) AS INT) FROM {rows} WHERE filmid = wanted)",
        db.nominations("filmid").groupBy("filmid").count(),
    )


def register_movies_by_director(db: Database) -> None:
    """Register the table function ``get_movies_by_director(director id)``."""
    _create_sql_function(
        "get_movies_by_director",
        "(wanted STRING) RETURNS TABLE (movie_id STRING, movie_name STRING)",
        "SELECT movie_id, movie_name FROM {rows} WHERE director_id = wanted",
        lookup(db["movie_directors"], db.movies("movie_name"), "movie_id"),
    )


def register_movie_stars(db: Database) -> None:
    """Register the table function ``get_movie_stars(movie id)``."""
    _create_sql_function(
        "get_movie_stars",
        "(wanted STRING) RETURNS TABLE (star_id STRING, star_name STRING)",
        "SELECT star_id, star FROM {rows} WHERE movie_id = wanted",
        lookup(db["movie_stars"], db["stars"], "star_id"),
    )


def register_oscar_winners(db: Database) -> None:
    """Define the table function ``get_oscar_winners()``, which keeps repeated pairs."""
    _create_sql_function(
        "get_oscar_winners",
        "() RETURNS TABLE (film STRING, category STRING)",
        "SELECT film, category FROM {rows}",
        lookups.oscar_winners(db, repeats=True),
    )


def _refresh_on_commit(warehouse: Warehouse, changed: list[str]) -> None:
    if TABLES.keys() & changed:
        # Use an empty context, as the definitions outlive the committing job's scratch scope.
        Context().run(register_database, Database(warehouse))


def _create_sql_function(name: str, signature: str, body: str, df: DataFrame) -> None:
    view_name = f"{name}_rows"
    create_clause = f"CREATE OR REPLACE TEMPORARY FUNCTION {name}{signature}"
    with _temp_view_lock:
        df.createOrReplaceTempView(view_name)
        df.sparkSession.sql(f"{create_clause} RETURN {body.format(rows=view_name)}")

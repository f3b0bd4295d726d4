"""Batch lookups by key.

Keys must match exactly. Null or unknown keys return no rows, and duplicate keys are ignored.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from reelbase.operators.database import Database
from reelbase.plans.joins import fan_out_join, lookup, filter_by_keys


def get_requested_keys(requests: DataFrame, kind: str, key_col: str) -> DataFrame:
    """Return the lookup keys of the given request kind in a column named ``key_col``."""
    return requests.filter(col("kind") == kind).select(col("lookup_key").alias(key_col))


def add_nomination_counts(db: Database, films: DataFrame) -> DataFrame:
    """Add the actual nomination count for each ``filmid`` to ``films``, defaulting to 0."""
    counts = db.nominations("filmid").groupBy("filmid").agg(count("*").alias("_count"))
    nomination_count = coalesce("_count", lit(0)).cast("int").alias("nomination_count")
    return lookup(films, counts, "filmid", "left").select(
        *films.columns, nomination_count
    )


def find_movies_by_director(db: Database, director_ids: DataFrame) -> DataFrame:
    """Return the id and name of every movie credited to each requested ``director_id``."""
    credits = filter_by_keys(db["movie_directors"], director_ids.select("director_id"))
    joined = lookup(credits, db.movies("movie_name"), "movie_id")
    return joined.select("director_id", "movie_id", "movie_name")


def movie_stars(db: Database, movie_ids: DataFrame) -> DataFrame:
    """Return the star ids and names for each requested ``movie_id``."""
    credits = filter_by_keys(db["movie_stars"], movie_ids.select("movie_id"))
    joined = lookup(credits, db["stars"], "star_id")
    return joined.select("movie_id", "star_id", col("star").alias("star_name"))


def oscar_winners(db: Database, *, repeats: bool = False) -> DataFrame:
    """Return distinct winning films and categories; ``repeats`` keeps each win per film row."""
    films = db["films"].select("filmid", "film")
    wins = (
        db.nominations("filmid", "category", "winner").filter("winner").drop("winner")
    )
    if repeats:
        return fan_out_join(films, wins, "filmid").drop("filmid")
    return (
        fan_out_join(films.distinct(), wins.distinct(), "filmid")
        .drop("filmid")
        .distinct()
    )

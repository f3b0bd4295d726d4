"""Summaries, rankings and filmographies for the directors and actors pages.

Directors are keyed by the full ``director`` string, so "A, B" is one director. Actors are keyed by
their name in the ``star`` list, so actors with the same name are merged. Every win of a title
counts for its whole cast.
Summaries take the weighted rows of :func:`reelbase.operators.linking.link_by_title`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count_distinct,
    desc,
    desc_nulls_last,
)

from reelbase.functions.lists import explode_items
from reelbase.operators.overview import weighted_measures
from reelbase.plans.joins import filter_by_keys
from reelbase.plans.ordering import sorted_by

TOP_PEOPLE = 10
MIN_MOVIES_TO_RANK = 2

# The listing columns that the summaries and the filmographies use.
DIRECTOR_COLUMNS = ("director", "movie_id", "rating", "votes")
ACTOR_COLUMNS = ("star", "movie_id", "rating", "votes")
FILM_COLUMNS = ("movie_name", "year", "rating")


def director_summary(linked: DataFrame) -> DataFrame:
    """Aggregate distinct movies, mean rating, votes and wins per director, including null."""
    return _summarize_by_person(linked, "director")


def summarize_actors(linked: DataFrame) -> DataFrame:
    """Aggregate distinct movies, mean rating, votes and wins per actor."""
    return _summarize_by_person(
        _explode_actors(linked, ["movie_id", "rating", "votes", "winner", "weight"]),
        "actor",
    )


def sort_by_rating(summary: DataFrame) -> DataFrame:
    """Sort a summary by descending mean rating, nulls last, as on the directors page."""
    return sorted_by(summary, desc_nulls_last("avg_rating"))


def top_rated_directors(
    summary: DataFrame, min_movies: int = MIN_MOVIES_TO_RANK, top_n: int = TOP_PEOPLE
) -> DataFrame:
    """Return the top directors by rounded mean rating among those with at least ``min_movies``."""
    eligible = summary.filter(col("movies") >= min_movies)
    ratings = eligible.select(
        "director", "avg_rating", col("movies").alias("total_movies")
    )
    return ratings.orderBy(
        desc_nulls_last("avg_rating"), asc_nulls_last("director")
    ).limit(top_n)


def top_actors_by_wins(summary: DataFrame, top_n: int = TOP_PEOPLE) -> DataFrame:
    """Return the ``top_n`` actors whose titles have the most wins."""
    actor_wins = summary.select(
        "actor", col("movies").alias("total_movies"), "oscar_wins"
    )
    return actor_wins.orderBy(desc("oscar_wins"), "actor").limit(top_n)


def build_director_filmographies(
    df: DataFrame, directors: DataFrame | None = None
) -> DataFrame:
    """Return the distinct movies of each given ``director`` (default: all), newest first."""
    return _build_filmographies(df, "director", directors)


def build_actor_filmographies(
    df: DataFrame, actors: DataFrame | None = None
) -> DataFrame:
    """Return the distinct movies of each given ``actor`` (default: all), newest first."""
    return _build_filmographies(_explode_actors(df, FILM_COLUMNS), "actor", actors)


def _explode_actors(df: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    return explode_items(df, "star", keep_cols, keep_empty=True).withColumnRenamed(
        "star", "actor"
    )


def _summarize_by_person(linked: DataFrame, person_col: str) -> DataFrame:
    movie_count = count_distinct("movie_id").alias("movies")
    return linked.groupBy(person_col).agg(movie_count, *weighted_measures())


def _build_filmographies(
    df: DataFrame, person_col: str, people: DataFrame | None
) -> DataFrame:
    films = df.select(person_col, *FILM_COLUMNS)
    if people is not None:
        films = filter_by_keys(films, people.select(person_col))
    return sorted_by(
        films.distinct(), asc_nulls_last(person_col), desc_nulls_last("year")
    )

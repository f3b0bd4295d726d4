"""Feature engineering for the movie rating and award win probability models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    lit,
    log1p,
    regexp_extract,
    replace,
    when,
)

from reelbase.operators.normalise import build_movies, explode_list_column
from reelbase.operators.regression import ModelSpec
from reelbase.plans.joins import lookup
from reelbase.plans.rows import union_all
from reelbase.sources.scratch import materialise

MOVIE_RATING = ModelSpec(
    name="movie_rating",
    features=("log_votes", "log_minutes"),
    traits=("genre", "director_id"),
    logistic=False,
    prior_rows=2,
    default_target=5.5,
)
AWARD_WIN = ModelSpec(
    name="award_win",
    features=(
        "rating",
        "log_votes",
        "log_film_entries",
        "even_chance",
        "lead_over_rivals",
    ),
    traits=("canonicalcategory",),
    logistic=True,
    prior_rows=50,
    default_target=0.5,
)

_CATEGORICAL_FEATURE_COLUMNS = ("id", "trait", "value")


def build_movie_features(listings: DataFrame) -> DataFrame:
    """Build a ``MOVIE_RATING`` feature row per movie, with its ``rating`` and earliest ``year``."""
    movies = build_movies(listings, ("movie_id", "runtime", "rating", "votes"))
    years = listings.groupBy("movie_id").agg(F.min("year").alias("year"))
    minutes = regexp_extract(replace("runtime", lit(",")), "[0-9]+", 0).try_cast("int")
    return movies.join(years, "movie_id").select(
        col("movie_id").alias("id"),
        "year",
        "rating",
        col("rating").cast("double").alias("target"),
        _safe_log1p(col("votes")).alias("log_votes"),
        _safe_log1p(minutes).alias("log_minutes"),
    )


def build_movie_categorical_features(listings: DataFrame) -> DataFrame:
    """Return each movie's distinct genres and director ids in long format."""
    return union_all(
        explode_list_column(listings, feature)
        .select("movie_id", lit(feature), feature)
        .toDF(*_CATEGORICAL_FEATURE_COLUMNS)
        for feature in MOVIE_RATING.traits
    ).distinct()


def build_entry_features(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Build ``AWARD_WIN`` features per entry with a listed movie and a four-digit ``award_year``.

    The features describe the movie and its competitors in the category. None uses award outcomes.
    """
    movies = build_movies(listings, ("movie_id", "rating", "votes"))
    movies = movies.withColumnRenamed("movie_id", "filmid").join(
        entries.groupBy("filmid").agg(count("*").alias("film_entries")), "filmid"
    )
    projected = entries.select(
        "nomid", "ceremony", "year", "canonicalcategory", "filmid", "winner"
    )
    enriched = materialise(lookup(projected, movies, "filmid", "left"))
    category_stats = enriched.groupBy("ceremony", "canonicalcategory").agg(
        count("*").alias("rivals"), avg("rating").alias("rivals_rating")
    )
    award_year = regexp_extract("year", r"\A[0-9]{4}", 0).try_cast("int")
    valid_entries = enriched.filter(isnotnull("film_entries") & award_year.isNotNull())
    won = col("winner").eqNullSafe(True)
    return lookup(
        valid_entries, category_stats, ["ceremony", "canonicalcategory"], "left"
    ).select(
        col("nomid").alias("id"),
        award_year.alias("award_year"),
        won.alias("won"),
        won.cast("double").alias("target"),
        "canonicalcategory",
        "rating",
        _safe_log1p(col("votes")).alias("log_votes"),
        _safe_log1p(col("film_entries")).alias("log_film_entries"),
        (1 / col("rivals")).alias("even_chance"),
        (col("rating") - col("rivals_rating")).alias("lead_over_rivals"),
    )


def build_entry_categorical_features(df: DataFrame) -> DataFrame:
    """Return the non-null category of each :func:`build_entry_features` row in long format."""
    (feature,) = AWARD_WIN.traits
    return (
        df.select("id", lit(feature), feature)
        .toDF(*_CATEGORICAL_FEATURE_COLUMNS)
        .dropna()
    )


def _safe_log1p(value: Column) -> Column:
    return when(value >= 0, log1p(value))

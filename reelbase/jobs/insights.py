"""Movie profiles, career summaries and rollups over the full catalogue."""

from pyspark.sql import DataFrame, SparkSession

from reelbase.jobs.stored import derive_database
from reelbase.operators import insights, partners
from reelbase.sources.inputs import Inputs


def movie_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per movie with its directors, cast, genres, nominations and wins."""
    return insights.build_movie_profiles(derive_database(spark, data_dir))


def person_award_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each person's own nominations and wins, and the awards of their movies."""
    return insights.build_person_award_summary(derive_database(spark, data_dir))


def director_star_partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return director-star pairs that share at least two movies."""
    return partners.director_star_partnerships(derive_database(spark, data_dir))


def genre_year_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count titles and winning titles by genre and release year, with subtotals."""
    inputs = Inputs(spark, data_dir)
    return insights.build_genre_year_rollup(
        inputs["movie_listings"], inputs["award_entries"]
    )


def approx_genre_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts of movies and stars by genre and decade."""
    return insights.approx_genre_reach(Inputs(spark, data_dir)["movie_listings"])


def approx_vote_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate vote count quantiles for winning, nominated and other movies."""
    inputs = Inputs(spark, data_dir)
    return insights.approx_vote_quantiles(
        inputs["movie_listings"], inputs["award_entries"]
    )

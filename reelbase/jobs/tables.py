"""Builders for the twelve normalised tables, each computed independently from the raw tables."""

from pyspark.sql import DataFrame, SparkSession

from reelbase.jobs.stored import derive_database
from reelbase.operators.constraints import require_keys
from reelbase.operators.normalise import CATEGORY_NAMES


def build_ceremonies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ceremony, year and class of every award entry, including duplicates."""
    return derive_database(spark, data_dir)["ceremonies"]


def build_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one film row for every award entry that has a film id."""
    return derive_database(spark, data_dir)["films"]


def build_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs of announced and canonical category names with their surrogate keys."""
    return derive_database(spark, data_dir)["categories"]


def build_nominees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nominees, each classified as a film or a person."""
    return derive_database(spark, data_dir)["nominees"]


def build_nominations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nominations with their validated category id and its category names."""
    db = derive_database(spark, data_dir)
    require_keys({name: db[name] for name in ("categories", "nominations")})
    return db.nominations(
        "nomid",
        "ceremony",
        "category_id",
        *CATEGORY_NAMES,
        "nomineeids",
        "filmid",
        "winner"
    )


def build_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one name per director id."""
    return derive_database(spark, data_dir)["directors"]


def build_movie_directors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table between movies and directors."""
    return derive_database(spark, data_dir)["movie_directors"]


def build_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one name per star id."""
    return derive_database(spark, data_dir)["stars"]


def build_movie_stars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table between movies and stars."""
    return derive_database(spark, data_dir)["movie_stars"]


def build_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the catalogue's genres with their surrogate keys."""
    return derive_database(spark, data_dir)["genres"]


def build_movie_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bridge table between movies and genres, including the genre name."""
    return derive_database(spark, data_dir).tags("genre_id", "genre")


def build_imdb_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings deduplicated by movie id, keeping the full row with the most votes."""
    return derive_database(spark, data_dir)["imdb_movies"]

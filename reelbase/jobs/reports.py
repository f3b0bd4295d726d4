"""Report jobs for the normalised database.

Reports are computed directly from the raw tables by default. If ``database`` is given, they read
the current state of that warehouse, including all applied changes.
"""

from pyspark.sql import DataFrame, SparkSession

from reelbase.jobs.stored import open_database
from reelbase.operators import reports
from reelbase.operators.routines import register_view


def film_ratings(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Return each nominated film with its catalogue rating."""
    return reports.film_ratings(open_database(spark, data_dir, database))


def ceremony_nominations(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Return each ceremony row joined to all nominations for that ceremony."""
    return reports.ceremony_nominations(open_database(spark, data_dir, database))


def category_nominations(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Return each award category with its nominations, if any."""
    return reports.category_nominations(open_database(spark, data_dir, database))


def nominee_nominations(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Return each nominee row joined to all nominations with the same nominee ids."""
    return reports.nominee_nominations(open_database(spark, data_dir, database))


def film_nomination_details(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Return each film with its nominations and their categories, if any."""
    return reports.film_nomination_details(open_database(spark, data_dir, database))


def film_nominations(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Return the categories each film was nominated in and whether it won."""
    return reports.film_nominations(open_database(spark, data_dir, database))


def nominations_per_film(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Count total (once per matching film row) and distinct nominations per title."""
    return reports.nominations_per_film(open_database(spark, data_dir, database))


def wins_per_ceremony_year(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Count total (once per matching ceremony row) and distinct wins per award year."""
    return reports.wins_per_ceremony_year(open_database(spark, data_dir, database))


def category_counts(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Return the award categories ordered by nomination count."""
    return reports.category_counts(open_database(spark, data_dir, database))


def top_rated_nominated(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Return all nominated movies in the catalogue, ordered by rating."""
    return reports.top_rated_nominated(open_database(spark, data_dir, database))


def movie_director_credits(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Return director credits ordered by movie.

    Also registers the same rows, ordered by director, as the SQL view ``director_movie_credits``.
    """
    db = open_database(spark, data_dir, database)
    register_view("director_movie_credits", reports.director_movie_credits(db))
    return reports.movie_director_credits(db)


def director_movie_credits(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Return director credits ordered by director."""
    return reports.director_movie_credits(open_database(spark, data_dir, database))


def movies_with_directors(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Return the movie and director names for each credit, without ids."""
    return reports.movies_with_directors(open_database(spark, data_dir, database))


def movie_star_credits(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Return cast credits ordered by movie.

    Also registers the same rows, ordered by star, as the SQL view ``star_movie_credits``.
    """
    db = open_database(spark, data_dir, database)
    register_view("star_movie_credits", reports.star_movie_credits(db))
    return reports.movie_star_credits(db)


def star_movie_credits(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Return cast credits ordered by star."""
    return reports.star_movie_credits(open_database(spark, data_dir, database))


def movie_genre_tags(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Return movies with their genres, ordered by movie.

    Also registers the same rows, ordered by genre, as the SQL view ``genre_movie_tags``.
    """
    db = open_database(spark, data_dir, database)
    register_view("genre_movie_tags", reports.genre_movie_tags(db))
    return reports.movie_genre_tags(db)


def genre_movie_tags(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Return movies with their genres, ordered by genre."""
    return reports.genre_movie_tags(open_database(spark, data_dir, database))


def multi_director_movies(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Return the titles with more than one director credit."""
    return reports.multi_director_movies(open_database(spark, data_dir, database))


def stars_in_winning_films(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Return the names of stars in award-winning films."""
    return reports.stars_in_winning_films(open_database(spark, data_dir, database))


def above_average_movies(
    spark: SparkSession, data_dir: str, *, database: str | None = None
) -> DataFrame:
    """Return the movies rated above the catalogue's mean rating."""
    return reports.above_average_movies(open_database(spark, data_dir, database))

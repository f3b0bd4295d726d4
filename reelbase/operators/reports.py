"""Reports over the normalised database, where films and awards are linked by id."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    desc,
    desc_nulls_first,
    isnotnull,
    lit,
    struct,
)

from reelbase.functions.numbers import to_tenths
from reelbase.operators.database import Database, Join
from reelbase.plans.blocks import Blocks
from reelbase.plans.joins import fan_out_join, join_distinct, lookup, salted_lookup
from reelbase.plans.ordering import sorted_by, sorted_distinct, sort_and_expand_runs
from reelbase.plans.rows import split_into_runs, union_all

# Duplicate ceremony rows are run-length encoded for the join and sort, up to this many per run.
MAX_CEREMONY_RUN_LENGTH = 256


def film_ratings(db: Database) -> DataFrame:
    """Return every film row with its movie's rating, or null if the catalogue has none."""
    ratings = db.movies("rating").withColumnRenamed("movie_id", "filmid")
    return salted_lookup(db["films"].drop("year"), ratings, "filmid", "left").drop(
        "filmid"
    )


def ceremony_nominations(db: Database) -> DataFrame:
    """Join each ceremony row to all nominations of that ceremony, sorted by ceremony.

    A ceremony has one row per entry, so ``class`` may differ from that of the joined nomination.
    """
    nominations = db.nominations("ceremony", "nomid", "winner")
    ceremonies = db["ceremonies"]
    runs = split_into_runs(
        ceremonies.groupBy(*ceremonies.columns).count(),
        "count",
        MAX_CEREMONY_RUN_LENGTH,
    )
    joined = fan_out_join(runs, nominations, "ceremony", "left")
    return sort_and_expand_runs(joined, "count", asc_nulls_last("ceremony"), "nomid")


def category_nominations(db: Database) -> DataFrame:
    """Return every category with its nominations. A category with none appears once."""
    # An outer join from categories could not split a skewed category, so union two parts instead.
    nominations = db.nominations("category", "canonicalcategory", "nomid", "winner")
    return union_all([nominations, db.unused_categories()])


def nominee_nominations(db: Database) -> DataFrame:
    """Left join nominee rows to nominations on the full ``nomineeids`` string."""
    nominations = db.nominations("nomineeids", "nomid", "winner")
    return fan_out_join(db["nominees"], nominations, "nomineeids", "left").drop(
        "nomineeids"
    )


def film_nomination_details(db: Database) -> DataFrame:
    """Join each title variant of a film to its nominations by id, keeping films that have none."""
    nominations = db.nominations("filmid", "category", "nomid", "winner")
    joined = join_distinct(
        db["films"], nominations, "filmid", "left", plan=db.film_grids
    )
    return sorted_distinct(joined.drop("filmid"), asc_nulls_last("film"))


def film_nominations(db: Database) -> DataFrame:
    """Return each nominated film's distinct categories and outcomes, by film and category."""
    outcomes = db.nominations("filmid", "category", "winner")
    joined = join_distinct(db["films"], outcomes, "filmid", plan=db.film_grids).drop(
        "filmid"
    )
    return sorted_distinct(joined, asc_nulls_last("film"), asc_nulls_last("category"))


def nominations_per_film(db: Database) -> DataFrame:
    """Count nominations per title, in descending order.

    ``total_nominations`` counts each nomination once per film row, so a film with three
    nominations has 9. ``distinct_nominations`` counts it once. Both are computed from per-key
    counts of the two tables, which avoids the many-to-many join.
    """
    return sorted_by(count_film_nominations(db), desc("total_nominations"))


def count_film_nominations(db: Database) -> DataFrame:
    """Return the rows of :func:`nominations_per_film`, unsorted."""

    def join_counts(db_part: Database, join: Join) -> DataFrame:
        title_counts = (
            db_part["films"]
            .groupBy("filmid", "film")
            .agg(count("*").alias("film_rows"))
        )
        nomination_counts = (
            db_part.nominations("filmid")
            .groupBy("filmid")
            .agg(count("*").alias("nominations"))
        )
        return join(title_counts, nomination_counts, "filmid", "left").fillna(
            {"nominations": 0}
        )

    by_title = db.per_movie(join_counts).groupBy("film")
    return by_title.agg(
        F.sum(col("film_rows") * col("nominations")).alias("total_nominations"),
        F.sum("nominations").alias("distinct_nominations"),
    )


def wins_per_ceremony_year(db: Database) -> DataFrame:
    """Count wins per award year, in descending order.

    ``wins`` counts each win once per row of its ceremony, and ``distinct_wins`` counts it once.
    """
    years = (
        db["ceremonies"]
        .groupBy("ceremony", "year")
        .agg(count("*").alias("ceremony_rows"))
    )
    winners = db.nominations("ceremony", "winner").filter("winner")
    win_counts = winners.groupBy("ceremony").agg(count("*").alias("won"))
    totals = (
        lookup(years, win_counts, "ceremony")
        .groupBy("year")
        .agg(
            F.sum(col("ceremony_rows") * col("won")).alias("wins"),
            F.sum("won").alias("distinct_wins"),
        )
    )
    return sorted_by(totals, desc("wins"))


def category_counts(db: Database) -> DataFrame:
    """Count nominations per announced category name, in descending order."""
    by_name = db.nominations("category").groupBy("category")
    counts = by_name.agg(count("*").alias("nomination_count"))
    return sorted_by(counts, desc("nomination_count"))


def top_rated_nominated(db: Database) -> DataFrame:
    """Return the distinct names and ratings of movies in ``films``: unrated, then highest first."""
    nominated_ids = db["films"].select(col("filmid").alias("movie_id")).distinct()
    candidates = db.narrowed(db.movies("movie_name", "rating"), nominated_ids)
    movies = candidates.join(nominated_ids, "movie_id", "left_semi")
    return sorted_by(movies.drop("movie_id").distinct(), desc_nulls_first("rating"))


def join_credit_names(
    db: Database, role: str, block_plan: Blocks | None = None
) -> DataFrame:
    """Inner join director or star credits to the movie and person names."""
    columns = "movie_id", "movie_name", f"{role}_id", role
    if block_plan:
        # Join titles last, so a movie's credits are adjacent and its title compresses well.
        with_names = block_plan.lookup(db.credits(role), db.people(role), f"{role}_id")
        return block_plan.lookup(
            with_names, db.movies("movie_name"), "movie_id"
        ).select(*columns)
    with_titles = db.per_movie(
        lambda db_part, join: join(
            db_part.credits(role), db_part.movies("movie_name"), "movie_id", "inner"
        )
    )
    return db.with_names(with_titles, role).select(*columns)


def join_movie_genre_names(db: Database, block_plan: Blocks | None = None) -> DataFrame:
    """Join each movie-genre link to the movie and genre names."""
    join = block_plan.lookup if block_plan else lookup
    with_titles = join(
        db.tags("genre_id", "genre"), db.movies("movie_name"), "movie_id"
    )
    return with_titles.select("movie_id", "movie_name", "genre_id", "genre")


def movie_director_credits(db: Database) -> DataFrame:
    """Return director credits sorted by movie name."""
    block_plan = db.blocks("movie_directors")
    return _sort_by_movie_name(
        db, join_credit_names(db, "director", block_plan), block_plan
    )


def director_movie_credits(db: Database) -> DataFrame:
    """Return director credits sorted by director name."""
    return sorted_by(join_credit_names(db, "director"), asc_nulls_last("director"))


def movie_star_credits(db: Database) -> DataFrame:
    """Return star credits sorted by movie name."""
    block_plan = db.blocks("movie_stars")
    return _sort_by_movie_name(
        db, join_credit_names(db, "star", block_plan), block_plan
    )


def star_movie_credits(db: Database) -> DataFrame:
    """Return star credits sorted by star name."""
    return sorted_by(join_credit_names(db, "star"), asc_nulls_last("star"))


def movie_genre_tags(db: Database) -> DataFrame:
    """Return movies with their genres, sorted by movie name."""
    block_plan = db.blocks("movie_genres")
    return _sort_by_movie_name(db, join_movie_genre_names(db, block_plan), block_plan)


def genre_movie_tags(db: Database) -> DataFrame:
    """Return movies with their genres, sorted by genre."""
    return sorted_by(join_movie_genre_names(db), asc_nulls_last("genre"))


def movies_with_directors(db: Database) -> DataFrame:
    """Return movie and director names per credit, sorted by movie name and keeping duplicates."""
    return movie_director_credits(db).select("movie_name", "director")


def multi_director_movies(db: Database) -> DataFrame:
    """Return titles with multiple director credits. Movies that share a title count together."""
    credit_counts = db["movie_directors"].groupBy("movie_id").count()
    by_title = (
        db.movies("movie_name").join(credit_counts, "movie_id").groupBy("movie_name")
    )
    return by_title.agg(F.sum("count").alias("director_count")).filter(
        col("director_count") > 1
    )


def stars_in_winning_films(db: Database) -> DataFrame:
    """Return the distinct names of stars credited in a film that won in any category."""
    credits = db.per_movie(
        lambda db_part, join: join(
            db_part["movie_stars"], db_part.winning_movies(), "movie_id", "left_semi"
        )
    )
    star_ids = db.computed_once(credits.select("star_id").distinct())
    stars = db.narrowed(db["stars"], star_ids).join(star_ids, "star_id", "left_semi")
    return stars.select("star").distinct()


def above_average_movies(db: Database) -> DataFrame:
    """Return movies rated strictly above the exact mean of all rated movies, highest first."""
    movies = db.movies("movie_name", "rating").filter(isnotnull("rating"))
    rating = to_tenths(col("rating"))
    totals = movies.select(
        struct(F.sum(rating).alias("sum"), count("*").alias("n"))
    ).scalar()
    above_average = movies.filter(rating * totals["n"] > totals["sum"])
    return sorted_by(above_average, desc("rating")).drop("movie_id")


def union_expensive_reports(db: Database) -> DataFrame:
    """Union the three reports that gain most from keyed copies, unsorted, tagged in ``report``."""
    reports = {
        "nominations_per_film": count_film_nominations(db).select(
            col("film").alias("name"), col("total_nominations").alias("total")
        ),
        "movies_with_directors": join_credit_names(db, "director").select(
            col("movie_name").alias("name"), "director"
        ),
        "stars_in_winning_films": stars_in_winning_films(db).toDF("name"),
    }
    tagged = union_all(
        df.withColumn("report", lit(name)) for name, df in reports.items()
    )
    return tagged.select("report", "name", "director", "total")


def _sort_by_movie_name(
    db: Database, links: DataFrame, block_plan: Blocks | None
) -> DataFrame:
    if not block_plan:
        return sorted_by(links, asc_nulls_last("movie_name"))
    sampled = db.movies("movie_name").join(broadcast(block_plan.sample), "movie_id")
    return block_plan.sort(
        links, sampled.select("movie_name", *block_plan.sample.columns)
    )


PUBLISHED_REPORTS: dict[str, Callable[[Database], DataFrame]] = {
    report.__name__: report
    for report in (
        film_ratings,
        ceremony_nominations,
        category_nominations,
        nominee_nominations,
        film_nomination_details,
        movie_director_credits,
        movie_star_credits,
        movie_genre_tags,
        film_nominations,
        nominations_per_film,
        wins_per_ceremony_year,
        top_rated_nominated,
        multi_director_movies,
        stars_in_winning_films,
        above_average_movies,
        category_counts,
    )
}
"""The reports that are published together."""

SOURCE_TABLES = {
    "film_ratings": ("films", "imdb_movies"),
    "ceremony_nominations": ("ceremonies", "nominations"),
    "category_nominations": ("categories", "nominations"),
    "nominee_nominations": ("nominees", "nominations"),
    "film_nomination_details": ("films", "nominations", "categories"),
    "movie_director_credits": ("imdb_movies", "movie_directors", "directors"),
    "movie_star_credits": ("imdb_movies", "movie_stars", "stars"),
    "movie_genre_tags": ("imdb_movies", "movie_genres", "genres"),
    "film_nominations": ("films", "nominations", "categories"),
    "nominations_per_film": ("films", "nominations"),
    "wins_per_ceremony_year": ("ceremonies", "nominations"),
    "top_rated_nominated": ("films", "imdb_movies"),
    "multi_director_movies": ("imdb_movies", "movie_directors"),
    "stars_in_winning_films": ("nominations", "movie_stars", "stars"),
    "above_average_movies": ("imdb_movies",),
    "category_counts": ("categories", "nominations"),
}
"""The source tables of each published report. A report becomes stale when any of them changes."""

SORT_COLUMNS = {
    "ceremony_nominations": "ceremony",
    "film_nomination_details": "film",
    "movie_director_credits": "movie_name",
    "movie_star_credits": "movie_name",
    "movie_genre_tags": "movie_name",
    "film_nominations": "film",
    "top_rated_nominated": "rating",
    "above_average_movies": "rating",
}
"""The leading sort column of each large sorted report."""

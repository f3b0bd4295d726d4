"""Transform raw listings and award entries into the twelve tables of the normalised database.

``ceremonies``, ``films`` and ``nominees`` keep one row per award entry and are not deduplicated,
so joining them back to the nominations fans out rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, coalesce, col, isnotnull, lit, when

from reelbase.functions.lists import explode_items, explode_people
from reelbase.plans.joins import lookup
from reelbase.plans.ordering import with_row_number
from reelbase.plans.rows import first_per_key
from reelbase.schemas import MOVIE_COLUMNS, TABLES

ROLES = ("director", "star")
CATEGORY_NAMES = ("category", "canonicalcategory")

# Deduplication keeps each movie's listing with the most votes. The other columns are tie-breakers.
LISTING_PREFERENCE = (
    "votes",
    "movie_name",
    "certificate",
    "runtime",
    "rating",
    "gross_in_dollars",
)


def is_nomination() -> Column:
    """Check that an award entry has both category names, which form the category join key."""
    return isnotnull("category") & isnotnull("canonicalcategory")


def build_ceremonies(entries: DataFrame) -> DataFrame:
    """Select the ceremony, year and class of every entry."""
    return entries.select("ceremony", "year", "class")


def build_films(entries: DataFrame) -> DataFrame:
    """Select the film id, title and award year of every entry that has a film id."""
    return entries.filter(isnotnull("filmid")).select("filmid", "film", "year")


def build_categories(entries: DataFrame) -> DataFrame:
    """Assign ids from 1 to the distinct pairs of announced and canonical name, including nulls."""
    return _assign_surrogate_ids(
        entries.select(*CATEGORY_NAMES).distinct(), "category_id"
    )


def build_nominees(entries: DataFrame) -> DataFrame:
    """Return nominees that have ids, typed FILM if the name equals the film title, else PERSON."""
    nominee_type = when(col("name") == col("film"), "FILM").otherwise("PERSON")
    entries_with_ids = entries.filter(isnotnull("nomineeids"))
    return entries_with_ids.select(
        "nomineeids", "name", nominee_type.alias("nominee_type")
    )


def build_nominations(entries: DataFrame, categories: DataFrame) -> DataFrame:
    """Replace each entry's category names with the category id, dropping unmatched entries."""
    return lookup(entries, categories, CATEGORY_NAMES).select(
        *TABLES["nominations"].names
    )


def build_people(listings: DataFrame, role: str) -> DataFrame:
    """Return one row per director or star id that has a name, keeping the name that sorts first."""
    people = explode_people(listings, role)
    valid_people = people.filter(isnotnull("person_id") & isnotnull("person_name"))
    name_variants = valid_people.select(
        col("person_id").alias(f"{role}_id"), "person_name"
    )
    return name_variants.groupBy(f"{role}_id").agg(F.min("person_name").alias(role))


def explode_list_column(listings: DataFrame, column: str) -> DataFrame:
    """Explode a list column by movie id, dropping empty items and null ids but not duplicates."""
    return explode_items(listings.filter(isnotnull("movie_id")), column, ["movie_id"])


def build_credits(listings: DataFrame, role: str) -> DataFrame:
    """Return the distinct pairs of movie and director or star id, including ids without a name."""
    return explode_list_column(listings, f"{role}_id").distinct()


def build_genres(listings: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """Return the genres not yet in ``stored``, with ids following its maximum (or from 1)."""
    genres = explode_items(listings, "genre").distinct()
    if stored is None:
        return _assign_surrogate_ids(genres, "genre_id")
    new_genres = _assign_surrogate_ids(
        genres.join(stored, "genre", "left_anti"), "genre_id"
    )
    max_id = stored.select(coalesce(F.max("genre_id"), lit(0))).scalar()
    return new_genres.withColumn("genre_id", col("genre_id") + max_id)


def build_movie_genres(listings: DataFrame, genres: DataFrame) -> DataFrame:
    """Return the distinct pairs of movie and genre id."""
    movie_genres = explode_list_column(listings, "genre").distinct()
    return lookup(movie_genres, genres, "genre").select("movie_id", "genre_id")


def build_movies(
    listings: DataFrame, columns: Sequence[str] = MOVIE_COLUMNS
) -> DataFrame:
    """Deduplicate listings by movie, taking all ``columns`` from the single preferred listing."""
    # Tie-breakers after the last requested column cannot change the result, so they are not read.
    positions = [i for i, name in enumerate(LISTING_PREFERENCE) if name in columns]
    order_by = LISTING_PREFERENCE[: max(positions, default=-1) + 1]
    candidates = listings.filter(isnotnull("movie_id")).select("movie_id", *order_by)
    if not order_by:
        return candidates.distinct()
    return first_per_key(
        candidates, ["movie_id"], order_by, descending=["votes"]
    ).select(*columns)


def _assign_surrogate_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Assign sequential ids to distinct rows in ascending order, so the ids are deterministic."""
    order_by = [asc_nulls_last(name) for name in df.columns]
    numbered = with_row_number(df, order_by, id_column)
    return numbered.withColumn(id_column, col(id_column).cast("int"))

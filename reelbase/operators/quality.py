"""Data quality checks for records dropped, mismatched or orphaned during loading and linking."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, isnull, lit, when

from reelbase.functions.lists import explode_people
from reelbase.functions.text import title_key, win_flag
from reelbase.operators.database import Database
from reelbase.operators.linking import (
    TITLE_KEY,
    prepare_award_entries,
    add_listing_title_key,
)
from reelbase.operators.normalise import ROLES
from reelbase.plans.joins import lookup, with_match_flag
from reelbase.plans.rows import union_all
from reelbase.schemas import LISTING_COLUMNS

# Foreign keys that no constraint enforces: (table, column) -> (target table, target column).
UNENFORCED_FOREIGN_KEYS = {
    ("films", "filmid"): ("imdb_movies", "movie_id"),
    ("movie_directors", "movie_id"): ("imdb_movies", "movie_id"),
    ("movie_stars", "movie_id"): ("imdb_movies", "movie_id"),
    ("movie_genres", "movie_id"): ("imdb_movies", "movie_id"),
    ("movie_directors", "director_id"): ("directors", "director_id"),
    ("movie_stars", "star_id"): ("stars", "star_id"),
}


def audit_award_links(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Check whether each entry's film id and title match the same movie.

    If the id is in the listings, the ``verdict`` is ``agree``, ``ambiguous`` (the title also
    matches other movies), ``conflict`` (it only matches others) or ``id_only``. Otherwise it is
    ``title_only`` or ``unlinked``.
    """
    keyed_listings = add_listing_title_key(listings).filter(isnotnull("movie_id"))
    links = keyed_listings.select(TITLE_KEY, col("movie_id").alias("filmid")).distinct()
    movies_per_title = links.groupBy(TITLE_KEY).agg(count("*").alias("title_movies"))

    audited = prepare_award_entries(entries).select("nomid", "filmid", TITLE_KEY)
    audited = lookup(audited, movies_per_title, TITLE_KEY, "left").fillna(
        {"title_movies": 0}
    )
    audited = with_match_flag(
        audited, links.select("filmid").distinct(), ["filmid"], "listed"
    )
    audited = with_match_flag(audited, links, [TITLE_KEY, "filmid"], "title_finds_id")

    match_count = col("title_movies")
    match_status = (
        when(
            col("title_finds_id"),
            when(match_count == 1, "agree").otherwise("ambiguous"),
        )
        .when(col("listed"), when(match_count > 0, "conflict").otherwise("id_only"))
        .when(match_count > 0, "title_only")
        .otherwise("unlinked")
    )
    return audited.select(
        "nomid", "filmid", "title_movies", match_status.alias("verdict")
    )


def profile_title_variants(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each distinct raw title with its join key and its listing and award entry counts."""
    titles = listings.select(
        col("movie_name").alias("title"), lit(True).alias("listed")
    )
    titles = titles.union(entries.select("film", lit(False))).filter(isnotnull("title"))
    counts = titles.groupBy("title").agg(
        count_if("listed").alias("listing_rows"),
        count_if(~col("listed")).alias("entries"),
    )
    return counts.select("title", title_key("title"), "listing_rows", "entries")


def profile_winner_values(records: DataFrame) -> DataFrame:
    """Count each raw winner value with its parsed flag, to expose misparses such as ``untrue``."""
    by_text = records.groupBy(col("winner").alias("winner_text"))
    counts = by_text.agg(count("*").alias("records"))
    return counts.select(
        "winner_text", win_flag(col("winner_text")).alias("winner"), "records"
    )


def find_listing_conflicts(listings: DataFrame) -> DataFrame:
    """Find the columns that differ between listings of the same movie. Null counts as a value."""
    value_cols = [name for name in LISTING_COLUMNS if name != "movie_id"]
    versions = listings.filter(isnotnull("movie_id")).groupBy(*LISTING_COLUMNS).count()
    version_counts = versions.groupBy("movie_id").agg(
        count("*").alias("versions"), F.sum("count").alias("listing_rows")
    )
    # Unpivot only the movies whose listings differ.
    conflicting = lookup(
        versions, version_counts.filter(col("versions") > 1), "movie_id"
    )
    string_cols = (col(name).cast("string").alias(name) for name in value_cols)
    unpivoted = conflicting.select("movie_id", "listing_rows", *string_cols).unpivot(
        ["movie_id", "listing_rows"], value_cols, "column_name", "value"
    )
    by_column = unpivoted.distinct().groupBy("movie_id", "column_name", "listing_rows")
    conflicts = by_column.agg(count("*").alias("variants")).filter(col("variants") > 1)
    return conflicts.select("movie_id", "column_name", "variants", "listing_rows")


def find_credit_list_mismatches(listings: DataFrame) -> DataFrame:
    """Find the credit list positions with an id but no name, or a name but no id."""
    positions = union_all(
        explode_people(listings, role, ["movie_id"]).withColumn("role", lit(role))
        for role in ROLES
    )
    mismatches = positions.filter(isnull("person_id") != isnull("person_name"))
    grouped = mismatches.groupBy(
        "movie_id", "role", "list_position", "person_id", "person_name"
    )
    return grouped.agg(count("*").alias("listing_rows"))


def find_orphan_references(db: Database) -> DataFrame:
    """Find unenforced foreign key values missing from their target table, with row counts."""

    def get_references_to(target: str) -> DataFrame:
        return union_all(
            db[table].select(lit(f"{table}.{column}"), column).toDF("reference", key)
            for (table, column), (target_table, key) in UNENFORCED_FOREIGN_KEYS.items()
            if target_table == target
        )

    orphans = []
    for target, key in dict.fromkeys(UNENFORCED_FOREIGN_KEYS.values()):
        key_counts = get_references_to(target).groupBy("reference", key).count()
        missing = key_counts.join(db[target], key, "left_anti").select(
            "reference", key, "count"
        )
        orphans.append(missing.toDF("reference", "missing_key", "referring_rows"))
    return union_all(orphans)

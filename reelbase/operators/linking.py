"""The dashboard's data model, which joins listings to award entries on title alone.

Years and ids are not part of the join key, so a remake shares the awards of the original.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, when
from pyspark.sql.types import BooleanType

from reelbase.functions.text import title_key, win_flag
from reelbase.plans.joins import fan_out_join, lookup

TITLE_KEY = "movie_name_clean"


def add_listing_title_key(listings: DataFrame) -> DataFrame:
    """Add the title join key to the listings."""
    return listings.withColumn(TITLE_KEY, title_key("movie_name"))


def prepare_award_entries(entries: DataFrame) -> DataFrame:
    """Add the title key, rename ``year`` to ``oscar_year`` and normalise ``winner`` to 0 or 1."""
    winner = col("winner")
    if isinstance(entries.schema["winner"].dataType, BooleanType):
        winner_flag = when(winner, 1).otherwise(0)
    else:
        winner_flag = win_flag(winner)
    keyed_entries = entries.withColumns(
        {"winner": winner_flag, TITLE_KEY: title_key("film")}
    )
    return keyed_entries.withColumnRenamed("year", "oscar_year")


def count_wins_per_title(entries: DataFrame) -> DataFrame:
    """Count ``wins`` for each title key with at least one win."""
    winners = prepare_award_entries(entries).filter(
        (col("winner") == 1) & isnotnull("film")
    )
    return winners.groupBy(TITLE_KEY).agg(count("*").alias("wins"))


def merge_by_title(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Left join listings to award entries on title key. Unmatched listings get ``winner`` 0."""
    left = add_listing_title_key(listings)
    right = prepare_award_entries(entries)
    merged = fan_out_join(left, right, TITLE_KEY, "left").fillna({"winner": 0})
    return merged.select(*left.columns, *right.drop(TITLE_KEY).columns)


def link_by_title(
    listings: DataFrame, entries: DataFrame, columns: Iterable[str]
) -> DataFrame:
    """Return the merged table aggregated by title key, the listings' ``columns`` and ``winner``.

    ``weight`` is the number of merged rows in each group. Both sides are aggregated before the
    join, so there are at most two rows per distinct listing, however many duplicates or
    nominations it has. Every dashboard metric can be derived from these rows.
    """
    group_cols = list(dict.fromkeys([TITLE_KEY, *columns]))
    listing_counts = (
        add_listing_title_key(listings)
        .groupBy(*group_cols)
        .agg(count("*").alias("copies"))
    )
    entry_counts = (
        prepare_award_entries(entries)
        .groupBy(TITLE_KEY, "winner")
        .agg(count("*").alias("entries"))
    )
    joined = lookup(listing_counts, entry_counts, TITLE_KEY, "left").fillna(
        {"winner": 0, "entries": 1}
    )
    return joined.select(
        *group_cols, "winner", (col("copies") * col("entries")).alias("weight")
    )

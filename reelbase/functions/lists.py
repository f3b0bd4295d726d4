"""Helpers for exploding comma-separated lists of genres, names and IDs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    explode,
    lit,
    nullif,
    posexplode,
    split,
    trim,
)


def explode_items(
    df: DataFrame,
    column: str,
    keep_columns: Sequence[str] = (),
    *,
    keep_empty: bool = False,
) -> DataFrame:
    """Explode the comma-separated ``column`` into one row per item, retaining ``keep_columns``.

    Items are trimmed and returned under the original column name. A null list produces no rows.
    """
    items_df = df.select(*keep_columns, explode(split(column, ",")).alias(column))
    items_df = items_df.select(*keep_columns, trim(column).alias(column))
    return items_df if keep_empty else items_df.filter(col(column) != "")


def explode_people(
    listings_df: DataFrame, role: str, keep_columns: Sequence[str] = ()
) -> DataFrame:
    """Zip a role's ID and name lists by position and explode them into rows.

    Returns ``list_position`` (1-based), ``person_id`` and ``person_name``. The ID or name is null
    if its item is empty, or if its list is null or has no item at that position.
    """
    arrays = [
        split(coalesce(column, lit("")), ",").alias(field_name)
        for field_name, column in (("id", f"{role}_id"), ("name", role))
    ]
    pairs_df = listings_df.select(
        *keep_columns, posexplode(arrays_zip(*arrays)).alias("index", "pair")
    )
    return pairs_df.select(
        *keep_columns,
        (col("index") + 1).alias("list_position"),
        nullif(trim("pair.id"), lit("")).alias("person_id"),
        nullif(trim("pair.name"), lit("")).alias("person_name"),
    )

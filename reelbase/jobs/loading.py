"""Jobs for the initial warehouse load and incremental loads of later deliveries."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from reelbase.jobs.stored import (
    check_raw_tables,
    open_inputs_and_warehouse,
    ensure_database_loaded,
)
from reelbase.operators import deliveries
from reelbase.operators.constraints import require_keys
from reelbase.operators.database import Database
from reelbase.plans.joins import with_match_flag, rows_not_in
from reelbase.plans.patch import Patch
from reelbase.plans.rows import row_counts
from reelbase.schemas import CATALOGUE_TABLES, MOVIE_COLUMNS, RAW_TABLES, TABLES
from reelbase.sources.scratch import materialise, scratch_scope
from reelbase.storage.warehouse import Warehouse


def normalise_database(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the twelve normalised tables and return their row counts from the warehouse.

    Listings without a movie id go to ``rejected_listings``, and entries with no matching category
    to ``rejected_entries``. The job is idempotent: a rerun only completes an interrupted load.
    """
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    check_raw_tables(inputs, warehouse, RAW_TABLES)
    ensure_database_loaded(inputs, warehouse)
    return count_table_rows(warehouse, TABLES, "row_count")


def load_deliveries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert new keys from deliveries into the seven catalogue tables and count the rows added.

    Existing rows and genre ids never change. All tables are updated in one commit after key
    validation, and reloading the same deliveries is a no-op.
    """
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    db = ensure_database_loaded(inputs, warehouse, CATALOGUE_TABLES)
    deliveries_df = inputs["listing_deliveries"]
    counts_before = count_table_rows(warehouse, CATALOGUE_TABLES, "rows_before")
    with scratch_scope(spark):
        new_rows_by_table = deliveries.get_new_people_and_genres(db, deliveries_df)
        patches = {name: Patch(add=df) for name, df in new_rows_by_table.items()}
        warehouse.commit(
            patches | _build_movie_insert_patches(warehouse, deliveries_df),
            check=require_keys,
        )

    counts = counts_before.join(
        count_table_rows(warehouse, CATALOGUE_TABLES, "rows_after"), "table_name"
    )
    rows_added = (col("rows_after") - col("rows_before")).alias("rows_added")
    return counts.select("table_name", "rows_before", rows_added, "rows_after")


def insert_ignore_movies(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert the earliest delivery of each new movie and return all movies with their origin."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    ensure_database_loaded(inputs, warehouse, ["imdb_movies"])
    with scratch_scope(spark):
        patches = _build_movie_insert_patches(warehouse, inputs["listing_deliveries"])
        warehouse.commit(patches, check=require_keys)

    delivered_ids = warehouse["delivered_movies"].select("movie_id").distinct()
    movies = with_match_flag(
        warehouse["imdb_movies"], delivered_ids, ["movie_id"], "delivered"
    )
    origin = when(col("delivered"), "delivered").otherwise("stored")
    return movies.select(*MOVIE_COLUMNS, origin.alias("origin"))


def table_scan(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    table: str = "imdb_movies",
) -> DataFrame:
    """Return all rows of a warehouse table, loading it first if it is a missing normalised table."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    return ensure_database_loaded(inputs, warehouse, TABLES.keys() & {table})[table]


def count_table_rows(
    warehouse: Warehouse, tables: Iterable[str], count: str
) -> DataFrame:
    """Count the rows in each table's current snapshot. Later commits do not affect the result."""
    return row_counts({name: warehouse[name] for name in tables}, "table_name", count)


def build_quarantine_patch(
    warehouse: Warehouse, deliveries_df: DataFrame
) -> dict[str, Patch]:
    """Build a patch that adds deliveries with a null movie id to ``rejected_deliveries``.

    Duplicate rows and deliveries that are already quarantined are skipped.
    """
    rejected = deliveries_df.filter(isnull("movie_id")).distinct()
    rejected = rejected.withColumn("reason", lit("movie_id_not_null"))
    existing = warehouse.table_or_empty("rejected_deliveries", rejected.schema)
    return {
        "rejected_deliveries": Patch(
            add=rows_not_in(rejected, existing, ["delivery_id"])
        )
    }


def _build_movie_insert_patches(
    warehouse: Warehouse, deliveries_df: DataFrame
) -> dict[str, Patch]:
    """Build patches that insert new movies, record their lineage and quarantine invalid rows."""
    new_movies = materialise(
        deliveries.get_new_movies(Database(warehouse), deliveries_df)
    )
    return {
        "imdb_movies": Patch(add=new_movies.select(*MOVIE_COLUMNS)),
        "delivered_movies": Patch(add=new_movies.select("movie_id", *deliveries.ORDER)),
        **build_quarantine_patch(warehouse, deliveries_df),
    }

"""Helpers that open a job's database, either derived from the inputs or stored in a warehouse."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, lit

from reelbase.operators.constraints import require_keys
from reelbase.operators.database import Database, DerivedDatabase, TableProvider
from reelbase.operators.normalise import is_nomination
from reelbase.plans.parallel import run_concurrently
from reelbase.schemas import AWARD_TABLES, TABLES
from reelbase.sources.inputs import Inputs, cast_to_schema
from reelbase.sources.scratch import scratch_scope
from reelbase.storage.warehouse import Warehouse

# Tables that are committed together: a lookup table with the table that references its ids, and
# a table with its rejected raw rows.
_LOAD_GROUPS = (
    ("categories", "nominations", "rejected_entries"),
    ("genres", "movie_genres"),
    ("imdb_movies", "rejected_listings"),
    ("stars",),
    ("movie_stars",),
    ("directors",),
    ("movie_directors",),
    ("ceremonies",),
    ("films",),
    ("nominees",),
)


class InputChangedError(RuntimeError):
    """Raised when a raw table has changed since the warehouse was loaded from it."""


def derive_database(spark: SparkSession, data_dir: str) -> Database:
    """Return a database derived on demand from an input directory, without persisting it."""
    return DerivedDatabase(Inputs(spark, data_dir))


def open_database(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Database:
    """Open the current database in ``warehouse_dir`` if given, or derive it from the raw tables."""
    if warehouse_dir is None:
        return derive_database(spark, data_dir)
    return ensure_database_loaded(
        *open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    )


def open_inputs_and_warehouse(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> tuple[Inputs, Warehouse]:
    """Return the schema-validated inputs and the warehouse for a job that persists results."""
    return Inputs(spark, data_dir, verify=True), Warehouse(spark, warehouse_dir)


def ensure_database_loaded(
    inputs: Inputs, warehouse: Warehouse, tables: Collection[str] = tuple(TABLES)
) -> Database:
    """Load any of ``tables`` that are missing from ``warehouse`` and return its database.

    Each table is validated before it is committed, and committed tables are never reloaded, so a
    rerun completes an interrupted load with the same surrogate keys. If no tables are missing, the
    raw tables are not read.
    """
    missing_tables = {name for name in tables if name not in warehouse}
    raw_table_names = {
        "award_entries" if name in AWARD_TABLES else "movie_listings"
        for name in missing_tables
    }
    load_tables(
        inputs,
        warehouse,
        missing_tables,
        check_raw_tables(inputs, warehouse, raw_table_names),
    )
    return Database(warehouse)


def load_tables(
    raw_tables: TableProvider,
    warehouse: Warehouse,
    tables: set[str],
    marks: dict[str, str] | None = None,
) -> None:
    """Build ``tables`` from the two raw tables, then validate and commit them with ``marks``."""
    derived_db = DerivedDatabase(raw_tables)

    def build_table(name: str) -> DataFrame:
        if name in TABLES:
            return cast_to_schema(derived_db[name], TABLES[name])
        return _get_rejected_rows(raw_tables, name)

    def load_group(group: tuple[str, ...]) -> None:
        warehouse.commit(
            {name: build_table(name) for name in group}, marks=marks, check=require_keys
        )

    with scratch_scope(warehouse.spark):
        run_concurrently(
            warehouse.spark,
            (group for group in _LOAD_GROUPS if tables & set(group)),
            load_group,
        )


def check_raw_tables(
    inputs: Inputs, warehouse: Warehouse, raw_table_names: Collection[str]
) -> dict[str, str]:
    """Raise if a raw table has an invalid schema or its files changed since the warehouse load.

    Returns the marks that record the current input fingerprints.
    """
    marks = {}
    for name in raw_table_names:
        inputs.verify(name)
        mark_key = f"{name}.loaded_from"
        marks[mark_key] = inputs.fingerprint(name)
        if warehouse.mark(mark_key) not in (None, marks[mark_key]):
            raise InputChangedError(
                f"{warehouse.root.url} was loaded from other {name}. Load into a new folder, "
                "or send later data as deliveries and changes."
            )
    return marks


def _get_rejected_rows(raw_tables: TableProvider, name: str) -> DataFrame:
    if name == "rejected_listings":
        rejected_df = raw_tables["movie_listings"].filter(isnull("movie_id"))
        reason = "movie_id_not_null"
    else:
        rejected_df = raw_tables["award_entries"].filter(~is_nomination())
        reason = "category_reference"
    return rejected_df.withColumn("reason", lit(reason))

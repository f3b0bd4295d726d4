"""Ingest the CSV exports of listings and nominations.

For an export ``NAME``, valid rows are written to ``NAME/accepted``. Invalid records are written to
``NAME/rejected`` with their file, record number and rejection reason. Files with header mismatches
are listed in ``NAME/unexpected_headers``. Accepted and rejected records are never reprocessed.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, isnull, lit, size, when
from pyspark.sql.types import StructType

from reelbase.functions.text import win_flag
from reelbase.jobs.stored import (
    InputChangedError,
    check_raw_tables,
    load_tables,
    open_inputs_and_warehouse,
)
from reelbase.plans.joins import lookup, with_match_flag, rows_not_in
from reelbase.plans.parallel import run_concurrently
from reelbase.plans.rows import row_counts, union_all
from reelbase.schemas import (
    AWARD_EXPORT_SCHEMA,
    INPUT_SCHEMAS,
    LISTING_EXPORT_SCHEMA,
    RAW_TABLES,
    TABLES,
)
from reelbase.sources import csv_files, csv_records, csv_types
from reelbase.sources.inputs import cast_to_schema
from reelbase.sources.scratch import materialise, scratch_scope
from reelbase.storage.warehouse import Warehouse

EXPORTS = ("listing_csv", "award_csv")


def ingest_listing_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load catalogue CSV records into a typed table, retaining duplicates and null IDs."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    export = _CsvExport(
        warehouse, "listing_csv", inputs["listing_csv"], LISTING_EXPORT_SCHEMA
    )
    return export.store(
        export.new_records(), ["record_id", *LISTING_EXPORT_SCHEMA.names]
    )


def ingest_award_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load nomination CSV records into a typed table, normalising the winner flag to 0 or 1.

    The first record per ``nomid`` is kept. Later duplicates and records with no ID are rejected.
    """
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    export = _CsvExport(
        warehouse, "award_csv", inputs["award_csv"], AWARD_EXPORT_SCHEMA
    )
    columns = [
        "nomid",
        "record_id",
        *(name for name in AWARD_EXPORT_SCHEMA.names if name != "nomid"),
    ]
    with scratch_scope(spark):
        existing_df = (
            warehouse[export.accepted] if export.accepted in warehouse else None
        )
        return export.store(
            _validate_awards(export.new_records(), existing_df), columns
        )


def database_from_csv(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the warehouse database from both CSV exports and return row counts per table.

    Fields are matched by name against each file's header. Records that fail type or ``nomid`` key
    validation go to ``exports/rejected_listings`` and ``exports/rejected_awards``; valid records go
    to the two raw tables. The job is idempotent: rerunning it only completes an interrupted load.
    """
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    input_fingerprints = check_raw_tables(inputs, warehouse, EXPORTS)
    rejected_table_names = dict(
        zip(RAW_TABLES, ("rejected_listings", "rejected_awards"))
    )
    if "movie_listings" not in warehouse:
        if TABLES.keys() & warehouse.names():
            raise InputChangedError(
                f"{warehouse.root.url} was not loaded from CSV exports."
            )
        with scratch_scope(spark):
            validated_exports = _validate_exports(
                csv_records.parse_by_header(
                    inputs["listing_csv"], LISTING_EXPORT_SCHEMA
                ),
                csv_records.parse_by_header(inputs["award_csv"], AWARD_EXPORT_SCHEMA),
            )
            tables = {
                name: _select_valid_rows(df, name)
                for name, df in validated_exports.items()
            }
            for name, df in validated_exports.items():
                tables[f"exports/{rejected_table_names[name]}"] = (
                    csv_records.get_rejected_records(df)
                )
            warehouse.commit(tables, marks=input_fingerprints)
    load_tables(warehouse, warehouse, TABLES.keys() - warehouse.names())

    output_tables = {name: warehouse[name] for name in (*TABLES, *RAW_TABLES)}
    output_tables |= {
        name: warehouse[f"exports/{name}"] for name in rejected_table_names.values()
    }
    return row_counts(output_tables, "table_name", "row_count")


def infer_csv_types(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load both exports with schema inference and report which values determine each column type.

    For an export ``NAME``, typed rows go to ``inferred/NAME/rows``. Records with malformed quoting,
    no usable header or a mismatched field count go to ``inferred/NAME/rejected``.
    """
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)

    def load_export(name: str) -> DataFrame:
        headers_df = materialise(csv_records.parse_file_headers(inputs[name]))
        with_headers_df = lookup(inputs[name], headers_df, "file_name", "left")
        parsed_df = materialise(
            csv_records.split_records(with_headers_df, size("names"))
        )
        valid_df = parsed_df.filter(isnull("reason"))
        profile_df = csv_types.profile_columns(headers_df, valid_df)
        tables = {
            "rows": csv_types.build_typed_table(valid_df, profile_df),
            "rejected": csv_records.get_rejected_records(parsed_df),
            "columns": profile_df.select(lit(name).alias("source"), "*"),
        }
        warehouse.commit(
            {f"inferred/{name}/{table}": df for table, df in tables.items()}
        )
        return warehouse[f"inferred/{name}/columns"]

    with scratch_scope(spark):
        return union_all(run_concurrently(spark, EXPORTS, load_export))


def import_csv_files(
    spark: SparkSession,
    data_dir: str,
    *,
    listings_csv: str,
    awards_csv: str,
    multi_line: bool = True,
) -> DataFrame:
    """Import CSV files with headers as the two raw tables of a new input directory.

    Columns are matched by name in each file. Invalid rows and nominations with a null or duplicate
    ID go to ``NAME_rejected.parquet``. With ``multi_line``, each file is read by a single task.
    Without it, large files are split across tasks, but fields must not contain line breaks.
    Returns the row count of each written table. Fails if an output table already exists.
    """
    parsed_dfs = (
        csv_files.read_csv_with_schema(spark, path, schema, multi_line=multi_line)
        for path, schema in (
            (listings_csv, LISTING_EXPORT_SCHEMA),
            (awards_csv, AWARD_EXPORT_SCHEMA),
        )
    )
    with scratch_scope(spark):
        tables = {}
        for name, df in _validate_exports(*parsed_dfs).items():
            diagnostics_df = df.select("record_id.file_path", "record_text", "reason")
            tables[name] = _select_valid_rows(df, name)
            tables[f"{name}_rejected"] = diagnostics_df.filter(isnotnull("reason"))
        output_dfs = run_concurrently(
            spark, tables, lambda name: _write_input(tables[name], data_dir, name)
        )
    return row_counts(dict(zip(tables, output_dfs)), "table_name", "row_count")


def import_csv_table(
    spark: SparkSession, data_dir: str, *, csv: str, table: str, multi_line: bool = True
) -> DataFrame:
    """Import arbitrary CSV files into a new table named ``table``, inferring the schema."""
    return _write_input(
        csv_files.read_csv(spark, csv, multi_line=multi_line), data_dir, table
    )


def _validate_exports(
    listings_df: DataFrame, awards_df: DataFrame
) -> dict[str, DataFrame]:
    """Return rows with rejection reasons for each raw table, materialised to avoid reparsing."""
    return {
        "movie_listings": materialise(listings_df),
        "award_entries": _validate_awards(awards_df),
    }


def _validate_awards(
    parsed_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Normalise winner flags and set a rejection reason on records with an invalid ``nomid``.

    An ID is invalid if it is null, present in ``existing_df`` or used by an earlier valid record.
    """
    initial_reason = coalesce("reason", when(isnull("nomid"), "nomid_not_null"))
    parsed_df = materialise(
        parsed_df.withColumns(
            {"winner": win_flag(col("winner")), "reason": initial_reason}
        )
    )
    grouped_by_id = parsed_df.filter(isnull("reason")).groupBy("nomid")
    first_records_df = grouped_by_id.agg(F.min("record_id").alias("record_id"))
    if existing_df is not None:
        first_records_df = rows_not_in(first_records_df, existing_df, ["nomid"])
    # Hint a sort-merge join: IDs containing file paths compress so well that Spark would
    # underestimate the table size and broadcast it.
    flagged_df = with_match_flag(
        parsed_df, first_records_df.hint("merge"), ["record_id"], "first", unique=True
    )
    reason = coalesce("reason", when(~col("first"), "nomid_unique"))
    return flagged_df.withColumn("reason", reason).drop("first")


def _select_valid_rows(validated_df: DataFrame, table: str) -> DataFrame:
    return cast_to_schema(validated_df.filter(isnull("reason")), INPUT_SCHEMAS[table])


def _write_input(rows: DataFrame, data_dir: str, name: str) -> DataFrame:
    path = f"{data_dir}/{name}.parquet"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class _CsvExport:
    """Incrementally loads one CSV export into its three warehouse tables."""

    def __init__(
        self, warehouse: Warehouse, name: str, records_df: DataFrame, schema: StructType
    ):
        self.accepted = f"{name}/accepted"
        self.rejected = f"{name}/rejected"
        self._warehouse = warehouse
        self._name = name
        self._records = records_df
        self._schema = schema

    def new_records(self) -> DataFrame:
        """Parse the records that no previous run has accepted or rejected."""
        records_df = self._records
        for table in (self.accepted, self.rejected):
            if table in self._warehouse:
                records_df = records_df.join(
                    self._warehouse[table], "record_id", "left_anti"
                )
        return csv_records.parse_records(records_df, self._schema)

    def store(self, validated_df: DataFrame, columns: list[str]) -> DataFrame:
        """Split records on ``reason``, write them in one pass and return the full accepted table."""
        is_valid = isnull("reason")
        output_df = validated_df.withColumn(
            "record_text", when(~is_valid, col("record_text"))
        )
        columns_by_status = {
            "accepted": columns,
            "rejected": csv_records.get_rejected_records(validated_df).columns,
        }
        status = when(is_valid, "accepted").otherwise("rejected")
        header_mismatches_df = csv_records.find_header_mismatches(
            self._records, self._schema
        )
        table_builders = (
            lambda: self._warehouse.write_split(
                self._name, output_df, status, columns_by_status
            ),
            lambda: {f"{self._name}/unexpected_headers": header_mismatches_df},
        )
        run_concurrently(
            self._warehouse.spark,
            table_builders,
            lambda build: self._warehouse.commit(build()),
        )
        return self._warehouse[self.accepted]

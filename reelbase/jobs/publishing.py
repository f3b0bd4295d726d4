"""Jobs that publish reports from a single snapshot of the stored database."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from reelbase.jobs.feeds import apply_feeds
from reelbase.jobs.maintenance import ALL_STEPS
from reelbase.jobs.stored import open_inputs_and_warehouse, ensure_database_loaded
from reelbase.operators import reports
from reelbase.operators.database import Database
from reelbase.operators.keyed import KEYS, KeyedDatabase
from reelbase.plans.parallel import run_concurrently
from reelbase.plans.ranges import diff_sorted_tables
from reelbase.plans.rows import diff_rows, has_same_rows, union_all
from reelbase.schemas import TABLES
from reelbase.sources.scratch import scratch_scope
from reelbase.storage.warehouse import Warehouse


class LayoutMismatch(RuntimeError):
    """Raised when the keyed copies and the base tables produce different report rows."""


def publish_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write the sixteen standard reports to ``reports/NAME`` tables and return their row counts.

    For sorted reports, file name order matches the sort order. Each report is written atomically,
    and a rerun writes only the reports that are missing or older than one of their source tables.
    """
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    db = ensure_database_loaded(inputs, warehouse)
    _publish(warehouse, db, reports.PUBLISHED_REPORTS)
    return _count_report_rows(warehouse, "row_count")


def refresh_reports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the change feeds, refresh the published reports and return row change counts.

    A replaced report is retained as ``previous_reports/NAME``. ``report_changes/NAME`` holds each
    added or removed row, with its signed count delta in ``copies``. Each table is committed
    separately, so an interrupted run resumes and produces the same diff. A report whose source
    tables are unchanged is not rebuilt or compared again: it shares its previous version's files.
    """
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    db = ensure_database_loaded(inputs, warehouse)
    unpublished = [
        name for name in reports.PUBLISHED_REPORTS if f"reports/{name}" not in warehouse
    ]
    _publish(warehouse, db, unpublished)
    apply_feeds(inputs, warehouse, ALL_STEPS)
    updated_db = Database(warehouse)
    db_fingerprint = warehouse.fingerprint(*TABLES)

    def refresh_report(name: str) -> DataFrame:
        report_table = f"reports/{name}"
        previous_table = f"previous_reports/{name}"
        if warehouse.mark(f"{previous_table}.replaced_for") != db_fingerprint:
            source_fingerprint = _source_fingerprint(warehouse, name)
            is_current = warehouse.mark(f"{report_table}.source") == source_fingerprint
            rebuilt = (
                {}
                if is_current
                else {report_table: reports.PUBLISHED_REPORTS[name](updated_db)}
            )
            marks = {
                f"{report_table}.source": source_fingerprint,
                f"{previous_table}.replaced_for": db_fingerprint,
            }
            warehouse.commit(
                rebuilt, marks=marks, keep_as={report_table: previous_table}
            )
        warehouse.refresh(
            {f"report_changes/{name}": partial(_diff_report_versions, warehouse, name)},
            db_fingerprint,
        )
        count_delta = col("copies")
        return warehouse[f"report_changes/{name}"].select(
            lit(name).alias("report_name"),
            when(count_delta > 0, count_delta).alias("rows_added"),
            when(count_delta < 0, -count_delta).alias("rows_removed"),
        )

    with scratch_scope(spark):
        change_dfs = run_concurrently(spark, reports.PUBLISHED_REPORTS, refresh_report)
    counts_df = union_all([*change_dfs, _count_report_rows(warehouse, "rows_after")])
    sum_exprs = (zeroifnull(F.sum(name)).alias(name) for name in counts_df.columns[1:])
    rows_before = col("rows_after") - col("rows_added") + col("rows_removed")
    totals_df = counts_df.groupBy("report_name").agg(*sum_exprs)
    return totals_df.select(
        "report_name", rows_before.alias("rows_before"), *counts_df.columns[1:]
    )


def keyed_layout_reports(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    keep: bool = True,
) -> DataFrame:
    """Compute three join-heavy reports from table copies laid out by join key.

    The results are committed to ``reports/keyed_layout`` only if they match those from the base
    tables. The copies are reused by later runs, or dropped if ``keep`` is false.
    """
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    base_db = ensure_database_loaded(inputs, warehouse, KEYS)
    keyed_db = KeyedDatabase(warehouse)
    table = "reports/keyed_layout"

    def validate_results(written: dict[str, DataFrame]) -> None:
        if not has_same_rows(written[table], reports.union_expensive_reports(base_db)):
            raise LayoutMismatch(
                "The keyed copies do not give the rows of the plain tables."
            )

    warehouse.commit(
        {table: reports.union_expensive_reports(keyed_db)}, check=validate_results
    )
    if not keep:
        keyed_db.drop()
    return warehouse[table]


def _publish(warehouse: Warehouse, db: Database, report_names: Iterable[str]) -> None:
    """Write any of the named reports that are missing or stale."""

    def publish_report(name: str) -> None:
        build_report = partial(reports.PUBLISHED_REPORTS[name], db)
        warehouse.refresh(
            {f"reports/{name}": build_report}, _source_fingerprint(warehouse, name)
        )

    with scratch_scope(warehouse.spark):
        run_concurrently(warehouse.spark, report_names, publish_report)


def _source_fingerprint(warehouse: Warehouse, name: str) -> str:
    return warehouse.fingerprint(*reports.SOURCE_TABLES[name])


def _diff_report_versions(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the row-level diff between a report and its previous version."""
    report_table = f"reports/{name}"
    previous_table = f"previous_reports/{name}"
    before_df = warehouse[previous_table]
    after_df = warehouse[report_table]
    if warehouse.folders(previous_table) == warehouse.folders(report_table):
        return diff_rows(before_df.limit(0), after_df.limit(0))
    if name not in reports.SORT_COLUMNS:
        return diff_rows(before_df, after_df)
    row_count = warehouse.row_count(previous_table, report_table)
    return diff_sorted_tables(
        before_df, after_df, reports.SORT_COLUMNS[name], row_count
    )


def _count_report_rows(warehouse: Warehouse, count: str) -> DataFrame:
    report_tables = {name: f"reports/{name}" for name in reports.PUBLISHED_REPORTS}
    return warehouse.row_counts(report_tables, "report_name", count)

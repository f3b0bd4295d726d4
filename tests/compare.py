"""Helpers for comparing DataFrames with Python rows and DuckDB query results."""

import importlib.util
import io
import math
from collections import Counter
from collections.abc import Iterable
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from reelbase.registry import JOBS
from reelbase.schemas import INPUT_SCHEMAS
from reelbase.storage.warehouse import Warehouse

_SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "timestamp": "timestamp_ntz",
    "varchar[]": "array<string>",
}


def get_reference_sql(job_name: str) -> str | None:
    """Return a job's reference query from its companion SQL module, or None if it has none."""
    job_module = JOBS[job_name].__module__
    sql_module = (
        "reelbase.streaming.results_sql"
        if ".streaming." in job_module
        else f"{job_module}_sql"
    )
    if importlib.util.find_spec(sql_module) is None:
        return None
    return getattr(importlib.import_module(sql_module), job_name.upper(), None)


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    for name in INPUT_SCHEMAS:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows in order as tuples of the given columns (all columns by default)."""
    return [tuple(row) for row in (df.select(*columns) if columns else df).collect()]


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    return Counter(collect_rows(df, *columns))


def stored_rows(
    spark: SparkSession, warehouse_dir: str, tables: Iterable[str]
) -> dict[str, Counter]:
    warehouse = Warehouse(spark, warehouse_dir)
    return {name: collect_multiset(warehouse[name]) for name in tables}


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan, which is the executed plan once ``df`` has been collected."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a relative tolerance."""

    def sort_key(row: tuple) -> str:
        return repr(
            [f"{value:.9g}" if isinstance(value, float) else value for value in row]
        )

    def values_match(left: object, right: object) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-9)
        return left == right

    for row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str | Path) -> None:
    """Assert that ``df`` has the column names, types and rows of a DuckDB query on ``data_dir``."""
    with connect(data_dir) as connection:
        expected = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in expected.types]
        expected_dtypes = list(
            zip(
                expected.columns,
                (_SPARK_TYPES.get(dtype, dtype) for dtype in duckdb_types),
            )
        )
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(collect_rows(df), expected.fetchall())

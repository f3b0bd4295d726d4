"""Helpers for building input tables from Python rows. Omitted columns default to null."""

import os
import time
from datetime import datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reelbase.schemas import INPUT_SCHEMAS

Rows = list[dict]


def timestamp_at(offset_minutes: int) -> datetime:
    return datetime(2026, 1, 1) + timedelta(minutes=offset_minutes)


def records(columns: str, *rows: tuple) -> Rows:
    """Convert tuples to dicts keyed by the space-separated names in ``columns``."""
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def feed(columns: str, *rows: tuple) -> Rows:
    """Build change feed records with IDs starting at 1 and timestamps one minute apart."""
    changes = enumerate(records(columns, *rows), start=1)
    return [
        {"change_id": i, "changed_at": timestamp_at(i), **row} for i, row in changes
    ]


def create_input_df(spark: SparkSession, table: str, rows: Rows) -> DataFrame:
    return spark.createDataFrame(_to_arrow_table(table, rows), INPUT_SCHEMAS[table])


def add_input_file(
    input_dir: str | Path, table: str, rows: Rows, days_old: int = 0
) -> None:
    """Add a Parquet part file to an input table, backdating its mtime by ``days_old`` days."""
    path = Path(input_dir, f"{table}.parquet")
    path.mkdir(parents=True, exist_ok=True)
    file_name = f"part-{len(list(path.iterdir())):03d}.parquet"
    # Write to a hidden file, then rename it, so a running stream never reads a partial file.
    pq.write_table(_to_arrow_table(table, rows), path / f".{file_name}")
    os.utime(path / f".{file_name}", (time.time() - days_old * 86_400,) * 2)
    (path / f".{file_name}").rename(path / file_name)


def overwrite_input_file(
    input_dir: str | Path, table: str, part_number: int, rows: Rows
) -> None:
    """Overwrite one part file of an input table with ``rows``."""
    pq.write_table(
        _to_arrow_table(table, rows),
        Path(input_dir, f"{table}.parquet/part-{part_number:03d}.parquet"),
    )


def write_inputs(input_dir: str | Path, tables: dict[str, Rows]) -> str:
    """Write all input tables and return the directory. Omitted tables are written empty."""
    for table in INPUT_SCHEMAS:
        add_input_file(input_dir, table, tables.get(table, []))
    return str(input_dir)


def _to_arrow_table(table: str, rows: Rows) -> pa.Table:
    decimal_rows = [
        {
            name: Decimal(str(v)) if isinstance(v, float) else v
            for name, v in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(decimal_rows, to_arrow_schema(INPUT_SCHEMAS[table]))

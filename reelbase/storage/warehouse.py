"""A Parquet warehouse with atomic multi-table commits.

Spark writes each result to a new directory ``ROOT/TABLE/ID``. A JSON manifest in ``ROOT/_commits``
then lists each table's data directories. Readers use the latest manifest, so they never see
partial output from a failed job, and the files they are reading are never overwritten.

A table is the union of the plain Parquet files in its directories. An append adds a directory. A
table with deletes by key is hash-partitioned on that key, and only the affected partitions are
rewritten. Directories that the latest manifest no longer references remain until they are expired.
"""

import hashlib
import json
import logging
import threading
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from functools import cached_property
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, pmod, xxhash64
from pyspark.sql.types import StructType

from reelbase.plans.parallel import run_concurrently
from reelbase.plans.patch import Patch
from reelbase.plans.rows import row_counts
from reelbase.session import clone_session
from reelbase.sources.files import Location
from reelbase.sources.inputs import empty_table, cast_to_schema
from reelbase.sources.scratch import create_temp_folder

logger = logging.getLogger(__name__)

# An append that exceeds this many directories compacts the table into a single directory.
MAX_FOLDERS = 256
PARTITION_BYTES = 64 * 2**20
COMPRESSION = "zstd"

_PART = "part"

# Aggregate pushdown lets Spark count rows from Parquet footers without scanning the data.
_FOOTER_COUNTS = {
    "spark.sql.sources.useV1SourceList": "",
    "spark.sql.parquet.aggregatePushdown": "true",
}


@dataclass(frozen=True)
class StagedAppend:
    """A pending append whose files were already written by :meth:`Warehouse.write_split`."""

    schema: StructType
    folders: list[str]


class StagedTables(dict[str, DataFrame]):
    """The tables of an unpublished commit, with an equivalent of :meth:`Warehouse.row_count`."""

    def __init__(
        self, tables: Mapping[str, DataFrame], row_count: Callable[[str], int]
    ):
        super().__init__(tables)
        self.row_count = row_count


Change = DataFrame | Patch | StagedAppend
CommitListener = Callable[["Warehouse", list[str]], None]

_commit_listeners: WeakKeyDictionary[SparkSession, tuple[str, CommitListener]] = (
    WeakKeyDictionary()
)


class ConcurrentCommit(RuntimeError):
    """Raised when another writer committed first. No changes were applied; retry the job."""


class Warehouse:
    """A snapshot of the tables under ``root`` as of the latest commit.

    Without ``root``, a temporary warehouse is created in scratch storage and deleted on application
    exit. Once opened, an instance sees only its own commits, so its reads are consistent. Only one
    job may write to a warehouse at a time.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = Location(spark, root or create_temp_folder(spark, "warehouse"))
        self._commits = self.root / "_commits"
        self._lock = threading.Lock()
        self._counts: dict[tuple[str, ...], int] = {}
        stems = (name.removesuffix(".json") for name in self._commits.names())
        self.version = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        self._state = {"tables": {}, "marks": {}}
        if self.version:
            self._state = json.loads(self._commit_file(self.version).read_text())

    def __contains__(self, name: str) -> bool:
        return name in self._state["tables"]

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self:
            raise KeyError(f"{self.root.url} holds no table {name}")
        return self._read(self._state["tables"][name])

    def table_or_empty(self, name: str, schema: StructType) -> DataFrame:
        """Return the table, or an empty DataFrame with ``schema`` if it does not exist."""
        return self[name] if name in self else empty_table(self.spark, schema)

    def names(self) -> list[str]:
        """Return all table names in sorted order."""
        return sorted(self._state["tables"])

    def folders(self, name: str) -> list[str]:
        """Return the URLs of a table's data directories, oldest first."""
        return [self._url(folder) for folder in self._state["tables"][name]["folders"]]

    def newest_rows(self, name: str) -> DataFrame:
        """Return the rows of a table's latest append, or all rows if it has had no appends."""
        table = self._state["tables"][name]
        return self._read({**table, "folders": table["folders"][-1:]})

    def row_count(self, *names: str) -> int:
        """Return the total row count of the given tables, read from their Parquet footers."""
        return self._count([folder for name in names for folder in self.folders(name)])

    def row_counts(
        self, tables: Mapping[str, str], label_col: str, count: str
    ) -> DataFrame:
        """Return one row per key in ``tables`` with the mapped table's :meth:`row_count`."""
        footers = {
            key: self._footers(self.folders(name)) for key, name in tables.items()
        }
        counts_df = row_counts(footers, label_col, count)
        return self.spark.createDataFrame(counts_df.toArrow(), counts_df.schema)

    def fingerprint(self, *names: str) -> str:
        """Return a hash that changes whenever any of the given tables changes."""
        folders = json.dumps([self._state["tables"][name]["folders"] for name in names])
        return hashlib.sha256(folders.encode()).hexdigest()

    def mark(self, name: str) -> Any:
        """Return a JSON commit metadata value, such as the input a job has already processed."""
        return self._state["marks"].get(name)

    def watch(self, listener: CommitListener) -> None:
        """Call ``listener`` with the updated warehouse and changed table names after each commit.

        It covers this Spark session's commits to this root and replaces the session's previous
        listener.
        """
        _commit_listeners[self.spark] = self.root.url, listener

    def commit(
        self,
        changes: Mapping[str, Change],
        *,
        marks: Mapping[str, Any] | None = None,
        check: Callable[[dict[str, DataFrame]], None] | None = None,
        keep_as: Mapping[str, str] | None = None,
    ) -> None:
        """Overwrite or patch the given tables in a single atomic commit.

        ``check`` validates the staged tables before they become visible to readers. If it raises,
        the commit is rolled back. ``keep_as`` maps table names to the names under which their
        pre-commit snapshots remain readable.
        """
        written_folders: list[str] = []
        try:
            staged = run_concurrently(
                self.spark,
                changes,
                lambda name: self._stage(name, changes[name], written_folders),
            )
            tables = dict(zip(changes, staged))
            if check:
                staged_dfs = {name: self._read(table) for name, table in tables.items()}
                folders = {
                    name: [*map(self._url, tables[name]["folders"])] for name in tables
                }
                check(StagedTables(staged_dfs, lambda name: self._count(folders[name])))
        except Exception:
            for folder in written_folders:
                (self.root / folder).remove()
            raise
        snapshots = {
            new: self._state["tables"][old] for old, new in (keep_as or {}).items()
        }
        self._publish(tables | snapshots, marks or {})
        url, listener = _commit_listeners.get(self.spark, (None, None))
        if url == self.root.url:
            listener(self, list(tables))

    def write_split(
        self,
        prefix: str,
        rows: DataFrame,
        side: Column,
        columns: Mapping[str, list[str]],
    ) -> dict[str, StagedAppend]:
        """Stage appends in a single pass, routing each row to the table ``prefix/side``."""
        parent = f"{prefix}/{uuid.uuid4().hex}"
        folders = self._write_partitions(rows.withColumn(_PART, side), parent)
        return {
            f"{prefix}/{name}": StagedAppend(
                rows.select(*table_cols).schema,
                [path for path in folders if _parse_partition_value(path) == name],
            )
            for name, table_cols in columns.items()
        }

    def refresh(
        self, builders: Mapping[str, Callable[[], DataFrame]], source: str
    ) -> None:
        """Build the tables that are missing or stale for the input fingerprint ``source``.

        Each table is committed separately, so a restart resumes with the remaining tables.
        """

        def build_table(name: str) -> None:
            self.commit({name: builders[name]()}, marks={f"{name}.source": source})

        stale_tables = [
            name for name in builders if self.mark(f"{name}.source") != source
        ]
        run_concurrently(self.spark, stale_tables, build_table)

    def _stage(self, name: str, change: Change, written_folders: list[str]) -> dict:
        """Write a table's change to a new directory and return the resulting table metadata."""
        folder = f"{name}/{uuid.uuid4().hex}"
        written_folders.append(folder)
        if isinstance(change, DataFrame):
            change.write.parquet(self._url(folder), compression=COMPRESSION)
            return {"schema": change.schema.jsonValue(), "folders": [folder]}

        inserts = change.add if isinstance(change, Patch) else change
        table = self._state["tables"].get(name)
        table = table or {"schema": inserts.schema.jsonValue(), "folders": []}
        if isinstance(change, StagedAppend):
            new_folders = change.folders
        elif change.remove is not None:
            return self._with_partitions_replaced(table, change, folder)
        else:
            df = cast_to_schema(inserts, StructType.fromJson(table["schema"]))
            new_folders = self._write_partitions(
                df.withColumn(_PART, lit("all")), folder
            )
        updated = (
            {"schema": table["schema"], "folders": table["folders"] + new_folders}
            if new_folders
            else table
        )
        if new_folders and len(updated["folders"]) > MAX_FOLDERS:
            return self._stage(name, self._read(updated), written_folders)
        return updated

    def _with_partitions_replaced(self, table: dict, patch: Patch, folder: str) -> dict:
        """Rewrite the partitions affected by a patch and return the resulting table metadata.

        The whole table is rewritten if it is not partitioned by the patch's key or its partitions
        have grown too large.
        """
        key_cols = patch.remove.columns
        folders = table["folders"]
        target_partitions = (
            1 + sum((self.root / path).size() for path in folders) // PARTITION_BYTES
        )
        reuse_layout = (
            table.get("key") == key_cols
            and target_partitions <= 2 * table["partitions"]
        )
        num_partitions = table["partitions"] if reuse_layout else target_partitions
        partition_expr = pmod(xxhash64(*key_cols), lit(num_partitions)).cast("string")

        keys_df = (
            patch.remove
            if patch.add is None
            else patch.remove.union(patch.add.select(*key_cols))
        )
        affected = {
            part_id
            for (part_id,) in keys_df.select(partition_expr).distinct().collect()
        }
        if not affected:
            return table
        unchanged = [
            path
            for path in folders
            if reuse_layout and _parse_partition_value(path) not in affected
        ]
        df = patch.apply(
            self._read({**table, "folders": sorted({*folders} - {*unchanged})})
        )
        df = df.withColumn(_PART, partition_expr).hint("rebalance", _PART)
        rewritten = self._write_partitions(df, folder)
        return {
            **table,
            "key": key_cols,
            "partitions": num_partitions,
            "folders": unchanged + rewritten,
        }

    def _write_partitions(self, rows: DataFrame, parent: str) -> list[str]:
        """Write one directory per non-empty partition and return their relative paths."""
        location = self.root / parent
        rows.write.partitionBy(_PART).parquet(location.url, compression=COMPRESSION)
        names = sorted(
            name for name in location.names() if name.startswith(f"{_PART}=")
        )
        if not names:
            location.remove()
        return [f"{parent}/{name}" for name in names]

    def _read(self, table: dict) -> DataFrame:
        schema = StructType.fromJson(table["schema"])
        if not table["folders"]:
            return empty_table(self.spark, schema)
        # recursiveFileLookup disables partition discovery, which would add a partition column.
        reader = self.spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(*map(self._url, table["folders"]))

    def _count(self, folders: list[str]) -> int:
        # Data directories are immutable, so their row counts are safe to cache.
        cache_key = tuple(folders)
        if cache_key not in self._counts:
            self._counts[cache_key] = self._footers(folders).count()
        return self._counts[cache_key]

    def _footers(self, folders: list[str]) -> DataFrame:
        """Read the directories with an empty schema, for row counts only."""
        if not folders:
            return empty_table(self._footer_session, StructType())
        reader = self._footer_session.read.schema(StructType()).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(*folders)

    @cached_property
    def _footer_session(self) -> SparkSession:
        return clone_session(self.spark, _FOOTER_COUNTS)

    def _publish(self, tables: dict, marks: Mapping) -> None:
        with self._lock:
            manifest = {
                "tables": {**self._state["tables"], **tables},
                "marks": {**self._state["marks"], **marks},
            }
            temp_file = self._commits / f"draft-{uuid.uuid4().hex}"
            temp_file.write_text(json.dumps(manifest))
            if not temp_file.rename(self._commit_file(self.version + 1)):
                temp_file.remove()
                raise ConcurrentCommit(
                    f"{self.root.url} has moved past commit {self.version}"
                )
            self._state, self.version = manifest, self.version + 1
            summary = ", ".join(tables or marks)
            logger.info("Commit %d in %s: %s", self.version, self.root.url, summary)

    def _commit_file(self, version: int) -> Location:
        return self._commits / f"{version:010d}.json"

    def _url(self, folder: str) -> str:
        return f"{self.root.url}/{folder}"


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]

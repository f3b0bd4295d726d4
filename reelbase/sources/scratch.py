"""Materialise intermediate results to shared storage so they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from reelbase.sources.files import Location

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, since only there a temporary folder is shared.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="reelbase-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique directory path under the scratch root."""
    return f"{get_scratch_root(spark).rstrip('/')}/reelbase-{label}-{uuid.uuid4().hex}"


def create_temp_folder(spark: SparkSession, label: str) -> str:
    """Create a directory under the scratch root that is deleted on application exit."""
    temp_dir = Location(spark, new_scratch_path(spark, label))
    temp_dir.make_folder()
    temp_dir.remove_at_exit()
    return temp_dir.url


def materialise(rows: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Evaluate ``rows`` once by writing it to scratch storage and reading it back.

    This truncates the lineage and lets Spark plan downstream joins from actual file sizes. The
    files are deleted when the enclosing :func:`scratch_scope` exits, or on application exit if
    there is none. The result is bound to ``spark``, which defaults to the session of ``rows``.
    """
    return _write_and_read(rows, spark or rows.sparkSession, _scope.get())


def materialise_and_clean_up(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise the result of ``compute`` and delete its intermediate scratch files."""
    outer_scope = _scope.get()
    with scratch_scope(spark):
        return _write_and_read(compute(), spark, outer_scope)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the files that :func:`materialise` wrote within this context."""
    scope_dir = new_scratch_path(spark, "scratch")
    token = _scope.set(scope_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        Location(spark, scope_dir).remove()


def _write_and_read(
    rows: DataFrame, spark: SparkSession, scope_dir: str | None
) -> DataFrame:
    path = (
        f"{scope_dir}/{uuid.uuid4().hex}"
        if scope_dir
        else new_scratch_path(spark, "scratch")
    )
    rows.write.parquet(path)
    if not scope_dir:
        Location(spark, path).remove_at_exit()
    return spark.read.schema(rows.schema).parquet(path)

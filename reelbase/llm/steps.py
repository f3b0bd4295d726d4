"""Helpers for running multi-pass operators."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelbase.session import session_settings
from reelbase.sources.scratch import materialise_and_clean_up

PASS_SETTINGS = {
    # Spark otherwise keeps shuffle files until their plan is garbage collected.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep batches small: the executor and its Python workers each hold several copies of one.
    "spark.sql.execution.arrow.maxBytesPerBatch": "3m",
}


def run_with_shuffle_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialise ``compute()`` to shared scratch storage and free each pass's disk space."""
    with session_settings(spark, PASS_SETTINGS):
        return materialise_and_clean_up(spark, compute)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name

"""Default Spark configuration for the jobs, and helpers to build and inspect sessions."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Beyond this many shuffle partitions, Spark by default reports only the average size of a task's
# output blocks, which hides skewed partitions from adaptive query execution (AQE).
_MAX_PARTITIONS_FOR_EXACT_SIZES = 2000
_SKEWED_BLOCK_FACTOR_KEY = "spark.shuffle.accurateBlockSkewedFactor"

SETTINGS = {
    # AQE chooses broadcast joins from runtime statistics and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    _SKEWED_BLOCK_FACTOR_KEY: "2",
    # The rows of a hot key compress well, so its partition looks smaller than it is.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Keep a few thousand sketches in a hash map before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Iterative and multi-table jobs generate more classes than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "reelbase",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one set by the submit environment."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            spark.conf.set(key, value)


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Create a new session with the configuration of ``spark``, overridden by ``settings``."""
    session = spark.newSession()
    for key, value in (
        spark.conf.getAll | settings
    ).items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Return whether AQE will detect and split skewed join partitions in this session."""
    get_conf = spark.conf.get
    required_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    )
    if any(get_conf(key).lower() != "true" for key in required_flags):
        return False
    initial_partitions = get_conf(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    if (
        int(initial_partitions or get_conf("spark.sql.shuffle.partitions"))
        <= _MAX_PARTITIONS_FOR_EXACT_SIZES
    ):
        return True
    # This setting only takes effect if it was set at application startup.
    return float(spark.sparkContext.getConf().get(_SKEWED_BLOCK_FACTOR_KEY, "-1")) > 0

"""Audit logging for movie inserts and blocked film deletes.

Pending entries are held as one row per change with a ``copies`` count. :func:`assign_log_ids`
expands them into log rows and assigns their ids.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit

from reelbase.plans.ordering import with_row_number
from reelbase.plans.rows import repeat_rows

# The (action, status, message) of each log entry type.
MOVIE_INSERTED = ("INSERT MOVIE", "SUCCESS", None)
DELETE_BLOCKED = (
    "DELETE MOVIE",
    "FAILED",
    "Movie has oscar nominations — deletion cannot be performed",
)


def build_pending_entries(
    changes: DataFrame, entry_type: tuple[str, str, str | None], copies: Column
) -> DataFrame:
    """Build one pending entry per change, with the change's timestamp and a ``copies`` count."""
    action, status, message = entry_type
    return changes.select(
        "change_id",
        lit(action).alias("action"),
        lit(status).alias("status"),
        lit(message).cast("string").alias("error_message"),
        col("changed_at").alias("log_time"),
        copies.cast("bigint").alias("copies"),
    )


def assign_log_ids(pending: DataFrame, log: DataFrame) -> DataFrame:
    """Return the rows to append to ``log``, numbered after its maximum id by time and action."""
    entries = repeat_rows(pending, "copies", "copy")
    numbered = with_row_number(
        entries, ["log_time", "action", "change_id", "copy"], "log_id"
    )
    return numbered.withColumn("log_id", col("log_id") + max_log_id(log)).select(
        *log.columns
    )


def max_log_id(log: DataFrame) -> Column:
    """Return the maximum log id, or 0 if empty. Ids only increase, so the latest entries suffice."""
    return log.select(coalesce(F.max("log_id"), lit(0))).scalar()


def sort_newest_first(log: DataFrame) -> DataFrame:
    return log.orderBy(desc("log_id"))

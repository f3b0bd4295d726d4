"""Streaming aggregation of the audit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, isnotnull, to_date

from reelbase.jobs.stored import open_inputs_and_warehouse
from reelbase.streaming.runner import (
    AVAILABLE_NOW,
    Changes,
    TriggerConfig,
    read_table_or_empty,
    run_stream,
)

_GROUP = ("log_day", "action", "status")


def aggregate_daily_activity(log: DataFrame) -> DataFrame:
    """Return the entry count and latest timestamp per day, action and status (batch or stream)."""
    dated_df = log.filter(isnotnull("log_time")).withColumn(
        "log_day", to_date("log_time")
    )
    return dated_df.groupBy(*_GROUP).agg(
        count("*").alias("entries"), F.max("log_time").alias("last_time")
    )


def stream_audit_activity(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain log entry counts per day, action and status in ``audit_activity``.

    The state store holds one running total per group, so state grows with the number of days rather
    than entries. Each micro-batch emits only the totals it updated.
    """
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)

    def merge_totals(updates_df: DataFrame) -> Changes:
        # Totals never decrease, so the max of the stored and updated values is the latest.
        grouped = (
            read_table_or_empty(warehouse, "audit_activity")
            .unionByName(updates_df)
            .groupBy(*_GROUP)
        )
        max_exprs = (F.max(name).alias(name) for name in ("entries", "last_time"))
        return {"audit_activity": grouped.agg(*max_exprs)}

    totals_df = aggregate_daily_activity(
        inputs.stream("audit_log", pace.files_per_batch)
    )
    run_stream("audit_activity", totals_df, warehouse, merge_totals, pace)
    return read_table_or_empty(warehouse, "audit_activity")

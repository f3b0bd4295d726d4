"""Commit streaming micro-batches to a warehouse with exactly-once semantics."""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from reelbase.plans.patch import Patch
from reelbase.schemas import STREAM_TABLES
from reelbase.sources.scratch import materialise, scratch_scope
from reelbase.storage.warehouse import Warehouse

Changes = Mapping[str, DataFrame | Patch]


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger and micro-batch size settings for a streaming query.

    Without ``interval``, the query processes the available files and terminates. With an interval
    such as ``"1 minute"``, it polls for new files until stopped.
    """

    files_per_batch: int | None = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def read_table_or_empty(warehouse: Warehouse, table_name: str) -> DataFrame:
    """Read a stream's target table, or return an empty DataFrame before the first micro-batch."""
    return warehouse.table_or_empty(table_name, STREAM_TABLES[table_name])


def run_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    compute_changes: Callable[[DataFrame], Changes],
    trigger_config: TriggerConfig = AVAILABLE_NOW,
) -> None:
    """Commit ``compute_changes(batch_df)`` per micro-batch, resuming from ``name``'s checkpoint.

    On restart, Spark replays its last incomplete micro-batch. The batch is skipped if the batch ID
    stored in the warehouse shows that it was already committed.
    """
    spark = warehouse.spark
    batch_id_key = f"stream.{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            # Consuming the batch once also lets a stateful query commit its state for this batch.
            materialised_df = materialise(batch_df, spark)
            if warehouse.mark(batch_id_key) != batch_id:
                warehouse.commit(
                    compute_changes(materialised_df), marks={batch_id_key: batch_id}
                )

    checkpoint_dir = warehouse.root / f"_streams/{name}"
    if warehouse.mark(batch_id_key) is not None and not checkpoint_dir.exists():
        raise RuntimeError(
            f"{checkpoint_dir.url} is lost, so the stream would repeat its input."
        )
    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    query = writer.option("checkpointLocation", checkpoint_dir.url).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()

"""Join and sort a large link table in blocks that are shuffled in a compressed columnar format.

Spark shuffles row by row, which takes two to three times the bytes that Parquet needs for ids and
names. Here each task serializes its rows for a block into one Parquet payload instead.
"""

import math
import sys
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    explode,
    lit,
    pmod,
    sequence,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

ROWS_PER_BLOCK = 300_000
SAMPLES_PER_BLOCK = 100
ROWS_PACKED_AT_ONCE = 1_000_000

# With more blocks, each payload would hold too few rows to compress well.
MAX_BLOCKS = 2000

_PARCEL = "block int, parcel binary"


@dataclass(frozen=True)
class Blocks:
    """The block ``count`` for a table of distinct rows, and a ``sample`` to balance the blocks."""

    count: int
    sample: DataFrame

    def lookup(self, rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
        """Inner join ``rows`` to a ``table`` that is unique on ``key``.

        Rows with a hot key are salted across all blocks, and the matching row of ``table`` is
        replicated to every block.
        """
        key_counts = self.sample.groupBy(key).count()
        hot_keys = [
            value
            for value, _ in key_counts.where(
                col("count") > SAMPLES_PER_BLOCK / 4
            ).collect()
        ]
        is_hot = col(key).isin(hot_keys)
        key_block = pmod(F.hash(key), lit(self.count))
        salted_block = pmod(F.hash(*rows.columns), lit(self.count))
        all_blocks = sequence(lit(0), lit(self.count - 1))
        target_blocks = explode(when(is_hot, all_blocks).otherwise(array(key_block)))
        schema = rows.join(table, key).schema
        empty_result = to_arrow_schema(schema).empty_table()

        def serialize(batches: Batches) -> Batches:
            for chunk in _coalesce_batches(batches):
                chunk = chunk.sort_by([("_block", "ascending"), (key, "ascending")])
                end_offsets = np.bincount(chunk["_block"].to_numpy()).cumsum()
                yield _serialize_blocks(chunk.drop_columns("_block"), end_offsets)

        def join_block(left: pa.Table, right: pa.Table) -> pa.Table:
            if not (len(left) and len(right)):
                return empty_result
            left = _deserialize_blocks(left)
            right = _deserialize_blocks(right)
            joined = left.join(right, key, join_type="inner", use_threads=False)
            return joined.select(empty_result.column_names).cast(empty_result.schema)

        left = rows.withColumn(
            "_block", when(is_hot, salted_block).otherwise(key_block)
        )
        right = table.withColumn("_block", target_blocks)
        left, right = (
            side.mapInArrow(serialize, _PARCEL).groupBy("block")
            for side in (left, right)
        )
        return left.cogroup(right).applyInArrow(join_block, schema)

    def sort(self, rows: DataFrame, sampled_keys: DataFrame) -> DataFrame:
        """Sort by the columns of ``sampled_keys``, nulls last. They must uniquely identify a row.

        ``sampled_keys`` holds the sort keys of ``sample`` and determines the block boundaries.
        """
        sort_columns = sampled_keys.columns
        sort_order = [(name, "ascending") for name in sort_columns]
        sorted_sample = sampled_keys.toArrow().sort_by(sort_order)
        bound_indices = np.arange(1, self.count) * len(sorted_sample) // self.count
        bounds = (
            sorted_sample.take(bound_indices) if len(sorted_sample) else sorted_sample
        )

        def serialize(batches: Batches) -> Batches:
            for chunk in _coalesce_batches(batches):
                keys = pa.concat_tables(
                    [chunk.select(sort_columns), bounds], promote_options="permissive"
                )
                indices = pc.sort_indices(keys, sort_order).to_numpy()
                is_row = indices < len(chunk)
                yield _serialize_blocks(
                    chunk.take(indices[is_row]), [*is_row.cumsum()[~is_row], len(chunk)]
                )

        def deserialize(batches: Batches) -> Batches:
            for payloads in filter(len, batches):
                yield from _deserialize_blocks(payloads).to_batches()

        partitioned = rows.mapInArrow(serialize, _PARCEL).repartitionById(
            self.count, "block"
        )
        deserialized = partitioned.mapInArrow(deserialize, rows.schema)
        return deserialized.sortWithinPartitions(*map(asc_nulls_last, sort_columns))


def plan_blocks(table: DataFrame, rows: int) -> Blocks | None:
    """Plan a stored table's blocks. Return ``None`` for too few or too many ``rows`` to benefit."""
    if not ROWS_PER_BLOCK < rows <= MAX_BLOCKS * ROWS_PER_BLOCK:
        return None
    spark = table.sparkSession
    num_blocks = max(
        math.ceil(rows / ROWS_PER_BLOCK), spark.sparkContext.defaultParallelism
    )
    sample = table.sample(min(1.0, num_blocks * SAMPLES_PER_BLOCK / rows), seed=0)
    return Blocks(num_blocks, spark.createDataFrame(sample.toArrow(), table.schema))


def _coalesce_batches(batches: Batches) -> Iterator[pa.Table]:
    buffer, num_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        num_rows += len(batch)
        if num_rows >= ROWS_PACKED_AT_ONCE:
            yield pa.Table.from_batches(buffer).combine_chunks()
            buffer, num_rows = [], 0
    if num_rows:
        yield pa.Table.from_batches(buffer).combine_chunks()


def _serialize_blocks(rows: pa.Table, end_offsets: Sequence[int]) -> pa.RecordBatch:
    """Serialize each non-empty block to Parquet. Block ``n`` ends before ``end_offsets[n]``."""
    string_columns = (
        field.name for field in rows.schema if pa.types.is_string(field.type)
    )
    options = {
        "compression": "zstd",
        "column_encoding": dict.fromkeys(string_columns, "DELTA_BYTE_ARRAY"),
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    block_ids, payloads = [], []
    for block_id, (start, end) in enumerate(pairwise([0, *end_offsets])):
        if start < end:
            sink = pa.BufferOutputStream()
            pq.write_table(rows[start:end], sink, **options)
            block_ids.append(block_id)
            payloads.append(sink.getvalue().to_pybytes())
    return pa.record_batch(
        {"block": pa.array(block_ids, pa.int32()), "parcel": payloads}
    )


def _deserialize_blocks(payloads: pa.Table | pa.RecordBatch) -> pa.Table:
    files = (
        pq.ParquetFile(pa.BufferReader(payload.as_buffer()))
        for payload in payloads["parcel"]
    )
    return pa.concat_tables(file.read(use_threads=False) for file in files)

"""Pack tokenized document pieces into fixed-length training sequences."""

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from reelbase.llm.packing_plan import Combination, plan_sequences
from reelbase.llm.steps import (
    PASS_SETTINGS,
    run_with_shuffle_cleanup,
    unique_column_name,
)
from reelbase.llm.tokens import ID_BYTES
from reelbase.plans.ordering import with_row_number
from reelbase.session import session_settings
from reelbase.sources.scratch import materialise


def pack_pieces(
    pieces: DataFrame, window: int = 2048, depth: int = 3, bins: int = 256
) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` within that sequence.

    ``pieces`` must have ``doc_id``, ``start`` and a ``length`` from 1 to ``window``, as returned by
    :func:`reelbase.llm.tokens.tokenize_into_pieces`; any other length raises an error. For
    planning, lengths are rounded up to one of ``bins`` sizes, wasting half a bin per piece on
    average. Only the size histogram is collected to the driver. See :func:`plan_sequences` for
    ``depth``.

    Pieces are contiguous within a sequence. Duplicate rows are packed like any others, and ties
    are broken by ``doc_id`` and ``start``. Existing ``sequence_id`` and ``offset`` columns are
    overwritten; all other columns are preserved. Empty input returns an empty DataFrame.
    """
    pieces = pieces.drop("sequence_id", "offset")
    join_key = unique_column_name(pieces, "piece")
    with session_settings(pieces.sparkSession, PASS_SETTINGS):
        keyed_df = materialise(
            pieces.withColumn(join_key, monotonically_increasing_id())
        )
    lengths_df = keyed_df.select(
        col(join_key).alias("piece"), "doc_id", "start", "length"
    )
    placements_df = run_with_shuffle_cleanup(
        keyed_df.sparkSession,
        lambda: _assign_placements(lengths_df, window, depth, bins),
    )
    return keyed_df.join(
        placements_df.withColumnRenamed("piece", join_key), join_key
    ).drop(join_key)


def assemble_sequences(
    packed_df: DataFrame, window: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence, with ``ids`` padded to ``window`` and the piece ``lengths``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids")))
    sequences_df = packed_df.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    padded_ids = rpad(ids, window * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little")))
    lengths = col("pieces.length").alias("lengths")
    return sequences_df.select("sequence_id", padded_ids.alias("ids"), lengths)


def _assign_placements(
    pieces: DataFrame, window: int, depth: int, bins: int
) -> DataFrame:
    bins = min(bins, window)
    length = col("length")
    binned_length = when(length.between(1, window), ceil(length * bins / window))
    binned_df = pieces.withColumn("size", binned_length)
    counts = dict(binned_df.groupBy("size").count().collect())
    if None in counts:
        raise ValueError(
            f"{counts[None]} piece(s) do not have a length from 1 to {window}."
        )
    plan = plan_sequences(
        np.array([counts.get(size, 0) for size in range(bins + 1)]), depth
    )
    # The slot table has only a few rows per bin, regardless of input size.
    slots_df = pieces.sparkSession.createDataFrame(_plan_to_slots(plan))

    # Range partitioning splits a frequent size across tasks, which avoids skew when numbering rows.
    ranked_df = with_row_number(
        binned_df, ["size", "doc_id", "start", "length", "piece"], "rank"
    )
    rank = col("rank")
    in_slot = rank.between(col("first"), col("last"))
    assigned_df = ranked_df.join(broadcast(slots_df), "size").filter(in_slot)
    assigned_df = assigned_df.withColumn(
        "sequence_id", col("first_sequence") + rank - col("first")
    )
    end_offset = F.sum(length).over(
        Window.partitionBy("sequence_id").orderBy(rank.desc())
    )
    return assigned_df.select(
        "piece", "sequence_id", (end_offset - length).alias("offset")
    )


def _plan_to_slots(plan: list[tuple[Combination, int]]) -> pa.Table:
    """Build a table mapping ranges of pieces, ranked by size, to consecutive sequence ids."""
    runs_by_size = defaultdict(list)
    first_sequence = 0
    for combination, repeats in plan:
        for size in combination:
            runs_by_size[size].append((first_sequence, repeats))
        first_sequence += repeats
    slots, rank = [], 1
    for size in sorted(runs_by_size):
        for first_sequence, repeats in runs_by_size[size]:
            slots.append((size, rank, rank + repeats - 1, first_sequence))
            rank += repeats
    columns = np.array(slots, np.int64).reshape(-1, 4).T
    return pa.table(list(columns), ["size", "first", "last", "first_sequence"])

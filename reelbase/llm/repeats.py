"""Deduplicate passages across documents by iteratively doubling the window width.

A long window can be a duplicate only if all the short windows inside it are. All windows of a seed
width are checked against the corpus, then only the duplicates are extended to twice the width, and
so on while candidates remain. The last level is capped at the minimum passage length: every longer
duplicate consists of such windows, so further levels would not mark any more words.

Texts are shuffled once, into blocks of bounded size. At each level a block sends the hashes of its
distinct candidates to the shards that own them, and receives one bit per hash. This limits skew:
even a passage shared by a third of all documents costs only one entry per block.
"""

from collections.abc import Callable
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from reelbase.llm.steps import unique_column_name
from reelbase.llm.words import WordBatch, distinct_rows
from reelbase.plans.rows import get_parallelism
from reelbase.sources.scratch import materialise

_RESULT_SCHEMA = "n_words bigint, n_removed bigint, removed array<struct<start: bigint, end: bigint>>"

# A request from a block to a shard holds hashes, and the response holds a bitmap. A negative shard
# id marks a state message that carries a block's candidate positions to its own next level.
_MESSAGE_SCHEMA = (
    "block int, shard int, entries bigint, content binary, first_ids binary"
)
_ARROW_MESSAGE_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "shard": pa.int32(),
        "entries": pa.int64(),
        "content": pa.binary(),
        "first_ids": pa.binary(),
    }
)
_BLOCKS_PER_SHARD = 3
# Minimum size counted per row, so that blocks of empty texts are also bounded.
_MIN_ROW_BYTES = 32
_MAX_ID = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 13,
    seed_words: int = 4,
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """Remove every window of ``min_words`` words that also occurs under a smaller ``doc_id``.

    Returns ``docs`` with the deduplicated ``text``, plus ``n_words`` (before removal),
    ``n_removed`` and the ``removed`` ranges of word positions, end exclusive. Existing columns with
    these names are overwritten. Words are removed with their trailing whitespace; all other
    formatting is preserved. Windows are taken from the original text and compared by 128-bit hash.

    Null and empty texts have no words and are unchanged. Rows with the same ``doc_id`` are not
    deduplicated against each other, and null ids sort last. Empty input returns an empty DataFrame.

    A task holds about ``block_bytes`` of text at a time, or one longer text, and needs roughly 30
    times that in memory. Every block writes to every shard, so terabyte-scale inputs produce many
    small messages. Use larger blocks to reduce the overhead: 8 MB for 1 TB, and 64 MB for 100 TB.
    """
    if min(min_words, seed_words) < 1:
        raise ValueError("A window has at least one word.")
    widths = [min(seed_words, min_words)]
    while widths[-1] < min_words:
        widths.append(min(2 * widths[-1], min_words))

    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    docs = docs.drop(*result_schema.names)
    total_bytes, max_duplicate_bytes = _compute_byte_sizes(docs)
    num_tasks = get_parallelism(docs.sparkSession)
    num_blocks = num_tasks * (1 + total_bytes // (num_tasks * block_bytes))
    num_shards = num_tasks * (
        1 + total_bytes // (num_tasks * block_bytes * _BLOCKS_PER_SHARD)
    )

    def partition_and_group(rows: DataFrame, id_col: str) -> GroupedData:
        # Partition by id, since hash partitioning a few large groups would skew the tasks.
        return rows.repartitionById(num_tasks, id_col).groupBy(id_col)

    block_col = unique_column_name(docs, "block")
    if max_duplicate_bytes <= block_bytes:
        assigned_df = docs.withColumn(
            block_col, pmod(F.hash("doc_id", "text"), lit(num_blocks))
        )
    else:
        # Duplicate rows differ only by position. Materialise to keep blocks stable across retries.
        position_hash = F.hash(monotonically_increasing_id())
        assigned_df = materialise(
            docs.withColumn(block_col, pmod(position_hash, lit(num_blocks)))
        )
    docs_by_block = partition_and_group(assigned_df, block_col)

    def cogroup_with_responses(requests_df: DataFrame):
        responses_df = partition_and_group(requests_df, "shard").applyInArrow(
            _find_cross_block_duplicates, _MESSAGE_SCHEMA
        )
        return docs_by_block.cogroup(partition_and_group(responses_df, "block"))

    def build_seed_requests(block_key: tuple, rows: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows, num_shards)
        return block.ask(
            block_key[0].as_py(),
            block.words.window_starts(widths[0]),
            widths[0],
            min_words,
        )

    def make_request_builder(short_width: int, long_width: int) -> Callable:
        def build_requests(
            block_key: tuple, rows: pa.Table, responses: pa.Table
        ) -> pa.Table:
            if not len(responses):
                return _ARROW_MESSAGE_SCHEMA.empty_table()
            block = _DocumentBlock(rows, num_shards)
            starts = block.extended(
                block.repeated(responses, short_width, only_later=False),
                short_width,
                long_width,
            )
            return block.ask(block_key[0].as_py(), starts, long_width, min_words)

        return build_requests

    def remove_duplicates(rows: pa.Table, responses: pa.Table) -> pa.Table:
        block = _DocumentBlock(rows.drop_columns(block_col), num_shards)
        return block.without(
            block.repeated(responses, min_words, only_later=True), min_words
        )

    requests_df = docs_by_block.applyInArrow(build_seed_requests, _MESSAGE_SCHEMA)
    for short_width, long_width in pairwise(widths):
        requests_df = cogroup_with_responses(requests_df).applyInArrow(
            make_request_builder(short_width, long_width), _MESSAGE_SCHEMA
        )
    return cogroup_with_responses(requests_df).applyInArrow(
        remove_duplicates, StructType([*docs.schema, *result_schema])
    )


def _compute_byte_sizes(docs: DataFrame) -> tuple[int, int]:
    """Return the total text bytes and the maximum bytes in duplicates of one (id, text) pair."""
    size = greatest(octet_length("text"), lit(_MIN_ROW_BYTES)).alias("size")
    counts_df = docs.groupBy(xxhash64("doc_id", "text"), size).count()
    group_bytes = col("size") * col("count")
    return counts_df.select(
        *map(zeroifnull, (F.sum(group_bytes), F.max(group_bytes - col("size"))))
    ).first()


class _DocumentBlock:
    """One block's documents, sorted so that their order is stable across levels and task retries."""

    def __init__(self, rows: pa.Table, num_shards: int):
        self._rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self._ids = self._rows["doc_id"].cast(pa.int64()).fill_null(_MAX_ID).to_numpy()
        self._shards = num_shards
        self.words = WordBatch(self._rows["text"].combine_chunks())

    def ask(
        self, block_id: int, starts: np.ndarray, width: int, final_width: int
    ) -> pa.Table:
        """Build the requests that check whether other blocks contain the windows at ``starts``.

        Below the final width, 32 hash bits suffice: a collision only adds a candidate.
        """
        if not len(starts):
            return _ARROW_MESSAGE_SCHEMA.empty_table()
        hashes, _, first_ids = self._distinct(starts, width)
        shard_ids, send_order = self._routes(hashes)
        candidate_bitmap = np.packbits(self.words.covered(starts, 1)).tobytes()
        messages = [(block_id, -1 - block_id, len(self.words), candidate_bitmap, None)]
        for hash_indices in np.split(
            send_order, np.flatnonzero(np.diff(shard_ids[send_order])) + 1
        ):
            if width == final_width:
                payload = (
                    hashes[hash_indices].tobytes(),
                    first_ids[hash_indices].tobytes(),
                )
            else:
                payload = hashes[hash_indices, 1].astype(np.uint32).tobytes(), None
            messages.append(
                (block_id, shard_ids[hash_indices[0]], len(hash_indices), *payload)
            )
        return pa.table(list(map(list, zip(*messages))), schema=_ARROW_MESSAGE_SCHEMA)

    def repeated(self, responses: pa.Table, width: int, only_later: bool) -> np.ndarray:
        """Return the start positions of candidates that also occur in another document.

        With ``only_later``, the other document must have a smaller ``doc_id``.
        """
        if not len(responses):
            return np.zeros(0, np.int64)
        candidate_mask, *response_masks = (
            np.unpackbits(np.frombuffer(row["content"], np.uint8), count=row["entries"])
            for row in responses.sort_by("shard")
            .select(["entries", "content"])
            .to_pylist()
        )
        starts = np.flatnonzero(candidate_mask)
        hashes, hash_indices, first_ids = self._distinct(starts, width)
        is_duplicate = np.zeros(len(hashes), bool)
        is_duplicate[self._routes(hashes)[1]] = np.concatenate(response_masks)
        has_earlier_match = (
            self._ids[self.words.owners[starts]] > first_ids[hash_indices]
        )
        if not only_later:
            is_duplicate[hash_indices[has_earlier_match]] = True
        return starts[is_duplicate[hash_indices] | has_earlier_match]

    def extended(
        self, starts: np.ndarray, short_width: int, long_width: int
    ) -> np.ndarray:
        """Return the start positions of long windows whose short windows are all in ``starts``."""
        first = starts[: short_width - long_width]
        last = starts[long_width - short_width :]
        row_indices = self.words.owners
        return first[
            (last - first == long_width - short_width)
            & (row_indices[first] == row_indices[last])
        ]

    def without(self, starts: np.ndarray, width: int) -> pa.Table:
        """Return the rows with the windows at ``starts`` removed from their texts."""
        words = self.words
        removal_mask = words.covered(starts, width)
        n_removed = words.sum_per_text(removal_mask)
        texts = self._rows["text"].cast(pa.binary()).to_pylist()
        ranges = [[] for _ in texts]
        for row in np.flatnonzero(n_removed):
            row_mask = removal_mask[
                words.ends[row] - words.counts[row] : words.ends[row]
            ]
            word_bounds = np.flatnonzero(np.diff(row_mask, prepend=False, append=False))
            texts[row] = _remove_word_ranges(texts[row], word_bounds)
            ranges[row] = list(
                zip(word_bounds[::2].tolist(), word_bounds[1::2].tolist())
            )
        columns = dict(zip(self._rows.column_names, self._rows.columns))
        range_type = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
        return pa.table(
            {
                **columns,
                "text": pa.array(texts, pa.binary()).view(pa.string()),
                "n_words": words.counts,
                "n_removed": n_removed,
                "removed": pa.array(ranges, range_type),
            }
        )

    def _distinct(self, starts: np.ndarray, width: int) -> tuple[np.ndarray, ...]:
        """Return the distinct hashes, each window's index into them, and the minimum id per hash."""
        hashes, hash_indices = distinct_rows(self.words.window_hashes(starts, width))
        return (
            hashes,
            hash_indices,
            _min_id_per_group(
                self._ids[self.words.owners[starts]], hash_indices, len(hashes)
            ),
        )

    def _routes(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the shard id of each hash and the order in which the hashes are sent."""
        shard_ids = (hashes[:, 0] % np.uint64(self._shards)).astype(
            np.min_scalar_type(self._shards)
        )
        return shard_ids, np.argsort(shard_ids, kind="stable")


def _find_cross_block_duplicates(messages: pa.Table) -> pa.Table:
    """Flag each hash that another block also sent, requiring a smaller id if ids are provided."""
    if messages["shard"][0].as_py() < 0:
        return messages
    entry_counts = messages["entries"].to_numpy()
    hashes = np.frombuffer(b"".join(messages["content"].to_pylist()), np.uint32)
    distinct_hashes, hash_indices = distinct_rows(
        hashes.reshape(entry_counts.sum(), -1)
    )
    if messages["first_ids"].null_count:
        is_duplicate = np.bincount(hash_indices)[hash_indices] > 1
    else:
        ids = np.frombuffer(b"".join(messages["first_ids"].to_pylist()), np.int64)
        is_duplicate = (
            _min_id_per_group(ids, hash_indices, len(distinct_hashes))[hash_indices]
            < ids
        )
    bitmaps = [
        np.packbits(mask).tobytes()
        for mask in np.split(is_duplicate, np.cumsum(entry_counts)[:-1])
    ]
    columns = [
        messages["block"],
        messages["shard"],
        entry_counts,
        bitmaps,
        [None] * len(bitmaps),
    ]
    return pa.table(columns, schema=_ARROW_MESSAGE_SCHEMA)


def _min_id_per_group(
    ids: np.ndarray, groups: np.ndarray, num_groups: int
) -> np.ndarray:
    min_ids = np.full(num_groups, _MAX_ID)
    np.minimum.at(min_ids, groups, ids)
    return min_ids


def _remove_word_ranges(text: bytes, word_bounds: np.ndarray) -> bytes:
    """Remove the word ranges in ``word_bounds``, which alternates start and exclusive end indices."""
    data = np.frombuffer(text, np.uint8)
    in_word = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    word_starts = np.flatnonzero(in_word & np.diff(in_word, prepend=False))
    byte_bounds = [
        0,
        *np.append(word_starts, len(text))[word_bounds].tolist(),
        len(text),
    ]
    return b"".join(
        text[start:end] for start, end in zip(byte_bounds[::2], byte_bounds[1::2])
    )

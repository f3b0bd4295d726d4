"""Word shingle sets and their Jaccard similarity."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    arrow_udf,
    ceil,
    least,
    lit,
    sort_array,
)

from reelbase.llm.expressions import let
from reelbase.llm.words import WordBatch, iter_batch_slices

_SHINGLE_SET_SCHEMA = "size bigint, digest binary, values array<bigint>"


def shingle_set(
    text: Column | str, width: int, sketch_size: int | None = None
) -> Column:
    """Return the distinct ``width``-word shingles of a text, after ASCII lowercasing.

    A text with fewer words yields one shingle, and a text with no words yields none. The result is
    a struct with the set's ``size``, its 128-bit ``digest``, and the 64-bit shingle hash ``values``
    in ascending order. If ``sketch_size`` is given, ``values`` is truncated to a bottom-k sketch.
    """

    def build_shingle_sets(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for batch_slice in iter_batch_slices(texts):
                sets = _hash_shingles(texts[batch_slice], width)
                columns = {
                    "size": pa.array(map(len, sets), pa.int64()),
                    "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
                    "values": pa.array(
                        [s[:sketch_size] for s in sets], pa.list_(pa.int64())
                    ),
                }
                yield pa.record_batch(columns).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not inline it into every filter on its result.
    return arrow_udf(build_shingle_sets, _SHINGLE_SET_SCHEMA).asNondeterministic()(text)


def _hash_shingles(texts: pa.Array, width: int) -> list[np.ndarray]:
    words = WordBatch(pc.ascii_lower(texts))

    def hash_windows(starts: np.ndarray, length: int) -> np.ndarray:
        return words.window_hashes(starts, length)[:, 0].astype(np.int64)

    ends = np.cumsum(np.maximum(words.counts - width + 1, 0))
    sets = np.split(hash_windows(words.window_starts(width), width), ends[:-1])
    for i in np.flatnonzero((words.counts > 0) & (words.counts < width)):
        sets[i] = hash_windows(words.ends[[i]] - words.counts[i], words.counts[i])
    sorted_sets = map(np.sort, sets)
    return [
        np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])
        for hashes in sorted_sets
    ]


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch settings for near-duplicate detection.

    Attributes:
        shingle_words: number of words per shingle.
        percent: minimum Jaccard similarity of the shingle sets, as a percentage.
        sketch_size: number of hash values in a set's bottom-k sketch.
        miss_rate: maximum probability that the sketch filter rejects a near-duplicate pair.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_rate: float = 1e-9

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and a percentage is from 1 to 100."
            )
        if not self.least_agreement:
            raise ValueError(
                "The sketch is too small for this similarity and miss rate."
            )

    @property
    def least_agreement(self) -> int:
        """Minimum number of shared values required in a full union sketch, given ``miss_rate``."""
        k, p = self.sketch_size, self.percent / 100
        binomial_pmf = (comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k))
        return sum(cdf <= self.miss_rate for cdf in accumulate(binomial_pmf))

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap between a set of this size and any near duplicate of it."""
        return ceil(size * self.percent / 100)

    def suffices(
        self, overlap: Column, left_size: Column, right_size: Column
    ) -> Column:
        """Return whether two sets with ``overlap`` shared shingles meet the Jaccard threshold."""
        return 100 * overlap >= self.percent * (left_size + right_size - overlap)

    def is_likely(self, left: Column, right: Column) -> Column:
        """Return whether two sketches form a candidate pair, based on the sketch of their union."""

        def is_candidate(union: Column) -> Column:
            overlap = F.size(array_intersect(array_intersect(left, right), union))
            return overlap >= least(
                lit(self.least_agreement), self.least_overlap(F.size(union))
            )

        return let(
            F.slice(sort_array(array_union(left, right)), 1, self.sketch_size),
            is_candidate,
        )

    def is_linked(self, left: Column, right: Column) -> Column:
        """Return whether two full shingle sets meet the Jaccard threshold."""
        sets = array_intersect(left, right), left, right
        return self.suffices(*(F.size(hashes).cast("bigint") for hashes in sets))

    def ties_between(
        self, left_block: Column | str, right_block: Column | str
    ) -> Column:
        """Return a minimal set of edges connecting components with near duplicates across blocks.

        A block is an array of full shingle sets, each a struct with ``component`` and ``values``.
        """

        def find_edges(left_blocks: pa.Array, right_blocks: pa.Array) -> pa.Array:
            edges = [
                self._ties(a.values, b.values)
                for a, b in zip(left_blocks, right_blocks)
            ]
            return pa.array(
                edges, pa.list_(pa.struct({"high": pa.int64(), "low": pa.int64()}))
            )

        return arrow_udf(find_edges, "array<struct<high: bigint, low: bigint>>")(
            left_block, right_block
        )

    def _ties(
        self, left: pa.StructArray, right: pa.StructArray
    ) -> list[tuple[int, int]]:
        sets = left.field("values"), right.field("values")
        left_sizes, right_sizes = (side.value_lengths().to_numpy() for side in sets)
        rows, columns = np.nonzero(
            self.suffices(_intersection_sizes(*sets), left_sizes[:, None], right_sizes)
        )
        left_ids, right_ids = (
            block.field("component").to_numpy() for block in (left, right)
        )
        return _spanning_forest_edges(
            zip(left_ids[rows].tolist(), right_ids[columns].tolist())
        )


def _intersection_sizes(
    left_sets: pa.ListArray, right_sets: pa.ListArray
) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes of ``left_sets`` and ``right_sets``."""
    common = pa.array(np.intersect1d(left_sets.flatten(), right_sets.flatten()))

    def build_incidence_matrix(sets: pa.ListArray) -> np.ndarray:
        rows = np.repeat(np.arange(len(sets)), sets.value_lengths())
        matrix = np.zeros((len(sets), len(common) + 1))
        matrix[rows, pc.index_in(sets.flatten(), common).fill_null(-1).to_numpy()] = 1
        return matrix[:, :-1]

    return build_incidence_matrix(left_sets) @ build_incidence_matrix(right_sets).T


def _spanning_forest_edges(edges: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """Return a spanning forest of ``edges`` as (higher id, lower id) pairs, using union-find."""
    parent = {}

    def find_root(node: int) -> int:
        path = []
        while node in parent:
            path.append(node)
            node = parent[node]
        parent.update(dict.fromkeys(path, node))
        return node

    for edge in set(edges):
        low, high = sorted(map(find_root, edge))
        if low != high:
            parent[high] = low
    return list(parent.items())

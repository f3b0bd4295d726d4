"""Word splitting and sliding word windows over a batch of texts, for use in Arrow tasks."""

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BATCH_BYTES = 2 << 20

# 2^64 divided by the golden ratio. It is odd, so multiplying by it is invertible modulo 2^64.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def iter_batch_slices(
    texts: pa.Array, target_bytes: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield slices of whole texts, about ``target_bytes`` each, to bound a task's memory use."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(ends // target_bytes)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def to_utf8_bytes(texts: pa.Array) -> np.ndarray:
    """Return the UTF-8 bytes of each text, treating null as empty."""
    return texts.fill_null("").cast(pa.large_binary()).to_numpy(zero_copy_only=False)


def distinct_rows(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a matrix's distinct rows in first-seen order, and each input row's index into them."""
    values = np.ascontiguousarray(values)
    row_type = pa.binary(values.shape[1] * values.itemsize)
    rows = pa.Array.from_buffers(
        row_type, len(values), [None, pa.py_buffer(values.ravel())]
    )
    inverse_indices = rows.dictionary_encode().indices.to_numpy()
    distinct = np.empty(
        (inverse_indices.max(initial=-1) + 1, values.shape[1]), values.dtype
    )
    distinct[inverse_indices] = values
    return distinct, inverse_indices


class WordBatch:
    """The words of a batch of texts, flattened into one array. A null text has no words.

    Attributes:
        values: the flattened words.
        owners: index of the source text of each word.
        counts: number of words in each text.
        ends: exclusive end offset of each text in ``values``.
    """

    def __init__(self, texts: pa.Array):
        parts = pc.ascii_split_whitespace(texts.fill_null(""))
        is_word = pc.greater(pc.binary_length(parts.flatten()), 0)
        self.values = parts.flatten().filter(is_word)
        self.owners = pc.list_parent_indices(parts).filter(is_word).to_numpy()
        self.counts = np.bincount(self.owners, minlength=len(texts))
        self.ends = np.cumsum(self.counts)

    def __len__(self) -> int:
        return len(self.owners)

    def window_starts(self, width: int) -> np.ndarray:
        """Return the start offsets of all ``width``-word windows that fit within a single text."""
        return np.flatnonzero(self.ends[self.owners] - np.arange(len(self)) >= width)

    def window_hashes(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return two independent 64-bit hashes for each ``width``-word window at ``starts``."""
        state = np.zeros((len(starts), 2), np.uint64)
        for offset in range(width):
            state += self._hashes.take(starts + offset, axis=0)
            state *= HASH_MULTIPLIER
            state ^= state >> np.uint64(32)
        return state

    def covered(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a mask of the words covered by any of the windows at ``starts``."""
        is_covered = np.zeros(len(self), bool)
        for offset in range(width):
            is_covered[starts + offset] = True
        return is_covered

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer ``values`` for each text."""
        return np.bincount(self.owners, values, len(self.counts)).astype(np.int64)

    @cached_property
    def _hashes(self) -> np.ndarray:
        encoded = self.values.dictionary_encode()
        digests = b"".join(
            map(xxhash.xxh3_128_digest, to_utf8_bytes(encoded.dictionary))
        )
        return (
            np.frombuffer(digests, "<u8")
            .reshape(-1, 2)
            .take(encoded.indices.to_numpy(), axis=0)
        )

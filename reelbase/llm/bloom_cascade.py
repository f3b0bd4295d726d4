"""Exact set membership as a column expression (Larisch et al., "CRLite", 2017).

The first Bloom filter holds the member keys. The second holds the first filter's false positives
from the key universe, the third holds the member keys that pass the second, and so on until a
filter has no false positives. A key is a member if it passes an odd number of consecutive filters.
"""

import json
import math
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    call_function,
    col,
    explode,
    forall,
    from_json,
    isnotnull,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from reelbase.sources.scratch import materialise, scratch_scope

MAX_BYTES = 32 << 20

# Each additional hash probe halves a filter's false positive rate.
_LATER_LEVEL_PROBES = 4


class CascadeTooLargeError(ValueError):
    """Raised when the cascade would be too large to serialise with every task."""


@dataclass(frozen=True)
class BloomFilter:
    """One level of the cascade, with its bit array stored in 64-bit ``words``."""

    level: int
    probes: int
    words: list[int]

    def might_contain(self, key: Column) -> Column:
        words = from_json(lit(json.dumps(self.words)), "array<bigint>")

        def is_bit_set(probe: Column) -> Column:
            word_index, bit_index = _position(key, self.level, probe, len(self.words))
            return bit_get(words[word_index], bit_index) == 1

        return forall(lit(list(range(self.probes))), is_bit_set)


@dataclass(frozen=True)
class Cascade:
    """A Bloom filter cascade whose levels alternate between member keys and false positives."""

    filters: list[BloomFilter]

    def contains(self, key: Column) -> Column:
        """Return whether the key is a member. The result is exact for every key in the universe."""
        is_member = lit(False)
        for bloom in reversed(self.filters):
            is_member = bloom.might_contain(key) & ~is_member
        return key.isNotNull() & is_member


def build_cascade(
    members: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
) -> Cascade:
    """Build a cascade that identifies ``members`` within ``universe``. Both need a ``key`` column.

    Duplicate keys are allowed, and null is never a member. The first filter is sized to give about
    as many false positives as there are members, so the cascade grows only logarithmically with
    the universe. Each filter's size is checked before it is built; 32 MB holds about eight million
    keys.
    """
    with scratch_scope(members.sparkSession):
        members = materialise(members.select("key").dropna().distinct())
        num_keys = members.count()
        if not num_keys:
            return Cascade([])
        probes = max(
            _LATER_LEVEL_PROBES, (universe.count() // num_keys).bit_length() - 1
        )
        filters = [_build_filter(members, num_keys, 0, probes, max_bytes)]

        positives = universe.filter(
            isnotnull("key") & filters[0].might_contain(col("key"))
        )
        labelled = members.withColumn("listed", lit(True)).union(
            positives.select("key", lit(False))
        )
        candidates = materialise(
            labelled.groupBy("key").agg(F.max("listed").alias("listed"))
        )
        for level in count(1):
            in_level = col("listed") == (level % 2 == 0)
            num_keys = candidates.filter(in_level).count()
            if not num_keys:
                return Cascade(filters)
            bytes_left = max_bytes - 8 * sum(len(bloom.words) for bloom in filters)
            filters.append(
                _build_filter(
                    candidates.filter(in_level),
                    num_keys,
                    level,
                    _LATER_LEVEL_PROBES,
                    bytes_left,
                )
            )
            candidates = materialise(
                candidates.filter(filters[-1].might_contain(col("key")))
            )


def _build_filter(
    keys: DataFrame, num_keys: int, level: int, probes: int, bytes_left: int
) -> BloomFilter:
    num_words = math.ceil(num_keys * probes / math.log(2) / 64)
    if 8 * num_words > bytes_left:
        raise CascadeTooLargeError(
            f"Level {level} needs {8 * num_words} bytes, but {bytes_left} are left."
        )
    word_index, bit_index = _position(col("key"), level, col("probe"), num_words)
    mask = call_function("shiftleft", lit(1).cast("bigint"), bit_index)
    key_probes = keys.withColumn("probe", explode(lit(list(range(probes)))))
    words = dict(key_probes.groupBy(word_index).agg(bit_or(mask)).collect())
    return BloomFilter(
        level, probes, [words.get(index, 0) for index in range(num_words)]
    )


def _position(
    key: Column, level: int, probe: Column, num_words: int
) -> tuple[Column, Column]:
    """Return the word index and bit index that a key hashes to for the given probe."""
    key_hash = xxhash64(lit(level), probe, key)
    word_index = shiftrightunsigned(key_hash, 6) % num_words
    return word_index.cast("int"), key_hash.bitwiseAND(63).cast("int")

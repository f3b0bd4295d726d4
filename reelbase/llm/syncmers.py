"""Document fingerprints from closed syncmers (Edgar, 2021).

A k-mer is a sequence of ``k`` consecutive words. It is a closed syncmer if its first or last s-mer
(``s`` consecutive words) has the smallest hash of all its s-mers. Selection depends only on the
k-mer itself, so a passage has the same anchors wherever it appears. About ``2 / (k - s + 1)`` of
all k-mers are selected, and any ``2k - s - 1`` consecutive words contain at least one. In scripts
written without spaces, each character counts as a word.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    array_min,
    array_union,
    col,
    concat,
    concat_ws,
    least,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from reelbase.llm.expressions import indices, let, null_to_empty

# Unicode blocks for Thai, Lao, Myanmar, Khmer, Chinese and Japanese characters.
_UNSPACED_SCRIPT_RANGES = (
    r"\u0E00-\u0EFF\u1000-\u109F\u1780-\u17FF\u3000-\u9FFF\x{20000}-\x{3FFFF}"
)
_WORD_PATTERN = (
    rf"[^\x20\x09-\x0D{_UNSPACED_SCRIPT_RANGES}]+|[{_UNSPACED_SCRIPT_RANGES}]"
)


def anchors(text: Column | str, k: int = 8, s: int = 2) -> Column:
    """Return a text's closed syncmers in order, each with a word ``position`` and 32-bit ``hash``.

    A k-mer also qualifies if its first or last s-mer ties for the smallest hash. A text too short
    to contain a syncmer, including null or empty text, gets one anchor covering all its words.
    """
    if not 1 <= s <= k - 2:
        raise ValueError("The inner length must be from 1 to k - 2.")

    def to_anchor(position: Column, values: Column) -> Column:
        return struct(position.alias("position"), F.hash(values).alias("hash"))

    def find_closed_syncmers(hashes: Column) -> Column:
        def get_window(start: Column) -> Column:
            return F.slice(hashes, start + 1, k - s + 1)

        def is_closed_syncmer(start: Column) -> Column:
            return least(hashes[start], hashes[start + (k - s)]) == array_min(
                get_window(start)
            )

        starts = F.filter(indices(size(hashes) - (k - s)), is_closed_syncmer)
        return transform(starts, lambda start: to_anchor(start, get_window(start)))

    def extract_anchors(words: Column) -> Column:
        def with_fallback(syncmers: Column) -> Column:
            return when(size(syncmers) > 0, syncmers).otherwise(
                array(to_anchor(lit(0), words))
            )

        smer_hashes = transform(
            indices(size(words) - (s - 1)),
            lambda start: xxhash64(*(words[start + offset] for offset in range(s))),
        )
        return let(let(smer_hashes, find_closed_syncmers), with_fallback)

    return let(
        regexp_extract_all(null_to_empty(text), lit(_WORD_PATTERN), 0), extract_anchors
    )


def fingerprint(text_anchors: Column) -> Column:
    """Format anchors as comma-separated ``position:hash`` entries, with hexadecimal hashes."""

    def format_anchor(anchor: Column) -> Column:
        return concat_ws(
            ":", anchor["position"], F.hex(anchor["hash"].bitwiseAND(0xFFFFFFFF))
        )

    return array_join(transform(text_anchors, format_anchor), ",")


def anchor_similarity(left_anchors: Column, right_anchors: Column) -> Column:
    """Return the Jaccard similarity of two texts' anchors, from 0 to 1."""
    left = left_anchors["hash"]
    right = right_anchors["hash"]
    return size(array_intersect(left, right)) / size(array_union(left, right))


def matching_positions(left_anchors: Column, right_anchors: Column) -> Column:
    """Return the sorted ``position`` and ``other_position`` pairs of anchors shared by two texts.

    A moved passage appears as a run of pairs with a constant offset. A repeated anchor is matched
    once, using its first occurrence in each text.
    """

    def tag_side(text_anchors: Column, side: int) -> Column:
        def build_sort_key(anchor: Column) -> Column:
            signed_pos = (side * anchor["position"]).alias("place")
            return struct(
                anchor["hash"].alias("hash"), lit(side).alias("side"), signed_pos
            )

        return transform(text_anchors, build_sort_key)

    def match_adjacent(merged: Column) -> Column:
        def is_match(i: Column) -> Column:
            entry, next_entry = merged[i], merged[i + 1]
            return (entry["hash"] == next_entry["hash"]) & (
                entry["side"] != next_entry["side"]
            )

        def to_pair(i: Column) -> Column:
            left_pos = -merged[i]["place"]
            right_pos = merged[i + 1]["place"]
            return struct(left_pos.alias("position"), right_pos.alias("other_position"))

        return sort_array(
            transform(F.filter(indices(size(merged) - 1), is_match), to_pair)
        )

    # Sorting makes the first occurrences of a hash in the two texts adjacent.
    return let(
        sort_array(concat(tag_side(left_anchors, -1), tag_side(right_anchors, 1))),
        match_adjacent,
    )


def fingerprint_texts(
    docs: DataFrame,
    compare_with: Mapping[str, str] | None = None,
    k: int = 8,
    s: int = 2,
) -> DataFrame:
    """Add ``anchors`` and ``fingerprint`` columns computed from ``text``.

    For each NAME that ``compare_with`` maps to another text column, also add ``NAME_anchors``,
    ``NAME_fingerprint`` and the similarity ``near_NAME``. Existing columns with these names are
    overwritten. Rows are processed independently, so identical texts have identical fingerprints.
    Null is treated as empty, and two texts with no words have a similarity of 1.
    """
    df = docs.withColumn("anchors", anchors("text", k, s))
    df = df.withColumn("fingerprint", fingerprint(col("anchors")))
    for name, column in (compare_with or {}).items():
        other_anchors = col(f"{name}_anchors")
        df = df.withColumn(f"{name}_anchors", anchors(column, k, s))
        df = df.withColumn(f"{name}_fingerprint", fingerprint(other_anchors))
        df = df.withColumn(
            f"near_{name}", anchor_similarity(col("anchors"), other_anchors)
        )
    return df

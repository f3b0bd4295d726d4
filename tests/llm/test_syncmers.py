import random
import unicodedata
from itertools import pairwise

import pytest
import xxhash
from pyspark.sql.functions import col

from reelbase.llm.syncmers import fingerprint_texts, matching_positions
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    text,
    with_conflicting_columns,
    words,
)


def brute_force(value, k=8):
    def hash_pair(first, second):
        seed = xxhash.xxh64_intdigest(first.encode(), 42)
        return (xxhash.xxh64_intdigest(second.encode(), seed) + 2**63) % 2**64

    def pad_if_unspaced_script(character):
        is_unspaced_script = unicodedata.name(character, "").startswith(
            ("CJK", "HIRAGANA", "THAI")
        )
        return f" {character} " if is_unspaced_script else character

    smer_hashes = [
        hash_pair(*pair)
        for pair in pairwise(words("".join(map(pad_if_unspaced_script, value or ""))))
    ]
    kmers = [smer_hashes[i : i + k - 1] for i in range(len(smer_hashes) - k + 2)]
    return [i for i, kmer in enumerate(kmers) if min(kmer) in (kmer[0], kmer[-1])] or [
        0
    ]


def fingerprint_pairs(spark, pairs):
    return fingerprint_texts(
        spark.createDataFrame(pairs, "text string, b string"), {"other": "b"}
    )


def test_anchors_are_closed_syncmers(spark):
    rows = (
        make_edge_case_rows()
        + [(i, text(i, i)) for i in range(30)]
        + [(50, "la " * 40)]
    )
    docs = with_conflicting_columns(documents(spark, rows), "anchors", "fingerprint")
    result = fingerprint_texts(docs).collect()
    assert len(result) == len(rows)
    for row in result:
        positions = [anchor.position for anchor in row.anchors]
        assert positions == brute_force(row.text)
        assert all(current - previous <= 6 for previous, current in pairwise(positions))
        assert row.fingerprint == ",".join(
            f"{position}:{hash_value % 2**32:X}" for position, hash_value in row.anchors
        )


def test_similarity_reflects_text_overlap(spark):
    text_a, text_b, text_c = (text(seed, 500) for seed in range(3))
    pairs = [
        (text_a, text_a),
        (f"{text_a} {text_b}", f"{text_a} {text_c}"),
        (text_a, text_b),
        (None, ""),
        ("a", "b"),
    ]
    similarities = [row.near_other for row in fingerprint_pairs(spark, pairs).collect()]
    assert similarities == [1, pytest.approx(1 / 3, abs=0.05), 0, 1, 0]


@pytest.mark.parametrize("first_character", ["一", "ぁ", "ก", "𠀀"])
def test_unspaced_scripts_use_character_level_anchors(spark, first_character):
    alphabet = [chr(ord(first_character) + offset) for offset in range(40)]
    text_a, text_b, text_c = (
        "".join(random.Random(seed).choices(alphabet, k=500)) for seed in range(3)
    )
    row = fingerprint_pairs(spark, [(text_a + text_b, text_a + text_c)]).first()
    assert [anchor.position for anchor in row.anchors] == brute_force(text_a + text_b)
    assert row.near_other == pytest.approx(1 / 3, abs=0.05)


def test_matches_moved_passage_at_new_offset(spark):
    passage = text(1, 60)
    pair = (
        f"{text(2, 10)} {passage} {passage}",
        f"{text(3, 47)} {passage} {text(4, 9)} {passage}",
    )
    matches_col = matching_positions(col("anchors"), col("other_anchors"))
    matches = fingerprint_pairs(spark, [pair]).select(matches_col).first()[0]
    assert [tuple(match) for match in matches] == [
        (10 + i, 47 + i) for i in brute_force(passage)
    ]


def test_empty_input_returns_no_rows(spark):
    assert fingerprint_texts(documents(spark, [])).collect() == []

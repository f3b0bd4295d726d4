import os
import pickle
import random
from collections import Counter, defaultdict
from pathlib import Path
from unittest import mock

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from reelbase.llm import tokens
from reelbase.llm.packing import assemble_sequences, pack_pieces
from reelbase.llm.packing_plan import (
    generate_exact_fills,
    fit_repeat_counts,
    plan_sequences,
)
from reelbase.llm.tokens import TOKENIZER_FILE, tokenize_into_pieces
from tests.compare import collect_multiset
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    text,
    with_conflicting_columns,
)


def first_fit_decreasing(lengths):
    """Return the number of sequences used by first-fit decreasing bin packing."""
    free_space = []
    for length in sorted(lengths, reverse=True):
        if max(free_space, default=0) < length:
            free_space.append(2048)
        free_space[
            next(i for i, space in enumerate(free_space) if space >= length)
        ] -= length
    return len(free_space)


@pytest.mark.parametrize("remembered_bytes", [500, 10**7])
def test_token_ids_match_reference_tokenizer(spark, monkeypatch, remembered_bytes):
    monkeypatch.setattr(tokens, "_BATCH_BYTES", 300)
    monkeypatch.setattr(tokens, "_REMEMBERED_BYTES", remembered_bytes)
    rng = random.Random(1)
    parts = [
        *" \n\t\u00a0\u2009à1.,'",
        "  ",
        "'s",
        "'ll",
        "word",
        "😀",
        "<|endoftext|>",
    ]
    rows = make_edge_case_rows() + [
        (i, "".join(rng.choices(parts, k=30))) for i in range(300)
    ]
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    expected = Counter()
    for doc_id, value in rows:
        ids = np.array(
            [*tokenizer.encode(value or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for start in range(0, len(ids), 512):
            piece = ids[start : start + 512]
            expected[doc_id, start, len(piece), len(ids), piece.tobytes()] += 1
    docs = with_conflicting_columns(documents(spark, rows), "ids", "start")
    assert collect_multiset(tokenize_into_pieces(docs, 512)) == expected


def test_tokenizer_broadcast_does_not_require_package_on_executors(spark):
    sc = spark.sparkContext
    with mock.patch.object(sc, "broadcast", wraps=sc.broadcast) as broadcast:
        tokenize_into_pieces(documents(spark, []))
    assert b"reelbase" not in pickle.dumps(broadcast.call_args.args)


def test_rejects_lossy_tokenizer(spark):
    path = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_into_pieces(documents(spark, []), tokenizer_path=path)


def test_packs_each_piece_once_with_low_padding(spark):
    rng = random.Random(2)
    rows = [(i, text(i, rng.randint(1, 900))) for i in range(400)]
    rows += [(1000 + i, text(0, 200)) for i in range(200)] + make_edge_case_rows()
    pieces = with_conflicting_columns(
        tokenize_into_pieces(documents(spark, rows)), "piece", "offset", "size"
    )
    packed = pack_pieces(pieces)
    assert collect_multiset(packed, "doc_id", "start", "piece") == collect_multiset(
        pieces, "doc_id", "start", "piece"
    )

    sequences = defaultdict(bytes)
    for piece in packed.orderBy("offset").collect():
        assert 4 * piece.offset == len(sequences[piece.sequence_id])
        sequences[piece.sequence_id] += piece.ids
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(len, sequences.values())) <= 4 * 2048
    assert len(sequences) <= 1.01 * first_fit_decreasing(
        row.length for row in pieces.collect()
    )
    padded = {
        sequence_id: ids.ljust(4 * 2048, b"\0")
        for sequence_id, ids in sequences.items()
    }
    assert (
        dict(assemble_sequences(packed).select("sequence_id", "ids").collect())
        == padded
    )


def test_empty_input_returns_no_pieces(spark):
    assert pack_pieces(tokenize_into_pieces(documents(spark, []))).collect() == []


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_rejects_invalid_piece_length(spark, length):
    pieces = spark.createDataFrame(
        [(1, 0, length)], "doc_id long, start long, length long"
    )
    with pytest.raises(ValueError, match="length from 1"):
        pack_pieces(pieces)


def test_generates_all_exact_fills_up_to_max_depth():
    assert set(generate_exact_fills(5, 3, 5)) == {
        (5,),
        (4, 1),
        (3, 2),
        (3, 1, 1),
        (2, 2, 1),
    }


def test_plan_finds_perfect_packing_missed_by_first_fit_decreasing():
    histogram = np.bincount([4] * 1000 + [3] * 2000, minlength=11)
    assert plan_sequences(histogram, 3) == [((4, 3, 3), 1000)]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 5) | st.integers(0, 10**11), min_size=1, max_size=24))
def test_fit_is_optimal_and_plan_uses_each_piece_once(counts):
    histogram = np.array([0, *counts])
    capacity = len(counts)
    fills = list(generate_exact_fills(capacity, 3, capacity))
    matrix = np.array([np.bincount(fill, minlength=capacity + 1) for fill in fills]).T
    repeat_counts = fit_repeat_counts(fills, histogram)
    neg_gradient = matrix.T @ (histogram - matrix @ repeat_counts)
    tolerance = 1e-5 * max(counts)
    assert (repeat_counts >= 0).all() and (neg_gradient <= tolerance).all()
    assert (abs(neg_gradient[repeat_counts > 0]) <= tolerance).all()

    plan = plan_sequences(histogram, 3)
    assert all(sum(lengths) <= capacity for lengths, _ in plan)
    packed_counts = sum(
        np.bincount(lengths, minlength=capacity + 1) * count for lengths, count in plan
    )
    assert (packed_counts == histogram).all()

import base64
import random
import textwrap
from collections import Counter

import numpy as np
import pytest

from reelbase.llm.compression import (
    QualityRules,
    fit_compression_bands,
    evaluate_quality,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    text,
    with_conflicting_columns,
    words,
)


def brute_force(value):
    doc_words = words(value)
    lines = [line for line in (value or "").split("\n") if words(line)]
    ngrams = [tuple(doc_words[i : i + 8]) for i in range(len(doc_words) - 7)]
    counts = Counter(ngrams)
    repeated = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(8)
    }
    return {
        "n_words": len(doc_words),
        "word_chars": sum(map(len, doc_words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in value or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated),
        "base_failed": len(doc_words) < 20 or 100 * len(repeated) > 30 * len(doc_words),
    }


def test_counts_match_brute_force(spark):
    rng = random.Random(12)
    parts = [
        "\n",
        "\n",
        " ",
        "\r\n",
        "a",
        "é|",
        "<b>",
        f"{text(1, 8)} ",
        f"{text(2, 5)}\n",
    ]
    rows = make_edge_case_rows() + [
        (i, "".join(rng.choices(parts, k=i))) for i in range(120)
    ]
    docs = with_conflicting_columns(documents(spark, rows), "measures", "kept", "ratio")
    result = evaluate_quality(docs).collect()
    assert [(row.doc_id, row.text) for row in result] == rows
    for row in result:
        assert row.asDict().items() >= brute_force(row.text).items()
        assert row.measures == "extra" and not (row.kept and row.base_failed)


def test_keeps_prose_of_any_length(spark):
    rows = [
        (length, text(length, length))
        for length in (20, 35, 80, 200, 1000, 5000, 60_000)
    ]
    assert all(row.kept for row in evaluate_quality(documents(spark, rows)).collect())


def test_compression_bands_reject_junk_that_passes_word_rules(spark):
    # Synthetic low-quality text.
    rng = random.Random(13)
    noise = " ".join(textwrap.wrap(base64.b64encode(rng.randbytes(6000)).decode(), 60))
    spam = " ".join(f"click here for the special offer {i}" for i in range(300))
    rows = enumerate([noise, spam, f"{noise} {spam}"])
    result = evaluate_quality(documents(spark, rows)).collect()
    assert [row.reason for row in result] == ["incompressible", "repetitive", "patchy"]
    assert not any(row.base_failed or row.kept for row in result)


def prose_rows():
    return [(seed, text(seed, 200 + seed)) for seed in range(600)]


def test_fitted_bands_reject_excess_punctuation_and_keep_prose(spark):
    # Synthetic low-quality text.
    junk_rows = [(-seed, text(seed, 300).replace(" ", "!!! ")) for seed in range(1, 20)]
    docs = with_conflicting_columns(
        documents(spark, prose_rows() + junk_rows), "length", "compressed", "count"
    )
    assert all(row.kept for row in evaluate_quality(docs).collect())
    result = evaluate_quality(docs, fit_compression_bands(docs)).collect()
    assert all(row.kept == (row.doc_id >= 0) for row in result)


def test_large_duplicate_group_does_not_bias_fitted_bands(spark):
    # Synthetic random noise.
    noise = base64.b64encode(random.Random(15).randbytes(1500)).decode()
    duplicates = [(-1 - i, f"{noise} {i % 50}") for i in range(3000)]
    docs = documents(spark, prose_rows() + duplicates + make_edge_case_rows())
    rules = fit_compression_bands(docs)
    assert rules == fit_compression_bands(docs.repartition(3))
    assert all(
        row.kept
        for row in evaluate_quality(documents(spark, prose_rows()), rules).collect()
    )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, text(3, 200))]])
def test_small_sample_falls_back_to_default_bands(spark, rows):
    fitted = {
        length: limits
        for length, *limits in fit_compression_bands(documents(spark, rows)).bands
    }
    assert all(
        np.allclose(fitted[length], limits) for length, *limits in QualityRules().bands
    )


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []

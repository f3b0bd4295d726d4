"""Tests for secret detection. All keys and passwords are synthetic."""

import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import col

from reelbase.llm import randomness
from reelbase.llm.secret_scan import find_secrets
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns

ASSIGN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
PLAIN_FORMS = {
    "assign": (ASSIGN, 2, 6),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}


def brute_force(value):
    spans = [
        (kind, *match.span())
        for kind, (pattern, group, min_length) in PLAIN_FORMS.items()
        for match in re.finditer(pattern, value)
        if len(match.group(group)) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, texts):
    return find_secrets(documents(spark, enumerate(texts))).collect()


def battery(spark, tokens):
    results = documents(spark, enumerate(tokens)).select(
        randomness.run_randomness_tests(col("text"))
    )
    return [row[0] for row in results.collect()]


def test_known_formats_match_reference_patterns(spark):
    rng = random.Random(9)
    parts = [
        *":= \"'é😀\n",
        "token",
        "PassWord",
        "api_key=",
        "ſecret=",
        "abc",
        "0123456789ab",
    ]
    parts += ["AKIA", "ABCDEFGH"]
    rows = scan(spark, ["".join(rng.choices(parts, k=40)) for _ in range(1500)])
    for row in rows:
        actual = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind in PLAIN_FORMS
        ]
        assert actual == brute_force(row.text), row.text
    assert {span.kind for row in rows for span in row.spans} >= set(PLAIN_FORMS)


def test_detects_random_tokens_in_every_encoding(spark):
    rng = random.Random(10)
    cases = [
        (name, length) for name in randomness.ALPHABETS for length in (24, 64)
    ] * 100
    tokens = [
        "".join(rng.choices(randomness.ALPHABETS[name], k=length))
        for name, length in cases
    ]
    rows = scan(spark, [f"use {token} here" for token in tokens])
    kinds_per_row = ({span.kind for span in row.spans} for row in rows)
    detections = Counter(
        case for case, kinds in zip(cases, kinds_per_row) if "random" in kinds
    )
    assert min(detections[case] for case in cases) >= 90
    assert detections.total() >= 0.96 * len(cases)


def test_ignores_structured_tokens(spark):
    tokens = [
        "AbstractSingletonProxyFactoryBean2",
        "internationalization2024report",
        "usr/local/lib/python3/site-packages",
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "550e8400-e29b-41d4-a716-446655440000",
        "Donaudampfschifffahrtsgesellschaft",
        "x1" * 200_000,
    ]
    assert [row.spans for row in scan(spark, tokens)] == [[]] * len(tokens)


def test_each_randomness_test_detects_its_target_pattern(spark):
    skewed, grouped_by_class, ascending = battery(
        spark,
        ["0f00ff0f0fff000f0f00ff0f", "qxbtmzhdwkQXBTMZHDWK7", "0123456789abcdef" * 2],
    )
    assert (skewed.encoding, grouped_by_class.encoding) == ("hex", "base62")
    assert skewed.uniformity < 1e-6 < skewed.runs
    assert grouped_by_class.runs < 1e-4 < grouped_by_class.uniformity
    assert ascending.correlation < 1e-3 < ascending.uniformity


def test_p_values_of_random_tokens_are_roughly_uniform(spark):
    rng = random.Random(11)
    alphabet = randomness.ALPHABETS["base62"]
    results = battery(
        spark, ["".join(rng.choices(alphabet, k=200)) for _ in range(1000)]
    )
    for test_name in ("uniformity", "runs", "correlation"):
        assert sum(result[test_name] < 0.1 for result in results) == pytest.approx(
            100, abs=35
        )


def test_benjamini_hochberg_cutoff_uses_step_up_procedure(spark):
    p_values = spark.createDataFrame(
        [([0.9, 0.02, 0.03, 0.021],), ([0.2],), ([],)], "p array<double>"
    )
    cutoffs = p_values.select(
        randomness.benjamini_hochberg_cutoff(col("p"), 0.05)
    ).collect()
    assert [row[0] for row in cutoffs] == [0.03, -1, -1]


def test_redacts_secrets_and_preserves_edge_case_rows(spark):
    rows = [(1, "é token=e36f61096dd9d67e69e798206f297466 😀"), *make_edge_case_rows()]
    result = find_secrets(
        with_conflicting_columns(documents(spark, rows), "spans", "redacted")
    ).collect()
    assert [(row.doc_id, row.redacted) for row in result] == [
        (1, "é [SECRET] 😀"),
        *make_edge_case_rows(),
    ]
    assert scan(spark, []) == []

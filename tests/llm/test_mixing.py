import random
from collections import Counter

import pytest
from pyspark.sql.functions import create_map, lit, spark_partition_id

from reelbase.llm import mixing
from reelbase.llm.mixing import cyclic_weights, apply_mixture, plan_mixture
from tests.compare import collect_multiset
from tests.llm.corpora import make_edge_case_rows, with_conflicting_columns, words


def make_documents_with_source(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, text string, source string")


def compute_expected_targets(sizes):
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: 1 + index % 3 for index, source in enumerate(sorted_sources)}
    targets = {}
    while True:
        remaining = sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in shares if shares[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | shares
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def corpus():
    rng = random.Random(6)
    sources = rng.choices(
        ["hot", "B", "a", "é", None, "tiny"], [60, 12, 15, 9, 6, 1], k=1500
    )
    rows = [(i, "w " * rng.randint(1, 300), source) for i, source in enumerate(sources)]
    rows += [(*row, "hot") for row in make_edge_case_rows()] + [
        (8000, "w " * 50, "B")
    ] * 200
    return rows + [(8001, None, "blank"), (8002, "", "blank")]


def test_mixture_meets_source_targets_and_is_deterministic(spark):
    rows = corpus()
    docs = with_conflicting_columns(
        make_documents_with_source(spark, rows), "key", "size", "copies", "weight"
    )
    weights = cyclic_weights(docs)
    plan = plan_mixture(docs, weights, fan_in=8)
    assert collect_multiset(plan, "doc_id", "size") == Counter(
        (row[0], len(words(row[1]))) for row in rows
    )

    sizes = Counter()
    sampled_sizes = Counter()
    plan_rows = plan.collect()
    for _, value, source in rows:
        sizes[source] += len(words(value))
    targets = compute_expected_targets(sizes)
    for row in plan_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else not row.copies
        )
        sampled_sizes[row.source] += row.copies * row.size
    assert max(row.copies for row in plan_rows) == 3
    assert all(abs(sampled_sizes[source] - targets[source]) <= 150 for source in sizes)

    assert collect_multiset(
        plan_mixture(docs.repartition(5), weights, fan_in=8)
    ) == collect_multiset(plan)
    mixed = apply_mixture(docs, plan)
    assert mixed.columns == docs.columns
    expected = Counter(
        (row.doc_id, "extra") for row in plan_rows for _ in range(row.copies)
    )
    assert collect_multiset(mixed, "doc_id", "copies") == expected


def test_sampling_rate_is_independent_of_document_length(spark):
    docs = make_documents_with_source(
        spark, [(i, "w " * (2, 20, 200)[i % 3], "only") for i in range(9000)]
    )
    plan = plan_mixture(docs, cyclic_weights(docs), share=0.3)
    rates = plan.groupBy("size").avg("copies").collect()
    assert [rate for _, rate in rates] == pytest.approx([0.3] * 3, abs=0.06)


def test_upsampled_duplicates_are_spread_across_partitions(spark, monkeypatch):
    monkeypatch.setattr(mixing, "COPIES_PER_RUN", 70)
    docs = make_documents_with_source(
        spark, [(None, "a b", "x")] * 3000 + [(1, "c d", "x")]
    )
    docs = with_conflicting_columns(docs, "row", "_run").withColumn(
        "tags", create_map(lit(1), "text")
    )
    mixed = apply_mixture(docs, plan_mixture(docs, cyclic_weights(docs), share=2.0))
    assert mixed.dtypes == docs.dtypes
    assert collect_multiset(mixed, "doc_id", "text") == {
        (None, "a b"): 6000,
        (1, "c d"): 2,
    }
    assert max(collect_multiset(mixed.select(spark_partition_id())).values()) < 2000


def test_excludes_source_without_weight(spark):
    docs = make_documents_with_source(spark, [(1, "a b", "x"), (2, "c d", "y")])
    weights = spark.createDataFrame([("x", 1.0)], "source string, weight double")
    assert collect_multiset(
        apply_mixture(docs, plan_mixture(docs, weights)), "doc_id"
    ) == {(1,): 2}


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_with_source(spark, [])
    assert apply_mixture(docs, plan_mixture(docs, cyclic_weights(docs))).collect() == []

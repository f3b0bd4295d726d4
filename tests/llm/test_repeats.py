import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import spark_partition_id

from reelbase.llm.repeats import remove_repeated_passages
from tests.compare import get_physical_plan
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_words,
    text,
    with_conflicting_columns,
    words,
)


def brute_force(rows, ngram_size):
    def extract_ngrams(value):
        doc_words = words(value)
        return [
            tuple(doc_words[i : i + ngram_size])
            for i in range(len(doc_words) - ngram_size + 1)
        ]

    min_ranks, results = {}, Counter()
    ranked = [
        (math.inf if doc_id is None else doc_id, doc_id, value)
        for doc_id, value in rows
    ]
    for rank, _, value in ranked:
        for ngram in extract_ngrams(value):
            min_ranks[ngram] = min(rank, min_ranks.get(ngram, rank))
    for rank, doc_id, value in ranked:
        starts = [
            i
            for i, ngram in enumerate(extract_ngrams(value))
            if min_ranks[ngram] < rank
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(ngram_size)
        }
        remaining_words = tuple(
            word for i, word in enumerate(words(value)) if i not in removed_positions
        )
        results[doc_id, len(words(value)), len(removed_positions), remaining_words] += 1
    return results


def corpus():
    rng = random.Random(3)
    passages = [
        generate_words(500 + length, length)
        for length in (3, 7, 12, 13, 14, 15, 16, 27, 60)
    ]
    rows = []
    for doc_id in range(150):
        parts = [generate_words(doc_id, rng.randint(0, 40)), *rng.sample(passages, 2)]
        rng.shuffle(parts)
        rows.append((doc_id, "\n".join(map(" ".join, parts))))
    rows += [(200 + i, " ".join(rng.choices("ab", k=60))) for i in range(20)]
    rows += [(300 + i, text(300, 50)) for i in range(80)]
    return (
        rows
        + [(400, f"{text(400, 20)} {text(400, 20)}"), (None, text(300, 20))]
        + make_edge_case_rows()
    )


@pytest.mark.parametrize(("width", "seed"), [(13, 4), (5, 1), (3, 4)])
def test_removal_matches_brute_force(spark, width, seed):
    rows = corpus()
    docs = with_conflicting_columns(
        documents(spark, rows), "block", "shard", "n_removed"
    )
    result = remove_repeated_passages(docs, width, seed, block_bytes=16_000).collect()
    actual = Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(words(r.text))) for r in result
    )
    assert actual == brute_force(rows, width)
    assert all(
        sum(end - start for start, end in r.removed) == r.n_removed for r in result
    )
    assert {(r.block, r.shard) for r in result} == {("extra", "extra")}


def test_preserves_whitespace_and_shuffles_text_once(spark):
    rows = [
        (1, "a b c d e"),
        (2, " Title\n\na  b c d e\tthe  end\n"),
        (3, None),
        (4, ""),
    ]
    cleaned = remove_repeated_passages(documents(spark, rows), 5, 2).select(
        "doc_id", "text", "removed"
    )
    assert sorted(map(tuple, cleaned.collect())) == [
        (1, "a b c d e", []),
        (2, " Title\n\nthe  end\n", [(1, 6)]),
        (3, None, []),
        (4, "", []),
    ]
    final_plan = get_physical_plan(cleaned).split("== Initial Plan ==")[0]
    assert final_plan.count("Scan ExistingRDD") == 1
    assert "ENSURE_REQUIREMENTS" not in get_physical_plan(cleaned)


def test_duplicate_rows_are_spread_across_partitions(spark):
    rows = [(None, text(1, 30))] * 900 + [(5, text(2, 30))] * 900 + [(7, text(1, 20))]
    cleaned = remove_repeated_passages(documents(spark, rows), block_bytes=16_000)
    result = cleaned.withColumn("task", spark_partition_id()).collect()
    actual = Counter(
        (r.doc_id, r.n_words, r.n_removed, tuple(words(r.text))) for r in result
    )
    assert actual == brute_force(rows, 13)
    assert max(Counter(row.task for row in result).values()) < len(rows) / 4


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []

import random
from collections import Counter
from itertools import combinations

import pytest

from reelbase.llm import near_duplicates
from reelbase.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from reelbase.llm.shingles import SimilarityConfig
from tests.compare import collect_multiset
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_words,
    text,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force(rows, shingle_size):
    def extract_shingles(value):
        tokens = (value or "").encode().lower().split()
        return {
            tuple(tokens[i : i + shingle_size])
            for i in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
        }

    shingle_sets = [extract_shingles(value) for _, value in rows]
    groups = [{i} for i in range(len(rows))]
    candidates = [
        i
        for i, (doc_id, _) in enumerate(rows)
        if shingle_sets[i] and doc_id is not None
    ]
    for a, b in combinations(candidates, 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if b not in groups[a] and 100 * overlap >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            merged = groups[a] | groups[b]
            for member in merged:
                groups[member] = merged
    component_ids = [min(rows[member][0] for member in group) for group in groups]
    return Counter(
        (doc_id, len(shingles), component_id, doc_id == component_id)
        for (doc_id, _), shingles, component_id in zip(
            rows, shingle_sets, component_ids
        )
    )


def apply_random_edits(base_words, num_edits, rng):
    edited = list(base_words)
    for index in rng.sample(range(len(base_words)), num_edits):
        edited[index] = f"edit{rng.random()}"
    return edited


def corpus():
    rng = random.Random(4)
    passage = generate_words(1, 80)
    # Variants above and below the similarity threshold, and short texts dominated by a shared passage.
    texts = [
        apply_random_edits(generate_words(2, 300), rng.randint(0, 10), rng)
        for _ in range(80)
    ]
    texts += [passage + generate_words(100 + i, rng.randint(4, 40)) for i in range(80)]
    # Variants whose original is absent, so they match only when their edits happen to overlap.
    texts += [apply_random_edits(generate_words(8, 150), 3, rng) for _ in range(120)]
    # Transitive chains with disjoint endpoints, and texts built from three shared passages.
    texts += [
        generate_words(3, 900)[start : start + 200] for start in range(0, 700, 20)
    ]
    texts += [
        generate_words(4, 900)[start : start + 200]
        for start in rng.sample(range(700), 40)
    ]
    parts = [
        generate_words(200 + i, length)
        for i, length in enumerate((9, 12, 15, 60, 70, 80))
    ]
    texts += [sum(rng.sample(parts, 3), []) for _ in range(90)]
    # Boundary cases: Jaccard similarity of exactly 0.8 and just below it.
    texts += [
        generate_words(5, 103),
        generate_words(5, 83),
        generate_words(6, 103),
        generate_words(6, 82),
    ]
    rng.shuffle(texts)
    rows = [(doc_id, " ".join(doc_words)) for doc_id, doc_words in enumerate(texts)]
    return (
        rows
        + make_edge_case_rows()
        + [(9100, "one two THREE"), (9101, "É"), (9102, "é"), (None, "one")]
    )


@pytest.mark.parametrize("small_steps", [False, True])
def test_groups_match_brute_force(spark, monkeypatch, small_steps):
    if small_steps:
        monkeypatch.setattr(near_duplicates, "_GROWTH", 12)
        monkeypatch.setattr(near_duplicates, "_BLOCK_VALUES", 2000)
    rows = corpus()
    docs = with_conflicting_columns(
        documents(spark, rows), "node", "size", "kept", "set"
    )
    assert collect_multiset(
        find_near_duplicate_groups(docs, SimilarityConfig(4)), *COLUMNS
    ) == brute_force(rows, 4)


def test_large_group_avoids_all_pairs_comparison(spark, monkeypatch):
    pair_counts = []
    original_filter = near_duplicates._passing

    def count_and_filter_pairs(pairs, shingle_sets, config):
        pair_counts.append(pairs.count())
        return original_filter(pairs, shingle_sets, config)

    monkeypatch.setattr(near_duplicates, "_passing", count_and_filter_pairs)
    rng = random.Random(5)
    base_words = generate_words(7, 200)
    rows = [
        (i, " ".join(apply_random_edits(base_words, 12 if i % 10 == 9 else i % 3, rng)))
        for i in range(1500)
    ]
    groups = find_near_duplicate_groups(documents(spark, rows))
    assert {row.doc_id for row in groups.filter("kept").collect()} == {
        0,
        *range(9, 1500, 10),
    }
    assert sum(pair_counts) < 20 * len(rows)


def test_deduplication_keeps_one_row_per_group(spark):
    text_a, text_b = text(1, 100), text(2, 100)
    rows = [
        (1, text_a),
        (1, text_a),
        (1, text_b),
        (2, f"{text_a} more"),
        (3, None),
        (4, ""),
        (None, text_a),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(documents(spark, rows), "row", "kept")
    )
    expected = [(1, text_a), (1, text_b), (3, None), (4, ""), (None, text_a)]
    assert collect_multiset(deduplicated) == Counter(
        (*row, "extra", "extra") for row in expected
    )


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_rejects_undersized_sketch():
    with pytest.raises(ValueError, match="too small"):
        SimilarityConfig(sketch_size=8)

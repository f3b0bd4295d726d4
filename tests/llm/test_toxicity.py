import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import col

from reelbase.llm import toxicity
from reelbase.llm.subword_model import NGRAM_SIZES, PADDING, hash_subwords
from reelbase.llm.toxicity import (
    drop_toxic,
    is_held_out,
    score_toxicity,
    train_toxicity,
)
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_words,
    with_conflicting_columns,
)

# Mild insults used as placeholders for toxic language in the synthetic documents.
INSULTS = ("nincompoop", "blockhead", "dunderpate")
MISSPELT_INSULTS = ("nincompoooop!", "BLOCKHED", "dunderpaet")


def make_examples(doc_ids, insults):
    """Yield (doc_id, text) rows, adding insults when the ID is a multiple of five."""
    rng = random.Random(14)
    for doc_id in doc_ids:
        doc_words = generate_words(doc_id, rng.randint(30, 120))
        if doc_id % 5 == 0:
            doc_words += rng.choices(insults, k=4)
        yield doc_id, " ".join(rng.sample(doc_words, len(doc_words)))


def make_labels_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [*make_examples(range(300), INSULTS), *make_edge_case_rows()]
    )
    labels = [(i, int(i % 5 == 0)) for i in range(300)]
    labels += [
        (None, 1),
        (1, None),
        (2, 7),
        (5, 0),
        (9001, 1),
        (9007, 0),
        (9011, 0),
        (777, 1),
    ]
    return train_toxicity(
        with_conflicting_columns(docs, "toxic", "lot"), make_labels_df(spark, labels)
    )


@pytest.mark.parametrize("insults", [INSULTS, MISSPELT_INSULTS])
def test_classifies_unseen_texts_despite_misspellings(spark, model, insults):
    docs = documents(spark, make_examples(range(1000, 1200), insults))
    scored = score_toxicity(docs, model).collect()
    assert sum(row.predicted == (row.doc_id % 5 == 0) for row in scored) >= 196
    non_toxic_ids = [row.doc_id for row in drop_toxic(docs, model).collect()]
    assert non_toxic_ids == [row.doc_id for row in scored if not row.predicted]


def test_score_is_softmax_of_projected_mean_embedding(model):
    value = "what a blockhead"
    buckets = hash_subwords(value)
    vectors = [
        model.embeddings[model.buckets == bucket].sum(axis=0) for bucket in buckets
    ]
    exp_logits = np.exp(
        np.sum(vectors, axis=0) / (len(buckets) + PADDING) @ model.weights + model.bias
    )
    assert model.scores([value])[0] == pytest.approx(
        exp_logits[1] / exp_logits.sum(), rel=1e-4
    )


def test_subwords_do_not_cross_word_boundaries():
    words = ["é", "to", "Longer😀"]
    assert sorted(hash_subwords("\n".join(words))) == sorted(
        np.concatenate([hash_subwords(w) for w in words])
    )
    assert len(hash_subwords("longer")) == sum(9 - size for size in NGRAM_SIZES)


def test_repeating_a_word_does_not_change_score(model):
    clean_text = " ".join(generate_words(1, 60))
    single_score, repeated_score = model.scores(
        [f"{clean_text} block", f"{clean_text} {'block ' * 50}"]
    )
    assert single_score == repeated_score < 0.7


def test_edge_case_rows_have_low_scores(spark, model):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "score", "predicted"
    )
    scores = [row.score for row in score_toxicity(docs, model).collect()]
    assert len(scores) == len(make_edge_case_rows()) and all(
        0 <= score < 0.7 for score in scores
    )
    assert scores[0] == scores[1]


def test_training_sample_is_bounded_and_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit", lambda texts, labels, training: (texts, list(labels))
    )
    docs = documents(spark, make_examples(range(300), INSULTS))
    labels = make_labels_df(spark, ((i, int(i % 5 == 0)) for i in range(300)))
    sample = train_toxicity(docs, labels, max_rows=20)
    assert sorted(sample[1]) == [0] * 10 + [1] * 10
    assert sample == train_toxicity(docs.repartition(3), labels, max_rows=20)
    assert (
        0
        < len("".join(train_toxicity(docs, labels, max_bytes=5000)[0]).encode())
        <= 5000
    )


@pytest.mark.parametrize("labels", [[], [(1, 0), (2, 0)]])
def test_keeps_all_rows_when_trained_without_toxic_examples(spark, labels):
    docs = documents(spark, make_examples(range(10), INSULTS))
    model = train_toxicity(docs, make_labels_df(spark, labels))
    assert drop_toxic(docs, model).count() == 10
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_holds_out_one_third_of_ids(spark):
    doc_ids = [*range(-5, 30), None]
    held_out_flags = documents(spark, ((i, "") for i in doc_ids)).select(
        is_held_out(col("doc_id"))
    )
    expected = [i is not None and zlib.crc32(str(i).encode()) % 3 == 1 for i in doc_ids]
    assert [row[0] for row in held_out_flags.collect()] == expected

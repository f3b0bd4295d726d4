from collections import Counter

import pytest

import corpus_pipeline
from reelbase.sources.scratch import materialise
from tests.compare import collect_multiset
from tests.llm.corpora import make_edge_case_rows, text, with_conflicting_columns

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"

# Synthetic toxic text and a fake password.
INSULT = " you blockhead" * 3
SECRET = " password=made-up-4711"


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = [
        (i, text(i, 80) + INSULT * (i % 5 == 0) + SECRET * (i % 5 == 1))
        for i in range(200)
    ]
    texts += [(300, text(2, 80)), (301, text(3, 82)), *make_edge_case_rows()]
    sources = ("a", "b", None)
    rows = [(*row, None, sources[i % 3], None) for i, row in enumerate(texts)]
    spark.createDataFrame(rows, DOCUMENTS).write.parquet(
        str(data_dir / "documents.parquet")
    )
    labels = spark.range(150).selectExpr("id AS doc_id", "int(id % 5 = 0) AS toxic")
    labels.write.parquet(str(data_dir / "labels.parquet"))
    return str(data_dir)


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir):
    docs = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    results = [
        with_conflicting_columns(
            docs, "score", "kept", "spans", "copies", "key", "offset"
        )
    ]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], corpus_dir)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    raw, non_toxic, deduplicated, redacted, mixed = (
        collect_multiset(df, "doc_id") for df in results[:-1]
    )

    assert raw - non_toxic == Counter((i,) for i in range(0, 200, 5))
    assert non_toxic - deduplicated == Counter([(300,), (301,), (9007,)])
    assert redacted == deduplicated
    changed = collect_multiset(results[3], "doc_id", "text") - collect_multiset(
        results[2], "doc_id", "text"
    )
    assert changed == Counter((i, f"{text(i, 80)} [SECRET]") for i in range(1, 200, 5))
    assert (
        collect_multiset(results[3].filter("n_chars = length(text)"), "doc_id", "text")
        == changed
    )
    assert set(mixed) < set(redacted) and max(mixed.values()) > 1
    assert collect_multiset(results[-1].filter("start = 0"), "doc_id") == mixed

    columns = ("doc_id", "start", "length", "ids")
    assert collect_multiset(
        corpus_pipeline.run(spark, corpus_dir), *columns
    ) == collect_multiset(results[-1], *columns)


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, corpus_dir, name):
    stage = dict(corpus_pipeline.STAGES)[name]
    assert (
        stage(spark, spark.createDataFrame([], DOCUMENTS), corpus_dir).collect() == []
    )

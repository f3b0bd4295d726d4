import hashlib
import os
import re
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from reelbase.llm import reports, reports_sql
from reelbase.llm.tokens import TOKENIZER_FILE
from tests.compare import (
    assert_same_rows,
    collect_multiset,
    get_physical_plan,
    collect_rows,
)
from tests.llm import test_personal_data, test_secret_scan


def read_texts_by_id(spark, data_dir):
    return dict(
        collect_rows(reports.read_table(spark, data_dir, "documents"), "doc_id", "text")
    )


@pytest.mark.parametrize(
    "name", ["repeated_passages", "near_duplicates", "url_verdicts"]
)
def test_report_matches_reference_sql(spark, medium_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{Path(medium_dir, table)}.parquet'"
            )
        expected = connection.sql(getattr(reports_sql, name.upper()))
        report = getattr(reports, name)(spark, medium_dir)
        assert report.columns == expected.columns
        assert_same_rows(collect_rows(report), expected.fetchall())


@pytest.mark.parametrize(
    "report, plain",
    [(reports.personal_data, test_personal_data), (reports.secrets, test_secret_scan)],
)
def test_span_report_matches_brute_force_without_shuffles_or_udfs(
    spark, medium_dir, report, plain
):
    result = report(spark, medium_dir)
    texts = read_texts_by_id(spark, medium_dir)
    assert not re.search("Exchange|Python|Arrow", get_physical_plan(result))
    rows = result.collect()
    assert 0 < sum(bool(row.spans) for row in rows) < len(texts) / 4
    for row in rows:
        expected_spans = plain.brute_force(texts[row.doc_id])
        formatted_spans = [
            f"{kind}:{start}:{end}" for kind, start, end in expected_spans
        ]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(formatted_spans).encode()).hexdigest()
        )
        assert set(formatted_spans) <= set(row.spans.split(",")) and bool(
            formatted_spans
        ) == bool(row.spans)
        counts = Counter(kind for kind, _, _ in expected_spans)
        assert all(row[f"n_{kind}"] == counts[kind] for kind in plain.PLAIN_FORMS)


def test_packed_piece_checksums_match_token_ids(spark, small_dir):
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    )
    token_ids = {
        doc_id: np.array(
            [*tokenizer.encode(text, add_special_tokens=False).ids, 1], "<u4"
        )
        for doc_id, text in read_texts_by_id(spark, small_dir).items()
    }
    pieces = reports.packed_pieces(spark, small_dir).collect()
    total_tokens = sum(map(len, token_ids.values()))
    for piece in pieces:
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    assert sum(piece.length for piece in pieces) == total_tokens
    assert total_tokens > 0.98 * 2048 * len({piece.sequence_id for piece in pieces})


def test_small_sources_are_within_one_percent_of_target(spark, medium_dir):
    sources = (
        reports.source_mixture(spark, medium_dir)
        .groupBy("source", "target")
        .sum("taken")
    )
    assert all(
        actual == pytest.approx(target, rel=0.01)
        for _, target, actual in sources.collect()
    )


def test_toxicity_recall_and_specificity_on_held_out_documents(spark, medium_dir):
    labels = reports.read_table(spark, medium_dir, "labels")
    scored = (
        reports.toxicity_scores(spark, medium_dir)
        .filter("held_out")
        .join(labels, "doc_id")
    )
    confusion_matrix = collect_multiset(scored, "toxic", "predicted")
    assert confusion_matrix[1, 1] >= 3 * confusion_matrix[1, 0]
    assert confusion_matrix[0, 0] >= 30 * confusion_matrix[0, 1]

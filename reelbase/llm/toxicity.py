"""Train a toxicity classifier on labelled documents and score a corpus with it."""

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    crc32,
    lit,
    make_valid_utf8,
    octet_length,
    xxhash64,
)

from reelbase.llm.expressions import null_to_empty
from reelbase.llm.subword_model import SubwordModel, TrainingConfig, fit
from reelbase.sources.scratch import materialise, scratch_scope

THRESHOLD = 0.7


def is_held_out(doc_id: Column) -> Column:
    """Return whether a document is in the one-third holdout split reserved for evaluation."""
    return (crc32(doc_id.cast("string").cast("binary")) % 3).eqNullSafe(1)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 8000,
    max_bytes: int = 32 << 20,
    config: TrainingConfig = TrainingConfig(),
) -> SubwordModel:
    """Train a model on the texts in ``docs`` that ``labels`` marks as ``toxic`` (1) or not (0).

    Training uses a reproducible random sample of whole, distinct texts, capped at ``max_rows`` rows
    and ``max_bytes`` in total. Each class gets half of both limits. Text is the only feature.

    Null ids, null labels and null or empty texts are excluded. A document or text with conflicting
    labels counts as toxic. See :func:`fit` for single-class and empty training sets.
    """
    toxic = col("toxic").cast("int")
    doc_labels = (
        labels.filter(toxic.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(toxic).alias("toxic"))
    )
    texts = docs.select("doc_id", make_valid_utf8("text").alias("text")).withColumns(
        {"lot": xxhash64(lit(config.seed), "text"), "bytes": octet_length("text")}
    )
    eligible = texts.filter(col("bytes").between(1, max_bytes // 2)).join(
        doc_labels, "doc_id"
    )

    label_by_hash = {}
    with scratch_scope(docs.sparkSession):
        candidates = materialise(
            eligible.groupBy("lot", "bytes").agg(F.max("toxic").alias("toxic"))
        )
        for label in (0, 1):
            rows = (
                candidates.filter(col("toxic") == label)
                .orderBy("lot")
                .take(max_rows // 2)
            )
            cumulative_bytes = accumulate(row["bytes"] for row in rows)
            label_by_hash |= {
                row.lot: label
                for row, size in zip(rows, cumulative_bytes)
                if size <= max_bytes // 2
            }

    sample_keys = docs.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(label_by_hash, pa.int64())})
    )
    sample = (
        texts.join(broadcast(sample_keys), "lot", "left_semi")
        .groupBy("lot")
        .agg(F.min("text"))
    )
    examples = sorted(sample.collect())
    train_labels = np.array(
        [label_by_hash[text_hash] for text_hash, _ in examples], int
    )
    return fit([text for _, text in examples], train_labels, config)


def toxicity_score(text: Column | str, model: SubwordModel) -> Column:
    """Return the probability that the text as a whole is toxic. Null is scored as empty text."""

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array(model.scores(value.as_py() for value in texts), pa.float64())

    return arrow_udf(score_batches, "double")(make_valid_utf8(null_to_empty(text)))


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add ``score`` and ``predicted`` (1 if the score is at least ``threshold``, else 0) columns.

    Rows are scored independently. Existing columns with these names are overwritten.
    """
    scored = docs.withColumn("score", toxicity_score("text", model))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_toxic(
    docs: DataFrame, model: SubwordModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, with their columns unchanged."""
    return docs.filter(toxicity_score("text", model) < threshold)

"""Five-stage pipeline that converts raw documents into training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory. Every
stage except the last preserves the columns of ``docs``, including any extra columns. All stages
return an empty DataFrame for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from reelbase.llm.mixing import cyclic_weights, apply_mixture, plan_mixture
from reelbase.llm.near_duplicates import drop_near_duplicates
from reelbase.llm.packing import pack_pieces
from reelbase.llm.reports import checksummed_pieces, read_table, training_labels
from reelbase.llm.secret_scan import redact_secrets
from reelbase.llm.steps import unique_column_name
from reelbase.llm.toxicity import drop_toxic, train_toxicity
from reelbase.sources.scratch import materialise


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled ``docs`` and drop documents scoring 0.7 or more.

    Null text is scored as empty text. Nothing is dropped if there are no toxic training examples.
    """
    return drop_toxic(docs, train_toxicity(docs, training_labels(spark, sf_dir)))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Cluster documents at 80% five-word shingle similarity and keep the lowest ID per cluster.

    Documents with no words or no ID are retained. Rows with the same ID and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with ``[SECRET]`` and recompute ``n_chars`` for the redacted rows.

    No rows are dropped. Rows without secrets, including null and empty text, are unchanged.
    """
    temp_column = unique_column_name(docs, "masked")
    masked_text = col(temp_column)
    n_chars = when(masked_text != col("text"), length(masked_text)).otherwise(
        col("n_chars")
    )
    masked_df = docs.withColumn(temp_column, redact_secrets("text"))
    return masked_df.withColumns({"text": masked_text, "n_chars": n_chars}).drop(
        temp_column
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match source weights that cycle through 1, 2 and 3.

    The total word count is preserved. Each document appears at most three times and keeps its
    ``doc_id``. Null is treated as a separate source, and documents with no words are dropped.
    """
    return apply_mixture(docs, plan_mixture(docs, cyclic_weights(docs)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise all rows, including duplicates, and pack the chunks into 2,048-token sequences.

    Each chunk includes its token ``ids``. Null or empty text yields only the end-of-document token.
    """
    return pack_pieces(checksummed_pieces(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", mask_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs

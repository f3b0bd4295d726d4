"""Report each operator's results on a directory of corpus tables as per-row counts and digests.

The directory holds ``documents``, ``labels`` and ``pages`` as ``NAME.parquet``. The reports make
runs easy to compare. For the cleaned texts, spans and token ids, call the operators directly.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    explode,
    inline,
    lit,
    regexp_replace,
    sha2,
    size,
    struct,
    trim,
)

from reelbase.llm import spans
from reelbase.llm.compression import fit_compression_bands, evaluate_quality
from reelbase.llm.mixing import cyclic_weights, plan_mixture
from reelbase.llm.near_duplicates import find_near_duplicate_groups
from reelbase.llm.packing import pack_pieces
from reelbase.llm.personal_data import find_personal_data
from reelbase.llm.repeats import remove_repeated_passages
from reelbase.llm.secret_scan import SECRET_PATTERNS, find_secrets
from reelbase.llm.shingles import SimilarityConfig
from reelbase.llm.tokens import tokenize_into_pieces
from reelbase.llm.toxicity import is_held_out, score_toxicity, train_toxicity
from reelbase.llm.url_rules import apply_url_rules

URL_RULES = (
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
)

# Hostname keywords for adult, advertising, gambling, pharmacy and spam sites.
BLOCKED_HOST_WORDS = tuple(
    "ads adserver adult bets betting casino gambling pills poker porn spam viagra xxx".split()
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labels, excluding the held-out set."""
    return read_table(spark, data_dir, "labels").filter(~is_held_out(col("doc_id")))


def checksummed_pieces(docs: DataFrame) -> DataFrame:
    """Return pieces of up to 2,048 tokens, with their ``ids`` and a CRC32 checksum of the ids."""
    checksum = crc32("ids").alias("ids_crc32")
    return tokenize_into_pieces(docs).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "ids"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training sequence and offset assigned to each document piece."""
    return pack_pieces(
        checksummed_pieces(read_table(spark, data_dir, "documents")).drop("ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words deduplication removes per document, and a digest of those remaining."""
    docs = remove_repeated_passages(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = trim(
        regexp_replace(coalesce("text", lit("")), r"\s{2,}|[\x09-\x0D]", " ")
    )
    return docs.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalised_text, 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's near-duplicate group (Jaccard >= 0.8 on four-word shingles)."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicate_groups(docs, SimilarityConfig(shingle_words=4)).drop(
        "text_hash"
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the number of words sampled per document, with source weights cycling 1, 2, 3."""
    docs = read_table(spark, data_dir, "documents")
    sampled_words = (col("copies") * col("size")).alias("taken")
    plan_df = plan_mixture(docs, cyclic_weights(docs))
    return plan_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each page's verdict from :data:`URL_RULES`, falling back to :data:`BLOCKED_HOST_WORDS`."""
    columns = ("verdict", "host", "path")
    rule_structs = (struct(*map(lit, rule)) for rule in URL_RULES)
    single_row_df = spark.range(1, numPartitions=1)
    rules_df = single_row_df.select(inline(array(*rule_structs))).toDF(*columns)
    blocklist_df = single_row_df.select(
        explode(lit(list(BLOCKED_HOST_WORDS))).alias("word")
    )
    verdicts_df = apply_url_rules(
        read_table(spark, data_dir, "pages"), rules_df, blocklist_df
    )
    return verdicts_df.select("page_id", "host", "path", "rule", "verdict")


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data detected in each document."""
    spans_df = find_personal_data(read_table(spark, data_dir, "documents"))
    return _build_span_report(spans_df, "email", "ip", "card", "phone")


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the secrets detected in each document."""
    return _build_span_report(
        find_secrets(read_table(spark, data_dir, "documents")), *SECRET_PATTERNS
    )


def text_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's quality metrics and filter result, using bands fitted to the corpus."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    docs = read_table(spark, data_dir, "documents")
    quality_df = evaluate_quality(docs, fit_compression_bands(docs))
    return quality_df.select(
        "doc_id", *count_cols, "base_failed", "kept", "ratio", "reason"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's toxicity score from a model trained without the held-out labels."""
    docs = read_table(spark, data_dir, "documents")
    scored_df = score_toxicity(
        docs, train_toxicity(docs, training_labels(spark, data_dir))
    )
    held_out = is_held_out(col("doc_id")).alias("held_out")
    return scored_df.select("doc_id", held_out, "score", "predicted")


def _build_span_report(spans_df: DataFrame, *base_kinds: str) -> DataFrame:
    """Return counts and a digest for the spans of ``base_kinds``, plus a listing of all spans."""
    all_spans = col("spans")
    count_cols = (
        size(spans.filter_by_kind(all_spans, kind)).cast("bigint").alias(f"n_{kind}")
        for kind in base_kinds
    )
    digest = sha2(
        spans.listing(spans.filter_by_kind(all_spans, *base_kinds)), 256
    ).alias("base_sha256")
    return spans_df.select(
        "doc_id", *count_cols, digest, spans.listing(all_spans).alias("spans")
    )

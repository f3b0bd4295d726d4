"""Text quality filtering by compression ratio.

The compression ratio of prose falls within a narrow band. Lower ratios indicate repetitive text,
and higher ratios indicate noise such as encoded data. The band depends on length, since short
texts give the compressor little context. Fixed-size chunks are also checked, because good and bad
sections can average out over a whole document.

The default bands are wide enough for most prose. :func:`fit_compression_bands` narrows them for a
specific corpus.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, isnull, log2, octet_length
from pyspark.sql.types import StructType

from reelbase.llm.steps import unique_column_name
from reelbase.llm.words import (
    WordBatch,
    distinct_rows,
    iter_batch_slices,
    to_utf8_bytes,
)

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
    n_repeat_words bigint, ratio double, outlying_share double, reason string"""

# Bands are fitted at lengths a factor of sqrt(2) apart, up to the maximum text size of 2 GB.
_FITTED_LENGTHS = 2 ** (np.arange(63) / 2)

# Interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds that a document must meet.

    Attributes:
        bands: tuples of length in bytes and the minimum and maximum ratio of compressed to
            original size. Bounds are interpolated between lengths on a logarithmic scale.
        level: the zstandard compression level that the bands are calibrated for.
        chunk_bytes: the chunk size; the last chunk uses the band for its actual length.
        max_outlying_share: the maximum fraction of bytes in chunks outside their band.
        min_words: the minimum word count.
        repeat_words: the word n-gram size used to detect repetition within a text.
        max_repeat_percent: the maximum percentage of words covered by repeated n-grams.
    """

    bands: tuple[tuple[float, float, float], ...] = (
        (1, 0.0, 100.0),
        (64, 0.45, 1.25),
        (256, 0.38, 1.05),
        (512, 0.35, 0.88),
        (1024, 0.32, 0.74),
        (4096, 0.26, 0.68),
        (16384, 0.20, 0.64),
        (65536, 0.15, 0.62),
    )
    level: int = 3
    chunk_bytes: int = 2048
    max_outlying_share: float = 0.3
    min_words: int = 20
    repeat_words: int = 8
    max_repeat_percent: int = 30


def fit_compression_bands(
    docs: DataFrame, rules: QualityRules = QualityRules(), num_stddevs: float = 3.0
) -> QualityRules:
    """Return ``rules`` with the minimum ratio at each length raised to fit all of ``docs``.

    The lower bound is ``num_stddevs`` standard deviations (estimated from the IQR) below the
    median, with a wider margin for small samples. Texts of the same byte length share a total
    weight of 1, so a large group of duplicates cannot skew the fit. Upper bounds are unchanged,
    since noise compresses similarly in every corpus. Writing systems do not, so fit Latin and
    Cyrillic texts separately.

    Null texts, empty texts and other columns are ignored. Empty input leaves the bounds unchanged.
    """
    histogram = _ratio_histogram(docs, rules.level).toPandas()
    min_ratios, max_ratios = _interpolate_ratio_bounds(
        np.array(rules.bands), _FITTED_LENGTHS
    )
    for bucket, bins in histogram.sort_values("ratio").groupby("step"):
        cum_weights = bins["votes"].cumsum().to_numpy()
        total = round(cum_weights[-1])
        quartile_indices = np.searchsorted(
            cum_weights.round(6), total * np.array([0.25, 0.5, 0.75])
        )
        q1, median, q3 = bins["ratio"].to_numpy()[quartile_indices]
        stddev = (q3 - q1) / _IQR_PER_STDDEV * (1 + 1 / np.sqrt(total))
        min_ratios[bucket] = max(
            min_ratios[bucket], median - num_stddevs * stddev - median / total
        )
    bands = np.column_stack([_FITTED_LENGTHS, min_ratios, max_ratios])
    return replace(rules, bands=tuple(map(tuple, bands.tolist())))


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics for each ``text`` and a ``kept`` flag for rows that pass all checks.

    - ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_dup_lines`` (non-blank
      lines that duplicate an earlier line) and ``n_repeat_words`` (words in repeated n-grams).
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``ratio``: the compression ratio of the whole text.
    - ``outlying_share``: the fraction of bytes in chunks outside their band.
    - ``reason``: null within the bands, else ``repetitive``, ``incompressible`` or ``patchy``.

    Each row is evaluated independently and without truncation. Null and empty texts have zero
    counts and a null ratio, and fail the minimum word count. Existing columns with the same names
    are overwritten.
    """

    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for span in iter_batch_slices(texts):
                columns = {
                    **_counts(texts[span], rules),
                    **_compute_compression_metrics(texts[span], rules),
                }
                yield pa.record_batch(columns).to_struct_array()

    temp_col = unique_column_name(docs, "measures")
    schema = StructType.fromDDL(_METRICS_SCHEMA)
    metrics = docs.withColumn(temp_col, arrow_udf(compute_metrics, schema)("text"))
    metrics = metrics.withColumns(
        {field: col(temp_col)[field] for field in schema.names}
    ).drop(temp_col)
    num_words = col("n_words")
    num_repeated = col("n_repeat_words")
    failed = (num_words < rules.min_words) | (
        100 * num_repeated > rules.max_repeat_percent * num_words
    )
    return metrics.withColumns(
        {"base_failed": failed, "kept": ~failed & isnull("reason")}
    )


def _ratio_histogram(docs: DataFrame, level: int) -> DataFrame:
    """Return the weight (``votes``) of each compression ``ratio`` per length bucket (``step``).

    Ratios are rounded to three decimals, giving at most about 60,000 rows for any corpus size.
    """

    def compute_compressed_sizes(texts: pa.Array) -> pa.Array:
        compress = zstandard.ZstdCompressor(level).compress
        return pa.array((len(compress(text.as_buffer())) for text in texts), pa.int64())

    length = octet_length("text")
    compressed_size = arrow_udf(compute_compressed_sizes, "bigint")("text").alias(
        "compressed"
    )
    sizes = docs.where(length > 0).select(length.alias("length"), compressed_size)
    size_counts = sizes.groupBy("length", "compressed").count()
    weighted_ratios = size_counts.select(
        F.round(2 * log2("length")).cast("int").alias("step"),
        F.round(col("compressed") / col("length"), 3).alias("ratio"),
        (col("count") / F.sum("count").over(Window.partitionBy("length"))).alias(
            "votes"
        ),
    )
    return weighted_ratios.groupBy("step", "ratio").agg(F.sum("votes").alias("votes"))


def _interpolate_ratio_bounds(
    bands: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the minimum and maximum ratios that the bands allow at the given sizes."""
    lengths, *bounds = bands.T
    return tuple(np.interp(np.log(sizes), np.log(lengths), bound) for bound in bounds)


def _counts(texts: pa.Array, rules: QualityRules) -> dict:
    words = WordBatch(texts)
    encoded = to_utf8_bytes(texts)
    starts = words.window_starts(rules.repeat_words)
    ngram_keys = words.window_hashes(starts, rules.repeat_words)
    ngram_keys[:, 1] = words.owners[starts]
    _, ngram_ids = distinct_rows(ngram_keys)
    is_repeated = words.covered(
        starts[np.bincount(ngram_ids)[ngram_ids] > 1], rules.repeat_words
    )
    lines_per_text = (
        [line for line in text.split(b"\n") if line.strip()] for text in encoded
    )
    symbol_counts = (len(text) - len(text.translate(None, SYMBOLS)) for text in encoded)
    return {
        "n_words": words.counts,
        "word_chars": words.sum_per_text(pc.utf8_length(words.values).to_numpy()),
        "n_symbols": pa.array(symbol_counts, pa.int64()),
        "n_dup_lines": pa.array(
            (len(lines) - len(set(lines)) for lines in lines_per_text), pa.int64()
        ),
        "n_repeat_words": words.sum_per_text(is_repeated),
    }


def _compute_compression_metrics(texts: pa.Array, rules: QualityRules) -> dict:
    compress = zstandard.ZstdCompressor(rules.level).compress
    bands = np.array(rules.bands)

    def evaluate_text(text: bytes) -> tuple[float | None, float, str | None]:
        if not text:
            return None, 0.0, None
        chunk_size = rules.chunk_bytes
        segments = [
            text,
            *(
                text[start : start + chunk_size]
                for start in range(0, len(text), chunk_size)
            ),
        ]
        sizes = np.array([len(segment) for segment in segments])
        ratios = np.array([len(compress(segment)) for segment in segments]) / sizes
        min_ratios, max_ratios = _interpolate_ratio_bounds(bands, sizes)
        below_min = ratios < min_ratios
        above_max = ratios > max_ratios
        outlying_share = sizes[1:][(below_min | above_max)[1:]].sum() / len(text)
        violations = {
            "repetitive": below_min[0],
            "incompressible": above_max[0],
            "patchy": outlying_share > rules.max_outlying_share,
        }
        return (
            ratios[0],
            outlying_share,
            next((name for name in violations if violations[name]), None),
        )

    ratios, outlying_shares, reasons = zip(*map(evaluate_text, to_utf8_bytes(texts)))
    return {
        "ratio": pa.array(ratios, pa.float64()),
        "outlying_share": pa.array(outlying_shares, pa.float64()),
        "reason": pa.array(reasons, pa.string()),
    }

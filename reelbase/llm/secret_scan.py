"""Detect secrets using known patterns and token randomness tests."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, col, length, lit, regexp_extract, transform

from reelbase.llm import randomness, spans
from reelbase.llm.expressions import let

REDACTION_MARKER = "[SECRET]"
MIN_ASSIGNED_CHARS = 6
MIN_TOKEN_CHARS = 20
FALSE_DISCOVERY_RATE = 0.02

# Patterns for credential assignments, AWS access key ids and long hexadecimal strings.
SECRET_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    ),
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}


def secret_spans(
    text: Column | str,
    min_chars: int = MIN_TOKEN_CHARS,
    fdr: float = FALSE_DISCOVERY_RATE,
) -> Column:
    """Return all secret spans in a text, sorted by start. Spans may overlap; null text has none.

    Matches of :data:`SECRET_PATTERNS` have a score of 1. Spans of kind ``random`` are tokens of
    at least ``min_chars`` characters, containing a letter and a digit, for which the tests do not
    reject randomness. Their score is the combined p-value.

    Rejecting randomness marks a token as safe, so a false discovery leaks a key. The false
    discovery rate per text is controlled at about ``fdr``. Each p-value is first multiplied by
    ``length / min_chars``: structure is easier to detect in long tokens, so they require stronger
    evidence.
    """
    if min_chars < 2:
        raise ValueError("The tests need tokens of at least two characters.")
    pattern_spans = [
        _known(text, kind, rank) for rank, kind in enumerate(SECRET_PATTERNS)
    ]
    return spans.combine_and_sort_spans(
        [*pattern_spans, _random_token_spans(text, len(pattern_spans), min_chars, fdr)]
    )


def redact_secrets(text: Column | str) -> Column:
    """Replace each secret with the redaction marker. Null input returns null."""
    return spans.redact(text, secret_spans(text), REDACTION_MARKER)


def find_secrets(
    docs: DataFrame, min_chars: int = MIN_TOKEN_CHARS, fdr: float = FALSE_DISCOVERY_RATE
) -> DataFrame:
    """Add the :func:`secret_spans` of each ``text`` as ``spans``, and the ``redacted`` text.

    Rows are processed independently and without truncation. Null and empty texts have no spans
    and are unchanged. Existing ``spans`` and ``redacted`` columns are overwritten.
    """
    spans_df = docs.withColumn("spans", secret_spans("text", min_chars, fdr))
    return spans_df.withColumn(
        "redacted", spans.redact("text", col("spans"), REDACTION_MARKER)
    )


def _known(text: Column | str, kind: str, rank: int) -> Column:
    def has_long_value(match: Column) -> Column:
        assigned_value = regexp_extract(match["value"], SECRET_PATTERNS["assign"], 2)
        return length(assigned_value) >= MIN_ASSIGNED_CHARS

    matches = spans.find_matches(text, SECRET_PATTERNS[kind])
    if kind == "assign":
        matches = F.filter(matches, has_long_value)
    return transform(matches, lambda match: spans.span(match, rank, kind, lit(1.0)))


def _random_token_spans(
    text: Column | str, rank: int, min_chars: int, fdr: float
) -> Column:
    def score_match(match: Column) -> Column:
        p_value = let(
            randomness.run_randomness_tests(btrim(match["value"], lit("="))),
            randomness.combined,
        )
        return spans.span(match, rank, "random", p_value)

    def weighted_p_value(token: Column) -> Column:
        return token["score"] * (token["end"] - token["start"]) / min_chars

    def keep_random_tokens(tokens: Column) -> Column:
        cutoff = randomness.benjamini_hochberg_cutoff(
            transform(tokens, weighted_p_value), fdr
        )
        return let(
            cutoff,
            lambda threshold: F.filter(
                tokens, lambda token: weighted_p_value(token) > threshold
            ),
        )

    tokens = spans.find_matches(text, f"[A-Za-z0-9+/_-]{{{min_chars},}}=?=?")
    candidates = F.filter(
        tokens, lambda token: token["value"].rlike("^(?=.*[0-9])(?=.*[A-Za-z])")
    )
    return let(transform(candidates, score_match), keep_random_tokens)

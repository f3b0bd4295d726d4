"""Detect personal data (PII) using regex matching, validation and context-based scoring."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, isnotnull, least, lit, transform

from reelbase.llm import checksums, spans

CONTEXT_BOOST = 35
CONTEXT_PENALTY = 25

# Context words suggesting that a number is a non-personal identifier.
NEGATIVE_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "release",
    "serial",
    "sku",
    "version",
)


@dataclass(frozen=True)
class Recogniser:
    """Detection rule for one kind of personal data.

    Attributes:
        pattern: regex that matches candidate spans.
        is_valid: validates the matched text. Invalid matches are dropped without retrying a
            shorter match.
        points: base score of a valid span before context adjustments, out of 100.
        context: case-insensitive words that boost the score when found near the match.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column]
    points: int
    context: tuple[str, ...]


# The lookbehinds and possessive quantifiers in the first three patterns do not affect the matches.
# They keep matching linear and prevent stack overflows on long runs of letters or digits.
RECOGNISERS = (
    Recogniser(
        "email",
        r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        isnotnull,
        90,
        ("contact", "email", "mail", "mailto"),
    ),
    Recogniser(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        checksums.is_ip_address,
        75,
        ("address", "client", "host", "ip", "server"),
    ),
    Recogniser(
        "card",
        r"[0-9](?:[ -]?[0-9]){11,}+",
        checksums.is_card_number,
        80,
        ("amex", "card", "credit", "debit", "mastercard", "visa"),
    ),
    Recogniser(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        checksums.is_phone_number,
        75,
        ("call", "fax", "mobile", "phone", "tel", "telephone"),
    ),
    Recogniser(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)\b",
        checksums.is_iban,
        85,
        ("account", "bank", "iban", "transfer"),
    ),
    Recogniser(
        "ssn",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        checksums.is_social_security_number,
        35,
        ("social security", "ssn", "taxpayer"),
    ),
    Recogniser(
        "routing",
        r"(?<![0-9])[0-9]{9}(?![0-9])",
        checksums.is_routing_number,
        25,
        ("aba", "bank", "routing", "wire"),
    ),
    Recogniser(
        "localphone",
        r"(?<![0-9+(])(?<![0-9][ .-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![0-9])",
        checksums.is_phone_number,
        35,
        ("call", "fax", "mobile", "phone", "tel", "telephone"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    min_score: float = 0.5,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
) -> DataFrame:
    """Add the ``spans`` of personal data found in ``text``, and the ``redacted`` text.

    Spans have a ``score`` from 0 to 1 and are sorted by start, then by ``recognisers`` order.
    Spans of different kinds may overlap. At the default ``min_score``, every valid email address,
    IP address, card number, international phone number and IBAN is reported. The other kinds look
    like ordinary numbers, so they are reported only near a supporting context word.

    Rows are processed independently and without truncation. Null and empty texts have no spans
    and are unchanged. Existing ``spans`` and ``redacted`` columns are overwritten.
    """
    span_arrays = [
        _find_valid_spans(col("text"), recogniser, rank)
        for rank, recogniser in enumerate(recognisers)
    ]
    filtered_spans = F.filter(
        spans.combine_and_sort_spans(span_arrays),
        lambda span: span["score"] >= min_score,
    )
    redacted = spans.redact(col("text"), col("spans"), "[PERSONAL]")
    return docs.withColumn("spans", filtered_spans).withColumn("redacted", redacted)


def _find_valid_spans(text: Column, recogniser: Recogniser, rank: int) -> Column:
    def score_match(match: Column) -> Column:
        def has_context_word(words: Sequence[str]) -> Column:
            return match["context"].rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")

        has_positive = has_context_word(recogniser.context)
        has_negative = has_context_word(NEGATIVE_CONTEXT_WORDS)
        points = (
            recogniser.points
            + CONTEXT_BOOST * has_positive
            - CONTEXT_PENALTY * has_negative
        )
        score = greatest(least(points, lit(100)), lit(0)) / 100
        return spans.span(match, rank, recogniser.kind, score)

    candidates = spans.find_matches(text, recogniser.pattern)
    return transform(
        F.filter(candidates, lambda match: recogniser.is_valid(match["value"])),
        score_match,
    )

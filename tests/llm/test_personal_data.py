"""Tests for PII detection. All addresses and numbers are synthetic or published examples."""

import random
import re

from reelbase.llm.personal_data import find_personal_data
from tests.llm.corpora import documents, make_edge_case_rows, with_conflicting_columns


def extract_digits(value):
    return [int(digit) for digit in re.findall("[0-9]", value)]


def passes_luhn(value):
    reversed_digits = extract_digits(value)[::-1]
    checksum = sum(reversed_digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in reversed_digits[1::2]
    )
    return 12 <= len(reversed_digits) <= 19 and checksum % 10 == 0


PLAIN_FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (r"[0-9]([ -]?[0-9])+", passes_luhn),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 9 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(value):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in PLAIN_FORMS.items()
        for match in re.finditer(pattern, value)
        if is_valid(match.group())
    ]
    return sorted(spans, key=lambda span: span[1])


def scan(spark, texts):
    return find_personal_data(documents(spark, enumerate(texts))).collect()


def test_spans_match_reference_patterns(spark):
    rng = random.Random(8)
    parts = [
        *"@.-+ _()\né😀07",
        "ann",
        "a@b.example",
        "255",
        "256",
        "1.2.3.4",
        "000000000001",
    ]
    parts += [
        "4111 1111 1111 1111",
        "4111111111111112",
        "+1 (212) 555-0100",
        " order ",
        "version ",
    ]
    rows = scan(spark, ["".join(rng.choices(parts, k=25)) for _ in range(1500)])
    for row in rows:
        actual = [
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind in PLAIN_FORMS
        ]
        assert actual == brute_force(row.text), row.text
    assert {span.kind for row in rows for span in row.spans} >= set(PLAIN_FORMS)


def test_detects_additional_pii_types_by_checksum_and_context(spark):
    expected = {
        "pay GB82 WEST 1234 5698 7654 32 now": ["iban"],
        "pay DE89370400440532013000": ["iban"],
        "pay DE88370400440532013000": [],
        "SSN: 123-45-6789": ["ssn"],
        "SSN: 000-45-6789": [],
        "part 123-45-6789": [],
        "123456780 is the routing number": ["routing"],
        "123456781 is the routing number": [],
        "call (212) 555-0100": ["localphone"],
        "call +1 (212) 555-0100": ["phone"],
        "call about order 212-555-0100": [],
    }
    assert {
        row.text: [span.kind for span in row.spans] for row in scan(spark, expected)
    } == expected


def test_context_words_adjust_score(spark):
    rows = scan(
        spark, [f"{word} 4111111111111111" for word in ("Visa", "here", "serial")]
    )
    assert [row.spans[0].score for row in rows] == [1.0, 0.8, 0.55]


def test_redaction_merges_overlapping_spans(spark):
    (row,) = scan(spark, ["😀 ann@10.0.0.1.example, é 192.0.2.1!"])
    assert row.redacted == "😀 [PERSONAL], é [PERSONAL]!"


def test_handles_long_inputs_and_many_spans(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a@b" + ".c" * 100_000,
        "é a@b.example " * 30_000,
    ]
    rows = scan(spark, texts)
    assert [len(row.spans) for row in rows] == [0, 0, 1, 30_000]
    assert rows[3].redacted == "é [PERSONAL] " * 30_000


def test_preserves_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(spark, make_edge_case_rows()), "spans", "redacted"
    )
    result = find_personal_data(docs).collect()
    assert [
        (row.doc_id, row.redacted) for row in result if row.spans == []
    ] == make_edge_case_rows()
    assert scan(spark, []) == []

"""Find and redact text spans using built-in Spark functions.

A span is a struct with ``start``, ``kind``, ``end`` and ``score``. Offsets are zero-based and in
code points, and the end is exclusive. Runtime is nearly linear in the text length, regardless of
the number of spans.
"""

import operator
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    element_at,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
)

from reelbase.llm.expressions import let, null_to_empty, prefix_scan

CONTEXT_CHARS = 40


def find_matches(text: Column | str, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of ``pattern``.

    Each match is a struct with ``start``, ``end``, ``value`` and ``context``. The context is the
    text on both sides, truncated at the neighbouring matches. Spark does not report match offsets,
    so they are derived from the lengths of the matches and the gaps between them.
    """
    text = null_to_empty(text)

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            before = substring(gaps[i], -CONTEXT_CHARS, CONTEXT_CHARS)
            after = substring(gaps[i + 1], 1, CONTEXT_CHARS)
            return struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                concat_ws(" ", before, after).alias("context"),
            )

        lengths = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(prefix_scan(lengths, operator.add), build_match)

    def locate_matches(values: Column) -> Column:
        gaps_expr = when(size(values) > 0, split(text, pattern))
        return let(gaps_expr, lambda gaps: build_matches(values, gaps))

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def span(match: Column, rank: int, kind: str, score: Column) -> Column:
    """Convert a match to a span. ``rank`` breaks ties between kinds with the same start offset."""
    return struct(
        match["start"].alias("start"),
        lit(rank).alias("rank"),
        lit(kind).alias("kind"),
        match["end"].alias("end"),
        score.alias("score"),
    )


def combine_and_sort_spans(span_arrays: Sequence[Column]) -> Column:
    """Concatenate span arrays and sort the result by start offset, then rank."""
    return sort_array(concat(*span_arrays))


def filter_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def listing(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""

    def format_span(s: Column) -> Column:
        return concat_ws(":", s["kind"], s["start"], s["end"])

    return array_join(transform(spans, format_span), ",")


def redact(text: Column | str, spans: Column, marker: str) -> Column:
    """Replace each span in the text with ``marker``. The spans must be sorted by start offset.

    Overlapping spans share one marker. Text with no spans, including null, is returned unchanged.
    """
    text = col(text) if isinstance(text, str) else text

    def build_redacted_text(
        sorted_spans: Column, characters: Column, ends: Column
    ) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(characters, start + 1, end - start), "")

        def build_segment(current_span: Column, i: Column) -> Column:
            previous_end = when(i > 0, ends[i - 1]).otherwise(0)
            segment = concat(
                slice_text(previous_end, current_span["start"]), lit(marker)
            )
            return when(current_span["start"] >= previous_end, segment)

        suffix = slice_text(element_at(ends, -1), size(characters))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def redact_spans(sorted_spans: Column) -> Column:
        def redact_chars(characters: Column) -> Column:
            max_ends = prefix_scan(sorted_spans["end"], greatest)
            return let(
                max_ends,
                lambda ends: build_redacted_text(sorted_spans, characters, ends),
            )

        return when(
            size(sorted_spans) > 0, let(split(text, ""), redact_chars)
        ).otherwise(text)

    return let(spans, redact_spans)

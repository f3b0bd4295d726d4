"""Column expression helpers for strings and arrays."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    ceil,
    coalesce,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    transform,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    Spark would otherwise re-evaluate it for every element in a higher-order array function.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null gives an empty array."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def array_sum(values: Column, term_fn: Callable[[Column], Column]) -> Column:
    """Return the sum of ``term_fn`` over the array's elements, as a double."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + term_fn(x))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an array, such as a cumulative sum.

    Each pass doubles the stride. Appending to an array instead would copy it for every element.
    """

    def scan_step(totals: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            totals,
            lambda x, i: when(i < stride, x).otherwise(combine(totals[i - stride], x)),
        )

    def scan(initial: Column) -> Column:
        return aggregate(
            indices(ceil(log2(size(initial))).cast("int")), initial, scan_step
        )

    return let(values, scan)

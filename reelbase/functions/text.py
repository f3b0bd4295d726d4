"""Column expressions for titles, winner flags and title searches."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    replace,
    translate,
    when,
)

# Code points with the Unicode White_Space property.
WHITE_SPACE = "".join(
    chr(code_point)
    for code_point in (
        *range(0x0009, 0x000E),
        0x0020,
        0x0085,
        0x00A0,
        0x1680,
        *range(0x2000, 0x200B),
        0x2028,
        0x2029,
        0x202F,
        0x205F,
        0x3000,
    )
)

# Values that indicate a win, matched exactly or as substrings.
WIN_EXACT_VALUES = ("yes", "y")
WIN_SUBSTRINGS = ("true", "win", "1")


def folded(text: Column | str) -> Column:
    """Lowercase the text and trim leading and trailing Unicode whitespace."""
    return lower(btrim(text, lit(WHITE_SPACE)))


def title_key(title: Column | str) -> Column:
    """Normalise a title into the join key for listings and nominations, preserving nulls."""
    return folded(title).alias("movie_name_clean")


def win_flag(winner: Column) -> Column:
    """Return 1 if a value of any type indicates a win, otherwise 0.

    Matching is intentionally lenient: ``1.0`` and ``untrue`` count as wins, but ``won`` does not.
    """
    text = folded(winner.cast("string"))
    is_win = text.isin(*WIN_EXACT_VALUES)
    for substring in WIN_SUBSTRINGS:
        is_win |= text.contains(substring)
    return when(is_win, 1).otherwise(0)


def matches_search(title: Column, text: Column) -> Column:
    """Check whether ``title`` contains ``text``, treating ``%`` and ``_`` as SQL LIKE wildcards.

    All other characters, including backslashes, match literally. Segments between ``%`` become
    atomic groups to prevent catastrophic backtracking on searches with many wildcards.
    """
    escaped = regexp_replace(text, r"[\p{Punct}&&[^%_]]", r"\\$0")
    pattern_body = replace(translate(escaped, "_", "."), lit("%"), lit(")(?>.*?"))
    pattern = concat(lit("(?s)^(?>.*?"), pattern_body, lit(")"))
    has_wildcard = text.contains("%") | text.contains("_")
    return when(has_wildcard, regexp_like(title, pattern)).otherwise(
        title.contains(text)
    )


def movie_label(name_column: str = "movie_name", year_column: str = "year") -> Column:
    """Format a movie's pick list label, such as ``Alpha (2001)`` or ``Alpha (unknown)``."""
    year_label = coalesce(col(year_column).cast("string"), lit("unknown"))
    return concat(col(name_column), lit(" ("), year_label, lit(")"))

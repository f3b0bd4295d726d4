"""Allow or block pages by host and path, without joining or shuffling the pages."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    flatten,
    lit,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from reelbase.llm.bloom_cascade import MAX_BYTES, CascadeTooLargeError, build_cascade
from reelbase.llm.expressions import ascii_lower, indices, let, null_to_empty
from reelbase.plans.joins import lookup

VERDICTS = ("allow", "block")

_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HOST_WORD_PATTERN = "[a-z]+"


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    blocked_words: DataFrame | None = None,
    default: str = "allow",
    max_bytes: int = MAX_BYTES,
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the matching ``rule`` and the ``verdict``.

    ``rules`` has the columns ``verdict`` (allow or block), ``host`` and ``path``. A rule matches
    its host and all subdomains if its path is a prefix of the page's path. The longest rule takes
    precedence; ties go to block rules, then to the last in code point order. An unmatched page gets
    a null ``rule``. It is blocked if a whole run of letters in its host equals a ``word`` in
    ``blocked_words``, and otherwise gets the ``default`` verdict.

    Each page generates candidate keys for the rules and words that could match it. These keys form
    the universe of a Bloom filter cascade, which gives an exact membership test for them. If the
    cascade would exceed ``max_bytes``, matching falls back to a join with the same result.

    A null URL or one without ``://`` has an empty host and path. Rules without a host or a valid
    verdict are ignored, as are null or empty words. A rule without a path matches every path.
    Duplicate pages, rules and words do not affect the verdicts. Existing columns with the output
    names are overwritten, and an empty ``pages`` gives an empty result.
    """
    rules = rules.filter(col("verdict").isin(*VERDICTS) & (col("host") != ""))
    rules = rules.withColumns(
        {"host": ascii_lower("host"), "path": null_to_empty("path")}
    )
    max_labels, path_lengths = rules.select(
        F.max(size(split("host", r"\."))), sort_array(collect_set(F.length("path")))
    ).first()
    rule_keys = rules.select(
        _rule_key(col("verdict"), col("host"), col("path")).alias("key")
    )
    if blocked_words is not None:
        blocked_words = blocked_words.filter(col("word") != "")
        rule_keys = rule_keys.union(
            blocked_words.select(_word_rule_key(ascii_lower("word")))
        )

    def build_keys(host: Column, path: Column) -> Column:
        words = array_distinct(regexp_extract_all(host, lit(_HOST_WORD_PATTERN), 0))
        candidates = _candidate_rule_keys(host, path, max_labels or 0, path_lengths)
        return concat(candidates, transform(words, _word_rule_key))

    url = null_to_empty("url")
    pages = pages.withColumns(
        {
            "host": ascii_lower(regexp_extract(url, _HOST_AND_PATH_PATTERN, 1)),
            "path": regexp_extract(url, _HOST_AND_PATH_PATTERN, 2),
        }
    )
    keys = build_keys(col("host"), col("path"))
    try:
        cascade = build_cascade(
            rule_keys, pages.select(explode(keys).alias("key")), max_bytes
        )
    except CascadeTooLargeError:
        with_rule = _match_rules_by_join(
            pages, rule_keys, build_keys, max(path_lengths, default=0)
        )
    else:
        with_rule = pages.withColumn(
            "rule", array_max(F.filter(keys, cascade.contains))
        )
    rule = when(col("rule.length") > 0, concat("rule.host", "rule.path"))
    return with_rule.withColumns(
        {"rule": rule, "verdict": coalesce("rule.verdict", lit(default))}
    )


def _match_rules_by_join(
    pages: DataFrame,
    rule_keys: DataFrame,
    build_keys: Callable[[Column, Column], Column],
    max_path_length: int,
) -> DataFrame:
    """Add each page's highest-precedence matching key as ``rule``.

    No key in ``rule_keys`` may have a path longer than ``max_path_length`` characters.
    """
    join_cols = ["host", "prefix"]
    prefix = substring("path", 1, max_path_length).alias("prefix")
    keyed_pages = pages.select(struct("*").alias("page"), "host", prefix)
    keys = explode(build_keys(*map(col, join_cols))).alias("key")
    candidates = keyed_pages.select(join_cols).distinct().select(*join_cols, keys)
    rule_keys = rule_keys.distinct().select(to_json("key").alias("name"))
    matches = lookup(
        candidates.withColumn("name", to_json("key")), rule_keys, "name", "left_semi"
    )
    joined = lookup(
        keyed_pages,
        matches.groupBy(join_cols).agg(F.max("key").alias("key")),
        join_cols,
        "left",
    )
    return joined.select(col("page").withField("rule", col("key")).alias("row")).select(
        "row.*"
    )


def _word_rule_key(word: Column) -> Column:
    """Build the key for a blocked word. Its length of 0 gives every rule precedence over it."""
    return _rule_key(lit("block"), word, lit(""), lit(0))


def _rule_key(
    verdict: Column, host: Column, path: Column, length: Column | None = None
) -> Column:
    """Build the key for a rule. Keys sort by precedence."""
    length = (F.length(host) + F.length(path) if length is None else length).alias(
        "length"
    )
    return struct(
        length, verdict.alias("verdict"), host.alias("host"), path.alias("path")
    )


def _candidate_rule_keys(
    host: Column, path: Column, max_labels: int, path_lengths: list[int]
) -> Column:
    """Return the keys of all rules that could match this host and path.

    Covers host suffixes of up to ``max_labels`` labels and path prefixes of ``path_lengths``.
    """
    hosts = transform(
        indices(lit(max_labels)),
        lambda dots: call_function("substring_index", host, lit("."), -1 - dots),
    )
    paths = transform(
        lit(path_lengths).cast("array<int>"), lambda end: substring(path, 1, end)
    )

    def build_host_keys(suffix: Column, prefixes: Column) -> Column:
        def build_verdict_keys(prefix: Column) -> Column:
            return array(
                *(_rule_key(lit(verdict), suffix, prefix) for verdict in VERDICTS)
            )

        return flatten(transform(prefixes, build_verdict_keys))

    def build_all_keys(prefixes: Column) -> Column:
        return flatten(
            transform(
                array_distinct(hosts), lambda suffix: build_host_keys(suffix, prefixes)
            )
        )

    return let(array_distinct(paths), build_all_keys)

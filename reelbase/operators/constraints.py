"""Database constraints: primary keys, foreign keys, text lengths and the rating range.

Parquet enforces none of them. They are used to build a data-quality report, reject invalid
changes, and validate written tables before they become visible to readers.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnull,
    length,
    lit,
    pmod,
    size,
    when,
    xxhash64,
)

from reelbase.operators.database import TableProvider, count_rows
from reelbase.operators.normalise import is_nomination
from reelbase.plans.joins import fits_broadcast
from reelbase.plans.rows import has_null, union_all

PRIMARY_KEYS = {
    "categories": ("category_id",),
    "nominations": ("nomid",),
    "directors": ("director_id",),
    "movie_directors": ("movie_id", "director_id"),
    "stars": ("star_id",),
    "movie_stars": ("movie_id", "star_id"),
    "genres": ("genre_id",),
    "movie_genres": ("movie_id", "genre_id"),
    "imdb_movies": ("movie_id",),
    "audit_log": ("log_id",),
}

# The declared widths of the text columns in characters, and the largest rating that fits its type.
LISTING_WIDTHS = {
    "movie_id": 20,
    "movie_name": 100,
    "certificate": 100,
    "runtime": 50,
    "director_id": 70,
    "star": 400,
    "star_id": 1000,
}
ENTRY_WIDTHS = {"year": 20, "nomid": 20, "film": 200, "filmid": 20, "nomineeids": 150}
WIDTHS = LISTING_WIDTHS | ENTRY_WIDTHS | {"nominee_type": 20}
MAX_RATING = Decimal("9.9")

# Large tables are checked for duplicate keys by hash bucket. All bucket ids must fit a broadcast.
KEYS_PER_BUCKET = 4096
MAX_BUCKETS = 2**19

Rules = dict[str, Column]
"""Maps each constraint name to a condition that is true when a row violates it."""


class ConstraintViolation(ValueError):
    """Raised when a table violates a primary key, unique or foreign key constraint."""


def not_null(*columns: str) -> Rules:
    return {f"{name}_not_null": isnull(name) for name in columns}


def within_width(*columns: str) -> Rules:
    return {f"{name}_length": length(name) > WIDTHS[name] for name in columns}


def rating_in_range() -> Rules:
    return {"rating_range": F.abs("rating") > lit(MAX_RATING)}


def first_violated_rule(rules: Rules) -> Column:
    """Return the name of the first rule that a row violates, or null if the row is valid."""
    return coalesce(*(when(is_violated, name) for name, is_violated in rules.items()))


def listing_violations(listings: DataFrame, table_name: str) -> DataFrame:
    """Count the raw listings that violate each constraint."""
    rules = not_null("movie_id") | rating_in_range() | within_width(*LISTING_WIDTHS)
    return _build_violation_report(
        table_name,
        _count_rule_violations(listings, rules),
        _count_duplicates(listings, "movie_id"),
    )


def entry_violations(entries: DataFrame, table_name: str) -> DataFrame:
    """Count the raw award entries that violate each constraint."""
    rules = not_null("nomid") | within_width(*ENTRY_WIDTHS)
    rules["category_reference"] = ~is_nomination()
    return _build_violation_report(
        table_name,
        _count_rule_violations(entries, rules),
        _count_duplicates(entries, "nomid"),
    )


def find_key_violations(tables: Mapping[str, DataFrame]) -> DataFrame | None:
    """Check primary keys, genre name uniqueness and category foreign keys in ``tables``.

    Returns one row per violated constraint, or ``None`` if the tables declare no key.
    """
    violations = [
        _find_invalid_keys(tables, PRIMARY_KEYS[name], name, "primary_key")
        for name in tables
        if name in PRIMARY_KEYS
    ]
    if "genres" in tables:
        violations.append(
            _find_invalid_keys(tables, ["genre"], "genres", "genre_unique")
        )
    if "nominations" in tables and "categories" in tables:
        reference_counts = tables["nominations"].groupBy("category_id").count().dropna()
        orphaned = reference_counts.join(
            tables["categories"], "category_id", "left_anti"
        )
        violations.append(
            _label_violations(
                orphaned, "nominations", "category_reference", col("count")
            )
        )
    if not violations:
        return None
    by_constraint = union_all(violations).groupBy("table_name", "constraint_name")
    return by_constraint.agg(F.sum("violations").alias("violations"))


def require_keys(tables: Mapping[str, DataFrame]) -> None:
    """Raise :class:`ConstraintViolation` listing any results of :func:`find_key_violations`."""
    violations = find_key_violations(tables)
    violation_rows = [] if violations is None else sorted(violations.collect())
    if violation_rows:
        details = (
            f"{table}: {row_count} row(s) break {rule}"
            for table, rule, row_count in violation_rows
        )
        raise ConstraintViolation("; ".join(details))


def _count_rule_violations(rows: DataFrame, rules: Rules) -> DataFrame:
    counts = rows.agg(
        *(count_if(is_violated).alias(name) for name, is_violated in rules.items())
    )
    return counts.unpivot([], list(rules), "constraint_name", "violations")


def _count_duplicates(rows: DataFrame, key: str) -> DataFrame:
    duplicate_count = count(key) - count_distinct(key)
    return rows.agg(
        lit(f"{key}_unique").alias("constraint_name"),
        duplicate_count.alias("violations"),
    )


def _build_violation_report(table_name: str, *counts: DataFrame) -> DataFrame:
    return union_all(counts).select(lit(table_name).alias("table_name"), "*")


def _find_invalid_keys(
    tables: TableProvider, key: Sequence[str], table: str, constraint: str
) -> DataFrame:
    """Count violations per key: all rows if the key contains a null, otherwise all but the first."""
    violation_count = col("count") - when(has_null(key), 0).otherwise(1)
    counts = _find_candidate_invalid_keys(tables, table, key).groupBy(*key).count()
    return _label_violations(
        counts.filter(violation_count > 0), table, constraint, violation_count
    )


def _find_candidate_invalid_keys(
    tables: TableProvider, table: str, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the keys that are duplicated or contain a null.

    Only a four-byte hash of each key is shuffled. A bucket whose hashes are all distinct has no
    duplicates. The other buckets are returned in full.
    """
    keys = tables[table].select(*key)
    if fits_broadcast(keys):
        return keys
    num_buckets = min(1 + count_rows(tables, table) // KEYS_PER_BUCKET, MAX_BUCKETS)
    bucketed = keys.withColumn(
        "_bucket", pmod(xxhash64(*keys.columns), lit(num_buckets))
    )
    hashes = collect_set(when(~has_null(keys.columns), F.hash(*keys.columns)))
    bucket_flags = bucketed.groupBy("_bucket").agg(
        (size(hashes) < count("*")).alias("_suspect")
    )
    return bucketed.join(
        broadcast(bucket_flags.filter("_suspect")), "_bucket", "left_semi"
    )


def _label_violations(
    rows: DataFrame, table: str, constraint: str, violations: Column
) -> DataFrame:
    return rows.select(
        lit(table).alias("table_name"),
        lit(constraint).alias("constraint_name"),
        violations.alias("violations"),
    )

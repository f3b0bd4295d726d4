"""Skew-tolerant equi-joins that spread a hot key over many tasks.

- :func:`lookup` lets Spark split skewed partitions, which it detects by size in bytes. This needs
  no extra pass, but duplicate rows compress too well to be detected. Aggregate them first.
- :func:`salted_lookup` detects skew by row count. Use it when the result must keep duplicate rows.
- :func:`fan_out_join` counts rows on both sides. Use it for many-to-many joins.

These joins never force a broadcast of either side. Spark chooses one when it has measured a
side to be small, and shuffles otherwise. :func:`split_by_keys` broadcasts a bounded bitmap.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

from reelbase.plans.tiles import plan_grids, tiled_join
from reelbase.session import is_skew_join_enabled

# Maximum number of 64-bit words in a key bitmap, regardless of the number of keys.
BITMAP_WORDS = 2**19


def lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may have hot keys, to a ``table`` with few rows per key.

    Falls back to :func:`salted_lookup` if skew join optimisation is disabled in the session.
    """
    if not is_skew_join_enabled(rows.sparkSession):
        return salted_lookup(rows, table, on, how)
    return _splittable_join(rows, table, _normalize_join_keys(on), how)


def salted_lookup(
    rows: DataFrame, table: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a ``table`` with few rows per key, after counting and salting hot keys.

    Counting is skipped if Spark will broadcast the table, since ``rows`` is then not shuffled.
    """
    keys = _normalize_join_keys(on)
    if _broadcasts_right_side(rows.select(*keys).join(table, keys, how)):
        return rows.join(table, keys, how)
    key_counts = rows.groupBy(*keys).agg(
        count("*").alias("height"), lit(1).alias("width")
    )
    return _join_by_key_counts(rows, table, keys, how, key_counts)


def fan_out_join(
    left: DataFrame, right: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run a many-to-many inner or left join, salting every key with a high fan-out."""
    if how not in ("inner", "left"):
        raise ValueError(f"A fan-out join is inner or left, not {how}.")
    return _join_by_key_counts(
        left, right, [key], how, _count_rows_per_key(left, right, key)
    )


def plan_fan_out_grids(left: DataFrame, right: DataFrame, key: str) -> DataFrame | None:
    """Return the salting grids for keys with a high fan-out, or ``None`` if there are none."""
    return plan_grids(_count_rows_per_key(left, right, key))


def join_distinct(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    *,
    plan: Callable[[], DataFrame | None] | None = None,
) -> DataFrame:
    """Deduplicate both sides and join them as in :func:`fan_out_join`.

    Keys with few rows are deduplicated in the join's own shuffle, and hot keys before it. Joins
    of the same two tables can share the result of :func:`plan_fan_out_grids` through ``plan``.
    """
    grids = plan() if plan else plan_fan_out_grids(left, right, key)

    def deduplicate_and_join(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
        return (
            left_df.repartition(key)
            .distinct()
            .join(right_df.repartition(key).distinct(), key, how)
        )

    def filter_sides(join_type: str) -> list[DataFrame]:
        return [side.join(broadcast(grids), key, join_type) for side in (left, right)]

    if grids is None:
        return deduplicate_and_join(left, right)
    hot_joined = fan_out_join(
        *(side.distinct() for side in filter_sides("left_semi")), key, how
    )
    return deduplicate_and_join(*filter_sides("left_anti")).unionByName(hot_joined)


def with_match_flag(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    flag_column: str,
    *,
    unique: bool = False,
) -> DataFrame:
    """Add a boolean ``flag_column`` indicating whether each row's key exists in ``table``.

    ``table`` must have unique keys. Set ``unique`` if ``rows`` does too, to skip skew handling.
    """
    keys = table.select(*on, lit(True).alias(flag_column))
    joined = (
        rows.join(keys, list(on), "left") if unique else lookup(rows, keys, on, "left")
    )
    return joined.withColumn(flag_column, col(flag_column).isNotNull())


def filter_by_keys(
    table: DataFrame, keys: DataFrame, *, repeats: bool = False, sparse: bool = False
) -> DataFrame:
    """Return the rows of ``table`` whose single or composite key appears in ``keys``.

    Set ``repeats`` if the table may contain duplicate rows. Set ``sparse`` if most of its rows
    do not match, to prefilter them before the shuffle.
    """
    if sparse:
        table, _ = split_by_keys(table, keys)
    join = salted_lookup if repeats else lookup
    return join(table, keys.distinct(), keys.columns, "left_semi").select(
        *table.columns
    )


def split_by_keys(
    table: DataFrame, keys: DataFrame
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``table`` into rows that may match ``keys`` and rows that definitely do not.

    A bitmap of the key hashes acts as a Bloom filter, so only possible matches need to be shuffled
    for an exact join. Returns ``(table, None)`` if Spark will broadcast the keys themselves.
    """
    if fits_broadcast(keys):
        return table, None
    _require_same_types(table, keys, keys.columns)
    key_hash = xxhash64(*keys.columns)
    word_index = pmod(shiftright(key_hash, 6), lit(BITMAP_WORDS))
    bit_mask = call_function(
        "shiftleft", lit(1).cast("bigint"), key_hash.bitwiseAND(63).cast("int")
    )
    bitmap = keys.groupBy(word_index.alias("_word")).agg(
        bit_or(bit_mask).alias("_bits")
    )
    probed = table.withColumn("_word", word_index).join(
        broadcast(bitmap), "_word", "left"
    )
    is_set = zeroifnull("_bits").bitwiseAND(bit_mask) != 0
    return probed.filter(is_set).select(*table.columns), probed.filter(~is_set).select(
        *table.columns
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether Spark estimates ``rows`` to be small enough to broadcast."""
    return _broadcasts_right_side(rows.join(rows, rows.columns, "left_semi"))


def rows_not_in(
    rows: DataFrame, table: DataFrame, key: Sequence[str], *, narrowed: bool = False
) -> DataFrame:
    """Return the ``rows`` whose key is missing from a much larger ``table``.

    An anti-join cannot broadcast its left side. Prefiltering the table to the keys of ``rows`` can
    use a broadcast, so for a small batch the table is scanned but not shuffled. Set ``narrowed``
    if the table is already prefiltered.
    """
    existing_keys = table.select(*key)
    if not narrowed:
        existing_keys = filter_by_keys(existing_keys, rows.select(*key), sparse=True)
    return lookup(rows, existing_keys, key, "left_anti").select(*rows.columns)


def _broadcasts_right_side(joined: DataFrame) -> bool:
    """Return whether Spark plans to broadcast the right side of this join."""
    plan = joined.sparkSession.sql(
        "EXPLAIN SELECT * FROM {joined}", joined=joined
    ).first()[0]
    outermost_join = next((line for line in plan.splitlines() if "Join " in line), "")
    return "BroadcastHashJoin" in outermost_join and "BuildRight" in outermost_join


def _count_rows_per_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    is_left = col("is_left")
    tagged_keys = left.select(key, lit(True).alias("is_left")).union(
        right.select(key, lit(False)).filter(isnotnull(key))
    )
    return tagged_keys.groupBy(key).agg(
        greatest(count_if(is_left), lit(1)).alias("height"),
        greatest(count_if(~is_left), lit(1)).alias("width"),
    )


def _join_by_key_counts(
    left: DataFrame, right: DataFrame, keys: list[str], how: str, key_counts: DataFrame
) -> DataFrame:
    grids = plan_grids(key_counts)
    if grids is None:
        return _splittable_join(left, right, keys, how)
    return tiled_join(left, right, keys, how, grids)


def _splittable_join(
    left: DataFrame, right: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split skewed partitions.

    AQE does so only if both sides come directly from a shuffle and the next operator does not reuse
    their partitioning. Neither holds next to an aggregation on the join key, which is the usual
    case. Adding a join column derived from the key forces dedicated shuffles for the join without
    changing which rows match.
    """
    _require_same_types(left, right, keys)
    derived_key = F.hash(*keys).bitwiseAND(1)
    left = left.withColumn("_route", derived_key)
    right = right.withColumn("_route", derived_key)
    return left.join(right, [*keys, "_route"], how).drop("_route")


def _require_same_types(left: DataFrame, right: DataFrame, keys: list[str]) -> None:
    for key in keys:
        if left.schema[key].dataType != right.schema[key].dataType:
            raise TypeError(
                f"The two sides of the join hold {key} with different types."
            )


def _normalize_join_keys(on: str | Sequence[str]) -> list[str]:
    return [on] if isinstance(on, str) else list(on)

"""Diffing stored tables that are sorted by the same column, without reshuffling them.

Predicate pushdown on the sort column lets Parquet skip pages. A task can therefore read one key
range from both tables and see every duplicate of the rows in that range.
"""

import math
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_list, isnotnull, sort_array

from reelbase.plans.rows import diff_rows, union_all

ROWS_PER_RANGE = 1_000_000
SAMPLES_PER_RANGE = 100

# Each range adds a branch to the query plan. At this limit the ranges grow instead, and tables that
# would exceed the maximum range size fall back to a shuffle.
MAX_RANGES = 96
MAX_ROWS_PER_RANGE = 8_000_000


def diff_sorted_tables(
    before_df: DataFrame, after_df: DataFrame, key: str, rows: int | None = None
) -> DataFrame:
    """Compute :func:`~reelbase.plans.rows.diff_rows` for two tables stored sorted by ``key``.

    The sort order only reduces I/O; the result does not depend on it. Null keys and ranges with a
    hot key are shuffled to distribute them across tasks. Passing the combined row count of both
    tables as ``rows`` saves a scan.
    """
    keys = before_df.select(key).union(after_df.select(key)).filter(isnotnull(key))
    bounds = _compute_range_bounds(keys, keys.count() if rows is None else rows)
    if not bounds:
        return diff_rows(before_df, after_df)

    def diff_range(predicate: Column, *, local: bool) -> DataFrame:
        return diff_rows(
            before_df.filter(predicate), after_df.filter(predicate), local=local
        )

    key_col = col(key)
    hot_keys = {low for low, high in pairwise(bounds) if low == high}
    # Including the lowest bound keeps the shuffled branch non-empty. Otherwise, Spark would
    # collapse the union of single partitions into one task.
    needs_shuffle = key_col.isNull() | (key_col <= bounds[0])
    range_diffs = []
    for low, high in pairwise(dict.fromkeys(bounds)):
        in_range = (key_col > low) & (key_col <= high)
        if high in hot_keys:
            needs_shuffle |= in_range
        else:
            range_diffs.append(diff_range(in_range, local=True))
    return union_all(
        [diff_range(needs_shuffle | (key_col > bounds[-1]), local=False), *range_diffs]
    )


def _compute_range_bounds(keys: DataFrame, rows: int) -> list:
    """Return ascending bounds of similarly sized key ranges, or ``[]`` for too many rows."""
    if not 0 < rows <= MAX_RANGES * MAX_ROWS_PER_RANGE:
        return []
    num_ranges = min(math.ceil(rows / ROWS_PER_RANGE), MAX_RANGES)
    sample_df = keys.sample(min(1.0, num_ranges * SAMPLES_PER_RANGE / rows), seed=0)
    sampled_keys = sample_df.agg(sort_array(collect_list(keys.columns[0]))).first()[0]
    return [
        sampled_keys[(len(sampled_keys) - 1) * i // num_ranges]
        for i in range(num_ranges + 1)
        if sampled_keys
    ]

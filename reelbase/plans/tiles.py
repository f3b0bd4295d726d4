"""Salting for join keys that are skewed on one or both sides.

A hot key's row pairs are split into a grid of tiles. Each left row is salted to one grid row and
each right row to one grid column, so every pair is joined in exactly one tile. All other keys use
a single tile.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from reelbase.plans.rows import has_null, get_parallelism

PAIRS_PER_TILE = 100_000
TILES_PER_TASK = 4

# The grids are broadcast, so only the largest keys get one. Each remaining key accounts for at most
# 1 / MAX_GRIDS of all pairs and is joined without salting.
MAX_GRIDS = 50_000


def plan_grids(key_counts_df: DataFrame) -> DataFrame | None:
    """Eagerly compute a salt grid for each key that exceeds one tile; return ``None`` if none does.

    ``key_counts_df`` holds each key's left row count in ``height`` and right row count in ``width``.
    """
    left_count = col("height").cast("double")
    right_count = col("width")
    max_tiles = lit(TILES_PER_TASK * get_parallelism(key_counts_df.sparkSession))
    num_tiles = least(ceil(left_count * right_count / PAIRS_PER_TILE), max_tiles)
    # Square tiles minimise row replication.
    grid_rows = least(ceil(sqrt(num_tiles * left_count / right_count)), num_tiles)
    hot_keys_df = (
        key_counts_df.filter(num_tiles > 1)
        .orderBy((left_count * right_count).desc())
        .limit(MAX_GRIDS)
    )
    grids_df = hot_keys_df.withColumns(
        {"_rows": grid_rows, "_columns": ceil(num_tiles / grid_rows)}
    )
    grids_df = grids_df.drop("height", "width")
    arrow_table = grids_df.toArrow()
    return (
        key_counts_df.sparkSession.createDataFrame(arrow_table, grids_df.schema)
        if len(arrow_table)
        else None
    )


def tiled_join(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    how: str,
    grids_df: DataFrame,
) -> DataFrame:
    """Join on ``keys`` and the tile salts. Semi and anti joins require single-column grids."""
    num_partitions = get_parallelism(left_df.sparkSession)
    salted_keys = [*keys, "_row", "_column"]
    grids_df = broadcast(grids_df)
    left_df = _salt_and_replicate(left_df, grids_df, keys, one="_row", every="_column")
    right_df = _salt_and_replicate(
        right_df.filter(~has_null(keys)), grids_df, keys, one="_column", every="_row"
    )
    joined_df = left_df.repartition(num_partitions, *salted_keys).join(
        right_df.repartition(num_partitions, *salted_keys), salted_keys, how
    )
    if how == "left":
        # A key with multiple grid columns always has matches, even if salting leaves a column empty.
        joined_df = joined_df.filter(isnotnull("_rows") | (col("_columns") == 1))
    return joined_df.drop("_row", "_column", "_rows", "_columns")


def _salt_and_replicate(
    side: DataFrame, grids_df: DataFrame, keys: Sequence[str], one: str, every: str
) -> DataFrame:
    """Salt each row along the grid axis ``one`` and replicate it along the axis ``every``.

    The output also includes the size of the axis ``every``, in ``_rows`` or ``_columns``.
    """

    def get_axis_size(axis: str) -> Column:
        return coalesce(f"{axis}s", lit(1)).alias(f"{axis}s")

    with_grid_df = side.join(grids_df, list(keys), "left")
    needs_salt = isnotnull("_rows") | has_null(keys)
    # Salting by row position also distributes duplicate rows. The local sort makes the positions
    # deterministic, so a retried task assigns the same salts.
    skewed_df = with_grid_df.filter(needs_salt).sortWithinPartitions(*side.columns)
    skewed_df = skewed_df.withColumn("_ticket", xxhash64(monotonically_increasing_id()))
    hashed_df = skewed_df.union(
        with_grid_df.filter(~needs_salt).withColumn("_ticket", lit(0))
    )
    # Null keys never match, so their rows can go to any partition.
    salt = when(has_null(keys), col("_ticket")).otherwise(
        pmod("_ticket", get_axis_size(one))
    )
    replica_salts = explode(sequence(lit(0), get_axis_size(every) - 1))
    return hashed_df.select(
        *side.columns, salt.alias(one), replica_salts.alias(every), get_axis_size(every)
    )

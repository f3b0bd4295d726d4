"""Iterative message passing between co-stars without reshuffling the credits.

Stars and movies are hash-partitioned into blocks. The order of the movies shared by each pair of
blocks is computed once, so later messages are plain numeric arrays without ids.
"""

import sys
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, lit, pmod, struct, transform

from reelbase.sources.scratch import materialise

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CREDITS_PER_BLOCK = 500_000

_MESSAGE_SCHEMA = "block int, sender int, amounts array<double>"
_STAR_BLOCK_SCHEMA = (
    "block int, star_id array<string>, stars array<int>, slots array<int>, "
    "movies array<string>, receivers array<int>, cuts array<int>"
)
_MOVIE_BLOCK_SCHEMA = "block int, pots array<int>"


@dataclass(frozen=True)
class StarBlocks:
    """Credits partitioned into blocks. ``ids`` holds the ``star_id`` array of each ``block``.

    The values of a block's stars are stored as an array in the same order.
    """

    ids: DataFrame
    _stars: DataFrame
    _movies: DataFrame
    _count: int

    def placed(self, df: DataFrame) -> DataFrame:
        """Repartition by block, with a sort-merge hint so even small inputs are not broadcast."""
        return df.repartition(self._count, "block").hint("merge")

    def costar_sums(
        self, df: DataFrame, values: Column, output_column: str
    ) -> DataFrame:
        """Sum the ``values`` of each star's co-stars into one ``output_column`` array per block.

        Values are summed per movie. Each star then adds up the totals of its movies, excluding
        its own contribution, so a co-star counts once per shared movie.
        """

        def cogroup_by_block(blocks: DataFrame, messages: DataFrame):
            messages = messages.repartition(self._count, "block")
            return blocks.groupBy("block").cogroup(messages.groupBy("block"))

        own_values = df.select(
            "block", lit(-1).alias("sender"), values.alias("amounts")
        )
        contributions = cogroup_by_block(self._stars, own_values).applyInArrow(
            _send_to_movies, _MESSAGE_SCHEMA
        )
        movie_totals = cogroup_by_block(self._movies, contributions).applyInArrow(
            _sum_by_movie, _MESSAGE_SCHEMA
        )
        star_totals = cogroup_by_block(
            self._stars, movie_totals.union(own_values)
        ).applyInArrow(_sum_by_star, _MESSAGE_SCHEMA)
        return star_totals.select("block", col("amounts").alias(output_column))


@contextmanager
def star_blocks(credits: DataFrame) -> Iterator[StarBlocks]:
    """Cache the distinct ``credits`` on the executors in blocks. Lost blocks are read again."""
    parallelism = credits.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(parallelism, 1 + credits.count() // CREDITS_PER_BLOCK)
    block, receiver = (
        pmod(F.hash(key), lit(num_blocks)) for key in ("star_id", "movie_id")
    )
    partitioned = credits.repartition(num_blocks, block).withColumns(
        {"block": block, "receiver": receiver}
    )
    stars = materialise(
        partitioned.groupBy("block").applyInArrow(_build_star_block, _STAR_BLOCK_SCHEMA)
    )

    def slice_movies(receiver: Column, index: Column) -> Column:
        start = col("cuts")[index]
        end = col("cuts")[index + 1]
        return struct(receiver, col("block"), F.slice("movies", start + 1, end - start))

    movie_lists = stars.select(inline(transform("receivers", slice_movies)))
    movie_lists = movie_lists.toDF("block", "sender", "movies").repartition(
        num_blocks, "block"
    )
    movies = materialise(
        movie_lists.groupBy("block").applyInArrow(
            _build_movie_block, _MOVIE_BLOCK_SCHEMA
        )
    )
    block_dfs = [
        df.repartition(num_blocks, "block")
        for df in (stars.drop("star_id", "movies"), movies)
    ]
    try:
        for df in block_dfs:
            df.persist().count()
        yield StarBlocks(
            materialise(stars.select("block", "star_id")), *block_dfs, num_blocks
        )
    finally:
        for df in block_dfs:
            df.unpersist()


def _build_star_block(credits: pa.Table) -> pa.Table:
    """Dictionary-encode a block's stars and movies, with the movies ordered by receiving block."""
    credits = credits.sort_by(
        [(name, "ascending") for name in ("receiver", "movie_id", "star_id")]
    )
    stars = credits["star_id"].combine_chunks().dictionary_encode()
    movies = credits["movie_id"].combine_chunks().dictionary_encode()
    receivers, starts = np.unique(credits["receiver"].to_numpy(), return_index=True)
    offsets = np.append(
        movies.indices.to_numpy()[starts], len(movies.dictionary)
    ).astype(np.int32)
    return _build_block_row(
        credits,
        star_id=stars.dictionary,
        stars=stars.indices,
        slots=movies.indices,
        movies=movies.dictionary,
        receivers=pa.array(receivers),
        cuts=pa.array(offsets),
    )


def _build_movie_block(lists: pa.Table) -> pa.Table:
    """Dictionary-encode a block's movies to map each incoming value to its movie index."""
    movies = lists.sort_by("sender")["movies"].combine_chunks().flatten()
    return _build_block_row(lists, pots=movies.dictionary_encode().indices)


def _send_to_movies(block: pa.Table, own: pa.Table) -> pa.Table:
    partial_sums = np.bincount(
        _flatten_to_numpy(block, "slots"),
        _flatten_to_numpy(own, "amounts")[_flatten_to_numpy(block, "stars")],
    )
    return _build_messages(
        block,
        _flatten_to_numpy(block, "receivers"),
        _flatten_to_numpy(block, "cuts"),
        partial_sums,
    )


def _sum_by_movie(block: pa.Table, paid: pa.Table) -> pa.Table:
    paid = paid.sort_by("sender")
    movie_indices = _flatten_to_numpy(block, "pots")
    offsets = np.append(
        0, np.cumsum(paid["amounts"].combine_chunks().value_lengths().to_numpy())
    )
    movie_totals = np.bincount(movie_indices, _flatten_to_numpy(paid, "amounts"))
    return _build_messages(
        block, paid["sender"].to_numpy(), offsets, movie_totals[movie_indices]
    )


def _sum_by_star(block: pa.Table, received: pa.Table) -> pa.Table:
    received = received.sort_by("sender")
    star_indices = _flatten_to_numpy(block, "stars")
    own_values = _flatten_to_numpy(received[:1], "amounts")
    movie_totals = _flatten_to_numpy(received[1:], "amounts")
    star_totals = np.bincount(
        star_indices,
        movie_totals[_flatten_to_numpy(block, "slots")] - own_values[star_indices],
    )
    return _build_messages(
        block, block["block"].to_numpy(), np.array([0, len(star_totals)]), star_totals
    )


def _build_messages(
    block: pa.Table, receivers: np.ndarray, offsets: np.ndarray, values: np.ndarray
) -> pa.Table:
    sender = np.repeat(block["block"].to_numpy(), len(receivers))
    payloads = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))
    return pa.table({"block": receivers, "sender": sender, "amounts": payloads})


def _build_block_row(table: pa.Table, **arrays: pa.Array) -> pa.Table:
    list_columns = {
        name: pa.ListArray.from_arrays([0, len(array)], array)
        for name, array in arrays.items()
    }
    return pa.table({"block": table["block"][:1], **list_columns})


def _flatten_to_numpy(table: pa.Table, column: str) -> np.ndarray:
    return table[column].combine_chunks().flatten().to_numpy()

"""The actor graph, in which an edge between two stars is weighted by their shared movies.

All functions take the distinct credits ``(movie_id, star_id)``. Only :func:`build_costar_edges`
builds the full edge list, because that is its output. The iterative algorithms propagate values
from stars to movies and back, so an iteration costs one row per credit regardless of cast size.
Each iteration's state is materialised to shared storage, which keeps query plans short and lets a
job survive executor loss.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    arrays_zip,
    avg,
    coalesce,
    col,
    count_if,
    desc,
    exists,
    explode,
    inline,
    lit,
    transform,
    try_divide,
    when,
    zip_with,
)

from reelbase.operators.partners import count_distinct_costars
from reelbase.operators.star_blocks import StarBlocks, star_blocks
from reelbase.plans.components import find_connected_components
from reelbase.plans.joins import fan_out_join, lookup, filter_by_keys
from reelbase.plans.rows import union_all
from reelbase.sources.scratch import materialise

DAMPING = 0.85
INFLUENCE_TOLERANCE = 0.01

# Breadth-first search levels are compacted into one table in batches of this size.
_LEVELS_PER_TABLE = 16


def build_costar_edges(credits: DataFrame) -> DataFrame:
    """Return each pair of co-stars, smaller id first, with their number of shared movies."""
    left, right = (
        credits.withColumnRenamed("star_id", name) for name in ("star_a", "star_b")
    )
    pairs = fan_out_join(left, right, "movie_id").filter(col("star_a") < col("star_b"))
    return pairs.groupBy("star_a", "star_b").agg(F.count("*").alias("shared_movies"))


def compute_star_strengths(credits: DataFrame) -> DataFrame:
    """Compute each star's number of ``movies`` and ``strength`` (weighted degree)."""
    costar_counts = credits.groupBy("movie_id").agg((F.count("*") - 1).alias("others"))
    by_star = lookup(credits, costar_counts, "movie_id").groupBy("star_id")
    return by_star.agg(F.count("*").alias("movies"), F.sum("others").alias("strength"))


def components(credits: DataFrame) -> DataFrame:
    """Return each star's connected component, labelled by its smallest star id, and its size.

    Linking each star only to the smallest id in each cast gives the same components as all edges.
    """
    credits = materialise(credits)
    min_star_ids = credits.groupBy("movie_id").agg(F.min("star_id").alias("low"))
    edges = lookup(credits, min_star_ids, "movie_id").select(
        col("star_id").alias("high"), "low"
    )
    roots = find_connected_components(edges).select(col("high").alias("star_id"), "low")
    stars = credits.select("star_id").distinct().join(roots, "star_id", "left")
    members = stars.select("star_id", coalesce("low", "star_id").alias("component"))
    sizes = materialise(
        members.groupBy("component").agg(F.count("*").alias("component_size"))
    )
    return lookup(members, sizes, "component").select(
        "star_id", "component", "component_size"
    )


def separation(credits: DataFrame) -> DataFrame:
    """Return each star's shortest path length to the most credited star, or null if unreachable.

    Runs a breadth-first search until no new stars are found. A level's neighbours can only be in
    the previous, current or next level, so each iteration writes only the newly visited stars.
    """
    credits = materialise(credits)
    stars = materialise(credits.groupBy("star_id").count())
    centre = materialise(
        stars.orderBy(desc("count"), "star_id").limit(1).select("star_id")
    )

    previous, frontier, levels = centre, centre, []
    for distance in count():
        levels.append(frontier.withColumn("separation", lit(distance)))
        if (distance + 1) % _LEVELS_PER_TABLE == 0:
            levels[-_LEVELS_PER_TABLE:] = [
                materialise(union_all(levels[-_LEVELS_PER_TABLE:]))
            ]
        movies = materialise(
            filter_by_keys(credits, frontier).select("movie_id").distinct()
        )
        costars = filter_by_keys(credits, movies).select("star_id").distinct()
        next_frontier = materialise(
            costars.join(frontier.union(previous), "star_id", "left_anti")
        )
        if next_frontier.isEmpty():
            break
        previous, frontier = frontier, next_frontier

    distances = stars.join(union_all(levels), "star_id", "left")
    return distances.select("star_id", centre.scalar().alias("centre_id"), "separation")


def influence(credits: DataFrame, tolerance: float = INFLUENCE_TOLERANCE) -> DataFrame:
    """Compute the weighted PageRank (mean 1) and ``costars`` count of every star with a co-star.

    Iterates until every score's relative error is provably within ``tolerance``. The graph is
    undirected, which allows Chebyshev acceleration and cuts the iterations to about a third.
    """
    credits = materialise(credits)
    with star_blocks(credits) as blocks:
        scores = blocks.placed(_iterate_until_converged(blocks, tolerance)).join(
            blocks.ids, "block"
        )
    scores = scores.select(inline(arrays_zip("star_id", "influence")))
    degrees = count_distinct_costars(credits).filter(col("costars") > 0)
    return degrees.join(scores.hint("merge"), "star_id").select(
        "star_id", "costars", "influence"
    )


def _iterate_until_converged(blocks: StarBlocks, tolerance: float) -> DataFrame:
    """Propagate scores to co-stars until convergence and return each block's ``influence`` array."""
    ones = transform("star_id", lambda _: lit(1.0))
    strengths = materialise(blocks.costar_sums(blocks.ids, ones, "strength"))
    nonzero = strengths.select(explode("strength").alias("strength")).filter(
        "strength > 0"
    )
    mean_strength, max_strength = nonzero.agg(
        avg("strength"), F.max("strength")
    ).first()
    mean_strength, max_strength = mean_strength or 1.0, max_strength or 1.0

    def apply_damping(value: Column | float) -> Column | float:
        return (1 - DAMPING) + DAMPING * value

    def join_on_block(df: DataFrame, *others: DataFrame) -> DataFrame:
        return reduce(
            lambda a, b: a.join(b, "block"), map(blocks.placed, (df, *others))
        )

    initial_scores = transform(
        "strength", lambda strength: apply_damping(strength / mean_strength)
    )
    scores = previous = materialise(
        strengths.select("block", initial_scores.alias("score"))
    )
    shares = zip_with(
        "score", "strength", lambda score, strength: try_divide(score, strength)
    )
    contributions = transform(shares, lambda share: coalesce(share, lit(0.0)))

    momentum, min_share = (
        1.0,
        apply_damping(max_strength / mean_strength) / max_strength,
    )
    for iteration in count():
        incoming = blocks.costar_sums(
            join_on_block(scores, strengths), contributions, "drawn"
        )
        state = join_on_block(
            incoming, scores, strengths, previous.toDF("block", "previous")
        )
        state = state.withColumn("next", transform("drawn", apply_damping))
        accelerated = zip_with(
            "previous", "next", lambda old, new: old + momentum * (new - old)
        )
        converged = _has_converged(min_share, tolerance)
        state = state.withColumns({"settled": converged, "score": accelerated})
        result = when(col("settled"), col("next"))
        block_min_share = array_min(shares)
        state = state.withColumns({"influence": result, "lowest": block_min_share})
        state = materialise(
            state.select("block", "score", "settled", "influence", "lowest")
        )
        unconverged, min_share = state.agg(
            count_if(~col("settled")), F.min("lowest")
        ).first()
        if not unconverged:
            return state.select("block", "influence")
        previous = scores
        scores = state.select("block", "score")
        momentum = 1 / (1 - DAMPING**2 * (momentum / 4 if iteration else 1 / 2))


def _has_converged(min_share: float, tolerance: float) -> Column:
    """Check whether a block's last update was small enough for its scores to be within tolerance.

    Residuals of at most ``(1 - DAMPING) * (a + b * strength)`` bound the error by
    ``a * exact score + b * strength``. 80% of ``tolerance`` is allocated to ``a`` and most of the
    rest to ``b``, which gives the largest scores a looser absolute threshold than the smallest.
    ``min_share`` is the minimum score-to-strength ratio across all blocks.
    """

    def is_unconverged(star: Column) -> Column:
        threshold = (
            (1 - DAMPING) * tolerance * (0.8 + 0.15 * min_share * star["strength"])
        )
        out_of_bounds = (star["score"] <= 0) | (
            F.abs(star["next"] - star["score"]) > threshold
        )
        return (star["strength"] > 0) & out_of_bounds

    return ~exists(arrays_zip("score", "next", "strength"), is_unconverged)

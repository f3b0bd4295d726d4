"""Community detection on the co-star graph.

The algorithm optimises modularity by alternating the two steps from Blondel et al., "Fast
unfolding of communities in large networks" (2008, the Louvain method): merging whole communities,
then reassigning individual stars. A ``mover`` is the community or star being reassigned.

Each cast proposes its best-represented communities as candidates, and each mover shortlists the
most promising ones. These and its current community are then scored using all their edges. For
small casts, both scores are computed in one pass over blocks. Large casts are never expanded into
pairs: they are joined only to the shortlist, at a cost of a few rows per credit. Comparing edge
weights with their expected values prevents high-degree stars from collapsing the graph into a
single community.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from reelbase.operators.link_blocks import score_candidate_targets
from reelbase.plans.joins import lookup
from reelbase.sources.scratch import materialise

# Stop once an iteration's relative modularity gain falls below this threshold.
MIN_PROGRESS = 0.03
NOMINEES_PER_CAST = 4
SHORTLIST = 2

# Casts with more stars than this are treated as large.
SMALL_CAST = 128
PAIRS_PER_BLOCK = 750_000
MOVIES_PER_ROW = 1024

_OPTION = (
    "mover",
    "strength",
    "community",
    "volume",
    "inside",
    "target",
    "target_volume",
)


def communities(credits: DataFrame, min_progress: float = MIN_PROGRESS) -> DataFrame:
    """Return each credited star's ``community`` (its smallest star id) and ``community_size``.

    ``inside_share`` is the fraction of the star's edge weight within its community, or null for a
    star with no edges. A community never spans two connected components. The result is
    deterministic.
    """
    credits = materialise(credits)
    casts = credits.groupBy("movie_id").agg(F.count("*").alias("size"))
    casts = materialise(casts.withColumn("number", monotonically_increasing_id()))
    size = col("size")
    is_small = col("size") <= SMALL_CAST
    total_strength, num_pairs, num_large_casts = casts.agg(
        F.sum(size * (size - 1)),
        F.sum(when(is_small, size * size)),
        count_if(~is_small),
    ).first()
    total_strength = total_strength or 1
    num_cores = credits.sparkSession.sparkContext.defaultParallelism
    # Small graphs do not justify a task on every core.
    num_tasks = min(num_cores, 1 + 16 * (num_pairs or 0) // PAIRS_PER_BLOCK)
    blocks = num_tasks * (1 + (num_pairs or 0) // (num_tasks * PAIRS_PER_BLOCK))

    credits = lookup(credits, casts, "movie_id").withColumn("movie_id", col("number"))
    credits = materialise(credits.select("movie_id", "star_id", "size"))
    strength = F.sum(size - 1).alias("strength")
    num_rows = ceil(F.count("*") / MOVIES_PER_ROW)
    stars = materialise(
        credits.groupBy("star_id").agg(strength, num_rows.alias("rows"))
    )
    movie_lists = materialise(_build_star_movie_lists(credits.filter(is_small), stars))
    stars = stars.select("star_id", "strength", col("star_id").alias("community"))

    def label_credits(stars: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        small_casts = _join_credit_communities(movie_lists, stars).withColumn(
            "movie_id", explode("movies")
        )
        return small_casts, (
            materialise(_join_credit_communities(credits.filter(~is_small), stars))
            if num_large_casts
            else None
        )

    best_assignments, best_score = stars, -1.0
    for iteration in count():
        small_casts, large_casts = label_credits(stars)
        community_stats = materialise(
            _summarize_communities(
                small_casts, total_strength, 2 * iteration, large_casts, blocks
            )
        )
        score = _compute_modularity(community_stats, total_strength)
        if score - best_score <= min_progress * abs(score):
            return _add_community_stats(
                credits, stars if score > best_score else best_assignments
            )
        best_assignments, best_score = stars, score
        small_casts, large_casts = label_credits(
            materialise(_apply_merges(stars, _select_merges(community_stats)))
        )
        stars = materialise(
            _reassign_stars(
                small_casts, total_strength, 2 * iteration + 1, large_casts, blocks
            )
        )


def _build_star_movie_lists(credits: DataFrame, stars: DataFrame) -> DataFrame:
    """Collect each star's ``movies`` into arrays, hashed into at most ``stars.rows`` buckets."""
    bucket = pmod(xxhash64("movie_id"), col("rows"))
    by_bucket = lookup(credits, stars, "star_id").groupBy("star_id", bucket)
    return by_bucket.agg(collect_list("movie_id").alias("movies")).select(
        "star_id", "movies"
    )


def _join_credit_communities(credits: DataFrame, stars: DataFrame) -> DataFrame:
    """Join each credit to its star's strength, community and that community's total ``volume``.

    Uses sort-merge joins, as a broadcast would collect the stars to the driver on every iteration.
    """
    volumes = stars.groupBy("community").agg(F.sum("strength").alias("volume"))
    members = lookup(stars, volumes.hint("merge"), "community")
    return lookup(credits, members.hint("merge"), "star_id")


def _summarize_communities(
    small_casts: DataFrame,
    total_strength: int,
    seed: int,
    large_casts: DataFrame | None,
    blocks: int,
) -> DataFrame:
    """Return each community's internal edge weight (``inside``) and best merge ``target``."""
    mover = {"mover": col("community"), "strength": col("volume")}
    return _find_best_targets(
        small_casts, large_casts, mover, total_strength, seed, blocks
    )


def _compute_modularity(community_stats: DataFrame, total_strength: int) -> float:
    """Return the fraction of edge weight within communities minus that expected at random."""
    volume = col("volume").cast("decimal(19, 0)")
    internal_weight, sum_of_squares = community_stats.agg(
        F.sum("inside"), F.sum(volume * volume)
    ).first()
    return (internal_weight or 0) / total_strength - int(
        sum_of_squares or 0
    ) / total_strength**2


def _select_merges(community_stats: DataFrame) -> DataFrame:
    """Select communities to merge into their ``target``. Only the smaller moves, to avoid swaps."""
    is_smaller = struct("volume", "community") < struct("target_volume", "target")
    return community_stats.filter(is_smaller).select("community", "target")


def _apply_merges(stars: DataFrame, merges: DataFrame) -> DataFrame:
    """Move stars to their merged communities, following one more hop if the target also merged."""
    next_hops = merges.select(
        col("community").alias("target"), col("target").alias("onward")
    )
    moves = lookup(merges, next_hops.hint("merge"), "target", "left").hint("merge")
    community = coalesce("onward", "target", "community").alias("community")
    return lookup(stars, moves, "community", "left").select(
        "star_id", "strength", community
    )


def _reassign_stars(
    small_casts: DataFrame,
    total_strength: int,
    seed: int,
    large_casts: DataFrame | None = None,
    blocks: int = 1,
) -> DataFrame:
    """Assign each star to the candidate community with the highest modularity gain."""
    mover = {"mover": col("star_id")}
    best_targets = _find_best_targets(
        small_casts, large_casts, mover, total_strength, seed, blocks
    )
    return best_targets.select("mover", "strength", "target").toDF(
        "star_id", "strength", "community"
    )


def _find_best_targets(
    small_casts: DataFrame,
    large_casts: DataFrame | None,
    mover: dict[str, Column],
    total_strength: int,
    seed: int,
    blocks: int,
) -> DataFrame:
    """Find the ``target`` community with the highest modularity gain for each mover.

    ``small_casts`` and ``large_casts`` hold the credits, split by cast size. The columns in
    ``mover`` define the unit being moved: a credit's star or its whole community.
    """

    def score_candidates(partial_scores: DataFrame | None) -> DataFrame:
        return score_candidate_targets(
            small_casts.withColumns({**mover, "lot": xxhash64("community", lit(seed))}),
            partial_scores,
            blocks=blocks,
            total_strength=total_strength,
            nominees=NOMINEES_PER_CAST,
            shortlist=SHORTLIST,
        )

    if large_casts is None:
        return score_candidates(None).select(*_OPTION)

    member_counts = large_casts.groupBy("movie_id", "community", "volume").count()
    target_counts = materialise(
        member_counts.toDF("movie_id", "target", "target_volume", "target_tally")
    )
    movers = large_casts.withColumns(mover).groupBy(
        "movie_id", "mover", "strength", "community"
    )
    movers = materialise(movers.agg(F.count("*").alias("tally")))
    is_current = col("target") == col("community")
    credit_count = col("tally")
    strength = col("strength")
    current_flag = is_current.cast("int")
    edge_weight = credit_count * (col("target_tally") - current_flag * credit_count)

    tiebreaker = xxhash64("target", lit(seed))
    candidates = _top_n_per_key(
        target_counts, "movie_id", NOMINEES_PER_CAST, desc("target_tally"), tiebreaker
    )
    current_targets = lookup(
        movers.withColumn("target", col("community")),
        target_counts,
        ["movie_id", "target"],
    )
    partial_scores = current_targets.unionByName(
        lookup(movers, candidates, "movie_id").filter(~is_current)
    ).withColumns(
        {
            "stays": is_current,
            "lot": tiebreaker,
            "links": lit(0),
            "nominated": (1 - current_flag) * edge_weight,
            "inside": current_flag * credit_count * (col("target_tally") - 1),
            "unweighed": lit(1),
        }
    )
    scored = materialise(score_candidates(partial_scores))

    unresolved = scored.filter(~col("chosen"))
    probes = lookup(movers.select("movie_id", "mover", "tally"), unresolved, "mover")
    large_cast_weights = lookup(
        probes, target_counts.drop("target_volume"), ["movie_id", "target"]
    )
    large_cast_weights = large_cast_weights.select(*_OPTION, edge_weight)
    expected_weight = (
        strength / total_strength * (col("target_volume") - current_flag * strength)
    )
    by_candidate = (
        unresolved.select(*_OPTION, "links").union(large_cast_weights).groupBy(*_OPTION)
    )
    exact_gains = by_candidate.agg((F.sum("links") - expected_weight).alias("gain"))
    best = F.max(struct("gain", is_current.alias("stays"), "target", "target_volume"))
    resolved = (
        exact_gains.groupBy(*_OPTION[:-2]).agg(best.alias("best")).select("*", "best.*")
    )
    return scored.filter("chosen").select(*_OPTION).union(resolved.select(*_OPTION))


def _top_n_per_key(
    rows: DataFrame, key: str, size: int, *order_by: Column
) -> DataFrame:
    """Return the top ``size`` rows per key. Tasks shuffle only their top rows, even for hot keys."""
    row_number = F.row_number().over(
        Window.partitionBy(key).orderBy(*order_by, "target")
    )
    return (
        rows.withColumn("place", row_number).filter(col("place") <= size).drop("place")
    )


def _add_community_stats(credits: DataFrame, stars: DataFrame) -> DataFrame:
    labelled_credits = lookup(credits, stars, "star_id")
    member_counts = labelled_credits.groupBy("movie_id", "community").count()
    by_star = lookup(
        labelled_credits, member_counts, ["movie_id", "community"]
    ).groupBy(*stars.columns)
    inside_shares = by_star.agg(
        try_divide(F.sum(col("count") - 1), "strength").alias("inside_share")
    )
    community_stats = stars.groupBy("community").agg(
        F.min("star_id").alias("name"), F.count("*").alias("community_size")
    )
    relabelled = lookup(inside_shares, community_stats, "community").withColumn(
        "community", col("name")
    )
    return relabelled.select("star_id", "community", "community_size", "inside_share")

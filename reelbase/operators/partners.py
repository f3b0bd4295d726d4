"""Compute partnerships and co-star counts without enumerating all pairs in very large casts.

The cast size of a movie id is unbounded, and the cost of self-joining a cast is quadratic.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    xxhash64,
)

from reelbase.functions.numbers import mean_rating
from reelbase.operators.database import Database
from reelbase.plans.joins import fan_out_join, lookup, with_match_flag
from reelbase.sources.scratch import materialise

MIN_SHARED_MOVIES = 2

# Co-star pairs are enumerated in casts up to this size. Larger casts are counted by group.
SMALL_CAST = 128


def director_star_partnerships(db: Database) -> DataFrame:
    """Return director-star pairs with at least two shared movies, with mean rating and wins.

    Candidates come from all but a director's largest-cast movie, which is only probed by semi join.
    """
    casts = materialise(db["movie_stars"])
    directed = db["movie_directors"].withColumnRenamed("director_id", "person_id")
    # No pair is missed: of two shared movies, at least one is not the director's largest.
    candidates = _get_partners_outside_largest_movie(
        _with_largest_movie(directed, casts), casts
    )
    in_largest = _build_partner_probes(candidates).join(
        casts, ["movie_id", "star_id"], "left_semi"
    )
    shared_movies = candidates.select(*in_largest.columns).union(in_largest)

    movies = with_match_flag(
        db.movies("rating"), db.winning_movies(), ["movie_id"], "won"
    )
    pairs = lookup(shared_movies, movies, "movie_id").withColumnRenamed(
        "person_id", "director_id"
    )
    partnerships = pairs.groupBy("director_id", "star_id").agg(
        count("*").alias("movies"),
        mean_rating(col("rating"), lit(1)).alias("avg_rating"),
        count_if("won").alias("winning_movies"),
    )
    return partnerships.filter(col("movies") >= MIN_SHARED_MOVIES)


def count_distinct_costars(casts: DataFrame) -> DataFrame:
    """Return each star's exact number of distinct ``costars``, given distinct credits ``casts``.

    Stars with the same set of large-cast movies form a group, keyed by the hash ``troupe``. If two
    groups share a movie, all their members are co-stars, so the self-join runs on groups instead of
    stars. The remaining co-stars are counted pairwise from the small casts.
    """
    size_flags = casts.groupBy("movie_id").agg((count("*") > SMALL_CAST).alias("large"))
    flagged = materialise(lookup(casts, size_flags, "movie_id"))
    hashes = (bit_xor(xxhash64(lit(salt), "movie_id")).alias(salt) for salt in "ab")
    groups = (
        flagged.filter("large").groupBy("star_id").agg(struct(*hashes).alias("troupe"))
    )
    credits = materialise(lookup(flagged, groups, "star_id", "left"))

    sizes = (
        credits.filter("large")
        .groupBy("movie_id", "troupe")
        .agg(count("*").alias("stars"))
    )
    right = sizes.withColumnRenamed("troupe", "other_troupe")
    group_pairs = (
        fan_out_join(sizes.drop("stars"), right, "movie_id").drop("movie_id").distinct()
    )
    group_pairs = materialise(group_pairs)
    large_counts = lookup(
        groups, group_pairs.groupBy("troupe").agg(F.sum("stars") - 1), "troupe"
    )

    small_casts = credits.filter(~col("large")).drop("large")
    right = small_casts.withColumnsRenamed(
        {"star_id": "other", "troupe": "other_troupe"}
    )
    pairs = fan_out_join(small_casts, right, "movie_id").filter(
        col("star_id") < col("other")
    )
    pairs = pairs.drop("movie_id").distinct()
    pairs = lookup(pairs, group_pairs, ["troupe", "other_troupe"], "left_anti")
    # Each pair appears once and counts for both of its stars.
    small_counts = pairs.select(explode(array("star_id", "other")), lit(1))

    counts = small_casts.select("star_id", lit(0).alias("met")).union(small_counts)
    counts = counts.union(large_counts.drop("troupe"))
    return counts.groupBy("star_id").agg(F.sum("met").alias("costars"))


def _with_largest_movie(credits: DataFrame, casts: DataFrame) -> DataFrame:
    """Add the cast size and id of each person's ``largest`` movie; drop movies without a cast."""
    cast_sizes = casts.groupBy("movie_id").agg(count("*").alias("cast_size"))
    with_size = lookup(credits, cast_sizes, "movie_id")
    largest = F.max(struct("cast_size", "movie_id")).alias("largest")
    with_largest = lookup(
        with_size, with_size.groupBy("person_id").agg(largest), "person_id"
    )
    return materialise(with_largest.select("person_id", "movie_id", "largest"))


def _get_partners_outside_largest_movie(
    credits: DataFrame, casts: DataFrame
) -> DataFrame:
    """Pair each person with the other stars of their movies, excluding their largest movie."""
    filtered = credits.filter(col("movie_id") != col("largest.movie_id"))
    return fan_out_join(filtered, casts, "movie_id").filter(
        col("person_id") != col("star_id")
    )


def _build_partner_probes(partners: DataFrame) -> DataFrame:
    """Return each person's distinct partners with the ``movie_id`` of the person's largest movie."""
    return partners.select("person_id", "star_id", "largest.movie_id").distinct()

"""Profiles and rollups that combine catalogue and award data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    pmod,
    posexplode_outer,
    sort_array,
    split,
    transform,
    trim,
    when,
    xxhash64,
)

from reelbase.functions.lists import explode_items
from reelbase.operators.database import Database
from reelbase.operators.linking import (
    TITLE_KEY,
    add_listing_title_key,
    count_wins_per_title,
)
from reelbase.operators.normalise import ROLES
from reelbase.plans.joins import lookup, with_match_flag
from reelbase.plans.rows import union_all

PERCENTILES = (10, 25, 50, 75, 90, 99)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000
# HyperLogLog with 2 ** SKETCH_BITS registers gives distinct counts with a standard error of 0.8%.
SKETCH_BITS = 14


def build_movie_profiles(db: Database) -> DataFrame:
    """Build one row per movie with sorted directors, stars and genres, and award counts."""
    array_columns = {"directors": "director", "stars": "star", "genres": "genre"}
    people = (lookup(db.credits(role), db.people(role), f"{role}_id") for role in ROLES)
    names = union_all([*people, db.tags("genre")])
    # Pairs are unique in the link tables, so a group is no larger than its output row.
    names_by_movie = names.groupBy("movie_id").agg(
        *(
            sort_array(collect_list(source_col)).alias(array_col)
            for array_col, source_col in array_columns.items()
        )
    )
    nominations_by_movie = db.nominations("filmid", "winner").groupBy(
        col("filmid").alias("movie_id")
    )
    award_counts = nominations_by_movie.agg(
        count("*").alias("nominations"), count_if("winner").alias("wins")
    )

    movies = db.movies("movie_name", "rating")
    profiles = movies.join(names_by_movie, "movie_id", "left").join(
        award_counts, "movie_id", "left"
    )
    profiles = profiles.withColumns(
        {array_col: coalesce(array_col, array()) for array_col in array_columns}
    )
    return profiles.fillna({"nominations": 0, "wins": 0})


def build_person_award_summary(db: Database) -> DataFrame:
    """Count credits by role, winning movies, and own nominations and wins per credited person."""
    credits = union_all(
        db.credits(role).select(
            "movie_id", col(f"{role}_id").alias("person_id"), lit(True).alias(flag_col)
        )
        for role, flag_col in (("director", "directed"), ("star", "acted"))
    )
    credits = with_match_flag(credits, db.winning_movies(), ["movie_id"], "won")
    credit_counts = credits.groupBy("person_id").agg(
        count("directed").alias("directed"),
        count("acted").alias("acted"),
        count_distinct(when(col("won"), col("movie_id"))).alias("winning_movies"),
    )

    nominee_ids = array_distinct(
        transform(split("nomineeids", ","), lambda item: trim(item))
    )
    person_nominations = db.nominations("nomineeids", "winner").withColumn(
        "person_id", explode(nominee_ids)
    )
    award_counts = person_nominations.groupBy("person_id").agg(
        count("*").alias("own_nominations"), count_if("winner").alias("own_wins")
    )
    return credit_counts.join(award_counts, "person_id", "left").fillna(
        {"own_nominations": 0, "own_wins": 0}
    )


def build_genre_year_rollup(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Count distinct titles and winning titles by genre and year, with subtotals and a total."""
    valid_listings = add_listing_title_key(
        listings.filter(isnotnull("movie_name") & isnotnull("year"))
    )
    deduplicated = valid_listings.select(TITLE_KEY, "year", "genre").distinct()
    flagged = with_match_flag(
        deduplicated, count_wins_per_title(entries), [TITLE_KEY], "won"
    )
    facts = explode_items(flagged, "genre", ["year", TITLE_KEY, "won"])

    title_cols = [TITLE_KEY, "won"]
    grouping_sets = [
        ["genre", "year", *title_cols],
        ["genre", *title_cols],
        ["year", *title_cols],
        title_cols,
    ]
    titles = facts.groupingSets(grouping_sets, "genre", "year", *title_cols).agg(
        count("*").alias("facts")
    )
    # A placeholder row with no title ensures a grand total row even when there are no facts.
    placeholder = listings.sparkSession.range(1, numPartitions=1).select(
        lit(False).alias("won")
    )
    counts = (
        union_all([titles, placeholder])
        .groupBy("genre", "year")
        .agg(count(TITLE_KEY).alias("titles"), count_if("won").alias("winning_titles"))
    )
    level = (
        when(
            isnotnull("genre"), when(isnotnull("year"), "genre_year").otherwise("genre")
        )
        .when(isnotnull("year"), "year")
        .otherwise("total")
    )
    return counts.select(level.alias("level"), "*")


def approx_genre_reach(listings: DataFrame) -> DataFrame:
    """Count listings exactly and estimate distinct movies and stars per genre and decade.

    Only fixed-size sketches are shuffled, regardless of the size of a genre.
    """

    def split_items(column: str) -> Column:
        trimmed = transform(split(column, ","), lambda item: trim(item))
        return array_remove(trimmed, "")

    def estimate_distinct(value: Column) -> Column:
        # Hash values first: HLL sketches ignore the empty string, which is a valid id.
        hashed = when(value.isNotNull(), xxhash64(value))
        return hll_sketch_estimate(hll_sketch_agg(hashed, SKETCH_BITS))

    genre_listings = listings.select(
        explode(array_distinct(split_items("genre"))).alias("genre"),
        (col("year") - pmod("year", lit(10))).alias("decade"),
        "movie_id",
        "star_id",
    )
    exploded_stars = genre_listings.select(
        "genre", "decade", "movie_id", posexplode_outer(split_items("star_id"))
    )
    return exploded_stars.groupBy("genre", "decade").agg(
        count_if(coalesce("pos", lit(0)) == 0).alias("listing_rows"),
        estimate_distinct(col("movie_id")).alias("movies"),
        estimate_distinct(col("col")).alias("stars"),
    )


def approx_vote_quantiles(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Estimate quantiles of the maximum votes per movie for winning, nominated and other movies."""
    valid_listings = listings.filter(isnotnull("movie_id") & isnotnull("votes"))
    movies = valid_listings.groupBy("movie_id").agg(F.max("votes").alias("votes"))
    entries_by_movie = entries.groupBy(col("filmid").alias("movie_id"))
    win_counts = entries_by_movie.agg(count_if("winner").alias("wins"))

    wins = col("wins")
    status = when(wins > 0, "winner").when(wins == 0, "nominated").otherwise("other")
    probabilities = [percent / 100 for percent in PERCENTILES]
    by_status = movies.join(win_counts, "movie_id", "left").groupBy(
        status.alias("award_status")
    )
    summaries = by_status.agg(
        count("*").alias("movies"),
        percentile_approx("votes", probabilities, QUANTILE_ACCURACY).alias("votes"),
    )
    exploded_percentiles = inline(
        arrays_zip(lit(list(PERCENTILES)).alias("percent"), "votes")
    )
    quantiles = summaries.select("award_status", "movies", exploded_percentiles)
    return quantiles.select("award_status", "percent", "movies", "votes")

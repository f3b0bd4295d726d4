"""The movie details page: title search, pick list, detail card and awards. No filter applies."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    desc_nulls_last,
    inline,
    lit,
    lower,
    nullif,
    pmod,
    regexp_extract,
    struct,
)

from reelbase.functions.text import matches_search, movie_label
from reelbase.operators.linking import (
    TITLE_KEY,
    prepare_award_entries,
    add_listing_title_key,
    count_wins_per_title,
)
from reelbase.plans.joins import fan_out_join, lookup, filter_by_keys
from reelbase.plans.ordering import sorted_by
from reelbase.plans.rows import first_per_key, last_per_key, union_all
from reelbase.sources.scratch import materialise

# Target number of searches per scan of the titles. Every task holds the batch in memory.
SEARCHES_PER_PASS = 10_000

_CARD = ("movie_name", "year", "rating", "genre", "director", "star")


def search_listings(listings: DataFrame, views: DataFrame) -> DataFrame:
    """Return each listing once per saved view whose ``search_text`` is in its name, ignoring case.

    ``%`` and ``_`` are wildcards. Null or empty search text is skipped. The searches are sent to
    every task in batches, so the titles are never shuffled.
    """
    searches = views.filter(col("search_text") != "")
    num_batches = 1 + searches.count() // SEARCHES_PER_PASS
    search_text = lower("search_text")
    literal_part = regexp_extract(search_text, "[^%_]+", 0)
    search = struct("view_id", search_text.alias("_text"), literal_part.alias("_part"))
    with_title = listings.withColumn("_title", lower("movie_name"))
    title = col("_title")
    is_match = title.contains(col("_part")) & matches_search(title, col("_text"))

    def run_search_batch(batch_id: int) -> DataFrame:
        batch = searches.filter(pmod(F.hash("view_id"), lit(num_batches)) == batch_id)
        with_searches = with_title.withColumn(
            "_block", batch.select(collect_list(search)).scalar()
        )
        return with_searches.select(*with_title.columns, inline("_block")).filter(
            is_match
        )

    return union_all(map(run_search_batch, range(num_batches))).select(
        "view_id", *listings.columns
    )


def search_movies(listings: DataFrame, views: DataFrame) -> DataFrame:
    """Return the distinct results of every saved search, highest rated first."""
    movies = listings.select("movie_id", "movie_name", "year", "rating", "votes")
    results = search_listings(movies, views).distinct()
    return sorted_by(results, "view_id", desc_nulls_last("rating"))


def build_pick_lists(listings: DataFrame, views: DataFrame) -> DataFrame:
    """Return the display labels of each search, with the movie id that each label maps to.

    If several results share a label, keep the last in the result list, which is the lowest rated.
    """
    results = search_listings(
        listings.select("movie_id", "movie_name", "year", "rating"), views
    )
    labelled = results.select(
        "view_id", movie_label().alias("display"), "movie_id", "rating"
    )
    deduplicated = last_per_key(
        labelled, ["view_id", "display"], ["rating", "movie_id"], ["rating"]
    )
    return deduplicated.drop("rating")


def get_movie_details(listings: DataFrame, movie_ids: DataFrame) -> DataFrame:
    """Return the detail card of each requested movie, from its listing with the most votes."""
    sort_columns = ["votes", *_CARD]
    cards = listings.select("movie_id", *sort_columns)
    requested = filter_by_keys(cards, movie_ids.select("movie_id"), repeats=True)
    return first_per_key(requested, ["movie_id"], sort_columns, ["votes"]).drop("votes")


def movie_awards(
    listings: DataFrame, entries: DataFrame, movie_ids: DataFrame
) -> DataFrame:
    """Return the wins of the requested movies, matched by title, once per listing.

    ``year`` is the release year. ``award`` is the canonical category name, falling back to the
    announced one.
    """
    releases = listings.select("movie_id", "movie_name", "year")
    requested = materialise(
        filter_by_keys(releases, movie_ids.select("movie_id"), repeats=True)
    )
    titles = add_listing_title_key(requested).select(TITLE_KEY, "movie_id", "year")
    wins = prepare_award_entries(entries).filter(col("winner") == 1)
    joined = fan_out_join(
        titles, wins.select(TITLE_KEY, "canonicalcategory", "category"), TITLE_KEY
    )
    award = coalesce(nullif("canonicalcategory", lit("")), "category").alias("award")
    return joined.select("movie_id", "canonicalcategory", "category", "year", award)


def build_details_page(
    listings: DataFrame, entries: DataFrame, views: DataFrame
) -> DataFrame:
    """Join every pick list label to its movie's details and award count."""
    pick_lists = materialise(build_pick_lists(listings, views))
    movie_ids = pick_lists.select("movie_id")
    listing_counts = filter_by_keys(
        add_listing_title_key(listings).groupBy("movie_id", TITLE_KEY).count(),
        movie_ids,
    )
    with_wins = lookup(listing_counts, count_wins_per_title(entries), TITLE_KEY)
    win_counts = with_wins.groupBy("movie_id").agg(
        F.sum(col("count") * col("wins")).alias("oscar_wins")
    )
    cards = get_movie_details(listings, movie_ids).join(win_counts, "movie_id", "left")
    page = lookup(pick_lists, cards, "movie_id", "left").fillna({"oscar_wins": 0})
    return page.select(
        *pick_lists.columns, "rating", "genre", "director", "star", "oscar_wins"
    )

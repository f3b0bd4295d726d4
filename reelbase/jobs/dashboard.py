"""Jobs that compute individual dashboard tables and charts directly from the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from reelbase.operators import filters as filtering
from reelbase.operators import linking, overview, people, search
from reelbase.operators.filters import DEFAULT_FILTERS, Filters
from reelbase.operators.routines import register_view
from reelbase.plans.rows import create_single_row_df
from reelbase.sources.inputs import Inputs

MERGED_VIEW = "merged_movies"


def merge_by_title(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join listings to award entries by title and register the ``merged_movies`` SQL view."""
    inputs = Inputs(spark, data_dir)
    merged_df = linking.merge_by_title(
        inputs["movie_listings"], inputs["award_entries"]
    )
    return register_view(MERGED_VIEW, merged_df)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the genre filter options, each with the overall release year range."""
    return filtering.filter_options(Inputs(spark, data_dir)["movie_listings"])


def year_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum and maximum release years for the year filter."""
    return filtering.get_year_bounds(Inputs(spark, data_dir)["movie_listings"])


def genre_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sorted genre filter options."""
    return filtering.genre_options(Inputs(spark, data_dir)["movie_listings"])


def filter_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the joined listing and award rows that match each saved view's filters."""
    inputs = Inputs(spark, data_dir)
    listing_columns = ["movie_id", "movie_name", "year", "genre", "rating", "votes"]
    merged_df = linking.merge_by_title(
        filtering.prefilter_listings(
            inputs["movie_listings"].select(*listing_columns), inputs["saved_views"]
        ),
        inputs["award_entries"].select("film", "nomid", "winner"),
    )
    filtered_df = filtering.apply_saved_views(merged_df, inputs["saved_views"])
    return filtered_df.select("view_id", *listing_columns, "nomid", "winner")


def overview_kpis(
    spark: SparkSession, data_dir: str, *, filters: Filters = DEFAULT_FILTERS
) -> DataFrame:
    """Compute the four overview KPIs for the given filters."""
    return overview.headline_figures(
        read_filtered_listings(Inputs(spark, data_dir), filters, "votes")
    )


def ratings_by_win_status(
    spark: SparkSession, data_dir: str, *, filters: Filters = DEFAULT_FILTERS
) -> DataFrame:
    """Return rated titles labelled by win status, used as samples for the rating density curves."""
    return overview.get_ratings_by_win_status(
        read_filtered_listings(Inputs(spark, data_dir), filters)
    )


def rating_density(
    spark: SparkSession, data_dir: str, *, filters: Filters = DEFAULT_FILTERS
) -> DataFrame:
    """Compute kernel density estimates of ratings for winning and non-winning titles."""
    return overview.rating_density(
        read_filtered_listings(Inputs(spark, data_dir), filters)
    )


def winning_movies_per_year(
    spark: SparkSession, data_dir: str, *, filters: Filters = DEFAULT_FILTERS
) -> DataFrame:
    """Count winning titles per release year."""
    return overview.winning_movies_per_year(
        read_filtered_listings(Inputs(spark, data_dir), filters)
    )


def genre_success_rate(
    spark: SparkSession, data_dir: str, *, filters: Filters = DEFAULT_FILTERS
) -> DataFrame:
    """Return the ten genres with the highest share of award-winning titles."""
    linked_df = read_linked_listings(Inputs(spark, data_dir), "genre", *filters.columns)
    return overview.genre_success_rate(linked_df, filters)


def genre_success_by_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute award success rates by genre for each saved view."""
    inputs = Inputs(spark, data_dir)
    linked_df = read_linked_listings(inputs, "year", "genre", "rating")
    return overview.compute_genre_success_by_view(linked_df, inputs["saved_views"])


def director_summary(
    spark: SparkSession, data_dir: str, *, filters: Filters = DEFAULT_FILTERS
) -> DataFrame:
    """Aggregate movie count, mean rating, votes and wins per director, highest rated first."""
    listings_df = read_filtered_listings(
        Inputs(spark, data_dir), filters, *people.DIRECTOR_COLUMNS
    )
    return people.sort_by_rating(people.director_summary(listings_df))


def actor_summary(
    spark: SparkSession, data_dir: str, *, filters: Filters = DEFAULT_FILTERS
) -> DataFrame:
    """Aggregate movie count, mean rating, votes and wins per actor."""
    return people.summarize_actors(
        read_filtered_listings(Inputs(spark, data_dir), filters, *people.ACTOR_COLUMNS)
    )


def top_rated_directors(
    spark: SparkSession, data_dir: str, *, filters: Filters = DEFAULT_FILTERS
) -> DataFrame:
    """Return the ten highest-rated directors with at least two movies."""
    listings_df = read_filtered_listings(
        Inputs(spark, data_dir), filters, *people.DIRECTOR_COLUMNS
    )
    return people.top_rated_directors(people.director_summary(listings_df))


def top_actors_by_wins(
    spark: SparkSession, data_dir: str, *, filters: Filters = DEFAULT_FILTERS
) -> DataFrame:
    """Return the ten actors whose titles won the most awards."""
    return people.top_actors_by_wins(actor_summary(spark, data_dir, filters=filters))


def search_movies(
    spark: SparkSession, data_dir: str, *, text: str | None = None
) -> DataFrame:
    """Search movie titles for ``text``, or run all saved searches if it is omitted."""
    inputs = Inputs(spark, data_dir)
    return search.search_movies(
        inputs["movie_listings"], get_search_views(inputs, text)
    )


def movie_labels(
    spark: SparkSession, data_dir: str, *, text: str | None = None
) -> DataFrame:
    """Build pick lists mapping labels to movies, for ``text`` or for each saved title search."""
    inputs = Inputs(spark, data_dir)
    return search.build_pick_lists(
        inputs["movie_listings"], get_search_views(inputs, text)
    )


def get_search_views(inputs: Inputs, text: str | None) -> DataFrame:
    """Return a single view with ID 0 that searches for ``text``, or the saved views if None."""
    if text is None:
        return inputs["saved_views"]
    return create_single_row_df(
        inputs.spark, view_id=lit(0).cast("bigint"), search_text=text
    )


def read_linked_listings(inputs: Inputs, *columns: str) -> DataFrame:
    """Read the given listing columns, weighting each listing by its title's award entries."""
    return linking.link_by_title(
        inputs["movie_listings"], inputs["award_entries"], columns
    )


def read_filtered_listings(
    inputs: Inputs, filters: Filters, *columns: str
) -> DataFrame:
    """Return the rows from :func:`read_linked_listings` that match the filters."""
    return filters.apply(read_linked_listings(inputs, *columns, *filters.columns))


def read_filmography_rows(inputs: Inputs, filters: Filters, role: str) -> DataFrame:
    """Read the movies that match the filters, including their ``director`` or ``star`` column.

    Award entries are read only when ``filters.only_winners`` is set.
    """
    if filters.only_winners:
        return read_filtered_listings(inputs, filters, role, *people.FILM_COLUMNS)
    return filters.apply(inputs["movie_listings"])

"""The overview page: headline metrics, rating densities, winners per year and success by genre.

The functions take the weighted rows of :func:`reelbase.operators.linking.link_by_title`. With
``by=["view_id"]`` they compute one result for each saved view.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_contains,
    asc,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    desc_nulls_last,
    exp,
    explode,
    isnotnull,
    lit,
    row_number,
    sequence,
    sort_array,
    sqrt,
    struct,
    when,
)

from reelbase.functions.lists import explode_items
from reelbase.functions.numbers import mean_rating, percentage
from reelbase.operators.filters import DEFAULT_FILTERS, Filters, apply_saved_views
from reelbase.operators.linking import TITLE_KEY

# The listing columns that the page uses.
COLUMNS = ("year", "genre", "rating", "votes")

TOP_GENRES = 10
CURVE_POINTS = 200
MIN_CURVE_SAMPLE = 3

# The labels of the two rating samples.
WINNER_LABEL = "Oscar Winner"
NON_WINNER_LABEL = "Non-Winner"

_DEFAULT_METRICS = {"movies": 0, "total_votes": 0, "oscar_wins": 0}


def weighted_measures() -> list[Column]:
    """Return the ``avg_rating``, ``total_votes`` and ``oscar_wins`` aggregates over joined rows.

    A listing counts once per nomination of its title, so titles with more nominations weigh more.
    """
    weight = col("weight")
    return [
        mean_rating(col("rating"), weight).alias("avg_rating"),
        F.sum(col("votes") * weight).alias("total_votes"),
        F.sum(col("winner") * weight).alias("oscar_wins"),
    ]


def headline_figures(linked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the joined row count (as ``movies``), mean rating, total votes and wins."""
    metrics = linked.groupBy(*by).agg(
        F.sum("weight").alias("movies"), *weighted_measures()
    )
    return metrics.fillna(_DEFAULT_METRICS)


def compute_headline_metrics_by_view(linked: DataFrame, views: DataFrame) -> DataFrame:
    """Compute the headline metrics of every saved view, including views that match no rows."""
    metrics = headline_figures(apply_saved_views(linked, views), ["view_id"])
    return (
        views.select("view_id")
        .join(metrics, "view_id", "left")
        .fillna(_DEFAULT_METRICS)
    )


def get_ratings_by_win_status(linked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return distinct rated titles by win status. A title that won and lost appears under both."""
    status = when(col("winner") == 1, WINNER_LABEL).otherwise(NON_WINNER_LABEL)
    rated = (
        linked.filter(isnotnull("rating"))
        .select(*by, TITLE_KEY, "rating", "winner")
        .distinct()
    )
    return rated.select(
        *by, TITLE_KEY, col("rating").cast("double"), status.alias("win_status")
    )


def rating_density(
    linked: DataFrame, by: Sequence[str] = (), num_points: int = CURVE_POINTS
) -> DataFrame:
    """Compute a Gaussian kernel density estimate per win status, over that status's rating range.

    The bandwidth follows Scott's rule. Samples that are too small or have zero variance are
    skipped. Ratings have one decimal place, so a sample of any size reduces to a histogram of about
    a hundred bins (1,999 at most), and the curve computed from that histogram is exact.
    """
    group_cols = [*by, "win_status"]
    histogram = (
        get_ratings_by_win_status(linked, by).groupBy(*group_cols, "rating").count()
    )
    samples = histogram.groupBy(*group_cols).agg(
        sort_array(collect_list(struct("rating", "count"))).alias("bars"),
        F.sum("count").alias("size"),
        F.min("rating").alias("low"),
        F.max("rating").alias("high"),
    )
    size = col("size")
    low = col("low")
    high = col("high")
    bandwidth = col("bandwidth")

    def sum_over_sample(func) -> Column:
        return aggregate(
            "bars",
            lit(0.0),
            lambda acc, bucket: acc + bucket["count"] * func(bucket["rating"]),
        )

    variance = sum_over_sample(lambda x: (x - col("mean")) ** 2) / (size - 1)
    grid = (
        samples.filter((size >= MIN_CURVE_SAMPLE) & (low < high))
        .withColumn("mean", sum_over_sample(lambda x: x) / size)
        .withColumn("bandwidth", sqrt(variance) * size**-0.2)
        .withColumn("grid_index", explode(sequence(lit(0), lit(num_points - 1))))
        .withColumn("rating", low + col("grid_index") * (high - low) / (num_points - 1))
    )
    kernel_sum = sum_over_sample(
        lambda x: exp(-(((col("rating") - x) / bandwidth) ** 2) / 2)
    )
    density = kernel_sum / (size * bandwidth * math.sqrt(2 * math.pi))
    return grid.select(*group_cols, "grid_index", "rating", density.alias("density"))


def winning_movies_per_year(linked: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the distinct winning titles per release year, sorted by year."""
    winners = linked.filter((col("winner") == 1) & isnotnull("year"))
    counts = winners.groupBy(*by, "year").agg(
        count_distinct(TITLE_KEY).alias("oscar_wins")
    )
    return counts.orderBy(*by, "year")


def genre_success_rate(
    linked: DataFrame, filters: Filters = DEFAULT_FILTERS, top_n: int = TOP_GENRES
) -> DataFrame:
    """Compute the percentage of winning titles for the selected genres, or else the ``top_n``.

    Expects unfiltered rows. Filtering to winners would make every rate 100, so with
    ``only_winners`` the rates are computed over the whole catalogue.
    """
    exploded = _explode_genres(
        linked if filters.only_winners else filters.apply(linked)
    )
    if filters.genres:
        exploded = exploded.filter(col("genre").isin(*filters.genres))
    return (
        _compute_success_rates(exploded)
        .orderBy(*_success_rate_order())
        .limit(len(filters.genres) or top_n)
    )


def compute_genre_success_by_view(
    linked: DataFrame, views: DataFrame, top_n: int = TOP_GENRES
) -> DataFrame:
    """Compute :func:`genre_success_rate` for every saved view."""
    view_rows = apply_saved_views(linked, views, winners_see_all=True)
    view_rows = view_rows.withColumn("has_selection", F.size("selected_genres") > 0)
    exploded = _explode_genres(
        view_rows, ["view_id", "has_selection", "selected_genres"]
    )
    genre_filter = ~col("has_selection") | array_contains(
        "selected_genres", col("genre")
    )
    rates = _compute_success_rates(
        exploded.filter(genre_filter), ["view_id", "has_selection"]
    )

    # Each selected genre gets its own window partition, so it always passes the top-N filter.
    window = Window.partitionBy("view_id", when(col("has_selection"), col("genre")))
    ranked = rates.withColumn(
        "place", row_number().over(window.orderBy(*_success_rate_order()))
    )
    return ranked.filter(col("place") <= top_n).drop("place", "has_selection")


def _explode_genres(df: DataFrame, keep_cols: Sequence[str] = ()) -> DataFrame:
    return explode_items(
        df, "genre", [*keep_cols, TITLE_KEY, "winner"], keep_empty=True
    )


def _compute_success_rates(genre_rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    titles = genre_rows.groupBy(*by, "genre", TITLE_KEY).agg(
        F.max("winner").alias("winner")
    )
    total = count(TITLE_KEY)
    winners = count_if(col("winner") == 1)
    return titles.groupBy(*by, "genre").agg(
        total.alias("total_movies"),
        winners.alias("oscar_winners"),
        percentage(winners, total).alias("success_rate"),
    )


def _success_rate_order() -> list[Column]:
    return [desc_nulls_last("success_rate"), asc("genre")]

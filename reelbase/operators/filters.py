"""Dashboard filters, applied from a single configuration or a table of saved views."""

from collections.abc import Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    exists,
    explode,
    floor,
    greatest,
    least,
    lit,
    replace,
    sequence,
    size,
    split,
    struct,
    when,
)

from reelbase.plans.joins import lookup
from reelbase.plans.ordering import sorted_by

DEFAULT_YEAR_FROM = 2000
DEFAULT_MIN_RATING = Decimal("7.0")

# Views are joined to rows by decade. Years outside this range are clamped to its bounds.
_FIRST_DECADE, _LAST_DECADE = 188, 205


@dataclass(frozen=True)
class Filters:
    """A filter configuration. Rows with a null year or rating are always excluded.

    ``genres`` match as case-sensitive substrings, so ``Music`` also selects ``Musical``.
    """

    year_from: int = DEFAULT_YEAR_FROM
    year_to: int | None = None
    min_rating: Decimal | float = DEFAULT_MIN_RATING
    genres: Sequence[str] = ()
    only_winners: bool = False

    @property
    def columns(self) -> tuple[str, ...]:
        """The listing columns referenced by these filters."""
        return ("year", "rating", "genre") if self.genres else ("year", "rating")

    def apply(self, df: DataFrame) -> DataFrame:
        """Filter listings or merged rows. Year and rating predicates are pushed down to the scan."""
        df = df.filter(
            _listing_passes(
                lit(self.year_from),
                lit(self.year_to).cast("int"),
                lit(Decimal(str(self.min_rating))),
            )
        )
        if self.genres:
            df = df.filter(_has_any_genre(lit(list(self.genres))))
        return df.filter(col("winner") == 1) if self.only_winners else df


DEFAULT_FILTERS = Filters()


def apply_saved_views(
    df: DataFrame, views: DataFrame, *, winners_see_all: bool = False
) -> DataFrame:
    """Return each merged row once per matching saved view, evaluating all views in one pass.

    Adds ``view_id`` and the view's ``selected_genres``. With ``winners_see_all``, winners-only
    views bypass their filters and match every row.

    This is a binned range join: each view is exploded into the decades it spans and joined on
    decade, so a row is only checked against views that overlap its decade.
    """
    view_filters = views.select(
        "view_id",
        coalesce("year_from", lit(DEFAULT_YEAR_FROM)).alias("year_from"),
        "year_to",
        coalesce("min_rating", lit(DEFAULT_MIN_RATING)).alias("min_rating"),
        coalesce(array_compact("genres"), array()).alias("selected_genres"),
        coalesce("only_winners", lit(False)).alias("only_winners"),
    )
    year_from = col("year_from")
    year_to = col("year_to")
    selected_genres = col("selected_genres")
    bypass_filters = col("only_winners") & lit(winners_see_all)
    start_decade = when(bypass_filters, _FIRST_DECADE).otherwise(_decade(year_from))
    end_decade = when(bypass_filters | year_to.isNull(), _LAST_DECADE).otherwise(
        _decade(year_to)
    )
    binned_views = view_filters.withColumn(
        "_decade", explode(sequence(start_decade, greatest(start_decade, end_decade)))
    )

    matches_filters = (
        _listing_passes(year_from, year_to, col("min_rating"))
        & (~col("only_winners") | (col("winner") == 1))
        & ((size(selected_genres) == 0) | _has_any_genre(selected_genres))
    )
    joined = lookup(
        df.withColumn("_decade", _decade(col("year"))), binned_views, "_decade"
    )
    return joined.filter(bypass_filters | matches_filters).select(
        "view_id", *df.columns, selected_genres
    )


def prefilter_listings(listings: DataFrame, views: DataFrame) -> DataFrame:
    """Filter listings by the earliest year and the lowest rating allowed by any saved view."""
    lower_bounds_expr = struct(
        F.min(coalesce("year_from", lit(DEFAULT_YEAR_FROM))).alias("year"),
        F.min(coalesce("min_rating", lit(DEFAULT_MIN_RATING))).alias("rating"),
    )
    lower_bounds = views.select(lower_bounds_expr).scalar()
    return listings.filter(
        (col("year") >= lower_bounds["year"])
        & (col("rating") >= lower_bounds["rating"])
    )


def get_year_bounds(listings: DataFrame) -> DataFrame:
    """Return one row with the min and max release year, both null if no listing has a year."""
    return listings.agg(
        F.min("year").alias("year_min"), F.max("year").alias("year_max")
    )


def genre_options(listings: DataFrame) -> DataFrame:
    """Return sorted distinct genres with spaces removed, so ``Film Noir`` becomes ``FilmNoir``."""
    genres = split(replace("genre", lit(" ")), ",")
    return sorted_by(listings.select(explode(genres).alias("genre")).distinct())


def filter_options(listings: DataFrame) -> DataFrame:
    """Return the genre options, each with the year range of the whole catalogue."""
    bounds = get_year_bounds(listings).select(struct("*")).scalar()
    return (
        genre_options(listings).withColumn("bounds", bounds).select("genre", "bounds.*")
    )


def _listing_passes(year_from: Column, year_to: Column, min_rating: Column) -> Column:
    year = col("year")
    in_range = (year >= year_from) & (year_to.isNull() | (year <= year_to))
    return in_range & (col("rating") >= min_rating)


def _has_any_genre(selected_genres: Column) -> Column:
    return exists(selected_genres, lambda genre: col("genre").contains(genre))


def _decade(year: Column) -> Column:
    decade = floor(coalesce(year, lit(0)) / 10).cast("int")
    return least(greatest(decade, lit(_FIRST_DECADE)), lit(_LAST_DECADE))

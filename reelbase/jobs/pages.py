"""Jobs that materialise dashboard pages as ``PAGE/NAME`` tables for a front end to read.

A table is rebuilt only when its inputs or filters have changed since it was last written.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, struct

from reelbase.jobs.dashboard import (
    read_filmography_rows,
    read_filtered_listings,
    read_linked_listings,
    get_search_views,
)
from reelbase.jobs.stored import open_inputs_and_warehouse
from reelbase.operators import linking, overview, people, search
from reelbase.operators.filters import DEFAULT_FILTERS, Filters, apply_saved_views
from reelbase.plans.parallel import run_concurrently
from reelbase.plans.rows import union_all
from reelbase.schemas import AWARD_EXPORT_SCHEMA, LISTING_EXPORT_SCHEMA, RAW_TABLES
from reelbase.sources import csv_records
from reelbase.sources.inputs import Inputs
from reelbase.sources.scratch import materialise, scratch_scope
from reelbase.storage.warehouse import Warehouse

_EXPORTS = {"listing_csv": LISTING_EXPORT_SCHEMA, "award_csv": AWARD_EXPORT_SCHEMA}


def overview_page(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the headline metrics per saved view, and store the data for its three charts."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    warehouse.refresh(
        {"views/titles": lambda: read_linked_listings(inputs, *overview.COLUMNS)},
        source=inputs.fingerprint(*RAW_TABLES),
    )
    linked = warehouse["views/titles"]
    views = inputs["saved_views"]
    filtered = apply_saved_views(linked, views)
    group_cols = ["view_id"]
    builders = {
        "views/headline_figures": lambda: overview.compute_headline_metrics_by_view(
            linked, views
        ),
        "views/rating_density": lambda: overview.rating_density(filtered, group_cols),
        "views/winning_movies_per_year": lambda: overview.winning_movies_per_year(
            filtered, group_cols
        ),
        "views/genre_success": lambda: overview.compute_genre_success_by_view(
            linked, views
        ),
    }
    warehouse.refresh(builders, source=inputs.fingerprint(*RAW_TABLES, "saved_views"))
    return warehouse["views/headline_figures"]


def movie_details_page(
    spark: SparkSession, data_dir: str, *, text: str | None = None
) -> DataFrame:
    """Return the results of each saved search, or of ``text``, with movie details and awards."""
    inputs = Inputs(spark, data_dir)
    return search.build_details_page(
        *(inputs[name] for name in RAW_TABLES), get_search_views(inputs, text)
    )


def directors_page(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    filters: Filters = DEFAULT_FILTERS,
) -> DataFrame:
    """Return director summaries, highest rated first, and store filmographies and the top ten."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    linked = read_filtered_listings(inputs, filters, *people.DIRECTOR_COLUMNS)
    listings = read_filmography_rows(inputs, filters, "director")
    _store_directors(
        warehouse, linked, listings, f"{inputs.fingerprint(*RAW_TABLES)}|{filters}"
    )
    return people.sort_by_rating(warehouse["directors_page/summary"])


def actors_page(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    filters: Filters = DEFAULT_FILTERS,
) -> DataFrame:
    """Return actor summaries, and store filmographies and the top ten actors by wins."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    linked = read_filtered_listings(inputs, filters, *people.ACTOR_COLUMNS)
    listings = read_filmography_rows(inputs, filters, "star")
    _store_actors(
        warehouse, linked, listings, f"{inputs.fingerprint(*RAW_TABLES)}|{filters}"
    )
    return warehouse["actors_page/summary"]


def dashboard_from_csv(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    filters: Filters = DEFAULT_FILTERS,
) -> DataFrame:
    """Build the dashboard from the two CSV exports, and return the overview page's metrics.

    The exports are parsed and joined once into the ``merged`` table, which all pages and later
    runs reuse. It has one row per distinct listing and outcome, with ``weight`` counting the joined
    rows it represents. Award columns are stored in ``merged_awards`` under the same title key.
    Award records with null or duplicate ids are included.
    """
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    _store_merged(inputs, warehouse)
    merged = warehouse["merged"]
    filtered = filters.apply(merged)
    fingerprint = f"{warehouse.fingerprint('merged')}|{filters}"
    page_writers = [
        lambda: _store_overview(warehouse, merged, filters, fingerprint),
        lambda: _store_directors(warehouse, filtered, filtered, fingerprint),
        lambda: _store_actors(warehouse, filtered, filtered, fingerprint),
    ]
    run_concurrently(spark, page_writers, lambda write_page: write_page())

    dataset_stats = struct(
        coalesce(F.sum("weight"), lit(0)).alias("merged_rows"),
        F.min("year").alias("year_min"),
        F.max("year").alias("year_max"),
    )
    metrics = warehouse["overview_page/headline_figures"]
    metrics_with_stats = metrics.withColumn(
        "extent", merged.select(dataset_stats).scalar()
    )
    return metrics_with_stats.select("extent.*", *metrics.columns)


def _store_merged(inputs: Inputs, warehouse: Warehouse) -> None:
    fingerprint = inputs.fingerprint(*_EXPORTS)
    if warehouse.mark("merged.source") == fingerprint:
        return

    def parse_export(name: str) -> DataFrame:
        return materialise(csv_records.parse_records(inputs[name], _EXPORTS[name]))

    def union_exports(build_df: Callable[[str], DataFrame]) -> DataFrame:
        return union_all(
            build_df(name).select(lit(name).alias("export"), "*") for name in _EXPORTS
        )

    with scratch_scope(warehouse.spark):
        parsed = dict(
            zip(_EXPORTS, run_concurrently(warehouse.spark, _EXPORTS, parse_export))
        )
        listings, awards = (
            parsed[name].filter(isnull("reason")).select(*schema.names)
            for name, schema in _EXPORTS.items()
        )
        tables = {
            "merged": linking.link_by_title(listings, awards, listings.columns),
            "merged_awards": linking.prepare_award_entries(awards),
            "unparsed_records": union_exports(
                lambda name: csv_records.get_rejected_records(parsed[name])
            ),
            "unexpected_headers": union_exports(
                lambda name: csv_records.find_header_mismatches(
                    inputs[name], _EXPORTS[name]
                )
            ),
        }
        warehouse.commit(tables, marks={"merged.source": fingerprint})


def _store_overview(
    warehouse: Warehouse, linked: DataFrame, filters: Filters, source: str
) -> None:
    filtered = filters.apply(linked)
    builders = {
        "overview_page/headline_figures": lambda: overview.headline_figures(filtered),
        "overview_page/rating_density": lambda: overview.rating_density(filtered),
        "overview_page/winning_movies_per_year": lambda: overview.winning_movies_per_year(
            filtered
        ),
        "overview_page/genre_success": lambda: overview.genre_success_rate(
            linked, filters
        ),
    }
    warehouse.refresh(builders, source)


def _store_directors(
    warehouse: Warehouse, linked: DataFrame, listings: DataFrame, source: str
) -> None:
    builders = {
        "directors_page/summary": lambda: people.director_summary(linked),
        "directors_page/filmographies": lambda: people.build_director_filmographies(
            listings
        ),
    }
    warehouse.refresh(builders, source)
    top_directors = people.top_rated_directors(warehouse["directors_page/summary"])
    warehouse.refresh({"directors_page/top_rated": lambda: top_directors}, source)


def _store_actors(
    warehouse: Warehouse, linked: DataFrame, listings: DataFrame, source: str
) -> None:
    builders = {
        "actors_page/summary": lambda: people.summarize_actors(linked),
        "actors_page/filmographies": lambda: people.build_actor_filmographies(listings),
    }
    warehouse.refresh(builders, source)
    top_actors = people.top_actors_by_wins(warehouse["actors_page/summary"])
    warehouse.refresh({"actors_page/most_awarded": lambda: top_actors}, source)

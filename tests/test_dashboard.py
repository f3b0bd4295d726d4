import numpy as np
import pytest
from pyspark.sql.functions import col

from reelbase.jobs import dashboard, loading, pages
from reelbase.jobs.stored import InputChangedError
from reelbase.operators import linking, overview, search
from reelbase.operators.filters import Filters
from reelbase.sources.inputs import Inputs
from reelbase.storage.warehouse import Warehouse
from tests.compare import (
    assert_matches_sql,
    assert_same_rows,
    collect_multiset,
    get_physical_plan,
    collect_rows,
    get_reference_sql,
)
from tests.faults import SimulatedCrash, stopping_at_commit
from tests.tables import (
    add_input_file,
    create_input_df,
    overwrite_input_file,
    write_inputs,
)


def test_metrics_for_example_dataset(spark, example_dir):
    assert dashboard.merge_by_title(spark, example_dir).count() == 9
    assert (
        spark.sql(f"SELECT * FROM {dashboard.MERGED_VIEW} WHERE winner = 1").count()
        == 2
    )
    assert collect_rows(dashboard.overview_kpis(spark, example_dir)) == [
        (7, 7.71, 380, 2)
    ]
    assert collect_rows(dashboard.top_rated_directors(spark, example_dir)) == [
        ("Ann", 7.5, 2)
    ]
    actors_df = dashboard.top_actors_by_wins(spark, example_dir)
    assert collect_rows(actors_df) == [("Sam", 2, 2), ("Tay", 2, 1)]


def test_genre_filter_matches_substrings(spark, example_dir):
    merged_df = dashboard.merge_by_title(spark, example_dir)
    assert collect_multiset(Filters(genres=["Music"]).apply(merged_df), "movie_id") == {
        ("t1",): 3,
        ("t3",): 1,
    }


def test_empty_selection_returns_zero_sums_and_null_mean(spark, example_dir):
    reversed_years = Filters(year_from=2010, year_to=2000)
    kpis_df = dashboard.overview_kpis(spark, example_dir, filters=reversed_years)
    assert collect_rows(kpis_df) == [(0, None, 0, 0)]


@pytest.mark.parametrize(
    "filters, expected",
    [
        (Filters(), {"Drama": 100, "Music": 100, "Musical": 0}),
        (Filters(genres=["Music"]), {"Music": 100}),
        (
            Filters(only_winners=True),
            {"Drama": 100, "Music": 100, "Film Noir": 0, "Musical": 0},
        ),
    ],
)
def test_genre_success_rate_with_filters(spark, example_dir, filters, expected):
    rates_df = dashboard.genre_success_rate(spark, example_dir, filters=filters)
    assert collect_rows(rates_df, "genre", "success_rate") == list(expected.items())


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(dashboard.genre_success_rate(spark, small_dir))
    assert (
        "GreaterThanOrEqual(year,2000)" in plan
        and "GreaterThanOrEqual(rating,7.0)" in plan
    )
    assert "struct<movie_name:string,year:int,genre:string,rating:decimal(3,1)>" in plan


def compute_density_curve(spark, ratings):
    listings = [
        {"movie_name": f"Title {n}", "rating": x} for n, x in enumerate(ratings)
    ]
    joined_df = linking.link_by_title(
        create_input_df(spark, "movie_listings", listings),
        create_input_df(spark, "award_entries", []),
        ["rating"],
    )
    return collect_rows(
        overview.rating_density(joined_df).orderBy("grid_index"), "rating", "density"
    )


def test_rating_density_matches_gaussian_kde(spark):
    sample = np.array([6.0, 7.0, 7.0, 8.0, 9.5])
    grid = np.linspace(6.0, 9.5, 200)
    bandwidth = sample.std(ddof=1) * len(sample) ** -0.2
    kernels = np.exp(-(((grid[:, None] - sample) / bandwidth) ** 2) / 2) / (
        bandwidth * np.sqrt(2 * np.pi)
    )
    np.testing.assert_allclose(
        compute_density_curve(spark, sample.tolist()), np.c_[grid, kernels.mean(axis=1)]
    )


@pytest.mark.parametrize("ratings", [[7.0, 8.0], [7.0, 7.0, 7.0], [7.0, 8.0, None]])
def test_rating_density_is_empty_for_small_or_constant_sample(spark, ratings):
    assert compute_density_curve(spark, ratings) == []


def test_skewed_title_join_uses_weights_to_avoid_row_explosion(spark):
    range_df = spark.range(200_000)
    listings_df = range_df.selectExpr(
        "'Same' AS movie_name", "7.5 AS rating", "2 AS votes"
    )
    entries_df = range_df.selectExpr("'same ' AS film", "id % 4 = 0 AS winner")
    joined_df = linking.link_by_title(listings_df, entries_df, ["rating", "votes"])
    kpis_df = overview.headline_figures(joined_df)
    assert joined_df.count() == 2
    assert collect_rows(kpis_df) == [(4 * 10**10, 7.5, 8 * 10**10, 10**10)]


@pytest.mark.parametrize("tables", ["small_dir", "odd_dir"])
def test_batched_search_matches_reference_sql(spark, monkeypatch, request, tables):
    monkeypatch.setattr(search, "SEARCHES_PER_PASS", 5)
    input_dir = request.getfixturevalue(tables)
    results_df = dashboard.search_movies(spark, input_dir)
    assert "Union" in get_physical_plan(results_df) and "Join" not in get_physical_plan(
        results_df
    )
    assert_matches_sql(results_df, get_reference_sql("search_movies"), input_dir)


def test_text_search_without_saved_view(spark, example_dir):
    results_df = dashboard.search_movies(spark, example_dir, text="A_PH")
    assert collect_rows(results_df, "movie_id") == [("t1",), ("t2",)]


@pytest.mark.parametrize("number", [0, 1])
def test_page_is_rebuilt_when_any_input_file_is_overwritten(
    spark, tmp_path, store, number
):
    movie = {"movie_id": "t1", "year": 2001, "director": "Ann", "rating": 8.0}
    input_dir = write_inputs(tmp_path, {"movie_listings": [movie]})
    add_input_file(input_dir, "movie_listings", [movie])
    pages.directors_page(spark, input_dir, store)
    loading.table_scan(spark, input_dir, store)

    overwrite_input_file(input_dir, "movie_listings", number, [movie | {"rating": 9.0}])
    assert collect_rows(
        pages.directors_page(spark, input_dir, store), "avg_rating"
    ) == [(8.5,)]
    with pytest.raises(InputChangedError):
        loading.normalise_database(spark, input_dir, store)


def test_saved_view_charts_match_direct_queries_with_same_filters(
    spark, small_dir, store
):
    pages.overview_page(spark, small_dir, store)
    warehouse = Warehouse(spark, store)
    chart_jobs = {
        "headline_figures": dashboard.overview_kpis,
        "rating_density": dashboard.rating_density,
        "winning_movies_per_year": dashboard.winning_movies_per_year,
        "genre_success": dashboard.genre_success_rate,
    }
    views_df = (
        Inputs(spark, small_dir)["saved_views"].drop("search_text").orderBy("view_id")
    )
    for view in views_df.take(7):
        settings = {
            name: value for name, value in view.asDict().items() if value is not None
        }
        view_predicate = col("view_id") == settings.pop("view_id")
        for table, job in chart_jobs.items():
            stored_df = (
                warehouse[f"views/{table}"].filter(view_predicate).drop("view_id")
            )
            expected_df = job(spark, small_dir, filters=Filters(**settings))
            assert_same_rows(collect_rows(stored_df), collect_rows(expected_df))


def test_director_and_actor_pages_persist_filmographies_and_rankings(
    spark, example_dir, store
):
    pages.directors_page(spark, example_dir, store)
    pages.actors_page(spark, example_dir, store)
    warehouse = Warehouse(spark, store)
    assert collect_rows(warehouse["directors_page/top_rated"]) == [("Ann", 7.5, 2)]
    assert collect_rows(warehouse["actors_page/most_awarded"]) == [
        ("Sam", 2, 2),
        ("Tay", 2, 1),
    ]
    director_rows = collect_rows(
        warehouse["directors_page/filmographies"], "director", "year"
    )
    assert director_rows == [("Ann", 2015), ("Ann", 2010), ("Ann, Bo", 2001)]
    actor_rows = collect_rows(warehouse["actors_page/filmographies"], "actor", "year")
    assert actor_rows == [("Sam", 2015), ("Sam", 2001), ("Tay", 2010), ("Tay", 2001)]


def test_page_is_rebuilt_when_filters_change(spark, example_dir, store):
    pages.actors_page(spark, example_dir, store)
    winners_df = pages.actors_page(
        spark, example_dir, store, filters=Filters(only_winners=True)
    )
    assert dict(collect_rows(winners_df, "actor", "movies")) == {"Sam": 2, "Tay": 1}


def test_dashboard_reuses_merged_table_after_restart(spark, odd_dir, store):
    with stopping_at_commit(5), pytest.raises(SimulatedCrash):
        pages.dashboard_from_csv(spark, odd_dir, store)
    merged_dirs = Warehouse(spark, store).folders("merged")

    kpis_df = pages.dashboard_from_csv(spark, odd_dir, store)
    assert_matches_sql(kpis_df, get_reference_sql("dashboard_from_csv"), odd_dir)
    warehouse = Warehouse(spark, store)
    assert warehouse.folders("merged") == merged_dirs
    assert set(collect_multiset(warehouse["unparsed_records"], "export")) == {
        ("listing_csv",),
        ("award_csv",),
    }
    stored_pages = {name.split("/")[0] for name in warehouse.names() if "/" in name}
    assert stored_pages == {"overview_page", "directors_page", "actors_page"}

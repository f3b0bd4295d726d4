"""Every job against the plain SQL beside it: same columns, types and rows, in the stated order."""

import inspect
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from reelbase.plans import tiles
from reelbase.registry import JOBS
from tests.compare import assert_matches_sql, get_physical_plan, get_reference_sql
from tests.orders import assert_sort_order

JOBS_WITH_SQL = [name for name in JOBS if get_reference_sql(name)]

# Jobs that take further arguments, and jobs whose results are estimates. They have their own tests.
JOBS_WITH_ARGUMENTS = ["import_csv_files", "import_csv_table", "run_sql"]
APPROXIMATE_JOBS = [
    "approx_genre_reach",
    "approx_vote_quantiles",
    "costar_influence",
    "costar_communities",
    "predict_award_win",
    "predict_movie_rating",
]
TILED = [
    "film_ratings",
    "ceremony_nominations",
    "nominee_nominations",
    "film_nomination_details",
    "merge_by_title",
    "movie_awards",
    "director_star_partnerships",
    "costar_network",
]


def run(name, spark, folder, store):
    job = JOBS[name]
    stores = "warehouse_dir" in inspect.signature(job).parameters
    return job(spark, folder, store) if stores else job(spark, folder)


@pytest.fixture(scope="module", params=["small_dir", "odd_dir", "empty_dir"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(spark, tables, request, tmp_path_factory):
    """Futures of the selected jobs' results. Jobs on tiny tables mostly wait, so they overlap."""

    def finished(name, store):
        result = run(name, spark, tables, store)
        return result, result.collect()

    selected = dict.fromkeys(
        test.callspec.params["name"]
        for test in request.session.items
        if test.originalname == test_job_matches_its_sql.__name__
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(finished, name, str(tmp_path_factory.mktemp(name)))
            for name in selected
        }
        pool.shutdown(cancel_futures=True)


def test_no_job_goes_untested():
    assert sorted(JOBS_WITH_SQL + JOBS_WITH_ARGUMENTS + APPROXIMATE_JOBS) == sorted(
        JOBS
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_its_sql(results, tables, name):
    result, rows = results[name].result()
    assert_matches_sql(result, get_reference_sql(name), tables)
    assert_sort_order(name, rows)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(result)
    )


@pytest.mark.parametrize("name", TILED)
def test_tiling_changes_no_result(
    spark, odd_dir, store, as_if_large, monkeypatch, name
):
    monkeypatch.setattr(tiles, "PAIRS_PER_TILE", 2)
    assert_matches_sql(
        run(name, spark, odd_dir, store), get_reference_sql(name), odd_dir
    )


@pytest.mark.parametrize("name", APPROXIMATE_JOBS)
def test_estimate_of_nothing_is_empty(spark, empty_dir, store, name):
    assert run(name, spark, empty_dir, store).collect() == []

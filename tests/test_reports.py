from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from reelbase.jobs import loading, publishing, requests
from reelbase.jobs import reports as report_jobs
from reelbase.operators import keyed, lookups, reports
from reelbase.operators.database import Database
from reelbase.operators.keyed import KeyedDatabase
from reelbase.operators.routines import register_view
from reelbase.plans.patch import Patch
from reelbase.schemas import TABLES
from reelbase.sources.scratch import materialise
from reelbase.storage.warehouse import Warehouse
from tests.compare import (
    assert_matches_sql,
    collect_multiset,
    get_physical_plan,
    collect_rows,
    get_reference_sql,
    stored_rows,
)
from tests.faults import SimulatedCrash, stopping_at_commit
from tests.orders import assert_sort_order
from tests.samples import generate_edge_case_tables
from tests.tables import add_input_file, feed, write_inputs
from tests.work import count_rows_read


@pytest.fixture(scope="module")
def example_store(spark, example_dir, tmp_path_factory):
    store_dir = str(tmp_path_factory.mktemp("example_store"))
    loading.normalise_database(spark, example_dir, store_dir)
    return store_dir


@pytest.fixture
def db(spark, example_store):
    return Database(Warehouse(spark, example_store))


def test_report_joins_fan_out_on_duplicate_film_and_ceremony_rows(db):
    assert collect_rows(reports.nominations_per_film(db)) == [
        ("Alpha", 9, 3),
        ("Gamma", 0, 0),
    ]
    assert collect_rows(reports.wins_per_ceremony_year(db)) == [("2001", 8, 2)]
    assert reports.ceremony_nominations(db).count() == 17
    assert reports.nominee_nominations(db).count() == 6
    assert (
        collect_rows(lookups.oscar_winners(db, repeats=True))
        == [("Alpha", "PICTURE")] * 3
    )


def test_film_reports_reuse_hot_key_counts(spark, db):
    assert count_rows_read(spark, lambda: reports.film_nomination_details(db)) > 0
    assert count_rows_read(spark, lambda: reports.film_nominations(db)) == 0


def test_stars_in_winning_films_scans_credits_once(spark, as_if_large):
    bulk_credits_df = spark.range(2000).selectExpr(
        "'m' || id AS movie_id", "'s' || id AS star_id"
    )
    edge_case_df = spark.sql(
        "VALUES ('m1', 's1'), ('m1', NULL), ('m1', 's3'), (NULL, 's2')"
    )
    nominations_sql = "VALUES ('m1', true), ('m1', true), ('m2', NULL), (NULL, true) AS t(filmid, winner)"
    stars_sql = "VALUES ('s1', 'Sam'), ('s2', 'Tay'), ('s3', NULL), (NULL, 'Kim') AS t(star_id, star)"
    db = Database(
        {
            "movie_stars": materialise(bulk_credits_df.union(edge_case_df)),
            "nominations": spark.sql(nominations_sql),
            "stars": spark.sql(stars_sql),
        }
    )

    def check_report():
        assert collect_multiset(reports.stars_in_winning_films(db)) == {
            ("Sam",): 1,
            (None,): 1,
        }

    assert count_rows_read(spark, check_report) // bulk_credits_df.count() == 1


def test_top_rated_nominated_sorts_null_ratings_first(db):
    assert collect_rows(reports.top_rated_nominated(db)) == [
        ("Gamma", None),
        ("Alpha", Decimal("8.0")),
    ]


def test_multi_director_movies_groups_by_title(db):
    assert collect_rows(reports.multi_director_movies(db)) == [("Alpha", 3)]


@pytest.mark.parametrize(
    "job, view",
    [
        (report_jobs.movie_director_credits, "director_movie_credits"),
        (report_jobs.movie_star_credits, "star_movie_credits"),
        (report_jobs.movie_genre_tags, "genre_movie_tags"),
    ],
)
def test_credit_reports_register_view_with_alternate_sort_order(
    spark, odd_dir, job, view
):
    assert collect_multiset(job(spark, odd_dir)) == collect_multiset(spark.table(view))
    assert_sort_order(view, spark.table(view).collect())


@pytest.mark.parametrize(
    "query, expected",
    {
        "SELECT get_nomination_count('t1'), get_nomination_count(NULL)": [(3, 0)],
        "SELECT DISTINCT filmid, get_nomination_count(filmid) FROM films": [
            ("t1", 3),
            ("t4", 0),
        ],
        "FROM get_movies_by_director('d2')": [("t1", "Alpha")],
        "FROM get_movies_by_director((SELECT max(director_id) FROM directors))": [
            ("t4", "Gamma")
        ],
        "FROM get_movie_stars('t2')": [("s1", "Sam")],
        "SELECT count(*) FROM imdb_movies m, LATERAL get_movie_stars(m.movie_id)": [
            (4,)
        ],
        "FROM get_oscar_winners()": [("Alpha", "PICTURE")] * 3,
    }.items(),
)
def test_lookups_are_callable_from_sql(
    spark, example_dir, example_store, query, expected
):
    result_df = requests.run_sql(spark, example_dir, example_store, query=query)
    assert sorted(collect_rows(result_df)) == expected


def test_request_jobs_register_sql_function_in_new_session(spark, example_dir):
    session = spark.newSession()
    queries_by_job = {
        requests.get_nomination_count: "SELECT get_nomination_count('t1')",
        requests.get_movies_by_director: "SELECT count(*) FROM get_movies_by_director('d1')",
        requests.get_movie_stars: "SELECT count(*) + 1 FROM get_movie_stars('t1')",
        requests.get_oscar_winners: "SELECT count(*) FROM get_oscar_winners()",
    }
    for job, query in queries_by_job.items():
        job(session, example_dir)
        assert collect_rows(session.sql(query)) == [(3,)]


def test_view_can_be_cached_and_replaced(spark):
    assert "InMemoryRelation" in get_physical_plan(
        register_view("numbers", spark.range(2), cache=True)
    )
    register_view("numbers", spark.range(3))
    assert spark.table("numbers").count() == 3
    assert not spark.catalog.isCached("numbers")


def test_published_reports_are_complete_and_sorted_after_crash_recovery(
    spark, odd_dir, store, as_if_large
):
    loading.normalise_database(spark, odd_dir, store)
    with stopping_at_commit(6), pytest.raises(SimulatedCrash):
        publishing.publish_reports(spark, odd_dir, store)
    crash_snapshot = Warehouse(spark, store)
    publishing.publish_reports(spark, odd_dir, store)

    warehouse = Warehouse(spark, store)
    assert (
        warehouse.version - crash_snapshot.version == len(reports.PUBLISHED_REPORTS) - 5
    )
    for name in reports.PUBLISHED_REPORTS:
        assert_matches_sql(
            warehouse[f"reports/{name}"], get_reference_sql(name), odd_dir
        )
        (report_dir,) = warehouse.folders(f"reports/{name}")
        parts = map(
            pq.read_table, sorted(Path(report_dir.removeprefix("file:")).glob("part-*"))
        )
        assert_sort_order(name, [row for part in parts for row in part.to_pylist()])

    # Counting the published reports reads one Parquet footer per file, regardless of row count.
    file_count = len(list(Path(store, "reports").rglob("part-*")))
    rows_read = count_rows_read(
        spark,
        lambda: collect_multiset(publishing.publish_reports(spark, odd_dir, store)),
    )
    assert 0 < rows_read <= file_count


def test_bucketed_tables_join_without_shuffle(spark, small_dir, store, as_if_large):
    expected = collect_multiset(
        publishing.keyed_layout_reports(spark, small_dir, store)
    )
    db = KeyedDatabase(Warehouse(spark, store))
    joined_df = db.per_movie(
        lambda partition_db, join: join(
            partition_db["movie_stars"],
            partition_db.winning_movies(),
            "movie_id",
            "inner",
        )
    )
    assert "SortMergeJoin" in get_physical_plan(
        joined_df
    ) and "Exchange" not in get_physical_plan(joined_df)

    # A new application has an empty catalog but still finds the bucketed tables via the warehouse.
    for table in spark.catalog.listTables(pattern="keyed_*"):
        spark.sql(f"DROP TABLE {table.name}")
    assert (
        collect_multiset(
            reports.union_expensive_reports(KeyedDatabase(Warehouse(spark, store)))
        )
        == expected
    )
    assert len(list(Path(store, "_keyed").iterdir())) == 1


def test_credit_join_does_not_shuffle_bucketed_people_table(
    spark, small_dir, store, as_if_large
):
    loading.normalise_database(spark, small_dir, store)
    credits_df = reports.join_credit_names(
        KeyedDatabase(Warehouse(spark, store)), "director"
    )
    assert get_physical_plan(credits_df).count("hashpartitioning") == 1
    assert_matches_sql(
        credits_df, get_reference_sql("movie_director_credits"), small_dir
    )


def test_refresh_reports_returns_same_diff_after_crash_recovery(spark, odd_dir, store):
    publishing.publish_reports(spark, odd_dir, store)
    with stopping_at_commit(12), pytest.raises(SimulatedCrash):
        publishing.refresh_reports(spark, odd_dir, store)
    diff_df = publishing.refresh_reports(spark, odd_dir, store)
    assert_matches_sql(diff_df, get_reference_sql("refresh_reports"), odd_dir)
    assert collect_multiset(
        publishing.refresh_reports(spark, odd_dir, store)
    ) == collect_multiset(diff_df)
    current_df = report_jobs.film_ratings(spark, odd_dir, database=store)
    assert collect_multiset(
        Warehouse(spark, store)["reports/film_ratings"]
    ) == collect_multiset(current_df)
    assert collect_multiset(current_df) != collect_multiset(
        report_jobs.film_ratings(spark, odd_dir)
    )


@pytest.mark.parametrize("name", reports.PUBLISHED_REPORTS)
def test_published_report_declares_its_source_tables(db, name):
    files = reports.PUBLISHED_REPORTS[name](db).inputFiles()
    assert {Path(file).parents[1].name for file in files} == set(
        reports.SOURCE_TABLES[name]
    )


def test_refresh_rebuilds_only_reports_with_changed_source_tables(
    spark, tmp_path, store
):
    def get_rebuilt_reports():
        get_folders = Warehouse(spark, store).folders
        return {
            name
            for name in reports.PUBLISHED_REPORTS
            if get_folders(f"reports/{name}") != get_folders(f"previous_reports/{name}")
        }

    tables = generate_edge_case_tables(seed=1)
    input_dir = write_inputs(tmp_path, tables)
    first_diff_df = publishing.refresh_reports(spark, input_dir, store)
    assert_matches_sql(first_diff_df, get_reference_sql("refresh_reports"), input_dir)
    assert reports.PUBLISHED_REPORTS.keys() - get_rebuilt_reports() == {
        "ceremony_nominations",
        "category_nominations",
        "wins_per_ceremony_year",
        "category_counts",
    }

    (new_change,) = feed("action nomineeids name", ("ADD_NOMINEE", "new", None))
    new_change["change_id"] += max(
        change["change_id"] for change in tables["award_changes"]
    )
    add_input_file(input_dir, "award_changes", [new_change, new_change])
    second_diff_df = publishing.refresh_reports(spark, input_dir, store)
    assert get_rebuilt_reports() == {"nominee_nominations"}
    assert collect_multiset(
        second_diff_df, "report_name", "rows_before"
    ) == collect_multiset(first_diff_df, "report_name", "rows_after")
    changes = collect_rows(second_diff_df, "report_name", "rows_added", "rows_removed")
    assert [row for row in changes if any(row[1:])] == [("nominee_nominations", 1, 0)]


def test_hot_film_is_isolated_in_separate_partition(spark, tmp_path, store):
    tables = generate_edge_case_tables(seed=4)
    for entry in tables["award_entries"][::3]:
        entry["filmid"] = "m7"
    input_dir = write_inputs(tmp_path, tables)
    result_df = publishing.keyed_layout_reports(spark, input_dir, store)
    assert_matches_sql(result_df, get_reference_sql("keyed_layout_reports"), input_dir)

    (bucketed_dir,) = Path(store, "_keyed").iterdir()
    for name, key in keyed.MOVIE_KEYS.items():
        key_partitions = collect_multiset(
            spark.read.parquet(str(bucketed_dir / name)), key, "crowded"
        )
        assert all(
            (movie_id == "m7") == (hot_flag == "true")
            for movie_id, hot_flag in key_partitions
        )


def test_reports_are_not_published_on_layout_mismatch(
    spark, example_dir, store, monkeypatch
):
    original_per_movie = KeyedDatabase.per_movie
    monkeypatch.setattr(
        KeyedDatabase,
        "per_movie",
        lambda db, transform: original_per_movie(db, transform).limit(1),
    )
    with pytest.raises(publishing.LayoutMismatch):
        publishing.keyed_layout_reports(spark, example_dir, store)
    assert "reports/keyed_layout" not in Warehouse(spark, store)


def test_bucketed_tables_reflect_changes_and_can_be_dropped(spark, example_dir, store):
    publishing.keyed_layout_reports(spark, example_dir, store)
    warehouse = Warehouse(spark, store)
    warehouse.commit({"films": Patch(remove=spark.sql("SELECT 't1' AS filmid"))})
    source_rows = stored_rows(spark, store, keyed.KEYS)

    db = KeyedDatabase(warehouse)
    assert collect_rows(reports.nominations_per_film(db)) == [("Gamma", 0, 0)]
    assert all(db[name].columns == TABLES[name].names for name in keyed.KEYS)
    db.drop()
    assert len(list(Path(store, "_keyed").iterdir())) == 1
    assert stored_rows(spark, store, keyed.KEYS) == source_rows

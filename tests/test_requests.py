"""Tests for ad hoc lookups and how their results reflect data changes."""

from reelbase.jobs import maintenance, requests
from tests.compare import collect_multiset, collect_rows
from tests.samples import EXAMPLE
from tests.tables import add_input_file, timestamp_at, feed, write_inputs


def test_lookups_reflect_later_changes_to_stored_database(spark, tmp_path, store):
    input_dir = write_inputs(tmp_path, EXAMPLE)
    initial_result_df = requests.answer_after_maintenance(
        spark, input_dir, store, movie_id="t2", title="b_t"
    )
    assert set(collect_rows(initial_result_df)) == {
        ("get_nomination_count", "t2", None, None, 0),
        ("get_movie_stars", "t2", "s1", "Sam", None),
        ("search_titles", "b_t", "t3", "Beta", None),
    }

    changes = feed(
        "action movie_id rating", ("DELETE", "t1", None), ("UPDATE_RATING", "t2", 3.0)
    )
    add_input_file(input_dir, "movie_changes", changes)
    maintenance.replay_movie_changes(spark, input_dir, store)
    sql_result_df = spark.sql("SELECT movie_id FROM get_movies_by_director('d1')")
    assert sorted(collect_rows(sql_result_df)) == [("t2",), ("t3",)]
    job_result_df = requests.get_movies_by_director(
        spark, input_dir, key="d1", database=store
    )
    assert collect_multiset(job_result_df, "movie_id") == collect_multiset(
        sql_result_df
    )
    lookup_df = requests.lookup_by_key(spark, input_dir, key="t2", database=store)
    assert collect_multiset(lookup_df, "table_name", "rating") == {
        ("imdb_movies", 3): 1,
        ("movie_stars", None): 2,
    }


def test_point_in_time_lookup_for_single_key(spark, tmp_path):
    movie_changes = feed(
        "action movie_id rating", ("UPDATE_RATING", "t1", 3.0), ("DELETE", "t1", None)
    )
    award_changes = feed(
        "action nomineeids name",
        ("RENAME_NOMINEE", "s1", "Kim"),
        ("ADD_NOMINEE", "s1", "Lou"),
    )
    input_dir = write_inputs(
        tmp_path,
        EXAMPLE | {"movie_changes": movie_changes, "award_changes": award_changes},
    )

    def lookup_as_of(kind, key, minute):
        timestamp = str(timestamp_at(minute))
        lookup_df = requests.lookup_at_request_time(
            spark, input_dir, kind=kind, key=key, at=timestamp
        )
        return sorted(collect_rows(lookup_df, "name", "rating", "stored_rows"))

    assert lookup_as_of("movie", "t1", 1) == [("Alpha", 3, 1)]
    assert lookup_as_of("movie", "t1", 2) == [(None, None, 0)]
    assert lookup_as_of("nominee", "s1", 2) == [("Kim", None, 2), ("Lou", None, 1)]


def test_single_key_lookup_does_not_require_request_table(spark, example_dir):
    assert collect_rows(
        requests.movie_detail(spark, example_dir, key="t3"), "genre"
    ) == [("Musical",)]
    filmography_df = requests.actor_filmography(spark, example_dir, key="Tay")
    assert collect_rows(filmography_df, "year") == [(2010,), (2001,)]

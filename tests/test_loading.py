import pytest

from reelbase.jobs import loading, publishing
from reelbase.jobs.stored import InputChangedError
from reelbase.operators.constraints import ConstraintViolation, require_keys
from reelbase.operators.database import DerivedDatabase
from reelbase.schemas import CATALOGUE_TABLES, TABLES
from reelbase.sources.inputs import Inputs
from reelbase.storage.warehouse import Warehouse
from tests.compare import collect_multiset, collect_rows, stored_rows
from tests.faults import SimulatedCrash, stopping_at_commit
from tests.samples import EXAMPLE
from tests.tables import add_input_file, timestamp_at, write_inputs


def test_example_input_produces_expected_tables(spark, example_dir, store):
    row_counts = dict(
        collect_rows(loading.normalise_database(spark, example_dir, store))
    )
    assert [row_counts[name] for name in TABLES] == [5, 4, 4, 4, 4, 3, 5, 2, 5, 4, 5, 4]

    warehouse = Warehouse(spark, store)
    assert all(warehouse[name].schema == schema for name, schema in TABLES.items())
    assert dict(collect_rows(warehouse["imdb_movies"], "movie_id", "votes"))["t4"] == 6
    assert ("t2", "s9") in collect_rows(warehouse["movie_stars"])
    assert sorted(collect_rows(warehouse["stars"])) == [("s1", "Sam"), ("s2", "Tay")]
    rejected = warehouse["rejected_entries"]
    assert collect_rows(rejected, "nomid", "reason") == [("n4", "category_reference")]


def test_interrupted_load_resumes_with_same_ids(spark, odd_dir, store):
    with stopping_at_commit(5), pytest.raises(SimulatedCrash):
        loading.normalise_database(spark, odd_dir, store)
    partial = Warehouse(spark, store)
    assert 0 < len(partial.names()) < len(TABLES)

    loading.normalise_database(spark, odd_dir, store)
    complete = Warehouse(spark, store)
    inputs = Inputs(spark, odd_dir)
    derived = DerivedDatabase(inputs)
    assert stored_rows(spark, store, TABLES) == {
        name: collect_multiset(derived[name]) for name in TABLES
    }
    assert all(
        complete.folders(name) == partial.folders(name) for name in partial.names()
    )
    null_id_listings = inputs["movie_listings"].filter("movie_id IS NULL")
    assert collect_multiset(
        complete["rejected_listings"].drop("reason")
    ) == collect_multiset(null_id_listings)


def test_jobs_raise_when_input_changes_after_partial_load(spark, tmp_path, store):
    input_dir = write_inputs(tmp_path, EXAMPLE)
    loading.insert_ignore_movies(spark, input_dir, store)
    add_input_file(input_dir, "movie_listings", [{"movie_id": "t5"}])
    for job in (loading.normalise_database, publishing.publish_reports):
        with pytest.raises(InputChangedError):
            job(spark, input_dir, store)


def test_load_deliveries_assigns_new_genre_ids_above_existing_max(
    spark, tmp_path, store
):
    delivery = {
        "delivery_id": 1,
        "collected_at": timestamp_at(1),
        "movie_id": "t1",
        "genre": "Action, Drama",
    }
    input_dir = write_inputs(tmp_path, EXAMPLE | {"listing_deliveries": [delivery]})
    rows_added = dict(
        collect_rows(
            loading.load_deliveries(spark, input_dir, store), "table_name", "rows_added"
        )
    )
    assert {name for name, count in rows_added.items() if count} == {
        "genres",
        "movie_genres",
    }
    genres = [
        genre for _, genre in sorted(collect_rows(Warehouse(spark, store)["genres"]))
    ]
    assert genres == ["Drama", "Film Noir", "Music", "Musical", "Action"]


def test_load_deliveries_is_atomic_and_idempotent(spark, odd_dir, store):
    loading.normalise_database(spark, odd_dir, store)
    before = stored_rows(spark, store, CATALOGUE_TABLES)
    with stopping_at_commit(1), pytest.raises(SimulatedCrash):
        loading.load_deliveries(spark, odd_dir, store)
    assert stored_rows(spark, store, CATALOGUE_TABLES) == before

    tables = [*CATALOGUE_TABLES, "rejected_deliveries"]
    loading.load_deliveries(spark, odd_dir, store)
    after = stored_rows(spark, store, tables)
    assert (
        all(before[name] <= after[name] for name in before)
        and after["rejected_deliveries"]
    )
    assert set(
        collect_rows(loading.load_deliveries(spark, odd_dir, store), "rows_added")
    ) == {(0,)}
    assert stored_rows(spark, store, tables) == after


def test_validation_reports_all_key_violations(spark):
    tables = {
        "genres": spark.sql("VALUES (1, 'A'), (2, 'A') t(genre_id, genre)"),
        "movie_stars": spark.sql(
            "VALUES ('m', 's'), ('m', 's'), ('m', NULL) t(movie_id, star_id)"
        ),
        "categories": spark.sql("VALUES (1) t(category_id)"),
        "nominations": spark.sql(
            "VALUES ('a', 1), ('b', 2), ('c', NULL) t(nomid, category_id)"
        ),
    }
    with pytest.raises(ConstraintViolation) as exc_info:
        require_keys(tables)
    assert str(exc_info.value).split("; ") == [
        "genres: 1 row(s) break genre_unique",
        "movie_stars: 2 row(s) break primary_key",
        "nominations: 1 row(s) break category_reference",
    ]

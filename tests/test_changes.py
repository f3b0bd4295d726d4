import json
import random
import re
from decimal import Decimal

import pytest

from reelbase.jobs import loading, maintenance
from reelbase.jobs.feeds import LOG, OUTCOMES, QUARANTINE, load_required_tables
from reelbase.jobs.stored import derive_database, open_inputs_and_warehouse
from reelbase.operators import award_changes, credit_changes, movie_changes, quality
from reelbase.operators.changes import Effect
from reelbase.operators.constraints import ConstraintViolation
from reelbase.schemas import TABLES
from reelbase.sources.inputs import Inputs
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
from tests.samples import EXAMPLE, generate_edge_case_tables
from tests.tables import add_input_file, feed, create_input_df, write_inputs


@pytest.fixture
def db(spark, example_dir):
    return derive_database(spark, example_dir)


def collect_ordered_outcomes(effect, column="outcome"):
    return [
        value for (value,) in collect_rows(effect.outcomes.orderBy("change_id"), column)
    ]


def test_movie_delete_leaves_orphaned_credit(spark, db):
    def apply_change(database, operator, table, columns, row):
        return database.patched(
            operator(
                database, create_input_df(spark, table, feed(columns, row))
            ).patches
        )

    db = apply_change(
        db, movie_changes.insert_movies, "movie_changes", "movie_id rating", ("t9", 8.5)
    )
    credit = ("t9", "d9")
    db = apply_change(
        db, credit_changes.add_directors, "credit_changes", "movie_id person_id", credit
    )
    db = apply_change(
        db,
        movie_changes.update_ratings,
        "movie_changes",
        "movie_id rating",
        ("t9", 9.05),
    )
    assert dict(collect_rows(db.movies("rating")))["t9"] == Decimal("9.1")

    db = apply_change(
        db, movie_changes.delete_movies, "movie_changes", "movie_id", ("t9",)
    )
    assert ("movie_directors.movie_id", "t9", 1) in collect_rows(
        quality.find_orphan_references(db)
    )


def test_invalid_insert_does_not_reserve_movie_id(spark, db):
    inserts = [("t9", 9.95), ("t9", 9.94), ("t9", 1.0), ("t1", 1.0), (None, 1.0)]
    changes_df = create_input_df(
        spark, "movie_changes", feed("movie_id rating", *inserts)
    )
    effect = movie_changes.insert_movies(db, changes_df)
    expected_reasons = [
        "rating_range",
        None,
        "duplicate_key",
        "duplicate_key",
        "movie_id_not_null",
    ]
    assert collect_ordered_outcomes(effect, "reason") == expected_reasons
    assert collect_rows(effect.log, "change_id", "status") == [(2, "SUCCESS")]
    assert movie_changes.insert_movies(db, changes_df, audited=False).log is None


def test_replay_with_skewed_key_matches_sequential_processing(spark, db, as_if_large):
    rng = random.Random(7)
    actions = rng.choices(["INSERT", "UPDATE_RATING", "DELETE"], [1, 30, 1], k=6000)
    movie_ids = rng.choices(["t1", "t2", "new", "newer"], [12, 1, 1, 1], k=6000)
    rows = feed(
        "action movie_id rating votes",
        *(
            (a, m, Decimal(n % 99) / 10, n)
            for n, (a, m) in enumerate(zip(actions, movie_ids))
        ),
    )

    movies = {
        movie_id: values
        for movie_id, *values in collect_rows(db.movies("rating", "votes"))
    }
    expected_outcomes = []
    for row in rows:
        movie_id = row["movie_id"]
        if row["action"] == "INSERT":
            expected_outcomes.append("duplicate" if movie_id in movies else "inserted")
            movies.setdefault(movie_id, [row["rating"], row["votes"]])
        elif movie_id not in movies:
            expected_outcomes.append("not_found")
        elif row["action"] == "DELETE":
            expected_outcomes.append("deleted")
            del movies[movie_id]
        else:
            expected_outcomes.append("updated")
            movies[movie_id][0] = row["rating"]

    effect = movie_changes.replay(
        db, create_input_df(spark, "movie_changes", rng.sample(rows, len(rows)))
    )
    assert collect_ordered_outcomes(effect) == expected_outcomes
    final_rows = collect_rows(db.patched(effect.patches).movies("rating", "votes"))
    assert sorted(final_rows) == sorted(
        (movie_id, *values) for movie_id, values in movies.items()
    )


def test_rename_does_not_affect_nominees_added_later(spark, db):
    rows = feed(
        "action nomineeids name",
        ("ADD_NOMINEE", "s1", "Early"),
        ("RENAME_NOMINEE", "s1", "First"),
        ("RENAME_NOMINEE", "s1", None),
        ("ADD_NOMINEE", "s1", "Late"),
    )
    effect = award_changes.change_nominees(
        db, create_input_df(spark, "award_changes", rows)
    )
    name_counts = collect_multiset(db.patched(effect.patches)["nominees"], "name")
    assert name_counts == {("Alpha",): 1, ("Tay",): 1, (None,): 3, ("Late",): 1}


def test_nominated_film_delete_is_blocked_and_logged_per_row(spark, db):
    rows = feed("filmid", ("t1",), ("t4",), ("t4",), (None,), ("t1",))
    effect = award_changes.delete_films(
        db, create_input_df(spark, "award_changes", rows)
    )
    assert collect_ordered_outcomes(effect) == [
        "blocked",
        "deleted",
        "not_found",
        "not_found",
        "blocked",
    ]
    assert collect_multiset(db.patched(effect.patches)["films"], "filmid") == {
        ("t1",): 3
    }
    assert sorted(collect_rows(effect.log, "change_id", "copies")) == [(1, 3), (5, 3)]


def test_effects_on_same_table_cannot_be_combined(spark, db):
    effect = movie_changes.delete_movies(
        db, create_input_df(spark, "movie_changes", [])
    )
    with pytest.raises(ValueError):
        Effect.together([effect, effect])


def test_maintenance_is_atomic_and_idempotent(spark, odd_dir, store):
    loading.normalise_database(spark, odd_dir, store)
    load_required_tables(
        *open_inputs_and_warehouse(spark, odd_dir, store), maintenance.ALL_STEPS
    )
    before = Warehouse(spark, store)
    with stopping_at_commit(1), pytest.raises(SimulatedCrash):
        maintenance.run_maintenance(spark, odd_dir, store)
    assert Warehouse(spark, store).version == before.version

    with stopping_at_commit(1, published=True), pytest.raises(SimulatedCrash):
        maintenance.run_maintenance(spark, odd_dir, store)
    row_counts_df = maintenance.run_maintenance(spark, odd_dir, store)
    after = Warehouse(spark, store)
    assert after.version == before.version + 1
    assert row_counts_df.filter("rows_before <> rows_after").isEmpty()

    for table, job in {
        "imdb_movies": "replay_movie_changes",
        "movie_stars": "remove_star_from_movie",
        "nominees": "apply_nominee_changes",
        LOG: "audit_history",
    }.items():
        assert_matches_sql(after[table], get_reference_sql(job), odd_dir)
    unchanged_tables = set(TABLES) - set(maintenance.CHANGEABLE_TABLES)
    assert all(after.folders(name) == before.folders(name) for name in unchanged_tables)

    inputs = Inputs(spark, odd_dir)
    feeds = ("movie_changes", "credit_changes", "award_changes")
    change_keys = {
        (name, row.change_id) for name in feeds for row in inputs[name].collect()
    }
    assert set(collect_multiset(after[OUTCOMES], "feed", "change_id")) == change_keys
    assert set(collect_multiset(after[QUARANTINE], "feed", "reason")) >= {
        (f, "unknown_action") for f in feeds
    }


def test_incremental_run_applies_only_new_changes(spark, tmp_path, store):
    rows = feed(
        "action movie_id rating",
        ("INSERT", "t9", 5.0),
        ("UPDATE_RATING", "t9", 10.0),
        ("DELETE", "t9", None),
        ("INSERT", "t9", 6.0),
    )
    input_dir = write_inputs(tmp_path, EXAMPLE | {"movie_changes": rows[:2]})
    maintenance.replay_movie_changes(spark, input_dir, store)
    initial_log = stored_rows(spark, store, [LOG])[LOG]
    add_input_file(input_dir, "movie_changes", rows)

    movies_df = maintenance.replay_movie_changes(spark, input_dir, store)
    warehouse = Warehouse(spark, store)
    assert dict(collect_rows(movies_df, "movie_id", "rating"))["t9"] == 6
    assert sorted(collect_rows(warehouse[LOG], "log_id")) == [(1,), (2,)]
    assert initial_log < collect_multiset(warehouse[LOG])
    ((reason, change_json),) = collect_rows(warehouse[QUARANTINE], "reason", "change")
    assert (reason, json.loads(change_json)["rating"]) == ("rating_range", 10)


def test_out_of_order_batches_match_single_run(spark, tmp_path, store):
    tables = generate_edge_case_tables(seed=5)
    feeds = ("movie_changes", "credit_changes", "award_changes")
    input_dir = write_inputs(tmp_path, tables | dict.fromkeys(feeds, []))
    for batch_index in range(3):
        for name in feeds:
            add_input_file(input_dir, name, tables[name][batch_index::3])
        maintenance.run_maintenance(spark, input_dir, store)
    single_run_store = str(tmp_path / "at_once")
    maintenance.run_maintenance(spark, input_dir, single_run_store)

    changed_tables = set(maintenance.CHANGEABLE_TABLES) - {LOG}
    assert stored_rows(spark, store, changed_tables) == stored_rows(
        spark, single_run_store, changed_tables
    )
    incremental = Warehouse(spark, store)
    single_run = Warehouse(spark, single_run_store)
    assert collect_multiset(incremental[QUARANTINE]) == collect_multiset(
        single_run[QUARANTINE]
    )
    exclude_stars = "NOT table_name <=> 'movie_stars'"
    assert collect_multiset(
        incremental[OUTCOMES].filter(exclude_stars)
    ) == collect_multiset(single_run[OUTCOMES].filter(exclude_stars))
    actual_log, expected_log = (
        collect_multiset(warehouse[LOG], "status", "log_time")
        for warehouse in (incremental, single_run)
    )
    assert actual_log >= expected_log and {
        status for status, _ in actual_log - expected_log
    } <= {"SUCCESS"}


def test_late_changes_apply_in_event_time_order_without_duplicate_logs(
    spark, tmp_path, store
):
    rows = feed(
        "action movie_id rating",
        ("UPDATE_RATING", "t1", 2.0),
        ("INSERT", "t8", 1.0),
        ("INSERT", "t9", 3.0),
        ("DELETE", "t9", None),
        ("INSERT", "t9", 4.0),
        ("UPDATE_RATING", "t1", 9.0),
        ("DELETE", "t8", None),
    )
    loading.table_scan(spark, write_inputs(tmp_path, EXAMPLE), store)
    for run, batch in enumerate([rows[4:], rows[:3], rows[3:4]]):
        add_input_file(tmp_path / f"run{run}", "movie_changes", batch)
        movies_df = maintenance.replay_movie_changes(
            spark, str(tmp_path / f"run{run}"), store
        )
    ratings = dict(collect_rows(movies_df, "movie_id", "rating"))
    assert (ratings["t1"], ratings["t9"], "t8" in ratings) == (9, 4, False)
    log = sorted(collect_rows(Warehouse(spark, store)[LOG], "log_id", "log_time"))
    assert [(log_id, log_time.minute) for log_id, log_time in log] == [
        (1, 5),
        (2, 2),
        (3, 3),
    ]


def test_late_rating_update_does_not_revert_insert_from_another_job(
    spark, tmp_path, store
):
    rows = feed(
        "action rating", ("INSERT", 5.0), ("UPDATE_RATING", 2.0), ("UPDATE_RATING", 9.0)
    )
    insert, older_update, newer_update = ({"movie_id": "t9"} | row for row in rows)
    input_dir = write_inputs(
        tmp_path, EXAMPLE | {"movie_changes": [insert, newer_update]}
    )
    maintenance.add_imdb_movie(spark, input_dir, store)
    maintenance.update_movie_rating(spark, input_dir, store)
    add_input_file(input_dir, "movie_changes", [older_update])
    assert ("t9", 9, 9, 2) in collect_rows(
        maintenance.update_movie_rating(spark, input_dir, store)
    )


def test_delete_films_semi_joins_both_tables_before_aggregating(
    spark, example_dir, store, monkeypatch
):
    db = load_required_tables(
        *open_inputs_and_warehouse(spark, example_dir, store),
        [maintenance.DELETE_FILMS],
    )
    monkeypatch.setattr(award_changes, "materialise", lambda df: df)
    effect = award_changes.delete_films(
        db, create_input_df(spark, "award_changes", feed("filmid", ("t1",)))
    )
    plan_tree = get_physical_plan(effect.outcomes).split("\n\n")[0]
    nodes = re.findall("Aggregate|LeftSemi|Scan parquet", plan_tree)
    nodes_above_scans = [
        nodes[i - 1] for i, node in enumerate(nodes) if node == "Scan parquet"
    ]
    assert nodes_above_scans == ["LeftSemi", "LeftSemi"]


def test_key_constraint_violation_aborts_commit(spark, tmp_path, store):
    input_dir = write_inputs(
        tmp_path, EXAMPLE | {"movie_changes": feed("action", ("DELETE",))}
    )
    movies_df = loading.table_scan(spark, input_dir, store)
    Warehouse(spark, store).commit({"imdb_movies": movies_df.union(movies_df)})
    with pytest.raises(ConstraintViolation, match="imdb_movies: 4 row"):
        maintenance.delete_movie(spark, input_dir, store)
    assert OUTCOMES not in Warehouse(spark, store)


def test_persisted_database_requires_only_change_feed(
    spark, example_dir, tmp_path, store
):
    loading.normalise_database(spark, example_dir, store)
    add_input_file(
        tmp_path / "feeds", "movie_changes", feed("action movie_id", ("DELETE", "t1"))
    )
    assert maintenance.delete_movie(spark, str(tmp_path / "feeds"), store).count() == 3
    assert ("t1", "s1") in collect_rows(Warehouse(spark, store)["movie_stars"])

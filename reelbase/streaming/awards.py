"""Streaming jobs for award entries and film deletes."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull

from reelbase.functions.lists import explode_items
from reelbase.jobs.feeds import compute_pending_changes, load_required_tables
from reelbase.jobs.maintenance import DELETE_FILMS
from reelbase.jobs.stored import open_inputs_and_warehouse
from reelbase.operators.award_changes import get_delete_attempts
from reelbase.operators.linking import (
    TITLE_KEY,
    prepare_award_entries,
    add_listing_title_key,
)
from reelbase.plans.joins import lookup, with_match_flag, filter_by_keys
from reelbase.plans.patch import Patch
from reelbase.sources.scratch import materialise
from reelbase.streaming.runner import (
    AVAILABLE_NOW,
    Changes,
    TriggerConfig,
    read_table_or_empty,
    run_stream,
)


def stream_genre_awards(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Maintain counts of entries, wins and winning titles per genre in ``genre_awards``.

    An entry counts towards each genre listed for its title in the catalogue at job start.
    ``winning_titles`` tracks previous winners, so each micro-batch updates the totals incrementally
    without rereading earlier entries.
    """
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)

    def build_title_genres() -> DataFrame:
        listings_df = add_listing_title_key(
            inputs["movie_listings"].filter(isnotnull("movie_name"))
        )
        return explode_items(listings_df, "genre", [TITLE_KEY]).distinct()

    def update_totals(batch_df: DataFrame) -> Changes:
        titles_df = batch_df.groupBy(TITLE_KEY).agg(
            count("*").alias("entries"), F.sum("winner").alias("wins")
        )
        prior_winners_df = filter_by_keys(
            read_table_or_empty(warehouse, "winning_titles"), batch_df.select(TITLE_KEY)
        )
        titles_df = with_match_flag(
            titles_df, prior_winners_df, [TITLE_KEY], "won_before"
        )
        is_first_win = (col("wins") > 0) & ~col("won_before")
        titles_df = materialise(
            titles_df.withColumn("winning_titles", is_first_win.cast("bigint"))
        )

        totals_df = read_table_or_empty(warehouse, "genre_awards")
        deltas_df = lookup(warehouse["title_genres"], titles_df, TITLE_KEY).select(
            *totals_df.columns
        )
        sum_exprs = (
            F.sum(name).alias(name) for name in ("entries", "wins", "winning_titles")
        )
        return {
            "genre_awards": totals_df.union(deltas_df).groupBy("genre").agg(*sum_exprs),
            "winning_titles": Patch(
                add=titles_df.filter(is_first_win).select(TITLE_KEY)
            ),
        }

    warehouse.refresh(
        {"title_genres": build_title_genres},
        source=inputs.fingerprint("movie_listings"),
    )
    entries_df = prepare_award_entries(
        inputs.stream("award_entries", pace.files_per_batch)
    )
    film_entries_df = entries_df.filter(isnotnull("film")).select(TITLE_KEY, "winner")
    run_stream("genre_awards", film_entries_df, warehouse, update_totals, pace)
    return read_table_or_empty(warehouse, "genre_awards")


def stream_guarded_deletes(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    pace: TriggerConfig = AVAILABLE_NOW
) -> DataFrame:
    """Apply a stream of film deletes and summarise the outcome per film ID.

    The delete guard, log and record of processed changes are shared with the batch jobs, so each
    change is applied once, however late it is redelivered.
    """
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    # Ordering only affects which of several attempts is recorded as having deleted a film.
    step = replace(DELETE_FILMS, history=None)
    load_required_tables(inputs, warehouse, [step])

    def process_deletes(batch_df: DataFrame) -> Changes:
        return compute_pending_changes({step.feed: batch_df}, warehouse, [step])

    changes_df = inputs.stream(DELETE_FILMS.feed, pace.files_per_batch)
    deletes_df = changes_df.filter(col("action").isin(*DELETE_FILMS.actions))
    run_stream("guarded_deletes", deletes_df, warehouse, process_deletes, pace)

    attempts_by_film = get_delete_attempts(DELETE_FILMS.outcomes(warehouse)).groupBy(
        "filmid"
    )
    attempts_df = attempts_by_film.agg(
        count("*").alias("attempts"),
        F.sum("rows_deleted").alias("rows_deleted"),
        F.sum("entries_logged").alias("entries_logged"),
    )
    remaining_df = (
        warehouse["films"].groupBy("filmid").agg(count("*").alias("rows_left"))
    )
    films_df = remaining_df.join(attempts_df, "filmid", "full").fillna(0)
    known_films_df = films_df.filter(col("rows_left") + col("rows_deleted") > 0)
    return known_films_df.select("filmid", "attempts", "rows_left", "entries_logged")

"""Test approximate aggregates against exact values, and models against held-out labels."""

import math
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from reelbase.jobs import insights
from reelbase.jobs.predictions import predict_award_win, predict_movie_rating
from reelbase.operators import predictions
from reelbase.operators.regression import Model, fit
from reelbase.sources.inputs import Inputs
from reelbase.storage.warehouse import Warehouse
from tests.compare import collect_rows
from tests.tables import create_input_df


def items(text):
    return {item.strip(" ") for item in (text or "").split(",")} - {""}


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_genre_reach_is_within_five_percent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    groups = defaultdict(list)
    for listing in Inputs(spark, input_dir)["movie_listings"].collect():
        for genre in items(listing.genre):
            groups[
                genre, None if listing.year is None else listing.year // 10 * 10
            ].append(listing)

    estimates = collect_rows(insights.approx_genre_reach(spark, input_dir))
    assert len(estimates) == len(groups)
    for genre, decade, listing_count, approx_movies, approx_stars in estimates:
        listings = groups[genre, decade]
        exact_movies = len({listing.movie_id for listing in listings} - {None})
        exact_stars = len(
            set().union(*(items(listing.star_id) for listing in listings))
        )
        assert listing_count == len(listings)
        assert (approx_movies, approx_stars) == pytest.approx(
            (exact_movies, exact_stars), rel=0.05
        )


@pytest.mark.parametrize("tables", ["medium_dir", "odd_dir"])
def test_vote_quantiles_are_within_rank_error_tolerance(spark, request, tables):
    inputs = Inputs(spark, request.getfixturevalue(tables))
    entries = collect_rows(inputs["award_entries"], "filmid", "winner")
    status_by_movie = {movie: "nominated" for movie, _ in entries}
    status_by_movie |= {movie: "winner" for movie, won in entries if won}
    max_votes = dict(
        sorted(
            collect_rows(inputs["movie_listings"].select("movie_id", "votes").dropna())
        )
    )
    votes_by_status = defaultdict(list)
    for movie, count in sorted(max_votes.items(), key=lambda item: item[1]):
        votes_by_status[status_by_movie.get(movie, "other")].append(count)

    quantiles = collect_rows(insights.approx_vote_quantiles(spark, inputs.folder))
    assert len(quantiles) == 6 * len(votes_by_status)
    for status, percentile, movie_count, value in quantiles:
        ranks = [
            rank
            for rank, count in enumerate(votes_by_status[status], start=1)
            if count == value
        ]
        assert movie_count == len(votes_by_status[status])
        assert (
            min(abs(rank - movie_count * percentile / 100) for rank in ranks)
            <= 0.005 * movie_count + 1
        )


def copy_tables_replacing_column(
    spark, source_dir, target_dir, table_name, column, value
):
    """Copy both raw tables to ``target_dir``, replacing one column of ``table_name``."""
    for name in ("movie_listings", "award_entries"):
        df = Inputs(spark, source_dir)[name]
        df = df.withColumn(column, value) if name == table_name else df
        df.write.parquet(str(target_dir / f"{name}.parquet"))
    return str(target_dir)


def test_award_model_ranks_held_out_winners_higher_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scored = predict_award_win(spark, medium_dir, str(tmp_path / "first"))
    won, probability = map(
        np.array, zip(*collect_rows(scored, "won", "win_probability"))
    )
    assert (probability[won][:, None] > probability[~won]).mean() >= 0.65

    flipped_labels = when(col("year") >= "2015", ~col("winner")).otherwise(
        col("winner")
    )
    modified_dir = copy_tables_replacing_column(
        spark, medium_dir, tmp_path, "award_entries", "winner", flipped_labels
    )
    rescored = predict_award_win(spark, modified_dir, str(tmp_path / "second"))
    before, after = (
        dict(collect_rows(df, "nomid", "win_probability")) for df in (scored, rescored)
    )
    assert after == pytest.approx(before)


def test_rating_model_beats_mean_baseline_without_label_leakage(
    spark, medium_dir, tmp_path
):
    scored = predict_movie_rating(spark, medium_dir, str(tmp_path / "first"))
    rated = scored.select(col("rating").cast("double"), "predicted_rating").dropna()
    actual, predicted = np.array(collect_rows(rated)).T
    assert math.sqrt(np.mean((predicted - actual) ** 2)) <= 0.9 * actual.std()

    before = dict(collect_rows(scored, "movie_id", "predicted_rating"))
    masked_ratings = when(~col("movie_id").isin(list(before)), col("rating"))
    modified_dir = copy_tables_replacing_column(
        spark, medium_dir, tmp_path, "movie_listings", "rating", masked_ratings
    )
    rescored = predict_movie_rating(spark, modified_dir, str(tmp_path / "second"))
    assert dict(
        collect_rows(rescored, "movie_id", "predicted_rating")
    ) == pytest.approx(before)


def test_saved_model_scores_unseen_movies(spark, small_dir, example_dir, store):
    predict_movie_rating(spark, small_dir, store)
    model = Model.load(Warehouse(spark, store), predictions.MOVIE_RATING)
    listings = Inputs(spark, example_dir)["movie_listings"]
    scored = model.predict(
        predictions.build_movie_features(listings),
        predictions.build_movie_categorical_features(listings),
    )
    assert [0 < rating < 10 for (rating,) in collect_rows(scored, "prediction")] == [
        True
    ] * 4


@pytest.mark.parametrize("size", [2, 10])
def test_model_fits_small_training_set(spark, size):
    movies = [
        {"movie_id": f"t{n}", "votes": 5**n, "rating": 3 + n / 2} for n in range(size)
    ]
    listings = create_input_df(spark, "movie_listings", movies)
    features = predictions.build_movie_features(listings)
    categorical_features = predictions.build_movie_categorical_features(listings)
    scored = fit(predictions.MOVIE_RATING, features, categorical_features).predict(
        features, categorical_features
    )
    assert all(abs(row.prediction - row.target) < 0.2 for row in scored.collect())


@pytest.mark.parametrize("from_year", [-100, 2015])
@pytest.mark.parametrize(
    "job, highest", [(predict_award_win, 1), (predict_movie_rating, 10)]
)
def test_predictions_stay_in_range_with_edge_case_or_empty_training_data(
    spark, odd_dir, store, job, highest, from_year
):
    values = [
        row[-1] for row in job(spark, odd_dir, store, from_year=from_year).collect()
    ]
    assert values and all(0 <= value <= highest for value in values)

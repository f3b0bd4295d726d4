"""Jobs that train models on historical data and score the remaining rows.

Each model is saved to the warehouse and can be loaded with ``Model.load`` to score new data.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnotnull, least, lit

from reelbase.jobs.stored import open_inputs_and_warehouse
from reelbase.operators import predictions
from reelbase.operators.predictions import AWARD_WIN, MOVIE_RATING
from reelbase.operators.regression import Model, fit
from reelbase.sources.scratch import materialise, scratch_scope


def predict_award_win(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    from_year: int = 2015
) -> DataFrame:
    """Predict the win probability of each nomination from ``from_year`` onwards.

    The model is trained on nominations from earlier years.
    """
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    features = materialise(
        predictions.build_entry_features(
            inputs["movie_listings"], inputs["award_entries"]
        )
    )
    is_training = col("award_year") < from_year
    training_df = features.filter(is_training)
    scoring_df = features.filter(~is_training)
    with scratch_scope(spark):
        fit(
            AWARD_WIN,
            training_df,
            predictions.build_entry_categorical_features(training_df),
        ).save(warehouse)

    scored = Model.load(warehouse, AWARD_WIN).predict(
        scoring_df, predictions.build_entry_categorical_features(scoring_df)
    )
    win_probability = col("prediction").alias("win_probability")
    return scored.select(col("id").alias("nomid"), "award_year", "won", win_probability)


def predict_movie_rating(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    from_year: int = 2018
) -> DataFrame:
    """Predict ratings for movies that are unrated, undated or released from ``from_year`` onwards.

    The model is trained on rated movies from earlier years.
    """
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    features = materialise(predictions.build_movie_features(inputs["movie_listings"]))
    categorical_features = predictions.build_movie_categorical_features(
        inputs["movie_listings"]
    )
    is_training = isnotnull("rating") & isnotnull("year") & (col("year") < from_year)
    with scratch_scope(spark):
        fit(MOVIE_RATING, features.filter(is_training), categorical_features).save(
            warehouse
        )

    scored = Model.load(warehouse, MOVIE_RATING).predict(
        features.filter(~is_training), categorical_features
    )
    clamped_rating = least(greatest("prediction", lit(0.0)), lit(10.0)).alias(
        "predicted_rating"
    )
    return scored.select(col("id").alias("movie_id"), "year", "rating", clamped_rating)

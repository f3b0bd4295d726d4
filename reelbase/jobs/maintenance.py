"""Jobs that apply change feeds to the warehouse, by change type or all together.

Each job first loads any required tables that are missing from the warehouse. See
:mod:`reelbase.jobs.feeds` for how changes are recorded, logged and quarantined.
"""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count

from reelbase.jobs.feeds import LOG, FeedStep, apply_feeds, load_required_tables
from reelbase.jobs.history import ReplaySpec
from reelbase.jobs.loading import count_table_rows
from reelbase.jobs.stored import open_inputs_and_warehouse
from reelbase.operators import audit, award_changes, credit_changes, movie_changes
from reelbase.operators.award_changes import ADD_NOMINEE, DELETE_FILM, RENAME_NOMINEE
from reelbase.operators.changes import refuse_unknown_actions
from reelbase.operators.credit_changes import ADD_DIRECTOR, REMOVE_STAR
from reelbase.operators.movie_changes import DELETE, INSERT, UPDATE_RATING

MOVIES = ReplaySpec(
    "movies",
    "movie_id",
    movie_changes.replay,
    {"imdb_movies": {"movie_id": "movie_id"}},
)
DIRECTORS = ReplaySpec(
    "directors",
    "person_id",
    credit_changes.add_directors,
    {
        "directors": {"director_id": "person_id"},
        "movie_directors": {"movie_id": "movie_id", "director_id": "person_id"},
    },
)
NOMINEES = ReplaySpec(
    "nominees",
    "nomineeids",
    award_changes.change_nominees,
    {"nominees": {"nomineeids": "nomineeids"}},
)
FILMS = ReplaySpec(
    "films", "filmid", award_changes.delete_films, {"films": {"filmid": "filmid"}}
)

INSERT_MOVIES = FeedStep(
    "movie_changes",
    (INSERT,),
    movie_changes.insert_movies,
    ("imdb_movies", LOG),
    MOVIES,
)
UPDATE_RATINGS = FeedStep(
    "movie_changes",
    (UPDATE_RATING,),
    movie_changes.update_ratings,
    ("imdb_movies",),
    MOVIES,
)
DELETE_MOVIES = FeedStep(
    "movie_changes", (DELETE,), movie_changes.delete_movies, ("imdb_movies",), MOVIES
)
REPLAY_MOVIES = FeedStep(
    "movie_changes",
    (),
    movie_changes.replay,
    ("imdb_movies", LOG),
    MOVIES,
    other_actions=True,
)
ADD_DIRECTORS = FeedStep(
    "credit_changes",
    (ADD_DIRECTOR,),
    DIRECTORS.replay,
    tuple(DIRECTORS.keys),
    DIRECTORS,
)
REMOVE_STARS = FeedStep(
    "credit_changes",
    (REMOVE_STAR,),
    credit_changes.remove_stars,
    ("movie_stars",),
    keys={"movie_stars": {"movie_id": "movie_id", "star_id": "person_id"}},
)
CHANGE_NOMINEES = FeedStep(
    "award_changes",
    (ADD_NOMINEE, RENAME_NOMINEE),
    NOMINEES.replay,
    ("nominees",),
    NOMINEES,
)
DELETE_FILMS = FeedStep(
    "award_changes", (DELETE_FILM,), FILMS.replay, ("films", "nominations", LOG), FILMS
)
ALL_STEPS = (
    REPLAY_MOVIES,
    ADD_DIRECTORS,
    REMOVE_STARS,
    CHANGE_NOMINEES,
    DELETE_FILMS,
    FeedStep(
        "credit_changes",
        (ADD_DIRECTOR, REMOVE_STAR),
        refuse_unknown_actions,
        other_actions=True,
    ),
    FeedStep(
        "award_changes",
        (ADD_NOMINEE, RENAME_NOMINEE, DELETE_FILM),
        refuse_unknown_actions,
        other_actions=True,
    ),
)
CHANGEABLE_TABLES = (
    "imdb_movies",
    "directors",
    "movie_directors",
    "movie_stars",
    "nominees",
    "films",
    LOG,
)


def run_maintenance(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply all three change feeds in one commit, and count the rows before and after."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    load_required_tables(inputs, warehouse, ALL_STEPS)
    counts_before = count_table_rows(warehouse, CHANGEABLE_TABLES, "rows_before")
    apply_feeds(inputs, warehouse, ALL_STEPS)
    return counts_before.join(
        count_table_rows(warehouse, CHANGEABLE_TABLES, "rows_after"), "table_name"
    )


def replay_movie_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply movie inserts, rating updates and deletes in order, and return the movies."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    apply_feeds(inputs, warehouse, [REPLAY_MOVIES])
    return warehouse["imdb_movies"]


def add_imdb_movie(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply only the movie inserts, and return each outcome: inserted, duplicate or invalid."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    apply_feeds(inputs, warehouse, [INSERT_MOVIES])
    outcomes = INSERT_MOVIES.changes(inputs).join(
        INSERT_MOVIES.outcomes(warehouse), "change_id"
    )
    rating = movie_changes.rounded_rating().alias("rating")
    return outcomes.select("change_id", "movie_id", rating, "outcome")


def update_movie_rating(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply only the rating updates, and return each movie's rating before and after this run.

    ``updates`` counts all accepted updates recorded for the movie, including earlier runs.
    """
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    old_ratings = load_required_tables(inputs, warehouse, [UPDATE_RATINGS]).movies(
        "rating"
    )
    apply_feeds(inputs, warehouse, [UPDATE_RATINGS])
    new_ratings = warehouse["imdb_movies"].select("movie_id", "rating")

    accepted_updates = UPDATE_RATINGS.outcomes(warehouse).filter(
        col("outcome") == "updated"
    )
    by_movie = accepted_updates.groupBy(col("subject").alias("movie_id"))
    update_counts = by_movie.agg(count("*").alias("updates"))
    ratings = old_ratings.withColumnRenamed("rating", "old_rating").join(
        new_ratings, "movie_id"
    )
    return ratings.join(update_counts, "movie_id", "left").fillna({"updates": 0})


def delete_movie(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply only the movie deletes, and return the remaining movies.

    Deletes do not cascade to credits.
    """
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    apply_feeds(inputs, warehouse, [DELETE_MOVIES])
    return warehouse["imdb_movies"]


def add_director_credit(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Insert directors and their credits, and flag which of the two each change inserted."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    apply_feeds(inputs, warehouse, [ADD_DIRECTORS])

    def was_inserted_into(table: str) -> Column:
        return bool_or((col("table_name") == table) & (col("outcome") == "inserted"))

    by_change = ADD_DIRECTORS.outcomes(warehouse).groupBy("change_id")
    insert_flags = by_change.agg(
        was_inserted_into("directors").alias("director_added"),
        was_inserted_into("movie_directors").alias("credit_added"),
    )
    changes = ADD_DIRECTORS.changes(inputs).select("change_id", "movie_id", "person_id")
    return changes.join(insert_flags, "change_id")


def remove_star_from_movie(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Remove cast credits, and return the remaining credits."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    apply_feeds(inputs, warehouse, [REMOVE_STARS])
    return warehouse["movie_stars"]


def apply_nominee_changes(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Add and rename nominees in order, and return the nominees."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    apply_feeds(inputs, warehouse, [CHANGE_NOMINEES])
    return warehouse["nominees"]


def add_nominee(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply only the nominee inserts, and return the nominees."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    apply_feeds(inputs, warehouse, [replace(CHANGE_NOMINEES, actions=(ADD_NOMINEE,))])
    return warehouse["nominees"]


def rename_nominee(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply only the nominee renames, and return the nominees."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    apply_feeds(
        inputs, warehouse, [replace(CHANGE_NOMINEES, actions=(RENAME_NOMINEE,))]
    )
    return warehouse["nominees"]


def guarded_delete_films(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Delete the requested films that have no nominations, and return each attempt's outcome."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    apply_feeds(inputs, warehouse, [DELETE_FILMS])
    return award_changes.get_delete_attempts(DELETE_FILMS.outcomes(warehouse))


def audit_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply the movie changes and film deletes, and return the audit log, newest first."""
    inputs, warehouse = open_inputs_and_warehouse(spark, data_dir, warehouse_dir)
    apply_feeds(inputs, warehouse, [REPLAY_MOVIES, DELETE_FILMS])
    return audit.sort_newest_first(warehouse[LOG])

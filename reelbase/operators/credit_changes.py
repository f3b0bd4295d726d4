"""Change operators that insert directors with their credits and delete cast credits."""

from pyspark.sql import DataFrame

from reelbase.operators.changes import Effect, delete_rows, insert_rows
from reelbase.operators.constraints import not_null, within_width
from reelbase.operators.database import Database

ADD_DIRECTOR = "ADD_DIRECTOR"
REMOVE_STAR = "REMOVE_STAR"


def add_directors(db: Database, changes: DataFrame) -> Effect:
    """Add the director ``person_id`` and a credit on ``movie_id``, as two independent inserts.

    An existing director can therefore still get a new credit. The movie need not exist.
    """
    director_changes = changes.withColumnsRenamed(
        {"person_id": "director_id", "person_name": "director"}
    )
    director_rules = not_null("director_id") | within_width("director_id")
    credit_rules = director_rules | not_null("movie_id") | within_width("movie_id")
    director_effect, _ = insert_rows(db, "directors", director_changes, director_rules)
    credit_effect, _ = insert_rows(
        db, "movie_directors", director_changes, credit_rules
    )
    return Effect.together([director_effect, credit_effect])


def remove_stars(db: Database, changes: DataFrame) -> Effect:
    """Delete the credit of ``person_id`` in ``movie_id``, leaving the ``stars`` table unchanged."""
    return delete_rows(
        db, "movie_stars", changes.withColumnRenamed("person_id", "star_id")
    )

"""Insert-only merge of listings collected after the initial load. Existing rows are not updated."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from reelbase.operators import normalise
from reelbase.operators.changes import insert_ignore
from reelbase.operators.constraints import PRIMARY_KEYS
from reelbase.operators.database import Database
from reelbase.plans.joins import rows_not_in
from reelbase.schemas import MOVIE_COLUMNS

ORDER = ("collected_at", "delivery_id")


def get_new_movies(db: Database, deliveries: DataFrame) -> DataFrame:
    """Return the id, timestamp and movie columns of the earliest delivery of each new movie."""
    valid = deliveries.filter(isnotnull("movie_id")).select(*ORDER, *MOVIE_COLUMNS)
    return insert_ignore(db.movies(), valid, ["movie_id"], ORDER)


def new_credits(db: Database, deliveries: DataFrame, role: str) -> DataFrame:
    """Return the delivered director or star credits that are not yet in the database."""
    return _filter_new_rows(
        db, f"movie_{role}s", normalise.build_credits(deliveries, role)
    )


def get_new_people_and_genres(
    db: Database, deliveries: DataFrame
) -> dict[str, DataFrame]:
    """Return the rows to insert into the six people, genre and link tables, by table name."""
    new_genres = normalise.build_genres(deliveries, stored=db["genres"])
    movie_genres = normalise.build_movie_genres(
        deliveries, db["genres"].unionByName(new_genres)
    )
    inserts = {
        "genres": new_genres,
        "movie_genres": _filter_new_rows(db, "movie_genres", movie_genres),
    }
    for role in normalise.ROLES:
        inserts[f"{role}s"] = _filter_new_rows(
            db, f"{role}s", normalise.build_people(deliveries, role)
        )
        inserts[f"movie_{role}s"] = new_credits(db, deliveries, role)
    return inserts


def _filter_new_rows(db: Database, table: str, incoming: DataFrame) -> DataFrame:
    return rows_not_in(incoming, db[table], PRIMARY_KEYS[table])

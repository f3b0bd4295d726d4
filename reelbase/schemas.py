"""Schemas for the inputs, the normalised database and the tables that jobs maintain."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_BIGINT = LongType()
_BOOLEAN = BooleanType()
_TIMESTAMP = TimestampNTZType()

RATING_TYPE = DecimalType(3, 1)


def _schema(columns: dict[str, DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_LISTING_FIELDS = {
    "movie_id": _TEXT,
    "movie_name": _TEXT,
    "year": _INT,
    "certificate": _TEXT,
    "runtime": _TEXT,
    "genre": _TEXT,
    "rating": RATING_TYPE,
    "director": _TEXT,
    "director_id": _TEXT,
    "star": _TEXT,
    "star_id": _TEXT,
    "votes": _INT,
    "gross_in_dollars": _BIGINT,
}
_AWARD_ENTRY_FIELDS = {
    "nomid": _TEXT,
    "ceremony": _BIGINT,
    "year": _TEXT,
    "class": _TEXT,
    "canonicalcategory": _TEXT,
    "category": _TEXT,
    "film": _TEXT,
    "filmid": _TEXT,
    "name": _TEXT,
    "nomineeids": _TEXT,
    "winner": _BOOLEAN,
}
_MOVIE_FIELDS = {
    "movie_id": _TEXT,
    "movie_name": _TEXT,
    "certificate": _TEXT,
    "runtime": _TEXT,
    "rating": RATING_TYPE,
    "votes": _INT,
    "gross_in_dollars": _BIGINT,
}
_LOG_ENTRY_FIELDS = {
    "log_id": _BIGINT,
    "action": _TEXT,
    "status": _TEXT,
    "error_message": _TEXT,
    "log_time": _TIMESTAMP,
}
_SAVED_VIEW_FIELDS = {
    "view_id": _BIGINT,
    "year_from": _INT,
    "year_to": _INT,
    "min_rating": RATING_TYPE,
    "genres": ArrayType(_TEXT),
    "only_winners": _BOOLEAN,
    "search_text": _TEXT,
}
_CSV_RECORD_FIELDS = {
    "record_id": _BIGINT,
    "file_name": _TEXT,
    "record_no": _INT,
    "record_text": _TEXT,
}
_REQUEST_FIELDS = {
    "request_id": _BIGINT,
    "requested_at": _TIMESTAMP,
    "kind": _TEXT,
    "lookup_key": _TEXT,
}
_CHANGE_FIELDS = {"change_id": _BIGINT, "changed_at": _TIMESTAMP, "action": _TEXT}

INPUT_SCHEMAS = {
    "movie_listings": _schema(_LISTING_FIELDS),
    "award_entries": _schema(_AWARD_ENTRY_FIELDS),
    "listing_csv": _schema(_CSV_RECORD_FIELDS),
    "award_csv": _schema(_CSV_RECORD_FIELDS),
    "listing_deliveries": _schema(
        {"delivery_id": _BIGINT, "collected_at": _TIMESTAMP} | _LISTING_FIELDS
    ),
    "movie_changes": _schema(
        _CHANGE_FIELDS | _MOVIE_FIELDS | {"rating": DecimalType(5, 2)}
    ),
    "credit_changes": _schema(
        _CHANGE_FIELDS | {"movie_id": _TEXT, "person_id": _TEXT, "person_name": _TEXT}
    ),
    "award_changes": _schema(
        _CHANGE_FIELDS
        | {"filmid": _TEXT, "nomineeids": _TEXT, "name": _TEXT, "nominee_type": _TEXT}
    ),
    "lookup_requests": _schema(_REQUEST_FIELDS),
    "audit_log": _schema(_LOG_ENTRY_FIELDS),
    "saved_views": _schema(_SAVED_VIEW_FIELDS),
}
RAW_TABLES = ("movie_listings", "award_entries")

AWARD_TABLES = {
    "ceremonies": _schema({"ceremony": _BIGINT, "year": _TEXT, "class": _TEXT}),
    "films": _schema({"filmid": _TEXT, "film": _TEXT, "year": _TEXT}),
    "categories": _schema(
        {"category_id": _INT, "category": _TEXT, "canonicalcategory": _TEXT}
    ),
    "nominees": _schema({"nomineeids": _TEXT, "name": _TEXT, "nominee_type": _TEXT}),
    "nominations": _schema(
        {
            "nomid": _TEXT,
            "ceremony": _BIGINT,
            "category_id": _INT,
            "nomineeids": _TEXT,
            "filmid": _TEXT,
            "winner": _BOOLEAN,
        }
    ),
}
CATALOGUE_TABLES = {
    "directors": _schema({"director_id": _TEXT, "director": _TEXT}),
    "movie_directors": _schema({"movie_id": _TEXT, "director_id": _TEXT}),
    "stars": _schema({"star_id": _TEXT, "star": _TEXT}),
    "movie_stars": _schema({"movie_id": _TEXT, "star_id": _TEXT}),
    "genres": _schema({"genre_id": _INT, "genre": _TEXT}),
    "movie_genres": _schema({"movie_id": _TEXT, "genre_id": _INT}),
    "imdb_movies": _schema(_MOVIE_FIELDS),
}
TABLES = AWARD_TABLES | CATALOGUE_TABLES

CHANGE_OUTCOMES_SCHEMA = _schema(
    {
        "feed": _TEXT,
        "change_id": _BIGINT,
        "table_name": _TEXT,
        "subject": _TEXT,
        "outcome": _TEXT,
        "reason": _TEXT,
        "matched_rows": _BIGINT,
    }
)
STREAM_TABLES = {
    "movie_ratings": _schema(
        {
            "movie_id": _TEXT,
            "rating": RATING_TYPE,
            "changed_at": _TIMESTAMP,
            "change_id": _BIGINT,
        }
    ),
    "streamed_credits": _schema({"movie_id": _TEXT, "role": _TEXT, "person_id": _TEXT}),
    "winning_titles": _schema({"movie_name_clean": _TEXT}),
    "genre_awards": _schema(
        {"genre": _TEXT, "entries": _BIGINT, "wins": _BIGINT, "winning_titles": _BIGINT}
    ),
    "audit_activity": _schema(
        {
            "log_day": DateType(),
            "action": _TEXT,
            "status": _TEXT,
            "entries": _BIGINT,
            "last_time": _TIMESTAMP,
        }
    ),
}

LISTING_COLUMNS = tuple(_LISTING_FIELDS)
MOVIE_COLUMNS = tuple(_MOVIE_FIELDS)

# Schemas of the two CSV exports, in file column order. The award export's winner is free text.
LISTING_EXPORT_SCHEMA = INPUT_SCHEMAS["movie_listings"]
AWARD_EXPORT_SCHEMA = _schema(
    {
        "ceremony": _BIGINT,
        "year": _TEXT,
        "class": _TEXT,
        "canonicalcategory": _TEXT,
        "category": _TEXT,
        "nomid": _TEXT,
        "film": _TEXT,
        "filmid": _TEXT,
        "name": _TEXT,
        "nomineeids": _TEXT,
        "winner": _TEXT,
    }
)

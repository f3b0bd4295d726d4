"""DuckDB reference queries for :mod:`reelbase.jobs.quality`."""

from reelbase.jobs.ingest_sql import AWARD_RECORDS, WIN_FLAG
from reelbase.jobs.shared_sql import (
    DATABASE_CTES,
    MERGED_CTES,
    normalise_text_sql,
    items,
)
from reelbase.schemas import LISTING_COLUMNS


def _length_checks(**max_lengths: int) -> dict[str, str]:
    return {
        f"{column}_length": f"WHERE length({column}) > {limit}"
        for column, limit in max_lengths.items()
    }


def _primary_key_checks(column: str) -> dict[str, str]:
    duplicate_filter = f"WHERE {column} IS NOT NULL QUALIFY row_number() OVER (PARTITION BY {column}) > 1"
    return {
        f"{column}_not_null": f"WHERE {column} IS NULL",
        f"{column}_unique": duplicate_filter,
    }


_LISTING_CHECKS = {
    **_primary_key_checks("movie_id"),
    **_length_checks(movie_id=20, movie_name=100, certificate=100, runtime=50),
    **_length_checks(director_id=70, star=400, star_id=1000),
    "rating_range": "WHERE rating NOT BETWEEN -9.9 AND 9.9",
}
_CHECKS_BY_TABLE = {
    "movie_listings": _LISTING_CHECKS,
    "listing_deliveries": _LISTING_CHECKS,
    "award_entries": {
        **_primary_key_checks("nomid"),
        **_length_checks(year=20, nomid=20, film=200, filmid=20, nomineeids=150),
        "category_reference": "WHERE category IS NULL OR canonicalcategory IS NULL",
    },
}

CHECK_CONSTRAINTS = "\nUNION ALL ".join(
    f"SELECT '{table}' AS table_name, '{constraint}' AS constraint_name, count(*) AS violations"
    f" FROM (FROM {table} {violation_filter})"
    for table, constraints in _CHECKS_BY_TABLE.items()
    for constraint, violation_filter in constraints.items()
)

AWARD_LINK_AUDIT = f"""
WITH {MERGED_CTES},
links AS (
    SELECT nomid, filmid, count(DISTINCT movie_id) AS title_movies,
           coalesce(bool_or(movie_id = filmid), false) AS finds_own
    FROM titled_entries LEFT JOIN titled_listings USING (movie_name_clean) GROUP BY nomid, filmid
)
SELECT nomid, filmid, title_movies,
       CASE WHEN NOT EXISTS (FROM movie_listings WHERE movie_id = filmid)
            THEN if(title_movies = 0, 'unlinked', 'title_only')
            WHEN title_movies = 0 THEN 'id_only'
            WHEN NOT finds_own THEN 'conflict'
            ELSE if(title_movies = 1, 'agree', 'ambiguous') END AS verdict
FROM links
"""

LISTING_CONFLICTS = "\nUNION ALL ".join(
    f"SELECT movie_id, '{column}' AS column_name, count(DISTINCT [{column}]) AS variants,"
    " count(*) AS listing_rows FROM movie_listings WHERE movie_id IS NOT NULL"
    " GROUP BY movie_id HAVING variants > 1"
    for column in LISTING_COLUMNS
)

CREDIT_LIST_MISMATCHES = "UNION ALL".join(f"""
SELECT movie_id, '{role}' AS role, place::INT AS list_position, nullif(ids[place], '') AS person_id,
       nullif(names[place], '') AS person_name, count(*) AS listing_rows
FROM (
    SELECT *, unnest(generate_series(1, greatest(len(ids), len(names)))) AS place
    FROM (SELECT movie_id, {items(f"{role}_id")} AS ids, {items(role)} AS names FROM movie_listings)
)
WHERE (person_id IS NULL) <> (person_name IS NULL) GROUP BY ALL
""" for role in ("director", "star"))

_DANGLING_REFERENCES = "\nUNION ALL ".join(
    f"SELECT '{table}.{column}' AS reference, {column} AS missing_key, count(*) AS referring_rows"
    f" FROM {table} WHERE {column} NOT IN ({parent_keys_sql}) GROUP BY {column}"
    for table, column, parent_keys_sql in (
        ("films", "filmid", "FROM surviving"),
        ("movie_directors", "movie_id", "FROM surviving"),
        ("movie_stars", "movie_id", "FROM surviving"),
        ("movie_genres", "movie_id", "FROM surviving"),
        ("movie_directors", "director_id", "SELECT director_id FROM directors"),
        ("movie_stars", "star_id", "SELECT star_id FROM stars"),
    )
)

ORPHAN_REFERENCES = f"""
WITH {DATABASE_CTES},
surviving AS (
    SELECT movie_id FROM imdb_movies
    EXCEPT SELECT movie_id FROM movie_changes WHERE action = 'DELETE'
)
{_DANGLING_REFERENCES}
"""

# Compare every pair of similar length: after the common prefix, the suffixes must match once a
# character is skipped in one or both. The built-in edit distance counts bytes, not characters.
NEAR_TITLE_MATCHES = f"""
WITH {MERGED_CTES},
listed AS (
    SELECT movie_name_clean AS listing_key, count(DISTINCT movie_id) AS movies
    FROM titled_listings WHERE listing_key <> '' GROUP BY ALL
),
unlinked AS (
    SELECT movie_name_clean AS film_key, count(*) AS entries FROM titled_entries
    WHERE film_key <> '' AND film_key NOT IN (SELECT listing_key FROM listed) GROUP BY ALL
),
pairs AS (
    SELECT *, list_min([i FOR i IN range(1, length(film_key) + 2)
                        IF film_key[i] <> listing_key[i]]) AS fork
    FROM unlinked JOIN listed ON abs(length(film_key) - length(listing_key)) <= 1
)
SELECT film_key, listing_key, entries, movies FROM pairs
WHERE film_key[fork + 1:] IN (listing_key[fork + 1:], listing_key[fork:])
   OR film_key[fork:] = listing_key[fork + 1:]
"""

TITLE_KEY = f"""
SELECT title, {normalise_text_sql("title")} AS movie_name_clean,
       coalesce(l.n, 0) AS listing_rows, coalesce(e.n, 0) AS entries
FROM (SELECT movie_name AS title, count(*) AS n FROM movie_listings GROUP BY ALL) l
FULL JOIN (SELECT film AS title, count(*) AS n FROM award_entries GROUP BY ALL) e USING (title)
WHERE title IS NOT NULL
"""

CLEAN_WINNER = f"""
SELECT winner AS winner_text, {WIN_FLAG} AS winner, count(*) AS records
FROM ({AWARD_RECORDS}) GROUP BY ALL
"""

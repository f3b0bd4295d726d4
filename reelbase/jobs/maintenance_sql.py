"""DuckDB SQL equivalents of the jobs in :mod:`reelbase.jobs.maintenance`, for a new warehouse."""

from reelbase.jobs.shared_sql import (
    AWARD_CTES,
    CATALOGUE_CTES,
    DATABASE_CTES,
    row_counts,
)
from reelbase.schemas import TABLES

MOVIE_FEED_CTE = """
feed AS (
    SELECT DISTINCT * REPLACE (round(rating, 1)::DECIMAL(5, 1) AS rating),
           coalesce(abs(rating) < 9.95, true) AS rating_fits,
           rating_fits AND movie_id IS NOT NULL AND length(movie_id) <= 20
           AND coalesce(length(movie_name), 0) <= 100 AND coalesce(length(certificate), 0) <= 100
           AND coalesce(length(runtime), 0) <= 50 AS row_fits
    FROM movie_changes
)"""

# Recursively applies each movie's changes in order; ``movie`` is null while the row does not exist.
MOVIE_REPLAY_CTES = f"""
{MOVIE_FEED_CTE},
turns AS (
    SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY changed_at, change_id) AS turn
    FROM feed WHERE movie_id IS NOT NULL
),
walk AS (
    SELECT movie_id, 0 AS turn, movie, false AS logged
    FROM (SELECT DISTINCT movie_id FROM turns)
    FULL JOIN (
        SELECT movie_id,
               struct_pack(movie_name, certificate, runtime, rating, votes, gross_in_dollars)
               AS movie
        FROM imdb_movies
    ) USING (movie_id)
    UNION ALL
    SELECT w.movie_id, t.turn,
           CASE WHEN action = 'INSERT' AND row_fits AND movie IS NULL
                THEN struct_pack(movie_name, certificate, runtime, rating, votes, gross_in_dollars)
                WHEN action = 'UPDATE_RATING' AND rating_fits AND movie IS NOT NULL
                THEN struct_update(movie, rating := rating)
                WHEN action <> 'DELETE' THEN movie END,
           action = 'INSERT' AND row_fits AND movie IS NULL
    FROM walk w JOIN turns t ON t.movie_id = w.movie_id AND t.turn = w.turn + 1
)"""

REPLAY_MOVIE_CHANGES = f"""
WITH RECURSIVE {CATALOGUE_CTES}, {MOVIE_REPLAY_CTES}
SELECT movie_id, movie.* FROM (FROM walk QUALIFY turn = max(turn) OVER (PARTITION BY movie_id))
WHERE movie IS NOT NULL
"""

ADD_IMDB_MOVIE = f"""
WITH {MOVIE_FEED_CTE}
SELECT change_id, movie_id, rating,
       CASE WHEN NOT row_fits THEN 'invalid'
            WHEN movie_id IN (SELECT movie_id FROM movie_listings)
              OR 1 < row_number() OVER (
                  PARTITION BY movie_id, row_fits ORDER BY changed_at, change_id
              ) THEN 'duplicate'
            ELSE 'inserted' END AS outcome
FROM feed WHERE action = 'INSERT'
"""

UPDATE_MOVIE_RATING = f"""
WITH {CATALOGUE_CTES}, {MOVIE_FEED_CTE}
SELECT m.movie_id, m.rating AS old_rating,
       if(change_id IS NULL, m.rating, f.rating)::DECIMAL(3, 1) AS rating,
       count(change_id) OVER (PARTITION BY m.movie_id) AS updates
FROM imdb_movies m
LEFT JOIN feed f ON f.movie_id = m.movie_id AND action = 'UPDATE_RATING' AND rating_fits
QUALIFY 1 = row_number() OVER (PARTITION BY m.movie_id ORDER BY changed_at DESC, change_id DESC)
"""

DELETE_MOVIE = f"""
WITH {CATALOGUE_CTES}
FROM imdb_movies m ANTI JOIN movie_changes c ON c.movie_id = m.movie_id AND action = 'DELETE'
"""

ADD_DIRECTOR_CREDIT = f"""
WITH {CATALOGUE_CTES}
SELECT change_id, movie_id, person_id,
       coalesce(length(person_id) <= 70, false)
       AND NOT EXISTS (FROM directors WHERE director_id = person_id)
       AND 1 = row_number() OVER (PARTITION BY person_id ORDER BY changed_at, change_id)
       AS director_added,
       coalesce(length(person_id) <= 70 AND length(movie_id) <= 20, false)
       AND NOT EXISTS (
           FROM movie_directors d WHERE d.movie_id = c.movie_id AND director_id = person_id
       )
       AND 1 = row_number() OVER (PARTITION BY movie_id, person_id ORDER BY changed_at, change_id)
       AS credit_added
FROM (SELECT DISTINCT * FROM credit_changes WHERE action = 'ADD_DIRECTOR') c
"""

REMOVE_STAR_FROM_MOVIE = f"""
WITH {CATALOGUE_CTES}
FROM movie_stars EXCEPT SELECT movie_id, person_id FROM credit_changes WHERE action = 'REMOVE_STAR'
"""


def _nominee_replay_sql(*actions: str) -> str:
    return f"""
WITH {AWARD_CTES},
turns AS (
    SELECT *, row_number() OVER (ORDER BY changed_at, change_id) AS turn
    FROM (SELECT DISTINCT * FROM award_changes WHERE action IN {list(actions)})
),
present AS (
    SELECT *, row_number() OVER () AS row_id FROM (
        SELECT *, 0 AS turn FROM nominees
        UNION ALL
        SELECT nomineeids, name, nominee_type, turn FROM turns
        WHERE action = 'ADD_NOMINEE'
          AND coalesce(length(nomineeids), 0) <= 150 AND coalesce(length(nominee_type), 0) <= 20
    )
)
SELECT p.nomineeids, if(r.turn IS NULL, p.name, r.name) AS name, p.nominee_type
FROM present p
LEFT JOIN turns r ON action = 'RENAME_NOMINEE' AND r.nomineeids = p.nomineeids AND r.turn > p.turn
QUALIFY 1 = row_number() OVER (PARTITION BY row_id ORDER BY r.turn DESC)
"""


APPLY_NOMINEE_CHANGES = _nominee_replay_sql("ADD_NOMINEE", "RENAME_NOMINEE")
ADD_NOMINEE = _nominee_replay_sql("ADD_NOMINEE")
RENAME_NOMINEE = _nominee_replay_sql("RENAME_NOMINEE")

GUARDED_DELETE_FILMS = f"""
WITH {AWARD_CTES},
attempts AS (
    SELECT change_id, filmid,
           row_number() OVER (PARTITION BY filmid ORDER BY changed_at, change_id) AS turn,
           (SELECT count(*) FROM films f WHERE f.filmid = c.filmid) AS film_rows,
           EXISTS (FROM nominations n WHERE n.filmid = c.filmid) AS guarded
    FROM (SELECT DISTINCT * FROM award_changes WHERE action = 'DELETE_FILM') c
)
SELECT change_id, filmid,
       CASE WHEN guarded THEN 'blocked'
            WHEN film_rows > 0 AND turn = 1 THEN 'deleted'
            ELSE 'not_found' END AS outcome,
       if(outcome = 'deleted', film_rows, 0) AS rows_deleted,
       if(outcome = 'blocked', film_rows, 0) AS entries_logged
FROM attempts
"""

AUDIT_HISTORY = f"""
WITH RECURSIVE {DATABASE_CTES}, {MOVIE_REPLAY_CTES},
due AS (
    SELECT 'INSERT MOVIE' AS action, 'SUCCESS' AS status, NULL::TEXT AS message, changed_at
    FROM walk JOIN turns USING (movie_id, turn) WHERE logged
    UNION ALL
    SELECT 'DELETE MOVIE', 'FAILED',
           'Movie has oscar nominations — deletion cannot be performed', changed_at
    FROM (SELECT DISTINCT * FROM award_changes WHERE action = 'DELETE_FILM')
    JOIN films USING (filmid) WHERE filmid IN (SELECT filmid FROM nominations)
)
FROM audit_log
UNION ALL
SELECT (SELECT coalesce(max(log_id), 0) FROM audit_log)
       + row_number() OVER (ORDER BY changed_at, action), *
FROM due
"""

_POST_MAINTENANCE_QUERIES = {
    "imdb_movies": REPLAY_MOVIE_CHANGES,
    "directors": f"""
        FROM (WITH {CATALOGUE_CTES} FROM directors)
        UNION ALL SELECT DISTINCT person_id, person_name FROM credit_changes
        SEMI JOIN (FROM ({ADD_DIRECTOR_CREDIT}) WHERE director_added) USING (change_id)""",
    "movie_directors": f"""
        FROM (WITH {CATALOGUE_CTES} FROM movie_directors)
        UNION ALL SELECT movie_id, person_id FROM ({ADD_DIRECTOR_CREDIT}) WHERE credit_added""",
    "movie_stars": REMOVE_STAR_FROM_MOVIE,
    "nominees": APPLY_NOMINEE_CHANGES,
    "films": f"""
        FROM (WITH {AWARD_CTES} FROM films)
        ANTI JOIN (FROM ({GUARDED_DELETE_FILMS}) WHERE outcome = 'deleted') USING (filmid)""",
    "audit_log": AUDIT_HISTORY,
}

RUN_MAINTENANCE = f"""
FROM (
    WITH {DATABASE_CTES}
    {row_counts({name: f"FROM {name}" for name in _POST_MAINTENANCE_QUERIES}, "table_name", "rows_before")}
)
JOIN ({row_counts(_POST_MAINTENANCE_QUERIES, "table_name", "rows_after")}) USING (table_name)
"""


def after_maintenance_sql(query: str) -> str:
    """Wrap ``query`` to run against the twelve tables with all three change feeds applied."""
    updated_ctes = (
        f"new_{name} AS MATERIALIZED ({_POST_MAINTENANCE_QUERIES.get(name, f'WITH {DATABASE_CTES} FROM {name}')})"
        for name in TABLES
    )
    alias_ctes = (f"{name} AS (FROM new_{name})" for name in TABLES)
    return f"WITH {', '.join(updated_ctes)} FROM (WITH {', '.join(alias_ctes)} {query})"

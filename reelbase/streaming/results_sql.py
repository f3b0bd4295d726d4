"""DuckDB reference queries for the streaming jobs' final results over the full input."""

from reelbase.jobs.maintenance_sql import MOVIE_FEED_CTE
from reelbase.jobs.shared_sql import (
    AWARD_CTES,
    MERGED_CTES,
    build_catalogue_ctes,
    items,
)

_CREDITS_SQL = """
SELECT movie_id, 'director' AS role, director_id AS person_id FROM movie_directors
UNION ALL SELECT movie_id, 'star', star_id FROM movie_stars
"""

STREAM_MOVIE_RATINGS = f"""
WITH {MOVIE_FEED_CTE}
SELECT movie_id, rating::DECIMAL(3, 1) AS rating, changed_at, change_id FROM feed
WHERE action = 'UPDATE_RATING' AND rating_fits AND movie_id IN (SELECT movie_id FROM movie_listings)
QUALIFY 1 = row_number() OVER (PARTITION BY movie_id ORDER BY changed_at DESC, change_id DESC)
"""

STREAM_NEW_CREDITS = f"""
FROM (WITH {build_catalogue_ctes("listing_deliveries")} {_CREDITS_SQL})
EXCEPT FROM (WITH {build_catalogue_ctes("movie_listings")} {_CREDITS_SQL})
"""

STREAM_GENRE_AWARDS = f"""
WITH {MERGED_CTES}
SELECT item AS genre, count(DISTINCT nomid) AS entries,
       count(DISTINCT nomid) FILTER (winner = 1) AS wins,
       count(DISTINCT movie_name_clean) FILTER (winner = 1) AS winning_titles
FROM (SELECT *, unnest({items("genre")}) AS item FROM merged WHERE nomid IS NOT NULL)
WHERE item <> '' GROUP BY item
"""

STREAM_GUARDED_DELETES = f"""
WITH {AWARD_CTES},
stored AS (
    SELECT filmid, count(*) AS film_rows,
           EXISTS (FROM nominations n WHERE n.filmid = f.filmid) AS guarded,
           (SELECT count(DISTINCT change_id) FROM award_changes c
            WHERE c.filmid = f.filmid AND action = 'DELETE_FILM') AS attempts
    FROM films f GROUP BY filmid
)
SELECT filmid, attempts, if(guarded OR attempts = 0, film_rows, 0) AS rows_left,
       if(guarded, attempts * film_rows, 0) AS entries_logged
FROM stored
"""

STREAM_AUDIT_ACTIVITY = """
SELECT log_time::DATE AS log_day, action, status, count(*) AS entries, max(log_time) AS last_time
FROM audit_log WHERE log_time IS NOT NULL GROUP BY ALL
"""

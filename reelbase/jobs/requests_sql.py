"""DuckDB reference queries for :mod:`reelbase.jobs.requests`."""

from reelbase.jobs.maintenance_sql import MOVIE_REPLAY_CTES, after_maintenance_sql
from reelbase.jobs.shared_sql import (
    AWARD_CTES,
    CATALOGUE_CTES,
    DATABASE_CTES,
    MERGED_CTES,
    items,
    requested_keys_sql,
)

GET_NOMINATION_COUNT = f"""
WITH {AWARD_CTES}
SELECT DISTINCT request_id, lookup_key AS filmid,
       (SELECT count(*) FROM nominations n WHERE n.filmid = lookup_key)::INT AS nomination_count
FROM lookup_requests WHERE kind = 'movie'
"""

GET_MOVIES_BY_DIRECTOR = f"""
WITH {CATALOGUE_CTES}
SELECT director_id, movie_id, movie_name FROM movie_directors NATURAL JOIN imdb_movies
WHERE director_id IN {requested_keys_sql("director_id")}
"""

GET_MOVIE_STARS = f"""
WITH {CATALOGUE_CTES}
SELECT movie_id, star_id, star AS star_name FROM movie_stars NATURAL JOIN stars
WHERE movie_id IN {requested_keys_sql("movie")}
"""

GET_OSCAR_WINNERS = f"""
WITH {AWARD_CTES}
SELECT DISTINCT film, category FROM films JOIN nominations USING (filmid) WHERE winner
"""

LOOKUP_BY_KEY = f"""
WITH {DATABASE_CTES}
SELECT 'imdb_movies' AS table_name, movie_id AS found_key, NULL::TEXT AS star_id, movie_name AS name
FROM imdb_movies WHERE movie_id IN {requested_keys_sql("movie")}
UNION ALL
SELECT 'nominees', nomineeids, NULL, name FROM nominees WHERE nomineeids IN {requested_keys_sql("nominee")}
UNION ALL
SELECT 'movie_stars', s.movie_id, star_id, NULL FROM movie_stars s SEMI JOIN credit_changes c
ON action = 'REMOVE_STAR' AND c.movie_id = s.movie_id AND person_id = star_id
"""

LOOKUP_AT_REQUEST_TIME = f"""
WITH RECURSIVE {DATABASE_CTES}, {MOVIE_REPLAY_CTES},
asked AS (SELECT DISTINCT * FROM lookup_requests WHERE kind IN ('movie', 'nominee')),
seen_movies AS (
    SELECT request_id, movie FROM walk LEFT JOIN turns USING (movie_id, turn)
    JOIN asked ON kind = 'movie' AND lookup_key = movie_id
    WHERE turn = 0 OR changed_at <= requested_at
    QUALIFY turn = max(turn) OVER (PARTITION BY request_id)
),
steps AS (
    SELECT *, row_number() OVER (ORDER BY changed_at, change_id) AS step
    FROM (SELECT DISTINCT * FROM award_changes)
),
arrivals AS (
    SELECT *, row_number() OVER () AS row_id FROM (
        SELECT *, 0 AS step, '-infinity'::TIMESTAMP AS changed_at FROM nominees
        UNION ALL
        SELECT nomineeids, name, nominee_type, step, changed_at FROM steps
        WHERE action = 'ADD_NOMINEE'
          AND length(nomineeids) <= 150 AND coalesce(length(nominee_type), 0) <= 20
    )
),
seen_nominees AS (
    SELECT request_id, if(r.step IS NULL, a.name, r.name) AS name, a.nominee_type FROM asked
    JOIN arrivals a ON a.nomineeids = lookup_key AND a.changed_at <= requested_at
    LEFT JOIN steps r ON action = 'RENAME_NOMINEE' AND r.nomineeids = lookup_key
                     AND r.step > a.step AND r.changed_at <= requested_at
    WHERE kind = 'nominee'
    QUALIFY 1 = row_number() OVER (PARTITION BY request_id, row_id ORDER BY r.step DESC)
)
SELECT request_id, kind, lookup_key, coalesce(movie.movie_name, name) AS name, movie.certificate,
       movie.runtime, movie.rating, movie.votes, movie.gross_in_dollars, nominee_type,
       coalesce(copies, (movie IS NOT NULL)::BIGINT) AS stored_rows
FROM asked LEFT JOIN seen_movies USING (request_id)
LEFT JOIN (SELECT *, count(*) AS copies FROM seen_nominees GROUP BY ALL) USING (request_id)
"""

ANSWER_AFTER_MAINTENANCE = after_maintenance_sql(f"""
SELECT DISTINCT 'get_nomination_count' AS routine, lookup_key AS argument, NULL::TEXT AS item,
       NULL::TEXT AS name, (SELECT count(*) FROM nominations WHERE filmid = lookup_key) AS total
FROM {requested_keys_sql("movie")} WHERE lookup_key IS NOT NULL
UNION ALL
SELECT 'get_movie_stars', movie_id, star_id, star, NULL FROM movie_stars NATURAL JOIN stars
WHERE movie_id IN {requested_keys_sql("movie")}
UNION ALL
SELECT 'get_movies_by_director', director_id, movie_id, movie_name, NULL
FROM movie_directors NATURAL JOIN imdb_movies WHERE director_id IN {requested_keys_sql("director_id")}
UNION ALL
SELECT 'get_oscar_winners', NULL, category, film, count(*)
FROM films JOIN nominations USING (filmid) WHERE winner GROUP BY category, film
""")

MOVIE_CARDS = """
SELECT movie_id, movie_name, year, rating, genre, director, star FROM movie_listings
QUALIFY 1 = row_number() OVER (
    PARTITION BY movie_id
    ORDER BY votes DESC NULLS LAST, movie_name, year, rating, genre, director, star
)
"""
MOVIE_DETAIL = f"FROM ({MOVIE_CARDS}) WHERE movie_id IN {requested_keys_sql('movie')}"

MOVIE_AWARDS = f"""
WITH {MERGED_CTES}
SELECT movie_id, canonicalcategory, category, year,
       if(canonicalcategory <> '', canonicalcategory, category) AS award
FROM merged WHERE winner = 1 AND movie_id IN {requested_keys_sql("movie")}
"""

DIRECTOR_FILMOGRAPHY = f"""
WITH {MERGED_CTES}
SELECT DISTINCT director, movie_name, year, rating FROM kept
WHERE director IN {requested_keys_sql("director")}
"""

ACTOR_FILMOGRAPHY = f"""
WITH {MERGED_CTES}
SELECT DISTINCT * FROM (SELECT unnest({items("star")}) AS actor, movie_name, year, rating FROM kept)
WHERE actor IN {requested_keys_sql("actor")}
"""

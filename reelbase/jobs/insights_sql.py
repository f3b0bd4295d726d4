"""DuckDB SQL equivalents of the jobs in :mod:`reelbase.jobs.insights` with exact results."""

from reelbase.jobs.shared_sql import DATABASE_CTES, MEAN_RATING, MERGED_CTES, items

_HAS_WIN_CONDITION = "movie_id IN (SELECT filmid FROM nominations WHERE winner)"

_NAME_LISTS = ",\n".join(
    f"(SELECT coalesce(list({name} ORDER BY {name}), []) FROM movie_{name}s link"
    f" NATURAL JOIN {name}s WHERE link.movie_id = m.movie_id) AS {name}s"
    for name in ("director", "star", "genre")
)

MOVIE_PROFILES = f"""
WITH {DATABASE_CTES}
SELECT movie_id, movie_name, rating, {_NAME_LISTS},
       (SELECT count(*) FROM nominations WHERE filmid = movie_id) AS nominations,
       (SELECT count(*) FROM nominations WHERE filmid = movie_id AND winner) AS wins
FROM imdb_movies m
"""

PERSON_AWARD_RECORD = f"""
WITH {DATABASE_CTES},
careers AS (
    SELECT coalesce(director_id, star_id) AS person_id, count(director_id) AS directed,
           count(star_id) AS acted, count(DISTINCT movie_id) FILTER ({_HAS_WIN_CONDITION}) AS winning_movies
    FROM (FROM movie_directors UNION ALL BY NAME FROM movie_stars) GROUP BY person_id
),
named AS (
    SELECT DISTINCT nomid, winner, unnest({items("nomineeids")}) AS person_id FROM nominations
)
SELECT careers.*, count(nomid) AS own_nominations, count(nomid) FILTER (winner) AS own_wins
FROM careers LEFT JOIN named USING (person_id) GROUP BY ALL
"""

DIRECTOR_STAR_PARTNERSHIPS = f"""
WITH {DATABASE_CTES}
SELECT director_id, star_id, count(*) AS movies, {MEAN_RATING} AS avg_rating,
       count(*) FILTER ({_HAS_WIN_CONDITION}) AS winning_movies
FROM movie_directors NATURAL JOIN movie_stars NATURAL JOIN imdb_movies
WHERE director_id <> star_id GROUP BY director_id, star_id HAVING movies >= 2
"""

GENRE_YEAR_ROLLUP = f"""
WITH {MERGED_CTES}
SELECT ['genre_year', 'genre', 'year', 'total'][1 + grouping(item, year)] AS level,
       item AS genre, year, count(DISTINCT movie_name_clean) AS titles,
       count(DISTINCT movie_name_clean) FILTER (winner = 1) AS winning_titles
FROM (SELECT *, unnest({items("genre")}) AS item FROM merged)
WHERE item <> '' AND year IS NOT NULL AND movie_name IS NOT NULL
GROUP BY CUBE (item, year)
"""

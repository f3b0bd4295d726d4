"""DuckDB reference queries for :mod:`reelbase.jobs.dashboard`."""

from reelbase.jobs.shared_sql import (
    MEAN_RATING,
    MERGED_CTES,
    SEARCH_CTES,
    VIEW_FILTER_CONDITION,
    items,
    ratio,
)

KPI_AGGREGATES = f"""
count(winner) AS movies, {MEAN_RATING} AS avg_rating,
coalesce(sum(votes), 0)::BIGINT AS total_votes, coalesce(sum(winner), 0)::BIGINT AS oscar_wins
"""

_SUMMARY_AGGREGATES = f"""
count(DISTINCT movie_id) AS movies, {MEAN_RATING} AS avg_rating,
sum(votes)::BIGINT AS total_votes, count(*) FILTER (winner = 1) AS oscar_wins
"""

_SUCCESS_AGGREGATES = f"""
count(DISTINCT movie_name_clean) AS total_movies,
count(DISTINCT movie_name_clean) FILTER (winner = 1) AS oscar_winners,
{ratio("100 * oscar_winners", "total_movies")} AS success_rate
"""

MERGE_BY_TITLE = f"WITH {MERGED_CTES} FROM merged"

YEAR_BOUNDS = "SELECT min(year) AS year_min, max(year) AS year_max FROM movie_listings"

GENRE_OPTIONS = """
SELECT DISTINCT unnest(string_split(replace(genre, ' ', ''), ',')) AS genre FROM movie_listings
"""

FILTER_OPTIONS = f"FROM ({GENRE_OPTIONS}), ({YEAR_BOUNDS})"

FILTER_MOVIES = f"""
WITH {MERGED_CTES}
SELECT view_id, movie_id, movie_name, year, genre, rating, votes, nomid, winner
FROM saved_views JOIN merged ON {VIEW_FILTER_CONDITION}
"""

OVERVIEW_KPIS = f"WITH {MERGED_CTES} SELECT {KPI_AGGREGATES} FROM kept"

RATINGS_BY_WIN_STATUS = f"""
WITH {MERGED_CTES}
SELECT movie_name_clean, rating::DOUBLE AS rating,
       if(winner = 1, 'Oscar Winner', 'Non-Winner') AS win_status
FROM kept GROUP BY ALL
"""

RATING_DENSITY = f"""
WITH samples AS ({RATINGS_BY_WIN_STATUS}),
shapes AS (
    SELECT win_status, count(*) AS n, min(rating) AS low, max(rating) AS high,
           stddev_samp(rating) * pow(count(*), -0.2) AS h
    FROM samples GROUP BY win_status HAVING n > 2 AND low < high
),
grid AS (SELECT *, low + i * (high - low) / 199 AS g FROM shapes, range(200) steps(i))
SELECT win_status, i::INT AS grid_index, g AS rating,
       sum(exp(-pow((g - samples.rating) / h, 2) / 2) / (n * h * sqrt(2 * pi()))) AS density
FROM grid JOIN samples USING (win_status) GROUP BY win_status, i, g
"""

WINNING_MOVIES_PER_YEAR = f"""
WITH {MERGED_CTES}
SELECT year, count(*) AS oscar_wins
FROM (SELECT DISTINCT year, movie_name_clean FROM kept WHERE winner = 1) GROUP BY year
"""

GENRE_SUCCESS_RATE = f"""
WITH {MERGED_CTES}
SELECT item AS genre, {_SUCCESS_AGGREGATES} FROM (SELECT *, unnest({items("genre")}) AS item FROM kept)
GROUP BY item ORDER BY success_rate DESC NULLS LAST, item LIMIT 10
"""

GENRE_SUCCESS_BY_VIEW = f"""
WITH {MERGED_CTES},
tagged AS (
    SELECT view_id, movie_name_clean, winner, unnest({items("genre")}) AS item
    FROM saved_views JOIN merged ON only_winners OR {VIEW_FILTER_CONDITION}
),
rates AS (SELECT view_id, item AS genre, {_SUCCESS_AGGREGATES} FROM tagged GROUP BY view_id, item)
SELECT rates.* FROM rates JOIN saved_views USING (view_id)
QUALIFY if(
    list_count(genres) > 0,
    list_contains(genres, genre),
    10 >= row_number() OVER (PARTITION BY view_id ORDER BY success_rate DESC NULLS LAST, genre)
)
"""

DIRECTOR_SUMMARY = f"WITH {MERGED_CTES} SELECT director, {_SUMMARY_AGGREGATES} FROM kept GROUP BY director"

ACTOR_SUMMARY = f"""
WITH {MERGED_CTES}
SELECT actor, {_SUMMARY_AGGREGATES} FROM (SELECT *, unnest({items("star")}) AS actor FROM kept) GROUP BY actor
"""

TOP_RATED_DIRECTORS = f"""
SELECT director, avg_rating, movies AS total_movies FROM ({DIRECTOR_SUMMARY})
WHERE movies > 1 ORDER BY avg_rating DESC, director LIMIT 10
"""

TOP_ACTORS_BY_WINS = f"""
SELECT actor, movies AS total_movies, oscar_wins FROM ({ACTOR_SUMMARY})
ORDER BY oscar_wins DESC, actor LIMIT 10
"""

SEARCH_MOVIES = f"""
WITH {SEARCH_CTES} SELECT DISTINCT view_id, movie_id, movie_name, year, rating, votes FROM found
"""

MOVIE_LABELS = f"WITH {SEARCH_CTES} FROM labels"

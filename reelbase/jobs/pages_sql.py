"""DuckDB SQL equivalents of the jobs in :mod:`reelbase.jobs.pages`."""

from reelbase.jobs.dashboard_sql import ACTOR_SUMMARY, DIRECTOR_SUMMARY, KPI_AGGREGATES
from reelbase.jobs.ingest_sql import AWARD_RECORDS, INGEST_LISTING_CSV, WIN_FLAG
from reelbase.jobs.requests_sql import MOVIE_CARDS
from reelbase.jobs.shared_sql import (
    MERGED_CTES,
    SEARCH_CTES,
    VIEW_FILTER_CONDITION,
    normalise_text_sql,
)

OVERVIEW_PAGE = f"""
WITH {MERGED_CTES}
SELECT view_id, {KPI_AGGREGATES} FROM saved_views LEFT JOIN merged ON {VIEW_FILTER_CONDITION}
GROUP BY view_id
"""

MOVIE_DETAILS_PAGE = f"""
WITH {MERGED_CTES}, {SEARCH_CTES}
SELECT labels.*, rating, genre, director, star,
       (SELECT count(*) FROM merged m WHERE m.movie_id = labels.movie_id AND winner = 1)
       AS oscar_wins
FROM labels LEFT JOIN ({MOVIE_CARDS}) USING (movie_id)
"""

DIRECTORS_PAGE = DIRECTOR_SUMMARY
ACTORS_PAGE = ACTOR_SUMMARY

DASHBOARD_FROM_CSV = f"""
WITH merged AS (
    SELECT l.year, rating, votes, {WIN_FLAG} AS winner
    FROM ({INGEST_LISTING_CSV}) l
    LEFT JOIN ({AWARD_RECORDS}) ON {normalise_text_sql("movie_name")} = {normalise_text_sql("film")}
)
FROM (SELECT count(*) AS merged_rows, min(year) AS year_min, max(year) AS year_max FROM merged),
     (SELECT {KPI_AGGREGATES} FROM merged WHERE year >= 2000 AND rating >= 7.0)
"""

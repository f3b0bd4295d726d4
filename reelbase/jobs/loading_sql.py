"""DuckDB SQL equivalents of the jobs in :mod:`reelbase.jobs.loading`, for a new warehouse."""

from reelbase.jobs.shared_sql import (
    CATALOGUE_CTES,
    DATABASE_CTES,
    MOVIE_COLUMNS,
    build_catalogue_ctes,
    row_counts,
)
from reelbase.schemas import CATALOGUE_TABLES, TABLES

_CATALOGUE_SCANS = {name: f"FROM {name}" for name in CATALOGUE_TABLES}

NORMALISE_DATABASE = f"""
WITH {DATABASE_CTES}
{row_counts({name: f"FROM {name}" for name in TABLES}, "table_name", "row_count")}
"""

TABLE_SCAN = f"WITH {CATALOGUE_CTES} FROM imdb_movies"

LOAD_DELIVERIES = f"""
SELECT table_name, rows_before, rows_after - rows_before AS rows_added, rows_after
FROM (WITH {CATALOGUE_CTES} {row_counts(_CATALOGUE_SCANS, "table_name", "rows_before")})
JOIN (
    WITH both_inputs AS (FROM movie_listings UNION ALL BY NAME FROM listing_deliveries),
    {build_catalogue_ctes("both_inputs")}
    {row_counts(_CATALOGUE_SCANS, "table_name", "rows_after")}
) USING (table_name)
"""

INSERT_IGNORE_MOVIES = f"""
WITH {CATALOGUE_CTES}
SELECT *, 'stored' AS origin FROM imdb_movies
UNION ALL
SELECT {MOVIE_COLUMNS}, 'delivered'
FROM listing_deliveries ANTI JOIN imdb_movies USING (movie_id)
WHERE movie_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY movie_id ORDER BY collected_at, delivery_id)
"""

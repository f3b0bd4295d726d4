"""DuckDB reference queries for :mod:`reelbase.jobs.publishing`."""

from reelbase.jobs import reports_sql
from reelbase.jobs.maintenance_sql import after_maintenance_sql
from reelbase.jobs.shared_sql import (
    AWARD_CTES,
    CATALOGUE_CTES,
    DATABASE_CTES,
    row_counts,
)
from reelbase.operators.reports import PUBLISHED_REPORTS

PUBLISH_REPORTS = row_counts(
    {name: getattr(reports_sql, name.upper()) for name in PUBLISHED_REPORTS},
    "report_name",
    "row_count",
)


def _rows_as_text_sql(name: str) -> str:
    """Build SQL for a report's rows as JSON, using the enclosing query's twelve table CTEs."""
    query = getattr(reports_sql, name.upper())
    for ctes in (DATABASE_CTES, AWARD_CTES, CATALOGUE_CTES):
        query = query.replace(f"WITH {ctes}", "")
    return (
        f"SELECT '{name}' AS report_name, to_json(r)::TEXT AS content FROM ({query}) r"
    )


_ALL_REPORT_ROWS = " UNION ALL ".join(map(_rows_as_text_sql, PUBLISHED_REPORTS))

REFRESH_REPORTS = f"""
SELECT report_name, sum(earlier)::BIGINT AS rows_before,
       sum(greatest(later - earlier, 0))::BIGINT AS rows_added,
       sum(greatest(earlier - later, 0))::BIGINT AS rows_removed, sum(later)::BIGINT AS rows_after
FROM (
    SELECT report_name, sum(was) AS earlier, sum(now) AS later FROM (
        SELECT *, 1 AS was, 0 AS now FROM (WITH {DATABASE_CTES} {_ALL_REPORT_ROWS})
        UNION ALL SELECT *, 0, 1 FROM ({after_maintenance_sql(_ALL_REPORT_ROWS)})
        UNION ALL SELECT unnest({list(PUBLISHED_REPORTS)}), NULL, 0, 0
    )
    GROUP BY report_name, content
)
GROUP BY report_name
"""

KEYED_LAYOUT_REPORTS = f"""
SELECT 'nominations_per_film' AS report, film AS name, NULL::TEXT AS director,
       total_nominations AS total
FROM ({reports_sql.NOMINATIONS_PER_FILM})
UNION ALL
SELECT 'movies_with_directors', movie_name, director, NULL
FROM ({reports_sql.MOVIE_DIRECTOR_CREDITS})
UNION ALL
SELECT 'stars_in_winning_films', star, NULL, NULL FROM ({reports_sql.STARS_IN_WINNING_FILMS})
"""

"""DuckDB SQL equivalents of the jobs in :mod:`reelbase.jobs.network` with exact results."""

from reelbase.jobs.shared_sql import CATALOGUE_CTES

_EDGES_CTE = """
links AS (
    SELECT a.star_id AS star_a, b.star_id AS star_b, count(*) AS shared_movies
    FROM movie_stars a JOIN movie_stars b USING (movie_id) WHERE star_a <> star_b GROUP BY ALL
)"""

COSTAR_NETWORK = f"WITH {CATALOGUE_CTES}, {_EDGES_CTE} FROM links WHERE star_a < star_b"

COSTAR_COMPONENTS = f"""
WITH RECURSIVE {CATALOGUE_CTES}, {_EDGES_CTE},
smallest(star_id, component) USING KEY (star_id) AS (
    SELECT DISTINCT star_id, star_id FROM movie_stars
    UNION ALL
    SELECT star_b, min(changed.component)
    FROM smallest changed JOIN links ON star_a = changed.star_id
    JOIN recurring.smallest known ON known.star_id = star_b AND changed.component < known.component
    GROUP BY star_b
)
SELECT *, count(*) OVER (PARTITION BY component) AS component_size FROM smallest
"""

COSTAR_SEPARATION = f"""
WITH RECURSIVE {CATALOGUE_CTES}, {_EDGES_CTE},
centre AS (
    SELECT star_id FROM movie_stars GROUP BY star_id ORDER BY count(*) DESC, star_id LIMIT 1
),
reached(star_id, separation) USING KEY (star_id) AS (
    SELECT star_id, 0 FROM centre
    UNION ALL
    SELECT DISTINCT star_b, separation + 1 FROM reached JOIN links ON star_a = star_id
    WHERE star_b NOT IN (SELECT star_id FROM recurring.reached)
)
SELECT DISTINCT star_id, (FROM centre) AS centre_id, separation
FROM movie_stars LEFT JOIN reached USING (star_id)
"""

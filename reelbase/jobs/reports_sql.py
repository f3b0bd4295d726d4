"""DuckDB reference queries for :mod:`reelbase.jobs.reports`."""

from reelbase.jobs.shared_sql import AWARD_CTES, CATALOGUE_CTES, DATABASE_CTES

FILM_RATINGS = f"""
WITH {DATABASE_CTES}
SELECT film, (SELECT rating FROM imdb_movies WHERE movie_id = filmid) AS rating FROM films
"""

CEREMONY_NOMINATIONS = f"""
WITH {AWARD_CTES}
SELECT c.*, nomid, winner FROM ceremonies c LEFT JOIN nominations USING (ceremony)
"""

CATEGORY_NOMINATIONS = f"""
WITH {AWARD_CTES}
SELECT c.category, c.canonicalcategory, nomid, winner
FROM categories c LEFT JOIN nominations USING (category_id)
"""

NOMINEE_NOMINATIONS = f"""
WITH {AWARD_CTES}
SELECT name, nominee_type, nomid, winner FROM nominees LEFT JOIN nominations USING (nomineeids)
"""

FILM_NOMINATION_DETAILS = f"""
WITH {AWARD_CTES}
SELECT DISTINCT film, year, category, nomid, winner FROM films LEFT JOIN nominations USING (filmid)
"""

FILM_NOMINATIONS = f"""
WITH {AWARD_CTES}
SELECT DISTINCT film, year, category, winner FROM films JOIN nominations USING (filmid)
"""

NOMINATIONS_PER_FILM = f"""
WITH {AWARD_CTES}
SELECT film, count(nomid) AS total_nominations, count(DISTINCT nomid) AS distinct_nominations
FROM films LEFT JOIN nominations USING (filmid) GROUP BY film
"""

WINS_PER_CEREMONY_YEAR = f"""
WITH {AWARD_CTES}
SELECT year, count(*) AS wins, count(DISTINCT nomid) AS distinct_wins
FROM ceremonies JOIN nominations USING (ceremony) WHERE winner GROUP BY year
"""

CATEGORY_COUNTS = f"""
WITH {AWARD_CTES} SELECT category, count(*) AS nomination_count FROM nominations GROUP BY category
"""

TOP_RATED_NOMINATED = f"""
WITH {DATABASE_CTES}
SELECT DISTINCT movie_name, rating FROM imdb_movies WHERE movie_id IN (SELECT filmid FROM films)
"""

MOVIE_DIRECTOR_CREDITS = f"""
WITH {CATALOGUE_CTES}
SELECT movie_id, movie_name, director_id, director
FROM movie_directors NATURAL JOIN directors NATURAL JOIN imdb_movies
"""
DIRECTOR_MOVIE_CREDITS = MOVIE_DIRECTOR_CREDITS
MOVIES_WITH_DIRECTORS = f"SELECT movie_name, director FROM ({MOVIE_DIRECTOR_CREDITS})"

MOVIE_STAR_CREDITS = f"""
WITH {CATALOGUE_CTES}
SELECT movie_id, movie_name, star_id, star
FROM movie_stars NATURAL JOIN stars NATURAL JOIN imdb_movies
"""
STAR_MOVIE_CREDITS = MOVIE_STAR_CREDITS

MOVIE_GENRE_TAGS = f"""
WITH {CATALOGUE_CTES}
SELECT movie_id, movie_name, genre_id, genre
FROM movie_genres NATURAL JOIN genres NATURAL JOIN imdb_movies
"""
GENRE_MOVIE_TAGS = MOVIE_GENRE_TAGS

MULTI_DIRECTOR_MOVIES = f"""
WITH {CATALOGUE_CTES}
SELECT movie_name, count(*) AS director_count FROM movie_directors NATURAL JOIN imdb_movies
GROUP BY movie_name HAVING director_count > 1
"""

STARS_IN_WINNING_FILMS = f"""
WITH {DATABASE_CTES}
SELECT DISTINCT star FROM movie_stars NATURAL JOIN stars
WHERE movie_id IN (SELECT filmid FROM nominations WHERE winner)
"""

ABOVE_AVERAGE_MOVIES = f"""
WITH {CATALOGUE_CTES}
SELECT movie_name, rating FROM imdb_movies
QUALIFY rating * count(rating) OVER () > sum(rating) OVER ()
"""

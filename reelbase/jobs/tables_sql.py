"""DuckDB SQL equivalents of the jobs in :mod:`reelbase.jobs.tables`."""

from reelbase.jobs.shared_sql import AWARD_CTES, CATALOGUE_CTES

BUILD_CEREMONIES = f"WITH {AWARD_CTES} FROM ceremonies"
BUILD_FILMS = f"WITH {AWARD_CTES} FROM films"
BUILD_CATEGORIES = f"WITH {AWARD_CTES} FROM categories"
BUILD_NOMINEES = f"WITH {AWARD_CTES} FROM nominees"
BUILD_NOMINATIONS = f"WITH {AWARD_CTES} FROM nominations"
BUILD_DIRECTORS = f"WITH {CATALOGUE_CTES} FROM directors"
BUILD_MOVIE_DIRECTORS = f"WITH {CATALOGUE_CTES} FROM movie_directors"
BUILD_STARS = f"WITH {CATALOGUE_CTES} FROM stars"
BUILD_MOVIE_STARS = f"WITH {CATALOGUE_CTES} FROM movie_stars"
BUILD_GENRES = f"WITH {CATALOGUE_CTES} FROM genres"
BUILD_MOVIE_GENRES = (
    f"WITH {CATALOGUE_CTES} FROM movie_genres JOIN genres USING (genre_id)"
)
BUILD_IMDB_MOVIES = f"WITH {CATALOGUE_CTES} FROM imdb_movies"

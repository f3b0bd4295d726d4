"""Shared CTEs and SQL helpers for the jobs' DuckDB reference queries.

The reference queries are deliberately naive, using unpruned joins, windows and row-by-row
recursion, so that they verify the optimisations in the Spark code.
"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]+"


def strip_sql(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}|{_WHITESPACE_PATTERN}$', '', 'g')"


def normalise_text_sql(expr: str) -> str:
    return f"lower({strip_sql(expr)})"


def items(column: str) -> str:
    return f"list_transform(string_split({column}, ','), lambda item: trim(item, ' '))"


def ratio(numerator: str, denominator: str) -> str:
    """Build SQL for a non-negative ratio of integers, rounded half up to two decimal places."""
    return f"(((200 * ({numerator})::HUGEINT + ({denominator})) // nullif(2 * ({denominator}), 0))::DOUBLE / 100)"


MEAN_RATING = ratio("sum(rating * 10)", "10 * count(rating)")
MOVIE_COLUMNS = (
    "movie_id, movie_name, certificate, runtime, rating, votes, gross_in_dollars"
)


def build_catalogue_ctes(listings_table: str) -> str:
    """Build the CTEs that derive the seven catalogue tables from ``listings_table``."""
    people_ctes = ",\n".join(f"""
{role}_pairs AS (
    SELECT movie_id, unnest({items(f"{role}_id")}) AS id, unnest({items(role)}) AS name
    FROM {listings_table}
),
{role}s AS (
    SELECT id AS {role}_id, min(name) AS {role} FROM {role}_pairs
    WHERE id <> '' AND name <> '' GROUP BY id
),
movie_{role}s AS (
    SELECT DISTINCT movie_id, id AS {role}_id FROM {role}_pairs
    WHERE id <> '' AND movie_id IS NOT NULL
)""" for role in ("director", "star"))
    return f"""{people_ctes},
genre_items AS (SELECT movie_id, unnest({items("genre")}) AS genre FROM {listings_table}),
genres AS (
    SELECT (row_number() OVER (ORDER BY genre))::INT AS genre_id, genre
    FROM genre_items WHERE genre <> '' GROUP BY genre
),
movie_genres AS (
    SELECT DISTINCT movie_id, genre_id FROM genre_items JOIN genres USING (genre)
    WHERE movie_id IS NOT NULL
),
imdb_movies AS (
    SELECT {MOVIE_COLUMNS} FROM {listings_table} WHERE movie_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (
        PARTITION BY movie_id
        ORDER BY votes DESC NULLS LAST, movie_name, certificate, runtime, rating, gross_in_dollars
    )
)"""


CATALOGUE_CTES = build_catalogue_ctes("movie_listings")

AWARD_CTES = """
ceremonies AS (SELECT ceremony, year, class FROM award_entries),
films AS (SELECT filmid, film, year FROM award_entries WHERE filmid IS NOT NULL),
categories AS (
    SELECT (row_number() OVER (ORDER BY category, canonicalcategory))::INT AS category_id,
           category, canonicalcategory
    FROM award_entries GROUP BY category, canonicalcategory
),
nominees AS (
    SELECT nomineeids, name, if(name = film, 'FILM', 'PERSON') AS nominee_type
    FROM award_entries WHERE nomineeids IS NOT NULL
),
nominations AS (
    SELECT nomid, ceremony, category_id, category, canonicalcategory, nomineeids, filmid, winner
    FROM award_entries JOIN categories USING (category, canonicalcategory)
)"""

DATABASE_CTES = f"{CATALOGUE_CTES}, {AWARD_CTES}"

MERGED_CTES = f"""
titled_listings AS (SELECT *, {normalise_text_sql("movie_name")} AS movie_name_clean FROM movie_listings),
titled_entries AS (SELECT *, {normalise_text_sql("film")} AS movie_name_clean FROM award_entries),
merged AS (
    SELECT l.*, nomid, ceremony, e.year AS oscar_year, class, canonicalcategory, category, film,
           filmid, name, nomineeids, if(winner, 1, 0) AS winner
    FROM titled_listings l LEFT JOIN titled_entries e USING (movie_name_clean)
),
kept AS (FROM merged WHERE year >= 2000 AND rating >= 7.0)"""

VIEW_FILTER_CONDITION = """(
    year >= coalesce(year_from, 2000) AND year <= coalesce(year_to, year)
    AND rating >= coalesce(min_rating, 7.0)
    AND (only_winners IS NOT TRUE OR winner = 1)
    AND (coalesce(list_count(genres), 0) = 0
         OR len(list_filter(genres, lambda wanted: contains(genre, wanted))) > 0)
)"""

SEARCH_CTES = """
found AS (
    SELECT view_id, l.* FROM saved_views JOIN movie_listings l
    ON search_text <> '' AND lower(movie_name) LIKE '%' || lower(search_text) || '%'
),
labels AS (
    SELECT view_id, movie_name || ' (' || coalesce(year::TEXT, 'unknown') || ')' AS display,
           movie_id
    FROM found
    QUALIFY 1 = row_number() OVER (
        PARTITION BY view_id, display ORDER BY rating NULLS FIRST, movie_id DESC NULLS FIRST
    )
)"""


def requested_keys_sql(kind: str) -> str:
    return f"(SELECT lookup_key FROM lookup_requests WHERE kind = '{kind}')"


def row_counts(queries: dict[str, str], label_column: str, count_column: str) -> str:
    return "\nUNION ALL ".join(
        f"SELECT '{label}' AS {label_column}, count(*) AS {count_column} FROM ({query})"
        for label, query in queries.items()
    )

"""Expected row order for each sorted result."""

from collections.abc import Mapping, Sequence

# A "-" prefix sorts descending. Nulls sort last unless the column has a "!" suffix.
EXPECTED_SORT_ORDERS = {
    "ceremony_nominations": "ceremony",
    "film_nomination_details": "film",
    "film_nominations": "film category",
    "nominations_per_film": "-total_nominations",
    "wins_per_ceremony_year": "-wins",
    "category_counts": "-nomination_count",
    "top_rated_nominated": "-rating!",
    "movie_director_credits": "movie_name",
    "director_movie_credits": "director",
    "movies_with_directors": "movie_name",
    "movie_star_credits": "movie_name",
    "star_movie_credits": "star",
    "movie_genre_tags": "movie_name",
    "genre_movie_tags": "genre",
    "above_average_movies": "-rating",
    "director_filmography": "director -year",
    "actor_filmography": "actor -year",
    "filter_options": "genre",
    "genre_options": "genre",
    "winning_movies_per_year": "year",
    "genre_success_rate": "-success_rate genre",
    "director_summary": "-avg_rating",
    "directors_page": "-avg_rating",
    "top_rated_directors": "-avg_rating director",
    "top_actors_by_wins": "-oscar_wins actor",
    "search_movies": "view_id -rating",
    "audit_history": "-log_id",
}


def assert_sort_order(name: str, rows: Sequence[Mapping]) -> None:
    """Assert that a stable sort on the expected sort keys leaves the row order unchanged."""
    sorted_rows = list(rows)
    for sort_key in reversed(EXPECTED_SORT_ORDERS.get(name, "").split()):
        column = sort_key.strip("-!")
        nulls = [row for row in sorted_rows if row[column] is None]
        non_nulls = [row for row in sorted_rows if row[column] is not None]
        non_nulls.sort(key=lambda row: row[column], reverse=sort_key.startswith("-"))
        sorted_rows = nulls + non_nulls if sort_key.endswith("!") else non_nulls + nulls
    assert sorted_rows == list(
        rows
    ), f"{name} is not sorted by {EXPECTED_SORT_ORDERS[name]}"

"""Fuzzy matching of unmatched nominated titles to catalogue titles at edit distance one.

To avoid pairwise comparison, each title is expanded into signatures that two titles share exactly
when they are one edit apart. Joining on signatures yields the matches with almost no false
positives, regardless of how many titles are similar.

Spark estimates the size of exploded rows from their source, so it would broadcast far more data
than estimated. The joins on title halves and signatures therefore use a sort-merge join hint.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    count_distinct,
    explode,
    left,
    length,
    levenshtein,
    lit,
    overlay,
    right,
    sequence,
    shiftright,
    transform,
    xxhash64,
)

from reelbase.functions.text import folded
from reelbase.plans.joins import lookup
from reelbase.sources.scratch import materialise


def find_fuzzy_title_matches(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Return every pair of an unmatched ``film_key`` and a ``listing_key`` at edit distance one.

    An edit inserts, deletes or replaces one code point. ``entries`` counts the award entries for
    the film key, and ``movies`` counts the distinct movies for the listing key.
    """
    titles = listings.select(folded("movie_name").alias("listing_key"), "movie_id")
    titles = titles.filter(col("listing_key") != "").groupBy("listing_key")
    titles = materialise(titles.agg(count_distinct("movie_id").alias("movies")))

    films = entries.select(folded("film").alias("film_key")).filter(
        col("film_key") != ""
    )
    films = films.groupBy("film_key").agg(count("*").alias("entries"))
    films = materialise(
        films.join(titles, col("film_key") == col("listing_key"), "left_anti")
    )

    film_key = col("film_key")
    listing_key = col("listing_key")
    # Titles explode to a signature per character, so carry the title's hash to keep rows small.
    film_hash = xxhash64(film_key).alias("film")
    listing_hash = xxhash64(listing_key).alias("listing")
    film_signatures = films.select(
        film_hash, explode(_film_signatures(film_key)).alias("signature")
    )
    listing_signatures = _filter_candidate_titles(titles, films).select(
        listing_hash, explode(_listing_signatures(listing_key)).alias("signature")
    )
    pairs = (
        listing_signatures.join(film_signatures.hint("merge"), "signature")
        .select("film", "listing")
        .distinct()
    )
    pairs = lookup(pairs, films.select("*", film_hash), "film")
    pairs = lookup(pairs, titles.select("*", listing_hash), "listing")
    # Verify the edit distance on the strings to rule out title and signature hash collisions.
    matches = pairs.filter(levenshtein(film_key, listing_key, 1) == 1)
    return matches.select("film_key", "listing_key", "entries", "movies")


def _filter_candidate_titles(titles: DataFrame, films: DataFrame) -> DataFrame:
    """Keep titles that share their first or last half with a film, as one edit preserves a half.

    This blocking step costs four rows per title and avoids per-character signatures for most titles.
    """

    def explode_blocking_keys(key: Column) -> Column:
        hashes = []
        for shorter_length in (length(key), length(key) - 1):
            half_length = shiftright(shorter_length, 1)
            hashes.append(
                xxhash64(shorter_length, lit("first"), left(key, half_length))
            )
            hashes.append(
                xxhash64(shorter_length, lit("last"), right(key, half_length))
            )
        return explode(array(*hashes)).alias("half")

    film_halves = (
        films.select(explode_blocking_keys(col("film_key"))).distinct().hint("merge")
    )
    listing_halves = titles.select("*", explode_blocking_keys(col("listing_key")))
    return (
        lookup(listing_halves, film_halves, "half", "left_semi").drop("half").distinct()
    )


def _listing_signatures(key: Column) -> Column:
    """Return signatures for the full title (as position 0) and each single-character deletion."""
    full_signature = array(xxhash64(lit(0), key))
    return concat(
        full_signature,
        _map_positions(key, 0, lambda pos: xxhash64(pos, _delete_char_at(key, pos))),
    )


def _film_signatures(key: Column) -> Column:
    """Return signatures that match titles one substitution, insertion or deletion away."""
    return concat(
        _map_positions(key, 0, lambda pos: xxhash64(pos, _delete_char_at(key, pos))),
        _map_positions(key, 1, lambda pos: xxhash64(pos, key)),
        _map_positions(key, 0, lambda pos: xxhash64(lit(0), _delete_char_at(key, pos))),
    )


def _map_positions(
    key: Column, extra_positions: int, signature_fn: Callable[[Column], Column]
) -> Column:
    return transform(sequence(lit(1), length(key) + extra_positions), signature_fn)


def _delete_char_at(key: Column, position: Column) -> Column:
    return overlay(key, lit(""), position, 1)

import re
from itertools import product

from reelbase.operators.near_titles import find_fuzzy_title_matches
from tests.compare import get_physical_plan, collect_rows
from tests.samples import FILM_FRAMES
from tests.tables import create_input_df


def collect_title_matches(spark, listing_titles, nominated_titles):
    listings = create_input_df(
        spark, "movie_listings", [{"movie_name": title} for title in listing_titles]
    )
    entries = create_input_df(
        spark, "award_entries", [{"film": title} for title in nominated_titles]
    )
    return sorted(
        collect_rows(
            find_fuzzy_title_matches(listings, entries), "film_key", "listing_key"
        )
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_short_title_matches_agree_with_brute_force_edit_distance(spark):
    alphabet = f"aя{FILM_FRAMES}"
    titles = [
        "".join(chars)
        for length in range(1, 6)
        for chars in product(alphabet, repeat=length)
    ]
    listing_titles = titles[::2]
    nominated_titles = titles[1::2]
    expected = sorted(
        pair
        for pair in product(nominated_titles, listing_titles)
        if edit_distance(*pair) == 1
    )
    assert (
        collect_title_matches(
            spark, listing_titles, nominated_titles + listing_titles[:5]
        )
        == expected
    )


def test_long_titles_are_compared_without_truncation(spark):
    prefix = "the long road " * 150
    listing_titles = [prefix + "home", prefix + "west"]
    assert collect_title_matches(spark, listing_titles, [prefix + "hom"]) == [
        (prefix + "hom", prefix + "home")
    ]


def test_exploded_titles_are_not_broadcast(spark):
    listings = create_input_df(
        spark, "movie_listings", [{"movie_name": "Alpha", "movie_id": "m1"}]
    )
    matches = find_fuzzy_title_matches(
        listings, create_input_df(spark, "award_entries", [{"film": "Alpho"}])
    )
    assert collect_rows(matches) == [("alpho", "alpha", 1, 1)]
    joins = re.findall(
        r"(\w+Join).*\nLeft keys \[\d+\]: \[(signature|half)#",
        get_physical_plan(matches),
    )
    assert set(joins) == {("SortMergeJoin", "signature"), ("SortMergeJoin", "half")}

import re
from decimal import ROUND_HALF_UP, Decimal

import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from reelbase.functions.lists import explode_items, explode_people
from reelbase.functions.numbers import rounded_ratio
from reelbase.functions.text import WHITE_SPACE, matches_search, title_key, win_flag
from tests.compare import collect_rows
from tests.samples import FILM_FRAMES
from tests.tables import create_input_df

few_examples = settings(max_examples=5, deadline=None, database=None)


def evaluate_expression(spark, expression, **columns):
    df = spark.createDataFrame(pa.table(columns))
    return [value for (value,) in df.select(expression).collect()]


def test_white_space_matches_unicode_property():
    characters = "".join(map(chr, range(0x10000)))
    assert WHITE_SPACE == "".join(regex.findall(r"\p{White_Space}", characters))


def test_title_key_only_lowercases_and_trims(spark):
    titles = [f"{WHITE_SPACE}A  B{WHITE_SPACE}", "ÉLO", "İSTANBUL", "ΟΔΟΣ", "", " "]
    keys = evaluate_expression(spark, title_key("title"), title=[*titles, None])
    assert keys == [*(title.strip().lower() for title in titles), None]


def test_win_flag_parses_free_text(spark):
    wins = ["True", " YES ", "y", "1", "1.0", "10", "Winner", "not a winner", "untrue"]
    losses = [None, "", "False", "0", "0.0", "no", "n", "t", "won", "yes!"]
    flags = evaluate_expression(spark, win_flag(col("text")), text=wins + losses)
    assert flags == [1] * len(wins) + [0] * len(losses)


def test_win_flag_handles_booleans_and_floats(spark):
    assert evaluate_expression(spark, win_flag(col("v")), v=[True, False, None]) == [
        1,
        0,
        0,
    ]
    assert evaluate_expression(
        spark, win_flag(col("v")), v=[1.0, 0.0, float("nan")]
    ) == [1, 0, 0]


search_terms = st.text(f"ab%%__\\.(*[$\n{FILM_FRAMES}", max_size=4)


@few_examples
@given(st.lists(search_terms, min_size=25, max_size=25, unique=True))
def test_search_matches_reference_regex(spark, terms):
    def reference_match(title, term):
        pattern = "".join(
            {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in term
        )
        return re.search(pattern, title, re.DOTALL) is not None

    titles, searches = zip(*((f"a{title}b", term) for title in terms for term in terms))
    actual = evaluate_expression(
        spark, matches_search(col("t"), col("s")), t=titles, s=searches
    )
    assert actual == list(map(reference_match, titles, searches))


def test_search_with_many_wildcards_does_not_backtrack(spark):
    search = matches_search(col("title"), lit("a%" * 30 + "b"))
    assert evaluate_expression(spark, search, title=["a" * 5000, "a" * 5000 + "b"]) == [
        False,
        True,
    ]


@few_examples
@given(
    st.lists(
        st.tuples(st.integers(-(10**12), 10**12), st.integers(1, 10**6)), max_size=50
    )
)
def test_ratio_rounds_exact_halves_away_from_zero(spark, pairs):
    numerators, denominators = zip(
        *pairs, (1005, 1000), (-1005, 1000), (2**62, 2**61), (0, 3)
    )
    ratios = evaluate_expression(
        spark, rounded_ratio(col("a"), col("b")), a=numerators, b=denominators
    )
    assert ratios == [
        float((Decimal(a) / b).quantize(Decimal("0.01"), ROUND_HALF_UP))
        for a, b in zip(numerators, denominators)
    ]


def test_ratio_with_zero_denominator_is_null(spark):
    assert evaluate_expression(
        spark, rounded_ratio(col("a"), col("b")), a=[1], b=[0]
    ) == [None]


def test_explode_items_trims_spaces_but_not_tabs(spark):
    listings = create_input_df(
        spark, "movie_listings", [{"genre": " A ,,B\t"}, {"genre": None}]
    )
    assert collect_rows(explode_items(listings, "genre")) == [("A",), ("B\t",)]
    assert collect_rows(explode_items(listings, "genre", keep_empty=True)) == [
        ("A",),
        ("",),
        ("B\t",),
    ]


def test_comma_in_name_shifts_subsequent_names(spark):
    rows = [{"star": "Sam, Jr., Tay", "star_id": "s1,s2"}, {"star_id": "s3"}]
    assert collect_rows(
        explode_people(create_input_df(spark, "movie_listings", rows), "star")
    ) == [
        (1, "s1", "Sam"),
        (2, "s2", "Jr."),
        (3, None, "Tay"),
        (1, "s3", None),
    ]

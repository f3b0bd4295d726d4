"""Test graph metrics against brute-force results computed from the edge lists of small graphs."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, concat, expr, lit

from reelbase.jobs.tables import build_movie_stars
from reelbase.operators import communities, network, partners
from reelbase.operators.database import Database
from tests.compare import collect_multiset, get_physical_plan, collect_rows
from tests.tables import create_input_df


def create_credits_df(spark, casts):
    pairs = [(f"m{i}", star) for i, cast in enumerate(casts) for star in set(cast)]
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*pairs))), ["movie_id", "star_id"])
    )


def compute_edge_weights(credits):
    casts = defaultdict(list)
    for movie, star in collect_rows(credits):
        casts[movie].append(star)
    return Counter(pair for cast in casts.values() for pair in permutations(cast, 2))


def modularity(weights, community_by_star):
    total_weight = sum(weights.values())
    volumes = Counter()
    for (star, _), weight in weights.items():
        volumes[community_by_star[star]] += weight
    internal_weight = sum(
        weight
        for (a, b), weight in weights.items()
        if community_by_star[a] == community_by_star[b]
    )
    return internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes.values()
    )


def make_path_graph(length, seed=0):
    stars = random.Random(seed).sample([f"s{i:04d}" for i in range(length)], length)
    return stars, list(zip(stars, stars[1:]))


def test_long_path_is_one_connected_component(spark):
    _, casts = make_path_graph(1000)
    result = network.components(
        create_credits_df(spark, [*casts, ["alone"], ["y", "x"]])
    )
    expected = {("s0000", 1000): 1000, ("alone", 1): 1, ("x", 2): 2}
    assert collect_multiset(result, "component", "component_size") == expected


def test_separation_has_no_limit_on_path_length(spark):
    stars, casts = make_path_graph(40)
    result = network.separation(
        create_credits_df(spark, [*casts, stars[:1], stars[:1], ["x", "y"]])
    )
    expected = {star: distance for distance, star in enumerate(stars)} | {
        "x": None,
        "y": None,
    }
    assert sorted(collect_rows(result, "star_id", "separation")) == sorted(
        expected.items()
    )
    assert set(collect_rows(result, "centre_id")) == {(stars[0],)}


@pytest.mark.parametrize("graph", ["small_dir", "odd_dir", "hub_and_chain"])
def test_influence_is_within_one_percent_of_exact_pagerank(spark, request, graph):
    if graph == "hub_and_chain":
        spokes = [["hub", f"fan{i}"] for i in range(300)]
        credits = create_credits_df(
            spark, [*spokes, *make_path_graph(30)[1], ["alone"]]
        )
    else:
        credits = build_movie_stars(spark, request.getfixturevalue(graph))
    weights = compute_edge_weights(credits)
    stars = sorted({star for star, _ in weights})
    adjacency = np.array([[weights[a, b] for b in stars] for a in stars])
    coefficients = np.eye(len(stars)) - 0.85 * adjacency / adjacency.sum(axis=0)
    exact_scores = np.linalg.solve(coefficients, np.full(len(stars), 0.15))

    ids, costars, scores = zip(*sorted(collect_rows(network.influence(credits))))
    assert list(ids) == stars
    assert list(costars) == np.count_nonzero(adjacency, axis=0).tolist()
    np.testing.assert_allclose(scores, exact_scores, rtol=0.01)


def test_influence_iterations_do_not_reshuffle_credits(spark, as_if_large, monkeypatch):
    plans, materialise = [], network.materialise

    def materialise_spy(df):
        plans.append(get_physical_plan(df))
        return materialise(df)

    monkeypatch.setattr(network, "materialise", materialise_spy)
    result = network.influence(create_credits_df(spark, [["a", "b", "c"], ["alone"]]))
    assert sorted(collect_rows(result)) == [
        (star, 2, pytest.approx(1)) for star in "abc"
    ]
    assert len(plans) > 1
    assert not any(
        "ENSURE_REQUIREMENTS" in plan or "partitioning(movie" in plan for plan in plans
    )


def test_large_cast_avoids_pairwise_expansion(spark):
    cast_size = 200_000
    large_cast = spark.range(cast_size).selectExpr(
        "'giant' AS movie_id", "concat('s', id) AS star_id"
    )
    star_credits = large_cast.union(
        create_credits_df(spark, [["s1", "s2", "outsider"]])
    )
    counts = collect_multiset(partners.count_distinct_costars(star_credits), "costars")
    assert counts == {(cast_size - 1,): cast_size - 2, (cast_size,): 2, (2,): 1}

    director_credits = star_credits.select(
        "movie_id", concat(lit("d"), "star_id").alias("director_id")
    )
    movies = [{"movie_id": "giant", "rating": 7.0}, {"movie_id": "m0", "rating": 8.1}]
    tables = {
        "movie_stars": star_credits,
        "movie_directors": director_credits,
        "imdb_movies": create_input_df(spark, "movie_listings", movies),
        "nominations": create_input_df(
            spark, "award_entries", [{"filmid": "giant", "winner": True}]
        ),
    }
    pairs = sorted(collect_rows(partners.director_star_partnerships(Database(tables))))
    assert pairs == [(d, s, 2, 7.55, 1) for d in ("ds1", "ds2") for s in ("s1", "s2")]


def test_overlapping_large_casts_avoid_pairwise_expansion(spark):
    first_cast, second_cast = (
        spark.range(start, start + 200_000).selectExpr(
            f"'g{start}' AS movie_id", "'s' || id"
        )
        for start in (0, 50_000)
    )
    credits = (
        create_credits_df(spark, [["s1", "s2", "s249999", "outsider"]])
        .union(first_cast)
        .union(second_cast)
    )
    counts = dict(
        collect_rows(
            partners.count_distinct_costars(credits).groupBy("costars").count()
        )
    )
    assert counts == {249_999: 150_000, 199_999: 99_997, 200_001: 2, 200_002: 1, 3: 1}


def test_costar_counts_are_exact_with_many_large_casts(spark, monkeypatch):
    monkeypatch.setattr(partners, "SMALL_CAST", 4)
    rng = random.Random(6)
    stars = [f"s{i}" for i in range(150)]
    credits = create_credits_df(
        spark, [rng.sample(stars, rng.randint(2, 9)) for _ in range(60)]
    )
    expected = Counter(star for star, _ in compute_edge_weights(credits))
    assert dict(collect_rows(partners.count_distinct_costars(credits))) == expected


@pytest.mark.parametrize("rivals, home", [(2, "alone"), (6, "steady")])
def test_star_is_assigned_best_community_even_if_never_largest_in_a_cast(
    spark, rivals, home
):
    casts = [
        ["star", "steady-1", "steady-2"]
        + [
            f"c{movie}.{group}-{member}"
            for group in range(rivals)
            for member in range(3)
        ]
        for movie in range(8)
    ]
    credits = create_credits_df(spark, [*casts, [f"far-{i}" for i in range(100)]])
    initial_community = expr(
        f"if(star_id = 'star', '{home}', substring_index(star_id, '-', 1))"
    )
    stars = network.compute_star_strengths(credits).select(
        "star_id", "strength", initial_community.alias("community")
    )
    total_weight = sum(compute_edge_weights(credits).values())
    reassigned = communities._reassign_stars(
        communities._join_credit_communities(credits, stars), total_weight, seed=0
    )
    assert dict(collect_rows(reassigned, "star_id", "community"))["star"] == "steady"


def test_recovers_planted_communities_connected_by_hub(spark):
    rng, casts = random.Random(5), []
    groups = [[f"t{group}-{member}" for member in range(15)] for group in range(12)]
    for group in groups * 30:
        guest = rng.choice(["celebrity", rng.choice(rng.choice(groups))])
        casts.append(rng.sample(group, 4) + [guest] * (rng.random() < 0.3))
    credits = create_credits_df(spark, casts)

    detected = dict(
        collect_rows(communities.communities(credits), "star_id", "community")
    )
    ground_truth = {star: star.split("-")[0] for star in detected}
    weights = compute_edge_weights(credits)
    assert modularity(weights, detected) > 0.95 * modularity(weights, ground_truth)
    assert all(len({detected[star] for star in group}) == 1 for group in groups)


def test_community_metrics_cover_all_stars_and_are_independent_of_partitioning(
    spark, odd_dir, configure
):
    credits = build_movie_stars(spark, odd_dir)
    result = sorted(collect_rows(communities.communities(credits)))
    community_by_star = {star: label for star, label, _, _ in result}
    weights = compute_edge_weights(credits)
    assert [row[:1] for row in result] == sorted(collect_multiset(credits, "star_id"))
    for star, label, size, internal_share in result:
        members = [
            other for other in community_by_star if community_by_star[other] == label
        ]
        strength = sum(weights[star, other] for other in community_by_star)
        internal_weight = sum(weights[star, other] for other in members)
        assert (label, size) == (min(members), len(members))
        assert internal_share == (internal_weight / strength if strength else None)

    configure({"spark.sql.shuffle.partitions": "3"})
    assert (
        sorted(collect_rows(communities.communities(credits.repartition(5)))) == result
    )


def test_reassignment_shuffles_once_by_cast_and_once_by_star(spark, as_if_large):
    credits = create_credits_df(spark, [["a", "b"], ["a", "b"], ["x", "y"]])
    stars = network.compute_star_strengths(credits).withColumn(
        "community", col("star_id")
    )
    credit_communities = communities._join_credit_communities(
        credits, stars
    ).localCheckpoint()
    reassigned = communities._reassign_stars(credit_communities, 6, seed=0)
    assert get_physical_plan(reassigned).count(") Exchange") == 2
    assert dict(collect_rows(reassigned, "star_id", "community")) == {
        "a": "b",
        "b": "a",
        "x": "y",
        "y": "x",
    }


def test_communities_are_independent_of_cast_size_threshold(spark, monkeypatch):
    rng = random.Random(8)
    stars = [f"s{i}" for i in range(80)]
    credits = create_credits_df(
        spark, [rng.sample(stars, rng.randint(1, 9)) for _ in range(40)]
    )
    monkeypatch.setattr(communities, "PAIRS_PER_BLOCK", 5000)
    baseline = collect_multiset(communities.communities(credits, min_progress=0.5))
    monkeypatch.setattr(communities, "SMALL_CAST", 6)
    assert (
        collect_multiset(communities.communities(credits, min_progress=0.5)) == baseline
    )
    assert 1 < len({community for _, community, _, _ in baseline}) < len(baseline)

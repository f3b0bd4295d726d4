"""Graph analytics jobs for the co-star network."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelbase.jobs.stored import derive_database
from reelbase.operators import communities, network
from reelbase.sources.scratch import materialise_and_clean_up


def costar_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the co-star edge list, with the number of shared movies for each pair."""
    return network.build_costar_edges(derive_database(spark, data_dir)["movie_stars"])


def costar_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the co-star graph."""
    return _run_graph_algorithm(spark, data_dir, network.components)


def costar_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each star's degrees of separation from the most credited star."""
    return _run_graph_algorithm(spark, data_dir, network.separation)


def costar_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each star's PageRank centrality, weighted by shared movies."""
    return _run_graph_algorithm(spark, data_dir, network.influence)


def costar_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of stars who mostly work with each other."""
    return _run_graph_algorithm(spark, data_dir, communities.communities)


def _run_graph_algorithm(
    spark: SparkSession, data_dir: str, measure: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    credits = derive_database(spark, data_dir)["movie_stars"]
    return materialise_and_clean_up(spark, lambda: measure(credits))

"""Connected components of a graph of any size and shape."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from reelbase.plans.joins import lookup
from reelbase.sources.scratch import materialise


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewire ``high`` -> ``low`` edges until each vertex points to its component's minimum id.

    The minimum id of a component gets no row. Uses the large-star and small-star operations of
    Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), which converge in a
    logarithmic number of iterations even on a long chain.
    """
    edges = materialise(edges.filter(col("high") != col("low")))
    while True:
        edges = materialise(_rewire_edges(edges))
        if edges.filter("moved").isEmpty():
            return edges.select("high", "low")


def _rewire_edges(edges: DataFrame) -> DataFrame:
    """Run one large-star and small-star iteration. ``moved`` flags the edges that changed."""
    high = col("high")
    low = col("low")
    lowest = col("lowest")

    def find_min_neighbours(df: DataFrame, key_alias: str) -> DataFrame:
        return df.groupBy(high.alias(key_alias)).agg(F.min(low).alias("lowest"))

    # Large-star: redirect each edge from its low vertex to that vertex's minimum neighbour.
    large_star = lookup(edges, find_min_neighbours(edges, "low"), "low", "left").select(
        high, coalesce(lowest, low).alias("low"), lowest.isNotNull().alias("moved")
    )
    large_star = large_star.groupBy(high, low).agg(F.max("moved").alias("moved"))
    # Small-star: link each vertex and its other lower neighbours to its minimum neighbour.
    small_star = lookup(
        large_star, find_min_neighbours(large_star, "high"), "high"
    ).select(
        when(low == lowest, high).otherwise(low).alias("high"),
        lowest.alias("low"),
        (col("moved") | (low != lowest)).alias("moved"),
    )
    return small_star.groupBy(high, low).agg(F.max("moved").alias("moved"))

"""Connected components using only joins and aggregations.

Uses the alternating large-star/small-star algorithm from Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). A chain of n nodes converges in about log n iterations. Neighbours are
reduced to their minimum before the shuffle, so there is no limit on node degree.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    when,
)

from ordermason.llm.scale import stored
from ordermason.operators.keys import join_skewed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest reachable node.

    ``edges`` has two columns of the same orderable type. Edge direction, duplicates, self-loops and
    edges with null endpoints are ignored. The smallest node of each component is omitted from the
    result, so a node with no row is its own component id.
    """
    endpoint_cols = edges.columns
    star_edges = stored(
        edges.select(
            greatest(*endpoint_cols).alias("node"),
            least(*endpoint_cols).alias("component"),
        )
        .filter(col("node") != col("component"))
        .distinct()
    )
    while not _is_star_forest(star_edges):
        star_edges = stored(_small_star(_large_star(star_edges)))
    return star_edges


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("node").alias(join_key)).agg(
        F.min("component").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    joined_df = join_skewed(
        edges, _find_min_neighbours(edges, "component"), ["component"]
    )
    return joined_df.select("node", coalesce("lowest", "component").alias("component"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other smaller neighbours to its minimum neighbour."""
    larger_endpoint = when(col("component") == col("lowest"), col("node"))
    return (
        join_skewed(edges, _find_min_neighbours(edges, "node"), ["node"], "inner")
        .select(
            coalesce(larger_endpoint, "component").alias("node"),
            col("lowest").alias("component"),
        )
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges.select("node", lit(True).alias("is_upper")).union(
        edges.select("component", lit(False))
    )
    not_converged = (bool_or("is_upper") & (count("*") > 1)).alias("unsettled")
    return endpoints_df.groupBy("node").agg(not_converged).filter("unsettled").isEmpty()

"""Connected components using the large-star/small-star algorithm.

From Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The steps rewire
edges towards smaller nodes until every component is a star around its minimum node. The number of
edges never grows, and the number of iterations is logarithmic in the path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import lookup
from tickloom.workspace import materialize

# Edges are (high, low) with high > low.


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    both_directions = F.create_map("high", "low", "low", "high")
    return edges.select(F.explode(both_directions).alias("node", "neighbor"))


def _min_neighbors(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(node_col)).agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbors to its minimum neighbor."""
    edges_with_min = lookup(edges, _min_neighbors(edges, "low"), ["low"])
    return edges_with_min.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's smaller neighbors to its minimum neighbor."""
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    edges_with_min = lookup(edges, _min_neighbors(edges, "high"), ["high"], "inner")
    return edges_with_min.select(
        new_high.alias("high"), F.col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbor has exactly one edge."""
    violates_star = (F.min("neighbor") < F.col("node")) & (F.count("*") > 1)
    nodes = _symmetrize_edges(edges).groupBy("node").agg(violates_star.alias("tangled"))
    return nodes.filter("tangled").isEmpty()


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Return ``(node, component)`` rows for a two-column edge list.

    The component ID is its minimum node. Edges are undirected, and nodes with only self-loops are
    excluded.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.filter(F.col(src_col) != F.col(dst_col)).select(
        F.greatest(src_col, dst_col).alias("high"),
        F.least(src_col, dst_col).alias("low"),
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)), "components")
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.least("node", F.min("neighbor")).alias("component"))
    )

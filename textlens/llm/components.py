"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from textlens.llm.corpus import lookup_join, checkpoint_and_release_shuffles


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the minimum node in its component.

    Roots themselves get no row. The number of iterations is logarithmic in the component size, the
    edge count never grows, and no node's adjacency list is collected in one place.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = checkpoint_and_release_shuffles(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        edges = checkpoint_and_release_shuffles(_small_star(_large_star(edges)))
    return edges


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, root, root, node) AS (node, neighbour)")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    degrees = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    )
    return degrees.filter("degree > 1 AND least < node").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("least")
    )
    joined = lookup_join(edges, min_neighbours, ["root"], "left")
    return joined.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("least"))
    src_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined = lookup_join(edges, min_neighbours, ["node"])
    return joined.select(src_node.alias("node"), col("least").alias("root")).distinct()

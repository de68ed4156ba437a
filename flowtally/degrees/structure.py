"""Structural graph metrics: connected components, PageRank and clustering coefficients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.degrees.counts import compute_node_degrees, in_degrees
from flowtally.operators.components import connected_components
from flowtally.operators.pagerank import pagerank
from flowtally.operators.triangles import count_triangles


def component_sizes(edges: DataFrame) -> DataFrame:
    """Return the node count, edge count and max in-degree of each weakly connected component.

    Each component is identified by its minimum node ID.
    """
    nodes = connected_components(edges, by=["dataset"]).withColumnRenamed(
        "node", "node_id"
    )
    return (
        nodes.join(in_degrees(edges), ["dataset", "node_id"], "left")
        .groupBy("dataset", "component")
        .agg(
            F.min("node_id").alias("component_id"),
            F.count("*").alias("node_count"),
            F.sum("in_degree").alias("edge_count"),
            F.max("in_degree").alias("max_in_degree"),
        )
        .drop("component")
    )


def rank_nodes(
    edges: DataFrame, iterations: int = 10, damping: float = 0.85
) -> DataFrame:
    """Return each node's in-degree and PageRank ``score``."""
    scores = pagerank(
        edges, compute_node_degrees(edges), ["dataset"], iterations, damping
    )
    return scores.select("dataset", "node_id", "in_degree", "score")


def clustering(edges: DataFrame) -> DataFrame:
    """Return each node's neighbour count, triangle count and local clustering coefficient."""
    pair_count = F.col("neighbours") * (F.col("neighbours").cast("double") - 1)
    coefficient = F.when(
        F.col("neighbours") >= 2, 2 * F.col("triangles") / pair_count
    ).otherwise(0.0)
    triangle_counts = count_triangles(edges, ["dataset"]).withColumnRenamed(
        "node", "node_id"
    )
    return triangle_counts.withColumn("clustering", coefficient)

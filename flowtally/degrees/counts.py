"""Node degree counts. Each ``dataset`` is a separate graph; duplicate edges and self-loops count.

All counts use map-side partial aggregation, so even a hot key that receives a third of all edges
shuffles only one row per task.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def filter_complete_edges(df: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``source`` and ``target``."""
    return df.filter(F.col("source").isNotNull() & F.col("target").isNotNull())


def in_degrees(edges_df: DataFrame) -> DataFrame:
    """Return ``dataset, node_id, in_degree`` for every node with an incoming edge."""
    grouped_by_target = edges_df.groupBy("dataset", F.col("target").alias("node_id"))
    return grouped_by_target.agg(F.count("*").alias("in_degree"))


def out_degrees(edges_df: DataFrame) -> DataFrame:
    """Return ``dataset, node_id, out_degree`` for every node with an outgoing edge."""
    grouped_by_source = edges_df.groupBy("dataset", F.col("source").alias("node_id"))
    return grouped_by_source.agg(F.count("*").alias("out_degree"))


def compute_node_degrees(edges_df: DataFrame) -> DataFrame:
    """Return ``dataset, node_id, in_degree, out_degree`` per node in one scan and one shuffle."""
    exploded_endpoints = F.posexplode(F.array("source", "target")).alias(
        "end", "node_id"
    )
    endpoints_df = edges_df.select("dataset", exploded_endpoints)
    return endpoints_df.groupBy("dataset", "node_id").agg(
        F.count_if(F.col("end") == 1).alias("in_degree"),
        F.count_if(F.col("end") == 0).alias("out_degree"),
    )


def compute_degree_distribution(degrees_df: DataFrame) -> DataFrame:
    """``dataset, in_degree, node_count``: how many nodes have each in-degree.

    A graph of E edges has fewer than sqrt(2E) different degrees, so this table is small enough
    for windows per dataset whatever the size of the graph.
    """
    return degrees_df.groupBy("dataset", "in_degree").agg(
        F.count("*").alias("node_count")
    )

"""Exact triangle counting that is robust to high-degree nodes.

Every edge is oriented towards its higher-degree endpoint. This bounds each node's out-degree by
sqrt(2E), and each triangle is found exactly once: on the edge between its two lower-ranked nodes,
as an out-neighbour of both (Suri and Vassilvitskii, WWW 2011).

The number of tasks scales with the number of edges. Joins can therefore build a hash table from the
side with one row per node, and stream the edges and their adjacency lists without buffering them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.operators.skew import SkewJoin
from flowtally.plans.scratch import materialize, save
from flowtally.plans.settings import task_sizing_conf, settings

_ENDPOINT_COLUMNS = ("one", "other")
_EDGES_PER_TASK = 400_000


def _triangle_count_struct(node: Column, triangles: Column) -> Column:
    return F.struct(node.alias("node"), triangles.alias("triangles"))


def count_triangles(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per node in ``edges``: ``by``, ``node``, ``neighbours`` and ``triangles``.

    ``edges`` must have non-null ``source`` and ``target``. Each ``by`` group is treated as a
    separate graph, ignoring edge direction, duplicate edges and self-loops.
    """
    spark = edges.sparkSession
    with settings(spark, task_sizing_conf(spark, edges.count(), _EDGES_PER_TASK)):
        return materialize(_compute_node_counts(edges, by))


def _compute_node_counts(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    endpoints = F.least("source", "target").alias("one"), F.greatest(
        "source", "target"
    ).alias("other")
    unique_edges = save(edges.select(*by, *endpoints).distinct())
    not_self_loop = F.col("one") != F.col("other")
    node_edges = unique_edges.rows.withColumn(
        "node", F.explode(F.array(*_ENDPOINT_COLUMNS))
    )
    nodes = materialize(
        node_edges.groupBy(*by, "node").agg(
            F.count_if(not_self_loop).alias("neighbours")
        )
    )

    ranked = unique_edges.rows.filter(not_self_loop)
    node_join = SkewJoin(node_edges, [*by, "node"], 2 * unique_edges.count)
    for endpoint in _ENDPOINT_COLUMNS:
        degrees = nodes.toDF(*by, "node", f"{endpoint}_degree").hint("shuffle_hash")
        ranked = node_join.join(ranked.withColumnRenamed(endpoint, "node"), degrees)
        ranked = ranked.withColumnRenamed("node", endpoint)
    ranks = [
        F.struct(F.col(f"{e}_degree").alias("degree"), F.col(e).alias("node"))
        for e in _ENDPOINT_COLUMNS
    ]
    low = F.least(*ranks)["node"].alias("low")
    high = F.greatest(*ranks).alias("high")
    # Repartition first: "low" has no hot keys, and partial aggregation would make the join tasks
    # sort their edges.
    grouped = ranked.select(*by, low, high).repartition(*by, "low").groupBy(*by, "low")
    adjacency = materialize(
        grouped.agg(F.sort_array(F.collect_list("high"))["node"].alias("ours"))
    )
    unique_edges.drop()

    # Adjacency lists are sorted by rank, and only nodes ranked above "high" can close a triangle.
    candidates = (
        adjacency.select("*", F.posexplode("ours").alias("place", "high"))
        .filter(F.col("place") + 1 < F.size("ours"))
        .withColumn("ours", F.slice("ours", F.col("place") + 2, F.size("ours")))
        .drop("place")
    )
    common_neighbours = F.col("thirds")
    increments = F.concat(
        F.array(
            *[
                _triangle_count_struct(F.col(endpoint), F.size(common_neighbours))
                for endpoint in ("low", "high")
            ]
        ),
        F.transform(
            common_neighbours, lambda node: _triangle_count_struct(node, F.lit(1))
        ),
    )
    triangle_counts = (
        SkewJoin(candidates, [*by, "high"])
        .join(candidates, adjacency.toDF(*by, "high", "theirs").hint("shuffle_hash"))
        .withColumn("thirds", F.array_intersect("ours", "theirs"))
        .select(*by, F.inline(F.when(F.size(common_neighbours) > 0, increments)))
        .groupBy(*by, "node")
        .agg(F.sum("triangles").alias("triangles"))
    )
    return nodes.join(triangle_counts, [*by, "node"], "left").fillna(0, "triangles")

"""Connectivity and shortest-path queries over movies, viewers and actors."""

from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.films.graph import ACTED_IN, ACTOR, MOVIE, USER, VIEWED, FilmGraph
from flowtally.operators.ranking import top
from flowtally.operators.skew import lookup
from flowtally.operators.traversal import (
    to_bidirectional_edges,
    iter_bfs_levels,
    connect,
)
from flowtally.plans.scratch import temporary

MOVIE_LINKS = (VIEWED, ACTED_IN)


def most_connected(graph: FilmGraph, k: int = 3) -> DataFrame:
    """Return the top ``k`` movies by in-degree, with their viewer and actor counts."""
    sources = graph.nodes.select(F.col("node_id").alias("src"))
    incoming_counts = (
        lookup(graph.links.select("src", "dst", "rel_type"), sources, ["src"], "semi")
        .groupBy(F.col("dst").alias("movie_id"))
        .agg(
            F.count_if(F.col("rel_type") == VIEWED).alias("users_watched"),
            F.count_if(F.col("rel_type") == ACTED_IN).alias("actors"),
            F.count("*").alias("total_connections"),
        )
    )
    movies = (
        graph.labelled(MOVIE)
        .select(F.col("node_id").alias("movie_id"), F.col("name").alias("title"))
        .join(incoming_counts, "movie_id", "left")
        .fillna(0)
    )
    sort_order = [F.desc("total_connections"), F.asc_nulls_last("title"), "movie_id"]
    return top(movies, k, sort_order).select("position", *movies.columns)


def _undirected_edges(
    graph: FilmGraph, rel_types: Sequence[str]
) -> AbstractContextManager[DataFrame]:
    return temporary(to_bidirectional_edges(graph.complete_links(rel_types)))


def _user_ids(graph: FilmGraph, name: str) -> DataFrame:
    return graph.users_named(name).select(F.col("node_id").alias("node"))


def compute_hop_distances(
    graph: FilmGraph, name: str, rel_types: Sequence[str] = MOVIE_LINKS
) -> DataFrame:
    """Compute the minimum ``hops`` from any user named ``name`` to each reachable node."""
    start_nodes = _user_ids(graph, name)
    empty_df = start_nodes.withColumns(
        {"hops": F.lit(0), "parent": F.col("node")}
    ).limit(0)
    with _undirected_edges(graph, rel_types) as edges:
        visited = reduce(
            DataFrame.unionByName, iter_bfs_levels(edges, start_nodes), empty_df
        )
    labelled = visited.withColumnRenamed("node", "node_id").join(graph.nodes, "node_id")
    return labelled.select("node_id", "label", "hops")


def find_shortest_paths(
    graph: FilmGraph,
    start_name: str,
    end_name: str,
    rel_types: Sequence[str] = MOVIE_LINKS,
) -> DataFrame:
    """Find one shortest path for each connected pair of users with the given names.

    ``node_ids`` lists the nodes from start to end, and ``connection_path`` describes them.
    """
    with _undirected_edges(graph, rel_types) as edges:
        paths = connect(edges, _user_ids(graph, start_name), _user_ids(graph, end_name))
    return _describe_paths(paths, graph.nodes)


def _describe_paths(paths: DataFrame, nodes: DataFrame) -> DataFrame:
    label = F.col("label")
    text = F.when(label.isin(USER, MOVIE, ACTOR), F.concat(label, F.lit(": "), "name"))
    path_nodes = paths.select("path", F.posexplode("path").alias("step", "node_id"))
    path_descriptions = (
        lookup(path_nodes, nodes.select("node_id", "label", "name"), ["node_id"])
        .groupBy("path")
        .agg(
            F.collect_list(F.struct("step", text.otherwise(label).alias("text"))).alias(
                "stops"
            )
        )
    )
    return path_descriptions.select(
        F.element_at("path", 1).alias("start_id"),
        F.element_at("path", -1).alias("end_id"),
        (F.size("path") - 1).alias("hop_count"),
        F.col("path").alias("node_ids"),
        F.array_sort("stops")["text"].alias("connection_path"),
    )

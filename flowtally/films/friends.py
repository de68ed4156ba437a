"""Degrees of separation between users. Friendships are treated as undirected edges."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.films.graph import FRIENDS, USER, FilmGraph, join_endpoints
from flowtally.operators.components import connected_components
from flowtally.operators.reach import count_two_hop_reach
from flowtally.operators.skew import lookup
from flowtally.operators.traversal import to_bidirectional_edges, find_trails
from flowtally.plans.scratch import materialize, with_size_estimate


def get_undirected_friendships(graph: FilmGraph) -> DataFrame:
    """Return each friendship in both directions as ``edge_id, node, neighbour``."""
    return to_bidirectional_edges(graph.complete_links([FRIENDS]), "edge_id")


def find_friend_paths(graph: FilmGraph, name: str, max_depth: int = 2) -> DataFrame:
    """Find all friendship paths of up to ``max_depth`` hops from a named user to other users.

    Paths never repeat an edge, parallel edges produce separate paths, and results are sorted by
    ascending path length.
    """
    start_nodes = graph.users_named(name).select(
        F.col("node_id").alias("start_id"),
        F.col("name").alias("starting_user"),
        F.col("node_id").alias("node"),
    )
    edges = to_bidirectional_edges(
        graph.links.filter(F.col("rel_type") == FRIENDS), "edge_id"
    )
    nodes = graph.nodes.select(F.col("node_id").alias("node"), "label", "name")
    return (
        find_trails(edges, nodes, start_nodes, max_depth)
        .filter((F.col("label") == USER) & (F.col("node") != F.col("start_id")))
        .select(
            "start_id",
            F.element_at("edge_ids", 1).alias("first_edge_id"),
            F.element_at("edge_ids", -1).alias("last_edge_id"),
            "starting_user",
            F.col("node").alias("connected_id"),
            F.col("name").alias("connected_user"),
            F.size("edge_ids").alias("degrees_away"),
        )
        .orderBy("degrees_away", "start_id", "first_edge_id", "last_edge_id")
    )


def compute_friend_reach(graph: FilmGraph) -> DataFrame:
    """Count each user's direct ``friends`` and the users exactly two hops away."""
    users = graph.labelled(USER).select(F.col("node_id").alias("node"))
    edges = to_bidirectional_edges(
        materialize(graph.complete_links([FRIENDS]).select("src", "dst"))
    )
    return count_two_hop_reach(edges, users).toDF(
        "user_id", "friends", "friends_of_friends"
    )


def find_friend_components(graph: FilmGraph) -> DataFrame:
    """Find each user's connected component of friends, identified by its minimum user ID."""
    nodes = materialize(
        graph.nodes.select(
            "node_id", "label", F.monotonically_increasing_id().alias("node")
        )
    )
    friendships = graph.links.filter(F.col("rel_type") == FRIENDS).select("src", "dst")
    edges = join_endpoints(friendships, nodes.drop("label"), "inner").select(
        F.col("src_node").alias("source"), F.col("dst_node").alias("target")
    )
    users = materialize(
        nodes.filter(F.col("label") == USER)
        .join(connected_components(materialize(edges)), "node", "left")
        .select(F.col("node_id").alias("user_id"), "component")
    )
    component_sizes = users.groupBy("component").agg(
        F.min("user_id").alias("circle_id"), F.count("*").alias("circle_size")
    )
    return lookup(
        users, with_size_estimate(component_sizes), ["component"], "left"
    ).select(
        "user_id",
        F.coalesce("circle_id", "user_id").alias("circle_id"),
        F.coalesce("circle_size", F.lit(1)).alias("circle_size"),
    )

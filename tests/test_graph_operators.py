import random
from collections import defaultdict
from itertools import pairwise
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from flowtally.operators import traversal
from flowtally.operators.components import connected_components
from flowtally.operators.reach import count_two_hop_reach
from flowtally.operators.traversal import (
    to_bidirectional_edges,
    iter_bfs_levels,
    connect,
    find_trails,
)
from tests.brute_force import components_of, shortest_distances, build_adjacency
from tests.support import assert_rows, create_dataframe, rows


def create_bidirectional_edges(spark, edges):
    records = [(edge_id, *edge) for edge_id, edge in enumerate(edges)]
    return to_bidirectional_edges(
        create_dataframe(spark, records, "edge_id bigint, src int, dst int"), "edge_id"
    )


def test_components_match_reference_for_chain_star_and_random_graphs(
    spark, no_broadcast
):
    rng = random.Random(3)
    graphs = {
        "chain": list(pairwise(range(600))),
        "star": [(leaf, 0) for leaf in range(1, 500)]
        + [(-1, -1), (-(2**63), 2**63 - 1)],
        "scattered": [(rng.randrange(400), rng.randrange(400)) for _ in range(250)],
    }
    records = [(name, *edge) for name, edges in graphs.items() for edge in edges]
    edges = create_dataframe(
        spark, records, "graph string, source bigint, target bigint"
    )
    nodes_by_component = defaultdict(set)
    for graph, node, component in rows(connected_components(edges, by=["graph"])):
        nodes_by_component[graph, component].add((graph, node))
    expected = components_of(((graph, a), (graph, b)) for graph, a, b in records)
    assert set(map(frozenset, nodes_by_component.values())) == expected


def test_empty_graph_has_no_components(spark):
    assert_rows(
        connected_components(
            create_dataframe(spark, [], "source bigint, target bigint")
        ),
        [],
    )


def test_bfs_visits_each_node_once_with_min_parent_id(spark, no_broadcast):
    edges = create_bidirectional_edges(
        spark, [(0, 2), (1, 0), (1, 2), (2, 3), (3, 1), (3, 3), (0, 1), (7, 8)]
    )
    start_nodes = create_dataframe(spark, [(0,)], "node int")
    levels = [sorted(rows(level)) for level in iter_bfs_levels(edges, start_nodes)]
    assert levels == [[(0, 0, 0)], [(1, 1, 0), (2, 1, 0)], [(3, 2, 1)]]


def test_connect_returns_one_shortest_path_per_connected_pair(spark):
    rng = random.Random(6)
    edges = [(rng.randrange(40), rng.randrange(40)) for _ in range(60)] + [(50, 51)]
    adjacency = build_adjacency(edges)
    start_nodes = [1, 2, 50, 60]
    end_nodes = [2, 3, 4, 5, 51, 61]
    endpoint_dfs = [
        create_dataframe(spark, zip(nodes), "node int")
        for nodes in (start_nodes, end_nodes)
    ]
    paths = [
        path
        for (path,) in rows(
            connect(create_bidirectional_edges(spark, edges), *endpoint_dfs)
        )
    ]
    assert all(b in adjacency[a] for path in paths for a, b in pairwise(path))
    distances = {start: shortest_distances(start, adjacency) for start in start_nodes}
    expected = [
        (a, b, distances[a][b])
        for a in start_nodes
        for b in end_nodes
        if b in distances[a]
    ]
    assert sorted((path[0], path[-1], len(path) - 1) for path in paths) == expected


def test_isolated_end_node_does_not_trigger_full_traversal(spark, monkeypatch):
    save_spy = Mock(wraps=traversal.save)
    monkeypatch.setattr(traversal, "save", save_spy)
    endpoint_dfs = [
        create_dataframe(spark, zip(nodes), "node int") for nodes in ([500], [502, -1])
    ]
    assert_rows(
        connect(
            create_bidirectional_edges(spark, pairwise(range(1000))), *endpoint_dfs
        ),
        [([500, 501, 502],)],
    )
    assert save_spy.call_count < 15


def test_trails_exclude_repeated_edges_and_unknown_nodes(spark):
    edges = [(0, 1), (1, 0), (1, 1), (1, 2), (2, 0), (0, 9), (9, 2)]
    trails, expected = [(0, [])], []
    for _ in range(3):
        trails = [
            (a + b - node, [*visited_edges, edge_id])
            for node, visited_edges in trails
            for edge_id, (a, b) in enumerate(edges)
            if node in (a, b) and edge_id not in visited_edges and 9 not in (a, b)
        ]
        expected += trails
    nodes = create_dataframe(spark, [(0,), (1,), (2,)], "node int")
    assert_rows(
        find_trails(
            create_bidirectional_edges(spark, edges), nodes, nodes.filter("node = 0"), 3
        ),
        expected,
    )


@pytest.mark.parametrize("bitmap_from", [0, 6])
def test_two_hop_reach_matches_reference(spark, no_broadcast, bitmap_from):
    rng = random.Random(4)
    edges = [
        (rng.randrange(120), int(rng.paretovariate(0.5)) % 120) for _ in range(260)
    ]
    members = [node for node in range(130) if node % 5 != 2]
    adjacency, expected = build_adjacency(edges), []
    for member in members:
        distances = [
            d
            for node, d in shortest_distances(member, adjacency).items()
            if node in members
        ]
        expected.append((member, distances.count(1), distances.count(2)))
    nodes = create_dataframe(spark, [(member,) for member in members], "node int")
    assert_rows(
        count_two_hop_reach(
            create_bidirectional_edges(spark, edges), nodes, bitmap_from
        ),
        expected,
    )


def test_two_hop_reach_handles_large_hub_without_materializing_pairs(spark):
    num_leaves = 150_000
    star_edges = spark.range(1, num_leaves + 1).select(
        F.col("id").alias("src"), F.lit(0).alias("dst")
    )
    reach = count_two_hop_reach(
        to_bidirectional_edges(star_edges), spark.range(num_leaves + 1).toDF("node")
    )
    assert_rows(
        reach.groupBy("one_step", "two_steps").count(),
        [(num_leaves, 0, 1), (1, num_leaves - 1, num_leaves)],
    )


def test_two_hop_reach_is_exact_with_many_overlapping_hubs(spark):
    rng = random.Random(5)
    members = range(0, 40_000, 10)
    edges = [
        (member, -rng.randrange(1, hub_id_bound))
        for member in members
        for hub_id_bound in (40, 40, 9000, 9000)
    ]
    adjacency = build_adjacency(edges)
    assert len(adjacency) - len(members) > 5000
    expected = [
        (m, 0, len(set().union(*(adjacency[hub] for hub in adjacency[m]))) - 1)
        for m in members
    ]
    reach = count_two_hop_reach(
        create_bidirectional_edges(spark, edges),
        spark.range(40_000).toDF("node"),
        bitmap_from=1,
    )
    assert_rows(reach.filter("node % 10 = 0 or two_steps > 0"), expected)

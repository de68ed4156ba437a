import random
from collections import Counter

from flowtally.degrees.counts import compute_node_degrees
from flowtally.degrees.structure import rank_nodes
from flowtally.operators.pagerank import pagerank
from flowtally.sources.tables import EDGES_SCHEMA
from tests.support import assert_rows, get_total_bytes_written, create_dataframe, rows


def reference_pagerank(edges: list[tuple], iterations: int) -> dict:
    out_degrees = Counter(source for source, _ in edges)
    nodes = {node for edge in edges for node in edge}
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        dangling_mass = sum(scores[node] for node in nodes if not out_degrees[node])
        new_scores = dict.fromkeys(nodes, (0.15 + 0.85 * dangling_mass) / len(nodes))
        for source, target in edges:
            new_scores[target] += 0.85 * scores[source] / out_degrees[source]
        scores = new_scores
    return scores


def test_scores_match_reference_when_hub_degree_exceeds_block_size(spark, no_broadcast):
    rng = random.Random(1)
    hub_edges = (
        [(0, n) for n in range(900)] + [(n, 1) for n in range(500)] + [(0, 7)] * 600
    )
    graphs = {
        "hubs": hub_edges + [(-(2**63), 2**63 - 1)],
        "scattered": [(rng.randrange(300), rng.randrange(400)) for _ in range(700)],
    } | {f"tiny {n}": [(n % 3, 0)] for n in range(40)}
    edges = create_dataframe(
        spark, [(name, *e) for name in graphs for e in graphs[name]], EDGES_SCHEMA
    )
    scores = pagerank(
        edges, compute_node_degrees(edges), ["dataset"], 6, 0.85, block_size=400
    )
    expected = [
        (name, *s)
        for name in graphs
        for s in reference_pagerank(graphs[name], 6).items()
    ]
    assert_rows(scores.select("dataset", "node_id", "score"), expected)


def test_iteration_writes_under_ten_bytes_per_edge(spark, no_broadcast):
    num_edges = 100_000
    endpoint_exprs = (
        f"xxhash64(pmod(hash(id, '{column}'), 30000)) as {column}"
        for column in ("source", "target")
    )
    edges = spark.range(num_edges).selectExpr("'links' as dataset", *endpoint_exprs)

    def measure_bytes_written(iterations: int) -> int:
        bytes_before = get_total_bytes_written(spark)
        rows(rank_nodes(edges, iterations))
        return get_total_bytes_written(spark) - bytes_before

    assert measure_bytes_written(4) - measure_bytes_written(3) < 10 * num_edges

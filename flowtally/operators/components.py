"""Connected components by randomised contraction.

Each iteration relabels every node with the minimum hash of itself and its neighbours, which merges
a constant fraction of the nodes in expectation. The graph shrinks at each step, and the number of
iterations is logarithmic in its size, regardless of diameter (Bögeholz, Brand and Todor,
"In-database connected component analysis", ICDE 2020).

XXH64 is a bijection on 64-bit integers, so labels of separate components never collide.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.operators.skew import SkewJoin
from flowtally.plans.scratch import materialize, save

_ENDPOINT_COLUMNS = ("source", "target")


def _assign_labels(edges: DataFrame, by: Sequence[str]) -> DataFrame:
    endpoints = edges.withColumn("node", F.explode(F.array(*_ENDPOINT_COLUMNS)))
    return endpoints.groupBy(*by, "node").agg(
        F.min(F.least(*map(F.xxhash64, _ENDPOINT_COLUMNS))).alias("name")
    )


def _contract_edges(
    edges: DataFrame, edge_count: int | None, labels: DataFrame, by: Sequence[str]
) -> DataFrame:
    relabelled = edges
    for endpoint in _ENDPOINT_COLUMNS:
        endpoint_labels = labels.withColumnsRenamed(
            {"node": endpoint, "name": f"new_{endpoint}"}
        )
        relabelled = SkewJoin(edges, [*by, endpoint], edge_count).join(
            relabelled, endpoint_labels
        )
    label_cols = ("new_source", "new_target")
    return (
        relabelled.filter(F.col("new_source") != F.col("new_target"))
        .select(
            *by,
            F.least(*label_cols).alias("source"),
            F.greatest(*label_cols).alias("target"),
        )
        .distinct()
    )


def connected_components(edges: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return one row per node in ``edges``, with the ``by`` columns, ``node`` and ``component``.

    ``edges`` must have non-null BIGINT columns ``source`` and ``target`` and is treated as
    undirected. Each ``by`` group is a separate graph. ``component`` is an arbitrary id that two
    nodes of a graph share if and only if a path connects them.
    """
    edges = edges.select(*by, *_ENDPOINT_COLUMNS)
    label_history = []
    previous_edges = None
    edge_count = None
    while edge_count != 0:
        label_history.append(save(_assign_labels(edges, by)))
        contracted = save(
            _contract_edges(edges, edge_count, label_history[-1].rows, by)
        )
        if previous_edges is not None:
            previous_edges.drop()
        edges = contracted.rows
        edge_count = contracted.count
        previous_edges = contracted

    # Compose the label mappings from the last iteration back to the first. If a component converged
    # early, rehash its label once per later iteration, as if it had been included in each.
    components = label_history.pop().rows.toDF(*by, "node", "component")
    fallback_label = F.col("name")
    for labels in reversed(label_history):
        component_lookup = components.withColumnRenamed("node", "name")
        fallback_label = F.xxhash64(fallback_label)
        relabelled = SkewJoin(labels.rows, [*by, "name"], labels.count).join(
            labels.rows, component_lookup, "left"
        )
        component = F.coalesce("component", fallback_label).alias("component")
        components = materialize(relabelled.select(*by, "node", component))
        labels.drop()
    return components

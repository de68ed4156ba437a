"""PageRank by power iteration, for many graphs at once.

Each iteration is a blockwise sparse matrix-vector multiplication. Nodes are hash-partitioned into
blocks of bounded size, and each block stores its scores in one array. Routing from source scores to
target nodes is precomputed, so iterations shuffle only arrays of partial sums, without node ids or
graph keys.
"""

import math
from collections.abc import Sequence
from contextlib import ExitStack
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.lambdas import let
from flowtally.functions.literals import collection_literal
from flowtally.operators.skew import SkewJoin
from flowtally.plans.actions import cached
from flowtally.plans.scratch import materialize, with_size_estimate, temporary

_BLOCK_SIZE = 500_000
_CHECKPOINT_INTERVAL = 5
# Sentinel sender id for the base score, which is the same for every node of a graph.
_BASE_SCORE_SENDER = -1


class _BlockPartitioner:
    """Hash-partitions ``vertices`` into blocks of about ``size`` nodes and edges, one per task.

    A block's outgoing edges belong to an edge partition, its *sender*. A block containing a node
    with a very high out-degree splits its edges across several senders.
    """

    def __init__(self, vertices: DataFrame, size: int):
        load = F.sum(F.col("row.out_degree") + 1)
        total_load = vertices.agg(load).first()[0] or 0
        parallelism = vertices.sparkSession.sparkContext.defaultParallelism
        self._count = max(parallelism, math.ceil(total_load / size))
        block_loads = dict(vertices.groupBy(self.of("node")).agg(load).collect())
        sender_counts = (
            max(block_loads.get(block, 0) // size, 1) for block in range(self._count)
        )
        self._firsts = [0, *accumulate(sender_counts)]

    def of(self, node_col: str) -> Column:
        """Return the ``block`` id of the node in ``node_col``."""
        return (
            F.pmod(F.xxhash64(node_col), F.lit(self._count)).cast("int").alias("block")
        )

    def senders(self, block: Column) -> Column:
        """Return the array of sender ids for a block."""
        offsets = collection_literal(self._firsts, "array<int>")
        return F.sequence(offsets[block], offsets[block + 1] - 1)

    def by_block(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by ``block``."""
        return df.repartitionById(self._count, "block")

    def by_sender(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` by ``sender``."""
        return df.repartitionById(self._firsts[-1], "sender")

    def to_senders(self, df: DataFrame) -> DataFrame:
        """Replicate each block's row to every ``sender`` of that block."""
        if self._firsts[-1] == self._count:
            return df.withColumnRenamed("block", "sender")
        replicated = df.withColumn("sender", F.explode(self.senders(F.col("block"))))
        return self.by_sender(replicated.drop("block"))


def _join_copartitioned(left: DataFrame, right: DataFrame, join_key: str) -> DataFrame:
    """Sort-merge join co-partitioned inputs. Spark underestimates arrays and would broadcast."""
    return left.join(right.hint("merge"), join_key)


def _collect_terms(node_col: str) -> Column:
    """Collect a group's sorted ``terms``, each pairing a node with an input ``position`` to sum."""
    term = F.struct(F.col(node_col).alias("node"), "position")
    return F.sort_array(F.collect_list(term)).alias("terms")


def _is_first_term_of_node(index: Column) -> Column:
    return ~F.get("terms", index - 1)["node"].eqNullSafe(F.get("terms", index)["node"])


def _build_sparse_matrix() -> Column:
    """Encode ``terms`` in CSR format: column indices in ``positions``, row offsets in ``bounds``."""
    row_offsets = F.filter(
        F.sequence(F.lit(0), F.size("terms")), _is_first_term_of_node
    ).alias("bounds")
    return F.struct(F.col("terms.position").alias("positions"), row_offsets).alias(
        "matrix"
    )


def _multiply_matrix_vector(matrix: Column, vector: Column) -> Column:
    """Multiply a matrix from :func:`_build_sparse_matrix` by ``vector``, giving a sum per node."""
    col_indices = matrix["positions"]
    row_offsets = matrix["bounds"]

    def sum_row(row_index: Column) -> Column:
        term_indices = F.sequence(
            row_offsets[row_index], row_offsets[row_index + 1] - 1
        )
        return F.aggregate(
            term_indices, F.lit(0.0), lambda acc, i: acc + vector[col_indices[i]]
        )

    return F.transform(F.sequence(F.lit(0), F.size(row_offsets) - 2), sum_row)


def _add_positions(
    df: DataFrame, partition_col: str, *order_by: Column | str
) -> DataFrame:
    window = Window.partitionBy(partition_col).orderBy(*order_by)
    return df.withColumn("position", F.dense_rank().over(window) - 1)


def _build_routes(
    edges: DataFrame, vertices: DataFrame, partitioner: _BlockPartitioner
) -> DataFrame:
    """Build the routing table: ``targets`` and their ``matrix`` per sender and target block."""
    senders = partitioner.senders(partitioner.of("node"))
    # Include the partition id in the salt to spread duplicate edges across senders.
    salt = F.pmod(F.hash("node", "target", F.spark_partition_id()), F.size(senders))
    edges_and_vertices = edges.withColumn("sender", senders[salt]).unionByName(
        vertices.select("node", F.explode(senders).alias("sender")),
        allowMissingColumns=True,
    )
    targets = F.filter("terms", lambda _, index: _is_first_term_of_node(index))["node"]
    return (
        _add_positions(partitioner.by_sender(edges_and_vertices), "sender", "node")
        .filter(F.isnotnull("target"))
        .groupBy("sender", partitioner.of("target"))
        .agg(_collect_terms("target"))
        .select("sender", "block", targets.alias("targets"), _build_sparse_matrix())
    )


def _group_outgoing_routes(
    routes: DataFrame, partitioner: _BlockPartitioner
) -> DataFrame:
    """Collect the ``routes`` of each ``sender``, dropping their targets."""
    by_sender = partitioner.by_sender(routes.drop("targets")).groupBy("sender")
    return by_sender.agg(F.collect_list(F.struct("block", "matrix")).alias("routes"))


def _build_incoming_matrices(
    routes: DataFrame, vertices: DataFrame, partitioner: _BlockPartitioner
) -> DataFrame:
    """Build the ``matrix`` that maps each block's incoming sums, ordered by sender, to scores."""
    destinations = routes.select(
        "block", "sender", F.explode("targets").alias("node")
    ).union(vertices.select(partitioner.of("node"), F.lit(_BASE_SCORE_SENDER), "node"))
    order_by = (
        "sender",
        F.when(F.col("sender") != _BASE_SCORE_SENDER, F.col("node.id")),
        "node.graph",
    )
    indexed = _add_positions(partitioner.by_block(destinations), "block", *order_by)
    return (
        indexed.groupBy("block")
        .agg(_collect_terms("node"))
        .select("block", _build_sparse_matrix())
    )


def _collect_out_degrees(
    vertices: DataFrame, partitioner: _BlockPartitioner
) -> DataFrame:
    """Collect each block's ``out_degrees``, and its ``graphs`` with their dangling nodes."""
    nodes = partitioner.by_block(
        vertices.select(partitioner.of("node"), "node", "row.out_degree")
    )
    graphs = (
        _add_positions(nodes, "block", "node")
        .groupBy("block", "node.graph")
        .agg(
            F.count("*").alias("size"),
            F.collect_list(F.when(F.col("out_degree") == 0, F.col("position"))).alias(
                "dead_ends"
            ),
            F.collect_list(F.struct("position", "out_degree")).alias("degrees"),
        )
    )
    return graphs.groupBy("block").agg(
        F.sort_array(F.flatten(F.collect_list("degrees")))["out_degree"].alias(
            "out_degrees"
        ),
        F.collect_list(F.struct("graph", "size", "dead_ends")).alias("graphs"),
    )


def _compute_contributions(
    scores: DataFrame, degrees: DataFrame, damping: float
) -> DataFrame:
    """Compute each block's per-edge contributions (``shares``) and dangling mass (``stranded``)."""

    def sum_dangling_mass(graph: Column) -> Column:
        score = F.aggregate(
            graph["dead_ends"], F.lit(0.0), lambda acc, i: acc + F.col("scores")[i]
        )
        return graph.dropFields("dead_ends").withField("score", score)

    contributions = F.zip_with(
        "scores",
        "out_degrees",
        lambda score, degree: F.try_divide(damping * score, degree),
    )
    return _join_copartitioned(scores, degrees, "block").select(
        "block",
        contributions.alias("shares"),
        F.transform("graphs", sum_dangling_mass).alias("stranded"),
    )


def _compute_base_scores(contributions: DataFrame, damping: float) -> DataFrame:
    """Compute each block's per-graph base scores, as ``sums`` from the sentinel ``sender``."""
    graph_window = Window.partitionBy("graph")
    base_score = (
        1
        - damping
        + damping * F.sum("score").over(graph_window) / F.sum("size").over(graph_window)
    )
    return (
        contributions.select("block", F.inline("stranded"))
        .withColumn("base", base_score)
        .groupBy("block")
        .agg(
            F.sort_array(F.collect_list(F.struct("graph", "base")))["base"].alias(
                "sums"
            )
        )
        .withColumn("sender", F.lit(_BASE_SCORE_SENDER))
    )


def _compute_messages(contributions: DataFrame, outgoing: DataFrame) -> DataFrame:
    """Compute the partial ``sums`` from each ``sender`` to each target ``block``."""

    def build_message(route: Column) -> Column:
        sums = _multiply_matrix_vector(route["matrix"], F.col("shares"))
        return F.struct(route["block"].alias("block"), sums.alias("sums"))

    messages = F.inline(F.transform("routes", build_message))
    return _join_copartitioned(contributions, outgoing, "sender").select(
        "sender", messages
    )


def _aggregate_messages(messages: DataFrame, incoming: DataFrame) -> DataFrame:
    """Aggregate incoming messages into the new ``scores`` of each ``block``."""
    block_messages = messages.groupBy("block").agg(
        F.collect_list(F.struct("sender", "sums")).alias("parcels")
    )
    sums = F.flatten(F.sort_array("parcels")["sums"])
    scores = let(sums, lambda vector: _multiply_matrix_vector(F.col("matrix"), vector))
    return _join_copartitioned(block_messages, incoming, "block").select(
        "block", scores.alias("scores")
    )


def _run_iterations(
    edges: DataFrame,
    vertices: DataFrame,
    partitioner: _BlockPartitioner,
    iterations: int,
    damping: float,
) -> DataFrame:
    """Return the final ``scores`` of each ``block`` in node order, with a mean of 1 per graph."""
    with ExitStack() as stack:
        routes = stack.enter_context(
            temporary(_build_routes(edges, vertices, partitioner))
        )
        outgoing = stack.enter_context(
            cached(_group_outgoing_routes(routes, partitioner))
        )
        incoming = stack.enter_context(
            cached(_build_incoming_matrices(routes, vertices, partitioner))
        )
        degrees = stack.enter_context(
            cached(_collect_out_degrees(vertices, partitioner))
        )
        initial_scores = F.array_repeat(F.lit(1.0), F.size("out_degrees"))
        scores, previous_contributions = (
            degrees.select("block", initial_scores.alias("scores")),
            None,
        )
        for remaining in reversed(range(iterations)):
            contributions = stack.enter_context(
                cached(_compute_contributions(scores, degrees, damping))
            )
            # Writing the base scores caches the contributions, so the previous ones can be freed.
            base_scores = stack.enter_context(
                temporary(_compute_base_scores(contributions, damping))
            )
            if previous_contributions is not None:
                previous_contributions.unpersist()
            messages = _compute_messages(
                partitioner.to_senders(contributions), outgoing
            ).unionByName(base_scores)
            scores, previous_contributions = (
                _aggregate_messages(partitioner.by_block(messages), incoming),
                contributions,
            )
            if remaining and remaining % _CHECKPOINT_INTERVAL == 0:
                scores = partitioner.by_block(stack.enter_context(temporary(scores)))
        return materialize(scores)


def pagerank(
    edges: DataFrame,
    nodes: DataFrame,
    by: Sequence[str],
    iterations: int,
    damping: float,
    block_size: int = _BLOCK_SIZE,
) -> DataFrame:
    """Add ``score`` to ``nodes``, which has the ``by`` columns, ``node_id`` and ``out_degree``.

    ``nodes`` must contain both endpoints of every edge, without duplicates. Rows with a null in
    ``by`` are dropped. Scores start uniform and sum to 1 in each graph. The score of dangling nodes
    (those without outgoing edges) is redistributed across all nodes of the graph. Each task
    processes about ``block_size`` nodes and edges.
    """
    graph_key = (F.struct(*by) if by else F.lit(0)).alias("graph")

    def build_node_key(id_col: str) -> Column:
        return F.struct(
            F.col(id_col).cast(nodes.schema["node_id"].dataType).alias("id"), graph_key
        )

    for name in by:
        edges, nodes = edges.filter(F.isnotnull(name)), nodes.filter(F.isnotnull(name))
    nodes = materialize(nodes)
    vertices = nodes.select(
        build_node_key("node_id").alias("node"), F.struct("*").alias("row")
    )
    keyed_edges = edges.select(
        build_node_key("source").alias("node"), build_node_key("target").alias("target")
    )
    partitioner = _BlockPartitioner(vertices, block_size)
    scores = partitioner.by_block(
        _run_iterations(keyed_edges, vertices, partitioner, iterations, damping)
    )

    sorted_rows = F.sort_array(F.collect_list(F.struct("node", "row")))["row"].alias(
        "rows"
    )
    block_nodes = (
        partitioner.by_block(vertices.select(partitioner.of("node"), "*"))
        .groupBy("block")
        .agg(sorted_rows)
    )
    scored_nodes = _join_copartitioned(block_nodes, scores, "block").select(
        F.inline(F.arrays_zip("rows", "scores"))
    )
    graph_sizes = with_size_estimate(nodes.groupBy(*by).agg(F.count("*").alias("size")))
    scores_with_sizes = SkewJoin(nodes, by).join(
        scored_nodes.select("rows.*", "scores"), graph_sizes
    )
    return scores_with_sizes.select(
        *nodes.columns, (F.col("scores") / F.col("size")).alias("score")
    )

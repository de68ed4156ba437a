"""Traversal of an undirected graph from a set of start nodes."""

from collections.abc import Iterator
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.operators.skew import RepeatedJoin, SkewJoin, lookup
from flowtally.plans.actions import run_concurrently
from flowtally.plans.scratch import ScratchTable, materialize, with_size_estimate, save

_PAIR = ["start", "end"]
_MAX_LEAD = 4


def to_bidirectional_edges(edges: DataFrame, *keep_columns: str) -> DataFrame:
    """Expand ``src, dst`` edges into ``node, neighbour`` rows.

    Each edge produces one row per direction; a self-loop produces a single row.
    """
    forward = F.struct(F.col("src").alias("node"), F.col("dst").alias("neighbour"))
    backward = F.struct(F.col("dst").alias("node"), F.col("src").alias("neighbour"))
    is_self_loop = F.col("src") == F.col("dst")
    directed_edges = F.when(is_self_loop, F.array(forward)).otherwise(
        F.array(forward, backward)
    )
    return edges.select(*keep_columns, F.inline(directed_edges))


class _BreadthFirstSearch:
    """Breadth-first search from each ``origin``, stored as levels of ``origin, node, parent``."""

    def __init__(self, starts: DataFrame):
        self.levels = [
            save(starts.select("origin", "node", F.col("node").alias("parent")))
        ]
        self.retiring: DataFrame | None = None

    @property
    def frontier(self) -> ScratchTable:
        return self.levels[-1]

    @property
    def reached(self) -> int:
        return sum(level.count for level in self.levels)

    def rim(self) -> DataFrame:
        """Return the last two levels; ``behind`` is 0 for the frontier and 1 for the previous one."""
        last_levels = enumerate(reversed(self.levels[-2:]))
        return reduce(
            DataFrame.union,
            (level.rows.withColumn("behind", F.lit(i)) for i, level in last_levels),
        )

    def advance(self, edge_join: RepeatedJoin) -> None:
        """Add a level for every origin not in ``retiring``, keeping each node's smallest parent."""
        active = self.frontier.rows
        if self.retiring is not None:
            active, self.retiring = active.join(self.retiring, "origin", "anti"), None
        neighbours = edge_join.join(active).select(
            "origin", "neighbour", "node", F.lit(-1)
        )
        # In an undirected graph, an already visited neighbour can only be in the last two levels.
        level = (
            self.rim()
            .union(neighbours)
            .groupBy("origin", "node")
            .agg(F.min("parent").alias("parent"), F.max("behind").alias("behind"))
        )
        self.levels.append(save(level.filter("behind < 0").drop("behind")))

    def trace(self, df: DataFrame, origin_column: str, path_column: str) -> DataFrame:
        """Add ``path_column``, the array of nodes from each row's visited ``node`` to its origin."""
        columns, hop_columns = df.columns, ["node"]
        for level in self.levels[:0:-1]:
            parents = level.rows.toDF("from", "child", f"parent_{len(hop_columns)}")
            last_node = f"coalesce({', '.join(reversed(hop_columns))})"
            df = df.join(
                parents,
                F.expr(f"`{origin_column}` = `from` and {last_node} = child"),
                "left",
            )
            df = df.drop("from", "child")
            hop_columns = [*hop_columns, parents.columns[-1]]
        return df.select(
            *columns, F.array_compact(F.array(*hop_columns)).alias(path_column)
        )


def iter_bfs_levels(edges: DataFrame, starts: DataFrame) -> Iterator[DataFrame]:
    """Yield ``node`` and ``parent`` at 0, 1, 2, ... ``hops`` from the nearest node in ``starts``.

    Levels are computed lazily. ``edges`` must contain both directions.
    """
    search = _BreadthFirstSearch(starts.withColumn("origin", F.lit(0)))
    with RepeatedJoin(edges, ["node"]) as edge_join:
        while search.frontier.count:
            hops = F.lit(len(search.levels) - 1).alias("hops")
            yield search.frontier.rows.select("node", hops, "parent")
            search.advance(edge_join)


def _find_finished_origins(
    side: str, other_side: str, other: _BreadthFirstSearch, connected: DataFrame
) -> DataFrame:
    """Return the origins on ``side`` that are connected to every origin still active in ``other``."""
    active_origins = other.frontier.rows.select(
        F.col("origin").alias(other_side)
    ).distinct()
    pair_counts = (
        connected.join(active_origins, other_side, "semi")
        .groupBy(F.col(side).alias("origin"))
        .count()
    )
    return pair_counts.join(active_origins.groupBy().count(), "count", "semi").drop(
        "count"
    )


def _intersect_frontiers(
    forward: _BreadthFirstSearch, backward: _BreadthFirstSearch
) -> DataFrame:
    """For each pair whose last two levels intersect, return the shared ``node`` with fewest hops."""
    forward_df = forward.rim().drop("parent").toDF("start", "node", "ours")
    backward_df = backward.rim().drop("parent").toDF("end", "node", "theirs")
    larger, smaller = (
        (forward_df, backward_df)
        if forward.reached > backward.reached
        else (backward_df, forward_df)
    )
    nearest = F.min(F.struct(-F.col("ours") - F.col("theirs"), "node"))["node"].alias(
        "node"
    )
    return lookup(larger, smaller, ["node"]).groupBy(*_PAIR).agg(nearest)


def connect(edges: DataFrame, starts: DataFrame, ends: DataFrame) -> DataFrame:
    """Find one shortest ``path`` from each ``node`` in ``starts`` to each reachable one in ``ends``.

    Uses bidirectional BFS, pausing a side that has visited far more nodes than the other. A pair is
    connected where its searches first intersect. A search stops when its frontier is empty or it
    has met every search still active on the other side, so an isolated node does not keep other
    searches running.
    """
    spark = edges.sparkSession
    origins = (df.withColumn("origin", df.node) for df in (starts, ends))
    forward, backward = run_concurrently(
        spark, [partial(_BreadthFirstSearch, nodes) for nodes in origins]
    )
    sides = [("start", forward, "end", backward), ("end", backward, "start", forward)]
    remaining = forward.frontier.count * backward.frontier.count
    connected = None
    with RepeatedJoin(edges, ["node"]) as edge_join:
        while remaining and forward.frontier.count and backward.frontier.count:
            to_advance = [
                s for _, s, _, other in sides if s.reached <= _MAX_LEAD * other.reached
            ]
            run_concurrently(
                spark, [partial(search.advance, edge_join) for search in to_advance]
            )
            if connected is not None and not any(
                search.frontier.count for search in to_advance
            ):
                break
            intersections = _intersect_frontiers(forward, backward)
            new = save(
                intersections
                if connected is None
                else intersections.join(connected, _PAIR, "anti")
            )
            if new.count:
                connected, remaining = (
                    new.rows if connected is None else connected.union(new.rows)
                ), remaining - new.count
                for side, search, other_side, other in sides:
                    search.retiring = _find_finished_origins(
                        side, other_side, other, connected
                    )
    if connected is None:
        return starts.select(F.array("node").alias("path")).limit(0)
    half_paths = backward.trace(
        forward.trace(connected, "start", "back"), "end", "onward"
    )
    path = F.concat(F.reverse("back"), F.slice("onward", 2, F.size("onward")))
    return materialize(half_paths.select(path.alias("path")))


def find_trails(
    edges: DataFrame, nodes: DataFrame, starts: DataFrame, max_length: int
) -> DataFrame:
    """Find all trails (walks with no repeated edge) of 1 to ``max_length`` hops within ``nodes``.

    Each trail has the columns of its start row and of its final ``node``, and ``edge_ids`` lists
    the edges traversed. While the trails fit in a broadcast, edges and nodes are only scanned, never
    shuffled.
    """
    if max_length < 1:
        raise ValueError("a trail has at least one step")
    node_join = SkewJoin(edges, ["node"])
    trails = starts.withColumn("edge_ids", F.array().cast("array<bigint>"))
    columns, trails_by_length = trails.columns, []
    for _ in range(max_length):
        extended = (
            node_join.join(edges, with_size_estimate(trails.select(*columns)))
            .filter(~F.array_contains("edge_ids", F.col("edge_id")))
            .withColumn("edge_ids", F.array_append("edge_ids", F.col("edge_id")))
            .withColumn("node", F.col("neighbour"))
        )
        trails = lookup(materialize(extended.select(*columns)), nodes, ["node"])
        trails_by_length.append(trails)
    return reduce(DataFrame.unionByName, trails_by_length)

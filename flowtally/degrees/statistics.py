"""Summary statistics for graph degree distributions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.operators.ordered import window_through_current_row
from flowtally.operators.ranking import top

# Power-law heuristic: most nodes have a low in-degree and few have a high one.
LOW_DEGREE = 5
HIGH_DEGREE = 20
MIN_LOW_PERCENT = 70
MAX_HIGH_PERCENT = 10

# 2**14 retained hashes give a standard error of 0.8% and exact counts below that size.
_SKETCH_BITS = 14


def _summarise_histogram(
    histogram: DataFrame, group_cols: Sequence[str], degree_col: str
) -> DataFrame:
    """Compute totals, min, max, mean and nearest-rank quantiles from ``node_count`` per degree."""
    window = Window.partitionBy(*group_cols)
    cumulative = histogram.withColumns(
        {
            "nodes_so_far": F.sum("node_count").over(
                window_through_current_row(window.orderBy(degree_col))
            ),
            "nodes": F.sum("node_count").over(window),
        }
    )

    def quantile(percent: int) -> Column:
        return F.min(
            F.when(
                F.col("nodes_so_far") * 100 >= F.col("nodes") * percent,
                F.col(degree_col),
            )
        )

    total_edges = F.sum(F.col(degree_col) * F.col("node_count"))
    total_nodes = F.sum("node_count")
    return cumulative.groupBy(*group_cols).agg(
        total_edges.alias("total_edges"),
        total_nodes.alias("total_nodes"),
        F.min(degree_col).alias(f"min_{degree_col}"),
        F.max(degree_col).alias(f"max_{degree_col}"),
        (total_edges / total_nodes).alias(f"avg_{degree_col}"),
        quantile(50).alias(f"median_{degree_col}"),
        quantile(95).alias(f"p95_{degree_col}"),
    )


def summary(distribution: DataFrame) -> DataFrame:
    """Return edge and node counts and the min, max, mean, median and p95 in-degree per graph."""
    return _summarise_histogram(distribution, ["dataset"], "in_degree")


def quantiles_by_side(degrees: DataFrame) -> DataFrame:
    """Compute degree statistics for targets (side ``in``) and sources (side ``out``)."""
    histogram = (
        degrees.withColumnsRenamed({"in_degree": "in", "out_degree": "out"})
        .unpivot("dataset", ["in", "out"], "side", "degree")
        .filter(F.col("degree") > 0)
        .groupBy("dataset", "side", "degree")
        .agg(F.count("*").alias("node_count"))
    )
    return _summarise_histogram(histogram, ["dataset", "side"], "degree").drop(
        "total_edges", "min_degree"
    )


def compute_run_totals(degrees: DataFrame, *group_cols: str) -> DataFrame:
    """Compute a run's metrics: edge count, node count, and max and mean in-degree."""
    return degrees.groupBy(*group_cols).agg(
        F.sum("in_degree").alias("edges_processed"),
        F.count("*").alias("nodes_found"),
        F.max("in_degree").alias("max_in_degree"),
        F.try_divide(F.sum("in_degree"), F.count("*")).alias("avg_in_degree"),
    )


def compute_degree_profile(distribution: DataFrame) -> DataFrame:
    """Return the percentages of low- and high-degree nodes and a heuristic power-law flag."""

    def count_nodes_if(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("node_count")).otherwise(0))

    total = F.sum("node_count")
    low = count_nodes_if(F.col("in_degree") <= LOW_DEGREE)
    high = count_nodes_if(F.col("in_degree") > HIGH_DEGREE)
    is_power_law = (low * 100 > total * MIN_LOW_PERCENT) & (
        high * 100 < total * MAX_HIGH_PERCENT
    )
    return distribution.groupBy("dataset").agg(
        total.alias("total_nodes"),
        low.alias("low_nodes"),
        high.alias("high_nodes"),
        (low * 100 / total).alias("low_pct"),
        (high * 100 / total).alias("high_pct"),
        is_power_law.alias("power_law"),
    )


def get_most_frequent_degrees(distribution: DataFrame, k: int = 5) -> DataFrame:
    """Return the ``k`` most frequent in-degrees per graph, with their percentage of nodes."""
    total_nodes = F.sum("node_count").over(Window.partitionBy("dataset"))
    frequencies = distribution.withColumn(
        "node_pct", F.col("node_count") * 100 / total_nodes
    )
    return top(
        frequencies, k, [F.desc("node_count"), "in_degree"], by=["dataset"]
    ).select("dataset", "position", "in_degree", "node_count", "node_pct")


def fit_power_law(distribution: DataFrame) -> DataFrame:
    """Fit a log-log least-squares regression per graph, excluding flat distributions."""
    x, y = F.log("in_degree"), F.log("node_count")
    fits = distribution.groupBy("dataset").agg(
        F.count("*").alias("points"),
        F.regr_slope(y, x).alias("slope"),
        F.regr_intercept(y, x).alias("intercept"),
        F.regr_r2(y, x).alias("r_squared"),
        (F.min("node_count") < F.max("node_count")).alias("varies"),
    )
    return fits.filter("varies").drop("varies")


def estimate_graph_size(edges: DataFrame) -> DataFrame:
    """Estimate distinct sources, targets, nodes and edges per graph, shuffling only sketches."""
    source_sketch, target_sketch, edge_sketch = (
        F.theta_sketch_agg(column, _SKETCH_BITS)
        for column in ("source", "target", F.xxhash64("source", "target"))
    )
    node_sketch = F.theta_union(source_sketch, target_sketch, _SKETCH_BITS)
    return edges.groupBy("dataset").agg(
        F.count("*").alias("total_edges"),
        F.theta_sketch_estimate(source_sketch).alias("approx_sources"),
        F.theta_sketch_estimate(target_sketch).alias("approx_targets"),
        F.theta_sketch_estimate(node_sketch).alias("approx_nodes"),
        F.theta_sketch_estimate(edge_sketch).alias("approx_distinct_edges"),
    )

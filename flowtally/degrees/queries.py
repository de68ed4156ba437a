"""Queries over the ``graph_edges`` and ``edge_lines`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flowtally.degrees import (
    counts,
    edge_lines,
    live,
    sampling,
    statistics,
    structure,
    tuning,
)
from flowtally.sources.tables import read_table, table_path
from flowtally.streaming.sinks import create_scratch_outputs


def _read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return counts.filter_complete_edges(read_table(spark, data_dir, "graph_edges"))


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree of each node with at least one incoming edge."""
    return counts.in_degrees(_read_edges(spark, data_dir))


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-degree of each node with at least one outgoing edge."""
    return counts.out_degrees(_read_edges(spark, data_dir))


def in_degree_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute in-degrees after repartitioning by target, for comparison with the baseline."""
    return tuning.partitioned_in_degrees(_read_edges(spark, data_dir))


def node_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the in-degree and out-degree of each node."""
    return counts.compute_node_degrees(_read_edges(spark, data_dir))


def in_degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nodes by in-degree for each graph."""
    return counts.compute_degree_distribution(in_degree(spark, data_dir))


def degree_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per graph with its size and in-degree summary statistics."""
    return statistics.summary(in_degree_distribution(spark, data_dir))


def degree_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentages of low- and high-degree nodes and a heuristic power-law flag."""
    return statistics.compute_degree_profile(in_degree_distribution(spark, data_dir))


def top_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most frequent in-degrees in each graph."""
    return statistics.get_most_frequent_degrees(in_degree_distribution(spark, data_dir))


def degree_power_law_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a log-log linear regression to each graph's in-degree distribution."""
    return statistics.fit_power_law(in_degree_distribution(spark, data_dir))


def degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the median and 95th percentile of each graph's in-degrees and out-degrees."""
    return statistics.quantiles_by_side(node_degrees(spark, data_dir))


def approx_graph_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct node and edge counts for each graph."""
    return statistics.estimate_graph_size(_read_edges(spark, data_dir))


def edge_sample(
    spark: SparkSession,
    data_dir: str,
    fraction: float = 0.1,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Return a reproducible random sample of the edges for trial runs."""
    return sampling.sample_edges(_read_edges(spark, data_dir), fraction, seed)


def degree_sample_series(
    spark: SparkSession,
    data_dir: str,
    fractions: tuple[float, ...] = sampling.DEFAULT_FRACTIONS,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Return each graph's in-degree totals at increasing sampling fractions."""
    return sampling.summarise_samples(_read_edges(spark, data_dir), fractions, seed)


def degree_scaling_experiment(
    spark: SparkSession,
    data_dir: str,
    first_experiment_id: int = 1,
    fractions: tuple[float, ...] = sampling.DEFAULT_FRACTIONS,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Measure in-degree analysis runtime and throughput per graph and sampling fraction."""
    edges = _read_edges(spark, data_dir)
    datasets = sorted(
        row.dataset for row in edges.select("dataset").distinct().collect()
    )
    graphs = {name: edges.filter(edges.dataset == name) for name in datasets}
    runs = {
        name: tuning.sample_runs(graph, fractions, seed)
        for name, graph in graphs.items()
    }
    return tuning.build_job_runs(spark, runs, first_experiment_id)


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each graph's weakly connected components and their sizes."""
    return structure.component_sizes(_read_edges(spark, data_dir))


def graph_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's in-degree and its PageRank after ten iterations."""
    return structure.rank_nodes(_read_edges(spark, data_dir))


def graph_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each node's triangle count and local clustering coefficient."""
    return structure.clustering(_read_edges(spark, data_dir))


def stream_in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the edge files into an empty in-degree table and return the result."""
    outputs = create_scratch_outputs(spark, "in-degrees")
    live.maintain_in_degrees(table_path(data_dir, "graph_edges"), outputs).drain()
    return live.degree_table(outputs).read()


def edge_file_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total line count, edge line count and size of each edge-list file."""
    return edge_lines.file_profile(read_table(spark, data_dir, "edge_lines"))


def edge_scan_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the edge-list files with the token parser, keeping node IDs as strings."""
    return edge_lines.parse_token_edges(read_table(spark, data_dir, "edge_lines"))


def edge_parser_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nodes whose in-degree differs between the typed and token parsers."""
    return edge_lines.disagreements(read_table(spark, data_dir, "edge_lines"))

"""Batch jobs over raw edge-list files. Reporting collects one row per dataset to the driver."""

import logging
from collections.abc import Callable, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from flowtally.degrees import counts, edge_lines, sampling, statistics, tuning
from flowtally.degrees.edge_files import (
    open_edge_files,
    read_degree_folders,
    write_degree_folders,
)
from flowtally.plans.scratch import materialize
from flowtally.sources.files import create_empty_df, replace_table, with_line_ids

log = logging.getLogger(__name__)

_LOADED_EDGES_SCHEMA = (
    "line_id bigint, dataset string, delimiter string, source bigint, target bigint"
)


def analyse_edge_files(
    spark: SparkSession, paths: Sequence[str], results_dir: str
) -> DataFrame:
    """Detect each file's delimiter, analyse its in-degrees and return the summary.

    Writes CSV output to ``results_dir``: ``summary`` with one row per dataset, and
    ``distributions`` with one file per dataset, sorted by ascending in-degree.
    """
    edge_files = open_edge_files(spark, paths)
    distribution_df = edge_files.compute(edge_lines.typed_distribution)
    summary_df = materialize(statistics.summary(distribution_df))

    sorted_df = distribution_df.repartition("dataset").sortWithinPartitions(
        "dataset", "in_degree"
    )
    replace_table(
        sorted_df, results_dir, "distributions", "csv", partition_by=["dataset"]
    )
    replace_table(summary_df, results_dir, "summary", "csv")

    analysed_datasets = {row.dataset for row in summary_df.select("dataset").collect()}
    for dataset in sorted(edge_files.paths.keys() - analysed_datasets):
        log.warning("%s: no edges under any delimiter", dataset)
    return summary_df


def _inspect_dataset(lines: DataFrame) -> Row | None:
    """Log and return a dataset's size and delimiter, or return None if it has no edges."""
    profile = edge_lines.detect_delimiters(lines).first()
    if profile is None:
        return None
    if profile.delimiter is None:
        log.warning(
            "%s: no delimiter fits its %d bytes", profile.dataset, profile.size_bytes
        )
        return None
    log.info(
        "%s: delimiter is %s, %d bytes",
        profile.dataset,
        profile.delimiter,
        profile.size_bytes,
    )
    return profile


def load_edge_files(
    spark: SparkSession, paths: Sequence[str], data_dir: str, prefixed: bool = False
) -> DataFrame:
    """Detect each file's delimiter and load the edges as the ``graph_edges`` table in ``data_dir``.

    ``line_id`` numbers the lines consecutively across all loaded datasets. If ``prefixed`` is set,
    each line starts with its own line number and a tab, and that number is used instead.
    """

    def index_and_profile(lines: DataFrame) -> tuple[DataFrame, Row | None]:
        indexed_df = with_line_ids(lines.withColumnRenamed("line", "value"), prefixed)
        return indexed_df, _inspect_dataset(indexed_df)

    edge_dfs = [create_empty_df(spark, _LOADED_EDGES_SCHEMA)]
    line_offset = 0
    for lines, profile in (
        open_edge_files(spark, paths).each(index_and_profile).values()
    ):
        if profile is not None:
            metadata_cols = {
                "line_id": F.col("line_id") + line_offset,
                "delimiter": F.lit(profile.delimiter),
            }
            edge_dfs.append(
                edge_lines.parse_edges_with_delimiter(
                    lines, profile.delimiter
                ).withColumns(metadata_cols)
            )
            line_offset += 0 if prefixed else profile.total_lines
    table_path = replace_table(
        reduce(DataFrame.unionByName, edge_dfs), data_dir, "graph_edges.parquet"
    )
    return spark.read.schema(_LOADED_EDGES_SCHEMA).parquet(table_path)


def summarise_tab_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Compute edge and node counts and max and mean in-degree for very large TSV files.

    Uses only one scan and one shuffle of partial counts, with no caching.
    """

    def compute_totals(lines: DataFrame) -> DataFrame:
        degrees_df = counts.in_degrees(
            edge_lines.parse_edges_with_delimiter(lines, "tab")
        )
        return statistics.compute_run_totals(degrees_df, "dataset")

    return open_edge_files(spark, paths).compute(compute_totals)


def _benchmark_datasets(
    spark: SparkSession,
    paths: Sequence[str],
    experiment: Callable[[DataFrame], list[dict]],
) -> dict[str, list[dict]]:
    """Run ``experiment`` per dataset. Every run re-parses the edges with the detected delimiter."""

    def benchmark_dataset(lines: DataFrame) -> list[dict]:
        profile = _inspect_dataset(lines)
        return (
            []
            if profile is None
            else experiment(
                edge_lines.parse_edges_with_delimiter(lines, profile.delimiter)
            )
        )

    return open_edge_files(spark, paths).each(benchmark_dataset, in_turn=True)


def tune_edge_files(
    spark: SparkSession,
    paths: Sequence[str],
    first_experiment_id: int = 1,
    partitions: int = tuning.DEFAULT_PARTITIONS,
) -> DataFrame:
    """Benchmark the analysis of each dataset, including parsing, under three configurations."""
    runs = _benchmark_datasets(
        spark, paths, partial(tuning.tuning_runs, partitions=partitions)
    )
    return tuning.build_job_runs(spark, runs, first_experiment_id)


def study_scalability(
    spark: SparkSession,
    paths: Sequence[str],
    fractions: Sequence[float] = sampling.DEFAULT_FRACTIONS,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Benchmark the analysis of each raw dataset at increasing sample sizes to assess scalability."""
    runs = _benchmark_datasets(
        spark, paths, partial(tuning.sample_runs, fractions=fractions, seed=seed)
    )
    return tuning.compute_scalability(spark, runs)


def count_token_degrees(
    spark: SparkSession, paths: Sequence[str], output_dir: str
) -> DataFrame:
    """Write in-degrees for string node IDs partitioned by dataset, and read back the output."""
    write_degree_folders(
        open_edge_files(spark, paths).compute(edge_lines.token_degrees), output_dir
    )
    return read_degree_folders(spark, output_dir)


def degree_frequencies(spark: SparkSession, degrees_dir: str) -> DataFrame:
    """Compute the frequency of each in-degree in the stored counts, for a log-log plot."""
    distribution_df = counts.compute_degree_distribution(
        read_degree_folders(spark, degrees_dir)
    )
    return distribution_df.withColumnRenamed("node_count", "frequency")

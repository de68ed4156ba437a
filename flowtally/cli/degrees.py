"""Degree analysis of edge-list files.

Each input is a text file, a directory of part files, or a directory of ``dataset=<name>`` partitions.
"""

from pyspark.sql import DataFrame, SparkSession

from flowtally.degrees import edge_lines, jobs, live, sampling, tuning
from flowtally.degrees.edge_files import open_edge_files
from flowtally.streaming.sinks import Outputs


def profile_edge_files(spark: SparkSession, edge_files: list[str]) -> DataFrame:
    """Count the lines, edge lines and bytes of each file."""
    return open_edge_files(spark, edge_files).compute(edge_lines.file_profile)


def analyse_in_degrees(
    spark: SparkSession, edge_files: list[str], *, results: str
) -> DataFrame:
    """Detect each file's delimiter and write its in-degree summary and distribution as CSV."""
    return jobs.analyse_edge_files(spark, edge_files, results)


def summarise(spark: SparkSession, edge_files: list[str]) -> DataFrame:
    """Compute edge and node counts and max and mean in-degree for very large TSV files."""
    return jobs.summarise_tab_files(spark, edge_files)


def load(
    spark: SparkSession, edge_files: list[str], *, data_dir: str, prefixed: bool = False
) -> DataFrame:
    """Load the files into a data directory's edge table for use by the degree queries.

    Use --prefixed if every line starts with its line number and a tab.
    """
    return jobs.load_edge_files(spark, edge_files, data_dir, prefixed)


def count_tokens(
    spark: SparkSession, edge_files: list[str], *, output: str
) -> DataFrame:
    """Compute in-degrees for string node IDs and write them partitioned by dataset."""
    return jobs.count_token_degrees(spark, edge_files, output)


def frequencies(spark: SparkSession, folders: str) -> DataFrame:
    """Compute the frequency of each in-degree in the output of count-tokens."""
    return jobs.degree_frequencies(spark, folders)


def reconcile(spark: SparkSession, edge_files: list[str]) -> DataFrame:
    """List the nodes whose in-degree differs between analyse-in-degrees and count-tokens."""
    return open_edge_files(spark, edge_files).compute(edge_lines.disagreements)


def tune(
    spark: SparkSession,
    edge_files: list[str],
    first_experiment_id: int = 1,
    partitions: int = tuning.DEFAULT_PARTITIONS,
) -> DataFrame:
    """Benchmark the analysis of each file: baseline, with caching and with repartitioning."""
    return jobs.tune_edge_files(spark, edge_files, first_experiment_id, partitions)


def study(
    spark: SparkSession,
    edge_files: list[str],
    fractions: tuple[float, ...] = sampling.DEFAULT_FRACTIONS,
    seed: int = sampling.DEFAULT_SEED,
) -> DataFrame:
    """Benchmark the analysis of each file at increasing sample sizes to assess scalability."""
    return jobs.study_scalability(spark, edge_files, fractions, seed)


def maintain(
    spark: SparkSession, edge_folder: str, *, output: str, every: str | None = None
) -> DataFrame:
    """Incrementally update the in-degree table from new Parquet edge files in a directory.

    Set --every to a trigger interval, such as "1 minute", to keep the job running.
    """
    outputs = Outputs(spark, output)
    live.maintain_in_degrees(edge_folder, outputs).run(every)
    return live.degree_table(outputs).read()

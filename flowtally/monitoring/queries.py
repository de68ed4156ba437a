"""Queries over the ``monitor_lines`` and ``job_runs`` tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from flowtally.monitoring import logs, resources, runs
from flowtally.sources.tables import read_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "monitor_lines")


def _read_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "job_runs")


def network_log_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered samples of inbound and outbound network rates for each run."""
    return logs.build_network_series(_lines(spark, data_dir))


def disk_log_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered samples of disk rates and utilisation for each run."""
    return logs.build_disk_series(_lines(spark, data_dir))


def top_log_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return numbered samples of CPU and memory usage for each run."""
    return logs.build_top_series(_lines(spark, data_dir))


def disk_log_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return count, mean, stddev, min, max and quartiles of disk rates before and after tuning."""
    return resources.describe_disk_rates(_lines(spark, data_dir))


def run_resource_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monitored run's runtime with its CPU, memory and network usage."""
    return resources.build_run_profile(
        _read_runs(spark, data_dir), _lines(spark, data_dir)
    )


def run_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return edges per second and seconds per million edges for every recorded run."""
    return runs.throughput(_read_runs(spark, data_dir))


def run_scaling_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how runtime scaled with data size in each experiment."""
    return runs.build_scaling_report(_read_runs(spark, data_dir))


def run_optimization_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each tuned configuration with its experiment's baseline."""
    return runs.build_optimization_report(_read_runs(spark, data_dir))

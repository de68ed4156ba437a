"""Analyse resource usage from monitoring logs.

Logs are read from ``<logs>/dataset=<d>/variant=<v>/run_id=<n>/tool=<top|iostat|ifstat>/``. Use
``--prefixed`` if every line starts with its line number and a tab.
"""

from pyspark.sql import DataFrame, SparkSession

from flowtally.monitoring import resources
from flowtally.monitoring.logs import (
    build_disk_series,
    build_network_series,
    read_logs,
    build_top_series,
)


def summary(spark: SparkSession, logs: str, prefixed: bool = False) -> DataFrame:
    """Compare mean and peak resource usage across datasets."""
    return resources.summarize_by_dataset(read_logs(spark, logs, prefixed))


def compare(spark: SparkSession, logs: str, prefixed: bool = False) -> DataFrame:
    """Compare mean resource usage before and after tuning."""
    return resources.compare_tuning_variants(read_logs(spark, logs, prefixed))


def describe_disks(spark: SparkSession, logs: str, prefixed: bool = False) -> DataFrame:
    """Compute summary statistics for disk read and write rates."""
    return resources.describe_disk_rates(read_logs(spark, logs, prefixed))


def network(spark: SparkSession, logs: str, prefixed: bool = False) -> DataFrame:
    """List each run's network samples."""
    return build_network_series(read_logs(spark, logs, prefixed))


def disks(spark: SparkSession, logs: str, prefixed: bool = False) -> DataFrame:
    """List each run's disk samples."""
    return build_disk_series(read_logs(spark, logs, prefixed))


def host(spark: SparkSession, logs: str, prefixed: bool = False) -> DataFrame:
    """List each run's CPU and memory samples."""
    return build_top_series(read_logs(spark, logs, prefixed))

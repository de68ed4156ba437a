"""Resource usage across runs, computed from their monitoring logs."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.monitoring import logs
from flowtally.operators.describe import describe


def _unpivot_metrics(readings: DataFrame, **metrics: str) -> DataFrame:
    """Unpivot to non-null ``metric, value`` rows; ``metrics`` maps metric names to columns."""
    metric_structs = [
        F.struct(F.lit(metric).alias("metric"), F.col(column).alias("value"))
        for metric, column in metrics.items()
    ]
    return readings.select(
        *logs.PARTITION_COLUMNS, F.inline(F.array(*metric_structs))
    ).dropna(subset="value")


def _union_measurements(*measurements: DataFrame) -> DataFrame:
    return reduce(DataFrame.unionByName, measurements)


def _value_where(column: str, match_value: str) -> Column:
    return F.when(F.col(column) == match_value, F.col("value"))


def summarize_by_dataset(lines: DataFrame) -> DataFrame:
    """Compute the mean and peak of every network, disk, CPU and memory metric per dataset."""
    disk_metrics = {
        "disk_read": "read_kb_s",
        "disk_write": "write_kb_s",
        "disk_util": "util_pct",
    }
    measurements = _union_measurements(
        _unpivot_metrics(
            logs.parse_network_readings(lines), net_in="kb_in", net_out="kb_out"
        ),
        _unpivot_metrics(logs.parse_disk_readings(lines), **disk_metrics),
        _unpivot_metrics(
            logs.parse_top_readings(lines),
            cpu_percent="cpu_percent",
            memory_mb="memory_mb",
        ),
    )
    return measurements.groupBy("dataset", "metric").agg(
        F.count("*").alias("samples"),
        F.avg("value").alias("avg_value"),
        F.max("value").alias("peak_value"),
    )


def compare_tuning_variants(lines: DataFrame) -> DataFrame:
    """Compare mean network, disk, CPU and memory usage per dataset before and after tuning."""
    measurements = _union_measurements(
        _unpivot_metrics(logs.parse_network_readings(lines), net_in="kb_in"),
        _unpivot_metrics(logs.parse_disk_readings(lines), disk_read="read_kb_s"),
        _unpivot_metrics(
            logs.parse_top_readings(lines), cpu_user="cpu_user", memory_mb="memory_mb"
        ),
    )
    variants = ("before", "after")
    return (
        measurements.filter(F.col("variant").isin(*variants))
        .groupBy("dataset", "metric")
        .agg(
            *[
                F.avg(_value_where("variant", name)).alias(f"{name}_avg")
                for name in variants
            ]
        )
    )


def describe_disk_rates(lines: DataFrame) -> DataFrame:
    """Compute summary statistics of disk read and write rates per dataset and variant."""
    rates = _unpivot_metrics(
        logs.parse_disk_readings(lines), read_kb_s="read_kb_s", write_kb_s="write_kb_s"
    )
    return describe(rates, ["dataset", "variant", "metric"])


def build_run_profile(runs: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each monitored run's runtime with the CPU, memory and network usage from its logs."""
    host_readings = logs.parse_top_readings(lines).select(
        "run_id", "cpu_percent", "memory_mb"
    )
    network_readings = logs.parse_network_readings(lines).select("run_id", "kb_in")
    resource_usage = (
        lines.select("run_id")
        .unionByName(host_readings, allowMissingColumns=True)
        .unionByName(network_readings, allowMissingColumns=True)
        .groupBy("run_id")
        .agg(
            F.avg("cpu_percent").alias("avg_cpu_percent"),
            F.max("cpu_percent").alias("peak_cpu_percent"),
            F.max("memory_mb").alias("peak_memory_mb"),
            F.max("kb_in").alias("peak_kb_in"),
        )
    )
    return runs.select("run_id", "dataset", "config", "total_time_seconds").join(
        resource_usage, "run_id"
    )

"""Reports over the recorded runs of scaling and tuning experiments."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.numbers import finite_or_null

SAMPLE, BASELINE = "sample", "baseline"

# Scaling efficiency that must be exceeded for each verdict; anything else is "poor".
VERDICT_THRESHOLDS = {"excellent": 0.8, "good": 0.6}


def _runtime_seconds() -> Column:
    return finite_or_null(F.col("total_time_seconds"))


def _get_latest_timed_runs(
    runs: DataFrame, key_col: str, *extra_cols: str
) -> DataFrame:
    """Return the latest run with a finite, positive runtime per experiment and ``key_col``."""
    latest_values = [
        F.max_by(name, "run_id").alias(name)
        for name in ("total_time_seconds", *extra_cols)
    ]
    timed_runs = runs.filter(_runtime_seconds() > 0)
    return timed_runs.groupBy("experiment_id", key_col).agg(
        F.max("run_id").alias("run_id"), *latest_values
    )


def throughput_columns() -> list[Column]:
    """Return the ``edges_per_second`` and ``seconds_per_million_edges`` expressions.

    For sample runs, ``edges_per_second`` excludes the time spent sampling.
    """
    edge_count = F.col("edges_processed")
    analysis_seconds = finite_or_null(F.col("analysis_time_seconds"))
    duration = F.when(F.col("config") == SAMPLE, analysis_seconds).otherwise(
        _runtime_seconds()
    )
    rate = F.when(duration > 0, edge_count / duration).when(
        duration.isNotNull() & edge_count.isNotNull(), 0.0
    )
    seconds_per_million = F.when(
        edge_count > 0, _runtime_seconds() * 1_000_000 / edge_count
    )
    return [
        rate.alias("edges_per_second"),
        seconds_per_million.alias("seconds_per_million_edges"),
    ]


def throughput(runs: DataFrame) -> DataFrame:
    """Return edges per second and seconds per million edges for every run."""
    return runs.select("run_id", "dataset", "config", *throughput_columns())


def verdict() -> Column:
    """Classify ``efficiency`` into a ``verdict``, preserving nulls."""
    efficiency = F.col("efficiency")
    cases = [
        F.when(efficiency > threshold, name)
        for name, threshold in VERDICT_THRESHOLDS.items()
    ]
    return F.coalesce(*cases, F.when(efficiency.isNotNull(), "poor")).alias("verdict")


def build_scaling_report(runs: DataFrame) -> DataFrame:
    """Report how runtime grew from the smallest to the largest sample in each experiment."""
    size = F.col("sample_size")
    runtime = F.col("total_time_seconds")
    sample_runs = runs.filter((F.col("config") == SAMPLE) & (finite_or_null(size) > 0))
    return (
        _get_latest_timed_runs(sample_runs, "sample_size")
        .groupBy("experiment_id")
        .agg(
            F.count("*").alias("sizes"),
            (F.max(size) / F.min(size)).alias("size_increase"),
            (F.max_by(runtime, size) / F.min_by(runtime, size)).alias("time_increase"),
        )
        .filter(F.col("sizes") >= 2)
        .withColumn("efficiency", F.try_divide("size_increase", "time_increase"))
        .withColumn("verdict", F.coalesce(verdict(), F.lit("poor")))
    )


def build_optimization_report(runs: DataFrame) -> DataFrame:
    """Compare each tuned configuration with its experiment's baseline.

    ``caching_benefit`` is the duration of the first count over the cached edges (in-degree)
    divided by that of the second (out-degree).
    """
    latest_runs = _get_latest_timed_runs(
        runs.filter(F.col("config") != SAMPLE),
        "config",
        "in_degree_seconds",
        "out_degree_seconds",
    )
    baselines = latest_runs.filter(F.col("config") == BASELINE).select(
        "experiment_id", F.col("total_time_seconds").alias("baseline_seconds")
    )
    baseline = F.col("baseline_seconds")
    runtime = F.col("total_time_seconds")
    in_degree_time = finite_or_null(F.col("in_degree_seconds"))
    out_degree_time = finite_or_null(F.col("out_degree_seconds"))
    return (
        latest_runs.filter(F.col("config") != BASELINE)
        .join(baselines, "experiment_id")
        .select(
            "experiment_id",
            "config",
            "run_id",
            baseline,
            runtime.alias("run_seconds"),
            ((baseline - runtime) / baseline * 100).alias("improvement_pct"),
            F.when(out_degree_time > 0, in_degree_time / out_degree_time).alias(
                "caching_benefit"
            ),
        )
    )

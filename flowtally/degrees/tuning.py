"""Benchmarks of the degree analysis across configurations and sample sizes.

Each graph is a separate experiment. An untimed warm-up run comes first so that timings exclude
code compilation and cold file cache overhead.
"""

import logging
import time
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from flowtally.degrees.counts import in_degrees, out_degrees
from flowtally.degrees.sampling import (
    DEFAULT_FRACTIONS,
    DEFAULT_SEED,
    validate_fractions,
)
from flowtally.degrees.statistics import compute_run_totals
from flowtally.functions.literals import collection_literal
from flowtally.monitoring.runs import BASELINE, SAMPLE, throughput_columns, verdict
from flowtally.operators.skew import SkewJoin
from flowtally.plans.actions import cached
from flowtally.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

DEFAULT_PARTITIONS = 200

_RUN_IDS_PER_EXPERIMENT = 1000


def partitioned_in_degrees(
    edges: DataFrame, partitions: int = DEFAULT_PARTITIONS
) -> DataFrame:
    """Repartition the edges by target and compute in-degrees within each partition.

    Hot targets would cause partition skew, so their edges are aggregated without repartitioning.
    """
    is_hot = SkewJoin(edges, ["dataset", "target"]).is_hot()
    partitioned = edges.filter(~is_hot).repartition(partitions, "dataset", "target")
    return in_degrees(partitioned).union(in_degrees(edges.filter(is_hot)))


def _measure_degree_totals(degrees: DataFrame) -> dict:
    start = time.perf_counter()
    totals = compute_run_totals(degrees).first()
    return totals.asDict() | {
        "edges_processed": totals.edges_processed or 0,
        "analysis_time_seconds": time.perf_counter() - start,
    }


def _analyse(edges: DataFrame) -> dict:
    return _measure_degree_totals(in_degrees(edges))


def _analyse_cached(edges: DataFrame) -> dict:
    """Cache the edges and compute both in- and out-degrees, since caching only helps on reuse."""
    with cached(edges):
        edges.count()
        metrics = _analyse(edges)
        start = time.perf_counter()
        out_degrees(edges).agg(F.max("out_degree")).first()
        return metrics | {
            "in_degree_seconds": metrics["analysis_time_seconds"],
            "out_degree_seconds": time.perf_counter() - start,
        }


def _analyse_sample(edges: DataFrame, fraction: float, seed: int) -> dict:
    """Cache a sample before analysing it so the analysis time excludes the full edge scan."""
    with cached(edges.sample(fraction=fraction, seed=seed)) as sample:
        sample.count()
        return _analyse(sample) | {"sample_size": fraction}


def _time_run(config: str, run: Callable[[], dict]) -> dict:
    started_at = datetime.now(UTC).isoformat()
    start = time.perf_counter()
    metrics = {"config": config, "sample_size": 1.0, "started_at": started_at} | run()
    return metrics | {"total_time_seconds": time.perf_counter() - start}


def tuning_runs(edges: DataFrame, partitions: int = DEFAULT_PARTITIONS) -> list[dict]:
    """Benchmark one graph with the ``baseline``, ``caching`` and ``repartitioning`` configs."""
    _analyse(edges)
    partitioned_degrees = partitioned_in_degrees(edges, partitions)
    return [
        _time_run(BASELINE, partial(_analyse, edges)),
        _time_run("caching", partial(_analyse_cached, edges)),
        _time_run(
            "repartitioning", partial(_measure_degree_totals, partitioned_degrees)
        ),
    ]


def sample_runs(
    edges: DataFrame,
    fractions: Sequence[float] = DEFAULT_FRACTIONS,
    seed: int = DEFAULT_SEED,
) -> list[dict]:
    """Benchmark a random sample of one graph at each fraction, sequentially."""
    runs = [
        partial(_analyse_sample, edges, fraction, seed)
        for fraction in validate_fractions(fractions)
    ]
    runs[0]()
    return [_time_run(SAMPLE, run) for run in runs]


def _rows_to_dataframe(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    records = collection_literal(rows, ArrayType(StructType.fromDDL(schema)))
    return spark.range(1, numPartitions=1).select(F.inline(records))


def build_job_runs(
    spark: SparkSession, runs: Mapping[str, list[dict]], first_experiment_id: int = 1
) -> DataFrame:
    """Convert each dataset's runs to the ``job_runs`` schema and add throughput columns."""
    rows = [
        run | {"run_id": run_id, "experiment_id": experiment_id, "dataset": dataset}
        for experiment_id, dataset in enumerate(runs, first_experiment_id)
        for run_id, run in enumerate(
            runs[dataset], experiment_id * _RUN_IDS_PER_EXPERIMENT
        )
    ]
    return _rows_to_dataframe(spark, rows, SCHEMAS["job_runs"]).select(
        "*", *throughput_columns()
    )


def compute_scalability(
    spark: SparkSession, runs: Mapping[str, list[dict]]
) -> DataFrame:
    """Return non-empty samples' metrics and ``efficiency`` relative to each dataset's smallest."""
    rows = [
        run | {"dataset": name}
        for name in runs
        for run in runs[name]
        if run["edges_processed"]
    ]
    for row in rows:
        log.info(
            "%(dataset)s at %(sample_size)g: mean degree %(avg_in_degree).2f, %(rate).0f edges/s",
            row | {"rate": row["edges_processed"] / row["analysis_time_seconds"]},
        )
    schema = (
        "dataset string, sample_size double, edges_processed bigint, nodes_found bigint, "
        "max_in_degree bigint, total_time_seconds double"
    )
    window = Window.partitionBy("dataset").orderBy("sample_size")
    throughput = F.col("sample_size") / F.col("total_time_seconds")
    efficiency = F.when(
        F.row_number().over(window) > 1, throughput / F.first(throughput).over(window)
    )
    return (
        _rows_to_dataframe(spark, rows, schema)
        .withColumn("efficiency", efficiency)
        .select("*", verdict())
    )

"""Reproducible edge sampling for trial runs and scaling experiments."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.degrees.statistics import compute_run_totals
from flowtally.plans.sizing import get_parallelism
from flowtally.sources.files import has_row_index

# Default seed and sampling fractions for scaling experiments.
DEFAULT_SEED = 42
DEFAULT_FRACTIONS = (0.001, 0.01, 0.1, 1.0)

_COPIES_PER_TASK = 1_000_000


def validate_fractions(fractions: Sequence[float]) -> list[float]:
    """Check that all fractions are in [0, 1] and return them deduplicated in ascending order."""
    if not fractions or not all(0 <= fraction <= 1 for fraction in fractions):
        raise ValueError(f"fractions must lie between 0 and 1, got {list(fractions)}")
    return sorted(set(map(float, fractions)))


def _with_duplicate_index(edges: DataFrame) -> DataFrame:
    """Add ``_copy``, an index over each edge's duplicates. Hot edges are split across tasks."""
    copies, start = F.col("_copies"), F.col("_first")
    edge_counts = edges.groupBy(*edges.columns).agg(F.count("*").alias("_copies"))
    chunk_start = F.explode(F.sequence(F.lit(0), copies - 1, F.lit(_COPIES_PER_TASK)))
    regular = edge_counts.filter(copies <= _COPIES_PER_TASK).withColumn(
        "_first", F.lit(0)
    )
    hot = edge_counts.filter(copies > _COPIES_PER_TASK).withColumn(
        "_first", chunk_start
    )
    chunks = regular.union(
        hot.repartition(get_parallelism(edges.sparkSession), *hot.columns)
    )
    copy_index = F.explode(
        F.sequence(start, F.least(start + _COPIES_PER_TASK, copies) - 1)
    )
    return chunks.withColumn("_copy", copy_index)


def _with_random_draw(edges: DataFrame, seed: int) -> DataFrame:
    """Add ``draw``, uniform in [0, 1) and deterministic across partitionings and retries.

    The value is a hash of the edge and a row key that distinguishes duplicates. Parquet scans use
    the file name and row index, which avoids a shuffle; other sources count duplicates first.
    """
    if has_row_index(edges):
        metadata = edges.metadataColumn("_metadata")
        df = edges
        row_key = [metadata["file_name"], metadata["row_index"]]
    else:
        df = _with_duplicate_index(edges)
        row_key = ["_copy"]
    row_hash = F.xxhash64(F.lit(seed), *row_key, *edges.columns)
    return df.select(
        *edges.columns, (F.shiftrightunsigned(row_hash, 11) / 2.0**53).alias("draw")
    )


def sample_edges(
    edges: DataFrame, fraction: float, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each edge independently with probability ``fraction``."""
    (fraction,) = validate_fractions([fraction])
    return _with_random_draw(edges, seed).filter(F.col("draw") < fraction).drop("draw")


def summarise_samples(
    edges: DataFrame,
    fractions: Sequence[float] = DEFAULT_FRACTIONS,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Compute in-degree totals per graph and ``sample_size`` in a single pass."""
    edges_with_draw = _with_random_draw(edges, seed)
    fraction_aggs = [
        F.struct(
            F.lit(float(fraction)).alias("sample_size"),
            F.count_if(F.col("draw") < fraction).alias("in_degree"),
        )
        for fraction in validate_fractions(fractions)
    ]
    degrees = (
        edges_with_draw.filter(F.col("draw") < max(fractions))
        .groupBy("dataset", "target")
        .agg(F.array(*fraction_aggs).alias("degrees"))
        .select("dataset", F.inline("degrees"))
        .filter(F.col("in_degree") > 0)
    )
    return compute_run_totals(degrees, "dataset", "sample_size")

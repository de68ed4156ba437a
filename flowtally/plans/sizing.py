"""Size estimates that operators use to choose a physical strategy."""

from pyspark.sql import DataFrame, Row, SparkSession

_SAMPLE_SEED = 1


def get_parallelism(spark: SparkSession) -> int:
    """Return the target number of partitions for a shuffle."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(spark.sparkContext.defaultParallelism, shuffle_partitions)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the plan's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size_in_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(size_in_bytes)) <= threshold


def collect_planning_sample(
    df: DataFrame, total_rows: int, sample_size: int
) -> list[Row]:
    """Collect about ``sample_size`` random rows. They guide partitioning and never affect results."""
    if total_rows == 0:
        return []
    return df.sample(
        fraction=min(1.0, sample_size / total_rows), seed=_SAMPLE_SEED
    ).collect()

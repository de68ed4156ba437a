"""Spark session configuration that the jobs rely on."""

import math
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# The JVM does not JIT-compile methods over 8,000 bytes. Whole-stage codegen exceeds that for a
# projection of about twenty typed JSON fields, which runs several times faster without it.
CODEGEN_LIMIT_CONF = {"spark.sql.codegen.hugeMethodLimit": "8000"}

# By default Spark drops late rows using the previous batch's watermark, so that stateful operators
# can be chained. No query here chains them.
EAGER_WATERMARK_CONF = {"spark.sql.streaming.statefulOperator.allowMultiple": "false"}


def local_shuffle_conf(spark: SparkSession) -> dict[str, str]:
    """Return config for one shuffle partition per core in local mode, unless already configured.

    A streaming query writes state files for every partition in every batch, and Spark defaults to
    200 partitions.
    """
    sc = spark.sparkContext
    key = "spark.sql.shuffle.partitions"
    if sc.master.startswith("local") and spark.conf.get(key, None) is None:
        return {key: str(sc.defaultParallelism)}
    return {}


def task_sizing_conf(
    spark: SparkSession, row_count: int, rows_per_task: int
) -> dict[str, str]:
    """Return config that sizes scans and shuffles by ``row_count``, with at least one task per core.

    Spark sizes and coalesces partitions by compressed bytes, but narrow rows need many times that
    in a sort or hash table. Unlike ``repartition``, this still allows partial aggregation of hot keys.
    """
    num_partitions = str(
        max(math.ceil(row_count / rows_per_task), spark.sparkContext.defaultParallelism)
    )
    return {
        "spark.sql.files.minPartitionNum": num_partitions,
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    """Override session config inside the block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    try:
        for key, value in values.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_or_create_session() -> SparkSession:
    """Return the active session or create one. Master, memory, etc. come from ``spark-submit``."""
    if active := SparkSession.getActiveSession():
        return active
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
        **CODEGEN_LIMIT_CONF,
    }
    spark = SparkSession.builder.appName("flowtally").config(map=defaults).getOrCreate()
    for key, value in local_shuffle_conf(spark).items():
        spark.conf.set(key, value)
    return spark

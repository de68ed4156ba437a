"""Running totals of message count, volume and speed for the readings topic."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions.json_values import as_double, as_int, field, with_json_body
from flowtally.functions.numbers import or_zero
from flowtally.sources.topics import MessageSource
from flowtally.streaming.jobs import StreamJob
from flowtally.streaming.sinks import Outputs
from flowtally.traffic.messages import TOPICS
from flowtally.traffic.summaries import means_per_message

_TOTALS_NAME = "totals"


def track_running_totals(
    source: MessageSource, outputs: Outputs, topic: str = TOPICS.readings
) -> StreamJob:
    """Write totals over all JSON objects after each micro-batch, treating invalid values as 0."""
    totals = (
        with_json_body(source.subscribe(topic), ["volume", "speed_average"])
        .filter(F.col("body").isNotNull())
        .agg(
            F.count("*").alias("message_count"),
            or_zero(F.sum(as_int(field("volume")))).alias("total_volume"),
            or_zero(F.sum(as_double(field("speed_average")))).alias("total_speed"),
        )
        .select("*", *means_per_message())
    )
    return StreamJob(outputs.spark, [outputs.totals(_TOTALS_NAME, totals)])


def read_latest_totals(outputs: Outputs) -> DataFrame:
    """Return one row with the latest totals and means from :func:`track_running_totals`."""
    schema = "message_count bigint, total_volume bigint, total_speed double"
    latest_totals = outputs.latest_totals(_TOTALS_NAME, schema)
    return latest_totals.select("message_count", "total_volume", *means_per_message())

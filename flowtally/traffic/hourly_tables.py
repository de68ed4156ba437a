"""Sensor-hour tables maintained by incremental loads, streaming upserts or event-time windows."""

import logging
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions.json_values import (
    as_double,
    as_long,
    as_string,
    field,
    with_json_body,
)
from flowtally.functions.times import parse_instant
from flowtally.plans.scratch import temporary
from flowtally.sources.keyed_table import KeyedTable
from flowtally.sources.topics import MessageSource
from flowtally.streaming.jobs import StreamJob
from flowtally.streaming.sinks import Outputs
from flowtally.streaming.windows import tumbling
from flowtally.traffic.messages import TOPICS
from flowtally.traffic.metrics import hourly_average, volume_aggregates
from flowtally.traffic.readings import (
    DATE_HOUR_COLUMNS,
    SENSOR_HOUR_KEYS,
    hour_key,
    get_valid_readings,
)

log = logging.getLogger(__name__)

RETENTION = timedelta(days=2)

_MERGED_SCHEMA = (
    "sensor_id string, hour_key string, total_volume bigint, record_count bigint, "
    "hourly_avg_volume double, loads bigint, last_load string"
)
_LATEST_SCHEMA = (
    "sensor_id string, hour_key string, intersection_name string, hourly_avg_volume double, "
    "total_volume bigint, record_count bigint, message_no bigint"
)
_EXPIRED_SCHEMA = (
    "sensor_id string, hour_start timestamp, total_volume bigint, record_count bigint, "
    "hourly_avg_volume double"
)


def merged_hours(outputs: Outputs) -> KeyedTable:
    """Return the table maintained by :func:`merge_loads`."""
    return KeyedTable(
        outputs.spark,
        outputs.path("merged_hours"),
        _MERGED_SCHEMA,
        _merge_hourly_totals,
    )


def _merge_hourly_totals(hours: DataFrame) -> DataFrame:
    return (
        hours.groupBy("sensor_id", "hour_key")
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("total_volume", "record_count", "loads")
            ],
            F.max("last_load").alias("last_load"),
        )
        .select("*", hourly_average())
    )


def merge_loads(saved: DataFrame, outputs: Outputs) -> list[str]:
    """Merge readings into :func:`merged_hours` one load at a time and return the merged load dates.

    A load is all readings sent on one day, regardless of their event time. Loads that were already
    applied are skipped, so a rerun resumes from the first missing one. Each day's data must
    therefore be complete when it is passed in.
    """
    load_date_col = F.substring("kafka_timestamp", 1, 10).alias("last_load")
    totals = (
        get_valid_readings(saved)
        .groupBy(load_date_col, *SENSOR_HOUR_KEYS)
        .agg(*volume_aggregates())
    )
    changes = totals.withColumns(
        {"hour_key": hour_key(), "loads": F.lit(1).cast("long")}
    )

    # Scan the readings once, sorting by load date so each merge can skip most other loads' data.
    with temporary(
        changes.drop(*DATE_HOUR_COLUMNS).sortWithinPartitions("last_load")
    ) as loads:
        table = merged_hours(outputs)
        load_dates = sorted(
            load_date for (load_date,) in loads.select("last_load").distinct().collect()
        )
        pending_dates = [
            load_date for load_date in load_dates if not table.has_applied(load_date)
        ]
        for load_date in pending_dates:
            load_df = loads.filter(F.col("last_load") == load_date).select(
                "*", hourly_average()
            )
            table.upsert(load_df, load_date)
            log.info("merged load %s", load_date)
    return pending_dates


def latest_hours(outputs: Outputs) -> KeyedTable:
    """Return the table maintained by :func:`upsert_updates`."""
    return KeyedTable(
        outputs.spark,
        outputs.path("latest_hours"),
        _LATEST_SCHEMA,
        _select_most_complete_updates,
    )


def _parse_hourly_updates(messages: DataFrame) -> DataFrame:
    required_fields = {
        "sensor_id": as_string,
        "hour_key": as_string,
        "hourly_avg_volume": as_double,
        "total_volume": as_long,
        "record_count": as_long,
    }
    parsers = {**required_fields, "intersection_name": as_string}
    return (
        with_json_body(messages, ["metric_type", *parsers])
        .filter(as_string(field("metric_type")) == "hourly_average")
        .select(
            "message_no",
            *[parse(field(name)).alias(name) for name, parse in parsers.items()],
        )
        .dropna(subset=list(required_fields))
    )


def _select_most_complete_updates(updates: DataFrame) -> DataFrame:
    sort_keys = ("record_count", "message_no")
    update = F.struct(
        *sort_keys, "intersection_name", "hourly_avg_volume", "total_volume"
    )
    deduplicated = updates.groupBy("sensor_id", "hour_key").agg(
        F.max(update).alias("winner")
    )
    return deduplicated.select("sensor_id", "hour_key", "winner.*")


def upsert_updates(
    source: MessageSource, outputs: Outputs, topic: str = TOPICS.metrics
) -> StreamJob:
    """Upsert the update with the highest record count per sensor-hour into :func:`latest_hours`.

    A late or duplicate update therefore never overwrites a more complete one.
    """
    table = latest_hours(outputs)

    def upsert_batch(messages: DataFrame, batch_id: int) -> None:
        table.upsert(
            _select_most_complete_updates(_parse_hourly_updates(messages)),
            outputs.batch_label(batch_id),
        )

    writer = outputs.message_batches("latest_hours", source, [topic], upsert_batch)
    return StreamJob(outputs.spark, [writer])


def expire_hours(
    readings: DataFrame, outputs: Outputs, retention: timedelta = RETENTION
) -> StreamJob:
    """Aggregate a stream of typed readings by the UTC hour of ``read_date``, with bounded state.

    An hour is emitted and its state evicted once event time is ``retention`` past the window end.
    """
    events = get_valid_readings(readings).withColumn(
        "event_time", parse_instant(F.col("read_date"))
    )
    hourly_totals = tumbling(
        events, timedelta(hours=1), volume_aggregates(), ["sensor_id"], retention
    ).select(
        "sensor_id",
        F.col("window_start").alias("hour_start"),
        "total_volume",
        "record_count",
        hourly_average(),
    )
    return StreamJob(outputs.spark, [outputs.files("expired_hours", hourly_totals)])


def expired_hours(outputs: Outputs) -> DataFrame:
    """Read the hourly aggregates emitted by :func:`expire_hours`."""
    return outputs.read("expired_hours", _EXPIRED_SCHEMA)

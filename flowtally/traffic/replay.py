"""Replay stored readings to the readings topic once, in timestamp order."""

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField

from flowtally.functions.numbers import finite_or_null, or_zero
from flowtally.functions.text import non_empty, or_empty
from flowtally.functions.times import current_time_literal
from flowtally.operators.ordered import add_row_numbers
from flowtally.plans.scratch import materialize
from flowtally.sources.files import (
    CORRUPT_RECORD_COLUMN,
    has_row_index,
    scan_json_lines,
)
from flowtally.sources.filesystem import exists, fingerprint
from flowtally.sources.tables import SCHEMAS
from flowtally.sources.topics import Broker
from flowtally.traffic.messages import TOPICS

log = logging.getLogger(__name__)

_KEY_FIELDS = ("intersection_name", "direction")


def _nullify_empty_or_non_finite(field: StructField) -> Column:
    value = F.col(field.name)
    match field.dataType:
        case StringType():
            return non_empty(value)
        case DoubleType():
            return finite_or_null(value)
        case _:
            return value


def build_replay_messages(
    readings: DataFrame, topic: str = TOPICS.readings
) -> DataFrame:
    """Build one keyed message per reading, with ``replay_id`` in lexicographic ``read_date`` order.

    In the payload, ``sequence_id`` is the replay ID and ``kafka_timestamp`` is the publish time.
    """
    materialized = readings if has_row_index(readings) else materialize(readings)
    # For readings without a sequence ID, ties fall back to scan order: larger files come first.
    sort_keys = {
        "_time": or_empty("read_date"),
        "_arrival": or_zero("sequence_id"),
        "_size": -F.col("_metadata.file_size"),
        "_file": F.xxhash64("_metadata.file_path"),
        "_row": F.col("_metadata.row_index"),
    }
    ordered = add_row_numbers(
        materialized.withColumns(sort_keys), "replay_id", list(sort_keys)
    )

    fields = {
        field.name: _nullify_empty_or_non_finite(field) for field in readings.schema
    }
    fields |= {
        "sequence_id": F.col("replay_id"),
        "kafka_timestamp": current_time_literal(),
    }
    key_parts = [F.coalesce(fields[name], F.lit("unknown")) for name in _KEY_FIELDS]
    payload = F.struct(*[value.alias(name) for name, value in fields.items()])
    return ordered.select(
        "sequence_id",
        "replay_id",
        F.lit(topic).alias("topic"),
        F.concat_ws("_", *key_parts).alias("message_key"),
        F.to_json(payload, {"ignoreNullFields": "true"}).alias("message_value"),
    )


def replay_readings(
    spark: SparkSession,
    input_path: str,
    broker: Broker,
    topic: str = TOPICS.readings,
    idempotency_key: str | None = None,
    quarantine: str | None = None,
) -> DataFrame | None:
    """Publish JSON Lines readings and return the messages, or None if ``input_path`` is missing.

    ``idempotency_key`` lets the broker detect a rerun and defaults to a fingerprint of the input
    files. Lines that are not JSON objects are skipped and counted, and are appended to the
    ``quarantine`` directory if one is given.
    """
    if not exists(spark, input_path):
        log.warning("readings %s are missing; nothing was sent", input_path)
        return None
    parsed = scan_json_lines(spark, input_path, SCHEMAS["traffic_readings"])
    observation = Observation()
    records = materialize(
        parsed.observe(
            observation, F.count(CORRUPT_RECORD_COLUMN).alias(CORRUPT_RECORD_COLUMN)
        )
    )
    if corrupt_count := observation.get[CORRUPT_RECORD_COLUMN]:
        log.warning(
            "%d unreadable lines of %s are set aside", corrupt_count, input_path
        )
        if quarantine is not None:
            records.select(CORRUPT_RECORD_COLUMN).dropna().write.mode("append").text(
                quarantine
            )
    messages = build_replay_messages(
        records.filter(F.isnull(CORRUPT_RECORD_COLUMN)).drop(CORRUPT_RECORD_COLUMN),
        topic,
    )
    published_count = broker.publish(
        messages.withColumnRenamed("replay_id", "position"),
        f"{topic}-{idempotency_key or fingerprint(spark, input_path)}",
    )
    log.info("%d readings sent to %s", published_count, topic)
    return messages

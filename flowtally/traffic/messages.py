"""Traffic topic names, and validation and quarantine of reading messages."""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.json_values import (
    as_int,
    as_string,
    field,
    is_unset,
    with_json_body,
)
from flowtally.functions.numbers import or_zero
from flowtally.functions.text import or_empty
from flowtally.plans.scratch import materialize
from flowtally.sources.tables import MESSAGES_SCHEMA, column_names
from flowtally.streaming.sinks import Outputs, write_batch
from flowtally.traffic.readings import DATE_HOUR_COLUMNS, date_key, hour_key

QUARANTINE = "quarantine"

_STRING_FIELDS = ("atd_device_id", "read_date", "intersection_name")
_NUMERIC_FIELDS = ("volume", *DATE_HOUR_COLUMNS)


@dataclass(frozen=True)
class Topics:
    """Names of the readings, metrics and alerts topics."""

    readings: str = "traffic_volume_data"
    metrics: str = "iot-processed-data"
    alerts: str = "traffic-alerts"


TOPICS = Topics()


def value_if_rejected() -> Column:
    """Return the raw value only for messages to be quarantined, to keep parsed batches small."""
    return F.when(F.col("status") != "ok", F.col("message_value"))


def triage(messages: DataFrame) -> DataFrame:
    """Parse the fields needed for metrics from each message and add a validation ``status``.

    The status is ``malformed`` for anything but a JSON object, ``missing_field`` if the sensor ID
    or timestamp is missing, ``bad_number`` if the volume, a date part or the hour is set to a
    non-integer, and ``ok`` otherwise.
    """
    has_invalid_number = reduce(
        or_, (~is_unset(field(n)) & F.col(n).isNull() for n in _NUMERIC_FIELDS)
    )
    status = (
        F.when(F.col("body").isNull(), "malformed")
        .when(
            (or_empty("atd_device_id") == "") | (or_empty("read_date") == ""),
            "missing_field",
        )
        .when(has_invalid_number, "bad_number")
        .otherwise("ok")
    )
    return (
        with_json_body(messages, (*_STRING_FIELDS, *_NUMERIC_FIELDS))
        .withColumns({name: as_string(field(name)) for name in _STRING_FIELDS})
        .withColumns({name: as_int(field(name)) for name in _NUMERIC_FIELDS})
        .withColumn("status", status)
        .withColumn("message_value", value_if_rejected())
        .drop("body")
    )


def rejected(messages: DataFrame) -> DataFrame:
    """Return the raw value, position and ``reason`` of messages whose ``status`` is not ``ok``."""
    reason = F.col("status").alias("reason")
    return messages.filter(F.col("status") != "ok").select(
        *column_names(MESSAGES_SCHEMA), reason
    )


def quarantine(messages: DataFrame, outputs: Outputs, batch_id: int) -> None:
    """Write a batch's rejected messages to the quarantine table."""
    write_batch(rejected(messages), outputs.path(QUARANTINE), batch_id)


def read_quarantine(outputs: Outputs) -> DataFrame:
    """Read the messages that a job has quarantined."""
    return outputs.read(QUARANTINE, f"{MESSAGES_SCHEMA}, reason string").drop("batch")


def quarantine_and_report(messages: DataFrame, outputs: Outputs) -> DataFrame:
    """Validate stored messages, quarantine the invalid ones and return every message's status."""
    parsed_messages = materialize(triage(messages))
    quarantine(parsed_messages, outputs, batch_id=0)
    report_columns = {
        "sensor_id": F.col("atd_device_id"),
        "read_date": F.col("read_date"),
        "volume": F.col("volume"),
        "date": date_key(),
        "hour_key": hour_key(),
    }
    return parsed_messages.withColumns(
        {name: or_zero(name) for name in _NUMERIC_FIELDS}
    ).select(
        "message_no",
        "status",
        *[
            F.when(F.col("status") == "ok", value).alias(name)
            for name, value in report_columns.items()
        ],
    )

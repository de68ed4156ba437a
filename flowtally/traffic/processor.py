"""Streaming processor that consumes readings and publishes metric updates and alerts.

Spark's keyed state would route all readings for a sensor (or for a date, in the case of peaks) to
a single task. State is instead stored in tables (see :mod:`flowtally.traffic.state`), and each
micro-batch is evaluated in parallel by :mod:`flowtally.traffic.changelog`.
"""

from contextlib import ExitStack
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.times import (
    current_time_literal,
    format_iso_timestamp,
    parse_instant,
)
from flowtally.plans.actions import cached
from flowtally.plans.scratch import temporary
from flowtally.plans.settings import settings
from flowtally.sources.tables import column_names
from flowtally.sources.topics import Broker, MessageSource
from flowtally.streaming.jobs import StreamJob
from flowtally.streaming.sinks import Outputs
from flowtally.traffic import changelog, metrics, retention
from flowtally.traffic.messages import TOPICS, Topics, quarantine, triage
from flowtally.traffic.readings import (
    SENSOR_HOUR_KEYS,
    date_key,
    hour_key,
    get_valid_readings,
)
from flowtally.traffic.state import (
    ProcessorState,
    BatchStateUpdate,
    aggregate_batch_by_hour,
)

# The message types a reading can trigger, in publish order, each mapped to the field that
# holds its primary value.
KINDS = {
    "hourly_average": "hourly_avg_volume",
    "daily_peak": "peak_volume",
    "sensor_availability": "received_windows",
    "HIGH_VOLUME": "volume",
    "VOLUME_DROP": "recent_average",
}

# Without this, a cached aggregate keeps all shuffle partitions regardless of batch size.
_CACHE_COALESCE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}


def _build_message(
    topic: str, key_column: str, kind: str, *fields: Column | str
) -> Column:
    payload = F.struct(*fields, F.col("sequence_id").alias("source_message_no"))
    return F.struct(
        F.lit(topic).alias("topic"),
        F.lit(list(KINDS).index(kind) + 1).alias("turn"),
        F.col(key_column).alias("message_key"),
        F.to_json(payload, {"ignoreNullFields": "false"}).alias("message_value"),
    )


def build_update_messages(
    running_metrics: DataFrame, peaks: DataFrame, topics: Topics = TOPICS
) -> DataFrame:
    """Build keyed JSON messages from the output of ``with_sensor_state`` and ``find_new_peaks``."""
    computed_at = current_time_literal().alias("computation_timestamp")

    def build_metric(kind: str, key_column: str, *fields: Column | str) -> Column:
        metric_type = F.lit(kind).alias("metric_type")
        return _build_message(
            topics.metrics,
            key_column,
            kind,
            "sensor_id",
            *fields,
            computed_at,
            metric_type,
        )

    def build_alert(kind: str, detail: Column | str) -> Column:
        alert_type = F.lit(kind).alias("type")
        intersection = F.col("intersection_name").alias("intersection")
        fields = alert_type, "sensor_id", intersection, "volume", detail, "timestamp"
        return _build_message(topics.alerts, "sensor_id", kind, *fields)

    hourly_fields = (
        "intersection_name",
        hour_key(),
        metrics.hourly_average(),
        "total_volume",
        "record_count",
    )
    if "hours_held" in running_metrics.columns:
        hourly_fields += ("hours_held", "recent_average")
    availability_fields = date_key(), *metrics.availability_columns()
    threshold = F.lit(metrics.HIGH_VOLUME).alias("threshold")
    reading_messages = F.array(
        build_metric("hourly_average", "sensor_id", *hourly_fields),
        F.when(
            changelog.triggers_availability_update(),
            build_metric("sensor_availability", "sensor_id", *availability_fields),
        ),
        F.when(changelog.is_high_volume(), build_alert("HIGH_VOLUME", threshold)),
        F.when(
            changelog.is_volume_drop(), build_alert("VOLUME_DROP", "recent_average")
        ),
    )
    peak_message = build_metric(
        "daily_peak", "date", "date", "peak_volume", "peak_intersection"
    )
    return (
        running_metrics.select(
            "sequence_id", F.explode(reading_messages).alias("message")
        )
        .filter(F.col("message").isNotNull())
        .unionByName(peaks.select("sequence_id", peak_message.alias("message")))
        .select("sequence_id", "message.*")
    )


def _extract_valid_readings(triaged: DataFrame) -> DataFrame:
    """Return valid readings, timestamped by ``read_date`` with the broker time as a fallback."""
    read_date = F.col("read_date")
    broker_time = F.col("broker_time")
    timestamp = F.when(parse_instant(read_date).isNotNull(), read_date)
    return get_valid_readings(triaged.filter(F.col("status") == "ok")).select(
        F.col("message_no").alias("sequence_id"),
        *(*SENSOR_HOUR_KEYS, "intersection_name", "volume", broker_time),
        timestamp.otherwise(format_iso_timestamp(broker_time)).alias("timestamp"),
        F.coalesce(parse_instant(read_date), broker_time).alias("stamp"),
    )


@dataclass(frozen=True)
class _MicroBatchProcessor:
    """Micro-batch handler. Every write is labeled with its batch, so retries are idempotent."""

    destination: Broker
    outputs: Outputs
    state: ProcessorState
    topics: Topics
    keep_for: timedelta | None
    max_messages: int | None

    def __call__(self, messages: DataFrame, batch_id: int) -> None:
        batch_label = self.outputs.batch_label(batch_id)
        with (cached if self.max_messages is None else temporary)(
            triage(messages)
        ) as triaged:
            quarantine(triaged, self.outputs, batch_id)
            readings = _extract_valid_readings(triaged)
            sequence_id = F.col("sequence_id")
            if self.max_messages is None:
                return self._process(readings, batch_label)
            remaining = readings
            while (
                chunk_start := remaining.agg(F.min(sequence_id)).first()[0]
            ) is not None:
                chunk_end = chunk_start + self.max_messages
                self._process(
                    remaining.filter(sequence_id < chunk_end),
                    f"{batch_label}-from-{chunk_start}",
                )
                remaining = readings.filter(sequence_id >= chunk_end)

    def _process(self, readings: DataFrame, batch_label: str) -> None:
        if self.state.has_applied(batch_label):
            return
        with ExitStack() as stack:
            with settings(readings.sparkSession, _CACHE_COALESCE_CONF):
                hourly_aggregates = stack.enter_context(
                    cached(aggregate_batch_by_hour(readings))
                )
            state_update = BatchStateUpdate(self.state, hourly_aggregates, batch_label)
            if state_update.first is None:
                return
            if self.keep_for is None:
                history = (
                    state_update.seen_hours()
                    .union(state_update.held_hours())
                    .distinct()
                )
                running_metrics = changelog.with_sensor_state(readings, history)
                retained_hours = state_update.newest_hours(history)
            else:
                readings_with_clock = retention.with_retention_clock(
                    readings, self.keep_for, state_update.clock_before
                )
                readings_with_clock = stack.enter_context(
                    temporary(readings_with_clock)
                )
                hourly_states = retention.compute_hourly_states(
                    readings_with_clock, state_update.held_hours()
                )
                hourly_states = stack.enter_context(temporary(hourly_states))
                running_metrics = retention.with_running_metrics(
                    readings_with_clock, hourly_states, state_update.seen_hours()
                )
                retained_hours = retention.get_unexpired_hours(
                    hourly_states, state_update.clock
                )
            peaks = changelog.find_new_peaks(readings, state_update.earlier_peaks())
            position = (F.col("sequence_id") - state_update.first) * len(KINDS) + F.col(
                "turn"
            )
            updates = build_update_messages(
                running_metrics, peaks, self.topics
            ).withColumn("position", position)
            publish = partial(self.destination.publish, updates, batch_label)
            state_update.save(
                retained_hours, expiring=self.keep_for is not None, alongside=publish
            )


def process_readings(
    source: MessageSource,
    destination: Broker,
    outputs: Outputs,
    topics: Topics = TOPICS,
    keep_for: timedelta | None = None,
    max_messages: int | None = None,
) -> StreamJob:
    """Build a job that publishes metric updates and alerts and quarantines invalid messages.

    If ``keep_for`` is set, hourly state expires after that period (see
    :mod:`flowtally.traffic.retention`) and hourly updates also include ``hours_held`` and
    ``recent_average``. If ``max_messages`` is set, a backlog is processed and committed in order,
    in chunks spanning that many message numbers. Neither option may change between runs that
    share ``outputs``.
    """
    if max_messages is not None and max_messages < 1:
        raise ValueError("a stretch holds at least one message")
    state = ProcessorState(outputs.within("state"))
    batch_handler = _MicroBatchProcessor(
        destination, outputs, state, topics, keep_for, max_messages
    )
    writer = outputs.message_batches(
        "processor", source, [topics.readings], batch_handler
    )
    return StreamJob(outputs.spark, [writer])


def parse_published_metrics(messages: DataFrame) -> DataFrame:
    """Parse each published message into its source message number, kind, sensor and value."""
    schema = (
        "source_message_no bigint, metric_type string, type string, sensor_id string, "
    )
    schema += ", ".join(f"{value_field} double" for value_field in KINDS.values())
    kind = F.coalesce("metric_type", "type")
    amount = F.coalesce(
        *[
            F.when(kind == name, F.col(value_field))
            for name, value_field in KINDS.items()
        ]
    )
    return messages.select(
        F.inline(F.array(F.from_json("message_value", schema)))
    ).select(
        F.col("source_message_no").alias("message_no"),
        kind.alias("kind"),
        "sensor_id",
        amount.alias("amount"),
    )


def parse_published_hourly_metrics(messages: DataFrame) -> DataFrame:
    """Parse each reading's hourly metrics and volume-drop flag from a run with ``keep_for`` set."""
    metrics_schema = "record_count bigint, total_volume bigint, hours_held bigint, recent_average double"
    schema = (
        f"source_message_no bigint, sensor_id string, type string, {metrics_schema}"
    )
    parsed = messages.select(F.inline(F.array(F.from_json("message_value", schema))))
    return parsed.groupBy(
        F.col("source_message_no").alias("message_no"), "sensor_id"
    ).agg(
        *[F.max(name).alias(name) for name in column_names(metrics_schema)],
        F.bool_or(F.col("type").eqNullSafe("VOLUME_DROP")).alias("volume_drop"),
    )

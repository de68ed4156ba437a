"""Processor state persisted between steps.

Each step reads the rows for the sensors and dates in its batch and appends its changes. It reads
the table snapshots from before the step, so a step that failed partway through saving can be
retried safely.
"""

from collections.abc import Callable
from functools import cached_property, partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions.numbers import or_zero
from flowtally.operators.ranking import top
from flowtally.plans.actions import run_concurrently
from flowtally.sources.files import conform_to_schema
from flowtally.sources.keyed_table import KeyedTable
from flowtally.sources.tables import column_names
from flowtally.streaming.sinks import Outputs
from flowtally.traffic.changelog import RECENT_HOURS, compute_block_totals
from flowtally.traffic.readings import DATE_COLUMNS, SENSOR_DATE_KEYS, SENSOR_HOUR_KEYS

_DATE_SCHEMA = "year int, month int, day int"
_HOUR_SCHEMA = (
    f"{_DATE_SCHEMA}, hour int, total_volume bigint, record_count bigint, first_step bigint, "
    "first_sequence_id bigint, until bigint"
)
_SENSOR_HOUR_SCHEMA = f"sensor_id string, {_HOUR_SCHEMA}"


def _merge_hourly_totals(hours: DataFrame) -> DataFrame:
    return hours.groupBy(*SENSOR_HOUR_KEYS).agg(
        F.sum("total_volume").alias("total_volume"),
        F.sum("record_count").alias("record_count"),
        F.min("first_step").alias("first_step"),
        F.min_by("first_sequence_id", "first_step").alias("first_sequence_id"),
    )


def _get_latest_sensor_states(lists: DataFrame) -> DataFrame:
    return top(lists, 1, [F.desc("step")], by=["sensor_id"])


def _merge_daily_peaks(peaks: DataFrame) -> DataFrame:
    return peaks.groupBy(*DATE_COLUMNS).agg(
        *[F.max(name).alias(name) for name in ("volume", "clock")]
    )


class ProcessorState:
    """The processor's three state tables.

    ``seen`` stores every sensor-hour, sharded by date; totals are omitted when expiry is enabled.
    ``held`` lists each sensor's most recent hours, or all unexpired hours when expiry is enabled.
    ``dates`` stores each date's peak volume and latest broker hour; it is written last, so it acts
    as the step's commit marker.
    """

    def __init__(self, outputs: Outputs):
        def open_table(name: str, *table_args) -> KeyedTable:
            return KeyedTable(outputs.spark, outputs.path(name), *table_args)

        self.seen = open_table(
            "seen", _SENSOR_HOUR_SCHEMA, _merge_hourly_totals, F.struct(*DATE_COLUMNS)
        )
        hour_list_schema = (
            f"sensor_id string, step bigint, hours array<struct<{_HOUR_SCHEMA}>>"
        )
        self.held = open_table("held", hour_list_schema, _get_latest_sensor_states)
        self.dates = open_table(
            "dates", f"{_DATE_SCHEMA}, volume bigint, clock bigint", _merge_daily_peaks
        )

    def has_applied(self, label: str) -> bool:
        """Return whether the step named ``label`` has been committed."""
        return self.dates.has_applied(label)


def aggregate_batch_by_hour(readings: DataFrame) -> DataFrame:
    """Aggregate a batch for the state update: totals, max volume and max clock per sensor-hour."""
    clock = F.floor(F.unix_seconds("broker_time") / 3600)
    max_aggs = F.max("volume").alias("volume"), F.max(clock).alias("clock")
    return compute_block_totals(readings.withColumn("block", F.lit(0)), *max_aggs)


class BatchStateUpdate:
    """Read and update the state for one batch, given its :func:`aggregate_batch_by_hour` output.

    ``first`` is the batch's minimum sequence ID, or None if it is empty. Input and output hours
    have a ``block`` column, which is negative for hours initialized by an earlier step.
    """

    def __init__(self, state: ProcessorState, hours: DataFrame, label: str):
        self._state = state
        self._label = label
        self._number = state.dates.updates()
        self._hours = hours
        batch_stats = hours.agg(
            F.min("first_sequence_id"), F.max("clock"), state.seen.shards_touched()
        )
        self.first, self._latest_clock, self._shards = batch_stats.first()

    @cached_property
    def clock_before(self) -> int:
        """The latest broker hour before this step."""
        return self._state.dates.read().agg(or_zero(F.max("clock"))).first()[0]

    @property
    def clock(self) -> int:
        """The latest broker hour after this step."""
        return max(self.clock_before, self._latest_clock)

    def earlier_peaks(self) -> DataFrame:
        """Return the peak ``volume`` stored so far for each date."""
        return self._state.dates.read()

    def _with_block(self, hours: DataFrame) -> DataFrame:
        return hours.withColumn("block", F.col("first_step") - self._number)

    def _stored(self, hours: DataFrame) -> DataFrame:
        first_step = self._number + F.least("block", F.lit(0))
        return conform_to_schema(
            hours.withColumn("first_step", first_step), _SENSOR_HOUR_SCHEMA
        )

    def _own(self, df: DataFrame, *join_keys: str, how: str = "semi") -> DataFrame:
        return df.join(self._hours.select(*join_keys).distinct(), list(join_keys), how)

    def _arrived(self) -> DataFrame:
        return self._stored(self._hours)

    def seen_hours(self) -> DataFrame:
        """Return the previously seen hours for the sensor-date pairs in this batch."""
        hours = self._state.seen.read(self._shards, before=self._label)
        return self._with_block(self._own(hours, *SENSOR_DATE_KEYS))

    def held_hours(self) -> DataFrame:
        """Return the retained hours for the sensors in this batch."""
        sensor_states = self._own(
            self._state.held.read(before=self._label), "sensor_id"
        )
        return self._with_block(sensor_states.select("sensor_id", F.inline("hours")))

    def newest_hours(self, history: DataFrame) -> DataFrame:
        """Merge ``history`` with this batch and return the hours used for the recent average."""
        hours = _merge_hourly_totals(self._arrived().union(self._stored(history)))
        newest_first = [F.desc("first_step"), F.desc("first_sequence_id")]
        return self._with_block(
            top(hours, RECENT_HOURS, newest_first, by=["sensor_id"])
        )

    def _cleaned_idle_lists(self) -> DataFrame:
        """Evict expired hours for sensors absent from this batch and return the changed lists."""
        unexpired_hours = F.filter("hours", lambda hour: hour["until"] >= self.clock)
        stale_states = self._state.held.read(before=self._label).filter(
            F.size(unexpired_hours) < F.size("hours")
        )
        return self._own(stale_states, "sensor_id", how="anti").select(
            "sensor_id", unexpired_hours.alias("hours")
        )

    def save(
        self, retained_hours: DataFrame, expiring: bool, alongside: Callable[[], object]
    ) -> None:
        """Upsert the batch aggregates and ``retained_hours``; run ``alongside`` concurrently."""
        state = self._state
        label = self._label
        batch_hours = self._arrived()
        entries = self._stored(retained_hours).select(
            "sensor_id", F.struct(*column_names(_HOUR_SCHEMA)).alias("entry")
        )
        if expiring:
            batch_hours = batch_hours.drop("total_volume", "record_count")
            entries = entries.unionByName(
                batch_hours.select("sensor_id"), allowMissingColumns=True
            )
        sensor_states = entries.groupBy("sensor_id").agg(
            F.collect_list("entry").alias("hours")
        )
        if expiring and self.clock > self.clock_before:
            sensor_states = sensor_states.union(self._cleaned_idle_lists())
        writes = [
            partial(state.seen.upsert, batch_hours, label),
            partial(
                state.held.upsert,
                sensor_states.withColumn("step", F.lit(self._number)),
                label,
            ),
        ]
        run_concurrently(retained_hours.sparkSession, [alongside, *writes])
        state.dates.upsert(_merge_daily_peaks(self._hours), label)

"""Per-reading metric updates and alerts, as emitted by the stream processor.

Although these depend on arrival order, each is a running sum or maximum. They are computed in
parallel over blocks of arrival order, so a skewed sensor with a third of all readings is spread
across many tasks. The stream processor runs the same functions on every micro-batch, seeded with
the state from previous batches.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from flowtally.functions.numbers import or_zero
from flowtally.operators.ordered import (
    window_before_current_row,
    join_block_offsets,
    build_range_block_id,
    window_through_current_row,
)
from flowtally.operators.skew import lookup
from flowtally.plans.scratch import with_size_estimate
from flowtally.traffic.metrics import (
    HIGH_VOLUME,
    availability_columns,
    hourly_average,
    volume_aggregates,
)
from flowtally.traffic.readings import (
    DATE_COLUMNS,
    SENSOR_DATE_KEYS,
    SENSOR_HOUR_KEYS,
    date_key,
    hour_key,
)

# A drop is a volume under 30% of the mean of the sensor's last three hours. Availability is
# reported only while the number of hours seen that day is a multiple of ten.
RECENT_HOURS = 3
VOLUME_DROP_RATIO = 0.3
AVAILABILITY_STEP = 10

# Keeps a volume of exactly 30% from raising an alert through floating-point error.
_DROP_TOLERANCE = 1e-9
_MIN_BIGINT = -(2**63)
_SLOT_COLUMNS = [f"slot_{index}" for index in range(RECENT_HOURS)]


def slot_entries() -> dict[str, Column]:
    """Return a row's candidate entry for each slot in its sensor's ring buffer of recent hours.

    A sensor's n-th hour uses slot n modulo 3. Entries are ordered by hour and then by record
    count, so a slot's running maximum holds the current mean of its latest hour, and a late
    reading for an evicted hour has no effect.
    """
    mean = (F.col("total_volume") / F.col("record_count")).alias("mean")
    entry = F.struct("hour_no", "record_count", mean)
    return {
        slot: F.when(F.col("hour_no") % RECENT_HOURS == index, entry)
        for index, slot in enumerate(_SLOT_COLUMNS)
    }


def _preceding_blocks_window(*partition_keys: str) -> WindowSpec:
    return (
        Window.partitionBy(*partition_keys)
        .orderBy("block")
        .rangeBetween(Window.unboundedPreceding, -1)
    )


def _within_block_window(*partition_keys: str) -> WindowSpec:
    return window_through_current_row(
        Window.partitionBy(*partition_keys, "block").orderBy("sequence_id")
    )


def compute_initial_block_states(block_totals: DataFrame) -> DataFrame:
    """Compute the sensor state at the start of each block from totals per sensor-hour and block."""
    hour_window = window_through_current_row(
        Window.partitionBy(*SENSOR_HOUR_KEYS).orderBy("block")
    )
    total = F.sum("total_volume").over(hour_window)
    count = F.sum("record_count").over(hour_window)

    def rank_hours(*partition_keys: str) -> Column:
        return (
            F.dense_rank()
            .over(Window.partitionBy(*partition_keys).orderBy("opened"))
            .cast("long")
        )

    return (
        block_totals.select(
            *SENSOR_HOUR_KEYS,
            "block",
            (total - F.col("total_volume")).alias("total_before"),
            (count - F.col("record_count")).alias("count_before"),
            total.alias("total_volume"),
            count.alias("record_count"),
            F.first(F.struct("block", "first_sequence_id"))
            .over(hour_window)
            .alias("opened"),
        )
        .withColumn("hour_no", rank_hours("sensor_id"))
        .withColumns(
            {
                f"{slot}_before": F.max(entry).over(
                    _preceding_blocks_window("sensor_id")
                )
                for slot, entry in slot_entries().items()
            }
        )
        .withColumn("hour_no_in_date", rank_hours(*SENSOR_DATE_KEYS))
        .withColumn(
            "hours_before",
            F.max("hour_no_in_date").over(_preceding_blocks_window(*SENSOR_DATE_KEYS)),
        )
        .drop("total_volume", "record_count", "opened")
    )


def compute_block_totals(
    block_readings: DataFrame, *extra_aggregates: Column
) -> DataFrame:
    """Compute the volume totals and ``first_sequence_id`` per sensor-hour and block."""
    first_id = F.min("sequence_id").alias("first_sequence_id")
    return block_readings.groupBy(*SENSOR_HOUR_KEYS, "block").agg(
        *volume_aggregates(), first_id, *extra_aggregates
    )


def apply_block_states(
    block_readings: DataFrame, initial_states: DataFrame
) -> DataFrame:
    """Compute running state within each block, seeded by :func:`compute_initial_block_states`."""
    block_running_totals = block_readings.select(
        "*",
        F.sum("volume")
        .over(_within_block_window(*SENSOR_HOUR_KEYS))
        .alias("total_in_block"),
        F.count("*")
        .over(_within_block_window(*SENSOR_HOUR_KEYS))
        .alias("count_in_block"),
    )
    totals = {
        "total_volume": F.col("total_before") + F.col("total_in_block"),
        "record_count": F.col("count_before") + F.col("count_in_block"),
    }
    slots = {
        slot: F.greatest(
            f"{slot}_before", F.max(entry).over(_within_block_window("sensor_id"))
        )
        for slot, entry in slot_entries().items()
    }
    slots_in_use = sum(F.col(slot).isNotNull().cast("int") for slot in _SLOT_COLUMNS)
    hours_in_block = F.max("hour_no_in_date").over(
        _within_block_window(*SENSOR_DATE_KEYS)
    )
    return (
        join_block_offsets(
            block_running_totals, initial_states, [*SENSOR_HOUR_KEYS, "block"]
        )
        .withColumns(totals)
        .withColumns(slots)
        .select(
            *block_readings.drop("block").columns,
            *totals,
            F.greatest("hours_before", hours_in_block).alias("received_windows"),
            (
                sum(or_zero(f"{slot}.mean") for slot in _SLOT_COLUMNS) / slots_in_use
            ).alias("recent_average"),
            F.greatest(*[f"{slot}.hour_no" for slot in _SLOT_COLUMNS]).alias(
                "hours_held"
            ),
        )
    )


def with_sensor_state(
    readings: DataFrame, history: DataFrame | None = None
) -> DataFrame:
    """Add the sensor's state to every valid reading, as of just after that reading.

    ``total_volume`` and ``record_count`` are running totals for the reading's hour,
    ``received_windows`` counts the hours seen on its date, and ``recent_average`` is the mean of
    the hourly averages of the sensor's three latest hours, in order of first arrival.

    ``history`` holds previous totals per sensor-hour, with a negative ``block`` and a
    ``first_sequence_id`` that together identify when the hour first arrived. It must cover the
    dates of the readings and each sensor's three latest hours.
    """
    block_readings = readings.withColumn(
        "block", build_range_block_id(readings, ["sequence_id"])
    )
    block_totals = compute_block_totals(block_readings)
    if history is not None:
        block_totals = block_totals.unionByName(history.select(*block_totals.columns))
    return apply_block_states(
        block_readings, compute_initial_block_states(block_totals)
    ).drop("hours_held")


def triggers_availability_update() -> Column:
    """Return whether a row of :func:`with_sensor_state` triggers an availability update."""
    return F.col("received_windows") % AVAILABILITY_STEP == 0


def is_high_volume() -> Column:
    """Return whether a reading raises a ``HIGH_VOLUME`` alert."""
    return F.col("volume") > HIGH_VOLUME


def is_volume_drop() -> Column:
    """Return whether a row of :func:`with_sensor_state` raises a ``VOLUME_DROP`` alert."""
    recent_avg = F.col("recent_average")
    return (recent_avg != 0) & (
        F.col("volume") < VOLUME_DROP_RATIO * recent_avg - _DROP_TOLERANCE
    )


def build_hourly_updates(readings_with_state: DataFrame) -> DataFrame:
    """Return the running hourly average after each reading."""
    return readings_with_state.select(
        "sequence_id",
        "sensor_id",
        hour_key(),
        "intersection_name",
        "total_volume",
        "record_count",
        hourly_average(),
    )


def build_availability_updates(readings: DataFrame) -> DataFrame:
    """Return the availability after each valid reading that triggers an update.

    A sensor emits updates from the first reading of its tenth distinct hour of a date up to, but
    excluding, the first reading of the eleventh, and likewise for the twentieth.
    """
    first_arrivals = readings.groupBy(*SENSOR_HOUR_KEYS).agg(
        F.min("sequence_id").alias("opened")
    )
    arrival_window = Window.partitionBy(*SENSOR_DATE_KEYS).orderBy("opened")
    sequence_ranges = first_arrivals.select(
        *SENSOR_DATE_KEYS,
        "opened",
        F.lead("opened").over(arrival_window).alias("closed"),
        F.row_number().over(arrival_window).cast("long").alias("received_windows"),
    )
    return (
        lookup(
            readings,
            with_size_estimate(sequence_ranges.filter(triggers_availability_update())),
            SENSOR_DATE_KEYS,
        )
        .filter("opened <= sequence_id and (closed is null or sequence_id < closed)")
        .select("sequence_id", "sensor_id", date_key(), *availability_columns())
    )


def alerts(readings_with_state: DataFrame) -> DataFrame:
    """Return one row for each alert raised by each reading."""
    alert_types = F.when(is_high_volume(), "HIGH_VOLUME"), F.when(
        is_volume_drop(), "VOLUME_DROP"
    )
    is_high = F.col("alert_type") == "HIGH_VOLUME"
    return (
        readings_with_state.withColumn("alert_type", F.explode(F.array(*alert_types)))
        .filter(F.col("alert_type").isNotNull())
        .select(
            "sequence_id",
            "alert_type",
            "sensor_id",
            F.col("intersection_name").alias("intersection"),
            "volume",
            F.when(is_high, float(HIGH_VOLUME)).alias("threshold"),
            F.when(~is_high, F.col("recent_average")).alias("recent_average"),
        )
    )


def find_new_peaks(
    readings: DataFrame, previous_peaks: DataFrame | None = None
) -> DataFrame:
    """Return the positive readings that set a new daily maximum across all sensors.

    Only the first arrival of each volume can be a peak, so readings are deduplicated by date and
    volume before the window sort. ``previous_peaks`` holds the date columns and ``volume`` of
    readings that arrived before any row in ``readings``.
    """
    candidates = readings.select(
        *DATE_COLUMNS, "volume", "sequence_id", "sensor_id", "intersection_name"
    )
    if previous_peaks is not None:
        seed_peaks = previous_peaks.select(
            *DATE_COLUMNS, "volume", F.lit(_MIN_BIGINT).alias("sequence_id")
        )
        candidates = candidates.unionByName(seed_peaks, allowMissingColumns=True)
    higher_volumes_window = window_before_current_row(
        Window.partitionBy(*DATE_COLUMNS).orderBy(F.desc("volume"))
    )
    return (
        candidates.filter(F.col("volume") > 0)
        .groupBy(*DATE_COLUMNS, "volume")
        .agg(
            F.min(F.struct("sequence_id", "sensor_id", "intersection_name")).alias(
                "first"
            )
        )
        .select(*DATE_COLUMNS, "volume", "first.*")
        .withColumn(
            "beaten",
            F.min("sequence_id").over(higher_volumes_window) < F.col("sequence_id"),
        )
        .filter(F.col("sensor_id").isNotNull() & ~F.col("beaten").eqNullSafe(True))
        .select(
            "sequence_id",
            "sensor_id",
            date_key(),
            F.col("volume").alias("peak_volume"),
            F.col("intersection_name").alias("peak_intersection"),
        )
    )

"""Compute the processor's running state when old hours expire under a retention period.

The *clock* is the maximum broker time seen so far, truncated to the hour. Whenever it advances,
every sensor-hour whose last reading is timestamped more than the retention period before it is
evicted, and its state is reset if it reappears. Blocks of readings are also split at each clock
advance, so nothing expires within a block and :mod:`flowtally.traffic.changelog` can process all
blocks in parallel.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.numbers import or_zero
from flowtally.operators.ordered import (
    build_range_block_id,
    add_running_aggregates,
    window_through_current_row,
)
from flowtally.operators.ranking import top
from flowtally.traffic import changelog
from flowtally.traffic.readings import SENSOR_HOUR_KEYS

_MICROS_PER_HOUR = 3_600_000_000
_BLOCKS_PER_HOUR = 2**20
_TOTAL_COLUMNS = ("total_volume", "record_count")
_SENSOR_BLOCK_KEYS = ["sensor_id", "block"]


def with_retention_clock(
    readings: DataFrame, retention: timedelta, initial_clock: int
) -> DataFrame:
    """Add each reading's ``clock``, ``block`` and ``until`` (the last clock before it expires).

    Clocks are hours since the Unix epoch; ``initial_clock`` is the value before the first reading.
    """
    block_id = build_range_block_id(readings, ["sequence_id"])
    broker_hour = F.greatest(
        F.floor(F.unix_micros("broker_time") / _MICROS_PER_HOUR), F.lit(initial_clock)
    )
    expiry_micros = F.unix_micros("stamp") + retention // timedelta(microseconds=1)
    return add_running_aggregates(
        readings, ["sequence_id"], [], maxima={"clock": broker_hour}, blocks=block_id
    ).withColumns(
        {
            "block": F.col("clock") * _BLOCKS_PER_HOUR + block_id,
            "until": F.greatest(
                "clock", F.call_function("div", expiry_micros, F.lit(_MICROS_PER_HOUR))
            ),
        }
    )


def compute_hourly_states(
    readings_with_clock: DataFrame, retained_hours: DataFrame
) -> DataFrame:
    """Return the state of each sensor-hour after every block in which it has readings.

    ``retained_hours`` holds the hours from earlier batches, with negative block IDs. Totals
    accumulate from the reading that initialized the hour (``opened``), and each state is valid up
    to ``next_block`` or ``until``, whichever comes first.
    """
    last_value_aggs = [
        F.max_by(name, "sequence_id").alias(name) for name in ("clock", "until")
    ]
    block_totals = changelog.compute_block_totals(readings_with_clock, *last_value_aggs)
    block_totals = block_totals.unionByName(
        retained_hours.select(*block_totals.drop("clock").columns),
        allowMissingColumns=True,
    )
    hour_window = Window.partitionBy(*SENSOR_HOUR_KEYS).orderBy("block")
    is_new = ~(F.col("clock") <= F.lag("until").over(hour_window)).eqNullSafe(True)
    start_marker = F.when(F.col("is_new"), F.struct("block", "first_sequence_id"))
    totals_window = window_through_current_row(
        Window.partitionBy(*SENSOR_HOUR_KEYS, "opened").orderBy("block")
    )
    return (
        block_totals.withColumns(
            {"is_new": is_new, "next_block": F.lead("block").over(hour_window)}
        )
        .withColumn(
            "opened", F.max(start_marker).over(window_through_current_row(hour_window))
        )
        .withColumns({f"own_{name}": F.col(name) for name in _TOTAL_COLUMNS})
        .withColumns({name: F.sum(name).over(totals_window) for name in _TOTAL_COLUMNS})
    )


def _compute_block_start_states(states: DataFrame) -> DataFrame:
    """Return each sensor's retained hour count (``held``) and latest hours at each block start."""
    # With blocks numbered per sensor, each state is valid over one contiguous range of them.
    end_block = F.least("next_block", (F.col("until") + 1) * _BLOCKS_PER_HOUR - 1)
    boundaries = states.withColumn("end", end_block).select(
        "*", F.posexplode(F.array("block", "end"))
    )
    start_block = F.when(F.col("pos") == 0, F.greatest("block", F.lit(-1)))
    boundary_window = Window.partitionBy("sensor_id").orderBy("col")
    boundaries = boundaries.withColumn(
        "latest", F.max(start_block).over(boundary_window)
    ).withColumn(
        "turn", F.dense_rank().over(Window.partitionBy("sensor_id").orderBy("latest"))
    )
    block_ranks = boundaries.select(
        "sensor_id", "turn", F.col("latest").alias("block")
    ).distinct()
    validity_ranges = boundaries.groupBy("sensor_id", "opened", *_TOTAL_COLUMNS).agg(
        F.min("turn").alias("own"), F.max("turn").alias("last")
    )
    forward_filled = validity_ranges.filter("own < last").withColumn(
        "turn", F.explode(F.expr("sequence(own + 1, last)"))
    )

    partition_keys = ["sensor_id", "turn"]
    states_with_count = forward_filled.withColumn(
        "held", F.count("*").over(Window.partitionBy(*partition_keys))
    )
    recent_hours = top(
        states_with_count, changelog.RECENT_HOURS, [F.desc("opened")], by=partition_keys
    )
    slot_aggs = [
        F.max(entry).alias(f"{slot}_before")
        for slot, entry in changelog.slot_entries().items()
    ]
    return (
        recent_hours.withColumn("hour_no", F.col("held") + 1 - F.col("position"))
        .groupBy(*partition_keys, "held")
        .agg(
            *slot_aggs,
            F.map_from_entries(F.collect_list(F.struct("opened", "hour_no"))).alias(
                "newest"
            ),
        )
        .join(block_ranks, partition_keys)
        .drop("turn")
    )


def with_running_metrics(
    readings_with_clock: DataFrame, states: DataFrame, seen_hours: DataFrame
) -> DataFrame:
    """Add the columns of :func:`flowtally.traffic.changelog.with_sensor_state` and ``hours_held``.

    Availability ignores retention: it continues from ``seen_hours`` for the readings' dates.
    """
    current_states = states.filter(F.col("block") >= 0)
    block_totals = current_states.select(
        *SENSOR_HOUR_KEYS, "block", *_TOTAL_COLUMNS, "first_sequence_id"
    )
    availability = changelog.compute_initial_block_states(
        block_totals.unionByName(seen_hours.select(*block_totals.columns))
    )

    block_window = window_through_current_row(
        Window.partitionBy(*_SENSOR_BLOCK_KEYS).orderBy("first_sequence_id")
    )
    new_hour_no = or_zero("held") + F.count_if("is_new").over(block_window)
    slot_columns = [f"{slot}_before" for slot in changelog.slot_entries()]
    existing_hour_no = F.try_element_at("newest", "opened")
    initial_states = current_states.join(
        _compute_block_start_states(states), _SENSOR_BLOCK_KEYS, "left"
    ).select(
        *(*SENSOR_HOUR_KEYS, "block", *slot_columns),
        (F.col("total_volume") - F.col("own_total_volume")).alias("total_before"),
        (F.col("record_count") - F.col("own_record_count")).alias("count_before"),
        F.when(F.col("is_new"), new_hour_no)
        .otherwise(existing_hour_no)
        .alias("hour_no"),
    )
    join_keys = [*SENSOR_HOUR_KEYS, "block"]
    block_states = initial_states.join(
        availability.select(*join_keys, "hour_no_in_date", "hours_before"), join_keys
    )
    return changelog.apply_block_states(readings_with_clock, block_states)


def get_unexpired_hours(states: DataFrame, clock: int) -> DataFrame:
    """Return the sensor-hours still retained at ``clock``, with the block that initialized each."""
    unexpired_states = states.filter(
        F.col("next_block").isNull() & (F.col("until") >= clock)
    )
    return unexpired_states.select(
        *SENSOR_HOUR_KEYS, *_TOTAL_COLUMNS, "opened.*", "until"
    )

"""Final hourly averages, daily peaks and availability, computed from valid readings."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.numbers import or_zero, rounded_ratio
from flowtally.traffic.readings import (
    DATE_COLUMNS,
    SENSOR_DATE_KEYS,
    SENSOR_HOUR_KEYS,
    date_key,
    hour_key,
)

# A day has 96 quarter hours. A reading of more than 100 vehicles raises an alert.
WINDOWS_PER_DAY = 96
HIGH_VOLUME = 100


def volume_aggregates() -> list[Column]:
    """Return the ``total_volume`` and ``record_count`` aggregate expressions."""
    return [F.sum("volume").alias("total_volume"), F.count("*").alias("record_count")]


def hourly_average() -> Column:
    """Compute ``hourly_avg_volume`` from the columns of :func:`volume_aggregates`."""
    return rounded_ratio(F.col("total_volume"), F.col("record_count")).alias(
        "hourly_avg_volume"
    )


def percent_of_day(window_count: Column) -> Column:
    """Convert a window count to a percentage of the windows in a day."""
    return rounded_ratio(window_count * 100, F.lit(WINDOWS_PER_DAY))


def availability_columns() -> list[Column]:
    """Return ``received_windows``, ``total_windows`` and their ratio as a percentage."""
    received = F.col("received_windows")
    return [
        received,
        F.lit(WINDOWS_PER_DAY).cast("long").alias("total_windows"),
        percent_of_day(received).alias("availability_percentage"),
    ]


def sensor_hours(readings: DataFrame) -> DataFrame:
    """Compute the total volume, record count and average per sensor and hour."""
    return (
        readings.groupBy(*SENSOR_HOUR_KEYS)
        .agg(*volume_aggregates())
        .select("*", hourly_average())
    )


def aggregate_named_sensor_hours(readings: DataFrame) -> DataFrame:
    """Compute :func:`sensor_hours` with the latest intersection name for each sensor-hour.

    Aggregating a string requires a sort, so rows are first pre-aggregated with the name as part
    of the grouping key.
    """
    totals_by_name = readings.groupBy(*SENSOR_HOUR_KEYS, "intersection_name").agg(
        F.max("sequence_id").alias("last"), *volume_aggregates()
    )
    latest_name = F.max_by("intersection_name", "last").alias("intersection_name")
    totals = [
        F.sum(column).alias(column) for column in ("total_volume", "record_count")
    ]
    return (
        totals_by_name.groupBy(*SENSOR_HOUR_KEYS)
        .agg(latest_name, *totals)
        .select("*", hourly_average())
    )


def hourly_averages(readings: DataFrame) -> DataFrame:
    """Return :func:`aggregate_named_sensor_hours` keyed by ``sensor_id`` and ``hour_key``."""
    return aggregate_named_sensor_hours(readings).select(
        "sensor_id",
        hour_key(),
        "intersection_name",
        "total_volume",
        "record_count",
        "hourly_avg_volume",
    )


def daily_peaks(readings: DataFrame) -> DataFrame:
    """Return the highest positive reading per date, breaking ties by earliest arrival."""
    sort_key = F.struct(
        (-F.col("volume")).alias("descending"),
        "sequence_id",
        F.col("volume").alias("peak_volume"),
        F.col("intersection_name").alias("peak_intersection"),
    )
    return (
        readings.filter(F.col("volume") > 0)
        .groupBy(*DATE_COLUMNS, "volume", "intersection_name")
        .agg(F.min("sequence_id").alias("sequence_id"))
        .groupBy(*DATE_COLUMNS)
        .agg(F.min(sort_key).alias("peak"))
        .select(
            date_key(), "peak.peak_volume", "peak.peak_intersection", "peak.sequence_id"
        )
    )


def availability(readings: DataFrame) -> DataFrame:
    """Compute the daily reporting coverage of each sensor.

    ``availability_percentage`` matches the streaming metric, which divides distinct hours by the 96
    windows in a day, so its maximum is 25. ``quarter_percentage`` counts quarter hours and can
    reach 100.
    """
    quarter = F.floor(or_zero("minute") / 15).alias("quarter")
    return (
        readings.select(*SENSOR_HOUR_KEYS, quarter)
        .distinct()
        .groupBy(*SENSOR_DATE_KEYS)
        .agg(
            F.count_distinct("hour").alias("received_windows"),
            F.count("*").alias("quarters"),
        )
        .select(
            "sensor_id",
            date_key(),
            *availability_columns(),
            F.col("quarters").alias("received_quarters"),
            percent_of_day(F.col("quarters")).alias("quarter_percentage"),
        )
    )


def build_daily_summary(readings: DataFrame) -> DataFrame:
    """Roll up readings by sensor-hour, then by sensor-day, into one summary row per date."""
    hourly_stats = readings.groupBy(*SENSOR_HOUR_KEYS).agg(
        F.count("*").alias("readings"),
        F.sum("volume").alias("total_volume"),
        F.max(F.when(F.col("volume") > 0, F.col("volume"))).alias("peak_volume"),
        F.count_if(F.col("volume") > HIGH_VOLUME).alias("high_volume_alerts"),
        (F.sum("volume") / F.count("*")).alias("max_hourly_avg"),
    )
    reading_count = F.sum("readings").alias("readings")
    rollup_aggregates = [
        F.sum("total_volume").alias("total_volume"),
        F.max("peak_volume").alias("peak_volume"),
        F.sum("high_volume_alerts").alias("high_volume_alerts"),
        F.max("max_hourly_avg").alias("max_hourly_avg"),
    ]
    sensor_stats = hourly_stats.groupBy(*SENSOR_DATE_KEYS).agg(
        reading_count, *rollup_aggregates, F.count("*").alias("hours")
    )
    return sensor_stats.groupBy(date_key()).agg(
        reading_count,
        F.count("*").alias("sensors"),
        *rollup_aggregates,
        (F.avg("hours") / WINDOWS_PER_DAY * 100).alias("avg_availability"),
    )

"""Per-date tables for the dashboard charts, computed from valid readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.operators.ordered import add_row_numbers
from flowtally.operators.ranking import top
from flowtally.operators.skew import SkewJoin
from flowtally.plans.scratch import materialize, with_size_estimate
from flowtally.traffic.metrics import (
    aggregate_named_sensor_hours,
    percent_of_day,
    sensor_hours,
)
from flowtally.traffic.readings import (
    DATE_COLUMNS,
    SENSOR_DATE_KEYS,
    date_key,
    hour_key,
)

# Volume histogram bins: lower bound exclusive, upper bound inclusive.
VOLUME_RANGES = {
    "0-10": (0, 10),
    "11-25": (10, 25),
    "26-50": (25, 50),
    "51-100": (50, 100),
    "100+": (100, float("inf")),
}


def busiest_hours(readings: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` sensor-hours per date by average volume."""
    sort_order = [F.desc("hourly_avg_volume"), "hour", "sensor_id"]
    return top(sensor_hours(readings), k, sort_order, by=DATE_COLUMNS).select(
        date_key(), "position", "sensor_id", hour_key(), "hourly_avg_volume"
    )


def build_hour_of_day_profile(readings: DataFrame) -> DataFrame:
    """Compute the mean volume by date and hour, weighting all sensors equally."""
    return (
        sensor_hours(readings)
        .groupBy(date_key(), "hour")
        .agg(
            F.count("*").alias("sensor_hours"),
            F.avg("hourly_avg_volume").alias("avg_volume"),
        )
    )


def find_busiest_intersections(readings: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` named intersections per date by maximum hourly average."""
    peaks = (
        aggregate_named_sensor_hours(readings)
        .filter(F.col("intersection_name") != "")
        .groupBy(date_key(), "intersection_name")
        .agg(F.max("hourly_avg_volume").alias("max_hourly_volume"))
    )
    return top(
        peaks, k, [F.desc("max_hourly_volume"), "intersection_name"], by=["date"]
    ).select("date", "position", "intersection_name", "max_hourly_volume")


def rank_sensors_by_availability(readings: DataFrame) -> DataFrame:
    """Rank sensors per date by ascending availability and add the daily mean, max and min."""
    availability_col = "availability_percentage"
    sensor_availability = materialize(
        readings.groupBy(*SENSOR_DATE_KEYS)
        .agg(percent_of_day(F.count_distinct("hour")).alias(availability_col))
        .select(date_key(), "sensor_id", availability_col)
    )
    daily_stats = sensor_availability.groupBy("date").agg(
        F.avg(availability_col).alias("day_average"),
        F.max(availability_col).alias("day_best"),
        F.min(availability_col).alias("day_worst"),
    )
    ranked = add_row_numbers(
        sensor_availability, "position", [availability_col, "sensor_id"], by=["date"]
    )
    return SkewJoin(sensor_availability, ["date"]).join(
        ranked.select("date", "sensor_id", "position", availability_col),
        with_size_estimate(daily_stats),
    )


def build_volume_histogram(readings: DataFrame) -> DataFrame:
    """Count sensor-hours per date and volume bin, including empty bins."""
    average = F.col("hourly_avg_volume")
    bins = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(label).alias("volume_range"),
            F.count_if((average > low) & (average <= high)).alias("sensor_hours"),
        )
        for position, (label, (low, high)) in enumerate(VOLUME_RANGES.items(), 1)
    ]
    daily_histograms = (
        sensor_hours(readings).groupBy(*DATE_COLUMNS).agg(F.array(*bins).alias("bars"))
    )
    return daily_histograms.select(date_key(), F.inline("bars"))

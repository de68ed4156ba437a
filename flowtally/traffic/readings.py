"""Reading normalization and the grouping keys shared by all metrics.

Dates and hours come from the sensor's local time fields, not from ``read_date``. They remain
integers through every shuffle and are only formatted as strings in the output.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.numbers import or_zero
from flowtally.functions.times import parse_instant

DATE_COLUMNS = ("year", "month", "day")
DATE_HOUR_COLUMNS = (*DATE_COLUMNS, "hour")
SENSOR_DATE_KEYS = ("sensor_id", *DATE_COLUMNS)
SENSOR_HOUR_KEYS = ("sensor_id", *DATE_HOUR_COLUMNS)

# Day names indexed by the zero-based ``day_of_week``.
DAY_NAMES = [
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
]


def get_valid_readings(readings: DataFrame) -> DataFrame:
    """Keep readings with a sensor ID and ``read_date``; fill null volume, date and hour with 0."""
    return (
        readings.filter((F.col("atd_device_id") != "") & (F.col("read_date") != ""))
        .withColumnRenamed("atd_device_id", "sensor_id")
        .withColumns({name: or_zero(name) for name in DATE_HOUR_COLUMNS})
        .withColumn("volume", or_zero("volume").cast("long"))
    )


def _zero_pad(number: Column) -> Column:
    # Equivalent to "%02d", but several times faster than format_string.
    return F.concat(
        F.when(number.between(0, 9), "0").otherwise(""), number.cast("string")
    )


def date_key() -> Column:
    """Build the ``date`` column, formatted as year-MM-DD."""
    parts = (
        F.col("year").cast("string"),
        _zero_pad(F.col("month")),
        _zero_pad(F.col("day")),
    )
    return F.concat_ws("-", *parts).alias("date")


def hour_key() -> Column:
    """Build the ``hour_key`` column, formatted as year-MM-DD-HH."""
    return F.concat_ws("-", date_key(), _zero_pad(F.col("hour"))).alias("hour_key")


def format_display_times(readings: DataFrame) -> DataFrame:
    """Format each reading's time fields for display, in the sensor's local time."""
    read_date = F.col("read_date")
    weekday = or_zero("day_of_week")
    local_time = F.translate(F.substring(read_date, 1, 19), "T", " ")
    measured_at = F.when(parse_instant(read_date).isNotNull(), local_time)
    day_name = F.coalesce(
        F.get(F.lit(DAY_NAMES), weekday), F.concat(F.lit("Day "), weekday)
    )
    return readings.select(
        "sequence_id",
        F.coalesce(measured_at, read_date, F.lit("N/A")).alias("measured_at"),
        F.concat_ws(
            ":", *(_zero_pad(or_zero(name)) for name in ("hour", "minute"))
        ).alias("time_bin"),
        F.concat_ws("/", *map(or_zero, ("month", "day", "year"))).alias("date_text"),
        day_name.alias("day_name"),
    )

"""Detect outages: consecutive quarter hours in which a sensor was expected to report but did not.

Gaps between a sensor's readings are computed directly and clipped to the expected periods, which
avoids a cross join of all sensors and quarter hours.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.numbers import or_zero
from flowtally.operators.ordered import add_running_totals
from flowtally.operators.skew import SkewJoin, lookup
from flowtally.plans.scratch import materialize, save
from flowtally.traffic.metrics import WINDOWS_PER_DAY
from flowtally.traffic.readings import DATE_COLUMNS

_QUARTER_HOUR_SECONDS = 900


def _get_covered_quarter_hours(readings: DataFrame) -> DataFrame:
    """Return each sensor's distinct ``quarter`` hours and ``day``, indexed from the Unix epoch."""
    year = F.col("year")
    hour = F.col("hour")
    minute = or_zero("minute")
    in_range = year.between(1, 9999) & hour.between(0, 23) & minute.between(0, 59)
    epoch_day = F.unix_date(
        F.try_make_timestamp_ntz(*DATE_COLUMNS, *[F.lit(0)] * 3).cast("date")
    ).cast("long")
    quarter_index = (
        epoch_day * WINDOWS_PER_DAY + hour.cast("long") * 4 + F.floor(minute / 15)
    )
    quarter_hours = readings.filter(in_range).select(
        "sensor_id", epoch_day.alias("day"), quarter_index.alias("quarter")
    )
    return quarter_hours.dropna().distinct()


def _get_expected_days(covered_quarters: DataFrame) -> DataFrame:
    """Return each ``day`` with a reading and a 1-based ``period`` ID grouping consecutive days."""
    day_markers = covered_quarters.select(
        F.posexplode(F.array("day", F.col("day") + 1)).alias("after", "day")
    )
    days = day_markers.groupBy("day").agg(
        F.min("after").alias("absent"), F.max("after").alias("follows")
    )
    days = materialize(days.filter("absent = 0"))
    return add_running_totals(days, ["day"], {"period": 1 - F.col("follows")}).select(
        "day", "period"
    )


def find_outages(readings: DataFrame) -> DataFrame:
    """Find each maximal run of expected quarter hours in which a sensor has no valid reading.

    Every sensor is expected to report all day on any date for which some sensor has a reading with
    valid date and time fields, interpreted as UTC. An outage can span midnight, but not a date
    without any readings.
    """
    covered_quarters = materialize(_get_covered_quarter_hours(readings))
    expected_days = materialize(_get_expected_days(covered_quarters))
    periods = save(
        expected_days.groupBy("period").agg(
            (F.min("day") * WINDOWS_PER_DAY).alias("opens"),
            ((F.max("day") + 1) * WINDOWS_PER_DAY).alias("closes"),
        )
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("quarter")
    current_quarter = F.struct("quarter", "period")
    adjacent_quarters = lookup(covered_quarters, expected_days, ["day"]).select(
        "sensor_id",
        F.lag(current_quarter).over(sensor_window).alias("before"),
        current_quarter.alias("here"),
        F.lead(current_quarter).over(sensor_window).alias("after"),
    )
    next_gap = F.struct(F.col("here").alias("left"), F.col("after").alias("right"))
    leading_gap = F.struct(F.col("before").alias("left"), F.col("here").alias("right"))
    gap_bounds = F.when(F.isnull("before"), F.array(leading_gap, next_gap)).otherwise(
        F.array(next_gap)
    )
    spanned_periods = F.sequence(
        F.coalesce("left.period", F.lit(1)),
        F.coalesce("right.period", F.lit(periods.count)),
    )
    gaps = (
        adjacent_quarters.select("sensor_id", F.inline(gap_bounds))
        .filter(~F.col("right.quarter").eqNullSafe(F.col("left.quarter") + 1))
        .withColumn("period", F.explode(spanned_periods))
    )
    start = F.greatest(F.col("left.quarter") + 1, "opens")
    end = F.least("right.quarter", "closes")
    outages = (
        SkewJoin(expected_days, ["period"]).join(gaps, periods.rows).filter(start < end)
    )
    return outages.select(
        "sensor_id",
        F.timestamp_seconds(start * _QUARTER_HOUR_SECONDS).alias("outage_start"),
        F.timestamp_seconds(end * _QUARTER_HOUR_SECONDS).alias("outage_end"),
        (end - start).alias("missing_quarters"),
    )

"""Forecast hourly volume from each sensor's daily seasonality.

There are 24 hourly slots for weekdays and 24 for weekends. A sensor's forecast for a slot is its
historical mean in that slot, smoothed towards a prior: the sensor's overall mean times a seasonal
factor shared by all sensors. The prior covers slots in which a sensor has little or no history.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flowtally.functions.numbers import or_zero
from flowtally.plans.scratch import materialize
from flowtally.traffic.metrics import volume_aggregates
from flowtally.traffic.readings import DATE_HOUR_COLUMNS, hour_key

_SLOT_COLUMNS = ["weekend", "hour"]

# Weight of the prior, as an equivalent number of the sensor's own readings in a slot.
_PRIOR_READINGS = 1.0


def _aggregate_by_calendar_hour(readings: DataFrame) -> DataFrame:
    hour_start = F.try_make_timestamp_ntz(*DATE_HOUR_COLUMNS, F.lit(0), F.lit(0))
    return (
        readings.filter((F.col("atd_device_id") != "") & (F.col("volume") >= 0))
        .filter(F.col("year").between(date.min.year, date.max.year))
        .groupBy(F.col("atd_device_id").alias("sensor_id"), *DATE_HOUR_COLUMNS)
        .agg(*volume_aggregates())
        .withColumn("date", hour_start.cast("date"))
        .filter(F.col("date").isNotNull())
        .withColumn("weekend", F.weekday("date") >= 5)
    )


def backtest(readings: DataFrame, cutoff: date) -> DataFrame:
    """Train on the hours before ``cutoff`` and return actual and predicted volume for the rest."""
    hourly_totals = materialize(_aggregate_by_calendar_hour(readings))
    train_df = hourly_totals.filter(F.col("date") < cutoff)
    sums = F.sum("total_volume").alias("volume"), F.sum("record_count").alias(
        "readings"
    )
    mean_volume = F.sum("total_volume") / F.sum("record_count")

    slot_totals = train_df.groupBy("sensor_id", *_SLOT_COLUMNS).agg(*sums)
    sensor_means = train_df.groupBy("sensor_id").agg(mean_volume.alias("level"))
    # There are 48 slots, which bounds both the window partitions and the broadcast table.
    sensor_window = Window.partitionBy("sensor_id")
    baseline_volume = (
        F.col("readings")
        * F.sum("volume").over(sensor_window)
        / F.sum("readings").over(sensor_window)
    )
    seasonal_factors = (
        slot_totals.withColumn("if_flat", baseline_volume)
        .groupBy(*_SLOT_COLUMNS)
        .agg(F.try_divide(F.sum("volume"), F.sum("if_flat")).alias("shape"))
    )

    base_level = F.coalesce("level", train_df.agg(mean_volume).scalar(), F.lit(0.0))
    prior = base_level * F.coalesce("shape", F.lit(1.0))
    prediction = (or_zero("volume") + _PRIOR_READINGS * prior) / (
        or_zero("readings") + _PRIOR_READINGS
    )
    return (
        hourly_totals.filter(F.col("date") >= cutoff)
        .join(F.broadcast(seasonal_factors), _SLOT_COLUMNS, "left")
        .join(slot_totals, ["sensor_id", *_SLOT_COLUMNS], "left")
        .join(sensor_means, "sensor_id", "left")
        .select(
            "sensor_id",
            hour_key(),
            (F.col("total_volume") / F.col("record_count")).alias("actual_volume"),
            prediction.alias("predicted_volume"),
        )
    )

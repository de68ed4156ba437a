"""Build the daily report from the stored analytics tables, without deduplicating updates."""

from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.operators.ranking import top
from flowtally.streaming.sinks import Outputs
from flowtally.traffic import store

_MAX_SECTION_ROWS = 5


def _get_top_by_metric(
    df: DataFrame, k: int, metric: str, detail_col: Column
) -> DataFrame:
    non_null_df = df.filter(F.col(metric).isNotNull())
    return top(non_null_df, k, [F.desc(metric), "message_no"]).select(
        "position", detail_col, F.col(metric).cast("double").alias("amount")
    )


def _summarize_availability(updates: DataFrame) -> DataFrame:
    agg_funcs = {"average": F.avg, "best": F.max, "worst": F.min}
    row_structs = [
        F.struct(
            F.lit(position).alias("position"),
            F.lit(label).alias("label"),
            agg_func("availability_percentage").alias("amount"),
        )
        for position, (label, agg_func) in enumerate(agg_funcs.items(), 1)
    ]
    return (
        updates.agg(F.array(*row_structs).alias("lines"))
        .select(F.inline("lines"))
        .dropna()
    )


def _get_latest_alerts(alerts: DataFrame) -> DataFrame:
    alert_count = alerts.agg(F.count("*").cast("double")).scalar()
    return top(alerts, _MAX_SECTION_ROWS, [F.desc("message_no")]).select(
        "position",
        F.col("alert_type").alias("label"),
        "intersection",
        alert_count.alias("amount"),
    )


def build_daily_report(outputs: Outputs, day: date) -> DataFrame:
    """Return the day's ``peak``, ``busiest_hours``, ``availability`` and latest ``alerts``.

    For alert rows, ``amount`` is the day's total alert count. Sections without data produce no
    rows.
    """
    date_filter = F.col("date") == day.isoformat()
    peaks = store.DAILY_PEAKS.read(outputs, day).filter(date_filter)
    hourly_averages = store.HOURLY_AVERAGES.read(outputs, day)
    intersection = F.col("peak_intersection").alias("intersection")
    hour = F.col("hour_key").alias("label")
    sections = {
        "peak": _get_top_by_metric(peaks, 1, "peak_volume", intersection),
        "busiest_hours": _get_top_by_metric(
            hourly_averages, _MAX_SECTION_ROWS, "hourly_avg_volume", hour
        ),
        "availability": _summarize_availability(
            store.SENSOR_AVAILABILITY.read(outputs, day).filter(date_filter)
        ),
        "alerts": _get_latest_alerts(store.TRAFFIC_ALERTS.read(outputs, day)),
    }
    section_dfs = (
        df.withColumn("section", F.lit(name)) for name, df in sections.items()
    )
    report = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), section_dfs
    )
    return report.select("section", "position", "label", "intersection", "amount")

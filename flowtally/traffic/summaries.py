"""Totals and statistics over saved readings. No readings are filtered out."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.numbers import finite_or_null, or_zero
from flowtally.functions.text import non_empty
from flowtally.functions.times import parse_instant, format_utc_timestamp
from flowtally.operators.ordered import add_running_totals
from flowtally.plans.scratch import materialize


def summarize_readings(readings: DataFrame) -> DataFrame:
    """Return one row: count, total volume, mean speed, intersection count and UTC time range."""
    parsed_readings = readings.withColumn("instant", parse_instant(F.col("read_date")))
    return parsed_readings.agg(
        F.count("*").alias("data_points"),
        or_zero(F.sum("volume")).alias("total_volume"),
        F.avg(finite_or_null(F.col("speed_average"))).alias("avg_speed"),
        F.count_distinct(non_empty(F.col("intersection_name"))).alias(
            "unique_intersections"
        ),
        F.substring(format_utc_timestamp(F.min("instant")), 1, 16).alias("first_time"),
        F.substring(format_utc_timestamp(F.max("instant")), 1, 16).alias("last_time"),
    )


def means_per_message() -> list[Column]:
    """Derive ``avg_speed`` and ``avg_volume`` from running totals; null before any message."""
    return [
        F.try_divide("total_speed", "message_count").alias("avg_speed"),
        F.try_divide("total_volume", "message_count").alias("avg_volume"),
    ]


def compute_interim_summaries(readings: DataFrame, interval: int = 10) -> DataFrame:
    """Return the running totals after every ``interval`` readings; missing values count as 0."""
    sum_exprs = {
        "message_count": F.lit(1),
        "total_volume": F.col("volume"),
        "total_speed": finite_or_null(F.col("speed_average")),
    }
    return (
        add_running_totals(readings, ["sequence_id"], sum_exprs)
        .filter(F.col("message_count") % interval == 0)
        .select("message_count", "sequence_id", "total_volume", *means_per_message())
    )


def _aggregate_statistics_rows(
    group_stats: DataFrame, sections: Mapping[str, Mapping[str, Column]]
) -> DataFrame:
    row_structs = [
        F.struct(
            F.lit(section).alias("section"),
            F.lit(label).alias("label"),
            agg_expr.cast("double").alias("amount"),
        )
        for section, agg_exprs in sections.items()
        for label, agg_expr in agg_exprs.items()
    ]
    return group_stats.agg(F.array(*row_structs).alias("lines")).select(
        F.inline("lines")
    )


def analyze_readings(readings: DataFrame, top_intersections: int = 5) -> DataFrame:
    """Summarize volume, speed, top intersections and directions as ``section, label, amount`` rows.

    The readings are scanned once and pre-aggregated by intersection and direction. Intersections
    are ranked by reading count.
    """
    measures = {
        "volume": F.col("volume"),
        "speed": finite_or_null(F.col("speed_average")),
    }
    agg_funcs = {"sum": F.sum, "count": F.count, "max": F.max, "min": F.min}
    partial_aggs = [
        func(col).alias(f"{measure}_{name}")
        for measure, col in measures.items()
        for name, func in agg_funcs.items()
    ]
    group_stats = materialize(
        readings.groupBy("intersection_name", "direction").agg(
            F.count("*").alias("rows"), *partial_aggs
        )
    )

    def build_summary_aggs(measure: str) -> dict[str, Column]:
        return {
            "average": F.try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_count")),
            "maximum": F.max(f"{measure}_max"),
            "minimum": F.min(f"{measure}_min"),
        }

    def count_readings_by(column: str, section: str) -> DataFrame:
        return (
            group_stats.filter(F.col(column) != "")
            .groupBy(F.lit(section).alias("section"), F.col(column).alias("label"))
            .agg(F.sum("rows").cast("double").alias("amount"))
        )

    statistics = {
        "records": {"count": or_zero(F.sum("rows"))},
        "volume": {
            "total": or_zero(F.sum("volume_sum")),
            **build_summary_aggs("volume"),
        },
        "speed": build_summary_aggs("speed"),
    }
    intersection_counts = count_readings_by("intersection_name", "top_intersections")
    return (
        _aggregate_statistics_rows(group_stats, statistics)
        .unionByName(
            intersection_counts.orderBy(F.desc("amount"), "label").limit(
                top_intersections
            )
        )
        .unionByName(count_readings_by("direction", "directions"))
    )

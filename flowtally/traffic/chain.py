"""End-to-end streaming and batch pipelines from the raw download to the analytics tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.operators.skew import SkewJoin
from flowtally.plans.actions import run_concurrently
from flowtally.plans.scratch import with_size_estimate
from flowtally.sources.files import replace_table
from flowtally.sources.filesystem import fingerprint
from flowtally.sources.topics import Broker
from flowtally.streaming.sinks import Outputs
from flowtally.traffic import export, metrics, store
from flowtally.traffic.messages import TOPICS, Topics
from flowtally.traffic.processor import process_readings
from flowtally.traffic.readings import get_valid_readings
from flowtally.traffic.replay import replay_readings


def run_streaming(
    download_path: str, broker: Broker, outputs: Outputs, topics: Topics = TOPICS
) -> Outputs:
    """Clean, replay, process and store a download, and return the folder of the four tables.

    Stages communicate only through the broker. On a rerun, each resumes where it stopped.
    """
    spark = outputs.spark
    tables = outputs.within("tables")
    cleaned = export.clean_export(
        export.read_download(spark, download_path), outputs.path("export")
    )
    delivery_id = fingerprint(spark, download_path)
    replay_readings(spark, cleaned.json_lines, broker, topics.readings, delivery_id)
    processor = process_readings(broker, broker, outputs.within("processor"), topics)
    processor.then(store.store_metrics(broker, tables, topics)).drain()
    return tables


def get_final_hourly_state(tables: Outputs) -> DataFrame:
    """Return the update count and final state per sensor and hour, joined with the daily peak."""
    updates = store.HOURLY_AVERAGES.read(tables).withColumn(
        "date", F.regexp_replace("hour_key", r"(?<=\d)--?\d+\z", "")
    )
    hourly_state = updates.groupBy("sensor_id", "hour_key", "date").agg(
        F.count("*").alias("updates"),
        F.max_by("total_volume", "record_count").alias("total_volume"),
        F.max("record_count").alias("record_count"),
        F.max_by("hourly_avg_volume", "record_count").alias("hourly_avg_volume"),
    )
    peaks_by_date = store.DAILY_PEAKS.read(tables).groupBy("date")
    daily_peaks = with_size_estimate(
        peaks_by_date.agg(F.max("peak_volume").alias("day_peak"))
    )
    return (
        SkewJoin(updates, ["date"]).join(hourly_state, daily_peaks, "left").drop("date")
    )


def run_batch(download_path: str, outputs: Outputs) -> DataFrame:
    """Write a download's cleaned readings and final metric tables, and return a daily summary.

    Tables from earlier runs are overwritten.
    """
    spark = outputs.spark
    cleaned = export.clean(export.read_download(spark, download_path))
    cleaned = cleaned.withColumn("sequence_id", F.monotonically_increasing_id())
    replace_table(cleaned, outputs.folder, "readings")

    readings = get_valid_readings(outputs.read("readings", cleaned.schema))
    tables = {
        store.HOURLY_AVERAGES.name: metrics.hourly_averages(readings),
        store.DAILY_PEAKS.name: metrics.daily_peaks(readings),
        store.SENSOR_AVAILABILITY.name: metrics.availability(readings),
    }
    writes = [
        partial(replace_table, df, outputs.folder, f"final_{name}")
        for name, df in tables.items()
    ]
    run_concurrently(spark, writes)
    return metrics.build_daily_summary(readings)

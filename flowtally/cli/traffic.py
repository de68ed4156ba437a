"""Run the traffic pipeline, stage by stage or end to end.

A broker is ``kafka://<servers>`` or a directory; a source may also be a saved ``.parquet`` log.
Streaming commands process the available data and stop, unless ``--every`` sets a trigger interval
such as "10 seconds". Rerunning with the same ``--output`` resumes from the checkpoint.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from flowtally.sources.tables import SCHEMAS, stream_parquet
from flowtally.sources.topics import open_broker, open_source
from flowtally.streaming.sinks import Outputs
from flowtally.traffic import archive as archiving
from flowtally.traffic import chain, export, hourly_tables
from flowtally.traffic.messages import TOPICS, Topics
from flowtally.traffic.processor import process_readings
from flowtally.traffic.replay import replay_readings
from flowtally.traffic.report import build_daily_report
from flowtally.traffic.store import store_metrics
from flowtally.traffic.totals import read_latest_totals, track_running_totals


def clean(
    spark: SparkSession, download: str, *, results: str, limit: int | None = None
) -> None:
    """Cast the columns of a CSV, JSON Lines or Parquet download and write CSV and JSON Lines."""
    export.clean_export(export.read_download(spark, download), results, limit)


def replay(
    spark: SparkSession, json_lines: str, *, broker: str, quarantine: str | None = None
) -> None:
    """Publish saved readings to the readings topic once, in chronological order."""
    replay_readings(
        spark, json_lines, open_broker(spark, broker), quarantine=quarantine
    )


def process(
    spark: SparkSession,
    source: str,
    *,
    broker: str,
    output: str,
    readings_topic: str = TOPICS.readings,
    metrics_topic: str = TOPICS.metrics,
    alerts_topic: str = TOPICS.alerts,
    retention_hours: int | None = None,
    max_messages: int | None = None,
    every: str | None = None,
) -> None:
    """Consume readings from a source and publish metric updates and alerts to a broker.

    With --retention-hours, state for older hours is evicted. With --max-messages, a backlog is
    processed and saved in batches of that size.
    """
    retention = None if retention_hours is None else timedelta(hours=retention_hours)
    topics = Topics(readings_topic, metrics_topic, alerts_topic)
    destination = open_broker(spark, broker)
    outputs = Outputs(spark, output)
    readings = open_source(spark, source)
    process_readings(
        readings, destination, outputs, topics, retention, max_messages
    ).run(every)


def store(
    spark: SparkSession,
    source: str,
    *,
    output: str,
    max_bytes: int | None = None,
    every: str | None = None,
) -> None:
    """Append the metric updates and alerts to the four analytics tables.

    With --max-bytes, a backlog of files is processed in batches of about that size.
    """
    messages = open_source(spark, source)
    store_metrics(messages, Outputs(spark, output), max_bytes=max_bytes).run(every)


def report(spark: SparkSession, tables: str, day: date) -> DataFrame:
    """Build the report for the given day from the analytics tables."""
    return build_daily_report(Outputs(spark, tables), day)


def totals(
    spark: SparkSession, source: str, *, output: str, every: str | None = None
) -> DataFrame:
    """Maintain running totals of messages, vehicles and speed."""
    outputs = Outputs(spark, output)
    track_running_totals(open_source(spark, source), outputs).run(every)
    return read_latest_totals(outputs)


def archive(
    spark: SparkSession,
    *,
    output: str,
    source: str | None = None,
    analyze: bool = False,
    every: str | None = None,
) -> DataFrame | None:
    """Archive readings from --source as CSV; with --analyze, compute statistics on the archive."""
    outputs = Outputs(spark, output)
    archive_dir = outputs.path(archiving.READINGS)
    if source is None and not analyze:
        raise SystemExit("give a --source to archive, or --analyze")
    if source is not None:
        archiving.build_archive_job(open_source(spark, source), outputs).run(every)
        archiving.report_archive(archiving.read_archive(spark, archive_dir))
    return archiving.analyse_archive(spark, archive_dir) if analyze else None


def archive_all_fields(
    spark: SparkSession, source: str, *, output: str, every: str | None = None
) -> DataFrame:
    """Archive readings as CSV with schema evolution, adding a column for each new field."""
    outputs = Outputs(spark, output)
    archiving.build_archive_job(
        open_source(spark, source), outputs, all_fields=True
    ).run(every)
    return archiving.read_evolving_archive(outputs)


def merge_hours(spark: SparkSession, readings: str, *, output: str) -> DataFrame:
    """Merge the daily loads from a Parquet readings table into the stored hourly table."""
    outputs = Outputs(spark, output)
    hourly_tables.merge_loads(spark.read.parquet(readings), outputs)
    return hourly_tables.merged_hours(outputs).read()


def upsert_hours(
    spark: SparkSession, source: str, *, output: str, every: str | None = None
) -> DataFrame:
    """Upsert the latest record for each sensor and hour from the metrics topic."""
    outputs = Outputs(spark, output)
    hourly_tables.upsert_updates(open_source(spark, source), outputs).run(every)
    return hourly_tables.latest_hours(outputs).read()


def expire_hours(
    spark: SparkSession, readings: str, *, output: str, every: str | None = None
) -> DataFrame:
    """Aggregate streamed Parquet readings, emitting each hour after two days of event time."""
    outputs = Outputs(spark, output)
    stream_df = stream_parquet(spark, readings, SCHEMAS["traffic_readings"])
    hourly_tables.expire_hours(stream_df, outputs).run(every)
    return hourly_tables.expired_hours(outputs)


def run_streaming(
    spark: SparkSession, download: str, *, broker: str, output: str
) -> DataFrame:
    """Clean, replay, process and store a download."""
    tables = chain.run_streaming(
        download, open_broker(spark, broker), Outputs(spark, output)
    )
    return chain.get_final_hourly_state(tables)


def run_batch(spark: SparkSession, download: str, *, output: str) -> DataFrame:
    """Clean a download, write its final metric tables and summarise each date."""
    return chain.run_batch(download, Outputs(spark, output))

"""Queries over the ``traffic_readings``, ``traffic_exports`` and ``traffic_messages`` tables.

Queries backed by a job run it over the whole table in a scratch directory and return its
output.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.sources.tables import SCHEMAS, read_table, stream_parquet, table_path
from flowtally.sources.topics import FolderBroker, SavedLog
from flowtally.streaming.sinks import create_scratch_outputs
from flowtally.traffic import (
    archive,
    chain,
    changelog,
    dashboard,
    export,
    forecast,
    hourly_tables,
    metrics,
    outages,
    processor,
    readings,
    report,
    store,
    summaries,
    totals,
)
from flowtally.traffic.messages import TOPICS, rejected, quarantine_and_report

# Default date for the daily report and for the first day of the forecast.
DEFAULT_DAY = date(2019, 12, 5)


def _load_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_readings")


def _load_valid_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return readings.get_valid_readings(_load_readings(spark, data_dir))


def _load_running_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return changelog.with_sensor_state(_load_valid_readings(spark, data_dir))


def _load_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_exports")


def _load_messages(spark: SparkSession, data_dir: str, *topics: str) -> DataFrame:
    return read_table(spark, data_dir, "traffic_messages").filter(
        F.col("topic").isin(*topics)
    )


def _open_message_log(spark: SparkSession, data_dir: str) -> SavedLog:
    return SavedLog(spark, table_path(data_dir, "traffic_messages"))


def hourly_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final average volume per sensor and hour."""
    return metrics.hourly_averages(_load_valid_readings(spark, data_dir))


def daily_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak volume and its intersection for each date."""
    return metrics.daily_peaks(_load_valid_readings(spark, data_dir))


def sensor_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's daily availability, in hourly and 15-minute windows."""
    return metrics.availability(_load_valid_readings(spark, data_dir))


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's runs of consecutive missing 15-minute windows."""
    return outages.find_outages(_load_valid_readings(spark, data_dir))


def hourly_average_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running hourly average after each reading."""
    return changelog.build_hourly_updates(_load_running_metrics(spark, data_dir))


def daily_peak_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that set a new daily peak on arrival."""
    return changelog.find_new_peaks(_load_valid_readings(spark, data_dir)).drop(
        "sensor_id"
    )


def availability_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the availability updates triggered by the readings."""
    return changelog.build_availability_updates(_load_valid_readings(spark, data_dir))


def recent_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with its recent-average baseline, for tuning the drop threshold."""
    return _load_running_metrics(spark, data_dir).select(
        "sequence_id", "sensor_id", "volume", "recent_average"
    )


def traffic_alert_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill high-volume and volume-drop alerts from the stored readings."""
    return changelog.alerts(_load_running_metrics(spark, data_dir))


def interim_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the running totals after every tenth reading."""
    return summaries.compute_interim_summaries(_load_readings(spark, data_dir))


def reading_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reading count, total volume, average speed, intersection count and time range."""
    return summaries.summarize_readings(_load_readings(spark, data_dir))


def reading_display(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's time fields formatted for display."""
    return readings.format_display_times(_load_readings(spark, data_dir))


def busiest_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five busiest sensor-hours for each date."""
    return dashboard.busiest_hours(_load_valid_readings(spark, data_dir))


def hour_of_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average volume by hour of day for each date."""
    return dashboard.build_hour_of_day_profile(_load_valid_readings(spark, data_dir))


def top_intersections_by_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five intersections by maximum hourly average for each date."""
    return dashboard.find_busiest_intersections(_load_valid_readings(spark, data_dir))


def availability_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors from lowest to highest availability for each date."""
    return dashboard.rank_sensors_by_availability(_load_valid_readings(spark, data_dir))


def volume_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sensor-hours in five volume buckets for each date."""
    return dashboard.build_volume_histogram(_load_valid_readings(spark, data_dir))


def hourly_volume_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = DEFAULT_DAY
) -> DataFrame:
    """Train on sensor-hours before ``cutoff``; return forecast and actual volume for the rest."""
    return forecast.backtest(_load_readings(spark, data_dir), cutoff)


def hourly_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the hourly table incrementally, merging readings one arrival date at a time."""
    outputs = create_scratch_outputs(spark, "hourly-merge")
    hourly_tables.merge_loads(_load_readings(spark, data_dir), outputs)
    return hourly_tables.merged_hours(outputs).read()


def stream_hourly_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sensor-hours emitted and evicted by a stream with two-day state retention."""
    outputs = create_scratch_outputs(spark, "hourly-expiry")
    table_name = "traffic_readings"
    stream = stream_parquet(
        spark, table_path(data_dir, table_name), SCHEMAS[table_name]
    )
    hourly_tables.expire_hours(stream, outputs).drain()
    return hourly_tables.expired_hours(outputs)


def export_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the export."""
    return export.missing_values(_load_export(spark, data_dir))


def export_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latitude and longitude of each reading in the export."""
    return export.parse_coordinates(_load_export(spark, data_dir))


def traffic_export_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the export and read the typed readings back from the JSON Lines output."""
    output_dir = create_scratch_outputs(spark, "cleaning").folder
    return export.clean_export(_load_export(spark, data_dir), output_dir).readings.drop(
        "kafka_timestamp"
    )


def traffic_export_to_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export through the full batch pipeline and return one summary row per date."""
    export_path = table_path(data_dir, "traffic_exports")
    return chain.run_batch(export_path, create_scratch_outputs(spark, "traffic-batch"))


def stream_traffic_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the export through the full streaming pipeline and return the stored sensor-hours."""
    outputs = create_scratch_outputs(spark, "traffic-chain")
    broker = FolderBroker(spark, outputs.path("broker"))
    tables = chain.run_streaming(
        table_path(data_dir, "traffic_exports"), broker, outputs
    )
    return chain.get_final_hourly_state(tables)


def reading_message_triage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading message's validation status, including any rejection reason."""
    messages = _load_messages(spark, data_dir, TOPICS.readings)
    return quarantine_and_report(messages, create_scratch_outputs(spark, "triage"))


def stream_traffic_processor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the processor on the readings topic and return the published updates and alerts."""
    outputs = create_scratch_outputs(spark, "processor")
    destination = FolderBroker(spark, outputs.path("broker"))
    processor.process_readings(
        _open_message_log(spark, data_dir), destination, outputs
    ).drain()
    return processor.parse_published_metrics(
        destination.read(TOPICS.metrics, TOPICS.alerts)
    )


def stream_processor_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hourly metrics published for each reading with two-day state retention."""
    outputs = create_scratch_outputs(spark, "processor")
    message_log = _open_message_log(spark, data_dir)
    destination = FolderBroker(spark, outputs.path("broker"))
    processor.process_readings(
        message_log, destination, outputs, keep_for=hourly_tables.RETENTION
    ).drain()
    return processor.parse_published_hourly_metrics(
        destination.read(TOPICS.metrics, TOPICS.alerts)
    )


def stream_metric_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route the metric and alert topics to the four analytics tables and return their rows."""
    tables = create_scratch_outputs(spark, "analytics")
    store.store_metrics(_open_message_log(spark, data_dir), tables).drain()
    return store.read_analytics_tables(tables)


def rejected_metric_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric and alert messages rejected during routing, with the reason."""
    routed = store.route_messages(
        _load_messages(spark, data_dir, TOPICS.metrics, TOPICS.alerts)
    )
    return rejected(routed).select("message_no", "topic", "reason", "message_value")


def traffic_daily_report(
    spark: SparkSession, data_dir: str, day: date = DEFAULT_DAY
) -> DataFrame:
    """Load stored metrics and alerts into the analytics tables and build the report for ``day``."""
    tables = create_scratch_outputs(spark, "analytics")
    store.store_batch(
        tables,
        _load_messages(spark, data_dir, TOPICS.metrics, TOPICS.alerts),
        batch_id=0,
    )
    return report.build_daily_report(tables, day)


def stream_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert updates from the metric topic and return the latest state of each sensor-hour."""
    outputs = create_scratch_outputs(spark, "hourly-upsert")
    hourly_tables.upsert_updates(_open_message_log(spark, data_dir), outputs).drain()
    return hourly_tables.latest_hours(outputs).read()


def stream_traffic_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final message count and the volume and speed aggregates for the readings topic."""
    outputs = create_scratch_outputs(spark, "traffic-totals")
    totals.track_running_totals(_open_message_log(spark, data_dir), outputs).drain()
    return totals.read_latest_totals(outputs)


def stream_traffic_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the readings topic to CSV and return the archived rows."""
    outputs = create_scratch_outputs(spark, "archive")
    archive.build_archive_job(_open_message_log(spark, data_dir), outputs).drain()
    archived = archive.read_archive(spark, outputs.path(archive.READINGS))
    archive.report_archive(archived)
    return archived


def stream_archive_new_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the readings topic with schema evolution and return the values of new fields."""
    outputs = create_scratch_outputs(spark, "archive")
    archive.build_archive_job(
        _open_message_log(spark, data_dir), outputs, all_fields=True
    ).drain()
    return archive.explode_extra_values(archive.read_evolving_archive(outputs))

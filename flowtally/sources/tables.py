"""Schemas and readers for the Parquet tables stored as ``<folder>/<name>.parquet``."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

EDGES_SCHEMA = "dataset string, source bigint, target bigint"

MESSAGES_SCHEMA = (
    "message_no bigint, topic string, kafka_partition int, kafka_offset bigint, "
    "message_key string, message_value string, broker_time timestamp"
)

SCHEMAS = {
    "graph_edges": EDGES_SCHEMA,
    "edge_lines": "line_id bigint, dataset string, line string",
    "traffic_readings": (
        "sequence_id bigint, record_id string, atd_device_id string, read_date string, "
        "intersection_name string, direction string, movement string, heavy_vehicle boolean, "
        "volume int, speed_average double, speed_stddev double, seconds_in_zone_average double, "
        "seconds_in_zone_stddev double, month int, day int, year int, hour int, minute int, "
        "day_of_week int, bin_duration int, kafka_timestamp string, data_type string"
    ),
    "traffic_exports": (
        "record_id string, atd_device_id string, read_date string, intersection_name string, "
        "direction string, movement string, heavy_vehicle string, volume string, "
        "speed_average string, speed_stddev string, seconds_in_zone_average string, "
        "seconds_in_zone_stddev string, month string, day string, year string, hour string, "
        "minute string, day_of_week string, bin_duration string, location string"
    ),
    "traffic_messages": MESSAGES_SCHEMA,
    "social_posts": (
        "row_no bigint, id string, user_posted string, description string, date_posted string, "
        "hashtags string"
    ),
    "social_comments": (
        "row_no bigint, post_id string, user_name string, comment_text string, "
        "date_created string, num_likes bigint, num_replies bigint"
    ),
    "social_messages": MESSAGES_SCHEMA,
    "film_nodes": "node_id string, label string, name string, age_group string, genre string",
    "film_links": "edge_id bigint, src string, dst string, rel_type string, rating int",
    "job_runs": (
        "run_id bigint, experiment_id bigint, dataset string, config string, sample_size double, "
        "started_at timestamp, edges_processed bigint, nodes_found bigint, "
        "total_time_seconds double, analysis_time_seconds double, in_degree_seconds double, "
        "out_degree_seconds double"
    ),
    "monitor_lines": (
        "line_id bigint, run_id bigint, dataset string, variant string, tool string, line string"
    ),
}


def column_names(schema: str) -> list[str]:
    """Return the column names of a flat DDL schema string."""
    return [column.split()[0] for column in schema.split(",")]


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table ``name`` under ``data_dir``."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream a single Parquet file or a folder of incoming Parquet files."""
    # The file source only accepts a single file through a glob pattern.
    parent, name = posixpath.split(path.rstrip("/"))
    # The default maxFileAge skips new files with a timestamp a week older than the newest file's.
    reader = spark.readStream.schema(schema).options(maxFileAge="36500d", **options)
    return reader.parquet(posixpath.join(parent, f"{{{name}}}"))

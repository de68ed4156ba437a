"""Clean the open-data download, in which every column is a string."""

import logging
import posixpath
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    StructField,
    StructType,
)

from flowtally.functions.numbers import parse_double, parse_int
from flowtally.functions.text import non_empty, tokens
from flowtally.functions.times import current_time_literal
from flowtally.plans.actions import run_concurrently
from flowtally.plans.scratch import materialize, temporary
from flowtally.sources.files import (
    conform_to_schema,
    read_csv,
    read_json_lines,
    replace_table,
)
from flowtally.sources.tables import SCHEMAS, column_names
from flowtally.traffic.summaries import summarize_readings

log = logging.getLogger(__name__)

# Rows with a null in a required column are dropped. Integers default to 0, except bin_duration.
REQUIRED_COLUMNS = ("record_id", "atd_device_id", "intersection_name")
DEFAULTS = {"bin_duration": 900}
DATA_TYPE = "traffic_volume_measurement"


def read_download(spark: SparkSession, path: str) -> DataFrame:
    """Read a download as Parquet, JSON Lines or CSV, based on its file extension."""
    schema = SCHEMAS["traffic_exports"]
    extension = posixpath.splitext(path.rstrip("/"))[1]
    if extension == ".parquet":
        return spark.read.schema(schema).parquet(path)
    if extension in (".json", ".jsonl"):
        return read_json_lines(spark, path, schema)
    return read_csv(spark, path, schema)


def _parse_column(field: StructField) -> Column:
    raw_value = F.col(field.name)
    match field.dataType:
        case IntegerType():
            return F.coalesce(parse_int(raw_value), F.lit(DEFAULTS.get(field.name, 0)))
        case DoubleType():
            return parse_double(raw_value)
        case BooleanType():
            return F.lower(raw_value).eqNullSafe("true")
        case _:
            return non_empty(raw_value)


def clean(raw_df: DataFrame) -> DataFrame:
    """Parse raw rows into typed readings. Invalid values become null or a default and never raise."""
    export_schema = SCHEMAS["traffic_exports"]
    readings_schema = StructType.fromDDL(SCHEMAS["traffic_readings"])
    typed_columns = [
        _parse_column(c).alias(c.name)
        for c in readings_schema
        if c.name in column_names(export_schema)
    ]
    valid_df = raw_df.dropna(
        subset=[name for name in REQUIRED_COLUMNS if name in raw_df.columns]
    )
    return conform_to_schema(valid_df, export_schema).select(
        *typed_columns,
        current_time_literal().alias("kafka_timestamp"),
        F.lit(DATA_TYPE).alias("data_type"),
    )


def missing_values(
    raw_df: DataFrame, during: Callable[[DataFrame], object] | None = None
) -> DataFrame:
    """Count the nulls in every column in a single scan.

    ``during`` is an optional callback that writes the entire DataFrame. It runs immediately, and
    the counts are collected as observed metrics of that write to avoid a second scan.
    """
    count_exprs = [
        F.count_if(F.col(f"`{name}`").isNull()).alias(f"nulls_{index}")
        for index, name in enumerate(raw_df.columns)
    ]
    count_exprs.append(F.count("*").alias("total_rows"))
    if during is None:
        counts_df = raw_df.agg(*count_exprs)
    else:
        observation = Observation()
        during(raw_df.observe(observation, *count_exprs))
        observed_counts = {
            name: F.lit(count).cast("long") for name, count in observation.get.items()
        }
        counts_df = raw_df.sparkSession.range(1, numPartitions=1).withColumns(
            observed_counts
        )
    null_counts = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.col(f"nulls_{index}").alias("missing_values"),
        )
        for index, name in enumerate(raw_df.columns)
    ]
    return counts_df.select(F.inline(F.array(*null_counts)), "total_rows")


def parse_coordinates(raw_df: DataFrame) -> DataFrame:
    """Parse coordinates from WKT ``POINT (longitude latitude)``; both are null if either is invalid."""
    coordinate_text = F.replace(F.replace("location", F.lit("POINT (")), F.lit(")"))
    is_valid = F.col("x").isNotNull() & F.col("y").isNotNull()
    return (
        raw_df.withColumn("parts", tokens(coordinate_text))
        .withColumns(
            {"x": parse_double(F.get("parts", 0)), "y": parse_double(F.get("parts", 1))}
        )
        .select(
            "record_id",
            "location",
            F.when(is_valid, F.col("y")).alias("latitude"),
            F.when(is_valid, F.col("x")).alias("longitude"),
        )
    )


@dataclass(frozen=True)
class CleanedExport:
    """The result of :func:`clean_export`."""

    json_lines: str
    readings: DataFrame
    missing_values: dict[str, int]
    summary: Row


def clean_export(
    raw_df: DataFrame, output_dir: str, limit: int | None = None
) -> CleanedExport:
    """Write the download as ``raw`` CSV, and its readings as ``cleaned`` CSV and JSON ``messages``.

    ``limit`` caps the number of input rows for a trial run.
    """
    spark = raw_df.sparkSession
    if limit is not None:
        raw_df = materialize(raw_df.limit(limit))
    write_raw = partial(replace_table, folder=output_dir, name="raw", file_format="csv")
    null_count_rows = missing_values(raw_df, during=write_raw).collect()
    null_counts = {row.column_name: row.missing_values for row in null_count_rows}
    log.info("missing values per column: %s", null_counts)

    with temporary(clean(raw_df)) as readings:
        summary, json_path, _ = run_concurrently(
            spark,
            [
                summarize_readings(readings).first,
                partial(replace_table, readings, output_dir, "messages", "json"),
                partial(replace_table, readings, output_dir, "cleaned", "csv"),
            ],
        )
    log.info("cleaned readings: %s", summary.asDict())
    saved_readings = read_json_lines(spark, json_path, readings.schema)
    return CleanedExport(json_path, saved_readings, null_counts, summary)

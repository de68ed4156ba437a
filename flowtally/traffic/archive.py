"""Archive the readings topic to CSV and read it back."""

import logging
import posixpath
from functools import partial

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from flowtally.functions.json_values import (
    as_string,
    as_type,
    field,
    is_number,
    extract_unknown_fields,
    unquote_number,
    with_json_body,
)
from flowtally.functions.literals import collection_literal
from flowtally.functions.numbers import finite_or_null
from flowtally.functions.text import non_empty
from flowtally.functions.times import format_iso_timestamp
from flowtally.plans.actions import cached
from flowtally.plans.settings import settings
from flowtally.sources.commits import COMMITTED_GLOB, CommitLog
from flowtally.sources.files import (
    WRITE_OPTIONS,
    conform_to_schema,
    create_empty_df,
    read_csv,
    read_csv_cells,
    cast_cells,
)
from flowtally.sources.filesystem import exists
from flowtally.sources.tables import column_names
from flowtally.sources.topics import MessageSource
from flowtally.streaming.jobs import StreamJob
from flowtally.streaming.sinks import Outputs, write_batch
from flowtally.traffic import summaries
from flowtally.traffic.messages import QUARANTINE, TOPICS

log = logging.getLogger(__name__)

READINGS = "readings"
MAX_EXTRA_COLUMNS = 10_000

_FIELDS = "fields"

# Column order: main fields, then Kafka metadata, then the remaining fields.
_COMMON_SCHEMA = (
    "record_id string, atd_device_id string, intersection_name string, direction string, "
    "movement string, volume int, speed_average double, speed_stddev double, "
    "seconds_in_zone_average double, heavy_vehicle boolean, read_date string, year int, "
    "month int, day int, hour int, minute int, day_of_week int, bin_duration int, "
    "data_type string, kafka_timestamp string, kafka_consumed_timestamp string, "
    "kafka_topic string, kafka_partition int, kafka_offset bigint"
)
ARCHIVE_SCHEMA = f"{_COMMON_SCHEMA}, seconds_in_zone_stddev double, sequence_id bigint"
MAIN_SCHEMA = f"{_COMMON_SCHEMA}, message_no bigint"


def _parse_archive_column(column: StructField) -> Column:
    value = field(column.name)
    match column.dataType:
        case StringType():
            return non_empty(as_string(value))
        case BooleanType():
            return F.lower(value.try_cast("string")).eqNullSafe("true")
        case numeric_type:
            return as_type(unquote_number(value), numeric_type)


def _archive_columns() -> list[Column]:
    """Build the :data:`ARCHIVE_SCHEMA` columns for messages with a parsed ``body``.

    Numeric fields may be encoded as strings.
    """
    metadata = {
        "kafka_consumed_timestamp": format_iso_timestamp(F.current_timestamp()),
        "kafka_topic": F.col("topic"),
        "kafka_partition": F.col("kafka_partition"),
        "kafka_offset": F.col("kafka_offset"),
    }
    schema = StructType.fromDDL(ARCHIVE_SCHEMA)
    return [
        metadata.get(column.name, _parse_archive_column(column)).alias(column.name)
        for column in schema
    ]


def _read_extra_column_names(outputs: Outputs) -> list[str]:
    """Return the extra column names recorded so far, in first-seen order."""
    rows = outputs.read(_FIELDS, "name string, batch bigint").collect()
    return [row.name for row in sorted(rows, key=lambda row: (row.batch, row.name))]


def _append_with_extra_fields(
    outputs: Outputs, messages: DataFrame, batch_id: int
) -> None:
    main_cols = column_names(MAIN_SCHEMA)
    extra_fields = extract_unknown_fields(F.col("message_value"), main_cols).alias(
        "further"
    )
    with cached(
        messages.select(*_archive_columns(), "message_no", extra_fields)
    ) as readings:
        extra_cols = _read_extra_column_names(outputs)
        batch_fields = readings.select(F.explode(F.map_keys("further")).alias("name"))
        new_fields = batch_fields.filter(~F.col("name").isin(extra_cols)).distinct()
        if (new_field_count := new_fields.count()) + len(
            extra_cols
        ) > MAX_EXTRA_COLUMNS:
            raise ValueError(
                f"a CSV archive takes at most {MAX_EXTRA_COLUMNS} further columns"
            )
        if new_field_count:
            write_batch(new_fields, outputs.path(_FIELDS), batch_id)
            extra_cols = _read_extra_column_names(outputs)
        flattened = readings.select(
            *main_cols,
            *[non_empty(F.col("further")[name]).alias(name) for name in extra_cols],
        )
        commit_log = CommitLog(outputs.spark, outputs.path(READINGS))
        label = outputs.batch_label(batch_id)
        if label not in commit_log:
            staging = commit_log.draft()
            with settings(readings.sparkSession, {"spark.sql.caseSensitive": "true"}):
                flattened.write.options(**WRITE_OPTIONS["csv"]).csv(staging.path)
            commit_log.commit(staging, batch_id, label)


def build_archive_job(
    source: MessageSource,
    outputs: Outputs,
    topic: str = TOPICS.readings,
    all_fields: bool = False,
) -> StreamJob:
    """Build a job that streams readings to CSV and quarantines messages that are not JSON objects.

    With ``all_fields``, files have the :data:`MAIN_SCHEMA` columns followed by one column for
    every other field seen so far; see :func:`read_evolving_archive`.
    """
    messages = source.subscribe(topic)
    parsed = with_json_body(messages, column_names(ARCHIVE_SCHEMA))
    is_object = F.col("body").isNotNull()
    malformed = parsed.filter(~is_object).select(
        *messages.columns, F.lit("malformed").alias("reason")
    )
    if all_fields:
        append_batch = partial(_append_with_extra_fields, outputs)
        readings_writer = outputs.batches(
            READINGS, parsed.filter(is_object), append_batch
        )
    else:
        readings_writer = outputs.files(
            READINGS, parsed.filter(is_object).select(*_archive_columns()), "csv"
        )
    return StreamJob(
        outputs.spark, [readings_writer, outputs.files(QUARANTINE, malformed)]
    )


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Load the readings from a CSV archive."""
    return conform_to_schema(read_csv(spark, path, ARCHIVE_SCHEMA), ARCHIVE_SCHEMA)


def read_evolving_archive(outputs: Outputs) -> DataFrame:
    """Read an ``all_fields`` archive as its main columns plus a ``further`` map of extra columns.

    Schema evolution only appends columns, so older files just lack the trailing ones.
    """
    spark = outputs.spark
    folder = outputs.path(READINGS)
    main_schema = StructType.fromDDL(MAIN_SCHEMA)
    if not CommitLog(spark, folder).paths():
        return create_empty_df(spark, f"{MAIN_SCHEMA}, further map<string, string>")
    extra_cols = _read_extra_column_names(outputs)
    raw_df = read_csv_cells(
        spark,
        posixpath.join(folder, COMMITTED_GLOB),
        len(main_schema) + len(extra_cols),
    )
    extra_values = F.array(*raw_df.columns[len(main_schema) :]).cast("array<string>")
    extra_fields = F.map_from_arrays(
        collection_literal(extra_cols, "array<string>"), extra_values
    )
    return raw_df.select(
        *cast_cells(raw_df, main_schema), extra_fields.alias("further")
    )


def explode_extra_values(archive_df: DataFrame) -> DataFrame:
    """Return one row per non-null extra field, with finite numbers parsed into ``amount``."""
    value = F.col("field_value")
    exploded = archive_df.select(
        "message_no", F.explode("further").alias("field_name", "field_value")
    )
    amount = F.when(is_number(value), finite_or_null(value.try_cast("double")))
    return exploded.filter(value.isNotNull()).withColumn("amount", amount)


def report_archive(readings: DataFrame) -> Row:
    """Log and return an archive's row count, vehicles, mean speed, intersections and time range."""
    summary = summaries.summarize_readings(readings).first()
    log.info("archive: %s", summary.asDict())
    return summary


def analyse_archive(spark: SparkSession, path: str) -> DataFrame | None:
    """Return statistics for the archive at ``path``, or None if it does not exist."""
    if not exists(spark, path):
        log.warning("there is no archive at %s", path)
        return None
    return summaries.analyze_readings(read_archive(spark, path))

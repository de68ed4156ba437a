"""Publish CSV exports of posts and comments as keyed JSON messages."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.text import column_named, non_empty, remove_quotes
from flowtally.functions.times import current_time_literal
from flowtally.operators.ordered import add_row_numbers
from flowtally.plans.scratch import materialize
from flowtally.social import rules
from flowtally.social.discovery import TYPE_PARSERS, infer_column_types
from flowtally.sources.files import read_csv, with_file_position
from flowtally.social.discovery import TYPE_PARSERS, infer_column_types
from flowtally.sources.filesystem import fingerprint
from flowtally.sources.tables import SCHEMAS, column_names
from flowtally.sources.topics import Broker

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ExportKind:
    """The source network, target topic and schema for one kind of export."""

    source: str
    topic: str
    schema: str


POST_EXPORT = ExportKind(rules.POSTS, rules.POSTS, SCHEMAS["social_posts"])
COMMENT_EXPORT = ExportKind(rules.COMMENTS, rules.COMMENTS, SCHEMAS["social_comments"])

# Candidate columns for the message key (in priority order) and for the message date.
KEY_COLUMNS = ("id", "post_id")
DATE_COLUMNS = ("date_posted", "date_created")


@dataclass(frozen=True)
class PublishResult:
    """The messages built from one export and the number sent by this run."""

    messages: DataFrame
    sent: int


def read_export(spark: SparkSession, path: str, kind: ExportKind) -> DataFrame:
    """Read all columns of a CSV export, inferring types for those unknown to ``kind``.

    If the export has no ``row_no`` column, a zero-based one is added.
    """
    df = read_csv(spark, path, kind.schema)
    known_columns = {*column_names(kind.schema), *KEY_COLUMNS, *DATE_COLUMNS}
    inferred_types = infer_column_types(
        df, [name for name in df.columns if name not in known_columns]
    )
    df = df.withColumns(
        {
            name: TYPE_PARSERS[data_type](column_named(name))
            for name, data_type in inferred_types.items()
        }
    )
    return df if "row_no" in df.columns else with_file_position(df, "row_no")


def _quote_data_columns(df: DataFrame) -> list[str]:
    return [f"`{name}`" for name in df.columns if name != "row_no"]


def drop_empty_rows(df: DataFrame) -> DataFrame:
    """Drop rows where every column other than ``row_no`` is null."""
    return df.dropna(how="all", subset=_quote_data_columns(df))


def build_export_messages(df: DataFrame, kind: ExportKind) -> DataFrame:
    """Build a message per non-empty row, with its cleaned fields, key, JSON value and ``position``.

    Null strings become empty and null counts become 0. Rows without a key are keyed by position.
    """
    data_columns = _quote_data_columns(df)
    unquoted_dates = {
        name: remove_quotes(F.col(name)) for name in DATE_COLUMNS if name in df.columns
    }
    key_candidates = [
        non_empty(F.col(name)) for name in KEY_COLUMNS if name in df.columns
    ]
    cleaned_df = drop_empty_rows(df).fillna("").fillna(0).withColumns(unquoted_dates)
    key = F.coalesce(*key_candidates, F.concat(F.lit("record_"), F.col("position") - 1))
    body = F.struct(
        *data_columns,
        current_time_literal().alias("_processed_timestamp"),
        "_source",
        "_record_id",
    )
    return (
        add_row_numbers(materialize(cleaned_df), "position", ["row_no"])
        .withColumnRenamed("row_no", "_record_id")
        .withColumn("_source", F.lit(kind.source))
        .withColumns({"message_key": key, "message_value": F.to_json(body)})
        .select(
            "position",
            "_record_id",
            *data_columns,
            "_source",
            "message_key",
            "message_value",
        )
    )


def _publish_export(
    spark: SparkSession, broker: Broker, kind: ExportKind, path: str
) -> PublishResult | None:
    try:
        messages = build_export_messages(read_export(spark, path, kind), kind)
        delivery_id = f"{kind.topic}-{fingerprint(spark, path)}"
        sent_count = broker.publish(
            messages.withColumn("topic", F.lit(kind.topic)), delivery_id
        )
    except (PySparkException, Py4JJavaError, OSError):
        log.exception("the %s export %s could not be loaded", kind.source, path)
        return None
    log.info("%d records sent to %s", sent_count, kind.topic)
    return PublishResult(messages.drop("position"), sent_count)


def publish_exports(
    spark: SparkSession, broker: Broker, paths: Mapping[ExportKind, str]
) -> dict[ExportKind, PublishResult]:
    """Publish each export, logging and skipping any that fail."""
    results = {
        kind: _publish_export(spark, broker, kind, path) for kind, path in paths.items()
    }
    return {kind: result for kind, result in results.items() if result is not None}

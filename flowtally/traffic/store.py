"""The four analytics tables, loaded from the metric and alert topics and partitioned by day."""

from dataclasses import dataclass
from datetime import date
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from flowtally.functions.json_values import as_string, as_type, field, with_json_body
from flowtally.plans.actions import cached, run_concurrently
from flowtally.plans.settings import CODEGEN_LIMIT_CONF, settings
from flowtally.sources.filesystem import make_folder
from flowtally.sources.tables import column_names
from flowtally.sources.topics import MessageSource, limit_batch_bytes
from flowtally.streaming.jobs import StreamJob
from flowtally.streaming.sinks import Outputs, write_batch
from flowtally.traffic.messages import TOPICS, Topics, quarantine, value_if_rejected

_FIELD_OF_COLUMN = {"alert_type": "type"}


@dataclass(frozen=True)
class AnalyticsTable:
    """A table's schema, message type and the column whose date prefix gives its day partition."""

    name: str
    metric_type: str | None
    columns: str
    dated_by: str
    optional: tuple[str, ...] = ()

    def read(self, outputs: Outputs, day: date | None = None) -> DataFrame:
        """Read the table, pruning to a single partition if ``day`` is given."""
        schema = f"message_no bigint, {self.columns}, created_at timestamp, day string"
        df = outputs.read(self.name, schema)
        if day is not None:
            df = df.filter(F.col("day") == day.isoformat())
        return df.drop("day", "batch")


HOURLY_AVERAGES = AnalyticsTable(
    "hourly_averages",
    "hourly_average",
    "sensor_id string, intersection_name string, hour_key string, hourly_avg_volume double, "
    "total_volume bigint, record_count bigint, computation_timestamp string",
    dated_by="hour_key",
)
DAILY_PEAKS = AnalyticsTable(
    "daily_peaks",
    "daily_peak",
    "date string, peak_volume bigint, peak_intersection string, computation_timestamp string",
    dated_by="date",
)
SENSOR_AVAILABILITY = AnalyticsTable(
    "sensor_availability",
    "sensor_availability",
    "sensor_id string, date string, availability_percentage double, received_windows bigint, "
    "total_windows bigint, computation_timestamp string",
    dated_by="date",
)
TRAFFIC_ALERTS = AnalyticsTable(
    "traffic_alerts",
    None,
    "alert_type string, sensor_id string, intersection string, volume bigint, threshold double, "
    "recent_average double, timestamp string",
    dated_by="timestamp",
    optional=("intersection", "threshold", "recent_average"),
)
TABLES = (HOURLY_AVERAGES, DAILY_PEAKS, SENSOR_AVAILABILITY, TRAFFIC_ALERTS)


def _extract_column_value(column: str) -> Column:
    return field(_FIELD_OF_COLUMN.get(column, column))


def _routes_to_table(table: AnalyticsTable, topics: Topics) -> Column:
    if table.metric_type is None:
        return F.col("topic") == topics.alerts
    return (F.col("topic") == topics.metrics) & (
        F.col("metric_type") == table.metric_type
    )


def _has_required_fields(table: AnalyticsTable) -> Column:
    required_columns = [
        column for column in column_names(table.columns) if column not in table.optional
    ]
    return reduce(
        and_, (_extract_column_value(column).isNotNull() for column in required_columns)
    )


def route_messages(messages: DataFrame, topics: Topics = TOPICS) -> DataFrame:
    """Add each message's ``table_name``, ``status`` and typed columns.

    Required fields must be present; a JSON null or a value of the wrong type yields a null column.
    """
    column_types = {
        f.name: f.dataType
        for table in TABLES
        for f in StructType.fromDDL(table.columns)
    }
    typed_columns = {
        column: as_type(_extract_column_value(column), data_type)
        for column, data_type in column_types.items()
    }
    typed_columns["intersection"] = F.when(
        field("intersection").isNull(), ""
    ).otherwise(typed_columns["intersection"])
    table_name = F.coalesce(
        *[F.when(_routes_to_table(table, topics), table.name) for table in TABLES]
    )
    is_complete = F.coalesce(
        *[
            F.when(F.col("table_name") == t.name, _has_required_fields(t))
            for t in TABLES
        ]
    )
    status = (
        F.when(F.col("body").isNull(), "malformed")
        .when(F.col("table_name").isNull(), "unknown_type")
        .when(~is_complete, "missing_field")
        .otherwise("ok")
    )
    return (
        with_json_body(
            messages,
            ["metric_type", *(_FIELD_OF_COLUMN.get(c, c) for c in column_types)],
        )
        .withColumn("metric_type", as_string(field("metric_type")))
        .withColumn("table_name", table_name)
        .withColumns({**typed_columns, "status": status})
        .withColumn("message_value", value_if_rejected())
        .drop("body", "metric_type")
    )


def _append(
    routed: DataFrame, table: AnalyticsTable, outputs: Outputs, batch_id: int
) -> None:
    valid_df = routed.filter(
        (F.col("status") == "ok") & (F.col("table_name") == table.name)
    ).select(
        "message_no",
        *column_names(table.columns),
        F.current_timestamp().alias("created_at"),
        F.regexp_extract(table.dated_by, r"\A\d{4}-\d\d-\d\d", 0).alias("day"),
    )
    write_batch(valid_df, outputs.path(table.name), batch_id, "day")


def store_batch(
    outputs: Outputs, messages: DataFrame, batch_id: int, topics: Topics = TOPICS
) -> None:
    """Parse a batch of messages once, and append each to its table or to the quarantine."""
    spark = messages.sparkSession
    with settings(spark, CODEGEN_LIMIT_CONF), cached(
        route_messages(messages, topics)
    ) as routed:
        # This write also populates the cache, so the concurrent writes below don't race to do so.
        quarantine(routed, outputs, batch_id)
        run_concurrently(
            spark, [partial(_append, routed, t, outputs, batch_id) for t in TABLES]
        )


def store_metrics(
    source: MessageSource,
    outputs: Outputs,
    topics: Topics = TOPICS,
    max_bytes: int | None = None,
) -> StreamJob:
    """Create any missing tables and stream the metric and alert topics into them.

    With ``max_bytes``, a backlog of files is processed in batches of about that size, so only one
    batch is reprocessed after a failure.
    """
    if max_bytes is not None:
        source = limit_batch_bytes(source, max_bytes)
    for table in TABLES:
        make_folder(outputs.spark, outputs.path(table.name))
    batch_handler = partial(store_batch, outputs, topics=topics)
    writer = outputs.message_batches(
        "store", source, [topics.metrics, topics.alerts], batch_handler
    )
    return StreamJob(outputs.spark, [writer])


def read_analytics_tables(outputs: Outputs) -> DataFrame:
    """Union all four tables, adding ``table_name`` and filling missing columns with null."""
    table_dfs = [
        table.read(outputs).withColumn("table_name", F.lit(table.name))
        for table in TABLES
    ]
    union_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), table_dfs
    )
    shared_column = "computation_timestamp"
    metric_columns = [
        c
        for t in TABLES
        if t.metric_type
        for c in column_names(t.columns)
        if c != shared_column
    ]
    columns = dict.fromkeys(
        [*metric_columns, shared_column, *column_names(TRAFFIC_ALERTS.columns)]
    )
    return union_df.select("message_no", "table_name", *columns)

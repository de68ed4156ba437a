"""Schema inference, publishing and profiling for exports without a declared schema."""

import logging
from collections.abc import Mapping, Sequence
from functools import reduce

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.literals import collection_literal
from flowtally.functions.numbers import or_zero, parse_double, parse_whole
from flowtally.functions.text import column_named, non_empty, or_empty
from flowtally.plans.scratch import save
from flowtally.sources.files import create_empty_df, read_csv, with_file_position
from flowtally.sources.filesystem import fingerprint
from flowtally.sources.topics import Broker

log = logging.getLogger(__name__)

# Supported column types, narrowest first, and the parser for each.
TYPE_PARSERS = {"integer": parse_whole, "number": parse_double, "text": non_empty}

_COLUMN_INFO_SCHEMA = "export_name string, column_name string, column_type string, records bigint, filled bigint"
_PROFILE_SCHEMA = (
    f"{_COLUMN_INFO_SCHEMA}, distinct_values bigint, minimum double, maximum double"
)


def infer_column_types(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Infer each string column's narrowest :data:`TYPE_PARSERS` type from its non-empty values."""

    def max_type_index(value: Column) -> Column:
        is_integer = parse_whole(value).isNotNull() & ~value.contains(".")
        type_index = (
            F.when(is_integer, 0)
            .when(parse_double(value).isNotNull(), 1)
            .when(value != "", 2)
        )
        return or_zero(F.max(type_index))

    type_indices = (
        df.agg(*[max_type_index(column_named(name)) for name in columns]).first()
        if columns
        else ()
    )
    return {
        name: list(TYPE_PARSERS)[index] for name, index in zip(columns, type_indices)
    }


def _parse_with_default(column: str, dtype: str) -> Column:
    return (or_empty if dtype == "text" else or_zero)(
        TYPE_PARSERS[dtype](F.col(column))
    )


def _compute_column_stats(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Compute the distinct count, minimum and maximum of each column, keyed by column ``index``."""

    def to_typed_struct(column: str, dtype: str) -> Column:
        fields = {name: F.lit(None) for name in TYPE_PARSERS} | {
            dtype: _parse_with_default(column, dtype)
        }
        value = F.struct(*fields.values())
        return value.cast("struct<integer: bigint, number: double, text: string>")

    unpivoted = F.posexplode(
        F.array(*map(to_typed_struct, types, types.values()))
    ).alias("index", "value")
    numeric_value = F.coalesce(F.col("value.integer").cast("double"), "value.number")
    distinct_by_column = df.select(unpivoted).distinct().groupBy("index")
    return distinct_by_column.agg(
        F.count("*").alias("distinct_values"),
        F.min(numeric_value).alias("minimum"),
        F.max(numeric_value).alias("maximum"),
    )


def _publish_and_profile(
    spark: SparkSession, broker: Broker, name: str, path: str
) -> DataFrame:
    raw_df = read_csv(spark, path)
    headers = {f"cell_{index}": header for index, header in enumerate(raw_df.columns)}
    if not headers:
        return create_empty_df(spark, _PROFILE_SCHEMA)
    non_empty_df = raw_df.toDF(*headers).filter(F.concat_ws("", *headers) != "")
    staged = save(with_file_position(non_empty_df, "row"))
    types = infer_column_types(staged.rows, list(headers))

    record = F.struct(
        *[
            _parse_with_default(column, dtype).alias(headers[column])
            for column, dtype in types.items()
        ]
    )
    messages = staged.rows.select(
        F.lit(name).alias("topic"),
        (F.col("row") + 1).alias("position"),
        F.concat(F.lit("record_"), "row").alias("message_key"),
        F.to_json(record).alias("message_value"),
    )
    sent_count = broker.publish(messages, f"{name}-{fingerprint(spark, path)}")
    log.info("%d records sent to %s", sent_count, name)

    missing_counts = staged.rows.agg(
        *[F.count_if(or_empty(column) == "") for column in headers]
    ).first()
    export_metadata = {"export_name": name, "records": staged.count}
    column_info = [
        export_metadata
        | {"index": i, "column_name": header, "column_type": dtype, "filled": missing}
        for i, (header, dtype, missing) in enumerate(
            zip(headers.values(), types.values(), missing_counts)
        )
    ]
    info_expr = F.inline(
        collection_literal(
            column_info, f"array<struct<index int, {_COLUMN_INFO_SCHEMA}>>"
        )
    )
    profile = (
        spark.range(1)
        .select(info_expr)
        .join(_compute_column_stats(staged.rows, types), "index", "left")
    )
    return profile.drop("index").fillna(0, "distinct_values")


def publish_typed(
    spark: SparkSession, broker: Broker, exports: Mapping[str, str]
) -> DataFrame:
    """Publish each CSV export as typed JSON to the topic of the same name, and profile its columns.

    Empty rows are dropped; other missing values default to 0 or an empty string. An export that
    fails is logged and skipped without affecting the others.
    """
    profiles = [create_empty_df(spark, _PROFILE_SCHEMA)]
    for name, path in exports.items():
        try:
            profiles.append(_publish_and_profile(spark, broker, name, path))
        except (PySparkException, Py4JJavaError, OSError):
            log.exception("the export %s at %s could not be loaded", name, path)
    return reduce(DataFrame.unionByName, profiles)

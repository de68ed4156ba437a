"""Readers and writers for text, CSV, JSON Lines and Parquet files."""

import posixpath
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from flowtally.functions.json_values import is_object
from flowtally.functions.numbers import parse_whole
from flowtally.functions.text import non_empty
from flowtally.operators.ordered import add_running_totals
from flowtally.operators.skew import lookup
from flowtally.plans.scratch import materialize
from flowtally.sources.filesystem import exists, contains_any_file

# CSV uses a header and RFC 4180 quoting, and does not trim whitespace. JSON omits null fields.
WRITE_OPTIONS = {
    "parquet": {},
    "csv": {
        "header": True,
        "escape": '"',
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
    "json": {"ignoreNullFields": True},
}

# With a sentinel nullValue, only unquoted empty fields are read as null and "" stays empty.
# lineSep is explicit because auto-detection also normalizes line endings inside quoted fields.
_CSV_READ_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "nullValue": "\x00null\x00",
    "lineSep": "\n",
}

CORRUPT_RECORD_COLUMN = "unreadable"


def replace_table(
    frame: DataFrame,
    folder: str,
    name: str,
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> str:
    """Overwrite the table at ``<folder>/<name>`` and return its path."""
    spark = frame.sparkSession
    path = posixpath.join(folder, name)
    if exists(spark, path) and contains_any_file(spark, path, frame.inputFiles()):
        raise ValueError(
            f"{path} is an input of this job and cannot also be its output"
        )
    writer = frame.write.mode("overwrite").option("partitionOverwriteMode", "static")
    writer.options(**WRITE_OPTIONS[file_format]).partitionBy(*partition_by).save(
        path, file_format
    )
    return path


def _cast_from_string(text: Column, data_type: DataType) -> Column:
    return (
        parse_whole(text) if isinstance(data_type, IntegralType) else text
    ).try_cast(data_type)


def _strip_carriage_returns(df: DataFrame) -> DataFrame:
    """Strip the CR that CRLF line endings leave in the last column, and drop blank lines."""
    first_col = F.col(df.columns[0])
    last_col = F.col(df.columns[-1])
    is_blank = (
        first_col.eqNullSafe("\r") & F.coalesce(F.lit(None), *df.columns[1:]).isNull()
    )
    trimmed = F.when(
        last_col.endswith("\r"), non_empty(F.left(last_col, F.length(last_col) - 1))
    )
    return df.filter(~is_blank).withColumn(df.columns[-1], trimmed.otherwise(last_col))


def read_csv_cells(spark: SparkSession, path: str, num_columns: int) -> DataFrame:
    """Read the first ``num_columns`` columns as strings, by position, ignoring header names."""
    schema = ", ".join(f"_c{index} string" for index in range(num_columns))
    return spark.read.schema(schema).options(**_CSV_READ_OPTIONS).csv(path)


def cast_cells(df: DataFrame, schema: StructType) -> list[Column]:
    """Return expressions that cast and rename the leading string columns to match ``schema``."""
    pairs = zip(df.columns, schema)
    return [
        _cast_from_string(F.col(name), field.dataType).alias(field.name)
        for name, field in pairs
    ]


def read_csv(spark: SparkSession, path: str, schema: str = "") -> DataFrame:
    """Read CSV with a header, preserving line endings inside quoted multi-line fields.

    The header determines the columns and their order, and ``schema`` supplies their types by name.
    Columns missing from ``schema`` are strings, and values that fail to cast become null. All
    files in a directory must have the same header and the same line endings (LF or CRLF).
    """
    types = (
        {field.name: field.dataType for field in StructType.fromDDL(schema)}
        if schema
        else {}
    )
    header = spark.read.options(**_CSV_READ_OPTIONS).csv(path).columns or list(types)
    reader = spark.read.schema(
        StructType([StructField(name, StringType()) for name in header])
    )
    raw_df = reader.options(**_CSV_READ_OPTIONS, enforceSchema=False).csv(path)
    raw_df = raw_df.toDF(*[f"_c{index}" for index in range(len(header))])
    if any(
        line.endswith("\r") for (line,) in spark.read.text(path, lineSep="\n").take(1)
    ):
        raw_df = _strip_carriage_returns(raw_df)
    names = [name.removesuffix("\r") for name in header]
    target_schema = StructType(
        [StructField(name, types.get(name, StringType())) for name in names]
    )
    return raw_df.select(*cast_cells(raw_df, target_schema))


def conform_to_schema(frame: DataFrame, schema: str | StructType) -> DataFrame:
    """Project ``frame`` onto ``schema``, filling missing columns with null."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return frame.to(target_schema.toNullable())


def create_empty_df(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return conform_to_schema(spark.range(0).drop("id").limit(0), schema)


def read_parquet(
    spark: SparkSession, paths: Collection[str], schema: str | StructType, **options
) -> DataFrame:
    """Read Parquet directories, returning an empty DataFrame if ``paths`` is empty."""
    if not paths:
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(*paths, **options)


def scan_json_lines(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Parse each non-blank line as a JSON object, capturing corrupt records in ``unreadable``."""
    data_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    read_schema = StructType(
        [*data_schema, StructField(CORRUPT_RECORD_COLUMN, StringType())]
    )
    record = F.from_json(
        "value", read_schema, {"columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN}
    )
    df = (
        spark.read.text(path)
        .filter(F.col("value").rlike(r"\S"))
        .select(F.inline(F.array(record)))
    )
    # The parser also flags valid objects with a type mismatch as corrupt, so clear those flags.
    return df.withColumn(
        CORRUPT_RECORD_COLUMN,
        F.when(~is_object(F.col(CORRUPT_RECORD_COLUMN)), F.col(CORRUPT_RECORD_COLUMN)),
    )


def read_json_lines(
    spark: SparkSession, path: str, schema: str | StructType
) -> DataFrame:
    """Read JSON Lines, dropping lines that are not JSON objects."""
    return (
        scan_json_lines(spark, path, schema)
        .filter(F.isnull(CORRUPT_RECORD_COLUMN))
        .drop(CORRUPT_RECORD_COLUMN)
    )


def has_row_index(frame: DataFrame) -> bool:
    """Return whether ``frame`` exposes ``_metadata.row_index`` from a single Parquet scan."""
    metadata_columns = frame._jdf.queryExecution().analyzed().metadataOutput()
    return (
        metadata_columns.size() == 1
        and "row_index" in metadata_columns.head().dataType().catalogString()
    )


def with_file_position(scan_df: DataFrame, name: str) -> DataFrame:
    """Add a zero-based row number to a file scan, ordered by file path and position in the file.

    Offsets are computed from the row count of each file split, so the rows are not sorted. Rows
    are materialized with their source split because splits vary with the number of executors.
    """
    split_keys = ["_file", "_split_start"]
    indexed_df = materialize(
        scan_df.select(
            "*",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_block_start").alias("_split_start"),
            F.monotonically_increasing_id().alias("_serial"),
        )
    )
    split_stats = indexed_df.groupBy(*split_keys).agg(
        F.count("*").alias("rows"), F.max("_serial").alias("last")
    )
    offsets = add_running_totals(
        materialize(split_stats), split_keys, {"rows_so_far": F.col("rows")}
    ).select(*split_keys, (F.col("rows_so_far") - 1 - F.col("last")).alias("_shift"))
    return (
        lookup(indexed_df, materialize(offsets), split_keys)
        .withColumn(name, F.col("_serial") + F.col("_shift"))
        .drop(*split_keys, "_serial", "_shift")
    )


def with_line_ids(text_df: DataFrame, prefixed: bool = False) -> DataFrame:
    """Convert the ``value`` column of a text scan into ``line_id`` and ``line``.

    By default, lines are numbered by file position. With ``prefixed``, the ID is parsed from a
    leading number and tab (as written by ``cat -n``), so the files may be split in any order.
    Lines without this prefix are dropped.
    """
    if not prefixed:
        return with_file_position(text_df, "line_id").withColumnRenamed("value", "line")
    tab_position = F.instr("value", "\t")
    return (
        text_df.withColumn(
            "line_id", F.left("value", tab_position - 1).try_cast("long")
        )
        .withColumn("line", F.substr("value", tab_position + 1))
        .filter(F.col("line_id").isNotNull())
        .drop("value")
    )

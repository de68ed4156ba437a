"""Parsers for ``ifstat``, ``iostat`` and ``top`` logs. Malformed lines are skipped.

The input has one row per line: ``line_id`` in file order, ``run_id``, ``dataset``, ``variant``,
``tool`` and ``line``. Context from earlier lines is propagated with a running maximum or count, so
even a single very long log can be parsed in parallel.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.functions.text import or_empty
from flowtally.operators.ordered import (
    add_row_numbers,
    build_range_block_id,
    add_running_aggregates,
)
from flowtally.plans.scratch import materialize
from flowtally.sources.files import create_empty_df, with_line_ids
from flowtally.sources.filesystem import list_subfolders
from flowtally.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

PARTITION_COLUMNS = ("dataset", "variant", "run_id", "tool")

# Device name prefixes to include, and the iostat column header for each disk metric.
DISK_PREFIXES = ("sd", "vd", "nvme")
DISK_HEADERS = {"read_kb_s": "rkB/s", "write_kb_s": "wkB/s", "util_pct": "%util"}

_NUMBER_PATTERN = r"[0-9]+(?:\.[0-9]+)?"
_NETWORK_SAMPLE_PATTERN = (
    rf"\A\s*+[^\s:]*:[^\s:]*:[^\s:]*\s+{_NUMBER_PATTERN}\s+{_NUMBER_PATTERN}\s*\z"
)


def read_logs(
    spark: SparkSession, folder: str, has_line_numbers: bool = False
) -> DataFrame:
    """Read the lines of all files under ``dataset=<d>/variant=<v>/run_id=<n>/tool=<t>/``.

    Set ``has_line_numbers`` if every line starts with its line number and a tab.
    """
    if not any(name.startswith("dataset=") for name in list_subfolders(spark, folder)):
        log.warning("there are no logs under %s", folder)
        return create_empty_df(spark, SCHEMAS["monitor_lines"])
    schema = "value string, dataset string, variant string, run_id bigint, tool string"
    lines = with_line_ids(spark.read.schema(schema).text(folder), has_line_numbers)
    return lines.withColumns({name: or_empty(name) for name in ("dataset", "variant")})


def _tokenize_line() -> Column:
    return F.regexp_extract_all("line", F.lit(r"\S+"), 0)


def _filter_by_tool(lines: DataFrame, tool: str) -> DataFrame:
    return lines.filter(F.col("tool") == tool)


def parse_network_readings(lines: DataFrame) -> DataFrame:
    """Parse ifstat lines with a time and two rates into ``clock``, ``kb_in`` and ``kb_out``."""
    clock, inbound, outbound = (F.get("tokens", index) for index in range(3))
    rates = {"kb_in": inbound.try_cast("double"), "kb_out": outbound.try_cast("double")}
    return (
        _filter_by_tool(lines, "ifstat")
        .filter(F.col("line").rlike(_NETWORK_SAMPLE_PATTERN))
        .withColumn("tokens", _tokenize_line())
        .withColumns({"clock": clock, **rates})
        .drop("line", "tokens")
    )


def parse_disk_readings(lines: DataFrame) -> DataFrame:
    """Parse iostat disk lines into ``device``, ``read_kb_s``, ``write_kb_s`` and ``util_pct``.

    Column order varies between iostat versions, so each line is parsed using the nearest preceding
    header. Lines whose field count differs from that header are dropped.
    """
    iostat_lines = _filter_by_tool(lines, "iostat")
    is_header = F.col("line").startswith("Device")
    is_disk = F.col("line").rlike(rf"\A\s*(?:{'|'.join(DISK_PREFIXES)})")
    positions = [
        F.array_position("tokens", h).cast("int").alias(n)
        for n, h in DISK_HEADERS.items()
    ]
    header = F.struct("line_id", F.size("tokens").alias("width"), *positions)
    candidate_lines = (
        iostat_lines.filter(is_header | is_disk)
        .withColumn("tokens", F.when(is_header, _tokenize_line()))
        .withColumn("header", F.when(is_header, header))
        .withColumn("line", F.when(~is_header, F.col("line")))
    )

    def parse_metric(name: str) -> Column:
        token = F.get("tokens", F.col("layout")[name] - 1)
        return F.when(
            token.rlike(rf"\A{_NUMBER_PATTERN}\z"), token.try_cast("double")
        ).alias(name)

    sample = F.struct(
        F.col("tokens")[0].alias("device"), *map(parse_metric, DISK_HEADERS)
    )
    matches_header = F.size("tokens") == F.col("layout.width")
    block_id = build_range_block_id(iostat_lines, ["line_id"])
    last_header = {"layout": F.col("header")}
    return (
        add_running_aggregates(
            candidate_lines,
            ["line_id"],
            ["run_id"],
            maxima=last_header,
            blocks=block_id,
        )
        .filter(F.col("line").isNotNull())
        .withColumn("tokens", _tokenize_line())
        .select(
            "line_id",
            *PARTITION_COLUMNS,
            F.inline(F.array(F.when(matches_header, sample))),
        )
        .dropna(subset=list(DISK_HEADERS))
    )


def _extract_labelled_value(marker: str, label: str) -> Column:
    """Extract the first decimal followed by ``label`` from lines that contain ``marker``."""
    number = F.regexp_extract("line", rf"(?<![0-9])([0-9]++\.[0-9]++) *+{label}", 1)
    return F.when(F.col("line").contains(marker), number.try_cast("double"))


def parse_top_readings(lines: DataFrame) -> DataFrame:
    """Parse ``top`` summary lines into ``cpu_user``, ``cpu_percent`` and ``memory_mb``."""
    line = F.col("line")
    return (
        _filter_by_tool(lines, "top")
        .filter(
            line.startswith("top -")
            | line.contains("%Cpu(s)")
            | line.contains("MiB Mem")
        )
        .withColumn("cpu_user", _extract_labelled_value("%Cpu(s)", "us"))
        .withColumn("cpu_percent", 100 - _extract_labelled_value("%Cpu(s)", "id"))
        .withColumn("memory_mb", _extract_labelled_value("MiB Mem", "used"))
    )


def _build_series(readings: DataFrame, *value_cols: str) -> DataFrame:
    key_cols = ("line_id", "run_id", "dataset")
    samples = materialize(readings.select(*key_cols, *value_cols))
    series = add_row_numbers(samples, "sample_no", ["line_id"], by=["run_id"])
    return series.select(*key_cols, "sample_no", *value_cols)


def build_network_series(lines: DataFrame) -> DataFrame:
    """Return each run's network samples, numbered in file order as the clock wraps at midnight."""
    return _build_series(parse_network_readings(lines), "clock", "kb_in", "kb_out")


def build_disk_series(lines: DataFrame) -> DataFrame:
    """Return each run's disk samples, numbered in file order across all devices."""
    return _build_series(parse_disk_readings(lines), "device", *DISK_HEADERS)


def build_top_series(lines: DataFrame) -> DataFrame:
    """Return one CPU and memory sample per ``top`` snapshot.

    Snapshots missing either metric are dropped, leaving a gap in ``sample_no``.
    """
    is_snapshot_start = F.col("line").startswith("top -")
    has_cpu = F.col("cpu_user").isNotNull() & F.col("cpu_percent").isNotNull()
    readings = parse_top_readings(lines).withColumns(
        {
            "starts": is_snapshot_start.cast("int"),
            "clock": F.when(is_snapshot_start, F.get(_tokenize_line(), 2)),
        }
    )

    def get_first_value(column: str, condition: Column) -> Column:
        return F.min_by(column, F.when(condition, F.col("line_id")))

    block_id = build_range_block_id(_filter_by_tool(lines, "top"), ["line_id"])
    return (
        add_running_aggregates(
            readings,
            ["line_id"],
            ["run_id"],
            sums={"sample_no": F.col("starts")},
            blocks=block_id,
        )
        .filter(F.col("sample_no") > 0)
        .groupBy("run_id", "sample_no")
        .agg(
            F.max("clock").alias("clock"),
            get_first_value("cpu_user", has_cpu).alias("cpu_user_percent"),
            get_first_value("cpu_percent", has_cpu).alias("cpu_usage_percent"),
            get_first_value("memory_mb", F.col("memory_mb").isNotNull()).alias(
                "memory_used_mb"
            ),
        )
        .dropna(subset=["cpu_user_percent", "memory_used_mb"])
    )

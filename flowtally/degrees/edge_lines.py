"""Typed and token parsers for the lines of an edge-list file.

The typed parser splits on the file's delimiter and requires the first two fields to be 64-bit
integers. The token parser requires exactly two whitespace-separated tokens, kept as strings.
Their results differ on lines with a third field or leading whitespace, and on IDs such as ``007``.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flowtally.degrees.counts import filter_complete_edges, in_degrees
from flowtally.functions.text import tokens
from flowtally.operators.skew import SkewJoin
from flowtally.plans.scratch import materialize

# Supported delimiters in priority order. A file uses the first that parses any line as an edge.
DELIMITERS = {"tab": "\t", "space": " ", "comma": ","}

_BYTES_PER_MB = 1024 * 1024


def _parse_edge(name: str) -> Column:
    line, delimiter = F.col("line"), DELIMITERS[name]
    edge_pattern = rf"\A[+-]?[0-9]++{delimiter}[+-]?[0-9]++(?:{delimiter}|\z)"
    first_two_fields = F.substring_index(line, delimiter, 2)
    edge = F.struct(
        F.substring_index(line, delimiter, 1).try_cast("long").alias("source"),
        F.substring_index(first_two_fields, delimiter, -1)
        .try_cast("long")
        .alias("target"),
        F.lit(list(DELIMITERS).index(name)).alias("choice"),
    )
    return F.when(line.contains(delimiter) & line.rlike(edge_pattern), edge)


def _with_edge_columns(lines: DataFrame, delimiters: Iterable[str]) -> DataFrame:
    # Use a generator to block predicate pushdown, which would parse each line again.
    return lines.select(
        "*", F.inline(F.array(F.coalesce(*map(_parse_edge, delimiters))))
    )


def parse_candidate_edges(
    lines: DataFrame, delimiters: Iterable[str] = tuple(DELIMITERS)
) -> DataFrame:
    """Parse lines that match any candidate delimiter into ``source``, ``target`` and ``choice``.

    Only the character after the first number can be a line's delimiter, so all candidates are
    tried in one pass. ``choice`` is the index of the matching delimiter in :data:`DELIMITERS`.
    """
    return filter_complete_edges(_with_edge_columns(lines, delimiters).drop("line"))


def parse_edges_with_delimiter(lines: DataFrame, delimiter_name: str) -> DataFrame:
    """Parse edges using a known delimiter, given by its name in :data:`DELIMITERS`."""
    return parse_candidate_edges(lines, [delimiter_name]).drop("choice")


def detect_delimiters(lines: DataFrame) -> DataFrame:
    """Return each dataset's size and, if detected, its ``delimiter`` name and index (``choice``)."""
    is_edge = F.col("source").isNotNull() & F.col("target").isNotNull()
    return (
        _with_edge_columns(lines, DELIMITERS)
        .groupBy("dataset")
        .agg(
            F.min(F.when(is_edge, F.col("choice"))).alias("choice"),
            F.count("*").alias("total_lines"),
            _size_bytes().alias("size_bytes"),
        )
        .withColumn("delimiter", F.get(F.lit(list(DELIMITERS)), F.col("choice")))
    )


def _size_bytes() -> Column:
    return F.sum(F.octet_length("line") + 1)


def parse_typed_edges(lines: DataFrame, delimiters_df: DataFrame) -> DataFrame:
    """Parse each dataset's edges using the delimiter found by :func:`detect_delimiters`."""
    delimiter_lookup_df = delimiters_df.select(
        "dataset", F.col("choice").alias("chosen")
    )
    return (
        SkewJoin(lines, ["dataset"])
        .join(parse_candidate_edges(lines), delimiter_lookup_df)
        .filter(F.col("choice") == F.col("chosen"))
        .drop("choice", "chosen")
    )


def typed_distribution(lines: DataFrame) -> DataFrame:
    """Compute the in-degree distribution of the typed edges in a single pass over the lines.

    Aggregates for every candidate delimiter, then filters the small result to the detected one.
    """
    min_delimiter_index = F.min("choice").over(Window.partitionBy("dataset"))
    return (
        parse_candidate_edges(lines)
        .groupBy("dataset", "choice", "target")
        .agg(F.count("*").alias("in_degree"))
        .groupBy("dataset", "choice", "in_degree")
        .agg(F.count("*").alias("node_count"))
        .withColumn("chosen", min_delimiter_index)
        .filter(F.col("choice") == F.col("chosen"))
        .drop("choice", "chosen")
    )


def parse_token_edges(lines: DataFrame) -> DataFrame:
    """Return ``dataset, source, target`` as strings for every line with exactly two tokens."""
    words = F.col("words")
    return (
        lines.select(
            "dataset", F.explode(F.array(tokens(F.col("line")))).alias("words")
        )
        .filter(F.size(words) == 2)
        .select("dataset", words[0].alias("source"), words[1].alias("target"))
    )


def token_degrees(lines: DataFrame) -> DataFrame:
    """Compute ``dataset, node, in_degree`` using the token parser."""
    return in_degrees(parse_token_edges(lines)).withColumnRenamed("node_id", "node")


def disagreements(lines: DataFrame) -> DataFrame:
    """Return the nodes whose in-degree differs between the typed and token parsers."""
    typed_edges_df = parse_typed_edges(
        lines.select("dataset", "line"), materialize(detect_delimiters(lines))
    )
    node = F.col("target").cast("string").alias("node")
    combined_df = typed_edges_df.select(
        "dataset", node, F.lit(True).alias("typed")
    ).unionByName(
        parse_token_edges(lines).select("dataset", node, F.lit(False).alias("typed"))
    )
    return (
        combined_df.groupBy("dataset", "node")
        .agg(
            F.count_if(F.col("typed")).alias("typed_in_degree"),
            F.count_if(~F.col("typed")).alias("token_in_degree"),
        )
        .filter(F.col("typed_in_degree") != F.col("token_in_degree"))
    )


def file_profile(lines: DataFrame) -> DataFrame:
    """Return each dataset's line count, edge count (non-comment, non-blank lines) and size."""
    line, size_bytes = F.col("line"), _size_bytes()
    return lines.groupBy("dataset").agg(
        F.count("*").alias("total_lines"),
        F.count_if(~line.startswith("#") & line.rlike(r"\P{IsWhite_Space}")).alias(
            "edges"
        ),
        size_bytes.alias("size_bytes"),
        (size_bytes / _BYTES_PER_MB).alias("size_mb"),
    )

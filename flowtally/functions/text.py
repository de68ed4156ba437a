"""Helpers for string columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def non_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return F.when(text != "", text)


def or_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def remove_quotes(text: Column) -> Column:
    """Remove all double quotes."""
    return F.replace(text, F.lit('"'))


def preview(text: Column, max_length: int) -> Column:
    """Truncate text to ``max_length`` characters for display, appending ``...`` if truncated."""
    truncated = F.concat(F.substring(text, 1, max_length), F.lit("..."))
    return F.when(F.length(text) > max_length, truncated).otherwise(or_empty(text))


def tokens(text: Column) -> Column:
    """Split text into tokens on Unicode whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\P{IsWhite_Space}+"), 0)


def column_named(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return F.col("`" + name.replace("`", "``") + "`")

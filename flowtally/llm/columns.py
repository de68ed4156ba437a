"""Column expressions shared by the corpus operators."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowtally.functions.text import column_named, or_empty


def words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null input returns an empty array."""
    return F.regexp_extract_all(or_empty(text), F.lit(r"\S+"), 0)


def document_key() -> Column:
    """Build a document join key that tolerates null or duplicate ``doc_id`` values."""
    # Keep the field nullable to match stored keys; otherwise a join would add a cast and a shuffle.
    text_hash = F.when(F.isnotnull("text"), F.xxhash64("text"))
    return F.struct("doc_id", text_hash.alias("text_hash"))


def packed(column_names: Iterable[str]) -> Column:
    """Pack the caller's columns into a struct to avoid name collisions with internal columns."""
    return F.struct(*map(column_named, column_names))

"""Bloom-filtered joins of wide rows to a narrow table that avoid shuffling unmatched rows.

A bounded-size Bloom filter is built from the table's join keys. Only rows that pass it are shuffled
for the exact join, so the filter affects shuffle volume but never the result.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.numbers import or_zero
from flowtally.plans.scratch import materialize
from flowtally.plans.sizing import fits_broadcast

_FILTER_WORDS = 1 << 19
_BITS_PER_KEY = 3


def split_by_possible_match(
    df: DataFrame, table: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows that may match ``table`` and rows that cannot."""
    key_hash = F.col("_digest")
    one = F.lit(1).cast("long")
    word_index = key_hash.bitwiseAND(_FILTER_WORDS - 1)
    bit_positions = (
        F.hash(key_hash, F.lit(i)).bitwiseAND(63) for i in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, pos) for pos in bit_positions),
    )

    key_hashes = table.select(F.xxhash64(on).alias("_digest"))
    bloom_filter = materialize(
        key_hashes.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    probed = df.withColumn("_digest", F.xxhash64(on)).join(
        F.broadcast(bloom_filter), word_index == F.col("_word"), "left"
    )
    might_match = or_zero("_bits").bitwiseAND(mask) == mask
    temp_columns = ("_digest", "_word", "_bits")
    return probed.filter(might_match).drop(*temp_columns), probed.filter(
        ~might_match
    ).drop(*temp_columns)


def prefiltered_left_join(df: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Left join ``df`` to ``table``. Both inputs may be scanned twice."""
    # Both the broadcast and the shuffle hash join avoid sorting the wide rows.
    if fits_broadcast(table):
        return df.join(F.broadcast(table), on, "left")
    candidates, unmatched = split_by_possible_match(df, table, on)
    joined = candidates.join(table.hint("shuffle_hash"), on, "left")
    return joined.unionByName(unmatched, allowMissingColumns=True)


def prefiltered_anti_join(df: DataFrame, table: DataFrame, on: str) -> DataFrame:
    """Return the rows of ``df`` that have no match in ``table``."""
    # Use a left join: Spark would push an anti join below the Bloom filter and shuffle every row.
    keys = materialize(table.select(on, F.lit(True).alias("_matched")).distinct())
    return (
        prefiltered_left_join(df, keys, on)
        .filter(F.isnull("_matched"))
        .drop("_matched")
    )

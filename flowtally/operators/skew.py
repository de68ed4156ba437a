"""Skew-tolerant joins of a large DataFrame to a table with few rows per join key."""

import math
from collections import Counter
from collections.abc import Sequence
from contextlib import AbstractContextManager
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.literals import collection_literal
from flowtally.plans.sizing import (
    fits_broadcast,
    get_parallelism,
    collect_planning_sample,
)

_SALT_COLUMN = "_salt"
_SAMPLES_PER_SHARE = 32
_SHARES_PER_TASK = 4
_MAX_SHARES = 16_384


class SkewJoin:
    """Salted join on the ``on`` columns, for rows with the key distribution of ``reference_df``.

    A hot key, one with more than a fair share of the rows, gets one salt per share; other keys are
    not split. ``reference_df`` is sampled once, on first use. ``count`` is its row count, if
    already known.
    """

    def __init__(
        self, reference_df: DataFrame, on: Sequence[str], count: int | None = None
    ):
        self._profile = reference_df
        self._count = count
        self._on = list(on)
        self.salted_key = [*on, _SALT_COLUMN]

    @cached_property
    def _hot_keys(self) -> dict[int, int]:
        """Mapping from each hot key's hash to its number of salts."""
        num_shares = min(
            _SHARES_PER_TASK * get_parallelism(self._profile.sparkSession), _MAX_SHARES
        )
        key_hashes = self._profile.select(F.xxhash64(*self._on))
        row_count = key_hashes.count() if self._count is None else self._count
        sample = collect_planning_sample(
            key_hashes, row_count, num_shares * _SAMPLES_PER_SHARE
        )
        return {
            row[0]: math.ceil(frequency / _SAMPLES_PER_SHARE)
            for row, frequency in Counter(sample).items()
            if frequency > _SAMPLES_PER_SHARE
        }

    def is_hot(self) -> Column:
        """Return a boolean column that is true for rows with a hot key."""
        return F.xxhash64(*self._on).isin(list(self._hot_keys))

    @cached_property
    def _salts_of_key(self) -> Column:
        salt_counts = collection_literal(self._hot_keys, "map<string, int>")
        return F.when(
            self.is_hot(), salt_counts[F.xxhash64(*self._on).cast("string")]
        ).otherwise(1)

    def salted(self, rows: DataFrame) -> DataFrame:
        """Assign each row on the large side one of its key's salts."""
        # The partition id spreads duplicate rows across salts. Unlike a random number it does not
        # depend on row order, so a retried task assigns each row the same salt as before.
        row_hash = F.hash("*", F.spark_partition_id())
        return rows.withColumn(_SALT_COLUMN, F.pmod(row_hash, self._salts_of_key))

    def replicated(self, table: DataFrame) -> DataFrame:
        """Replicate each row on the lookup side once per salt of its key."""
        return table.withColumn(
            _SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._salts_of_key - 1))
        )

    def join(self, rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
        """Apply an inner, left, semi or anti join: broadcast if ``table`` is small, else salted."""
        if fits_broadcast(table):
            return rows.join(F.broadcast(table), self._on, how)
        return (
            self.salted(rows)
            .join(self.replicated(table), self.salted_key, how)
            .drop(_SALT_COLUMN)
        )


class RepeatedJoin(AbstractContextManager):
    """Inner joins of one DataFrame to a series of tables, for iterative algorithms.

    The first time a table is too large to broadcast, ``rows`` is salted, repartitioned, sorted and
    cached. Later joins reuse that cache until the ``with`` block exits.
    """

    def __init__(self, rows: DataFrame, on: Sequence[str]):
        self._rows = rows
        self._on = list(on)
        self._skew = SkewJoin(rows, on)
        self._placed: DataFrame | None = None
        self._placing = Lock()

    def join(self, table: DataFrame) -> DataFrame:
        """Inner join the rows to ``table``."""
        if fits_broadcast(table):
            return self._rows.join(F.broadcast(table), self._on)
        join_keys = self._skew.salted_key
        with self._placing:
            if self._placed is None:
                num_partitions = get_parallelism(table.sparkSession)
                repartitioned = self._skew.salted(self._rows).repartition(
                    num_partitions, *join_keys
                )
                self._placed = repartitioned.sortWithinPartitions(*join_keys).persist()
        return self._placed.join(self._skew.replicated(table), join_keys).drop(
            _SALT_COLUMN
        )

    def __exit__(self, *exc_info) -> None:
        if self._placed is not None:
            self._placed.unpersist()


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to ``table`` with a one-off :class:`SkewJoin`."""
    return SkewJoin(rows, on).join(rows, table, how)

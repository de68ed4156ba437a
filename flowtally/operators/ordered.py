"""Running sums, maxima and row numbers over groups of any size.

An ordered window shuffles a whole group to one task. To avoid that, rows are range-partitioned
into blocks of roughly equal size. The window runs within each block, and the result is combined
with an offset for the preceding blocks, taken from a summary with one row per group and block.
"""

import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from flowtally.functions.literals import collection_literal
from flowtally.functions.numbers import or_zero
from flowtally.plans.sizing import get_parallelism, collect_planning_sample

_ROWS_PER_BLOCK = 2_000_000
_ROWS_PER_TASK = 100_000
_BLOCKS_PER_TASK = 4
_MAX_BLOCKS = 32_768
_SAMPLES_PER_BLOCK = 16


def window_through_current_row(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def window_before_current_row(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows preceding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def build_range_block_id(df: DataFrame, order_by: Sequence[str]) -> Column:
    """Build a zero-based block id for roughly equal-sized, ascending ranges of ``order_by``.

    The sort columns must hold non-null numbers or strings. Block boundaries are sampled once and
    embedded in the plan as literals, so block assignment is deterministic across task retries.
    """
    sort_keys = df.select(*order_by)
    return _build_balanced_block_id(sort_keys, sort_keys.count(), _ROWS_PER_BLOCK)


def _build_balanced_block_id(
    sort_keys: DataFrame, row_count: int, rows_per_block: int
) -> Column:
    """Build ids as in :func:`build_range_block_id`, for blocks of up to about ``rows_per_block``."""
    order_by = sort_keys.columns
    num_blocks = max(
        _BLOCKS_PER_TASK * get_parallelism(sort_keys.sparkSession),
        row_count // rows_per_block,
    )
    sample = sorted(
        collect_planning_sample(
            sort_keys, row_count, min(num_blocks, _MAX_BLOCKS) * _SAMPLES_PER_BLOCK
        )
    )
    split_points = [
        row.asDict() for row in sample[_SAMPLES_PER_BLOCK::_SAMPLES_PER_BLOCK]
    ]

    bounds, key = collection_literal(
        split_points, ArrayType(sort_keys.schema)
    ), F.struct(*order_by)
    if len(order_by) == 1:
        bounds, key = bounds[order_by[0]], F.col(order_by[0])

    def advance_search(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(bounds, index + stride - 1) <= key, index + stride
        ).otherwise(index)

    strides = [
        2**power for power in reversed(range(max(len(split_points).bit_length(), 1)))
    ]
    # The binary search never returns null. Marking it non-nullable with coalesce keeps joins from
    # evaluating it again in an inferred null filter.
    return F.coalesce(F.aggregate(F.lit(strides), F.lit(0), advance_search), F.lit(0))


def join_block_offsets(
    df: DataFrame, offsets: DataFrame, block_key: Sequence[str]
) -> DataFrame:
    """Join per-block offsets to rows that a window has already partitioned by ``block_key``.

    A sort-merge join reuses that partitioning and ordering. Without the hint, Spark may broadcast
    ``df`` instead, which would put each whole group back in a single task.
    """
    return df.join(offsets.hint("merge"), list(block_key))


def add_running_aggregates(
    df: DataFrame,
    order_by: Sequence[str],
    by: Sequence[str],
    *,
    sums: Mapping[str, Column] | None = None,
    maxima: Mapping[str, Column] | None = None,
    blocks: Column | None = None,
) -> DataFrame:
    """Add running sums and maxima within each ``by`` group, including the current row.

    Nulls are ignored: with no non-null values, the sum is 0 and the maximum is null. The ``by`` and
    ``order_by`` columns must not be null. ``df`` is read more than once, so materialize it if it
    is expensive to compute. ``blocks`` may come from :func:`build_range_block_id` on a cheaper
    DataFrame with the same ordering.
    """
    sums, maxima = sums or {}, maxima or {}
    aggs = {name: (F.sum, value) for name, value in sums.items()}
    aggs |= {name: (F.max, value) for name, value in maxima.items()}
    offset_cols = {name: f"_carried_{name}" for name in aggs}
    block_key = [*by, "_block"]
    bucketed = df.withColumn(
        "_block", build_range_block_id(df, order_by) if blocks is None else blocks
    )

    offset_window = window_before_current_row(Window.partitionBy(*by).orderBy("_block"))
    offsets = (
        bucketed.groupBy(*block_key)
        .agg(
            *[
                agg_fn(value).alias(offset_cols[name])
                for name, (agg_fn, value) in aggs.items()
            ]
        )
        .withColumns(
            {
                offset_cols[n]: aggs[n][0](offset_cols[n]).over(offset_window)
                for n in aggs
            }
        )
    )

    block_window = window_through_current_row(
        Window.partitionBy(*block_key).orderBy(*order_by)
    )
    partial_aggs = bucketed.withColumns(
        {n: agg_fn(v).over(block_window) for n, (agg_fn, v) in aggs.items()}
    )
    return join_block_offsets(partial_aggs, offsets, block_key).select(
        *df.columns,
        *[(or_zero(name) + or_zero(offset_cols[name])).alias(name) for name in sums],
        *[F.greatest(name, offset_cols[name]).alias(name) for name in maxima],
    )


def add_running_totals(
    df: DataFrame, order_by: Sequence[str], sums: Mapping[str, Column]
) -> DataFrame:
    """Add running ``sums`` as in :func:`add_running_aggregates`, treating all rows as one group.

    The summary has only one row per block, at most 32,768, so the offsets are embedded in the plan
    as literals and need no join. The partition count scales with the row count, so the amount each
    task sorts, here or in the caller's next step, does not grow with the input.
    """
    sort_keys = df.select(*order_by)
    row_count = sort_keys.count()
    block_id = _build_balanced_block_id(
        sort_keys, row_count, _ROWS_PER_TASK // _BLOCKS_PER_TASK
    )
    bucketed = df.withColumn("_block", block_id)
    summary = bucketed.groupBy("_block").agg(
        *[or_zero(F.sum(v)).alias(n) for n, v in sums.items()]
    )
    block_totals = {row["_block"]: row for row in summary.collect()}
    if row_count > _ROWS_PER_TASK:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        num_partitions = min(
            max(math.ceil(row_count / _ROWS_PER_TASK), parallelism), _MAX_BLOCKS
        )
        bucketed = bucketed.repartitionById(num_partitions, "_block")
    block_window = window_through_current_row(
        Window.partitionBy("_block").orderBy(*order_by)
    )

    def build_running_total(name: str) -> Column:
        subtotals = [
            block_totals[b][name] if b in block_totals else 0
            for b in range(max(block_totals, default=0))
        ]
        offsets = collection_literal(
            [0, *accumulate(subtotals)], ArrayType(summary.schema[name].dataType)
        )
        return F.get(offsets, F.col("_block")) + or_zero(
            F.sum(sums[name]).over(block_window)
        )

    return bucketed.withColumns(
        {name: build_running_total(name) for name in sums}
    ).drop("_block")


def add_row_numbers(
    df: DataFrame, name: str, order_by: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Add a one-based row number column ``name``, either globally or within each ``by`` group."""
    increments = {name: F.lit(1)}
    return (
        add_running_aggregates(df, order_by, by, sums=increments)
        if by
        else add_running_totals(df, order_by, increments)
    )

"""Tumbling event-time windows that are emitted once, when they close."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The watermark starts at the Unix epoch, so Spark would drop earlier events (e.g. from a reset
# clock) even in the first batch. Event time is shifted forward by this offset during aggregation,
# which also shifts the watermark shown in query progress reports.
_EVENT_TIME_OFFSET = timedelta(days=2000 * 365)


def _format_interval(duration: timedelta) -> str:
    return f"{duration // timedelta(milliseconds=1)} milliseconds"


def _shift_timestamp(timestamp: Column, offset: timedelta) -> Column:
    return F.timestamp_micros(
        F.unix_micros(timestamp) + offset // timedelta(microseconds=1)
    )


def tumbling(
    events: DataFrame,
    window_duration: timedelta,
    aggregates: Sequence[Column],
    by: Sequence[str] = (),
    delay: timedelta = timedelta(0),
) -> DataFrame:
    """Aggregate ``events`` into epoch-aligned tumbling windows on ``event_time``.

    The result has ``window_start``, ``window_end``, the ``by`` columns and the aggregates. When
    streaming, a window closes once the maximum event time is ``delay`` past its end: it is emitted,
    its state is evicted, and late events are dropped. For batch input, all windows are returned.

    Spark pushes filters below the watermark, so filtered-out events would not advance it. Exclude
    events that should only advance the watermark inside the aggregate expressions instead.
    """
    offset = window_duration * (_EVENT_TIME_OFFSET // window_duration)
    windows = (
        events.withColumn("event_time", _shift_timestamp(F.col("event_time"), offset))
        .withWatermark("event_time", _format_interval(delay))
        .groupBy(F.window("event_time", _format_interval(window_duration)), *by)
        .agg(*aggregates)
    )
    return windows.select(
        _shift_timestamp(F.col("window.start"), -offset).alias("window_start"),
        _shift_timestamp(F.col("window.end"), -offset).alias("window_end"),
        *windows.columns[1:],
    )

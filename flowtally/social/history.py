"""Per-message counter history and late-data audit, rebuilt from the broker's saved log."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.operators.ordered import add_row_numbers, add_running_aggregates
from flowtally.plans.scratch import materialize
from flowtally.social import rules
from flowtally.social.messages import extract_event_times, parse_comments, parse_posts


def _to_milliseconds(duration: timedelta) -> int:
    return duration // timedelta(milliseconds=1)


def build_counter_history(messages: DataFrame) -> DataFrame:
    """Return each counter's ``running_total`` after every message that incremented it."""
    posts = parse_posts(messages.filter(F.col("topic") == rules.POSTS))
    comments = parse_comments(messages.filter(F.col("topic") == rules.COMMENTS))

    def explode_counters(parsed: DataFrame, *counters: Column) -> DataFrame:
        return parsed.select(
            F.explode(F.array(*counters)).alias("counter"), "message_no"
        ).dropna()

    is_hit = F.col("hit")
    increments = explode_counters(posts, F.when(is_hit, "matching_posts")).unionByName(
        explode_counters(
            comments, F.lit("total_comments"), F.when(is_hit, "liked_comments")
        )
    )
    return add_row_numbers(
        materialize(increments), "running_total", ["message_no"], by=["counter"]
    )


def audit_late_messages(messages: DataFrame) -> DataFrame:
    """Count on-time and late messages per topic and window.

    A message is late if it arrives after its window has closed. Late messages are included in the
    running totals but not in the window counts, which explains the difference between the two.
    """
    event_times = materialize(
        extract_event_times(messages).select("topic", "message_no", "epoch_ms")
    )
    window_ms = F.when(
        F.col("topic") == rules.POSTS, _to_milliseconds(rules.POST_WINDOW)
    ).otherwise(_to_milliseconds(rules.COMMENT_WINDOW))
    start_ms = F.col("epoch_ms") - F.pmod("epoch_ms", window_ms)
    is_late = F.col("latest_ms") >= start_ms + window_ms + _to_milliseconds(
        rules.WATERMARK_DELAY
    )
    return (
        add_running_aggregates(
            event_times,
            ["message_no"],
            by=["topic"],
            maxima={"latest_ms": F.col("epoch_ms")},
        )
        .groupBy(
            "topic",
            F.timestamp_millis(start_ms).alias("window_start"),
            F.timestamp_millis(start_ms + window_ms).alias("window_end"),
        )
        .agg(F.count_if(~is_late).alias("on_time"), F.count_if(is_late).alias("late"))
    )

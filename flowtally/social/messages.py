"""Parse post and comment messages. Every message produces a row, even if it is malformed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.json_values import (
    as_double,
    as_string,
    field,
    is_unset,
    with_json_body,
)
from flowtally.functions.text import preview
from flowtally.functions.times import parse_instant
from flowtally.social import rules


def _resolve_event_time() -> Column:
    """Parse ``date`` as the event time, falling back to the broker time if missing or invalid."""
    return F.coalesce(parse_instant(F.col("date")), "broker_time").alias("event_time")


def parse_posts(
    messages: DataFrame, tracked_tags: Sequence[str] = rules.TRACKED_HASHTAGS
) -> DataFrame:
    """Parse posts into ``message_no, event_time, tags, hit, notice``.

    ``hit`` is true for posts with a tracked hashtag.
    """
    # The cast handles both a JSON array and a string containing a serialized array.
    all_tags = field("hashtags").try_cast("string")
    has_tracked_tag = F.size("tags") > 0
    notice = F.concat_ws(
        " | ",
        F.coalesce(as_string(field("user_posted")), F.lit("unknown")),
        rules.date_text(F.col("date")),
        all_tags,
        preview(as_string(field("description")), rules.POST_PREVIEW_LENGTH),
    )
    return (
        with_json_body(
            messages, ["hashtags", "date_posted", "user_posted", "description"]
        )
        .withColumn("date", as_string(field("date_posted")))
        .withColumn("tags", rules.extract_tracked_tags(all_tags, tracked_tags))
        .select(
            "message_no",
            _resolve_event_time(),
            "tags",
            has_tracked_tag.alias("hit"),
            F.when(has_tracked_tag, notice).alias("notice"),
        )
    )


def parse_comments(
    messages: DataFrame, preview_length: int = rules.COMMENT_PREVIEW_LENGTH
) -> DataFrame:
    """Parse comments into ``message_no, event_time, engagement, hit, notice``.

    ``hit`` is true for comments with likes. ``engagement`` is ``error`` if the message is not a
    JSON object or a count is set to a non-numeric value.
    """
    is_malformed = F.col("body").isNull()
    likes = field("num_likes")
    replies = field("num_replies")
    has_invalid_count = (~is_unset(likes) & F.col("likes").isNull()) | (
        ~is_unset(replies) & F.col("replies").isNull()
    )
    engagement = rules.engagement(F.col("likes"), F.col("replies"))
    user = as_string(field("user_name"))
    text = as_string(field("comment_text"))
    summary = rules.format_comment_line(
        user, F.col("date"), likes, replies, text, preview_length
    )
    raw_preview = preview(F.col("message_value"), preview_length)
    error_notice = F.concat(F.lit("ERROR: no JSON object: "), raw_preview)
    fields = ["date_created", "num_likes", "num_replies", "user_name", "comment_text"]
    return (
        with_json_body(messages, fields)
        .withColumn("date", as_string(field("date_created")))
        .withColumns({"likes": as_double(likes), "replies": as_double(replies)})
        .select(
            "message_no",
            _resolve_event_time(),
            F.when(is_malformed | has_invalid_count, "error")
            .otherwise(engagement)
            .alias("engagement"),
            (F.col("likes") > 0).eqNullSafe(True).alias("hit"),
            F.when(is_malformed, error_notice).otherwise(summary).alias("notice"),
        )
    )


def extract_event_times(messages: DataFrame) -> DataFrame:
    """Return the event time of each post and comment at millisecond precision.

    ``from_broker`` flags messages that fell back to the broker timestamp.
    """
    is_post = F.col("topic") == rules.POSTS
    date = F.when(is_post, field("date_posted")).otherwise(field("date_created"))
    return (
        with_json_body(
            messages.filter(F.col("topic").isin(rules.POSTS, rules.COMMENTS)),
            ["date_posted", "date_created"],
        )
        .withColumn("date", as_string(date))
        .withColumn("stated", parse_instant(F.col("date")))
        .withColumn("epoch_ms", F.unix_millis(F.coalesce("stated", "broker_time")))
        .select(
            "message_no",
            "topic",
            F.timestamp_millis("epoch_ms").alias("event_time"),
            "epoch_ms",
            F.col("stated").isNull().alias("from_broker"),
        )
    )

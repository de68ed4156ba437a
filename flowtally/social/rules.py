"""Matching, classification and formatting rules shared by the streaming and batch jobs."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from flowtally.functions.json_values import string_elements
from flowtally.functions.numbers import or_zero
from flowtally.functions.text import or_empty, preview, remove_quotes

# Source networks for posts and comments, also used as topic names.
POSTS, COMMENTS = "twitter", "facebook"

# Default hashtags to track; jobs can override them.
TRACKED_HASHTAGS = ("ufctampa", "ufc", "espn", "mma")

# Window durations and the watermark delay for out-of-order messages.
POST_WINDOW = timedelta(seconds=5)
THROUGHPUT_WINDOW = timedelta(seconds=10)
ENGAGEMENT_WINDOW = timedelta(seconds=30)
COMMENT_WINDOW = timedelta(minutes=1)
WATERMARK_DELAY = timedelta(seconds=5)

# Maximum number of characters of text previewed in a notice.
POST_PREVIEW_LENGTH = 80
COMMENT_PREVIEW_LENGTH = 100
ENGAGEMENT_PREVIEW_LENGTH = 60

# Minimum sum of likes and replies for each engagement class.
ENGAGEMENT_THRESHOLDS = {
    "high_engagement": 10,
    "medium_engagement": 5,
    "low_engagement": 1,
    "zero_engagement": float("-inf"),
}


def hashtags(json_array: Column) -> Column:
    """Parse a JSON array string into lowercase hashtags, preserving order and duplicates."""
    return F.transform(string_elements(json_array), lambda tag: F.lower(tag))


def extract_tracked_tags(
    json_array: Column, tracked_tags: Sequence[str] = TRACKED_HASHTAGS
) -> Column:
    """Filter :func:`hashtags` to the tracked tags. Spaces and ``#`` are not stripped."""
    return F.filter(
        hashtags(json_array), lambda tag: tag.isin([t.lower() for t in tracked_tags])
    )


def engagement(likes: Column, replies: Column) -> Column:
    """Return a comment's engagement class, treating null counts as 0."""
    reactions = or_zero(likes).cast("double") + or_zero(replies)
    return F.coalesce(
        *[
            F.when(reactions >= threshold, name)
            for name, threshold in ENGAGEMENT_THRESHOLDS.items()
        ]
    )


def date_text(date: Column) -> Column:
    """Format a date string for display by removing quotes and truncating to seconds."""
    return F.substring(remove_quotes(or_empty(date)), 1, 19)


def format_comment_line(
    user: Column,
    date: Column,
    likes: Column,
    replies: Column,
    text: Column,
    length: int,
) -> Column:
    """Format a one-line comment summary, truncating the text to ``length`` characters."""
    counts = [
        F.coalesce(count.try_cast("string"), F.lit("0")) for count in (likes, replies)
    ]
    user_name = F.coalesce(user, F.lit("Unknown"))
    return F.concat_ws(
        " | ", user_name, date_text(date), *counts, preview(text, length)
    )

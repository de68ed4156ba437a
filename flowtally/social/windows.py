"""Event-time window counts over parsed posts and comments, for streaming or batch DataFrames.

Every message advances the watermark, even if it is not counted. Windows with a zero count are
therefore dropped after the aggregation, rather than filtering out messages before it.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.social import rules
from flowtally.streaming.windows import tumbling


def _count(
    events: DataFrame, duration: timedelta, condition: Column, *group_keys: str
) -> DataFrame:
    total = F.count_if(condition).alias("total")
    return tumbling(
        events, duration, [total], group_keys, rules.WATERMARK_DELAY
    ).filter(F.col("total") > 0)


def matching_posts(posts: DataFrame) -> DataFrame:
    """Count posts with a tracked hashtag per 5-second window."""
    return _count(posts, rules.POST_WINDOW, F.col("hit"))


def hashtag_occurrences(posts: DataFrame) -> DataFrame:
    """Count each tracked ``hashtag`` per 5-second window, including duplicates within a post."""
    tags = posts.select("event_time", F.explode_outer("tags").alias("hashtag"))
    return _count(tags, rules.POST_WINDOW, F.col("hashtag").isNotNull(), "hashtag")


def throughput(posts: DataFrame) -> DataFrame:
    """Count posts with a tracked hashtag per 10-second window and add a ``per_second`` rate."""
    window_seconds = rules.THROUGHPUT_WINDOW.total_seconds()
    counts = _count(posts, rules.THROUGHPUT_WINDOW, F.col("hit"))
    return counts.withColumn("per_second", F.col("total") / window_seconds)


def comments_per_minute(comments: DataFrame) -> DataFrame:
    """Count all comment messages per 1-minute window."""
    return _count(comments, rules.COMMENT_WINDOW, F.lit(True))


def popular_comments(comments: DataFrame) -> DataFrame:
    """Count comments with likes per 30-second window."""
    return _count(comments, rules.ENGAGEMENT_WINDOW, F.col("hit"))


def engagement_classes(comments: DataFrame) -> DataFrame:
    """Count comments by ``engagement`` class per 30-second window."""
    return _count(comments, rules.ENGAGEMENT_WINDOW, F.lit(True), "engagement")


POST_COUNTS = (matching_posts, hashtag_occurrences, throughput)
COMMENT_COUNTS = (comments_per_minute, popular_comments, engagement_classes)

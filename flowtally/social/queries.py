"""Queries over the ``social_posts``, ``social_comments`` and ``social_messages`` tables.

The streaming queries run a counter over the entire topic, writing to a scratch directory, and
return its output.
"""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.social import exports, history, messages, rules, windows
from flowtally.social.counters import (
    TopicCounter,
    WindowCount,
    build_comment_counter,
    build_post_counter,
)
from flowtally.sources.tables import read_table, table_path
from flowtally.sources.topics import SavedLog
from flowtally.streaming.sinks import create_scratch_outputs

_WINDOW = ("window_start", "window_end")


def _open_message_log(spark: SparkSession, data_dir: str) -> SavedLog:
    return SavedLog(spark, table_path(data_dir, "social_messages"))


def _count_posts(
    spark: SparkSession, data_dir: str, *counts: WindowCount
) -> TopicCounter:
    counter = build_post_counter(
        _open_message_log(spark, data_dir),
        create_scratch_outputs(spark, "posts"),
        counts,
    )
    counter.job().drain()
    return counter


def _count_comments(
    spark: SparkSession,
    data_dir: str,
    *counts: WindowCount,
    preview_length: int = rules.COMMENT_PREVIEW_LENGTH,
) -> TopicCounter:
    outputs = create_scratch_outputs(spark, "comments")
    counter = build_comment_counter(
        _open_message_log(spark, data_dir), outputs, counts, preview_length
    )
    counter.job().drain()
    return counter


def target_hashtag_posts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the exported posts that contain a tracked hashtag."""
    return exports.matching_posts(read_table(spark, data_dir, "social_posts"))


def comment_previews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-line summary of each exported comment."""
    return exports.summarize_comments(read_table(spark, data_dir, "social_comments"))


def hashtag_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute tracked hashtag counts per 5-second window from the full export."""
    return exports.count_hashtags_by_window(read_table(spark, data_dir, "social_posts"))


def comment_window_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute comment and engagement counts per 30-second window from the full export."""
    return exports.count_comments_by_window(
        read_table(spark, data_dir, "social_comments")
    )


def approx_frequent_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent hashtags overall, to help decide which ones to track."""
    return exports.find_frequent_hashtags(read_table(spark, data_dir, "social_posts"))


def social_event_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's event time and whether it fell back to the broker timestamp."""
    return messages.extract_event_times(read_table(spark, data_dir, "social_messages"))


def running_social_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each counter's running total after every message that incremented it."""
    return history.build_counter_history(read_table(spark, data_dir, "social_messages"))


def late_message_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the messages that arrived before and after each window closed."""
    return history.audit_late_messages(read_table(spark, data_dir, "social_messages"))


def stream_hashtag_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final count of posts with a tracked hashtag."""
    return (
        _count_posts(spark, data_dir)
        .totals()
        .select(F.col("hits").alias("matching_posts"))
    )


def stream_post_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the notice that the post counter emits for each post with a tracked hashtag."""
    return _count_posts(spark, data_dir).notices()


def stream_hashtag_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count posts with a tracked hashtag in each closed 5-second window."""
    counter = _count_posts(spark, data_dir, windows.matching_posts)
    return counter.closed(windows.matching_posts).withColumnRenamed(
        "total", "post_count"
    )


def stream_hashtag_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return matching post counts, tracked hashtag counts and throughput for closed windows."""
    counts = windows.matching_posts, windows.hashtag_occurrences, windows.throughput
    post_counts, tag_counts, throughput = map(
        _count_posts(spark, data_dir, *counts).closed, counts
    )
    metrics = (
        post_counts.withColumn("metric", F.lit("posts")),
        tag_counts.withColumnRenamed("hashtag", "metric"),
        throughput.withColumn("metric", F.lit("throughput")),
    )
    combined_df = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metrics
    )
    return combined_df.select("metric", *_WINDOW, "total", "per_second")


def stream_comment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final counts of all comments and of liked comments."""
    return (
        _count_comments(spark, data_dir)
        .totals()
        .toDF("total_comments", "liked_comments")
    )


def stream_comment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments per minute and liked comments per 30 seconds, for closed windows."""
    counts = windows.comments_per_minute, windows.popular_comments
    total_counts, liked_counts = map(
        _count_comments(spark, data_dir, *counts).closed, counts
    )
    return (
        total_counts.withColumn("metric", F.lit("comments_per_minute"))
        .unionByName(liked_counts.withColumn("metric", F.lit("popular_comments")))
        .select("metric", *_WINDOW, F.col("total").alias("comment_count"))
    )


def stream_comment_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count comments by engagement class in each closed 30-second window."""
    counts = windows.engagement_classes, windows.comments_per_minute
    counter = _count_comments(
        spark, data_dir, *counts, preview_length=rules.ENGAGEMENT_PREVIEW_LENGTH
    )
    return counter.closed(windows.engagement_classes).withColumnRenamed(
        "total", "comment_count"
    )

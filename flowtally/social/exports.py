"""Batch queries and aggregations over complete exports, where no late data is dropped."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.text import preview, remove_quotes
from flowtally.functions.times import parse_instant
from flowtally.social import rules
from flowtally.social.ingest import drop_empty_rows
from flowtally.streaming.windows import tumbling


def _parse_event_time(date_column: str) -> Column:
    return parse_instant(remove_quotes(F.col(date_column))).alias("event_time")


def _filter_tracked_posts(posts: DataFrame, tracked: Sequence[str]) -> DataFrame:
    """Keep posts with non-empty ``matched_tags``. Using ``explode`` avoids parsing the JSON twice."""
    matches = F.explode(F.array(rules.extract_tracked_tags(F.col("hashtags"), tracked)))
    return posts.withColumn("matched_tags", matches).filter(F.size("matched_tags") > 0)


def matching_posts(
    posts: DataFrame, tracked: Sequence[str] = rules.TRACKED_HASHTAGS
) -> DataFrame:
    """Return the posts that have a tracked hashtag, with their matched tags and a short preview."""
    return _filter_tracked_posts(posts, tracked).select(
        "row_no",
        F.coalesce("user_posted", F.lit("unknown")).alias("user_posted"),
        rules.date_text(F.col("date_posted")).alias("date_text"),
        "matched_tags",
        preview(F.col("description"), rules.POST_PREVIEW_LENGTH).alias("preview"),
    )


def summarize_comments(comments: DataFrame) -> DataFrame:
    """Return a one-line ``summary`` and a ``liked`` flag for each comment."""
    fields = map(
        F.col, ("user_name", "date_created", "num_likes", "num_replies", "comment_text")
    )
    return drop_empty_rows(comments).select(
        "row_no",
        (F.col("num_likes") > 0).eqNullSafe(True).alias("liked"),
        rules.format_comment_line(*fields, length=rules.COMMENT_PREVIEW_LENGTH).alias(
            "summary"
        ),
    )


def count_hashtags_by_window(
    posts: DataFrame, tracked: Sequence[str] = rules.TRACKED_HASHTAGS
) -> DataFrame:
    """Count each tracked hashtag's occurrences, and the posts containing it, per 5-second window."""
    tags = _filter_tracked_posts(posts, tracked).select(
        _parse_event_time("date_posted"),
        "matched_tags",
        F.posexplode("matched_tags").alias("index", "hashtag"),
    )
    is_first_in_post = (
        F.array_position("matched_tags", F.col("hashtag")) == F.col("index") + 1
    )
    counts = [
        F.count("*").alias("occurrences"),
        F.count_if(is_first_in_post).alias("post_count"),
    ]
    return tumbling(tags, rules.POST_WINDOW, counts, by=["hashtag"])


def count_comments_by_window(comments: DataFrame) -> DataFrame:
    """Count comments per 30-second window: total, liked, and by engagement class."""
    engagement = rules.engagement(F.col("num_likes"), F.col("num_replies")).alias(
        "engagement"
    )
    counts = [
        F.count("*").alias("comment_count"),
        F.count_if(F.col("num_likes") > 0).alias("popular_comments"),
        *[
            F.count_if(F.col("engagement") == name).alias(name)
            for name in rules.ENGAGEMENT_THRESHOLDS
        ],
    ]
    events = comments.select(_parse_event_time("date_created"), "num_likes", engagement)
    return tumbling(events, rules.ENGAGEMENT_WINDOW, counts)


def find_frequent_hashtags(posts: DataFrame, support: float = 0.005) -> DataFrame:
    """Return the hashtags whose fraction of all occurrences exceeds ``support``.

    A frequent-items sketch selects at most 1 / ``support`` candidates. Only those are then counted,
    so the long tail of rare tags is never shuffled.
    """
    tags = posts.select(F.explode(rules.hashtags(F.col("hashtags"))).alias("hashtag"))
    tags = tags.filter(F.col("hashtag") != "")
    candidates = tags.freqItems(["hashtag"], support).first()[0]
    candidate_tag = F.when(F.col("hashtag").isin(candidates), F.col("hashtag")).alias(
        "hashtag"
    )
    return (
        tags.groupBy(candidate_tag)
        .agg(F.count("*").alias("approx_occurrences"))
        .agg(
            F.collect_list(F.struct("*")).alias("counts"),
            F.sum("approx_occurrences").alias("n"),
        )
        .select(F.inline("counts"), "n")
        .filter(
            F.col("hashtag").isNotNull()
            & (F.col("approx_occurrences") / F.col("n") > support)
        )
        .drop("n")
    )

"""End-to-end pipeline: publish the post and comment CSV exports to topics, then run the counters."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.social.counters import (
    TopicCounter,
    build_comment_counter,
    build_post_counter,
)
from flowtally.social.ingest import (
    COMMENT_EXPORT,
    POST_EXPORT,
    ExportKind,
    PublishResult,
    publish_exports,
)
from flowtally.sources.topics import Broker
from flowtally.streaming.sinks import Outputs


def _summarize_source(
    kind: ExportKind, result: PublishResult | None, counter: TopicCounter
) -> DataFrame:
    # A rerun sends nothing because the broker already has the messages, so count them instead.
    sent_count = 0 if result is None else result.sent or result.messages.count()
    return counter.totals().select(
        F.lit(kind.source).alias("source"),
        F.lit(sent_count).cast("long").alias("sent"),
        F.col("messages").alias("consumed"),
        "hits",
    )


def load_and_count(
    posts_csv: str, comments_csv: str, broker: Broker, outputs: Outputs
) -> DataFrame:
    """Publish both exports, run both counters until caught up, and return one row per ``source``.

    ``sent`` is the number of messages published to the export's topic; ``consumed`` and ``hits``
    are the counter's totals. A rerun resumes each step where it stopped.
    """
    paths = {POST_EXPORT: posts_csv, COMMENT_EXPORT: comments_csv}
    published = publish_exports(outputs.spark, broker, paths)
    post_counter = build_post_counter(broker, outputs.within("posts"))
    comment_counter = build_comment_counter(broker, outputs.within("comments"))
    post_counter.job().alongside(comment_counter.job()).drain()
    return _summarize_source(
        POST_EXPORT, published.get(POST_EXPORT), post_counter
    ).unionByName(
        _summarize_source(
            COMMENT_EXPORT, published.get(COMMENT_EXPORT), comment_counter
        )
    )

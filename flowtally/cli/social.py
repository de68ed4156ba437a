"""Ingest and count posts and comments.

A broker is ``kafka://<servers>`` or a directory; a source may also be a saved ``.parquet`` log.
Counters process the available data and stop, unless ``--every`` sets a trigger interval such as
"10 seconds". Rerunning with the same ``--output`` resumes from the checkpoint.
"""

from pathlib import PurePosixPath

from pyspark.sql import DataFrame, SparkSession

from flowtally.social import chain, rules, windows
from flowtally.social.counters import build_comment_counter, build_post_counter
from flowtally.social.discovery import publish_typed
from flowtally.social.ingest import COMMENT_EXPORT, POST_EXPORT, publish_exports
from flowtally.sources.topics import open_broker, open_source
from flowtally.streaming.sinks import Outputs


def load(
    spark: SparkSession,
    *,
    broker: str,
    posts: str | None = None,
    comments: str | None = None,
) -> None:
    """Publish CSV exports of posts and comments. If one fails, the other is still published."""
    optional_paths = {POST_EXPORT: posts, COMMENT_EXPORT: comments}
    paths = {
        export_type: path
        for export_type, path in optional_paths.items()
        if path is not None
    }
    if not paths:
        raise SystemExit("give --posts, --comments or both")
    published = publish_exports(spark, open_broker(spark, broker), paths)
    if failed := [
        path for export_type, path in paths.items() if export_type not in published
    ]:
        raise SystemExit(f"not loaded: {', '.join(failed)}")


def load_untyped(spark: SparkSession, exports: list[str], *, broker: str) -> DataFrame:
    """Infer the schema of each CSV export and publish it to a topic named after the file."""
    paths_by_topic = {PurePosixPath(path).stem: path for path in exports}
    if len(paths_by_topic) < len(exports):
        raise SystemExit("the exports need different names")
    return publish_typed(spark, open_broker(spark, broker), paths_by_topic)


def count_posts(
    spark: SparkSession,
    source: str,
    *,
    output: str,
    hashtags: tuple[str, ...] = rules.TRACKED_HASHTAGS,
    topic: str = rules.POSTS,
    totals_only: bool = False,
    console: bool = False,
    every: str | None = None,
) -> DataFrame:
    """Count posts with tracked hashtags: in total, per window, per hashtag and as a rate."""
    window_counts = () if totals_only else windows.POST_COUNTS
    outputs = Outputs(spark, output)
    counter = build_post_counter(
        open_source(spark, source), outputs, window_counts, hashtags, topic
    )
    counter.job(console).run(every)
    return counter.totals()


def count_comments(
    spark: SparkSession,
    source: str,
    *,
    output: str,
    preview_length: int = rules.COMMENT_PREVIEW_LENGTH,
    topic: str = rules.COMMENTS,
    totals_only: bool = False,
    console: bool = False,
    every: str | None = None,
) -> DataFrame:
    """Count comments: in total, per minute, with likes and by engagement."""
    window_counts = () if totals_only else windows.COMMENT_COUNTS
    outputs = Outputs(spark, output)
    counter = build_comment_counter(
        open_source(spark, source), outputs, window_counts, preview_length, topic
    )
    counter.job(console).run(every)
    return counter.totals()


def load_and_count(
    spark: SparkSession, posts: str, comments: str, *, broker: str, output: str
) -> DataFrame:
    """Publish both exports and run both counters on the published messages."""
    return chain.load_and_count(
        posts, comments, open_broker(spark, broker), Outputs(spark, output)
    )

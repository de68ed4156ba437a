"""Streaming jobs that count posts and comments."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.social import rules
from flowtally.social.messages import parse_comments, parse_posts
from flowtally.sources.topics import MessageSource
from flowtally.streaming.jobs import StreamJob
from flowtally.streaming.sinks import Outputs

WindowCount = Callable[[DataFrame], DataFrame]

_EVENTS, _TOTALS = "events", "totals"


@dataclass(frozen=True)
class TopicCounter:
    """A job that emits notices, running totals and counts from :mod:`flowtally.social.windows`.

    The topic is read and parsed once into the narrow ``events`` output, which also contains the
    notices. The totals and windowed counts are streaming aggregations over that output, so adding
    one needs no extra broker traffic or JSON parsing. Each windowed count's output is named after
    its function.
    """

    parsed: DataFrame
    outputs: Outputs
    counts: Sequence[WindowCount] = ()

    def job(self, console: bool = False) -> StreamJob:
        """Build the streaming job. If ``console`` is set, also write notices to the console sink."""
        events = self.outputs.stream(_EVENTS, self.parsed.schema)
        totals = events.agg(
            F.count("*").alias("messages"), F.count_if("hit").alias("hits")
        )
        downstream = [
            self.outputs.files(count_fn.__name__, count_fn(events))
            for count_fn in self.counts
        ]
        downstream.append(self.outputs.totals(_TOTALS, totals))
        if console:
            downstream.append(self.outputs.console("notices", _select_notices(events)))
        return StreamJob(
            self.outputs.spark, [self.outputs.files(_EVENTS, self.parsed)], downstream
        )

    def _events(self) -> DataFrame:
        return self.outputs.read(_EVENTS, self.parsed.schema)

    def notices(self) -> DataFrame:
        """Return the notices emitted so far as ``message_no, notice``."""
        return _select_notices(self._events())

    def totals(self) -> DataFrame:
        """Return one row with the running ``messages`` and ``hits`` totals, including late events."""
        return self.outputs.latest_totals(_TOTALS, "messages bigint, hits bigint")

    def closed(self, count_fn: WindowCount) -> DataFrame:
        """Return the results of ``count_fn`` for the windows that have closed so far."""
        return self.outputs.read(count_fn.__name__, count_fn(self.parsed).schema)


def _select_notices(events: DataFrame) -> DataFrame:
    return events.filter(F.col("notice").isNotNull()).select("message_no", "notice")


def build_post_counter(
    source: MessageSource,
    outputs: Outputs,
    window_counts: Sequence[WindowCount] = (),
    tracked: Sequence[str] = rules.TRACKED_HASHTAGS,
    topic: str = rules.POSTS,
) -> TopicCounter:
    """Build a counter for posts with a ``tracked`` hashtag, emitting a notice for each."""
    return TopicCounter(
        parse_posts(source.subscribe(topic), tracked), outputs, window_counts
    )


def build_comment_counter(
    source: MessageSource,
    outputs: Outputs,
    window_counts: Sequence[WindowCount] = (),
    preview_length: int = rules.COMMENT_PREVIEW_LENGTH,
    topic: str = rules.COMMENTS,
) -> TopicCounter:
    """Build a counter for total and liked comments, emitting a notice or error line per comment."""
    return TopicCounter(
        parse_comments(source.subscribe(topic), preview_length), outputs, window_counts
    )

"""Multi-query streaming jobs, run with an available-now or processing-time trigger."""

import signal
import threading
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from itertools import chain, zip_longest

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from flowtally.plans.settings import (
    CODEGEN_LIMIT_CONF,
    EAGER_WATERMARK_CONF,
    local_shuffle_conf,
    settings,
)

Stage = Sequence[DataStreamWriter]


class StreamJob:
    """Streaming queries grouped into stages, each of which may read earlier stages' output.

    Every query has its own checkpoint, so rerunning the job in the same or a new application
    resumes from the saved offsets and state.
    """

    def __init__(self, spark: SparkSession, *stages: Stage):
        self._spark = spark
        self._stages = stages

    def then(self, other: "StreamJob") -> "StreamJob":
        """Chain this job with a downstream job that consumes its output."""
        return StreamJob(self._spark, *self._stages, *other._stages)

    def alongside(self, other: "StreamJob") -> "StreamJob":
        """Return a job that runs this job and an independent one concurrently."""
        stage_pairs = zip_longest(self._stages, other._stages, fillvalue=())
        return StreamJob(self._spark, *([*left, *right] for left, right in stage_pairs))

    @contextmanager
    def _running(self, writers: Stage, **trigger) -> Iterator[list[StreamingQuery]]:
        queries = []
        try:
            # Each query copies the session configuration at startup.
            conf = (
                EAGER_WATERMARK_CONF
                | CODEGEN_LIMIT_CONF
                | local_shuffle_conf(self._spark)
            )
            with settings(self._spark, conf):
                for writer in writers:
                    queries.append(writer.trigger(**trigger).start())
            yield queries
        finally:
            for query in queries:
                query.stop()

    def drain(self) -> None:
        """Process all available data, stage by stage, then stop."""
        for stage in self._stages:
            with self._running(stage, availableNow=True) as queries:
                for query in queries:
                    query.awaitTermination()

    def live(self, interval: str) -> AbstractContextManager[list[StreamingQuery]]:
        """Keep all queries running inside a ``with`` block, triggered every ``interval``."""
        return self._running(list(chain(*self._stages)), processingTime=interval)

    def run(self, interval: str | None = None) -> None:
        """Drain the job. If ``interval`` is set, first run until SIGINT or SIGTERM."""
        if interval is not None:
            with _trap_stop_signals() as stop_event, self.live(interval) as queries:
                while not stop_event.wait(timeout=1):
                    for query in queries:
                        if error := query.exception():
                            raise error
        self.drain()


@contextmanager
def _trap_stop_signals() -> Iterator[threading.Event]:
    """Yield an event that is set on SIGINT or SIGTERM while the context is active."""
    stop_event = threading.Event()
    previous_handlers = {
        signum: signal.signal(signum, lambda *_: stop_event.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop_event
    finally:
        for signum, handler in previous_handlers.items():
            signal.signal(signum, handler)

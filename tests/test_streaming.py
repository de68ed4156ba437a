import os
import signal
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from flowtally.sources.tables import stream_parquet
from flowtally.streaming.jobs import StreamJob
from flowtally.streaming.windows import tumbling
from tests.support import add_parquet_file, assert_rows, rows

EVENT_SCHEMA = "event_time timestamp"
FIVE_SECONDS = timedelta(seconds=5)


def add_events(folder, *seconds):
    add_parquet_file(
        folder,
        [(datetime.fromtimestamp(second, UTC),) for second in seconds],
        EVENT_SCHEMA,
    )


def test_late_event_is_dropped_in_batch_that_closes_its_window(
    spark, outputs, tmp_path
):
    input_dir = tmp_path / "events"
    for index, seconds in enumerate([(-7, 1, 3), (9.999,), (4,), (10,), (2,), (30,)]):
        add_events(input_dir, *seconds)
        os.utime(input_dir / f"{index}.parquet", (index + 1, index + 1))
    stream = (
        spark.readStream.schema(EVENT_SCHEMA)
        .option("maxFilesPerTrigger", 1)
        .parquet(str(input_dir))
    )
    counts = tumbling(
        stream, FIVE_SECONDS, [F.count("*").alias("n")], delay=FIVE_SECONDS
    )
    StreamJob(spark, [outputs.files("counts", counts)]).drain()
    closed_df = outputs.read("counts", counts.schema).select(
        F.unix_seconds("window_start"), "n"
    )
    assert_rows(closed_df, [(-10, 1), (0, 3), (5, 1), (10, 1)])


def test_interrupted_job_drains_pending_input(spark, outputs, tmp_path):
    input_dir, processed = tmp_path / "events", []
    add_events(input_dir, 1)

    def process_batch(events, batch_id):
        processed.extend(rows(events.select(F.unix_seconds("event_time"))))
        if len(processed) == 1:
            add_events(input_dir, 2)
            os.utime(input_dir / "1.parquet", (1, 1))
            os.kill(os.getpid(), signal.SIGINT)

    stream = stream_parquet(spark, str(input_dir), EVENT_SCHEMA)
    StreamJob(spark, [outputs.batches("seen", stream, process_batch)]).run("1 hour")
    assert set(processed) == {(1,), (2,)} and not spark.streams.active


def test_single_query_failure_stops_live_job(spark, outputs, tmp_path):
    add_events(tmp_path / "events", 1)
    stream = stream_parquet(spark, str(tmp_path / "events"), EVENT_SCHEMA)
    failing_stream = stream.filter(F.raise_error("out of order").isNull())
    job = StreamJob(
        spark, [outputs.files("good", stream)], [outputs.files("bad", failing_stream)]
    )
    with pytest.raises(StreamingQueryException, match="out of order"):
        job.run("1 second")
    assert not spark.streams.active

"""Check that the traffic pipeline stages avoid redundant input scans."""

import json

from flowtally.sources.tables import SCHEMAS
from flowtally.traffic import export
from flowtally.traffic.messages import TOPICS
from flowtally.traffic.processor import process_readings
from flowtally.traffic.replay import replay_readings
from flowtally.traffic.state import ProcessorState
from tests.support import (
    add_parquet_file,
    assert_rows,
    create_dataframe,
    rows,
    capture_stages,
)

NUM_READINGS = 200
BASE_READING = {
    "atd_device_id": "s",
    "intersection_name": "A",
    "read_date": "2024-01-15T08:00:00",
}


def count_input_scans(spark, action) -> int:
    return round(
        sum(stage.inputRecords() for stage in capture_stages(spark, action))
        / NUM_READINGS
    )


def test_clean_export_counts_missing_values_without_extra_scan(spark, tmp_path):
    path = tmp_path / "download.parquet"
    add_parquet_file(
        path,
        [BASE_READING | {"record_id": "r"}] * NUM_READINGS,
        SCHEMAS["traffic_exports"],
    )
    raw_df = export.read_download(spark, str(path))
    assert (
        count_input_scans(
            spark, lambda: export.clean_export(raw_df, str(tmp_path / "out"))
        )
        <= 5
    )


def test_missing_value_counts_during_write_match_standalone_counts(spark):
    for records in ([], [{}, {}, BASE_READING, BASE_READING, {"volume": ""}]):
        raw_df = create_dataframe(
            spark, records, f"{SCHEMAS['traffic_exports']}, `a.b` string"
        )
        counts_df = export.missing_values(
            raw_df, lambda df: df.write.save(None, "noop", "append")
        )
        assert counts_df.dtypes == export.missing_values(raw_df).dtypes
        assert_rows(counts_df, rows(export.missing_values(raw_df)))


def test_replay_materializes_input_once_and_preserves_duplicates(
    spark, broker, tmp_path
):
    # The last line is synthetic malformed JSON.
    lines = [json.dumps(BASE_READING)] * (NUM_READINGS - 2) + ["{}", '{"read_da']
    (path := tmp_path / "readings.jsonl").write_text("\n".join(lines))
    assert (
        count_input_scans(spark, lambda: replay_readings(spark, str(path), broker)) <= 5
    )
    assert_rows(
        broker.read(TOPICS.readings).select("message_no"), zip(range(1, NUM_READINGS))
    )


def test_replay_of_empty_file_sends_no_messages(spark, broker, tmp_path):
    (path := tmp_path / "readings.jsonl").touch()
    assert_rows(replay_readings(spark, str(path), broker), [])


def test_state_tables_reuse_single_batch_summary(spark, log, broker, outputs):
    log.deliver(
        TOPICS.readings,
        [BASE_READING | {"volume": 7}] * (NUM_READINGS - 1) + [BASE_READING],
    )
    # With max_messages set, batches are read from files, so Spark reports input record counts.
    job = process_readings(log.source, broker, outputs, max_messages=NUM_READINGS)
    assert count_input_scans(spark, job.drain) <= 8
    state = ProcessorState(outputs.within("state"))
    assert_rows(
        state.seen.read().select("total_volume", "record_count"),
        [(7 * (NUM_READINGS - 1), NUM_READINGS)],
    )
    assert_rows(state.dates.read().select("year", "volume"), [(0, 7)])

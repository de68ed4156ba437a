import json
from collections import defaultdict
from datetime import date
from pathlib import Path
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from flowtally.sources.files import read_csv
from flowtally.sources.tables import SCHEMAS, read_table
from flowtally.traffic import chain, changelog, export, forecast, hourly_tables, queries
from flowtally.traffic.archive import analyse_archive
from flowtally.traffic.messages import TOPICS
from flowtally.traffic.readings import get_valid_readings
from flowtally.traffic.replay import replay_readings
from tests.support import assert_rows, get_test_data_dir, create_dataframe, rows

EXPORT_CSV = """\
record_id,atd_device_id,intersection_name,read_date,volume,speed_average,year,month,day,hour,note
a,s,"MAIN ST, ""OLD"" RAMP",2024-01-15T09:00:00,1.2e2,30,2024,1,15,9,kept in the raw copy
b,s,ELM ST,2024-01-15T08:00:00,N/A,NaN,2024,1,15,8,
c,,ELM ST,2024-01-15T08:00:00,5,10,2024,1,15,8,
"""


def create_readings_df(spark, *overrides):
    defaults = {
        "atd_device_id": "s",
        "read_date": "x",
        "year": 2024,
        "month": 1,
        "day": 15,
    }
    records = [
        defaults | {"sequence_id": n} | override
        for n, override in enumerate(overrides, 1)
    ]
    return create_dataframe(spark, records, SCHEMAS["traffic_readings"])


@pytest.fixture
def download(tmp_path):
    (tmp_path / "download.csv").write_text(EXPORT_CSV)
    return str(tmp_path / "download.csv")


def test_recent_average_includes_late_readings_only_for_last_three_hours(spark):
    arrivals = [
        (8, 40),
        (8, 60),
        (9, 120),
        (10, 9),
        (8, 20),
        (11, 120),
        (8, 1000),
        (9, 0),
    ]
    readings = get_valid_readings(
        create_readings_df(spark, *({"hour": h, "volume": v} for h, v in arrivals))
    )
    state_df = changelog.with_sensor_state(readings)
    expected_averages = [40.0, 50.0, 85.0, 179 / 3, 169 / 3, 83.0, 83.0, 63.0]
    assert_rows(
        state_df.select("sequence_id", "recent_average"),
        enumerate(expected_averages, 1),
    )
    assert_rows(
        changelog.alerts(state_df).select("sequence_id", "alert_type"),
        [(n, "HIGH_VOLUME") for n in (3, 6, 7)] + [(n, "VOLUME_DROP") for n in (4, 8)],
    )
    assert_rows(
        changelog.find_new_peaks(readings).select("sequence_id"),
        [(1,), (2,), (3,), (7,)],
    )


def test_clean_export_writes_three_outputs_and_reports_statistics(
    spark, download, tmp_path
):
    cleaned = export.clean_export(export.read_download(spark, download), str(tmp_path))
    assert (
        cleaned.missing_values["atd_device_id"] == 1
        and cleaned.missing_values["volume"] == 0
    )
    assert cleaned.summary[:4] == (2, 120, 30.0, 2)

    raw_df = read_csv(spark, str(tmp_path / "raw"), SCHEMAS["traffic_exports"])
    assert_rows(raw_df, rows(export.read_download(spark, download)))
    cleaned_df = read_csv(spark, str(tmp_path / "cleaned"), SCHEMAS["traffic_readings"])
    assert_rows(cleaned_df, rows(cleaned.readings))
    text = "".join(part.read_text() for part in Path(cleaned.json_lines).glob("part*"))
    first, second = sorted(
        map(json.loads, text.splitlines()), key=lambda r: r["record_id"]
    )
    assert (
        first["intersection_name"] == 'MAIN ST, "OLD" RAMP'
        and "kafka_timestamp" in first
    )
    assert (second["volume"], second["bin_duration"]) == (
        0,
        900,
    ) and "speed_average" not in second


def test_clean_export_respects_row_limit(spark, download, tmp_path):
    cleaned = export.clean_export(
        export.read_download(spark, download), str(tmp_path), limit=1
    )
    assert cleaned.readings.count() == 1


def test_replay_sends_each_reading_once_in_time_order(spark, broker, tmp_path):
    path = tmp_path / "readings.jsonl"
    path.write_text(
        '{"sequence_id": 1, "read_date": "b", "intersection_name": "A", "direction": "N"}\n\n'
        '{"sequence_id": 3, "read_date": "a", "direction": "", "speed_average": NaN}\n  \n'
        '{"sequence_id": 2, "read_date": "a", "heavy_vehicle": false, "volume": 0}\n'
        '{"sequence_id": 9}\n'
    )
    for _ in range(2):
        messages = replay_readings(spark, str(path), broker)
    assert_rows(
        messages.select("sequence_id", "replay_id"), [(9, 1), (2, 2), (3, 3), (1, 4)]
    )

    sent = broker.read(TOPICS.readings).orderBy("message_no").collect()
    assert [message.message_key for message in sent] == ["unknown_unknown"] * 3 + [
        "A_N"
    ]
    payloads = [json.loads(message.message_value) for message in sent]
    assert all(payload.pop("kafka_timestamp") for payload in payloads)
    assert payloads[1:3] == [
        {"sequence_id": 2, "read_date": "a", "heavy_vehicle": False, "volume": 0},
        {"sequence_id": 3, "read_date": "a"},
    ]


def test_replay_quarantines_malformed_lines_without_shifting_ids(
    spark, broker, tmp_path, caplog
):
    # Synthetic malformed JSON records.
    malformed = ['{"sequence_id": 7, "read_da', "[1]"]
    lines = [
        '{"sequence_id": 1, "read_date": "a"}',
        *malformed,
        '{"sequence_id": 2, "volume": "x"}',
    ]
    (path := tmp_path / "readings.jsonl").write_text("\n".join(lines))
    messages = replay_readings(
        spark, str(path), broker, quarantine=str(tmp_path / "aside")
    )
    assert_rows(messages.select("sequence_id", "replay_id"), [(2, 1), (1, 2)])
    assert_rows(spark.read.text(str(tmp_path / "aside")), zip(malformed))
    assert "2 unreadable lines" in caplog.text


def test_missing_inputs_are_reported_without_failing(spark, broker, tmp_path, caplog):
    assert replay_readings(spark, str(tmp_path / "absent"), broker) is None
    assert analyse_archive(spark, str(tmp_path / "absent")) is None
    assert "nothing was sent" in caplog.text and "no archive" in caplog.text
    assert_rows(broker.read(TOPICS.readings), [])


def test_batch_pipeline_is_idempotent(spark, download, outputs):
    chain.run_batch(download, outputs)
    summary = chain.run_batch(download, outputs)
    assert_rows(summary, [("2024-01-15", 2, 1, 120, 120, 1, 120.0, 200 / 96)])
    row_counts = {
        t.name: spark.read.parquet(str(t)).count()
        for t in Path(outputs.folder).iterdir()
    }
    assert row_counts == {
        "readings": 2,
        "final_hourly_averages": 2,
        "final_daily_peaks": 1,
        "final_sensor_availability": 1,
    }


def test_merge_loads_applies_only_unprocessed_loads(spark, outputs):
    readings = create_readings_df(
        spark,
        {"hour": 8, "volume": 1, "kafka_timestamp": "2024-01-15T08:00"},
        {"hour": 8, "volume": 2, "kafka_timestamp": "2024-01-17T08:00"},
        {"hour": 9, "volume": 5, "kafka_timestamp": "2024-01-17T09:00"},
        {"hour": 8, "volume": 2, "kafka_timestamp": "2024-01-16T08:00"},
    )
    merge = hourly_tables.merge_loads
    assert merge(readings.filter("sequence_id < 4"), outputs) == [
        "2024-01-15",
        "2024-01-17",
    ]
    assert merge(readings, outputs) == ["2024-01-16"]
    assert merge(readings, outputs) == []
    assert_rows(
        hourly_tables.merged_hours(outputs).read(),
        [
            ("s", "2024-01-15-08", 5, 3, 1.67, 3, "2024-01-17"),
            ("s", "2024-01-15-09", 5, 1, 5.0, 1, "2024-01-17"),
        ],
    )


def test_forecast_outperforms_sensor_mean_baseline_without_data_leakage(spark):
    readings = read_table(spark, get_test_data_dir("sf0.01"), "traffic_readings")
    is_train = F.make_date("year", "month", "day") < queries.DEFAULT_DAY
    history = defaultdict(list)
    for row in readings.filter(is_train & (F.col("volume") >= 0)).collect():
        history[row.atd_device_id].append(row.volume)

    forecasts = rows(queries.hourly_volume_forecast(spark, get_test_data_dir("sf0.01")))
    mae = fmean(abs(actual - predicted) for *_, actual, predicted in forecasts)
    baseline_mae = fmean(
        abs(actual - fmean(history[sensor])) for sensor, _, actual, _ in forecasts
    )
    assert len(forecasts) > 500 and mae < 0.5 * baseline_mae

    inflated_df = readings.withColumn(
        "volume", F.col("volume") * F.when(is_train, 1).otherwise(4)
    )
    assert_rows(
        forecast.backtest(inflated_df, queries.DEFAULT_DAY),
        [(*key, 4 * actual, predicted) for *key, actual, predicted in forecasts],
    )


def test_forecast_falls_back_to_global_profile_for_unseen_sensor(spark):
    readings = create_readings_df(
        spark,
        {"hour": 8, "volume": 30},
        {"hour": 9, "volume": 10},
        {"hour": 8, "volume": 7, "day": 16, "atd_device_id": "new"},
        {"hour": 3, "volume": 7, "day": 16, "atd_device_id": "new"},
        {"hour": 24, "volume": 7, "day": 16},
        {"hour": 8, "volume": 7, "month": 2, "day": 30},
        {"hour": 8, "volume": -1, "day": 16},
    )
    assert_rows(
        forecast.backtest(readings, date(2024, 1, 16)),
        [("new", "2024-01-16-08", 7.0, 30.0), ("new", "2024-01-16-03", 7.0, 20.0)],
    )

import json
import random
from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal
from statistics import fmean
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from flowtally.sources.tables import SCHEMAS, stream_parquet
from flowtally.traffic import archive, chain, hourly_tables, queries, store, totals
from flowtally.traffic.messages import TOPICS, read_quarantine
from flowtally.traffic.processor import (
    KINDS,
    process_readings,
    parse_published_metrics,
    parse_published_hourly_metrics,
)
from flowtally.traffic.queries_sql import ARCHIVE_WITHOUT_CONSUMPTION_TIME
from flowtally.traffic.report import build_daily_report
from flowtally.traffic.state import ProcessorState
from tests.support import (
    BROKER_TIME,
    add_parquet_file,
    assert_matches_sql,
    assert_rows,
    delete_last_commit,
    create_dataframe,
    rows,
)

# Synthetic malformed message.
TRUNCATED_JSON = '{"atd_device_id": "s", "vol'


def make_reading(**overrides):
    base = {
        "atd_device_id": "s",
        "read_date": "2024-01-15T08:00:00",
        "year": 2024,
        "month": 1,
    }
    return base | {"day": 15, "hour": 8, "volume": 1} | overrides


def make_hourly_update(**overrides):
    base = {"metric_type": "hourly_average", "sensor_id": "s", "intersection_name": "A"}
    base |= {"hour_key": "2024-01-15-08", "hourly_avg_volume": 2, "total_volume": 2}
    return base | {"record_count": 1, "computation_timestamp": "t"} | overrides


def reference_processor_output(readings):
    """Yield the expected processor output, recomputed from the full history at each reading."""
    for message_no, current in enumerate(readings, 1):
        sensor, day, volume = (
            current["atd_device_id"],
            current["day"],
            current["volume"],
        )
        volumes_by_hour = defaultdict(list)
        for reading in (
            r for r in readings[:message_no] if r["atd_device_id"] == sensor
        ):
            volumes_by_hour[reading["day"], reading["hour"]].append(reading["volume"])
        volumes = volumes_by_hour[day, current["hour"]]
        mean = (Decimal(sum(volumes)) / len(volumes)).quantize(
            Decimal("0.01"), ROUND_HALF_UP
        )
        peak = max(
            [0] + [r["volume"] for r in readings[: message_no - 1] if r["day"] == day]
        )
        hour_count = sum(reading_day == day for reading_day, _ in volumes_by_hour)
        recent_avg = fmean(map(fmean, list(volumes_by_hour.values())[-3:]))
        outcomes = [
            (True, mean),
            (volume > peak, volume),
            (hour_count % 10 == 0, hour_count),
            (volume > 100, volume),
            (recent_avg != 0 and volume < 0.3 * recent_avg - 1e-9, recent_avg),
        ]
        for kind, (should_emit, value) in zip(KINDS, outcomes):
            if should_emit:
                yield message_no, kind, sensor, float(value)


class FailAfterPublishBroker:
    def __init__(self, broker):
        self._broker = broker

    def publish(self, messages, delivery_id):
        self._broker.publish(messages, delivery_id)
        raise ConnectionError("lost before the state was saved")


def test_processor_matches_sequential_reference_across_batches_and_failures(
    log, broker, outputs
):
    rng = random.Random(5)
    batches = [
        [
            make_reading(
                atd_device_id=rng.choice(sensors),
                day=rng.choice(days),
                hour=rng.randrange(12),
                volume=rng.choice(
                    [-1, 0, rng.randrange(40), rng.randrange(volume_limit)]
                ),
            )
            for _ in range(90)
        ]
        for sensors, days, volume_limit in (
            ("aab", [1, 2], 150),
            ("ac", [3], 150),
            ("abc", [1, 4], 200),
        )
    ]
    log.deliver(TOPICS.readings, batches[0])
    process_readings(log.source, broker, outputs).drain()
    delete_last_commit(outputs, "processor")
    log.deliver(TOPICS.readings, batches[1])
    with pytest.raises(StreamingQueryException, match="lost before"):
        process_readings(log.source, FailAfterPublishBroker(broker), outputs).drain()
    log.deliver(
        TOPICS.readings,
        [
            *batches[2],
            TRUNCATED_JSON,
            make_reading(hour="8"),
            make_reading(read_date=""),
        ],
    )
    process_readings(log.source, broker, outputs).drain()

    expected = list(reference_processor_output(sum(batches, [])))
    assert {kind for _, kind, _, _ in expected} == set(KINDS)
    published_df = broker.read(TOPICS.metrics, TOPICS.alerts)
    assert_rows(parse_published_metrics(published_df), expected)
    ordered_rows = rows(parse_published_metrics(published_df.orderBy("message_no")))
    assert [row[:2] for row in ordered_rows] == [row[:2] for row in expected]
    quarantined_rows = read_quarantine(outputs).orderBy("message_no").collect()
    assert [row.reason for row in quarantined_rows] == [
        "malformed",
        "bad_number",
        "missing_field",
    ]
    assert quarantined_rows[0].message_value == TRUNCATED_JSON


def test_chunked_backlog_matches_sequential_reference(log, broker, outputs):
    rng = random.Random(6)
    backlog = [
        make_reading(hour=rng.randrange(11), volume=rng.randrange(120))
        for _ in range(70)
    ]
    log.deliver(TOPICS.readings, backlog)
    process_readings(log.source, broker, outputs, max_messages=25).drain()
    assert ProcessorState(outputs.within("state")).dates.updates() == 3
    assert_rows(
        parse_published_metrics(broker.read(TOPICS.metrics, TOPICS.alerts)),
        reference_processor_output(backlog),
    )


def test_hourly_state_eviction_matches_sequential_reference(log, broker, outputs):
    rng = random.Random(7)
    retention = timedelta(hours=3)
    state, last_eviction, expected, readings = defaultdict(dict), BROKER_TIME, [], []
    for batch_index, offset_hours in enumerate(
        [0, 0.5, 2, 1, 4, 5.5, 5.7, 7, 6, 9, 10, 11.5, 20, 21]
    ):
        now = BROKER_TIME + timedelta(hours=offset_hours)
        if now.replace(minute=0) > last_eviction:
            last_eviction = now.replace(minute=0)
            for sensor, entries in state.items():
                state[sensor] = {
                    h: entry
                    for h, entry in entries.items()
                    if entry[0] >= last_eviction - retention
                }
        for _ in range(14):
            sensor = rng.choice("aaab" if batch_index > 3 else "abc")
            hour = rng.randrange(11)
            volume = rng.choice([0, rng.randrange(50)])
            event_time = rng.choice([None, now - timedelta(hours=rng.randrange(-1, 6))])
            read_date = event_time.isoformat() if event_time else "unreadable"
            readings.append(
                make_reading(
                    atd_device_id=sensor, hour=hour, volume=volume, read_date=read_date
                )
            )
            volumes = [*state[sensor].get(hour, (0, []))[1], volume]
            state[sensor][hour] = event_time or now, volumes
            recent_avg = fmean(
                fmean(values) for _, values in list(state[sensor].values())[-3:]
            )
            metrics = len(volumes), sum(volumes), len(state[sensor]), recent_avg
            expected.append(
                (len(readings), sensor, *metrics, volume < 0.3 * recent_avg - 1e-9)
            )
        log.deliver(TOPICS.readings, readings[-14:], at=now)
        if batch_index in (5, 9, 13):
            process_readings(log.source, broker, outputs, keep_for=retention).drain()

    published_df = broker.read(TOPICS.metrics, TOPICS.alerts)
    assert_rows(parse_published_hourly_metrics(published_df), expected)
    non_expiring_kinds = ("daily_peak", "sensor_availability")
    metrics = parse_published_metrics(published_df)
    assert_rows(
        metrics.filter(metrics.kind.isin(*non_expiring_kinds)),
        [r for r in reference_processor_output(readings) if r[1] in non_expiring_kinds],
    )
    state_df = ProcessorState(outputs.within("state")).held.read()
    assert_rows(
        state_df.selectExpr("sensor_id", "explode(hours.hour)"),
        [(s, h) for s in state for h in state[s]],
    )


def test_pipeline_resumes_after_failure_in_last_stage(broker, outputs, tmp_path):
    header = (
        "record_id,atd_device_id,intersection_name,read_date,year,month,day,hour,volume"
    )
    lines = [
        f"{n},s,A,2024-01-15T0{8 + n // 2}:00:00,2024,1,15,{8 + n // 2},{n + 4}"
        for n in range(3)
    ]
    (csv_path := tmp_path / "download.csv").write_text("\n".join([header, *lines]))
    with patch.object(
        store, "_append", side_effect=ConnectionError("lost while storing")
    ):
        with pytest.raises(StreamingQueryException, match="lost while storing"):
            chain.run_streaming(str(csv_path), broker, outputs)
    hourly_df = chain.get_final_hourly_state(
        chain.run_streaming(str(csv_path), broker, outputs)
    )
    assert_rows(
        hourly_df,
        [
            ("s", "2024-01-15-08", 2, 9, 2, 4.5, 6),
            ("s", "2024-01-15-09", 1, 6, 1, 6.0, 6),
        ],
    )


def test_all_processor_output_is_stored_and_reported(log, broker, outputs):
    zero_readings = [make_reading(hour=hour, volume=0) for hour in range(9)]
    log.deliver(
        TOPICS.readings,
        [
            *zero_readings,
            make_reading(hour=9, volume=300),
            make_reading(read_date="soon"),
        ],
    )
    tables = outputs.within("tables")
    process_readings(log.source, broker, outputs).then(
        store.store_metrics(broker, tables)
    ).drain()

    for message in broker.read(TOPICS.metrics, TOPICS.alerts).collect():
        is_peak = json.loads(message.message_value).get("metric_type") == "daily_peak"
        assert message.message_key == ("2024-01-15" if is_peak else "s")
    assert [table.read(tables).count() for table in store.TABLES] == [11, 1, 2, 2]
    assert_rows(read_quarantine(tables), [])
    assert_rows(
        build_daily_report(tables, date(2024, 1, 15))
        .filter("position = 1")
        .drop("position"),
        [
            ("peak", None, None, 300.0),
            ("busiest_hours", "2024-01-15-09", None, 300.0),
            ("availability", "average", None, 10.42),
            ("alerts", "VOLUME_DROP", None, 2.0),
        ],
    )
    assert_rows(build_daily_report(tables, date(2024, 1, 16)), [])


def test_stores_each_message_exactly_once_across_restarts(log, outputs, capsys):
    log.deliver(
        TOPICS.metrics,
        [make_hourly_update(), TRUNCATED_JSON, {"metric_type": "daily_peak"}, {}],
    )
    store.store_metrics(log.source, outputs).drain()
    delete_last_commit(outputs, "store")
    log.deliver(
        TOPICS.metrics, [make_hourly_update(), make_hourly_update(hour_key=None)]
    )
    store.store_metrics(log.source, outputs).drain()

    stored_df = store.HOURLY_AVERAGES.read(outputs).filter("created_at IS NOT NULL")
    assert_rows(stored_df.select("message_no"), [(1,), (5,), (6,)])
    assert_rows(store.TRAFFIC_ALERTS.read(outputs), [])
    assert_rows(
        read_quarantine(outputs).select("message_no", "reason"),
        [(2, "malformed"), (3, "missing_field"), (4, "unknown_type")],
    )
    store.HOURLY_AVERAGES.read(outputs, date(2024, 1, 15)).explain()
    assert "= 2024-01-15)" in capsys.readouterr().out.split("PartitionFilters")[1]


def test_stores_entire_backlog_in_bounded_batches(spark, log, broker, outputs):
    schema = "topic string, position bigint, message_key string, message_value string"
    message_df = create_dataframe(
        spark, [(TOPICS.metrics, 1, None, json.dumps(make_hourly_update()))], schema
    )
    for delivery_id in "abc":
        log.deliver(TOPICS.metrics, [make_hourly_update()])
        broker.publish(message_df, delivery_id)
    for name, source in {"log": log.source, "broker": broker}.items():
        tables = outputs.within(name)
        store.store_metrics(source, tables, max_bytes=1).drain()
        stored_df = spark.read.parquet(tables.path(store.HOURLY_AVERAGES.name))
        assert_rows(stored_df.select("message_no"), [(1,), (2,), (3,)])
        assert_rows(stored_df.select("batch"), [(0,), (1,), (2,)])


def test_totals_start_at_zero_and_persist_across_restarts(log, outputs):
    totals.track_running_totals(log.source, outputs).drain()
    assert_rows(totals.read_latest_totals(outputs), [(0, 0, None, None)])
    log.deliver(
        TOPICS.readings, [make_reading(volume=7, speed_average=30), TRUNCATED_JSON, {}]
    )
    totals.track_running_totals(log.source, outputs).drain()
    assert_rows(totals.read_latest_totals(outputs), [(2, 7, 15.0, 3.5)])
    delete_last_commit(outputs, "totals")
    log.deliver(TOPICS.readings, [make_reading(volume=-1, speed_average="30")])
    totals.track_running_totals(log.source, outputs).drain()
    assert_rows(totals.read_latest_totals(outputs), [(3, 6, 10.0, 2.0)])


def test_archive_matches_reference_sql(spark, odd_tables):
    archived_df = queries.stream_traffic_archive(spark, odd_tables)
    consumed_col = "kafka_consumed_timestamp"
    assert_matches_sql(
        archived_df.drop(consumed_col), ARCHIVE_WITHOUT_CONSUMPTION_TIME, odd_tables
    )
    assert all(
        datetime.fromisoformat(ts) for (ts,) in rows(archived_df.select(consumed_col))
    )


def test_archives_each_message_exactly_once_across_restarts(spark, log, outputs):
    log.deliver(TOPICS.readings, [make_reading(volume="7"), TRUNCATED_JSON])
    archive.build_archive_job(log.source, outputs).drain()
    delete_last_commit(outputs, archive.READINGS)
    log.deliver(
        TOPICS.readings,
        [make_reading(intersection_name="A", read_date="2024-01-15T09:30:59Z")],
    )
    archive.build_archive_job(log.source, outputs).drain()
    summary = archive.report_archive(
        archive.read_archive(spark, outputs.path(archive.READINGS))
    )
    assert summary == (2, 8, None, 1, "2024-01-15 08:00", "2024-01-15 09:30")
    assert_rows(read_quarantine(outputs).select("message_value"), [(TRUNCATED_JSON,)])


def test_every_message_is_archived_or_quarantined(spark, log, outputs):
    # Synthetic payloads: duplicate JSON keys, malformed JSON and a null value.
    log.deliver(
        TOPICS.readings,
        ['{"intersection_name":{"a":1,"a":2},"volume":4}', '{},"x":1', None],
    )
    archive.build_archive_job(log.source, outputs).drain()
    archived_df = archive.read_archive(spark, outputs.path(archive.READINGS))
    assert_rows(
        archived_df.select("kafka_offset", "intersection_name", "volume"),
        [(1, None, 4)],
    )
    assert_rows(read_quarantine(outputs).select("message_no"), [(2,), (3,)])


def test_archive_schema_evolution_adds_column_per_new_field(log, outputs):
    log.deliver(
        TOPICS.readings,
        ['{"volume":3,"lane":1,"lane":"2e1","note":""}', TRUNCATED_JSON],
    )
    archive.build_archive_job(log.source, outputs, all_fields=True).drain()
    delete_last_commit(outputs, archive.READINGS)
    log.deliver(
        TOPICS.readings,
        [{"Volume": 1.5, "a.`b": ' x,"\r\n', "": [{"k": None}], "z": None}],
    )
    archive.build_archive_job(log.source, outputs, all_fields=True).drain()
    archived_df = archive.read_evolving_archive(outputs)
    assert_rows(archived_df.select("message_no", "volume"), [(1, 3), (3, None)])
    second_batch_extras = [
        (3, "Volume", "1.5", 1.5),
        (3, "a.`b", ' x,"\r\n', None),
        (3, "", '[{"k":null}]', None),
    ]
    assert_rows(
        archive.explode_extra_values(archived_df),
        [(1, "lane", "2e1", 20.0), *second_batch_extras],
    )
    assert_rows(read_quarantine(outputs).select("message_no"), [(2,)])


def test_upsert_ignores_stale_update_with_lower_record_count(log, outputs):
    next_day_update = make_hourly_update(hour_key="2024-01-16-08")
    log.deliver(
        TOPICS.metrics,
        [make_hourly_update(record_count=5), next_day_update, TRUNCATED_JSON],
    )
    hourly_tables.upsert_updates(log.source, outputs).drain()
    delete_last_commit(outputs, "latest_hours")
    log.deliver(
        TOPICS.metrics,
        [make_hourly_update(), next_day_update, make_hourly_update(sensor_id="new")],
    )
    hourly_tables.upsert_updates(log.source, outputs).drain()
    assert_rows(
        hourly_tables.latest_hours(outputs).read().select("message_no"),
        [(1,), (5,), (6,)],
    )


def test_expired_hour_is_emitted_once_and_ignores_late_data(spark, outputs, tmp_path):
    input_dir = tmp_path / "readings"
    schema = SCHEMAS["traffic_readings"]

    def run_batch(*times):
        add_parquet_file(
            input_dir,
            [make_reading(read_date=f"2024-01-{time}") for time in times],
            schema,
        )
        hourly_tables.expire_hours(
            stream_parquet(spark, str(input_dir), schema), outputs
        ).drain()
        return hourly_tables.expired_hours(outputs).select("hour_start", "record_count")

    eight_am = datetime(2024, 1, 15, 8)
    nine_am = datetime(2024, 1, 15, 9)
    assert_rows(run_batch("15T08:59:59", "15T09:00:00", "17T09:00:00"), [(eight_am, 1)])
    assert_rows(
        run_batch("15T08:30:00", "15T09:30:00", "17T10:00:00"),
        [(eight_am, 1), (nine_am, 2)],
    )

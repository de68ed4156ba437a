"""Edge-case rows for every table. All data, including the corrupted text, is synthetic."""

import json
from datetime import UTC, datetime, timedelta

NAN, INF = float("nan"), float("inf")
LONG_MAX = 2**63 - 1
FIRST_ID = 10**12

DATES = [
    None,
    "",
    "2024-03-09T23:00:04.9999999Z",
    "2024-03-09T23:00:05",
    "2024-03-10T04:30:05.5+05:30",
    "2024-03-10T22:59:00+23:59",
    "2024-03-09T23:00:05+24:00",
    "2024-03-09T23:00:05+0100",
    "2024-03-09T23:00:60Z",
    "2024-03-09T24:00:00Z",
    "2024-03-09 23:00:05",
    "2024-03-09T23:00:05Z\n",
    "2024-03-09T23:00:05.Z",
    '"2024-03-09T23:00:05Z"',
    "2023-02-29T00:00:00",
    "1969-12-31T23:59:58.0005Z",
    "٢٠٢٤-03-09T23:00:05",
]

INVALID_JSON_OBJECTS = [
    None,
    "",
    " ",
    "null",
    "7",
    '"x"',
    "[]",
    "[{}]",
    "{",
    "{'a': 1}",
    "{} {}",
    "{}}",
]

HASHTAGS = [
    None,
    "",
    '["UFC", "ufc", "Mma"]',
    ' [ "espn" ] ',
    '["\\u0075fc"]',
    '["#ufc", " ufc", "ＵＦＣ"]',
    '[["ufc"], {"ufc": 1}, 5, null, "ufcTampa"]',
    '{"ufc": 1}',
    '"ufc"',
    '["ufc"] and more',
    "['ufc']",
    '["ufc"',
]

TEXTS = [
    None,
    "",
    " padded ",
    'a "quote", a comma',
    "two\r\nlines\\",
    "🥊" * 100,
    "é" * 101,
]

NUMERIC_STRINGS = [
    None,
    "",
    " 12 ",
    "-0.9",
    "+1.2e2",
    ".5",
    "7.",
    "1e",
    "1d",
    "0x1p3",
    "NaN",
    "1e999",
]
NUMERIC_STRINGS += [
    "1,204",
    "\t3",
    "2147483647.9",
    "2147483648",
    "-2147483648",
    "١٢",
    "1 2",
]


def _assign_ids(id_column: str, rows: list[dict]) -> list[dict]:
    return [{id_column: FIRST_ID + 3 * index, **row} for index, row in enumerate(rows)]


def _build_messages(
    start_time: datetime, values_by_topic: dict[str, list]
) -> list[dict]:
    messages = [
        (topic, value)
        for topic, values in values_by_topic.items()
        for value in [*values, *INVALID_JSON_OBJECTS]
    ]
    rows = [
        {
            "topic": topic,
            "kafka_partition": 9,
            "kafka_offset": index,
            "message_value": json.dumps(value) if isinstance(value, dict) else value,
            "broker_time": start_time + timedelta(seconds=index),
        }
        for index, (topic, value) in enumerate(messages)
    ]
    return _assign_ids("message_no", rows)


def _build_graph_tables() -> dict[str, list[dict]]:
    edges = [
        (LONG_MAX, -LONG_MAX - 1),
        (0, 0),
        (0, 0),
        (None, 5),
        (5, None),
        (-1, LONG_MAX),
    ]
    lines_by_dataset = {
        "007": [
            "1,2",
            "3,2",
            "4,2",
            "5 6",
            "+7 006 extra",
            "8  9",
            f"1 {LONG_MAX + 1}",
        ],
        "a b/c=é%": [
            '"1"\t2',
            "1\t2 ",
            "#1\t2",
            "1\t-0",
            'x "y',
            "x \\",
            "x #",
            "x\u2003NULL",
        ],
        "overflow": [f"{LONG_MAX + 1}\t1", f"{LONG_MAX},-{LONG_MAX + 1}", "1,2\t3"],
        "": ["1\t2", " # not a comment", "\u00a0", ""],
        "prose": ["nothing to see here"],
    }
    return {
        "graph_edges": [{"dataset": "", "source": s, "target": t} for s, t in edges]
        + [{"dataset": "one edge", "source": 1, "target": 2}, {"dataset": "no edge"}],
        "edge_lines": _assign_ids(
            "line_id",
            [
                {"dataset": d, "line": line}
                for d, lines in lines_by_dataset.items()
                for line in lines
            ],
        ),
    }


def _build_traffic_tables() -> dict[str, list[dict]]:
    base = {
        "atd_device_id": "odd é",
        "read_date": "2019-12-01T08:00:00",
        "record_id": "r",
    }
    base |= {
        "intersection_name": "A",
        "year": 2019,
        "month": 12,
        "day": 5,
        "hour": 8,
        "volume": 1,
    }
    overrides = [
        {"read_date": date and date.replace("2024-03", "2019-11")} for date in DATES
    ]
    overrides += [
        {"intersection_name": text, "direction": text, "hour": 9} for text in TEXTS
    ]
    overrides += [
        {"volume": volume, "hour": 3} for volume in (2**31 - 1, 2**31 - 1, 101, None)
    ]
    overrides += [
        {"volume": -1 if n == 0 else 0, "day": 20, "minute": -n} for n in range(8)
    ]
    overrides += [
        {"hour": -3, "month": 13, "year": -5, "day_of_week": -1},
        {"hour": 123, "day": -2},
    ]
    overrides += [
        {"atd_device_id": sensor, "day": 21} for sensor in ("", None, " ", "Ｚ", "🚦")
    ]
    readings = [base | override for override in overrides]
    non_finite_readings = [
        base | {"speed_average": speed, "day_of_week": 7} for speed in (NAN, INF, -INF)
    ]
    producer_metadata = {"kafka_timestamp": "2019-12-05T10:00:00", "data_type": "odd"}

    base_export = {name: str(value) for name, value in base.items()}
    exports = [
        base_export | {"volume": n, "speed_average": n, "bin_duration": n}
        for n in NUMERIC_STRINGS
    ]
    exports += [
        base_export | {"intersection_name": text, "record_id": text} for text in TEXTS
    ]
    exports += [
        base_export | {"heavy_vehicle": flag} for flag in ("TRUE", " true", "1", "")
    ]
    exports += [base_export | {"hour": "-3", "day": "-2"}, {}]
    points = [
        "POINT (1 2)",
        " 1\t2e1 3",
        "POINT (1e999 2)",
        "POINT (POINT (1) 2)",
        "POINT (1 x)",
    ]
    exports += [base_export | {"location": point} for point in points]

    mixed_type_values = [12.0, "12", "1.5", 2**31, 10**20, True, None, [1], "TRUE"]
    fields = ("volume", "speed_average", "heavy_vehicle", "sequence_id", "movement")
    base_metric = {
        "computation_timestamp": "t",
        "sensor_id": "odd",
        "date": "2019-12-05",
    }
    hourly = base_metric | {
        "metric_type": "hourly_average",
        "hour_key": "2019-12-05-01",
    }
    hourly |= {"intersection_name": 5, "hourly_avg_volume": 999, "total_volume": 9}
    peak = base_metric | {"metric_type": "daily_peak", "peak_intersection": None}
    alert = {
        "type": "HIGH_VOLUME",
        "sensor_id": "odd",
        "volume": 200,
        "timestamp": "2019-12-05",
    }
    messages = {
        "traffic_volume_data": readings
        + [base | dict.fromkeys(fields, value) for value in mixed_type_values]
        + [{}, {"nested": base}, base | {"atd_device_id": 7}, base | {"Volume": "x"}],
        "iot-processed-data": [
            hourly | {"record_count": count} for count in (3, 2, 3, 4.0, None)
        ]
        + [hourly, hourly | {"record_count": 1, "hour_key": ""}, {"metric_type": None}]
        + [peak | {"peak_volume": volume} for volume in (9999, 9999, "10000", 1e9)]
        + [peak | {"peak_volume": 99999, "date": "2019-12-05 "}],
        "traffic-alerts": [
            alert,
            alert | {"intersection": None, "threshold": "high"},
            hourly,
        ]
        + [
            alert | {"timestamp": None},
            alert | {"type": 1, "metric_type": "daily_peak"},
        ],
        "elsewhere": [base],
    }
    return {
        "traffic_readings": _assign_ids(
            "sequence_id",
            [r | producer_metadata for r in [*readings, *non_finite_readings, {}]],
        ),
        "traffic_exports": exports,
        "traffic_messages": _build_messages(
            datetime(2019, 12, 5, tzinfo=UTC), messages
        ),
    }


def _build_social_tables() -> dict[str, list[dict]]:
    valid_timestamp = "2024-03-09T23:00:01Z"
    posts = [{"hashtags": tags, "date_posted": valid_timestamp} for tags in HASHTAGS]
    posts += [{"hashtags": '["mma"]', "date_posted": date, "id": "0"} for date in DATES]
    posts += [
        {"hashtags": '["ufc"]', "description": text, "id": text} for text in TEXTS
    ]
    comments = [{"date_created": date, "num_likes": 1} for date in DATES]
    comments += [
        {"comment_text": text, "user_name": text, "post_id": text} for text in TEXTS
    ]
    counts = [
        (0, None),
        (4, 0),
        (4, 1),
        (9, 0),
        (-1, 11),
        (-1, 1),
        (LONG_MAX, LONG_MAX),
    ]
    comments += [
        {"date_created": valid_timestamp, "num_likes": likes, "num_replies": replies}
        for likes, replies in counts
    ]
    mixed_type_hashtags = [["UFC", 5], [["ufc"]], {"ufc": 1}, 5, json.dumps('["ufc"]')]
    messages = {
        "twitter": posts
        + [{"hashtags": tags, "date_posted": 5} for tags in mixed_type_hashtags],
        "facebook": comments
        + [{"num_likes": n} for n in (3.0, 0.5, 1e1, "3", True, [1], 10**20)],
        "elsewhere": [{"date_posted": "2030-01-01T00:00:00", "hashtags": ["ufc"]}],
    }
    return {
        "social_posts": _assign_ids("row_no", [*posts, {}, {"id": ""}]),
        "social_comments": _assign_ids("row_no", [*comments, {}, {"num_replies": 0}]),
        "social_messages": _build_messages(
            datetime(2024, 3, 9, 23, tzinfo=UTC), messages
        ),
    }


def _build_film_tables() -> dict[str, list[dict]]:
    nodes = [("", "User", "Alice"), ("b", "User", "Bob"), ("d", "User", "Dave")]
    nodes += [
        ("s", "Studio", "S"),
        ("m", "Movie", None),
        ("Ｚ", "User", None),
        ("🎬", "User", ""),
    ]
    friend_pairs = [
        ("", ""),
        ("", "b"),
        ("b", ""),
        ("b", "b"),
        ("", "s"),
        ("s", "d"),
        ("Ｚ", "🎬"),
    ]
    friend_pairs += [("", "gone"), ("gone", "Ｚ"), (None, ""), (None, None)]
    edges = [(*pair, "IS_FRIENDS_WITH") for pair in friend_pairs]
    edges += [("m", "b", "VIEWED"), ("s", "m", "ACTED_IN"), ("d", "s", "VIEWED")]
    edges += [("b", "d", "viewed"), ("b", "gone", "VIEWED"), ("d", "gone", "VIEWED")]
    edge_rows = [dict(zip(("src", "dst", "rel_type"), edge)) for edge in edges]
    return {
        "film_nodes": [dict(zip(("node_id", "label", "name"), node)) for node in nodes],
        "film_links": _assign_ids("edge_id", edge_rows),
    }


def _build_monitoring_tables() -> dict[str, list[dict]]:
    base = {
        "experiment_id": -1,
        "dataset": "odd",
        "started_at": datetime(2024, 1, 1, tzinfo=UTC),
    }
    measurements = [
        ("sample", 0.1, 2.0),
        ("sample", 0.1, 1.0),
        ("sample", 0.1, NAN),
        ("sample", 1.0, 14.0),
        ("sample", INF, 1.0),
        ("sample", NAN, 1.0),
        ("sample", 0.0, 1.0),
        ("baseline", 1.0, 10.0),
        ("baseline", 1.0, INF),
        ("Baseline", 1.0, 5.0),
        ("caching", 1.0, 12.0),
        ("caching", 1.0, -1.0),
        ("repartitioning", 1.0, None),
    ]
    runs = [
        base
        | {"config": config, "sample_size": size, "edges_processed": index - 1}
        | dict.fromkeys(("total_time_seconds", "analysis_time_seconds"), seconds)
        | {"in_degree_seconds": 1.0, "out_degree_seconds": (0.0, 4.0, NAN)[index % 3]}
        for index, (config, size, seconds) in enumerate(measurements)
    ]
    logs = {
        "ifstat": [
            ":: 1 2.5",
            "\t1:2:3  1  2 ",
            "1:2 1 2",
            "1:2:3:4 1 2",
            "::3 1. 2",
            "::1 -1 2",
        ],
        "iostat": [
            "sda 1 2 3",
            "Device %util wkB/s rkB/s",
            "  sda 1 2 3",
            "sda 1 2 3",
            "SDA 1 2 3",
            "sda 1 2",
            "vdb 1 2,5 3",
            " Device rkB/s wkB/s %util",
            "nvme0 4 5 6.5",
            "Device rkB/s wkB/s %ut",
            "sda 7 8 9",
        ],
        "top": [
            "%Cpu(s): 1.0 us, 2.0 id",
            "top -",
            "%Cpu(s): 3.0 us, 4,0 id",
            "MiB Mem : 1.2.3 used",
            "%Cpu(s):100.0 us,  0.0 ni,0.0id",
            "MiB Mem : 9.0 used",
            "top - 00:00:01 %Cpu(s) 5.0 us 6.0 id MiB Mem 7.0 used",
            "top - 00:00:02",
        ],
        "vmstat": ["1:2:3 1 2"],
    }
    labels = {"run_id": FIRST_ID, "dataset": "odd/é", "variant": "before"}
    log_rows = [
        labels | {"tool": tool, "line": line}
        for tool, tool_lines in logs.items()
        for line in tool_lines
    ]
    log_rows.append(
        labels | {"run_id": FIRST_ID + 3, "tool": "top", "line": "", "variant": "other"}
    )
    return {
        "job_runs": _assign_ids("run_id", runs),
        "monitor_lines": _assign_ids("line_id", log_rows),
    }


def build_edge_case_rows() -> dict[str, list[dict]]:
    """Return edge-case rows keyed by table name. Columns omitted from a row are null."""
    builders = (
        _build_graph_tables,
        _build_traffic_tables,
        _build_social_tables,
        _build_film_tables,
        _build_monitoring_tables,
    )
    return {name: rows for builder in builders for name, rows in builder().items()}

"""Query tests on small synthetic inputs with hand-computed results, covering boundaries and ties."""

import math
from collections import Counter
from datetime import UTC, datetime, timedelta

import pytest

from flowtally.degrees import queries as degrees
from flowtally.films import queries as films
from flowtally.monitoring import queries as monitoring
from flowtally.social import queries as social
from flowtally.sources.tables import SCHEMAS
from flowtally.traffic import queries as traffic
from tests.support import add_parquet_file, assert_rows

START_TIME = datetime(2024, 3, 9, 22)
DAY = "2024-01-05"


@pytest.fixture
def given(spark, tmp_path):
    """Provide a helper that writes input tables and returns a function to run a query on them."""

    def write_tables(**tables):
        for name, records in tables.items():
            add_parquet_file(tmp_path / f"{name}.parquet", records, SCHEMAS[name])
        return lambda query: query(spark, str(tmp_path))

    return write_tables


def at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def readings(*overrides):
    base = {"atd_device_id": "s", "read_date": "x", "year": 2024, "month": 1, "day": 5}
    return [
        base | {"sequence_id": 10 * n} | override
        for n, override in enumerate(overrides, 1)
    ]


def test_degrees_count_duplicates_and_self_loops_but_skip_null_endpoints(given):
    edges = [
        ("g", 1, 2),
        ("g", 1, 2),
        ("g", 2, 2),
        ("g", 2, 3),
        ("g", None, 3),
        ("h", 2, 1),
    ]
    run = given(graph_edges=edges)
    assert_rows(run(degrees.out_degree), [("g", 1, 2), ("g", 2, 2), ("h", 2, 1)])
    assert_rows(
        run(degrees.in_degree_partitioned), [("g", 2, 3), ("g", 3, 1), ("h", 1, 1)]
    )
    assert_rows(
        run(degrees.node_degrees),
        [
            ("g", 1, 0, 2),
            ("g", 2, 3, 2),
            ("g", 3, 1, 0),
            ("h", 1, 1, 0),
            ("h", 2, 0, 1),
        ],
    )


def make_graph_from_degrees(name, node_counts_by_degree):
    in_degrees = Counter(node_counts_by_degree).elements()
    return [
        (name, 0, node) for node, degree in enumerate(in_degrees) for _ in range(degree)
    ]


def test_top_degrees_and_quantiles(given):
    run = given(
        graph_edges=make_graph_from_degrees(
            "g", {1: 2, 2: 8, 3: 2, 4: 5, 5: 1, 6: 1, 9: 1}
        )
    )
    top = [(2, 8, 40.0), (4, 5, 25.0), (1, 2, 10.0), (3, 2, 10.0), (5, 1, 5.0)]
    assert_rows(
        run(degrees.top_degrees), [("g", n, *row) for n, row in enumerate(top, 1)]
    )
    assert_rows(
        run(degrees.degree_quantiles),
        [("g", "in", 20, 9, 3.2, 2, 6), ("g", "out", 1, 64, 64.0, 64, 64)],
    )


def test_power_law_fit_skips_flat_distributions(given):
    run = given(
        graph_edges=make_graph_from_degrees("g", {1: 16, 2: 4, 4: 1})
        + make_graph_from_degrees("flat", {1: 2, 3: 2})
    )
    assert_rows(run(degrees.degree_power_law_fit), [("g", 3, -2.0, math.log(16), 1.0)])


def test_pagerank_matches_ten_reference_iterations(given):
    edges = [(1, 2), (1, 2), (1, 3), (2, 2), (2, 1), (4, 3)]
    out_degrees, ranks = Counter(a for a, _ in edges), dict.fromkeys((1, 2, 3, 4), 0.25)
    for _ in range(10):
        contribs = {
            n: sum(ranks[a] / out_degrees[a] for a, b in edges if b == n) for n in ranks
        }
        ranks = {n: 0.15 / 4 + 0.85 * (contribs[n] + ranks[3] / 4) for n in ranks}
    run = given(graph_edges=[("g", *edge) for edge in edges] + [("loop", 1, 1)])
    expected = [("g", n, degree, ranks[n]) for n, degree in zip(ranks, (1, 3, 2, 0))]
    assert_rows(run(degrees.graph_pagerank), [*expected, ("loop", 1, 1, 1.0)])


def test_edge_file_profile_and_parser_reconciliation(given):
    lines = ["# é", " #", " ", "1\t2", "1\t02", "3\t4\t5", "6 7"]
    run = given(edge_lines=[(n, "g", line) for n, line in enumerate(lines)])
    assert_rows(run(degrees.edge_file_profile), [("g", 7, 5, 30, 30 / 2**20)])
    assert_rows(
        run(degrees.edge_scan_tokens),
        [("g", "#", "é"), ("g", "1", "2"), ("g", "1", "02"), ("g", "6", "7")],
    )
    differences = [("2", 2, 1), ("02", 0, 1), ("4", 1, 0), ("7", 0, 1), ("é", 0, 1)]
    assert_rows(
        run(degrees.edge_parser_reconciliation), [("g", *row) for row in differences]
    )


def test_undirected_friendships_and_movie_recommendations(given):
    nodes = (
        [(n, "User") for n in "abc"]
        + [("x", "Actor")]
        + [(n, "Movie", n * 2) for n in "12345"]
    )
    friends = [
        (a, b, "IS_FRIENDS_WITH") for a, b in ("ab", "ba", "ca", "aa", "ax", "a?")
    ]
    views = ["a1-", "b15", "b22", "b24", "c29", "b3-", "b43", "c53", "x35", "bx5"]
    edges = friends + [
        (a, b, "VIEWED", None if n == "-" else int(n)) for a, b, n in views
    ]
    run = given(
        film_nodes=nodes, film_links=[(n, *edge) for n, edge in enumerate(edges)]
    )
    expected_edges = ["0ab", "0ba", "1ab", "1ba", "2ca", "2ac", "3aa", "4ax", "4xa"]
    assert_rows(
        run(films.undirected_friendships),
        [(int(n), a, b) for n, a, b in expected_edges],
    )
    assert_rows(
        run(films.friend_movie_recommendations),
        [
            ("a", 1, "2", "22", 2, 4.0),
            ("a", 2, "4", "44", 1, 3.0),
            ("a", 3, "5", "55", 1, 3.0),
            ("c", 1, "1", "11", 1, None),
        ],
    )


def test_final_traffic_metrics(given):
    run = given(
        traffic_readings=readings(
            {"volume": 9, "intersection_name": "Z", "minute": 14},
            {"volume": 9, "intersection_name": "A", "minute": 15},
            *[{"volume": None}] * 5,
            {"volume": -17, "intersection_name": "M"},
            {"volume": 0, "day": 6, "hour": 23},
            {"volume": 99, "read_date": ""},
        )
    )
    assert_rows(
        run(traffic.hourly_averages),
        [("s", f"{DAY}-00", "M", 1, 8, 0.13), ("s", "2024-01-06-23", None, 0, 1, 0.0)],
    )
    assert_rows(run(traffic.daily_peaks), [(DAY, 9, "Z", 10)])
    assert_rows(
        run(traffic.sensor_availability),
        [("s", DAY, 1, 96, 1.04, 2, 2.08), ("s", "2024-01-06", 1, 96, 1.04, 1, 1.04)],
    )


def test_dashboard_tables(given):
    records = [
        ("b", 1, 100, "B"),
        ("a", 1, 100, "a"),
        ("a", 0, 100, ""),
        ("c", 2, 101, "C"),
    ]
    records += [("a", 2, 25, "D"), ("b", 3, 10, "E"), ("c", 3, 0, "F")]
    columns = ("atd_device_id", "hour", "volume", "intersection_name")
    run = given(
        traffic_readings=readings(
            *[dict(zip(columns, r)) for r in records + records[-1:]]
        )
    )
    busiest = [
        ("c", 2, 101.0),
        ("a", 0, 100.0),
        ("a", 1, 100.0),
        ("b", 1, 100.0),
        ("a", 2, 25.0),
    ]
    assert_rows(
        run(traffic.busiest_hours),
        [
            (DAY, n, sensor, f"{DAY}-0{hour}", mean)
            for n, (sensor, hour, mean) in enumerate(busiest, 1)
        ],
    )
    assert_rows(
        run(traffic.hour_of_day_profile),
        [(DAY, 0, 1, 100.0), (DAY, 1, 2, 100.0), (DAY, 2, 2, 63.0), (DAY, 3, 2, 5.0)],
    )
    intersections = [("C", 101.0), ("B", 100.0), ("a", 100.0), ("D", 25.0), ("E", 10.0)]
    assert_rows(
        run(traffic.top_intersections_by_volume),
        [(DAY, n, *row) for n, row in enumerate(intersections, 1)],
    )
    bins = [("0-10", 1), ("11-25", 1), ("26-50", 0), ("51-100", 3), ("100+", 1)]
    assert_rows(
        run(traffic.volume_histogram), [(DAY, n, *row) for n, row in enumerate(bins, 1)]
    )
    availability = [("b", 1, 2.08), ("c", 2, 2.08), ("a", 3, 3.13)]
    assert_rows(
        run(traffic.availability_ranking),
        [(DAY, *row, 2.43, 3.13, 2.08) for row in availability],
    )


def test_outages_span_midnight_but_not_dates_without_readings(given):
    run = given(
        traffic_readings=readings(
            *[{"minute": minute} for minute in (None, 14, 15, 45)],
            {"day": 6, "hour": 23, "minute": 59},
            {"day": 9, "hour": 12, "atd_device_id": "t"},
            {"day": 7, "hour": 24},
            {"day": 32},
            {"day": 7, "minute": -1, "atd_device_id": "never valid"},
        )
    )
    outages = [
        ("s", 2, 3),
        ("s", 4, 191),
        ("s", 384, 480),
        ("t", 0, 192),
        ("t", 384, 432),
        ("t", 433, 480),
    ]
    start = datetime(2024, 1, 5)
    interval = timedelta(minutes=15)
    assert_rows(
        run(traffic.sensor_outages),
        [
            (sensor, start + a * interval, start + b * interval, b - a)
            for sensor, a, b in outages
        ],
    )


def test_interim_summaries_are_emitted_every_ten_rows(given):
    rows = [{"volume": 3, "speed_average": 5.0}] * 8 + [{"speed_average": math.nan}] * 2
    run = given(
        traffic_readings=readings(*rows, *[{"volume": 1, "atd_device_id": None}] * 19)
    )
    assert_rows(
        run(traffic.interim_summaries),
        [(10, 100, 24, 4.0, 2.4), (20, 200, 34, 2.0, 1.7)],
    )


def test_coordinate_parsing_and_timestamp_formatting(given):
    points = {"POINT (-41.5 2e1 9)": (20.0, -41.5), " 1\t2 ": (2.0, 1.0)}
    points |= dict.fromkeys(["POINT(1 2)", "POINT (1)", "1 NaN", None], (None, None))
    run = given(
        traffic_exports=[{"record_id": "r", "location": text} for text in points],
        traffic_readings=readings(
            {
                "read_date": "2024-01-05T08:07:06.5+09:00",
                "hour": 8,
                "minute": 7,
                "day_of_week": 6,
            },
            {"read_date": "2024-02-30T00:00:00", "day_of_week": 7},
            {"read_date": None, "year": None},
        ),
    )
    assert_rows(
        run(traffic.export_coordinates),
        [("r", text, *xy) for text, xy in points.items()],
    )
    assert_rows(
        run(traffic.reading_display),
        [
            (10, "2024-01-05 08:07:06", "08:07", "1/5/2024", "Sunday"),
            (20, "2024-02-30T00:00:00", "00:00", "1/5/2024", "Day 7"),
            (30, "N/A", "00:00", "1/5/0", "Monday"),
        ],
    )


def test_exported_posts(given):
    posts = [
        (
            1,
            "p",
            None,
            "x" * 81,
            '"2024-03-09T22:00:04.999Z"',
            '["UFC", "cats", "ufc", "mma"]',
        ),
        (2, "p", "Kim", "x" * 80, "2024-03-09T23:00:05+01:00", '["ufc"]'),
        (3, "p", "Kim", None, None, '["espn"]'),
        (4, "p", "Kim", None, "2024-03-09T22:00:00", '[" ufc", ["ufc"]]'),
    ]
    run = given(social_posts=posts)
    assert_rows(
        run(social.target_hashtag_posts),
        [
            (
                1,
                "unknown",
                "2024-03-09T22:00:04",
                ["ufc", "ufc", "mma"],
                "x" * 80 + "...",
            ),
            (2, "Kim", "2024-03-09T23:00:05", ["ufc"], "x" * 80),
            (3, "Kim", "", ["espn"], ""),
        ],
    )
    assert_rows(
        run(social.hashtag_window_backfill),
        [
            (at(0), at(5), "ufc", 2, 1),
            (at(0), at(5), "mma", 1, 1),
            (at(5), at(10), "ufc", 1, 1),
        ],
    )


def test_exported_comments(given):
    counts = [
        (0, 9, 1),
        (1, 0, 9),
        (2, 5, None),
        (3, 2, 2),
        (29.9, None, 1),
        (30, -1, 1),
    ]
    comments = [
        (n, "p", "Kim", "ok", at(s).isoformat(), *rest)
        for n, (s, *rest) in enumerate(counts)
    ]
    run = given(social_comments=[*comments, (6, None, None, "é" * 101, None, 1), (7,)])
    assert_rows(
        run(social.comment_window_backfill),
        [(at(0), at(30), 5, 3, 1, 2, 2, 0), (at(30), at(60), 1, 0, 0, 0, 0, 1)],
    )
    assert_rows(
        run(social.comment_previews).filter("row_no > 4"),
        [
            (5, False, "Kim | 2024-03-09T22:00:30 | -1 | 1 | ok"),
            (6, True, f"Unknown |  | 1 | 0 | {'é' * 100}..."),
        ],
    )


def test_social_event_times_running_totals_and_late_message_audit(given):
    def make_post(seconds, tags='["MMA"]'):
        return (
            "twitter",
            f'{{"date_posted": "{at(seconds).isoformat()}", "hashtags": {tags}}}',
        )

    messages = [
        make_post(9.9999),
        make_post(1, "[]"),
        make_post(10, r'"[\"ufc\"]"'),
        make_post(4, "null"),
        make_post(5, "1"),
    ]
    messages += [
        ("facebook", text)
        for text in ('{"num_likes": "3"}', None, '{"num_likes": 3.0}')
    ]
    sent_at = at(2).replace(tzinfo=UTC)
    run = given(
        social_messages=[
            (n, t, 0, n, None, v, sent_at) for n, (t, v) in enumerate(messages)
        ]
    )
    epoch_ms = int(sent_at.timestamp() * 1000)
    assert_rows(
        run(social.social_event_times).filter("message_no in (0, 6)"),
        [
            (0, "twitter", at(9.999), epoch_ms + 7999, False),
            (6, "facebook", at(2), epoch_ms, True),
        ],
    )
    messages_by_counter = {
        "matching_posts": (0, 2),
        "total_comments": (5, 6, 7),
        "liked_comments": (7,),
    }
    assert_rows(
        run(social.running_social_totals),
        [
            (name, n, total)
            for name in messages_by_counter
            for total, n in enumerate(messages_by_counter[name], 1)
        ],
    )
    windows = [
        ("twitter", 0, 5, 1, 1),
        ("twitter", 5, 10, 2, 0),
        ("twitter", 10, 15, 1, 0),
    ]
    assert_rows(
        run(social.late_message_audit),
        [
            (t, at(a), at(b), *counts)
            for t, a, b, *counts in [*windows, ("facebook", 0, 60, 3, 0)]
        ],
    )


def test_monitor_log_parsing_and_run_metrics(given):
    logs = {
        "ifstat": [
            "HH:MM:SS in out",
            "23:59:59 7.5 2",
            "00:00:00 n/a 1",
            "00:00:01 1,5 2",
            "00:00:02 3 4",
        ],
        "iostat": [
            "sda 1 2 3",
            "Device %util wkB/s rkB/s",
            "vda 1 2 3",
            "loop0 1 2 3",
            "sdb 4 5",
        ],
        "top": [
            "%Cpu(s): 0.0 ni,100.0 id",
            "%Cpu(s): 40.0 id",
            "MiB Mem : 9.0 total, 5.5 used",
        ],
    }
    lines = [(tool, line) for tool in logs for line in logs[tool]]
    base = {"dataset": "g", "edges_processed": 4000, "analysis_time_seconds": 1.0}
    runs = [
        (1, "sample", 2.0),
        (2, "baseline", 2.0),
        (3, "caching", 0.0),
        (4, "caching", math.inf),
    ]
    run = given(
        monitor_lines=[(n, 1, "g", "before", *line) for n, line in enumerate(lines)],
        job_runs=[
            base | dict(zip(("run_id", "config", "total_time_seconds"), r))
            for r in runs
        ],
    )
    assert_rows(
        run(monitoring.network_log_samples),
        [(1, 1, "g", 1, "23:59:59", 7.5, 2.0), (4, 1, "g", 2, "00:00:02", 3.0, 4.0)],
    )
    assert_rows(
        run(monitoring.disk_log_samples), [(7, 1, "g", 1, "vda", 3.0, 2.0, 1.0)]
    )
    assert_rows(
        run(monitoring.run_resource_profile),
        [(1, "g", "sample", 2.0, 30.0, 60.0, 5.5, 7.5)],
    )
    assert_rows(
        run(monitoring.run_throughput).drop("dataset", "config"),
        [(1, 4000.0, 500.0), (2, 2000.0, 500.0), (3, 0.0, 0.0), (4, None, None)],
    )

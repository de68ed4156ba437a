import json
import time
from datetime import UTC, datetime, timedelta

import pytest

from flowtally.social import chain, exports, windows
from flowtally.social.counters import build_comment_counter, build_post_counter
from flowtally.social.discovery import publish_typed
from flowtally.social.ingest import COMMENT_EXPORT, POST_EXPORT, publish_exports
from flowtally.social.messages import parse_posts
from flowtally.social.rules import COMMENTS, POSTS
from flowtally.sources.tables import MESSAGES_SCHEMA
from tests.support import assert_rows, delete_last_commit, create_dataframe, rows

START_TIME = datetime(2024, 3, 9, 22)

# All posts and comments in this file are synthetic test data.
POSTS_CSV = '''\
id,description,date_posted,hashtags,stats.views
7,"two
lines, é 🥊","""2024-03-09T22:00:00Z""","[""UFC""]",12
,,,,
,plain,,[],
'''
COMMENTS_CSV = """\
post_id,user_name,comment_text,date_created,num_likes,num_replies
p,Kim,nice,,3,
p,Lee,meh,,,
"""


def at(seconds):
    return START_TIME + timedelta(seconds=seconds)


def post(seconds, *tags):
    return {"date_posted": at(seconds).isoformat(), "hashtags": list(tags)}


def make_comment(seconds, **fields):
    return {"date_created": at(seconds).isoformat(), **fields}


@pytest.fixture
def csv_files(tmp_path):
    (tmp_path / "posts.csv").write_text(POSTS_CSV)
    (tmp_path / "comments.csv").write_text(COMMENTS_CSV)
    return str(tmp_path / "posts.csv"), str(tmp_path / "comments.csv")


def test_windows_emit_once_and_totals_include_late_posts(log, outputs):
    def process_posts(*posts):
        log.deliver(POSTS, posts)
        counter = build_post_counter(log.source, outputs, windows.POST_COUNTS)
        counter.job().drain()
        return counter

    # A post without a tracked tag advances the watermark just enough to close the first window.
    counter = process_posts(
        post(1, "UFC", "ufc"), post(4.999, "mma"), post(5, "ufc"), post(10, "other")
    )
    assert_rows(counter.closed(windows.matching_posts), [(at(0), at(5), 2)])
    assert counter.closed(windows.hashtag_occurrences).count() == 2
    assert_rows(counter.closed(windows.throughput), [])

    for name in ("events", "totals", "matching_posts"):
        delete_last_commit(outputs, name)
    counter = process_posts(post(2, "ufc"), post(9, "espn"), post(15))
    assert_rows(
        counter.closed(windows.matching_posts), [(at(0), at(5), 2), (at(5), at(10), 2)]
    )
    assert_rows(
        counter.closed(windows.hashtag_occurrences).drop("window_end"),
        [(at(0), "ufc", 2), (at(0), "mma", 1), (at(5), "ufc", 1), (at(5), "espn", 1)],
    )
    assert_rows(counter.closed(windows.throughput), [(at(0), at(10), 5, 0.5)])
    assert_rows(counter.totals(), [(7, 5)])
    assert counter.notices().count() == 5


def test_hashtag_parsing_tolerates_invalid_elements_and_rejects_trailing_text(spark):
    expected = {
        '["ufc",{"a":1,"a":2}]': True,
        json.dumps('["ufc",{"a":1,"a":2}]'): True,
    }
    expected[json.dumps('["ufc"],"x":1')] = False
    records = [
        {"message_no": n, "message_value": f'{{"hashtags":{v}}}'}
        for n, v in enumerate(expected)
    ]
    posts = parse_posts(create_dataframe(spark, records, MESSAGES_SCHEMA))
    assert_rows(posts.select("message_no", "hit"), enumerate(expected.values()))


def test_counter_results_are_empty_before_first_run(log, outputs):
    counter = build_post_counter(log.source, outputs, windows.POST_COUNTS)
    assert_rows(counter.closed(windows.throughput), [])
    assert_rows(counter.notices(), [])
    assert_rows(counter.totals(), [(0, 0)])


def test_malformed_comment_uses_broker_timestamp_and_emits_error_notice(log, outputs):
    liked = make_comment(
        1, user_name="Kim", num_likes=4.0, num_replies=1, comment_text="lovely"
    )
    broker_time = at(31).replace(tzinfo=UTC)
    log.deliver(
        COMMENTS,
        [liked, make_comment(2, num_likes="3"), "not json", make_comment(65)],
        broker_time,
    )
    counter = build_comment_counter(
        log.source, outputs, windows.COMMENT_COUNTS, preview_length=4
    )
    counter.job().drain()
    assert_rows(counter.closed(windows.comments_per_minute), [(at(0), at(60), 3)])
    assert_rows(counter.closed(windows.popular_comments), [(at(0), at(30), 1)])
    assert_rows(
        counter.closed(windows.engagement_classes).drop("window_end"),
        [(at(0), "medium_engagement", 1), (at(0), "error", 1), (at(30), "error", 1)],
    )
    notices = dict(rows(counter.notices()))
    assert notices[1] == "Kim | 2024-03-09T22:00:01 | 4 | 1 | love..."
    assert notices[3] == "ERROR: no JSON object: not ..."


def test_live_counter_updates_totals_as_posts_arrive(spark, log, outputs):
    counter = build_post_counter(log.source, outputs, tracked=["Spark"])

    def wait_for_totals(expected):
        deadline = time.monotonic() + 120
        while rows(counter.totals()) != [expected]:
            assert time.monotonic() < deadline

    with counter.job(console=True).live("200 milliseconds"):
        log.deliver(POSTS, [post(0, "SPARK"), post(1, "ufc")])
        wait_for_totals((2, 1))
        log.deliver(POSTS, [post(2, "spark")])
        wait_for_totals((3, 2))
    assert not spark.streams.active


def test_failed_export_does_not_block_other_exports(spark, broker, csv_files, caplog):
    paths = {COMMENT_EXPORT: csv_files[1] + ".absent", POST_EXPORT: csv_files[0]}
    published = publish_exports(spark, broker, paths)
    assert {kind: result.sent for kind, result in published.items()} == {POST_EXPORT: 2}
    assert "could not be loaded" in caplog.text

    first, second = broker.read(POSTS).orderBy("message_no").collect()
    assert (first.message_key, second.message_key) == ("7", "record_1")
    assert (
        "é 🥊" in first.message_value
        and json.loads(second.message_value)["_record_id"] == 2
    )
    payload = json.loads(first.message_value)
    assert datetime.fromisoformat(payload.pop("_processed_timestamp"))
    assert payload == {
        "id": "7",
        "description": "two\nlines, é 🥊",
        "date_posted": "2024-03-09T22:00:00Z",
        "hashtags": '["UFC"]',
        "stats.views": 12,
        "_source": "twitter",
        "_record_id": 0,
    }


def test_load_and_count_is_idempotent(broker, outputs, csv_files):
    for _ in range(2):
        totals = chain.load_and_count(*csv_files, broker, outputs)
        assert_rows(totals, [("twitter", 2, 2, 1), ("facebook", 2, 2, 1)])
        assert broker.read(POSTS, COMMENTS).count() == 4


def test_finds_frequent_hashtags_in_long_tail_distribution(spark):
    tag_lists = [
        [f"rare {n}", "ÉTÉ" if n % 99 == 0 else "", "a" * (n % 250 == 0)]
        for n in range(9900)
    ]
    posts = create_dataframe(
        spark, [(json.dumps(tags),) for tags in tag_lists], "hashtags string"
    )
    assert_rows(exports.find_frequent_hashtags(posts), [("été", 100)])
    assert_rows(exports.find_frequent_hashtags(posts.limit(0)), [])


def test_schema_inference_selects_narrowest_compatible_type(spark, broker, tmp_path):
    max_long = 2**63 - 1
    lines = [
        "whole,a.b,wide,word,void",
        f" +7 ,3.0,{max_long + 1},1,",
        ',"",,,',
        f"{max_long},3,1, 1,",
        ",,,N/A,",
    ]
    (tmp_path / "t.csv").write_text("\r\n".join(lines))
    paths = {"absent": str(tmp_path / "absent.csv"), "t": str(tmp_path / "t.csv")}
    assert_rows(
        publish_typed(spark, broker, paths),
        [
            ("t", "whole", "integer", 3, 1, 3, 0.0, float(max_long)),
            ("t", "a.b", "number", 3, 1, 2, 0.0, 3.0),
            ("t", "wide", "number", 3, 1, 3, 0.0, float(max_long)),
            ("t", "word", "text", 3, 0, 3, None, None),
            ("t", "void", "integer", 3, 3, 1, 0.0, 0.0),
        ],
    )
    second = broker.read("t").orderBy("message_no").collect()[1].message_value
    assert json.loads(second) == {
        "whole": max_long,
        "a.b": 3.0,
        "wide": 1.0,
        "word": " 1",
        "void": 0,
    }

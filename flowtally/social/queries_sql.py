"""DuckDB SQL equivalents of the queries in :mod:`flowtally.social.queries`."""

from flowtally.functions.duckdb_sql import (
    with_json_body,
    epoch_micros,
    has_non_null_field,
    json_of_type,
    number,
    string,
)


def _parse_tags(json_array: str) -> str:
    return f"""coalesce([lower(json_extract_string(tag, '$'))
        FOR tag IN json_extract({json_of_type(json_array, "ARRAY")}, '$[*]')
        IF json_type(tag) = 'VARCHAR'], [])"""


def extract_tracked_tags(json_array: str) -> str:
    """Build a SQL expression that extracts the tracked hashtags from a JSON array string."""
    return f"[name FOR name IN {_parse_tags(json_array)} IF name IN ('ufctampa', 'ufc', 'espn', 'mma')]"


def _strip_quotes(date: str) -> str:
    return f"""replace(coalesce({date}, ''), '"', '')"""


def _format_preview(text: str, length: int) -> str:
    return f"""coalesce(left({text}, {length}), '')
        || CASE WHEN length({text}) > {length} THEN '...' ELSE '' END"""


def _window(seconds: int | str) -> str:
    return f"""make_timestamp(floor(micros / 1000000 / ({seconds}))::BIGINT * ({seconds}) * 1000000)
        AS window_start, window_start + to_seconds({seconds}) AS window_end"""


def _classify_engagement(reactions: str) -> str:
    return f"""CASE WHEN {reactions} >= 10 THEN 'high_engagement'
        WHEN {reactions} >= 5 THEN 'medium_engagement'
        WHEN {reactions} >= 1 THEN 'low_engagement' ELSE 'zero_engagement' END"""


TARGET_HASHTAG_POSTS = f"""
SELECT * FROM (
    SELECT row_no, coalesce(user_posted, 'unknown') AS user_posted,
           left({_strip_quotes("date_posted")}, 19) AS date_text,
           {extract_tracked_tags("hashtags")} AS matched_tags, {_format_preview("description", 80)} AS preview
    FROM social_posts
) WHERE len(matched_tags) > 0
"""

COMMENT_PREVIEWS = f"""
SELECT row_no, coalesce(num_likes, 0) > 0 AS liked,
       concat_ws(' | ', coalesce(user_name, 'Unknown'), left({_strip_quotes("date_created")}, 19),
                 coalesce(num_likes, 0), coalesce(num_replies, 0), {_format_preview("comment_text", 100)})
           AS summary
FROM social_comments
WHERE coalesce(post_id, user_name, comment_text, date_created) IS NOT NULL
   OR coalesce(num_likes, num_replies) IS NOT NULL
"""

HASHTAG_WINDOW_BACKFILL = f"""
SELECT {_window(5)}, hashtag, count(*) AS occurrences, count(DISTINCT row_no) AS post_count
FROM (
    SELECT row_no, {epoch_micros("date")} AS micros, unnest({extract_tracked_tags("hashtags")}) AS hashtag
    FROM (SELECT *, {_strip_quotes("date_posted")} AS date FROM social_posts)
) WHERE micros IS NOT NULL GROUP BY ALL
"""

COMMENT_WINDOW_BACKFILL = f"""
SELECT {_window(30)}, count(*) AS comment_count,
       count(*) FILTER (num_likes > 0) AS popular_comments,
       count(*) FILTER (reactions >= 10) AS high_engagement,
       count(*) FILTER (reactions BETWEEN 5 AND 9) AS medium_engagement,
       count(*) FILTER (reactions BETWEEN 1 AND 4) AS low_engagement,
       count(*) FILTER (reactions <= 0) AS zero_engagement
FROM (
    SELECT num_likes, {epoch_micros("date")} AS micros,
           coalesce(num_likes, 0)::HUGEINT + coalesce(num_replies, 0) AS reactions
    FROM (SELECT *, {_strip_quotes("date_created")} AS date FROM social_comments)
) WHERE micros IS NOT NULL GROUP BY ALL
"""

APPROX_FREQUENT_HASHTAGS = f"""
SELECT hashtag, count(*) AS approx_occurrences
FROM (SELECT unnest({_parse_tags("hashtags")}) AS hashtag FROM social_posts)
WHERE hashtag <> '' GROUP BY hashtag QUALIFY count(*) * 200 > sum(count(*)) OVER ()
"""

EVENTS = f"""
SELECT *, coalesce(stated, epoch_us(broker_time)) AS micros
FROM (
    SELECT *, {epoch_micros("date")} AS stated, {extract_tracked_tags("all_tags")} AS tags
    FROM (
        SELECT *, json_extract_string(body, '$.hashtags') AS all_tags,
               CASE topic WHEN 'twitter' THEN {string("date_posted")}
                          ELSE {string("date_created")} END AS date,
               {number("num_likes")} AS likes, {number("num_replies")} AS replies
        FROM ({with_json_body("social_messages")}) WHERE topic IN ('twitter', 'facebook')
    )
)
"""

SOCIAL_EVENT_TIMES = f"""
SELECT message_no, topic, make_timestamp(millis * 1000) AS event_time, millis AS epoch_ms,
       stated IS NULL AS from_broker
FROM (SELECT *, (micros - (micros % 1000 + 1000) % 1000) // 1000 AS millis FROM ({EVENTS}))
"""

RUNNING_SOCIAL_TOTALS = f"""
WITH events AS ({EVENTS})
SELECT *, row_number() OVER (PARTITION BY counter ORDER BY message_no) AS running_total
FROM (
    SELECT 'matching_posts' AS counter, message_no
    FROM events WHERE topic = 'twitter' AND len(tags) > 0
    UNION ALL SELECT 'total_comments', message_no FROM events WHERE topic = 'facebook'
    UNION ALL SELECT 'liked_comments', message_no FROM events WHERE topic = 'facebook' AND likes > 0
)
"""

_TOPIC_WINDOW = _window("CASE topic WHEN 'twitter' THEN 5 ELSE 60 END")

LATE_MESSAGE_AUDIT = f"""
SELECT topic, window_start, window_end, count(*) FILTER (is_late IS NOT TRUE) AS on_time,
       count(*) FILTER (is_late) AS late
FROM (
    SELECT topic, {_TOPIC_WINDOW},
           max(micros) OVER earlier >= epoch_us(window_end) + 5000000 AS is_late
    FROM ({EVENTS})
    WINDOW earlier AS (
        PARTITION BY topic ORDER BY message_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
) GROUP BY ALL
"""


def _events_in_closed_windows(topic: str, seconds: int) -> str:
    return f"""(
        SELECT *, {_window(seconds)} FROM ({EVENTS}) WHERE topic = '{topic}'
        QUALIFY epoch_us(window_end) + 5000000 <= max(micros) OVER ()
    )"""


STREAM_HASHTAG_TOTAL = f"""
SELECT count(*) AS matching_posts FROM ({EVENTS}) WHERE topic = 'twitter' AND len(tags) > 0
"""

STREAM_POST_NOTICES = f"""
SELECT message_no,
       concat_ws(' | ', coalesce({string("user_posted")}, 'unknown'), left({_strip_quotes("date")}, 19),
                 all_tags, {_format_preview(string("description"), 80)}) AS notice
FROM ({EVENTS}) WHERE topic = 'twitter' AND len(tags) > 0
"""

STREAM_HASHTAG_WINDOWS = f"""
SELECT window_start, window_end, count(*) AS post_count
FROM {_events_in_closed_windows("twitter", 5)} WHERE len(tags) > 0 GROUP BY ALL
"""

STREAM_HASHTAG_METRICS = f"""
SELECT 'posts' AS metric, window_start, window_end, post_count AS total, NULL::DOUBLE AS per_second
FROM ({STREAM_HASHTAG_WINDOWS})
UNION ALL
SELECT hashtag, window_start, window_end, count(*), NULL
FROM (SELECT *, unnest(tags) AS hashtag FROM {_events_in_closed_windows("twitter", 5)}) GROUP BY ALL
UNION ALL
SELECT 'throughput', window_start, window_end, count(*), count(*) / 10
FROM {_events_in_closed_windows("twitter", 10)} WHERE len(tags) > 0 GROUP BY ALL
"""

STREAM_COMMENT_TOTALS = f"""
SELECT count(*) AS total_comments, count(*) FILTER (likes > 0) AS liked_comments
FROM ({EVENTS}) WHERE topic = 'facebook'
"""

STREAM_COMMENT_WINDOWS = f"""
SELECT 'comments_per_minute' AS metric, window_start, window_end, count(*) AS comment_count
FROM {_events_in_closed_windows("facebook", 60)} GROUP BY ALL
UNION ALL
SELECT 'popular_comments', window_start, window_end, count(*)
FROM {_events_in_closed_windows("facebook", 30)} WHERE likes > 0 GROUP BY ALL
"""

STREAM_COMMENT_ENGAGEMENT = f"""
SELECT window_start, window_end,
       CASE WHEN body IS NULL OR ({has_non_null_field("num_likes")} AND likes IS NULL)
                 OR ({has_non_null_field("num_replies")} AND replies IS NULL) THEN 'error'
            ELSE {_classify_engagement("coalesce(likes, 0) + coalesce(replies, 0)")} END AS engagement,
       count(*) AS comment_count
FROM {_events_in_closed_windows("facebook", 30)} GROUP BY ALL
"""

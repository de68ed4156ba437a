"""DuckDB SQL equivalents of the queries in :mod:`flowtally.traffic.queries`."""

from flowtally.functions.duckdb_sql import (
    with_json_body,
    decimal_number,
    epoch_micros,
    integer,
    has_non_null_field,
    number,
    string,
    rounded_ratio,
    words,
)

_HOURLY_AVG_EXPR = (
    f"{rounded_ratio('total_volume', 'record_count')} AS hourly_avg_volume"
)
_TOTALS_EXPR = "sum(volume)::BIGINT AS total_volume, count(*) AS record_count"
_FINITE_SPEED_EXPR = "CASE WHEN isfinite(speed_average) THEN speed_average END"
_NUMERIC_FIELDS = ("volume", "year", "month", "day", "hour")


def _availability_percentage_sql(count_column: str) -> str:
    return rounded_ratio(f"{count_column} * 100", "96")


def _valid_readings_sql(relation: str) -> str:
    return f"""
    SELECT * REPLACE (coalesce(volume, 0)::BIGINT AS volume, coalesce(hour, 0) AS hour),
           atd_device_id AS sensor_id,
           printf('%d-%02d-%02d', coalesce(year, 0), coalesce(month, 0), coalesce(day, 0)) AS date,
           date || printf('-%02d', coalesce(hour, 0)) AS hour_key
    FROM {relation} WHERE atd_device_id <> '' AND read_date <> ''
    """


def _running_metrics_sql(readings_sql: str) -> str:
    return f"""
    WITH own_hour AS (
        SELECT *, (sum(volume) OVER so_far)::BIGINT AS total_volume,
               count(*) OVER so_far AS record_count
        FROM ({readings_sql}) WINDOW so_far AS (PARTITION BY sensor_id, hour_key ORDER BY sequence_id)
    ),
    counted AS MATERIALIZED (
        SELECT *,
            count(*) FILTER (record_count = 1)
                OVER (PARTITION BY sensor_id ORDER BY sequence_id) AS hours_seen,
            count(*) FILTER (record_count = 1)
                OVER (PARTITION BY sensor_id, date ORDER BY sequence_id) AS received_windows,
            volume > greatest(0, max(volume) OVER (PARTITION BY date ORDER BY sequence_id
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS is_peak
        FROM own_hour
    ),
    last_three AS (
        SELECT r.sequence_id, r.sensor_id, opener.hour_key
        FROM (SELECT *, hours_seen - unnest([0, 1, 2]) AS wanted FROM counted) r
        JOIN counted opener ON opener.sensor_id = r.sensor_id AND opener.hours_seen = r.wanted
        WHERE opener.record_count = 1
    ),
    recent AS (
        SELECT l.sequence_id, avg(c.total_volume / c.record_count) AS recent_average
        FROM last_three l ASOF JOIN counted c
          ON c.sensor_id = l.sensor_id AND c.hour_key = l.hour_key
         AND c.sequence_id <= l.sequence_id
        GROUP BY ALL
    )
    SELECT *, recent_average <> 0 AND volume < 0.3 * recent_average - 1e-9 AS is_drop
    FROM counted JOIN recent USING (sequence_id)
    """


_VALID_READINGS = _valid_readings_sql("traffic_readings")
_RUNNING_METRICS = _running_metrics_sql(_VALID_READINGS)

_HOURLY_AGGREGATES = f"""
SELECT *, {_HOURLY_AVG_EXPR}
FROM (
    SELECT sensor_id, date, hour, hour_key,
           arg_max_null(intersection_name, sequence_id) AS intersection_name, {_TOTALS_EXPR}
    FROM ({_VALID_READINGS}) GROUP BY ALL
)
"""

HOURLY_AVERAGES = f"SELECT * EXCLUDE (date, hour) FROM ({_HOURLY_AGGREGATES})"

DAILY_PEAKS = f"""
SELECT date, volume AS peak_volume, intersection_name AS peak_intersection, sequence_id
FROM ({_VALID_READINGS}) WHERE volume > 0
QUALIFY row_number() OVER (PARTITION BY date ORDER BY volume DESC, sequence_id) = 1
"""

SENSOR_AVAILABILITY = f"""
SELECT sensor_id, date, count(DISTINCT hour) AS received_windows, 96::BIGINT AS total_windows,
       {_availability_percentage_sql("received_windows")} AS availability_percentage,
       count(DISTINCT (hour, floor(coalesce(minute, 0) / 15))) AS received_quarters,
       {_availability_percentage_sql("received_quarters")} AS quarter_percentage
FROM ({_VALID_READINGS}) GROUP BY sensor_id, date
"""

HOURLY_AVERAGE_CHANGELOG = f"""
SELECT sequence_id, sensor_id, hour_key, intersection_name, total_volume, record_count, {_HOURLY_AVG_EXPR}
FROM ({_RUNNING_METRICS})
"""

DAILY_PEAK_CHANGELOG = f"""
SELECT sequence_id, date, volume AS peak_volume, intersection_name AS peak_intersection
FROM ({_RUNNING_METRICS}) WHERE is_peak
"""

AVAILABILITY_CHANGELOG = f"""
SELECT sequence_id, sensor_id, date, received_windows, 96::BIGINT AS total_windows,
       {_availability_percentage_sql("received_windows")} AS availability_percentage
FROM ({_RUNNING_METRICS}) WHERE received_windows % 10 = 0
"""

RECENT_AVERAGES = (
    f"SELECT sequence_id, sensor_id, volume, recent_average FROM ({_RUNNING_METRICS})"
)

TRAFFIC_ALERT_BACKFILL = f"""
WITH progress AS ({_RUNNING_METRICS})
SELECT sequence_id, 'HIGH_VOLUME' AS alert_type, sensor_id, intersection_name AS intersection,
       volume, 100::DOUBLE AS threshold, NULL::DOUBLE AS recent_average
FROM progress WHERE volume > 100
UNION ALL
SELECT sequence_id, 'VOLUME_DROP', sensor_id, intersection_name, volume, NULL, recent_average
FROM progress WHERE is_drop
"""

INTERIM_SUMMARIES = f"""
SELECT count(*) OVER so_far AS message_count, sequence_id,
       (sum(coalesce(volume, 0)) OVER so_far)::BIGINT AS total_volume,
       avg(coalesce({_FINITE_SPEED_EXPR}, 0)) OVER so_far AS avg_speed,
       total_volume / message_count AS avg_volume
FROM traffic_readings WINDOW so_far AS (ORDER BY sequence_id) QUALIFY message_count % 10 = 0
"""

READING_SUMMARY = f"""
SELECT count(*) AS data_points, coalesce(sum(volume), 0)::BIGINT AS total_volume,
       avg({_FINITE_SPEED_EXPR}) AS avg_speed,
       count(DISTINCT nullif(intersection_name, '')) AS unique_intersections,
       strftime(min(instant), '%Y-%m-%d %H:%M') AS first_time,
       strftime(max(instant), '%Y-%m-%d %H:%M') AS last_time
FROM (SELECT *, make_timestamp({epoch_micros("read_date")}) AS instant FROM traffic_readings)
"""

READING_DISPLAY = f"""
SELECT sequence_id,
       CASE WHEN ({epoch_micros("read_date")}) IS NULL THEN coalesce(read_date, 'N/A')
            ELSE replace(left(read_date, 19), 'T', ' ') END AS measured_at,
       printf('%02d:%02d', coalesce(hour, 0), coalesce(minute, 0)) AS time_bin,
       printf('%d/%d/%d', coalesce(month, 0), coalesce(day, 0), coalesce(year, 0)) AS date_text,
       CASE WHEN day_of_week NOT BETWEEN 0 AND 6 THEN 'Day ' || day_of_week
            ELSE dayname(DATE '2024-01-01' + coalesce(day_of_week, 0)) END AS day_name
FROM traffic_readings
"""

BUSIEST_HOURS = f"""
SELECT date,
       (row_number() OVER (PARTITION BY date ORDER BY hourly_avg_volume DESC, hour, sensor_id))::INT
           AS position,
       sensor_id, hour_key, hourly_avg_volume
FROM ({_HOURLY_AGGREGATES}) QUALIFY position <= 5
"""

HOUR_OF_DAY_PROFILE = f"""
SELECT date, hour, count(*) AS sensor_hours, avg(hourly_avg_volume) AS avg_volume
FROM ({_HOURLY_AGGREGATES}) GROUP BY ALL
"""

TOP_INTERSECTIONS_BY_VOLUME = f"""
SELECT date,
       (row_number() OVER (PARTITION BY date ORDER BY peak DESC, intersection_name))::INT
           AS position,
       intersection_name, peak AS max_hourly_volume
FROM (
    SELECT date, intersection_name, max(hourly_avg_volume) AS peak
    FROM ({_HOURLY_AGGREGATES}) WHERE intersection_name <> '' GROUP BY ALL
) QUALIFY position <= 5
"""

AVAILABILITY_RANKING = f"""
SELECT date, sensor_id,
       row_number() OVER (that_day ORDER BY availability_percentage, sensor_id) AS position,
       availability_percentage, avg(availability_percentage) OVER that_day AS day_average,
       max(availability_percentage) OVER that_day AS day_best,
       min(availability_percentage) OVER that_day AS day_worst
FROM ({SENSOR_AVAILABILITY}) WINDOW that_day AS (PARTITION BY date)
"""

VOLUME_HISTOGRAM = f"""
SELECT date, position, ['0-10', '11-25', '26-50', '51-100', '100+'][position] AS volume_range,
       count(*) FILTER (hourly_avg_volume > [0, 10, 25, 50, 100][position]
                        AND hourly_avg_volume <= [10, 25, 50, 100, 1e99][position]) AS sensor_hours
FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS position FROM ({_HOURLY_AGGREGATES})) GROUP BY date, position
"""

HOURLY_INCREMENTAL_MERGE = f"""
SELECT sensor_id, hour_key, {_TOTALS_EXPR}, {_HOURLY_AVG_EXPR},
       count(DISTINCT left(kafka_timestamp, 10)) AS loads,
       max(left(kafka_timestamp, 10)) AS last_load
FROM ({_VALID_READINGS}) GROUP BY sensor_id, hour_key
"""

STREAM_HOURLY_EXPIRY = f"""
WITH events AS (SELECT *, make_timestamp({epoch_micros("read_date")}) AS instant FROM ({_VALID_READINGS}))
SELECT sensor_id, date_trunc('hour', instant) AS hour_start, {_TOTALS_EXPR}, {_HOURLY_AVG_EXPR}
FROM events WHERE hour_start + INTERVAL 49 HOURS <= (SELECT max(instant) FROM events)
GROUP BY sensor_id, hour_start
"""

EXPORT_MISSING_VALUES = """
SELECT column_name, missing_values, (SELECT count(*) FROM traffic_exports) AS total_rows
FROM (
    UNPIVOT (SELECT count(*) - count(COLUMNS('(.*)')) AS "\\1" FROM traffic_exports)
    ON COLUMNS(*) INTO NAME column_name VALUE missing_values
)
"""

_POINT_PARTS = words("replace(replace(location, 'POINT (', ''), ')', '')")

EXPORT_COORDINATES = f"""
SELECT record_id, location, CASE WHEN x IS NOT NULL THEN y END AS latitude,
       CASE WHEN y IS NOT NULL THEN x END AS longitude
FROM (
    SELECT *, {decimal_number("parts[1]")} AS x, {decimal_number("parts[2]")} AS y
    FROM (SELECT *, {_POINT_PARTS} AS parts FROM traffic_exports)
)
"""


def _truncate_to_int_sql(column: str, default: int = 0) -> str:
    return f"coalesce(try_cast(trunc({decimal_number(column)}) AS INT), {default}) AS {column}"


TRAFFIC_EXPORT_CLEANING = f"""
SELECT nullif(record_id, '') AS record_id, nullif(atd_device_id, '') AS atd_device_id,
       nullif(read_date, '') AS read_date, nullif(intersection_name, '') AS intersection_name,
       nullif(direction, '') AS direction, nullif(movement, '') AS movement,
       coalesce(lower(heavy_vehicle) = 'true', false) AS heavy_vehicle, {_truncate_to_int_sql("volume")},
       {decimal_number("speed_average")} AS speed_average,
       {decimal_number("speed_stddev")} AS speed_stddev,
       {decimal_number("seconds_in_zone_average")} AS seconds_in_zone_average,
       {decimal_number("seconds_in_zone_stddev")} AS seconds_in_zone_stddev,
       {", ".join(map(_truncate_to_int_sql, ("month", "day", "year", "hour", "minute", "day_of_week")))},
       {_truncate_to_int_sql("bin_duration", 900)}, 'traffic_volume_measurement' AS data_type
FROM traffic_exports e
WHERE e.record_id IS NOT NULL AND e.atd_device_id IS NOT NULL AND e.intersection_name IS NOT NULL
"""

_CLEANED_READINGS = _valid_readings_sql(f"({TRAFFIC_EXPORT_CLEANING})")

TRAFFIC_EXPORT_TO_DAILY_SUMMARY = f"""
SELECT date, count(*) AS readings, count(DISTINCT sensor_id) AS sensors,
       sum(volume)::BIGINT AS total_volume, max(volume) FILTER (volume > 0) AS peak_volume,
       count(*) FILTER (volume > 100) AS high_volume_alerts, max(hour_mean) AS max_hourly_avg,
       count(DISTINCT (sensor_id, hour)) / sensors / 96 * 100 AS avg_availability
FROM (SELECT *, avg(volume) OVER (PARTITION BY sensor_id, hour_key) AS hour_mean FROM ({_CLEANED_READINGS}))
GROUP BY date
"""

STREAM_TRAFFIC_END_TO_END = f"""
SELECT sensor_id, hour_key, count(*) AS updates, {_TOTALS_EXPR}, {_HOURLY_AVG_EXPR}, max(peak) AS day_peak
FROM (SELECT *, max(volume) FILTER (volume > 0) OVER (PARTITION BY date) AS peak FROM ({_CLEANED_READINGS}))
GROUP BY sensor_id, hour_key
"""

_MESSAGES = with_json_body("traffic_messages")
_HAS_INVALID_NUMBER = " OR ".join(
    f"({has_non_null_field(name)} AND {name} IS NULL)" for name in _NUMERIC_FIELDS
)

_CLASSIFIED_MESSAGES = f"""
SELECT *, CASE WHEN body IS NULL THEN 'malformed'
               WHEN (atd_device_id <> '' AND read_date <> '') IS NOT TRUE THEN 'missing_field'
               WHEN {_HAS_INVALID_NUMBER} THEN 'bad_number' ELSE 'ok' END AS status
FROM (
    SELECT message_no AS sequence_id, body, {string("atd_device_id")} AS atd_device_id,
           {string("read_date")} AS read_date,
           {", ".join(f"{integer(name, 'INT')} AS {name}" for name in _NUMERIC_FIELDS)}
    FROM ({_MESSAGES}) WHERE topic = 'traffic_volume_data'
)
"""

_ACCEPTED_READINGS = _valid_readings_sql(
    f"(SELECT * EXCLUDE (body, status) FROM ({_CLASSIFIED_MESSAGES}) WHERE status = 'ok')"
)

READING_MESSAGE_TRIAGE = f"""
SELECT sequence_id AS message_no, status, a.sensor_id, a.read_date, a.volume::INT AS volume,
       a.date, a.hour_key
FROM ({_CLASSIFIED_MESSAGES}) LEFT JOIN ({_ACCEPTED_READINGS}) a USING (sequence_id)
"""

STREAM_TRAFFIC_PROCESSOR = f"""
WITH progress AS MATERIALIZED (SELECT *, {_HOURLY_AVG_EXPR} FROM ({_running_metrics_sql(_ACCEPTED_READINGS)}))
SELECT sequence_id AS message_no, 'hourly_average' AS kind, sensor_id, hourly_avg_volume AS amount
FROM progress
UNION ALL SELECT sequence_id, 'daily_peak', sensor_id, volume FROM progress WHERE is_peak
UNION ALL SELECT sequence_id, 'sensor_availability', sensor_id, received_windows
          FROM progress WHERE received_windows % 10 = 0
UNION ALL SELECT sequence_id, 'HIGH_VOLUME', sensor_id, volume FROM progress WHERE volume > 100
UNION ALL SELECT sequence_id, 'VOLUME_DROP', sensor_id, recent_average FROM progress WHERE is_drop
"""


def _stored(
    table: str, predicate: str, required_fields: dict, extra_columns: str = ""
) -> str:
    return f"""
    SELECT message_no, '{table}' AS table_name,
           {", ".join(f'{extract(name)} AS "{name}"' for name, extract in required_fields.items())} {extra_columns}
    FROM ({_MESSAGES}) WHERE {predicate} AND list_has_all(json_keys(body), {list(required_fields)})
    """


def _stored_metric_sql(table: str, metric_type: str, **required_fields) -> str:
    predicate = (
        f"topic = 'iot-processed-data' AND {string('metric_type')} = '{metric_type}'"
    )
    return _stored(
        table, predicate, required_fields | {"computation_timestamp": string}
    )


_STORED_HOURS = _stored_metric_sql(
    "hourly_averages",
    "hourly_average",
    sensor_id=string,
    intersection_name=string,
    hour_key=string,
    hourly_avg_volume=number,
    total_volume=integer,
    record_count=integer,
)
_STORED_PEAKS = _stored_metric_sql(
    "daily_peaks",
    "daily_peak",
    date=string,
    peak_volume=integer,
    peak_intersection=string,
)
_STORED_AVAILABILITY = _stored_metric_sql(
    "sensor_availability",
    "sensor_availability",
    sensor_id=string,
    date=string,
    availability_percentage=number,
    received_windows=integer,
    total_windows=integer,
)
_STORED_ALERTS = _stored(
    "traffic_alerts",
    "topic = 'traffic-alerts'",
    {"type": string, "sensor_id": string, "volume": integer, "timestamp": string},
    f""", CASE WHEN json_exists(body, '$.intersection') THEN {string("intersection")} ELSE '' END
            AS intersection,
        {number("threshold")} AS threshold, {number("recent_average")} AS recent_average""",
)

STREAM_METRIC_ROUTING = f"""
SELECT message_no, table_name, sensor_id, intersection_name, hour_key, hourly_avg_volume,
       total_volume, record_count, date, peak_volume, peak_intersection, availability_percentage,
       received_windows, total_windows, computation_timestamp, type AS alert_type, intersection,
       volume, threshold, recent_average, timestamp
FROM (
    {_STORED_HOURS} UNION ALL BY NAME {_STORED_PEAKS}
    UNION ALL BY NAME {_STORED_AVAILABILITY} UNION ALL BY NAME {_STORED_ALERTS}
)
"""

REJECTED_METRIC_MESSAGES = f"""
SELECT message_no, topic,
       CASE WHEN body IS NULL THEN 'malformed'
            WHEN topic = 'traffic-alerts' OR {string("metric_type")}
                 IN ('hourly_average', 'daily_peak', 'sensor_availability') THEN 'missing_field'
            ELSE 'unknown_type' END AS reason,
       message_value
FROM ({_MESSAGES}) ANTI JOIN ({STREAM_METRIC_ROUTING}) USING (message_no)
WHERE topic IN ('iot-processed-data', 'traffic-alerts')
"""

TRAFFIC_DAILY_REPORT = f"""
SELECT 'peak' AS section, (row_number() OVER (ORDER BY peak_volume DESC, message_no))::INT
           AS position,
       NULL::VARCHAR AS label, peak_intersection AS intersection, peak_volume::DOUBLE AS amount
FROM ({_STORED_PEAKS}) WHERE date = '2019-12-05' AND peak_volume IS NOT NULL QUALIFY position = 1
UNION ALL
SELECT 'busiest_hours', (row_number() OVER (ORDER BY hourly_avg_volume DESC, message_no))::INT AS n,
       hour_key, NULL, hourly_avg_volume
FROM ({_STORED_HOURS}) WHERE hour_key LIKE '2019-12-05%' AND hourly_avg_volume IS NOT NULL
QUALIFY n <= 5
UNION ALL
SELECT 'availability', unnest([1, 2, 3]), unnest(['average', 'best', 'worst']), NULL,
       unnest([avg(share), max(share), min(share)])
FROM (SELECT date, availability_percentage AS share FROM ({_STORED_AVAILABILITY}))
WHERE date = '2019-12-05' HAVING count(share) > 0
UNION ALL
SELECT 'alerts', (row_number() OVER (ORDER BY message_no DESC))::INT AS n, type, intersection,
       count(*) OVER ()
FROM ({_STORED_ALERTS}) WHERE timestamp LIKE '2019-12-05%' QUALIFY n <= 5
"""

STREAM_HOURLY_UPSERT = f"""
SELECT * FROM (
    SELECT {string("sensor_id")} AS sensor_id, {string("hour_key")} AS hour_key,
           {string("intersection_name")} AS intersection_name,
           {number("hourly_avg_volume")} AS hourly_avg_volume,
           {integer("total_volume")} AS total_volume, {integer("record_count")} AS record_count,
           message_no
    FROM ({_MESSAGES})
    WHERE topic = 'iot-processed-data' AND {string("metric_type")} = 'hourly_average'
)
WHERE COLUMNS(* EXCLUDE (intersection_name)) IS NOT NULL
QUALIFY row_number()
    OVER (PARTITION BY sensor_id, hour_key ORDER BY record_count DESC, message_no DESC) = 1
"""

STREAM_TRAFFIC_TOTALS = f"""
SELECT count(*) AS message_count,
       coalesce(sum({integer("volume", "INT")}), 0)::BIGINT AS total_volume,
       avg(coalesce({number("speed_average")}, 0)) AS avg_speed,
       total_volume / nullif(message_count, 0) AS avg_volume
FROM ({_MESSAGES}) WHERE topic = 'traffic_volume_data' AND body IS NOT NULL
"""


def _archive_string_columns_sql(*names: str) -> str:
    return ", ".join(f"nullif({string(name)}, '') AS {name}" for name in names)


def _archive_numeric_columns_sql(sql_type: str, *names: str) -> str:
    pattern = r"-?(0|[1-9]\d*)" + (
        r"(\.\d+)?([eE][+-]?\d+)?" if sql_type == "DOUBLE" else ""
    )
    return ", ".join(
        f"""CASE WHEN regexp_full_match(json_extract_string(body, '$.{name}'), '{pattern}')
            THEN try_cast(json_extract_string(body, '$.{name}') AS {sql_type}) END AS {name}"""
        for name in names
    )


ARCHIVE_WITHOUT_CONSUMPTION_TIME = f"""
SELECT {_archive_string_columns_sql("record_id", "atd_device_id", "intersection_name", "direction")},
       {_archive_string_columns_sql("movement")}, {_archive_numeric_columns_sql("INT", "volume")},
       {_archive_numeric_columns_sql("DOUBLE", "speed_average", "speed_stddev", "seconds_in_zone_average")},
       coalesce(lower(json_extract_string(body, '$.heavy_vehicle')) = 'true', false)
           AS heavy_vehicle,
       {_archive_string_columns_sql("read_date")},
       {_archive_numeric_columns_sql("INT", "year", "month", "day", "hour", "minute", "day_of_week")},
       {_archive_numeric_columns_sql("INT", "bin_duration")},
       {_archive_string_columns_sql("data_type", "kafka_timestamp")},
       topic AS kafka_topic, kafka_partition, kafka_offset,
       {_archive_numeric_columns_sql("DOUBLE", "seconds_in_zone_stddev")},
       {_archive_numeric_columns_sql("BIGINT", "sequence_id")}
FROM ({_MESSAGES}) WHERE topic = 'traffic_volume_data' AND body IS NOT NULL
"""

"""DuckDB SQL equivalents of the queries in :mod:`flowtally.monitoring.queries`."""

_TOKENIZED_LINES = (
    r"SELECT *, regexp_extract_all(line, '\S+') AS parts FROM monitor_lines"
)
_SAMPLE_NO = "row_number() OVER (PARTITION BY run_id ORDER BY line_id) AS sample_no"


def _number(token: str) -> str:
    return (
        rf"CASE WHEN regexp_full_match({token}, '\d+(\.\d+)?') THEN {token}::DOUBLE END"
    )


def _extract_by_header(header_name: str) -> str:
    return _number(f"parts[list_position(header, '{header_name}')]")


def _extract_labelled_value(marker: str, label: str) -> str:
    return rf"""CASE WHEN contains(line, '{marker}')
        THEN try_cast(regexp_extract(line, '(\d+\.\d+) *{label}', 1) AS DOUBLE) END"""


NETWORK_LINES = f"""
SELECT *, parts[1] AS clock, {_number("parts[2]")} AS kb_in, {_number("parts[3]")} AS kb_out
FROM ({_TOKENIZED_LINES})
WHERE tool = 'ifstat' AND len(parts) = 3 AND len(string_split(parts[1], ':')) = 3
  AND kb_in + kb_out IS NOT NULL
"""

DISK_LINES = f"""
SELECT *, parts[1] AS device, {_extract_by_header("rkB/s")} AS read_kb_s, {_extract_by_header("wkB/s")} AS write_kb_s,
       {_extract_by_header("%util")} AS util_pct
FROM (
    SELECT *, last_value(CASE WHEN line LIKE 'Device%' THEN parts END IGNORE NULLS)
                  OVER (PARTITION BY run_id ORDER BY line_id) AS header
    FROM ({_TOKENIZED_LINES}) WHERE tool = 'iostat'
)
WHERE regexp_matches(parts[1], '^(sd|vd|nvme)') AND len(parts) = len(header)
  AND read_kb_s + write_kb_s + util_pct IS NOT NULL
"""

TOP_LINES = f"""
SELECT *, {_extract_labelled_value("%Cpu(s)", "us")} AS cpu_user, 100 - {_extract_labelled_value("%Cpu(s)", "id")} AS cpu_busy,
       {_extract_labelled_value("MiB Mem", "used")} AS memory_mb
FROM ({_TOKENIZED_LINES}) WHERE tool = 'top'
"""

NETWORK_LOG_SAMPLES = f"""
SELECT line_id, run_id, dataset, {_SAMPLE_NO}, clock, kb_in, kb_out FROM ({NETWORK_LINES})
"""

DISK_LOG_SAMPLES = f"""
SELECT line_id, run_id, dataset, {_SAMPLE_NO}, device, read_kb_s, write_kb_s, util_pct
FROM ({DISK_LINES})
"""

TOP_LOG_SAMPLES = f"""
SELECT run_id, sample_no, first(parts[3] ORDER BY line_id) AS clock,
       arg_min(cpu_user, line_id) FILTER (cpu_busy IS NOT NULL) AS cpu_user_percent,
       arg_min(cpu_busy, line_id) FILTER (cpu_user IS NOT NULL) AS cpu_usage_percent,
       arg_min(memory_mb, line_id) AS memory_used_mb
FROM (
    SELECT *, count(*) FILTER (line LIKE 'top -%')
                  OVER (PARTITION BY run_id ORDER BY line_id) AS sample_no
    FROM ({TOP_LINES})
)
WHERE sample_no > 0 GROUP BY run_id, sample_no
HAVING cpu_user_percent + memory_used_mb IS NOT NULL
"""

DISK_LOG_DESCRIBE = f"""
SELECT dataset, variant, metric, count(*) AS samples, avg(rate) AS mean_value,
       stddev_samp(rate) AS std_value, min(rate) AS min_value, quantile_cont(rate, 0.25) AS p25,
       quantile_cont(rate, 0.5) AS p50, quantile_cont(rate, 0.75) AS p75, max(rate) AS max_value
FROM (UNPIVOT ({DISK_LINES}) ON read_kb_s, write_kb_s INTO NAME metric VALUE rate) GROUP BY ALL
"""

RUN_RESOURCE_PROFILE = f"""
SELECT run_id, dataset, config, total_time_seconds, avg_cpu_percent, peak_cpu_percent,
       peak_memory_mb, peak_kb_in
FROM job_runs
LEFT JOIN (
    SELECT run_id, avg(cpu_busy) AS avg_cpu_percent, max(cpu_busy) AS peak_cpu_percent,
           max(memory_mb) AS peak_memory_mb
    FROM ({TOP_LINES}) GROUP BY run_id
) USING (run_id)
LEFT JOIN (SELECT run_id, max(kb_in) AS peak_kb_in FROM ({NETWORK_LINES}) GROUP BY run_id)
USING (run_id)
WHERE run_id IN (SELECT run_id FROM monitor_lines)
"""

RUN_THROUGHPUT = """
SELECT run_id, dataset, config,
       CASE WHEN edges_processed IS NOT NULL AND isfinite(took)
            THEN CASE WHEN took > 0 THEN edges_processed / took ELSE 0 END END AS edges_per_second,
       CASE WHEN isfinite(total_time_seconds) AND edges_processed > 0
            THEN total_time_seconds * 1000000 / edges_processed END AS seconds_per_million_edges
FROM (
    SELECT *,
           CASE config WHEN 'sample' THEN analysis_time_seconds ELSE total_time_seconds END AS took
    FROM job_runs
)
"""

_TIMED_RUNS = "SELECT * FROM job_runs WHERE isfinite(total_time_seconds) AND total_time_seconds > 0"

RUN_SCALING_REPORT = f"""
SELECT experiment_id, count(*) AS sizes, max(sample_size) / min(sample_size) AS size_increase,
       arg_max(total_time_seconds, sample_size) / arg_min(total_time_seconds, sample_size)
           AS time_increase,
       size_increase / time_increase AS efficiency,
       CASE WHEN efficiency > 0.8 THEN 'excellent' WHEN efficiency > 0.6 THEN 'good' ELSE 'poor' END
           AS verdict
FROM (
    {_TIMED_RUNS} AND config = 'sample' AND isfinite(sample_size) AND sample_size > 0
    QUALIFY run_id = max(run_id) OVER (PARTITION BY experiment_id, sample_size)
) GROUP BY experiment_id HAVING sizes >= 2
"""

RUN_OPTIMIZATION_REPORT = f"""
WITH latest AS (
    {_TIMED_RUNS} AND config <> 'sample'
    QUALIFY run_id = max(run_id) OVER (PARTITION BY experiment_id, config)
)
SELECT experiment_id, r.config, r.run_id, b.total_time_seconds AS baseline_seconds,
       r.total_time_seconds AS run_seconds,
       (baseline_seconds - run_seconds) / baseline_seconds * 100 AS improvement_pct,
       CASE WHEN isfinite(r.in_degree_seconds) AND isfinite(r.out_degree_seconds)
                 AND r.out_degree_seconds > 0
            THEN r.in_degree_seconds / r.out_degree_seconds END AS caching_benefit
FROM latest r JOIN latest b USING (experiment_id)
WHERE r.config <> 'baseline' AND b.config = 'baseline'
"""

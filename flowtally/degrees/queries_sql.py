"""DuckDB reference SQL for the queries in :mod:`flowtally.degrees.queries`."""

from flowtally.functions.duckdb_sql import words

_EDGES = "edges AS (SELECT * FROM graph_edges WHERE source IS NOT NULL AND target IS NOT NULL)"

IN_DEGREE = f"""
WITH {_EDGES}
SELECT dataset, target AS node_id, count(*) AS in_degree FROM edges GROUP BY ALL
"""

IN_DEGREE_PARTITIONED = IN_DEGREE

STREAM_IN_DEGREE = IN_DEGREE

OUT_DEGREE = f"""
WITH {_EDGES}
SELECT dataset, source AS node_id, count(*) AS out_degree FROM edges GROUP BY ALL
"""

NODE_DEGREES = f"""
SELECT dataset, node_id, coalesce(in_degree, 0) AS in_degree, coalesce(out_degree, 0) AS out_degree
FROM ({IN_DEGREE}) FULL JOIN ({OUT_DEGREE}) USING (dataset, node_id)
"""

IN_DEGREE_DISTRIBUTION = f"""
SELECT dataset, in_degree, count(*) AS node_count FROM ({IN_DEGREE}) GROUP BY ALL
"""


def degree_summary(degrees_sql: str) -> str:
    """Build per-dataset summary SQL over a query with ``dataset`` and ``in_degree`` columns."""
    return f"""
    SELECT dataset, sum(in_degree)::BIGINT AS total_edges, count(*) AS total_nodes,
           min(in_degree) AS min_in_degree, max(in_degree) AS max_in_degree,
           avg(in_degree) AS avg_in_degree, quantile_disc(in_degree, 0.5) AS median_in_degree,
           quantile_disc(in_degree, 0.95) AS p95_in_degree
    FROM ({degrees_sql}) GROUP BY dataset
    """


DEGREE_STATS = degree_summary(IN_DEGREE)

DEGREE_PROFILE = f"""
SELECT *, low_nodes * 100 / total_nodes AS low_pct, high_nodes * 100 / total_nodes AS high_pct,
       low_nodes * 10 > total_nodes * 7 AND high_nodes * 10 < total_nodes AS power_law
FROM (
    SELECT dataset, count(*) AS total_nodes, count(*) FILTER (in_degree <= 5) AS low_nodes,
           count(*) FILTER (in_degree > 20) AS high_nodes
    FROM ({IN_DEGREE}) GROUP BY dataset
)
"""

TOP_DEGREES = f"""
SELECT dataset,
       (row_number() OVER (PARTITION BY dataset ORDER BY node_count DESC, in_degree))::INT
           AS position,
       in_degree, node_count,
       node_count * 100 / sum(node_count) OVER (PARTITION BY dataset) AS node_pct
FROM ({IN_DEGREE_DISTRIBUTION}) QUALIFY position <= 5
"""

DEGREE_POWER_LAW_FIT = f"""
SELECT dataset, count(*) AS points, regr_slope(y, x) AS slope, regr_intercept(y, x) AS intercept,
       regr_r2(y, x) AS r_squared
FROM (SELECT dataset, ln(in_degree) AS x, ln(node_count) AS y FROM ({IN_DEGREE_DISTRIBUTION}))
GROUP BY dataset HAVING count(DISTINCT y) >= 2
"""

DEGREE_QUANTILES = f"""
SELECT dataset, side, count(*) AS total_nodes, max(degree) AS max_degree,
       avg(degree) AS avg_degree, quantile_disc(degree, 0.5) AS median_degree,
       quantile_disc(degree, 0.95) AS p95_degree
FROM (
    SELECT dataset, 'in' AS side, in_degree AS degree FROM ({IN_DEGREE})
    UNION ALL SELECT dataset, 'out', out_degree FROM ({OUT_DEGREE})
) GROUP BY dataset, side
"""


def _pagerank_iteration(step: int) -> str:
    return f"""scores_{step + 1} AS MATERIALIZED (
        SELECT old.* REPLACE (0.15 / n + 0.85 * (coalesce(inflow, 0) + stranded / n) AS score)
        FROM scores_{step} old
        JOIN (
            SELECT dataset, sum(CASE WHEN out_degree = 0 THEN score ELSE 0 END) AS stranded
            FROM scores_{step} GROUP BY dataset
        ) USING (dataset)
        LEFT JOIN (
            SELECT e.dataset, e.target AS node_id, sum(s.score / s.out_degree) AS inflow
            FROM edges e JOIN scores_{step} s ON s.dataset = e.dataset AND s.node_id = e.source
            GROUP BY ALL
        ) USING (dataset, node_id)
    )"""


GRAPH_PAGERANK = f"""
WITH {_EDGES},
scores_0 AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY dataset) AS n, 1 / n AS score FROM ({NODE_DEGREES})
),
{", ".join(map(_pagerank_iteration, range(10)))}
SELECT dataset, node_id, in_degree, score FROM scores_10
"""

EDGE_FILE_PROFILE = f"""
SELECT dataset, count(*) AS total_lines,
       count(*) FILTER (line NOT LIKE '#%' AND len({words("line")}) > 0) AS edges,
       sum(strlen(line) + 1)::BIGINT AS size_bytes, size_bytes / 1048576 AS size_mb
FROM edge_lines GROUP BY dataset
"""

EDGE_SCAN_TOKENS = f"""
SELECT dataset, parts[1] AS source, parts[2] AS target
FROM (SELECT dataset, {words("line")} AS parts FROM edge_lines) WHERE len(parts) = 2
"""

TYPED_EDGES = r"""
SELECT line_id, dataset, ['tab', 'space', 'comma'][choice] AS delimiter,
       try_cast(parts[1] AS BIGINT) AS source, try_cast(parts[2] AS BIGINT) AS target
FROM (
    SELECT *, string_split(line, [chr(9), ' ', ','][choice]) AS parts
    FROM (SELECT *, unnest([1, 2, 3]) AS choice FROM edge_lines)
)
WHERE regexp_full_match(parts[1], '[+-]?\d+') AND regexp_full_match(parts[2], '[+-]?\d+')
  AND source IS NOT NULL AND target IS NOT NULL
QUALIFY choice = min(choice) OVER (PARTITION BY dataset)
"""

EDGE_PARSER_RECONCILIATION = f"""
SELECT dataset, node, coalesce(typed, 0) AS typed_in_degree, coalesce(token, 0) AS token_in_degree
FROM (SELECT dataset, target::VARCHAR AS node, count(*) AS typed FROM ({TYPED_EDGES}) GROUP BY ALL)
FULL JOIN (SELECT dataset, target AS node, count(*) AS token FROM ({EDGE_SCAN_TOKENS}) GROUP BY ALL)
USING (dataset, node)
WHERE typed IS DISTINCT FROM token
"""

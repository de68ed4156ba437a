"""Compare each query with its SQL equivalent, if any, on tables that include edge-case rows."""

from importlib import import_module

import pytest

from flowtally.cli.main import get_public_functions
from tests.support import assert_matches_sql

DOMAINS = ("degrees", "films", "traffic", "social", "monitoring")

QUERIES = {
    name: (
        query,
        getattr(import_module(f"flowtally.{domain}.queries_sql"), name.upper(), None),
    )
    for domain in DOMAINS
    for name, query in get_public_functions(
        import_module(f"flowtally.{domain}.queries")
    ).items()
}

# These queries are tested separately against expected results or a sequential implementation.
QUERIES_WITHOUT_SQL = {
    "approx_graph_size",
    "edge_sample",
    "degree_sample_series",
    "degree_scaling_experiment",
    "graph_components",
    "friend_circles",
    "movie_rating_prediction",
    "hourly_volume_forecast",
    "stream_traffic_archive",
    "stream_archive_new_fields",
    "stream_processor_expiry",
    "sensor_outages",
    "graph_triangles",
    "friend_movie_recommendations",
}


def test_only_exempt_queries_lack_reference_sql():
    assert {
        name for name, (_, sql) in QUERIES.items() if sql is None
    } == QUERIES_WITHOUT_SQL


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITHOUT_SQL]
)
def test_query_matches_reference_sql(spark, odd_tables, capsys, name):
    query, sql = QUERIES[name]
    result = query(spark, odd_tables)
    assert_matches_sql(result, sql, odd_tables)

    result.explain()
    plan = capsys.readouterr().out
    for operator in ("CartesianProduct", "NestedLoopJoin", "EvalPython"):
        assert operator not in plan

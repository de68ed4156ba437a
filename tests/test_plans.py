"""Check the physical plans of the queries that matter most at scale."""

import re

import pytest
from pyspark.sql import functions as F

from flowtally.degrees import queries as degree_queries
from flowtally.degrees.tuning import partitioned_in_degrees
from flowtally.functions.json_values import with_json_body
from flowtally.operators.ordered import add_row_numbers
from flowtally.operators.skew import RepeatedJoin
from flowtally.plans.settings import settings
from flowtally.social import queries as social_queries
from flowtally.traffic import changelog
from flowtally.traffic import queries as traffic_queries
from tests.support import create_dataframe, rows


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


def largest_task_share(df):
    with settings(
        df.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_ids = [row[0] for row in rows(df.select(F.spark_partition_id(), "*"))]
    return max(map(partition_ids.count, set(partition_ids))) / len(partition_ids)


@pytest.mark.parametrize(
    "query", [degree_queries.in_degree, degree_queries.node_degrees]
)
def test_degree_queries_scan_once_and_shuffle_partial_counts(
    spark, odd_tables, plan_of, query
):
    plan = plan_of(query(spark, odd_tables))
    assert plan.count("FileScan") == plan.count("Exchange") == 1
    assert "partial_count" in plan and "[IsNotNull(source), IsNotNull(target)]" in plan


def test_volume_histogram_prunes_unused_columns(spark, odd_tables, plan_of):
    schema = plan_of(traffic_queries.volume_histogram(spark, odd_tables)).split(
        "ReadSchema:"
    )[1]
    required_columns = {
        "atd_device_id",
        "read_date",
        "volume",
        "year",
        "month",
        "day",
        "hour",
    }
    assert set(re.findall(r"(\w+):", schema)) == required_columns


@pytest.mark.parametrize(
    "query",
    [social_queries.hashtag_window_backfill, traffic_queries.rejected_metric_messages],
)
def test_filtering_on_json_fields_does_not_repeat_parsing(
    spark, odd_tables, plan_of, query
):
    messages = create_dataframe(spark, [("{}",)], "message_value string")
    baseline_count = plan_of(with_json_body(messages, ["a"])).count("from_json")
    assert plan_of(query(spark, odd_tables)).count("from_json") == baseline_count > 0


@pytest.mark.parametrize(
    "query", [traffic_queries.hourly_averages, traffic_queries.daily_peaks]
)
def test_raw_readings_use_hash_aggregation_without_sorting(
    spark, odd_tables, plan_of, query
):
    before_shuffle = plan_of(query(spark, odd_tables)).rpartition("Exchange")[2]
    assert "HashAggregate" in before_shuffle and "Sort" not in before_shuffle


def test_availability_changelog_does_not_shuffle_readings(spark, odd_tables, plan_of):
    plan = plan_of(traffic_queries.availability_changelog(spark, odd_tables))
    readings_plan, _, ranges_plan = plan.partition("BroadcastExchange")
    assert (
        "Exchange" not in readings_plan
        and ranges_plan.count("Exchange") == 2 * ranges_plan.count("Window ") == 2
    )


def test_edges_partitioned_by_target_are_not_reshuffled(spark, plan_of):
    for target, exchanges in (("id", 1), ("if(id % 3 = 0, 0, id)", 2)):
        edges = spark.range(9000).selectExpr(
            "string(id % 2) as dataset", f"{target} as target"
        )
        assert plan_of(partitioned_in_degrees(edges, 4)).count("Exchange") == exchanges


def test_skewed_sensor_hour_is_distributed_across_partitions(spark):
    constants = {
        "sensor_id": "hot",
        "year": 2024,
        "month": 1,
        "day": 15,
        "hour": 8,
        "volume": 1,
    }
    readings = spark.range(40_000).select(
        F.col("id").alias("sequence_id"),
        *[F.lit(v).alias(name) for name, v in constants.items()],
    )
    assert largest_task_share(changelog.with_sensor_state(readings)) < 0.3
    assert (
        largest_task_share(
            add_row_numbers(readings, "n", ["sequence_id"], by=["sensor_id"])
        )
        < 0.3
    )
    assert largest_task_share(add_row_numbers(readings, "n", ["sequence_id"])) < 0.3


def test_repeated_join_does_not_reshuffle_large_side(spark, no_broadcast, plan_of):
    with RepeatedJoin(
        spark.range(1000).select((F.col("id") % 3).alias("id")), ["id"]
    ) as large:
        assert large.join(spark.range(2)).count() == 667
        above_cache = plan_of(large.join(spark.range(3))).split("InMemoryTableScan")[0]
        assert "Join" in above_cache and "Exchange" not in above_cache

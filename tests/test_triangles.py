from itertools import combinations

import pytest
from pyspark.sql import functions as F

from flowtally.operators.triangles import count_triangles
from flowtally.plans.settings import task_sizing_conf, settings
from flowtally.sources.tables import EDGES_SCHEMA
from tests.support import assert_rows, create_dataframe, capture_stages


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_duplicate_edges_self_loops_and_null_keys_add_no_triangles(
    spark, broadcast_limit
):
    clique = list(combinations([-(2**63), 0, 5, 2**63 - 1], 2))
    records = [
        ("a", *edge) for edge in [*clique, *clique, (5, 0), (5, 5), (9, 9), (5, 8)]
    ]
    # Edges with a null dataset count towards degree but form no triangles: null keys never join.
    records += [(None, 1, 2), (None, 2, 3), (None, 3, 1), ("b", 0, 8)]
    expected = [("a", node, 3, 3) for node in (-(2**63), 0, 2**63 - 1)]
    expected += [
        ("a", 5, 4, 3),
        ("a", 8, 1, 0),
        ("a", 9, 0, 0),
        ("b", 0, 1, 0),
        ("b", 8, 1, 0),
    ]
    expected += [(None, node, 2, 0) for node in (1, 2, 3)]
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        assert_rows(
            count_triangles(
                create_dataframe(spark, records, EDGES_SCHEMA), ["dataset"]
            ),
            expected,
        )
        assert_rows(
            count_triangles(create_dataframe(spark, [], EDGES_SCHEMA), ["dataset"]), []
        )


def test_task_memory_is_bounded_when_session_has_one_shuffle_partition(
    spark, no_broadcast
):
    size, edge_id = 400, F.col("id")
    clique_df = spark.range(size**2).select(
        (edge_id % size).alias("source"), F.floor(edge_id / size).alias("target")
    )
    expected = [(node, size - 1, (size - 1) * (size - 2) // 2) for node in range(size)]
    with settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        stages = capture_stages(
            spark, lambda: assert_rows(count_triangles(clique_df), expected)
        )
        assert spark.conf.get("spark.sql.shuffle.partitions") == "1"
    assert not any(stage.diskBytesSpilled() for stage in stages)
    assert all(
        stage.peakExecutionMemory() <= 30e6 * stage.numTasks() for stage in stages
    )


def test_task_count_scales_with_row_count(spark):
    num_tasks = 3 * spark.sparkContext.defaultParallelism
    with settings(spark, task_sizing_conf(spark, 10 * num_tasks, rows_per_task=10)):
        shuffled_df = spark.range(10 * num_tasks).select(-F.col("id")).distinct()
        assert shuffled_df.rdd.getNumPartitions() == num_tasks

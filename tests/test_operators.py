import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowtally.operators.describe import describe
from flowtally.operators.ordered import (
    add_row_numbers,
    build_range_block_id,
    add_running_aggregates,
)
from flowtally.operators.ranking import top
from flowtally.operators.skew import RepeatedJoin, SkewJoin, lookup
from tests.support import assert_rows, create_dataframe, rows


def test_running_aggregates_match_sequential_scan(spark):
    rng = random.Random(1)
    sort_keys = sorted([*rng.sample(range(-(10**6), 10**6), 2000), -(2**63), 2**63 - 1])
    records = [
        (
            sort_key,
            rng.choice(["hot", f"key {rng.randrange(50)}"]),
            rng.choice([None, sort_key % 97]),
        )
        for sort_key in sort_keys
    ]
    values_by_key, expected = defaultdict(list), []
    for sort_key, key, value in records:
        values_by_key[key] += [] if value is None else [value]
        expected.append(
            (
                sort_key,
                key,
                value,
                sum(values_by_key[key]),
                max(values_by_key[key], default=None),
            )
        )

    rng.shuffle(records)
    df = create_dataframe(spark, records, "place bigint, key string, value int")
    value = F.col("value")
    result = add_running_aggregates(
        df, ["place"], ["key"], sums={"sum": value}, maxima={"max": value}
    )
    assert_rows(result, expected)


def test_row_numbers_follow_code_point_order_for_strings(spark):
    names = ["", "a", "B", "é", "Ｚ", "🚦", '"', "\\"]
    records = [(name, serial) for name in names for serial in range(40)]
    result = add_row_numbers(
        create_dataframe(spark, records, "name string, serial int"),
        "n",
        ["name", "serial"],
    )
    assert_rows(result, [(*record, n) for n, record in enumerate(sorted(records), 1)])


@pytest.mark.parametrize("size", [0, 1])
def test_row_numbering_handles_empty_and_single_row_input(spark, size):
    assert_rows(add_row_numbers(spark.range(size), "n", ["id"]), [(0, 1)] * size)


@pytest.mark.parametrize("size", [500_000, 2_000_000])
def test_row_numbering_keeps_partition_size_bounded(spark, size):
    result = add_row_numbers(spark.range(size), "n", ["id"])
    by_partition = result.groupBy(F.spark_partition_id())
    partition_stats = rows(
        by_partition.agg(F.count("*"), F.count_if(F.col("n") == F.col("id") + 1))
    )
    assert max(row_count for _, row_count, _ in partition_stats) < 200_000
    assert sum(correct_count for _, _, correct_count in partition_stats) == size


def test_range_blocks_are_balanced_for_skewed_keys(spark):
    df = spark.range(100_000).select(F.pow("id", 3).cast("long").alias("key"))
    block_sizes = [
        size for _, size in rows(df.groupBy(build_range_block_id(df, ["key"])).count())
    ]
    assert len(block_sizes) >= 16 and max(block_sizes) < 100_000 / 12


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, no_broadcast, how):
    keys = (
        ["hot"] * 400
        + ["unmatched"] * 200
        + [None] * 200
        + [str(n) for n in range(200)]
    )
    skewed_df = create_dataframe(
        spark, [(key, n % 7) for n, key in enumerate(keys)], "key string, n int"
    )
    lookup_rows = [("hot", 1), ("hot", 2), (None, 3), ("5", 4), ("absent", 5)]
    lookup_df = create_dataframe(spark, lookup_rows, "key string, value int")
    assert_rows(
        lookup(skewed_df, lookup_df, ["key"], how),
        rows(skewed_df.join(lookup_df, "key", how)),
    )


def test_only_hot_keys_are_salted_even_with_duplicate_rows(spark):
    key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    df = spark.range(30_000, numPartitions=32).select(key)
    salted_key_counts = Counter(rows(SkewJoin(df, ["key"]).salted(df)))
    assert max(salted_key_counts.values()) < 10_000 / 3
    assert {salt for key, salt in salted_key_counts if key != -1} == {0}


def test_repeated_join_recovers_from_lost_cache_and_shuffle_files(spark, no_broadcast):
    df = spark.range(3000).select((F.col("id") % 3).alias("id"))
    with RepeatedJoin(df, ["id"]) as repeated_join:
        assert repeated_join.join(spark.range(2)).count() == 2000

        # Simulate executor loss by removing shuffle map outputs and cached blocks.
        spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
        block_manager = spark_env.blockManager()
        spark_env.mapOutputTracker().removeOutputsOnHost(
            block_manager.blockManagerId().host()
        )
        for rdd_id in list(spark._jsc.getPersistentRDDs()):
            block_manager.master().removeRdd(rdd_id, True)

        assert repeated_join.join(spark.range(3)).count() == 3000


def test_top_applies_partial_limit_before_shuffle(spark, capsys):
    df = spark.range(1000).select("id", (F.col("id") % 2).alias("parity"))
    top_df = top(df, 2, [F.desc("id")], by=["parity"])
    assert_rows(top_df, [(998, 0, 1), (996, 0, 2), (999, 1, 1), (997, 1, 2)])
    top_df.explain()
    assert "row_number(), 2, Partial" in capsys.readouterr().out


def test_describe_matches_numpy(spark):
    rng = random.Random(2)
    groups = {
        "repeats": [float(rng.randrange(5)) for _ in range(202)],
        "far from zero": [1e6 + rng.random() for _ in range(500)],
        "pair": [1.0, 2.0],
        "single": [3.0],
    }
    records = [(name, value) for name, values in groups.items() for value in values]
    expected = [
        (name, len(v), np.mean(v), np.std(v, ddof=1) if len(v) > 1 else None)
        + tuple(np.percentile(v, [0, 25, 50, 75, 100]))
        for name, v in groups.items()
    ]
    assert_rows(
        describe(
            create_dataframe(spark, records, "name string, value double"), ["name"]
        ),
        expected,
    )

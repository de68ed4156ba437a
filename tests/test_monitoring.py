import pytest
from pyspark.sql import functions as F

from flowtally.monitoring import logs, resources
from tests.support import assert_rows

# Synthetic logs with some intentionally malformed lines.
FILES = {
    (
        "before",
        1,
        "ifstat",
    ): "HH:MM:SS KB/s in KB/s out\n23:59:59 10 1\n00:00:00 n/a 1\n0:0:1 30 2",
    (
        "before",
        1,
        "iostat",
    ): "Device rkB/s wkB/s %util\nsda 100 1 50\nloop0 9 9 9\nsda 300 3 70",
    (
        "after",
        2,
        "iostat",
    ): "sda 9 9 9\nDevice: %util r/s wkB/s rkB/s\nvda 5 0 2 40\nvda 5 0 2",
    ("after", 2, "top"): (
        "top - 10:00:00 up\n%Cpu(s): 5.0 us, 0.0 ni,90.0 id\n"
        "top - 10:00:01 up\n%Cpu(s): 7.0 us, 80.0 id\nMiB Mem : 8.0 total, 2.5 used\n"
        "MiB Swap: 1.0 used"
    ),
}


@pytest.fixture
def lines(spark, tmp_path):
    for (variant, run_id, tool), text in FILES.items():
        partition_dir = (
            tmp_path / f"dataset=007/variant={variant}/run_id={run_id}/tool={tool}"
        )
        partition_dir.mkdir(parents=True)
        (partition_dir / "output.log").write_text(text)
    return logs.read_logs(spark, str(tmp_path))


def test_logs_are_aggregated_by_dataset_from_partition_path(lines):
    assert_rows(
        resources.summarize_by_dataset(lines),
        [
            ("007", "net_in", 2, 20.0, 30.0),
            ("007", "net_out", 2, 1.5, 2.0),
            ("007", "disk_read", 3, 440 / 3, 300.0),
            ("007", "disk_write", 3, 2.0, 3.0),
            ("007", "disk_util", 3, 125 / 3, 70.0),
            ("007", "cpu_percent", 2, 15.0, 20.0),
            ("007", "memory_mb", 1, 2.5, 2.5),
        ],
    )


def test_empty_log_directory_is_reported(spark, tmp_path, caplog):
    assert_rows(
        resources.summarize_by_dataset(logs.read_logs(spark, str(tmp_path))), []
    )
    assert "no logs" in caplog.text


def test_variant_comparison_returns_null_for_missing_metrics(lines):
    assert_rows(
        resources.compare_tuning_variants(lines).drop("dataset"),
        [
            ("net_in", 20.0, None),
            ("disk_read", 200.0, 40.0),
            ("cpu_user", None, 6.0),
            ("memory_mb", None, 2.5),
        ],
    )


def test_top_series_drops_incomplete_snapshots_without_renumbering(lines):
    assert_rows(logs.build_top_series(lines), [(2, 2, "10:00:01", 7.0, 20.0, 2.5)])


def test_iostat_header_is_forward_filled_across_blocks(spark):
    line = (
        F.when(F.col("id") == 0, "Device rkB/s wkB/s %util")
        .when(F.col("id") == 7000, "Device wkB/s rkB/s %util")
        .otherwise("sda 1 2 3")
    )
    labels = {"dataset": "d", "variant": "before", "run_id": 1, "tool": "iostat"}
    log_df = spark.range(10_000).select(
        F.col("id").alias("line_id"),
        line.alias("line"),
        *[F.lit(value).alias(name) for name, value in labels.items()],
    )
    assert_rows(
        logs.parse_disk_readings(log_df).groupBy("read_kb_s").count(),
        [(1.0, 6999), (2.0, 2999)],
    )

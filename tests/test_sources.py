from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import MagicMock, call

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from flowtally.plans.scratch import materialize, save, save_step, create_scratch_folder
from flowtally.plans.settings import settings
from flowtally.sources import topics
from flowtally.sources.files import read_csv, replace_table, with_line_ids
from flowtally.sources.keyed_table import KeyedTable
from flowtally.sources.tables import MESSAGES_SCHEMA, column_names
from flowtally.streaming.jobs import StreamJob
from tests.odd_rows import TEXTS
from tests.support import BROKER_TIME, assert_rows, create_dataframe, rows

OUTGOING_MESSAGE_SCHEMA = (
    "topic string, position bigint, message_key string, message_value string"
)
COUNTS_SCHEMA = "day int, key string, total bigint"


def test_csv_round_trip_preserves_strings_and_distinguishes_null_from_empty(
    spark, tmp_path
):
    texts = [*TEXTS, '"', '""', "\\", "\r", "\n\n", "#x", "NULL", "x" * 100_000]
    records = [(text, index, text) for index, text in enumerate(texts)]
    schema = "first string, n int, last string"
    path = replace_table(
        create_dataframe(spark, records, schema), str(tmp_path), "texts", "csv"
    )
    assert_rows(read_csv(spark, path, schema), records)


def test_replace_table_rejects_overwriting_its_input(spark, tmp_path):
    folder = str(tmp_path / "with space é")
    stored_df = spark.read.parquet(replace_table(spark.range(3), folder, "table"))
    for _ in range(2):
        replace_table(stored_df, folder, "tab")
    with pytest.raises(ValueError, match="is an input"):
        replace_table(stored_df.filter("id > 0"), folder, "table")
    assert stored_df.count() == 3


def test_csv_schema_is_applied_by_column_name(spark, tmp_path):
    (tmp_path / "in.csv").write_text("extra,n\n007,1\nx,many\n")
    df = read_csv(spark, str(tmp_path / "in.csv"), "n int, absent string")
    assert_rows(df, [("007", 1), ("x", None)])


@pytest.mark.parametrize("end", ["\n", "\r\n"])
@pytest.mark.parametrize("header", ["a,n,b", '"a","n","b"'])
def test_csv_preserves_quoted_newlines_and_casts_integral_decimals(
    spark, tmp_path, end, header
):
    lines = [header, '"x\r\ny",3.0,plain ', "", 'x,3.5,"p\nq\r\n"', ",-7,", ',,""', ""]
    (tmp_path / "in.csv").write_bytes(end.join(lines).encode())
    df = read_csv(spark, str(tmp_path / "in.csv"), "n bigint")
    assert df.columns == ["a", "n", "b"]
    expected = [
        ("x\r\ny", 3, "plain "),
        ("x", None, "p\nq\r\n"),
        (None, -7, None),
        (None, None, ""),
    ]
    assert_rows(df, expected)


def test_lines_are_numbered_in_file_order_across_splits(spark, tmp_path):
    lines = [f"line {n}" if n % 9 else "" for n in range(900)]
    (tmp_path / "a.txt").write_text("".join(f"{line}\n" for line in lines[:700]))
    (tmp_path / "b.txt").write_text("".join(f"{line}\r\n" for line in lines[700:]))
    split_conf = {
        "spark.sql.files.maxPartitionBytes": "700",
        "spark.sql.files.openCostInBytes": "1",
    }
    with settings(spark, split_conf):
        numbered_df = with_line_ids(spark.read.text(str(tmp_path))).select(
            "line_id", "line"
        )
        assert_rows(numbered_df, enumerate(lines))
        assert_rows(
            numbered_df.filter(F.col("line") == "line 755"), [(755, "line 755")]
        )


def test_line_ids_are_parsed_from_prefixes(spark, tmp_path):
    (tmp_path / "a.txt").write_text("    70\té\tb\n3\t\nno prefix\n12\n\n")
    lines = with_line_ids(spark.read.text(str(tmp_path)), prefixed=True)
    assert_rows(lines, [(70, "é\tb"), (3, "")])


def test_scratch_tables_are_stored_in_checkpoint_dir(spark):
    table = save(spark.range(5))
    folder = Path(table.folder.path)
    assert table.count == 5 and folder.parent == Path(
        spark.conf.get("spark.checkpoint.dir")
    )
    table.drop()
    assert not folder.exists() and folder.parent.exists()


def test_save_step_cleans_up_intermediate_tables(spark):
    root = Path(spark.conf.get("spark.checkpoint.dir"))
    input_df = materialize(spark.range(3))
    existing_paths = set(root.iterdir())
    result = save_step(lambda: materialize(input_df.filter("id > 0")))
    assert set(root.iterdir()) == existing_paths | {Path(result.folder.path)}
    assert_rows(result.rows, [(1,), (2,)])


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "test")


def add_up(counts):
    return counts.groupBy("day", "key").agg(F.sum("total").alias("total"))


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda: KeyedTable(
        spark, str(tmp_path), COUNTS_SCHEMA, add_up, locality=F.col("day")
    )


def count_parquet_rows(folder):
    return sum(pq.read_metadata(part).num_rows for part in folder.rglob("*.parquet"))


def test_upsert_is_idempotent_and_reads_support_shard_pruning(spark, open_table):
    assert_rows(open_table().read(), [])
    initial_df = create_dataframe(spark, [(1, "a", 1), (2, "a", 1)], COUNTS_SCHEMA)
    open_table().upsert(initial_df, "first/%")
    open_table().upsert(create_dataframe(spark, [], COUNTS_SCHEMA), "nothing")
    for label in ("second", "second", "first/%"):
        open_table().upsert(
            create_dataframe(spark, [(2, "a", 5), (2, "b", 7)], COUNTS_SCHEMA), label
        )
    table = open_table()
    assert_rows(table.read(), [(1, "a", 1), (2, "a", 6), (2, "b", 7)])
    assert_rows(table.read(before="second"), rows(initial_df))
    (shards,) = initial_df.filter("day = 1").agg(table.shards_touched()).first()
    assert_rows(table.read(shards), [(1, "a", 1)])


def test_failed_upsert_leaves_table_unchanged(spark, open_table):
    changes = create_dataframe(spark, [(1, "a", 1)], COUNTS_SCHEMA)
    open_table().upsert(changes, "first")
    with pytest.raises(PySparkException):
        open_table().upsert(changes.filter(F.raise_error("lost").isNull()), "second")
    assert not open_table().has_applied("second")
    open_table().upsert(changes, "second")
    assert_rows(open_table().read(), [(1, "a", 2)])


def test_small_upserts_across_runs_do_not_rewrite_full_table(
    spark, open_table, tmp_path
):
    open_table().upsert(
        create_dataframe(spark, [(1, str(n), n) for n in range(9000)], COUNTS_SCHEMA),
        "all",
    )
    for run in range(1, 11):
        open_table().upsert(
            create_dataframe(spark, [(1, "0", 1)], COUNTS_SCHEMA), str(run)
        )
        assert 9000 + run <= count_parquet_rows(tmp_path) <= 9001 + run
    assert len(open_table().read().inputFiles()) < 8
    assert_rows(open_table().read().filter("key = '0'"), [(1, "0", 10)])


def test_compaction_deletes_only_layers_written_by_same_instance(
    spark, open_table, tmp_path
):
    changes = create_dataframe(spark, [(1, "a", 1)], COUNTS_SCHEMA)
    open_table().upsert(changes, "earlier")
    (old_file,), table = tmp_path.rglob("*.parquet"), open_table()
    for label in "abcdefghij":
        table.upsert(changes, label)
    assert (
        old_file.exists()
        and count_parquet_rows(tmp_path) == 1 + len(table.read().inputFiles()) < 8
    )
    assert open_table().has_applied("a")
    assert_rows(open_table().read(), [(1, "a", 11)])


def test_folder_broker_publish_is_ordered_and_idempotent(spark, broker, outputs):
    first = create_dataframe(
        spark,
        [("a", 9, "k", "second"), ("a", 2, "k", "first")],
        OUTGOING_MESSAGE_SCHEMA,
    )
    second = create_dataframe(
        spark,
        [("a", 1, "k", "third"), ("b", 2, None, "other")],
        OUTGOING_MESSAGE_SCHEMA,
    )
    batches = [
        (first, "one"),
        (first.limit(0), "empty"),
        (second, "two"),
        (first, "one"),
    ]
    assert [broker.publish(*batch) for batch in batches] == [2, 0, 2, 0]

    StreamJob(spark, [outputs.files("seen", broker.subscribe("a"))]).drain()
    for messages in (outputs.read("seen", MESSAGES_SCHEMA), broker.read("a")):
        received = messages.orderBy("message_no").collect()
        assert [message.message_value for message in received] == [
            "first",
            "second",
            "third",
        ]
        assert len({message.kafka_partition for message in received}) == 1


def test_kafka_records_sort_by_broker_time_and_preserve_offset_order(spark):
    schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    # (partition, offset, second) in arrival order. Most records go to one of the two partitions.
    arrivals = [
        (0, 900, 0),
        (0, 901, 1),
        (1, 5, 2),
        (0, 902, 3),
        (0, 903, 1),
        (0, 904, 3),
        (1, 6, 4),
    ]
    records = [
        (
            None,
            f"é{n}".encode(),
            "t",
            partition,
            offset,
            BROKER_TIME + timedelta(seconds=second),
        )
        for n, (partition, offset, second) in enumerate(arrivals)
    ]
    messages = topics.from_kafka_records(create_dataframe(spark, records[::-1], schema))
    assert messages.columns == column_names(MESSAGES_SCHEMA)
    expected = [(n + 1, None, f"é{n}") for n in range(7)]
    assert_rows(messages.select("message_no", "message_key", "message_value"), expected)

    unranked_df = messages.withColumn("message_no", F.col("kafka_offset"))
    with topics.KafkaBroker(spark, "a:9092").ordered(unranked_df, batch_id=1) as batch:
        actual = rows(batch.orderBy("message_no").select("message_no", "message_value"))
    assert actual[0][0] > 7 and [value for _, value in actual] == [
        row[2] for row in expected
    ]


def test_outgoing_kafka_records_are_ordered_per_key(spark):
    outgoing = [("t", n, str(n % 3), str(n)) for n in range(60, 0, -1)]
    records = rows(
        topics.to_kafka_records(
            create_dataframe(spark, outgoing, OUTGOING_MESSAGE_SCHEMA)
        )
    )
    assert [int(value) for _, key, value in records if key == "0"] == list(
        range(3, 61, 3)
    )


def test_kafka_connector_receives_servers_topics_and_options(spark, monkeypatch):
    # The Kafka connector is not bundled with PySpark, so mock the calls to it.
    reader, writer = MagicMock(), MagicMock()
    monkeypatch.setattr(DataStreamReader, "format", reader)
    monkeypatch.setattr(DataFrameWriter, "format", writer)
    kafka = topics.KafkaBroker(spark, "a:9092", {"startingOffsets": "latest"})
    kafka.subscribe("x", "y")
    assert (
        kafka.publish(
            create_dataframe(spark, [("x", 1, "k", "{}")], OUTGOING_MESSAGE_SCHEMA),
            "one",
        )
        == 1
    )

    expected = {"kafka.bootstrap.servers": "a:9092", "startingOffsets": "latest"}
    assert (
        reader.mock_calls[:2]
        == call("kafka").options(subscribe="x,y", **expected).call_list()
    )
    assert writer.mock_calls == call("kafka").options(**expected).save().call_list()


def test_open_source_infers_source_type_from_address(spark):
    expected = {
        "kafka://a:9092,b:9092": topics.KafkaBroker(spark, "a:9092,b:9092"),
        "kafka://a?minPartitions=9": topics.KafkaBroker(
            spark, "a", {"minPartitions": "9"}
        ),
        "/data/log.parquet/": topics.SavedLog(spark, "/data/log.parquet/"),
        "/data/broker": topics.FolderBroker(spark, "/data/broker"),
    }
    assert {
        address: topics.open_source(spark, address) for address in expected
    } == expected

"""Shared test utilities."""

import itertools
import json
import math
import os
import tempfile
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flowtally.sources.tables import MESSAGES_SCHEMA, SCHEMAS, table_path
from flowtally.sources.topics import SavedLog
from flowtally.streaming.sinks import Outputs
from tests.odd_rows import build_edge_case_rows

BROKER_TIME = datetime(2024, 1, 15, tzinfo=UTC)

# Reduce Spark's fixed overhead, which dominates the runtime on small inputs.
_LOW_OVERHEAD_CONF = {
    "spark.buffer.pageSize": "1m",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "500",
    "spark.sql.streaming.checkpoint.fileChecksum.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "10",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def create_local_session() -> SparkSession:
    """Create a local SparkSession with a non-UTC time zone to catch time zone dependencies."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "America/Chicago")
        .config("spark.checkpoint.dir", tempfile.mkdtemp(prefix="flowtally-tests-"))
        .config(map=_LOW_OVERHEAD_CONF)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_test_data_dir(name: str) -> str:
    """Return the path of the named data directory under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return value


def _to_tuples(table: pa.Table) -> list[tuple]:
    return list(
        zip(*(map(_normalize_value, column.to_pylist()) for column in table.columns))
    )


def rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, converting timestamps to naive UTC."""
    return _to_tuples(df.toArrow())


def _row_sort_key(row: tuple) -> tuple:
    floats = [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]
    return [repr(value) for value in row if not isinstance(value, float)], floats


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_rows(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has exactly the expected rows, in any order, within float tolerance."""
    actual = sorted(rows(df), key=_row_sort_key)
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def get_total_bytes_written(spark: SparkSession) -> int:
    """Return the local session's cumulative shuffle write, disk spill and output bytes."""
    metrics = spark._jvm.org.apache.spark.SparkEnv.get().metricsSystem()
    registry = metrics.getSourcesByName("executor").head().metricRegistry()
    metric_names = ("shuffleBytesWritten", "diskBytesSpilled", "bytesWritten")
    return sum(registry.counter(name).getCount() for name in metric_names)


def capture_stages(spark: SparkSession, action: Callable[[], object]) -> list:
    """Run ``action`` in the local session and return the status store data for its stages."""
    sc = spark.sparkContext._jsc.sc()
    first_job_id = sc.dagScheduler().nextJobId()
    action()
    sc.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, range(first_job_id, sc.dagScheduler().nextJobId()))
    stage_ids = sorted({stage_id for job in jobs for stage_id in job.stageIds})
    return [sc.statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids]


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            if os.path.exists(path):
                files = os.path.join(path, "*.parquet") if os.path.isdir(path) else path
                conn.read_parquet(files).create_view(name)
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``df`` has the same columns and rows as the DuckDB query result."""
    expected = run_sql(sql, data_dir)
    assert (
        df.columns == expected.column_names
    ), f"{df.columns} != {expected.column_names}"
    assert_rows(df, _to_tuples(expected))


def write_edge_case_tables(folder: Path) -> str:
    """Copy the sf0.001 tables to ``folder``, adding a second file of edge-case rows to each."""
    for name, edge_case_rows in build_edge_case_rows().items():
        base_table = pq.read_table(table_path(get_test_data_dir("sf0.001"), name))
        table_dir = Path(table_path(str(folder), name))
        table_dir.mkdir()
        pq.write_table(base_table, table_dir / "given.parquet")
        pq.write_table(
            pa.Table.from_pylist(edge_case_rows, base_table.schema),
            table_dir / "odd.parquet",
        )
    return str(folder)


def _to_arrow_table(records: Iterable[tuple | dict], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    row_dicts = [
        r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in records
    ]
    return pa.Table.from_pylist(row_dicts, arrow_schema)


def create_dataframe(
    spark: SparkSession, records: Iterable[tuple | dict], schema: str
) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    return spark.createDataFrame(_to_arrow_table(records, schema))


def add_parquet_file(
    folder: Path, records: Iterable[tuple | dict], schema: str
) -> None:
    """Atomically write the records to a new Parquet file in ``folder``."""
    folder.mkdir(exist_ok=True)
    name = f"{len(os.listdir(folder))}.parquet"
    pq.write_table(_to_arrow_table(records, schema), folder / f"_{name}")
    (folder / f"_{name}").rename(folder / name)


class AppendableBrokerLog:
    """A file-backed broker log that tests can append to. Offsets start at 1."""

    def __init__(self, spark: SparkSession, folder: Path):
        folder.mkdir()
        self._folder = folder
        self._numbers = itertools.count(1)
        self.source = SavedLog(spark, str(folder))

    def deliver(self, topic: str, values: Iterable, at: datetime = BROKER_TIME) -> None:
        """Append one file of messages. Dicts are serialized to JSON; other values are unchanged."""
        payloads = [
            json.dumps(value) if isinstance(value, dict) else value for value in values
        ]
        messages = [
            (offset, topic, 0, offset, None, payload, at)
            for payload, offset in zip(payloads, self._numbers)
        ]
        add_parquet_file(self._folder, messages, MESSAGES_SCHEMA)


def delete_last_commit(outputs: Outputs, name: str) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after the batch was written."""
    commits_dir = Path(outputs.path("_checkpoints"), name, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

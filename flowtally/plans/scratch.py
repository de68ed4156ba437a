"""Intermediate tables in the cluster's shared checkpoint directory.

Writing a table truncates lineage, and the data survives executor loss. Unlike an RDD checkpoint, it
also gives the optimizer accurate size statistics and allows column pruning downstream.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flowtally.plans.sizing import fits_broadcast
from flowtally.sources.filesystem import ManagedFolder

_scoped_folders: ContextVar[list[ManagedFolder]] = ContextVar("scratch folders")


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="flowtally-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedFolder:
    """Create an empty shared folder that is deleted when the application exits."""
    folder = ManagedFolder(spark, _get_shared_root(spark), f"flowtally-{purpose}")
    folder.remove_at_exit()
    _scoped_folders.get([]).append(folder)
    return folder


@dataclass(frozen=True)
class ScratchTable:
    """A DataFrame materialized in a scratch folder, with its row count."""

    rows: DataFrame
    count: int
    folder: ManagedFolder

    def drop(self) -> None:
        """Delete the table's files early. No pending computation may depend on them."""
        self.folder.remove()


def _write_scratch(frame: DataFrame) -> tuple[DataFrame, ManagedFolder]:
    spark = frame.sparkSession
    folder = create_scratch_folder(spark, "table")
    frame.write.mode("append").parquet(folder.path)
    return spark.read.schema(frame.schema).parquet(folder.path), folder


def save(frame: DataFrame) -> ScratchTable:
    """Materialize ``frame`` and count its rows in the same pass, for use in iterative algorithms."""
    observation = Observation()
    df, folder = _write_scratch(frame.observe(observation, F.count("*").alias("rows")))
    return ScratchTable(df, observation.get["rows"], folder)


def save_step(step: Callable[[], DataFrame]) -> ScratchTable:
    """:func:`save` the result of ``step``, then delete the intermediate tables it created."""
    token = _scoped_folders.set(created_folders := [])
    try:
        result = step()
    finally:
        _scoped_folders.reset(token)
    table = save(result)
    for folder in created_folders:
        folder.remove()
    return table


def materialize(frame: DataFrame) -> DataFrame:
    """Write ``frame`` to a scratch folder and read it back, so that it is computed only once."""
    return _write_scratch(frame)[0]


@contextmanager
def temporary(frame: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the data when the ``with`` block exits."""
    df, folder = _write_scratch(frame)
    try:
        yield df
    finally:
        folder.remove()


def with_size_estimate(frame: DataFrame) -> DataFrame:
    """Return ``frame`` with a size estimate that is reliable enough for join planning.

    Spark estimates the output of a filter or aggregate to be about as large as its input. If that
    exceeds the broadcast threshold, ``frame`` is materialized so that its actual size is used.
    """
    return frame if fits_broadcast(frame) else materialize(frame)

"""Named sinks for streaming jobs, with exactly-once writes across restarts."""

import posixpath
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from flowtally.functions.numbers import or_zero
from flowtally.plans.scratch import create_scratch_folder
from flowtally.sources.files import WRITE_OPTIONS, read_parquet
from flowtally.sources.filesystem import exists, make_folder, list_subfolders
from flowtally.sources.topics import MessageSource

# Set on the thread that runs a micro-batch. The ID persists in the checkpoint across restarts.
_QUERY_ID_PROPERTY = "sql.streaming.queryId"


@dataclass(frozen=True)
class Outputs:
    """A job's output folder, with a subfolder and a checkpoint for each output."""

    spark: SparkSession
    folder: str

    def path(self, name: str) -> str:
        """Return the path of output ``name``."""
        return posixpath.join(self.folder, name)

    def within(self, name: str) -> "Outputs":
        """Return outputs rooted at subfolder ``name``, for one job in a pipeline."""
        return Outputs(self.spark, self.path(name))

    def batch_label(self, batch_id: int) -> str:
        """Return a micro-batch label that is unique across jobs."""
        return f"batch-{batch_id}-{self.spark.sparkContext.getLocalProperty(_QUERY_ID_PROPERTY)}"

    def _writer(self, name: str, stream: DataFrame) -> DataStreamWriter:
        checkpoint = posixpath.join(self.folder, "_checkpoints", name)
        return stream.writeStream.option("checkpointLocation", checkpoint)

    def files(
        self, name: str, stream: DataFrame, file_format: str = "parquet"
    ) -> DataStreamWriter:
        """Append the stream's rows to files."""
        writer = self._writer(name, stream).format(file_format)
        return writer.options(path=self.path(name), **WRITE_OPTIONS[file_format])

    def batches(
        self, name: str, stream: DataFrame, handler: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Call ``handler`` on each micro-batch. A batch may be replayed after a failure."""
        return self._writer(name, stream).foreachBatch(handler)

    def message_batches(
        self,
        name: str,
        source: MessageSource,
        topics: Sequence[str],
        handler: Callable[[DataFrame, int], None],
    ) -> DataStreamWriter:
        """Like :meth:`batches`, for jobs that depend on message arrival order."""

        def process_ordered_batch(batch_df: DataFrame, batch_id: int) -> None:
            with source.ordered(batch_df, batch_id) as messages:
                handler(messages, batch_id)

        return self.batches(name, source.subscribe(*topics), process_ordered_batch)

    def totals(self, name: str, aggregate: DataFrame) -> DataStreamWriter:
        """Write a snapshot of a single-row streaming aggregate after each micro-batch."""

        def write_snapshot(totals: DataFrame, batch_id: int) -> None:
            write_batch(totals, self.path(name), batch_id)

        return self.batches(name, aggregate, write_snapshot).outputMode("complete")

    def console(self, name: str, stream: DataFrame) -> DataStreamWriter:
        """Print the first rows of each micro-batch to the console for monitoring."""
        return self._writer(name, stream).format("console").option("truncate", False)

    def stream(self, name: str, schema: str | StructType) -> DataFrame:
        """Stream the rows that an upstream stage appends to output ``name``."""
        make_folder(self.spark, self.path(name))
        return self.spark.readStream.schema(schema).parquet(self.path(name))

    def read(self, name: str, schema: str | StructType) -> DataFrame:
        """Read the current contents of output ``name``."""
        paths = [self.path(name)] if exists(self.spark, self.path(name)) else []
        return read_parquet(self.spark, paths, schema)

    def latest_totals(self, name: str, schema: str) -> DataFrame:
        """Return the latest snapshot written by :meth:`totals`, or zeros if there is none."""
        partitions = (
            folder.partition("=")
            for folder in list_subfolders(self.spark, self.path(name))
        )
        last_batch = max(
            (int(value) for key, _, value in partitions if key == "batch"), default=0
        )
        totals = self.read(posixpath.join(name, f"batch={last_batch}"), schema)
        return totals.agg(
            *[or_zero(F.max(column)).alias(column) for column in totals.columns]
        )


def create_scratch_outputs(spark: SparkSession, purpose: str) -> Outputs:
    """Create temporary outputs for a one-off run, retained until the application exits."""
    return Outputs(spark, create_scratch_folder(spark, purpose).path)


def write_batch(df: DataFrame, folder: str, batch_id: int, *partitions: str) -> None:
    """Write a micro-batch to a Parquet table. A retry overwrites only that batch's partitions."""
    (
        df.withColumn("batch", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partitions, "batch")
        .parquet(folder)
    )

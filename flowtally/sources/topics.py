"""Topics of keyed JSON messages, backed by Kafka, a folder or a saved log.

Every source follows :data:`flowtally.sources.tables.MESSAGES_SCHEMA`, where ``message_no``
gives the arrival order, so jobs run unchanged on all three backends.
"""

import logging
import posixpath
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from typing import Protocol
from urllib.parse import parse_qsl

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from flowtally.operators.ordered import add_row_numbers, add_running_aggregates
from flowtally.plans.actions import cached
from flowtally.plans.scratch import temporary
from flowtally.sources.commits import COMMITTED_GLOB, CommitLog
from flowtally.sources.files import read_parquet
from flowtally.sources.tables import MESSAGES_SCHEMA, stream_parquet

log = logging.getLogger(__name__)

_FOLDER_PARTITIONS = 3
_KAFKA_SCHEME = "kafka://"
_MAX_KAFKA_PARTITIONS = 2**16
_MAX_BATCH_MESSAGES = 2**36


class MessageSource(Protocol):
    """Interface for consuming messages from topics."""

    def subscribe(self, *topics: str) -> DataFrame:
        """Return a single stream of the messages on ``topics``."""

    def ordered(
        self, batch_df: DataFrame, batch_id: int
    ) -> AbstractContextManager[DataFrame]:
        """Return a context manager for the micro-batch with ``message_no`` in arrival order."""
        return nullcontext(batch_df)


class Broker(MessageSource, Protocol):
    """A message source that also supports publishing."""

    def publish(self, messages: DataFrame, delivery_id: str) -> int:
        """Publish ``topic, position, message_key, message_value`` rows and return the row count.

        ``position`` is a unique positive number that orders the messages within this call.
        ``delivery_id`` is an idempotency key that allows retries to be detected.
        """


@dataclass(frozen=True)
class SavedLog(MessageSource):
    """A broker log stored as a Parquet table that may still receive new files."""

    spark: SparkSession
    path: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, *topics: str) -> DataFrame:
        """Stream the topics from the start of the log."""
        messages = stream_parquet(
            self.spark, self.path, MESSAGES_SCHEMA, **self.options
        )
        return messages.filter(F.col("topic").isin(*topics))


@dataclass(frozen=True)
class FolderBroker(Broker):
    """A broker backed by a shared folder, with exactly-once publishing.

    A topic supports any number of readers but only one writer at a time.
    """

    spark: SparkSession
    folder: str
    options: Mapping[str, str] = field(default_factory=dict)

    def subscribe(self, *topics: str) -> DataFrame:
        """Stream the topics from the earliest commit."""
        pattern = posixpath.join(
            self.folder, COMMITTED_GLOB, "to={" + ",".join(topics) + "}"
        )
        reader = self.spark.readStream.schema(MESSAGES_SCHEMA).options(**self.options)
        return reader.parquet(pattern, recursiveFileLookup=True)

    def read(self, *topics: str) -> DataFrame:
        """Read all messages published to the topics so far."""
        commit_paths = CommitLog(self.spark, self.folder).paths()
        messages = read_parquet(
            self.spark, commit_paths, MESSAGES_SCHEMA, recursiveFileLookup=True
        )
        return messages.filter(F.col("topic").isin(*topics))

    def publish(self, messages: DataFrame, delivery_id: str) -> int:
        """Append the messages to the log, unless ``delivery_id`` is already committed."""
        commit_log = CommitLog(self.spark, self.folder)
        if delivery_id in commit_log:
            log.info("delivery %s was published before", delivery_id)
            return 0
        message_no = F.col("position").cast("long") + commit_log.last_number()
        records = messages.select(
            message_no.alias("message_no"),
            "topic",
            F.pmod(F.hash("message_key"), F.lit(_FOLDER_PARTITIONS)).alias(
                "kafka_partition"
            ),
            message_no.alias("kafka_offset"),
            "message_key",
            "message_value",
            F.current_timestamp().alias("broker_time"),
            F.col("topic").alias("to"),
        )
        staging = commit_log.draft()
        observation = Observation()
        (
            records.sortWithinPartitions("to", "message_no")
            .observe(
                observation,
                F.count("*").alias("count"),
                F.max("message_no").alias("last"),
            )
            .write.partitionBy("to")
            .parquet(staging.path)
        )
        commit_log.commit(
            staging, observation.get["last"] or commit_log.last_number(), delivery_id
        )
        return observation.get["count"]


@dataclass(frozen=True)
class KafkaBroker(Broker):
    """A broker backed by Kafka. Requires the ``spark-sql-kafka`` connector on the classpath."""

    spark: SparkSession
    servers: str
    options: Mapping[str, str] = field(default_factory=dict)

    def _connection(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def subscribe(self, *topics: str) -> DataFrame:
        """Stream all partitions of the topics; offsets are tracked in the job's checkpoint."""
        options = {"subscribe": ",".join(topics), "startingOffsets": "earliest"}
        options |= self._connection()
        return from_kafka_records(
            self.spark.readStream.format("kafka").options(**options).load()
        )

    @contextmanager
    def ordered(self, batch_df: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Fetch the batch once and number it in arrival order, after all earlier batches."""
        with temporary(batch_df) as fetched:
            with temporary(
                renumber_by_arrival(fetched, batch_id * _MAX_BATCH_MESSAGES)
            ) as ranked:
                yield ranked

    def publish(self, messages: DataFrame, delivery_id: str) -> int:
        """Publish with at-least-once semantics, as the connector cannot deduplicate retries."""
        with cached(to_kafka_records(messages)) as records:
            records.write.format("kafka").options(**self._connection()).save()
            log.info("delivery %s sent to %s", delivery_id, self.servers)
            return records.count()


def renumber_by_arrival(messages: DataFrame, start: int = 1) -> DataFrame:
    """Renumber messages from ``start`` by broker time, preserving offset order per partition.

    Out-of-order timestamps are handled by sorting on each partition's running maximum timestamp.
    """
    partition_cols = ["topic", "kafka_partition"]
    broker_micros = F.unix_micros("broker_time")
    with_arrival_time = add_running_aggregates(
        messages, ["kafka_offset"], partition_cols, maxima={"_time": broker_micros}
    )
    ranked = add_row_numbers(
        with_arrival_time, "_rank", ["_time", *partition_cols, "kafka_offset"]
    )
    return ranked.withColumn("message_no", F.col("_rank") + (start - 1)).drop(
        "_time", "_rank"
    )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka source records to messages, numbered by :func:`renumber_by_arrival`.

    Streams can only be ranked per micro-batch. Until then, ``message_no`` is only an identifier.
    """
    messages = records.select(
        (F.col("offset") * _MAX_KAFKA_PARTITIONS + F.col("partition")).alias(
            "message_no"
        ),
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("message_value"),
        F.col("timestamp").alias("broker_time"),
    )
    return messages if records.isStreaming else renumber_by_arrival(messages)


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka sink records.

    Repartitions by topic and key because Kafka only preserves per-key order within one producer.
    """
    return (
        messages.repartition("topic", "message_key")
        .sortWithinPartitions("position")
        .select(
            "topic",
            F.col("message_key").alias("key"),
            F.col("message_value").alias("value"),
        )
    )


def limit_batch_bytes(source: MessageSource, max_bytes: int) -> MessageSource:
    """Return a copy of a file source with micro-batches capped at ``max_bytes``.

    A larger file forms its own batch. Files are read by modification time, not message number,
    so use this only for jobs that do not depend on message order.
    """
    if not isinstance(source, SavedLog | FolderBroker):
        raise ValueError(
            "give Kafka the option maxOffsetsPerTrigger to bound its batches"
        )
    return replace(
        source, options={**source.options, "maxBytesPerTrigger": str(max_bytes)}
    )


def open_broker(spark: SparkSession, address: str) -> Broker:
    """Open the broker at ``kafka://<servers>[?<option>=<value>&...]`` or at a folder path."""
    if not address.startswith(_KAFKA_SCHEME):
        return FolderBroker(spark, address)
    servers, _, query_string = address.removeprefix(_KAFKA_SCHEME).partition("?")
    return KafkaBroker(spark, servers, dict(parse_qsl(query_string)))


def open_source(spark: SparkSession, address: str) -> MessageSource:
    """Open a saved log if ``address`` ends in ``.parquet``; otherwise use :func:`open_broker`."""
    is_log = address.rstrip("/").endswith(".parquet")
    return SavedLog(spark, address) if is_log else open_broker(spark, address)

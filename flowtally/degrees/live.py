"""Incrementally maintain an in-degree table as edge files arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.degrees.counts import filter_complete_edges, in_degrees
from flowtally.sources.keyed_table import KeyedTable
from flowtally.sources.tables import EDGES_SCHEMA, stream_parquet
from flowtally.streaming.jobs import StreamJob
from flowtally.streaming.sinks import Outputs

_TABLE = "in_degrees"
_SCHEMA = "dataset string, node_id bigint, in_degree bigint"


def _sum_in_degrees(degrees: DataFrame) -> DataFrame:
    return degrees.groupBy("dataset", "node_id").agg(
        F.sum("in_degree").alias("in_degree")
    )


def degree_table(outputs: Outputs) -> KeyedTable:
    """Return the keyed table that stores the in-degrees."""
    return KeyedTable(outputs.spark, outputs.path(_TABLE), _SCHEMA, _sum_in_degrees)


def maintain_in_degrees(edges_dir: str, outputs: Outputs) -> StreamJob:
    """Build a streaming job that updates :func:`degree_table` from new Parquet edge files only."""
    table = degree_table(outputs)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.upsert(in_degrees(batch_df), outputs.batch_label(batch_id))

    edges_df = filter_complete_edges(
        stream_parquet(outputs.spark, edges_dir, EDGES_SCHEMA)
    )
    return StreamJob(outputs.spark, [outputs.batches(_TABLE, edges_df, upsert_batch)])

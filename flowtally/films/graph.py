"""Property graph backed by a node table and a link table."""

import posixpath
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.operators.skew import SkewJoin
from flowtally.sources.files import replace_table
from flowtally.sources.tables import SCHEMAS

# Node labels and relationship types (case-sensitive).
USER, MOVIE, ACTOR = "User", "Movie", "Actor"
VIEWED = "VIEWED"
FRIENDS = "IS_FRIENDS_WITH"
ACTED_IN = "ACTED_IN"

_VALIDATED_LINKS_SCHEMA = (
    f"{SCHEMAS['film_links']}, src_label string, dst_label string, status string"
)


@dataclass(frozen=True)
class FilmGraph:
    """Graph of nodes (``node_id, label, name``) and links (``edge_id, src, dst, rel_type``)."""

    nodes: DataFrame
    links: DataFrame

    def labelled(self, label: str) -> DataFrame:
        """Return the nodes with the given label."""
        return self.nodes.filter(F.col("label") == label)

    def users_named(self, name: str) -> DataFrame:
        """Return the users that match ``name`` exactly. Names are not unique."""
        return self.labelled(USER).filter(F.col("name") == name)

    def complete_links(self, rel_types: Sequence[str] | None = None) -> DataFrame:
        """Return the links whose endpoints both exist, optionally filtered by ``rel_types``."""
        links = self.links.select("edge_id", "src", "dst", "rel_type")
        if rel_types is not None:
            links = links.filter(F.col("rel_type").isin(list(rel_types)))
        return join_endpoints(links, self.nodes.select("node_id"), "semi")


def join_endpoints(links: DataFrame, nodes: DataFrame, how: str) -> DataFrame:
    """Join both link endpoints to ``nodes``, prefixing node attributes with ``src_``/``dst_``."""
    joined = links
    for endpoint in ("src", "dst"):
        renames = {column: f"{endpoint}_{column}" for column in nodes.columns} | {
            "node_id": endpoint
        }
        joined = SkewJoin(links, [endpoint]).join(
            joined, nodes.withColumnsRenamed(renames), how
        )
    return joined


def load_graph(graph: FilmGraph, folder: str) -> DataFrame:
    """Write the graph, overwriting any previous load, and return each link with its ``status``.

    Nodes are written to ``nodes``. Links whose endpoints both exist are written to
    ``links/status=loaded``; the rest are quarantined in ``links/status=rejected``.
    """
    spark = graph.nodes.sparkSession
    is_valid = F.col("src_label").isNotNull() & F.col("dst_label").isNotNull()
    validated = join_endpoints(
        graph.links, graph.nodes.select("node_id", "label"), "left"
    ).withColumn("status", F.when(is_valid, "loaded").otherwise("rejected"))
    replace_table(graph.nodes, folder, "nodes")
    replace_table(validated, folder, "links", partition_by=["status"])
    return _read_links(spark, folder).select(
        "edge_id",
        "rel_type",
        "src",
        "dst",
        "rating",
        "src_label",
        "dst_label",
        "status",
    )


def _read_links(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(_VALIDATED_LINKS_SCHEMA).parquet(
        posixpath.join(folder, "links")
    )


def open_graph(spark: SparkSession, folder: str) -> FilmGraph:
    """Read the graph written by :func:`load_graph`, excluding quarantined links."""
    return FilmGraph(
        spark.read.schema(SCHEMAS["film_nodes"]).parquet(
            posixpath.join(folder, "nodes")
        ),
        _read_links(spark, folder)
        .filter(F.col("status") == "loaded")
        .drop("src_label", "dst_label", "status"),
    )

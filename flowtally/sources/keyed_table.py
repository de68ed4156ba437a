"""Merge-on-read upserts on plain Parquet, with write cost proportional to the changes."""

import json
import posixpath
from collections.abc import Callable, Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flowtally.sources.commits import CommitLog
from flowtally.sources.files import conform_to_schema, read_parquet
from flowtally.sources.filesystem import (
    ManagedFolder,
    read_small_file,
    list_subfolders,
    total_bytes,
    write_small_file,
)

# Maps each shard to its layer folders, oldest first, and their sizes in bytes.
Layers = dict[str, dict[str, int]]

_NUM_SHARDS = 1024
_COMPACTION_THRESHOLD = 8
_MANIFEST_FILE = "layers.json"


def _select_layers_to_compact(sizes: dict[str, int]) -> list[str]:
    """Select the two newest layers, then older ones until one exceeds the total size selected."""
    remaining = list(sizes)
    selected = [remaining.pop(), remaining.pop()]
    while remaining and sizes[remaining[-1]] <= sum(sizes[name] for name in selected):
        selected.append(remaining.pop())
    return selected


def _get_layer_folders(layers: Layers) -> set[str]:
    return {
        posixpath.join(name, shard) for shard, sizes in layers.items() for name in sizes
    }


class KeyedTable:
    """A merge-on-read table with one row per key.

    Each upsert appends a layer of changes. Reads apply ``merge_fn``, which reduces rows to one per
    key and must give the same result however they were grouped before. A shard's small layers are
    compacted periodically; a large layer is rewritten only once newer layers add up to its size.

    Rows with the same ``locality`` share a shard, which can be read independently. ``locality``
    must be derived from the key. An instance deletes only the obsolete layers that it wrote itself,
    not those from earlier runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        locality: Column | None = None,
    ):
        self._spark = spark
        self._schema = schema
        self._combine = merge_fn
        self._data = posixpath.join(folder, "data")
        self._commits = CommitLog(spark, folder)
        shard = (
            F.lit(0)
            if locality is None
            else F.pmod(F.xxhash64(locality), F.lit(_NUM_SHARDS))
        )
        self._shard = shard.cast("int")
        self._spread_by = [] if locality is None else ["shard"]
        self._written_here: dict[str, ManagedFolder] = {}

    def has_applied(self, label: str) -> bool:
        """Return whether the update named ``label`` has been committed."""
        return label in self._commits

    def updates(self) -> int:
        """Return the number of committed updates."""
        return self._commits.last_number()

    def shards_touched(self) -> Column:
        """Return an aggregate that collects a group's distinct shard IDs (at most 1,024)."""
        return F.collect_set(self._shard)

    def _layers(self, before: str | None = None) -> Layers:
        commits = self._commits.paths(before)
        if not commits:
            return {}
        return json.loads(
            read_small_file(self._spark, posixpath.join(commits[-1], _MANIFEST_FILE))
        )

    def _rows(self, layers: Layers) -> DataFrame:
        paths = [
            posixpath.join(self._data, folder) for folder in _get_layer_folders(layers)
        ]
        df = read_parquet(self._spark, paths, self._schema)
        return (
            conform_to_schema(self._combine(df), self._schema)
            if len(paths) > len(layers)
            else df
        )

    def read(
        self, shards: Collection[int] | None = None, before: str | None = None
    ) -> DataFrame:
        """Read some or all shards, excluding the latest update if its label is ``before``."""
        layers = self._layers(before)
        selected = (
            layers.keys()
            if shards is None
            else layers.keys() & map("shard={}".format, shards)
        )
        return self._rows({shard: layers[shard] for shard in selected})

    def _add_layer(self, df: DataFrame, layers: Layers) -> None:
        folder = ManagedFolder(self._spark, self._data, "layer")
        sharded = conform_to_schema(df, self._schema).withColumn("shard", self._shard)
        sharded.hint("rebalance", *self._spread_by).write.partitionBy("shard").parquet(
            folder.path
        )
        layer_name = posixpath.basename(folder.path)
        for shard in list_subfolders(self._spark, folder.path):
            size = total_bytes(self._spark, posixpath.join(folder.path, shard))
            layers.setdefault(shard, {})[layer_name] = size
            self._written_here[posixpath.join(layer_name, shard)] = folder

    def upsert(self, changes: DataFrame, label: str) -> None:
        """Upsert ``changes`` (one row per key), unless ``label`` is already committed."""
        if self.has_applied(label):
            return
        layers = self._layers()
        # Delete layers compacted by the previous update, which were retained for in-flight reads.
        for obsolete in self._written_here.keys() - _get_layer_folders(layers):
            self._written_here.pop(obsolete).remove(posixpath.basename(obsolete))
        full_shards = (
            shard
            for shard, sizes in layers.items()
            if len(sizes) >= _COMPACTION_THRESHOLD
        )
        if to_compact := {
            s: {n: layers[s].pop(n) for n in _select_layers_to_compact(layers[s])}
            for s in full_shards
        }:
            self._add_layer(self._rows(to_compact), layers)
        self._add_layer(changes, layers)
        staging = self._commits.draft()
        write_small_file(
            self._spark,
            posixpath.join(staging.path, _MANIFEST_FILE),
            json.dumps(layers).encode(),
        )
        self._commits.commit(staging, self.updates() + 1, label)

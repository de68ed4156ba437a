"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If two fingerprints differ in at most d bits and are split into n > d blocks, at least n - d blocks
match. Joining on every combination of n - d blocks therefore finds all candidate pairs (Manku, Jain
and Das Sarma, WWW 2007), which are then verified by Hamming distance. No link is missed.

Fingerprints are deduplicated before the join, and each task emits one link per connected
fingerprint rather than all pairs. A skewed bucket is split into parts, and only fingerprints not
yet connected to its largest component are compared against further parts.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import combinations, count, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions.literals import collection_literal
from flowtally.functions.text import or_empty
from flowtally.llm.batches import runs
from flowtally.llm.columns import document_key
from flowtally.operators.components import connected_components
from flowtally.operators.sieve import split_by_possible_match
from flowtally.operators.skew import SkewJoin, lookup
from flowtally.plans.scratch import materialize, save
from flowtally.plans.sizing import get_parallelism

_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 50_000
_CELL_ROWS = 50_000
_EXPANSION_FACTOR = 8


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed long: the bits set in over half of the shingle hashes."""
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8")
    bit_counts = np.zeros(_BITS, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _BITS).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)).tobytes(), signed=True
    )


def block_masks(max_distance: int, num_fingerprints: int) -> list[int]:
    """Return signed bit masks such that any near-duplicate pair matches under at least one.

    The number of blocks grows with the input, so that a mask has at least as many possible values
    as there are fingerprints and random collisions stay proportional to the input size.
    """
    min_mask_bits = min(math.log2(num_fingerprints + 1), _BITS * 0.6)
    num_blocks = next(
        n
        for n in count(max_distance + 1)
        if _BITS * (1 - max_distance / n) >= min_mask_bits
    )
    bounds = [1 << _BITS * block // num_blocks for block in range(num_blocks + 1)]
    single_block_masks = [high - low for low, high in zip(bounds, bounds[1:])]
    masks = map(sum, combinations(single_block_masks, num_blocks - max_distance))
    return [mask - (mask >> _BITS - 1 << _BITS) for mask in masks]


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each pair's sets in place, so ``roots`` maps each node to its set's smallest member."""
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _spanning_links(cell: pa.Table, max_distance: int) -> pa.Table:
    """Verify all pairs in each bucket and link each fingerprint to its component's minimum."""
    cell = cell.sort_by("bucket")
    fingerprints = cell["fingerprint"].to_numpy()
    nodes, node_ids = np.unique(fingerprints, return_inverse=True)
    starts, sizes = runs(cell["bucket"].to_numpy())
    bits = fingerprints.view(np.uint64)
    ends = np.repeat(starts + sizes, sizes)
    roots = np.arange(len(nodes))
    rows = np.arange(len(fingerprints))
    for offset in range(1, sizes.max()):
        rows = rows[rows + offset < ends[rows]]
        matches = rows[
            np.bitwise_count(bits[rows] ^ bits[rows + offset]) <= max_distance
        ]
        _union_sets(roots, node_ids[matches], node_ids[matches + offset])
    is_linked = roots != np.arange(len(nodes))
    return pa.table({"source": nodes[roots[is_linked]], "target": nodes[is_linked]})


def _find_verified_links(
    members: DataFrame, bucket_columns: Sequence[str], max_rows: int, max_distance: int
) -> DataFrame:
    """Link near duplicates that share ``bucket_columns``. ``max_rows`` bounds the input size."""
    num_cells = max(4 * get_parallelism(members.sparkSession), max_rows // _CELL_ROWS)
    bucketed = members.select(
        "fingerprint", F.xxhash64(*bucket_columns).alias("bucket")
    )
    by_cell = bucketed.withColumn("cell", F.pmod("bucket", F.lit(num_cells))).groupBy(
        "cell"
    )

    def find_links(cell: pa.Table) -> pa.Table:
        return _spanning_links(cell, max_distance)

    return materialize(
        by_cell.applyInArrow(find_links, "source bigint, target bigint").distinct()
    )


def _components(links: DataFrame) -> DataFrame:
    return connected_components(links).withColumnRenamed("node", "fingerprint")


def _find_bucket_representatives(
    members: DataFrame, components: DataFrame
) -> DataFrame:
    """Return one ``fingerprint`` from the largest component of each bucket that has a link."""
    groups = members.join(components, "fingerprint").groupBy("blocks", "component")
    sizes = groups.agg(
        F.struct(F.count("*"), F.min("fingerprint").alias("least")).alias("group")
    )
    return materialize(
        sizes.groupBy("blocks").agg(F.max("group")["least"].alias("fingerprint"))
    )


def _pair_unmatched_with_parts(
    unmatched: DataFrame, members: DataFrame, parts: range, tile: int
) -> DataFrame:
    """Group the ``unmatched`` rows with each of the given ``parts`` of their bucket.

    The ``lot`` column salts the unmatched rows into groups of about ``tile``, and the members of
    each part are replicated to every salt.
    """
    salt_counts = materialize(
        unmatched.groupBy("blocks").agg(F.ceil(F.count("*") / tile).alias("lots"))
    )
    part_ids = F.sequence(F.lit(parts.start), F.least("parts", F.lit(parts.stop)) - 1)
    probes = lookup(unmatched, salt_counts, ["blocks"]).withColumns(
        {"lot": F.pmod(F.xxhash64("fingerprint"), "lots"), "part": F.explode(part_ids)}
    )
    candidates = lookup(
        members.filter(F.col("part").between(parts[0], parts[-1])),
        salt_counts,
        ["blocks"],
    )
    all_salts = F.explode(F.sequence(F.lit(0), F.col("lots") - 1))
    return probes.unionByName(candidates.withColumn("lot", all_salts))


def _find_skewed_bucket_links(
    skewed_rows: DataFrame, num_buckets: int, max_distance: int, tile: int
) -> DataFrame:
    """Find links within skewed buckets. Each input row carries its bucket's size in ``count``.

    Each member is first compared within its own part. While it is *unmatched* (not connected to its
    bucket's representative), it is compared against a growing range of parts. Any two members end
    up either connected to the representative or directly compared, so no link is missed and large
    clusters of near duplicates avoid an all-pairs comparison.
    """
    num_parts = F.ceil(F.col("count") / tile)
    part = F.pmod(F.xxhash64("blocks", "fingerprint"), num_parts)
    members = save(
        skewed_rows.withColumns({"parts": num_parts, "part": part}).drop("count")
    )
    links = _find_verified_links(
        members.rows, ["blocks", "part"], members.count, max_distance
    )
    pending = members.rows
    representatives = None
    part_range = range(_EXPANSION_FACTOR)
    while not pending.isEmpty():
        components = _components(links)
        representatives = (
            _find_bucket_representatives(members.rows, components)
            if representatives is None
            else representatives
        )
        main_components = materialize(
            representatives.join(components, "fingerprint").drop("fingerprint")
        )
        labelled = pending.join(components, "fingerprint", "left")
        unmatched = save(
            lookup(labelled, main_components, ["blocks", "component"], "anti").drop(
                "component"
            )
        )
        candidates = _pair_unmatched_with_parts(
            unmatched.rows, members.rows, part_range, tile
        )
        max_rows = (2 * unmatched.count + num_buckets * tile) * len(part_range)
        links = links.union(
            _find_verified_links(
                candidates, ["blocks", "part", "lot"], max_rows, max_distance
            )
        )
        pending = unmatched.rows.filter(F.col("parts") > part_range.stop)
        part_range = range(part_range.stop, part_range.stop * _EXPANSION_FACTOR)
    return links


def find_near_duplicate_links(
    fingerprints: DataFrame, num_rows: int, max_distance: int, tile: int = 1024
) -> DataFrame:
    """Return links with the same connected components as all pairs within ``max_distance`` bits.

    ``fingerprints`` holds ``num_rows`` distinct ``fingerprint`` values. Buckets with more than
    ``tile`` rows are split into parts of about that size; this does not affect the components.
    """
    masks = block_masks(max_distance, num_rows)
    value = F.col("fingerprint")
    masked = fingerprints.select(
        value, F.explode(collection_literal(masks, "array<bigint>")).alias("mask")
    )
    keyed = masked.select(
        value, F.xxhash64("mask", value.bitwiseAND(F.col("mask"))).alias("blocks")
    )
    skewed_buckets = save(keyed.groupBy("blocks").count().filter(F.col("count") > tile))
    skew_join = SkewJoin(keyed, ["blocks"], num_rows * len(masks))
    regular_rows = skew_join.join(keyed, skewed_buckets.rows, "anti")
    links = _find_verified_links(
        regular_rows, ["blocks"], num_rows * len(masks), max_distance
    )
    if not skewed_buckets.count:
        return links
    skewed_rows = skew_join.join(keyed, skewed_buckets.rows)
    return links.union(
        _find_skewed_bucket_links(skewed_rows, skewed_buckets.count, max_distance, tile)
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each input row's ``key``, its ``fingerprint`` and the ``first`` key of its group.

    The key contains the ``doc_id``. Shingles are ``shingle_words`` consecutive words with A-Z
    lowercased; a shorter text is a single shingle. A group is a connected component of fingerprints
    at most ``max_distance`` bits apart, and its first document is the one with the smallest id.

    Null or blank text has fingerprint 0 and is linked like any other. Duplicate rows are preserved,
    null ids sort last, other columns are ignored, and empty input returns no rows.
    """
    if shingle_words < 1 or not 0 <= max_distance <= 8:
        raise ValueError(
            "expected shingles of at least one word and a distance of 0 to 8 bits"
        )

    def compute_fingerprints(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [
                fingerprint(text.as_py(), shingle_words) for text in batch["text"]
            ]
            yield pa.record_batch(
                {"key": batch["key"], "fingerprint": pa.array(values, "int64")}
            )

    texts = docs.select(
        document_key().alias("key"), or_empty("text").cast("binary").alias("text")
    )
    schema = f"key {texts.schema['key'].dataType.simpleString()}, fingerprint bigint"
    fingerprints = materialize(texts.mapInArrow(compute_fingerprints, schema))
    sort_key = F.struct(F.col("key.doc_id").isNull().alias("unnamed"), "key")
    distinct = save(
        fingerprints.groupBy("fingerprint").agg(F.min(sort_key).alias("least"))
    )

    components = _components(
        find_near_duplicate_links(distinct.rows, distinct.count, max_distance)
    )
    linked = materialize(components.join(distinct.rows, "fingerprint"))
    representatives = linked.groupBy("component").agg(F.min("least").alias("leader"))
    with_representative = lookup(linked, representatives, ["component"]).select(
        "fingerprint", "leader"
    )
    first_keys = distinct.rows.join(with_representative, "fingerprint", "left").select(
        "fingerprint", F.coalesce("leader", "least")["key"].alias("first")
    )
    return lookup(fingerprints, first_keys, ["fingerprint"]).select(
        "key", "fingerprint", "first"
    )


def drop_near_duplicates(docs: DataFrame, **simhash_options) -> DataFrame:
    """Keep the first row of each group from :func:`find_near_duplicate_groups`, with all columns."""
    groups = find_near_duplicate_groups(docs, **simhash_options)
    is_later = F.bool_or(F.col("key") != F.col("first")).alias("is_later")
    key_stats = groups.groupBy("key").agg(is_later, F.count("*").alias("copies"))
    duplicate_keys = materialize(key_stats.filter("is_later or copies > 1"))
    keyed = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    candidates, unmatched = split_by_possible_match(keyed, duplicate_keys, "key")
    flagged = candidates.dropDuplicates(["key"]).join(duplicate_keys, "key", "left")
    deduplicated = flagged.filter("is_later is not true")
    return deduplicated.select("row.*").union(unmatched.select("row.*"))

"""Suffix-array deduplication: remove long substrings that occur in an earlier document.

Sorting suffixes makes equal substrings adjacent, but a whole corpus has far too many suffixes to
shuffle. The suffix array is therefore partitioned by anchor (see :mod:`flowtally.llm.minimizers`),
and only partitions that span multiple documents are built:

1. Shuffle the anchor hashes to find which anchors are shared and where each first occurs.
2. Extract each shared anchor's frame (the bytes around it). Anchors that first occur in the same
   part of a document share a bucket, so overlapping frames of copied text move as one passage.
3. Sort the suffixes of each bucket's frames (see :mod:`flowtally.llm.suffix_sort`). Among suffixes
   that match over the full window length, all outside the earliest document are repeats.

An anchor that occurs in very many documents is a *hot key* and is never collected into one bucket.
Its duplicate frames are resolved map-side, and the remaining windows by aggregating on their bytes.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions.numbers import or_zero
from flowtally.functions.text import or_empty
from flowtally.llm.batches import (
    binary_array,
    split_batches_by_bytes,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    concat_ranges,
    runs,
)
from flowtally.llm.minimizers import Runs, ByteWindows
from flowtally.llm.suffix_sort import sort_suffixes
from flowtally.operators.skew import lookup
from flowtally.plans.scratch import materialize, save
from flowtally.plans.settings import settings
from flowtally.plans.sizing import get_parallelism

_ANCHOR_BATCH_BYTES = 8 << 20
_FRAME_BATCH_BYTES = 1 << 20
_ANCHORS_PER_BUCKET = 500_000
_FRAMES_PER_BUCKET = 5_000
_BATCH_HOT_KEY_THRESHOLD = 32
_CORPUS_HOT_KEY_THRESHOLD = 256
_MAX_CACHED_FRAMES = 200_000
# Small enough that all copies of a part below the hot key threshold fit in about one bucket.
_PART_BYTES = 256

# The lowest bit of an anchor's hash flags it as a hot key.
_HOT_KEY_MARKER = 1
# Sentinel bucket ids for hot frames: a confirmed repeat and a possible repeat.
_SETTLED, _OPEN = -1, -2

_KEY_COLUMNS = ["doc_id", "version"]
_BUCKETED_ANCHORS_SCHEMA = (
    "bucket int, anchors array<bigint>, doc_ids array<bigint>, parts array<smallint>"
)
_SHARED_ANCHORS_SCHEMA = (
    "doc_id bigint, anchor bigint, first_doc_id bigint, first_part smallint"
)
_PASSAGES_SCHEMA = (
    "doc_id bigint, version int, starts array<int>, passage binary, bucket int"
)
_REPEATS_SCHEMA = "doc_id bigint, version int, starts array<int>, shift int, length int"
_RESULT_SCHEMA = "doc_id bigint, n_bytes bigint, kept binary, spans array<struct<start: int, end: int>>"
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def _assign_buckets(anchors: np.ndarray, num_buckets: int) -> np.ndarray:
    return ((anchors >> 24) % num_buckets).astype(np.int32)


def _list_anchors(
    batch: pa.RecordBatch, windows: ByteWindows, num_buckets: int
) -> pa.RecordBatch:
    """Return each document's distinct anchors and their part numbers, as one row per bucket."""
    data, offsets = flatten_bytes(batch["text"])
    anchor_runs = windows.runs(data, offsets)
    order = np.argsort(anchor_runs.anchor, kind="stable")
    order = order[runs(anchor_runs.anchor[order], anchor_runs.text[order])[0]]
    anchors = anchor_runs.anchor[order] & ~_HOT_KEY_MARKER
    doc_ids = batch["doc_id"].to_numpy()[anchor_runs.text[order]]
    # Part numbers overflow in very large texts, which only makes distant parts share a bucket.
    parts = ((anchor_runs.place - offsets[anchor_runs.text]) // _PART_BYTES).astype(
        np.int16
    )[order]
    bucket = _assign_buckets(anchors, num_buckets)

    # Salt hot anchors by doc id. One entry stays to flag the anchor as hot in its own bucket;
    # any bucket can emit the others.
    run_starts, sizes = runs(anchors)
    needs_salt = np.repeat(sizes >= _BATCH_HOT_KEY_THRESHOLD, sizes)
    anchors[needs_salt] |= _HOT_KEY_MARKER
    needs_salt[run_starts] = False
    bucket[needs_salt] = (bucket[needs_salt] + doc_ids[needs_salt]) % num_buckets

    # Restore text order so that repeated ids and parts compress well in the shuffle.
    order = np.argsort(order)
    order = order[pc.sort_indices(bucket[order]).to_numpy()]
    run_starts, sizes = runs(bucket[order])
    list_columns = [
        list_array(values[order], sizes) for values in (anchors, doc_ids, parts)
    ]
    names = ["bucket", "anchors", "doc_ids", "parts"]
    return pa.record_batch([bucket[order][run_starts], *list_columns], names)


def _filter_shared_anchors(bucket: pa.Table) -> pa.Table:
    flagged_anchors, doc_ids, parts = (
        pc.list_flatten(bucket[name]).to_numpy()
        for name in ("anchors", "doc_ids", "parts")
    )
    order = np.argsort(flagged_anchors)
    flagged_anchors = flagged_anchors[order]
    run_starts, sizes = runs(flagged_anchors & ~_HOT_KEY_MARKER)
    anchors = flagged_anchors[run_starts + sizes - 1] | (
        sizes >= _CORPUS_HOT_KEY_THRESHOLD
    )
    shared = np.flatnonzero((sizes > 1) | anchors & _HOT_KEY_MARKER)
    entries = order[concat_ranges(run_starts[shared], sizes[shared])]
    sizes = sizes[shared]
    entries = entries[np.lexsort([doc_ids[entries], shared.repeat(sizes)])]
    earliest = entries[lengths_to_offsets(sizes)[:-1]].repeat(sizes)
    return pa.table(
        {
            "doc_id": doc_ids[entries],
            "anchor": anchors[shared].repeat(sizes),
            "first_doc_id": doc_ids[earliest],
            "first_part": parts[earliest],
        }
    )


def _find_shared_anchors(texts: DataFrame, windows: ByteWindows) -> DataFrame:
    """Return the ``anchors`` each ``doc_id`` shares with other documents, and their ``homes``.

    ``homes`` holds each anchor's bucketing key: a hash of the document and part it first occurs in.
    """
    (total_bytes,) = texts.agg(or_zero(F.sum(F.length("text")))).first()
    estimated_anchors = 2 * total_bytes / (windows.reach + 2)
    num_buckets = max(
        4 * get_parallelism(texts.sparkSession),
        math.ceil(estimated_anchors / _ANCHORS_PER_BUCKET),
    )

    def list_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _ANCHOR_BATCH_BYTES):
            yield _list_anchors(batch, windows, num_buckets)

    texts_with_id = texts.filter(F.col("doc_id").isNotNull()).drop("version")
    bucketed = texts_with_id.mapInArrow(list_anchors, _BUCKETED_ANCHORS_SCHEMA)
    shared = bucketed.groupBy("bucket").applyInArrow(
        _filter_shared_anchors, _SHARED_ANCHORS_SCHEMA
    )
    shared = shared.select(
        "doc_id", "anchor", F.hash("first_doc_id", "first_part").alias("home")
    )
    # Skip map-side aggregation: a bucket rarely holds two anchors from the same document.
    by_document = shared.repartition("doc_id").groupBy("doc_id")
    return by_document.agg(
        F.collect_list("anchor").alias("anchors"), F.collect_list("home").alias("homes")
    )


def _merge_adjacent_frames(
    anchor_runs: Runs, bucket: np.ndarray, keep_separate: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first frame index and window count of each run of adjacent same-bucket frames."""
    skipped = anchor_runs.start - lengths_to_offsets(anchor_runs.width)[:-1]
    first_frames = runs(
        skipped, bucket, np.where(keep_separate, anchor_runs.start, -1)
    )[0]
    return first_frames, np.add.reduceat(anchor_runs.width, first_frames)


class _FrameExtractor:
    """Extracts frames within one task, caching the smallest doc id seen for each hot frame."""

    def __init__(self, windows: ByteWindows, num_buckets: int):
        self._windows = windows
        self._buckets = num_buckets
        self._earliest: dict[bytes, int] = {}

    def _settle(self, contents: list[bytes], doc_ids: list[int]) -> list[int]:
        if len(self._earliest) > _MAX_CACHED_FRAMES:
            self._earliest.clear()
        for content, doc_id in zip(contents, doc_ids):
            if self._earliest.setdefault(content, doc_id) > doc_id:
                self._earliest[content] = doc_id
        min_ids = map(self._earliest.get, contents)
        return [
            _SETTLED if min_id < doc_id else _OPEN
            for min_id, doc_id in zip(min_ids, doc_ids)
        ]

    def cut(self, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        """Emit one row per document passage, with the offsets of its occurrences in ``starts``."""
        data, offsets = flatten_bytes(batch["text"])
        anchor_runs = self._windows.runs(data, offsets)
        flagged_anchors = batch["anchors"].flatten().to_numpy()
        anchor_idx = pc.index_in(
            anchor_runs.anchor & ~_HOT_KEY_MARKER,
            pa.array(flagged_anchors & ~_HOT_KEY_MARKER),
        )
        anchor_runs = anchor_runs.take(
            pc.indices_nonzero(anchor_idx.is_valid()).to_numpy()
        )
        if not len(anchor_runs.anchor):
            return
        frames = self._windows.frames(data, anchor_runs)
        frame_starts = anchor_runs.place - self._windows.reach
        extent = np.stack(
            [anchor_runs.start - frame_starts, anchor_runs.width], axis=1
        ).astype(np.int32)
        contents = _rows_as_binary(np.hstack([frames, extent.view(np.uint8)]))
        codes = contents.dictionary_encode().indices.to_numpy()
        order = np.lexsort([codes, anchor_runs.text])
        run_starts, counts = runs(codes[order], anchor_runs.text[order])
        starts = list_array(
            (anchor_runs.start - offsets[anchor_runs.text])[order].astype(np.int32),
            counts,
        )

        by_position = np.argsort(order[run_starts])
        rows = order[run_starts][by_position]
        anchor_runs = anchor_runs.take(rows)
        anchor_idx = anchor_idx.drop_null().to_numpy()[rows]
        occurrences = (
            batch.select(_KEY_COLUMNS)
            .take(anchor_runs.text)
            .append_column("starts", starts.take(by_position))
        )
        bucket = batch["homes"].flatten().to_numpy()[anchor_idx] % self._buckets
        hot_idx = np.flatnonzero(flagged_anchors[anchor_idx] & _HOT_KEY_MARKER)
        bucket[hot_idx] = self._settle(
            contents.take(rows[hot_idx]).to_pylist(),
            occurrences["doc_id"].take(hot_idx).to_pylist(),
        )

        # A frame with several occurrences is not merged, as each has different neighbours.
        first_frames, widths = _merge_adjacent_frames(
            anchor_runs, bucket, (counts[by_position] > 1) | (bucket == _OPEN)
        )
        lengths = widths - 1 + self._windows.length
        passages = binary_array(
            data[concat_ranges(anchor_runs.start[first_frames], lengths)],
            lengths_to_offsets(lengths),
        )
        yield pa.record_batch(
            [*occurrences.take(first_frames).columns, passages, bucket[first_frames]],
            [*_KEY_COLUMNS, "starts", "passage", "bucket"],
        )


def _rows_as_binary(matrix: np.ndarray) -> pa.Array:
    return binary_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _extract_shared_frames(
    texts: DataFrame, shared_anchors: DataFrame, windows: ByteWindows
) -> DataFrame:
    (estimated_frames,) = shared_anchors.agg(or_zero(F.sum(F.size("anchors")))).first()
    num_buckets = max(
        4 * get_parallelism(texts.sparkSession),
        math.ceil(estimated_frames / _FRAMES_PER_BUCKET),
    )

    def extract_frames(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        extractor = _FrameExtractor(windows, num_buckets)
        for batch in split_batches_by_bytes(batches, "text", _FRAME_BATCH_BYTES):
            yield from extractor.cut(batch)

    return texts.join(shared_anchors.hint("shuffle_hash"), "doc_id").mapInArrow(
        extract_frames, _PASSAGES_SCHEMA
    )


def _find_repeats_in_bucket(bucket: pa.Table, windows: ByteWindows) -> pa.Table:
    """Return the spans of a bucket's passages whose windows also occur in an earlier document."""
    text, offsets = flatten_bytes(bucket["passage"].combine_chunks())
    anchor_runs = windows.runs(text, offsets)
    hashes = windows.anchor_hashes(windows.frames(text, anchor_runs))
    anchor_ids = np.unique(hashes, return_inverse=True)[1]
    frame_idx = np.repeat(np.arange(len(anchor_ids)), anchor_runs.width)
    suffixes = concat_ranges(anchor_runs.start, anchor_runs.width)
    passage_idx = anchor_runs.text[frame_idx]

    # Suffixes can only match if they have the same anchor at the same offset.
    group_keys = (
        anchor_ids[frame_idx] * windows.frame_bytes
        + anchor_runs.place[frame_idx]
        - suffixes
    )
    by_group = np.argsort(group_keys)
    order, lcp = sort_suffixes(
        text, suffixes[by_group], runs(group_keys[by_group])[1], windows.length
    )
    order = by_group[order]
    match_starts = np.flatnonzero(lcp < windows.length)
    doc_ids = bucket["doc_id"].to_numpy()[passage_idx[order]]
    min_ids = np.minimum.reduceat(doc_ids, match_starts).repeat(
        np.diff(match_starts, append=len(order))
    )

    repeats = np.sort(order[doc_ids > min_ids])
    run_starts, counts = runs(suffixes[repeats] - np.arange(len(repeats)))
    span_starts = suffixes[repeats[run_starts]]
    passage_idx = passage_idx[repeats[run_starts]]
    spans = bucket.select([*_KEY_COLUMNS, "starts"]).take(passage_idx)
    spans = spans.append_column(
        "shift", pa.array(span_starts - offsets[passage_idx], pa.int32())
    )
    return spans.append_column(
        "length", pa.array(counts - 1 + windows.length, pa.int32())
    )


def _find_bucketed_repeats(frames: DataFrame, windows: ByteWindows) -> DataFrame:
    def process_bucket(bucket: pa.Table) -> pa.Table:
        return _find_repeats_in_bucket(bucket, windows)

    return frames.groupBy("bucket").applyInArrow(process_bucket, _REPEATS_SCHEMA)


def _find_hot_frame_repeats(frames: DataFrame, windows: ByteWindows) -> DataFrame:
    length = F.lit(windows.length)
    confirmed = frames.filter(F.col("bucket") == _SETTLED).select(
        *_KEY_COLUMNS,
        "starts",
        F.lit(0).alias("shift"),
        F.length("passage").alias("length"),
    )
    candidates = (
        frames.filter(F.col("bucket") == _OPEN)
        .withColumn(
            "shift", F.explode(F.sequence(F.lit(0), F.length("passage") - length))
        )
        .withColumn("bytes", F.substr("passage", F.col("shift") + 1, length))
        .select(*_KEY_COLUMNS, "starts", "shift", "bytes")
    )
    doc_id_ranges = candidates.groupBy("bytes").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high")
    )
    # A small file of frames explodes into many windows, so limit each task to one file.
    max_partition_bytes = frames.sparkSession.conf.get(
        "spark.sql.files.maxPartitionBytes"
    )
    with settings(
        frames.sparkSession, {"spark.sql.files.openCostInBytes": max_partition_bytes}
    ):
        shared_windows = materialize(doc_id_ranges.filter("low < high").drop("high"))
    duplicates = lookup(candidates, shared_windows, ["bytes"]).filter("doc_id > low")
    return confirmed.union(duplicates.select(*_KEY_COLUMNS, "starts", "shift", length))


def _find_repeats(texts: DataFrame, windows: ByteWindows, passes: int) -> DataFrame:
    """Return each document's ``repeats``: ``length`` bytes at ``shift`` past each of ``starts``.

    Each step is materialized, and its shuffle files and inputs are freed before the next begins.
    """
    shared_anchors = save(_find_shared_anchors(texts, windows))
    frames = save(_extract_shared_frames(texts, shared_anchors.rows, windows))
    shared_anchors.drop()
    regular_frames = frames.rows.filter("bucket >= 0")
    pass_id = F.col("bucket") % passes
    pass_results = [
        save(_find_bucketed_repeats(regular_frames.filter(pass_id == n), windows))
        for n in range(passes)
    ]
    hot_frames = save(frames.rows.filter("bucket < 0"))
    frames.drop()

    all_repeats = reduce(
        DataFrame.union,
        (t.rows for t in pass_results),
        _find_hot_frame_repeats(hot_frames.rows, windows),
    )
    repeats_agg = F.collect_list(F.struct("starts", "shift", "length")).alias("repeats")
    repeats = materialize(
        all_repeats.repartition(*_KEY_COLUMNS).groupBy(*_KEY_COLUMNS).agg(repeats_agg)
    )
    for table in (*pass_results, hot_frames):
        table.drop()
    return repeats


def _remove_repeated_spans(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_bytes(batches, "text", _FRAME_BATCH_BYTES):
        data, offsets = flatten_bytes(batch["text"])
        starts, shift, length = batch["repeats"].flatten().flatten()
        repeat_idx = pc.list_parent_indices(starts).to_numpy()
        doc_idx = pc.list_parent_indices(batch["repeats"]).to_numpy()[repeat_idx]
        begin = (
            offsets[doc_idx]
            + starts.flatten().to_numpy()
            + shift.to_numpy()[repeat_idx]
        )
        order = np.argsort(begin)
        end = np.maximum.accumulate((begin + length.to_numpy()[repeat_idx])[order])
        begin, doc_idx = begin[order], doc_idx[order]
        run_starts, counts = runs(doc_idx, np.cumsum(begin > np.roll(end, 1)))
        doc_idx, begin, end = (
            doc_idx[run_starts],
            begin[run_starts],
            end[run_starts + counts - 1],
        )

        removed = np.bincount(doc_idx + 1, end - begin, len(offsets)).cumsum()
        deduplicated = binary_array(
            np.delete(data, concat_ranges(begin, end - begin)), offsets - removed
        )
        bounds = [(bound - offsets[doc_idx]).astype(np.int32) for bound in (begin, end)]
        spans = list_array(
            pa.StructArray.from_arrays(bounds, ["start", "end"]),
            np.bincount(doc_idx, None, len(batch)),
        )
        yield pa.record_batch(
            [batch["doc_id"], np.diff(offsets), deduplicated, spans],
            ["doc_id", "n_bytes", "kept", "spans"],
        )


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 50, passes: int = 2
) -> DataFrame:
    """Return each input row's ``doc_id``, ``n_bytes``, ``kept`` bytes and removed ``spans``.

    A byte of the UTF-8 ``text`` is removed if it lies in a substring of ``min_bytes`` bytes that
    also occurs in a document with a smaller id. Matching is exact and uses the original input.
    Spans are the maximal removed ranges, sorted, with exclusive ends. They can split a multibyte
    character; to get text, cast ``kept`` to a string and apply ``make_valid_utf8``. ``passes`` sets
    how many passes the buckets are sorted in; more passes reduce peak disk usage.

    Null text is treated as empty. Repeats within a text or between rows with the same id are not
    counted. A row with a null id is left unchanged and causes no removals from other rows. Other
    columns are ignored, and empty input returns an empty result.
    """
    if min_bytes < 16 or passes < 1:
        raise ValueError("expected repeats of at least 16 bytes and at least one pass")
    windows = ByteWindows(min_bytes)
    text = or_empty("text").cast("binary")
    texts = docs.select(
        F.col("doc_id").cast("long"), F.hash(text).alias("version"), text.alias("text")
    )
    with settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        repeats = _find_repeats(texts, windows, passes)
    return texts.join(repeats.hint("shuffle_hash"), _KEY_COLUMNS, "left").mapInArrow(
        _remove_repeated_spans, _RESULT_SCHEMA
    )

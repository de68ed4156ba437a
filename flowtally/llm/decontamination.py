"""Detect benchmark contamination in documents, including near-duplicate matches.

The benchmark is indexed in blocks of bounded size (see :mod:`flowtally.llm.cgk`). Each block is
broadcast and matched against every window of every document, so the corpus is never shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.functions.text import or_empty
from flowtally.llm.batches import (
    split_batches_by_bytes,
    list_array,
    concat_ranges,
    split_words,
)
from flowtally.llm.cgk import OOV_WORD_ID, EditIndex
from flowtally.llm.columns import document_key
from flowtally.llm.sharing import BroadcastValue
from flowtally.operators.ordered import add_row_numbers
from flowtally.operators.sieve import prefiltered_anti_join
from flowtally.plans.scratch import materialize, save

MAX_ITEM_WORDS = 64

_BATCH_BYTES = 8 << 20
_MAX_EDIT_RATE = 0.25
_MATCH_SCHEMA = (
    "item_id bigint, item_words bigint, edit_distance bigint, end_word bigint"
)
_NON_ASCII_SEPARATORS = r"[^\x00-\x7F\p{L}\p{M}\p{N}]"
_ASCII_SEPARATORS = bytes(
    c if c > 127 or chr(c).isalnum() else ord(" ") for c in range(256)
)


def _tokenise(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened lowercase alphanumeric tokens and the token count of each text."""
    cleaned = (
        text.as_py().translate(_ASCII_SEPARATORS).decode(errors="replace")
        for text in texts
    )
    lowercased = pc.utf8_lower(pa.array(cleaned, pa.string(), size=len(texts)))
    return split_words(
        pc.replace_substring_regex(lowercased, _NON_ASCII_SEPARATORS, " ")
    )


def _split_passages(benchmark: DataFrame, min_words: int) -> DataFrame:
    """Tokenise benchmark items into passages of ``words``, splitting long items into even chunks."""

    def chunk_items(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            words, lengths = _tokenise(batch["text"])
            num_chunks = -(-lengths // MAX_ITEM_WORDS)
            item_idx = np.repeat(np.arange(len(batch)), num_chunks)
            sizes = (
                lengths[item_idx] + concat_ranges(np.zeros_like(num_chunks), num_chunks)
            ) // num_chunks[item_idx]
            item_ids = batch["item_id"].take(item_idx)
            yield pa.record_batch(
                {"item_id": item_ids, "words": list_array(words, sizes)}
            )

    text = or_empty("text").cast("binary").alias("text")
    items = benchmark.select(F.col("item_id").cast("long"), text)
    passages = items.mapInArrow(chunk_items, "item_id bigint, words array<string>")
    return passages.filter(F.size("words") >= min_words).distinct()


def _search(
    texts: DataFrame, block: pa.Table, schema: str, **index_settings
) -> DataFrame:
    passages = block["words"].combine_chunks()
    item_ids = block["item_id"].combine_chunks()
    encoded = passages.flatten().dictionary_encode()
    passage_lengths = passages.value_lengths().to_numpy().astype(np.int64)
    index = EditIndex(encoded.indices.to_numpy(), passage_lengths, **index_settings)
    broadcast_index = BroadcastValue(
        texts.sparkSession, (index, encoded.dictionary, item_ids, passage_lengths)
    )

    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, vocabulary, item_ids, passage_lengths = broadcast_index.load()
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            words, lengths = _tokenise(batch["text"])
            word_ids = pc.index_in(words, vocabulary).fill_null(OOV_WORD_ID).to_numpy()
            if matches := list(index.search(word_ids, lengths)):
                row_idx, item_idx, distance, end = np.array(matches).T
                yield pa.record_batch(
                    [
                        batch["key"].take(row_idx),
                        item_ids.take(item_idx),
                        passage_lengths[item_idx],
                        distance,
                        end,
                    ],
                    ["key", "item_id", "item_words", "edit_distance", "end_word"],
                )

    matches = materialize(texts.mapInArrow(search_partition, schema))
    broadcast_index.destroy()
    return matches


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    max_edit_rate: float = 0.2,
    recall: float = 0.99,
    min_words: int = 8,
    block_items: int = 10_000,
    seed: int = 0,
) -> DataFrame:
    """Return one row per occurrence of a ``benchmark`` item (``item_id``, ``text``) in a document.

    Texts are compared as lowercase alphanumeric tokens. An item matches if the word-level edit
    distance is at most ``max_edit_rate`` times its length. Recall is about ``recall`` at that
    threshold, higher with fewer edits, and 100% for exact matches. Items over 64 words are split
    into even chunks, at least one of which matches if the whole item does. The output has the
    document ``key`` (including ``doc_id``), ``item_id``, ``item_words``, ``edit_distance`` and
    ``end_word``.

    Items under ``min_words`` words, including null and empty ones, are skipped as too short to
    indicate contamination. Null and empty documents never match. Items are deduplicated, but
    duplicate documents each produce rows. Null IDs are preserved and other columns are ignored.
    """
    if not (
        0 <= max_edit_rate <= _MAX_EDIT_RATE and 0 < recall < 1 and 4 <= min_words <= 32
    ):
        raise ValueError(
            "expected an edit rate to 0.25, a recall below 1 and 4 to 32 words"
        )
    texts = docs.select(
        document_key().alias("key"), or_empty("text").cast("binary").alias("text")
    )
    schema = f"key {texts.schema['key'].dataType.simpleString()}, {_MATCH_SCHEMA}"
    passages = save(
        _split_passages(benchmark, min_words).withColumn("draw", F.xxhash64("*"))
    )
    numbered_passages = add_row_numbers(passages.rows, "number", ["draw"])
    match_dfs = [docs.sparkSession.createDataFrame([], schema).limit(0)]
    for offset in range(0, passages.count, block_items):
        block = numbered_passages.filter(
            F.col("number").between(offset + 1, offset + block_items)
        ).toArrow()
        settings = {"max_edit_rate": max_edit_rate, "recall": recall, "seed": seed}
        match_dfs.append(_search(texts, block.sort_by("number"), schema, **settings))
    return reduce(DataFrame.union, match_dfs)


def summarise_contamination(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Return a contamination flag, matched item count and closest match for each row of ``docs``."""
    closest = F.min(F.struct("edit_distance", "item_id")).alias("closest")
    leak_stats = leaks.groupBy("key").agg(
        F.count_distinct(F.struct("item_id")).alias("n"), closest
    )
    return (
        docs.select(document_key().alias("key"))
        .join(leak_stats, "key", "left")
        .select(
            "key.doc_id",
            F.col("n").isNotNull().alias("contaminated"),
            F.coalesce("n", F.lit(0)).alias("n_items"),
            F.col("closest.item_id").alias("closest_item"),
            "closest.edit_distance",
        )
    )


def drop_contaminated_documents(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop the rows of ``docs`` that appear in ``leaks``, preserving all columns."""
    keyed_docs = docs.select(document_key().alias("key"), F.struct("*").alias("row"))
    return prefiltered_anti_join(keyed_docs, leaks, "key").select("row.*")


def add_line_fragments(benchmark: DataFrame) -> DataFrame:
    """Extend the benchmark with fragments of each item that may survive line deduplication.

    The fragments are each individual line, plus the first and last lines together. When an item is
    quoted in a document, those two can share a line with the surrounding text.
    """
    lines = F.split(or_empty("text"), "\n")
    boundary_lines = F.when(
        F.size(lines) > 2, F.concat_ws("\n", lines[0], F.element_at(lines, -1))
    )
    variants = F.array_distinct(F.concat(F.array("text", boundary_lines), lines))
    return benchmark.select("item_id", F.explode(variants).alias("text"))

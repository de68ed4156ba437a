"""Corpus word counts and a size-limited vocabulary to broadcast to tasks.

The most frequent words each get a dedicated model symbol and are grouped into frequency classes.
Every other word maps to the symbol of its spelling class, determined by its first two bytes. Its
probability within that class is proportional to its smoothed count, so the model can score any
word.
"""

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flowtally.llm.batches import (
    binary_array,
    split_batches_by_bytes,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
    runs,
    split_words,
)
from flowtally.llm.gru import END

SMOOTHING = 0.1
ENCODED = (
    "symbols binary, n_tokens bigint, n_known bigint, log_counts double, within_classes double, "
    "rare array<string>"
)

_END_WORD = ""
_FREQUENCY_CLASSES = 32
_SPELLING_CLASSES = 31
_SHARED_WORDS = 250_000
_SHARED_WORD_BYTES = 64
_MIN_SYMBOL_COUNT = 10
_BATCH_BYTES = 8 << 20


def _spelling_classes(words: pa.Array) -> np.ndarray:
    data, offsets = flatten_bytes(words)
    first = data[offsets[:-1]]
    second = data[np.minimum(offsets[:-1] + 1, offsets[1:] - 1)]
    return (first.astype(np.int32) << 8 | second) % _SPELLING_CLASSES


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"word": pa.string(), "spelling": pa.int32(), "count": pa.int64()}
    )
    for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
        words, counts = pc.value_counts(
            split_words(pc.ascii_lower(batch["text"]))[0]
        ).flatten()
        yield pa.record_batch([words, _spelling_classes(words), counts], schema=schema)
        yield pa.record_batch([[_END_WORD], [None], [len(batch)]], schema=schema)


def count_words(texts_df: DataFrame) -> DataFrame:
    """Count each ``word`` in the non-null ``text`` column. End tokens are counted as ``""``."""
    partial_df = texts_df.select("text").mapInArrow(
        _count, "word string, spelling int, count bigint"
    )
    return partial_df.groupBy("word", "spelling").agg(F.sum("count").alias("count"))


class Vocabulary:
    """Corpus totals and up to 250,000 of the most frequent words, each at most 64 bytes long."""

    def __init__(self, counts_df: DataFrame, shortlist_size: int):
        is_broadcastable = F.octet_length("word").between(1, _SHARED_WORD_BYTES)
        count_bin = F.when(is_broadcastable, F.floor(4 * F.log2("count"))).alias("band")
        totals = (
            counts_df.groupBy("spelling", count_bin)
            .agg(F.count("*"), F.sum("count"))
            .collect()
        )
        self.distinct, self.tokens, self._ends = 0, 0, 0
        words_per_bin = Counter()
        tail_mass = np.full(_SPELLING_CLASSES, SMOOTHING)
        for spelling, bin_id, n_distinct, n_tokens in totals:
            self.distinct, self.tokens = (
                self.distinct + n_distinct,
                self.tokens + n_tokens,
            )
            if bin_id is not None:
                words_per_bin[bin_id] += n_distinct
            if spelling is None:
                self._ends = n_tokens
            else:
                tail_mass[spelling] += n_tokens + SMOOTHING * n_distinct
        while words_per_bin.total() > _SHARED_WORDS:
            del words_per_bin[min(words_per_bin)]
        top_words = counts_df.filter(count_bin.isin(list(words_per_bin))).toArrow()
        top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
        self._words = top_words["word"].combine_chunks()
        self._log_counts = np.log10(
            np.append(top_words["count"].to_numpy(), 0) + SMOOTHING
        )

        shortlist = top_words.filter(pc.field("count") >= _MIN_SYMBOL_COUNT)[
            :shortlist_size
        ]
        smoothed_counts = shortlist["count"].to_numpy() + SMOOTHING
        tail_mass -= np.bincount(
            shortlist["spelling"].to_numpy(), smoothed_counts, _SPELLING_CLASSES
        )
        self._listed = len(shortlist)
        self._log_tail_mass = np.log10(tail_mass)
        # Balancing the sum of sqrt(count) across classes minimizes the expected prediction cost.
        sqrt_counts = np.sqrt(smoothed_counts)
        sizes = runs(
            np.ceil(
                np.cumsum(sqrt_counts) * _FREQUENCY_CLASSES / (sqrt_counts.sum() + 1)
            )
        )[1]
        self.class_sizes = np.concatenate([[1], sizes, np.ones(_SPELLING_CLASSES, int)])
        self.symbol_counts = np.concatenate(
            [[self._ends + SMOOTHING], smoothed_counts, tail_mass]
        )

    def encode(self, texts: pa.Array) -> dict[str, pa.Array | np.ndarray]:
        """Tokenize ``texts`` and return the :data:`ENCODED` columns.

        ``log_counts`` sums the logs of the smoothed counts, and ``within_classes`` sums the log
        probabilities within spelling classes. Both treat ``rare`` words (those outside the
        broadcast vocabulary) as unseen; the caller corrects for this using the full counts.
        """
        words, lengths = split_words(pc.ascii_lower(texts))
        text_indices = np.repeat(np.arange(len(texts)), lengths)
        ranks = pc.index_in(words, self._words).fill_null(len(self._words)).to_numpy()
        is_rare = ranks == len(self._words)
        in_tail = ranks >= self._listed
        spelling_ids = _spelling_classes(words.filter(in_tail))
        symbols = (1 + np.minimum(ranks, self._listed)).astype(np.uint16)
        symbols[in_tail] += spelling_ids.astype(np.uint16)
        symbols = np.insert(symbols, np.cumsum(lengths), END)

        log_counts = self._log_counts[ranks]
        n_rare = np.bincount(text_indices[is_rare], None, len(texts))
        tail_log_probs = log_counts[in_tail] - self._log_tail_mass[spelling_ids]
        return {
            "symbols": binary_array(
                symbols, symbols.itemsize * lengths_to_offsets(lengths + 1)
            ),
            "n_tokens": lengths + 1,
            "n_known": lengths - n_rare + (self._ends > 0),
            "log_counts": np.bincount(text_indices, log_counts, len(texts))
            + np.log10(self._ends + SMOOTHING),
            "within_classes": np.bincount(
                text_indices[in_tail], tail_log_probs, len(texts)
            ).astype(float),
            "rare": list_array(words.filter(is_rare), n_rare),
        }

"""Score documents with a GRU language model trained on the corpus itself.

Training runs for one epoch, split into phases. In each phase, every task trains a model replica on
its partition and Spark averages the weights. Tasks are stateless between phases, so failed tasks
can be retried safely. The full vocabulary stays in a DataFrame and is joined to score rare words.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flowtally.functions.numbers import or_zero
from flowtally.functions.text import or_empty
from flowtally.llm.batches import split_batches_by_bytes, flatten_bytes
from flowtally.llm.gru import Network, Trainer
from flowtally.llm.lm_vocabulary import ENCODED, SMOOTHING, Vocabulary, count_words
from flowtally.llm.sharing import BroadcastValue
from flowtally.operators.skew import lookup
from flowtally.plans.scratch import materialize

_BATCH_BYTES = 8 << 20
_MAX_SHORTLIST = 65_000


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters.

    ``hidden`` is the number of hidden units and ``shortlist`` the maximum number of words with a
    dedicated symbol. Backpropagation is truncated to ``window`` tokens. The learning ``rate``
    decays linearly across phases.
    """

    hidden: int = 16
    shortlist: int = 4096
    window: int = 16
    phases: int = 4
    rate: float = 0.02
    seed: int = 0


def _unpack_symbols(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = flatten_bytes(batch["symbols"])
    return data.view(np.uint16), np.diff(offsets) // 2


def _train_phase(
    encoded_df: DataFrame, network: Network, window: int, learning_rate: float
) -> Network:
    """Train one replica per partition and return their average, weighted by token count."""

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trainer = Trainer(network, window, learning_rate)
        for batch in split_batches_by_bytes(batches, "symbols", _BATCH_BYTES):
            trainer.learn(_unpack_symbols(batch)[0])
        if trainer.tokens:
            weights = trainer.network.weights
            index = np.arange(len(weights))
            tokens = np.full(len(weights), trainer.tokens)
            yield pa.record_batch({"index": index, "weight": weights, "tokens": tokens})

    schema = "index bigint, weight float, tokens bigint"
    replicas_df = encoded_df.select("symbols").mapInArrow(train_partition, schema)
    weighted_mean = (F.sum(F.col("weight") * F.col("tokens")) / F.sum("tokens")).cast(
        "float"
    )
    means = (
        replicas_df.groupBy("index")
        .agg(weighted_mean.alias("weight"))
        .toArrow()
        .sort_by("index")
    )
    return network.with_weights(means["weight"].to_numpy()) if len(means) else network


def _encode(texts_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    broadcast_vocab = BroadcastValue(texts_df.sparkSession, vocabulary)

    def encode_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_vocab = broadcast_vocab.load()
        for batch in split_batches_by_bytes(batches, "text", _BATCH_BYTES):
            passthrough_cols = {
                name: batch[name] for name in ("doc_id", "held_out", "draw")
            }
            yield pa.record_batch(passthrough_cols | local_vocab.encode(batch["text"]))

    encoded_df = texts_df.mapInArrow(
        encode_partition, f"doc_id bigint, held_out boolean, draw int, {ENCODED}"
    )
    encoded_df = materialize(
        encoded_df.withColumn("row", F.monotonically_increasing_id())
    )
    broadcast_vocab.destroy()
    return encoded_df


def _with_symbol_scores(
    encoded_df: DataFrame, network: Network, window: int
) -> DataFrame:
    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "symbols", _BATCH_BYTES):
            scores = network.log_likelihoods(
                *_unpack_symbols(batch), window
            ) / math.log(10)
            yield batch.drop_columns("symbols").append_column(
                "symbol_score", pa.array(scores)
            )

    schema_df = encoded_df.drop("symbols").withColumn(
        "symbol_score", F.lit(None).cast("double")
    )
    return encoded_df.mapInArrow(score_partition, schema_df.schema)


def score_documents(
    docs: DataFrame, held_out: Column, settings: ModelSettings = ModelSettings()
) -> DataFrame:
    """Train on rows where ``held_out`` is false, then score the full ``text`` of every row.

    Text is split on ASCII whitespace, A-Z is lowercased, and an end token is appended. The result
    has ``doc_id``, ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training),
    ``train_tokens``, and two log10 probabilities: ``base_score`` from a smoothed unigram baseline
    and ``score`` from the model.

    Null or empty text yields only the end token. A null ``held_out`` is treated as true. Duplicate
    rows are each used for training and scoring, and other columns are ignored. If there is no
    training data, the model stays untrained.
    """
    if settings.shortlist > _MAX_SHORTLIST:
        raise ValueError(f"the shortlist holds at most {_MAX_SHORTLIST} words")
    texts_df = docs.select(
        F.col("doc_id").cast("long"),
        F.coalesce(held_out, F.lit(True)).alias("held_out"),
        F.pmod(F.hash("doc_id", F.lit(settings.seed)), F.lit(settings.phases)).alias(
            "draw"
        ),
        or_empty("text").alias("text"),
    )
    counts_df = materialize(count_words(texts_df.filter(~F.col("held_out"))))
    vocabulary = Vocabulary(counts_df, settings.shortlist)
    encoded_df = _encode(texts_df, vocabulary)

    network = Network.from_counts(
        vocabulary.class_sizes, vocabulary.symbol_counts, settings.hidden, settings.seed
    )
    for phase in range(settings.phases):
        train_df = encoded_df.filter(~F.col("held_out") & (F.col("draw") == phase))
        learning_rate = settings.rate * (1 - phase / settings.phases)
        network = _train_phase(train_df, network, settings.window, learning_rate)

    rare_words_df = encoded_df.select("row", F.explode("rare").alias("word"))
    log_correction = F.log10(1 + F.col("count") / SMOOTHING)
    corrections_df = (
        lookup(rare_words_df, counts_df.drop("spelling"), ["word"])
        .groupBy("row")
        .agg(F.count("*").alias("n_seen"), F.sum(log_correction).alias("gain"))
    )
    log_total = math.log10(vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1))
    scored_df = _with_symbol_scores(encoded_df.drop("rare"), network, settings.window)
    return scored_df.join(corrections_df, "row", "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + or_zero("n_seen")).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + or_zero("gain") - F.col("n_tokens") * log_total).alias(
            "base_score"
        ),
        (F.col("symbol_score") + F.col("within_classes") + or_zero("gain")).alias(
            "score"
        ),
    )

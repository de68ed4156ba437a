import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from flowtally.llm import lm_vocabulary
from flowtally.llm.gru import END, Network
from flowtally.llm.lm_scoring import ModelSettings, score_documents
from tests.llm.corpus import EDGE_CASE_TEXTS, ascii_lower, documents, prose, split_words
from tests.support import assert_rows, rows

CLASS_SIZES = np.array([1, 3, 1, 4])


def random_network(dtype) -> Network:
    shape = Network(CLASS_SIZES, hidden=3).weights.shape
    return Network(
        CLASS_SIZES, 3, np.random.default_rng(1).normal(0, 0.7, shape).astype(dtype)
    )


def test_gradient_matches_finite_differences():
    network = random_network(np.float64)
    rng = np.random.default_rng(2)
    window = (
        rng.integers(9, size=(5, 4)),
        rng.integers(9, size=(5, 4)),
        rng.normal(size=(3, 4)),
    )
    loss, gradient, _ = network.gradient(*window)
    perturbed_networks = [
        network.with_weights(w) for w in network.weights + 1e-7 * np.eye(len(gradient))
    ]
    numerical_gradient = [
        (net.gradient(*window)[0] - loss) / 1e-7 for net in perturbed_networks
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-5)


def test_next_symbol_probabilities_sum_to_one():
    network = random_network(np.float64)
    state = np.full((3, 1), 0.3)
    losses = [
        network.gradient(np.array([[2]]), np.array([[s]]), state)[0] for s in range(9)
    ]
    assert np.exp(-np.array(losses)).sum() == pytest.approx(1)


def test_score_is_independent_of_window_size_and_batching():
    network = random_network(np.float32)
    rng = np.random.default_rng(3)
    sequences = [
        np.append(rng.integers(1, 9, n), END) for n in (0, 40, 7, 33, 21, 1, 38)
    ]
    batched = network.log_likelihoods(
        np.concatenate(sequences), np.array(list(map(len, sequences))), 4
    )
    unbatched = [
        network.log_likelihoods(seq, np.array([len(seq)]), 100)[0] for seq in sequences
    ]
    assert batched == pytest.approx(unbatched, rel=1e-5)


def test_counts_and_base_scores_are_exact_with_vocabulary_join(
    spark, no_broadcast, monkeypatch
):
    monkeypatch.setattr(lm_vocabulary, "_SHARED_WORDS", 30)
    rng = random.Random(1)
    texts = [
        *EDGE_CASE_TEXTS,
        *[prose(rng, 80).title() for _ in range(30)],
        "x" * 99,
        prose(rng, 9000),
    ]
    records = [*enumerate(texts), (7, texts[7]), (None, "held out for want of an id")]
    tokenized = [
        (i, not (i and i % 4), [*split_words(ascii_lower(text)), ""])
        for i, text in records
    ]
    counts = Counter(
        token for _, held_out, tokens in tokenized if not held_out for token in tokens
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = [
        (i, held_out, len(tokens), sum(t in counts for t in tokens), counts.total())
        + (sum(math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens),)
        for i, held_out, tokens in tokenized
    ]
    untrained_settings = ModelSettings(rate=0, phases=1)
    scores_df = score_documents(
        documents(spark, records), F.col("doc_id") % 4 == 0, untrained_settings
    )
    assert_rows(scores_df.drop("score"), expected)
    for base_score, score in rows(scores_df.select("base_score", "score")):
        assert score == pytest.approx(base_score, rel=1e-3)


def test_model_learns_word_order_from_training_split_only(spark):
    rng = random.Random(2)
    vocabulary = [f"w{n}" for n in range(12)]
    ordered = [
        " ".join((vocabulary * 20)[rng.randrange(12) :][:200]) for _ in range(200)
    ]
    shuffled = [" ".join(rng.choices(vocabulary, k=200)) for _ in range(20)]
    docs = documents(spark, list(enumerate(ordered + shuffled)))
    scores_df = score_documents(docs, F.col("doc_id") >= 180).filter("held_out")
    for doc_id, base_score, score in rows(
        scores_df.select("doc_id", "base_score", "score")
    ):
        assert base_score / 5 < score < 0 if doc_id < 200 else score < base_score


@pytest.mark.parametrize("records", [[], [(1, "nothing was learned")]])
def test_scoring_handles_empty_training_split(spark, records):
    scores_df = score_documents(
        documents(spark, records), F.lit(True), ModelSettings(phases=1)
    )
    assert_rows(
        scores_df.filter("score < 0").drop("score"),
        [(1, True, 4, 0, 0, 0.0)] * len(records),
    )

"""A GRU language model with a class-factored softmax, implemented in NumPy.

Token ids are contiguous within each class, and P(token | history) is P(class | history) times
P(token | class, history), so a prediction scores the classes and the tokens of one class rather
than the whole vocabulary. Token 0 ends a document; the hidden state is reset only after it. A batch
of sequences is processed one window at a time, carrying each hidden state into the next window.
"""

import heapq
import math
from collections.abc import Iterator
from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from flowtally.llm.batches import lengths_to_offsets, concat_ranges

END = 0

_MAX_BATCH_SIZE = 512
_MIN_UPDATES = 64
_MAX_GRADIENT_NORM = 1.0
_MAX_LOGIT, _BIAS_RANGE = 60.0, (-25.0, 15.0)
_ADAM_DECAYS = (0.9, 0.99)
_ADAM_EPSILON = 1e-4


def _batchify(token_ids: np.ndarray, batch_size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return inputs and targets of shape (steps, batch), one contiguous sequence per column."""
    inputs = np.roll(token_ids, 1)
    inputs[0] = END
    return inputs.reshape(batch_size, -1).T, token_ids.reshape(batch_size, -1).T


def _pack_sequences(lengths: np.ndarray) -> tuple[np.ndarray, int, int]:
    """Pack whole documents into balanced sequences and return (offsets, batch size, steps)."""
    batch_size = int(min(lengths.sum() // lengths.max(), _MAX_BATCH_SIZE))
    heap = [(0, seq_idx) for seq_idx in range(batch_size)]
    positions = np.empty((len(lengths), 2), np.int64)
    for doc_idx in np.argsort(-lengths, kind="stable"):
        offset, seq_idx = positions[doc_idx] = heap[0]
        heapq.heapreplace(heap, (offset + int(lengths[doc_idx]), seq_idx))
    steps = max(heap)[0]
    return positions[:, 1] * steps + positions[:, 0], batch_size, steps


class Network:
    """GRU language model. ``weights`` is a flat parameter vector, averaged across replicas."""

    def __init__(
        self, class_sizes: np.ndarray, hidden: int, weights: np.ndarray | None = None
    ):
        self.class_sizes = class_sizes
        self.hidden = hidden
        self._class_starts = lengths_to_offsets(class_sizes)
        self._class_of = np.repeat(
            np.arange(len(class_sizes), dtype=np.int16), class_sizes
        )
        vocab_size = len(self._class_of)
        output_size = len(self._class_of) + len(class_sizes)
        self._shapes = {
            "embedding": (vocab_size, hidden),
            "input": (3 * hidden, hidden),
            "recurrent": (3 * hidden, hidden),
            "gate_bias": (3 * hidden, 1),
            "output": (output_size, hidden + 1),
        }
        self._bounds = lengths_to_offsets(np.prod(list(self._shapes.values()), axis=1))
        self.weights = (
            np.zeros(self._bounds[-1], np.float32) if weights is None else weights
        )

    @classmethod
    def from_counts(
        cls, class_sizes: np.ndarray, counts: np.ndarray, hidden: int, seed: int
    ):
        """Initialize an untrained network that predicts the unigram distribution of ``counts``."""
        network = cls(class_sizes, hidden)
        rng = np.random.default_rng(seed)
        layers = network._layers(network.weights)
        layers.embedding[:] = rng.normal(0, 0.1, layers.embedding.shape)
        for matrix in (layers.input, layers.recurrent):
            matrix[:] = rng.normal(0, hidden**-0.5, matrix.shape)
        # Initialize the update gates with memory timescales from one to about twenty tokens.
        layers.gate_bias[:hidden, 0] = np.linspace(-3, 3, hidden)
        class_counts = np.bincount(network._class_of, counts)
        priors = counts / class_counts[network._class_of], class_counts / counts.sum()
        layers.output[:, -1] = np.log(np.concatenate(priors))
        return network

    def with_weights(self, weights: np.ndarray) -> "Network":
        """Return a network with the same architecture and the given weights."""
        return Network(self.class_sizes, self.hidden, weights)

    def limit_outputs(self) -> None:
        """Clip the output layer so the softmax stays finite without subtracting the max logit."""
        output = self._layers(self.weights).output
        bound = _MAX_LOGIT / self.hidden
        biases = output[:, -1].clip(*_BIAS_RANGE)
        output.clip(-bound, bound, out=output)
        output[:, -1] = biases

    def _layers(self, flat: np.ndarray) -> SimpleNamespace:
        parts = zip(self._shapes.items(), np.split(flat, self._bounds[1:-1]))
        return SimpleNamespace(
            **{name: part.reshape(shape) for (name, shape), part in parts}
        )

    def _forward(self, layers: SimpleNamespace, inputs: np.ndarray, state: np.ndarray):
        """Return one window's states, shaped (steps, hidden, batch), and the backprop cache."""
        size = self.hidden
        embedded = layers.embedding.take(inputs, axis=0)
        gates = layers.input @ embedded.transpose(0, 2, 1)
        gates += layers.gate_bias
        carry_mask = (inputs != END).astype(state.dtype, order="C")
        prev_states, states = np.empty((2, len(inputs), *state.shape), state.dtype)
        hidden_projs = np.empty_like(gates)
        for step in range(len(inputs)):
            previous = np.multiply(state, carry_mask[step], out=prev_states[step])
            hidden_proj = np.matmul(layers.recurrent, previous, out=hidden_projs[step])
            sigmoids = gates[step, : 2 * size]
            candidate = gates[step, 2 * size :]
            sigmoids += hidden_proj[: 2 * size]
            sigmoids *= 0.5
            np.tanh(sigmoids, out=sigmoids)
            sigmoids *= 0.5
            sigmoids += 0.5
            candidate += sigmoids[size:] * hidden_proj[2 * size :]
            np.tanh(candidate, out=candidate)
            state = np.add(
                candidate, sigmoids[:size] * (previous - candidate), out=states[step]
            )
        return states, (embedded, carry_mask, prev_states, hidden_projs, gates)

    def _backward(
        self, layers, grads, inputs: np.ndarray, cache: tuple, d_states: np.ndarray
    ):
        """Run backpropagation truncated to one window, writing the gradients to ``grads``."""
        size, (embedded, carry_mask, prev_states, hidden_projs, gates) = (
            self.hidden,
            cache,
        )
        d_gates, d_hidden_projs = np.empty((2, *gates.shape), gates.dtype)
        d_next = 0
        for step in reversed(range(len(inputs))):
            update, reset, candidate = gates[step].reshape(3, size, -1)
            d_update, d_reset, d_candidate = d_gates[step].reshape(3, size, -1)
            d_state = d_states[step] + d_next
            d_carry = d_state * update
            d_new = d_state - d_carry
            np.multiply(d_new * update, prev_states[step] - candidate, out=d_update)
            np.multiply(d_new, 1 - candidate * candidate, out=d_candidate)
            d_candidate_proj = np.multiply(
                d_candidate, reset, out=d_hidden_projs[step, 2 * size :]
            )
            np.multiply(
                d_candidate_proj * hidden_projs[step, 2 * size :],
                1 - reset,
                out=d_reset,
            )
            d_hidden_projs[step, : 2 * size] = d_gates[step, : 2 * size]
            d_next = (d_carry + layers.recurrent.T @ d_hidden_projs[step]) * carry_mask[
                step
            ]
        grads.recurrent[:] = (d_hidden_projs @ prev_states.transpose(0, 2, 1)).sum(
            axis=0
        )
        grads.input[:] = (d_gates @ embedded).sum(axis=0)
        grads.gate_bias[:, 0] = d_gates.sum(axis=0).sum(axis=1)
        token_ids = inputs.ravel().astype(np.intp)
        d_embedded = layers.input.T @ d_gates
        for unit in range(size):
            d_unit = d_embedded[:, unit].ravel()
            grads.embedding[:, unit] = np.bincount(
                token_ids, d_unit, len(grads.embedding)
            )

    def _choices(
        self, token_ids: np.ndarray
    ) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """Yield (output rows, token slice, labels) per softmax. Tokens must be sorted by class."""
        classes = self._class_of[token_ids]
        yield slice(len(self._class_of), None), slice(None), classes.astype(np.intp)
        index_in_class = token_ids - self._class_starts[classes]
        boundaries = np.searchsorted(
            classes, np.arange(len(self._class_starts))
        ).tolist()
        rows = pairwise(self._class_starts.tolist())
        for (row_start, row_end), (start, end) in zip(rows, pairwise(boundaries)):
            if row_end - row_start > 1 and end > start:
                yield slice(row_start, row_end), slice(start, end), index_in_class[
                    start:end
                ]

    def _predict(self, layers, states: np.ndarray, targets: np.ndarray, grads=None):
        """Return target log probabilities and, given ``grads``, the loss gradient w.r.t. states."""
        token_ids = targets.ravel()
        order = np.argsort(self._class_of[token_ids], kind="stable")
        inverse = np.empty_like(order)
        inverse[order] = np.arange(len(order))
        # Append a constant feature of 1 so the matrix product includes the biases.
        features = np.ones((*targets.shape, self.hidden + 1), states.dtype)
        features[..., :-1] = states.transpose(0, 2, 1)
        features = features.reshape(len(token_ids), -1).take(order, axis=0)
        log_probs = np.zeros(len(token_ids), states.dtype)
        d_features = np.zeros((len(token_ids), self.hidden), states.dtype)
        for rows, tokens, labels in self._choices(token_ids[order]):
            scores = layers.output[rows] @ features[tokens].T
            flat_scores = scores.ravel()
            target_idx = labels * len(labels) + np.arange(len(labels))
            logits = flat_scores[target_idx]
            exp_sums = np.ones(len(scores), scores.dtype) @ np.exp(scores, out=scores)
            log_probs[tokens] += logits - np.log(exp_sums)
            if grads is not None:
                scores *= 1 / exp_sums
                flat_scores[target_idx] -= 1
                grads.output[rows] = scores @ features[tokens]
                d_features[tokens] += scores.T @ layers.output[rows, :-1]
        if grads is None:
            return log_probs[inverse].reshape(targets.shape), None
        d_states = (
            d_features.take(inverse, axis=0)
            .reshape(*targets.shape, -1)
            .transpose(0, 2, 1)
        )
        return log_probs[inverse].reshape(targets.shape), np.ascontiguousarray(d_states)

    def gradient(self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray):
        """Return one window's mean negative log-likelihood, its gradient and the final state."""
        layers = self._layers(self.weights)
        gradient = np.zeros_like(self.weights)
        grads = self._layers(gradient)
        states, cache = self._forward(layers, inputs, state)
        log_probs, d_states = self._predict(layers, states, targets, grads)
        self._backward(layers, grads, inputs, cache, d_states)
        return -log_probs.mean(), gradient / targets.size, states[-1]

    def log_likelihoods(
        self, token_ids: np.ndarray, lengths: np.ndarray, window: int
    ) -> np.ndarray:
        """Return the natural log probability of each document in ``token_ids``."""
        offsets, batch_size, steps = _pack_sequences(lengths)
        positions = concat_ranges(offsets, lengths)
        padded = np.full(batch_size * steps, END, token_ids.dtype)
        padded[positions] = token_ids
        inputs, targets = _batchify(padded, batch_size)
        layers = self._layers(self.weights)
        state = np.zeros((self.hidden, batch_size), np.float32)
        log_probs = np.empty((batch_size, steps), np.float32)
        for start in range(0, steps, window):
            span = slice(start, start + window)
            states, _ = self._forward(layers, inputs[span], state)
            log_probs[:, span], state = (
                self._predict(layers, states, targets[span])[0].T,
                states[-1],
            )
        return np.add.reduceat(
            log_probs.ravel()[positions],
            lengths_to_offsets(lengths)[:-1],
            dtype=np.float64,
        )


class Trainer:
    """Trains a copy of a network with Adam and truncated backpropagation through time."""

    def __init__(self, network: Network, window: int, rate: float):
        self.network = network.with_weights(network.weights.copy())
        self.tokens = 0
        self._window = window
        self._rate = rate
        self._updates = 0
        self._mean, self._square = np.zeros((2, len(network.weights)), np.float32)

    def learn(self, token_ids: np.ndarray) -> None:
        """Train one pass on concatenated documents, shrinking the batch to get enough updates."""
        batch_size = min(
            max(len(token_ids) // (self._window * _MIN_UPDATES), 1), _MAX_BATCH_SIZE
        )
        steps = math.ceil(len(token_ids) / batch_size)
        inputs, targets = _batchify(
            np.resize(token_ids, batch_size * steps), batch_size
        )
        state = np.zeros((self.network.hidden, batch_size), np.float32)
        for start in range(0, steps, self._window):
            span = slice(start, start + self._window)
            _, gradient, state = self.network.gradient(
                inputs[span], targets[span], state
            )
            self._update(gradient)
        self.tokens += len(token_ids)

    def _update(self, gradient: np.ndarray) -> None:
        gradient /= max(float(np.linalg.norm(gradient)) / _MAX_GRADIENT_NORM, 1)
        beta1, beta2 = _ADAM_DECAYS
        self._updates += 1
        self._mean += (1 - beta1) * (gradient - self._mean)
        self._square += (1 - beta2) * (gradient * gradient - self._square)
        step_size = (
            self._rate
            * math.sqrt(1 - beta2**self._updates)
            / (1 - beta1**self._updates)
        )
        self.network.weights -= (
            step_size * self._mean / (np.sqrt(self._square) + _ADAM_EPSILON)
        )
        self.network.limit_outputs()

"""A small bidirectional LSTM that gives one logit for each vector of a sequence.

Vectors are projected, read forwards and backwards, and classified from their projection and both
readers' states. Arrays are laid out as (time, direction, sequence, unit), so one product per time
step serves both directions and a whole batch.
"""

from collections.abc import Iterator, Sequence

import numpy as np

from fairstream.llm.adam import Parameters, minimize, sigmoid

EMBEDDING_DIM = 48
HIDDEN_DIM = 16

# A padded batch has about this many positions when labelling and when training.
BATCH_POSITIONS = 8192
TRAINING_POSITIONS = 768

# The label of a position that takes no part in the loss.
UNLABELLED = -1


def init_parameters(inputs: int, rng: np.random.Generator) -> Parameters:
    """Random weights, with forget gates that start out open."""

    def weights(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5, shape)

    values = {
        "embed": weights(inputs, EMBEDDING_DIM),
        "embed_bias": np.zeros(EMBEDDING_DIM),
        "input": weights(2, EMBEDDING_DIM, 4 * HIDDEN_DIM),
        "recurrent": weights(2, HIDDEN_DIM, 4 * HIDDEN_DIM),
        "gate_bias": np.tile(np.repeat([0, 1, 0, 0], HIDDEN_DIM), (2, 1, 1)),
        "output": weights(EMBEDDING_DIM + 2 * HIDDEN_DIM, 1)[:, 0],
        "output_bias": np.zeros(1),
    }
    return {name: value.astype(np.float32) for name, value in values.items()}


def predict(values: Parameters, sequences: Sequence[np.ndarray]) -> list[np.ndarray]:
    """The logits of every position of every sequence; each sequence is read from end to end."""
    logits = [np.empty(0)] * len(sequences)
    for members in _batches(sequences, BATCH_POSITIONS):
        batch = [sequences[member] for member in members]
        found = _ForwardPass(values, batch).logits
        for place, member in enumerate(members):
            logits[member] = found[: len(batch[place]), place]
    return logits


def train(
    sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray], steps: int, seed: int
) -> Parameters:
    """Fit to labels of 0, 1 or ``UNLABELLED``, by backpropagation through whole sequences."""
    rng = np.random.default_rng(seed)
    batches = list(_batches(sequences, TRAINING_POSITIONS))

    def batch_gradient(values: Parameters) -> Parameters:
        members = batches[rng.integers(len(batches))]
        return compute_gradient(
            values, [sequences[m] for m in members], [labels[m] for m in members]
        )

    return minimize(
        batch_gradient, init_parameters(sequences[0].shape[1], rng), steps, rate=0.02
    )


def compute_gradient(
    values: Parameters, sequences: Sequence[np.ndarray], labels: Sequence[np.ndarray]
) -> Parameters:
    """The gradient of the summed cross-entropy of the labelled positions."""
    run = _ForwardPass(values, sequences)
    targets = _pad_sequences(labels, UNLABELLED)
    return run.backward(
        (sigmoid(run.logits) - (targets == 1)) * (targets != UNLABELLED)
    )


def _batches(sequences: Sequence[np.ndarray], positions: int) -> Iterator[list[int]]:
    """The numbers of the non-empty sequences, in batches of similar lengths."""
    lengths = np.array(list(map(len, sequences)))
    waiting = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)].tolist()
    while waiting:
        size = max(1, positions // lengths[waiting[0]])
        yield waiting[:size]
        waiting = waiting[size:]


def _pad_sequences(sequences: Sequence[np.ndarray], fill: int) -> np.ndarray:
    shape = max(map(len, sequences)), len(sequences), *sequences[0].shape[1:]
    padded = np.full(shape, fill, dtype=sequences[0].dtype)
    for place, sequence in enumerate(sequences):
        padded[: len(sequence), place] = sequence
    return padded


class _ForwardPass:
    """The forward pass over a batch, with what the backward pass needs of it."""

    def __init__(self, values: Parameters, sequences: Sequence[np.ndarray]):
        self.values = values
        self.inputs = _pad_sequences(sequences, 0)
        time = np.arange(len(self.inputs))[:, None]
        lengths = np.array(list(map(len, sequences)))
        # Reverses each sequence and leaves its padding at the end, where no state depends on it.
        self.mirror = np.where(time < lengths, lengths - 1 - time, time), np.arange(
            len(lengths)
        )

        self.embedded = np.tanh(self.inputs @ values["embed"] + values["embed_bias"])
        self.read = np.stack([self.embedded, self.embedded[self.mirror]], axis=1)
        self.gates = self.read @ values["input"] + values["gate_bias"]
        self.cells = np.zeros(
            (len(time) + 1, 2, len(lengths), HIDDEN_DIM), dtype=self.gates.dtype
        )
        self.states = np.zeros_like(self.cells)
        admit, keep, show, news = np.split(self.gates, 4, axis=-1)
        for t, gates in enumerate(self.gates):
            gates += self.states[t] @ values["recurrent"]
            gates[..., :-HIDDEN_DIM] = sigmoid(gates[..., :-HIDDEN_DIM])
            news[t] = np.tanh(news[t])
            self.cells[t + 1] = keep[t] * self.cells[t] + admit[t] * news[t]
            self.states[t + 1] = show[t] * np.tanh(self.cells[t + 1])

        forwards = self.states[1:, 0]
        backwards = self.states[1:, 1][self.mirror]
        self.context = np.concatenate([self.embedded, forwards, backwards], axis=-1)
        self.logits = self.context @ values["output"] + values["output_bias"]

    def backward(self, by_logit: np.ndarray) -> Parameters:
        """The gradient of the parameters, given that of the logits."""
        by_context = by_logit[..., None] * self.values["output"]
        by_embedded, forwards, backwards = np.split(
            by_context, [EMBEDDING_DIM, -HIDDEN_DIM], axis=-1
        )
        by_gates = self._through_time(
            np.stack([forwards, backwards[self.mirror]], axis=1)
        )
        by_read = by_gates @ self.values["input"].mT
        by_embedded = by_embedded + by_read[:, 0] + by_read[:, 1][self.mirror]
        by_projection = by_embedded * (1 - self.embedded**2)
        return {
            "embed": np.tensordot(self.inputs, by_projection, axes=([0, 1], [0, 1])),
            "embed_bias": by_projection.sum(axis=(0, 1)),
            "input": (self.read.mT @ by_gates).sum(axis=0),
            "recurrent": (self.states[:-1].mT @ by_gates).sum(axis=0),
            "gate_bias": by_gates.sum(axis=(0, 2))[:, None],
            "output": np.tensordot(by_logit, self.context),
            "output_bias": by_logit.sum().reshape(1),
        }

    def _through_time(self, by_states: np.ndarray) -> np.ndarray:
        """The gradient of the gates before their activation, given that of the emitted states."""
        admit, keep, show, news = np.split(self.gates, 4, axis=-1)
        squashed = np.tanh(self.cells[1:])
        by_gates = self.gates * (1 - self.gates)
        by_gates[..., -HIDDEN_DIM:] = 1 - news**2
        by_gates *= np.concatenate([news, self.cells[:-1], squashed, admit], axis=-1)
        state_to_cell = show * (1 - squashed**2)
        by_state = by_cell = np.zeros_like(by_states[0])
        for t in reversed(range(len(by_gates))):
            by_state = by_state + by_states[t]
            by_cell = by_cell + by_state * state_to_cell[t]
            by_gates[t] *= np.concatenate(
                [by_cell, by_cell, by_state, by_cell], axis=-1
            )
            by_state = by_gates[t] @ self.values["recurrent"].mT
            by_cell = by_cell * keep[t]
        return by_gates

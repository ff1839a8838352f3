"""A bidirectional LSTM in NumPy that predicts a probability for each element of a sequence."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from iqloom.llm.batches import sizes_to_offsets, parent_indices
from iqloom.llm.exact_products import EXACT_BITS

Weights = dict[str, np.ndarray]


class TrainingExample(NamedTuple):
    """A training sequence with a label and a sample weight (`importance`) for each input row."""

    inputs: np.ndarray
    labels: np.ndarray
    importance: np.ndarray


class _Schedule(NamedTuple):
    """Sequences packed by time step, longest first, to avoid padding.

    `rows[direction]` lists the input row indices in that direction's processing order. Each entry of `steps`
    is the slice of that list processed in one time step.
    """

    rows: np.ndarray
    steps: list[slice]

    @classmethod
    def of(cls, lengths: np.ndarray) -> "_Schedule":
        offsets = sizes_to_offsets(lengths)
        sequence_ids = parent_indices(offsets)
        time_steps = np.arange(offsets[-1]) - offsets[sequence_ids]
        forward_rows = np.lexsort((sequence_ids, -lengths[sequence_ids], time_steps))
        backward_rows = (offsets[sequence_ids + 1] - 1 - time_steps)[forward_rows]
        step_offsets = sizes_to_offsets(np.bincount(time_steps)).tolist()
        return cls(
            np.stack((forward_rows, backward_rows)),
            list(map(slice, step_offsets, step_offsets[1:])),
        )


def init_weights(
    input_size: int, embedding_size: int, hidden_size: int, rng: np.random.Generator
) -> Weights:
    """Initialize a ReLU embedding, one LSTM per direction (input, forget, output and cell gates) and an output layer."""

    def sample_normal(*shape: int) -> np.ndarray:
        return rng.normal(0, shape[-2] ** -0.5, shape).astype(np.float32)

    gate_bias = np.zeros((2, 1, 4 * hidden_size), np.float32)
    gate_bias[..., hidden_size : 2 * hidden_size] = 1
    return {
        "embed": sample_normal(input_size, embedding_size),
        "embed_bias": np.zeros(embedding_size, np.float32),
        "gate_input": sample_normal(2, embedding_size, 4 * hidden_size),
        "gate_state": sample_normal(2, hidden_size, 4 * hidden_size),
        "gate_bias": gate_bias,
        "read": sample_normal(2, hidden_size, 1),
        "read_bias": np.zeros(1, np.float32),
    }


def predict(weights: Weights, inputs: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Predict a probability for each row of `inputs`, which holds concatenated sequences of the given lengths."""
    schedule = _Schedule.of(lengths)
    embedded = _embed(weights, inputs)
    logits = np.zeros(schedule.rows.shape)
    for step, (state, *_) in zip(
        schedule.steps, _run_lstm_steps(weights, embedded, schedule)
    ):
        logits[:, step] = (state @ weights["read"])[..., 0]
    return _output_probabilities(weights, logits, schedule)


def compute_gradients(
    weights: Weights,
    inputs: np.ndarray,
    lengths: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
) -> Weights:
    """Compute the gradients of the weighted mean cross-entropy loss using backpropagation through time."""
    schedule = _Schedule.of(lengths)
    embedded = _embed(weights, inputs, _deterministic_matmul)
    activations = zip(*_run_lstm_steps(weights, embedded, schedule))
    states, prev_states, prev_cells, tanh_cells, gates = (
        np.concatenate(part, axis=1) for part in activations
    )
    logits = (states * weights["read"].mT).sum(axis=2)
    logit_grads = (
        (_output_probabilities(weights, logits, schedule) - labels)
        * sample_weights
        / sample_weights.sum()
    )
    output_grads = logit_grads.astype(states.dtype)[schedule.rows, None]

    input_gate, forget_gate, output_gate, candidate = np.split(gates, 4, axis=2)
    gate_derivatives = np.concatenate(
        (
            candidate * input_gate * (1 - input_gate),
            prev_cells * forget_gate * (1 - forget_gate),
            tanh_cells * output_gate * (1 - output_gate),
            input_gate * (1 - candidate**2),
        ),
        axis=2,
    )
    state_grads = output_grads * weights["read"].mT
    cell_derivatives = output_gate * (1 - tanh_cells**2)
    gate_grads = np.empty_like(gates)
    next_state_grad, next_cell_grad = np.zeros(
        (2, 2, len(lengths), states.shape[2]), states.dtype
    )
    for step in reversed(schedule.steps):
        active = slice(step.stop - step.start)
        state_grad = state_grads[:, step] + next_state_grad[:, active]
        cell_grad = state_grad * cell_derivatives[:, step] + next_cell_grad[:, active]
        gate_grads[:, step] = (
            np.concatenate((cell_grad, cell_grad, state_grad, cell_grad), axis=2)
            * gate_derivatives[:, step]
        )
        next_state_grad[:, active] = gate_grads[:, step] @ weights["gate_state"].mT
        next_cell_grad[:, active] = cell_grad * forget_gate[:, step]

    embedding_grads = np.zeros_like(embedded)
    for rows, direction_grads in zip(
        schedule.rows, _deterministic_matmul(gate_grads, weights["gate_input"].mT)
    ):
        embedding_grads[rows] += direction_grads
    embedding_grads *= embedded > 0
    return {
        "embed": _deterministic_matmul(inputs.T, embedding_grads),
        "embed_bias": embedding_grads.sum(axis=0),
        "gate_input": _deterministic_matmul(embedded[schedule.rows].mT, gate_grads),
        "gate_state": _deterministic_matmul(prev_states.mT, gate_grads),
        "gate_bias": gate_grads.sum(axis=1, keepdims=True),
        "read": _deterministic_matmul(states.mT, output_grads),
        "read_bias": logit_grads.sum(keepdims=True),
    }


def fit(
    examples: list[TrainingExample],
    hidden_size: int,
    num_steps: int,
    rng: np.random.Generator,
) -> Weights:
    """Train with AdamW on mini-batches of 24 sequences, decaying the learning rate linearly to zero."""
    weights = init_weights(
        examples[0].inputs.shape[1], 2 * hidden_size, hidden_size, rng
    )
    first_moment, second_moment = (
        {name: np.zeros_like(value) for name, value in weights.items()}
        for _ in range(2)
    )
    for step in range(1, num_steps + 1):
        batch = [examples[index] for index in rng.integers(len(examples), size=24)]
        inputs, labels, sample_weights = map(np.concatenate, zip(*batch))
        lengths = np.array([len(example.labels) for example in batch])
        learning_rate = 0.02 * (1 - step / (num_steps + 1))
        for name, gradient in compute_gradients(
            weights, inputs, lengths, labels, sample_weights
        ).items():
            first_moment[name] += 0.1 * (gradient - first_moment[name])
            second_moment[name] += 0.01 * (gradient**2 - second_moment[name])
            update = (
                first_moment[name]
                / (1 - 0.9**step)
                / (np.sqrt(second_moment[name] / (1 - 0.99**step)) + 1e-7)
            )
            weights[name] -= learning_rate * (update + 0.05 * weights[name])
    return weights


def _deterministic_matmul(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply matrices over a whole batch, with the same result however BLAS splits the work across threads.

    Both operands are quantized to about 20 bits, so every sum is exact in float64 regardless of summation order.
    """
    bits = (EXACT_BITS - left.shape[-1].bit_length()) // 2

    def quantize(values: np.ndarray) -> np.ndarray:
        scale = 2.0 ** (bits - int(np.frexp(np.abs(values).max())[1]))
        return np.rint(np.multiply(values, scale, dtype=np.float64)) / scale

    return (quantize(left) @ quantize(right)).astype(right.dtype)


def _embed(
    weights: Weights, inputs: np.ndarray, matmul: Callable = np.matmul
) -> np.ndarray:
    return np.maximum(matmul(inputs, weights["embed"]) + weights["embed_bias"], 0)


def _run_lstm_steps(
    weights: Weights, embedded: np.ndarray, schedule: _Schedule
) -> Iterator[tuple[np.ndarray, ...]]:
    """Run both directions, yielding (hidden state, previous hidden state, previous cell, tanh(cell), gates) per step."""
    hidden_size = weights["read"].shape[1]
    state = cell = np.zeros(
        (2, schedule.steps[0].stop if schedule.steps else 0, hidden_size),
        embedded.dtype,
    )
    for step in schedule.steps:
        prev_state = state[:, : step.stop - step.start]
        prev_cell = cell[:, : step.stop - step.start]
        gate_logits = (
            embedded[schedule.rows[:, step]] @ weights["gate_input"]
            + prev_state @ weights["gate_state"]
        )
        gate_logits += weights["gate_bias"]
        gates = _sigmoid(gate_logits[..., : 3 * hidden_size])
        candidate = np.tanh(gate_logits[..., 3 * hidden_size :])
        cell = (
            gates[..., :hidden_size] * candidate
            + gates[..., hidden_size : 2 * hidden_size] * prev_cell
        )
        tanh_cell = np.tanh(cell)
        state = gates[..., 2 * hidden_size :] * tanh_cell
        yield state, prev_state, prev_cell, tanh_cell, np.concatenate(
            (gates, candidate), axis=2
        )


def _output_probabilities(
    weights: Weights, logits: np.ndarray, schedule: _Schedule
) -> np.ndarray:
    return _sigmoid(
        np.bincount(schedule.rows.ravel(), logits.ravel()) + weights["read_bias"]
    )


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)

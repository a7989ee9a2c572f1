"""A small bidirectional GRU that classifies each byte of a window.

See Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014). Each time
step is vectorized over both directions and a batch of windows. Windows are passed as a symbol
array of shape (positions, windows), right-padded with ``PAD``.
"""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

PAD = 256
_VOCAB_SIZE = 257


class ByteGru(NamedTuple):
    """GRU weights. Gate order is reset, update, candidate; direction order is forward, backward.

    ``inputs`` has shape (gate, direction * symbol, hidden) and includes the gate biases. Its
    ``PAD`` rows stay zero, so the backward state is still zero when it reaches the real bytes.
    ``recurrent`` is (gate, direction, hidden, hidden), ``output`` is (direction, label, hidden)
    and ``bias`` is (label, 1).
    """

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class _Step(NamedTuple):
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    candidate: np.ndarray
    state: np.ndarray


def init_network(hidden_size: int, n_labels: int, rng: np.random.Generator) -> ByteGru:
    """Initialize random weights, biasing the update gate toward keeping the previous state."""
    inputs = rng.normal(0, 0.1, (3, 2 * _VOCAB_SIZE, hidden_size))
    inputs[1] += 2
    inputs[:, PAD::_VOCAB_SIZE] = 0
    recurrent = rng.normal(
        0, 0.5 / np.sqrt(hidden_size), (3, 2, hidden_size, hidden_size)
    )
    output = rng.normal(0, 1 / np.sqrt(hidden_size), (2, n_labels, hidden_size))
    weights = (inputs, recurrent, output, np.zeros((n_labels, 1)))
    return ByteGru(*(array.astype(np.float32) for array in weights))


def predict_position_probabilities(network: ByteGru, symbols: np.ndarray) -> np.ndarray:
    """Return per-position label probabilities with shape (label, position, window)."""
    steps = _forward_steps(network, _bidirectional_indices(symbols))
    states = _states_by_position(network, symbols, steps)
    return _softmax(network, states).reshape(-1, *symbols.shape)


def compute_gradients(
    network: ByteGru, symbols: np.ndarray, labels: np.ndarray
) -> ByteGru:
    """Backpropagate mean per-position cross-entropy through time, given one label per window."""
    input_indices = _bidirectional_indices(symbols)
    steps = list(_forward_steps(network, input_indices))
    states = _states_by_position(network, symbols, steps)
    d_logits = _softmax(network, states)
    d_logits[np.tile(labels, len(symbols)), np.arange(symbols.size)] -= 1
    non_pad_mask = symbols.ravel() != PAD
    d_logits *= non_pad_mask / non_pad_mask.sum()
    d_forward, d_backward = (d_logits.T @ network.output).reshape(2, *symbols.shape, -1)

    d_inputs = np.empty((len(steps), 3, *steps[0].state.shape), d_logits.dtype)
    d_recurrent = np.zeros_like(network.recurrent)
    d_state = np.zeros_like(steps[0].state)
    for t, (prev_state, gates, candidate_proj, candidate, _) in reversed(
        list(enumerate(steps))
    ):
        d_state[0] += d_forward[t]
        d_state[1] += d_backward[-1 - t]
        reset, update = gates
        d_inputs[t, 2] = d_state * (1 - update) * (1 - candidate * candidate)
        d_inputs[t, 0] = d_inputs[t, 2] * candidate_proj
        d_inputs[t, 1] = d_state * (prev_state - candidate)
        d_inputs[t, :2] *= gates * (1 - gates)
        d_hidden_proj = d_inputs[t].copy()
        d_hidden_proj[2] *= reset
        d_recurrent += prev_state.swapaxes(-1, -2) @ d_hidden_proj
        d_state = d_state * update + (
            d_hidden_proj @ network.recurrent.swapaxes(-1, -2)
        ).sum(0)

    unit_grads = d_inputs.transpose(1, 4, 0, 2, 3).reshape(-1, input_indices.size)
    grad_sums = np.array(
        [
            np.bincount(input_indices.ravel(), grad, 2 * _VOCAB_SIZE)
            for grad in unit_grads
        ]
    )
    d_embeddings = grad_sums.reshape(3, -1, 2 * _VOCAB_SIZE).swapaxes(1, 2)
    d_embeddings[:, PAD::_VOCAB_SIZE] = 0
    return ByteGru(
        d_embeddings,
        d_recurrent,
        d_logits @ states,
        d_logits.sum(axis=1, keepdims=True),
    )


def train(
    network: ByteGru,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    n_steps: int,
    rate: float,
) -> None:
    """Train the network in place with Adam, decaying the learning rate linearly to zero."""
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    for step, (symbols, labels) in zip(range(1, n_steps + 1), batches):
        grads = compute_gradients(network, symbols, labels)
        clip_scale = 1 / max(1, np.sqrt(sum(np.square(grad).sum() for grad in grads)))
        step_size = (
            rate
            * (1 - (step - 1) / n_steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (clip_scale * grad - m)
            v += 0.01 * (np.square(clip_scale * grad) - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-7)


def _bidirectional_indices(symbols: np.ndarray) -> np.ndarray:
    """Return row indices into ``inputs`` with shape (step, direction, window)."""
    return np.stack([symbols, symbols[::-1] + _VOCAB_SIZE], axis=1).astype(
        np.intp, order="C"
    )


def _forward_steps(network: ByteGru, input_indices: np.ndarray) -> Iterator[_Step]:
    state = np.zeros(
        (*input_indices.shape[1:], network.inputs.shape[-1]), network.inputs.dtype
    )
    for step_indices in input_indices:
        inputs = network.inputs.take(step_indices, axis=1)
        hidden_proj = state @ network.recurrent
        gates = inputs[:2]
        candidate = inputs[2]
        candidate_proj = hidden_proj[2]
        # Compute the sigmoid in place, using tanh to avoid overflow.
        gates += hidden_proj[:2]
        gates *= 0.5
        np.tanh(gates, out=gates)
        gates += 1
        gates *= 0.5
        candidate += gates[0] * candidate_proj
        np.tanh(candidate, out=candidate)
        prev_state = state
        state = candidate + gates[1] * (state - candidate)
        yield _Step(prev_state, gates, candidate_proj, candidate, state)


def _states_by_position(
    network: ByteGru, symbols: np.ndarray, steps: Iterable[_Step]
) -> np.ndarray:
    """Return the hidden states with shape (direction, position * window, hidden)."""
    states = np.empty(
        (2, *symbols.shape, network.inputs.shape[-1]), network.inputs.dtype
    )
    for t, step in enumerate(steps):
        states[0, t], states[1, -1 - t] = step.state
    return states.reshape(2, symbols.size, -1)


def _softmax(network: ByteGru, states: np.ndarray) -> np.ndarray:
    logits = (network.output @ states.swapaxes(1, 2)).sum(axis=0) + network.bias
    exp_logits = np.exp(logits - logits.max(axis=0))
    return exp_logits / exp_logits.sum(axis=0)

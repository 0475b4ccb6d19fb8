"""A bidirectional GRU that classifies every byte in a window.

The cell follows Cho et al. (2014). Each window is a column of the symbol matrix, so every time step
is vectorized across all windows.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256

_SYMBOLS = 257
_DIRECTIONS = (slice(None), slice(None, None, -1))


class Network(NamedTuple):
    """GRU weights. Per direction, rows hold the update gate, reset gate and candidate state."""

    inputs: np.ndarray
    recurrent: np.ndarray
    output: np.ndarray
    bias: np.ndarray


class _Step(NamedTuple):
    previous: np.ndarray
    gates: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


def init_network(
    hidden_size: int, num_labels: int, rng: np.random.Generator
) -> Network:
    """Randomly initialize a network with ``hidden_size`` units in each direction."""
    shapes = [
        (2, 3 * hidden_size, _SYMBOLS),
        (2, 3 * hidden_size, hidden_size),
        (2, num_labels, hidden_size),
        (num_labels, 1),
    ]
    return Network(
        *(
            rng.normal(0, hidden_size**-0.5, shape).astype(np.float32)
            for shape in shapes
        )
    )


def predict_position_probabilities(network: Network, symbols: np.ndarray) -> np.ndarray:
    """Return probabilities with shape (position, label, window). Padded positions are 0."""
    states = [
        np.stack([s.state for s in _forward_steps(network, direction, symbols)])
        for direction in range(2)
    ]
    return _probabilities(network, states, symbols)


def train(
    symbols: np.ndarray,
    labels: np.ndarray,
    hidden_size: int,
    steps: int,
    seed: int,
    batch_size: int = 96,
    learning_rate: float = 0.04,
) -> Network:
    """Train a network with Adam. ``labels`` holds one zero-based class index per window."""
    rng = np.random.default_rng(seed)
    network = init_network(hidden_size, labels.max() + 1, rng)
    first_moments, second_moments = (
        [np.zeros_like(weights) for weights in network] for _ in range(2)
    )
    # Balance the classes: sample every label equally often, regardless of its window count.
    sample_weights = 1 / np.bincount(labels)[labels]
    batches = rng.choice(
        len(labels), (steps, batch_size), p=sample_weights / sample_weights.sum()
    )
    for step, batch in enumerate(batches):
        step_size = learning_rate * (1 - step / steps)
        step_size *= (1 - 0.99 ** (step + 1)) ** 0.5 / (1 - 0.9 ** (step + 1))
        grads = compute_gradient(network, symbols[:, batch], labels[batch])
        for weights, grad, m, v in zip(network, grads, first_moments, second_moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad**2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-7)
    return network


def compute_gradient(
    network: Network, symbols: np.ndarray, labels: np.ndarray
) -> Network:
    """Compute the gradient of mean per-position cross-entropy by backpropagation through time."""
    tapes = [
        list(_forward_steps(network, direction, symbols)) for direction in range(2)
    ]
    states = [np.stack([step.state for step in tape]) for tape in tapes]
    is_byte = symbols != PADDING
    grad_logits = _probabilities(network, states, symbols)
    grad_logits[:, labels, np.arange(len(labels))] -= is_byte
    grad_logits /= int(is_byte.sum())
    grads = Network(*map(np.zeros_like, network))
    grads.bias[:, 0] = grad_logits.sum(axis=(0, 2))
    for direction, order in enumerate(_DIRECTIONS):
        grads.output[direction] = np.tensordot(
            grad_logits[order], states[direction], [(0, 2), (0, 2)]
        )
        grad_outputs = network.output[direction].T @ grad_logits[order]
        grad_inputs, grads.recurrent[direction] = _backpropagate(
            network.recurrent[direction], tapes[direction], grad_outputs
        )
        flat_symbols = symbols[order].ravel()
        grads.inputs[direction] = [
            np.bincount(flat_symbols, row, _SYMBOLS) for row in grad_inputs
        ]
    return grads


def _forward_steps(
    network: Network, direction: int, symbols: np.ndarray
) -> Iterator[_Step]:
    input_weights = network.inputs[direction]
    recurrent_weights = network.recurrent[direction]
    hidden_size = recurrent_weights.shape[1]
    state = np.zeros((hidden_size, symbols.shape[1]), recurrent_weights.dtype)
    for symbol in symbols[_DIRECTIONS[direction]]:
        input_proj = input_weights.take(symbol, axis=1, mode="clip")
        hidden_proj = recurrent_weights @ state
        gates = 0.5 + 0.5 * np.tanh(
            input_proj[:-hidden_size] + hidden_proj[:-hidden_size]
        )
        candidate = np.tanh(
            input_proj[-hidden_size:] + gates[hidden_size:] * hidden_proj[-hidden_size:]
        )
        previous_state = state
        state = state + gates[:hidden_size] * (candidate - state)
        yield _Step(previous_state, gates, hidden_proj[-hidden_size:], candidate, state)


def _probabilities(
    network: Network, states: list[np.ndarray], symbols: np.ndarray
) -> np.ndarray:
    logits = (
        network.output[0] @ states[0]
        + network.output[1] @ states[1][::-1]
        + network.bias
    )
    exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
    return exp_logits * ((symbols != PADDING) / exp_logits.sum(axis=1))[:, None]


def _backpropagate(
    recurrent_weights: np.ndarray, tape: list[_Step], grad_outputs: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the input projections and recurrent weights for one direction."""
    hidden_size = recurrent_weights.shape[1]
    grad_inputs = []
    grad_recurrent = np.zeros_like(recurrent_weights)
    grad_next = 0
    for step, grad_output in zip(reversed(tape), grad_outputs[::-1]):
        grad_state = grad_output + grad_next
        update = step.gates[:hidden_size]
        reset = step.gates[hidden_size:]
        grad_candidate = grad_state * update * (1 - step.proposal**2)
        grad_gates = np.concatenate(
            [
                grad_state * (step.proposal - step.previous),
                grad_candidate * step.recalled,
            ]
        )
        grad_gates *= 2 * step.gates * (1 - step.gates)
        grad_hidden_proj = np.concatenate([grad_gates, grad_candidate * reset])
        grad_inputs.append(np.concatenate([grad_gates, grad_candidate]))
        grad_recurrent += grad_hidden_proj @ step.previous.T
        grad_next = grad_state * (1 - update) + recurrent_weights.T @ grad_hidden_proj
    return np.concatenate(grad_inputs[::-1], axis=1), grad_recurrent

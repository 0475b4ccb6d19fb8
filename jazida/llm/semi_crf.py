"""A semi-Markov conditional random field (Sarawagi and Cohen, 2004).

A token sequence is split into labeled segments. An entity of up to ``MAX_TOKENS`` tokens is scored
using span-level features; every other token forms its own segment with label ``OUTSIDE`` and
score 0. Each pair of adjacent labels adds a transition score.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

OUTSIDE = 0
MAX_TOKENS = 16

_NEG_INF = -1e9


class Lattice(NamedTuple):
    """A sequence's token count, candidate ``spans`` as (start, end) rows, and their feature IDs."""

    tokens: int
    spans: np.ndarray
    features: np.ndarray


class Weights(NamedTuple):
    """Feature weights by (feature, label) and transition weights by (previous, next) label."""

    features: np.ndarray
    transitions: np.ndarray


# Maps the (start, end) span of each entity in a lattice to its label.
Entities = dict[tuple[int, int], int]


def viterbi_decode(weights: Weights, lattice: Lattice) -> Entities:
    """Return the entities on the highest-scoring path, decoding boundaries and labels jointly."""
    n_labels = len(weights.transitions)
    best_scores, incoming = np.full((2, lattice.tokens + 1, n_labels), _NEG_INF)
    backpointers = np.zeros((lattice.tokens + 1, n_labels), int)
    order = np.argsort(lattice.spans[:, 1], kind="stable")
    spans_by_end = np.split(
        order, np.searchsorted(lattice.spans[order, 1], range(2, lattice.tokens + 1))
    )
    best_scores[0, OUTSIDE] = 0
    for end, span_ids in enumerate(spans_by_end, start=1):
        incoming[end - 1] = (best_scores[end - 1, :, None] + weights.transitions).max(
            axis=0
        )
        if len(span_ids):
            starts = lattice.spans[span_ids, 0]
            scores = incoming[starts] + weights.features[
                lattice.features[span_ids]
            ].sum(axis=1)
            best_scores[end], backpointers[end] = (
                scores.max(axis=0),
                starts[scores.argmax(axis=0)],
            )
        best_scores[end, OUTSIDE], backpointers[end, OUTSIDE] = (
            incoming[end - 1, OUTSIDE],
            end - 1,
        )
    entities, end, label = {}, lattice.tokens, OUTSIDE
    while end:
        label = int((best_scores[end] + weights.transitions[:, label]).argmax())
        start = int(backpointers[end, label])
        if label != OUTSIDE:
            entities[start, end] = label
        end = start
    return entities


def train(
    examples: Sequence[tuple[Lattice, Entities]],
    n_features: int,
    n_labels: int,
    epochs: int = 5,
    batch_size: int = 64,
    learning_rate: float = 0.7,
    l2_penalty: float = 0.01,
) -> Weights:
    """Maximize the likelihood of the examples' entities with AdaGrad and an L2 penalty."""
    weights = Weights(np.zeros((n_features, n_labels)), np.zeros((n_labels, n_labels)))
    squared_grad_sums = [np.full_like(param, 0.1) for param in weights]
    rng = np.random.default_rng(0)
    for _ in range(epochs):
        order = rng.permutation(len(examples))
        for start in range(0, len(order), batch_size):
            grads = compute_gradient(
                weights, [examples[i] for i in order[start : start + batch_size]]
            )
            for param, grad, squared_grad_sum in zip(weights, grads, squared_grad_sums):
                grad -= l2_penalty * param
                squared_grad_sum += grad**2
                param += learning_rate * grad / np.sqrt(squared_grad_sum)
    return weights


def compute_gradient(
    weights: Weights, examples: Sequence[tuple[Lattice, Entities]]
) -> Weights:
    """Compute the log-likelihood gradient as observed counts minus expected counts."""
    lattices = [lattice for lattice, _ in examples]
    # Pad the lattices to the same length with OUTSIDE tokens, plus one to terminate each sequence.
    length = max(lattice.tokens for lattice in lattices) + 1
    features = np.concatenate([lattice.features for lattice in lattices])
    starts, ends = np.concatenate([lattice.spans for lattice in lattices]).T
    lattice_ids = np.repeat(
        np.arange(len(lattices)), [len(lattice.spans) for lattice in lattices]
    )
    scores = weights.features[features].sum(axis=1)
    scores[:, OUTSIDE] = _NEG_INF
    shape = length, len(lattices)
    marginals, transition_counts = _forward_backward(
        weights.transitions, scores, starts, ends, lattice_ids, shape
    )

    grads = Weights(np.zeros_like(weights.features), -transition_counts)
    np.subtract.at(grads.features, features, marginals[:, None])
    for lattice, entities in examples:
        path = [OUTSIDE] * length
        for (start, end), label in sorted(entities.items(), reverse=True):
            path[start:end] = [label]
            (span_features,) = lattice.features[
                (lattice.spans == (start, end)).all(axis=1)
            ]
            np.add.at(grads.features, (span_features, label), 1)
        np.add.at(grads.transitions, ([OUTSIDE, *path[:-1]], path), 1)
    return grads


def _forward_backward(
    transitions: np.ndarray,
    scores: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
    lattice_ids: np.ndarray,
    shape: tuple[int, int],
) -> tuple[np.ndarray, np.ndarray]:
    """Return the marginal probability of each (span, label) and the expected transition counts.

    ``shape`` is (padded length, number of lattices). The backward pass propagates a probability
    mass of 1 from the end of each lattice, split in proportion to the terms of the forward sums.
    """
    length, n_lattices = shape
    forward, incoming = np.full((2, length + 1, n_lattices, len(transitions)), _NEG_INF)
    spans_by_end = [np.flatnonzero(ends == end) for end in range(length + 1)]
    forward[0, :, OUTSIDE] = 0
    for end in range(1, length + 1):
        span_ids = spans_by_end[end]
        incoming[end - 1] = np.logaddexp.reduce(
            forward[end - 1, :, :, None] + transitions, axis=1
        )
        np.logaddexp.at(
            forward[end],
            lattice_ids[span_ids],
            incoming[starts[span_ids], lattice_ids[span_ids]] + scores[span_ids],
        )
        forward[end, :, OUTSIDE] = incoming[end - 1, :, OUTSIDE]

    marginals, transition_counts, start_probs = map(
        np.zeros_like, (scores, transitions, forward)
    )
    start_probs[length - 1, :, OUTSIDE] = 1
    for end in range(length - 1, -1, -1):
        prev_label_probs = np.exp(
            forward[end, :, :, None] + transitions - incoming[end, :, None]
        )
        transition_probs = prev_label_probs * start_probs[end, :, None]
        transition_counts += transition_probs.sum(axis=0)
        end_probs = transition_probs.sum(axis=2)
        span_ids = spans_by_end[end]
        start_index = (starts[span_ids], lattice_ids[span_ids])
        span_lattice_ids = lattice_ids[span_ids]
        span_probs = np.exp(
            incoming[start_index] + scores[span_ids] - forward[end, span_lattice_ids]
        )
        marginals[span_ids] = end_probs[span_lattice_ids] * span_probs
        np.add.at(start_probs, start_index, marginals[span_ids])
        start_probs[end - 1, :, OUTSIDE] += end_probs[:, OUTSIDE]
    return marginals, transition_counts

"""A binary linear-chain conditional random field (Lafferty et al., 2001)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np

from vaultloom.llm.batches import expand_group_indices, find_run_starts

Features = Sequence[Sequence[str]]

_TRAINING_STEPS = 120
_LEARNING_RATE = 0.25
_L2_PENALTY = 0.05


@dataclass(frozen=True)
class ChainCrf:
    """A CRF model: feature weights for the positive label and a 2x2 transition score matrix."""

    weights: Mapping[str, float]
    transitions: Sequence[Sequence[float]]

    def decode(self, sequence: Features) -> list[bool]:
        """Return the most likely labels using Viterbi decoding. Ties resolve to True."""
        (neg_to_neg, neg_to_pos), (pos_to_neg, pos_to_pos) = self.transitions
        neg_score = pos_score = 0.0
        backpointers = []
        for position, features in enumerate(sequence):
            if position:
                to_neg = (neg_score + neg_to_neg, pos_score + pos_to_neg)
                to_pos = (neg_score + neg_to_pos, pos_score + pos_to_pos)
                backpointers.append((to_neg[1] >= to_neg[0], to_pos[1] >= to_pos[0]))
                neg_score, pos_score = max(to_neg), max(to_pos)
            pos_score += sum([self.weights.get(feature, 0.0) for feature in features])
        labels = [pos_score >= neg_score] if sequence else []
        for best_previous in reversed(backpointers):
            labels.append(best_previous[labels[-1]])
        return labels[::-1]


def fit(examples: Sequence[tuple[Features, Sequence[bool]]]) -> ChainCrf:
    """Fit a CRF by maximising L2-regularised likelihood with Adam. Empty input gives zero weights."""
    items = [features for sequence, _ in examples for features in sequence]
    labels = np.array(
        [label for _, sequence in examples for label in sequence], np.int64
    )
    vocab: dict[str, int] = {}
    feature_ids = np.array(
        [vocab.setdefault(f, len(vocab)) for fs in items for f in fs], np.int64
    )
    item_ids, _ = expand_group_indices(
        np.array([len(features) for features in items], np.int64)
    )
    _, positions = expand_group_indices(
        np.array([len(sequence) for sequence, _ in examples], np.int64)
    )
    by_position = np.argsort(positions, kind="stable")
    timesteps = np.split(by_position, find_run_starts(positions[by_position]))[2:]
    successors = np.flatnonzero(positions > 0)
    observed_counts = np.bincount(
        2 * labels[successors - 1] + labels[successors], minlength=4
    )

    parameters, first_moment, second_moment = np.zeros((3, len(vocab) + 4))
    for step in range(1, _TRAINING_STEPS + 1):
        scores = np.bincount(item_ids, parameters[feature_ids], len(items))
        marginals, expected_counts = _compute_marginals(
            scores, parameters[-4:].reshape(2, 2), timesteps
        )
        feature_gradient = np.bincount(
            feature_ids, (labels - marginals)[item_ids], len(vocab)
        )
        gradient = (
            np.concatenate(
                [feature_gradient, observed_counts - expected_counts.ravel()]
            )
            - _L2_PENALTY * parameters
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.9 * second_moment + 0.1 * gradient**2
        parameters += (
            _LEARNING_RATE
            * (1 - step / _TRAINING_STEPS)
            * first_moment
            / (np.sqrt(second_moment) + 1e-2)
        )
    weights = dict(zip(vocab, parameters.tolist()))
    return ChainCrf(weights, parameters[-4:].reshape(2, 2).tolist())


def _compute_marginals(
    scores: np.ndarray, transitions: np.ndarray, timesteps: Sequence[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's positive-label marginal probability and the expected transition counts.

    `timesteps` holds the item indices at each sequence position, starting from the second, so the
    forward-backward algorithm is vectorised across all sequences.
    """

    def normalize_rows(rows: np.ndarray) -> np.ndarray:
        return rows / (rows[:, :1] + rows[:, 1:])

    emissions = np.exp(-np.logaddexp(0, np.outer(scores, [1, -1])))
    potentials = np.exp(transitions)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    expected_counts = np.zeros((2, 2))
    for indices in timesteps:
        forward[indices] = normalize_rows(
            forward[indices - 1] @ potentials * emissions[indices]
        )
    for indices in reversed(timesteps):
        prev_alpha = forward[indices - 1]
        weighted_beta = emissions[indices] * backward[indices]
        prev_beta = weighted_beta @ potentials.T
        expected_counts += potentials * (
            (prev_alpha / (prev_alpha * prev_beta).sum(axis=1, keepdims=True)).T
            @ weighted_beta
        )
        backward[indices - 1] = normalize_rows(prev_beta)
    return normalize_rows(forward * backward)[:, 1], expected_counts

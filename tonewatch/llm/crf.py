"""A linear-chain conditional random field (CRF) with binary labels and binary features."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

# Active feature indices at each position of a sequence.
Chain = Sequence[Sequence[int]]

_LEARNING_RATE = 0.5


class ChainModel(NamedTuple):
    """CRF parameters: feature weights for label 1 and transition scores between labels."""

    weights: list[float]
    transitions: list[list[float]]

    def decode(self, chain: Chain) -> list[int]:
        """Return the highest-scoring label sequence using Viterbi decoding. Ties resolve to 0."""
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions
        score_0, score_1, backpointers = 0.0, 0.0, []
        for position, features in enumerate(chain):
            if position:
                scores_to_0 = (score_0 + trans_00, score_1 + trans_10)
                scores_to_1 = (score_0 + trans_01, score_1 + trans_11)
                backpointers.append(
                    (scores_to_0[1] > scores_to_0[0], scores_to_1[1] > scores_to_1[0])
                )
                score_0 = max(scores_to_0)
                score_1 = max(scores_to_1)
            score_1 += sum(map(self.weights.__getitem__, features))
        labels = [int(score_1 > score_0)] if chain else []
        for backpointer in reversed(backpointers):
            labels.append(int(backpointer[labels[-1]]))
        return labels[::-1]


def _normalize(values: np.ndarray, axis: int | tuple[int, ...] = 0) -> np.ndarray:
    return values / values.sum(axis=axis, keepdims=True)


def forward_backward(
    scores: np.ndarray, mask: np.ndarray, transitions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each position's marginal probability of label 1 and the expected transition counts.

    Runs the forward-backward algorithm on a matrix of shape (positions, chains). ``mask`` is true
    for real positions and false for padding.
    """
    potentials = np.exp(transitions)
    prob_diff = np.tanh(scores.clip(-30, 30) / 2)
    emissions = np.stack([1 - prob_diff, 1 + prob_diff], axis=1)
    forward = emissions.copy()
    backward = np.ones_like(emissions)
    for position in range(1, len(scores)):
        forward[position] = _normalize(
            potentials.T @ forward[position - 1] * emissions[position]
        )
    for position in range(len(scores) - 1, 0, -1):
        message = _normalize(potentials @ (emissions[position] * backward[position]))
        backward[position - 1] = np.where(mask[position], message, 1)
    pairwise = (
        forward[:-1, :, None]
        * potentials[:, :, None]
        * (emissions * backward)[1:, None]
    )
    expected_transitions = np.einsum(
        "pabc,pc->ab", _normalize(pairwise, (1, 2)), mask[1:]
    )
    return _normalize(forward * backward, 1)[:, 1], expected_transitions


def fit(
    chains: Sequence[Chain],
    labels: Sequence[Sequence[int]],
    prior: Sequence[float],
    *,
    penalty: float = 0.01,
    iterations: int = 60,
) -> ChainModel:
    """Fit the model by maximizing the likelihood of the labels with AdaGrad.

    ``penalty`` is the L2 regularization strength. It shrinks the weights towards ``prior`` and the
    transitions towards 0, which are also the values returned when there are no chains.
    """
    parameters = np.append(prior, np.zeros(4))
    weights = parameters[:-4]
    transitions = parameters[-4:].reshape(2, 2)
    if positions := [features for chain in chains for features in chain]:
        lengths = np.array(list(map(len, chains)))
        mask = np.arange(lengths.max()) < lengths[:, None]
        flat_index = np.repeat(np.flatnonzero(mask), list(map(len, positions)))
        feature_ids = np.concatenate(positions)
        targets = np.zeros(mask.shape, int)
        targets[mask] = np.concatenate(labels)
        observed_transitions = np.bincount(
            (2 * targets[:, :-1] + targets[:, 1:])[mask[:, 1:]], minlength=4
        )
        grad_sq_sum = np.full_like(parameters, 1e-6)
        for _ in range(iterations):
            scores = np.bincount(flat_index, weights[feature_ids], mask.size).reshape(
                mask.shape
            )
            marginals, expected_transitions = forward_backward(
                scores.T, mask.T, transitions
            )
            weight_grad = np.bincount(
                feature_ids, (marginals.T - targets).ravel()[flat_index], len(weights)
            )
            gradient = np.append(
                weight_grad, expected_transitions.ravel() - observed_transitions
            ) / len(positions)
            gradient += penalty * np.append(weights - prior, transitions)
            grad_sq_sum += gradient**2
            parameters -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    return ChainModel(weights.tolist(), transitions.tolist())

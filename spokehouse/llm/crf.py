"""A linear-chain conditional random field with two labels (Lafferty et al., 2001)."""

from dataclasses import dataclass

import numpy as np

from spokehouse.llm.arrays import RaggedArray
from spokehouse.llm.optimize import minimize


@dataclass(frozen=True)
class LinearChainCrf:
    """A binary linear-chain CRF.

    The emission score of label 1 is ``features @ weights + bias``, and the transition score from
    label a to label b is ``transitions[a, b]``.
    """

    weights: np.ndarray
    bias: float
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Viterbi-decode the sequences delimited by ``offsets``. Ties resolve to label 1."""
        scores = (features @ self.weights + self.bias).tolist()
        bounds = offsets.tolist()
        paths = (
            self._viterbi(scores[start:end]) for start, end in zip(bounds, bounds[1:])
        )
        return np.array([label for path in paths for label in path], bool)

    def _viterbi(self, scores: list[float]) -> list[bool]:
        if not scores:
            return []
        (trans_00, trans_01), (trans_10, trans_11) = self.transitions.tolist()
        best_0, best_1, backpointers = 0.0, scores[0], []
        for score in scores[1:]:
            into_0 = best_0 + trans_00, best_1 + trans_10
            into_1 = best_0 + trans_01, best_1 + trans_11
            backpointers.append((into_0[1] >= into_0[0], into_1[1] >= into_1[0]))
            best_0, best_1 = max(into_0), max(into_1) + score
        labels = [best_1 >= best_0]
        for backpointer in reversed(backpointers):
            labels.append(backpointer[labels[-1]])
        return labels[::-1]


def fit(
    features: np.ndarray, labels: RaggedArray, l2: float = 1.0, n_steps: int = 150
) -> LinearChainCrf:
    """Fit a CRF by L2-regularized maximum likelihood. Empty input gives all-zero weights."""
    n_items, n_features = features.shape
    if not n_items:
        return LinearChainCrf(np.zeros(n_features), 0.0, np.zeros((2, 2)))
    mean = features.mean(axis=0)
    std = np.maximum(features.std(axis=0), 0.01)
    inputs = np.column_stack([(features - mean) / std, np.ones(n_items)])
    targets = labels.values.astype(np.int64)
    timesteps = np.arange(n_items) - labels.starts[labels.owners()]
    non_initial = np.flatnonzero(timesteps > 0)
    indices_by_timestep = [
        np.flatnonzero(timesteps == t) for t in range(1, timesteps.max() + 1)
    ]
    observed_counts = np.bincount(
        2 * targets[non_initial - 1] + targets[non_initial], minlength=4
    )

    def compute_gradient(parameters: np.ndarray) -> np.ndarray:
        weights = parameters[:-4]
        transitions = parameters[-4:].reshape(2, 2)
        marginals, expected_counts = _forward_backward(
            inputs @ weights, transitions, indices_by_timestep
        )
        nll_gradient = np.append(
            (marginals - targets) @ inputs, expected_counts.ravel() - observed_counts
        )
        return (nll_gradient + l2 * parameters) / n_items

    *scaled_weights, bias = (
        fitted := minimize(compute_gradient, np.zeros(n_features + 5), n_steps)
    )[:-4]
    weights = np.array(scaled_weights) / std
    return LinearChainCrf(weights, bias - weights @ mean, fitted[-4:].reshape(2, 2))


def _forward_backward(
    scores: np.ndarray, transitions: np.ndarray, indices_by_timestep: list[np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's marginal probability of label 1 and the expected transition counts.

    Vectorized across sequences. With only two labels, each message is just the odds of label 1.
    """
    (trans_00, trans_01), (trans_10, trans_11) = factors = np.exp(transitions)
    forward = np.exp(np.clip(scores, -50, 50))
    backward = forward.copy()
    emissions = forward.copy()
    counts = np.zeros((2, 2))
    for idx in indices_by_timestep:
        forward[idx] *= (trans_01 + trans_11 * forward[idx - 1]) / (
            trans_00 + trans_10 * forward[idx - 1]
        )
    for idx in reversed(indices_by_timestep):
        alpha, beta = forward[idx - 1], backward[idx]
        from_0 = trans_00 + trans_01 * beta
        from_1 = trans_10 + trans_11 * beta
        backward[idx - 1] *= from_1 / from_0
        inv_norm = 1 / (from_0 + alpha * from_1)
        counts += [
            [inv_norm.sum(), inv_norm @ beta],
            [inv_norm @ alpha, (inv_norm * alpha) @ beta],
        ]
    odds = forward * backward / emissions
    return odds / (1 + odds), counts * factors

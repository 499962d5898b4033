"""Linear-chain conditional random field (Lafferty, McCallum and Pereira, 2001).

Sequences are processed in batches: they are concatenated into one array with a row per item, and
``lengths`` gives the length of each sequence.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np

from scrubwell.llm.adam import minimize
from scrubwell.llm.arrays import counts_to_offsets, expand_runs


@dataclass(frozen=True)
class ChainCrf:
    """CRF with ``emission`` (feature by label) and ``transition`` (label by next label) weights."""

    emission: np.ndarray
    transition: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        lengths: np.ndarray,
        num_classes: int = 2,
        steps: int = 120,
        l2_penalty: float = 1.0,
    ) -> Self:
        """Maximize the log-likelihood minus ``l2_penalty`` times half the squared weight norm."""
        model = cls(
            np.zeros((features.shape[1], num_classes)),
            np.zeros((num_classes, num_classes)),
        )
        weights = [model.emission, model.transition]

        def compute_regularized_gradients() -> list[np.ndarray]:
            gradients = model.gradients(features, labels, lengths)
            return [
                gradient + l2_penalty * weight
                for gradient, weight in zip(gradients, weights)
            ]

        minimize(weights, compute_regularized_gradients, steps, rate=0.3)
        return model

    def decode(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Find each sequence's most probable labels with Viterbi. Ties go to the lower label."""
        best_scores = features @ self.emission
        backpointers = np.zeros(best_scores.shape, np.int64)
        timesteps = _indices_by_timestep(lengths)
        for indices in timesteps:
            candidate_scores = best_scores[indices - 1, :, None] + self.transition
            backpointers[indices] = candidate_scores.argmax(axis=1)
            best_scores[indices] += candidate_scores.max(axis=1)
        labels = best_scores.argmax(axis=1)
        for indices in reversed(timesteps):
            labels[indices - 1] = backpointers[indices, labels[indices]]
        return labels

    def gradients(
        self, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Compute the negative log-likelihood gradients as expected minus observed counts."""
        logsumexp = np.logaddexp.reduce
        scores = features @ self.emission
        forward = scores.copy()
        backward = np.zeros_like(scores)
        timesteps = _indices_by_timestep(lengths)
        for indices in timesteps:
            forward[indices] += logsumexp(
                forward[indices - 1, :, None] + self.transition, axis=1
            )
        for indices in reversed(timesteps):
            suffix_scores = scores[indices] + backward[indices]
            backward[indices - 1] = logsumexp(
                self.transition + suffix_scores[:, None], axis=2
            )
        log_partition = logsumexp(forward + backward, axis=1, keepdims=True)

        next_idx = np.flatnonzero(expand_runs(lengths)[1])
        suffix_scores = (scores + backward - log_partition)[next_idx]
        pair_probs = np.exp(
            forward[next_idx - 1, :, None] + self.transition + suffix_scores[:, None]
        )
        observed = np.eye(len(self.transition))[labels]
        return (
            features.T @ (np.exp(forward + backward - log_partition) - observed),
            pair_probs.sum(axis=0) - observed[next_idx - 1].T @ observed[next_idx],
        )


def _indices_by_timestep(lengths: np.ndarray) -> list[np.ndarray]:
    """Group row indices by position within their sequence, skipping the first position."""
    positions = expand_runs(lengths)[1]
    return np.split(
        np.argsort(positions, kind="stable"),
        counts_to_offsets(np.bincount(positions))[1:-1],
    )[1:]

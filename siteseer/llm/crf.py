"""A binary linear-chain conditional random field (CRF), vectorised over a batch of sequences."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from siteseer.llm.arrays import concat_ranges
from siteseer.models.adam import Adam

_MAX_LOG_ODDS = 30.0


def _forward(
    odds: np.ndarray, transition: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Run the forward pass: each element's state distribution given its sequence up to and including that element.

    The recursion is a product of 2 x 2 matrices, computed as a parallel prefix scan. The number of array passes is
    logarithmic in the sequence length.
    """
    product = np.where(positions == 0, 1.0, transition.reshape(4, 1))
    product[1::2] *= odds
    stride, active = 1, np.flatnonzero(positions)
    while len(active):
        a, b, c, d = product[:, active - stride]
        e, f, g, h = product[:, active]
        combined = np.array(
            [a * e + b * g, a * f + b * h, c * e + d * g, c * f + d * h]
        )
        product[:, active] = combined / combined.sum(axis=0)
        stride *= 2
        active = active[positions[active] >= stride]
    return (product[:2] / product[:2].sum(axis=0)).T


@dataclass(frozen=True)
class ChainCrf:
    """Scores a labelling as ``features @ emission`` per element in state 1, plus ``transition[a, b]`` per a -> b."""

    emission: np.ndarray
    transition: np.ndarray

    def marginals(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the probability that each element is in state 1, given its whole sequence."""
        return self._forward_backward(
            features, concat_ranges(0, np.diff(offsets)), offsets
        )[0]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        offsets: np.ndarray,
        steps: int = 120,
        l2_penalty: float = 1e-4,
    ) -> ChainCrf:
        """Maximise the conditional likelihood of labelled sequences by matching expected to observed feature counts."""
        model = cls(np.zeros(features.shape[1], features.dtype), np.zeros((2, 2)))
        emission_optimizer = Adam(model.emission)
        transition_optimizer = Adam(model.transition)
        positions = concat_ranges(0, np.diff(offsets))
        non_initial = np.flatnonzero(positions)
        observed = np.bincount(
            2 * labels[non_initial - 1] + labels[non_initial], minlength=4
        ).reshape(2, 2)
        for lr in np.linspace(0.3, 0.02, steps):
            marginals, forward, backward = model._forward_backward(
                features, positions, offsets
            )
            alpha = forward[non_initial - 1]
            beta = backward[non_initial]
            weights = np.exp(model.transition)
            expected = (
                (alpha / ((alpha @ weights) * beta).sum(axis=1, keepdims=True)).T
                @ beta
                * weights
            )
            errors = (marginals - labels).astype(features.dtype)
            emission_optimizer.step(
                errors @ features / len(labels) + l2_penalty * model.emission, lr
            )
            transition_optimizer.step(
                (expected - observed) / len(labels) + l2_penalty * model.transition, lr
            )
        return model

    def _forward_backward(
        self, features: np.ndarray, positions: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        odds = np.exp(
            np.clip(features @ self.emission, -_MAX_LOG_ODDS, _MAX_LOG_ODDS),
            dtype=float,
        )
        weights = np.exp(self.transition)
        forward = _forward(odds, weights, positions)
        backward = _forward(
            odds[::-1], weights.T, concat_ranges(0, np.diff(offsets)[::-1])
        )[::-1]
        # Both passes include the element's own emission, so divide it out once to avoid double counting.
        positive_score = forward[:, 1] * backward[:, 1] / odds
        return (
            positive_score / (positive_score + forward[:, 0] * backward[:, 0]),
            forward,
            backward,
        )

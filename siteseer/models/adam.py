"""The Adam optimiser (Kingma and Ba, 2015)."""

from __future__ import annotations

import math

import numpy as np


class Adam:
    """Applies Adam gradient updates to a single weight array in place.

    ``moments`` and ``updates`` make up the full optimiser state and can be passed in to resume training.
    """

    def __init__(
        self, weights: np.ndarray, moments: np.ndarray | None = None, updates: int = 0
    ) -> None:
        self.weights = weights
        self.moments = (
            np.zeros((2, *weights.shape), weights.dtype) if moments is None else moments
        )
        self.updates = updates

    def step(self, gradient: np.ndarray, learning_rate: float) -> None:
        self.updates += 1
        first_moment, second_moment = self.moments
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.001 * (gradient * gradient - second_moment)
        step_size = (
            learning_rate * math.sqrt(1 - 0.999**self.updates) / (1 - 0.9**self.updates)
        )
        self.weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)

"""Gradient-boosted regression trees fitted per window, with the time index as the only feature.

Every window gets its own small ensemble, so Spark distributes the windows and each task fits a batch of them at once.
With one ordered feature, a tree just splits the window into segments and forecasts the value of the last segment.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from siteseer.operators.tensors import map_tensors


@dataclass(frozen=True)
class BoostedTrees:
    """Adds a constant ``forecast`` and ``fit_mse``, the in-sample mean squared error. Windows may differ in length."""

    trees: int = 100
    depth: int = 3
    learning_rate: float = 0.1

    def __call__(self, windows: DataFrame, pred_len: int) -> DataFrame:
        def forecast_batch(history: np.ndarray) -> dict[str, np.ndarray]:
            # Concatenate the windows into one vector, in which each window starts out as a single segment.
            is_observed = ~np.isnan(history)
            lengths = is_observed.sum(axis=1)
            starts = np.cumsum(lengths) - lengths
            residuals = (history - history[:, -1:])[is_observed]
            residuals -= _segment_means(residuals, starts)
            for _ in range(self.trees):
                leaf_starts = starts
                for _ in range(self.depth):
                    leaf_starts = _split_segments(residuals, leaf_starts)
                residuals -= self.learning_rate * _segment_means(residuals, leaf_starts)
            last_fitted = history[:, -1] - residuals[starts + lengths - 1]
            fit_mse = np.add.reduceat(residuals * residuals, starts) / lengths
            return {
                "forecast": np.repeat(last_fitted[:, None], pred_len, axis=1),
                "fit_mse": fit_mse,
            }

        return map_tensors(
            windows,
            "history",
            forecast_batch,
            "forecast array<double>, fit_mse double",
            batch_size=128,
        )


def _segment_means(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Return the mean of each segment, repeated for every position in that segment."""
    lengths = np.diff(starts, append=len(values))
    return np.repeat(np.add.reduceat(values, starts) / lengths, lengths)


def _split_segments(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Split each segment at the point that minimises squared error, and return the new segment start offsets."""
    lengths = np.diff(starts, append=len(values))
    positions = np.arange(len(values))
    left_counts = positions - np.repeat(starts, lengths)
    centred = values - _segment_means(values, starts)
    left_sums = np.cumsum(centred) - centred
    left_sums -= np.repeat(left_sums[starts], lengths)
    gains = (
        left_sums
        * left_sums
        / np.maximum(left_counts * (np.repeat(lengths, lengths) - left_counts), 1)
    )
    is_best = gains >= np.repeat(np.maximum.reduceat(gains, starts), lengths) * (
        1 - 1e-9
    )
    return np.union1d(
        starts, np.maximum.reduceat(np.where(is_best, positions, 0), starts)
    )

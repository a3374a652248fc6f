"""A registered dense network with one hidden layer, showing how to apply an externally trained model to windows."""

from __future__ import annotations

import io
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import BinaryIO

import numpy as np

from siteseer.models.linear import append_bias
from siteseer.models.networks import normalise_windows
from siteseer.operators.forecasts import Predictor


@dataclass(frozen=True)
class DenseShape:
    """Layer sizes of the network.

    The flat weight vector stores the hidden units and then the outputs, each as its input weights followed by its bias.
    """

    inputs: int
    hidden: int
    outputs: int

    @property
    def weight_count(self) -> int:
        return self.hidden * (self.inputs + 1) + self.outputs * (self.hidden + 1)

    def load(self, file: BinaryIO) -> Predictor:
        """Load and validate the weights in a NumPy file, and return a predictor that uses them."""
        weights = np.load(io.BytesIO(file.read()), allow_pickle=False)
        if weights.shape != (self.weight_count,):
            raise ValueError(
                f"The network needs {self.weight_count} weights, not {weights.size}."
            )
        if not np.isfinite(weights).all():
            raise ValueError("Some weights are not finite.")
        return partial(self.predict, weights)

    def predict(self, weights: Sequence[float], history: np.ndarray) -> np.ndarray:
        """Forecast the last channel of a ``[window, time, channel]`` array, normalising each window first."""
        hidden_weights, output_weights = np.split(
            np.asarray(weights), [self.hidden * (self.inputs + 1)]
        )
        normalised, centre, scale = normalise_windows(history)
        hidden = np.maximum(
            append_bias(normalised.reshape(len(history), -1))
            @ hidden_weights.reshape(self.hidden, -1).T,
            0.0,
        )
        return (
            append_bias(hidden) @ output_weights.reshape(self.outputs, -1).T * scale
            + centre
        )

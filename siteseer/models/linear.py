"""Linear forecasting models, fitted from Gram matrices.

Weights are stored per forecast step: one coefficient per input, oldest first, followed by a bias. A least-squares fit
needs only the Gram matrix of the examples, whose size depends on the window length and not on the row count, so tasks
compute partial sums and a small linear system is solved at the end.
"""

from __future__ import annotations

import json
import warnings
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    from_json,
    inline,
    lit,
    posexplode,
    struct,
)

from siteseer.functions.losses import Loss
from siteseer.functions.windows import (
    balanced_sum_sql,
    array_elements_sql,
    weighted_sum,
)
from siteseer.operators.decomposition import trend_matrix
from siteseer.operators.forecasts import score_windows
from siteseer.operators.tensors import sum_batches

# Above this many terms the unrolled expression is too large for the JVM to compile, and a batched matmul is faster.
_MAX_UNROLLED_TERMS = 40

# Singular values of a Gram matrix below this fraction of the largest are treated as rounding noise.
_RANK_TOLERANCE = 1e-13

# Lower bound on the absolute error, because reweighting divides by it.
_MIN_ERROR = 1e-6

# Reweighted steps undershoot. Extending them by any fraction below 1 still reduces the loss and saves passes.
_OVER_RELAXATION = 0.7


@dataclass(frozen=True)
class LinearModel:
    """A linear map from a window to its next steps. If ``centred``, values are relative to the last input."""

    weights: Sequence[float]
    seq_len: int = 10
    centred: bool = False

    @property
    def matrix(self) -> np.ndarray:
        return np.reshape(self.weights, (-1, self.seq_len + 1))

    def unscaled(self, mean: float, std: float) -> LinearModel:
        """Convert a model fitted on ``(value - mean) / std`` to the original units."""
        coefficients = self.matrix[:, :-1]
        bias = self.matrix[:, -1] * std
        bias = bias if self.centred else bias + mean * (1 - coefficients.sum(axis=1))
        return LinearModel(
            np.column_stack([coefficients, bias]).ravel(), self.seq_len, self.centred
        )

    def per_channel(self, windows: DataFrame, channels: Sequence[str]) -> DataFrame:
        """Forecast multivariate windows with shared weights, returning a row per ``step`` and a column per channel."""
        matrix = self.matrix.astype(float)
        if self.centred:
            matrix[:, -2] += 1 - matrix[:, :-1].sum(axis=1)
        weight_rows = from_json(
            lit(json.dumps(matrix.tolist())), "array<array<double>>"
        )
        steps_df = windows.select(
            "*", posexplode(weight_rows).alias("step", "_weights")
        )
        # Share one expression across all steps and channels. Unrolled for each of them, it is too large to compile.
        terms = [
            f"{row}[channel] * _weights[{i}]"
            for i, row in enumerate(array_elements_sql("history", self.seq_len))
        ]
        sum_sql = balanced_sum_sql([*terms, f"_weights[{self.seq_len}]"])
        sums = expr(
            f"transform(sequence(0, {len(channels) - 1}), channel -> {sum_sql})"
        )
        columns = {"step": col("step") + 1} | {
            name: col("_sums")[index] for index, name in enumerate(channels)
        }
        return (
            steps_df.withColumn("_sums", sums)
            .withColumns(columns)
            .drop("history", "_weights", "_sums")
        )

    def spelled(self, inputs: Sequence[str]) -> list[Column]:
        """Build one unrolled column expression per forecast step from the SQL expression of each input."""
        if not self.centred:
            return [weighted_sum([*inputs, "1"], row) for row in self.matrix]
        terms = [*(f"{value} - {inputs[-1]}" for value in inputs), "1", inputs[-1]]
        return [weighted_sum(terms, [*row, 1]) for row in self.matrix]

    def predict(self, history: np.ndarray) -> np.ndarray:
        """Forecast a batch of windows. Multivariate windows are flattened in row-major order."""
        inputs = history.reshape(len(history), -1)
        centre = inputs[:, -1:] if self.centred else 0.0
        return append_bias(inputs - centre) @ self.matrix.T + centre

    def __call__(self, windows: DataFrame, pred_len: int) -> DataFrame:
        if pred_len > len(self.matrix):
            raise ValueError(
                f"The model forecasts {len(self.matrix)} steps, not {pred_len}."
            )
        if pred_len * self.seq_len > _MAX_UNROLLED_TERMS:
            return score_windows(
                windows, lambda history: self.predict(history)[:, :pred_len]
            )
        return windows.withColumn(
            "forecast",
            array(
                *self.spelled(array_elements_sql("history", self.seq_len))[:pred_len]
            ),
        )


@dataclass(frozen=True)
class DecomposedLinearModel:
    """Separate linear models for a window's seasonal and trend components, stored in ``weights`` in that order."""

    weights: Sequence[float]
    seq_len: int = 10
    kernel: int = 25

    def parts(self) -> tuple[LinearModel, LinearModel]:
        """Return the seasonal and trend models for the raw window, with the linear decomposition in their weights."""
        trend = trend_matrix(self.seq_len, self.kernel)
        blocks = np.reshape(self.weights, (2, -1, self.seq_len + 1))
        return tuple(
            LinearModel(
                np.column_stack([block[:, :-1] @ component, block[:, -1]]).ravel(),
                self.seq_len,
            )
            for block, component in zip(blocks, (np.eye(self.seq_len) - trend, trend))
        )

    def explain(self, windows: DataFrame) -> DataFrame:
        """Return one row per ``step`` with its ``seasonal_part``, ``trend_part`` and their sum, ``prediction``."""
        seasonal, trend = (
            model.spelled(array_elements_sql("history", self.seq_len))
            for model in self.parts()
        )
        components_df = _explode_forecasts_by_step(
            windows, {"seasonal_part": seasonal, "trend_part": trend}
        )
        return components_df.withColumn(
            "prediction", col("seasonal_part") + col("trend_part")
        )

    def __call__(self, windows: DataFrame, pred_len: int) -> DataFrame:
        seasonal, trend = self.parts()
        return LinearModel(seasonal.weights + trend.weights, self.seq_len)(
            windows, pred_len
        )


def _explode_forecasts_by_step(
    windows: DataFrame, forecasts: Mapping[str, Sequence[Column]]
) -> DataFrame:
    """Return one row per window and ``step``, with a column for each named forecast."""
    step_structs = [
        struct(
            lit(step).alias("step"),
            *(value.alias(name) for name, value in zip(forecasts, values)),
        )
        for step, values in enumerate(zip(*forecasts.values()), 1)
    ]
    return windows.select("*", inline(array(*step_structs))).drop("history")


def append_bias(inputs: np.ndarray) -> np.ndarray:
    return np.concatenate([inputs, np.ones((*inputs.shape[:-1], 1))], axis=-1)


def gram(inputs: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Compute the Gram matrix of ``[inputs, 1, targets]``, with examples along the second-to-last axis."""
    examples = np.concatenate([append_bias(inputs), targets], axis=-1)
    return examples.swapaxes(-1, -2) @ examples


def solve_normal_equations(gram_matrix: np.ndarray, inputs: int) -> np.ndarray:
    """Return the least-squares weights for a Gram matrix, one row per target. Collinear inputs share their weight."""
    xtx = gram_matrix[: inputs + 1, : inputs + 1]
    xty = gram_matrix[: inputs + 1, inputs + 1 :]
    scale = np.sqrt(np.where(np.diag(xtx) > 0, np.diag(xtx), 1.0))[:, None]
    return (
        np.linalg.lstsq(xtx / scale / scale.T, xty / scale, rcond=_RANK_TOLERANCE)[0]
        / scale
    ).T


def compute_channel_grams(
    windows: DataFrame, num_channels: int, seq_len: int, pred_len: int
) -> tuple[np.ndarray, int]:
    """Return one Gram matrix per channel of multivariate windows, and the window count."""

    def compute_batch_grams(history: np.ndarray, future: np.ndarray) -> np.ndarray:
        return gram(history.transpose(2, 0, 1), future.transpose(2, 0, 1))

    size = seq_len + 1 + pred_len
    grams = sum_batches(
        windows.select("history", "future"),
        compute_batch_grams,
        (num_channels, size, size),
    )
    return grams, round(grams[0, seq_len, seq_len])


def decompose_weights(
    coefficients: np.ndarray, kernel_size: int = 25
) -> tuple[np.ndarray, np.ndarray]:
    """Return the minimum-norm seasonal and trend coefficients equivalent to ``coefficients`` on the raw window."""
    seq_len = coefficients.shape[-1]
    trend = trend_matrix(seq_len, kernel_size)
    stacked = coefficients @ np.linalg.pinv(np.vstack([np.eye(seq_len) - trend, trend]))
    return stacked[..., :seq_len], stacked[..., seq_len:]


def fit_lag_regression(
    windows: DataFrame, num_channels: int, seq_len: int, pred_len: int
) -> LinearModel | None:
    """Regress each step of the last channel on the lags of all channels. Return None if there are no windows."""

    def compute_batch_gram(history: np.ndarray, future: np.ndarray) -> np.ndarray:
        return gram(history.reshape(len(history), -1), future[:, :, -1])

    num_inputs = seq_len * num_channels
    size = num_inputs + 1 + pred_len
    gram_sum = sum_batches(
        windows.select("history", "future"), compute_batch_gram, (size, size)
    )
    return (
        LinearModel(solve_normal_equations(gram_sum, num_inputs).ravel(), num_inputs)
        if gram_sum[num_inputs, num_inputs]
        else None
    )


def fit_centred(
    windows: DataFrame,
    seq_len: int,
    pred_len: int,
    loss: Loss,
    max_passes: int = 100,
    tolerance: float = 1e-5,
) -> tuple[LinearModel, int, list[float]]:
    """Fit a centred model under any convex loss. Return the model, the window count and the loss after each pass.

    Uses iteratively reweighted least squares (IRLS): each pass evaluates the loss of the current weights and sums the
    Gram matrices of a quadratic upper bound that is tight there, so the next weights cannot be worse. Stops when the
    relative improvement is at most ``tolerance``. ``windows`` is read once per pass and should be materialized.
    """
    size = seq_len + 2
    best = candidate = LinearModel(
        np.zeros(pred_len * (seq_len + 1)), seq_len, centred=True
    )
    losses: list[float] = []

    def compute_batch_stats(history: np.ndarray, future: np.ndarray) -> np.ndarray:
        errors = candidate.predict(history) - future
        abs_errors = np.maximum(np.abs(errors), _MIN_ERROR)
        # The first pass uses uniform weights, which initialises the search at the least-squares solution.
        sample_weights = (
            loss.slope(abs_errors) / abs_errors if losses else np.ones_like(errors)
        )
        inputs = append_bias(history - history[:, -1:])
        targets = future - history[:, -1:]
        examples = [
            np.column_stack([inputs, targets[:, step]]) for step in range(pred_len)
        ]
        grams = [
            (rows.T * sample_weights[:, step]) @ rows
            for step, rows in enumerate(examples)
        ]
        return np.concatenate(
            [[len(history), loss.value(errors).sum()], np.ravel(grams)]
        )

    for _ in range(max_passes):
        count, total_loss, *grams = sum_batches(
            windows.select("history", "future"),
            compute_batch_stats,
            [2 + pred_len * size * size],
        )
        if not count:
            break
        best_loss = min(losses, default=np.inf)
        losses.append(float(total_loss / count / pred_len))
        if losses[-1] < best_loss:
            best = candidate
        # Least squares may be worse than the all-zero initial weights, so only later passes can show convergence.
        if len(losses) > 2 and losses[-2] - losses[-1] <= tolerance * losses[-1]:
            break
        solution = np.ravel(
            [
                solve_normal_equations(step_gram, seq_len)
                for step_gram in np.reshape(grams, (pred_len, size, size))
            ]
        )
        relaxation_step = (
            _OVER_RELAXATION * (solution - candidate.weights)
            if len(losses) > 1
            else 0.0
        )
        candidate = LinearModel(solution + relaxation_step, seq_len, centred=True)
    else:
        warnings.warn(
            f"The fit was still improving after {max_passes} passes.",
            RuntimeWarning,
            stacklevel=2,
        )
    return best, round(count), losses


def compute_mean_losses(
    windows: DataFrame, models: Sequence[LinearModel], loss: Loss
) -> list[float | None]:
    """Compute each model's mean loss on the same windows in one pass. Each loss is None if there are no windows."""

    def sum_batch_losses(history: np.ndarray, future: np.ndarray) -> np.ndarray:
        return np.array(
            [
                future.size,
                *[
                    loss.value(model.predict(history) - future).sum()
                    for model in models
                ],
            ]
        )

    count, *loss_sums = sum_batches(
        windows.select("history", "future"), sum_batch_losses, [1 + len(models)]
    )
    return [float(total / count) if count else None for total in loss_sums]

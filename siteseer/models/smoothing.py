"""Naive (last-value) and exponential smoothing forecasters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_repeat,
    coalesce,
    col,
    count,
    element_at,
    lag,
    lit,
    max_by,
    size,
    struct,
    try_divide,
    when,
)

from siteseer.operators.recurrence import STATE_COL, linear_recurrence
from siteseer.operators.series import ROW_NO, SeriesSpec

ALPHAS = tuple(tenths / 10 for tenths in range(1, 10))

# Errors are rounded to this many decimals for comparison. Ties go to the smaller alpha.
_ERROR_DECIMALS = 9


def forecast_naive(windows: DataFrame, pred_len: int) -> DataFrame:
    """Repeat the last observed value for every forecast step."""
    return windows.withColumn(
        "forecast", array_repeat(element_at("history", -1), pred_len)
    )


@dataclass(frozen=True)
class Smoothing:
    """Exponential smoothing with level factor ``alpha`` and, if ``beta`` is given, an additive trend (Holt's method).

    The level is initialised to the first value and the trend to 0.
    """

    alpha: float = 0.5
    beta: float | None = None

    def __post_init__(self) -> None:
        if not 0 < self.alpha <= 1 or not 0 <= (self.beta or 0) <= 1:
            raise ValueError("alpha must lie in (0, 1] and beta in [0, 1].")

    def __call__(self, windows: DataFrame, pred_len: int) -> DataFrame:
        """Smooth each window independently and extrapolate ``pred_len`` steps."""
        alpha, beta = self.alpha, self.beta
        first = col("history")[0]
        rest = F.slice("history", 2, size("history"))
        if not beta:
            level = aggregate(
                rest, first, lambda acc, value: alpha * value + (1 - alpha) * acc
            )
            return windows.withColumn("forecast", array_repeat(level, pred_len))

        def update_state(state: Column, value: Column) -> Column:
            level = alpha * value + (1 - alpha) * (state[0] + state[1])
            return array(level, beta * (level - state[0]) + (1 - beta) * state[1])

        def extrapolate(state: Column) -> Column:
            return array(
                *[state[0] + step * state[1] for step in range(1, pred_len + 1)]
            )

        return windows.withColumn(
            "forecast",
            aggregate(rest, array(first, lit(0.0)), update_state, extrapolate),
        )

    def along(self, df: DataFrame, series: SeriesSpec, column: str) -> DataFrame:
        """Smooth each full series, adding the updated ``level`` and ``trend`` to every row."""
        alpha = self.alpha
        alpha_beta = self.alpha * (self.beta or 0.0)
        value = col(column)
        inputs = when(col(ROW_NO) == 0, array(value, lit(0.0))).otherwise(
            array(alpha * value, alpha_beta * value)
        )
        states_df = linear_recurrence(
            df,
            series,
            inputs,
            np.array([[1 - alpha, 1 - alpha], [-alpha_beta, 1 - alpha_beta]]),
        )
        return states_df.withColumns(
            {"level": col(STATE_COL)[0], "trend": col(STATE_COL)[1]}
        ).drop(STATE_COL)


def fit_alpha(
    df: DataFrame, series: SeriesSpec, column: str, alphas: Sequence[float] = ALPHAS
) -> DataFrame:
    """Return the ``alpha`` with the lowest one-step ``mse``, and its final level, per series of at least two rows.

    The one-step error satisfies ``error = diff + (1 - alpha) * previous error``, so one pass evaluates every alpha.
    """
    diffs_df = series.over(
        df, lambda window: {"_change": col(column) - lag(column).over(window)}, before=1
    )
    inputs = array_repeat(coalesce("_change", lit(0.0)), len(alphas))
    errors_df = linear_recurrence(
        diffs_df, series, inputs, np.diag(1 - np.asarray(alphas, dtype=float))
    )

    def score_alpha(index: int, alpha: float) -> Column:
        error = col(STATE_COL)[index]
        mse = try_divide(F.sum(error * error), count("*") - 1)
        level = max_by(col(column) - (1 - alpha) * error, ROW_NO)
        fields = {
            "rank": F.round(mse, _ERROR_DECIMALS),
            "alpha": lit(alpha),
            "mse": mse,
            "prediction": level,
        }
        return struct(*[value.alias(name) for name, value in fields.items()])

    best = array_min(
        array(*[score_alpha(index, alpha) for index, alpha in enumerate(alphas)])
    )
    fitted_df = errors_df.groupBy(*series.keys).agg(
        count("*").alias("readings"), best.alias("_best")
    )
    return fitted_df.filter(col("readings") > 1).select(
        *series.keys, "readings", "_best.alpha", "_best.mse", "_best.prediction"
    )

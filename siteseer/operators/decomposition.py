"""Seasonal-trend decomposition and period detection for time series."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import array_max, array_min, col, expr, first, last

from siteseer.operators.series import ROW_NO, SERIES_ROWS, SeriesSpec
from siteseer.operators.tensors import map_tensors

# Autocorrelations are rounded to this many decimals for ranking, so near-equal scores tie.
_SCORE_DECIMALS = 8


def _half_width(kernel_size: int) -> int:
    if kernel_size < 1 or kernel_size % 2 == 0:
        raise ValueError(
            f"A centred average needs an odd, positive kernel size, not {kernel_size}."
        )
    return kernel_size // 2


def decompose_series(
    df: DataFrame,
    series: SeriesSpec,
    columns: Sequence[str],
    kernels: Sequence[int] = (25,),
) -> DataFrame:
    """Add ``<column>_trend`` and the detrended remainder, ``<column>_seasonal``.

    The trend is the mean of one centred moving average per kernel size, with each series padded by its edge values.
    It uses future rows, so it is descriptive only and would leak data into a forecast; see :func:`trend_matrix`.
    """
    half_widths = [_half_width(kernel_size) for kernel_size in kernels]
    max_half_width = max(half_widths)

    def build_window_columns(window: WindowSpec) -> dict[str, Column]:
        exprs = {}
        frames = {half: window.rowsBetween(-half, half) for half in half_widths}
        for index, name in enumerate(columns):
            exprs[f"_first{index}"] = first(name).over(frames[max_half_width])
            exprs[f"_last{index}"] = last(name).over(frames[max_half_width])
            exprs |= {
                f"_sum{index}_{half}": F.sum(name).over(frame)
                for half, frame in frames.items()
            }
        return exprs

    def moving_average_sql(index: int, half: int) -> str:
        left_padding = f"greatest({half} - {ROW_NO}, 0) * _first{index}"
        right_padding = (
            f"greatest({ROW_NO} + {half + 1} - {SERIES_ROWS}, 0) * _last{index}"
        )
        return (
            f"(_sum{index}_{half} + {left_padding} + {right_padding}) / {2 * half + 1}"
        )

    trends = {
        f"{name}_trend": expr(
            f"({' + '.join(moving_average_sql(index, half) for half in half_widths)}) / {len(half_widths)}"
        )
        for index, name in enumerate(columns)
    }
    trend_df = (
        series.over(
            df, build_window_columns, before=max_half_width, after=max_half_width
        )
        .withColumns(trends)
        .select(*df.columns, *trends)
    )
    return trend_df.withColumns(
        {f"{name}_seasonal": col(name) - col(f"{name}_trend") for name in columns}
    )


def trend_matrix(seq_len: int, kernel_size: int = 25) -> np.ndarray:
    """Return the moving average within one window as a matrix: ``trend = trend_matrix @ window``."""
    half = _half_width(kernel_size)
    indices = np.clip(
        np.arange(seq_len)[:, None] + np.arange(-half, half + 1), 0, seq_len - 1
    )
    return (indices[:, :, None] == np.arange(seq_len)).sum(axis=1) / kernel_size


def dominant_lags(windows: DataFrame, factor: float = 1.0) -> DataFrame:
    """Replace each non-constant ``history`` with its top ``lags``, their softmax ``lag_weights``, and ``blended``.

    Lags are ranked by circular autocorrelation, and the top ``floor(factor * ln(length))`` are kept. Only the first
    half are considered, because the autocorrelation is symmetric. ``blended`` is the weighted sum of the window
    shifted by each lag.
    """

    def compute_top_lags(values: np.ndarray) -> dict[str, np.ndarray]:
        length = values.shape[1]
        spectrum = np.fft.rfft(values - values.mean(axis=1, keepdims=True))
        autocovariance = np.fft.irfft(spectrum.real**2 + spectrum.imag**2, length)
        scores = autocovariance[:, 1 : length // 2 + 1] / autocovariance[:, :1]
        ranked_indices = np.argsort(
            -scores.round(_SCORE_DECIMALS), axis=1, kind="stable"
        )
        top_indices = ranked_indices[:, : max(1, int(factor * math.log(length)))]
        weights = np.exp(np.take_along_axis(scores, top_indices, axis=1))
        weights /= weights.sum(axis=1, keepdims=True)
        rotations = np.lib.stride_tricks.sliding_window_view(
            np.tile(values, 2), length, axis=1
        )
        blended = np.einsum(
            "wk,wkt->wt",
            weights,
            rotations[np.arange(len(values))[:, None], top_indices + 1],
        )
        return {
            "lags": (top_indices + 1).astype(np.int32),
            "lag_weights": weights,
            "blended": blended,
        }

    non_constant_df = windows.filter(array_min("history") < array_max("history"))
    return map_tensors(
        non_constant_df,
        "history",
        compute_top_lags,
        "lags array<int>, lag_weights array<double>, blended array<double>",
    )

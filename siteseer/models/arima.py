"""ARIMA with automatic order selection, fitted independently to each window.

Spark distributes the windows, and each task fits all candidate orders for a batch of windows at once. Differencing
follows Hyndman and Khandakar (2008): a seasonal-strength test, then KPSS tests. Coefficients are estimated with the
two-stage regression of Hannan and Rissanen (1982), and the stationary, invertible candidate with the lowest corrected
Akaike information criterion (AICc) is selected.
"""

from __future__ import annotations

import itertools
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from siteseer.operators.tensors import map_tensors

# The 5% critical value of the KPSS test, and the fraction of explained variance that triggers seasonal differencing.
_KPSS_CRITICAL_VALUE = 0.463
_SEASONALITY_THRESHOLD = 0.64

_MAX_DIFFERENCES = 2
_LONG_AR_ORDER = 8
_RIDGE = 1e-8


@dataclass(frozen=True)
class Arima:
    """Adds ``forecast`` and the selected ``ar_order``, ``differences`` and ``ma_order``. Windows may differ in length.

    Searches every combination of AR and MA orders up to ``max_order``. Setting ``season`` adds an optional seasonal
    difference and optional terms at the seasonal lag, for every window that is longer than the period.
    """

    max_order: int = 5
    season: int | None = None

    def __call__(self, windows: DataFrame, pred_len: int) -> DataFrame:
        output_schema = (
            "forecast array<double>, ar_order int, differences int, ma_order int"
        )
        return map_tensors(
            windows,
            "history",
            lambda history: self.fit(history, pred_len),
            output_schema,
            batch_size=256,
        )

    def fit(self, history: np.ndarray, pred_len: int) -> dict[str, np.ndarray]:
        """Fit and forecast a batch of windows that are left-padded with NaN."""
        forecast = np.empty((len(history), pred_len))
        orders = np.empty((len(history), 3), dtype=np.int32)
        seasons = np.where(_count(history) > (self.season or 0), self.season or 0, 0)
        for season in np.unique(seasons):
            mask = seasons == season
            last_value = history[mask, -1:]
            scale = np.nanstd(history[mask] - last_value, axis=1, keepdims=True)
            scaled_history = (history[mask] - last_value) / np.where(
                scale > 0, scale, 1.0
            )
            scaled_forecast, orders[mask] = _fit_integrated(
                scaled_history, pred_len, self.max_order, int(season)
            )
            forecast[mask] = last_value + scale * scaled_forecast
        return {
            "forecast": forecast,
            "ar_order": orders[:, 0],
            "differences": orders[:, 1],
            "ma_order": orders[:, 2],
        }


def _count(values: np.ndarray) -> np.ndarray:
    return (~np.isnan(values)).sum(axis=1)


def _lag_values(values: np.ndarray, lag: int, fill_value: float = np.nan) -> np.ndarray:
    return np.pad(values, [(0, 0), (lag, 0)], constant_values=fill_value)[
        :, : values.shape[1]
    ]


def _fit_integrated(
    values: np.ndarray, pred_len: int, max_order: int, season: int
) -> tuple[np.ndarray, np.ndarray]:
    """Difference each window as needed, forecast it with an ARMA model, then invert the differencing."""
    diff_steps = []
    for lag in [season] * (season > 1) + [1] * _MAX_DIFFERENCES:
        needs_diff = (
            _is_nonstationary(values) if lag == 1 else _is_seasonal(values, lag)
        )
        diff_steps.append((lag, needs_diff, values))
        values = np.where(
            needs_diff[:, None], values - _lag_values(values, lag), values
        )

    # The mean of a differenced series is a drift term, which is kept only if it is statistically significant.
    mean = np.nanmean(values, axis=1)
    undifferenced = ~np.any([needs_diff for _, needs_diff, _ in diff_steps], axis=0)
    is_significant = np.abs(mean) * np.sqrt(_count(values)) > 2 * np.nanstd(
        values, axis=1
    )
    mean = np.where(undifferenced | is_significant, mean, 0.0)[:, None]
    forecast, ar_order, ma_order = _fit_arma(values - mean, pred_len, max_order, season)
    forecast += mean
    for lag, needs_diff, pre_diff_values in reversed(diff_steps):
        integrated = np.concatenate([pre_diff_values[:, -lag:], forecast], axis=1)
        for step in range(pred_len):
            integrated[needs_diff, lag + step] += integrated[needs_diff, step]
        forecast = integrated[:, lag:]
    differences = np.sum(
        [needs_diff for lag, needs_diff, _ in diff_steps if lag == 1], axis=0
    )
    return forecast, np.column_stack([ar_order, differences, ma_order])


def _is_nonstationary(values: np.ndarray) -> np.ndarray:
    """Return whether the KPSS test rejects level stationarity for each window."""
    n_obs = _count(values)
    centred = np.nan_to_num(values - np.nanmean(values, axis=1, keepdims=True))
    bandwidth = np.floor(4 * (n_obs / 100) ** 0.25) + 1
    long_run_ss = (centred * centred).sum(axis=1)
    for lag in range(1, int(bandwidth.max())):
        long_run_ss += (
            2
            * np.maximum(1 - lag / bandwidth, 0)
            * (centred * _lag_values(centred, lag, 0.0)).sum(axis=1)
        )
    cumsum_ss = (np.cumsum(centred, axis=1) ** 2).sum(axis=1)
    return (n_obs > 3) & (
        cumsum_ss > _KPSS_CRITICAL_VALUE * n_obs * long_run_ss + _RIDGE
    )


def _is_seasonal(values: np.ndarray, season: int) -> np.ndarray:
    """Return whether the seasonal lag explains most of each window's variance."""
    seasonal_diffs = values - _lag_values(values, season)
    noise_var = np.nanvar(seasonal_diffs, axis=1) / 2
    n_pairs = _count(seasonal_diffs)
    return noise_var * n_pairs < (1 - _SEASONALITY_THRESHOLD) * np.nanvar(
        values, axis=1
    ) * (n_pairs - 1)


def _fit_least_squares(
    features: np.ndarray, target: np.ndarray, mask: np.ndarray
) -> np.ndarray:
    """Solve least squares per window and candidate. Features not selected by ``mask[candidate]`` get zero weight."""
    xtx = (features.transpose(0, 2, 1) @ features)[:, None] * (
        mask[:, :, None] & mask[:, None, :]
    )
    xty = np.einsum("wti,wt->wi", features, target)[:, None] * mask
    return np.linalg.solve(xtx + _RIDGE * np.eye(mask.shape[1]), xty[..., None])[..., 0]


def _is_stable(coefficients: np.ndarray, lags: np.ndarray) -> np.ndarray:
    """Return whether the autoregression with these coefficients is stable, using the Schur-Cohn step-down test."""
    dense = np.zeros((*coefficients.shape[:-1], lags.max()))
    dense[..., lags - 1] = coefficients
    stable = np.ones(dense.shape[:-1], dtype=bool)
    while dense.shape[-1]:
        stable &= np.abs(dense[..., -1]) < 0.999
        reflection = np.where(stable, dense[..., -1], 0.0)[..., None]
        remaining = dense[..., :-1]
        dense = (remaining + reflection * remaining[..., ::-1]) / (
            1 - reflection * reflection
        )
    return stable


def _fit_arma(
    values: np.ndarray, pred_len: int, max_order: int, season: int
) -> tuple[np.ndarray, ...]:
    """Return the forecast, AR order and MA order of the best candidate model for each zero-mean window."""
    n_obs = _count(values)[:, None]
    filled = np.nan_to_num(values)
    seasonal_lags = [season] * (season > max_order)
    lags = np.array([*range(1, max_order + 1), *seasonal_lags])
    order_grid = itertools.product(
        range(max_order + 1), range(max_order + 1), *[range(1 + len(seasonal_lags))] * 2
    )
    orders = np.array(list(order_grid))
    lag_mask = np.hstack(
        [
            np.where(lags > max_order, orders[:, [i + 2]] > 0, lags <= orders[:, [i]])
            for i in (0, 1)
        ]
    )

    def stack_lags(series: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return np.stack([_lag_values(series, lag, 0.0) for lag in offsets], axis=-1)

    long_ar_features = stack_lags(
        filled, np.union1d(np.arange(1, _LONG_AR_ORDER + 1), lags)
    )
    long_ar = _fit_least_squares(
        long_ar_features, filled, np.ones((1, long_ar_features.shape[-1]), dtype=bool)
    )
    long_ar_residuals = filled - (long_ar_features * long_ar).sum(axis=-1)
    ar, ma = np.split(
        _fit_least_squares(
            np.concatenate(
                [stack_lags(filled, lags), stack_lags(long_ar_residuals, lags)], -1
            ),
            filled,
            lag_mask,
        ),
        2,
        -1,
    )
    admissible = _is_stable(ar, lags) & _is_stable(-ma, lags)
    ma = ma * admissible[..., None]

    # Residuals have shape [time, window, candidate] and are left-padded with max_lag zeros.
    max_lag, seq_len = lags.max(), filled.shape[1]
    ar_residuals = filled[:, :, None] - stack_lags(filled, lags) @ ar.transpose(0, 2, 1)
    residuals = np.pad(
        ar_residuals.transpose(1, 0, 2), [(max_lag, pred_len), (0, 0), (0, 0)]
    )
    ma_by_lag = ma.transpose(2, 0, 1).copy()
    for t in range(max_lag, max_lag + seq_len):
        residuals[t] -= (ma_by_lag * residuals[t - lags]).sum(axis=0)

    n_params = lag_mask.sum(axis=1) + 1
    penalty = 2 * n_params * n_obs / np.maximum(n_obs - n_params - 1, _RIDGE)
    aicc = (
        n_obs * np.log((residuals * residuals).sum(axis=0) / n_obs + _RIDGE) + penalty
    )
    window_idx = np.arange(len(filled))
    best_idx = np.argmin(np.where(admissible, aicc, np.inf), axis=1)

    extended = np.pad(filled.T, [(max_lag, pred_len), (0, 0)])
    ar = ar[window_idx, best_idx].T
    ma = ma[window_idx, best_idx].T
    residuals = residuals[:, window_idx, best_idx]
    for t in range(max_lag + seq_len, len(extended)):
        extended[t] = (ar * extended[t - lags] + ma * residuals[t - lags]).sum(axis=0)
    return extended[-pred_len:].T, orders[best_idx, 0], orders[best_idx, 1]

"""Validate model-based and approximate queries against brute-force results or held-out data."""

from __future__ import annotations

import math
from pathlib import Path

import numpy as np
import pandas as pd
import pytest
from numpy.lib.stride_tricks import sliding_window_view

from siteseer.plans import forecasting, metrics, telemetry
from siteseer.schema import CHANNELS, LATENCY, TARGET_COLUMN
from tests.support import run_sql


@pytest.fixture
def folder(data_dir) -> Path:
    return data_dir / "sf0.01"


@pytest.fixture
def many_nodes(data_dir) -> Path:
    return data_dir / "sf0.1"


def load_node_frames(input_dir: Path, channels) -> dict[str, pd.DataFrame]:
    readings = pd.read_parquet(input_dir / "node_series.parquet").sort_values(
        ["ts", "reading_id"]
    )
    return dict(
        list(
            readings[np.isfinite(readings[list(channels)]).all(axis=1)].groupby("node")
        )
    )


def spans(values: np.ndarray, length: int) -> np.ndarray:
    if len(values) < length:
        return np.empty((0, length, *values.shape[1:]))
    return np.moveaxis(sliding_window_view(values, length, axis=0), -1, 1)


def training_rows(input_dir: Path, channels) -> list[np.ndarray]:
    series = [
        pdf[list(channels)].to_numpy()
        for pdf in load_node_frames(input_dir, channels).values()
    ]
    return [values[: math.floor(0.7 * len(values))] for values in series]


def standardised_training_windows(input_dir: Path, channels) -> np.ndarray:
    parts = training_rows(input_dir, channels)
    combined = np.concatenate(parts)
    return (
        np.concatenate([spans(part, 13) for part in parts]) - combined.mean(axis=0)
    ) / combined.std(axis=0)


def held_out_windows(input_dir: Path) -> tuple[np.ndarray, np.ndarray]:
    """Return the origin IDs and channel values of all 13-row test windows, sorted by origin ID."""
    parts = []
    for pdf in load_node_frames(input_dir, CHANNELS).values():
        start = max(len(pdf) - math.floor(0.2 * len(pdf)) - 10, 0)
        parts.append(spans(pdf[["reading_id", *CHANNELS]].to_numpy()[start:], 13))
    windows = np.concatenate(parts)
    windows = windows[np.argsort(windows[:, 9, 0])]
    return windows[:, 9, 0], windows[:, :, 1:]


def with_ones(features: np.ndarray) -> np.ndarray:
    return np.column_stack([features, np.ones(len(features))])


def least_squares_mse(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    design = with_ones(features)
    return ((design @ np.linalg.lstsq(design, targets)[0] - targets) ** 2).mean(axis=0)


def to_weight_matrix(weights: pd.DataFrame) -> np.ndarray:
    return weights.pivot(index="slot", columns="step", values="weight").to_numpy()


def pivot_by_origin(result: pd.DataFrame, value_col: str) -> np.ndarray:
    return result.pivot(index="origin_id", columns="step", values=value_col).to_numpy()


def mse(predictions, actuals) -> float:
    return float(np.mean((np.asarray(predictions) - np.asarray(actuals)) ** 2))


def assert_beats_last_value(result: pd.DataFrame, input_dir: Path) -> None:
    _, held_out = held_out_windows(input_dir)
    assert (pivot_by_origin(result, "actual") == held_out[:, 10:, -1]).all()
    assert mse(result.prediction, result.actual) < mse(
        held_out[:, 9:10, -1], held_out[:, 10:, -1]
    )


def latency_means(input_dir: Path) -> pd.DataFrame:
    sql = f"""SELECT app, cluster_id, epoch(ts)::BIGINT AS target_epoch, avg({LATENCY}) AS latency FROM telemetry
        WHERE pipeline_id IS NOT NULL AND cluster_id IS NOT NULL AND isfinite({LATENCY})
        GROUP BY ALL ORDER BY 1, 3, 2"""
    return run_sql(sql, input_dir).to_pandas()


def median_errors(
    result: pd.DataFrame, series: dict[str, np.ndarray], horizon: int
) -> list[float]:
    """Return the median absolute errors of the forecast, the last-value baseline and the window-mean baseline."""
    result = result.sort_values(["node", "step"])
    assert list(result.actual) == [
        value for node in sorted(series) for value in series[node][-horizon:]
    ]
    windows = [series[node][:-horizon][-96:] for node in result.node]
    forecasts = (
        result.prediction,
        [window[-1] for window in windows],
        [window.mean() for window in windows],
    )
    return [
        float(np.median(np.abs(result.actual - forecast))) for forecast in forecasts
    ]


def test_arima_is_competitive_with_naive_baselines(spark, many_nodes):
    result = forecasting.forecast_auto_arima(spark, str(many_nodes)).toPandas()
    frames = load_node_frames(many_nodes, CHANNELS)
    series = {
        node: pdf[TARGET_COLUMN].to_numpy()
        for node, pdf in frames.items()
        if len(pdf) >= 33
    }
    model_error, last_value_error, window_mean_error = median_errors(
        result[result.channel == TARGET_COLUMN], series, 3
    )
    assert np.isfinite(result.prediction).all()
    assert result.differences.between(0, 2).all() and result[
        ["ar_order", "ma_order"]
    ].isin(range(6)).all(axis=None)
    assert model_error < min(window_mean_error, 1.1 * last_value_error)


def test_seasonal_arima_beats_naive_baselines(spark, many_nodes):
    result = forecasting.forecast_seasonal_arima(spark, str(many_nodes)).toPandas()
    frames = load_node_frames(many_nodes, [TARGET_COLUMN])
    series = {
        node: pdf[TARGET_COLUMN].to_numpy()
        for node, pdf in frames.items()
        if len(pdf) >= 120
    }
    model_error, last_value_error, window_mean_error = median_errors(result, series, 24)
    assert model_error < min(window_mean_error, last_value_error)


def test_boosted_trees_explain_most_variance_in_every_window(spark, folder):
    result = forecasting.forecast_boosted_trees(spark, str(folder)).collect()
    series = {
        node: pdf
        for node, pdf in load_node_frames(folder, CHANNELS).items()
        if len(pdf) >= 10
    }
    assert len(result) == len(series) * 15
    for row in result:
        window = series[row.node][row.channel].to_numpy()[-96:]
        assert row.window_rows == len(window)
        assert row.fit_mse <= window.var() / 2 + 1e-9


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    sql = f"""SELECT coalesce(cluster_id, 'no_cluster') AS cluster_id, ts::DATE AS utc_day,
        list({LATENCY} ORDER BY {LATENCY}) AS latencies FROM telemetry WHERE isfinite({LATENCY}) GROUP BY 1, 2"""
    exact = {
        (row["cluster_id"], row["utc_day"]): row["latencies"]
        for row in run_sql(sql, folder).to_pylist()
    }
    result = telemetry.latency_quantiles_approx(spark, str(folder)).collect()
    assert len(result) == len(exact)
    for row in result:
        values = exact[row.cluster_id, row.utc_day]
        assert (row.readings, row.max_latency) == (len(values), values[-1])
        for quantile, value in {0.5: row.p50, 0.95: row.p95, 0.99: row.p99}.items():
            ranks = np.flatnonzero(np.array(values) == value) + 1
            assert (
                np.abs(ranks - quantile * len(values)).min() <= 0.001 * len(values) + 1
            )


def test_cardinality_estimates_are_within_tolerance(spark, many_nodes):
    sql = """SELECT count(*) AS samples, count(DISTINCT cluster_id) AS cluster_count,
            count(DISTINCT (cluster_id, list_sort(map_entries(label_set)))) AS series_count
        FROM metric_samples GROUP BY metric, ts::DATE ORDER BY metric, ts::DATE"""
    exact = run_sql(sql, many_nodes).to_pandas()
    result = (
        metrics.series_cardinality_approx(spark, str(many_nodes))
        .orderBy("metric", "utc_day")
        .toPandas()
    )
    assert list(result.samples) == list(exact.samples)
    for name in ("series_count", "cluster_count"):
        assert list(result[name]) == pytest.approx(list(exact[name]), rel=0.05, abs=2)

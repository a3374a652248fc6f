"""Tests that the forecasting models recover synthetic signals and match naive reference implementations."""

from __future__ import annotations

import numpy as np
import pytest
from siteseer.models.arima import Arima
from siteseer.models.boosting import BoostedTrees
from siteseer.models.horizon import HorizonModel, RegressorSettings
from siteseer.operators.forecasts import score_windows
from siteseer.session import create_local_df
from tests.support import NAN, column, rows


@pytest.fixture
def random():
    return np.random.default_rng(7)


def make_windows(spark, histories, futures=None):
    records = [
        (i, list(history), [] if futures is None else list(futures[i]))
        for i, history in enumerate(histories)
    ]
    return create_local_df(
        spark, records, "id int, history array<double>, future array<double>"
    )


def test_arima_forecasts_constant_linear_and_sinusoidal_series(random):
    time = np.arange(99)
    signals = np.array(
        [
            np.full(99, 0.1),
            2.0 * time,
            5 + np.sin(time / 2),
            np.where(time < 60, NAN, 3.0 - time),
        ]
    )
    noise = random.normal(scale=1e-4, size=signals.shape) * [[0], [1], [1], [1]]
    fitted = Arima().fit((signals + noise)[:, :96], 3)
    assert fitted["forecast"] == pytest.approx(signals[:, 96:], abs=0.1)
    assert list(fitted["forecast"][0]) == [0.1] * 3
    assert list(fitted["differences"]) == [0, 1, 0, 1]


def test_seasonal_arima_repeats_irregular_pattern(random):
    signal = np.tile(random.normal(size=24), 5)
    forecast = Arima(season=24).fit(
        signal[None, :96] + random.normal(scale=0.01, size=96), 24
    )["forecast"]
    assert forecast[0] == pytest.approx(signal[96:], abs=0.1)


def test_arima_fits_each_window_in_batch_independently(random):
    batch = random.normal(size=(6, 96)).cumsum(axis=1)
    batch[0, :50] = NAN
    assert Arima().fit(batch, 3)["forecast"][0] == pytest.approx(
        Arima().fit(batch[:1, 50:], 3)["forecast"][0]
    )


def test_boosted_trees_match_recursive_reference(spark, random):
    def fit_predict_tree(values, depth):
        if not depth or len(values) == 1:
            return np.full(len(values), values.mean())
        split = min(
            range(1, len(values)),
            key=lambda i: values[:i].var() * i + values[i:].var() * (len(values) - i),
        )
        return np.concatenate(
            [
                fit_predict_tree(values[:split], depth - 1),
                fit_predict_tree(values[split:], depth - 1),
            ]
        )

    histories = [random.normal(size=30), 1e6 * random.normal(size=11), np.full(10, 0.1)]
    results = (
        BoostedTrees(trees=20)(make_windows(spark, histories), 2)
        .orderBy("id")
        .collect()
    )
    for values, result in zip(histories, results, strict=True):
        fitted = np.full(len(values), values.mean())
        for _ in range(20):
            fitted += 0.1 * fit_predict_tree(values - fitted, 3)
        assert result.forecast == pytest.approx([fitted[-1]] * 2)
        assert result.fit_mse == pytest.approx(((values - fitted) ** 2).mean())


def test_linear_regression_predicts_every_horizon_step_after_save_and_load(
    spark, random, tmp_path
):
    histories = random.normal(size=(40, 4))
    futures = histories[:, [3, 0, 2]]
    windows_df = make_windows(spark, histories, futures)
    HorizonModel.fit(windows_df, 4, 3, RegressorSettings("linear_regression")).save(
        spark, str(tmp_path)
    )
    forecasts = column(
        HorizonModel.load(spark, str(tmp_path))(windows_df, 3), "forecast", "id"
    )
    assert np.array(forecasts) == pytest.approx(futures, abs=1e-6)
    assert HorizonModel.fit(windows_df.limit(0), 4, 3) is None


@pytest.mark.parametrize("batch_size", [1, 7, 1000])
def test_custom_model_scoring_is_independent_of_batch_size(spark, random, batch_size):
    histories = random.normal(size=(20, 5))
    scored_df = score_windows(
        make_windows(spark, histories),
        lambda x: np.stack([x[:, :2], -x[:, 3:]], axis=-1),
        batch_size,
    )
    assert column(scored_df, "forecast", "id") == (-histories[:, 3:]).tolist()


def test_default_forest_learns_spike_at_single_horizon_step(spark, random):
    histories = random.uniform(0.09, 0.11, size=(1500, 10))
    futures = np.full((1500, 10), 0.1)
    futures[:, 6] = 0.9
    model = HorizonModel.fit(make_windows(spark, histories, futures), 10, 10)
    forecasts = column(model(make_windows(spark, histories[:20]), 10), "forecast", "id")
    assert np.array(forecasts) == pytest.approx(futures[:20], abs=0.01)


def test_arima_applies_seasonality_when_window_exceeds_period(random):
    signal = np.tile(random.normal(size=24), 3)
    forecast = Arima(season=24).fit(
        signal[None, :40] + random.normal(scale=0.01, size=40), 8
    )["forecast"]
    assert forecast[0] == pytest.approx(signal[40:48], abs=0.1)
    assert all(
        np.isfinite(Arima(season=24).fit(signal[None, :n], 3)["forecast"]).all()
        for n in (24, 25, 26)
    )

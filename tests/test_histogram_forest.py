"""Tests for the histogram-based forest used for multi-step forecasting on large training sets."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from siteseer.models.horizon import HorizonModel, RegressorSettings
from siteseer.operators.tensors import tensor_to_arrow
from tests.support import column


def make_windows(spark, histories, futures):
    columns = {
        "id": np.arange(len(histories)),
        "history": tensor_to_arrow(histories),
        "future": tensor_to_arrow(futures),
    }
    return spark.createDataFrame(pa.table(columns))


def test_histogram_forest_forecasts_match_after_save_and_load(spark, tmp_path):
    histories = np.random.default_rng(2).normal(size=(10_001, 3))
    model = HorizonModel.fit(
        make_windows(spark, histories, histories),
        3,
        3,
        RegressorSettings(trees=2, depth=2),
    )
    model.save(spark, str(tmp_path))
    loaded_model = HorizonModel.load(spark, str(tmp_path))
    inputs_with_duplicate = histories[[0, 0, 1, 2]]
    forecasts = column(
        loaded_model(
            make_windows(spark, inputs_with_duplicate, inputs_with_duplicate), 2
        ),
        "forecast",
        "id",
    )
    assert forecasts == model.forest.predict(inputs_with_duplicate)[:, :2].tolist()


def test_constant_latency_is_forecast_exactly(spark):
    windows_df = make_windows(spark, *np.full((2, 30_000, 2), 0.25))
    model = HorizonModel.fit(
        windows_df, 2, 2, RegressorSettings(trees=2, depth=1, from_last=True)
    )
    assert np.isinf(model.forest.thresholds).all()
    assert column(model(windows_df.limit(2), 2), "forecast", "id") == [[0.25, 0.25]] * 2

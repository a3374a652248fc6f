"""Test that model selection limits passes over its windows and scores them in batches without changing forecasts."""

from __future__ import annotations

import numpy as np
import pytest

from siteseer.jobs.latency_selection import _fit_smoothing
from siteseer.models.horizon import HorizonModel, _round_to_float32
from siteseer.session import create_local_df
from tests.support import INF, NAN, column

WINDOWS_SCHEMA = "id int, history array<double>"


@pytest.mark.parametrize(
    ("history", "future", "alpha"),
    [([0.0, 1.0], [0.2, 0.4], 0.3), ([0.0, 0.0], [1.0, 2.0], 0.1)],
)
def test_all_smoothing_factors_are_evaluated_in_one_pass(spark, history, future, alpha):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    windows = create_local_df(
        spark, [(history, future)] * 3, "history array<double>, future array<double>"
    )
    assert (
        _fit_smoothing(windows.mapInArrow(count_rows, windows.schema), 2).alpha == alpha
    )
    assert rows_read.value == 3


def test_regression_scores_in_batches_and_returns_nulls_for_incomplete_windows(
    spark, capsys
):
    model = HorizonModel(
        "linear_regression",
        2,
        2,
        [-100, 100],
        weights=[[1.0, 2.0, 0.5], [-1.0, 0.0, 3.0]],
    )
    windows = create_local_df(
        spark,
        enumerate([[1.0, 2.0], [9.0, 3.0, 4.0], [1.0, None], [1.0], None]),
        WINDOWS_SCHEMA,
    )
    forecasts = model(windows, 2)
    assert column(forecasts, "forecast", "id") == [
        [5.5, 2.0],
        [11.5, 0.0],
        *[[None, None]] * 3,
    ]
    forecasts.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_values_outside_float32_range_are_clipped_even_in_arrays_with_nan(spark):
    windows = create_local_df(
        spark,
        enumerate([[0.1, 2.0], [1e300, 0.5], [NAN, -INF], [INF, NAN]]),
        WINDOWS_SCHEMA,
    )
    rounded = column(
        windows.withColumn("history", _round_to_float32(windows.history)),
        "history",
        "id",
    )
    np.testing.assert_array_equal(
        rounded, np.float32([[0.1, 2.0], [1e38, 0.5], [NAN, -1e38], [1e38, NAN]])
    )

"""Unit tests for column expressions."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds

from siteseer.functions import clock, numbers, parsing, quality, windows
from tests.support import INF, NAN, at, rows


@pytest.fixture
def evaluate(spark):
    def run(*expressions):
        return list(
            rows(
                spark.range(1).select(
                    *[e.alias(f"c{i}") for i, e in enumerate(expressions)]
                )
            )[0]
        )

    return run


def double(value):
    return lit(value).cast("double")


def test_finite_replaces_nan_and_infinity_with_null(spark):
    df = spark.createDataFrame(
        [(value,) for value in (NAN, INF, -INF, None, -1e308)], "`a.b` double"
    )
    for finite_col in (numbers.finite("a.b"), numbers.finite(col("`a.b`"))):
        assert rows(df.select(finite_col.alias("v"))) == [(None,)] * 4 + [(-1e308,)]


def test_clip_outliers_preserves_nulls(evaluate):
    assert evaluate(
        *[numbers.clip_outliers(double(value)) for value in (-1, 0.5, INF, None)]
    ) == [0, 0.5, 1, None]


def test_share_rounds_down_in_double_precision(evaluate):
    assert evaluate(numbers.share(lit(90), 0.7), numbers.share(lit(100), 0.7)) == [
        62,
        70,
    ]


def test_frame_rate_handles_stalls_and_restarts(evaluate):
    deltas = [(None, None), (750, 30), (0, 0), (50, 0), (-50, 0), (-790, 10)]
    assert evaluate(*[quality.frame_rate(*map(double, delta)) for delta in deltas]) == [
        0,
        25,
        0,
        INF,
        -INF,
        -79,
    ]


def test_qos_score_is_zero_for_out_of_range_inputs(evaluate):
    cases = [
        (30, 0.001),
        (25, 0.1005),
        (20, 0.2),
        (31, 0.01),
        (25, 0.0005),
        (INF, 0.1),
        (None, 0.1),
    ]
    scores = evaluate(*[quality.qos_score(*map(double, case)) for case in cases])
    assert scores == pytest.approx([1, 0.5, 0, 0, 0, 0, 0])


def test_migration_thresholds_are_exclusive(evaluate):
    cases = [
        (0.2, "edge"),
        (0.201, "edge"),
        (0.045, "cloud"),
        (0.044, "cloud"),
        (9.0, None),
        (NAN, "edge"),
    ]
    decisions = evaluate(
        *[
            quality.should_migrate(lit(latency), lit(site_type))
            for latency, site_type in cases
        ]
    )
    assert decisions == [False, True, False, True, False, False]


def test_time_rounding_handles_pre_epoch_timestamps(evaluate):
    pre_epoch_ts = timestamp_seconds(lit(-31))
    bounds = [
        unix_seconds(clock.floor_time(pre_epoch_ts, 30)),
        unix_seconds(clock.ceil_time(pre_epoch_ts, 30)),
    ]
    assert evaluate(
        *bounds, clock.epoch_day(pre_epoch_ts), clock.ceil_time(lit(at(60)), 30)
    ) == [-60, -30, -1, at(60)]


def test_grid_micros_is_null_when_range_has_no_grid_point(evaluate):
    ranges = [(1, 30_000_000), (0, 30_000_001)]
    grids = [
        clock.grid_micros(lit(start).cast("long"), lit(end).cast("long"), 30)
        for start, end in ranges
    ]
    assert evaluate(*grids) == [None, [0, 30_000_000]]


def test_short_window_yields_one_padded_patch(evaluate):
    values = lit([float(value) for value in range(1, 11)])
    assert evaluate(windows.make_patches(values, 10)) == [[[*range(1, 11), *[10] * 6]]]
    with pytest.raises(ValueError, match="too short"):
        windows.make_patches(values, 10, pad_end=False)


def test_parsing_is_stricter_than_casting(evaluate):
    texts = ["-1.5e1", ".5", "1d", " 1", "1\n", "NaN", "1e999"]
    assert evaluate(*[parsing.parse_decimal(lit(text)) for text in texts]) == [
        -15,
        0.5,
        *[None] * 5,
    ]
    texts = ["2025-01-03 00:01:00", "1735862460", "2025-02-29 00:00:00", "2025-01-03"]
    assert evaluate(*[parsing.parse_time(lit(text)) for text in texts]) == [
        at(60),
        at(60),
        None,
        None,
    ]

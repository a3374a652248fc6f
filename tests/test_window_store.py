"""The window store is extended incrementally by cycle, uses a one-day lookback and recovers from failures."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from siteseer.jobs import planning
from siteseer.jobs.window_store import extend_window_store, train_due_models
from siteseer.models.horizon import RegressorSettings
from siteseer.operators.training_data import WindowShape
from siteseer.sources.tables import read_table
from tests.builders import make_edge_cloud_topology, make_metric_samples
from tests.support import arrow_table, at, rows, stopping_before, stored, table

DAY_SECONDS = 86_400
SMALL_SHAPE = WindowShape(seq_len=2, pred_len=1)


def make_ramp_samples(spark, *time_ranges):
    records = [
        record
        for times in time_ranges
        for record in make_metric_samples("a", times, float, with_usage=False)
    ]
    return table(spark, "metric_samples", records)


def test_extend_window_store_is_incremental_and_idempotent(spark, tmp_path):
    def extend_store(**kwargs):
        return extend_window_store(
            make_ramp_samples(spark, range(30, 1300, 30)),
            str(tmp_path),
            shape=SMALL_SHAPE,
            **kwargs,
        )

    assert rows(extend_store(first=at(600), last=at(600)), "origin_ts") == [
        (at(time),) for time in range(300, 600, 30)
    ]
    initial_files = set((tmp_path / "windows").rglob("*.parquet"))
    for table_name in ("windows", "cycles"):
        with stopping_before(table_name):
            extend_store(last=at(900))
    assert extend_store().count() == 30
    expected = [
        (at(time), [time - 30, time], [time + 30]) for time in range(60, 1200, 30)
    ]
    assert (
        rows(extend_store(first=at(0), last=at(900)), "origin_ts", "x", "y") == expected
    )
    counts = rows(stored(spark, tmp_path / "cycles"), "cycle_at", "windows")
    assert counts == [(at(300), 8), (at(600), 10), (at(900), 10), (at(1200), 10)]
    assert initial_files < set(
        (tmp_path / "windows" / "day=2025-01-03").rglob("*.parquet")
    )
    with pytest.raises(ValueError, match="sizes"):
        extend_window_store(make_ramp_samples(spark), str(tmp_path))


@pytest.mark.parametrize(
    ("resumed_at", "bridges"), [(DAY_SECONDS + 300, 2), (DAY_SECONDS + 330, 0)]
)
def test_window_lookback_is_exactly_one_day_from_cycle(
    spark, tmp_path, resumed_at, bridges
):
    samples = make_ramp_samples(
        spark, [60], [resumed_at - 30, resumed_at] if bridges else [resumed_at]
    )
    extend_window_store(samples, str(tmp_path), last=at(DAY_SECONDS), shape=SMALL_SHAPE)
    windows = rows(
        extend_window_store(samples, str(tmp_path), shape=SMALL_SHAPE, final=True),
        "x",
        "y",
    )
    assert sum(x[0] == 60 and y[0] > DAY_SECONDS for x, y in windows) == bridges


def test_resumed_cycle_does_not_scan_old_samples_or_windows(spark, tmp_path):
    (samples_dir := tmp_path / "metric_samples.parquet").mkdir()
    for name, start in (("old", 0), ("new", 3 * DAY_SECONDS)):
        records = make_metric_samples(
            "a", range(start, start + 901, 30), lambda time: 0.5
        )
        pq.write_table(
            arrow_table("metric_samples", records), samples_dir / f"{name}.parquet"
        )
    inputs = (
        read_table(spark, str(tmp_path), "metric_samples"),
        *make_edge_cloud_topology(spark),
        str(tmp_path / "out"),
    )
    planning.run_proactive_cycles(
        *inputs, last=at(3 * DAY_SECONDS + 600), min_windows=20
    )

    # Deliberately corrupt the row groups, leaving the Parquet footers intact, so that any read of the old rows fails.
    old_files = [
        samples_dir / "old.parquet",
        *(tmp_path / "out" / "windows" / "day=2025-01-03").rglob("*.parquet"),
    ]
    for file in old_files:
        content = file.read_bytes()
        footer_size = pq.read_metadata(file).serialized_size + 8
        file.write_bytes(
            content[:4]
            + b"\xff" * (len(content) - 4 - footer_size)
            + content[-footer_size:]
        )
    latest_cycle = rows(
        planning.run_proactive_cycles(*inputs), "cycle_at", "destination", "model"
    )[-1]
    assert len(old_files) > 1 and latest_cycle == (
        at(3 * DAY_SECONDS + 900),
        "b",
        "random_forest v1",
    )


def test_retrains_when_window_count_doubles_or_model_is_stale(spark, tmp_path):
    def train():
        settings = RegressorSettings("linear_regression", from_last=True)
        return rows(
            train_due_models(str(tmp_path), SMALL_SHAPE, settings, 10, refit_days=1),
            "cycle_at",
            "windows",
        )

    assert train() == []
    samples = make_ramp_samples(
        spark,
        range(30, 1300, 30),
        range(2 * DAY_SECONDS + 30, 2 * DAY_SECONDS + 700, 30),
    )
    extend_window_store(samples, str(tmp_path), last=at(900), shape=SMALL_SHAPE)
    assert train() == [(at(600), 18)]
    extend_window_store(samples, str(tmp_path), shape=SMALL_SHAPE)
    assert train() == [(at(1200), 38), (at(2 * DAY_SECONDS + 300), 58)]
    assert train() == []

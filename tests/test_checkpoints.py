"""Tests for loading model checkpoints on the workers that score the windows."""

from __future__ import annotations

import os
import threading

import numpy as np
import pytest

from siteseer.jobs import checkpoints
from siteseer.operators.forecasts import score_windows
from siteseer.operators.training_data import WindowShape
from siteseer.plans.forecasting import DENSE_SHAPE
from siteseer.schema import CHANNELS
from tests.support import at, column, rows, stored, table


def test_unpicklable_model_is_loaded_once_per_worker(spark, tmp_path):
    def make_predict_fn():
        with open(tmp_path / "loads", "a") as log:
            log.write(f"{os.getpid()}\n")
        lock = threading.Lock()

        def predict(history):
            with lock:
                return 2 * history

        return predict

    num_tasks = 8 * spark.sparkContext.defaultParallelism + 64
    windows = spark.range(10 * num_tasks, numPartitions=num_tasks).selectExpr(
        "id", "array(double(id)) AS history"
    )
    scored = score_windows(
        windows, batch_size=3, make_predict_fn=make_predict_fn
    ).toArrow()
    assert scored["forecast"].to_pylist() == [[2 * n] for n in range(10 * num_tasks)]
    loader_pids = (tmp_path / "loads").read_text().split()
    assert len(loader_pids) == len(set(loader_pids)) < num_tasks


@pytest.mark.parametrize(("batch_size", "models_per_pass"), [(1, 1), (1000, 8)])
def test_replay_evaluates_valid_checkpoints_and_reports_invalid_ones(
    spark, tmp_path, batch_size, models_per_pass
):
    def load_drift_model(file):
        drifts = np.array(file.read().split(), float)
        lock = threading.Lock()
        return lambda history: lock and history[:, -1, -1:] + drifts

    (folder := tmp_path / "saved").mkdir()
    # The last two files are deliberately corrupt.
    for name, content in {
        "exact": "1 2",
        "flat": "0 0",
        "short": "1",
        "torn": "1 tw",
    }.items():
        (folder / name).write_text(content)
    keys = [
        (node, n)
        for node, length in {"long": 7, "brief": 3, "tiny": 1}.items()
        for n in range(length)
    ]
    records = [
        {"reading_id": n, "node": node, "ts": at(n)} | dict.fromkeys(CHANNELS, float(n))
        for node, n in keys
    ]
    inputs = (
        table(spark, "node_series", records),
        str(folder),
        load_drift_model,
        str(tmp_path),
        batch_size,
    )
    result = checkpoints.replay_checkpoints(
        *inputs, shape=WindowShape(2, 2), models_per_pass=models_per_pass
    )
    assert rows(result.filter("step = 2")) == [
        ("exact", "brief", 2, 4, 0, None, None),
        ("exact", "long", 2, 8, 4, 0, 0),
        ("flat", "brief", 2, 2, 0, None, None),
        ("flat", "long", 2, 6, 4, 2, 4),
    ]
    assert (
        stored(spark, tmp_path / "forecasts").count()
        == stored(spark, tmp_path / "metrics").count()
        == 8
    )
    (short_name, shape_error), (corrupt_name, load_error) = rows(
        stored(spark, tmp_path / "unusable")
    )
    assert (
        (short_name, corrupt_name) == ("short", "torn")
        and "shape" in shape_error
        and load_error.startswith("ValueError")
    )


def test_checkpoints_from_corrupt_registry_rows_report_failure_reasons(spark, tmp_path):
    weights = [None, [1.0], [None] * DENSE_SHAPE.weight_count]
    models = table(
        spark,
        "shared_models",
        [{"model_id": n, "weights": values} for n, values in enumerate(weights)],
    )
    for _ in range(2):
        checkpoints.save_checkpoints(models, folder := str(tmp_path / "saved"))
    assert checkpoints.replay_checkpoints(
        table(spark, "node_series", []), folder, DENSE_SHAPE.load, str(tmp_path)
    ).isEmpty()
    reasons = column(stored(spark, tmp_path / "unusable"), "reason", "checkpoint")
    assert [reason.split()[-1] for reason in reasons] == ["0.", "1.", "finite."]

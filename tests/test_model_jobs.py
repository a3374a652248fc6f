"""Tests for the training and prediction jobs: model registration, stored outputs, and edge-case or empty inputs."""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from siteseer.jobs import latency_selection, linear_models
from siteseer.plans import get_query_catalog, get_sql_statement
from siteseer.schema import CHANNELS, MEASURES
from siteseer.sources.tables import SCHEMAS, read_table, read_tables
from tests.builders import export
from tests.support import (
    arrow_table,
    assert_same_rows,
    at,
    block_rows,
    column,
    rows,
    stored,
    table,
)

FITTED_QUERIES = {
    name: query
    for name, query in get_query_catalog().items()
    if not get_sql_statement(name)
}


@dataclass(frozen=True)
class MeanTrainer:
    passes: int = 1
    shard_samples: int = 1_000

    def learn(self, weights, x, y, epoch):
        return np.array([y.mean()])

    def finish(self, summary, samples):
        return summary

    def predict(self, weights, x):
        return np.full(len(x), weights[0])


def make_sine_series(spark, length=150, holdout_shift=0.0):
    """Build sine-wave measures for one cluster, adding ``holdout_shift`` to the labels of the holdout samples."""
    values = np.sin(np.arange(length) / 3) + holdout_shift * (
        np.arange(length) >= 10 + 0.8 * (length - 10)
    )
    keys = [{"batch_no": 1, "ts": at(15 * i), "cluster_id": "a"} for i in range(length)]
    return table(
        spark,
        "qos_history",
        [key | dict.fromkeys(MEASURES, value) for key, value in zip(keys, values)],
    )


def test_model_promotion_is_idempotent(spark, odd_dir, tmp_path):
    inputs = read_tables(spark, str(odd_dir), "node_series", "shared_models")
    results, stages = [], []
    for _ in range(2):
        results.append(
            linear_models.promote_linear_models(*inputs, str(tmp_path)).toArrow()
        )
        stages.append(
            rows(
                stored(spark, tmp_path / "models"), "model_name", "stage", "version_no"
            )
        )
    assert_same_rows(*results)
    assert stages[0] == stages[1]
    production_models = [name for name, stage, _ in stages[0] if stage == "Production"]
    assert production_models == [
        "dense",
        "dense",
        "dlinear",
        "dlinear",
        "linear",
        "nlinear",
    ]


def test_fitted_linear_models_load_from_registry(spark, odd_dir, tmp_path):
    readings_df = read_table(spark, str(odd_dir), "node_series")
    weights_df = linear_models.fit_linear(readings_df, str(tmp_path))
    linear_models.fit_decomposed_linear(readings_df, str(tmp_path))
    registry_df = stored(spark, tmp_path / "models")
    assert linear_models.load_linear_model(registry_df, "linear") is None
    assert registry_df.filter("model_name = 'linear'").first().weights == column(
        weights_df, "weight", ["step", "slot"]
    )
    assert (
        len(
            linear_models.load_linear_model(
                registry_df, f"dlinear_{CHANNELS[0]}", version=1
            ).weights
        )
        == 66
    )


@pytest.mark.parametrize(
    ("name", "fit"), [("linear", "fit_linear"), ("nlinear", "fit_centred_linear")]
)
def test_model_fitted_on_scaled_values_forecasts_in_original_units(
    spark, tmp_path, name, fit
):
    ramp = [
        {"reading_id": i, "ts": at(i), "node": "n"}
        | dict.fromkeys(CHANNELS, 500.0 + 3 * i)
        for i in range(60)
    ]
    readings_df = table(spark, "node_series", ramp)
    getattr(linear_models, fit)(readings_df, str(tmp_path))
    registry_df = stored(spark, tmp_path / "models")
    forecasts_df = linear_models.publish_node_forecasts(
        readings_df, registry_df, str(tmp_path), "run", name, version=1
    )
    assert column(forecasts_df, "prediction", "step") == pytest.approx([680, 683, 686])


@pytest.mark.parametrize("name", FITTED_QUERIES)
def test_empty_input_tables_yield_no_rows(spark, tmp_path, name):
    for table_name in SCHEMAS:
        pq.write_table(arrow_table(table_name, []), tmp_path / f"{table_name}.parquet")
    assert FITTED_QUERIES[name](spark, str(tmp_path)).count() == 0


def make_ramp_series(spark, **lengths):
    keys = [(node, i) for node, length in lengths.items() for i in range(length)]
    records = [
        {"node": node, "ts": at(i)} | dict.fromkeys(CHANNELS, 500.0 + 3 * i + i % 4)
        for node, i in keys
    ]
    return table(
        spark,
        "node_series",
        [record | {"reading_id": i} for i, record in enumerate(records)],
    )


def test_decomposition_model_loads_with_saved_kernel_size(spark, tmp_path):
    readings_df = make_ramp_series(spark, n=60)
    output_dir = str(tmp_path)
    linear_models.fit_decomposed_linear(
        readings_df, output_dir, CHANNELS[-1:], kernel=3
    )
    registry_df = stored(spark, tmp_path / "models")
    name = f"dlinear_{CHANNELS[-1]}"
    forecasts_df = linear_models.publish_node_forecasts(
        readings_df, registry_df, output_dir, "run", name, version=1
    )
    assert column(forecasts_df, "prediction", "step") == pytest.approx([680, 684, 688])


def test_fitted_version_numbers_continue_from_input_registry(spark, odd_dir, tmp_path):
    readings_df, registry_df = read_tables(
        spark, str(odd_dir), "node_series", "shared_models"
    )
    linear_models.fit_linear(readings_df, str(tmp_path))
    for _ in range(2):
        staged_df = linear_models.promote_linear_models(
            readings_df, registry_df, str(tmp_path)
        ).filter("model_name = 'linear'")
        assert column(staged_df, "version_no", "version_no") == [1, 2, 3, 4, 5, 6]


def test_selected_latency_model_uses_cpu_usage_and_forecasts_unseen_clusters_after_reload(
    spark, tmp_path
):
    cpu_usage = np.random.default_rng(0).uniform(1, 5, 410)
    records = [
        record | {"node_cpu_usage": cpu_usage[step + 10], "node_mem_usage": None}
        for step in range(400)
        for record in export("a", 1, begin=30 * step, latency=cpu_usage[step] / 10)
    ]
    telemetry_df = table(spark, "telemetry", records)
    result_df = latency_selection.select_latency_model(
        telemetry_df, str(tmp_path), kinds=["smoothing", "regression"]
    )
    counts_df = result_df.groupBy("model_kind", "chosen").count()
    assert rows(counts_df) == [("regression", True, 102), ("smoothing", False, 102)]

    unseen_cluster_df = telemetry_df.withColumn("cluster_id", lit("unknown"))
    window_args = (
        latency_selection.FEATURES,
        ["cluster_id"],
        latency_selection.LATENCY_SHAPE,
    )
    model = latency_selection.load_selected_model(spark, str(tmp_path))
    windows_df = latency_selection.build_feature_windows(
        unseen_cluster_df, *window_args
    )
    forecasts, actuals = zip(*rows(model(windows_df, 10), "forecast", "future"))
    assert np.array(forecasts) == pytest.approx(np.array(actuals), abs=0.01)

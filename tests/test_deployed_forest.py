"""Tests for random forest reproducibility and for planning with the model saved by model selection."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from siteseer.jobs import latency_models, latency_selection, planning
from siteseer.models.horizon import HorizonModel, RegressorSettings
from siteseer.plans.placement import selected_model_migration_plan
from siteseer.schema import LATENCY
from siteseer.session import create_local_df
from siteseer.sources.tables import read_table
from tests.builders import make_edge_cloud_topology, export
from tests.support import (
    assert_same_rows,
    at,
    block_rows,
    rows,
    run_sql,
    stopping_before,
    stored,
    table,
)

DECIDED_EXPORTS_SQL = f"""
WITH clusters AS (
    SELECT app, run_at, max(ts) AS origin_ts, cluster_id
    FROM telemetry
    WHERE pipeline_id IS NOT NULL AND cluster_id IS NOT NULL AND isfinite({LATENCY})
        AND run_at >= (SELECT date_trunc('day', max(run_at)) FROM telemetry)
    GROUP BY ALL
    HAVING count(DISTINCT ts) >= 10 AND epoch(max(ts)) - epoch(min(ts)) >= 270
), newest AS (
    FROM clusters QUALIFY row_number() OVER (PARTITION BY app, run_at ORDER BY origin_ts DESC, cluster_id DESC) = 1
)
FROM newest WHERE EXISTS (
    FROM sites JOIN deployed_services USING (site_id)
    WHERE site_id = cluster_id AND starts_with(description, 'Worker cluster')
        AND service_name = app || ' - ' || display_name
)
"""
OBSERVED_SQL = f"""
SELECT app, cluster_id, epoch(ts), avg({LATENCY})
FROM telemetry WHERE pipeline_id IS NOT NULL AND isfinite({LATENCY}) GROUP BY ALL
"""


@pytest.fixture
def with_partitions(spark):
    conf_key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(conf_key)
    yield lambda num_partitions: spark.conf.set(conf_key, num_partitions)
    spark.conf.set(conf_key, original_value)


def test_forest_predictions_are_independent_of_partition_count(
    spark, data_dir, tmp_path, with_partitions
):
    telemetry = read_table(spark, str(data_dir / "sf0.001"), "telemetry")
    results = []
    for num_partitions, block_size in ((1, 50_000), (8, 100), (200, 50_000)):
        with_partitions(num_partitions)
        with block_rows(spark, block_size):
            input_df, settings = telemetry.repartition(
                num_partitions % 11, "row_id"
            ), RegressorSettings(trees=10)
            predictions = latency_models.train_latency_model(
                input_df, str(tmp_path), settings=settings
            )
        results.append(rows(predictions.drop("actual")))
    assert len(results[0]) > 500 and results[0] == results[1] == results[2]


def test_selected_forest_is_independent_of_partitioning(
    spark, odd_dir, tmp_path, with_partitions
):
    telemetry = read_table(spark, str(odd_dir), "telemetry")
    results = []
    for num_partitions in (1, 13):
        with_partitions(num_partitions)
        input_df = telemetry.repartition(num_partitions, "row_id")
        results.append(
            rows(
                latency_selection.select_latency_model(
                    input_df, str(tmp_path), ["forest"]
                ).drop("actual")
            )
        )
    assert results[0] and results[0] == results[1]


def test_forest_trained_on_deltas_extrapolates_beyond_training_range(spark):
    def make_trend_windows(*starts):
        windows = [
            ([start, start + 1.0], [start + 2.0, start + 3.0]) for start in starts
        ]
        return create_local_df(
            spark, windows, "history array<double>, future array<double>"
        )

    model = HorizonModel.fit(
        make_trend_windows(*range(200)),
        2,
        2,
        RegressorSettings(trees=3, from_last=True),
    )
    assert (
        rows(model(make_trend_windows(1000, 1000), 2), "forecast")
        == [([1002, 1003],)] * 2
    )


def test_planner_applies_model_version_to_cpu_usage_and_is_idempotent(spark, tmp_path):
    def make_export(cluster, start, cpu_usage, steps=10):
        return [
            record | {"node_cpu_usage": cpu_usage}
            for record in export(cluster, steps, start)
        ]

    new_records = (
        make_export("a", 20_000, 4.5)
        + make_export("a", 21_000, 1.5)
        + make_export("b", 22_000, None)
        + make_export("a", 23_000, 1, 9)
    )
    inputs = (
        table(spark, "telemetry", new_records),
        *make_edge_cloud_topology(spark),
        str(tmp_path / "registry"),
        str(tmp_path),
    )
    assert planning.plan_with_selected_model(*inputs).isEmpty()
    assert rows(stored(spark, tmp_path / "skipped"), "reason") == [("no model",)] * 4

    cpu_loads = np.random.default_rng(0).uniform(1, 5, 410)
    training_records = [
        record | {"node_cpu_usage": cpu_loads[step + 10]}
        for step in range(400)
        for record in export("a", 1, begin=30 * step, latency=cpu_loads[step] / 10)
    ]
    for model_type in ("regression", "smoothing"):
        latency_selection.select_latency_model(
            table(spark, "telemetry", training_records), inputs[3], [model_type]
        )
    with stopping_before("decisions"):
        planning.plan_with_selected_model(*inputs, version=1)
    for _ in range(2):
        decisions = planning.plan_with_selected_model(*inputs)
    assert rows(
        decisions.select(
            "origin_ts",
            "version_no",
            F.round("latency", 2).alias("latency"),
            "destination",
        )
    ) == [
        (at(20_270), 1, 0.45, "b"),
        (at(21_270), 1, 0.15, None),
        (at(22_270), 1, pytest.approx(cpu_loads[:280].mean() / 10, abs=0.011), None),
    ]
    assert rows(stored(spark, tmp_path / "forecasts"), "version_no") == [(1,)] * 30
    assert rows(stored(spark, tmp_path / "skipped")) == [
        ("cam", at(26_600), "no valid cluster")
    ]


def test_migration_plan_covers_last_day_and_forecasts_beat_constant_baseline(
    spark, data_dir
):
    folder = data_dir / "sf0.01"
    result = selected_model_migration_plan(spark, str(folder)).toArrow()
    expected = run_sql(DECIDED_EXPORTS_SQL, folder)
    assert_same_rows(result.select(expected.column_names), expected)
    observed = {
        tuple(key): mean
        for *key, mean in map(dict.values, run_sql(OBSERVED_SQL, folder).to_pylist())
    }
    pairs = [
        (
            value,
            observed.get(
                (
                    row["app"],
                    row["cluster_id"],
                    row["origin_ts"].timestamp() + 30 * step,
                ),
                np.nan,
            ),
        )
        for row in result.to_pylist()
        for step, value in enumerate(row["prediction"], 1)
    ]
    predicted, actual = np.transpose(pairs)
    assert result["latency"].to_pylist() == pytest.approx(
        predicted.reshape(-1, 10).mean(axis=1)
    )
    assert np.nanmean((predicted - actual) ** 2) < np.nanvar(actual)

"""Query tests on small synthetic inputs, with expected results computed by hand independently of the SQL statements."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from siteseer.plans import get_query_catalog
from siteseer.schema import ELAPSED, FRAMES, LATENCY, MEASURES, TARGET_COLUMN
from tests.builders import export, site
from tests.support import arrow_table, at, rows

EPOCH = int(at(0).timestamp())
SITES = [site("a", 1), site("b", 2, "cloud")]


@pytest.fixture
def run(spark, tmp_path):
    def run_query(name, **tables):
        for table_name, records in tables.items():
            pq.write_table(
                arrow_table(table_name, records), tmp_path / f"{table_name}.parquet"
            )
        return get_query_catalog()[name](spark, str(tmp_path))

    return run_query


def test_returning_to_cluster_starts_new_placement_period(run):
    telemetry = (
        export("a", 3)
        + export("b", 2, begin=60, latency=0.5)
        + export("a", 1, begin=900, latency=0.25)
    )
    assert rows(run("migration_history", telemetry=telemetry)) == [
        ("cam", 1, "a", at(0), at(30), 2, 0.125, None, None),
        ("cam", 2, "b", at(60), at(90), 2, 0.5, "a", 0.125),
        ("cam", 3, "a", at(900), at(900), 1, 0.25, "b", 0.5),
    ]


def test_stalled_interval_has_zero_qos(run):
    base_row = {"app": "cam", "cluster_id": "a", "pipeline_id": "p", LATENCY: 0.2}
    readings = enumerate([(0, 0), (750, 30), (750, 30)])
    telemetry = [
        base_row | {"row_id": i, "ts": at(30 * i), FRAMES: frames, ELAPSED: elapsed}
        for i, (frames, elapsed) in readings
    ]
    assert rows(run("video_stream_qos", telemetry=telemetry)) == [
        ("cam", "a", "p", at(0), at(60), 2, 1, 12.5, 0.125)
    ]


def test_training_sessions_start_on_consecutive_mornings(run):
    sessions = run(
        "training_sessions_build",
        telemetry=export("a", 2, begin=100) + export("a", 1, begin=7000),
    )
    assert rows(sessions, "session_no", "session_ts") == [
        (0, at(32_400)),
        (0, at(32_430)),
        (1, at(118_800)),
    ]


def test_export_matches_last_ended_run_in_five_minute_window(run):
    run_times = {
        "too old": (3300, 99),
        "ended first": (3301, 1),
        "ended last": (3400, 2),
        "running": (3600, None),
    }
    runs = [
        {
            "run_id": name,
            "experiment": "cam",
            "run_name": "operations",
            "start_time": (EPOCH + start) * 1000,
        }
        | {"end_time": end}
        for name, (start, end) in run_times.items()
    ]
    result = run("latest_run_lookup", telemetry=export("a", 1), tracker_runs=runs)
    assert rows(result) == [("cam", at(3600), 3, "ended last", 2)]


def test_service_migrates_if_any_reading_triggers_migration(run):
    params = {"cluster_0": "b", "cluster_1": "a", "cluster_2": "a", "max_cluster": "a"}
    runs = [
        {
            "run_id": "r",
            "experiment": "cam",
            "params": params,
            "metrics": {"qos_0": 1, "qos_1": 0.1, "qos_2": 0.3},
        }
    ]
    services = [
        {"site_id": name, "service_name": f"cam - {name.upper()}"} for name in "ab"
    ]
    decisions = run(
        "run_decisions_json", tracker_runs=runs, sites=SITES, deployed_services=services
    )
    assert rows(decisions) == [("r", 2, '{"cam - A":"migrate","cam - B":"stay"}')]


def test_trimmed_forecast_timestamps_are_rebased_to_forecast_start(run):
    log = [
        {"run_id": "r", "step": step, "target_epoch": 1000 + 30 * step}
        for step in range(1, 13)
    ]
    trimmed = rows(
        run("forecast_trim_restamp", forecast_log=log * 2),
        "output_no",
        "step",
        "stamped_epoch",
    )
    assert (len(trimmed), trimmed[0], trimmed[-1]) == (10, (1, 3, 1030), (10, 12, 1300))


def test_forecast_decision_agreement_computes_confusion_matrix(run):
    cases = [(0, 0.3), (0, 0.1), (0, 0.2), (30, 0.3), (30, 0.4), (30, 0.5), (60, 0.9)]
    base_row = {"app": "cam", "model_name": "m", "step": 1, "cluster_id": "a"}
    log = [
        base_row | dict(run_id=str(i), target_epoch=EPOCH + t, predicted_latency=p)
        for i, (t, p) in enumerate(cases)
    ]
    telemetry = export("a", 1, latency=0.5) + export("a", 1, begin=30)
    counts = run(
        "forecast_decision_agreement",
        forecast_log=log,
        telemetry=telemetry,
        sites=SITES,
    )
    assert rows(counts) == [("m", "edge", 1, 3, 2, 0)]


def test_recommends_best_host_when_qos_exceeds_service_level(run):
    scores = [(28.94, 20), (28.39, 28.39), (21, 26.56), (22, 26.65), (25, 24)]
    runs = [
        {
            "run_id": str(i),
            "experiment": "predictor",
            "start_time": (EPOCH + 300 * i + 5) * 1000,
        }
        | {"metrics": {"qos_0": control_qos, "qos_1": worker_qos}}
        for i, (control_qos, worker_qos) in enumerate(scores)
    ]
    hosts = [
        {"hostname": name, "node_index": index}
        for index, name in enumerate(["control", "worker"])
    ]
    checks = rows(
        run("node_placement_recommend", tracker_runs=runs, node_hosts=hosts),
        "check_at",
        "hostname",
    )
    assert checks == list(
        zip(
            map(at, range(300, 1800, 300)),
            ["control", "control", "worker", "worker", None],
        )
    )


def test_recommends_cluster_with_highest_prediction(run):
    keys = [
        {"batch_no": 1, "ts": at(15 * i), "cluster_id": cluster}
        for cluster in "ab"
        for i in range(11)
    ]
    models = [
        {
            "model_id": i,
            "cluster_id": cluster,
            "version_no": 1,
            "stage": "Production",
            "weights": [0] * 60 + [bias],
        }
        | {"scale_min": [0] * 7, "scale_max": [1] * 7}
        for i, (cluster, bias) in enumerate([("a", 0.25), ("b", 0.75)])
    ]
    history = [key | dict.fromkeys(MEASURES, 1.0) for key in keys]
    recommendation = run(
        "predicted_cluster_recommend", qos_history=history, cluster_models=models
    )
    assert rows(recommendation) == [(at(300), 2, "b", 0.75, 0.25)]


def test_model_with_exact_slope_outperforms_naive_baseline(run):
    linear_series = [
        {"reading_id": i, "ts": at(i), "node": "n", TARGET_COLUMN: 2.0 * i}
        for i in range(30)
    ]
    weights = [weight for step in (1, 2, 3) for weight in [0] * 10 + [2 * step]]
    models = [
        {
            "model_id": 1,
            "model_name": "nlinear",
            "version_no": 1,
            "stage": "Production",
            "weights": weights,
        }
    ]
    errors = run(
        "production_model_backtest", node_series=linear_series, shared_models=models
    )
    assert rows(errors, "forecaster", "windows", "mae") == [
        ("naive", 4, 4),
        ("nlinear", 4, 0),
    ]

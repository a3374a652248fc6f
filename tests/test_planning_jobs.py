"""Tests for the outputs and idempotency of the publishing and planning jobs."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from siteseer.functions.quality import Thresholds
from siteseer.jobs import latency_models, planning, publishing
from siteseer.models.smoothing import forecast_naive
from siteseer.operators import cycles
from siteseer.schema import LATENCY, USAGE
from siteseer.sources.tables import read_tables
from tests.builders import make_edge_cloud_topology, export, make_metric_samples
from tests.support import assert_same_rows, at, rows, stored, table


def read_run_entries(spark, output_dir):
    entries = rows(stored(spark, output_dir / "run_entries"))
    return {
        key: metric if kind == "metric" else param
        for _, kind, key, metric, param in entries
    }


@pytest.mark.parametrize(
    ("lines", "expected"),
    [
        (
            ["b,0.5", ",0.25"],
            {"qos_0": 0.5, "cluster_0": "b", "qos_1": 0.25, "cluster_1": "no_cluster"}
            | {"max_qos": 0.5, "max_cluster": "b", "max_idx": 0},
        ),
        ([], {"max_qos": 0, "max_cluster": "None", "max_idx": -1}),
    ],
)
def test_observed_latency_is_published_by_index(spark, tmp_path, lines, expected):
    text = "\n".join([f"cluster,{LATENCY}", *lines])
    files = [
        {
            "file_path": f"{app}/m.csv",
            "app": app,
            "modified_at": at(0),
            "file_text": text,
        }
        for app in ("cam", "x")
    ]
    publishing.publish_observed_latency(
        table(spark, "export_files", files), str(tmp_path), ",", app="cam", team="lab"
    )
    assert read_run_entries(spark, tmp_path) == expected | {
        "experiment": "cam",
        "start_time": "1735862400000",
    }
    assert set(rows(stored(spark, tmp_path / "run_entries"), "run_id")) == {
        ("lab/cam/m.csv",)
    }


def test_publishing_forecasts_is_idempotent(spark, odd_dir, tmp_path):
    forecast_log, history = read_tables(
        spark, str(odd_dir), "forecast_log", "tracker_runs"
    )
    first = publishing.publish_forecast_latency(
        forecast_log, history, str(tmp_path)
    ).toArrow()
    assert_same_rows(
        publishing.publish_forecast_latency(
            forecast_log, history, str(tmp_path)
        ).toArrow(),
        first,
    )
    with pytest.raises(publishing.NoInputError):
        publishing.publish_forecast_latency(
            forecast_log.limit(0), history, str(tmp_path)
        )


def test_node_scores_are_stored_with_their_run(spark, tmp_path):
    run = {
        "run_id": "r",
        "experiment": "predictor",
        "metrics": {"qos_10": 30.0, "qos_2": 30.0, "qos_01": 99.0},
    }
    publishing.publish_node_scores(table(spark, "tracker_runs", [run]), str(tmp_path))
    assert read_run_entries(spark, tmp_path) == {
        "max_qos": 30,
        "max_qos_index": 2,
        "std_dev": 0,
        "population_std_dev": 0,
    }


def test_rerun_does_not_duplicate_or_update_stored_decisions(spark, tmp_path):
    old = export("a", 2)
    new = export("a", 2, begin=300)
    planning.plan_from_exports(
        table(spark, "telemetry", old), *make_edge_cloud_topology(spark), str(tmp_path)
    )
    combined_df = table(spark, "telemetry", old + new)
    strict_thresholds = Thresholds(edge_above=0.1)
    decisions = planning.plan_from_exports(
        combined_df, *make_edge_cloud_topology(spark), str(tmp_path), strict_thresholds
    )
    assert rows(decisions, "run_at", "destination") == [
        (at(3600), None),
        (at(3900), "b"),
    ]


@pytest.mark.parametrize(("aggregate", "migrate"), [("avg", False), ("max", True)])
def test_forecast_spike_triggers_migration_only_with_max_aggregate(
    spark, tmp_path, aggregate, migrate
):
    def forecast_with_spike(windows, pred_len):
        return windows.withColumn("forecast", lit([0.1] * (pred_len - 1) + [0.5]))

    telemetry = table(spark, "telemetry", export("a", 10))
    for _ in range(2):
        decisions = planning.plan_from_forecasts(
            telemetry,
            *make_edge_cloud_topology(spark),
            str(tmp_path),
            forecast_with_spike,
            aggregate,
        )
    assert rows(decisions, "migrate") == [(migrate,)]
    assert stored(spark, tmp_path / "forecasts").count() == 10


def test_incremental_reactive_cycles_match_single_run(spark, tmp_path):
    samples = table(
        spark,
        "metric_samples",
        make_metric_samples("a", range(5, 700, 70), lambda time: time / 2048),
    )
    inputs = samples, *make_edge_cloud_topology(spark)
    for first, last in [(300, 300), (300, 600), (900, 1200)]:
        resumed = planning.run_reactive_cycles(
            *inputs, str(tmp_path / "steps"), at(first), at(last), final=True
        )
    assert rows(resumed) == rows(
        planning.run_reactive_cycles(*inputs, str(tmp_path / "once"), final=True)
    )
    assert (
        stored(spark, tmp_path / "steps" / "latencies").count() == resumed.count() == 4
    )


def test_cycle_inputs_match_brute_force_lookback(spark):
    placements = [
        ("a", 0, 1500, True),
        ("c", 900, 1320, True),
        ("b", 1470, 1650, True),
        ("b", 2400, 2640, True),
    ]
    placements += [
        ("d", 3000, 3600, False),
        ("a", 3150, 3240, True),
        ("a", 5100, 5700, True),
        ("b", 5400, 5910, True),
    ]
    records = [
        (
            "cam",
            cluster,
            at(time),
            float(time + ord(cluster)),
            (cluster, time) == ("a", 30),
        )
        + (1.0 if has_usage else None,) * 4
        for cluster, begin, end, has_usage in placements
        for time in range(begin, end, 30)
    ]
    columns = "app string, cluster_id string, ts timestamp, latency double, status_gap boolean"
    means = spark.createDataFrame(
        records, ", ".join([columns, *(f"{name} double" for name in USAGE)])
    )

    expected = []
    for cycle in range(0, 6300, 300):
        lookback_rows = [
            record for record in records if at(cycle - 2400) < record[2] <= at(cycle)
        ]
        timeline = {}
        for cluster in "abcd":
            cluster_rows = [record for record in lookback_rows if record[1] == cluster]
            if (
                len(cluster_rows) >= 10
                and not any(record[4] for record in cluster_rows)
                and any(record[5] for record in cluster_rows)
            ):
                timeline |= {record[2]: record for record in cluster_rows}
        latest_rows = [timeline[time] for time in sorted(timeline)[-10:]]
        if latest_rows and latest_rows[-1][2] > at(cycle - 300):
            expected.append(
                (at(cycle), latest_rows[-1][1], [record[3] for record in latest_rows])
            )
    assert len(expected) > 4
    assert (
        rows(
            cycles.build_cycle_inputs(means, lookback=2400),
            "cycle_at",
            "cluster_id",
            "history",
        )
        == expected
    )


def test_proactive_loop_trains_once_and_resumes(spark, tmp_path):
    records = make_metric_samples(
        "a", range(0, 2400, 30), lambda time: 0.5
    ) + make_metric_samples("b", range(0, 900, 30), with_usage=False)
    inputs = table(spark, "metric_samples", records), *make_edge_cloud_topology(spark)
    planning.run_proactive_cycles(*inputs, str(tmp_path), last=at(1500))
    decisions = planning.run_proactive_cycles(
        *inputs, str(tmp_path), first=at(1200), last=at(2400), final=True
    )
    models = zip(
        range(300, 2700, 300), ["forecast_naive"] * 6 + ["random_forest v1"] * 2
    )
    assert rows(decisions) == [
        (at(cycle), "cam", "a", 0.5, True, "b", model) for cycle, model in models
    ]
    assert [version.name for version in (tmp_path / "latency_model").iterdir()] == ["1"]


def test_rerun_skips_already_decided_runs(spark, tmp_path):
    params = {"cluster_0": "b", "max_cluster": "b"}
    run = {
        "run_id": "r",
        "experiment": "cam",
        "start_time": 1,
        "params": params,
        "metrics": {"qos_0": 0.01},
    }
    inputs = (
        table(spark, "tracker_runs", [run]),
        *make_edge_cloud_topology(spark),
        str(tmp_path),
    )
    assert rows(planning.decide_pending_runs(*inputs), "run_id", "destination") == [
        ("r", "a")
    ]
    assert planning.decide_pending_runs(*inputs).count() == 0
    assert (
        stored(spark, tmp_path / "decisions").count()
        == stored(spark, tmp_path / "analysed").count()
        == 1
    )


def test_planner_uses_latency_published_from_landing_directory(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "m.csv").write_text(f"cluster;{LATENCY}\na;0.5\n")
    publishing.publish_observed_latency(
        str(tmp_path / "landing"), str(tmp_path), app="cam"
    )
    history = table(
        spark,
        "tracker_runs",
        [{"run_id": "old", "experiment": "cam", "start_time": 1, "params": {}}],
    )
    published = stored(spark, tmp_path / "run_entries")
    decisions = planning.decide_pending_runs(
        history, *make_edge_cloud_topology(spark), str(tmp_path), entries=published
    )
    assert rows(decisions, "run_id", "latency", "destination") == [
        ("operations/m.csv", 0.5, "b")
    ]


def test_planner_uses_published_forecasts(spark, tmp_path):
    run = {
        "run_id": "r",
        "experiment": "cam",
        "start_time": 1,
        "params": {"cluster_0": "a"},
        "metrics": {},
    }
    history = table(spark, "tracker_runs", [run])
    log = table(
        spark,
        "forecast_log",
        [{"run_id": "r", "step": 1, "cluster_id": "b", "predicted_latency": 0.01}],
    )
    published = publishing.publish_forecast_latency(log, history, str(tmp_path))
    decisions = planning.decide_pending_runs(
        history, *make_edge_cloud_topology(spark), str(tmp_path), entries=published
    )
    assert rows(decisions, "cluster_id", "destination") == [("b", "a")]


def test_forecast_exports_writes_csv_and_reports_skipped_exports(spark, tmp_path):
    telemetry = table(spark, "telemetry", export("a", 10) + export("a", 4, begin=900))
    latency_models.forecast_exports(telemetry, str(tmp_path), forecast_naive)
    parts = [
        file.read_text().splitlines() for file in (tmp_path / "forecasts").glob("*.csv")
    ]
    assert {lines[0] for lines in parts} == {f"timestamp;cluster;{LATENCY};app;run_at"}
    expected = [
        f"{at(time).timestamp():.0f};a;0.125;cam;2025-01-03 01:00:00"
        for time in range(300, 600, 30)
    ]
    assert sorted(line for lines in parts for line in lines[1:]) == expected
    assert rows(stored(spark, tmp_path / "skipped")) == [("cam", at(4500))]


def test_cycle_is_not_decided_until_its_samples_arrive(spark, tmp_path):
    def run_cycles(end_time, subdir):
        records = make_metric_samples(
            "a",
            range(30, end_time + 1, 30),
            lambda time: 0.125 if time <= 330 else 0.875,
        )
        samples = table(spark, "metric_samples", records)
        return rows(
            planning.run_reactive_cycles(
                samples, *make_edge_cloud_topology(spark), str(tmp_path / subdir)
            )
        )

    assert [row[0] for row in run_cycles(330, "steps")] == [at(300)]
    resumed = run_cycles(900, "steps")
    assert [row[4] for row in resumed] == [False, True, True] and resumed == run_cycles(
        900, "once"
    )


def test_proactive_decisions_are_independent_of_future_samples_and_restarts(
    spark, tmp_path
):
    def run_cycles(end_time, subdir, **bounds):
        records = make_metric_samples(
            "a",
            range(0, end_time + 1, 30),
            lambda time: 0.875 if time > 2400 else (8 + time % 7) / 64,
        )
        inputs = (
            table(spark, "metric_samples", records),
            *make_edge_cloud_topology(spark),
            str(tmp_path / subdir),
        )
        return planning.run_proactive_cycles(*inputs, **bounds)

    run_cycles(1500, "steps")
    resumed = run_cycles(2400, "steps", first=at(1500)).toArrow()
    assert len(resumed) == 8 and len(set(resumed["model"].to_pylist())) == 2
    assert_same_rows(
        run_cycles(6000, "once").filter(col("cycle_at") <= at(2400)).toArrow(), resumed
    )


def test_latency_increase_after_first_fit_triggers_migration(spark, tmp_path):
    records = make_metric_samples(
        "a", range(0, 7501, 30), lambda time: 0.875 if time > 2400 else 0.125
    )
    inputs = (
        table(spark, "metric_samples", records),
        *make_edge_cloud_topology(spark),
        str(tmp_path),
    )
    planning.run_proactive_cycles(*inputs, last=at(4200))
    decisions = planning.run_proactive_cycles(*inputs, first=at(4500))
    migrations = rows(decisions.filter("migrate"), "cycle_at", "destination")
    assert migrations == [(at(cycle), "b") for cycle in range(2700, 7501, 300)]
    cut_offs = [
        version.cut_off
        for version in latency_models.latency_model_store(
            spark, str(tmp_path)
        ).versions()
    ]
    assert cut_offs == [at(cycle).timestamp() * 1e6 for cycle in (2100, 3900, 7500)]


def test_rerun_forecasts_only_new_exports(spark, tmp_path):
    calls = []

    def watching(windows, pred_len):
        calls.append(rows(windows, "run_at"))
        return forecast_naive(windows, pred_len)

    for start_times in ([0], [0, 300]):
        telemetry = table(
            spark,
            "telemetry",
            [row for start in start_times for row in export("a", 10, start)],
        )
        planning.plan_from_forecasts(
            telemetry, *make_edge_cloud_topology(spark), str(tmp_path), watching
        )
    assert calls == [[(at(3600),)], [(at(3900),)]]
    assert set(rows(stored(spark, tmp_path / "forecasts"), "model")) == {("watching",)}


def test_exports_are_published_only_into_existing_runs(spark, tmp_path):
    start_ms = int(at(3590).timestamp() * 1000)
    run = {
        "run_id": "r",
        "experiment": "cam",
        "run_name": "operations",
        "start_time": start_ms,
    }
    history = table(
        spark,
        "tracker_runs",
        [run | {"metrics": {"qos_0": 9.0, "other": 1.0}, "params": {}}],
    )
    records = (
        export("z", 1)
        + export("b", 1, begin=10, latency=0.5)
        + export("a", 1, begin=10)
        + export("a", 1, 290)
    )
    for _ in range(2):
        publishing.publish_into_runs(
            table(spark, "telemetry", records), history, str(tmp_path)
        )
    clusters = {"cluster_0": "a", "qos_0": 0.125, "cluster_1": "b", "qos_1": 0.5}
    assert read_run_entries(spark, tmp_path) == clusters | {
        "max_cluster": "b",
        "max_idx": 1,
        "max_qos": 0.5,
        "other": 1,
    }
    assert rows(stored(spark, tmp_path / "unpublished")) == [("cam", at(3890))]

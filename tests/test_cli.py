"""Tests for the CLI and its JSON job configs."""

from __future__ import annotations

import json
import typing

import pytest

from siteseer import cli
from siteseer.plans import get_query_catalog
from tests.support import at, rows, stored


@pytest.fixture
def source(odd_dir):
    return lambda name, **options: {"folder": str(odd_dir), "table": name, **options}


@pytest.fixture
def run_job(spark, tmp_path):
    def run(name, **config):
        config_path = tmp_path / f"{name}.json"
        config_path.write_text(json.dumps(config | {"output": str(tmp_path)}))
        cli.main(["job", name, str(config_path), "--result", str(tmp_path / name)])
        return spark.read.parquet(str(tmp_path / name))

    return run


def test_list_describes_all_jobs_and_queries(capsys):
    cli.main(["list"])
    described_names = {
        line.split()[0]
        for line in capsys.readouterr().out.splitlines()
        if len(line.split()) > 3
    }
    assert described_names == {*cli.JOBS, *get_query_catalog()}
    assert all(typing.get_type_hints(job)["output"] is str for job in cli.JOBS.values())


def test_query_prints_result(spark, odd_dir, capsys):
    cli.main(["query", "export_header_audit", str(odd_dir)])
    assert "unreadable" in capsys.readouterr().out


def test_time_range_and_selections_are_parsed_from_config(run_job, source):
    selections = [{"column": "hosts_up", "metric": "up", "combine": "sum"}]
    time_range = {"start": "2025-01-03T01:00:00", "end": "2025-01-03T02:01:00+01:00"}
    result = run_job(
        "collect_snapshot",
        samples=source("metric_samples"),
        step=60,
        selections=selections,
        **time_range,
    )
    assert result.columns[-1] == "hosts_up"
    assert rows(result.select("ts").distinct()) == [(at(3600),), (at(3660),)]


def test_forecaster_and_thresholds_are_configured_by_name(run_job, source):
    inputs = {
        "telemetry": source("telemetry"),
        "sites": source("sites"),
        "services": source("deployed_services"),
    }
    thresholds = {"edge_above": 9, "cloud_below": -9}
    forecaster = {"kind": "smoothing", "beta": 0.2}
    result = run_job(
        "plan_from_forecasts", **inputs, forecaster=forecaster, thresholds=thresholds
    )
    assert set(rows(result, "migrate")) == {(False,)}


def test_job_reads_stored_output_of_upstream_job(spark, run_job, source, tmp_path):
    settings = {
        "features": ["node_cpu_usage"],
        "target": "qos",
        "seq_len": 4,
        "train": 0.5,
    }
    shared_config = {"history": source("qos_history"), "settings": settings}
    run_job(
        "train_cluster_models",
        trainer={"kind": "ridge", "penalties": [2]},
        **shared_config,
    )
    scored = run_job(
        "evaluate_cluster_models",
        models={"stored": str(tmp_path / "models")},
        **shared_config,
    )
    assert rows(scored, "cluster_id") == rows(
        stored(spark, tmp_path / "models"), "cluster_id"
    )


def test_job_processes_streaming_source(run_job, source):
    assert (
        run_job("handle_once", forecast_log=source("forecast_log", stream=True)).count()
        > 0
    )

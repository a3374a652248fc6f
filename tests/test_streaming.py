"""Streaming results match batch results regardless of arrival order, micro-batch boundaries and restarts."""

from __future__ import annotations

from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import array, col

from siteseer.functions.quality import DEFAULT_THRESHOLDS
from siteseer.operators.placement import next_site, get_worker_sites
from siteseer.plans import get_sql_statement
from siteseer.schema import LATENCY
from siteseer.session import create_local_df, materialize
from siteseer.sources import exports, staging
from siteseer.sources.tables import read_table, stream_table
from siteseer.streaming import placement, runs, telemetry
from siteseer.streaming.landing import decide_landed_files
from tests.builders import make_edge_cloud_topology, export, site
from tests.support import (
    arrow_table,
    assert_same_rows,
    at,
    block_rows,
    rows,
    run_sql,
    stopping_before,
    stored,
    table,
)

# Maps each streaming query to its job, streaming input tables and static input tables.
STREAMS = {
    "stream_export_ingest": (telemetry.ingest_exports, ["export_files"], []),
    "stream_cluster_cpu": (telemetry.track_cluster_cpu, ["metric_samples"], []),
    "stream_cluster_latency": (telemetry.track_cluster_latency, ["telemetry"], []),
    "stream_latency_forecast": (telemetry.forecast_latency, ["telemetry"], []),
    "stream_placement_state": (placement.track_placement, ["telemetry"], ["sites"]),
    "stream_runs_once": (runs.handle_once, ["forecast_log"], []),
    "stream_await_results": (runs.await_results, ["tracker_runs", "forecast_log"], []),
    "stream_decision_audit": (runs.audit_decisions, ["tracker_runs"], []),
}


def write_input_batch(input_dir: Path, table_name: str, batch) -> None:
    table_dir = input_dir / f"{table_name}.parquet"
    table_dir.mkdir(exist_ok=True)
    pq.write_table(batch, table_dir / f"{len(list(table_dir.iterdir()))}.parquet")


@pytest.fixture
def stop_after_next_write(monkeypatch):
    """Return a callable that injects a failure after the next write, so that Spark replays the micro-batch."""
    pending_errors = []
    original_publish = staging.publish

    def publish_then_fail(*args):
        result = original_publish(*args)
        if pending_errors:
            raise OSError(pending_errors.pop())
        return result

    monkeypatch.setattr(staging, "publish", publish_then_fail)
    return lambda: pending_errors.append("a stop made up for the test")


@pytest.mark.parametrize("name", STREAMS)
def test_out_of_order_stream_matches_batch_result_after_crash(
    spark, odd_dir, tmp_path, stop_after_next_write, name
):
    job, streaming_tables, static_tables = STREAMS[name]

    def run_stream():
        inputs = [
            stream_table(spark, str(tmp_path), source, files_per_batch=1)
            for source in streaming_tables
        ]
        inputs += [read_table(spark, str(odd_dir), source) for source in static_tables]
        return job(*inputs, str(tmp_path / "out")).finish()

    for part in range(3):
        for seed, source in enumerate(streaming_tables):
            data = pq.read_table(odd_dir / f"{source}.parquet")
            write_input_batch(
                tmp_path,
                source,
                data.take(np.random.default_rng(seed).permutation(len(data))[part::3]),
            )
        if part == 0:
            run_stream()
    stop_after_next_write()
    with pytest.raises(StreamingQueryException, match="made up"):
        run_stream()
    expected = run_sql(get_sql_statement(name), odd_dir)
    assert_same_rows(run_stream().select(*expected.column_names).toArrow(), expected)


def test_placement_persists_state_and_retracts_decisions_on_late_data(spark, tmp_path):
    def process_batch(*chunks):
        write_input_batch(
            tmp_path,
            "telemetry",
            arrow_table("telemetry", [row for chunk in chunks for row in chunk]),
        )
        stream, (sites, _) = stream_table(
            spark, str(tmp_path), "telemetry"
        ), make_edge_cloud_topology(spark)
        decisions = placement.track_placement(stream, sites, str(tmp_path)).finish()
        return rows(decisions, "window_start", "cluster_id", "destination")

    assert process_batch(export("a", 1, latency=0.5)) == [(at(0), "a", "b")]
    updated = process_batch(
        export("a", 1, begin=300), export("b", 1, begin=300), export("b", 1, begin=600)
    )
    assert updated == [(at(0), "a", "b"), (at(300), "b", None), (at(600), "b", None)]
    assert process_batch(export("a", 9, begin=30)) == [
        (at(0), "a", None),
        (at(300), "a", None),
    ]
    assert rows(
        stored(spark, tmp_path / "decisions").filter("withdrawn"), "window_start"
    ) == [(at(600),)]


def test_placement_resumes_from_saved_position_without_scanning_old_windows(
    spark, tmp_path, monkeypatch, capsys
):
    def process_batch(records):
        write_input_batch(tmp_path, "telemetry", arrow_table("telemetry", records))
        stream, (sites, _) = stream_table(
            spark, str(tmp_path), "telemetry"
        ), make_edge_cloud_topology(spark)
        return placement.track_placement(stream, sites, str(tmp_path)).finish()

    def explain_and_materialize(df):
        df.explain("formatted")
        return materialize(df)

    with stopping_before("positions"):
        process_batch(export("a", 1, latency=0.5))
    monkeypatch.setattr(placement, "materialize", explain_and_materialize)
    decisions = process_batch(
        export("a", 1, begin=90_000) + export("b", 1, begin=90_000)
    )
    assert rows(decisions, "window_start", "cluster_id") == [
        (at(0), "a"),
        (at(90_000), "b"),
    ]
    scans = [
        node
        for node in capsys.readouterr().out.split("\n\n")
        if "ReadSchema" in node and "latency:" in node
    ]
    assert len(scans) == 2 and all(
        "GreaterThanOrEqual(window_start," in scan for scan in scans
    )


def test_chunked_migration_decisions_match_sequential_reference(spark, monkeypatch):
    rng, names = np.random.default_rng(0), "abcd"
    reported = [
        (window, name) for window in range(200) for name in names if rng.random() < 0.7
    ]
    high_latency = {key for key in reported if rng.random() < 0.25}
    current, expected = reported[0][1], []
    for window in range(200):
        if (window, current) in reported:
            expected.append((at(300 * window), current))
            current = names[
                (names.index(current) + ((window, current) in high_latency))
                % len(names)
            ]

    records = [
        ("cam", at(300 * key[0]), key[1], 0.5 if key in high_latency else 0.1, None)
        for key in reported
    ]
    schema = "app string, window_start timestamp, cluster_id string, latency double, site string"
    mean_latencies = create_local_df(spark, records, schema)
    ring = next_site(
        get_worker_sites(
            table(
                spark, "sites", [site(name, index) for index, name in enumerate(names)]
            )
        )
    )
    monkeypatch.setattr(placement, "STRETCH_WINDOWS", 7)
    with block_rows(spark, 20):
        decisions = placement.decide_migrations(
            mean_latencies, materialize(ring), DEFAULT_THRESHOLDS, 300
        )
    assert rows(decisions, "window_start", "cluster_id") == expected


def test_watermark_drops_late_rows(spark, tmp_path):
    for start in (0, 90_000, 90_030, 30):
        write_input_batch(
            tmp_path, "telemetry", arrow_table("telemetry", export("a", 1, begin=start))
        )
        stream = stream_table(spark, str(tmp_path), "telemetry")
        result = telemetry.track_cluster_latency(
            stream, str(tmp_path), lateness="1 hour"
        ).finish()
    assert rows(result, "window_start", "readings") == [(at(0), 1), (at(90_000), 2)]


def test_await_results_with_watermark_matches_batch_result(spark, odd_dir, tmp_path):
    inputs = [
        stream_table(spark, str(odd_dir), name)
        for name in ("tracker_runs", "forecast_log")
    ]
    result = (
        runs.await_results(*inputs, str(tmp_path), lateness="2 days")
        .finish()
        .drop("started_at")
    )
    assert_same_rows(
        result.toArrow(), run_sql(get_sql_statement("stream_await_results"), odd_dir)
    )


def test_ingests_files_with_processing_time_trigger(spark, tmp_path):
    app_dir = tmp_path / "landing" / "cam"
    app_dir.mkdir(parents=True)
    (app_dir / "good.csv").write_text(
        ";".join(exports.get_header_layouts()["full"]) + "\n60;a;p;;;;;;0.5;;;;;;;\n"
    )
    (app_dir / "other.csv").write_text("timestamp;cluster\n")
    job = telemetry.ingest_exports(
        exports.stream_folder(spark, str(app_dir.parent)),
        str(tmp_path),
        every_seconds=1,
    )
    try:
        job.query.processAllAvailable()
        assert job.query.isActive
    finally:
        job.query.stop()
    assert rows(job.read(), "app", "file_path", "latency") == [
        ("cam", "cam/good.csv", 0.5)
    ]
    assert rows(stored(spark, tmp_path / "rejected_files"), "file_path", "verdict") == [
        ("cam/other.csv", "keys_only")
    ]


def make_full_export(*timestamps: int) -> bytes:
    lines = [
        ";".join(exports.get_header_layouts()["full"]),
        *(f"{ts};a;p;;;;;;0.5;;;;;;;" for ts in timestamps),
    ]
    return "".join(f"{line}\n" for line in lines).encode()


def test_directory_ingestion_is_exactly_once_across_restart(spark, tmp_path):
    (app_dir := tmp_path / "landing" / "cam").mkdir(parents=True)

    def ingest_files(**files):
        for name, content in files.items():
            (app_dir / f"{name}.csv").write_bytes(content)
        return telemetry.ingest_exports(str(app_dir.parent), str(tmp_path)).finish()

    with stopping_before("files", write=2):
        ingest_files(_hidden=make_full_export(60), empty=b"")
    # Inject an invalid UTF-8 byte to simulate corruption.
    assert rows(ingest_files(torn=make_full_export(90) + b"\xff\n"), "file_path") == [
        ("cam/_hidden.csv",),
        ("cam/torn.csv",),
    ]
    assert rows(stored(spark, tmp_path / "rejected_files"), "file_path", "verdict") == [
        ("cam/empty.csv", "empty")
    ]
    assert (
        ingest_files().count() == 2 and stored(spark, tmp_path / "files").count() == 3
    )


def test_stream_rejects_invalid_utf8_only_in_file_header(spark, tmp_path):
    (app_dir := tmp_path / "landing" / "cam").mkdir(parents=True)
    # Inject invalid UTF-8 bytes to simulate corruption.
    (app_dir / "torn.csv").write_bytes(make_full_export(60) + b"\xff\n")
    (app_dir / "binary.csv").write_bytes(b"\xff" + make_full_export(90))
    readings = telemetry.ingest_exports(
        exports.stream_folder(spark, str(app_dir.parent)), str(tmp_path)
    ).finish()
    assert rows(readings, "file_path") == [("cam/torn.csv",)]
    rejected = rows(stored(spark, tmp_path / "rejected_files"), "file_path", "verdict")
    assert rejected == [("cam/binary.csv", "unreadable")]


def test_audit_records_custom_sensor_function_name(spark, odd_dir, tmp_path):
    def report_status(batch):
        return batch.select(
            "run_id",
            array("experiment").alias("nodes"),
            col("run_status").alias("message_value"),
        )

    history = stream_table(spark, str(odd_dir), "tracker_runs")
    audit = runs.audit_decisions(history, str(tmp_path), report_status).finish()
    expected = {("report_status", "FAILED"), ("report_status", "FINISHED")}
    assert set(rows(audit, "function_name", "message_value")) == expected


def test_records_outcome_for_every_landed_file_across_restart(spark, tmp_path):
    app_dir = tmp_path / "landing" / "cam"

    def process_files(**files):
        for name, content in files.items():
            (app_dir / f"{name}.csv").write_text(content)
        return decide_landed_files(
            str(app_dir.parent), *make_edge_cloud_topology(spark), str(tmp_path)
        ).finish()

    with pytest.raises(FileNotFoundError):
        process_files()
    app_dir.mkdir(parents=True)
    assert rows(process_files()) == []
    with stopping_before("files", write=2):
        process_files(_hidden=f"cluster;{LATENCY}\na;0.5\nb;0.25\n", empty="")
    assert rows(process_files(elsewhere="cluster\nz\n")) == [
        ("cam/_hidden.csv", "a", "cam", 0.5, "migrate", "b"),
        ("cam/_hidden.csv", "b", "cam", 0.25, "stay", None),
        ("cam/elsewhere.csv", None, "cam", None, "no decision", None),
        ("cam/empty.csv", None, "cam", None, "rejected", None),
    ]


@pytest.mark.parametrize("name", ["stream_runs_once", "stream_await_results"])
def test_micro_batch_reads_only_affected_hour_partitions(spark, tmp_path, name):
    job, streaming_tables, _ = STREAMS[name]

    def process_batch(*days):
        run_records = [
            {
                "run_id": str(day),
                "run_name": "operations",
                "start_time": day * 86_400_000,
            }
            for day in days
        ]
        forecast_records = [
            {"run_id": str(day), "step": 1, "logged_at": day * 86_400_000_000}
            for day in days
        ]
        write_input_batch(
            tmp_path, "tracker_runs", arrow_table("tracker_runs", run_records)
        )
        write_input_batch(
            tmp_path, "forecast_log", arrow_table("forecast_log", forecast_records)
        )
        return job(
            *(
                stream_table(spark, str(tmp_path), source)
                for source in streaming_tables
            ),
            str(tmp_path / "out"),
        ).finish()

    process_batch(1, 2)
    # Deliberately corrupt the first day's files so that any attempt to read them fails.
    backups = {
        file: file.read_bytes()
        for file in (tmp_path / "out").glob("*/hour=1970-01-02T*/**/*.parquet")
    }
    for file in backups:
        file.write_bytes(b"gone")
    process_batch(2, 3)
    for file, content in backups.items():
        file.write_bytes(content)
    assert backups and rows(process_batch(1), "run_id") == [("1",), ("2",), ("3",)]

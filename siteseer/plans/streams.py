"""Queries that read tables as streams, process all available input, and return the streaming job's output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteseer.session import new_scratch_path
from siteseer.sources.tables import read_table, stream_table
from siteseer.streaming import placement, runs, telemetry


def stream_export_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest export files as they arrive, keeping the latest latency reading per video stream and timestamp."""
    job = telemetry.ingest_exports(
        stream_table(spark, folder, "export_files"), new_scratch_path(spark, "ingest")
    )
    return job.finish().drop("modified_at")


def stream_cluster_cpu(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cluster's user CPU usage per minute from a stream of raw counters."""
    samples = stream_table(spark, folder, "metric_samples")
    return telemetry.track_cluster_cpu(samples, new_scratch_path(spark, "cpu")).finish()


def stream_cluster_latency(spark: SparkSession, folder: str) -> DataFrame:
    """Compute mean and maximum latency per application and cluster over five-minute windows."""
    telemetry_stream = stream_table(spark, folder, "telemetry")
    return telemetry.track_cluster_latency(
        telemetry_stream, new_scratch_path(spark, "latency")
    ).finish()


def stream_latency_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each application's latency every five minutes from the latest ten rows of its timeline."""
    telemetry_stream = stream_table(spark, folder, "telemetry")
    return telemetry.forecast_latency(
        telemetry_stream, new_scratch_path(spark, "forecast")
    ).finish()


def stream_placement_state(spark: SparkSession, folder: str) -> DataFrame:
    """Track each application's migrations around the site ring, ignoring readings from clusters it has left."""
    telemetry_stream = stream_table(spark, folder, "telemetry")
    sites = read_table(spark, folder, "sites")
    return placement.track_placement(
        telemetry_stream, sites, new_scratch_path(spark, "placement")
    ).finish()


def stream_runs_once(spark: SparkSession, folder: str) -> DataFrame:
    """Process each run's forecast steps exactly once, even when files are redelivered."""
    job = runs.handle_once(
        stream_table(spark, folder, "forecast_log"), new_scratch_path(spark, "once")
    )
    return job.finish().select(
        "run_id", "step", "app", "logged_at", "cluster_id", "predicted_latency"
    )


def stream_await_results(spark: SparkSession, folder: str) -> DataFrame:
    """Match each operations run to the forecasts that arrive within 60 seconds, or mark it as timed out."""
    tracker_runs, forecast_log = (
        stream_table(spark, folder, name) for name in ("tracker_runs", "forecast_log")
    )
    return (
        runs.await_results(tracker_runs, forecast_log, new_scratch_path(spark, "await"))
        .finish()
        .drop("started_at")
    )


def stream_decision_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Write one audit record per reactive run with the sensor's decision."""
    return runs.audit_decisions(
        stream_table(spark, folder, "tracker_runs"), new_scratch_path(spark, "audit")
    ).finish()

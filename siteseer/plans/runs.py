"""Queries over the experiment tracker's run history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from siteseer.functions.clock import SECONDS_PER_DAY
from siteseer.jobs import publishing
from siteseer.operators import placement, runs
from siteseer.session import new_scratch_path
from siteseer.sources.tables import read_table, read_tables


def run_search(spark: SparkSession, folder: str) -> DataFrame:
    """Return each experiment's 100 most recent finished, scheduled runs from the last 24 hours."""
    predicate = (col("run_status") == "FINISHED") & (
        col("run_tags")["trigger"] == "schedule"
    )
    matching_runs = runs.search_runs(
        read_table(spark, folder, "tracker_runs"),
        where=predicate,
        max_age_seconds=SECONDS_PER_DAY,
        limit=100,
    )
    return matching_runs.select(
        "experiment", "result_no", "run_id", "start_time", "end_time"
    )


def latest_run_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Match each export to the team's most recently ended run within the preceding five minutes."""
    return runs.match_latest_run(
        *read_tables(spark, folder, "telemetry", "tracker_runs")
    )


def run_cluster_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the indexed params and metrics of all runs into a table of latency per run and cluster."""
    cluster_metrics = runs.unpivot_cluster_metrics(
        read_table(spark, folder, "tracker_runs")
    )
    return cluster_metrics.select(
        "run_id",
        "slot",
        "experiment",
        "cluster_id",
        "latency",
        "avg_latency",
        "max_latency",
    )


def run_decisions_json(spark: SparkSession, folder: str) -> DataFrame:
    """Build one JSON object per reactive run that maps each running service to its outcome."""
    tracker_runs, sites, services = read_tables(
        spark, folder, "tracker_runs", "sites", "deployed_services"
    )
    reactive_runs = tracker_runs.filter(
        runs.has_param(runs.WORST_CLUSTER)
    ).withColumnRenamed("experiment", "app")
    cluster_metrics = runs.unpivot_cluster_metrics(reactive_runs).filter(
        col("latency").isNotNull()
    )
    running_services = placement.lookup_running_services(
        cluster_metrics, placement.get_worker_sites(sites), services
    )
    return placement.decisions_to_json(running_services, reactive_runs)


def reactive_run_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each export's cluster latencies into its matching run and return the entries of all runs."""
    telemetry, tracker_runs = read_tables(spark, folder, "telemetry", "tracker_runs")
    return publishing.publish_into_runs(
        telemetry, tracker_runs, new_scratch_path(spark, "published")
    )


def proactive_qos_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each run's mean and maximum forecast per cluster and return the entries of all runs."""
    forecast_log, tracker_runs = read_tables(
        spark, folder, "forecast_log", "tracker_runs"
    )
    return publishing.publish_forecast_latency(
        forecast_log, tracker_runs, new_scratch_path(spark, "published")
    )


def node_score_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the best node and the spread of node scores to each prediction run."""
    return publishing.publish_node_scores(
        read_table(spark, folder, "tracker_runs"), new_scratch_path(spark, "published")
    )

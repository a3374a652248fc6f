"""Queries that recommend where applications should run."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from siteseer.functions.clock import (
    SECONDS_PER_DAY,
    EPOCH,
    floor_time,
    collect_timestamp,
)
from siteseer.functions.quality import sla_status
from siteseer.jobs import cluster_models, latency_selection, planning
from siteseer.operators import placement
from siteseer.schema import EXPORT_KEY
from siteseer.session import materialize, new_scratch_path
from siteseer.sources.registry import resolve_models
from siteseer.sources.tables import read_table, read_tables


def _read_with_site_tables(
    spark: SparkSession, folder: str, table_name: str
) -> list[DataFrame]:
    return read_tables(spark, folder, table_name, "sites", "deployed_services")


def reactive_migration_plan(spark: SparkSession, folder: str) -> DataFrame:
    """For each export, decide which running services to migrate and where, based on observed latency."""
    return planning.plan_from_exports(
        *_read_with_site_tables(spark, folder, "telemetry"),
        new_scratch_path(spark, "reactive"),
    )


def proactive_migration_plan(spark: SparkSession, folder: str) -> DataFrame:
    """For each export, decide whether and where to migrate its service, based on the smoothed latency forecast.

    The forecast is constant, so ``max`` gives the mean without the floating-point error of summation.
    """
    output_path = new_scratch_path(spark, "proactive")
    return planning.plan_from_forecasts(
        *_read_with_site_tables(spark, folder, "telemetry"),
        output_path,
        aggregate="max",
    )


def selected_model_migration_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan migrations for the last day's exports using the latency model that validated best on earlier days."""
    (telemetry, sites, services), output_path = _read_with_site_tables(
        spark, folder, "telemetry"
    ), new_scratch_path(spark, "deployed")
    registry_path = f"{output_path}/registry"
    last_day = (
        collect_timestamp(telemetry, floor_time(F.max("run_at"), SECONDS_PER_DAY))
        or EPOCH
    )
    latency_selection.select_latency_model(
        telemetry.filter(col("run_at") < last_day), registry_path
    )
    decisions = planning.plan_with_selected_model(
        telemetry, sites, services, registry_path, output_path, since=last_day
    )
    return decisions.drop("version_no")


def reactive_cycle_from_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Compute migration decisions for each five-minute cycle from the latency observed in raw samples."""
    output_path = new_scratch_path(spark, "reactive-cycles")
    return planning.run_reactive_cycles(
        *_read_with_site_tables(spark, folder, "metric_samples"),
        output_path,
        final=True,
    )


def proactive_cycle_from_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Compute decisions for each five-minute cycle from a random forest forecast over the past day of raw samples.

    Cycles with no training data yet fall back to the latest value. The ``model`` column records which was used.
    """
    output_path = new_scratch_path(spark, "proactive-cycles")
    return planning.run_proactive_cycles(
        *_read_with_site_tables(spark, folder, "metric_samples"),
        output_path,
        final=True,
    )


def pending_run_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """Compute decisions for each experiment's latest run, if it is complete and has not been analysed yet."""
    return planning.decide_pending_runs(
        *_read_with_site_tables(spark, folder, "tracker_runs"),
        new_scratch_path(spark, "pending"),
    )


def node_placement_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Every five minutes, recommend the host of the node with the best latest score, if it beats the SLA threshold."""
    runs, hosts = read_tables(spark, folder, "tracker_runs", "node_hosts")
    return planning.recommend_hosts(
        runs, hosts, new_scratch_path(spark, "hosts"), final=True
    )


def predicted_cluster_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Every five minutes, recommend the cluster whose production model predicts the best QoS."""
    qos_history, models = read_tables(spark, folder, "qos_history", "cluster_models")
    return placement.best_cluster(
        cluster_models.predicted_quality(
            qos_history, resolve_models(models, "cluster_id")
        )
    )


def worst_cluster_sla(spark: SparkSession, folder: str) -> DataFrame:
    """Check each export's worst cluster against a single SLA latency threshold to decide whether to migrate."""
    telemetry = read_table(spark, folder, "telemetry")
    mean_latencies = materialize(
        placement.aggregate_qos_by_cluster(telemetry, EXPORT_KEY).withColumnRenamed(
            "avg_latency", "latency"
        )
    )
    worst_clusters = placement.find_worst_cluster(
        placement.number_clusters(mean_latencies, EXPORT_KEY),
        telemetry.select(*EXPORT_KEY).distinct(),
    )
    return worst_clusters.withColumn(
        "outcome", sla_status("max_latency", has_values=col("max_index") >= 0)
    )

"""Service placement: use per-cluster latency to decide whether to migrate a service, and to which site."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lead,
    left,
    length,
    lit,
    map_from_entries,
    min_by,
    sort_array,
    stddev_pop,
    struct,
    to_json,
    when,
)

from siteseer.functions.clock import ceil_time
from siteseer.functions.numbers import is_finite
from siteseer.functions.quality import DEFAULT_THRESHOLDS, Thresholds, should_migrate
from siteseer.operators.cleaning import fill_qos_defaults
from siteseer.operators.series import ROW_NO, SERIES_ROWS, SeriesSpec
from siteseer.schema import CYCLE_SECONDS, EXPORT_KEY, LATENCY

WORKER_PREFIX = "Worker cluster"
NAME_SEPARATOR = " - "


def aggregate_qos_by_cluster(
    df: DataFrame, by: Sequence[Column | str], latency: str = LATENCY
) -> DataFrame:
    """Compute the count, mean and maximum of finite latencies per ``by`` and cluster. Supports streaming DataFrames."""
    readings = fill_qos_defaults(df, latency).filter(is_finite(latency))
    return readings.groupBy(*by, "cluster_id").agg(
        count("*").alias("readings"),
        avg(latency).alias("avg_latency"),
        F.max(latency).alias("max_latency"),
    )


def number_clusters(latencies: DataFrame, by: Sequence[str]) -> DataFrame:
    """Add ``cluster_no``, each cluster's zero-based index within ``by``, under which its values are published."""
    numbered = SeriesSpec.of(latencies, by, ["cluster_id"]).number(latencies)
    return numbered.withColumn("cluster_no", col(ROW_NO).cast("int")).drop(
        ROW_NO, SERIES_ROWS
    )


def find_worst_cluster(numbered_clusters: DataFrame, groups: DataFrame) -> DataFrame:
    """Find the cluster with the highest positive latency for each row of ``groups``. Ties go to the lowest index.

    If there is no such cluster, ``max_latency``, ``max_cluster`` and ``max_index`` default to 0, ``"None"`` and -1.
    """
    by = groups.columns
    sort_key = struct("latency", (-col("cluster_no")).alias("precedence"), "cluster_id")
    worst = (
        numbered_clusters.filter(col("latency") > 0)
        .groupBy(*by)
        .agg(F.max(sort_key).alias("_worst"))
    )
    return groups.join(worst, by, "left").select(
        *by,
        coalesce("_worst.latency", lit(0.0)).alias("max_latency"),
        coalesce("_worst.cluster_id", lit("None")).alias("max_cluster"),
        coalesce(-col("_worst.precedence"), lit(-1)).alias("max_index"),
    )


def get_worker_sites(sites: DataFrame) -> DataFrame:
    """Return the sites that can host services, keyed by ``cluster_id``."""
    workers = sites.filter(col("description").startswith(WORKER_PREFIX))
    return workers.select(
        col("site_id").alias("cluster_id"),
        "list_position",
        "display_name",
        "cluster_type",
    )


def next_site(workers: DataFrame) -> DataFrame:
    """Add ``ring_no``, ``ring_size`` and ``next_site`` in list order, wrapping around from the last site to the first."""
    order_cols = ["list_position", "cluster_id"]
    first_site = workers.agg(min_by("cluster_id", struct(*order_cols))).scalar()
    with_next = SeriesSpec.of(workers, [], order_cols).over(
        workers, lambda window: {"next_site": lead("cluster_id").over(window)}, after=1
    )
    ring = with_next.withColumn("next_site", coalesce("next_site", first_site))
    return ring.withColumnsRenamed({ROW_NO: "ring_no", SERIES_ROWS: "ring_size"})


def lookup_running_services(
    latencies: DataFrame, workers: DataFrame, services: DataFrame
) -> DataFrame:
    """Inner join latencies to the workers that host a service named ``<app> - <display name>``.

    The app is parsed from the service name, so the large side needs only one join, on app and cluster.
    """
    suffix = concat(lit(NAME_SEPARATOR), "display_name")
    running_services = (
        services.select(col("site_id").alias("cluster_id"), "service_name")
        .distinct()
        .join(workers, "cluster_id")
        .filter(col("service_name").endswith(suffix))
        .withColumn(
            "app", left("service_name", length("service_name") - length(suffix))
        )
        .drop("list_position", "display_name")
    )
    return latencies.join(running_services, ["app", "cluster_id"])


def apply_migration_rule(
    latencies: DataFrame, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Derive ``migrate`` and ``destination`` from ``latency``, ``cluster_type`` and ``next_site``."""
    migrate = should_migrate("latency", "cluster_type", thresholds)
    decisions = latencies.withColumns(
        {"migrate": migrate, "destination": when(migrate, col("next_site"))}
    )
    return decisions.drop("next_site", "ring_no", "ring_size")


def decide_migrations(
    latencies: DataFrame,
    sites: DataFrame,
    services: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Apply the migration rule to each ``(app, cluster_id, latency)`` row that matches a running service."""
    return apply_migration_rule(
        lookup_running_services(
            latencies, next_site(get_worker_sites(sites)), services
        ),
        thresholds,
    )


def recommend_migrations(
    telemetry: DataFrame,
    sites: DataFrame,
    services: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return a migration decision per export and running service, based on the mean observed latency."""
    latencies = aggregate_qos_by_cluster(telemetry, EXPORT_KEY).withColumnRenamed(
        "avg_latency", "latency"
    )
    decisions = decide_migrations(latencies, sites, services, thresholds)
    return decisions.select(
        *EXPORT_KEY,
        "cluster_id",
        "service_name",
        "cluster_type",
        "latency",
        "migrate",
        "destination",
    )


def decisions_to_json(
    running_services: DataFrame,
    runs: DataFrame,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Build a JSON object per run that maps its running services, sorted by name, to ``migrate`` or ``stay``.

    A run has no more services than params, so the size of the object is bounded by that of the source row.
    """
    outcome = when(
        bool_or(should_migrate("latency", thresholds=thresholds)), "migrate"
    ).otherwise("stay")
    outcomes = running_services.groupBy("run_id", "service_name").agg(
        outcome.alias("outcome")
    )
    sorted_outcomes = sort_array(collect_list(struct("service_name", "outcome")))
    outcomes_by_run = outcomes.groupBy("run_id").agg(sorted_outcomes.alias("_all"))
    return runs.join(outcomes_by_run, "run_id", "left").select(
        "run_id",
        coalesce(array_size("_all"), lit(0)).alias("services"),
        coalesce(to_json(map_from_entries("_all")), lit("{}")).alias("decisions"),
    )


def best_cluster(
    predictions: DataFrame, interval_seconds: int = CYCLE_SECONDS
) -> DataFrame:
    """Return the cluster with the highest mean predicted quality in each check interval.

    Also returns the standard deviation across clusters. Ties go to the lowest ``cluster_id``.
    """
    grouped = predictions.groupBy(
        ceil_time("ts", interval_seconds).alias("check_at"), "cluster_id"
    )
    return (
        grouped.agg(avg("prediction").alias("quality"))
        .groupBy("check_at")
        .agg(
            count("*").alias("clusters"),
            min_by("cluster_id", struct(-col("quality"), "cluster_id")).alias(
                "best_cluster"
            ),
            F.max("quality").alias("best_quality"),
            stddev_pop("quality").alias("std_population"),
        )
    )

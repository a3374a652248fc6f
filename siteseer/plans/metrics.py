"""Queries over raw metric samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    map_entries,
    sort_array,
    when,
    xxhash64,
)

from siteseer.functions.clock import SECONDS_PER_DAY, utc_date
from siteseer.jobs import ingest
from siteseer.operators import collection, metrics
from siteseer.session import new_scratch_path
from siteseer.sources.tables import read_table

# 2**14 HyperLogLog registers give a standard error of 0.8%, and small sets are counted exactly.
_SKETCH_BITS = 14


def telemetry_collect(spark: SparkSession, folder: str) -> DataFrame:
    """Build a sparse, wide telemetry table at 30-second intervals from all samples and write it as a snapshot."""
    return ingest.collect_snapshot(
        read_table(spark, folder, "metric_samples"),
        new_scratch_path(spark, "snapshots"),
    )


def metric_select_recent(spark: SparkSession, folder: str) -> DataFrame:
    """Select the status samples of running video streams from the last 24 hours."""
    samples = read_table(spark, folder, "metric_samples")
    recent_samples = metrics.select_recent(
        samples, SECONDS_PER_DAY, "pipelines_status_.*", collection.RUNNING
    )
    label_cols = [metrics.label(name).alias(name) for name in ("app", "pipeline_id")]
    return recent_samples.select(
        "ts", "metric", "cluster_id", *label_cols, "sample_value"
    )


def metric_step_align(spark: SparkSession, folder: str) -> DataFrame:
    """Resample every series to a common 30-second grid, forward-filling samples less than five minutes old."""
    samples = read_table(spark, folder, "metric_samples")
    return metrics.align_to_step(
        metrics.select_finite_samples(
            samples, "metric", "cluster_id", metrics.series_labels()
        )
    )


def counter_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each counter's per-second rate over a trailing one-minute window, adjusting for counter resets."""
    counters = read_table(spark, folder, "metric_samples").filter(
        col("metric").endswith("_total")
    )
    return metrics.counter_rate(
        metrics.to_series_points(
            counters, "metric", "cluster_id", metrics.series_labels()
        )
    )


def node_memory_used(spark: SparkSession, folder: str) -> DataFrame:
    """Compute total and used memory per node for each complete scrape."""
    return collection.compute_node_memory(read_table(spark, folder, "metric_samples"))


def series_cardinality_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct series and cluster counts per metric and day, for sizing the collection job."""
    series_hash = xxhash64(
        col("cluster_id").isNull(), "cluster_id", sort_array(map_entries("label_set"))
    )
    cluster_hash = when(col("cluster_id").isNotNull(), xxhash64("cluster_id"))
    return (
        read_table(spark, folder, "metric_samples")
        .groupBy("metric", utc_date("ts").alias("utc_day"))
        .agg(
            count("*").alias("samples"),
            hll_sketch_estimate(hll_sketch_agg(series_hash, _SKETCH_BITS)).alias(
                "series_count"
            ),
            hll_sketch_estimate(hll_sketch_agg(cluster_hash, _SKETCH_BITS)).alias(
                "cluster_count"
            ),
        )
    )

"""Queries that clean, score and summarise wide telemetry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, percentile_approx

from siteseer.functions.clock import utc_date
from siteseer.functions.numbers import is_finite
from siteseer.jobs import archive, datasets
from siteseer.operators import cleaning, preparation, scoring, timeline
from siteseer.operators.sampling import split_chronological
from siteseer.operators.series import SeriesSpec
from siteseer.schema import LATENCY, USAGE
from siteseer.session import materialize, new_scratch_path
from siteseer.sources.tables import read_table

# The relative rank error of percentile_approx is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000


def telemetry_score_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Clean all exports, compute the frame rate and QoS score per cluster and timestamp, and return the archive."""
    return archive.score_and_archive(
        read_table(spark, folder, "telemetry"), new_scratch_path(spark, "scored")
    )


def inference_table_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build forecaster input: gap-filled means per export, cluster and timestamp for clusters passing quality checks."""
    return datasets.build_inference_table(
        read_table(spark, folder, "telemetry"), new_scratch_path(spark, "inference")
    )


def training_sessions_build(spark: SparkSession, folder: str) -> DataFrame:
    """Impute usage on video stream rows and shift each application's exports to start at 09:00 on consecutive days."""
    telemetry = read_table(spark, folder, "telemetry")
    rebased = timeline.rebase_sessions(
        preparation.fill_stream_rows(telemetry), telemetry
    )
    latency = col(LATENCY).alias("latency")
    return rebased.select(
        "row_id",
        "app",
        "session_no",
        "session_ts",
        "cluster_id",
        "pipeline_id",
        latency,
        *USAGE,
    )


def training_splits_build(spark: SparkSession, folder: str) -> DataFrame:
    """Concatenate each application's cluster series in time and split each into training, validation and test sets."""
    mean_latencies = materialize(
        timeline.compute_mean_latency(
            timeline.select_stream_latencies(read_table(spark, folder, "telemetry"))
        )
    )
    cluster_spec = SeriesSpec.of(mean_latencies, ["app", "cluster_id"], ["ts"])
    splits = split_chronological(timeline.stagger_series(mean_latencies), cluster_spec)
    return splits.select(
        "app", "cluster_id", "ts", "shifted_ts", "latency", "split_name"
    )


def idle_usage_zero(spark: SparkSession, folder: str) -> DataFrame:
    """Return the usage rows, setting the video server's usage to zero wherever no stream was running."""
    usage_df = cleaning.zero_idle_usage(
        cleaning.conform_to_schema(read_table(spark, folder, "telemetry"))
    )
    return usage_df.select("row_id", "ts", "cluster_id", "idle", *USAGE)


def cluster_gate_report(spark: SparkSession, folder: str) -> DataFrame:
    """Each export's clusters with their missing values, and whether they are long enough to forecast from."""
    return preparation.build_quality_report(read_table(spark, folder, "telemetry"))


def app_timeline_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge exports and clusters into one latency timeline per application, including its current cluster."""
    return timeline.build_revised_timelines(read_table(spark, folder, "telemetry"))


def migration_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each application's cluster history, with migration times and the latency before and after each."""
    return timeline.sessionize_by_cluster(
        *timeline.build_app_timelines(read_table(spark, folder, "telemetry"))
    )


def video_stream_qos(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the frame rate and QoS score for each video stream."""
    return scoring.score_streams(read_table(spark, folder, "telemetry"))


def latency_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate median and tail latency per cluster and day, for setting the migration thresholds."""
    probabilities = {"p50": 0.5, "p95": 0.95, "p99": 0.99}
    quantiles = percentile_approx(
        LATENCY, list(probabilities.values()), _QUANTILE_ACCURACY
    )
    return (
        cleaning.fill_qos_defaults(read_table(spark, folder, "telemetry"))
        .filter(is_finite(LATENCY))
        .groupBy("cluster_id", utc_date("ts").alias("utc_day"))
        .agg(
            count("*").alias("readings"),
            F.max(LATENCY).alias("max_latency"),
            *[quantiles[index].alias(name) for index, name in enumerate(probabilities)],
        )
    )

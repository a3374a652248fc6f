"""Prepare forecaster input from exports: aggregate to one row per cluster and timestamp and apply data quality checks."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, bool_or, col, count, count_if, lit, when

from siteseer.functions.clock import seconds_between
from siteseer.functions.numbers import all_of, any_of
from siteseer.operators import cleaning
from siteseer.operators.cleaning import CLUSTER_TIME_KEYS, is_stream_row
from siteseer.operators.gaps import fill_gaps
from siteseer.operators.sampling import get_latest_window
from siteseer.operators.series import SeriesSpec
from siteseer.operators.timeline import merge_timeline
from siteseer.schema import DEFAULT_SPEC, EXPORT_KEY, USAGE, TelemetrySpec

EXPORT_CLUSTER_KEYS = (*EXPORT_KEY, "cluster_id")

# Maps each usage column to its missing-value count column in the quality report.
_MISSING_COUNT_COLUMNS = dict(
    zip(
        USAGE,
        (
            "missing_node_cpu",
            "missing_node_mem",
            "missing_server_cpu",
            "missing_server_mem",
        ),
    )
)


@dataclass(frozen=True)
class QualityThresholds:
    """Minimum history required to forecast a cluster. Defaults to ten 30-second steps."""

    min_times: int = 10
    min_span_seconds: float = 270.0

    def reason(
        self, has_nulls: Column, timestamp_count: Column, span_seconds: Column
    ) -> Column:
        """Return the reason a cluster is excluded, or null if it passes all checks."""
        return (
            when(has_nulls, "missing values")
            .when(timestamp_count < self.min_times, "too few times")
            .when(span_seconds < self.min_span_seconds, "span too short")
        )


DEFAULT_QUALITY_THRESHOLDS = QualityThresholds()


def _select_cluster_rows(telemetry: DataFrame, spec: TelemetrySpec) -> DataFrame:
    return cleaning.conform_to_schema(telemetry, spec).filter(
        col("cluster_id").isNotNull()
    )


def _status_means(spec: TelemetrySpec) -> list[Column]:
    """Build the aggregates over stream rows. Counters and start times are excluded, as they only grow with stream age."""
    is_stream = is_stream_row()
    means = [
        avg(when(is_stream, col(name))).alias(alias)
        for name, alias in spec.averaged.items()
    ]
    latency = avg(when(is_stream, col(spec.latency))).alias("latency")
    return [*means, count_if(is_stream).alias("number_pipelines"), latency]


def _attach_and_fill_usage(
    df: DataFrame, cluster_series: SeriesSpec, spec: TelemetrySpec
) -> DataFrame:
    projected = df.select(
        "row_id",
        *CLUSTER_TIME_KEYS,
        "pipeline_id",
        *spec.averaged,
        spec.latency,
        *spec.usage,
    )
    return fill_gaps(
        cleaning.attach_usage(projected, cluster_series, spec),
        cluster_series,
        spec.usage,
    )


def fill_stream_rows(
    telemetry: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC
) -> DataFrame:
    """Attach usage to every stream row and fill missing usage values within each export and cluster."""
    cluster_rows = _select_cluster_rows(telemetry, spec)
    return _attach_and_fill_usage(
        cluster_rows, SeriesSpec.of(cluster_rows, EXPORT_CLUSTER_KEYS, ["row_id"]), spec
    )


def aggregate_by_cluster(
    stream_rows: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC
) -> DataFrame:
    """Average and count the streams per export, cluster and timestamp. The target, ``latency``, is the last column."""
    usage_aggs = [avg(name).alias(name) for name in spec.usage]
    means = stream_rows.groupBy(*CLUSTER_TIME_KEYS).agg(
        *_status_means(spec), *usage_aggs
    )
    return means.select(
        *CLUSTER_TIME_KEYS,
        *spec.averaged.values(),
        *spec.usage,
        "number_pipelines",
        "latency",
    )


def apply_quality_checks(
    means: DataFrame,
    series: SeriesSpec,
    spec: TelemetrySpec = DEFAULT_SPEC,
    thresholds: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS,
) -> DataFrame:
    """Add the ``reason`` a row's cluster is excluded from its export, or null if it passes all checks.

    A cluster has missing values if a status mean is null at any timestamp, or a usage column is entirely null.
    """
    status_cols = [*spec.averaged.values(), "latency"]
    cluster_aggs = {
        "_times": count("*"),
        "_first": F.min("ts"),
        "_last": F.max("ts"),
        "_status_gaps": count_if(any_of(col(name).isNull() for name in status_cols)),
        **{f"_known_{name}": count(name) for name in spec.usage},
    }
    has_nulls = (col("_status_gaps") > 0) | any_of(
        col(f"_known_{name}") == 0 for name in spec.usage
    )
    return (
        series.with_totals(
            means,
            cluster_aggs,
            by=[name for name in EXPORT_CLUSTER_KEYS if name not in series.keys],
        )
        .withColumn(
            "reason",
            thresholds.reason(
                has_nulls, col("_times"), seconds_between("_first", "_last")
            ),
        )
        .drop(*cluster_aggs)
    )


def prepare_inference_table(
    telemetry: DataFrame,
    spec: TelemetrySpec = DEFAULT_SPEC,
    thresholds: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS,
) -> DataFrame:
    """Return one row of means per export, cluster and timestamp, with the ``reason`` from :func:`apply_quality_checks`.

    Gaps are filled before averaging, so every stream row counts as one position in the interpolation.
    """
    cluster_rows = _select_cluster_rows(telemetry, spec)
    cluster_series = SeriesSpec.of(cluster_rows, EXPORT_CLUSTER_KEYS, ["row_id"])
    return apply_quality_checks(
        aggregate_by_cluster(
            _attach_and_fill_usage(cluster_rows, cluster_series, spec), spec
        ),
        cluster_series,
        spec,
        thresholds,
    )


def build_forecast_inputs(
    telemetry: DataFrame,
    seq_len: int = 10,
    spec: TelemetrySpec = DEFAULT_SPEC,
    thresholds: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS,
) -> DataFrame:
    """Return the latest ``seq_len`` latencies per export, along with the last timestamp and cluster.

    Latencies come from the merged timeline of the clusters that pass the quality checks. Gap filling is skipped because
    it affects neither the latencies nor which clusters pass.
    """
    cluster_rows = _select_cluster_rows(telemetry, spec)
    export_series = SeriesSpec.of(cluster_rows, EXPORT_KEY, ["ts"])
    usage_aggs = [
        expr.alias(name) for name, expr in cleaning.first_usage_aggregates(spec).items()
    ]
    means = (
        export_series.colocate(cluster_rows)
        .groupBy(*CLUSTER_TIME_KEYS)
        .agg(*_status_means(spec), *usage_aggs)
    )
    checked = apply_quality_checks(
        means.filter(col("number_pipelines") > 0), export_series, spec, thresholds
    )
    timeline = merge_timeline(
        checked.filter(col("reason").isNull()).select(*CLUSTER_TIME_KEYS, "latency"),
        EXPORT_KEY,
    )
    return get_latest_window(
        timeline,
        EXPORT_KEY,
        ["ts"],
        col("latency"),
        seq_len,
        newest=["ts", "cluster_id"],
    )


def build_quality_report(
    telemetry: DataFrame,
    spec: TelemetrySpec = DEFAULT_SPEC,
    thresholds: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS,
) -> DataFrame:
    """Report how long streams ran and how many timestamps lack each value, per export and cluster, before gap filling."""
    presence_checks = {
        "missing_latency": is_stream_row() & col(spec.latency).isNotNull()
    }
    presence_checks |= {
        _MISSING_COUNT_COLUMNS.get(name, f"missing_{name}"): col(name).isNotNull()
        for name in spec.usage
    }
    active_times = (
        _select_cluster_rows(telemetry, spec)
        .groupBy(*CLUSTER_TIME_KEYS)
        .agg(
            bool_or(is_stream_row()).alias("_active"),
            *[
                (~bool_or(is_present)).alias(missing_col)
                for missing_col, is_present in presence_checks.items()
            ],
        )
        .filter("_active")
    )
    report = active_times.groupBy(*EXPORT_CLUSTER_KEYS).agg(
        count("*").alias("times"),
        seconds_between(F.min("ts"), F.max("ts")).alias("span_seconds"),
        *[count_if(missing_col).alias(missing_col) for missing_col in presence_checks],
    )
    return report.withColumns(
        {
            "null_free": all_of(
                col(missing_col) == 0 for missing_col in presence_checks
            ),
            "long_enough": thresholds.reason(
                lit(False), col("times"), col("span_seconds")
            ).isNull(),
        }
    )

"""Frame rate and QoS score computation, per cluster and per video stream."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count_if, lag, when

from siteseer.functions.numbers import clip_outliers
from siteseer.functions.quality import frame_rate, qos_score
from siteseer.operators import cleaning
from siteseer.operators.gaps import interpolate_linear
from siteseer.operators.series import ROW_NO, SeriesSpec, dedup_ordered
from siteseer.schema import DEFAULT_SPEC, EXPORT_KEY, TelemetrySpec

STREAM_KEYS = ("app", "cluster_id", "pipeline_id")


def _with_counter_deltas(
    df: DataFrame, series: SeriesSpec, spec: TelemetrySpec
) -> DataFrame:
    """Add the change in the frame and elapsed-time counters since the previous row of the series."""

    def build_deltas(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "_frames": col(spec.frames) - lag(spec.frames).over(window_spec),
            "_seconds": col(spec.elapsed) - lag(spec.elapsed).over(window_spec),
        }

    return series.over(df, build_deltas, before=1)


def prepare_scored_table(
    telemetry: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC, zero_idle: bool = False
) -> DataFrame:
    """Return one cleaned row per cluster and timestamp, with ``latency``, ``fps`` and ``qos``.

    Each export is cleaned independently, and overlapping exports are deduplicated by keeping the row loaded first.
    The frame rate is then computed over each cluster's rows in load order, regardless of stream; where the stream
    changes, it is out of range and the row scores 0. Use :func:`score_streams` to score each stream separately.
    """
    conformed_df = cleaning.conform_to_schema(telemetry, spec).filter(
        col("cluster_id").isNotNull()
    )
    cluster_series = SeriesSpec.of(conformed_df, ["cluster_id"], ["row_id"])
    export_series = cluster_series.refine(conformed_df, EXPORT_KEY)

    merged_df = cleaning.merge_status_and_usage(
        export_series.colocate(conformed_df), spec
    )
    if zero_idle:
        merged_df = merged_df.withColumns(
            cleaning.zero_server_usage(~cleaning.is_stream_row(), spec)
        )
    complete_df = cleaning.drop_null_rows(
        cleaning.fill_idle_rows(merged_df, spec), spec.status
    )
    required_cols = [
        "cluster_id",
        "ts",
        "row_id",
        "pipeline_id",
        spec.frames,
        spec.elapsed,
        spec.latency,
        *spec.usage,
    ]
    interpolated_df = interpolate_linear(
        complete_df.select(*EXPORT_KEY, *required_cols), export_series, spec.usage
    )
    valid_df = cleaning.drop_null_rows(interpolated_df, spec.usage).select(
        *required_cols
    )
    deduped_df = dedup_ordered(
        cluster_series.colocate(valid_df), ["cluster_id", "ts"], ["row_id"]
    )
    return (
        _with_counter_deltas(deduped_df, cluster_series, spec)
        .withColumns(
            {
                "latency": clip_outliers(spec.latency),
                "fps": frame_rate(col("_frames"), col("_seconds")),
            }
        )
        .select("ts", "cluster_id", "pipeline_id", *spec.usage, "latency", "fps")
        .withColumn("qos", qos_score("fps", "latency"))
    )


def score_streams(
    telemetry: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC
) -> DataFrame:
    """Compute the mean frame rate and QoS score of each video stream over the intervals between its readings.

    An interval in which the elapsed time did not increase is ``stalled`` and counts as 0 frames per second.
    """
    required_cols = [
        *STREAM_KEYS,
        "ts",
        "row_id",
        spec.frames,
        spec.elapsed,
        spec.latency,
    ]
    valid_df = cleaning.drop_null_rows(
        cleaning.conform_to_schema(telemetry, spec).select(*required_cols),
        required_cols,
    )
    stream_series = SeriesSpec.of(valid_df, STREAM_KEYS, ["ts"])
    deduped_df = dedup_ordered(
        stream_series.colocate(valid_df), [*STREAM_KEYS, "ts"], ["row_id"]
    )

    has_previous_row = col(ROW_NO) > 0
    fps = when(col("_seconds") > 0, col("_frames") / col("_seconds")).otherwise(0.0)
    return (
        _with_counter_deltas(deduped_df, stream_series, spec)
        .withColumn("fps", fps)
        .groupBy(*STREAM_KEYS)
        .agg(
            F.min("ts").alias("first_ts"),
            F.max("ts").alias("last_ts"),
            count_if(has_previous_row).alias("intervals"),
            count_if(col("_seconds") <= 0).alias("stalled"),
            avg(when(has_previous_row, col("fps"))).alias("mean_fps"),
            avg(when(has_previous_row, qos_score("fps", spec.latency))).alias(
                "mean_qos"
            ),
        )
    )

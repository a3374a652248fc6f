"""Build per-application latency timelines across clusters and exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    max_by,
    timestamp_micros,
    unix_micros,
    when,
)

from siteseer.functions.clock import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    epoch_day,
    floor_div,
)
from siteseer.functions.numbers import is_finite
from siteseer.operators.series import (
    ROW_NO,
    RunningAggregate,
    SeriesSpec,
    dedup_ordered,
)
from siteseer.schema import EXPORT_KEY, LATENCY

# Start time of rebased sessions, in seconds after midnight.
SESSION_START_SECONDS = 9 * SECONDS_PER_HOUR


def select_stream_latencies(telemetry: DataFrame) -> DataFrame:
    """Select finite latency readings with non-null pipeline and cluster IDs."""
    is_valid = (
        col("pipeline_id").isNotNull()
        & col("cluster_id").isNotNull()
        & is_finite(LATENCY)
    )
    return telemetry.filter(is_valid).select(
        "app", "run_at", "cluster_id", "ts", col(LATENCY).alias("latency")
    )


def compute_mean_latency(readings: DataFrame, *extra_keys: str) -> DataFrame:
    """Compute mean latency grouped by application, cluster, timestamp and any ``extra_keys``."""
    return readings.groupBy("app", "cluster_id", "ts", *extra_keys).agg(
        avg("latency").alias("latency")
    )


def merge_timeline(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = ("cluster_id",)
) -> DataFrame:
    """Deduplicate on ``keys`` and timestamp.

    When clusters overlap during a migration, the row with the highest ``order_by`` values is kept.
    """
    return dedup_ordered(df, [*keys, "ts"], order_by, keep="last")


def build_app_timelines(telemetry: DataFrame) -> tuple[DataFrame, SeriesSpec]:
    """Return each application's mean latency timeline across all exports, along with its ``SeriesSpec``."""
    readings = select_stream_latencies(telemetry)
    app_spec = SeriesSpec.of(readings, ["app"], ["ts"])
    return (
        merge_timeline(compute_mean_latency(app_spec.colocate(readings)), ["app"]),
        app_spec,
    )


def latest_label(label_col: str, order_col: str = "ts") -> Column:
    """Return an aggregate expression for the last non-null value of ``label_col``, ordered by ``order_col``."""
    return max_by(label_col, when(col(label_col).isNotNull(), col(order_col)))


def build_revised_timelines(telemetry: DataFrame) -> DataFrame:
    """Build timelines with row numbers and each application's current cluster. Newer exports supersede older ones."""
    readings = select_stream_latencies(telemetry)
    app_spec = SeriesSpec.of(readings, ["app"], ["ts"])
    timeline = merge_timeline(
        compute_mean_latency(app_spec.colocate(readings), "run_at"),
        ["app"],
        ["cluster_id", "run_at"],
    )
    labelled = app_spec.with_totals(
        app_spec.number(timeline), {"current_cluster": latest_label("cluster_id")}
    )
    return labelled.select(
        "app", "ts", ROW_NO, "cluster_id", "run_at", "latency", "current_cluster"
    )


def sessionize_by_cluster(timeline: DataFrame, app_spec: SeriesSpec) -> DataFrame:
    """Aggregate consecutive rows on the same cluster into sessions, adding the previous session's cluster and latency."""

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "previous_cluster": lag("cluster_id").over(window),
            "previous_latency": lag("latency").over(window),
        }

    cluster_changed = ~col("cluster_id").eqNullSafe(col("previous_cluster"))
    sessionized = app_spec.running(
        app_spec.over(timeline, build_lag_columns, before=1),
        {"stay_no": RunningAggregate("sum", cluster_changed.cast("long"))},
    )
    summary = sessionized.groupBy("app", "stay_no", "cluster_id").agg(
        F.min("ts").alias("ts"),
        F.max("ts").alias("last_ts"),
        count("*").alias("times"),
        avg("latency").alias("latency"),
    )
    with_previous = app_spec.over(summary, build_lag_columns, before=1).select(
        *summary.columns, "previous_cluster", "previous_latency"
    )
    return with_previous.withColumnRenamed("ts", "first_ts")


def rebase_sessions(
    df: DataFrame, telemetry: DataFrame, start_seconds: int = SESSION_START_SECONDS
) -> DataFrame:
    """Shift each application's exports onto consecutive days so that they do not overlap in the training data.

    Adds ``session_no`` and ``session_ts`` to ``df``. Export start times come from ``telemetry``, which may contain
    rows that were dropped during cleaning.
    """
    export_starts = telemetry.groupBy(*EXPORT_KEY).agg(F.min("ts").alias("_start"))
    first_day = RunningAggregate("max", when(col(ROW_NO) == 0, epoch_day("_start")))
    new_start = (
        (col("_first_day") + col(ROW_NO)) * SECONDS_PER_DAY + start_seconds
    ) * MICROS_PER_SECOND
    sessions = (
        SeriesSpec.of(export_starts, ["app"], ["run_at"])
        .running(export_starts, {"_first_day": first_day})
        .withColumns(
            {
                "session_no": col(ROW_NO).cast("int"),
                "_shift": new_start - unix_micros("_start"),
            }
        )
        .select(*EXPORT_KEY, "session_no", "_shift")
    )
    return (
        df.join(sessions, list(EXPORT_KEY))
        .withColumn("session_ts", _shifted_timestamp())
        .drop("_shift")
    )


def stagger_series(
    mean_latencies: DataFrame, start_seconds: int = SESSION_START_SECONDS
) -> DataFrame:
    """Add ``shifted_ts`` so that each of an application's cluster series starts the day after the previous one ends."""
    time_ranges = mean_latencies.groupBy("app", "cluster_id").agg(
        unix_micros(F.min("ts")).alias("_start"), unix_micros(F.max("ts")).alias("_end")
    )
    is_first = col(ROW_NO) == 0
    start_micros = start_seconds * MICROS_PER_SECOND
    day_micros = SECONDS_PER_DAY * MICROS_PER_SECOND
    # The first cluster is not shifted, so its day count runs from the epoch. The others count only the days they span.
    num_days = (
        floor_div(
            when(is_first, col("_end")).otherwise(
                start_micros + col("_end") - col("_start")
            ),
            day_micros,
        )
        + 1
    )
    shift = when(is_first, 0).otherwise(
        (col("_days_taken") - num_days) * day_micros + start_micros - col("_start")
    )
    shifts = (
        SeriesSpec.of(time_ranges, ["app"], ["cluster_id"])
        .running(time_ranges, {"_days_taken": RunningAggregate("sum", num_days)})
        .select("app", "cluster_id", shift.alias("_shift"))
    )
    return (
        mean_latencies.join(shifts, ["app", "cluster_id"])
        .withColumn("shifted_ts", _shifted_timestamp())
        .drop("_shift")
    )


def _shifted_timestamp() -> Column:
    return timestamp_micros(unix_micros("ts") + col("_shift"))

"""Build the forecaster's input for all cycles of the proactive loop in one batch.

Each cycle has a one-day lookback. To avoid duplicating every row across the 288 cycles that include it, rows are
pre-aggregated per cluster and cycle, and the lookback is a sliding window over those summaries.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_list,
    explode,
    flatten,
    inline,
    lit,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
)

from siteseer.functions.clock import (
    SECONDS_PER_DAY,
    MICROS_PER_SECOND,
    ceil_time,
    floor_multiple,
    grid_micros,
    seconds_between,
    collect_timestamp,
)
from siteseer.functions.numbers import any_of
from siteseer.operators.cleaning import split_row_kinds
from siteseer.operators.collection import DEFAULT_SELECTIONS, collect_telemetry
from siteseer.operators.metrics import STALE_SECONDS, select_metrics
from siteseer.operators.preparation import DEFAULT_QUALITY_THRESHOLDS, QualityThresholds
from siteseer.operators.sampling import get_latest_window
from siteseer.operators.timeline import compute_mean_latency, merge_timeline
from siteseer.schema import AVG_FPS, AVG_LATENCY, CYCLE_SECONDS, LATENCY, USAGE
from siteseer.session import materialize

CYCLE = timedelta(seconds=CYCLE_SECONDS)
LOOKBACK = timedelta(seconds=SECONDS_PER_DAY)

_AVERAGED_METRICS = (AVG_FPS, AVG_LATENCY, LATENCY)
_STREAM_LABELS = ("app", "pipeline_id")


def is_cycle_in_range(
    first_cycle: datetime | None, last_cycle: datetime | None
) -> Column:
    start_filter = lit(True) if first_cycle is None else col("cycle_at") >= first_cycle
    return (
        start_filter
        if last_cycle is None
        else start_filter & (col("cycle_at") <= last_cycle)
    )


def get_last_closed_cycle(
    samples: DataFrame, start: datetime | None, end: datetime | None, is_final: bool
) -> datetime | None:
    """Return the last cycle in ``[start, end]`` that is at or before the latest sample, or None if there is none.

    If ``is_final``, no more samples are expected, so every cycle counts as closed and ``end`` defaults to the point
    at which all samples are stale.
    """
    if end is None or (not is_final and select_metrics(samples, start=end).isEmpty()):
        margin = timedelta(seconds=STALE_SECONDS + CYCLE_SECONDS if is_final else 0)
        latest_ts = collect_timestamp(
            select_metrics(samples, start=start and start - margin), F.max("ts")
        )
        if latest_ts is None:
            return None
        end = latest_ts + margin
    cycle_at = datetime.fromtimestamp(
        end.timestamp() // CYCLE_SECONDS * CYCLE_SECONDS, UTC
    )
    return cycle_at if start is None or start.astimezone(UTC) <= cycle_at else None


def build_latency_timeline(
    samples: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return the mean ``latency`` of running streams per application and grid timestamp.

    If several clusters have running streams, the one with the highest ``cluster_id`` is used.
    """
    selections = [
        selection for selection in DEFAULT_SELECTIONS if selection.column == LATENCY
    ]
    streams_df = collect_telemetry(
        samples, selections, start=start, end=end, stream_labels=_STREAM_LABELS
    )
    valid_df = streams_df.dropna(subset=["app", "cluster_id"]).withColumnRenamed(
        LATENCY, "latency"
    )
    return merge_timeline(compute_mean_latency(valid_df), ["app"])


def compute_step_means(
    samples: DataFrame, start: datetime | None = None, end: datetime | None = None
) -> DataFrame:
    """Return mean ``latency``, a missing-status flag and usage per application, cluster and grid timestamp."""
    selections = [
        selection
        for selection in DEFAULT_SELECTIONS
        if selection.column in (*_AVERAGED_METRICS, *USAGE)
    ]
    wide_df = materialize(
        collect_telemetry(
            samples, selections, start=start, end=end, stream_labels=_STREAM_LABELS
        )
    )
    streams_df, usage_df = split_row_kinds(wide_df)
    means_df = (
        streams_df.na.drop(subset=["app", "cluster_id"])
        .groupBy("app", "cluster_id", "ts")
        .agg(
            avg(LATENCY).alias("latency"),
            any_of(F.count(name) == 0 for name in _AVERAGED_METRICS).alias(
                "status_gap"
            ),
        )
    )
    return means_df.join(
        usage_df.select("cluster_id", "ts", *USAGE), ["cluster_id", "ts"], "left"
    )


def build_cycle_inputs(
    means_df: DataFrame,
    seq_len: int = 10,
    thresholds: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS,
    cycle_seconds: int = CYCLE_SECONDS,
    lookback: int = SECONDS_PER_DAY,
) -> DataFrame:
    """Collect the latest latencies in ``(cycle_at - lookback, cycle_at]`` as ``history`` per application and cycle.

    Only clusters that pass the quality checks over that lookback are used. A cycle with no new data from any of those
    clusters needs no decision and produces no row.
    """
    if lookback % cycle_seconds:
        raise ValueError("The lookback must be a whole number of cycles.")
    summaries_df = _fill_missing_cycles(
        materialize(_summarise_cycles(means_df, seq_len, cycle_seconds)),
        cycle_seconds,
        lookback,
    )
    valid_df = _apply_lookback_checks(
        summaries_df, seq_len, thresholds, lookback
    ).filter(col("reason").isNull())
    recent_df = valid_df.select(
        "app",
        timestamp_micros("_cycle").alias("cycle_at"),
        "cluster_id",
        inline("_recent"),
    )
    keys = ["app", "cycle_at"]
    timeline_df = merge_timeline(recent_df, keys)
    windows = get_latest_window(
        timeline_df, keys, ["ts"], col("latency"), seq_len, newest=["ts", "cluster_id"]
    )
    return windows.filter(ceil_time("ts", cycle_seconds) == col("cycle_at"))


def _newest(rows: Column, count: int) -> Column:
    return F.slice(sort_array(rows, asc=False), 1, count)


def _summarise_cycles(
    means_df: DataFrame, seq_len: int, cycle_seconds: int
) -> DataFrame:
    """Pre-aggregate the few rows per application, cluster and cycle for the quality checks and the forecaster."""
    return means_df.groupBy(
        "app", "cluster_id", unix_micros(ceil_time("ts", cycle_seconds)).alias("_cycle")
    ).agg(
        F.count("*").alias("_times"),
        F.min("ts").alias("_first"),
        F.max("ts").alias("_last"),
        bool_or("status_gap").alias("status_gap"),
        *[F.count(name).alias(name) for name in USAGE],
        _newest(collect_list(struct("ts", "latency")), seq_len).alias("_rows"),
    )


def _fill_missing_cycles(
    summaries_df: DataFrame, cycle_seconds: int, lookback: int
) -> DataFrame:
    """Add an empty summary for each cycle in which an application is active but a recently used cluster has no data."""
    lookback_micros = lookback * MICROS_PER_SECOND
    spans_df = summaries_df.groupBy(
        "app", "cluster_id", floor_multiple(col("_cycle"), lookback_micros)
    ).agg(
        grid_micros(
            F.min("_cycle"), F.max("_cycle") + lookback_micros, cycle_seconds
        ).alias("_cycles")
    )
    grid_df = spans_df.select("app", "cluster_id", explode("_cycles").alias("_cycle"))
    active_df = grid_df.join(
        summaries_df.select("app", "_cycle").distinct(), ["app", "_cycle"], "left_semi"
    )
    return active_df.distinct().join(
        summaries_df, ["app", "cluster_id", "_cycle"], "left"
    )


def _apply_lookback_checks(
    summaries_df: DataFrame, seq_len: int, thresholds: QualityThresholds, lookback: int
) -> DataFrame:
    """Add each cluster's exclusion ``reason`` and ``_recent`` rows. A window partition spans at most two lookbacks."""
    lookback_micros = lookback * MICROS_PER_SECOND
    period_start = floor_multiple(col("_cycle"), lookback_micros)
    window = (
        Window.partitionBy("app", "cluster_id", "_period")
        .orderBy("_cycle")
        .rangeBetween(1 - lookback_micros, 0)
    )
    has_nulls = bool_or("status_gap").over(window) | any_of(
        F.sum(name).over(window) == 0 for name in USAGE
    )
    span_seconds = seconds_between(
        F.min("_first").over(window), F.max("_last").over(window)
    )
    return (
        summaries_df.withColumn(
            "_period", explode(array(period_start, period_start + lookback_micros))
        )
        .withColumn(
            "reason",
            thresholds.reason(has_nulls, F.sum("_times").over(window), span_seconds),
        )
        .withColumn(
            "_recent", _newest(flatten(collect_list("_rows").over(window)), seq_len)
        )
        .filter(col("_period") == period_start)
    )

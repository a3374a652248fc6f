"""Streaming jobs for tracker runs and their forecasts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    expr,
    lit,
    timestamp_millis,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
    when,
)

from siteseer.functions.clock import MICROS_PER_SECOND, floor_div
from siteseer.functions.numbers import finite
from siteseer.functions.quality import sla_status
from siteseer.operators.runs import ANALYSED, OPERATIONS, WORST_CLUSTER, has_param
from siteseer.operators.series import dedup_ordered
from siteseer.session import materialize
from siteseer.sources.store import (
    AppendLog,
    MutableTable,
    bucket_by_hour,
    get_affected_hours,
)
from siteseer.streaming.runner import StreamJob, start

Sensor = Callable[[DataFrame], DataFrame]

_STEP_KEY = ["run_id", "step"]


def _append_new_steps(log: AppendLog, steps: DataFrame, lateness: str | None) -> None:
    """Append steps not yet in the log, reading only the hourly buckets within ``lateness`` of their ``logged_at``."""
    lateness_seconds = 0
    if lateness is not None:
        seconds_expr = unix_seconds(
            timestamp_seconds(lit(0)) + expr(f"INTERVAL '{lateness}'")
        )
        lateness_seconds = log.spark.range(1).select(seconds_expr).first()[0]
    log.insert_new(
        dedup_ordered(steps, _STEP_KEY, ["logged_at"]),
        get_affected_hours(steps, lateness_seconds, "logged_at"),
    )


def handle_once(
    forecast_log: DataFrame,
    output: str,
    lateness: str | None = None,
    every_seconds: int | None = None,
) -> StreamJob:
    """Append every forecast step to ``handled`` exactly once, even if its file is delivered late or repeatedly.

    Duplicates are assumed to keep their original ``logged_at``. If they get new timestamps, set ``lateness``, such as
    ``"2 days"``, to the maximum difference between them.
    """
    handled = AppendLog(
        forecast_log.sparkSession,
        f"{output}/handled",
        _STEP_KEY,
        bucket_by_hour("logged_at"),
    )

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        _append_new_steps(handled, batch, lateness)

    return StreamJob(
        start(forecast_log, output, process_batch, every_seconds), handled.read
    )


def await_results(
    runs: DataFrame,
    forecast_log: DataFrame,
    output: str,
    team: str = OPERATIONS,
    timeout_seconds: int = 60,
    lateness: str | None = None,
    every_seconds: int | None = None,
) -> StreamJob:
    """Count the forecast steps written within the timeout of each of the team's runs, and upsert into ``outcomes``.

    A run is marked as timed out as soon as it is seen and updated when its results arrive, so an idle stream or a late
    file cannot block an outcome or leave it incorrect. Both sides of the join are buffered in the ``starts`` and
    ``arrivals`` tables, and each batch reads only the affected hours.
    """
    spark = runs.sparkSession
    starts = AppendLog(spark, f"{output}/starts", buckets=bucket_by_hour("started_at"))
    arrivals = AppendLog(
        spark, f"{output}/arrivals", _STEP_KEY, bucket_by_hour("logged_at")
    )
    outcomes = MutableTable(
        spark,
        f"{output}/outcomes",
        ["run_id", "started_at"],
        bucket_by_hour("started_at"),
    )
    start_events = runs.filter(col("run_name") == team).select(
        "run_id", timestamp_millis("start_time").alias("started_at")
    )
    events = start_events.unionByName(
        forecast_log.select(*_STEP_KEY, "logged_at"), allowMissingColumns=True
    )
    wait_micros = unix_micros("logged_at") - unix_micros("started_at")
    within_timeout = wait_micros.between(0, timeout_seconds * MICROS_PER_SECOND)

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        batch = materialize(batch.withColumn("ts", coalesce("started_at", "logged_at")))
        starts.append(
            batch.dropna(subset="started_at").select(*outcomes.keys), batch_id
        )
        _append_new_steps(
            arrivals,
            batch.dropna(subset="logged_at").select(*_STEP_KEY, "logged_at"),
            lateness,
        )
        candidate_runs = starts.read(get_affected_hours(batch, timeout_seconds))
        candidate_steps = arrivals.read(get_affected_hours(batch, 2 * timeout_seconds))
        new_events = batch.select(
            col("run_id").alias("_run_id"), col("ts").alias("logged_at")
        )
        affected_runs = candidate_runs.join(
            new_events, (col("run_id") == col("_run_id")) & within_timeout, "left_semi"
        )
        run_steps = affected_runs.distinct().join(candidate_steps, "run_id", "left")
        new_outcomes = run_steps.groupBy(*outcomes.keys).agg(
            when(count_if(within_timeout) > 0, "ready")
            .otherwise("timed out")
            .alias("outcome"),
            count_if(within_timeout).alias("steps_received"),
            floor_div(F.min(when(within_timeout, wait_micros)), 1000).alias("wait_ms"),
        )
        outcomes.upsert(new_outcomes)

    return StreamJob(start(events, output, process_batch, every_seconds), outcomes.read)


def watch_qos(runs: DataFrame) -> DataFrame:
    """Derive each reactive run's SLA status from its worst cluster's latency. This is the default sensor."""
    worst_latency = finite(col("metrics")["max_qos"])
    status = sla_status(
        worst_latency,
        has_values=(col("params")[WORST_CLUSTER] != "None") & (worst_latency >= 0),
    )
    return runs.filter(has_param(WORST_CLUSTER)).select(
        "run_id",
        array("experiment").alias("nodes"),
        when(has_param(ANALYSED), "already analysed")
        .otherwise(status)
        .alias("message_value"),
    )


def audit_decisions(
    runs: DataFrame,
    output: str,
    sensor: Sensor = watch_qos,
    every_seconds: int | None = None,
) -> StreamJob:
    """Call ``sensor`` on each batch of runs and append its ``run_id``, ``nodes`` and ``message_value`` to ``audit``."""
    audit = AppendLog(runs.sparkSession, f"{output}/audit")
    sensor_name = getattr(sensor, "__name__", type(sensor).__name__)
    source_cols = lit("sensor").alias("message_type"), lit(sensor_name).alias(
        "function_name"
    )

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        if not audit.has_batch(batch_id):
            audit.append(
                sensor(batch).select("run_id", *source_cols, "nodes", "message_value"),
                batch_id,
            )

    return StreamJob(start(runs, output, process_batch, every_seconds), audit.read)

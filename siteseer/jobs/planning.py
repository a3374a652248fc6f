"""Planning jobs that turn latencies or scores into persisted decisions.

Decisions are append-only and never updated, so every job is safe to rerun after an interruption. Executing a
decision is the responsibility of downstream consumers.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    lit,
    sort_array,
    struct,
    timestamp_millis,
    when,
)

from siteseer.functions.clock import EPOCH, ceil_time, collect_timestamp
from siteseer.functions.numbers import any_present
from siteseer.functions.quality import DEFAULT_THRESHOLDS, Thresholds
from siteseer.jobs import latency_models
from siteseer.jobs.latency_models import LATENCY_SHAPE, split_by_point_in_time_model
from siteseer.jobs.latency_selection import load_selected_model
from siteseer.jobs.window_store import WindowStore, train_due_models
from siteseer.models.smoothing import Smoothing
from siteseer.operators import cycles, placement
from siteseer.operators import runs as run_history
from siteseer.operators.cleaning import union_frames
from siteseer.operators.collection import compute_cycle_latency
from siteseer.operators.cycles import is_cycle_in_range
from siteseer.operators.forecasts import Forecaster, explode_forecast, future_timestamps
from siteseer.operators.preparation import (
    DEFAULT_QUALITY_THRESHOLDS,
    QualityThresholds,
    build_forecast_inputs,
)
from siteseer.operators.timeline import merge_timeline
from siteseer.operators.training_data import WindowShape
from siteseer.schema import CYCLE_SECONDS, EXPORT_KEY, USAGE
from siteseer.session import create_local_df, materialize
from siteseer.sources.store import (
    AppendLog,
    MutableTable,
    bucket_by_day,
    overwrite_and_read,
    append_new_rows,
)

Aggregate = Literal["avg", "max"]

DEFAULT_FORECASTER = Smoothing()

_DECISION_COLUMNS = ("cluster_id", "latency", "migrate", "destination")
_CYCLE_KEY = ("cycle_at", "app")
_CYCLE_DECISIONS_SCHEMA = (
    "cycle_at timestamp, app string, cluster_id string, latency double, migrate boolean, destination string, "
    "model string"
)
_SELECTED_DECISIONS_SCHEMA = (
    "app string, run_at timestamp, origin_ts timestamp, cluster_id string, model_kind string, version_no int, "
    "prediction array<double>, latency double, migrate boolean, destination string"
)


def _get_last_closed_cycle(
    timestamps: DataFrame, last: datetime | None, final: bool
) -> datetime | None:
    """Cap ``last`` at the latest of ``timestamps``, since later cycles are still open. ``final`` disables the cap."""
    if final:
        return last
    max_ts = collect_timestamp(timestamps, F.max(timestamps.columns[0])) or EPOCH
    return min(max_ts, last or max_ts)


def _export_log(df: DataFrame, path: str) -> AppendLog:
    return AppendLog(df.sparkSession, path, EXPORT_KEY, bucket_by_day("run_at"))


def _filter_new_exports(
    df: DataFrame, log: AppendLog, since: datetime | None
) -> DataFrame:
    """Return the rows of exports at or after ``since`` that are not yet in the log."""
    return log.unseen(
        df if since is None else df.filter(col("run_at") >= since), log.during(since)
    )


def _aggregate_forecast_latency(
    steps: DataFrame, group_cols: Sequence[str], aggregate: Aggregate
) -> DataFrame:
    """Aggregate each forecast's steps into the single ``latency`` used for the migration decision."""
    if aggregate not in ("avg", "max"):
        raise ValueError(
            f"Forecasts are reduced by 'avg' or 'max', not by {aggregate!r}."
        )
    latencies = placement.aggregate_qos_by_cluster(
        steps, group_cols, latency="predicted_latency"
    )
    return latencies.withColumnRenamed(f"{aggregate}_latency", "latency")


def plan_from_exports(
    telemetry: DataFrame,
    sites: DataFrame,
    services: DataFrame,
    output: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    since: datetime | None = None,
) -> DataFrame:
    """Decide service migrations for each new export from its observed latency. Returns all stored ``decisions``.

    Exports before ``since`` are not read.
    """
    decision_log = _export_log(telemetry, f"{output}/decisions")
    decision_log.append(
        placement.recommend_migrations(
            _filter_new_exports(telemetry, decision_log, since),
            sites,
            services,
            thresholds,
        )
    )
    return decision_log.read()


def plan_from_forecasts(
    telemetry: DataFrame,
    sites: DataFrame,
    services: DataFrame,
    output: str,
    forecaster: Forecaster = DEFAULT_FORECASTER,
    aggregate: Aggregate = "avg",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    shape: WindowShape = LATENCY_SHAPE,
    since: datetime | None = None,
) -> DataFrame:
    """Forecast latency for each new export and decide migrations from the forecast's mean or maximum.

    Appends to ``forecasts`` and returns all stored ``decisions``. Exports before ``since`` are not read.
    """
    forecast_log, decision_log = (
        _export_log(telemetry, f"{output}/{name}")
        for name in ("forecasts", "decisions")
    )
    windows = build_forecast_inputs(
        _filter_new_exports(telemetry, forecast_log, since), shape.seq_len
    )
    forecast_log.append(
        latency_models.forecast_steps(windows, EXPORT_KEY, forecaster, shape.pred_len)
    )
    pending_forecasts = _filter_new_exports(
        forecast_log.read(forecast_log.during(since)), decision_log, since
    )
    latencies = _aggregate_forecast_latency(pending_forecasts, EXPORT_KEY, aggregate)
    decision_log.append(
        placement.decide_migrations(latencies, sites, services, thresholds).select(
            *EXPORT_KEY, *_DECISION_COLUMNS
        )
    )
    return decision_log.read()


def plan_with_selected_model(
    telemetry: DataFrame,
    sites: DataFrame,
    services: DataFrame,
    registry: str,
    output: str,
    version: int | None = None,
    aggregate: Aggregate = "avg",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    gates: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS,
    since: datetime | None = None,
) -> DataFrame:
    """Decide migrations for each new export using the selected model's forecast. Runs inference only.

    The model's inputs are the export's latency, load and cluster. ``version`` (default: latest) is loaded with its
    encoding from ``registry``, the output of ``select_latency_model``, and recorded in ``forecasts`` and ``decisions``.
    Exports that cannot be forecast because there is no valid cluster or no model are written to ``skipped`` and
    retried on the next run. Returns all stored decisions.
    """
    spark = telemetry.sparkSession
    forecast_log, decision_log = (
        _export_log(telemetry, f"{output}/{name}")
        for name in ("forecasts", "decisions")
    )
    new_exports = _filter_new_exports(telemetry, forecast_log, since)
    model = load_selected_model(spark, registry, version)
    skipped = new_exports.select(*EXPORT_KEY).distinct()
    empty_decisions = create_local_df(spark, [], _SELECTED_DECISIONS_SCHEMA)
    if model is None:
        overwrite_and_read(
            skipped.withColumn("reason", lit("no model")), f"{output}/skipped"
        )
        return decision_log.read() if decision_log.exists() else empty_decisions

    steps = future_timestamps(
        explode_forecast(
            model(model.export_inputs(new_exports, gates), model.shape.pred_len)
        )
    )
    lineage_cols = {
        "origin_ts": col("ts"),
        "model_kind": lit(model.name),
        "version_no": lit(model.version),
    }
    forecasts = steps.withColumns(lineage_cols).withColumnRenamed(
        "prediction", "predicted_latency"
    )
    appended = forecast_log.append(
        forecasts.select(
            *EXPORT_KEY,
            *lineage_cols,
            "cluster_id",
            "step",
            "target_epoch",
            "predicted_latency",
        )
    )
    skipped = skipped.join(appended, list(EXPORT_KEY), "left_anti")
    overwrite_and_read(
        skipped.withColumn("reason", lit("no valid cluster")), f"{output}/skipped"
    )

    pending_forecasts = _filter_new_exports(
        forecast_log.read(forecast_log.during(since)), decision_log, since
    )
    ordered_predictions = sort_array(collect_list(struct("step", "predicted_latency")))[
        "predicted_latency"
    ]
    predictions = pending_forecasts.groupBy(*EXPORT_KEY).agg(
        ordered_predictions.alias("prediction")
    )
    latencies = _aggregate_forecast_latency(
        pending_forecasts, [*EXPORT_KEY, *lineage_cols], aggregate
    ).join(predictions, list(EXPORT_KEY))
    decision_log.append(
        placement.decide_migrations(latencies, sites, services, thresholds).select(
            *empty_decisions.columns
        )
    )
    return decision_log.read()


def run_reactive_cycles(
    samples: DataFrame,
    sites: DataFrame,
    services: DataFrame,
    output: str,
    first: datetime | None = None,
    last: datetime | None = None,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    final: bool = False,
) -> DataFrame:
    """Run the five-minute cycles from ``first`` to ``last`` on raw samples. Set both equal to run a single cycle.

    A cycle is deferred until the samples reach its timestamp, unless ``final`` is set. Writes each cycle's
    ``latencies`` and returns all stored ``decisions``.
    """
    last = _get_last_closed_cycle(samples.select("ts"), last, final)
    key_cols = ["cycle_at", "app", "cluster_id"]
    in_range = is_cycle_in_range(first, last)
    latencies = append_new_rows(
        compute_cycle_latency(samples, first, last),
        f"{output}/latencies",
        key_cols,
        "cycle_at",
        first,
    )
    decisions = placement.decide_migrations(
        latencies.filter(in_range), sites, services, thresholds
    )
    return append_new_rows(
        decisions.select("cycle_at", "app", *_DECISION_COLUMNS),
        f"{output}/decisions",
        key_cols,
        "cycle_at",
        first,
    )


def run_proactive_cycles(
    samples: DataFrame,
    sites: DataFrame,
    services: DataFrame,
    output: str,
    first: datetime | None = None,
    last: datetime | None = None,
    forecaster: Forecaster | None = None,
    aggregate: Aggregate = "avg",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    shape: WindowShape = LATENCY_SHAPE,
    min_windows: int = 50,
    final: bool = False,
    train: bool = True,
) -> DataFrame:
    """Run the five-minute cycles from ``first`` to ``last``: collect a day of samples, clean, forecast and decide.

    By default, resumes after the last finished cycle. A cycle is deferred until the samples reach its timestamp,
    unless ``final`` is set. Writes each cycle's ``forecasts`` and returns all stored ``decisions``. Applications that
    reported data but had no cluster pass the quality checks are recorded in ``skipped``.

    Without a ``forecaster``, also extends the window store under ``output`` and runs ``train_due_models``. Set
    ``train=False`` if training runs as a separate job. Each cycle uses the latest saved model trained on no data after
    that cycle, falling back to a last-value forecast if there is none. Decisions are therefore point-in-time correct
    and independent of how cycles are batched into runs. A resumed cycle reads one day of samples regardless of the
    length of the history.
    """
    spark = samples.sparkSession
    key_cols = list(_CYCLE_KEY)
    watermark_table = MutableTable(spark, f"{output}/finished")
    decision_log = AppendLog(spark, f"{output}/decisions")
    watermark = (
        collect_timestamp(watermark_table.read(), F.max("cycle_at"))
        if watermark_table.exists()
        else None
    )
    first = first or (watermark and watermark + cycles.CYCLE)
    if (last := cycles.get_last_closed_cycle(samples, first, last, final)) is None:
        return (
            decision_log.read()
            if decision_log.exists()
            else create_local_df(spark, [], _CYCLE_DECISIONS_SCHEMA)
        )

    window_store = WindowStore(spark, output, shape)
    next_store_cycle = window_store.next_cycle() if forecaster is None else first
    start = (
        first and next_store_cycle and min(first, next_store_cycle) - cycles.LOOKBACK
    )
    means = materialize(cycles.compute_step_means(samples, start, last))
    in_range = is_cycle_in_range(first, last)
    windows = materialize(
        cycles.build_cycle_inputs(means, shape.seq_len).filter(in_range)
    )
    reported = (
        means.select(ceil_time("ts", CYCLE_SECONDS).alias("cycle_at"), "app")
        .filter(in_range)
        .distinct()
    )
    skipped_log = AppendLog(
        spark, f"{output}/skipped", key_cols, bucket_by_day("cycle_at")
    )
    skipped_log.insert_new(
        reported.join(windows, key_cols, "left_anti"), skipped_log.during(first, last)
    )

    if forecaster is None:
        valid_means = means.filter(~col("status_gap") & any_present(USAGE)).select(
            "app", "cluster_id", "ts", "latency"
        )
        if next_store_cycle is None or next_store_cycle <= last:
            window_store.add(
                merge_timeline(valid_means, ["app"]), next_store_cycle, last
            )
        if train:
            train_due_models(output, shape, min_windows=min_windows)
    model_batches = (
        [(windows, forecaster)]
        if forecaster
        else split_by_point_in_time_model(windows, output, "cycle_at")
    )
    steps = union_frames(
        latency_models.forecast_steps(batch, key_cols, model, shape.pred_len)
        for batch, model in model_batches
    )
    forecast_log = AppendLog(
        spark, f"{output}/forecasts", key_cols, bucket_by_day("cycle_at")
    )
    forecast_log.insert_new(steps, forecast_log.during(first, last))
    latencies = _aggregate_forecast_latency(
        forecast_log.read(forecast_log.during(first, last)).filter(in_range),
        [*key_cols, "model"],
        aggregate,
    )
    decisions = placement.decide_migrations(latencies, sites, services, thresholds)
    all_decisions = append_new_rows(
        decisions.select(*key_cols, *_DECISION_COLUMNS, "model"),
        decision_log.path,
        key_cols,
        "cycle_at",
        first,
    )
    watermark_table.replace(
        create_local_df(spark, [(max(last, watermark or last),)], "cycle_at timestamp")
    )
    return all_decisions


def decide_pending_runs(
    runs: DataFrame,
    sites: DataFrame,
    services: DataFrame,
    output: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    entries: DataFrame | None = None,
) -> DataFrame:
    """Decide migrations for each experiment's latest run if it is complete and unprocessed. Returns the new decisions.

    ``entries`` holds ``run_entries`` from a publishing job that are not yet reflected in ``runs``. A run is recorded
    in ``analysed`` only after its ``decisions`` are written.
    """
    runs = runs if entries is None else run_history.upsert_run_entries(runs, entries)
    analysed_log = AppendLog(runs.sparkSession, f"{output}/analysed", ["run_id"])
    decision_log = AppendLog(
        runs.sparkSession, f"{output}/decisions", ["run_id", "slot"]
    )
    pending_runs = materialize(
        analysed_log.unseen(run_history.get_pending_runs(runs.drop("run_tags")))
    )

    has_observed_latency = run_history.has_param(run_history.WORST_CLUSTER)
    latency = (
        when(has_observed_latency, col("latency"))
        .otherwise(col("avg_latency"))
        .alias("latency")
    )
    cluster_latencies = run_history.unpivot_cluster_metrics(pending_runs).select(
        "run_id", "slot", col("experiment").alias("app"), "cluster_id", latency
    )
    decisions = placement.decide_migrations(
        cluster_latencies.filter(col("latency").isNotNull()),
        sites,
        services,
        thresholds,
    )
    new_decisions = decision_log.insert_new(
        decisions.select("run_id", "slot", "app", *_DECISION_COLUMNS)
    )
    analysed_log.append(pending_runs.select("run_id"))
    return new_decisions


def recommend_hosts(
    runs: DataFrame,
    hosts: DataFrame,
    output: str,
    service_level: float = 25.0,
    final: bool = False,
) -> DataFrame:
    """Every five minutes, recommend the host with the best new node score. Returns all stored ``recommendations``.

    A check is deferred until the run history reaches its timestamp, unless ``final`` is set.
    """
    checks = run_history.recommend_node(
        runs.filter(col("experiment") == run_history.PREDICTOR), hosts, service_level
    )
    last = _get_last_closed_cycle(
        runs.select(timestamp_millis("start_time").alias("ts")), None, final
    )
    closed_checks = checks if last is None else checks.filter(col("check_at") <= last)
    return append_new_rows(
        closed_checks, f"{output}/recommendations", ["check_at"], "check_at"
    )

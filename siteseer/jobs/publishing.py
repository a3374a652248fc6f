"""Jobs that publish results as metrics and params on tracker runs for the planner to consume."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    format_string,
    lit,
    substring_index,
    unix_millis,
)

from siteseer.operators import placement
from siteseer.operators import runs as run_history
from siteseer.operators.forecasts import (
    explode_forecast,
    future_timestamps,
    filter_valid_forecasts,
)
from siteseer.operators.runs import (
    indexed_key,
    metric_entry,
    param_entry,
    to_run_entries,
)
from siteseer.operators.series import dedup_ordered, join_null_safe
from siteseer.schema import CYCLE_SECONDS, EXPORT_KEY
from siteseer.session import materialize, materialize_columns
from siteseer.sources import exports
from siteseer.sources.store import MutableTable, bucket_by_hash, overwrite_and_read

_ENTRY_SHARDS = 16


class NoInputError(ValueError):
    """Raised when a publishing job receives empty input."""


def entries_table(spark: SparkSession, output: str) -> MutableTable:
    """Return the table of metrics and params, with one row per run and entry."""
    return MutableTable(
        spark,
        f"{output}/run_entries",
        run_history.ENTRY_KEY,
        bucket_by_hash("run_id", _ENTRY_SHARDS),
    )


def _merge_into_runs(updates: DataFrame, runs: DataFrame, output: str) -> DataFrame:
    """Upsert ``updates`` and any not yet stored entries of ``runs`` in a single write. Returns all stored entries."""
    table = entries_table(runs.sparkSession, output)
    updates = materialize(updates)
    missing_entries = table.unseen(run_history.explode_run_entries(runs))
    missing_entries = join_null_safe(
        missing_entries, updates.select(*table.keys), table.keys, "left_anti"
    )
    table.upsert(updates.unionByName(missing_entries))
    return table.read()


def _build_latency_entries(
    indexed_clusters: DataFrame, worst_clusters: DataFrame, *extra_entries: Column
) -> DataFrame:
    """Build each run's per-cluster and worst-cluster entries for a single write. The latter mark the run complete."""
    per_cluster = metric_entry(indexed_key("qos"), col("latency")), param_entry(
        indexed_key("cluster"), col("cluster_id")
    )
    per_run = (
        metric_entry("max_qos", col("max_latency")),
        metric_entry("max_idx", col("max_index")),
        param_entry(run_history.WORST_CLUSTER, col("max_cluster")),
    )
    return to_run_entries(indexed_clusters, *per_cluster).unionByName(
        to_run_entries(worst_clusters, *per_run, *extra_entries)
    )


def publish_into_runs(
    telemetry: DataFrame,
    runs: DataFrame,
    output: str,
    team: str = run_history.OPERATIONS,
    max_age_seconds: int = CYCLE_SECONDS,
    app: str | None = None,
) -> DataFrame:
    """Merge each export's cluster latencies and worst cluster into its matching run. Returns all run entries.

    If several exports match the same run, the latest is used. Unmatched exports are written to ``unpublished``.
    """
    telemetry = telemetry if app is None else telemetry.filter(col("app") == app)
    matched = materialize_columns(
        run_history.match_latest_run(telemetry, runs, team, max_age_seconds)
    )
    overwrite_and_read(
        matched.filter(col("run_id").isNull()).select(*EXPORT_KEY),
        f"{output}/unpublished",
    )
    latest_exports = (
        matched.dropna(subset="run_id")
        .groupBy("run_id", "app")
        .agg(F.max("run_at").alias("run_at"))
    )
    means = placement.aggregate_qos_by_cluster(telemetry, EXPORT_KEY).withColumnRenamed(
        "avg_latency", "latency"
    )
    indexed_clusters = placement.number_clusters(
        materialize_columns(means.join(latest_exports, list(EXPORT_KEY))), ["run_id"]
    )
    worst_clusters = placement.find_worst_cluster(
        indexed_clusters, latest_exports.select("run_id")
    )
    return _merge_into_runs(
        _build_latency_entries(indexed_clusters, worst_clusters), runs, output
    )


def publish_observed_latency(
    files: DataFrame | str,
    output: str,
    separator: str = exports.SEPARATOR,
    app: str | None = None,
    team: str = run_history.OPERATIONS,
) -> DataFrame:
    """Publish the mean latency per cluster and the worst cluster from each application's latest export.

    ``files`` is a directory or a DataFrame of files. The run ID is ``<team>/<file_path>``. If an application's latest
    file is invalid, nothing is published for it, because an older file would not reflect its current placement.
    """
    is_valid = exports.skip_reason(["cluster"], separator).isNull()
    latest_files = exports.resolve_file_table(
        files, app, choose=exports.latest_files, wanted=is_valid
    )
    valid_files = materialize(latest_files.filter(is_valid))
    latencies = exports.read_latencies(valid_files, separator)

    export_key = ["app", "file_path", "modified_at"]
    means = materialize(
        placement.aggregate_qos_by_cluster(latencies, export_key).withColumnRenamed(
            "avg_latency", "latency"
        )
    )
    indexed_clusters = placement.number_clusters(means, export_key)
    worst_clusters = materialize(
        placement.find_worst_cluster(
            indexed_clusters, valid_files.select(*export_key).distinct()
        )
    )

    run_id = concat(lit(f"{team}/"), "file_path")
    run_params = param_entry("experiment", col("app")), param_entry(
        "start_time", unix_millis("modified_at")
    )
    entries = _build_latency_entries(
        indexed_clusters.withColumn("run_id", run_id),
        worst_clusters.withColumn("run_id", run_id),
        *run_params,
    )
    entries_table(latest_files.sparkSession, output).upsert(entries)
    is_worst = (col("cluster_no") == col("max_index")).alias("is_worst")
    return indexed_clusters.join(worst_clusters, export_key).select(
        "app", "cluster_id", "file_path", "cluster_no", "latency", is_worst
    )


def publish_forecast_latency(
    forecast_log: DataFrame, runs: DataFrame, output: str
) -> DataFrame:
    """Merge each run's mean and maximum forecast per cluster into its entries. Returns all run entries.

    The values and the run's completion marker are stored in a single write, so the marker is never visible first.
    """
    if forecast_log.isEmpty():
        raise NoInputError("There are no forecasts to publish.")
    summary = placement.aggregate_qos_by_cluster(
        filter_valid_forecasts(forecast_log), ["run_id"], latency="predicted_latency"
    )
    indexed_clusters = placement.number_clusters(
        materialize(summary.join(runs, "run_id", "left_semi")), ["run_id"]
    )
    cluster_entries = to_run_entries(
        indexed_clusters,
        metric_entry(indexed_key("avg_qos"), col("avg_latency")),
        metric_entry(indexed_key("max_qos"), col("max_latency")),
        param_entry(indexed_key("cluster"), col("cluster_id")),
    )
    completion_param = param_entry(
        run_history.LAST_STAGE, lit(run_history.UPLOAD_STAGE)
    )
    completion_markers = to_run_entries(
        indexed_clusters.filter(col("cluster_no") == 0), completion_param
    )
    return _merge_into_runs(
        cluster_entries.unionByName(completion_markers), runs, output
    )


def publish_node_scores(
    runs: DataFrame, output: str, experiment: str = run_history.PREDICTOR
) -> DataFrame:
    """Publish each prediction run's best node and the standard deviation of its node scores."""
    summary = materialize(
        run_history.select_best_node(
            run_history.extract_node_scores(
                runs.filter(col("experiment") == experiment)
            )
        )
    )
    metric_columns = {
        "max_qos": "max_score",
        "max_qos_index": "best_index",
        "std_dev": "std_sample",
        "population_std_dev": "std_population",
    }
    entries = to_run_entries(
        summary,
        *[metric_entry(key, col(column)) for key, column in metric_columns.items()],
    )
    entries_table(runs.sparkSession, output).upsert(entries)
    return summary


def explode_forecast_metrics(forecasts: DataFrame, interval_seconds: int) -> DataFrame:
    """Explode each ``forecast`` into timestamped steps. ``metric_key`` uses the node name up to its first underscore."""
    metric_key = format_string(
        "prediction_%s_step%d", substring_index("node", "_", 1), "step"
    )
    return future_timestamps(explode_forecast(forecasts), interval_seconds).withColumn(
        "metric_key", metric_key
    )


def upsert_predictions(predictions: DataFrame, output: str, run_id: str) -> None:
    """Upsert predictions as run metrics, deduplicating on ``metric_key`` by keeping the last node in sort order."""
    deduplicated = dedup_ordered(
        predictions, ["metric_key"], ["node"], keep="last"
    ).withColumn("run_id", lit(run_id))
    entries = to_run_entries(
        deduplicated, metric_entry(col("metric_key"), col("prediction"))
    )
    entries_table(predictions.sparkSession, output).upsert(entries)


def publish_predictions(
    forecasts: DataFrame, output: str, run_id: str, interval_seconds: int
) -> DataFrame:
    """Write each node's ``forecast`` from time ``ts`` to ``predictions`` and publish it as metrics of ``run_id``."""
    steps = explode_forecast_metrics(forecasts, interval_seconds).select(
        "node", "step", "forecast_ts", "metric_key", "prediction"
    )
    predictions = overwrite_and_read(steps, f"{output}/predictions")
    upsert_predictions(predictions, output, run_id)
    return predictions

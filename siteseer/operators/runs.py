"""Queries over the experiment tracker's run history, and the key-value format used to publish results to it.

A run stores flat maps of metrics and params. Per-cluster values are encoded by index: param ``cluster_3`` identifies
the cluster whose latency is metric ``qos_3``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    explode,
    inline,
    lit,
    map_concat,
    map_contains_key,
    map_filter,
    map_from_entries,
    stddev_pop,
    stddev_samp,
    struct,
    substring_index,
    timestamp_millis,
    unix_micros,
    when,
)

from siteseer.functions.clock import MICROS_PER_SECOND, ceil_time, floor_div
from siteseer.functions.numbers import finite, is_finite
from siteseer.functions.parsing import whole
from siteseer.operators.cleaning import union_frames
from siteseer.operators.series import RunningAggregate, SeriesSpec, top_n_per_key
from siteseer.schema import CYCLE_SECONDS

# Params that track a run's progress.
ANALYSED = "analysed"
WORST_CLUSTER = "max_cluster"
LAST_STAGE = "last_stage_completed"
UPLOAD_STAGE = "qos-upload"

# The experiment whose runs hold node scores, and the team that publishes latencies.
PREDICTOR = "predictor"
OPERATIONS = "operations"

ENTRY_KEY = ("run_id", "entry_kind", "entry_key")


def has_param(key: str) -> Column:
    return map_contains_key("params", key)


def search_runs(
    runs: DataFrame,
    experiments: Sequence[str] | None = None,
    where: Column | None = None,
    max_age_seconds: int | None = None,
    order_by: Sequence[Column] | None = None,
    limit: int = 100,
    now_ms: int | None = None,
) -> DataFrame:
    """Return the top ``limit`` matching runs per experiment, ranked by ``result_no`` (latest first by default).

    Age is measured from ``now_ms`` if given, otherwise from the latest start time across all runs.
    """
    filtered = (
        runs
        if experiments is None
        else runs.filter(col("experiment").isin(list(experiments)))
    )
    if where is not None:
        filtered = filtered.filter(where)
    if max_age_seconds is not None:
        now = runs.agg(F.max("start_time")).scalar() if now_ms is None else lit(now_ms)
        filtered = filtered.filter(col("start_time") > now - max_age_seconds * 1000)
    order_cols = [*(order_by or [desc("start_time")]), asc("run_id")]
    return top_n_per_key(filtered, ["experiment"], order_cols, limit, rank="result_no")


def get_pending_runs(runs: DataFrame) -> DataFrame:
    """Return each experiment's latest run if it is fully uploaded and not yet analysed. Older runs are superseded."""
    is_uploaded = has_param(WORST_CLUSTER) | (col("params")[LAST_STAGE] == UPLOAD_STAGE)
    return (
        search_runs(runs, limit=1)
        .filter(is_uploaded & ~has_param(ANALYSED))
        .drop("result_no")
    )


def match_latest_run(
    exports: DataFrame,
    runs: DataFrame,
    team: str = OPERATIONS,
    max_age_seconds: int = CYCLE_SECONDS,
) -> DataFrame:
    """Match each distinct ``(app, run_at)`` to the team's latest-ending run started in the preceding ``max_age_seconds``.

    A range join would produce a cross product of the exports and runs within a busy interval. Instead, time is bucketed
    into periods of ``max_age_seconds``. An export's candidates are the runs in its own period that have already started
    and the runs in the previous period that have not expired. Each set is computed with one running aggregate.
    """
    max_age_micros = max_age_seconds * MICROS_PER_SECOND

    def build_sweep_key(name: str, period: Column, position: Column) -> Column:
        return struct(
            lit(name).alias("_sweep"),
            period.alias("_period"),
            position.alias("_position"),
        )

    start_micros = col("start_time") * 1000
    export_micros = unix_micros("run_at")
    run_sort_key = struct(
        col("end_time").isNull(), bitwise_not("end_time"), "run_id", "end_time"
    )
    run_events = runs.filter(col("run_name") == team).select(
        col("experiment").alias("app"),
        "run_id",
        run_sort_key.alias("_run"),
        inline(
            array(
                build_sweep_key(
                    "started", floor_div(start_micros, max_age_micros), start_micros
                ),
                build_sweep_key(
                    "unexpired",
                    floor_div(start_micros, max_age_micros) + 1,
                    1 - (start_micros + max_age_micros),
                ),
            )
        ),
    )
    period = floor_div(export_micros, max_age_micros)
    export_sweep_keys = array(
        build_sweep_key("started", period, export_micros),
        build_sweep_key("unexpired", period, -export_micros),
    )
    export_events = (
        exports.select("app", "run_at")
        .distinct()
        .select("*", inline(export_sweep_keys))
    )
    events = union_frames([run_events, export_events])

    # Run events have a null run_at, so they sort before export events at the same position.
    sweep_series = SeriesSpec.of(
        events, ["app", "_period", "_sweep"], ["_position", "run_at", "run_id"]
    )
    running_aggs = {
        "_count": RunningAggregate("sum", col("run_id").isNotNull().cast("long")),
        "_best": RunningAggregate("min", col("_run")),
    }
    return (
        sweep_series.running(events, running_aggs)
        .filter(col("run_at").isNotNull())
        .groupBy("app", "run_at")
        .agg(F.sum("_count").alias("candidates"), F.min("_best").alias("_best"))
        .select("app", "run_at", "candidates", "_best.run_id", "_best.end_time")
    )


def unpivot_cluster_metrics(runs: DataFrame) -> DataFrame:
    """Return one row per ``cluster_<slot>`` param, with that slot's finite metrics and the original run columns."""
    slots = (
        runs.select("*", explode("params").alias("_key", "cluster_id"))
        .filter(col("_key").rlike(whole("cluster_[0-9]+")))
        .withColumn("slot", substring_index("_key", "_", -1))
    )
    prefixes = {"latency": "qos_", "avg_latency": "avg_qos_", "max_latency": "max_qos_"}
    metric_cols = {
        name: finite(col("metrics")[concat(lit(prefix), "slot")])
        for name, prefix in prefixes.items()
    }
    return slots.withColumns(metric_cols).drop("_key")


def extract_node_scores(runs: DataFrame) -> DataFrame:
    """Extract each run's finite ``qos_<i>`` metrics as ``node_index`` and ``score``. Higher scores are better."""
    return (
        runs.select("run_id", explode("metrics").alias("_key", "score"))
        .filter(
            col("_key").rlike(whole("qos_(?:0|[1-9][0-9]{0,8})")) & is_finite("score")
        )
        .select(
            "run_id",
            substring_index("_key", "_", -1).try_cast("long").alias("node_index"),
            "score",
        )
    )


def select_best_node(scores: DataFrame) -> DataFrame:
    """Return each run's highest score, the lowest node index with that score, and the standard deviation of scores."""
    summary = scores.groupBy("run_id").agg(
        count("*").cast("int").alias("node_count"),
        F.max(struct("score", (-col("node_index")).alias("precedence"))).alias("_best"),
        stddev_samp("score").alias("std_sample"),
        stddev_pop("score").alias("std_population"),
    )
    best_node_cols = [
        col("_best.score").alias("max_score"),
        (-col("_best.precedence")).alias("best_index"),
    ]
    return summary.select(
        "run_id", "node_count", *best_node_cols, "std_sample", "std_population"
    )


def recommend_node(
    runs: DataFrame,
    hosts: DataFrame,
    service_level: float = 25.0,
    interval_seconds: int = CYCLE_SECONDS,
) -> DataFrame:
    """Recommend the best host from the latest run in each check interval, if its score exceeds ``service_level``."""
    bucketed_runs = runs.withColumn(
        "check_at", ceil_time(timestamp_millis("start_time"), interval_seconds)
    )
    latest_runs = top_n_per_key(
        bucketed_runs, ["check_at"], [desc("start_time"), asc("run_id")], 1
    )
    hosts = hosts.groupBy("node_index").agg(F.min("hostname").alias("hostname"))
    return (
        latest_runs.join(
            select_best_node(extract_node_scores(latest_runs)), "run_id", "left"
        )
        .withColumn("recommend", coalesce(col("max_score") > service_level, lit(False)))
        .join(
            hosts, col("recommend") & (col("best_index") == col("node_index")), "left"
        )
        .select(
            "check_at", "run_id", "max_score", "best_index", "recommend", "hostname"
        )
    )


def _build_entry(
    kind: str, key: Column | str, metric: Column | None, param: Column | None
) -> Column:
    return struct(
        lit(kind).alias("entry_kind"),
        lit(key).alias("entry_key"),
        lit(metric).cast("double").alias("metric_value"),
        lit(param).cast("string").alias("param_value"),
    )


def metric_entry(key: Column | str, value: Column) -> Column:
    return _build_entry("metric", key, value, None)


def param_entry(key: Column | str, value: Column) -> Column:
    return _build_entry("param", key, None, value)


def indexed_key(prefix: str, index_col: str = "cluster_no") -> Column:
    """Build the key ``<prefix>_<index>``, reading the index from ``index_col``."""
    return concat(lit(f"{prefix}_"), col(index_col).cast("string"))


def to_run_entries(df: DataFrame, *entries: Column) -> DataFrame:
    """Explode each row of ``df`` into one row per given metric or param entry, keeping its ``run_id``."""
    return df.select("run_id", inline(array(*entries)))


def explode_run_entries(runs: DataFrame) -> DataFrame:
    """Explode each run's metrics and params into one row per entry."""
    key, value = col("key"), col("value")
    metrics = to_run_entries(
        runs.select("run_id", explode("metrics")), metric_entry(key, value)
    )
    return metrics.unionByName(
        to_run_entries(
            runs.select("run_id", explode("params")), param_entry(key, value)
        )
    )


def upsert_run_entries(runs: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert the published ``entries`` into ``runs``, as the tracker would when ingesting them.

    Entries with an unknown ``run_id`` create a new run, whose ``experiment`` and ``start_time`` come from the params of
    the same names.
    """

    def collect_map(kind: str) -> Column:
        entry = when(col("entry_kind") == kind, struct("entry_key", f"{kind}_value"))
        return map_from_entries(collect_list(entry)).alias(f"_{kind}s")

    def merge_maps(name: str) -> Column:
        unchanged_entries = map_filter(
            name, lambda key, _: ~map_contains_key(f"_{name}", key)
        )
        return coalesce(map_concat(unchanged_entries, f"_{name}"), name, f"_{name}")

    updates = entries.groupBy("run_id").agg(collect_map("metric"), collect_map("param"))
    merged_cols = {
        "metrics": merge_maps("metrics"),
        "params": merge_maps("params"),
        "experiment": coalesce("experiment", col("_params")["experiment"]),
        "start_time": coalesce(
            "start_time", col("_params")["start_time"].try_cast("long")
        ),
    }
    return (
        runs.join(updates, "run_id", "full")
        .withColumns(merged_cols)
        .select(*runs.columns)
    )

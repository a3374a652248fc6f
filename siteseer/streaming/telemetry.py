"""Streaming jobs for export files, metric samples and telemetry rows.

Exports can arrive hours late and must still be included. Coarse aggregates are held in Spark's state store. When
results depend on individual readings, those are stored in a table and each batch recomputes only the affected results.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    struct,
    timestamp_micros,
    unix_micros,
)

from siteseer.functions.clock import MICROS_PER_SECOND, floor_time, grid_micros
from siteseer.models.smoothing import Smoothing
from siteseer.operators import metrics
from siteseer.operators.cleaning import coerce_columns, fill_qos_defaults
from siteseer.operators.collection import NODE_CPU
from siteseer.operators.forecasts import Forecaster
from siteseer.operators.metrics import VALUE_COL
from siteseer.operators.placement import aggregate_qos_by_cluster
from siteseer.operators.sampling import get_latest_window
from siteseer.operators.timeline import merge_timeline, select_stream_latencies
from siteseer.schema import CYCLE_SECONDS, LATENCY
from siteseer.session import materialize
from siteseer.sources import exports
from siteseer.sources.ledger import FileLedger
from siteseer.sources.store import (
    AppendLog,
    MutableTable,
    bucket_by_hour,
    get_affected_hours,
)
from siteseer.streaming.landing import watch_folder
from siteseer.streaming.runner import StreamJob, start, with_optional_watermark

DEFAULT_FORECASTER = Smoothing()

_READING_KEY = ("app", "ts", "cluster_id", "pipeline_id")
_RECENCY_ORDER = ("modified_at", "file_path", "line_no")


def _get_latest_readings(lines: DataFrame, *extra_keys: str) -> DataFrame:
    latest = F.max(struct(*_RECENCY_ORDER, "latency")).alias("_newest")
    return (
        lines.groupBy(*_READING_KEY, *extra_keys)
        .agg(latest)
        .select(*_READING_KEY, "_newest.*")
    )


def _get_latest_readings_per_file(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the last line per reading key in each file, and all files with their validation ``verdict``."""
    raw_lines, file_statuses = exports.read_full_lines(
        files, ["timestamp", "cluster", "pipeline_id", LATENCY]
    )
    lines = fill_qos_defaults(
        coerce_columns(raw_lines, [LATENCY], ["ts"])
    ).withColumnRenamed(LATENCY, "latency")
    return (
        materialize(
            _get_latest_readings(lines.dropna(subset=list(_READING_KEY)), "file_path")
        ),
        file_statuses,
    )


def _get_rejected_files(file_statuses: DataFrame) -> DataFrame:
    return file_statuses.filter(col("verdict") != "full").select(
        "file_path", "verdict", "modified_at"
    )


def ingest_exports(
    files: DataFrame | str,
    output: str,
    every_seconds: int | None = None,
    quiet_seconds: int = 0,
    mirror: bool = False,
) -> StreamJob:
    """Maintain the latest latency per video stream and timestamp in ``readings``, and record the ``rejected_files``.

    Recency is determined by file modification time, not arrival order. ``files`` is a stream of complete files or a
    landing folder. For a folder, every ``.csv`` file unmodified for ``quiet_seconds`` is ingested, including empty and
    hidden files, and reingested whenever it changes. Each file's readings are then stored in ``file_readings``, so a
    reading removed from one file falls back to the next most recent. With ``mirror``, the same applies to all readings
    of a file removed from the folder.
    """
    spark = SparkSession.active() if isinstance(files, str) else files.sparkSession
    readings = MutableTable(
        spark, f"{output}/readings", _READING_KEY, bucket_by_hour("ts")
    )
    file_readings = MutableTable(
        spark,
        f"{output}/file_readings",
        [*_READING_KEY, "file_path"],
        bucket_by_hour("ts"),
    )
    rejected = MutableTable(
        spark, f"{output}/rejected_files", ["file_path"], bucket_by_hour("modified_at")
    )
    ledger = FileLedger(spark, output)

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        new_readings, file_statuses = _get_latest_readings_per_file(batch)
        rejected.upsert(_get_rejected_files(file_statuses))
        hours = readings.buckets.of(new_readings)
        readings.replace(
            _get_latest_readings(
                new_readings.unionByName(readings.read(hours))
                if readings.exists()
                else new_readings
            ),
            hours,
        )

    def refresh_readings(hours: Sequence[str]) -> None:
        if file_readings.exists():
            readings.replace(_get_latest_readings(file_readings.read(hours)), hours)

    def process_files(new_files: DataFrame) -> None:
        new_readings, file_statuses = _get_latest_readings_per_file(new_files)
        ledger.take_up(
            file_statuses,
            {file_readings: new_readings, rejected: _get_rejected_files(file_statuses)},
            refresh_readings,
        )

    def process_deletions(listing: DataFrame) -> None:
        ledger.withdraw_gone(listing, [file_readings, rejected], refresh_readings)

    if isinstance(files, str):
        has_full_header = exports.classify_header() == "full"
        deletion_handler = process_deletions if mirror else None
        query = watch_folder(
            files,
            ledger,
            has_full_header,
            process_files,
            every_seconds,
            quiet_seconds,
            deletion_handler,
        )
        return StreamJob(query, readings.read)
    return StreamJob(start(files, output, process_batch, every_seconds), readings.read)


def track_cluster_cpu(
    samples: DataFrame, output: str, seconds: int = 60, every_seconds: int | None = None
) -> StreamJob:
    """Maintain the ``usage`` table of user-mode CPU usage, in cores, per cluster and window of ``seconds``."""
    points = AppendLog(
        samples.sparkSession, f"{output}/points", buckets=bucket_by_hour("ts")
    )
    usage = MutableTable(
        samples.sparkSession,
        f"{output}/usage",
        ["window_start", "cluster_id"],
        bucket_by_hour("window_start"),
    )
    window = unix_micros(floor_time("ts", seconds))

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        new_points = points.append(
            metrics.to_series_points(batch, "cluster_id", metrics.label_digest()),
            batch_id,
        )
        affected_keys = new_points.select(
            "cluster_id", window.alias("_window")
        ).distinct()
        stored_points = points.read(get_affected_hours(new_points, seconds)).withColumn(
            "_window", window
        )
        merged = metrics.to_series_points(
            stored_points.join(affected_keys, affected_keys.columns, "left_semi"),
            "cluster_id",
            "label_digest",
        )
        totals = metrics.aggregate_by_labels(
            metrics.rate_per_period(merged, window), ["cluster_id"], NODE_CPU.combine
        )
        usage.upsert(
            totals.withColumnsRenamed(
                {"ts": "window_start", VALUE_COL: NODE_CPU.column}
            )
        )

    counters = fill_qos_defaults(samples.filter(NODE_CPU.matches()), latency=VALUE_COL)
    return StreamJob(start(counters, output, process_batch, every_seconds), usage.read)


def windowed_latency(
    telemetry: DataFrame, seconds: int, lateness: str | None
) -> DataFrame:
    """Aggregate latency per application, cluster and epoch-aligned window, updating the results as rows arrive."""
    by = [F.window("ts", f"{seconds} seconds"), "app"]
    latencies = aggregate_qos_by_cluster(
        with_optional_watermark(telemetry, "ts", lateness), by
    )
    return latencies.withColumn("window", col("window.start")).withColumnRenamed(
        "window", "window_start"
    )


def track_cluster_latency(
    telemetry: DataFrame,
    output: str,
    seconds: int = CYCLE_SECONDS,
    lateness: str | None = None,
    every_seconds: int | None = None,
) -> StreamJob:
    """Maintain the ``latencies`` table of mean and max latency per application, cluster and window of ``seconds``."""
    key_cols = ["window_start", "app", "cluster_id"]
    latencies = MutableTable(
        telemetry.sparkSession,
        f"{output}/latencies",
        key_cols,
        bucket_by_hour("window_start"),
    )
    updates = windowed_latency(telemetry, seconds, lateness)
    query = start(
        updates,
        output,
        lambda batch, batch_id: latencies.upsert(batch),
        every_seconds,
        "update",
    )
    return StreamJob(query, latencies.read)


def forecast_latency(
    telemetry: DataFrame,
    output: str,
    forecaster: Forecaster = DEFAULT_FORECASTER,
    seq_len: int = 10,
    cycle: int = CYCLE_SECONDS,
    lookback: int = 2 * CYCLE_SECONDS,
    every_seconds: int | None = None,
) -> StreamJob:
    """Maintain ``forecasts`` of each application's next latency per cycle, using the preceding ``lookback`` seconds."""
    by = ["app", "cycle_at"]
    sums = AppendLog(
        telemetry.sparkSession, f"{output}/sums", buckets=bucket_by_hour("ts")
    )
    forecasts = MutableTable(
        telemetry.sparkSession, f"{output}/forecasts", by, bucket_by_hour("cycle_at")
    )

    def explode_cycles(df: DataFrame) -> DataFrame:
        start_micros = unix_micros("ts") + 1
        cycles = df.withColumn(
            "cycle_at",
            explode(
                grid_micros(
                    start_micros, start_micros + lookback * MICROS_PER_SECOND, cycle
                )
            ),
        )
        return cycles.withColumn("cycle_at", timestamp_micros("cycle_at"))

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        totals = batch.groupBy("app", "cluster_id", "ts").agg(
            F.sum("latency").alias("total"), count("*").alias("n")
        )
        new_sums = sums.append(totals, batch_id)
        stored_sums = sums.read(get_affected_hours(new_sums, lookback))
        means = stored_sums.groupBy("app", "cluster_id", "ts").agg(
            (F.sum("total") / F.sum("n")).alias("latency")
        )
        affected_means = explode_cycles(means).join(
            explode_cycles(new_sums).select(*by).distinct(), by, "left_semi"
        )
        timeline = merge_timeline(affected_means, by)
        windows = get_latest_window(
            timeline, by, ["ts"], col("latency"), seq_len, newest=["ts", "cluster_id"]
        )
        origin = col("ts").alias("origin_ts")
        prediction = col("forecast")[0].alias("predicted_latency")
        forecasts.upsert(
            forecaster(windows, 1).select(*by, origin, "cluster_id", prediction)
        )

    return StreamJob(
        start(select_stream_latencies(telemetry), output, process_batch, every_seconds),
        forecasts.read,
    )

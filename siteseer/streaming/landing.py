"""Landing folder streams: each version of an export file is ingested once or recorded with a rejection reason."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.streaming import StreamingQuery

from siteseer.functions.quality import DEFAULT_THRESHOLDS, Thresholds
from siteseer.operators import placement
from siteseer.session import materialize_columns, new_scratch_path
from siteseer.sources import exports, landing
from siteseer.sources.ledger import FileLedger
from siteseer.sources.store import MutableTable, bucket_by_hour
from siteseer.streaming.runner import StreamJob, start


def watch_folder(
    folder: str,
    ledger: FileLedger,
    header_filter: Column,
    process_files: Callable[[DataFrame], None],
    every_seconds: int | None,
    quiet_seconds: int,
    process_deletions: Callable[[DataFrame], None] | None = None,
) -> StreamingQuery:
    """Poll ``folder`` and call ``process_files`` with the ``.csv`` files that ``ledger`` reports as pending.

    A file must be unmodified for ``quiet_seconds``, and its body is read only if it matches ``header_filter``. Spark's
    file source skips empty files and some file names, and never rereads a file that has grown, so the stream here is
    only a timer. ``process_deletions`` is called with the folder listing after new files are ingested, so the rows of
    a renamed file are never temporarily missing.
    """
    spark = ledger.table.spark
    landing.require_folder(spark, folder)

    def poll_folder(tick: DataFrame, batch_id: str) -> None:
        listing = exports.list_folder(spark, folder)
        pending = ledger.due(exports.filter_stable_files(listing, quiet_seconds))
        is_idle = ledger.table.exists() and pending.isEmpty()
        if not is_idle and ledger.has_news(
            files := landing.with_file_contents(pending, folder, header_filter)
        ):
            process_files(files)
        if process_deletions is not None:
            process_deletions(listing)

    ticks = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start(ticks, new_scratch_path(spark, "ticks"), poll_folder, every_seconds)


def decide_landed_files(
    folder: str,
    sites: DataFrame,
    services: DataFrame,
    output: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    every_seconds: int | None = None,
    quiet_seconds: int = 0,
    mirror: bool = False,
) -> StreamJob:
    """Compute migration decisions from the latencies in each ``.csv`` file that lands under ``folder``.

    Maintains the ``latencies`` and ``decisions`` tables, and records every processed file in ``files``, with a
    ``reason`` if it was rejected. Modified files are reprocessed. When files are written in place, ``quiet_seconds``
    prevents a partial file from triggering a migration. With ``mirror``, deleting a file also deletes its decisions.
    """
    spark = sites.sparkSession
    key_cols = ["file_path", "cluster_id"]
    file_cols = ["file_path", "app", "modified_at"]
    ledger = FileLedger(spark, output)
    reason = coalesce("problem", exports.skip_reason(["cluster"]))
    latencies = MutableTable(
        spark, f"{output}/latencies", key_cols, bucket_by_hour("modified_at")
    )
    decisions = MutableTable(
        spark, f"{output}/decisions", key_cols, bucket_by_hour("modified_at")
    )

    def process_files(files: DataFrame) -> None:
        lines = exports.read_latencies(files.filter(reason.isNull()))
        means = materialize_columns(
            placement.aggregate_qos_by_cluster(lines, file_cols).withColumnRenamed(
                "avg_latency", "latency"
            )
        )
        outcome = when(col("migrate"), "migrate").otherwise("stay").alias("outcome")
        new_decisions = placement.decide_migrations(means, sites, services, thresholds)
        new_decisions = materialize_columns(
            new_decisions.select(
                *file_cols, "cluster_id", "latency", outcome, "destination"
            )
        )
        file_statuses = (
            files.filter(col("lines_before") == 0)
            .withColumn("reason", reason)
            .drop("file_text", "lines_before")
        )
        ledger.take_up(file_statuses, {latencies: means, decisions: new_decisions})

    def read_outcomes() -> DataFrame:
        default_outcome = when(col("reason").isNull(), "no decision").otherwise(
            "rejected"
        )
        file_decisions = ledger.table.read().join(
            decisions.read().drop("app"), "file_path", "left"
        )
        outcome = coalesce("outcome", default_outcome).alias("outcome")
        return file_decisions.select(
            *key_cols, "app", "latency", outcome, "destination"
        )

    process_deletions = (
        partial(ledger.withdraw_gone, tables=[latencies, decisions]) if mirror else None
    )
    query = watch_folder(
        folder,
        ledger,
        reason.isNull(),
        process_files,
        every_seconds,
        quiet_seconds,
        process_deletions,
    )
    return StreamJob(query, read_outcomes)

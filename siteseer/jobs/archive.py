"""Append-only archive of scored rows. Each write advances the watermark, and existing rows are never updated."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lit,
    struct,
    unix_micros,
    when,
)

from siteseer.functions.clock import from_micros
from siteseer.operators.cleaning import select_configured_columns
from siteseer.operators.history import BUCKET_SECONDS, resampled_history
from siteseer.operators.scoring import prepare_scored_table
from siteseer.operators.series import (
    ROW_NO,
    RunningAggregate,
    SeriesSpec,
    dedup_ordered,
    join_null_safe,
    sort_series,
)
from siteseer.schema import DEFAULT_SPEC, EXPORT_KEY, MEASURES, TelemetrySpec
from siteseer.session import create_local_df, materialize
from siteseer.sources.store import (
    AppendLog,
    bucket_by_day,
    compute_content_hash,
    csv_format,
    overwrite,
)

ARCHIVE_KEY = ("ts", "cluster_id")
REJECTIONS_SCHEMA = "batch_no bigint, reason string"

REASON_EMPTY = "no rows"
REASON_STALE = "nothing newer than the archive"
REASON_SCHEMA_MISMATCH = "columns or types differ from the archive"

# Broadcast up to this many batch numbers to avoid shuffling the history on a low-cardinality join key.
_SMALL_BATCH_COUNT = 1_000_000


class BatchRejectedError(ValueError):
    """Raised when the archive rejects a batch. The message is the rejection reason."""


def archive_table(spark: SparkSession, output: str) -> AppendLog:
    return AppendLog(spark, f"{output}/archive", ARCHIVE_KEY, bucket_by_day("ts"))


def _matches_archive_schema(batch_df: DataFrame, archive: AppendLog) -> bool:
    return not archive.exists() or dict(batch_df.dtypes) == dict(
        archive.read([]).dtypes
    )


def get_watermark_micros(archive: AppendLog) -> int | None:
    """Return the archive's latest timestamp in epoch microseconds, or None if it is empty. Every write advances it."""
    days = archive.during()
    return (
        archive.read(days[-1:]).agg(unix_micros(F.max("ts"))).first()[0]
        if days
        else None
    )


def _add(
    df: DataFrame, archive: AppendLog, min_ts_micros: int, tag: str | None = None
) -> None:
    archive.append(archive.unseen(df, archive.during(from_micros(min_ts_micros))), tag)


def append_archive(
    batch_df: DataFrame, archive: AppendLog, tag: str | None = None
) -> None:
    """Append the batch's rows with new keys, or raise :class:`BatchRejectedError`. ``batch_df`` is read twice."""
    if not _matches_archive_schema(batch_df, archive):
        raise BatchRejectedError(REASON_SCHEMA_MISMATCH)
    min_ts_micros, max_ts_micros = batch_df.agg(
        unix_micros(F.min("ts")), unix_micros(F.max("ts"))
    ).first()
    if max_ts_micros is None:
        raise BatchRejectedError(REASON_EMPTY)
    watermark_micros = get_watermark_micros(archive)
    if watermark_micros is not None and max_ts_micros <= watermark_micros:
        raise BatchRejectedError(REASON_STALE)
    _add(batch_df, archive, min_ts_micros, tag)


def score_and_archive(
    telemetry: DataFrame,
    output: str,
    spec: TelemetrySpec = DEFAULT_SPEC,
    zero_idle: bool = False,
) -> DataFrame:
    """Clean and score unprocessed exports, append them to the archive, and return the archive.

    Exports are recorded in ``consumed`` only after the archive is written, so a failure or rejection loses no input.
    The write is tagged with a hash of its exports, so a run interrupted between the two steps is completed by the next.
    An export that has gained rows since it was consumed is reprocessed.
    """
    archive = archive_table(telemetry.sparkSession, output)
    consumed_log = AppendLog(
        telemetry.sparkSession, f"{output}/consumed", [*EXPORT_KEY, "last_row_id"]
    )
    pending_df = select_configured_columns(telemetry, spec)
    new_exports_df = materialize(
        consumed_log.unseen(
            pending_df.groupBy(*EXPORT_KEY).agg(F.max("row_id").alias("last_row_id"))
        )
    )
    if consumed_log.exists():
        pending_df = join_null_safe(
            pending_df, new_exports_df.select(*EXPORT_KEY), EXPORT_KEY, "left_semi"
        )
    tag = compute_content_hash(new_exports_df)
    if not archive.has_batch(tag, archive.during()[-1:]):
        append_archive(
            materialize(prepare_scored_table(pending_df, spec, zero_idle)), archive, tag
        )
    consumed_log.append(new_exports_df)
    return archive.read()


def merge_batches(history: DataFrame, output: str) -> DataFrame:
    """Merge the batches of ``history`` into the archive in ascending ``batch_no`` order, and return the archive.

    Equivalent to appending the batches one at a time, but uses a single write: a batch is accepted if and only if it
    advances the watermark. Rejected batches are logged once in ``refusals``, unless an earlier run accepted them.
    """
    spark = history.sparkSession
    archive = archive_table(spark, output)
    rejection_log = AppendLog(spark, f"{output}/refusals", ["batch_no", "reason"])
    if not _matches_archive_schema(history, archive):
        mismatched_df = history.select(
            col("batch_no").cast("long"), lit(REASON_SCHEMA_MISMATCH).alias("reason")
        )
        rejection_log.insert_new(mismatched_df.distinct())
        return archive.read()

    batch_status_df = materialize(
        _flag_accepted_batches(history, lit(get_watermark_micros(archive)))
    )
    batch_count, min_ts_micros = batch_status_df.agg(
        count("*"), F.min(when(col("accepted"), col("oldest")))
    ).first()
    stale_df = batch_status_df.filter(~col("accepted")).select(
        "batch_no", lit(REASON_STALE).alias("reason")
    )
    if archive.exists():
        stale_df = stale_df.join(
            archive.read().select("batch_no").distinct(), "batch_no", "left_anti"
        )
    rejection_log.insert_new(
        stale_df
        if batch_count
        else create_local_df(spark, [(None, REASON_EMPTY)], REJECTIONS_SCHEMA)
    )
    if min_ts_micros is not None:
        accepted_df = batch_status_df.filter("accepted").select("batch_no")
        accepted_rows_df = history.join(
            (
                broadcast(accepted_df)
                if batch_count <= _SMALL_BATCH_COUNT
                else accepted_df
            ),
            "batch_no",
            "left_semi",
        )
        _add(
            dedup_ordered(accepted_rows_df, ARCHIVE_KEY, ["batch_no"]),
            archive,
            min_ts_micros,
        )
    return archive.read() if archive.exists() else history.filter(lit(False))


def _flag_accepted_batches(history: DataFrame, watermark_micros: Column) -> DataFrame:
    batches_df = history.groupBy("batch_no").agg(
        unix_micros(F.min("ts")).alias("oldest"),
        unix_micros(F.max("ts")).alias("newest"),
    )
    rank_key = struct("newest", (-col(ROW_NO)).alias("precedence"))
    running_max_df = SeriesSpec.of(batches_df, [], ["batch_no"]).running(
        batches_df, {"_record": RunningAggregate("max", rank_key)}
    )
    is_after_watermark = coalesce(col("newest") > watermark_micros, lit(True))
    return running_max_df.select(
        "batch_no",
        "oldest",
        ((col("_record") == rank_key) & is_after_watermark).alias("accepted"),
    )


def export_model_input(
    history: DataFrame,
    output: str,
    keys: Sequence[str] = ("cluster_id",),
    features: Sequence[str] = MEASURES,
    seconds: int = BUCKET_SECONDS,
) -> DataFrame:
    """Resample the history and overwrite ``model_input`` with CSV files sorted by key and time, in file name order."""
    resampled_df, series_spec = resampled_history(history, features, keys, seconds)
    model_input_df = materialize(
        series_spec.number(resampled_df).select(
            *keys, "ts", ROW_NO, "source_rows", *features
        )
    )
    overwrite(sort_series(model_input_df, keys), f"{output}/model_input", csv_format())
    return model_input_df

"""Ingestion jobs that extract telemetry from metric samples and load the resulting export files."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    regexp_extract,
    struct,
)

from siteseer.functions.parsing import EPOCH_SECONDS_PATTERN, parse_time
from siteseer.operators import collection
from siteseer.operators.collection import DEFAULT_SELECTIONS, MetricSelection
from siteseer.operators.series import RunningAggregate, SeriesSpec, sort_series
from siteseer.schema import DEFAULT_SPEC, STEP_SECONDS, TelemetrySpec
from siteseer.session import materialize, materialize_columns
from siteseer.sources import dumps, exports, landing, staging
from siteseer.sources.files import move, write_text
from siteseer.sources.headers import diagnose_headers
from siteseer.sources.ledger import FileLedger
from siteseer.sources.store import (
    MutableTable,
    bucket_by_day,
    csv_format,
    overwrite_and_read,
    write_table,
)


def write_run_snapshot(
    wide_df: DataFrame,
    output: str,
    run_at: datetime,
    spec: TelemetrySpec = DEFAULT_SPEC,
) -> str:
    """Write wide-format telemetry to ``run_at_<epoch>`` as an export with the full header, and return that folder.

    Files are staged and published only after the write succeeds; other runs are not affected. A retry for the same
    ``run_at`` reuses the file names, so loaders treat its output as updates to files they already track.
    Leftover files from an earlier attempt are overwritten with header-only files.
    """
    renamed_df = exports.to_export_columns(wide_df)
    header = exports.get_header_layouts(spec)["full"]
    padded_df = renamed_df.withColumns(
        {
            name: lit(None).cast("double")
            for name in header
            if name not in renamed_df.columns
        }
    )
    export_df = padded_df.withColumns(
        {name: col(name).try_cast("long") for name in spec.status_times}
    ).select(*header, *[name for name in renamed_df.columns if name not in header])
    spark = wide_df.sparkSession
    folder = f"{output}/run_at_{int(run_at.timestamp())}"
    staging_path = staging.new_staging_path(folder)
    # Sort usage rows first: in an export, a timestamp whose last row has no stream is treated as idle.
    write_table(
        sort_series(export_df, ["cluster"], ["timestamp", "pipeline_id"]),
        staging_path,
        csv_format(exports.SEPARATOR),
    )
    for index, name in enumerate(
        sorted(staging.list_spark_outputs(spark, staging_path))
    ):
        move(spark, f"{staging_path}/{name}", f"{staging_path}/part-{index:05}.csv")
    existing_files = staging.list_spark_outputs(spark, folder)
    for name in set(existing_files) - set(
        staging.list_spark_outputs(spark, staging_path)
    ):
        write_text(
            spark,
            f"{staging_path}/{name}",
            exports.SEPARATOR.join(export_df.columns) + "\n",
        )
    staging.publish(spark, staging_path, folder, existing_files)
    return folder


def collect_snapshot(
    samples: DataFrame,
    output: str,
    start: datetime | None = None,
    end: datetime | None = None,
    step: int = STEP_SECONDS,
    selections: Sequence[MetricSelection] = DEFAULT_SELECTIONS,
    run_at: datetime | None = None,
) -> DataFrame:
    """Extract wide-format telemetry for ``[start, end]`` from metric samples and write it as the ``run_at`` snapshot."""
    wide_df = materialize(
        collection.collect_telemetry(samples, selections, step, start, end)
    )
    write_run_snapshot(wide_df, output, run_at or datetime.now(UTC))
    return wide_df


def audit_headers(
    folder: str,
    output: str,
    spec: TelemetrySpec = DEFAULT_SPEC,
    separator: str = exports.SEPARATOR,
) -> DataFrame:
    """Validate the header of every export in a folder and report any errors that prevent loading.

    Only the first line of each file is read, so cost scales with file count rather than file size. Returns the stored
    ``headers`` table. ``faults`` summarises the blocked files, bytes and modification times per application and error.
    """
    files_with_headers = landing.with_headers(
        exports.list_folder(SparkSession.active(), folder), folder
    )
    headers_df = overwrite_and_read(
        diagnose_headers(files_with_headers, spec, separator), f"{output}/headers"
    )
    fault_summary_df = (
        headers_df.withColumn("fault", explode("faults"))
        .groupBy("app", "fault")
        .agg(
            count("*").alias("files"),
            F.sum("size_bytes").alias("size_bytes"),
            F.min("modified_at").alias("first_at"),
            F.max("modified_at").alias("last_at"),
            max_by("file_path", struct("modified_at", "file_path")).alias(
                "newest_file"
            ),
        )
    )
    overwrite_and_read(fault_summary_df, f"{output}/faults")
    return headers_df


def load_exports(
    files: DataFrame | str,
    output: str,
    spec: TelemetrySpec = DEFAULT_SPEC,
    separator: str = exports.SEPARATOR,
) -> DataFrame:
    """Load exports into ``rows`` with strict validation, recording ``rejected_files`` and bad lines in ``quarantine``.

    As in the other loaders, ``files`` is a folder path or a file table. Only the header of a rejected file is read.
    """
    files = exports.resolve_file_table(
        files, wanted=exports.has_accepted_header(spec, separator)
    )
    valid_df, invalid_df, file_status_df = exports.scan_strict(files, spec, separator)
    overwrite_and_read(
        file_status_df.filter(~col("accepted")).select("file_path", "verdict"),
        f"{output}/rejected_files",
    )
    overwrite_and_read(invalid_df, f"{output}/quarantine")
    return overwrite_and_read(valid_df, f"{output}/rows")


def salvage_exports(
    files: DataFrame | str,
    output: str,
    spec: TelemetrySpec = DEFAULT_SPEC,
    separator: str = exports.SEPARATOR,
) -> DataFrame:
    """Read exports with mixed schemas on a best-effort basis, and record ``skipped_files`` with the reason for each."""
    files = exports.resolve_file_table(
        files, wanted=exports.has_column("timestamp", separator)
    )
    parsed_df, skipped_df = exports.scan_tolerant(files, spec, separator)
    overwrite_and_read(skipped_df, f"{output}/skipped_files")
    return parsed_df


def backfill_dumps(
    folder: str,
    output: str,
    spec: TelemetrySpec = DEFAULT_SPEC,
    separator: str = exports.SEPARATOR,
) -> DataFrame:
    """Overwrite ``rows`` with the typed, deduplicated rows from a folder of dumps, counting occurrences in ``copies``.

    Dumps may be any size and must contain the timestamp, cluster and usage columns, in any order. Files that are
    unreadable or missing a required column are listed in ``skipped_files``. Invalid lines go to ``quarantine``.
    """
    scan = dumps.scan_csv(
        SparkSession.active(),
        folder,
        spec,
        separator,
        [*exports.COLUMN_RENAMES, *spec.usage],
    )
    overwrite_and_read(scan.skipped, f"{output}/skipped_files")
    overwrite_and_read(scan.bad_lines, f"{output}/quarantine")
    return overwrite_and_read(
        scan.rows.groupBy(*scan.rows.columns).agg(count("*").alias("copies")),
        f"{output}/rows",
    )


def load_telemetry(
    files: DataFrame | str,
    output: str,
    spec: TelemetrySpec = DEFAULT_SPEC,
    separator: str = exports.SEPARATOR,
    quiet_seconds: int = 0,
    mirror: bool = False,
) -> DataFrame:
    """Incrementally load valid rows from new and modified exports into ``telemetry``, the input to the cleaning jobs.

    Those jobs depend on load order, so ``row_id`` numbers the lines in order of export time and file path. The export
    time, ``run_at``, is parsed from the ``run_at_<epoch>`` folder and falls back to the file's modification time. A
    file is loaded once it has been unmodified for ``quiet_seconds``; if it changes later, its rows are replaced. Each
    file is recorded in the ``files`` table with its header validation result, and invalid lines go to ``quarantine``.
    With ``mirror``, a file's rows are deleted once it is no longer present in the ``files`` argument.
    """
    spark = SparkSession.active()
    ledger = FileLedger(spark, output)
    telemetry = MutableTable(
        spark, f"{output}/telemetry", buckets=bucket_by_day("run_at")
    )
    quarantine = MutableTable(
        spark, f"{output}/quarantine", buckets=bucket_by_day("run_at")
    )

    def filter_pending_files(listing_df: DataFrame) -> DataFrame:
        return ledger.due(exports.filter_stable_files(listing_df, quiet_seconds))

    if mirror:
        current_files = (
            exports.list_folder(spark, files) if isinstance(files, str) else files
        )
        ledger.withdraw_gone(current_files, [telemetry, quarantine])
    files = exports.resolve_file_table(
        files,
        choose=filter_pending_files,
        wanted=exports.has_accepted_header(spec, separator),
    )
    valid_df, invalid_df, file_status_df = exports.scan_strict(files, spec, separator)
    if telemetry.exists() and not ledger.has_news(file_status_df):
        return telemetry.read()

    run_epoch = regexp_extract(
        "file_path", f"(?:^|/)run_at_({EPOCH_SECONDS_PATTERN})/", 1
    )
    line_counts_df = valid_df.groupBy("file_path").agg(F.max("line_no").alias("_lines"))
    file_runs_df = file_status_df.withColumn(
        "run_at", coalesce(parse_time(run_epoch), "modified_at")
    )
    file_stats_df = file_runs_df.join(line_counts_df, "file_path", "left").fillna(
        0, "_lines"
    )
    offsets_df = SeriesSpec.of(file_runs_df, [], ["run_at", "file_path"]).running(
        file_stats_df, {"_end": RunningAggregate("sum", col("_lines"))}
    )
    max_row_id = (
        ledger.table.read().agg(F.max("last_row_id")).first()[0]
        if ledger.table.exists()
        else None
    )
    offsets_df = materialize_columns(
        offsets_df.withColumn("last_row_id", col("_end") + (max_row_id or 0))
    )
    row_id = col("last_row_id") - col("_lines") + col("line_no")
    outputs = {
        telemetry: valid_df.join(offsets_df, "file_path")
        .withColumn("row_id", row_id)
        .select(*spec.types, "file_path"),
        quarantine: invalid_df.join(
            offsets_df.select("file_path", "run_at"), "file_path"
        ),
    }
    ledger.take_up(offsets_df.select(*file_status_df.columns, "last_row_id"), outputs)
    return telemetry.read()

"""Readers for metric exports: delimited text files whose headers, line endings and fields may be malformed.

Spark's CSV reader applies one schema to all files by position and does not preserve line numbers, so exports are
loaded as a file table ``(file_path, app, modified_at, file_text)`` and split into lines and fields with column
expressions. When read from a folder, the table also has ``size_bytes`` and ``problem``, and a large file has one row
per chunk.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    array_remove,
    array_size,
    coalesce,
    col,
    contains,
    current_timestamp,
    explode,
    get,
    lit,
    make_valid_utf8,
    map_from_arrays,
    nanvl,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    trim,
    when,
)

from siteseer.functions.clock import add_seconds
from siteseer.functions.numbers import all_of
from siteseer.functions.parsing import (
    DATETIME_PATTERN,
    EPOCH_SECONDS_PATTERN,
    NUMBER_PATTERN,
    null_if_empty,
    parse_decimal,
    parse_time,
    whole,
)
from siteseer.operators.cleaning import coerce_columns
from siteseer.schema import DEFAULT_SPEC, LATENCY, TelemetrySpec
from siteseer.session import materialize_columns
from siteseer.sources import landing

SEPARATOR = ";"

# Maps key column names in export files to their names in tables.
COLUMN_RENAMES = {"timestamp": "ts", "cluster": "cluster_id"}

TEXT_COLUMNS = ("cluster", "pipeline_id")
ACCEPTED_LAYOUTS = ("full", "usage_only")

LARGE_FILE_BYTES = 4 * 1024 * 1024

_CSV_SCAN_OPTIONS = {"recursiveFileLookup": "true", "pathGlobFilter": "*.csv"}
_LISTING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


class StrictScan(NamedTuple):
    """Scan result: typed ``rows``, ``bad_lines`` with a ``reason`` each, and header ``verdicts`` for all files."""

    rows: DataFrame
    bad_lines: DataFrame
    verdicts: DataFrame


def get_header_layouts(spec: TelemetrySpec = DEFAULT_SPEC) -> dict[str, list[str]]:
    """Return the header layouts an exporter can write, depending on which metric types are available."""
    keys = list(COLUMN_RENAMES)
    stream = ["pipeline_id", *spec.status]
    usage = list(spec.usage)
    return {
        "full": keys + stream + usage,
        "usage_only": keys + usage,
        "status_only": keys + stream,
        "keys_only": keys,
    }


def list_folder(spark: SparkSession, folder: str, app: str | None = None) -> DataFrame:
    """List metadata for all ``.csv`` files under ``folder``. ``app`` defaults to the top-level subfolder name."""
    app_col = substring_index("file_path", "/", 1) if app is None else lit(app)
    listing_df = filter_csv_files(landing.list_files(spark, folder))
    return listing_df.select(
        "file_path", app_col.alias("app"), "modified_at", "size_bytes"
    )


def filter_stable_files(files: DataFrame, seconds: int) -> DataFrame:
    """Keep files that have not been modified for at least ``seconds``."""
    return (
        files.filter(col("modified_at") <= add_seconds(current_timestamp(), -seconds))
        if seconds
        else files
    )


def scan_folder(spark: SparkSession, folder: str, app: str | None = None) -> DataFrame:
    """Return the files from :func:`list_folder` with their contents."""
    return landing.with_file_contents(list_folder(spark, folder, app), folder)


def resolve_file_table(
    source: DataFrame | str,
    app: str | None = None,
    choose: Callable[[DataFrame], DataFrame] = lambda files: files,
    wanted: Column | None = None,
) -> DataFrame:
    """Return a file table from a DataFrame or a folder path. ``app`` filters a DataFrame or labels a folder's files.

    ``choose`` selects files by path, modification time and size. For a folder, only the selected files are opened,
    and only those whose first line satisfies ``wanted`` are read in full.
    """
    if isinstance(source, str):
        selected_df = choose(
            materialize_columns(list_folder(SparkSession.active(), source, app))
        )
        return landing.with_file_contents(selected_df, source, wanted)
    return choose(
        _add_missing_file_columns(
            source if app is None else source.filter(col("app") == app)
        )
    )


def _add_missing_file_columns(files: DataFrame) -> DataFrame:
    defaults = {
        "size_bytes": (None, "long"),
        "problem": (None, "string"),
        "lines_before": (0, "long"),
    }
    missing = {
        name: lit(value).cast(dtype)
        for name, (value, dtype) in defaults.items()
        if name not in files.columns
    }
    return files.withColumns(missing)


def stream_folder(
    spark: SparkSession,
    folder: str,
    app: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream files as they arrive using Spark's file source, with contents as in :func:`scan_folder`.

    Spark skips empty files and names that start with ``_`` or ``.``. To include them, pass the folder path to the
    job instead.
    """
    reader = spark.readStream.format("binaryFile").schema(_LISTING_SCHEMA)
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    reader = reader.options(**_CSV_SCAN_OPTIONS, maxFileAge="36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _to_file_table(
        reader.load(landing.require_folder(spark, folder)), folder, app
    )


def _to_file_table(listing_df: DataFrame, folder: str, app: str | None) -> DataFrame:
    root = landing.require_folder(listing_df.sparkSession, folder)
    relative_path = substr("path", lit(len(root) + 2))
    text = make_valid_utf8(col("content").cast("string"))
    return listing_df.select(
        relative_path.alias("file_path"),
        (substring_index(relative_path, "/", 1) if app is None else lit(app)).alias(
            "app"
        ),
        col("modificationTime").alias("modified_at"),
        when(
            ~substring_index(text, "\n", 1).contains(landing.REPLACEMENT_CHAR), text
        ).alias("file_text"),
    )


def filter_csv_files(files: DataFrame) -> DataFrame:
    return files.filter(col("file_path").endswith(".csv"))


def latest_files(files: DataFrame) -> DataFrame:
    """Return each application's most recently modified export, selected from metadata without using file contents."""
    latest_df = (
        filter_csv_files(files)
        .groupBy("app")
        .agg(F.max(struct("modified_at", "file_path")).alias("_newest"))
    )
    return files.join(latest_df.select("_newest.file_path"), "file_path", "left_semi")


def first_line() -> Column:
    line = substring_index("file_text", "\n", 1)
    return when(
        contains("file_text", lit("\n")), regexp_replace(line, r"\r\z", "")
    ).otherwise(line)


def _lines() -> Column:
    return split(replace("file_text", lit("\r\n"), lit("\n")), "\n")


def split_fields(line: Column | str, separator: str) -> Column:
    return split(line, re.escape(separator))


def data_lines(files: DataFrame) -> DataFrame:
    """Explode files into one row per ``line``, excluding the header."""
    return (
        files.select("*", posexplode(_lines()).alias("_index", "line"))
        .filter("_index > 0")
        .drop("file_text")
    )


def _parse_in_one_pass(
    files: DataFrame, should_parse: Column, columns: Sequence[Column], separator: str
) -> tuple[DataFrame, DataFrame]:
    """Return the parsed data lines of files matching ``should_parse`` and the metadata of all files, in one read.

    ``columns`` may reference ``line``, ``_fields`` and any file metadata column. The pass materializes one row per
    file and per line. Parsing of large files is deferred until their lines are repartitioned across the cluster.
    """
    files = _add_missing_file_columns(files)
    metadata_cols = [
        name for name in files.columns if name not in ("file_text", "lines_before")
    ]
    is_header = col("line_no") == 1
    lines_or_placeholder = when(should_parse, _lines()).otherwise(lit([""]))
    lines = (
        files.withColumn("_large", octet_length("file_text") > LARGE_FILE_BYTES)
        .select(
            *metadata_cols,
            "lines_before",
            "_large",
            posexplode(lines_or_placeholder).alias("_index", "line"),
        )
        .withColumn("line_no", col("lines_before") + col("_index") + 1)
        .filter(is_header | ((col("_index") > 0) & (col("line") != "")))
        .withColumn("_file", when(is_header, struct(*metadata_cols)))
        .withColumn(
            "_waiting",
            when(col("_large") & ~is_header, struct(*metadata_cols, "line_no", "line")),
        )
        .withColumn("line", when(~col("_large") & ~is_header, col("line")))
    )
    output_cols = ["file_path", "line_no", *columns]
    staged_df = materialize_columns(
        with_split_fields(lines, separator).select(*output_cols, "_file", "_waiting")
    )
    is_deferred = col("_waiting.line_no").isNotNull()
    parsed_df = staged_df.filter(~is_header & ~is_deferred).drop("_file", "_waiting")
    deferred_df = staged_df.filter(is_deferred).select("_waiting.*")
    if not deferred_df.isEmpty():
        repartitioned_df = with_split_fields(
            deferred_df.repartition("file_path", "line_no"), separator
        )
        parsed_df = parsed_df.unionByName(
            materialize_columns(repartitioned_df.select(*output_cols))
        )
    return parsed_df, staged_df.filter(is_header).select("_file.*")


def classify_header(
    spec: TelemetrySpec = DEFAULT_SPEC, separator: str = SEPARATOR
) -> Column:
    """Return the name of a file's header layout, or ``unreadable``, ``empty`` or ``other``."""
    layout_by_header = {
        separator.join(names): name for name, names in get_header_layouts(spec).items()
    }
    layout_map = map_from_arrays(
        lit(list(layout_by_header)), lit(list(layout_by_header.values()))
    )
    text = col("file_text")
    layout = coalesce(layout_map[trim(first_line())], lit("other"))
    return when(text.isNull(), "unreadable").when(text == "", "empty").otherwise(layout)


def has_accepted_header(
    spec: TelemetrySpec = DEFAULT_SPEC, separator: str = SEPARATOR
) -> Column:
    return classify_header(spec, separator).isin(*ACCEPTED_LAYOUTS)


def validate_headers(
    files: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC, separator: str = SEPARATOR
) -> DataFrame:
    """Return one row per export with its header ``verdict``, ``accepted`` flag and data line count."""
    line_count = array_size(array_remove(_lines(), "")) - (first_line() != "").cast(
        "int"
    )
    counts_df = with_header_verdicts(files, spec, separator).withColumn(
        "data_lines", coalesce(line_count, lit(0)).cast("long")
    )
    group_cols = ["file_path", "verdict", "accepted"]
    if "lines_before" in files.columns:
        return counts_df.groupBy(*group_cols).agg(
            F.sum("data_lines").alias("data_lines")
        )
    return counts_df.select(*group_cols, "data_lines")


def with_header_verdicts(
    files: DataFrame, spec: TelemetrySpec, separator: str
) -> DataFrame:
    """Add ``verdict`` and ``accepted`` to CSV files. If a file could not be read, its ``problem`` is the verdict."""
    verdict = coalesce("problem", classify_header(spec, separator))
    classified_df = filter_csv_files(_add_missing_file_columns(files)).withColumn(
        "verdict", verdict
    )
    return classified_df.withColumn("accepted", col("verdict").isin(*ACCEPTED_LAYOUTS))


def cast_field(name: str, field: Column, spec: TelemetrySpec) -> Column:
    """Cast a raw field to the declared type of column ``name``. NaN becomes null; infinities are preserved."""
    if name in TEXT_COLUMNS:
        return field
    is_time = name in ("timestamp", *spec.status_times)
    return parse_time(field) if is_time else nanvl(field.try_cast("double"), lit(None))


def scan_strict(
    files: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC, separator: str = SEPARATOR
) -> StrictScan:
    """Load the exports that have an accepted header, reading each file once."""
    full, usage_only = (get_header_layouts(spec)[name] for name in ACCEPTED_LAYOUTS)
    time_cols = ("timestamp", *spec.status_times)
    escaped_sep = re.escape(separator)
    is_full = col("verdict") == "full"

    def is_well_formed(header: Sequence[str]) -> Column:
        patterns = dict.fromkeys(TEXT_COLUMNS, f"[^{escaped_sep}]+") | dict.fromkeys(
            time_cols, f"{EPOCH_SECONDS_PATTERN}|{DATETIME_PATTERN}"
        )
        return col("line").rlike(
            whole(
                escaped_sep.join(
                    f"(?:{patterns.get(name, NUMBER_PATTERN)})?" for name in header
                )
            )
        )

    def get_field(name: str) -> Column:
        position = when(is_full, full.index(name)).otherwise(
            usage_only.index(name) if name in usage_only else None
        )
        return null_if_empty(get("_fields", position))

    def parse_field(name: str) -> Column:
        return cast_field(name, get_field(name), spec)

    reason = (
        when(
            size("_fields") != when(is_full, len(full)).otherwise(len(usage_only)),
            "wrong number of fields",
        )
        .when(col("line").contains(landing.REPLACEMENT_CHAR), "not UTF-8")
        .when(
            ~when(is_full, is_well_formed(full)).otherwise(is_well_formed(usage_only)),
            "malformed value",
        )
        .when(
            ~all_of(
                get_field(name).isNull() | parse_field(name).isNotNull()
                for name in time_cols
            ),
            "no such date",
        )
    )
    fields = [parse_field(name).alias(COLUMN_RENAMES.get(name, name)) for name in full]
    columns = [
        *fields,
        reason.alias("reason"),
        when(col("reason").isNotNull(), col("line")).alias("line"),
    ]
    parsed_df, verdicts_df = _parse_in_one_pass(
        with_header_verdicts(files, spec, separator),
        col("accepted"),
        columns,
        separator,
    )
    return StrictScan(
        parsed_df.filter(col("reason").isNull()).drop("reason", "line"),
        parsed_df.filter(col("reason").isNotNull()).select(
            "file_path", "line_no", "reason", "line"
        ),
        verdicts_df,
    )


def with_split_fields(lines: DataFrame, separator: str) -> DataFrame:
    # Use a generator (explode) so the optimizer does not inline the split into every filter that reads a field.
    return lines.withColumn("_fields", explode(array(split_fields("line", separator))))


def skip_reason(required: Sequence[str], separator: str = SEPARATOR) -> Column:
    """Why a file cannot be read by column name, or null if it can."""
    reason = when(col("file_text").isNull(), "unreadable")
    for name in required:
        reason = reason.when(~has_column(name, separator), f"no {name} column")
    return reason


def has_column(name: str, separator: str = SEPARATOR) -> Column:
    return array_contains(split_fields(first_line(), separator), name)


def _locate_columns(
    files: DataFrame, names: Sequence[str], separator: str
) -> tuple[DataFrame, list[Column]]:
    """Return the files with the named columns' header positions in ``_at``, and expressions to extract those fields."""
    positions = transform(
        lit(list(names)), lambda name: array_position("_header", name).cast("int") - 1
    )
    headers_df = files.withColumn(
        "_header", explode(array(split_fields(first_line(), separator)))
    )
    fields = [
        null_if_empty(get("_fields", col("_at")[i])).alias(
            COLUMN_RENAMES.get(name, name)
        )
        for i, name in enumerate(names)
    ]
    return headers_df.withColumn("_at", positions).drop("_header"), fields


def read_by_name(
    files: DataFrame, names: Sequence[str], separator: str = SEPARATOR
) -> DataFrame:
    """Read the named columns as strings, regardless of header order. Missing or empty fields become null."""
    positions_df, fields = _locate_columns(files, names, separator)
    return _parse_in_one_pass(
        positions_df, lit(True), [*_get_metadata_columns(files), *fields], separator
    )[0]


def _get_metadata_columns(files: DataFrame) -> list[Column]:
    return [
        col(name)
        for name in files.columns
        if name not in ("file_path", "file_text", "lines_before")
    ]


def read_latencies(files: DataFrame, separator: str = SEPARATOR) -> DataFrame:
    """Read the cluster and latency from each data line. Latency defaults to 0 for files without a latency column."""
    flagged_df = files.withColumn("_measured", has_column(LATENCY, separator))
    latency = when(col("_measured"), parse_decimal(col(LATENCY))).otherwise(0.0)
    return (
        read_by_name(flagged_df, ["cluster", LATENCY], separator)
        .withColumn(LATENCY, latency)
        .drop("_measured")
    )


def read_full_lines(
    files: DataFrame,
    names: Sequence[str],
    spec: TelemetrySpec = DEFAULT_SPEC,
    separator: str = SEPARATOR,
) -> tuple[DataFrame, DataFrame]:
    """Read the named columns as strings from complete lines of files with the full header. Empty fields become null.

    Also returns the metadata and ``verdict`` of every file, without its contents.
    """
    header = get_header_layouts(spec)["full"]
    fields = [
        null_if_empty(get("_fields", header.index(name))).alias(
            COLUMN_RENAMES.get(name, name)
        )
        for name in names
    ]
    columns = [
        *_get_metadata_columns(files),
        *fields,
        (size("_fields") == len(header)).alias("_complete"),
    ]
    classified_df = with_header_verdicts(files, spec, separator).drop("accepted")
    lines, metadata_df = _parse_in_one_pass(
        classified_df, col("verdict") == "full", columns, separator
    )
    return lines.filter("_complete").drop("_complete"), metadata_df


def scan_tolerant(
    files: DataFrame,
    spec: TelemetrySpec = DEFAULT_SPEC,
    separator: str = SEPARATOR,
    required: Sequence[str] = ("timestamp",),
) -> tuple[DataFrame, DataFrame]:
    """Load exports of any layout in one pass, setting unparseable values to null. Returns rows and skipped files."""
    reason = coalesce("problem", skip_reason(required, separator)).alias("reason")
    validated_df = filter_csv_files(_add_missing_file_columns(files)).select(
        "file_path", "file_text", "lines_before", reason
    )
    positions_df, columns = _locate_columns(
        validated_df, get_header_layouts(spec)["full"], separator
    )
    raw_df, metadata_df = _parse_in_one_pass(
        positions_df, col("reason").isNull(), columns, separator
    )
    typed_df = coerce_columns(
        raw_df,
        numeric=[*spec.status_numbers, *spec.usage],
        timestamps=["ts", *spec.status_times],
    )
    return typed_df, metadata_df.filter(col("reason").isNotNull()).select(
        "file_path", "reason"
    )


def to_export_columns(df: DataFrame) -> DataFrame:
    """Rename the key columns to the names used in export files."""
    return df.withColumnsRenamed(
        {table_col: export_col for export_col, table_col in COLUMN_RENAMES.items()}
    )

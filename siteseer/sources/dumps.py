"""Reader for folders of CSV dumps of any size and with mixed layouts.

Each file is validated from its first line only. Accepted files are then read with one native, splittable Spark scan
per distinct header, so a large file spans many tasks and its lines never leave the JVM. Native scans cannot open
hidden files, which are read in chunks instead. A native scan also fails entirely if any one file fails. It is then
retried without the files that can no longer be opened. If all of them still open, they are read in chunks, which
isolates failures per file.
"""

from __future__ import annotations

import math
import re
import warnings
from collections.abc import Sequence
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    get,
    left,
    length,
    lit,
    make_valid_utf8,
    pmod,
    replace,
    size,
    substr,
    transform,
    url_decode,
    when,
    xxhash64,
)

from siteseer.functions.numbers import all_of
from siteseer.functions.parsing import NUMBER_PATTERN, null_if_empty, whole
from siteseer.operators.cleaning import union_frames
from siteseer.schema import DEFAULT_SPEC, TelemetrySpec
from siteseer.session import create_local_df, materialize_columns
from siteseer.sources import exports, landing

_LINES_SCHEMA = (
    "file_path string, header string, positions array<int>, width int, line string"
)
_SCAN_OPTIONS = {
    "lineSep": "\n",
    "recursiveFileLookup": True,
    "ignoreMissingFiles": False,
    "ignoreCorruptFiles": False,
}
_GLOB_CHARACTERS = re.compile(r"[\\*?\[\]{}]")
# Paths that Spark's file listing treats as hidden or that Hadoop cannot represent.
_SPARK_UNREADABLE_PATH_PATTERN = r"(?:^|/)[_.]|[:\\]"


class DumpScan(NamedTuple):
    """Scan result: typed ``rows``, ``bad_lines`` with their file, ``reason`` and ``copies``, and ``skipped`` files."""

    rows: DataFrame
    bad_lines: DataFrame
    skipped: DataFrame


def scan_csv(
    spark: SparkSession,
    folder: str,
    spec: TelemetrySpec = DEFAULT_SPEC,
    separator: str = exports.SEPARATOR,
    required_columns: Sequence[str] = tuple(exports.COLUMN_RENAMES),
    files_per_scan: int = 10_000,
) -> DumpScan:
    """Load, by column name, every ``.csv`` file whose header has all ``required_columns`` and no duplicate names.

    Undeclared columns are ignored. Missing columns, empty fields and NaN become null. A valid line has a timestamp,
    the same number of fields as its header, and only values of the declared types. Empty lines and repeated headers
    are skipped. Spark plans about ``files_per_scan`` files at a time.
    """
    reader = _DumpReader(folder, spec, separator)
    headers_df = landing.with_headers(exports.list_folder(spark, folder), folder)
    listing_df = materialize_columns(reader.judge(headers_df, required_columns))
    accepted_df = listing_df.filter(col("reason").isNull())
    num_scans = math.ceil(accepted_df.count() / files_per_scan)
    is_hidden = col("file_path").rlike(_SPARK_UNREADABLE_PATH_PATTERN)

    parsed_dfs = []
    skipped_dfs = [listing_df.dropna(subset="reason").select("file_path", "reason")]

    def read_in_chunks(files: DataFrame) -> None:
        chunks_df = landing.with_bodies(files, folder)
        parsed_dfs.append(
            materialize_columns(reader.parse(exports.data_lines(chunks_df)))
        )
        skipped_dfs.append(
            chunks_df.dropna(subset="problem").select(
                "file_path", col("problem").alias("reason")
            )
        )

    def read_natively(files: DataFrame) -> None:
        try:
            parsed_dfs.append(
                materialize_columns(reader.parse(reader.split_lines(files)))
            )
        except (PySparkException, Py4JJavaError):
            warnings.warn(
                f"A scan of {folder} failed; its files are checked and read again.",
                stacklevel=2,
            )
            errors_df = landing.with_headers(files.select("file_path"), folder).dropna(
                subset="problem"
            )
            unreadable_df = materialize_columns(
                errors_df.select("file_path", col("problem").alias("reason"))
            )
            skipped_dfs.append(unreadable_df)
            retry_read = read_in_chunks if unreadable_df.isEmpty() else read_natively
            retry_read(files.join(unreadable_df, "file_path", "left_anti"))

    for bucket in range(num_scans):
        read_natively(
            accepted_df.filter(
                ~is_hidden & (pmod(xxhash64("file_path"), num_scans) == bucket)
            )
        )
    if not parsed_dfs or not accepted_df.filter(is_hidden).isEmpty():
        read_in_chunks(accepted_df.filter(is_hidden))

    parsed_df = union_frames(parsed_dfs)
    error_cols = ["file_path", "reason", "line"]
    bad_lines_df = (
        parsed_df.dropna(subset="reason")
        .groupBy(*error_cols)
        .agg(count("*").alias("copies"))
    )
    return DumpScan(
        parsed_df.filter(col("reason").isNull()).drop(*error_cols),
        bad_lines_df,
        union_frames(skipped_dfs),
    )


class _DumpReader(NamedTuple):
    folder: str
    spec: TelemetrySpec
    separator: str

    @property
    def declared(self) -> list[str]:
        return exports.get_header_layouts(self.spec)["full"]

    def judge(
        self, headers_df: DataFrame, required_columns: Sequence[str]
    ) -> DataFrame:
        """Validate headers, adding the skip ``reason``, declared column ``positions`` and field count (``width``)."""
        names = exports.split_fields("header", self.separator)
        duplicate_reason = when(
            size(array_distinct(names)) < size(names), "a column is named twice"
        )
        positions = transform(
            lit(self.declared), lambda name: array_position(names, name).cast("int") - 1
        )
        reason = coalesce(
            "problem",
            exports.skip_reason(required_columns, self.separator),
            duplicate_reason,
        )
        header_cols = {"positions": positions, "width": size(names), "reason": reason}
        return headers_df.withColumn("header", exports.first_line()).withColumns(
            header_cols
        )

    def split_lines(self, files: DataFrame) -> DataFrame:
        """Read the files' lines with one scan per header. Fields are not quoted, so every line feed ends a record."""
        spark = files.sparkSession
        root = landing.require_folder(spark, self.folder)
        path = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
        line = col("value")

        def scan_layout(
            header: str, positions: list[int], width: int, relative_paths: list[str]
        ) -> DataFrame:
            paths = [
                _GLOB_CHARACTERS.sub(r"\\\g<0>", f"{root}/{relative_path}")
                for relative_path in relative_paths
            ]
            return (
                spark.read.options(**_SCAN_OPTIONS)
                .text(paths)
                .select(
                    substr(path, lit(len(root) + 2)).alias("file_path"),
                    lit(header).alias("header"),
                    lit(positions).alias("positions"),
                    lit(width).alias("width"),
                    when(line.endswith("\r"), left(line, length(line) - 1))
                    .otherwise(line)
                    .alias("line"),
                )
            )

        layouts = (
            files.groupBy("header", "positions", "width")
            .agg(collect_list("file_path"))
            .collect()
        )
        return union_frames(
            [scan_layout(*layout) for layout in layouts]
            or [create_local_df(spark, [], _LINES_SCHEMA)]
        )

    def parse(self, lines: DataFrame) -> DataFrame:
        """Parse data lines into typed columns. Invalid lines keep their file path and raw text, with a ``reason``."""
        time_cols = ("timestamp", *self.spec.status_times)
        numeric_cols = [
            name
            for name in self.declared
            if name not in (*time_cols, *exports.TEXT_COLUMNS)
        ]
        fields = {
            name: null_if_empty(get("_fields", col("positions")[i]))
            for i, name in enumerate(self.declared)
        }
        typed_fields = {
            name: exports.cast_field(name, field, self.spec)
            for name, field in fields.items()
        }
        reason = (
            when(size("_fields") != col("width"), "wrong number of fields")
            .when(col("line").contains(landing.REPLACEMENT_CHAR), "not UTF-8")
            .when(fields["timestamp"].isNull(), "no timestamp")
            .when(
                ~all_of(
                    fields[name].rlike(whole(NUMBER_PATTERN)) for name in numeric_cols
                ),
                "malformed value",
            )
            .when(
                ~all_of(
                    fields[name].isNull() | typed_fields[name].isNotNull()
                    for name in time_cols
                ),
                "malformed time",
            )
        )
        data_df = lines.filter((col("line") != "") & (col("line") != col("header")))
        split_df = exports.with_split_fields(
            data_df.withColumn("line", make_valid_utf8("line")), self.separator
        )
        error_cols = [
            when(col("reason").isNotNull(), col(name)).alias(name)
            for name in ("file_path", "line")
        ]
        value_cols = [
            value.alias(exports.COLUMN_RENAMES.get(name, name))
            for name, value in typed_fields.items()
        ]
        return split_df.withColumn("reason", reason).select(
            *value_cols, "reason", *error_cols
        )

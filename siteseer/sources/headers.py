"""Diagnostics that explain why an export's header was rejected and what its producer needs to fix."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    arrays_overlap,
    btrim,
    col,
    lit,
    lower,
    size,
    sort_array,
    split,
    transform,
    trim,
    when,
)

from siteseer.schema import DEFAULT_SPEC, TelemetrySpec
from siteseer.sources import exports

_COMMON_SEPARATORS = (";", ",", "\t", "|")

# Editors and spreadsheets add byte order marks, spaces and quotes around column names.
_HEADER_STRIP_CHARS = '\N{ZERO WIDTH NO-BREAK SPACE} "'


def diagnose_headers(
    files: DataFrame,
    spec: TelemetrySpec = DEFAULT_SPEC,
    separator: str = exports.SEPARATOR,
) -> DataFrame:
    """Replace each file's contents with its header ``verdict`` and diagnostics. Only the first line is required.

    Column names are parsed leniently, ignoring separator, case and surrounding quotes or spaces, and compared with
    the expected layout: the full layout if any video stream column is present, otherwise usage-only. ``missing`` and
    ``unknown`` are the sorted differences. ``faults`` lists every error that prevents the file from being
    ``accepted``, so it is empty if and only if the file is accepted. For a file without a header, the verdict is the
    only entry in ``faults``.
    """
    full, usage_only = (
        exports.get_header_layouts(spec)[name] for name in exports.ACCEPTED_LAYOUTS
    )
    header = trim(exports.first_line())
    raw_names = split(
        header, "|".join(map(re.escape, (separator, *_COMMON_SEPARATORS)))
    )
    names = transform(
        raw_names, lambda name: lower(btrim(name, lit(_HEADER_STRIP_CHARS)))
    )
    has_stream_cols = arrays_overlap(names, array_except(lit(full), lit(usage_only)))
    expected = when(has_stream_cols, lit(full)).otherwise(lit(usage_only))
    missing = array_except(expected, names)
    unknown = array_except(names, expected)
    error_conditions = {
        "other separator": size(raw_names)
        > size(exports.split_fields(header, separator)),
        "other spelling": raw_names != names,
        "missing columns": size(missing) > 0,
        "unknown columns": size(unknown) > 0,
        "repeated columns": size(array_distinct(names)) < size(names),
        "other order": array_intersect(names, expected)
        != array_intersect(expected, names),
    }
    errors = array_compact(
        array(
            *(when(condition, error) for error, condition in error_conditions.items())
        )
    )
    has_header = col("file_text") != ""
    empty_array = array().cast("array<string>")
    diagnostic_cols = {
        "faults": when(has_header, errors).otherwise(array("verdict")),
        "missing": when(has_header, sort_array(missing)).otherwise(empty_array),
        "unknown": when(has_header, sort_array(unknown)).otherwise(empty_array),
    }
    diagnostics_df = exports.with_header_verdicts(files, spec, separator).withColumns(
        diagnostic_cols
    )
    return diagnostics_df.select(
        "file_path",
        "app",
        "modified_at",
        "size_bytes",
        "verdict",
        "accepted",
        *diagnostic_cols,
    )

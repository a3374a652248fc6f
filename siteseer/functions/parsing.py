"""Strict parsing of numbers and timestamps in export files.

Spark's casts also accept padded, suffixed and partial values, so each value is validated against a regex first.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, timestamp_seconds, when

from siteseer.functions.numbers import finite

DECIMAL_PATTERN = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"
NUMBER_PATTERN = rf"{DECIMAL_PATTERN}|NaN|[+-]Inf"
EPOCH_SECONDS_PATTERN = r"[0-9]{1,10}"
DATETIME_PATTERN = (
    r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
)


def whole(pattern: str) -> str:
    """Anchor a pattern at both ends. Avoids ``$``, which also matches before a trailing newline."""
    return rf"\A(?:{pattern})\z"


def parse_decimal(text: Column) -> Column:
    """Parse a finite decimal number with optional sign and exponent. Returns null for invalid input."""
    return when(text.rlike(whole(DECIMAL_PATTERN)), finite(text.try_cast("double")))


def parse_time(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD hh:mm:ss`` UTC timestamp or epoch seconds. Returns null for invalid input."""
    return when(
        text.rlike(whole(EPOCH_SECONDS_PATTERN)),
        timestamp_seconds(text.try_cast("long")),
    ).when(
        text.rlike(whole(DATETIME_PATTERN)),
        concat(text, lit("Z")).try_cast("timestamp"),
    )


def null_if_empty(text: Column) -> Column:
    return when(text != "", text)

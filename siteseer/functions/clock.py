"""Epoch-based timestamp arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    lit,
    pmod,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
)

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
EPOCH = datetime.fromtimestamp(0, UTC)


def floor_multiple(value: Column, step: int) -> Column:
    return value - pmod(value, step)


def floor_div(value: Column, step: int) -> Column:
    """Floor-divide ``value`` by ``step``. The result is exact for every bigint."""
    return call_function("div", floor_multiple(value, step), lit(step))


def floor_time(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` down to a multiple of ``seconds`` since the epoch."""
    return timestamp_micros(
        floor_multiple(unix_micros(timestamp), seconds * MICROS_PER_SECOND)
    )


def ceil_time(timestamp: Column | str, seconds: int) -> Column:
    """Round ``timestamp`` up to a multiple of ``seconds`` since the epoch."""
    return timestamp_micros(
        -floor_multiple(-unix_micros(timestamp), seconds * MICROS_PER_SECOND)
    )


def add_seconds(timestamp: Column | str, seconds: Column | int) -> Column:
    return timestamp_micros(
        unix_micros(timestamp) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def epoch_day(timestamp: Column | str) -> Column:
    """Return the number of UTC days since 1970-01-01."""
    return floor_div(unix_micros(timestamp), SECONDS_PER_DAY * MICROS_PER_SECOND)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(epoch_day(timestamp).cast("int"))


def grid_micros(start_micros: Column, end_micros: Column, seconds: int) -> Column:
    """Return the multiples of ``seconds`` in ``[start, end)`` as epoch microseconds, or null if there are none."""
    step = seconds * MICROS_PER_SECOND
    first = -floor_multiple(-start_micros, step)
    return when(
        first < end_micros, sequence(first, end_micros - 1, lit(step).cast("long"))
    )


def from_micros(micros: int) -> datetime:
    return EPOCH + timedelta(microseconds=micros)


def to_micros(timestamp: datetime) -> int:
    return (timestamp - EPOCH) // timedelta(microseconds=1)


def collect_timestamp(df: DataFrame, agg_expr: Column) -> datetime | None:
    """Collect a timestamp aggregate, such as the max, as a UTC datetime. Collecting it directly loses the time zone."""
    micros = df.agg(unix_micros(agg_expr)).first()[0]
    return None if micros is None else from_micros(micros)

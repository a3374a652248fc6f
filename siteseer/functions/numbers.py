"""Numeric helpers for missing values, clamping and fractional row counts."""

from __future__ import annotations

import math
import operator
import sys
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    forall,
    isnan,
    lit,
    size,
    when,
)


def as_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, lit(False))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def _finite_sql(name: str) -> str:
    # A range predicate can be pushed down to the Parquet scan. NaN sorts above every number, so it is excluded too.
    return f"{quoted(name)} >= {-sys.float_info.max!r}D AND {quoted(name)} <= {sys.float_info.max!r}D"


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite. Returns false for NaN and infinity, and null for null."""
    return (
        expr(_finite_sql(value)) if isinstance(value, str) else F.abs(value) < math.inf
    )


def finite(value: Column | str) -> Column:
    """Replace NaN and infinite values with null."""
    if isinstance(value, str):
        return expr(f"if({_finite_sql(value)}, {quoted(value)}, NULL)")
    return when(is_finite(value), value)


def all_finite(columns: Iterable[str]) -> Column:
    return expr(" AND ".join(map(_finite_sql, columns)))


def any_present(columns: Iterable[str]) -> Column:
    return expr(" OR ".join(f"{quoted(name)} IS NOT NULL" for name in columns))


def is_finite_array(values: Column | str, length: Column | int) -> Column:
    """Check that the array has exactly ``length`` elements and all are finite. Never returns null."""
    return coalesce((size(values) == length) & forall(values, is_finite), lit(False))


def clip_outliers(value: Column | str, low: float = 0.0, high: float = 1.0) -> Column:
    """Clamp to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves null and NaN."""
    value = as_column(value)
    return (
        when(isnan(value), value)
        .when(value < low, low)
        .when(value > high, high)
        .otherwise(value)
    )


def share(count: Column | str, fraction: float) -> Column:
    """Return ``floor(count * fraction)``. This uses double arithmetic, so 0.7 of 90 rows is 62."""
    return floor(as_column(count) * float(fraction))

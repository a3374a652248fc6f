"""Null imputation for ordered series. Interpolation is based on row position, not on time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from siteseer.functions.numbers import quoted
from siteseer.operators.series import ROW_NO, SERIES_ROWS, RunningAggregate, SeriesSpec


def interpolate_linear(
    df: DataFrame, series: SeriesSpec, columns: Sequence[str]
) -> DataFrame:
    """Linearly interpolate interior nulls and forward-fill trailing nulls. Leading nulls are left unchanged."""
    return _interpolate_gaps(df, series, columns, leading=False)


def fill_gaps(df: DataFrame, series: SeriesSpec, columns: Sequence[str]) -> DataFrame:
    """Linearly interpolate interior nulls, backfill leading and forward-fill trailing ones. All-null columns stay null."""
    return _interpolate_gaps(df, series, columns, leading=True)


def _interpolate_gaps(
    df: DataFrame, series: SeriesSpec, columns: Sequence[str], leading: bool
) -> DataFrame:
    neighbor_aggs, fill_exprs = {}, {}
    for index, name in enumerate(columns):
        left = f"_left{index}"
        right = f"_right{index}"
        value = col(name)
        position = expr(f"if({quoted(name)} IS NULL, NULL, {ROW_NO})")
        neighbor_aggs |= {
            left: RunningAggregate("last", value),
            right: RunningAggregate("last", value, backward=True),
        }
        neighbor_aggs |= {
            f"{left}_at": RunningAggregate("max", position),
            f"{right}_at": RunningAggregate("min", position, backward=True),
        }
        interpolation_sql = f"{left} + ({right} - {left}) * try_divide({ROW_NO} - {left}_at, {right}_at - {left}_at)"
        fill_exprs[name] = expr(
            f"coalesce({quoted(name)}, {interpolation_sql}, {left}, {right if leading else 'NULL'})"
        )
    return (
        series.running(df, neighbor_aggs)
        .withColumns(fill_exprs)
        .drop(*neighbor_aggs, ROW_NO, SERIES_ROWS)
    )

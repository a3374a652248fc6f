"""Operators on raw metric samples: filtering, resampling, counter rates and arithmetic between series.

Samples are ``(ts, metric, cluster_id, label_set, sample_value)``. :func:`to_series_points` deduplicates them into
*points*, at most one per series and timestamp. In a DataFrame of points, every column other than ``ts`` and
``sample_value`` is part of the series key.

All lookbacks are bounded in time, so windows are partitioned by series and hour. This avoids processing a long series
in a single task.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    count,
    count_if,
    desc,
    explode,
    first,
    greatest,
    lag,
    last,
    lead,
    least,
    lit,
    map_entries,
    md5,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    to_json,
    transform,
    try_divide,
    unhex,
    unix_micros,
    when,
    xxhash64,
)

from siteseer.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    add_seconds,
    ceil_time,
    floor_multiple,
    grid_micros,
)
from siteseer.functions.numbers import all_of, is_finite
from siteseer.functions.parsing import whole
from siteseer.schema import STEP_SECONDS

VALUE_COL = "sample_value"

# The age at which a sample becomes stale, and the lookback window for rates.
STALE_SECONDS = 300
RATE_WINDOW_SECONDS = 60

Aggregation = Literal["sum", "avg", "min", "max"]


def label(name: str) -> Column:
    return col("label_set")[name]


def has_labels(labels: Mapping[str, str]) -> Column:
    return all_of(label(name) == value for name, value in labels.items())


def series_labels() -> Column:
    """Format the non-null labels as comma-separated ``key=value`` pairs, sorted by key."""
    entries = sort_array(map_entries("label_set"))
    pairs = transform(
        entries, lambda entry: concat(entry["key"], lit("="), entry["value"])
    )
    return array_join(pairs, ",").alias("series_labels")


def label_digest() -> Column:
    """Return an order-independent 128-bit hash of the label set, used to avoid shuffling long labels."""
    return unhex(md5(to_json(sort_array(map_entries("label_set"))))).alias(
        "label_digest"
    )


def select_metrics(
    samples: DataFrame,
    name_pattern: str | None = None,
    labels: Mapping[str, str] | None = None,
    start: Column | datetime | None = None,
    end: Column | datetime | None = None,
) -> DataFrame:
    """Filter samples by a full regex match on the metric name, by ``labels`` and by the time range ``[start, end]``."""
    conditions = [has_labels(labels or {})]
    if name_pattern is not None:
        # Unlike the regex, a filter on its literal prefix can be pushed down and checked against file statistics.
        prefix = (
            ""
            if "|" in name_pattern
            else re.match(r"(?:[\w:](?![?*{]))*", name_pattern)[0]
        )
        conditions += [
            col("metric").startswith(prefix),
            col("metric").rlike(f"(?s){whole(name_pattern)}"),
        ]
    if start is not None:
        conditions.append(col("ts") >= start)
    if end is not None:
        conditions.append(col("ts") <= end)
    return samples.filter(all_of(conditions))


def select_recent(
    samples: DataFrame,
    seconds: int,
    name_pattern: str | None = None,
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Apply :func:`select_metrics` to the last ``seconds``, measured from the latest timestamp in ``samples``."""
    start = samples.agg(add_seconds(F.max("ts"), -seconds)).scalar()
    return select_metrics(samples, name_pattern, labels, start=start)


def select_finite_samples(samples: DataFrame, *key_cols: Column | str) -> DataFrame:
    """Select the series key, timestamp and value of the finite samples. Duplicate timestamps are not removed."""
    return samples.filter(is_finite(VALUE_COL)).select(*key_cols, "ts", VALUE_COL)


def deduplicate_samples(finite_samples: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`select_finite_samples`, keeping the maximum value per series and timestamp."""
    return finite_samples.groupBy(*_series_key_columns(finite_samples), "ts").agg(
        F.max(VALUE_COL).alias(VALUE_COL)
    )


def to_series_points(samples: DataFrame, *key_cols: Column | str) -> DataFrame:
    """Return the maximum finite value per series and timestamp, with ``key_cols`` as the series key."""
    return deduplicate_samples(select_finite_samples(samples, *key_cols))


def _series_key_columns(points: DataFrame) -> list[str]:
    return [
        name for name in points.columns if name not in ("ts", "sample_ts", VALUE_COL)
    ]


def _explode_hour_buckets(points: DataFrame, overlap_seconds: int) -> DataFrame:
    """Assign each point to its own hour bucket and to any bucket that starts within ``overlap_seconds`` after it."""
    micros = unix_micros("ts")
    hour_micros = SECONDS_PER_HOUR * MICROS_PER_SECOND
    buckets = sequence(
        floor_multiple(micros, hour_micros),
        micros + overlap_seconds * MICROS_PER_SECOND,
        lit(hour_micros),
    )
    # The hash is the first sort key because it is much cheaper to compare than names and labels with common prefixes.
    return points.withColumns(
        {
            "_hash": xxhash64(*_series_key_columns(points)),
            "_micros": micros,
            "_hour": explode(buckets),
        }
    )


def _growth(previous: Column, current: Column) -> Column:
    """Return the counter increase between two values, treating a decrease as a reset to zero."""
    return when(current < previous, current).otherwise(current - previous)


def _get_latest_per_step(points: DataFrame, step: int) -> DataFrame:
    """Return the latest point per series and step. Timestamp ties are broken by the highest value."""
    key_cols = _series_key_columns(points)
    grid_time = ceil_time("ts", step)
    grouped = points.groupBy(
        xxhash64(grid_time, *key_cols).alias("_hash"),
        grid_time.alias("_grid"),
        *key_cols,
    )
    return grouped.agg(F.max(struct("ts", VALUE_COL)).alias("_newest")).select(
        *key_cols, "_newest.*"
    )


def align_to_step(
    points: DataFrame, step: int = STEP_SECONDS, tolerance: int = STALE_SECONDS
) -> DataFrame:
    """Resample each series to a regular grid, using the latest point in ``(ts - tolerance, ts]``.

    The point's original timestamp is returned as ``sample_ts``. This is equivalent to an as-of join but needs no join:
    each point is exploded into the grid timestamps up to the next point. Only one point per step is kept before the
    shuffle, so the input may be arbitrarily dense and may come directly from :func:`select_finite_samples`.
    """
    key_cols = _series_key_columns(points)
    series_window = Window.partitionBy("_hash", "_hour", *key_cols).orderBy("_micros")
    start = greatest("_micros", "_hour")
    end = least(
        "_next",
        col("_micros") + tolerance * MICROS_PER_SECOND,
        col("_hour") + SECONDS_PER_HOUR * MICROS_PER_SECOND,
    )
    return (
        _explode_hour_buckets(_get_latest_per_step(points, step), tolerance)
        .withColumn("_next", lead("_micros").over(series_window))
        .withColumn("_grid", explode(grid_micros(start, end, step)))
        .select(
            *key_cols,
            timestamp_micros("_grid").alias("ts"),
            col("ts").alias("sample_ts"),
            VALUE_COL,
        )
    )


def counter_rate(points: DataFrame, seconds: int = RATE_WINDOW_SECONDS) -> DataFrame:
    """Compute the per-second counter rate over ``(ts - seconds, ts]`` at every point, without extrapolation.

    ``samples`` is the number of points in the window and ``resets`` the number of counter resets. The rate is null if
    the window contains only one point.
    """
    key_cols = _series_key_columns(points)
    series_window = Window.partitionBy("_hash", "_hour", *key_cols).orderBy("_micros")
    # Spark recomputes a sliding frame for every row, which is quadratic in a dense series. Expanding frames are linear.
    preceding_frame = series_window.rangeBetween(Window.unboundedPreceding, -1)
    expired_frame = series_window.rangeBetween(
        Window.unboundedPreceding, -seconds * MICROS_PER_SECOND
    )

    def rolling_total(aggregate: Column) -> Column:
        return aggregate.over(preceding_frame) - coalesce(
            aggregate.over(expired_frame), lit(0)
        )

    def first_in_window(column: str, lead_column: str) -> Column:
        return coalesce(
            last(lead_column).over(expired_frame), first(column).over(preceding_frame)
        )

    # Split time into periods of the window length, so a window covers a suffix of one period and a prefix of the next.
    # Adding the two sums avoids subtraction, so a very large value that has left the window cannot cause precision loss.
    period_window = Window.partitionBy("_hash", "_hour", *key_cols, "_period")
    prefix_sum = F.sum("_gain").over(
        period_window.orderBy("_micros").rowsBetween(Window.unboundedPreceding, -1)
    )
    suffix_sum = F.sum("_gain").over(
        period_window.orderBy(desc("_micros")).rowsBetween(Window.unboundedPreceding, 0)
    )
    first_micros = first_in_window("_micros", "_next_micros")
    prev_period_increase = when(
        first_micros < col("_period"), first_in_window("_rest", "_next_rest")
    ).otherwise(0.0)

    resets = rolling_total(count_if(col("_next") < col(VALUE_COL)))
    increase = when(
        resets == 0, col(VALUE_COL) - first_in_window(VALUE_COL, "_next")
    ).otherwise(prev_period_increase + col("_so_far"))
    elapsed_seconds = (col("_micros") - first_micros) / MICROS_PER_SECOND
    return (
        _explode_hour_buckets(points, seconds)
        .withColumns(
            {
                "_next": lead(VALUE_COL).over(series_window),
                "_next_micros": lead("_micros").over(series_window),
            }
        )
        .withColumn("_gain", _growth(col(VALUE_COL), col("_next")))
        .withColumn(
            "_period", floor_multiple(col("_micros"), seconds * MICROS_PER_SECOND)
        )
        .withColumns({"_so_far": coalesce(prefix_sum, lit(0.0)), "_rest": suffix_sum})
        .withColumn("_next_rest", lead("_rest").over(series_window))
        .withColumns(
            {
                "samples": rolling_total(count("*")) + 1,
                "resets": resets,
                "rate": try_divide(increase, elapsed_seconds),
            }
        )
        .filter(col("_micros") >= col("_hour"))
        .select(*key_cols, "ts", "samples", "resets", "rate")
    )


def rate_per_period(points: DataFrame, period: Column) -> DataFrame:
    """Compute the per-second counter rate per series and period, dropping periods with fewer than two points.

    ``period`` assigns each point to a short period, or explodes it into several, as epoch microseconds. It becomes the
    output ``ts``.
    """
    key_cols = _series_key_columns(points)
    group_cols = ["_hash", "_period", *key_cols]
    previous = lag(VALUE_COL).over(Window.partitionBy(*group_cols).orderBy("ts"))
    elapsed_seconds = (
        unix_micros(F.max("ts")) - unix_micros(F.min("ts"))
    ) / MICROS_PER_SECOND
    return (
        points.withColumn("_period", period)
        .withColumn("_hash", xxhash64("_period", *key_cols))
        .withColumn("_growth", _growth(previous, col(VALUE_COL)))
        .groupBy(*group_cols)
        .agg(try_divide(F.sum("_growth"), elapsed_seconds).alias(VALUE_COL))
        .filter(col(VALUE_COL).isNotNull())
        .select(*key_cols, timestamp_micros("_period").alias("ts"), VALUE_COL)
    )


def rate_at_steps(
    points: DataFrame, step: int = STEP_SECONDS, seconds: int = RATE_WINDOW_SECONDS
) -> DataFrame:
    """Compute the per-second counter rate over ``(ts - seconds, ts]`` at every grid timestamp."""
    micros = unix_micros("ts")
    return rate_per_period(
        points, explode(grid_micros(micros, micros + seconds * MICROS_PER_SECOND, step))
    )


def aggregate_by_labels(
    points: DataFrame, by: Sequence[str], how: Aggregation
) -> DataFrame:
    """Aggregate series by timestamp and the ``by`` columns. ``series_count`` is the number of series in each group."""
    return points.groupBy("ts", *by).agg(
        count("*").alias("series_count"), getattr(F, how)(VALUE_COL).alias(VALUE_COL)
    )


def pivot_metrics(
    points: DataFrame, index: Sequence[str], aggregations: Mapping[str, Aggregation]
) -> DataFrame:
    """Pivot from long to wide format: one row per ``index`` and one column per metric in ``aggregations``."""
    agg_exprs = [
        getattr(F, how)(when(col("metric") == name, col(VALUE_COL))).alias(name)
        for name, how in aggregations.items()
    ]
    return points.groupBy(*index).agg(*agg_exprs)


def compute_derived_metrics(
    points: DataFrame, operands: Sequence[str], expressions: Mapping[str, Column]
) -> DataFrame:
    """Evaluate ``expressions`` over metrics matched on timestamp and labels. Each operand is available as a column.

    Rows with a missing operand are dropped.
    """
    index = ["ts", *(name for name in _series_key_columns(points) if name != "metric")]
    pivoted = pivot_metrics(
        points.filter(col("metric").isin(*operands)),
        index,
        dict.fromkeys(operands, "max"),
    )
    return pivoted.na.drop(subset=list(operands)).select(
        *index, *[expr.alias(name) for name, expr in expressions.items()]
    )

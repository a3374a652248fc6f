"""Feature scaling and encoding. Fit and transform are separate steps, so held-out rows never leak into statistics."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    concat,
    count,
    expr,
    lit,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    when,
)

from siteseer.functions.numbers import as_column
from siteseer.functions.windows import (
    VARIANCE_FLOOR,
    array_elements_sql,
    weighted_sum,
    window_mean,
)
from siteseer.operators.series import ROW_NO, SeriesSpec
from siteseer.session import create_local_df

FeatureMode = Literal["all_to_all", "all_to_target", "target_only"]

# A range below this threshold is floating-point noise, so the column is treated as constant.
MIN_RANGE = 1e-12

_QUANTILE_ACCURACY = 10_000


def select_features(
    channels: Sequence[str], target: str, mode: FeatureMode
) -> tuple[list[str], list[str]]:
    """Return the input and output channels for a feature mode, with the target last."""
    all_channels = [*(name for name in channels if name != target), target]
    modes = {
        "all_to_all": (all_channels, all_channels),
        "all_to_target": (all_channels, [target]),
        "target_only": ([target], [target]),
    }
    if mode not in modes:
        raise ValueError(
            f"Unknown feature mode {mode!r}; the modes are {', '.join(modes)}."
        )
    return modes[mode]


def fit_minmax(df: DataFrame, keys: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Compute the ``scale_min`` and ``scale_max`` arrays per key, with one entry per column."""
    mins, maxs = [F.min(name) for name in columns], [F.max(name) for name in columns]
    maxs = [
        when(high - low < MIN_RANGE, low).otherwise(high)
        for low, high in zip(mins, maxs)
    ]
    return df.groupBy(*keys).agg(
        array(*mins).alias("scale_min"), array(*maxs).alias("scale_max")
    )


def minmax_range(index: int) -> Column:
    """Return the range of the row's bounds at ``index``, or 1 for a constant column so that it is only shifted."""
    data_range = col("scale_max")[index] - col("scale_min")[index]
    return when(data_range == 0, 1.0).otherwise(data_range)


def minmax_transform(value: Column | str, index: int) -> Column:
    """Min-max scale ``value`` using the row's bounds at ``index``, without clipping."""
    return (as_column(value) - col("scale_min")[index]) / minmax_range(index)


def minmax_inverse_transform(value: Column | str, index: int) -> Column:
    return as_column(value) * minmax_range(index) + col("scale_min")[index]


def minmax_scale(
    df: DataFrame, series: SeriesSpec, columns: Sequence[str], bounds_df: DataFrame
) -> DataFrame:
    """Min-max scale ``columns`` using per-series bounds. Series without bounds are dropped."""
    scaled_cols = {
        name: minmax_transform(name, index) for index, name in enumerate(columns)
    }
    joined_df = series.join(
        df, bounds_df.select(*series.keys, "scale_min", "scale_max")
    )
    return joined_df.withColumns(scaled_cols).select(*df.columns)


def fit_standard(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Compute the mean (``<column>_centre``) and population standard deviation (``<column>_spread``) per key.

    A constant column gets a spread of 1 so that it is only shifted. Nulls are ignored.
    """

    def build_stats(name: str) -> tuple[Column, Column]:
        has_variance = (F.min(name) < F.max(name)) & (stddev_pop(name) > 0)
        mean = when(has_variance, avg(name)).otherwise(F.min(name))
        return mean.alias(f"{name}_centre"), when(
            has_variance, stddev_pop(name)
        ).otherwise(1.0).alias(f"{name}_spread")

    return df.groupBy(*keys).agg(
        *(stat for name in columns for stat in build_stats(name))
    )


def standard_scaled(name: str) -> Column:
    """Standardise a column using the statistics in the same row, without clipping."""
    return (col(name) - col(f"{name}_centre")) / col(f"{name}_spread")


def standard_restored(name: str, value: Column | None = None) -> Column:
    """Convert a standardised column, or a ``value`` on the same scale such as a forecast, back to original units."""
    return (col(name) if value is None else value) * col(f"{name}_spread") + col(
        f"{name}_centre"
    )


def standard_scale(
    df: DataFrame,
    series: SeriesSpec,
    columns: Sequence[str],
    stats_df: DataFrame,
    inverse: bool = False,
) -> DataFrame:
    """Standardise some or all of the fitted ``columns`` using per-series statistics, or apply the inverse transform.

    The statistics columns used are kept in the output. Series without statistics are dropped.
    """
    stat_cols = [
        f"{name}_{suffix}" for name in columns for suffix in ("centre", "spread")
    ]
    joined_df = series.join(
        df.drop(*stat_cols), stats_df.select(*series.keys, *stat_cols)
    )
    return joined_df.withColumns(
        {
            name: (standard_restored if inverse else standard_scaled)(name)
            for name in columns
        }
    )


@dataclass(frozen=True)
class StandardScaler:
    """Standardises columns by their global mean and population standard deviation (1 for a constant column)."""

    columns: Sequence[str]
    means: Sequence[float]
    deviations: Sequence[float]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> StandardScaler:
        means = [coalesce(avg(name), lit(0.0)) for name in columns]
        stddevs = [
            when(F.min(name) < F.max(name), stddev_pop(name)).otherwise(1.0)
            for name in columns
        ]
        return cls(list(columns), *df.agg(array(*means), array(*stddevs)).collect()[0])

    @classmethod
    def from_frame(cls, df: DataFrame) -> StandardScaler:
        return cls(*df.select("columns", "means", "deviations").first())

    def to_frame(self, spark: SparkSession) -> DataFrame:
        row = (self.columns, self.means, self.deviations)
        return create_local_df(
            spark,
            [row],
            "columns array<string>, means array<double>, deviations array<double>",
        )

    def transform(self, df: DataFrame) -> DataFrame:
        stats = zip(self.columns, self.means, self.deviations)
        return df.withColumns(
            {name: (col(name) - mean) / stddev for name, mean, stddev in stats}
        )

    def inverse(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        """Inverse-transform all fitted columns, or a subset such as the target."""
        return df.withColumns(
            {name: self.restore(col(name), name) for name in columns or self.columns}
        )

    def scale(self, tensor: np.ndarray) -> np.ndarray:
        """Apply the same scaling as :meth:`transform` to a tensor whose last axis holds the columns."""
        return (tensor - self.means) / self.deviations

    def restore(self, scaled: Column | np.ndarray, column: str) -> Column | np.ndarray:
        """Convert a scaled value, such as a forecast, back to the original units of ``column``."""
        index = self.columns.index(column)
        return scaled * self.deviations[index] + self.means[index]


def instance_norm(
    windows: DataFrame,
    seq_len: int,
    subtract_last: bool = False,
    weight: float = 1.0,
    bias: float = 0.0,
) -> DataFrame:
    """Normalise each ``history`` by its own ``centre`` and ``spread`` to remove distribution shift between windows."""
    values = array_elements_sql("history", seq_len)
    variance = weighted_sum(
        [f"pow({value} - _mean, 2)" for value in values], [1 / seq_len] * seq_len
    )
    centre = expr(values[-1] if subtract_last else "_mean")
    stats = {"centre": centre, "spread": sqrt(variance + VARIANCE_FLOOR)}
    normalised = array(
        *[
            weighted_sum([f"({value} - centre) / spread", "1"], [weight, bias])
            for value in values
        ]
    )
    with_mean_df = windows.withColumn("_mean", window_mean("history", seq_len))
    return (
        with_mean_df.withColumns(stats)
        .withColumn("normalised", normalised)
        .drop("_mean")
    )


def instance_denorm(
    values: Column | str, weight: float = 1.0, bias: float = 0.0
) -> Column:
    """Denormalise an array, such as a forecast, using the row's ``centre`` and ``spread``."""
    divisor = weight or VARIANCE_FLOOR**2
    return F.transform(
        values, lambda value: (value - bias) / divisor * col("spread") + col("centre")
    )


def is_among_earliest(df: DataFrame, order: Sequence[str], fraction: float) -> Column:
    """Return a predicate that matches exactly the first ``floor(fraction * n)`` rows of ``df`` in ``order``.

    To avoid a global sort, approximate quantiles narrow down the boundary row and only the candidates are numbered.
    """
    row_count = df.count()
    target_count = math.floor(row_count * fraction)
    if target_count == 0:
        return lit(False)
    margin = 2 / _QUANTILE_ACCURACY + 2 / row_count
    quantiles = [
        max(0.0, target_count / row_count - margin),
        min(1.0, target_count / row_count + margin),
    ]
    sort_key = col(order[0]).cast("double")
    low, high = df.agg(
        percentile_approx(sort_key, quantiles, _QUANTILE_ACCURACY)
    ).first()[0]
    candidates_df = df.filter(sort_key.between(low, high)).select(*order)
    offset = target_count - 1 - df.filter(sort_key < low).count()
    boundary_df = (
        SeriesSpec.of(candidates_df, [], order)
        .number(candidates_df)
        .filter(col(ROW_NO) == offset)
    )
    (boundary,) = boundary_df.select(*order).toArrow().to_pylist()
    return struct(*order) <= struct(
        *[lit(value).alias(name) for name, value in boundary.items()]
    )


def fit_vocabulary(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct non-null values of ``column``, each with a zero-based ``slot`` index in code point order."""
    distinct_df = df.select(column).filter(col(column).isNotNull()).distinct()
    return (
        SeriesSpec.of(distinct_df, [], [column])
        .number(distinct_df)
        .select(column, col(ROW_NO).alias("slot"))
    )


def one_hot(
    df: DataFrame, column: str, vocabulary: DataFrame, row_key: Sequence[str]
) -> DataFrame:
    """Add a sparse one-hot encoding: its ``width``, and the active index ``hot_slot`` and its name ``hot_column``.

    The last two are null for out-of-vocabulary values. The sparse form stays small regardless of cardinality.
    Skewed values are salted by ``row_key`` to spread their rows across tasks.
    """
    lookup_df = vocabulary.select(
        column,
        col("slot").alias("hot_slot"),
        concat(lit(f"{column}_"), column).alias("hot_column"),
    )
    with_width_df = df.withColumn("width", vocabulary.agg(count("*")).scalar())
    return SeriesSpec.of(df, [column], row_key).join(with_width_df, lookup_df, "left")


def one_hot_columns(
    df: DataFrame, column: str, vocabulary: DataFrame, max_width: int = 256
) -> DataFrame:
    """Add the dense form of :func:`one_hot` for a small vocabulary: one 0/1 column ``<column>_<value>`` per value."""
    values = [row[column] for row in vocabulary.orderBy("slot").take(max_width + 1)]
    if len(values) > max_width:
        raise ValueError(
            f"{column} has more than {max_width} values; use the sparse code of one_hot."
        )
    return df.withColumns(
        {
            f"{column}_{value}": col(column).eqNullSafe(value).cast("double")
            for value in values
        }
    )

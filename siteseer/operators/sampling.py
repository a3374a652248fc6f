"""Chronological splits and sliding windows for time series.

A *window* is a row with ``history``, the values up to and including the forecast origin, and optionally ``future``,
the target values after it. Both are arrays, oldest first, of scalars or of one channel array per time step.
Windowing multiplies the data volume by the window length, so windows are built after the last shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    collect_list,
    concat,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    min_by,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from siteseer.functions.calendar import time_features
from siteseer.functions.clock import floor_div
from siteseer.functions.numbers import all_finite, share
from siteseer.operators.series import ROW_NO, SERIES_ROWS, SeriesSpec, top_n_per_key

READING_ORDER = ("ts", "reading_id")


@dataclass(frozen=True)
class Split:
    """Chronological train/validation/test split of a series.

    ``train`` and ``test`` are fractions of the series, and the rows between them form the validation set.
    Alternatively, ``sizes`` sets the three row counts explicitly and leaves any later rows unused.
    """

    train: float = 0.7
    test: float = 0.2
    sizes: tuple[int, int, int] | None = None

    def __post_init__(self) -> None:
        if self.train <= 0 or self.test < 0 or self.train + self.test > 1:
            raise ValueError(
                "The training share must be positive, and both shares together at most 1."
            )

    def bounds(self) -> tuple[Column, Column, Column]:
        """Return the split boundaries ``(train_end, test_start, test_end)`` as row numbers."""
        row_count = F.col(SERIES_ROWS)
        if self.sizes is None:
            return (
                share(row_count, self.train),
                row_count - share(row_count, self.test),
                row_count,
            )
        return tuple(
            least(row_count, lit(sum(self.sizes[:num_splits])))
            for num_splits in (1, 2, 3)
        )

    def of_window(self, pred_len: int) -> Column:
        """Return the name of the split that contains all of a window's targets, or null if they cross a boundary."""
        train_end, test_start, test_end = self.bounds()
        first_target = F.col(ROW_NO) + 1
        last_target = F.col(ROW_NO) + pred_len
        return (
            when(last_target < train_end, "train")
            .when((first_target >= train_end) & (last_target < test_start), "val")
            .when((first_target >= test_start) & (last_target < test_end), "test")
        )


DEFAULT_SPLIT = Split()


def filter_valid_readings(readings: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Return the readings that have a non-null node and finite values in all ``channels``."""
    is_valid = F.col("node").isNotNull() & all_finite(channels)
    return readings.filter(is_valid).select("node", *READING_ORDER, *channels)


def node_series(
    readings: DataFrame, channels: Sequence[str]
) -> tuple[DataFrame, SeriesSpec]:
    """Return the valid readings and a :class:`SeriesSpec` keyed by node."""
    return filter_valid_readings(readings, channels), SeriesSpec.of(
        readings, ["node"], READING_ORDER
    )


def build_sliding_windows(
    df: DataFrame, series: SeriesSpec, value: Column, seq_len: int, pred_len: int = 0
) -> DataFrame:
    """Build one window per row with enough preceding and following rows, keeping the origin row's columns."""
    if seq_len < 1 or pred_len < 0:
        raise ValueError(
            "A window needs at least one input row and no negative number of targets."
        )
    spans_df = series.over(
        df,
        lambda window_spec: {
            "_span": collect_list(value).over(
                window_spec.rowsBetween(1 - seq_len, pred_len)
            )
        },
        before=seq_len - 1,
        after=pred_len,
    ).filter(size("_span") == seq_len + pred_len)
    if not pred_len:
        return spans_df.withColumnRenamed("_span", "history")
    slices = {
        "history": F.slice("_span", 1, seq_len),
        "future": F.slice("_span", seq_len + 1, pred_len),
    }
    return spans_df.withColumns(slices).drop("_span")


def build_node_windows(
    readings: DataFrame,
    channels: str | Sequence[str],
    seq_len: int,
    pred_len: int = 0,
    split: Split = DEFAULT_SPLIT,
    pack: Callable[..., Column] = array,
) -> DataFrame:
    """Build sliding windows per node, identified by ``origin_id``, the ID of the last input reading.

    Windows with targets are labelled with ``split_name``. A single channel name produces arrays of scalars; a list of
    names produces one element per time step, built by ``pack``.
    """
    is_univariate = isinstance(channels, str)
    valid_df, series = node_series(readings, [channels] if is_univariate else channels)
    packed_df = valid_df.select(
        "node",
        *READING_ORDER,
        (F.col(channels) if is_univariate else pack(*channels)).alias("_value"),
    )
    windows = build_sliding_windows(
        packed_df, series, F.col("_value"), seq_len, pred_len
    )
    target_cols = (
        ["future", split.of_window(pred_len).alias("split_name")] if pred_len else []
    )
    return windows.select(
        F.col("reading_id").alias("origin_id"), "node", "history", *target_cols
    )


def extract_channel(steps: Column | str, index: Column | int) -> Column:
    """Extract the channel at ``index`` from an array of multivariate time steps."""
    return transform(steps, lambda step: step[index])


def explode_channels(windows: DataFrame, channels: Sequence[str]) -> DataFrame:
    """Explode each window of structs into one univariate window per ``channel``."""
    array_cols = [col for col in ("history", "future") if col in windows.columns]
    other_cols = [name for name in windows.columns if name not in array_cols]
    channel_structs = [
        struct(
            lit(name).alias("channel"),
            *[F.col(col)[name].alias(col) for col in array_cols],
        )
        for name in channels
    ]
    return windows.select(*other_cols, inline(array(*channel_structs)))


def get_latest_window(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value: Column,
    seq_len: int,
    min_rows: int | None = None,
    newest: Sequence[str] = (),
) -> DataFrame:
    """Return the last ``seq_len`` values per key as ``history``, plus the ``newest`` columns of the latest row.

    Series with fewer than ``min_rows`` rows (default ``seq_len``) are dropped.
    """
    recent_df = top_n_per_key(
        df, keys, [desc(name) for name in order], seq_len, rank="_age"
    )
    oldest_first = sort_array(
        collect_list(struct("_age", value.alias("value"))), asc=False
    )
    latest_cols = [min_by(name, "_age").alias(name) for name in newest]
    windows = recent_df.groupBy(*keys).agg(
        oldest_first["value"].alias("history"), *latest_cols
    )
    return windows.filter(
        size("history") >= (seq_len if min_rows is None else min_rows)
    )


def split_holdout(windows: DataFrame, pred_len: int) -> DataFrame:
    """Move the last ``pred_len`` values of each history into ``future``."""
    trimmed_history = F.slice("history", 1, size("history") - pred_len)
    return windows.withColumns(
        {"history": trimmed_history, "future": F.slice("history", -pred_len, pred_len)}
    )


def seq2seq_windows(
    df: DataFrame,
    series: SeriesSpec,
    channels: Sequence[str],
    seq_len: int = 10,
    label_len: int = 6,
    pred_len: int = 3,
    frequency: str = "h",
) -> DataFrame:
    """Build encoder sequences ``x`` and decoder sequences ``y``, overlapping by ``label_len``, with time features."""
    if not 0 <= label_len <= seq_len:
        raise ValueError(
            "The label rows are the end of the input rows, so there cannot be more of them."
        )
    time_marks = array(*time_features("ts", frequency).values())
    packed_df = df.withColumn(
        "_row", struct(array(*channels).alias("values"), time_marks.alias("marks"))
    )
    windows = build_sliding_windows(
        packed_df.drop(*channels), series, F.col("_row"), seq_len, pred_len
    )
    encoder = F.col("history")
    decoder = concat(F.slice("history", seq_len - label_len + 1, label_len), "future")
    cols = {
        "x": encoder["values"],
        "y": decoder["values"],
        "x_marks": encoder["marks"],
        "y_marks": decoder["marks"],
    }
    return windows.withColumns(
        {"window_no": F.col(ROW_NO) - (seq_len - 1), **cols}
    ).drop("_row", "history", "future")


def next_step_samples(
    df: DataFrame,
    series: SeriesSpec,
    features: Sequence[str],
    target: str,
    seq_len: int = 10,
    train_fraction: float = 0.8,
    samples_per_shard: int | None = None,
    min_partitions: int = 1,
) -> DataFrame:
    """Build one-step-ahead samples: ``x`` is the features of the previous ``seq_len`` rows, ``y`` the row's target.

    The first ``train_fraction`` of each series' ``samples`` get ``split_name`` ``train`` and the rest ``val``.

    If ``samples_per_shard`` is set, ``df`` must already have row numbers, and each ``shard`` holds that many
    consecutive samples. Rows are repartitioned before the samples are built, so grouping the result by series and
    shard needs no further shuffle.
    """

    def build_inputs(window_spec: WindowSpec) -> dict[str, Column]:
        return {
            "x": collect_list(array(*features)).over(
                window_spec.rowsBetween(-seq_len, -1)
            )
        }

    if samples_per_shard is None:
        group_keys = series.keys
        windowed_df = series.over(df, build_inputs, before=seq_len)
    else:
        group_keys = (*series.keys, "shard")
        primary_shard = floor_div(
            greatest(F.col(ROW_NO) - seq_len, lit(0)), samples_per_shard
        )
        replicated_df = df.withColumn(
            "shard",
            explode(
                sequence(primary_shard, floor_div(F.col(ROW_NO), samples_per_shard))
            ),
        )
        sharded_df = replicated_df.repartition(
            max(min_partitions, series.partitions(df)), *group_keys
        )
        # Include the series length in the partition keys so that a later filter on it is pushed below the shuffle.
        shard_window = Window.partitionBy(*group_keys, SERIES_ROWS).orderBy(ROW_NO)
        windowed_df = sharded_df.withColumns(build_inputs(shard_window)).filter(
            F.col("shard") == primary_shard
        )
    samples_df = windowed_df.filter(F.col(ROW_NO) >= seq_len)
    sample_no = F.col(ROW_NO) - seq_len
    sample_count = F.col(SERIES_ROWS) - seq_len
    split_name = when(
        sample_no < share(sample_count, train_fraction), "train"
    ).otherwise("val")
    return samples_df.select(
        *group_keys,
        sample_count.alias("samples"),
        sample_no.alias("sample_no"),
        *series.order,
        split_name.alias("split_name"),
        "x",
        F.col(target).alias("y"),
    )


def split_chronological(
    df: DataFrame,
    series: SeriesSpec,
    test_fraction: float = 0.2,
    val_fraction: float = 0.1,
) -> DataFrame:
    """Add ``split_name``: the last ``test_fraction`` of a series is test, the last ``val_fraction`` of the rest val."""
    test_start = share(SERIES_ROWS, 1 - test_fraction)
    row_no = F.col(ROW_NO)
    split_name = (
        when(row_no < share(test_start, 1 - val_fraction), "train")
        .when(row_no < test_start, "val")
        .otherwise("test")
    )
    return (
        series.number(df).withColumn("split_name", split_name).drop(ROW_NO, SERIES_ROWS)
    )


def split_with_lookback(
    numbered_df: DataFrame, seq_len: int = 10, split: Split = DEFAULT_SPLIT
) -> DataFrame:
    """Emit each numbered row once per split that contains it, labelled with ``split_name``.

    The validation and test splits start ``seq_len`` rows early so that their first target has a full lookback window.
    Series with fewer than ``seq_len`` training rows are dropped.
    """
    train_end, test_start, test_end = split.bounds()
    ranges = {
        "train": (0, train_end),
        "val": (train_end - seq_len, test_start),
        "test": (test_start - seq_len, test_end),
    }
    row_no = F.col(ROW_NO)
    split_names = array(
        *[
            when((row_no >= start) & (row_no < end), name)
            for name, (start, end) in ranges.items()
        ]
    )
    labelled_df = numbered_df.filter(train_end >= seq_len).withColumn(
        "split_name", explode(split_names)
    )
    return labelled_df.filter(F.col("split_name").isNotNull())

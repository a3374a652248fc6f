"""Standardised sliding windows for training, validating and testing the shared forecasters."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from siteseer.operators.sampling import (
    DEFAULT_SPLIT,
    Split,
    build_sliding_windows,
    node_series,
)
from siteseer.operators.scaling import StandardScaler
from siteseer.operators.series import ROW_NO, SeriesSpec


@dataclass(frozen=True)
class WindowShape:
    """Input length, forecast horizon and train/validation/test split for each series."""

    seq_len: int = 10
    pred_len: int = 3
    split: Split = DEFAULT_SPLIT


DEFAULT_SHAPE = WindowShape()


@dataclass(frozen=True)
class TrainingData:
    """Valid readings for all nodes, with a scaler fitted on the training split only."""

    rows: DataFrame
    nodes: SeriesSpec
    shape: WindowShape
    scaler: StandardScaler

    @classmethod
    def of(
        cls,
        readings: DataFrame,
        channels: Sequence[str],
        shape: WindowShape = DEFAULT_SHAPE,
    ) -> TrainingData:
        series_df, node_spec = node_series(readings, channels)
        train_end, _, _ = shape.split.bounds()
        scaler = StandardScaler.fit(
            node_spec.number(series_df).filter(col(ROW_NO) < train_end), channels
        )
        return cls(series_df, node_spec, shape, scaler)

    def windows(
        self, *splits: str, scaled: bool = True, leading_cols: Sequence[Column] = ()
    ) -> DataFrame:
        """Return the windows for the given splits. Each time step holds ``leading_cols`` followed by the channels."""
        series_df = self.scaler.transform(self.rows) if scaled else self.rows
        packed = series_df.withColumn(
            "_row", array(*leading_cols, *self.scaler.columns)
        ).drop(*self.scaler.columns)
        windows = build_sliding_windows(
            packed, self.nodes, col("_row"), self.shape.seq_len, self.shape.pred_len
        )
        split_name = self.shape.split.of_window(self.shape.pred_len).alias("split_name")
        labelled = windows.select(
            col("reading_id").alias("origin_id"),
            "node",
            split_name,
            "history",
            "future",
        )
        return labelled.filter(col("split_name").isin(*splits))

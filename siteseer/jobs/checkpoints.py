"""Batch scoring with model checkpoint files, such as networks trained in another framework.

These models often hold native state and cannot be pickled. Only the loader is serialized to the tasks, and each Python
worker loads a checkpoint once and reuses the model for every batch it scores.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import islice
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    collect_list,
    count,
    format_string,
    get,
    lit,
    posexplode,
    size,
    when,
)

from siteseer.operators.cleaning import union_frames
from siteseer.operators.forecasts import Predictor, score_windows, target_steps
from siteseer.operators.sampling import node_series
from siteseer.operators.series import ROW_NO, SERIES_ROWS
from siteseer.operators.training_data import DEFAULT_SHAPE, WindowShape
from siteseer.schema import CHANNELS
from siteseer.session import create_local_df, materialize_columns, shuffle_partitions
from siteseer.sources import files, landing, staging
from siteseer.sources.store import overwrite_and_read

Loader = Callable[[BinaryIO], Predictor]

_BACKTEST_SCHEMA = "checkpoint string, node string, step int, prediction double, windows long, mae double, mse double"


def checkpoint_name() -> Column:
    """Return the file name that :func:`save_checkpoints` uses for a registry row."""
    return format_string("model-%d.npy", "model_id").alias("checkpoint")


def save_checkpoints(models: DataFrame, output: str) -> DataFrame:
    """Write each registry row's weights, even if corrupt, to a NumPy file in ``output`` and return the file names."""
    spark = models.sparkSession
    staging_path = staging.new_staging_path(output)
    files.make_folder(spark, staging_path)
    location = files.qualify_path(spark, staging_path)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = landing.resolve_file_system(location)
        for batch in batches:
            for name, weights in zip(*batch.columns):
                with fs.open_output_stream(f"{root}/{name}") as stream:
                    np.save(stream, np.array(weights.as_py() or [], float))
            yield batch.select(["checkpoint"])

    names_df = materialize_columns(
        models.select(checkpoint_name(), "weights").mapInArrow(
            write_partition, "checkpoint string"
        )
    )
    staging.publish(spark, staging_path, output, files.list_names(spark, staging_path))
    return names_df


def replay_checkpoints(
    readings: DataFrame,
    folder: str,
    loader: Loader,
    output: str,
    batch_size: int = 2048,
    channels: Sequence[str] = CHANNELS,
    shape: WindowShape = DEFAULT_SHAPE,
    models_per_pass: int = 8,
) -> DataFrame:
    """Backtest every checkpoint under ``folder`` on each node's full history, and forecast the node's next steps.

    ``loader`` takes an open file and returns a function that maps ``[window, time, channel]`` to forecast steps for the
    last channel. Checkpoints that fail to load or fail on a test batch are listed in ``unusable``; the rest are still
    scored. Each pass over the windows scores ``models_per_pass`` models, which a worker holds in memory at once.

    Writes ``forecasts`` and ``metrics``, and returns both with one row per ``checkpoint``, node and step. Error metrics
    cover the ``windows`` whose targets are all known, and are null if there are none.
    """
    spark = readings.sparkSession
    load = partial(_load_checkpoint, loader, landing.require_folder(spark, folder))
    test_batch = np.random.default_rng(0).uniform(
        1, 2, (min(batch_size, 2), shape.seq_len, len(channels))
    )
    validation_df = _validate_checkpoints(
        landing.list_files(spark, folder), load, test_batch, shape.pred_len
    )
    overwrite_and_read(validation_df.dropna(subset="reason"), f"{output}/unusable")

    windows_df = _build_backtest_windows(readings, channels, shape)
    summary_dfs = [create_local_df(spark, [], _BACKTEST_SCHEMA)]
    valid_checkpoints = (
        row.checkpoint
        for row in validation_df.filter(col("reason").isNull())
        .orderBy("checkpoint")
        .toLocalIterator()
    )
    while names := list(islice(valid_checkpoints, models_per_pass)):
        scored_df = score_windows(
            windows_df,
            batch_size=batch_size,
            make_predict_fn=partial(_load_combined_predictor, load, names),
        )
        summary_dfs.append(
            materialize_columns(_summarise_backtest(scored_df, names, shape.pred_len))
        )
    backtest_df = union_frames(summary_dfs)
    overwrite_and_read(
        backtest_df.select("checkpoint", "node", "step", "prediction"),
        f"{output}/forecasts",
    )
    overwrite_and_read(backtest_df.drop("prediction"), f"{output}/metrics")
    return backtest_df


def _load_checkpoint(loader: Loader, location: str, name: str) -> Predictor:
    fs, root = landing.resolve_file_system(location)
    with io.BufferedReader(fs.open_input_file(f"{root}/{name}")) as file:
        return loader(file)


def _load_combined_predictor(
    load: Callable[[str], Predictor], names: Sequence[str]
) -> Predictor:
    """Load several models and return a single predictor that concatenates their forecasts."""
    models = list(map(load, names))
    return lambda history: np.hstack(
        [target_steps(model(history.copy())) for model in models]
    )


def _validate_checkpoints(
    files_df: DataFrame,
    load: Callable[[str], Predictor],
    test_batch: np.ndarray,
    pred_len: int,
) -> DataFrame:
    """Return one row per ``checkpoint`` file, with a non-null ``reason`` if it fails validation."""

    def get_failure_reason(name: str) -> str | None:
        try:
            forecast = target_steps(load(name)(test_batch.copy()))
        except Exception as error:
            return f"{type(error).__name__}: {error}"
        if forecast.shape != (len(test_batch), pred_len):
            return f"The model gives the shape {forecast.shape} for {len(test_batch)} windows of {pred_len} steps."
        return None

    def validate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column(
                "reason",
                pa.array(
                    map(get_failure_reason, batch["checkpoint"].to_pylist()),
                    pa.string(),
                ),
            )

    names_df = files_df.select(col("file_path").alias("checkpoint"))
    repartitioned_df = names_df.repartition(
        shuffle_partitions(files_df.sparkSession), "checkpoint"
    )
    return materialize_columns(
        repartitioned_df.mapInArrow(
            validate_partition, "checkpoint string, reason string"
        )
    )


def _build_backtest_windows(
    readings: DataFrame, channels: Sequence[str], shape: WindowShape
) -> DataFrame:
    """Return the windows with a complete ``future``, plus each node's latest window, whose ``future`` is empty."""
    series_df, series_spec = node_series(readings, channels)
    windows_df = series_spec.over(
        series_df,
        lambda window_spec: {
            "history": collect_list(array(*channels)).over(
                window_spec.rowsBetween(1 - shape.seq_len, 0)
            ),
            "future": collect_list(channels[-1]).over(
                window_spec.rowsBetween(1, shape.pred_len)
            ),
        },
        before=shape.seq_len - 1,
        after=shape.pred_len,
    )
    rows_after = col(SERIES_ROWS) - 1 - col(ROW_NO)
    is_valid_window = (col(ROW_NO) >= shape.seq_len - 1) & (
        (rows_after == 0) | (rows_after >= shape.pred_len)
    )
    return windows_df.filter(is_valid_window).select("node", "history", "future")


def _summarise_backtest(
    scored_df: DataFrame, names: Sequence[str], pred_len: int
) -> DataFrame:
    steps_df = scored_df.select(
        "node", "future", posexplode("forecast").alias("slot", "prediction")
    )
    error = col("prediction") - get("future", col("slot") % pred_len)
    summary_df = steps_df.groupBy("node", "slot").agg(
        F.max(when(size("future") == 0, col("prediction"))).alias("prediction"),
        count(error).alias("windows"),
        avg(F.abs(error)).alias("mae"),
        avg(error * error).alias("mse"),
    )
    checkpoint = lit(list(names))[(col("slot") / pred_len).cast("int")]
    return summary_df.withColumns(
        {"checkpoint": checkpoint, "step": col("slot") % pred_len + 1}
    ).drop("slot")

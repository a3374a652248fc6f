"""The common forecaster interface, and helpers that convert forecast arrays to timestamped rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Protocol

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    count,
    desc,
    get,
    least,
    lit,
    posexplode,
    struct,
    unix_seconds,
    when,
)

from siteseer.functions.clock import add_seconds
from siteseer.functions.numbers import is_finite
from siteseer.operators.series import top_n_per_key
from siteseer.operators.tensors import map_tensors
from siteseer.schema import STEP_SECONDS
from siteseer.session import cache_per_worker

Predictor = Callable[[np.ndarray], np.ndarray]


class Forecaster(Protocol):
    """Adds ``forecast``, an array of ``pred_len`` numbers, to rows with a ``history``. It may drop ``history``."""

    def __call__(self, windows: DataFrame, pred_len: int) -> DataFrame: ...


def no_forecast(windows: DataFrame, pred_len: int) -> DataFrame:
    """Return an empty DataFrame with the forecast schema, as a fallback when a model is unavailable."""
    return windows.filter(lit(False)).withColumn(
        "forecast", array_repeat(lit(0.0), pred_len)
    )


def target_steps(forecast: np.ndarray) -> np.ndarray:
    """Return model output as ``[window, step]``, taking the target (last) channel of ``[window, step, channel]``."""
    forecast = np.asarray(forecast, dtype=float)
    return forecast[..., -1] if forecast.ndim == 3 else forecast


def score_windows(
    windows: DataFrame,
    predict: Predictor | None = None,
    batch_size: int = 2048,
    make_predict_fn: Callable[[], Predictor] | None = None,
) -> DataFrame:
    """Run batch inference, replacing ``history`` with the model's ``forecast``.

    ``predict`` maps ``[window, time]`` or ``[window, time, channel]`` to an array that :func:`target_steps` accepts,
    and is serialised with the tasks. For a model that is large or cannot be pickled, pass ``make_predict_fn`` instead:
    each Python worker calls it once and caches the returned function for later batches and tasks.
    """
    if (predict is None) == (make_predict_fn is None):
        raise ValueError("Give either predict or make_predict_fn.")
    get_predictor = (
        cache_per_worker(windows.sparkSession, make_predict_fn)
        if predict is None
        else lambda: predict
    )

    def predict_batch(history: np.ndarray) -> dict[str, np.ndarray]:
        return {"forecast": target_steps(get_predictor()(history))}

    return map_tensors(
        windows, "history", predict_batch, "forecast array<double>", batch_size
    )


def explode_forecast(windows: DataFrame) -> DataFrame:
    """Return one row per 1-based ``step`` with its ``prediction``, plus ``actual`` if the input has a ``future``."""
    steps_df = windows.drop("history").select(
        "*", posexplode("forecast").alias("step", "prediction")
    )
    if "future" in windows.columns:
        steps_df = steps_df.withColumn("actual", get("future", "step"))
    return steps_df.withColumn("step", col("step") + 1).drop("forecast", "future")


def future_timestamps(
    steps_df: DataFrame, step_seconds: int = STEP_SECONDS
) -> DataFrame:
    """Add ``forecast_ts`` and ``target_epoch`` (whole seconds) for each ``step``, offset from the origin ``ts``."""
    forecast_ts = add_seconds("ts", col("step") * step_seconds)
    return steps_df.withColumns(
        {"forecast_ts": forecast_ts, "target_epoch": unix_seconds(forecast_ts)}
    )


def get_latest_values(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], channels: Sequence[str]
) -> DataFrame:
    """Return the latest finite value per key and ``channel``.

    Each result has the value as a single-element ``history``, and the ``order_by`` columns of its source row.
    """
    latest_aggs = [
        F.max(when(is_finite(name), struct(*order_by, col(name).alias("value")))).alias(
            name
        )
        for name in channels
    ]
    long_df = (
        df.groupBy(*keys)
        .agg(*latest_aggs)
        .unpivot(list(keys), list(channels), "channel", "_newest")
    )
    latest_df = long_df.filter(col("_newest").isNotNull()).select(
        *keys, "channel", "_newest.*"
    )
    return latest_df.withColumn("history", array("value")).drop("value")


def filter_valid_forecasts(forecast_log: DataFrame) -> DataFrame:
    """Keep logged forecasts with a finite value, deduplicating rows from redelivered files."""
    return forecast_log.filter(is_finite("predicted_latency")).distinct()


def trim_forecasts(
    forecast_log: DataFrame, output_len: int = 10, step_seconds: int = STEP_SECONDS
) -> DataFrame:
    """Keep the last ``output_len`` steps of each run, numbered as ``output_no``.

    The published format timestamps them from the start of the full forecast, as ``stamped_epoch``. For a trimmed
    forecast this is earlier than the ``target_epoch`` they actually predict.
    """
    deduped_df = forecast_log.select(
        "run_id", "step", "target_epoch", "cluster_id", "predicted_latency"
    ).distinct()
    runs_df = deduped_df.groupBy("run_id").agg(
        F.min("target_epoch").alias("_start"), count("*").alias("_steps")
    )
    output_index = least("_steps", lit(output_len)) - col("rank")
    return (
        top_n_per_key(deduped_df, ["run_id"], [desc("step")], output_len)
        .join(runs_df, "run_id")
        .withColumn("output_no", (output_index + 1).cast("int"))
        .withColumn("stamped_epoch", col("_start") + output_index * step_seconds)
        .select(
            "run_id",
            "output_no",
            "step",
            "stamped_epoch",
            "target_epoch",
            "cluster_id",
            "predicted_latency",
        )
    )

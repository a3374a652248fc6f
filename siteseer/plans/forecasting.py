"""Queries that forecast node readings with registered models or with models fitted per node at query time."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size, struct

from siteseer.jobs import checkpoints, linear_models
from siteseer.models import smoothing
from siteseer.models.arima import Arima
from siteseer.models.boosting import BoostedTrees
from siteseer.models.dense import DenseShape
from siteseer.operators import forecasts, sampling
from siteseer.operators.forecasts import explode_forecast
from siteseer.operators.sampling import READING_ORDER
from siteseer.schema import CHANNELS, TARGET_COLUMN
from siteseer.session import create_local_df, new_scratch_path, shuffle_partitions
from siteseer.sources.registry import fetch_valid_model
from siteseer.sources.tables import read_table, read_tables

SEQ_LEN = 10
PRED_LEN = 3
FIT_LEN = 96
SEASON = 24
DENSE_SHAPE = DenseShape(inputs=SEQ_LEN * len(CHANNELS), hidden=8, outputs=PRED_LEN)


def _newest(
    spark: SparkSession,
    folder: str,
    channels: Sequence[str],
    window_size: int,
    min_rows: int,
) -> DataFrame:
    """Return the latest window for each node and channel."""
    readings = sampling.filter_valid_readings(
        read_table(spark, folder, "node_series"), channels
    )
    windows = sampling.get_latest_window(
        readings, ["node"], READING_ORDER, struct(*channels), window_size, min_rows
    )
    # The windows are small but expensive to fit, so repartition to keep them from being coalesced into a few tasks.
    return sampling.explode_channels(
        windows.repartition(shuffle_partitions(spark)), channels
    )


def _empty_forecast_df(spark: SparkSession, value_cols: Sequence[str]) -> DataFrame:
    value_ddl = ", ".join(f"{name} double" for name in value_cols)
    return create_local_df(
        spark, [], f"origin_id bigint, step int, node string, {value_ddl}"
    )


def forecast_naive(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the naive baseline by repeating the latest value per node and channel for ten 30-second steps."""
    latest_values = forecasts.get_latest_values(
        read_table(spark, folder, "node_series"), ["node"], READING_ORDER, CHANNELS
    )
    predictions = explode_forecast(
        smoothing.forecast_naive(latest_values.filter(col("node").isNotNull()), 10)
    )
    timestamped = forecasts.future_timestamps(predictions)
    return timestamped.select(
        "node", "channel", "step", "forecast_ts", "target_epoch", "prediction"
    )


def forecast_linear(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the production linear model to every channel of every window."""
    readings, models = read_tables(spark, folder, "node_series", "shared_models")
    model = linear_models.load_linear_model(models, "linear")
    if model is None:
        return _empty_forecast_df(spark, CHANNELS)
    predictions = model.per_channel(
        sampling.build_node_windows(readings, CHANNELS, SEQ_LEN), CHANNELS
    )
    return predictions.select("origin_id", "step", "node", *CHANNELS)


def forecast_nlinear(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the production NLinear (last-value-centred) model to every target window."""
    readings, models = read_tables(spark, folder, "node_series", "shared_models")
    model = linear_models.load_linear_model(models, "nlinear") or forecasts.no_forecast
    predictions = explode_forecast(
        model(sampling.build_node_windows(readings, TARGET_COLUMN, SEQ_LEN), PRED_LEN)
    )
    return predictions.select("origin_id", "step", "node", "prediction")


def forecast_dlinear(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the production DLinear model to every target window, including the seasonal and trend components."""
    readings, models = read_tables(spark, folder, "node_series", "shared_models")
    model = linear_models.load_linear_model(models, "dlinear")
    value_cols = ["seasonal_part", "trend_part", "prediction"]
    if model is None:
        return _empty_forecast_df(spark, value_cols)
    return model.explain(
        sampling.build_node_windows(readings, TARGET_COLUMN, SEQ_LEN)
    ).select("origin_id", "step", "node", *value_cols)


def custom_model_scoring(spark: SparkSession, folder: str) -> DataFrame:
    """Score every multichannel window with a user-supplied function, in this case the registered dense network."""
    readings, models = read_tables(spark, folder, "node_series", "shared_models")
    model = fetch_valid_model(models, "dense", DENSE_SHAPE.weight_count)
    if model is None:
        return _empty_forecast_df(spark, ["prediction"])
    windows = sampling.build_node_windows(readings, CHANNELS, SEQ_LEN)
    scored = forecasts.score_windows(
        windows, partial(DENSE_SHAPE.predict, model.weights)
    )
    return explode_forecast(scored).select("origin_id", "step", "node", "prediction")


def checkpoint_replay_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Load each dense network version from its checkpoint and return its errors and forecast per node."""
    readings, models = read_tables(spark, folder, "node_series", "shared_models")
    versions = models.filter(col("model_name") == "dense")
    output_path = new_scratch_path(spark, "replay")
    checkpoints.save_checkpoints(versions, f"{output_path}/checkpoints")
    replayed = checkpoints.replay_checkpoints(
        readings, f"{output_path}/checkpoints", DENSE_SHAPE.load, output_path
    )
    with_versions = replayed.join(
        versions.select(checkpoints.checkpoint_name(), "model_id", "version_no"),
        "checkpoint",
    )
    return with_versions.select(
        "model_id", "node", "step", "version_no", "prediction", "windows", "mae", "mse"
    )


def global_forecast_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the production linear model's three-step forecast from each node's latest readings as run metrics."""
    readings, models = read_tables(spark, folder, "node_series", "shared_models")
    return linear_models.publish_node_forecasts(
        readings, models, new_scratch_path(spark, "forecast"), "node-forecasts"
    )


def forecast_smoothing(spark: SparkSession, folder: str) -> DataFrame:
    """Apply exponential smoothing with trend to each node's series, forecasting one and ten steps from each row."""
    series_df, node_spec = sampling.node_series(
        read_table(spark, folder, "node_series"), [TARGET_COLUMN]
    )
    states = smoothing.Smoothing(alpha=0.5, beta=0.1).along(
        series_df, node_spec, TARGET_COLUMN
    )
    forecast_cols = [
        (col("level") + horizon * col("trend")).alias(f"forecast_{horizon}")
        for horizon in (1, 10)
    ]
    return states.select("reading_id", "node", "level", *forecast_cols)


def smoothing_parameter_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the smoothing factor on each node's full series and return it with the resulting forecast."""
    return smoothing.fit_alpha(
        *sampling.node_series(
            read_table(spark, folder, "node_series"), [TARGET_COLUMN]
        ),
        TARGET_COLUMN,
    )


def forecast_auto_arima(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast three holdout steps per node and channel using ARIMA with automatic order selection."""
    windows = sampling.split_holdout(
        _newest(spark, folder, CHANNELS, FIT_LEN + PRED_LEN, 30 + PRED_LEN), PRED_LEN
    )
    predictions = explode_forecast(Arima()(windows, PRED_LEN))
    return predictions.select(
        "node",
        "channel",
        "step",
        "actual",
        "prediction",
        "ar_order",
        "differences",
        "ma_order",
    )


def forecast_seasonal_arima(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast one holdout period of each node's target using seasonal ARIMA with a 24-row period."""
    windows = sampling.split_holdout(
        _newest(spark, folder, [TARGET_COLUMN], FIT_LEN + SEASON, FIT_LEN + SEASON),
        SEASON,
    )
    return explode_forecast(Arima(season=SEASON)(windows, SEASON)).select(
        "node", "step", "actual", "prediction"
    )


def forecast_boosted_trees(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast three steps per node and channel using boosted trees fitted on the latest window's time index."""
    windows = _newest(spark, folder, CHANNELS, FIT_LEN, SEQ_LEN).withColumn(
        "window_rows", size("history")
    )
    predictions = explode_forecast(BoostedTrees()(windows, PRED_LEN))
    return predictions.select(
        "node", "channel", "step", "window_rows", "prediction", "fit_mse"
    )

"""Queries that evaluate forecasts against actual values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct

from siteseer.jobs.linear_models import load_linear_model
from siteseer.models.smoothing import Smoothing, forecast_naive
from siteseer.operators import evaluation, forecasts, sampling
from siteseer.schema import CHANNELS, TARGET_COLUMN
from siteseer.session import materialize, new_scratch_path
from siteseer.sources.store import overwrite_and_read
from siteseer.sources.tables import read_table, read_tables

SEQ_LEN = 10
PRED_LEN = 3


def _load_logged_pairs(spark: SparkSession, folder: str) -> DataFrame:
    return evaluation.logged_pairs(
        *read_tables(spark, folder, "forecast_log", "telemetry")
    )


def _load_test_windows(
    spark: SparkSession, folder: str, channels: str | tuple[str, ...]
) -> DataFrame:
    readings = read_table(spark, folder, "node_series")
    windows = sampling.build_node_windows(
        readings, channels, SEQ_LEN, PRED_LEN, pack=struct
    )
    return windows.filter(col("split_name") == "test")


def forecast_trim_restamp(spark: SparkSession, folder: str) -> DataFrame:
    """Keep each logged forecast's last ten steps, timestamped from the forecast start to match the published format."""
    return forecasts.trim_forecasts(read_table(spark, folder, "forecast_log"))


def forecast_residuals(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return a table of logged forecasts with their actual latencies and residuals."""
    residuals = evaluation.residuals(
        *read_tables(spark, folder, "forecast_log", "telemetry")
    )
    columns = [
        "run_id",
        "step",
        "app",
        "cluster_id",
        "target_epoch",
        "predicted_latency",
        "actual",
        "residual",
    ]
    return overwrite_and_read(
        residuals.select(*columns), new_scratch_path(spark, "residuals")
    )


def forecast_error_report(spark: SparkSession, folder: str) -> DataFrame:
    """Compute absolute, squared, percentage and relative errors of logged forecasts per model and application."""
    return evaluation.forecast_errors(
        _load_logged_pairs(spark, folder), ["model_name", "app"], min_variance=1e-18
    )


def forecast_loss_by_step(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the four training loss metrics per logged model and forecast step."""
    return evaluation.forecast_loss(
        _load_logged_pairs(spark, folder), ["model_name", "step"]
    )


def forecast_decision_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how often migration decisions based on forecasts match those based on actual values."""
    return evaluation.decision_agreement(
        _load_logged_pairs(spark, folder), read_table(spark, folder, "sites")
    )


def forecast_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Compute correlation scores for the naive forecast on the test windows, per step and averaged over channels."""
    test_windows = _load_test_windows(spark, folder, CHANNELS)
    last_inputs = materialize(
        test_windows.select(F.slice("history", -1, 1).alias("history"), "future")
    )
    windows = sampling.explode_channels(last_inputs, CHANNELS)
    return evaluation.forecast_corr(
        forecasts.explode_forecast(forecast_naive(windows, PRED_LEN))
    )


def rolling_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Run a rolling-origin backtest of the naive and exponential smoothing forecasters on each node's test split."""
    forecasters = {"naive": forecast_naive, "smoothing": Smoothing()}
    errors = evaluation.backtest(
        _load_test_windows(spark, folder, TARGET_COLUMN),
        forecasters,
        ["node"],
        PRED_LEN,
    )
    return errors.select(
        "node", "forecaster", "windows", "mae", "mse", "rmse", "mape", "rse"
    )


def production_model_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each linear family's valid production model and the naive baseline on the test split of all nodes."""
    models = read_table(spark, folder, "shared_models")
    loaded_models = {
        name: load_linear_model(models, name)
        for name in ("linear", "nlinear", "dlinear")
    }
    forecasters = {"naive": forecast_naive} | {
        name: model for name, model in loaded_models.items() if model is not None
    }
    errors = evaluation.backtest(
        _load_test_windows(spark, folder, TARGET_COLUMN), forecasters, [], PRED_LEN
    )
    return errors.select("forecaster", "windows", "mae", "mse", "rmse", "rse")

"""Jobs that train the latency forecaster and run batch inference on every export."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    col,
    element_at,
    lit,
    struct,
    unix_micros,
    when,
)

from siteseer.models.horizon import DEFAULT_FOREST, HorizonModel, RegressorSettings
from siteseer.models.smoothing import forecast_naive
from siteseer.operators.cleaning import select_configured_columns
from siteseer.operators.evaluation import forecast_errors
from siteseer.operators.forecasts import Forecaster, explode_forecast, future_timestamps
from siteseer.operators.preparation import (
    DEFAULT_QUALITY_THRESHOLDS,
    QualityThresholds,
    build_forecast_inputs,
)
from siteseer.operators.sampling import build_sliding_windows
from siteseer.operators.series import SeriesSpec
from siteseer.operators.timeline import build_app_timelines
from siteseer.operators.training_data import WindowShape
from siteseer.schema import DEFAULT_SPEC, EXPORT_KEY, TelemetrySpec
from siteseer.session import materialize, map_concurrently
from siteseer.sources.exports import SEPARATOR
from siteseer.sources.registry import ModelStore, SavedVersion
from siteseer.sources.store import csv_format, overwrite, overwrite_and_read

LATENCY_SHAPE = WindowShape(seq_len=10, pred_len=10)


def build_timeline_windows(
    timeline_df: DataFrame, app_series: SeriesSpec, shape: WindowShape = LATENCY_SHAPE
) -> DataFrame:
    """Build sliding windows per application, with ``split_name`` and the last input and last target timestamps."""
    windows = build_sliding_windows(
        timeline_df, app_series, struct("ts", "latency"), shape.seq_len, shape.pred_len
    )
    return windows.select(
        "app",
        col("ts").alias("origin_ts"),
        element_at("future.ts", -1).alias("end_ts"),
        shape.split.of_window(shape.pred_len).alias("split_name"),
        col("history.latency").alias("history"),
        col("future.latency").alias("future"),
    )


def latency_model_store(spark: SparkSession, output: str) -> ModelStore:
    return ModelStore(spark, f"{output}/latency_model")


def fit_and_save(
    windows: DataFrame,
    output: str,
    shape: WindowShape = LATENCY_SHAPE,
    settings: RegressorSettings = DEFAULT_FOREST,
) -> HorizonModel | None:
    """Fit a model on the ``train`` split and save it as the next ``latency_model`` version.

    Returns None if there are no training windows.
    """
    train_df = windows.filter(col("split_name") == "train")
    model_store = latency_model_store(windows.sparkSession, output)
    model = HorizonModel.fit(train_df, shape.seq_len, shape.pred_len, settings)
    if model is not None:
        folder = model_store.next_folder()
        model.save(windows.sparkSession, folder)
        model_store.complete(
            folder, cut_off=train_df.agg(unix_micros(F.max("end_ts"))).first()[0]
        )
    return model


def load_version(spark: SparkSession, version: SavedVersion) -> HorizonModel:
    model = HorizonModel.load(spark, version.folder)
    return replace(model, name=f"{model.name} v{version.number}")


def load_latency_model(spark: SparkSession, output: str) -> HorizonModel | None:
    """Load the latest fully saved model under ``output``, or return None if there is none."""
    versions = latency_model_store(spark, output).versions()
    return load_version(spark, versions[-1]) if versions else None


def split_by_point_in_time_model(
    windows: DataFrame, output: str, time_col: str
) -> list[tuple[DataFrame, Forecaster]]:
    """Group windows by the latest saved model whose training cutoff is at or before their ``time_col``.

    Only the required models are loaded. Windows that predate every cutoff use the naive last-value forecaster.
    """
    spark = windows.sparkSession
    versions = latency_model_store(spark, output).versions()
    eligible_versions = (
        when(unix_micros(time_col) >= version.cut_off, version.number)
        for version in versions
    )
    latest_version = array_max(array(lit(0), *eligible_versions))
    version_numbers = {
        number for (number,) in windows.select(latest_version).distinct().collect()
    }
    required_versions = [
        version for version in versions if version.number in version_numbers
    ]
    models = zip(
        required_versions,
        map_concurrently(spark, partial(load_version, spark), required_versions),
        strict=True,
    )
    groups = [
        (windows.filter(latest_version == version.number), model)
        for version, model in models
    ]
    return [*groups, (windows.filter(latest_version == 0), forecast_naive)]


def get_forecaster_name(forecaster: Forecaster) -> str:
    return (
        getattr(forecaster, "name", None)
        or getattr(forecaster, "__name__", None)
        or repr(forecaster)
    )


def train_latency_model(
    telemetry: DataFrame,
    output: str,
    shape: WindowShape = LATENCY_SHAPE,
    settings: RegressorSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Train and save the forecaster on all application timelines, and write test ``predictions`` and ``metrics``."""
    windows = materialize(
        build_timeline_windows(*build_app_timelines(telemetry), shape)
    )
    model = fit_and_save(windows, output, shape, settings)
    test_df = windows.filter(col("split_name") == "test")
    null_forecast = array_repeat(lit(None).cast("double"), shape.pred_len)
    steps_df = explode_forecast(
        test_df.withColumn("forecast", null_forecast)
        if model is None
        else model(test_df, shape.pred_len)
    )
    predictions_df = overwrite_and_read(
        steps_df.select("app", "origin_ts", "step", "actual", "prediction"),
        f"{output}/predictions",
    )
    overwrite_and_read(forecast_errors(predictions_df, ["step"]), f"{output}/metrics")
    return predictions_df


def forecast_steps(
    windows: DataFrame, key_cols: Sequence[str], forecaster: Forecaster, pred_len: int
) -> DataFrame:
    """Forecast each window and return one timestamped row per step, with its last cluster and the ``model`` name."""
    steps_df = future_timestamps(explode_forecast(forecaster(windows, pred_len)))
    prediction_col = col("prediction").alias("predicted_latency")
    model_col = lit(get_forecaster_name(forecaster)).alias("model")
    return steps_df.select(
        *key_cols, "step", "target_epoch", "cluster_id", prediction_col, model_col
    )


def forecast_exports(
    telemetry: DataFrame,
    output: str,
    forecaster: Forecaster,
    shape: WindowShape = LATENCY_SHAPE,
    spec: TelemetrySpec = DEFAULT_SPEC,
    gates: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS,
) -> DataFrame:
    """Forecast every export, write the results with the model name to ``steps``, and publish the ``forecasts`` CSV.

    Exports without a valid cluster are listed in ``skipped``.
    """
    windows = build_forecast_inputs(telemetry, shape.seq_len, spec, gates)
    steps_df = overwrite_and_read(
        forecast_steps(windows, EXPORT_KEY, forecaster, shape.pred_len),
        f"{output}/steps",
    )
    renames = {
        "target_epoch": "timestamp",
        "cluster_id": "cluster",
        "predicted_latency": spec.latency,
    }
    overwrite(
        steps_df.select(*renames, *EXPORT_KEY).withColumnsRenamed(renames),
        f"{output}/forecasts",
        csv_format(SEPARATOR),
    )
    export_keys_df = (
        select_configured_columns(telemetry, spec).select(*EXPORT_KEY).distinct()
    )
    overwrite_and_read(
        export_keys_df.join(steps_df, list(EXPORT_KEY), "left_anti"),
        f"{output}/skipped",
    )
    return steps_df

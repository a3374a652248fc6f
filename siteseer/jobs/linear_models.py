"""Jobs that train and promote the linear forecasters shared by all nodes, and publish their forecasts."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import array_repeat, col, lit

from siteseer.functions.losses import loss_named
from siteseer.functions.numbers import is_finite_array
from siteseer.jobs.publishing import publish_predictions
from siteseer.models import linear
from siteseer.models.linear import LinearModel
from siteseer.operators.forecasts import explode_forecast, no_forecast, score_windows
from siteseer.operators.sampling import (
    READING_ORDER,
    extract_channel,
    get_latest_window,
    build_node_windows,
    filter_valid_readings,
)
from siteseer.operators.scaling import StandardScaler
from siteseer.operators.training_data import DEFAULT_SHAPE, TrainingData, WindowShape
from siteseer.schema import CHANNELS, TARGET_COLUMN
from siteseer.session import create_local_df, materialize
from siteseer.sources import registry
from siteseer.sources.store import overwrite_and_read

# Maps the registry name of each plain linear forecaster to whether it is centred on the last input value.
CENTRED_BY_MODEL = {"linear": False, "nlinear": True}


def _register_model(
    spark: SparkSession,
    output: str,
    name: str,
    weights: np.ndarray,
    shape: WindowShape,
    **settings: object,
) -> DataFrame:
    window_sizes = {"seq_len": shape.seq_len, "pred_len": shape.pred_len}
    return registry.register_shared_model(
        registry.registry_table(spark, output),
        name,
        np.ravel(weights),
        window_sizes | settings,
    )


def _weights_to_df(spark: SparkSession, matrix: np.ndarray, windows: int) -> DataFrame:
    rows = [
        (step + 1, slot, weight, windows)
        for (step, slot), weight in np.ndenumerate(matrix)
        if windows
    ]
    return create_local_df(
        spark, rows, "step int, slot int, weight double, windows bigint"
    )


def fit_linear(
    readings: DataFrame,
    output: str,
    channels: Sequence[str] = CHANNELS,
    shape: WindowShape = DEFAULT_SHAPE,
) -> DataFrame:
    """Fit one linear forecaster to all standardised channels, register it with its scaler, and return its weights."""
    data = TrainingData.of(readings, channels, shape)
    gram_matrices, num_windows = linear.compute_channel_grams(
        data.windows("train"), len(channels), shape.seq_len, shape.pred_len
    )
    matrix = linear.solve_normal_equations(gram_matrices.sum(axis=0), shape.seq_len)
    if num_windows:
        _register_model(
            readings.sparkSession,
            output,
            "linear",
            matrix,
            shape,
            scaler=vars(data.scaler),
        )
    return _weights_to_df(readings.sparkSession, matrix, num_windows)


def fit_centred_linear(
    readings: DataFrame,
    output: str,
    target: str = TARGET_COLUMN,
    shape: WindowShape = DEFAULT_SHAPE,
    loss: str = "blended",
    max_passes: int = 100,
) -> DataFrame:
    """Fit and register the last-value-centred (NLinear) forecaster, writing the ``loss`` of each pass to ``passes``."""
    spark = readings.sparkSession
    data = TrainingData.of(readings, [target], shape)
    train_df = materialize(
        data.windows("train").selectExpr(
            "flatten(history) AS history", "flatten(future) AS future"
        )
    )
    model, num_windows, losses = linear.fit_centred(
        train_df, shape.seq_len, shape.pred_len, loss_named(loss), max_passes
    )
    overwrite_and_read(
        create_local_df(spark, enumerate(losses), "pass_no int, loss double"),
        f"{output}/passes",
    )
    if num_windows:
        _register_model(
            spark,
            output,
            "nlinear",
            model.weights,
            shape,
            loss=loss,
            scaler=vars(data.scaler),
        )
    return _weights_to_df(spark, model.matrix, num_windows)


def fit_decomposed_linear(
    readings: DataFrame,
    output: str,
    channels: Sequence[str] = CHANNELS,
    shape: WindowShape = DEFAULT_SHAPE,
    kernel: int = 25,
) -> DataFrame:
    """Fit a decomposition forecaster per channel, in original units, and register each as ``dlinear_<channel>``."""
    spark = readings.sparkSession
    data = TrainingData.of(readings, channels, shape)
    gram_matrices, num_windows = linear.compute_channel_grams(
        data.windows("train"), len(channels), shape.seq_len, shape.pred_len
    )
    settings = json.dumps(
        {"seq_len": shape.seq_len, "pred_len": shape.pred_len, "kernel": kernel}
    )
    weight_rows, model_rows = [], []
    for index, channel in enumerate(channels if num_windows else ()):
        scaled_model = LinearModel(
            linear.solve_normal_equations(gram_matrices[index], shape.seq_len).ravel(),
            shape.seq_len,
        )
        matrix = scaled_model.unscaled(
            data.scaler.means[index], data.scaler.deviations[index]
        ).matrix
        (seasonal, trend), bias = (
            linear.decompose_weights(matrix[:, :-1], kernel),
            matrix[:, -1],
        )
        weight_rows += [
            (channel, step + 1, seasonal[step], trend[step], bias[step], num_windows)
            for step in range(len(bias))
        ]
        weight_blocks = np.column_stack(
            [seasonal, np.zeros_like(bias)]
        ), np.column_stack([trend, bias])
        model_rows.append((f"dlinear_{channel}", np.ravel(weight_blocks), settings))
    if model_rows:
        new_versions_df = create_local_df(
            spark, model_rows, registry.SHARED_MODEL_SCHEMA
        )
        registry.register_models(
            registry.registry_table(spark, output), new_versions_df, "model_name"
        )
    weights_schema = (
        "seasonal_weights array<double>, trend_weights array<double>, bias double"
    )
    return create_local_df(
        spark,
        weight_rows,
        f"channel string, step int, {weights_schema}, windows bigint",
    )


def fit_lag_regression(
    readings: DataFrame,
    output: str,
    channels: Sequence[str] = CHANNELS,
    shape: WindowShape = DEFAULT_SHAPE,
) -> DataFrame:
    """Regress the last channel on lagged values of all channels, register the model, and forecast the test windows."""
    data = TrainingData.of(readings, channels, shape)
    model = linear.fit_lag_regression(
        data.windows("train"), len(channels), shape.seq_len, shape.pred_len
    )
    test_df = data.windows("test", scaled=False).withColumn(
        "future", extract_channel("future", len(channels) - 1)
    )
    if model is None:
        forecasts_df = test_df.withColumn(
            "forecast", array_repeat(lit(None).cast("double"), shape.pred_len)
        )
    else:
        registered_df = _register_model(
            test_df.sparkSession,
            output,
            "lag_regression",
            model.weights,
            shape,
            scaler=vars(data.scaler),
        )
        forecasts_df = forecast_with_regression(test_df, registered_df.first())
    return explode_forecast(forecasts_df).select(
        "origin_id", "step", "node", "actual", "prediction"
    )


def forecast_with_regression(windows: DataFrame, model_row: Row) -> DataFrame:
    """Forecast unscaled multichannel windows using a registry row written by :func:`fit_lag_regression`."""
    settings = json.loads(model_row.settings)
    scaler = StandardScaler(**settings["scaler"])
    model = LinearModel(model_row.weights, settings["seq_len"] * len(scaler.columns))
    target = scaler.columns[-1]
    return score_windows(
        windows,
        lambda history: scaler.restore(model.predict(scaler.scale(history)), target),
    )


def load_linear_model(
    models: DataFrame,
    name: str,
    version: int | None = None,
    shape: WindowShape = DEFAULT_SHAPE,
) -> LinearModel | linear.DecomposedLinearModel | None:
    """Load the given ``version`` of a linear model, defaulting to the production version.

    Returns None if the model is missing or its weights are invalid.
    """
    is_decomposed = name.startswith("dlinear")
    if not is_decomposed and name not in CENTRED_BY_MODEL:
        raise ValueError(f"{name!r} is not a linear model.")
    model_row = registry.fetch_valid_model(
        models,
        name,
        (shape.seq_len + 1) * shape.pred_len * (1 + is_decomposed),
        version,
    )
    if model_row is None:
        return None
    if is_decomposed:
        kernel = _get_model_settings(model_row).get(
            "kernel", linear.DecomposedLinearModel.kernel
        )
        return linear.DecomposedLinearModel(model_row.weights, shape.seq_len, kernel)
    return _build_unscaled_model(model_row, shape)


def _get_model_settings(model_row: Row) -> dict:
    """Parse a model's ``settings`` JSON, defaulting to an empty dict because external registries lack that column."""
    return json.loads(model_row.asDict().get("settings") or "{}")


def _build_unscaled_model(model_row: Row, shape: WindowShape) -> LinearModel:
    """Build a plain linear model in the target's original units, using the scaler stored with models fitted here."""
    model = LinearModel(
        model_row.weights, shape.seq_len, CENTRED_BY_MODEL[model_row.model_name]
    )
    scaler = _get_model_settings(model_row).get("scaler")
    return (
        model.unscaled(scaler["means"][-1], scaler["deviations"][-1])
        if scaler
        else model
    )


def promote_linear_models(
    readings: DataFrame,
    models: DataFrame,
    output: str,
    shape: WindowShape = DEFAULT_SHAPE,
    loss: str = "blended",
) -> DataFrame:
    """Validate every version of the plain linear models in one pass, and promote the best version per model name.

    Stages are persisted in the registry under ``output``, and any new versions from ``models`` are merged into it.
    """
    spark = readings.sparkSession
    registry_table = registry.registry_table(spark, output)
    versions_df = registry.merge_registry_versions(registry_table, models, "model_name")
    is_plain_linear = col("model_name").isin(*CENTRED_BY_MODEL)
    has_valid_weights = is_finite_array("weights", (shape.seq_len + 1) * shape.pred_len)
    candidates = versions_df.filter(is_plain_linear & has_valid_weights).collect()

    windows = build_node_windows(
        readings, TARGET_COLUMN, shape.seq_len, shape.pred_len, shape.split
    )
    forecasters = [_build_unscaled_model(row, shape) for row in candidates]
    losses = linear.compute_mean_losses(
        windows.filter(col("split_name") == "val"), forecasters, loss_named(loss)
    )
    scores_df = create_local_df(
        spark,
        zip([row.model_id for row in candidates], losses),
        "model_id bigint, loss double",
    )

    staged_df = materialize(
        registry.promote_best(versions_df.join(scores_df, "model_id", "left"))
    )
    registry_table.replace(
        staged_df.withColumn("stage", col("new_stage")).drop("loss", "new_stage")
    )
    return staged_df.filter(is_plain_linear).select(
        "model_name", "version_no", "loss", "new_stage"
    )


def publish_node_forecasts(
    readings: DataFrame,
    models: DataFrame,
    output: str,
    run_id: str,
    model_name: str = "linear",
    version: int | None = None,
    shape: WindowShape = DEFAULT_SHAPE,
    every_seconds: int = 60,
) -> DataFrame:
    """Forecast from each node's latest readings with a linear model, and publish the results as ``run_id`` metrics."""
    model = load_linear_model(models, model_name, version, shape) or no_forecast
    valid_df = filter_valid_readings(readings, [TARGET_COLUMN])
    windows = get_latest_window(
        valid_df,
        ["node"],
        READING_ORDER,
        col(TARGET_COLUMN),
        shape.seq_len,
        newest=["ts"],
    )
    return publish_predictions(
        model(windows, shape.pred_len), output, run_id, every_seconds
    )

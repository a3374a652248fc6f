"""Model selection: train deployable latency forecasters on latency, load and cluster features, and register the best."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_prepend,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    element_at,
    explode,
    lit,
    rint,
    struct,
    transform,
    unix_micros,
    when,
)

from siteseer.functions.clock import seconds_between
from siteseer.functions.numbers import clip_outliers, finite
from siteseer.jobs.latency_models import LATENCY_SHAPE
from siteseer.models.horizon import DEFAULT_FOREST, HorizonModel, RegressorSettings
from siteseer.models.smoothing import ALPHAS, Smoothing
from siteseer.operators.cleaning import is_stream_row, union_frames
from siteseer.operators.evaluation import forecast_errors
from siteseer.operators.forecasts import explode_forecast, no_forecast
from siteseer.operators.preparation import DEFAULT_QUALITY_THRESHOLDS, QualityThresholds
from siteseer.operators.sampling import build_sliding_windows, get_latest_window
from siteseer.operators.scaling import StandardScaler
from siteseer.operators.series import SeriesSpec
from siteseer.operators.timeline import merge_timeline
from siteseer.operators.training_data import WindowShape
from siteseer.schema import AVG_FPS, EXPORT_KEY, LATENCY, USAGE
from siteseer.session import materialize_columns
from siteseer.sources.registry import ModelStore
from siteseer.sources.store import read_stored, overwrite_and_read

MODEL_KINDS = ("forest", "regression", "smoothing")
STREAM_COUNT_COL = "number_pipelines"
FEATURES = (AVG_FPS, STREAM_COUNT_COL, *USAGE)

# Target encoding prior: shrinks each category's encoding towards 0 as if it had this many extra windows at the mean.
_PRIOR_WINDOWS = 20
_MAX_DEVIATIONS = 5.0

# Round centred values to this resolution so that summation-order noise around 0 does not vary between runs.
_RESOLUTION = 2.0**-24


def _aggregate_latency_features(
    df: DataFrame,
    series: SeriesSpec,
    features: Sequence[str],
    categories: Sequence[str],
) -> DataFrame:
    """Aggregate mean latency and nullable ``features`` per series, cluster and timestamp that has a finite latency."""
    group_cols = [*series.keys, "cluster_id", "ts"]
    aggregated_df = (
        series.colocate(df.filter(col("cluster_id").isNotNull()))
        .groupBy(*group_cols)
        .agg(
            avg(when(is_stream_row(), finite(LATENCY))).alias("latency"),
            *(
                (
                    count_distinct("pipeline_id")
                    if f == STREAM_COUNT_COL
                    else avg(finite(f))
                ).alias(f)
                for f in features
            ),
            *(F.max(name).alias(name) for name in categories if name not in group_cols),
        )
    )
    return aggregated_df.filter(col("latency").isNotNull())


def build_inference_windows(
    telemetry: DataFrame,
    features: Sequence[str],
    categories: Sequence[str],
    seq_len: int,
    thresholds: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS,
) -> DataFrame:
    """Build the latest window per export from clusters with enough history, using the same features as in training.

    Feature values may be null; latencies are never null.
    """
    export_series = SeriesSpec.of(telemetry, EXPORT_KEY, ["ts"])
    cluster_aggs = {"_times": count("*"), "_first": F.min("ts"), "_last": F.max("ts")}
    stats_df = export_series.with_totals(
        _aggregate_latency_features(telemetry, export_series, features, categories),
        cluster_aggs,
        ["cluster_id"],
    )
    valid_df = stats_df.filter(
        thresholds.reason(
            lit(False), col("_times"), seconds_between("_first", "_last")
        ).isNull()
    )
    timeline_df = merge_timeline(valid_df.drop(*cluster_aggs), EXPORT_KEY)
    latest_cols = {"ts", "cluster_id", *categories} - set(EXPORT_KEY)
    windows = get_latest_window(
        timeline_df,
        EXPORT_KEY,
        ["ts"],
        struct("latency", *features),
        seq_len,
        newest=sorted(latest_cols),
    )
    return windows.withColumns(
        {"inputs": col("history"), "history": col("history.latency")}
    )


def build_feature_windows(
    telemetry: DataFrame,
    features: Sequence[str],
    categories: Sequence[str],
    shape: WindowShape,
) -> DataFrame:
    """Build sliding windows over each application's latency timeline, with nullable ``features`` per input step."""
    app_series = SeriesSpec.of(telemetry, ["app"], ["ts"])
    timeline_df = merge_timeline(
        _aggregate_latency_features(telemetry, app_series, features, categories),
        ["app"],
    )
    windows = build_sliding_windows(
        timeline_df,
        app_series,
        struct("ts", "latency", *features),
        shape.seq_len,
        shape.pred_len,
    )
    return windows.withColumns(
        {
            "split_name": shape.split.of_window(shape.pred_len),
            "inputs": col("history"),
            "history": col("history.latency"),
            "future": col("future.latency"),
            "end_ts": element_at("future.ts", -1),
        }
    )


def _quantize(value: Column) -> Column:
    return rint(value / _RESOLUTION) * _RESOLUTION + 0.0


@dataclass(frozen=True)
class InputEncoding:
    """Encodes a window as a fixed-width vector of standardised features, target-encoded categories and latencies.

    Missing features are imputed with the training mean. A category, such as a cluster, is encoded as the smoothed
    deviation of its training targets from the global mean, so each categorical column takes one slot regardless of
    cardinality. Unseen categories are encoded as 0.
    """

    scaler: StandardScaler
    codes: dict[str, DataFrame]

    @classmethod
    def fit(
        cls,
        train_df: DataFrame,
        features: Sequence[str],
        categories: Sequence[str],
        folder: str,
    ) -> InputEncoding:
        target = col("future")[0]
        centred_df = train_df.withColumn(
            "_excess", target - train_df.agg(avg(target)).first()[0]
        )
        target_encoding = _quantize(
            F.sum("_excess") / (count("*") + _PRIOR_WINDOWS)
        ).alias("code")
        codes = {
            name: overwrite_and_read(
                centred_df.groupBy(name).agg(target_encoding), f"{folder}/codes/{name}"
            )
            for name in categories
        }
        return cls(StandardScaler.fit(train_df, features), codes)

    def width(self, seq_len: int) -> int:
        return seq_len * (len(self.scaler.columns) + 1) + len(self.codes)

    def __call__(self, windows: DataFrame) -> DataFrame:
        def standardise(name: str, mean: float, stddev: float) -> Column:
            scaled = transform(
                col("inputs")[name], lambda x: coalesce((x - mean) / stddev, lit(0.0))
            )
            return transform(
                scaled,
                lambda x: _quantize(
                    clip_outliers(x, -_MAX_DEVIATIONS, _MAX_DEVIATIONS)
                ),
            )

        scaled_features = list(
            map(
                standardise,
                self.scaler.columns,
                self.scaler.means,
                self.scaler.deviations,
            )
        )
        for name, codes_df in self.codes.items():
            encoded_history = array_prepend("history", coalesce("code", lit(0.0)))
            windows = (
                windows.join(codes_df, name, "left")
                .withColumn("history", encoded_history)
                .drop("code")
            )
        return windows.withColumn("history", concat(*scaled_features, "history"))


@dataclass(frozen=True)
class FeatureForecaster:
    """Forecaster for windows from :func:`build_feature_windows`. Exponential smoothing uses only the latencies."""

    name: str
    encoding: InputEncoding
    model: HorizonModel | Smoothing
    shape: WindowShape
    version: int | None = None

    def export_inputs(
        self,
        telemetry: DataFrame,
        thresholds: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS,
    ) -> DataFrame:
        """Build the latest window of every export, with the features and categories this model was trained on."""
        features = self.encoding.scaler.columns
        categories = list(self.encoding.codes)
        return build_inference_windows(
            telemetry, features, categories, self.shape.seq_len, thresholds
        )

    def __call__(self, windows: DataFrame, pred_len: int) -> DataFrame:
        return self.model(
            windows if isinstance(self.model, Smoothing) else self.encoding(windows),
            pred_len,
        )


def _fit_smoothing(train_df: DataFrame, pred_len: int) -> Smoothing:
    """Grid-search the smoothing factor in a single pass, minimising MSE and breaking ties by the smallest alpha."""
    trials_df = train_df
    level_cols = {alpha: f"_level_{index}" for index, alpha in enumerate(ALPHAS)}
    for alpha, name in level_cols.items():
        # Without a trend the forecast is constant over the horizon, so only the first step is needed.
        trials_df = Smoothing(alpha)(trials_df, 1).withColumn(name, col("forecast")[0])
    predictions_df = trials_df.select(
        *level_cols.values(), explode(F.slice("future", 1, pred_len)).alias("actual")
    )
    errors = {alpha: col(name) - col("actual") for alpha, name in level_cols.items()}
    scores = [
        struct(avg(error * error).alias("mse"), lit(alpha).alias("alpha"))
        for alpha, error in errors.items()
    ]
    return Smoothing(predictions_df.agg(array_min(array(*scores))["alpha"]).first()[0])


def select_latency_model(
    telemetry: DataFrame,
    output: str,
    kinds: Sequence[str] = MODEL_KINDS,
    features: Sequence[str] = FEATURES,
    categories: Sequence[str] = ("cluster_id",),
    shape: WindowShape = LATENCY_SHAPE,
    seed: int = 42,
) -> DataFrame:
    """Train each kind of forecaster, write their ``metrics``, and save the one with the lowest validation MSE.

    The best model is saved as the next version under ``selected_model``, with its encoding and training cutoff. Returns
    all validation and test forecasts. Without training windows, no forecasts are produced and nothing is saved.
    """
    if not kinds or not set(kinds) <= set(MODEL_KINDS):
        raise ValueError(f"Choose model kinds out of {', '.join(MODEL_KINDS)}.")
    windows = materialize_columns(
        build_feature_windows(telemetry, features, categories, shape)
    )
    train_df, holdout_df = (
        windows.filter(col("split_name").isin(*splits))
        for splits in (["train"], ["val", "test"])
    )

    def label_forecasts(forecasts_df: DataFrame, kind: str) -> DataFrame:
        id_cols = (
            lit(kind).alias("model_kind"),
            "app",
            col("ts").alias("origin_ts"),
            "cluster_id",
            "split_name",
        )
        return forecasts_df.select(*id_cols, "future", "forecast")

    def format_result(forecasts_df: DataFrame, best_kind: str) -> DataFrame:
        renamed_df = forecasts_df.withColumnsRenamed(
            {"future": "actual", "forecast": "prediction"}
        )
        return renamed_df.withColumn("chosen", col("model_kind") == best_kind)

    cutoff = train_df.agg(unix_micros(F.max("end_ts"))).first()[0]
    if cutoff is None:
        return format_result(
            label_forecasts(no_forecast(holdout_df, shape.pred_len), kinds[0]), kinds[0]
        )
    model_store = ModelStore(telemetry.sparkSession, f"{output}/selected_model")
    folder = model_store.next_folder()
    encoding = InputEncoding.fit(train_df, features, categories, folder)
    encoded_df = materialize_columns(encoding(train_df).select("history", "future"))

    def fit_model(kind: str) -> HorizonModel | Smoothing:
        if kind == "smoothing":
            return _fit_smoothing(train_df, shape.pred_len)
        settings = (
            replace(DEFAULT_FOREST, seed=seed)
            if kind == "forest"
            else RegressorSettings("linear_regression")
        )
        return HorizonModel.fit(
            encoded_df, encoding.width(shape.seq_len), shape.pred_len, settings
        )

    models = {
        kind: FeatureForecaster(kind, encoding, fit_model(kind), shape)
        for kind in kinds
    }
    forecasts_df = materialize_columns(
        union_frames(
            label_forecasts(m(holdout_df, shape.pred_len), m.name)
            for m in models.values()
        )
    )
    metrics_df = overwrite_and_read(
        forecast_errors(explode_forecast(forecasts_df), ["model_kind", "split_name"]),
        f"{output}/metrics",
    )
    best_row = (
        metrics_df.filter(col("split_name") == "val")
        .orderBy("mse", "model_kind")
        .first()
    )
    best_forecaster = models[min(kinds) if best_row is None else best_row.model_kind]
    smoothing_params = (
        asdict(best_forecaster.model)
        if isinstance(best_forecaster.model, Smoothing)
        else None
    )
    if smoothing_params is None:
        best_forecaster.model.save(telemetry.sparkSession, folder)
    metadata = {
        "kind": best_forecaster.name,
        "scaler": asdict(encoding.scaler),
        "categories": list(categories),
    }
    model_store.complete(
        folder,
        cutoff,
        **metadata,
        smoothing=smoothing_params,
        sizes=[shape.seq_len, shape.pred_len],
    )
    return format_result(forecasts_df, best_forecaster.name)


def load_selected_model(
    spark: SparkSession, output: str, version: int | None = None
) -> FeatureForecaster | None:
    """Load a ``version`` (default: latest) saved by :func:`select_latency_model`, or return None if not found."""
    model_store = ModelStore(spark, f"{output}/selected_model")
    versions = [v for v in model_store.versions() if version in (None, v.number)]
    if not versions:
        return None
    version_number, folder, _, metadata = versions[-1]
    codes = {
        name: read_stored(spark, f"{folder}/codes/{name}")
        for name in metadata["categories"]
    }
    model = (
        Smoothing(**metadata["smoothing"])
        if metadata["smoothing"]
        else HorizonModel.load(spark, folder)
    )
    encoding = InputEncoding(StandardScaler(**metadata["scaler"]), codes)
    return FeatureForecaster(
        metadata["kind"],
        encoding,
        model,
        WindowShape(*metadata["sizes"]),
        version_number,
    )

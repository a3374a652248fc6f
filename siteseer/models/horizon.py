"""Direct multi-step regressors, such as the random forest that forecasts latency.

An MLlib forest has a single output, so each window is exploded into one example per step, with the step as a
categorical feature. This pools training data across steps on small datasets but is too slow for large ones, which use
a :class:`HistogramForest` with the same settings. The linear regression has separate weights for each step, all
solved in a single pass over the windows.

MLlib samples each tree's examples by partition and row position. Windows are therefore partitioned and sorted based
only on their content and count, so that the same windows and seed produce the same forest on any cluster.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, fields
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    array_prepend,
    array_repeat,
    arrow_udf,
    col,
    concat,
    count,
    count_if,
    element_at,
    explode,
    lit,
    posexplode,
    transform,
    when,
    xxhash64,
)

from siteseer.functions.numbers import clip_outliers
from siteseer.models.forest import MAX_DEPTH, ForestGrower, HistogramForest
from siteseer.models.linear import gram, solve_normal_equations
from siteseer.operators.series import ROW_NO, SeriesSpec
from siteseer.operators.tensors import tensor_to_arrow, sum_batches, to_tensor
from siteseer.session import materialize
from siteseer.sources import files

REGRESSOR_KINDS = ("random_forest", "linear_regression")

# Above this many windows, use a multi-output forest that predicts all steps in each leaf.
_SMALL_DATASET_WINDOWS = 10_000

# Per-task memory budget for the split statistics of tree nodes.
_STATISTICS_MB = 32

# Ridge penalty that stops a feature from getting a weight when its training values are only rounding noise.
_RIDGE = 1e-9

# Partition count for forest training, adjusted as needed to keep the windows per partition within this range.
_DEFAULT_PARTITIONS = 8
_WINDOWS_PER_PARTITION_RANGE = (500, 20_000)

_SINGLE_PRECISION_LIMIT = 1e38


@dataclass(frozen=True)
class RegressorSettings:
    """Regressor type and hyperparameters.

    With ``from_last``, the model learns deltas from the last input value, so it generalises to any series level. The
    remaining settings apply to the forest, where each tree samples ``bag_share`` of the examples with replacement.
    """

    kind: Literal["random_forest", "linear_regression"] = "random_forest"
    trees: int = 100
    depth: int = 10
    min_leaf_rows: int = 20
    bag_share: float = 1.0
    features_per_split: int = 12
    seed: int = 42
    from_last: bool = False

    def __post_init__(self) -> None:
        if self.kind not in REGRESSOR_KINDS:
            raise ValueError(
                f"Unknown model kind {self.kind!r}; the kinds are {', '.join(REGRESSOR_KINDS)}."
            )


DEFAULT_FOREST = RegressorSettings()


def _build_step_features(inputs: Column, step: Column | int) -> Column:
    return array_to_vector(array_prepend(inputs, lit(step).cast("double")))


def _round_to_float32(values: Column) -> Column:
    """Round values to single precision, dropping the low-order bits in which a mean depends on summation order."""
    limit = _SINGLE_PRECISION_LIMIT
    # Spark interprets lambdas element by element, so only transform the arrays that need clipping.
    in_range = (array_min(values) >= -limit) & (array_max(values) <= limit)
    clipped = when(in_range, values).otherwise(
        transform(values, lambda x: clip_outliers(x, -limit, limit))
    )
    return clipped.cast("array<float>").cast("array<double>")


def _deltas_from_last(values_col: str, inputs_col: str) -> Column:
    return transform(values_col, lambda value: value - element_at(inputs_col, -1))


def _deltas_and_level(inputs_col: str, seq_len: int) -> Column:
    return concat(
        F.slice(_deltas_from_last(inputs_col, inputs_col), 1, seq_len - 1),
        F.slice(inputs_col, -1, 1),
    )


def _repartition_deterministically(windows: DataFrame, n_windows: int) -> DataFrame:
    """Assign windows to partitions round-robin, ordered by last input value and content hash.

    Duplicate windows are also spread across partitions, in arbitrary relative order. Adjacent rows in this ordering
    take similar paths through the trees, which improves CPU cache locality.
    """
    max_partitions, min_partitions = (
        math.ceil(n_windows / size) for size in _WINDOWS_PER_PARTITION_RANGE
    )
    n_partitions = max(min_partitions, min(max_partitions, _DEFAULT_PARTITIONS))
    keyed_df = windows.withColumns(
        {"_last": element_at("history", -1), "_draw": xxhash64("history", "future")}
    )
    numbered_df = SeriesSpec.of(keyed_df, [], ["_last", "_draw"]).number(keyed_df)
    partitioned_df = numbered_df.repartitionById(
        n_partitions, (col(ROW_NO) % n_partitions).cast("int")
    )
    return materialize(
        partitioned_df.sortWithinPartitions(ROW_NO).select("history", "future")
    )


def _fit_forest(
    windows: DataFrame, seq_len: int, pred_len: int, settings: RegressorSettings
) -> RandomForestRegressionModel:
    feature_metadata = {
        "ml_attr": {
            "attrs": {"nominal": [{"idx": 0, "num_vals": pred_len}]},
            "num_attrs": seq_len + 1,
        }
    }
    train_df = windows.select(
        "history", posexplode("future").alias("step", "label")
    ).select(
        _build_step_features(col("history"), col("step")).alias(
            "_features", metadata=feature_metadata
        ),
        "label",
    )
    return RandomForestRegressor(
        featuresCol="_features",
        predictionCol="_prediction",
        numTrees=settings.trees,
        maxDepth=settings.depth,
        maxBins=max(32, pred_len),
        minInstancesPerNode=settings.min_leaf_rows,
        subsamplingRate=settings.bag_share,
        featureSubsetStrategy=str(settings.features_per_split),
        maxMemoryInMB=_STATISTICS_MB,
        seed=settings.seed,
    ).fit(train_df)


@dataclass(frozen=True)
class HorizonModel:
    """A fitted forecaster. Predictions are clipped to ``target_range``, the range of the training targets or deltas."""

    name: str
    seq_len: int
    pred_len: int
    target_range: Sequence[float]
    weights: Sequence[Sequence[float]] | None = None
    forest: RandomForestRegressionModel | HistogramForest | None = None
    from_last: bool = False

    @classmethod
    def fit(
        cls,
        windows: DataFrame,
        seq_len: int,
        pred_len: int,
        settings: RegressorSettings = DEFAULT_FOREST,
    ) -> HorizonModel | None:
        """Train a model to predict ``future`` from ``history``, or return None if ``windows`` is empty.

        ``windows`` is scanned more than once, so it should be materialized.
        """
        is_forest, windows = settings.kind == "random_forest", windows.select(
            "history", "future"
        )
        if is_forest:
            windows = windows.select(
                *(_round_to_float32(col(name)).alias(name) for name in windows.columns)
            )
        if settings.from_last:
            delta_cols = {
                "history": _deltas_and_level("history", seq_len),
                "future": _deltas_from_last("future", "history"),
            }
            windows = windows.withColumns(delta_cols)
        n_windows, *target_range = windows.agg(
            count("*"), F.min(array_min("future")), F.max(array_max("future"))
        ).first()
        if not n_windows:
            return None
        build_model = partial(
            cls,
            settings.kind,
            seq_len,
            pred_len,
            target_range,
            from_last=settings.from_last,
        )
        if (
            is_forest
            and n_windows > _SMALL_DATASET_WINDOWS
            and settings.depth <= MAX_DEPTH
        ):
            trainer = ForestGrower(
                *(getattr(settings, field.name) for field in fields(ForestGrower))
            )
            return build_model(forest=trainer.fit(windows, n_windows, pred_len))
        if is_forest:
            return build_model(
                forest=_fit_forest(
                    _repartition_deterministically(windows, n_windows),
                    seq_len,
                    pred_len,
                    settings,
                )
            )
        gram_size = seq_len + 1 + pred_len
        gram_matrix = sum_batches(windows, gram, (gram_size, gram_size))
        gram_matrix[range(seq_len), range(seq_len)] += (
            _RIDGE * gram_matrix[seq_len, seq_len]
        )
        return build_model(
            weights=solve_normal_equations(gram_matrix, seq_len).tolist()
        )

    def __call__(self, windows: DataFrame, pred_len: int) -> DataFrame:
        if pred_len > self.pred_len:
            raise ValueError(
                f"The model forecasts {self.pred_len} steps, not {pred_len}."
            )
        inputs = F.slice("history", -self.seq_len, self.seq_len)
        inputs_df = windows.withColumn(
            "_inputs", inputs if self.forest is None else _round_to_float32(inputs)
        )
        if self.from_last:
            inputs_df = inputs_df.withColumn(
                "_inputs", _deltas_and_level("_inputs", self.seq_len)
            )
        scored_df = (
            self._apply_weights(inputs_df, pred_len)
            if self.forest is None
            else self._walk_trees(inputs_df, pred_len)
        )
        baseline = element_at("history", -1) if self.from_last else lit(0.0)
        forecast = transform(
            "forecast",
            lambda value: baseline + clip_outliers(value, *self.target_range),
        )
        return scored_df.withColumn("forecast", forecast)

    def _apply_weights(self, windows: DataFrame, pred_len: int) -> DataFrame:
        """Score windows in batches with the linear model. A window with a missing input gets null at every step."""
        *weights, bias = np.transpose(self.weights[:pred_len])[..., None]

        @arrow_udf("array<double>")
        def estimate(batch: pa.Array) -> pa.Array:
            # Unlike a matrix product, this loop has a fixed summation order, regardless of the batch or CPU.
            total = np.zeros((pred_len, len(batch)))
            for values, weight in zip(to_tensor(batch).T.copy(), weights, strict=True):
                total += values * weight
            return tensor_to_arrow((total + bias).T)

        is_complete = F.size(array_compact("_inputs")) == self.seq_len
        estimates = estimate(
            when(is_complete, col("_inputs")).otherwise(
                array_repeat(lit(0.0), self.seq_len)
            )
        )
        forecast = when(is_complete, estimates).otherwise(
            array_repeat(lit(None).cast("double"), pred_len)
        )
        # The explode stops Spark from inlining the forecast into downstream filters and recomputing it for each one.
        return windows.withColumn("forecast", explode(array(forecast))).drop("_inputs")

    def _walk_trees(self, windows: DataFrame, pred_len: int) -> DataFrame:
        """Score all steps in one pass, so the forest is sent to the executors only once.

        Partial aggregation recombines the steps of each window before the shuffle.
        """
        if isinstance(self.forest, HistogramForest):
            forecast = F.slice(self.forest.forecast("_inputs"), 1, pred_len)
            return windows.withColumn("forecast", explode(array(forecast))).drop(
                "_inputs"
            )
        steps_df = windows.withColumn("_step", explode(lit(list(range(pred_len)))))
        scored_df = self.forest.transform(
            steps_df.withColumn(
                "_features", _build_step_features(col("_inputs"), col("_step"))
            )
        )
        forecast = array(
            *(
                F.max(when(col("_step") == step, col("_prediction")))
                for step in range(pred_len)
            )
        )
        forecast_per_duplicate = array_repeat(
            forecast, count_if(col("_step") == 0).cast("int")
        ).alias("forecast")
        grouped_df = scored_df.groupBy(
            *windows.drop("_inputs", "forecast").columns
        ).agg(forecast_per_duplicate)
        return grouped_df.withColumn("forecast", explode("forecast"))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to a new folder. The metadata file is written last and marks the model as complete."""
        if isinstance(self.forest, HistogramForest):
            self.forest.save(spark, f"{folder}/trees")
        elif self.forest is not None:
            self.forest.save(f"{folder}/forest")
        files.write_text(
            spark, f"{folder}/model.json", json.dumps(vars(self) | {"forest": None})
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> HorizonModel:
        metadata = json.loads(files.read_text(spark, f"{folder}/model.json"))
        if files.exists(spark, f"{folder}/trees"):
            metadata["forest"] = HistogramForest.load(spark, f"{folder}/trees")
        elif metadata["weights"] is None:
            metadata["forest"] = RandomForestRegressionModel.load(f"{folder}/forest")
        return cls(**metadata)

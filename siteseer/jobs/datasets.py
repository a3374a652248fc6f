"""Jobs that build training and inference datasets for forecasters and persist the fitted transforms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from siteseer.functions.numbers import all_finite, share
from siteseer.operators import sampling, scaling
from siteseer.operators.history import resampled_history
from siteseer.operators.preparation import (
    DEFAULT_QUALITY_THRESHOLDS,
    EXPORT_CLUSTER_KEYS,
    QualityThresholds,
    prepare_inference_table,
)
from siteseer.operators.sampling import DEFAULT_SPLIT, READING_ORDER, Split
from siteseer.operators.scaling import FeatureMode, StandardScaler
from siteseer.operators.series import ROW_NO, SERIES_ROWS, SeriesSpec
from siteseer.schema import (
    CHANNELS,
    DEFAULT_SPEC,
    QOS,
    QOS_INPUTS,
    TARGET_COLUMN,
    TelemetrySpec,
)
from siteseer.session import materialize, materialize_columns
from siteseer.sources.store import overwrite_and_read, write_per_key


def build_inference_table(
    telemetry: DataFrame,
    output: str,
    spec: TelemetrySpec = DEFAULT_SPEC,
    gates: QualityThresholds = DEFAULT_QUALITY_THRESHOLDS,
) -> DataFrame:
    """Clean every export and overwrite ``clusters`` with one CSV folder per cluster.

    Clusters that fail a data quality check are listed in ``excluded``.
    """
    checked_df = materialize(prepare_inference_table(telemetry, spec, gates))
    overwrite_and_read(
        checked_df.filter(col("reason").isNotNull())
        .select(*EXPORT_CLUSTER_KEYS, "reason")
        .distinct(),
        f"{output}/excluded",
    )
    valid_df = checked_df.filter(col("reason").isNull()).drop("reason")
    write_per_key(valid_df, f"{output}/clusters", "cluster_id")
    return valid_df


def build_global_dataset(
    readings: DataFrame,
    output: str,
    channels: Sequence[str] = CHANNELS,
    target: str = TARGET_COLUMN,
    mode: FeatureMode = "all_to_all",
    seq_len: int = 10,
    split: Split = DEFAULT_SPLIT,
) -> DataFrame:
    """Split each node's series with lookback, standardise it and index the nodes, fitting on training rows only.

    Writes ``scaler``, which also lists the mode's ``outputs``, and ``vocabulary`` for use at inference time.
    """
    input_cols, output_cols = scaling.select_features(channels, target, mode)
    series_df, series_spec = sampling.node_series(readings, input_cols)
    split_df = sampling.split_with_lookback(
        materialize(series_spec.number(series_df)), seq_len, split
    )
    train_df = split_df.filter(col("split_name") == "train")

    scaler = StandardScaler.fit(train_df, input_cols)
    overwrite_and_read(
        scaler.to_frame(readings.sparkSession).withColumn("outputs", lit(output_cols)),
        f"{output}/scaler",
    )
    vocabulary_df = overwrite_and_read(
        scaling.fit_vocabulary(train_df, "node"), f"{output}/vocabulary"
    )
    encoded_df = series_spec.join(
        scaler.transform(split_df), vocabulary_df.withColumnRenamed("slot", "node_slot")
    )
    return encoded_df.select(
        "reading_id", "split_name", "node", "node_slot", ROW_NO, "ts", *input_cols
    )


def scale_per_key(
    readings: DataFrame,
    output: str,
    keys: Sequence[str] = ("node",),
    columns: Sequence[str] = CHANNELS,
    order: Sequence[str] = READING_ORDER,
    train: float = 0.7,
) -> DataFrame:
    """Standardise each series using its own training rows, and write ``statistics`` with one row per key.

    The first ``train`` fraction of each series is flagged ``is_training``. Rows with a null key or a non-finite value
    are dropped, as are series too short to have a training row.
    """
    valid_df = (
        readings.select(*keys, *order, *columns)
        .dropna(subset=list(keys))
        .filter(all_finite(columns))
    )
    series_spec = SeriesSpec.of(readings, keys, order)
    flagged_df = series_spec.number(valid_df).withColumn(
        "is_training", col(ROW_NO) < share(SERIES_ROWS, train)
    )
    flagged_df = materialize_columns(flagged_df.drop(ROW_NO, SERIES_ROWS))
    stats_df = overwrite_and_read(
        scaling.fit_standard(flagged_df.filter("is_training"), keys, columns),
        f"{output}/statistics",
    )
    return scaling.standard_scale(flagged_df, series_spec, columns, stats_df)


def encode_nodes(readings: DataFrame, output: str, train: float = 0.7) -> DataFrame:
    """One-hot encode each reading's node, and write the ``vocabulary`` fitted on the earliest readings."""
    flagged_df = readings.withColumn(
        "is_training", scaling.is_among_earliest(readings, READING_ORDER, train)
    )
    vocabulary_df = overwrite_and_read(
        scaling.fit_vocabulary(flagged_df.filter("is_training"), "node"),
        f"{output}/vocabulary",
    )
    return scaling.one_hot(flagged_df, "node", vocabulary_df, READING_ORDER)


def build_next_step_samples(
    history: DataFrame,
    output: str,
    features: Sequence[str] = QOS_INPUTS,
    target: str = QOS,
    seq_len: int = 10,
    train: float = 0.8,
) -> DataFrame:
    """Build each cluster's next-step samples, min-max scaled to 0..1 over its full history, and write ``bounds``."""
    measure_cols = [*features, target]
    resampled_df, series_spec = resampled_history(history, measure_cols)
    resampled_df = materialize(resampled_df)
    bounds_df = overwrite_and_read(
        scaling.fit_minmax(resampled_df, series_spec.keys, measure_cols),
        f"{output}/bounds",
    )
    scaled_df = scaling.minmax_scale(resampled_df, series_spec, measure_cols, bounds_df)
    return sampling.next_step_samples(
        scaled_df, series_spec, features, target, seq_len, train
    ).drop("samples")

"""Queries that build forecasting features from node readings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from siteseer.functions import calendar, windows
from siteseer.functions.numbers import finite
from siteseer.jobs import datasets
from siteseer.operators import decomposition, sampling, scaling
from siteseer.operators.gaps import fill_gaps
from siteseer.operators.series import SeriesSpec
from siteseer.schema import CHANNELS, TARGET_COLUMN
from siteseer.session import new_scratch_path
from siteseer.sources.tables import read_table

SHORT_WINDOW = 10
LONG_WINDOW = 96


def _load_readings(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "node_series")


def series_gap_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Impute missing channel values in each node's readings and count the imputed values per row."""
    readings = _load_readings(spark, folder).filter(col("node").isNotNull())
    null_count = sum(col(name).isNull().cast("int") for name in CHANNELS)
    cleaned = readings.withColumns(
        {name: finite(name) for name in CHANNELS}
    ).withColumn("_gaps", null_count)
    filled = fill_gaps(
        cleaned, SeriesSpec.of(readings, ["node"], sampling.READING_ORDER), CHANNELS
    )
    return filled.select(
        "reading_id",
        "node",
        "ts",
        *CHANNELS,
        (col("_gaps") - null_count).alias("filled_cells"),
    )


def calendar_marks(spark: SparkSession, folder: str) -> DataFrame:
    """Compute integer and scaled calendar features for each reading."""
    feature_cols = calendar.calendar_features("ts") | calendar.time_features("ts")
    return (
        _load_readings(spark, folder)
        .withColumns(feature_cols)
        .select("reading_id", *feature_cols)
    )


def node_one_hot(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot encode each reading's node, fitting the encoder on the earliest 70 percent of all readings."""
    encoded = datasets.encode_nodes(
        _load_readings(spark, folder), new_scratch_path(spark, "encoding")
    )
    return encoded.select(
        "reading_id", "is_training", "width", "hot_slot", "hot_column"
    )


def global_dataset_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the shared forecaster's dataset: split with lookback, standardise on training rows and index the nodes."""
    return datasets.build_global_dataset(
        _load_readings(spark, folder), new_scratch_path(spark, "dataset")
    )


def node_standard_scale(spark: SparkSession, folder: str) -> DataFrame:
    """Standardise readings with per-node training statistics and add the inverse-transformed target."""
    scaled = datasets.scale_per_key(
        _load_readings(spark, folder), new_scratch_path(spark, "scalers")
    )
    stat_cols = [
        col(f"{TARGET_COLUMN}_{stat}").alias(f"target_{stat}")
        for stat in ("centre", "spread")
    ]
    restored_target = scaling.standard_restored(TARGET_COLUMN).alias("restored_target")
    return scaled.select(
        "reading_id", "node", "is_training", *CHANNELS, *stat_cols, restored_target
    )


def seq2seq_windows(spark: SparkSession, folder: str) -> DataFrame:
    """Build encoder and decoder windows with calendar features: ten input, six label and three forecast steps."""
    samples = sampling.seq2seq_windows(
        *sampling.node_series(_load_readings(spark, folder), CHANNELS), CHANNELS
    )
    return samples.select(
        col("reading_id").alias("origin_id"),
        "node",
        "window_no",
        "x",
        "y",
        "x_marks",
        "y_marks",
    )


def decoder_inputs(spark: SparkSession, folder: str) -> DataFrame:
    """Build decoder inputs for each window: six known values padded with three zeros, ones or window means."""
    fill_values = {
        "with_zeros": 0.0,
        "with_ones": 1.0,
        "with_mean": windows.window_mean("history", SHORT_WINDOW),
    }
    decoder_cols = [
        windows.decoder_input("history", 6, 3, fill_value).alias(name)
        for name, fill_value in fill_values.items()
    ]
    return sampling.build_node_windows(
        _load_readings(spark, folder), TARGET_COLUMN, SHORT_WINDOW
    ).select("origin_id", "node", *decoder_cols)


def window_instance_norm(spark: SparkSession, folder: str) -> DataFrame:
    """Apply instance normalisation per window and channel, keeping the statistics to denormalise forecasts."""
    samples = sampling.build_node_windows(
        _load_readings(spark, folder), CHANNELS, SHORT_WINDOW, pack=struct
    )
    normalised = scaling.instance_norm(
        sampling.explode_channels(samples, CHANNELS), SHORT_WINDOW
    )
    return normalised.select(
        "origin_id", "channel", "node", "centre", "spread", "normalised"
    )


def window_patches(spark: SparkSession, folder: str) -> DataFrame:
    """Split each 96-row window into twelve overlapping patches of 16 values."""
    samples = sampling.build_node_windows(
        _load_readings(spark, folder), TARGET_COLUMN, LONG_WINDOW
    )
    return samples.select(
        "origin_id",
        "node",
        windows.make_patches("history", LONG_WINDOW).alias("patches"),
    )


def trend_decompose(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each node's target into a trend (25-row moving average) and a seasonal remainder."""
    decomposed = decomposition.decompose_series(
        *sampling.node_series(_load_readings(spark, folder), [TARGET_COLUMN]),
        [TARGET_COLUMN],
    )
    component_cols = [
        col(f"{TARGET_COLUMN}_{component}").alias(component)
        for component in ("trend", "seasonal")
    ]
    return decomposed.select("reading_id", "node", "ts", TARGET_COLUMN, *component_cols)


def multiscale_decompose(spark: SparkSession, folder: str) -> DataFrame:
    """Decompose each node's channels into a trend (mean of three moving averages) and a seasonal remainder."""
    series_df, node_spec = sampling.node_series(_load_readings(spark, folder), CHANNELS)
    decomposed = decomposition.decompose_series(
        series_df, node_spec, CHANNELS, kernels=(13, 25, 49)
    )
    channel_structs = [
        struct(
            lit(name).alias("channel"),
            *[
                col(f"{name}_{component}").alias(component)
                for component in ("trend", "seasonal")
            ],
        )
        for name in CHANNELS
    ]
    return decomposed.select("*", inline(array(*channel_structs))).select(
        "reading_id", "channel", "node", "trend", "seasonal"
    )


def dominant_lags(spark: SparkSession, folder: str) -> DataFrame:
    """Find the top four lags of each 96-row window and aggregate the window's copies shifted by those lags."""
    return decomposition.dominant_lags(
        sampling.build_node_windows(
            _load_readings(spark, folder), TARGET_COLUMN, LONG_WINDOW
        )
    )

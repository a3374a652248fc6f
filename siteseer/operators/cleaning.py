"""Row-level cleaning of wide telemetry, and joins between its two row types.

An export interleaves *stream rows*, which have a ``pipeline_id`` and status values, with *usage rows*, which hold the
cluster's resource usage. Analysis needs both on one row.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    max_by,
    min_by,
    nanvl,
    raise_error,
    timestamp_seconds,
    when,
)
from pyspark.sql.types import DoubleType, StringType, TimestampType

from siteseer.functions.numbers import all_of, any_present, finite
from siteseer.functions.parsing import parse_decimal, parse_time
from siteseer.operators.series import SeriesSpec, join_null_safe
from siteseer.schema import DEFAULT_SPEC, EXPORT_KEY, LATENCY, NO_CLUSTER, TelemetrySpec

# Composite key that identifies a cluster and timestamp within an export.
CLUSTER_TIME_KEYS = (*EXPORT_KEY, "cluster_id", "ts")


class SchemaError(ValueError):
    """Raised when a configured column is missing from the input or has the wrong type."""


def union_frames(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def select_configured_columns(
    df: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC
) -> DataFrame:
    """Apply the configured renames and select the configured columns that exist, in configured order."""
    renamed_df = df.withColumnsRenamed(dict(spec.renames))
    existing_columns = set(renamed_df.columns)
    return renamed_df.select(*[name for name in spec.types if name in existing_columns])


def cast_to_schema(df: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Cast the configured columns to their declared types, failing on any value that cannot be cast.

    Timestamps may be epoch seconds, NaN becomes null, and missing stream columns are added as nulls.
    """
    df = select_configured_columns(df, spec)
    actual_types = {field.name: field.dataType for field in df.schema}

    def cast_column(name: str) -> Column:
        target_type = spec.types[name]
        if name not in actual_types:
            return lit(None).cast(target_type)
        value = col(name)
        is_timestamp_string = (
            actual_types[name] == StringType() and target_type == TimestampType()
        )
        converted = (
            parse_time(value) if is_timestamp_string else value.try_cast(target_type)
        )
        cast_error = raise_error(
            concat(lit(f"{name} cannot hold the value "), value.cast("string"))
        )
        validated = when(converted.isNull() & value.isNotNull(), cast_error).otherwise(
            converted
        )
        return nanvl(validated, lit(None)) if target_type == DoubleType() else validated

    stream_columns = ("pipeline_id", *spec.status)
    return df.select(
        *[
            cast_column(name).alias(name)
            for name in spec.types
            if name in actual_types or name in stream_columns
        ]
    )


def coerce_columns(
    df: DataFrame, numeric: Sequence[str] = (), timestamps: Sequence[str] = ()
) -> DataFrame:
    """Parse string columns leniently: invalid or non-finite numbers and invalid timestamps become null."""
    parsed_numbers = {name: parse_decimal(col(name)) for name in numeric}
    return df.withColumns(
        parsed_numbers | {name: parse_time(col(name)) for name in timestamps}
    )


def conform_to_schema(
    telemetry: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC
) -> DataFrame:
    """Validate the input schema against ``spec``, drop extra columns, and replace NaN and infinities with null."""
    selected_df = select_configured_columns(telemetry, spec)
    actual_types = {field.name: field.dataType for field in selected_df.schema}
    errors = [
        (
            f"{name} is {actual_types[name].typeName()}, not {expected_type.typeName()}"
            if name in actual_types
            else f"{name} is missing"
        )
        for name, expected_type in spec.types.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return selected_df.withColumns(
        {name: finite(name) for name in (*spec.status_numbers, *spec.usage)}
    )


def is_stream_row() -> Column:
    return col("pipeline_id").isNotNull()


def is_usage_row(spec: TelemetrySpec = DEFAULT_SPEC) -> Column:
    return any_present(spec.usage)


def split_row_kinds(
    df: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC
) -> tuple[DataFrame, DataFrame]:
    """Split the input into stream rows and usage rows. A row can appear in both."""
    return df.filter(is_stream_row()), df.filter(is_usage_row(spec))


def drop_null_rows(
    df: DataFrame, subset: Sequence[str], how: Literal["any", "all"] = "any"
) -> DataFrame:
    """Drop rows in which any (or all) of the ``subset`` columns are null."""
    # Avoid ``na.drop``: it is one predicate on all columns, which the optimiser expands for every alias combination.
    return df.filter(
        any_present(subset)
        if how == "all"
        else all_of(col(name).isNotNull() for name in subset)
    )


def fill_qos_defaults(df: DataFrame, latency: str = LATENCY) -> DataFrame:
    """Fill null cluster IDs with ``no_cluster``, and add the latency column as 0 if it is missing."""
    filled_df = df.withColumn("cluster_id", coalesce("cluster_id", lit(NO_CLUSTER)))
    return (
        filled_df if latency in df.columns else filled_df.withColumn(latency, lit(0.0))
    )


def fill_idle_rows(df: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """On rows without a stream, set ``pipeline_id`` to ``"0"`` and fill null status values with zero."""
    is_idle = ~is_stream_row()
    zeros = {
        name: timestamp_seconds(lit(0)) if name in spec.status_times else lit(0.0)
        for name in spec.status
    }
    filled_columns = {
        name: coalesce(name, when(is_idle, zero)) for name, zero in zeros.items()
    }
    return df.withColumns(
        filled_columns | {"pipeline_id": coalesce("pipeline_id", lit("0"))}
    )


def first_usage_aggregates(spec: TelemetrySpec = DEFAULT_SPEC) -> dict[str, Column]:
    """Build aggregate expressions that take every usage column from the first usage row in the group."""
    usage_row_id = when(is_usage_row(spec), col("row_id"))
    return {name: min_by(name, usage_row_id) for name in spec.usage}


def attach_usage(
    df: DataFrame, series: SeriesSpec, spec: TelemetrySpec = DEFAULT_SPEC
) -> DataFrame:
    """Return the stream rows, each enriched with the first usage row for its export, cluster and timestamp, if any."""
    usage_aggs = {
        f"_first_{name}": agg for name, agg in first_usage_aggregates(spec).items()
    }
    extra_keys = [name for name in CLUSTER_TIME_KEYS if name not in series.keys]
    return (
        series.with_totals(series.colocate(df), usage_aggs, by=extra_keys)
        .filter(is_stream_row())
        .drop(*spec.usage)
        .withColumnsRenamed(dict(zip(usage_aggs, spec.usage)))
    )


def merge_status_and_usage(
    df: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC
) -> DataFrame:
    """Merge the last row's status with the first usage values for each export, cluster and timestamp.

    Groups without usage are dropped. If the last row is a usage-only row, the timestamp counts as idle.
    """
    status_aggs = [
        max_by(name, "row_id").alias(name) for name in ("pipeline_id", *spec.status)
    ]
    usage_aggs = [agg.alias(name) for name, agg in first_usage_aggregates(spec).items()]
    return (
        df.groupBy(*CLUSTER_TIME_KEYS)
        .agg(F.max("row_id").alias("row_id"), *status_aggs, *usage_aggs)
        .filter(is_usage_row(spec))
    )


def zero_idle_usage(df: DataFrame, spec: TelemetrySpec = DEFAULT_SPEC) -> DataFrame:
    """Return the usage rows. Those with no matching stream row are flagged ``idle`` and get zero video server usage."""
    streams_df, usage_df = split_row_kinds(df, spec)
    active_keys_df = (
        streams_df.select(*CLUSTER_TIME_KEYS).distinct().withColumn("_busy", lit(True))
    )
    flagged_df = join_null_safe(usage_df, active_keys_df, CLUSTER_TIME_KEYS).withColumn(
        "idle", col("_busy").isNull()
    )
    return flagged_df.withColumns(zero_server_usage(col("idle"), spec)).drop("_busy")


def zero_server_usage(
    is_idle: Column, spec: TelemetrySpec = DEFAULT_SPEC
) -> dict[str, Column]:
    """Return the video server usage columns set to 0 where ``is_idle``, since idle usage is unrelated to any stream."""
    return {name: when(is_idle, 0.0).otherwise(col(name)) for name in spec.server_usage}

"""Expressions for frame rate, the 0 to 1 QoS score and latency-based migration decisions."""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, isnan, lit, signum, when

from siteseer.functions.numbers import as_column, clip_outliers


def frame_rate(frame_delta: Column, elapsed_seconds: Column) -> Column:
    """Compute frames per second.

    Returns 0 if there is no previous row or the frame count is unchanged, and a signed infinity if the count changes
    with no elapsed time.
    """
    return (
        when(elapsed_seconds != 0, frame_delta / elapsed_seconds)
        .when(frame_delta != 0, signum(frame_delta) * math.inf)
        .otherwise(0.0)
    )


def qos_score(
    fps: Column | str,
    latency: Column | str,
    fps_range: tuple[float, float] = (20.0, 30.0),
    latency_range: tuple[float, float] = (0.001, 0.2),
    weights: tuple[float, float] = (0.5, 0.5),
) -> Column:
    """Compute a weighted score that rewards high frame rate and low latency. Returns 0 if either is out of range."""
    fps, latency = as_column(fps), as_column(latency)
    fps_score = (fps - fps_range[0]) / (fps_range[1] - fps_range[0])
    latency_score = (latency_range[1] - latency) / (latency_range[1] - latency_range[0])
    weighted_score = clip_outliers(weights[0] * fps_score + weights[1] * latency_score)
    return when(
        fps.between(*fps_range) & latency.between(*latency_range), weighted_score
    ).otherwise(0.0)


@dataclass(frozen=True)
class Thresholds:
    """Latency thresholds, in seconds, for migrating a service off an overloaded edge or underused cloud cluster."""

    edge_above: float = 0.2
    cloud_below: float = 0.045


DEFAULT_THRESHOLDS = Thresholds()


def should_migrate(
    latency: Column | str,
    cluster_type: Column | str = "cluster_type",
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> Column:
    """Check whether a service should migrate. Returns false for unknown cluster types and missing latencies."""
    latency = as_column(latency)
    cluster_type = as_column(cluster_type)
    is_overloaded = (
        (cluster_type == "edge") & (latency > thresholds.edge_above) & ~isnan(latency)
    )
    is_underused = (cluster_type == "cloud") & (latency < thresholds.cloud_below)
    return coalesce(is_overloaded | is_underused, lit(False))


def sla_status(
    max_latency: Column | str, has_values: Column, limit: float = 0.1
) -> Column:
    """Classify latency against a single SLA limit as ``no values``, ``migrate`` or ``below SLA``."""
    return (
        when(~coalesce(has_values, lit(False)), "no values")
        .when(as_column(max_latency) > limit, "migrate")
        .otherwise("below SLA")
    )

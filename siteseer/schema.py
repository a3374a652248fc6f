"""Column names and column roles for the input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import DataType, DoubleType, LongType, StringType, TimestampType

# Status columns: metrics reported by a running video stream, in export order.
AVG_FPS = "pipelines_status_avg_fps"
AVG_LATENCY = "pipelines_status_avg_pipeline_latency"
LATENCY_COUNT = "pipelines_status_count_pipeline_latency"
ELAPSED = "pipelines_status_elapsed_time"
FRAMES = "pipelines_status_frame_count"
LATENCY = "pipelines_status_realtime_pipeline_latency"
START_TIME = "pipelines_status_start_time"
LATENCY_SUM = "pipelines_status_sum_pipeline_latency"
FPS = "pipelines_status_idelta_fps"
STATUS = (
    AVG_FPS,
    AVG_LATENCY,
    LATENCY_COUNT,
    ELAPSED,
    FRAMES,
    LATENCY,
    START_TIME,
    LATENCY_SUM,
    FPS,
)

# Usage columns: resource usage of a cluster's nodes and its video server, in export order.
NODE_USAGE = ("node_cpu_usage", "node_mem_usage")
SERVER_USAGE = ("pipelines_server_cpu_usage", "pipelines_server_mem_usage")
USAGE = NODE_USAGE + SERVER_USAGE

# Composite key that identifies an export in the telemetry table.
EXPORT_KEY = ("app", "run_at")

# QoS history: six model features and the label.
QOS_INPUTS = (*USAGE, LATENCY, FPS)
QOS = "qos"
MEASURES = (*QOS_INPUTS, QOS)

# Node time series: five channels, the last of which is the forecast target.
TARGET_COLUMN = "prediction_time"
CHANNELS = ("cpu_usage", "mem_usage", "net_rate", "request_rate", TARGET_COLUMN)

# Placeholder for readings with no cluster ID.
NO_CLUSTER = "no_cluster"

# Telemetry sampling interval and placement re-evaluation interval.
STEP_SECONDS = 30
CYCLE_SECONDS = 300


@dataclass(frozen=True)
class TelemetrySpec:
    """Column roles for a wide telemetry table.

    The key columns are always named ``row_id``, ``app``, ``run_at``, ``ts``, ``cluster_id`` and ``pipeline_id``;
    ``renames`` maps other input names to them. ``averaged`` maps the status columns, other than latency, that can
    be meaningfully averaged across a cluster's streams to the output names of their means.
    """

    status: tuple[str, ...] = STATUS
    status_times: tuple[str, ...] = (START_TIME,)
    node_usage: tuple[str, ...] = NODE_USAGE
    server_usage: tuple[str, ...] = SERVER_USAGE
    latency: str = LATENCY
    frames: str = FRAMES
    elapsed: str = ELAPSED
    averaged: Mapping[str, str] = field(
        default_factory=lambda: {AVG_FPS: "avg_fps", AVG_LATENCY: "avg_latency"}
    )
    renames: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        unknown = {
            self.latency,
            self.frames,
            self.elapsed,
            *self.averaged,
            *self.status_times,
        } - set(self.status)
        if unknown:
            raise ValueError(
                f"These columns have a role but are not status columns: {sorted(unknown)}"
            )

    @property
    def usage(self) -> tuple[str, ...]:
        return (*self.node_usage, *self.server_usage)

    @property
    def status_numbers(self) -> tuple[str, ...]:
        return tuple(name for name in self.status if name not in self.status_times)

    @property
    def types(self) -> dict[str, DataType]:
        """Mapping of each configured column to its declared type, in table order."""
        key_types = {
            "row_id": LongType(),
            "app": StringType(),
            "run_at": TimestampType(),
            "ts": TimestampType(),
            "cluster_id": StringType(),
            "pipeline_id": StringType(),
        }
        metrics = (*self.status, *self.usage)
        return key_types | {
            name: TimestampType() if name in self.status_times else DoubleType()
            for name in metrics
        }


DEFAULT_SPEC = TelemetrySpec()

"""Build the sparse, wide telemetry table from raw metric samples."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    explode,
    timestamp_micros,
    unix_micros,
    when,
)

from siteseer.functions.clock import MICROS_PER_SECOND, grid_micros
from siteseer.functions.numbers import is_finite
from siteseer.operators import metrics
from siteseer.operators.cleaning import union_frames
from siteseer.operators.metrics import VALUE_COL, Aggregation, label, label_digest
from siteseer.schema import CYCLE_SECONDS, LATENCY, STATUS, STEP_SECONDS

# A node's total memory, and the metrics subtracted from it to get used memory.
MEMORY_TOTAL = "node_memory_MemTotal_bytes"
MEMORY_UNUSED = tuple(
    f"node_memory_{part}_bytes"
    for part in ("MemFree", "Buffers", "Cached", "SReclaimable")
)

RUNNING = {"pipeline_state": "RUNNING"}
VIDEO_SERVER = {"container": "video-server", "service": "kubelet"}


@dataclass(frozen=True)
class MetricSelection:
    """Defines how one telemetry column is derived from metric samples.

    Selects the series of ``metric`` that match ``labels`` and takes their rate if ``counter`` is set, otherwise their
    gauge value minus the identically labelled metrics in ``minus``. ``combine`` then aggregates them to one value per
    cluster, or per video stream if ``per_stream`` is set.
    """

    column: str
    metric: str
    labels: Mapping[str, str] = field(default_factory=dict)
    combine: Aggregation = "max"
    counter: bool = False
    minus: tuple[str, ...] = ()
    per_stream: bool = False

    def __post_init__(self) -> None:
        if self.counter and self.minus:
            raise ValueError(
                f"{self.column}: other metrics can only be subtracted from a level, not from a rate."
            )

    @property
    def operands(self) -> tuple[str, ...]:
        return (self.metric, *self.minus)

    def matches(self) -> Column:
        condition = col("metric").isin(*self.operands) & metrics.has_labels(self.labels)
        return (
            condition & label("pipeline_id").isNotNull()
            if self.per_stream
            else condition
        )

    def difference(self) -> Column:
        return reduce(operator.sub, map(col, self.operands))


NODE_CPU = MetricSelection(
    "node_cpu_usage", "node_cpu_seconds_total", {"mode": "user"}, "sum", counter=True
)
NODE_MEMORY = MetricSelection(
    "node_mem_usage", MEMORY_TOTAL, combine="sum", minus=MEMORY_UNUSED
)
DEFAULT_SELECTIONS = (
    *(MetricSelection(name, name, RUNNING, per_stream=True) for name in STATUS),
    NODE_CPU,
    NODE_MEMORY,
    MetricSelection(
        "pipelines_server_cpu_usage",
        "container_cpu_usage_seconds_total",
        VIDEO_SERVER,
        "avg",
        counter=True,
    ),
    MetricSelection(
        "pipelines_server_mem_usage",
        "container_memory_working_set_bytes",
        VIDEO_SERVER,
        "avg",
    ),
)


def _select_samples(
    samples: DataFrame,
    selections: Sequence[MetricSelection],
    stream_labels: Sequence[str],
) -> DataFrame:
    """Return the finite samples of the selected series, tagged with their target ``_column`` and stream labels."""
    target_columns = array(
        *[when(selection.matches(), selection.column) for selection in selections]
    )
    is_per_stream = col("_column").isin(
        [selection.column for selection in selections if selection.per_stream]
    )
    tagged_df = (
        samples.filter(
            col("metric").isin(
                [name for selection in selections for name in selection.operands]
            )
        )
        .withColumn("_column", explode(target_columns))
        .filter(col("_column").isNotNull())
    )
    label_columns = [
        when(is_per_stream, label(name)).alias(name) for name in stream_labels
    ]
    return metrics.select_finite_samples(
        tagged_df, "_column", "metric", "cluster_id", label_digest(), *label_columns
    )


def collect_telemetry(
    samples: DataFrame,
    selections: Sequence[MetricSelection] = DEFAULT_SELECTIONS,
    step: int = STEP_SECONDS,
    start: datetime | None = None,
    end: datetime | None = None,
    stream_labels: Sequence[str] = ("pipeline_id",),
) -> DataFrame:
    """Evaluate the selections at every grid timestamp in ``[start, end]``.

    Each video stream, identified by ``stream_labels``, gets one row per timestamp with the per-stream columns. Each
    cluster gets one row per timestamp with the remaining columns and null stream labels.
    """
    scan_start = start and start - timedelta(seconds=metrics.STALE_SECONDS)
    samples = metrics.select_metrics(samples, start=scan_start, end=end)

    def get_samples(subset: Sequence[MetricSelection]) -> DataFrame:
        return _select_samples(samples, subset, stream_labels)

    metric_dfs = [
        metrics.compute_derived_metrics(
            metrics.align_to_step(get_samples([sel]), step),
            sel.operands,
            {VALUE_COL: sel.difference()},
        )
        for sel in selections
        if sel.minus
    ]
    if gauges := [sel for sel in selections if not sel.counter and not sel.minus]:
        metric_dfs.append(metrics.align_to_step(get_samples(gauges), step))
    if counters := [sel for sel in selections if sel.counter]:
        metric_dfs.append(
            metrics.rate_at_steps(
                metrics.deduplicate_samples(get_samples(counters)), step
            )
        )

    long_df = metrics.select_metrics(
        union_frames(metric_dfs), start=start, end=end
    ).withColumn("metric", col("_column"))
    aggregations = {selection.column: selection.combine for selection in selections}
    return metrics.pivot_metrics(
        long_df, ["ts", "cluster_id", *stream_labels], aggregations
    )


def compute_node_memory(samples: DataFrame) -> DataFrame:
    """Compute total and used bytes per node for every scrape that includes all required memory metrics."""
    memory_df = samples.filter(NODE_MEMORY.matches() & is_finite(VALUE_COL))
    points_df = memory_df.select(
        "ts", "metric", "cluster_id", metrics.series_labels(), VALUE_COL
    )
    derived_columns = {
        "total_bytes": col(MEMORY_TOTAL),
        "used_bytes": NODE_MEMORY.difference(),
    }
    return metrics.compute_derived_metrics(
        points_df, NODE_MEMORY.operands, derived_columns
    )


def compute_cycle_latency(
    samples: DataFrame,
    first_cycle: datetime | None = None,
    last_cycle: datetime | None = None,
    cycle_seconds: int = CYCLE_SECONDS,
    step: int = STEP_SECONDS,
) -> DataFrame:
    """Compute the mean step-aligned latency of running streams per application, cluster and cycle.

    Each cycle covers ``[cycle_at - cycle_seconds, cycle_at]``, where ``cycle_at`` is an epoch-aligned multiple of
    ``cycle_seconds`` in ``[first_cycle, last_cycle]``.
    """
    scan_start = first_cycle and first_cycle - timedelta(
        seconds=cycle_seconds + metrics.STALE_SECONDS
    )
    latency_df = samples.filter((col("metric") == LATENCY) & label("app").isNotNull())
    running_df = metrics.select_metrics(
        latency_df, labels=RUNNING, start=scan_start, end=last_cycle
    )
    finite_df = metrics.select_finite_samples(
        running_df, label("app").alias("app"), "cluster_id", label_digest()
    )
    micros = unix_micros("ts")
    cycles_df = (
        metrics.align_to_step(finite_df, step)
        .withColumn(
            "_cycle",
            explode(
                grid_micros(
                    micros,
                    micros + cycle_seconds * MICROS_PER_SECOND + 1,
                    cycle_seconds,
                )
            ),
        )
        .withColumn("ts", timestamp_micros("_cycle"))
    )
    in_range_df = metrics.select_metrics(cycles_df, start=first_cycle, end=last_cycle)
    means_df = metrics.aggregate_by_labels(in_range_df, ["app", "cluster_id"], "avg")
    return means_df.select(
        col("ts").alias("cycle_at"),
        "app",
        "cluster_id",
        col(VALUE_COL).alias("latency"),
    )

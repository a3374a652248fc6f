"""Builders for clean, synthetic test input rows."""

from __future__ import annotations

import itertools

from siteseer.operators.collection import MEMORY_TOTAL, MEMORY_UNUSED, VIDEO_SERVER
from siteseer.schema import ELAPSED, FRAMES, LATENCY, START_TIME, STATUS, USAGE
from tests.support import at, table

_ROW_IDS = itertools.count()


def export(
    cluster: str,
    num_steps: int,
    begin: float = 0,
    every: float = 30,
    latency: float = 0.125,
) -> list[dict]:
    """Build one usage row and one stream row per step, for a video stream at 25 frames per second."""
    records = []
    for step in range(num_steps):
        key = {
            "app": "cam",
            "run_at": at(begin + 3_600),
            "ts": at(begin + step * every),
            "cluster_id": cluster,
        }
        status = {
            LATENCY: latency,
            FRAMES: 25.0 * every * step,
            ELAPSED: 1.0 * every * step,
            START_TIME: at(0),
        }
        records += [
            key | dict.fromkeys(USAGE, 2.0),
            key | dict.fromkeys(STATUS, 1.0) | status | {"pipeline_id": "p"},
        ]
    return [record | {"row_id": next(_ROW_IDS)} for record in records]


def make_metric_samples(
    cluster: str, times, latency=lambda time: 0.125, with_usage: bool = True
) -> list[dict]:
    """Build metric samples for one video stream and, optionally, its host."""
    stream_labels = {"app": "cam", "pipeline_id": "p", "pipeline_state": "RUNNING"}
    series = [(name, stream_labels) for name in STATUS]
    if with_usage:
        series += [(name, {}) for name in (MEMORY_TOTAL, *MEMORY_UNUSED)]
        series += [
            ("node_cpu_seconds_total", {"mode": "user"}),
            ("container_cpu_usage_seconds_total", VIDEO_SERVER),
        ]
        series += [("container_memory_working_set_bytes", VIDEO_SERVER)]
    return [
        {"ts": at(time), "metric": name, "cluster_id": cluster, "label_set": labels}
        | {"sample_value": latency(time) if name == LATENCY else 1e9 + time}
        for time in times
        for name, labels in series
    ]


def site(name: str, position: int, cluster_type: str = "edge") -> dict:
    attributes = {
        "display_name": name.upper(),
        "description": "Worker cluster",
        "cluster_type": cluster_type,
    }
    return {"site_id": name, "list_position": position} | attributes


def make_edge_cloud_topology(spark):
    """Build the sites ``a`` (edge) and ``b`` (cloud), with a ``cam`` service deployed on each."""
    services = [
        {"service_id": name, "site_id": name, "service_name": f"cam - {name.upper()}"}
        for name in "ab"
    ]
    return table(spark, "sites", [site("a", 1), site("b", 2, "cloud")]), table(
        spark, "deployed_services", services
    )

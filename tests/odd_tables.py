"""Small input tables that are made up for the tests and deliberately dirty.

They hold nulls, NaN, infinities, repeats, ties, values on the thresholds, non-ASCII names, corrupted export lines and
one key with far more rows than the others. Numbers are multiples of a power of two wherever a sum feeds a comparison,
so that results do not depend on the order of addition.
"""

from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq

from siteseer.operators.collection import MEMORY_TOTAL, MEMORY_UNUSED, VIDEO_SERVER
from siteseer.schema import (
    CHANNELS,
    ELAPSED,
    FRAMES,
    LATENCY,
    MEASURES,
    START_TIME,
    STATUS,
    USAGE,
)
from siteseer.sources.exports import get_header_layouts
from tests.support import INF, NAN, ORIGIN, arrow_table, at

APPS = ["cam", "cam - Dock", "größe"]
CLUSTERS = ["a", "B", "c c", "é", "no_cluster"]
NAMES = ["Dock", "Dock", 'Say "北"\\', None, "Yard"]
EPOCH = int(ORIGIN.timestamp())


class EdgeCaseTableGenerator:
    """Seeded test data generator. Each method named after a table returns that table's rows."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def pick(self, *options):
        return self.random.choice(options)

    def rarely(self, default, *alternatives, rate: float = 0.04):
        return self.pick(*alternatives) if self.random.random() < rate else default

    def dirty(self, value: float, rate: float = 0.04) -> float | None:
        return self.rarely(value, None, NAN, INF, -INF, 0.0, rate=rate)

    def number(self) -> float:
        return self.random.randrange(1, 64) / 8

    def latency(self) -> float:
        return self.pick(1, 2, 2, 8, 16, 16, 32) / 64

    def repeated(self, records: list[dict]) -> list[dict]:
        return [
            dict(record)
            for record in records
            for _ in range(self.rarely(1, 0, 2, 3, rate=0.08))
        ]

    def metric_samples(self) -> list[dict]:
        series = [("up", {})]
        for host in ("n1", "n2"):
            series += [
                (name, {"job": "node", "instance": host})
                for name in (MEMORY_TOTAL, *MEMORY_UNUSED)
            ]
            series += [
                ("node_cpu_seconds_total", {"instance": host, "mode": m, "x": None})
                for m in ("user", "idle")
            ]
            for name in (
                "container_cpu_usage_seconds_total",
                "container_memory_working_set_bytes",
            ):
                series.append((name, VIDEO_SERVER | {"pod": host}))
        for app, pipeline, state in [
            (0, "p1", "RUNNING"),
            (2, "p2", "RUNNING"),
            (0, None, "RUNNING"),
            (0, "p3", "X"),
        ]:
            series += [
                (
                    name,
                    {
                        "app": APPS[app],
                        "pipeline_id": pipeline,
                        "pipeline_state": state,
                    },
                )
                for name in STATUS
            ]
        records = []
        for cluster, start in [
            ("a", 3_300),
            ("B", 3_900),
            ("c c", 86_100),
            (None, 3_500),
        ]:
            times = [
                start + 15 * i + self.pick(0, 0, 0.25)
                for i in range(70)
                if not 40 < i < 64
            ]
            for name, labels in series:
                for time in times:
                    value = (
                        self.latency()
                        if name == LATENCY
                        else time % 400 + self.number()
                    )
                    entries = self.random.sample(list(labels.items()), len(labels))
                    sample = {
                        "ts": at(time),
                        "metric": name,
                        "cluster_id": cluster,
                        "label_set": entries,
                    }
                    for offset in self.rarely([0], [0, 1]):
                        records.append(
                            sample
                            | {"sample_value": self.rarely(value + offset, NAN, INF)}
                        )
        return self.repeated(records)

    def telemetry(self) -> list[dict]:
        exports = [
            (0, 0, 150, "a"),
            (0, 3_900, 40, "B"),
            (0, 4_500, 14, "c c"),
            (0, 90_000, 12, "a"),
        ]
        exports += [
            (1, 30, 10, "a"),
            (1, 600, 9, "é"),
            (2, 0, 60, "no_cluster"),
            (2, 900, 1, "unknown"),
        ]
        records = []
        for app, start, steps, primary in exports:
            for step in range(steps):
                for cluster in (
                    [primary, self.pick(*CLUSTERS)]
                    if step % 7 == 6
                    else [primary] + ["B"] * (20 < step < 36)
                ):
                    key = {
                        "app": APPS[app],
                        "run_at": at(start + 30 * steps),
                        "ts": at(start + 30 * step),
                    }
                    key["cluster_id"] = self.rarely(cluster, None, rate=0.02)
                    step_rows = [
                        key | {name: self.dirty(self.number(), 0.25) for name in USAGE}
                    ]
                    for pipeline in self.rarely(["p1"], [], ["p1", "p2"], rate=0.2):
                        status = dict.fromkeys(STATUS, 1.0) | {LATENCY: self.latency()}
                        status |= {
                            FRAMES: 750.0 * step + self.pick(0, 30),
                            ELAPSED: 30.0 * (step - (step % 9 == 4)),
                        }
                        values = {
                            name: self.dirty(value, 0.02 * (app == 2))
                            for name, value in status.items()
                        }
                        step_rows.append(
                            key
                            | values
                            | {
                                "pipeline_id": pipeline,
                                START_TIME: self.rarely(at(0), None),
                            }
                        )
                    records += self.rarely(step_rows, step_rows[::-1])
        records.append({"app": "silent", "run_at": at(5), "ts": at(0)})
        return [
            record | {"row_id": 7 * i}
            for i, record in enumerate(self.repeated(records))
        ]

    def export_files(self) -> list[dict]:
        full = get_header_layouts()["full"]
        headers = [full] * 6 + [
            *get_header_layouts().values(),
            full[::-1],
            [*full, "extra", LATENCY],
            ["Timestamp", "cluster"],
        ]
        time_edge_cases = (
            "2025-02-30 00:00:00",
            "2025-01-03 24:00:00",
            "17359000001",
            "2025-01-03",
            " 5",
            "7",
            "",
        )
        number_edge_cases = (
            "",
            "",
            "NaN",
            "+Inf",
            "-Inf",
            "Inf",
            "1e",
            " 1",
            "0,5",
            "1d",
            ".5",
            "5.",
            "-25E-2",
            "٣",
        )

        def generate_field(name: str, line_no: int) -> str:
            if name in ("timestamp", START_TIME):
                time = at(30 * (line_no // 2))
                return self.rarely(
                    self.pick(f"{time:%F %T}", str(int(time.timestamp()))),
                    *time_edge_cases,
                    rate=0.1,
                )
            if name in ("cluster", "pipeline_id"):
                return self.pick("a", "a", "B", " a", "", '"é')
            return self.rarely(str(self.latency()), *number_edge_cases, rate=0.06)

        contents = [
            None,
            "",
            "\n",
            ";".join(full),
            ",".join(full) + "\n1,2",
            "\n" + ";".join(full),
        ]
        for header in headers * 2:
            lines = [
                ";".join(generate_field(name, line_no) for name in header)
                for line_no in range(16)
            ]
            lines = [
                self.rarely(
                    line, "", line[:25], line + ";9", ";".join(header), rate=0.15
                )
                for line in lines
            ]
            header_line = self.rarely("{}", " {} ", rate=0.2).format(";".join(header))
            eol = self.pick("\n", "\r\n")
            contents.append(eol.join([header_line, *lines]) + self.pick("", eol))
        return [
            {
                "file_path": f"app{i % 9}/run_at_{EPOCH + i}/m{self.rarely('.csv', '.CSV', '.csv.tmp', rate=0.1)}",
                "app": f"app{i % 9}",
                "modified_at": at(self.pick(0, 1, 2)),
                "file_text": text,
            }
            for i, text in enumerate(contents)
        ]

    def qos_history(self) -> list[dict]:
        batches = [
            (2, 0, 900),
            (3, 600, 2_000),
            (5, 100, 2_000),
            (8, 0, 500),
            (9, 1_900, 2_600),
        ]
        return [
            {"batch_no": batch, "ts": at(time), "cluster_id": cluster}
            | {
                name: (
                    0.5
                    if cluster == "B"
                    else self.rarely(self.number(), INF, NAN, rate=0.01)
                )
                for name in MEASURES
            }
            for batch, start, end in batches
            for cluster, cluster_end in zip(CLUSTERS, (2_600, 500, 700, 160, 20))
            for time in range(start, min(end, cluster_end), 10)
            if self.random.random() < 0.9 or time == end - 10
        ]

    def node_series(self) -> list[dict]:
        lengths = {
            "gate_1": 260,
            "gate_2": 90,
            "Frozen": 125,
            "ü": 13,
            "": 10,
            "lone": 1,
            "no net": 20,
            None: 15,
        }
        records = []
        for node, length in lengths.items():
            for i in range(length):
                values = {
                    name: self.dirty(i % 12 + self.number(), 0.02) for name in CHANNELS
                }
                values |= dict.fromkeys(CHANNELS, 0.1) if node == "Frozen" else {}
                values |= (
                    {"net_rate": None}
                    if node == "no net" or (node == "gate_1" and 30 < i < 55)
                    else {}
                )
                records.append(
                    {
                        "node": node,
                        "ts": at(-345_600 + 30 * (i - i % 5 // 4) + 0.5),
                        **values,
                    }
                )
        self.random.shuffle(records)
        records.append(
            {"node": "latecomer", "ts": at(0), **dict.fromkeys(CHANNELS, 1.0)}
        )
        return [record | {"reading_id": i} for i, record in enumerate(records)]

    def forecast_log(self) -> list[dict]:
        return self.repeated(
            [
                {
                    "run_id": f"run{run}",
                    "app": APPS[run % 3],
                    "model_name": f"model{run % 2}",
                    "logged_at": at(
                        100 * (run // 2)
                        + self.pick(-0.001, 0, 0.0015, 30, 60, 60.000001)
                    ),
                    "step": step,
                    "target_epoch": EPOCH + 30 * (run + step),
                    "cluster_id": self.pick("a", "a", "B", "no_cluster", None),
                    "predicted_latency": self.dirty(self.latency(), 0.1),
                }
                for run in [*range(0, 60, 2), 1, 7, 999]
                for step in range(1, self.pick(3, 11, 21))
            ]
        )

    def tracker_runs(self) -> list[dict]:
        records = []
        for run in range(120):
            slots = self.random.sample(
                ["0", "1", "2", "10", "01", "x", "1234567890", "3\n"],
                self.pick(0, 3, 6),
            )
            metrics = {
                f"{prefix}qos_{slot}": self.dirty(self.latency(), 0.1)
                for slot in slots
                for prefix in ("", "avg_")
            }
            params = {f"cluster_{slot}": self.pick(*CLUSTERS, None) for slot in slots}
            params |= self.pick(
                {"max_cluster": self.pick("a", "None", None)},
                {"last_stage_completed": "qos-upload"},
            )
            experiment = self.pick(*APPS, "predictor")
            start = 1000 * (EPOCH + 100 * (run // 2))
            if experiment == "predictor":
                metrics = {
                    f"qos_{slot}": self.dirty(self.pick(20.0, 25.0, 26.0))
                    for slot in slots
                }
            records.append(
                {
                    "run_id": f"run{run}",
                    "experiment": experiment,
                    "run_name": self.rarely("operations", None, "Operations", rate=0.1),
                    "start_time": start,
                    "end_time": self.pick(None, start + 5, 1000 * EPOCH + 10**7),
                    "run_status": self.pick("FINISHED", "FINISHED", "FAILED"),
                    "metrics": metrics
                    | {"max_qos": self.dirty(self.pick(-1.0, 0.1, 0.125), 0.2)},
                    "params": params | self.rarely({}, {"analysed": None}, rate=0.15),
                    "run_tags": self.pick(
                        {}, {"trigger": "schedule"}, {"trigger": None}
                    ),
                }
            )
        return records

    def weights(self, count: int) -> list[float | None]:
        return [self.random.uniform(-0.2, 0.3) for _ in range(count)]

    def cluster_models(self) -> list[dict]:
        versions = [
            ("a", 1, "Production", 61),
            ("a", 2, "Production", 61),
            ("a", 3, "production", 60),
        ]
        versions += [
            ("B", 2, "Production", 61),
            ("c c", 1, "Production", 61),
            ("c c", 4, "Production", 0),
        ]
        return [
            {
                "model_id": i,
                "cluster_id": cluster,
                "version_no": version,
                "stage": stage,
                "created_at": at(-i),
                "weights": self.weights(weight_count) or [None, *self.weights(60)],
                "scale_min": [0.5] * 7,
                "scale_max": [
                    0.5,
                    0.25,
                    8.0,
                    8.0,
                    8.0,
                    8.0,
                    0.5 if cluster == "B" else 4.0,
                ],
            }
            for i, (cluster, version, stage, weight_count) in enumerate(versions)
        ]

    def shared_models(self) -> list[dict]:
        records = [
            {
                "model_name": name,
                "version_no": version,
                "stage": stage,
                "weights": weights,
            }
            for name, weight_count in {
                "linear": 33,
                "nlinear": 33,
                "dlinear": 66,
                "dense": 435,
            }.items()
            for version, stage, weights in [
                (1, "Production", self.weights(weight_count)),
                (2, "Production", self.weights(weight_count)),
                (3, "Staging", self.weights(weight_count)),
                (4, "None", [NAN] * weight_count),
                (5, "None", None),
            ]
        ]
        return [record | {"model_id": i} for i, record in enumerate(records)]

    def sites(self) -> list[dict]:
        descriptions = [
            "Worker cluster",
            "Worker cluster 2",
            "Worker clusters",
            "Worker cluster",
            "Worker cluster",
        ]
        site_rows = zip(
            [*CLUSTERS, "unknown"],
            [*NAMES, "Dock"],
            [*descriptions, " Worker cluster"],
            strict=True,
        )
        cluster_types = ["edge", "cloud", "edge", "Edge", None, "edge"]
        return [
            {"site_id": site, "list_position": 3 * i, "cluster_type": cluster_types[i]}
            | {"display_name": name, "description": description}
            for i, (site, name, description) in enumerate(site_rows)
        ]

    def deployed_services(self) -> list[dict]:
        sites = zip([*CLUSTERS, "unknown"], [*NAMES, "Dock"], strict=True)
        services = [(site, f"{app} - {name}") for site, name in sites for app in APPS]
        services += [
            services[0],
            ("a", None),
            ("B", "CAM - Dock"),
            ("gone", "cam - Dock"),
        ]
        return self.repeated(
            [
                {"service_id": f"s{i}", "site_id": site, "service_name": name}
                for i, (site, name) in enumerate(services)
            ]
        )

    def output_commits(self) -> list[dict]:
        return [
            {
                "commit_id": i,
                "output_name": self.pick(
                    "archive", "archive", "predictions/a", "Predictions/a"
                ),
                "write_mode": self.pick("append", "append", "replace"),
                "committed_at": self.rarely(
                    at(43_200 * self.random.randrange(21)), None, rate=0.1
                ),
                "cluster_id": self.pick(None, "a", "c c"),
                "version_no": self.pick(None, 1, 3),
            }
            for i in range(120)
        ]

    def node_hosts(self) -> list[dict]:
        return [
            {"hostname": f"host{index}.invalid", "node_index": index}
            for index in (0, 1, 10)
        ]


def write_edge_case_tables(folder: Path, table_names, seed: int = 1) -> Path:
    for name in table_names:
        pq.write_table(
            arrow_table(name, getattr(EdgeCaseTableGenerator(seed), name)()),
            folder / f"{name}.parquet",
        )
    return folder

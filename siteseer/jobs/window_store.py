"""Incremental storage of training windows, and periodic retraining of latency models on them.

Each window is assigned to the first cycle at or after its last row and starts at most one day before that cycle. A run
therefore needs only a one-day lookback regardless of the length of the history, and the store's contents are
independent of how cycles are batched into runs. Late-arriving samples do not change a cycle that is already stored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, element_at, size, struct, unix_micros

from siteseer.functions.clock import (
    SECONDS_PER_DAY,
    ceil_time,
    from_micros,
    seconds_between,
    to_micros,
)
from siteseer.jobs.latency_models import LATENCY_SHAPE, latency_model_store
from siteseer.models.horizon import DEFAULT_FOREST, HorizonModel, RegressorSettings
from siteseer.operators.cycles import (
    CYCLE,
    LOOKBACK,
    is_cycle_in_range,
    get_last_closed_cycle,
    build_latency_timeline,
)
from siteseer.operators.sampling import build_sliding_windows
from siteseer.operators.series import RunningAggregate, SeriesSpec
from siteseer.operators.training_data import WindowShape
from siteseer.schema import CYCLE_SECONDS
from siteseer.session import create_local_df, materialize, map_concurrently
from siteseer.sources.store import AppendLog, bucket_by_day

# Latency can drift outside the training range between refits, so this forest predicts deltas, not absolute values.
DELTA_FOREST = replace(DEFAULT_FOREST, from_last=True)

_WINDOWS_SCHEMA = "app string, origin_ts timestamp, cycle_at timestamp, cluster_id string, x array<double>, y array<double>"


class Cycle(NamedTuple):
    at: datetime
    windows_so_far: int


class WindowStore:
    """The append-only ``windows`` and ``cycles`` logs under ``output``, both partitioned by day of ``cycle_at``.

    ``cycles`` holds the number of ``windows`` each cycle added and the running total, ``windows_so_far``. A cycle that
    added no windows is recorded only if it was the last of a run. ``cycles`` is written last, so it serves as the
    checkpoint to resume from.
    """

    def __init__(
        self, spark: SparkSession, output: str, shape: WindowShape = LATENCY_SHAPE
    ) -> None:
        self.windows = AppendLog(
            spark, f"{output}/windows", ["cycle_at"], bucket_by_day("cycle_at")
        )
        self.cycles = AppendLog(
            spark, f"{output}/cycles", ["cycle_at"], bucket_by_day("cycle_at")
        )
        self._spark = spark
        self._sizes = (shape.seq_len, shape.pred_len)
        if days := self.windows.during():
            sizes = tuple(
                self.windows.read(days[-1:]).select(size("x"), size("y")).first()
            )
            if sizes != self._sizes:
                raise ValueError(
                    f"The windows under {output} have the sizes {sizes}, not {self._sizes}."
                )

    def read(
        self, first: datetime | None = None, last: datetime | None = None
    ) -> DataFrame:
        """Read the windows for cycles ``first`` to ``last``, with inputs ``x`` up to ``origin_ts`` and targets ``y``."""
        if not self.windows.exists():
            return create_local_df(self._spark, [], _WINDOWS_SCHEMA)
        return self.windows.read(self.windows.during(first, last)).filter(
            is_cycle_in_range(first, last)
        )

    def newest(self, last: datetime | None = None) -> Cycle | None:
        """Return the latest recorded cycle at or before ``last``."""
        days = self.cycles.during(None, last)[-2:]
        return (
            _get_first_cycle(
                self.cycles.read(days).filter(is_cycle_in_range(None, last)),
                ascending=False,
            )
            if days
            else None
        )

    def next_cycle(self) -> datetime | None:
        """Return the cycle to resume from, or None if no cycles are recorded."""
        return (latest_cycle := self.newest()) and latest_cycle.at + CYCLE

    def add(self, timeline: DataFrame, first: datetime | None, last: datetime) -> None:
        """Append any missing cycles from ``first`` to ``last``. ``timeline`` must include the day before ``first``."""
        new_windows = self.cycles.unseen(
            self._cut(timeline), self.cycles.during(first, last)
        )
        self.windows.insert_new(
            new_windows.filter(is_cycle_in_range(first, last)),
            self.windows.during(first, last),
        )

        end_marker = create_local_df(
            self._spark, [(last, None)], "cycle_at timestamp, app string"
        )
        cycle_rows = (
            self.read(first, last).select(*end_marker.columns).union(end_marker)
        )
        counts = cycle_rows.groupBy("cycle_at").agg(count("app").alias("windows"))
        running_counts = SeriesSpec((), ("cycle_at",)).running(
            counts, {"_sum": RunningAggregate("sum", col("windows"))}
        )
        previous_cycle = first and self.newest(first - timedelta.resolution)
        total_windows = (
            col("_sum") + (previous_cycle.windows_so_far if previous_cycle else 0)
        ).alias("windows_so_far")
        self.cycles.insert_new(
            running_counts.select("cycle_at", "windows", total_windows),
            self.cycles.during(first, last),
        )

    def _cut(self, timeline: DataFrame) -> DataFrame:
        df = materialize(timeline)
        windows = build_sliding_windows(
            df,
            SeriesSpec.of(df, ["app"], ["ts"]),
            struct("ts", "latency"),
            *self._sizes,
        )
        cycle_at = ceil_time(element_at("future.ts", -1), CYCLE_SECONDS)
        return windows.filter(
            seconds_between(element_at("history.ts", 1), cycle_at) <= SECONDS_PER_DAY
        ).select(
            "app",
            col("ts").alias("origin_ts"),
            cycle_at.alias("cycle_at"),
            "cluster_id",
            col("history.latency").alias("x"),
            col("future.latency").alias("y"),
        )


def _get_first_cycle(cycles: DataFrame, ascending: bool = True) -> Cycle | None:
    row = (
        cycles.orderBy("cycle_at", ascending=ascending)
        .select(unix_micros("cycle_at"), "windows_so_far")
        .first()
    )
    return row and Cycle(from_micros(row[0]), row[1])


def extend_window_store(
    samples: DataFrame,
    output: str,
    first: datetime | None = None,
    last: datetime | None = None,
    shape: WindowShape = LATENCY_SHAPE,
    final: bool = False,
) -> DataFrame:
    """Append the latency windows for cycles ``first`` to ``last`` to the store and return all stored windows.

    Set both equal to process a single cycle. By default, resumes after the last stored cycle and continues through the
    last cycle the samples have reached. If ``final`` is set, the trailing partial cycle is included too.
    """
    store = WindowStore(samples.sparkSession, output, shape)
    first = first or store.next_cycle()
    if last := get_last_closed_cycle(samples, first, last, final):
        store.add(
            build_latency_timeline(samples, first and first - LOOKBACK, last),
            first,
            last,
        )
    return store.read()


def train_due_models(
    output: str,
    shape: WindowShape = LATENCY_SHAPE,
    settings: RegressorSettings = DELTA_FOREST,
    min_windows: int = 50,
    refit_days: float = 7,
) -> DataFrame:
    """Train and save every latency model version that is due, using the window store under ``output``.

    The first version is due at the cycle where the window count reaches ``min_windows``. Retraining is due when the
    count has doubled, or when there are new windows and the model is ``refit_days`` old. Each version trains on all
    windows up to its cycle and none after, so results do not depend on when this job runs. Returns one row per new
    version.
    """
    spark = SparkSession.active()
    window_store = WindowStore(spark, output, shape)
    model_store = latency_model_store(spark, output)

    def fit_model(cycle: Cycle) -> HorizonModel:
        train_df = window_store.read(None, cycle.at).select(
            col("x").alias("history"), col("y").alias("future")
        )
        return HorizonModel.fit(train_df, shape.seq_len, shape.pred_len, settings)

    trained_cycles = [
        Cycle(from_micros(version.cut_off), version.details.get("windows", 0))
        for version in model_store.versions()
    ]
    due_cycles = list(
        _iter_retraining_cycles(
            window_store,
            max(trained_cycles, default=None),
            min_windows,
            timedelta(refit_days),
        )
    )
    new_versions = []
    for cycle, model in zip(
        due_cycles, map_concurrently(spark, fit_model, due_cycles), strict=True
    ):
        folder = model_store.next_folder()
        model.save(spark, folder)
        model_store.complete(folder, to_micros(cycle.at), windows=cycle.windows_so_far)
        new_versions.append((folder, *cycle))
    return create_local_df(
        spark, new_versions, "folder string, cycle_at timestamp, windows long"
    )


def _iter_retraining_cycles(
    store: WindowStore, last_trained: Cycle | None, min_windows: int, max_age: timedelta
) -> Iterator[Cycle]:
    days = store.cycles.during(last_trained and last_trained.at)
    total_windows = col("windows_so_far")
    cycles = (
        store.cycles.read(days).filter(total_windows >= max(min_windows, 1))
        if days
        else None
    )
    while cycles is not None:
        due_cycles = cycles
        if last_trained is not None:
            has_new_windows = (col("cycle_at") > last_trained.at) & (
                total_windows > last_trained.windows_so_far
            )
            is_stale = (total_windows >= 2 * last_trained.windows_so_far) | (
                col("cycle_at") >= last_trained.at + max_age
            )
            due_cycles = cycles.filter(has_new_windows & is_stale)
        if (last_trained := _get_first_cycle(due_cycles)) is None:
            return
        yield last_trained

"""Track each application's placement on the ring of sites as telemetry arrives.

Each decision depends on the application's current site, and therefore on all earlier decisions. When late data changes
an old window, the application is rolled back to its site at that time and the later windows are replayed. Decisions
that no longer apply are soft-deleted with ``withdrawn``. The job assumes that its recommendations are carried out.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    last,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    unix_micros,
    when,
)

from siteseer.functions.clock import (
    MICROS_PER_SECOND,
    floor_div,
    seconds_between,
    collect_timestamp,
)
from siteseer.functions.quality import DEFAULT_THRESHOLDS, Thresholds
from siteseer.operators import placement
from siteseer.operators.series import SeriesSpec
from siteseer.schema import CYCLE_SECONDS
from siteseer.session import materialize
from siteseer.sources.store import MutableTable, bucket_by_hour
from siteseer.streaming.runner import StreamJob, start
from siteseer.streaming.telemetry import windowed_latency

_WINDOW_KEY = ("app", "window_start")
_DECISION_COLUMNS = (*_WINDOW_KEY, "cluster_id", "latency", "migrate", "destination")

# Very long application histories are split into segments of this many windows and replayed in parallel.
STRETCH_WINDOWS = 288


def get_current_sites(decisions: DataFrame) -> DataFrame:
    """Return each application's ``first_window`` and its ``site`` after the latest decision."""
    site = max_by(coalesce("destination", "cluster_id"), "window_start")
    return decisions.groupBy("app").agg(
        F.min("window_start").alias("first_window"), site.alias("site")
    )


def decide_migrations(
    means: DataFrame, ring: DataFrame, thresholds: Thresholds, seconds: int
) -> DataFrame:
    """Compute a migration decision per window from the mean latency of the application's current cluster.

    An application starts on its ``site`` or, if that is null, on the first cluster of its first window. It advances by
    at most one site per window, so rows further along the ring are unreachable and are filtered out first.
    """
    on_ring = means.join(ring, "cluster_id")
    start_sites = on_ring.groupBy("app").agg(
        F.min("window_start").alias("_since"),
        coalesce(
            F.max("site"), F.min(struct("window_start", "cluster_id"))["cluster_id"]
        ).alias("site"),
    )
    start_positions = start_sites.join(
        ring.select(col("cluster_id").alias("site"), col("ring_no").alias("_start_no")),
        "site",
    )
    ring_distance = pmod(col("ring_no") - col("_start_no"), col("ring_size"))
    elapsed_windows = seconds_between("_since", "window_start") / seconds
    reachable = (
        on_ring.drop("site")
        .join(start_positions, "app")
        .filter(ring_distance <= elapsed_windows)
    )
    candidates = placement.apply_migration_rule(reachable, thresholds).select(
        *_DECISION_COLUMNS, "site"
    )
    if SeriesSpec.of(means, ["app"], ["window_start"]).long_keys is None:
        return _replay_migrations(candidates, ["app"]).select(*_DECISION_COLUMNS)
    segment_id = floor_div(
        unix_micros("window_start"), STRETCH_WINDOWS * seconds * MICROS_PER_SECOND
    )
    candidates = materialize(candidates.withColumn("_stretch", segment_id))
    by = ["app", "_stretch"]
    return _replay_migrations(
        candidates.drop("site").join(_compute_segment_start_sites(candidates), by), by
    ).select(*_DECISION_COLUMNS)


def _replay_migrations(
    candidates: DataFrame, by: list[str], time: str = "window_start"
) -> DataFrame:
    """Replay each group in time order from its initial ``site``, keeping only the rows of the current cluster."""
    column_names = [time, "site", "cluster_id", "destination", *by]

    def filter_current_cluster(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        current_group = site = last_window = None
        for batch in batches:
            mask = []
            for window, start_site, cluster, destination, *group in _iter_tuples(
                batch, column_names
            ):
                if group != current_group:
                    current_group = group
                    site = start_site
                    last_window = None
                mask.append(cluster == site and window != last_window)
                if mask[-1]:
                    site = site if destination is None else destination
                    last_window = window
            yield batch.filter(mask)

    ordered = candidates.repartition(*by).sortWithinPartitions(*by, time)
    return ordered.mapInArrow(filter_current_cluster, ordered.schema)


def _compute_segment_start_sites(candidates: DataFrame) -> DataFrame:
    """Return each application's ``site`` at the start of each segment.

    Each segment is collapsed into a single window that maps every starting site to its final destination after all
    the segment's migrations. Only these summaries are replayed in a single task.
    """

    def summarize_segment(migrations: pa.Table) -> pa.Table:
        latest_first = sorted(
            _iter_tuples(migrations, ["window_start", "cluster_id", "destination"]),
            reverse=True,
        )
        final_sites: dict[str, str] = {}
        for _, window in groupby(latest_first, key=lambda migration: migration[0]):
            final_sites |= {
                cluster: final_sites.get(destination, destination)
                for _, cluster, destination in window
            }
        group_values = migrations.select(["app", "_stretch", "site"]).take(
            [0] * len(final_sites)
        )
        return pa.table(
            [*group_values.columns, list(final_sites), list(final_sites.values())],
            summary_schema.names,
        )

    summary_schema = candidates.select(
        "app", "_stretch", "site", "cluster_id", "destination"
    ).schema
    summaries = (
        candidates.dropna(subset="destination")
        .groupBy("app", "_stretch")
        .applyInArrow(summarize_segment, summary_schema)
    )
    end_sites = _replay_migrations(summaries, ["app"], "_stretch").select(
        "app", "_stretch", "destination"
    )
    preceding_window = (
        Window.partitionBy("app")
        .orderBy("_stretch")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    site = coalesce(
        last("destination", ignorenulls=True).over(preceding_window), "site"
    ).alias("site")
    segments = candidates.select("app", "_stretch", "site").distinct()
    return segments.join(end_sites, ["app", "_stretch"], "left").select(
        "app", "_stretch", site
    )


def _iter_tuples(
    rows: pa.RecordBatch | pa.Table, column_names: list[str]
) -> Iterator[tuple]:
    """Iterate over the given columns as row tuples, casting timestamps to integers."""
    columns = (
        (
            rows[name].cast(pa.int64())
            if pa.types.is_timestamp(rows[name].type)
            else rows[name]
        )
        for name in column_names
    )
    return zip(*(column.to_pylist() for column in columns), strict=True)


def track_placement(
    telemetry: DataFrame,
    sites: DataFrame,
    output: str,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
    seconds: int = CYCLE_SECONDS,
    lateness: str | None = None,
    every_seconds: int | None = None,
) -> StreamJob:
    """Maintain the ``decisions`` table, with one row per application and window in which its current cluster reported.

    The ``positions`` table stores each application's current site, so a batch reads stored latencies and decisions
    only from its own earliest window onward.
    """
    latencies = MutableTable(
        telemetry.sparkSession,
        f"{output}/latencies",
        [*_WINDOW_KEY, "cluster_id"],
        bucket_by_hour("window_start"),
    )
    decisions = MutableTable(
        telemetry.sparkSession,
        f"{output}/decisions",
        _WINDOW_KEY,
        bucket_by_hour("window_start"),
    )
    positions = MutableTable(telemetry.sparkSession, f"{output}/positions", ["app"])
    ring = materialize(placement.next_site(placement.get_worker_sites(sites)))

    def read_active_decisions(hours: list[str] | None = None) -> DataFrame:
        return decisions.read(hours).filter(~col("withdrawn")).drop("withdrawn")

    def compute_decisions(means: DataFrame) -> DataFrame:
        return decide_migrations(means, ring, thresholds, seconds).withColumn(
            "withdrawn", lit(False)
        )

    def recompute_decisions(changed: DataFrame) -> DataFrame:
        earliest_window = collect_timestamp(changed, F.min("window_start"))
        is_recent = col("window_start") >= earliest_window
        is_replayed = col("window_start") >= col("_from")
        replay_starts = changed.groupBy("app").agg(F.min("window_start").alias("_from"))
        recent = read_active_decisions(decisions.during(earliest_window)).filter(
            is_recent
        )
        invalidated = materialize(
            recent.join(replay_starts, "app")
            .filter(is_replayed)
            .select(*_DECISION_COLUMNS)
        )
        # An application does not move between decisions, so the first invalidated decision gives the rollback site.
        rollback_sites = invalidated.groupBy("app").agg(
            min_by("cluster_id", "window_start").alias("_former")
        )
        site = when(
            col("first_window") < col("_from"), coalesce("_former", "site")
        ).alias("site")
        start_sites = (
            replay_starts.join(positions.read(), "app", "left")
            .join(rollback_sites, "app", "left")
            .select("app", "_from", site)
        )
        means = latencies.read(latencies.during(earliest_window)).filter(is_recent)
        means = materialize(means.join(start_sites, "app").filter(is_replayed))
        recomputed = materialize(compute_decisions(means))
        return recomputed.unionByName(
            invalidated.join(recomputed, list(_WINDOW_KEY), "left_anti").withColumn(
                "withdrawn", lit(True)
            )
        )

    def process_batch(batch: DataFrame, batch_id: str) -> None:
        changed = latencies.upsert(batch)
        if positions.exists() and changed.isEmpty():
            return
        unplaced = changed.withColumn("site", lit(None).cast("string"))
        new_decisions = decisions.upsert(
            recompute_decisions(changed)
            if positions.exists()
            else compute_decisions(unplaced)
        )
        new_positions = get_current_sites(new_decisions.filter(~col("withdrawn")))
        if positions.exists():
            joined = new_positions.join(
                positions.read().select("app", col("first_window").alias("_known")),
                "app",
                "left",
            )
            new_positions = joined.withColumn(
                "first_window", least("first_window", "_known")
            ).drop("_known")
        positions.upsert(new_positions)

    updates = windowed_latency(
        telemetry.filter(col("cluster_id").isNotNull()), seconds, lateness
    )
    means = updates.select(
        *_WINDOW_KEY, "cluster_id", col("avg_latency").alias("latency")
    )
    return StreamJob(
        start(means, output, process_batch, every_seconds, "update"),
        read_active_decisions,
    )

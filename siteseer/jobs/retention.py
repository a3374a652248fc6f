"""Retention planning for model versions and superseded outputs. Only writes a plan; nothing is deleted."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, when

from siteseer.functions.clock import SECONDS_PER_HOUR, add_seconds
from siteseer.operators.series import RunningAggregate, SeriesSpec
from siteseer.session import materialize_columns
from siteseer.sources.registry import PRODUCTION, STAGING
from siteseer.sources.store import overwrite_and_read

EXPIRED = "expired"


def with_superseded_at(commits: DataFrame) -> DataFrame:
    """Add ``superseded_at``, the time of the first later write that replaced a finished commit's output."""
    is_finished = col("committed_at").isNotNull()
    # Each replace emits a marker row that sorts just before its own commit row, so it supersedes earlier commits only.
    commit_flags = when(col("write_mode") == "replace", lit([False, True])).otherwise(
        lit([True])
    )
    events = commits.filter(is_finished).withColumn("_is_commit", explode(commit_flags))
    series_spec = SeriesSpec.of(
        events, ["output_name"], ["committed_at", "commit_id", "_is_commit"]
    )
    next_replace_at = RunningAggregate(
        "min", when(~col("_is_commit"), col("committed_at")), backward=True
    )
    finished_commits = series_spec.running(
        events, {"superseded_at": next_replace_at}
    ).filter("_is_commit")
    return finished_commits.select(*commits.columns, "superseded_at").unionByName(
        commits.filter(~is_finished), True
    )


def plan_retention(
    models: DataFrame,
    commits: DataFrame,
    output: str,
    now: datetime | None = None,
    output_hours: int = 24,
    model_hours: int = 240,
    protected_stages: Sequence[str] = (PRODUCTION, STAGING),
) -> DataFrame:
    """Write ``retention_plan``, which marks each commit and model version as expired or gives the reason to retain it.

    A commit is retained if it is unfinished, current, or was superseded at most ``output_hours`` ago. A model version
    is retained if it is in a protected stage, is its cluster's latest, produced a retained commit, or is at most
    ``model_hours`` old. ``now`` defaults to the latest timestamp in either table.
    """
    timestamps = models.select("created_at").union(commits.select("committed_at"))
    as_of = timestamps.agg(F.max("created_at")).scalar() if now is None else lit(now)
    commit_reason = (
        when(col("committed_at").isNull(), "unfinished")
        .when(col("superseded_at").isNull(), "current")
        .when(
            add_seconds("superseded_at", output_hours * SECONDS_PER_HOUR) >= as_of,
            "recent",
        )
        .otherwise(EXPIRED)
    )
    classified_commits = materialize_columns(
        with_superseded_at(commits).withColumn("reason", commit_reason)
    )

    version_key = ["cluster_id", "version_no"]
    versions_in_use = (
        classified_commits.filter(col("reason") != EXPIRED)
        .select(*version_key, lit(True).alias("_in_use"))
        .distinct()
    )
    latest_versions = models.groupBy("cluster_id").agg(
        F.max("version_no").alias("version_no"), lit(True).alias("_latest")
    )
    model_reason = (
        when(col("stage").isin(list(protected_stages)), "staged")
        .when(col("_latest"), "latest")
        .when(col("_in_use"), "in use")
        .when(
            add_seconds("created_at", model_hours * SECONDS_PER_HOUR) >= as_of, "recent"
        )
        .otherwise(EXPIRED)
    )
    versions = models.join(latest_versions, version_key, "left").join(
        versions_in_use, version_key, "left"
    )
    plan = (
        classified_commits.select(
            lit("output"), "commit_id", "output_name", "superseded_at", "reason"
        )
        .union(
            versions.select(
                lit("model"), "model_id", "cluster_id", lit(None), model_reason
            )
        )
        .toDF("item_kind", "item_id", "item_name", "superseded_at", "reason")
    )
    return overwrite_and_read(
        plan.withColumn("may_expire", col("reason") == EXPIRED),
        f"{output}/retention_plan",
    )

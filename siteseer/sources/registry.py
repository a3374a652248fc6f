"""Model registries: tables with one row per version, keyed by cluster or by model name."""

from __future__ import annotations

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    current_timestamp,
    desc,
    lit,
    when,
    xxhash64,
)

from siteseer.functions.numbers import is_finite_array
from siteseer.operators.series import top_n_per_key
from siteseer.session import create_local_df
from siteseer.sources import files
from siteseer.sources.store import BucketSpec, MutableTable

PRODUCTION = "Production"
STAGING = "Staging"
ARCHIVED = "Archived"
UNSTAGED = "None"

# Columns that a training job provides for a model shared by all nodes.
SHARED_MODEL_SCHEMA = "model_name string, weights array<double>, settings string"


def registry_table(spark: SparkSession, output: str) -> MutableTable:
    """Return the registry under a training job's output folder. Writes touch only the affected version partitions."""
    return MutableTable(
        spark,
        f"{output}/models",
        ["model_id"],
        BucketSpec("version", col("version_no").cast("string")),
    )


def _filter_eligible_models(
    models_df: DataFrame, version: int | None, stage: str | None
) -> DataFrame:
    if version is not None:
        return models_df.filter(col("version_no") == version)
    return models_df if stage is None else models_df.filter(col("stage") == stage)


def resolve_models(
    models_df: DataFrame,
    key: str,
    version: int | None = None,
    stage: str | None = PRODUCTION,
) -> DataFrame:
    """Select one model per ``key``: the pinned ``version`` if given, else the latest in ``stage`` (any if ``None``)."""
    newest_first = [desc("version_no"), desc("model_id")]
    return top_n_per_key(
        _filter_eligible_models(models_df, version, stage), [key], newest_first, 1
    ).drop("rank")


def fetch_model(
    models_df: DataFrame,
    name: str,
    version: int | None = None,
    stage: str | None = PRODUCTION,
) -> Row | None:
    """Return the shared model with the given name, selected as in :func:`resolve_models`."""
    candidates_df = _filter_eligible_models(
        models_df.filter(col("model_name") == name), version, stage
    )
    return candidates_df.orderBy(desc("version_no"), desc("model_id")).first()


def fetch_valid_model(
    models_df: DataFrame, name: str, weight_count: int, version: int | None = None
) -> Row | None:
    """Return the :func:`fetch_model` result if it has ``weight_count`` finite weights, with no version fallback."""
    model = fetch_model(
        models_df.withColumn("usable", is_finite_array("weights", weight_count)),
        name,
        version,
    )
    return model if model is not None and model.usable else None


def merge_registry_versions(
    registry: MutableTable, external_df: DataFrame, key: str
) -> DataFrame:
    """Union the stored versions with the versions of an external registry that are not stored yet.

    If version numbers conflict for a ``key``, its local versions are renumbered to follow the external ones.
    """
    if not registry.exists():
        return external_df
    stored_df = registry.read()
    new_df = registry.unseen(external_df)
    conflicts_df = new_df.join(stored_df, [key, "version_no"], "left_semi")
    offsets_df = (
        external_df.join(conflicts_df, key, "left_semi")
        .groupBy(key)
        .agg(F.max("version_no").alias("_shift"))
    )
    local_offsets_df = (
        stored_df.join(external_df, "model_id", "left_anti")
        .join(offsets_df, key)
        .select("model_id", "_shift")
    )
    shifted_version = col("version_no") + coalesce("_shift", lit(0))
    renumbered_df = (
        stored_df.join(local_offsets_df, "model_id", "left")
        .withColumn("version_no", shifted_version)
        .drop("_shift")
    )
    return renumbered_df.unionByName(new_df, allowMissingColumns=True)


def assign_next_versions(
    existing_df: DataFrame | None, models_df: DataFrame, key: str, stage: str = UNSTAGED
) -> DataFrame:
    """Convert ``models_df`` to registry rows, each numbered after the latest version of its ``key`` in ``existing_df``."""
    if existing_df is None:
        versioned_df = models_df.withColumn("version_no", lit(1))
    else:
        latest_df = existing_df.groupBy(key).agg(F.max("version_no").alias("_latest"))
        versioned_df = models_df.join(latest_df, key, "left").withColumn(
            "version_no", coalesce("_latest", lit(0)) + 1
        )
    return versioned_df.select(
        xxhash64(key, "version_no").alias("model_id"),
        key,
        "version_no",
        lit(stage).alias("stage"),
        current_timestamp().alias("created_at"),
        *[name for name in models_df.columns if name != key],
    )


def register_models(
    registry: MutableTable, models_df: DataFrame, key: str
) -> DataFrame:
    """Store each row of ``models_df`` as the next version of its ``key``, and return the stored rows."""
    return registry.upsert(
        assign_next_versions(
            registry.read() if registry.exists() else None, models_df, key
        )
    )


def register_shared_model(
    registry: MutableTable,
    name: str,
    weights: Sequence[float],
    settings: Mapping[str, object],
) -> DataFrame:
    """Register a model shared by all nodes. ``settings``, stored as JSON, holds what is needed to apply the weights."""
    row = (name, list(map(float, weights)), json.dumps(settings))
    model_df = create_local_df(registry.spark, [row], SHARED_MODEL_SCHEMA)
    return register_models(registry, model_df, "model_name")


def promote_best(scored_df: DataFrame, key: str = "model_name") -> DataFrame:
    """Add ``new_stage``, promoting each key's lowest-``loss`` model to production and archiving those it replaces."""
    order_by = [asc("loss"), desc("version_no"), desc("model_id")]
    best_df = top_n_per_key(
        scored_df.filter(col("loss").isNotNull()), [key], order_by, 1
    )
    new_stage = (
        when(col("model_id") == col("_best"), PRODUCTION)
        .when(col("_best").isNotNull() & (col("stage") == PRODUCTION), ARCHIVED)
        .otherwise(col("stage"))
    )
    joined_df = scored_df.join(
        best_df.select(key, col("model_id").alias("_best")), key, "left"
    )
    return joined_df.withColumn("new_stage", new_stage).drop("_best")


class SavedVersion(NamedTuple):
    """A saved model version. ``cut_off`` is the training data cutoff, in epoch microseconds."""

    number: int
    folder: str
    cut_off: int
    details: dict


@dataclass(frozen=True)
class ModelStore:
    """Versioned folders for models that are too large for a registry row, such as random forests."""

    spark: SparkSession
    path: str

    def next_folder(self) -> str:
        return f"{self.path}/{max(self._numbers(), default=0) + 1}"

    def complete(self, folder: str, cut_off: int, **details: object) -> None:
        """Mark ``folder`` as fully written. Until then it is not listed as a version."""
        files.write_text(
            self.spark,
            f"{folder}/version.json",
            json.dumps({"cut_off": cut_off, "details": details}),
        )

    def versions(self) -> list[SavedVersion]:
        """Return the completed versions, oldest first."""
        return [
            SavedVersion(
                number,
                folder,
                **json.loads(files.read_text(self.spark, f"{folder}/version.json")),
            )
            for number in self._numbers()
            if files.exists(
                self.spark, (folder := f"{self.path}/{number}") + "/version.json"
            )
        ]

    def _numbers(self) -> list[int]:
        return sorted(
            int(name)
            for name in files.list_names(self.spark, self.path)
            if name.isdigit()
        )

"""End-to-end pipeline from a directory of exports to a registered QoS model per cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, timestamp_micros, unix_micros

from siteseer.jobs import archive, cluster_models, ingest
from siteseer.jobs.cluster_models import (
    CLUSTER,
    DEFAULT_TRAINER,
    QOS_SAMPLES,
    SampleSettings,
)
from siteseer.models.per_key import Trainer
from siteseer.schema import FPS, LATENCY
from siteseer.session import create_local_df
from siteseer.sources.registry import register_models, registry_table, resolve_models
from siteseer.sources.store import AppendLog, MutableTable

_TRAINED_UNTIL_COL = "learned_until"
_SUMMARY_SCHEMA = "cluster_id string, archived_rows long, buckets long, version_no int, train_loss double, val_loss double"


def run_training_cycle(
    files: DataFrame | str,
    output: str,
    settings: SampleSettings = QOS_SAMPLES,
    trainer: Trainer = DEFAULT_TRAINER,
    quiet_seconds: int = 0,
) -> DataFrame:
    """Load new exports, score and archive them, resample the archive, and train and register a model per cluster.

    Each step writes its usual tables under ``output``. If the archive rejects the batch, the reason is logged to
    ``refusals``. Models record the archive watermark and are retrained whenever it advances, so a run interrupted
    after ingesting its exports is completed by the next one. Returns one row per cluster with its latest version
    (null if it has too little data to train), or an empty DataFrame if there is no new training data.
    """
    telemetry = ingest.load_telemetry(files, output, quiet_seconds=quiet_seconds)
    spark = telemetry.sparkSession
    archive_table = archive.archive_table(spark, output)
    registry = registry_table(spark, output)
    try:
        archive.score_and_archive(telemetry, output)
    except archive.BatchRejectedError as error:
        AppendLog(spark, f"{output}/refusals").append(
            create_local_df(spark, [(None, str(error))], archive.REJECTIONS_SCHEMA)
        )
    watermark_micros = archive.get_watermark_micros(archive_table)
    if watermark_micros is None or _is_trained_through(registry, watermark_micros):
        return create_local_df(spark, [], _SUMMARY_SCHEMA)
    history = (
        archive_table.read()
        .withColumnsRenamed({"latency": LATENCY, "fps": FPS})
        .withColumn("batch_no", lit(0))
    )
    model_input = archive.export_model_input(
        history, output, features=settings.measures
    )
    models = cluster_models.fit_cluster_models(
        model_input.withColumn("batch_no", lit(0)), settings, trainer
    )
    register_models(
        registry,
        models.withColumn(_TRAINED_UNTIL_COL, timestamp_micros(lit(watermark_micros))),
        CLUSTER,
    )
    latest_models = resolve_models(registry.read(), CLUSTER, stage=None)
    row_counts = model_input.groupBy(CLUSTER).agg(
        F.sum("source_rows").alias("archived_rows"), count("*").alias("buckets")
    )
    return row_counts.join(
        latest_models.select(CLUSTER, "version_no", "train_loss", "val_loss"),
        CLUSTER,
        "left",
    )


def _is_trained_through(registry: MutableTable, watermark_micros: int) -> bool:
    if (
        not registry.exists()
        or _TRAINED_UNTIL_COL not in (models := registry.read()).columns
    ):
        return False
    return not models.filter(
        unix_micros(_TRAINED_UNTIL_COL) >= watermark_micros
    ).isEmpty()

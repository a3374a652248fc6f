"""Queries over export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteseer.jobs import ingest, publishing
from siteseer.session import new_scratch_path
from siteseer.sources import exports
from siteseer.sources.tables import read_table


def export_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report each export's header layout and whether the file can be loaded."""
    return exports.validate_headers(read_table(spark, folder, "export_files"))


def export_folder_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Load typed rows from all exports with a valid header, quarantining invalid files and lines."""
    return ingest.load_exports(
        read_table(spark, folder, "export_files"), new_scratch_path(spark, "loaded")
    )


def export_tolerant_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Read exports of any layout by column name, setting unparseable values to null."""
    return ingest.salvage_exports(
        read_table(spark, folder, "export_files"), new_scratch_path(spark, "salvaged")
    )


def export_telemetry_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid export lines into the telemetry table with their load order, application and export time."""
    return ingest.load_telemetry(
        read_table(spark, folder, "export_files"), new_scratch_path(spark, "telemetry")
    )


def reactive_qos_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the mean latency per cluster and the worst cluster from each application's latest export."""
    export_files = read_table(spark, folder, "export_files")
    return publishing.publish_observed_latency(
        export_files, new_scratch_path(spark, "published")
    )

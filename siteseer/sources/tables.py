"""Input table schemas and readers. Each table is a Parquet file or folder ``<table>.parquet`` under a common folder."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from siteseer.schema import CHANNELS, DEFAULT_SPEC, MEASURES


def _double_columns_ddl(names: Iterable[str]) -> str:
    return ", ".join(f"{name} double" for name in names)


SCHEMAS = {
    "metric_samples": (
        "ts timestamp, metric string, cluster_id string, label_set map<string,string>, sample_value double"
    ),
    "telemetry": ", ".join(
        f"{name} {data_type.simpleString()}"
        for name, data_type in DEFAULT_SPEC.types.items()
    ),
    "export_files": "file_path string, app string, modified_at timestamp, file_text string",
    "qos_history": f"batch_no bigint, ts timestamp, cluster_id string, {_double_columns_ddl(MEASURES)}",
    "node_series": f"reading_id bigint, ts timestamp, node string, {_double_columns_ddl(CHANNELS)}",
    "forecast_log": (
        "run_id string, app string, model_name string, logged_at timestamp, step int, target_epoch bigint, "
        "cluster_id string, predicted_latency double"
    ),
    "tracker_runs": (
        "run_id string, experiment string, run_name string, start_time bigint, end_time bigint, run_status string, "
        "metrics map<string,double>, params map<string,string>, run_tags map<string,string>"
    ),
    "cluster_models": (
        "model_id bigint, cluster_id string, version_no int, stage string, created_at timestamp, "
        "weights array<double>, scale_min array<double>, scale_max array<double>"
    ),
    "shared_models": "model_id bigint, model_name string, version_no int, stage string, weights array<double>",
    "sites": "site_id string, list_position bigint, display_name string, description string, cluster_type string",
    "deployed_services": "service_id string, site_id string, service_name string",
    "node_hosts": "hostname string, node_index bigint",
    "output_commits": (
        "commit_id bigint, output_name string, write_mode string, committed_at timestamp, size_bytes bigint, "
        "cluster_id string, version_no int"
    ),
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table with its declared schema, which avoids a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, name) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream that processes each file once, regardless of its age."""
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # A file stream source requires a folder or a glob. This glob matches the table whether it is a file or a folder.
    return reader.parquet(f"{folder}/{{{name}}}.parquet")

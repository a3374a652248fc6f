"""Job outputs: plain Parquet or CSV folders that contain only the current result.

:func:`overwrite_and_read` replaces an output, an :class:`AppendLog` adds a folder per batch, and a :class:`MutableTable`
supports join-based upserts that rewrite only the affected buckets (partition folders). An output supports one writer
at a time. As with any overwrite, a DataFrame that was loaded before its files were replaced must be reloaded.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    explode,
    lit,
    lpad,
    pmod,
    sequence,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    xxhash64,
)
from pyspark.sql.types import StringType, StructField, StructType

from siteseer.functions.clock import (
    SECONDS_PER_HOUR,
    MICROS_PER_SECOND,
    floor_div,
    floor_multiple,
    utc_date,
)
from siteseer.operators.series import join_null_safe, sort_series
from siteseer.session import SMALL_ROW_GROUPS, materialize
from siteseer.sources import files, staging

# Spark writes no schema for CSV or for an empty partitioned folder, so each output records its schema in this file.
_SCHEMA_FILE = "_schema.json"
_BATCH_COLUMN = "batch"
_MANY_BUCKETS_THRESHOLD = 8


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source and its options."""

    name: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)


PARQUET = FileFormat()
_LARGE_ROW_PARQUET = FileFormat("parquet", SMALL_ROW_GROUPS | {"compression": "zstd"})


def csv_format(separator: str = ",") -> FileFormat:
    """Return a CSV format with a header, no whitespace trimming, and second-precision UTC timestamps."""
    options = {
        "header": "true",
        "sep": separator,
        "timeZone": "UTC",
        "timestampFormat": "yyyy-MM-dd HH:mm:ss",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    }
    return FileFormat("csv", options)


def write_table(
    df: DataFrame,
    path: str,
    file_format: FileFormat = PARQUET,
    partition_by: Sequence[str] = (),
) -> None:
    """Write to a folder that does not exist yet, with a subfolder per value of ``partition_by``."""
    df.write.format(file_format.name).options(**file_format.options).partitionBy(
        *partition_by
    ).save(path)


def _write_schema_file(
    df: DataFrame,
    folder: str,
    file_format: FileFormat = PARQUET,
    levels: Sequence[str] = (),
) -> None:
    metadata = {
        "schema": df.schema.jsonValue(),
        "format": asdict(file_format),
        "levels": list(levels),
    }
    files.write_text(df.sparkSession, f"{folder}/{_SCHEMA_FILE}", json.dumps(metadata))


def read_stored(
    spark: SparkSession, path: str, subfolders: Collection[str] | None = None
) -> DataFrame:
    """Read an output, or only the given subfolders, with the schema it was written with."""
    if not files.exists(spark, f"{path}/{_SCHEMA_FILE}"):
        raise FileNotFoundError(f"Nothing has been stored at {path}.")
    metadata = json.loads(files.read_text(spark, f"{path}/{_SCHEMA_FILE}"))
    schema = StructType.fromJson(metadata["schema"])
    file_format = FileFormat(**metadata["format"])
    partition_fields = [StructField(name, StringType()) for name in metadata["levels"]]
    reader = spark.read.format(file_format.name).options(
        basePath=path, **file_format.options
    )
    folders = (
        [path] if subfolders is None else [f"{path}/{name}" for name in subfolders]
    )
    return (
        reader.schema(StructType([*schema, *partition_fields]))
        .load(folders)
        .select(*schema.names)
    )


def overwrite(
    df: DataFrame,
    path: str,
    file_format: FileFormat = PARQUET,
    partition_by: Sequence[str] = (),
) -> None:
    """Overwrite the output at ``path`` with ``df``, archiving the previous contents."""
    spark = df.sparkSession
    staging_path = staging.new_staging_path(path)
    write_table(df, staging_path, file_format, partition_by)
    _write_schema_file(df, staging_path, file_format)
    staging.publish(spark, staging_path, path, staging.list_spark_outputs(spark, path))


def overwrite_and_read(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet with :func:`overwrite`, and return the stored rows."""
    overwrite(df, path)
    return read_stored(df.sparkSession, path)


def write_per_key(df: DataFrame, path: str, key: str) -> None:
    """Overwrite the output at ``path`` with CSV partitioned by ``key`` and sorted by time. ``df`` is read three times."""
    overwrite(sort_series(df, [key], rows=df.count()), path, csv_format(), [key])


class BucketSpec(NamedTuple):
    """Partitions an output into ``<name>=<label>`` folders, so that a job can read only the ones it needs."""

    name: str
    label: Column

    def of(self, df: DataFrame) -> list[str]:
        """Return the sorted, distinct bucket labels in ``df``."""
        return sorted(label for (label,) in df.select(self.label).distinct().collect())


def bucket_by_day(time_col: str) -> BucketSpec:
    """Partition by UTC day. Rows with a null timestamp are assigned to 1970-01-01."""
    return BucketSpec(
        "day", utc_date(coalesce(time_col, timestamp_seconds(lit(0)))).cast("string")
    )


def bucket_by_hour(time_col: str) -> BucketSpec:
    hour = pmod(
        floor_div(
            coalesce(unix_micros(time_col), lit(0)),
            SECONDS_PER_HOUR * MICROS_PER_SECOND,
        ),
        24,
    )
    return BucketSpec(
        "hour",
        concat_ws(
            "T", bucket_by_day(time_col).label, lpad(hour.cast("string"), 2, "0")
        ),
    )


def bucket_by_hash(column: str, num_buckets: int) -> BucketSpec:
    return BucketSpec("shard", pmod(xxhash64(column), num_buckets).cast("string"))


def get_affected_hours(
    changes_df: DataFrame, margin_seconds: int, time_col: str = "ts"
) -> list[str]:
    """Return the hour buckets within ``margin_seconds`` of any changed row, skipping gaps between late and other rows."""
    micros = unix_micros(time_col)
    margin_micros = margin_seconds * MICROS_PER_SECOND
    hour_micros = SECONDS_PER_HOUR * MICROS_PER_SECOND
    hour_starts_df = changes_df.select(
        explode(
            sequence(
                floor_multiple(micros - margin_micros, hour_micros),
                micros + margin_micros,
                lit(hour_micros),
            )
        )
    )
    return bucket_by_hour(time_col).of(
        hour_starts_df.distinct().select(
            timestamp_micros(hour_starts_df[0]).alias(time_col)
        )
    )


@dataclass(frozen=True, eq=False)
class _BucketedOutput:
    spark: SparkSession
    path: str
    keys: Sequence[str] = ()
    buckets: BucketSpec | None = None

    def exists(self) -> bool:
        staging.apply_pending_commit(self.spark, self.path)
        return files.exists(self.spark, f"{self.path}/{_SCHEMA_FILE}")

    def read(self, labels: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given buckets. Other buckets are pruned without being listed."""
        staging.apply_pending_commit(self.spark, self.path)
        if labels is None:
            return read_stored(self.spark, self.path)
        existing_folders = [
            name
            for name in self._folders(labels)
            if files.exists(self.spark, f"{self.path}/{name}")
        ]
        return read_stored(self.spark, self.path, existing_folders)

    def during(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> list[str]:
        """Return the labels of the stored day or hour buckets that overlap ``[start, end]``, oldest first."""
        lower, upper = (
            bound and bound.astimezone(UTC).isoformat() for bound in (start, end)
        )
        labels = sorted(
            name.partition("=")[2]
            for name in staging.list_spark_outputs(self.spark, self.path)
        )
        return [
            label
            for label in labels
            if (lower or label)[: len(label)] <= label <= (upper or label)
        ]

    def unseen(self, df: DataFrame, labels: Collection[str] | None = None) -> DataFrame:
        """Return the rows of ``df`` whose key is not stored yet. If ``labels`` is given, check only those buckets."""
        if not self.exists():
            return df
        return join_null_safe(
            df, self.read(labels).select(*self.keys), self.keys, "left_anti"
        )

    def _folders(self, labels: Collection[str]) -> list[str]:
        return [f"{self.buckets.name}={label}" for label in labels]

    def _draft(
        self, df: DataFrame, in_ranges: bool = False, **subpartitions: Column
    ) -> str:
        """Write ``df`` to a staging folder. Rebalancing writes one file per small bucket and splits large buckets.

        It would send many small buckets to one task. ``in_ranges`` range-partitions them instead, but reads ``df`` twice.
        """
        staging_path = staging.new_staging_path(self.path)
        output_df = df
        partition_cols = list(subpartitions)
        if self.buckets is not None:
            output_df = df.withColumn(*self.buckets)
            bucket_col = self.buckets.name
            output_df = (
                sort_series(output_df, [bucket_col], self.keys)
                if in_ranges
                else output_df.hint("rebalance", bucket_col)
            )
            partition_cols.insert(0, bucket_col)
        write_table(
            output_df.withColumns(subpartitions),
            staging_path,
            partition_by=partition_cols,
        )
        _write_schema_file(df, staging_path, levels=partition_cols)
        return staging_path


class AppendLog(_BucketedOutput):
    """An append-only output with one ``batch=<tag>`` folder per write and bucket. ``keys`` identify a row."""

    def append(self, df: DataFrame, tag: str | None = None) -> DataFrame:
        """Append the rows and return them as stored. A batch replayed with the same ``tag`` replaces its earlier write."""
        tag = tag or staging.generate_unique_name()
        staging_path = self._draft(df, **{_BATCH_COLUMN: lit(tag)})
        folders = staging.list_spark_outputs(self.spark, staging_path)
        folders = (
            folders
            if self.buckets is None
            else [f"{bucket}/{_BATCH_COLUMN}={tag}" for bucket in folders]
        )
        staging.publish(self.spark, staging_path, self.path, folders)
        return read_stored(self.spark, self.path, folders)

    def insert_new(
        self, df: DataFrame, labels: Collection[str] | None = None
    ) -> DataFrame:
        """Append and return only the :meth:`unseen` rows, so that rerunning a job creates no duplicates."""
        return self.append(self.unseen(df, labels))

    def has_batch(self, tag: str, labels: Collection[str] = ()) -> bool:
        """Return whether rows were appended under ``tag``. If the log has buckets, only the given ones are searched."""
        folders = (
            [self.path]
            if self.buckets is None
            else [f"{self.path}/{name}" for name in self._folders(labels)]
        )
        return self.exists() and any(
            files.exists(self.spark, f"{folder}/{_BATCH_COLUMN}={tag}")
            for folder in folders
        )


class MutableTable(_BucketedOutput):
    """An output that supports upserts. ``keys`` identify a row, and a key must never move to another bucket."""

    def replace(self, df: DataFrame, labels: Collection[str] | None = None) -> None:
        """Overwrite the whole table, or only the given buckets, which must cover every row of ``df``."""
        self._publish(self._draft(df), labels)

    def upsert(self, df: DataFrame) -> DataFrame:
        """Insert or replace rows by key, and return them. The operation is idempotent."""
        updates_df = materialize(df)
        labels = self.buckets and self.buckets.of(updates_df)
        merged_df = self._with_kept(updates_df, updates_df, labels)
        self._publish(
            self._draft(
                merged_df, in_ranges=len(labels or ()) > _MANY_BUCKETS_THRESHOLD
            ),
            labels,
        )
        return updates_df

    def upsert_bulky(self, df: DataFrame, keys_df: DataFrame) -> DataFrame:
        """Like :meth:`upsert`, but for megabyte-sized rows, which are written without materializing or shuffling them.

        ``keys_df`` must be cheap to read, and hold the keys of the same rows and the columns that determine their buckets.
        """
        labels = self.buckets and self.buckets.of(keys_df)
        staging_path = staging.new_staging_path(self.path)
        merged_df = self._with_kept(df, keys_df, labels)
        partition_exprs = dict([self.buckets] if self.buckets else [])
        write_table(
            merged_df.withColumns(partition_exprs),
            staging_path,
            _LARGE_ROW_PARQUET,
            list(partition_exprs),
        )
        _write_schema_file(merged_df, staging_path, levels=list(partition_exprs))
        self._publish(staging_path, labels)
        return join_null_safe(
            self.read(labels), keys_df.select(*self.keys), self.keys, "left_semi"
        )

    def _with_kept(
        self, df: DataFrame, keys_df: DataFrame, labels: Collection[str] | None
    ) -> DataFrame:
        if not self.exists():
            return df
        unchanged_df = join_null_safe(
            self.read(labels), keys_df.select(*self.keys), self.keys, "left_anti"
        )
        return df.unionByName(unchanged_df, allowMissingColumns=True)

    def _publish(self, staging_path: str, labels: Collection[str] | None) -> None:
        superseded = (
            staging.list_spark_outputs(self.spark, self.path)
            if labels is None
            else self._folders(labels)
        )
        staging.publish(self.spark, staging_path, self.path, superseded)


def compute_content_hash(df: DataFrame) -> str:
    """Return a fingerprint of the rows in ``df`` that does not depend on their order."""
    count, checksum = df.agg(
        F.count("*"), F.sum(xxhash64(*df.columns).cast("decimal(38)"))
    ).first()
    return f"{count}_{checksum}"


def append_new_rows(
    df: DataFrame,
    path: str,
    keys: Sequence[str],
    time_col: str,
    since: datetime | None = None,
) -> DataFrame:
    """Append rows with new keys to a day-partitioned log and return the whole log. No row may predate ``since``."""
    log = AppendLog(df.sparkSession, path, keys, bucket_by_day(time_col))
    log.insert_new(df, log.during(since))
    return log.read()

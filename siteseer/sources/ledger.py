"""Ingestion state of delivered files, used to process each version of a file exactly once.

A file name does not show whether the file is complete, so the ledger tracks each file's size and modification time.
When either changes, the file is reprocessed and all rows from its previous version are removed. However often a file
was read while partially written, the outputs converge to those of a single run over the complete folder. A job that
mirrors its folder also removes the rows of deleted files, so a renamed file is not counted under both names.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    current_timestamp,
    explode,
    explode_outer,
    lit,
)

from siteseer.operators.cleaning import union_frames
from siteseer.operators.series import join_null_safe
from siteseer.session import materialize, materialize_columns
from siteseer.sources.landing import find_deleted_files
from siteseer.sources.store import MutableTable, bucket_by_day

INTERRUPTED = "interrupted"

_FILE_STATE_COLUMNS = ("file_path", "modified_at", "size_bytes")

DeriveCallback = Callable[[Sequence[str]], object]


class FileLedger:
    """A job's ``files`` table: one row per file with its latest state, and the ``problem`` if it could not be read.

    The ``buckets`` column lists the output buckets that may contain rows from the file.
    """

    def __init__(self, spark: SparkSession, output: str) -> None:
        self.table = MutableTable(
            spark, f"{output}/files", ["file_path"], bucket_by_day("landed_at")
        )

    def due(self, listing_df: DataFrame) -> DataFrame:
        """Return the listed files that are new, have changed, or previously failed."""
        if not self.table.exists():
            return listing_df
        processed_df = self.table.read().filter(col("problem").isNull())
        return join_null_safe(
            listing_df,
            processed_df.select(*_FILE_STATE_COLUMNS),
            _FILE_STATE_COLUMNS,
            "left_anti",
        )

    def has_news(self, files_df: DataFrame) -> bool:
        """Return whether reading the pending files produced anything other than already recorded problems."""
        if not self.table.exists():
            return True
        join_keys = [*_FILE_STATE_COLUMNS, "problem"]
        return not join_null_safe(
            files_df, self.table.read().select(*join_keys), join_keys, "left_anti"
        ).isEmpty()

    def take_up(
        self,
        files_df: DataFrame,
        outputs: Mapping[MutableTable, DataFrame],
        update_derived: DeriveCallback = lambda _: None,
    ) -> None:
        """Replace the rows of these files in each table of ``outputs``, matching on ``file_path``.

        ``update_derived`` is called with the changed buckets to refresh downstream data. Each output is read twice.
        The files are marked as interrupted before the first write and as done after the last, so the next run cleans
        up after a run that fails in between, even if the files have changed again.
        """
        entries_df = materialize(self._entries(files_df, outputs))
        self._replace_rows(entries_df, outputs, update_derived)
        self.table.upsert(entries_df)

    def withdraw_gone(
        self,
        listing_df: DataFrame,
        tables: Sequence[MutableTable],
        update_derived: DeriveCallback = lambda _: None,
    ) -> None:
        """Remove the rows of files no longer in ``listing_df`` from ``tables``, then drop their ledger entries.

        Only affected buckets are rewritten. A failed run is recoverable as in :meth:`take_up`, even if a file reappears.
        """
        if (
            not self.table.exists()
            or self.table.read().join(listing_df, "file_path", "left_anti").isEmpty()
        ):
            return
        deleted_df = materialize(
            find_deleted_files(
                materialize_columns(listing_df.select("file_path")), self.table.read()
            )
        )
        if days := self.table.buckets.of(deleted_df):
            self._replace_rows(
                deleted_df,
                {table: table.read([]) for table in tables if table.exists()},
                update_derived,
            )
            self.table.replace(
                self.table.read(days).join(deleted_df, "file_path", "left_anti"), days
            )

    def _replace_rows(
        self,
        entries_df: DataFrame,
        outputs: Mapping[MutableTable, DataFrame],
        update_derived: DeriveCallback,
    ) -> None:
        labels = [
            label
            for (label,) in entries_df.select(explode("buckets")).distinct().collect()
        ]
        if labels:
            self.table.upsert(entries_df.withColumn("problem", lit(INTERRUPTED)))
        for table, df in outputs.items():
            if table.exists():
                df = df.unionByName(
                    table.read(labels).join(entries_df, "file_path", "left_anti")
                )
            table.replace(df, labels)
        update_derived(labels)

    def _entries(
        self, files_df: DataFrame, outputs: Mapping[MutableTable, DataFrame]
    ) -> DataFrame:
        bucket_dfs = [
            df.select("file_path", table.buckets.label.alias("_label"))
            for table, df in outputs.items()
        ]
        bucket_dfs.append(
            files_df.select("file_path", lit(None).cast("timestamp").alias("landed_at"))
        )
        if self.table.exists():
            existing_df = self.table.read().join(files_df, "file_path", "left_semi")
            bucket_dfs.append(
                existing_df.select(
                    "file_path", "landed_at", explode_outer("buckets").alias("_label")
                )
            )
        landed_at = coalesce(F.max("landed_at"), current_timestamp()).alias("landed_at")
        file_buckets_df = (
            union_frames(bucket_dfs)
            .groupBy("file_path")
            .agg(landed_at, collect_set("_label").alias("buckets"))
        )
        return files_df.join(file_buckets_df, "file_path")

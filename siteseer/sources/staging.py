"""Crash-safe staged commits to an output folder that never delete data.

Spark's overwrite mode deletes the previous output, which is lost if the write then fails. Here Spark writes to a
staging folder instead. Only after that write completes are the superseded files archived and the new files moved in.
Staged and superseded files are kept next to the output, in ``_siteseer/<output name>``, for users to restore or expire.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from siteseer.sources import files

WORK_FOLDER = "_siteseer"

_SUPERSEDES_MANIFEST = "_supersedes.json"
_MOVE_LOCK = threading.Lock()


def _work_folder(path: str) -> str:
    parent, slash, name = path.rstrip("/").rpartition("/")
    return f"{parent}{slash}{WORK_FOLDER}/{name}"


def generate_unique_name() -> str:
    """Return a unique folder name that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def new_staging_path(path: str) -> str:
    """Return a new folder path for staging a change to the output at ``path``."""
    return f"{_work_folder(path)}/drafts/{generate_unique_name()}"


def list_spark_outputs(spark: SparkSession, path: str) -> list[str]:
    """List the names of an output's data files and partition folders. Other entries are treated as user-owned."""
    apply_pending_commit(spark, path)
    return [
        name
        for name in files.list_names(spark, path)
        if name.startswith("part-") or "=" in name
    ]


def publish(
    spark: SparkSession, draft: str, path: str, supersedes: Iterable[str] = ()
) -> None:
    """Commit the staging folder ``draft`` to ``path``, first archiving the entries and marker files it supersedes."""
    apply_pending_commit(spark, path)
    if not files.exists(spark, path):
        files.move(spark, draft, path)
        return
    markers = [name for name in files.list_names(spark, draft) if name.startswith("_")]
    files.write_text(
        spark, f"{draft}/{_SUPERSEDES_MANIFEST}", json.dumps([*markers, *supersedes])
    )
    files.move(spark, draft, f"{_work_folder(path)}/pending")
    apply_pending_commit(spark, path)


def apply_pending_commit(spark: SparkSession, path: str) -> None:
    """Apply an output's pending commit, if any. An interrupted commit resumes where it left off."""
    work_dir = _work_folder(path)
    pending_dir = f"{work_dir}/pending"
    archive_dir = f"{work_dir}/superseded/{generate_unique_name()}"
    with _MOVE_LOCK:
        if not files.exists(spark, pending_dir):
            return
        if files.exists(
            spark, manifest_path := f"{pending_dir}/{_SUPERSEDES_MANIFEST}"
        ):
            for name in json.loads(files.read_text(spark, manifest_path)):
                if files.exists(spark, f"{path}/{name}"):
                    files.move(spark, f"{path}/{name}", f"{archive_dir}/{name}")
            files.move(spark, manifest_path, f"{archive_dir}/{_SUPERSEDES_MANIFEST}")
        _move_content(spark, pending_dir, path)
        files.move(spark, pending_dir, f"{archive_dir}/_draft")


def _move_content(spark: SparkSession, source: str, target: str) -> None:
    """Merge ``source`` into ``target``. Markers such as ``_SUCCESS`` move last, so they never mark a partial folder."""
    for name in sorted(
        files.list_names(spark, source), key=lambda name: name.startswith("_")
    ):
        move = _move_content if files.exists(spark, f"{target}/{name}") else files.move
        move(spark, f"{source}/{name}", f"{target}/{name}")

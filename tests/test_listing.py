"""Tests for listing large or partly inaccessible landing folders. All failures are simulated."""

from __future__ import annotations

import os

import pytest
from pyarrow import fs
from pyspark.sql.functions import spark_partition_id

from siteseer.jobs import ingest
from siteseer.sources import landing
from tests.support import rows, stored
from tests.test_landing import make_export_text


def test_metadata_lookups_for_large_folder_are_spread_across_partitions(
    spark, tmp_path
):
    (large_dir := tmp_path / "cam" / "run_at_1" / "parts").mkdir(parents=True)
    for i in range(800):
        (large_dir / f"{i}.csv").write_text("x" * i)
    listing = rows(
        landing.list_files(spark, str(tmp_path)).select(
            "size_bytes", "file_path", spark_partition_id()
        )
    )
    assert [row[:2] for row in listing] == [
        (i, f"cam/run_at_1/parts/{i}.csv") for i in range(800)
    ]
    assert len({row[2] for row in listing}) == 8


def test_folder_and_symlink_errors_are_reported_without_blocking_valid_files(
    spark, tmp_path
):
    (app_dir := tmp_path / "landing" / "cam").mkdir(parents=True)
    (app_dir / "good.csv").write_text(make_export_text((60, "a", 0.5)))
    (app_dir / os.fsdecode(b"\xff.csv")).touch()
    (app_dir / "dangling.csv").symlink_to(app_dir / "absent")
    (app_dir / "up").symlink_to(app_dir.parent)
    # Exceed the OS path length limit so that listing fails even when running as root.
    current_fd = os.open(app_dir, os.O_RDONLY)
    for _ in range(18):
        os.mkdir("d" * 250, dir_fd=current_fd)
        parent_fd = current_fd
        current_fd = os.open("d" * 250, os.O_RDONLY, dir_fd=current_fd)
        os.close(parent_fd)
    os.close(current_fd)

    assert rows(
        ingest.salvage_exports(str(app_dir.parent), str(tmp_path)), "file_path"
    ) == [("cam/good.csv",)]
    skipped_files = [
        (path.rpartition("/")[2], reason)
        for path, reason in rows(stored(spark, tmp_path / "skipped_files"))
    ]
    missing_files = [
        ("dangling.csv", landing.FILE_MISSING),
        (f"{landing.REPLACEMENT_CHAR}.csv", landing.FILE_MISSING),
    ]
    assert sorted(skipped_files) == [
        (landing.UNLISTED_FILES_GLOB, landing.FOLDER_LISTING_FAILED),
        *missing_files,
    ]


def test_walk_returns_paths_and_sizes_on_non_local_filesystem(tmp_path):
    for name in (
        "top/a.csv",
        "top/cam/deep/b.csv",
        f"top/cam/{landing.WORK_FOLDER}/draft.csv",
    ):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text("abc")
    filesystem = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    listing = sorted(
        (path, size)
        for path, _, _, size in landing._walk(filesystem, "top", recursive=True)
    )
    assert listing == [("top/a.csv", 3), ("top/cam/deep/b.csv", 3)]
    assert list(landing._walk(filesystem, "absent", recursive=True)) == []


@pytest.mark.parametrize(
    ("modified", "now", "wait"),
    [
        (100, 100.5, 1.5),
        (100, 102, 0),
        (100.25, 100.5, 0),
        (101, 100, 3),
        (900, 100, 0),
    ],
)
def test_only_recent_whole_second_mtime_requires_wait(modified, now, wait):
    assert landing.seconds_until_mtime_stable(int(modified * 1e6), now) == wait

"""Tests for export directory scans and scratch paths."""

from __future__ import annotations

import os
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import lit, replace

from siteseer.session import checkpoint_root, new_scratch_path
from siteseer.sources import exports
from siteseer.sources.tables import read_table
from tests.support import assert_same_rows, rows


def test_directory_scan_matches_export_files_table(spark, odd_dir, tmp_path):
    files = read_table(spark, str(odd_dir), "export_files")
    files = files.withColumn(
        "file_path", replace("file_path", lit("/m."), lit("/a copy 100%."))
    )
    landing_dir = tmp_path / "landing zone"
    for row in files.toArrow().to_pylist():
        file = landing_dir / row["file_path"]
        file.parent.mkdir(parents=True)
        # Simulate an unreadable file with invalid UTF-8 bytes.
        file.write_bytes(
            b"\xff\xfe" if row["file_text"] is None else row["file_text"].encode()
        )
        os.utime(file, (0, row["modified_at"].timestamp()))
    scanned = exports.scan_folder(spark, f"{landing_dir}/").select(*files.columns)
    assert_same_rows(scanned.toArrow(), exports.filter_csv_files(files).toArrow())


def test_scanning_missing_directory_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="does not exist"):
        exports.scan_folder(spark, str(tmp_path / "absent"))


@pytest.mark.parametrize(
    "scan",
    [
        exports.scan_strict,
        exports.scan_tolerant,
        lambda files: [exports.read_latencies(files)],
    ],
)
def test_large_file_threshold_does_not_change_results(
    spark, odd_dir, monkeypatch, scan
):
    files = read_table(spark, str(odd_dir), "export_files")
    expected_outputs = [output.toArrow() for output in scan(files)]
    monkeypatch.setattr(exports, "LARGE_FILE_BYTES", 1_500)
    for output, expected in zip(scan(files), expected_outputs, strict=True):
        assert_same_rows(output.toArrow(), expected)


@pytest.mark.parametrize("scan", [exports.scan_strict, exports.scan_tolerant])
def test_scan_reads_each_file_once_for_all_outputs(spark, odd_dir, monkeypatch, scan):
    files = read_table(spark, str(odd_dir), "export_files")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    monkeypatch.setattr(exports, "LARGE_FILE_BYTES", 1_500)
    assert all(
        rows(output) for output in scan(files.mapInArrow(count_rows, files.schema))
    )
    assert rows_read.value == files.count()


def test_scratch_paths_are_unique_and_under_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in new_scratch_path(spark, "trial")
    assert new_scratch_path(spark, "trial") != new_scratch_path(spark, "trial")


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=context, conf={}))

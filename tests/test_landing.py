"""Tests for ingesting partially written, unreadable and oversized landing files. All failures are simulated."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from siteseer.jobs import ingest
from siteseer.session import create_local_df, materialize
from siteseer.sources import exports, landing
from siteseer.streaming.landing import decide_landed_files
from siteseer.streaming.telemetry import ingest_exports
from tests.builders import make_edge_cloud_topology
from tests.support import assert_same_rows, rows, stopping_before, stored

HEADER = ";".join(exports.get_header_layouts()["full"])
DAY_SECONDS = 86_400


def make_export_text(*readings: tuple[int, str, float]) -> str:
    return "\n".join(
        [
            HEADER,
            *(
                f"{ts};{cluster};p;;;;;;{latency};;;;;;;"
                for ts, cluster, latency in readings
            ),
            "",
        ]
    )


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "landing" / "cam").mkdir(parents=True)
    return tmp_path / "landing"


def write_landing_file(folder, name, text, mtime=None):
    path = folder / "cam" / f"{name}.csv"
    path.write_text(text)
    os.utime(path, None if mtime is None else (mtime, mtime))


def run_job(spark, job, folder, output, **settings):
    if job is decide_landed_files:
        return job(
            str(folder), *make_edge_cloud_topology(spark), str(output), **settings
        ).finish()
    if job is ingest_exports:
        return job(str(folder), str(output), **settings).finish()
    return job(str(folder), str(output), **settings).drop("row_id")


@pytest.mark.parametrize(
    ("job", "side_table"),
    [
        (decide_landed_files, "latencies"),
        (ingest_exports, "rejected_files"),
        (ingest.load_telemetry, "quarantine"),
    ],
)
def test_incremental_load_of_partial_files_matches_full_load_after_restart(
    spark, folder, tmp_path, job, side_table
):
    full_text = make_export_text((60, "a", 0.125), (90, "a", 0.875), (90, "b", 0.25))
    write_landing_file(folder, "empty", "", 10)
    write_landing_file(folder, "torn", full_text[: full_text.index("0.875") + 3], 20)
    write_landing_file(
        folder, "steady", make_export_text((2 * DAY_SECONDS, "a", 0.5)), 5
    )
    write_landing_file(
        folder,
        "rewritten",
        make_export_text((2 * DAY_SECONDS, "a", 0.75), (120, "b", 0.01)),
        30,
    )
    run_job(spark, job, folder, tmp_path / "steps")

    write_landing_file(
        folder, "rewritten", make_export_text((5 * DAY_SECONDS, "b", 0.02)), DAY_SECONDS
    )
    with stopping_before("files", write=2):
        run_job(spark, job, folder, tmp_path / "steps")

    write_landing_file(folder, "empty", full_text, 2 * DAY_SECONDS)
    write_landing_file(folder, "torn", full_text, 20)
    write_landing_file(
        folder,
        "rewritten",
        make_export_text((7 * DAY_SECONDS, "a", 0.03)),
        3 * DAY_SECONDS,
    )
    incremental_df, full_load_df = (
        run_job(spark, job, folder, tmp_path / name) for name in ("steps", "fresh")
    )
    assert rows(incremental_df) == rows(full_load_df) and len(rows(full_load_df)) >= 5
    assert rows(stored(spark, tmp_path / "steps" / side_table)) == rows(
        stored(spark, tmp_path / "fresh" / side_table)
    )
    assert rows(stored(spark, tmp_path / "steps" / "files"), "problem") == [(None,)] * 4


@pytest.mark.parametrize(
    "job", [decide_landed_files, ingest_exports, ingest.load_telemetry]
)
def test_mirror_mode_matches_full_load_after_renames_and_deletes(
    spark, folder, tmp_path, job
):
    write_landing_file(folder, "first", make_export_text((60, "a", 0.125)), 10)
    write_landing_file(folder, "revision", make_export_text((60, "a", 0.875)), 20)
    write_landing_file(
        folder, "upload", make_export_text((2 * DAY_SECONDS, "b", 0.5)), 2 * DAY_SECONDS
    )
    run_job(spark, job, folder, tmp_path / "steps", mirror=True)

    (folder / "cam" / "revision.csv").unlink()
    (folder / "cam" / "upload.csv").rename(folder / "cam" / "final.csv")
    incremental_df, full_load_df = (
        run_job(spark, job, folder, tmp_path / name, mirror=True)
        for name in ("steps", "fresh")
    )
    assert rows(incremental_df) == rows(full_load_df) and len(rows(full_load_df)) == 2
    assert rows(stored(spark, tmp_path / "steps" / "files"), "file_path") == [
        ("cam/final.csv",),
        ("cam/first.csv",),
    ]


def test_only_mirror_mode_propagates_deletes_and_restored_file_reloads_after_restart(
    spark, folder, tmp_path
):
    def load_and_count(**settings):
        return ingest.load_telemetry(str(folder), str(tmp_path), **settings).count()

    write_landing_file(folder, "m", make_export_text((60, "a", 0.5)), 10)
    load_and_count()
    (folder / "cam" / "m.csv").unlink()
    assert load_and_count() == 1
    with stopping_before("files", write=2):
        load_and_count(mirror=True)
    assert stored(spark, tmp_path / "telemetry").count() == 0
    write_landing_file(folder, "m", make_export_text((60, "a", 0.5)), 10)
    assert load_and_count(mirror=True) == 1


def test_files_are_not_marked_deleted_when_folder_listing_fails(spark):
    def make_paths_df(*paths):
        return create_local_df(spark, zip(paths), "file_path string")

    known_df = make_paths_df(
        "a/kept.csv", "a/gone.csv", "b/closed.csv", "b/c/closed.csv", "bb/gone.csv"
    )
    listing_df = make_paths_df("a/kept.csv", f"b/{landing.UNLISTED_FILES_GLOB}")
    assert rows(landing.find_deleted_files(listing_df, known_df)) == [
        ("a/gone.csv",),
        ("bb/gone.csv",),
    ]
    assert (
        rows(
            landing.find_deleted_files(
                make_paths_df(landing.UNLISTED_FILES_GLOB), known_df
            )
        )
        == []
    )


def test_ingest_waits_for_quiet_period_and_noop_run_writes_nothing(
    spark, folder, tmp_path
):
    def run_ingest():
        return rows(
            run_job(
                spark, ingest_exports, folder, tmp_path / "out", quiet_seconds=3600
            ),
            "latency",
        )

    write_landing_file(folder, "m", make_export_text((60, "a", 0.5)))
    assert run_ingest() == []
    write_landing_file(
        folder, "m", make_export_text((60, "a", 0.25)), time.time() - 3601
    )
    assert run_ingest() == [(0.25,)]
    output_paths = set((tmp_path / "out").rglob("*"))
    assert (
        run_ingest() == [(0.25,)] and set((tmp_path / "out").rglob("*")) == output_paths
    )


def test_missing_unreadable_and_growing_files_are_reported_and_retried(
    spark, folder, tmp_path, monkeypatch
):
    for name in ("good", "gone", "locked", "growing"):
        write_landing_file(folder, name, make_export_text((60, "a", 0.5)), 10)
    listing_df = materialize(exports.list_folder(spark, str(folder)))
    for name in ("gone", "locked"):
        (folder / "cam" / f"{name}.csv").unlink()
    (folder / "cam" / "locked.csv").mkdir()
    write_landing_file(
        folder, "growing", make_export_text((60, "a", 0.5), (90, "a", 0.5)), 10
    )

    with monkeypatch.context() as patch:
        patch.setattr(exports, "list_folder", lambda *args: listing_df)
        assert rows(
            ingest.salvage_exports(str(folder), str(tmp_path)), "file_path"
        ) == [("cam/good.csv",)]
        assert ingest.load_telemetry(str(folder), str(tmp_path)).count() == 1
    reasons = {
        path: reason.split(":")[0]
        for path, reason in rows(stored(spark, tmp_path / "skipped_files"))
    }
    expected = {
        "gone": "vanished",
        "locked": "cannot be read",
        "growing": "still being written",
    }
    assert reasons == {f"cam/{name}.csv": reason for name, reason in expected.items()}

    (folder / "cam" / "locked.csv").rmdir()
    write_landing_file(folder, "locked", make_export_text((60, "a", 0.5)), 10)
    loaded_df = ingest.load_telemetry(str(folder), str(tmp_path))
    assert loaded_df.count() == loaded_df.select("row_id").distinct().count() == 4


def test_rejected_file_body_is_never_read(spark, folder, tmp_path):
    write_landing_file(folder, "good", make_export_text((60, "a", 0.5)))
    write_landing_file(folder, "other", "time,value\n")
    # A sparse 4 GiB file uses no extra disk space, but its body is one line too long to fit in a row.
    os.truncate(folder / "cam" / "other.csv", 1 << 32)
    try:
        for job in (ingest.load_exports, ingest.backfill_dumps):
            assert job(str(folder), str(tmp_path)).count() == 1
    finally:
        os.truncate(folder / "cam" / "other.csv", 0)
    assert rows(stored(spark, tmp_path / "rejected_files")) == [
        ("cam/other.csv", "other")
    ]
    assert rows(stored(spark, tmp_path / "skipped_files")) == [
        ("cam/other.csv", "no timestamp column")
    ]


@pytest.mark.parametrize("piece_bytes", [7, 100])
def test_chunked_read_matches_whole_file_read(spark, folder, monkeypatch, piece_bytes):
    def collect_outputs():
        files_df = exports.scan_folder(spark, str(folder))
        results = (
            *exports.scan_strict(files_df),
            exports.validate_headers(files_df),
            exports.read_latencies(files_df),
        )
        return [result.toArrow() for result in results], files_df.agg(
            F.max(octet_length("file_text"))
        ).first()[0]

    text = make_export_text(
        *((30 * step, "é" * (step % 9), step / 8) for step in range(40))
    )
    write_landing_file(
        folder,
        "large",
        text.replace("0.5;;;;;;;\n", "0.5;;;;;;;\r\n\r\n\nnot a line\n") + "cut sho",
    )
    write_landing_file(folder, "bare", HEADER)
    expected_results, _ = collect_outputs()
    monkeypatch.setattr(landing, "PIECE_BYTES", piece_bytes)
    results, max_text_bytes = collect_outputs()
    assert max_text_bytes < len(HEADER) + piece_bytes + 60
    for result, expected in zip(results, expected_results, strict=True):
        assert_same_rows(result, expected)

"""Tests for the outputs and rerun behavior of the ingestion, archive and dataset jobs."""

from __future__ import annotations

import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from siteseer.jobs import archive, datasets, ingest, retention, training_cycle
from siteseer.operators.scaling import StandardScaler, standard_scale
from siteseer.operators.series import SeriesSpec
from siteseer.schema import LATENCY, MEASURES, TARGET_COLUMN, USAGE, TelemetrySpec
from siteseer.session import create_local_df
from siteseer.sources import exports
from siteseer.sources.tables import read_table
from tests.builders import export, make_metric_samples
from tests.support import at, column, rows, stopping_before, stored, table


def test_snapshots_round_trip_as_telemetry_and_can_be_scored(spark, tmp_path):
    samples = table(
        spark, "metric_samples", make_metric_samples("a", range(0, 900, 15))
    )
    landing = tmp_path / "landing"
    wide_df = ingest.collect_snapshot(
        samples, str(landing / "cam"), at(60), at(330), run_at=at(331)
    )
    loaded = ingest.load_telemetry(str(landing), str(tmp_path))
    common_columns = ["ts", "cluster_id", "pipeline_id", LATENCY, *USAGE]
    assert rows(loaded, *common_columns) == rows(wide_df, *common_columns)

    ingest.collect_snapshot(
        samples, str(landing / "cam"), at(360), at(630), run_at=at(631)
    )
    loaded = ingest.load_telemetry(str(landing), str(tmp_path))
    assert column(loaded, "run_at", "row_id") == [at(331)] * 20 + [at(631)] * 20
    assert (
        rows(archive.score_and_archive(loaded, str(tmp_path)), "pipeline_id")
        == [("p",)] * 20
    )


def test_snapshot_retry_preserves_other_snapshots_and_loads_no_duplicates(
    spark, tmp_path
):
    def write_and_load(run_at, latency, n=2):
        wide_df = (
            table(spark, "telemetry", export("a", n))
            .drop("row_id", "app", "run_at")
            .withColumn(LATENCY, latency)
        )
        ingest.write_run_snapshot(
            wide_df, str(tmp_path / "landing" / "cam"), at(run_at)
        )
        return rows(
            ingest.load_telemetry(str(tmp_path / "landing"), str(tmp_path)),
            "run_at",
            LATENCY,
        )

    write_and_load(100, lit(0.125))
    original_mtimes = {
        file: file.stat().st_mtime_ns
        for file in (tmp_path / "landing").glob("cam/run_at_*/*")
    }
    with pytest.raises(PySparkException, match="made up"):
        write_and_load(
            200, raise_error("a failure made up for the test").cast("double")
        )
    assert len(list((tmp_path / "landing").glob("cam/run_at_*"))) == 1
    for latency, steps in ((0.25, 4), (0.5, 1)):
        assert (
            write_and_load(200, lit(latency), steps)
            == [(at(100), 0.125)] * 4 + [(at(200), latency)] * 2 * steps
        )
    assert original_mtimes and all(
        file.stat().st_mtime_ns == mtime for file, mtime in original_mtimes.items()
    )


def test_load_quarantines_malformed_lines_and_rejects_invalid_files(spark, tmp_path):
    header = ";".join(exports.get_header_layouts()["usage_only"])
    # The malformed lines are synthetic test data.
    lines = [
        header,
        "0;a;1;2;3;NaN",
        "",
        "0;a;1",
        "0;a;1;2;3;4 GiB",
        "2025-02-30 00:00:00;a;1;2;3;4",
    ]
    contents = {
        "good.csv": "\r\n".join(lines),
        "commas.csv": header.replace(";", ","),
        "lost.csv": None,
    }
    files = table(
        spark,
        "export_files",
        [{"file_path": path, "file_text": text} for path, text in contents.items()],
    )

    assert rows(ingest.load_exports(files, str(tmp_path)), "line_no", *USAGE) == [
        (2, 1, 2, 3, None)
    ]
    reasons = [
        (4, "wrong number of fields"),
        (5, "malformed value"),
        (6, "no such date"),
    ]
    assert rows(stored(spark, tmp_path / "quarantine"), "line_no", "reason") == reasons
    assert column(
        stored(spark, tmp_path / "rejected_files"), "verdict", "file_path"
    ) == ["other", "unreadable"]

    assert ingest.salvage_exports(files, str(tmp_path)).count() == 4
    skipped = [("commas.csv", "no timestamp column"), ("lost.csv", "unreadable")]
    assert rows(stored(spark, tmp_path / "skipped_files")) == skipped


def test_input_is_marked_consumed_only_after_archiving(spark, tmp_path):
    def archive_batches(*batches):
        telemetry = table(
            spark, "telemetry", [row for batch in batches for row in batch]
        )
        return archive.score_and_archive(telemetry, str(tmp_path))

    first_batch = export("a", 3)
    stale_batch = export("b", 2, begin=30)
    archive_batches(first_batch)
    with pytest.raises(archive.BatchRejectedError, match=archive.REASON_EMPTY):
        archive_batches(first_batch)
    with pytest.raises(archive.BatchRejectedError, match=archive.REASON_STALE):
        archive_batches(first_batch, stale_batch)
    assert stored(spark, tmp_path / "consumed").count() == 1

    archived = archive_batches(
        first_batch, stale_batch, export("a", 2, begin=60, latency=0.5)
    )
    assert column(archived.where("cluster_id = 'a'"), "latency", "ts") == [
        0.125,
        0.125,
        0.125,
        0.5,
    ]
    assert (archived.count(), stored(spark, tmp_path / "consumed").count()) == (6, 3)
    with pytest.raises(
        archive.BatchRejectedError, match=archive.REASON_SCHEMA_MISMATCH
    ):
        archive.append_archive(
            archived.drop("fps"), archive.archive_table(spark, str(tmp_path))
        )


def test_merge_resumes_and_reports_rejected_batches(spark, tmp_path):
    times = {1: [1, 2], 2: [0, 2], 3: [0, 2, 3]}
    records = [
        {"batch_no": batch, "ts": at(time), "cluster_id": "a"}
        for batch in times
        for time in times[batch]
    ]
    history = table(spark, "qos_history", records)
    inputs = [
        history.where("batch_no = 1"),
        history,
        history.limit(0),
        history.where("batch_no = 3").drop("qos"),
    ]
    for input_df in inputs:
        merged = archive.merge_batches(input_df, str(tmp_path))
    assert rows(merged, "ts", "batch_no") == [
        (at(0), 3),
        (at(1), 1),
        (at(2), 1),
        (at(3), 3),
    ]
    rejections = [
        (None, archive.REASON_EMPTY),
        (2, archive.REASON_STALE),
        (3, archive.REASON_SCHEMA_MISMATCH),
    ]
    assert rows(stored(spark, tmp_path / "refusals")) == rejections
    assert rows(archive.merge_batches(history, str(tmp_path))) == rows(merged)
    assert rows(stored(spark, tmp_path / "refusals")) == rejections


def test_model_input_is_sorted_across_files(spark, odd_dir, tmp_path):
    history = read_table(spark, str(odd_dir), "qos_history")
    for features in (MEASURES, MEASURES[-2:]):
        result = archive.export_model_input(history, str(tmp_path), features=features)
    exported_pdf = pd.concat(
        map(pd.read_csv, sorted((tmp_path / "model_input").rglob("*.csv")))
    )
    assert list(exported_pdf.columns) == [
        "cluster_id",
        "ts",
        "row_no",
        "source_rows",
        *MEASURES[-2:],
    ]
    assert list(zip(exported_pdf.cluster_id, exported_pdf.row_no)) == rows(
        result, "cluster_id", "row_no"
    )


def test_inference_table_uses_configured_column_mapping(spark, tmp_path):
    telemetry = table(spark, "telemetry", export("a", 10) + export("b", 3))
    renamed_df = telemetry.withColumnsRenamed(
        {"ts": "time", USAGE[0]: "cores"}
    ).withColumn("remark", lit("extra"))
    spec = TelemetrySpec(node_usage=("cores",), renames={"time": "ts"})
    result = datasets.build_inference_table(renamed_df, str(tmp_path), spec)
    assert "cores" in result.columns and not {"remark", USAGE[1]} & set(result.columns)
    assert rows(stored(spark, tmp_path / "clusters")) == rows(result)
    assert rows(stored(spark, tmp_path / "excluded"), "cluster_id", "reason") == [
        ("b", "too few times")
    ]


def test_stored_scaler_inverse_restores_original_readings(spark, odd_dir, tmp_path):
    readings = read_table(spark, str(odd_dir), "node_series")
    dataset = datasets.build_global_dataset(readings, str(tmp_path), mode="target_only")
    restored = StandardScaler.from_frame(stored(spark, tmp_path / "scaler")).inverse(
        dataset
    )
    original = dict(rows(readings, "reading_id", TARGET_COLUMN))
    actual = rows(restored, "reading_id", TARGET_COLUMN)
    assert [value for _, value in actual] == pytest.approx(
        [original[reading_id] for reading_id, _ in actual]
    )
    assert rows(stored(spark, tmp_path / "vocabulary")) == rows(
        dataset.select("node", "node_slot").distinct()
    )


def test_scaling_uses_per_key_training_statistics(spark, tmp_path, any_series_length):
    series = {
        "a": [1.0, 3.0, 6.0],
        "flat": [5.0] * 7 + [9.0] * 3,
        "lone": [1.0],
        None: [1.0, 2.0],
    }
    records = [
        (host, n, value, -value)
        for host, values in series.items()
        for n, value in enumerate(values)
    ]
    readings = create_local_df(
        spark,
        [*records, ("a", -1, float("nan"), 0.0)],
        "host string, n int, v double, w double",
    )
    scaled = datasets.scale_per_key(
        readings, str(tmp_path), ["host"], ["v", "w"], ["n"]
    )
    assert column(scaled, "v", ["host", "n"]) == [-1, 1, 4] + [0] * 7 + [4] * 3
    statistics = stored(spark, tmp_path / "statistics")
    assert rows(statistics) == [("a", 2, 1, -2, 1), ("flat", 5, 1, -5, 1)]
    restored = standard_scale(
        scaled, SeriesSpec.of(scaled, ["host"], ["n"]), ["v"], statistics, inverse=True
    )
    assert rows(restored.where("host = 'a'"), "v", "w") == [(1, 1), (3, -1), (6, -4)]


def test_archiving_recovers_from_failure_before_marking_input_consumed(spark, tmp_path):
    telemetry = table(spark, "telemetry", export("a", 3))
    with stopping_before("consumed"):
        archive.score_and_archive(telemetry, str(tmp_path))
    assert archive.score_and_archive(telemetry, str(tmp_path)).count() == 3
    assert stored(spark, tmp_path / "consumed").count() == 1


def test_retried_load_records_each_file_and_line_exactly_once(spark, tmp_path):
    header = ";".join(exports.get_header_layouts()["usage_only"]).encode()
    # The invalid UTF-8 bytes are synthetic test data.
    contents = {
        "empty.csv": b"",
        "_late.csv": header + b"\n0;a;1;2;3;4\n30;\xff;1;2;3;4",
        "binary.csv": b"\xff\xfe",
    }
    (folder := tmp_path / "landing" / "cam").mkdir(parents=True)
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    with stopping_before("files", write=2):
        ingest.load_telemetry(str(folder.parent), str(tmp_path))
    assert rows(
        ingest.load_telemetry(str(folder.parent), str(tmp_path)), "file_path"
    ) == [("cam/_late.csv",)]
    assert column(stored(spark, tmp_path / "files"), "verdict", "file_path") == [
        "usage_only",
        "unreadable",
        "empty",
    ]
    assert rows(stored(spark, tmp_path / "quarantine"), "line_no", "reason") == [
        (3, "not UTF-8")
    ]


def test_training_cycle_trains_model_and_marks_exports_consumed(spark, tmp_path):
    wide_df = table(spark, "telemetry", export("a", 30) + export("b", 5)).drop(
        "row_id", "app", "run_at"
    )
    ingest.write_run_snapshot(wide_df, str(tmp_path / "landing" / "cam"), at(900))
    paths = str(tmp_path / "landing"), str(tmp_path)
    summary = training_cycle.run_training_cycle(*paths)
    assert rows(summary, "cluster_id", "archived_rows", "version_no") == [
        ("a", 30, 1),
        ("b", 5, None),
    ]
    assert rows(training_cycle.run_training_cycle(*paths)) == []
    assert rows(stored(spark, tmp_path / "refusals"), "reason") == [
        (archive.REASON_EMPTY,)
    ]


def test_training_cycle_recovers_from_failure_after_consuming_exports(spark, tmp_path):
    wide_df = table(spark, "telemetry", export("a", 30)).drop("row_id", "app", "run_at")
    ingest.write_run_snapshot(wide_df, str(tmp_path / "landing" / "cam"), at(900))
    paths = str(tmp_path / "landing"), str(tmp_path)
    with stopping_before("model_input"):
        training_cycle.run_training_cycle(*paths)
    assert rows(
        training_cycle.run_training_cycle(*paths), "archived_rows", "version_no"
    ) == [(30, 1)]


def test_archive_reprocesses_export_with_appended_rows(spark, tmp_path):
    records = export("a", 5)
    for length in (4, 10):
        archived = archive.score_and_archive(
            table(spark, "telemetry", records[:length]), str(tmp_path)
        )
    assert column(archived, "ts", "ts") == [at(30 * step) for step in range(5)]


def test_retention_reports_first_matching_reason(spark, tmp_path):
    hour = 3600
    versions = [
        ("Staging", -999),
        ("None", -999),
        ("None", -999),
        ("Archived", -240),
        ("None", -241),
        ("None", -999),
    ]
    models = [
        {
            "model_id": i,
            "cluster_id": "a",
            "version_no": i,
            "stage": stage,
            "created_at": at(age * hour),
        }
        for i, (stage, age) in enumerate(versions)
    ]
    writes = [
        ("append", -25, 1),
        ("replace", -25, 2),
        ("replace", -24, None),
        ("append", 0, None),
    ]
    commits = [
        {
            "commit_id": i,
            "write_mode": mode,
            "committed_at": at(age * hour),
            "cluster_id": "a",
            "version_no": version,
        }
        for i, (mode, age, version) in enumerate(writes)
    ]
    commits = [
        commit | {"output_name": "x"}
        for commit in [*commits, {"commit_id": 4, "write_mode": "replace"}]
    ]
    inputs = (
        table(spark, "cluster_models", models),
        table(spark, "output_commits", commits),
        str(tmp_path),
    )
    assert column(
        retention.plan_retention(*inputs), "reason", ["item_kind", "item_id"]
    ) == [
        *["staged", "expired", "in use", "recent", "expired", "latest"],
        *["expired", "recent", "current", "current", "unfinished"],
    ]

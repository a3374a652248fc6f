"""Large dumps of mixed layouts. The damaged lines and files here are made up for the tests."""

from __future__ import annotations

import pytest

from siteseer.config import ConfigError, call_with_config
from siteseer.jobs import datasets, ingest
from siteseer.schema import LATENCY, USAGE
from siteseer.sources import dumps, exports
from tests.support import INF, at, rows, setting, stored

FULL, USAGE_ONLY = (
    ";".join(exports.get_header_layouts()[name]) for name in exports.ACCEPTED_LAYOUTS
)
START = int(at(0).timestamp())


@pytest.fixture
def folder(tmp_path):
    (tmp_path / "my dumps").mkdir()
    return tmp_path / "my dumps"


def test_columns_are_resolved_by_name_across_layouts(spark, folder):
    (folder / "a.csv").write_text(
        "timestamp,cluster,node_cpu_usage,remark\n2025-01-03 00:00:30,a,1.5,dropped\n"
    )
    (folder / "b.csv").write_text(f"cluster,timestamp,{LATENCY}\n b ,{START},2\n")
    parsed_df = dumps.scan_csv(spark, str(folder), separator=",", files_per_scan=1).rows
    assert rows(parsed_df, "ts", "cluster_id", USAGE[0], LATENCY) == [
        (at(0), " b ", None, 2),
        (at(30), "a", 1.5, None),
    ]


def test_backfill_deduplicates_rows_and_reports_invalid_input(spark, folder, tmp_path):
    malformed_lines = [
        "0;a;1",
        ";a;1;2;3;4",
        "0;a;1;2;3;4 GiB",
        "0;a;1;2;3;4 GiB",
        "2025-02-30 00:00:00;a;1;2;3;4",
    ]
    contents = {
        "full.csv": f"{FULL}\r\n{START};a;;;;;;;;;;;1;2;+Inf;NaN\r\n\r\n{FULL}\r\n",
        "usage [1]+{x} 100%.csv": "\n".join(
            [USAGE_ONLY, "2025-01-03 00:00:00;a;1.0;0.2e1;+Inf;", *malformed_lines]
        ),
        "_hidden.csv": f'{USAGE_ONLY}\n{START};"a;1;2;3;4\n',
        "twice.csv": f"{USAGE_ONLY};cluster\n0;a;1;2;3;4;a\n",
        "keys.csv": "timestamp;cluster\n0;a\n",
        "empty.csv": "",
        "notes.txt": "no dump",
    }
    for name, text in contents.items():
        (folder / name).write_text(text, newline="")
    for _ in range(2):
        ingest.backfill_dumps(str(folder), str(tmp_path))
    loaded = rows(
        spark.read.parquet(str(tmp_path / "rows")), "cluster_id", *USAGE, "copies"
    )
    assert loaded == [('"a', 1, 2, 3, 4, 1), ("a", 1, 2, INF, None, 2)]
    assert rows(stored(spark, tmp_path / "skipped_files")) == [
        ("empty.csv", "no timestamp column"),
        ("keys.csv", f"no {USAGE[0]} column"),
        ("twice.csv", "a column is named twice"),
    ]
    reason_counts = {
        "malformed time": 1,
        "malformed value": 2,
        "no timestamp": 1,
        "wrong number of fields": 1,
    }
    quarantined = rows(
        stored(spark, tmp_path / "quarantine"), "file_path", "reason", "copies"
    )
    assert quarantined == [
        ("usage [1]+{x} 100%.csv", *entry) for entry in reason_counts.items()
    ]


def test_native_scan_splits_large_file_across_tasks(spark, folder, monkeypatch):
    lines = (f"{START + n};a;{n};2;3;4\r\n" for n in range(20_000))
    (folder / "large [1].csv").write_text(
        f"{USAGE_ONLY}\r\n{''.join(lines)}", newline=""
    )
    monkeypatch.delattr(dumps.landing, "with_bodies")
    with setting(spark, "spark.sql.files.maxPartitionBytes", 50_000):
        parsed_df = dumps.scan_csv(spark, str(folder)).rows
    assert len(parsed_df.inputFiles()) >= 10
    assert rows(parsed_df, USAGE[0]) == [(n,) for n in range(20_000)]


def test_file_deleted_during_scan_is_skipped_without_affecting_others(
    spark, folder, monkeypatch
):
    for name in ("gone", "kept"):
        (folder / f"{name}.csv").write_text(f"{USAGE_ONLY}\n0;{name};1;2;3;4\n")
    original_split_lines = dumps._DumpReader.split_lines

    def plan_scan_then_delete_file(*args):
        lines = original_split_lines(*args)
        (folder / "gone.csv").unlink(missing_ok=True)
        return lines

    monkeypatch.delattr(dumps.landing, "with_bodies")
    monkeypatch.setattr(dumps._DumpReader, "split_lines", plan_scan_then_delete_file)
    with pytest.warns(UserWarning, match="read again"):
        scan = dumps.scan_csv(spark, str(folder))
    assert (rows(scan.rows, "cluster_id"), rows(scan.skipped)) == (
        [("kept",)],
        [("gone.csv", "vanished")],
    )


def test_failed_scan_falls_back_to_chunked_reads_when_all_files_are_readable(
    spark, folder, monkeypatch
):
    (folder / "a.csv").write_text(f"{USAGE_ONLY}\n0;a;1;2;3;4\n")
    monkeypatch.setattr(
        dumps._DumpReader,
        "split_lines",
        lambda *_: spark.read.text(str(folder / "absent")),
    )
    with pytest.warns(UserWarning, match="read again"):
        scan = dumps.scan_csv(spark, str(folder))
    assert (rows(scan.rows, "cluster_id"), rows(scan.skipped)) == ([("a",)], [])


def test_backfill_returns_no_rows_for_empty_folder_and_raises_for_missing_folder(
    spark, folder, tmp_path
):
    assert ingest.backfill_dumps(str(folder), str(tmp_path)).count() == 0
    with pytest.raises(FileNotFoundError):
        ingest.backfill_dumps(str(folder / "absent"), str(tmp_path))


def test_malformed_csv_job_input_raises_config_error(spark, folder, tmp_path):
    (folder / "a.csv").write_text(f"{USAGE_ONLY}\n0;a;1;2;3;four\n")
    with pytest.raises(ConfigError, match="a.csv: malformed value"):
        call_with_config(
            datasets.build_inference_table,
            {"telemetry": {"csv": str(folder)}, "output": str(tmp_path)},
        )

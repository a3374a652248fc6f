"""What is wrong with a header. The damaged headers here are made up for the tests."""

from __future__ import annotations

import os

from siteseer.jobs.ingest import audit_headers
from siteseer.schema import LATENCY
from siteseer.sources import exports
from siteseer.sources.headers import diagnose_headers
from siteseer.sources.tables import read_table
from tests.support import at, rows, stored, table

FULL, USAGE_ONLY = (
    ";".join(exports.get_header_layouts()[name]) for name in exports.ACCEPTED_LAYOUTS
)

EXPECTED_FINDINGS = {
    f" {FULL} \r\nbody": ([], [], []),
    USAGE_ONLY: ([], [], []),
    FULL.replace(";", ","): (["other separator"], [], []),
    f"\N{ZERO WIDTH NO-BREAK SPACE}{FULL}": (["other spelling"], [], []),
    USAGE_ONLY.upper().replace(";", "\t"): (
        ["other separator", "other spelling"],
        [],
        [],
    ),
    FULL.replace(LATENCY, "delay"): (
        ["missing columns", "unknown columns"],
        [LATENCY],
        ["delay"],
    ),
    f"{USAGE_ONLY};cluster": (["repeated columns"], [], []),
    FULL.replace("timestamp;cluster", "cluster;timestamp"): (["other order"], [], []),
    "": (["empty"], [], []),
    None: (["unreadable"], [], []),
}


def test_diagnose_headers_reports_every_fault_type(spark):
    files = [
        {"file_path": f"{i}.csv", "modified_at": at(0), "file_text": text}
        for i, text in enumerate(EXPECTED_FINDINGS)
    ]
    findings = rows(
        diagnose_headers(table(spark, "export_files", files)),
        "file_path",
        "faults",
        "missing",
        "unknown",
    )
    assert [row[1:] for row in findings] == list(EXPECTED_FINDINGS.values())


def test_sample_files_have_faults_if_and_only_if_rejected(spark, data_dir):
    diagnostics_df = diagnose_headers(
        read_table(spark, str(data_dir / "sf0.01"), "export_files")
    )
    outcomes = {
        (accepted, bool(faults))
        for accepted, faults in rows(diagnostics_df, "accepted", "faults")
    }
    assert outcomes == {(True, False), (False, True)}


def test_audit_reads_only_headers_and_summarises_rejected_files_by_fault(
    spark, tmp_path
):
    (folder := tmp_path / "landing" / "cam").mkdir(parents=True)
    for mtime, (name, header) in enumerate(
        {"good": FULL, "old": FULL.upper(), "new": FULL.title()}.items()
    ):
        (folder / f"{name}.csv").write_text(f"{header}\n")
        os.utime(folder / f"{name}.csv", (mtime, mtime))
    # A sparse 4 GiB file uses no extra disk space, but its body is one line too long to fit in a row.
    os.truncate(folder / "good.csv", 1 << 32)
    try:
        headers_df = audit_headers(str(folder.parent), str(tmp_path))
    finally:
        os.truncate(folder / "good.csv", 0)
    assert rows(headers_df.filter("accepted"), "file_path") == [("cam/good.csv",)]
    summary = rows(
        stored(spark, tmp_path / "faults"),
        "app",
        "fault",
        "files",
        "size_bytes",
        "newest_file",
    )
    assert summary == [("cam", "other spelling", 2, 2 * (len(FULL) + 1), "cam/new.csv")]

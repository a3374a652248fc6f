"""Test that outputs are plain directories of current data, survive interrupted writes and retain superseded files."""

from __future__ import annotations

import itertools

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from siteseer.session import create_local_df
from siteseer.sources import files
from siteseer.sources.store import (
    AppendLog,
    MutableTable,
    bucket_by_hour,
    csv_format,
    get_affected_hours,
    overwrite,
    overwrite_and_read,
    write_per_key,
)
from tests.support import at, rows, stored

HOUR_SECONDS = 3600


@pytest.fixture
def pairs(spark):
    return lambda *records: create_local_df(
        spark, records, "key string, value int"
    ).coalesce(1)


@pytest.fixture
def hourly(spark):
    """Return a DataFrame factory that derives each timestamp from the key suffix, e.g. ``a3`` is hour 3."""

    def build(**values):
        records = [
            (key, at(int(key[1:]) * HOUR_SECONDS), value)
            for key, value in values.items()
        ]
        return create_local_df(spark, records, "key string, ts timestamp, n int")

    return build


def test_upsert_updates_existing_keys_and_insert_new_skips_them(spark, pairs, tmp_path):
    log = AppendLog(spark, str(tmp_path / "log"), ["key"])
    table = MutableTable(spark, str(tmp_path / "table"), ["key"])
    for write in (log.insert_new, table.upsert):
        write(pairs(("a", 1), (None, 1), ("b", 1)))
        write(pairs(("a", None), (None, 2), ("c", 2)))
    assert rows(spark.read.parquet(log.path), "key", "value") == [
        (None, 1),
        ("a", 1),
        ("b", 1),
        ("c", 2),
    ]
    assert rows(spark.read.parquet(table.path)) == [
        (None, 2),
        ("a", None),
        ("b", 1),
        ("c", 2),
    ]


def test_overwrite_exposes_only_current_data_without_deleting_files(
    spark, pairs, tmp_path
):
    (output := tmp_path / "out").mkdir()
    (output / "_notes.txt").write_text("not ours")
    for records in ([("a", 1)], [(" b ", 2)]):
        overwrite(pairs(*records), str(output), csv_format(";"))
    assert rows(stored(spark, output)) == [(" b ", 2)]
    assert rows(spark.read.csv(str(output), sep=";", header=True)) == [(" b ", "2")]
    assert [
        file.read_text() for file in tmp_path.glob("_siteseer/out/superseded/*/*.csv")
    ] == ["key;value\na;1\n"]
    assert (output / "_notes.txt").exists()


def test_failed_write_is_not_visible_to_readers(spark, pairs, tmp_path):
    log = AppendLog(spark, str(tmp_path / "out"))
    log.append(pairs(("a", 1)))
    failing_df = pairs(("b", 2)).withColumn("value", raise_error("stop").cast("int"))
    for write in (log.append, lambda df: overwrite_and_read(df, log.path)):
        with pytest.raises(PySparkException):
            write(failing_df)
    log.append(pairs(("c", 3)))
    assert rows(log.read()) == [("a", 1), ("c", 3)]


def test_upsert_is_atomic_when_interrupted_between_file_moves(
    spark, hourly, tmp_path, monkeypatch
):
    original_move, outcomes = files.move, []
    for fail_at in itertools.count():
        table, move_counter = (
            MutableTable(
                spark, str(tmp_path / str(fail_at)), ["key"], bucket_by_hour("ts")
            ),
            itertools.count(),
        )
        table.replace(hourly(a0=1, b0=1, a1=1))

        def move_or_fail(*args, move_counter=move_counter, fail_at=fail_at):
            if next(move_counter) == fail_at:
                raise InterruptedError("a stop made up for the test")
            original_move(*args)

        with monkeypatch.context() as patched:
            patched.setattr(files, "move", move_or_fail)
            try:
                table.upsert(hourly(a0=2, a1=2))
                break
            except InterruptedError:
                pass
        outcomes.append(dict(rows(table.read(), "key", "n")))
    assert len(outcomes) > 5
    assert outcomes == [{"a0": 1, "a1": 1, "b0": 1}] + [{"a0": 2, "a1": 2, "b0": 1}] * (
        len(outcomes) - 1
    )


def test_reading_unwritten_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        MutableTable(spark, str(tmp_path)).read()


def test_write_per_key_overwrites_all_existing_partitions(spark, pairs, tmp_path):
    for records in ([("a", 1), ("b", 1)], [("007", 2)]):
        write_per_key(
            pairs(*records).withColumn("ts", lit(at(0))), str(tmp_path / "out"), "key"
        )
    assert rows(stored(spark, tmp_path / "out")) == [("007", 2, at(0))]
    (file,) = (tmp_path / "out").rglob("*.csv")
    assert file.read_text() == "value,ts\n2,2025-01-03 00:00:00\n"


def test_upsert_rewrites_only_affected_buckets_without_accumulating_files(
    spark, hourly, tmp_path
):
    table = MutableTable(spark, str(tmp_path / "out"), ["key"], bucket_by_hour("ts"))
    table.upsert(hourly(a0=0, a1=0, b1=0))
    unaffected_files = table.read(["2025-01-03T00"]).inputFiles()
    for value in range(1, 5):
        table.upsert(hourly(a1=value))
    assert rows(table.read(), "key", "n") == [("a0", 0), ("a1", 4), ("b1", 0)]
    assert len(table.read().inputFiles()) == 2 and set(unaffected_files) < set(
        table.read().inputFiles()
    )


def test_replaying_a_batch_is_idempotent(spark, hourly, tmp_path):
    log = AppendLog(spark, str(tmp_path / "out"), buckets=bucket_by_hour("ts"))
    log.append(hourly(a0=0), "0")
    for _ in range(2):
        assert rows(log.append(hourly(b0=1, b25=1), "1"), "key") == [("b0",), ("b25",)]
    assert rows(log.append(hourly(), "2")) == [] and log.read().count() == 3
    assert log.during(at(HOUR_SECONDS - 1), at(25 * HOUR_SECONDS - 1)) == [
        "2025-01-03T00"
    ]
    assert log.during(at(HOUR_SECONDS)) == ["2025-01-04T01"]


def test_affected_hours_exclude_gap_between_late_and_recent_rows(hourly):
    affected_hours = get_affected_hours(hourly(a3=0, a22=0, a23=0), HOUR_SECONDS)
    assert affected_hours == [
        f"2025-01-03T{hour:02}" for hour in (2, 3, 4, 21, 22, 23)
    ] + ["2025-01-04T00"]

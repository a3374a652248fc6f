"""Tests for concurrent jobs: a slow job does not block others, and results are ordered with bounded buffering."""

from __future__ import annotations

from threading import Event

from siteseer.session import map_concurrently


def test_slow_call_does_not_block_later_calls(spark):
    last_started = Event()

    def run_job(index):
        if index == 5:
            last_started.set()
        return index, index > 0 or last_started.wait(10)

    assert list(map_concurrently(spark, run_job, range(6))) == [
        (index, True) for index in range(6)
    ]


def test_prefetch_is_bounded(spark):
    started = []
    for num_consumed, _ in enumerate(
        map_concurrently(spark, started.append, range(30))
    ):
        assert len(started) <= num_consumed + 8
    assert sorted(started) == list(range(30))

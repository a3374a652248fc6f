"""Start streaming queries that update stored tables with exactly-once semantics.

Spark may replay a micro-batch after a restart. Appends therefore carry the batch ID, so that a retry supersedes the
first attempt, and upserts are idempotent.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

_STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@dataclass(frozen=True)
class StreamJob:
    """A started streaming ``query`` and a ``read`` function that returns its output so far."""

    query: StreamingQuery
    read: Callable[[], DataFrame]

    def finish(self) -> DataFrame:
        """Wait for the query to terminate and return its output."""
        self.query.awaitTermination()
        return self.read()


def start(
    stream: DataFrame,
    output: str,
    process_batch: Callable[[DataFrame, str], object],
    every_seconds: int | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch(batch, batch_id)`` every ``every_seconds``. If None, process the available data and stop.

    Late rows are always included, so state only grows. It is kept off-heap in RocksDB unless the session configures
    a state store provider.
    """
    trigger = (
        {"availableNow": True}
        if every_seconds is None
        else {"processingTime": f"{every_seconds} seconds"}
    )
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{output}/checkpoint")
        .foreachBatch(lambda batch, batch_id: process_batch(batch, str(batch_id)))
        .trigger(**trigger)
    )
    conf = stream.sparkSession.conf
    if conf.get(_STATE_STORE_SETTING, None) is not None:
        return writer.start()
    # A query copies the session config when it starts, so the caller's config can be restored immediately.
    conf.set(_STATE_STORE_SETTING, _ROCKSDB)
    try:
        return writer.start()
    finally:
        conf.unset(_STATE_STORE_SETTING)


def with_optional_watermark(
    stream: DataFrame, time_col: str, lateness: str | None
) -> DataFrame:
    """Bound the state with a watermark delay of ``lateness``, such as ``"2 days"``. None keeps every row."""
    return stream if lateness is None else stream.withWatermark(time_col, lateness)

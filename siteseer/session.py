"""Spark session setup and shared scratch storage for intermediate results."""

from __future__ import annotations

import atexit
import math
import shutil
import tempfile
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from pyspark.util import inheritable_thread_target

T, U = TypeVar("T"), TypeVar("U")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

# Target rows per task, used to size shuffles when the row count is known.
TASK_ROWS_SETTING = "spark.siteseer.taskRows"
DEFAULT_TASK_ROWS = 250_000

_MAX_CONCURRENT_JOBS = 4
SMALL_ROW_GROUPS = {
    "parquet.block.size": 1 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
}


def build_session(name: str = "siteseer") -> SparkSession:
    """Return the active session or create one. Master, memory and parallelism come from ``spark-submit``."""
    return SparkSession.getActiveSession() or (
        SparkSession.builder.appName(name)
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        # Capturing the Python call site of every column expression makes plan construction several times slower.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )


def shuffle_partitions(spark: SparkSession, row_count: int = 0) -> int:
    """Return the configured number of shuffle partitions, defaulting to one per core.

    For a large ``row_count``, return a multiple of that number so that rows per task stay bounded.
    """
    base_partitions = int(
        spark.conf.get("spark.sql.shuffle.partitions", None)
        or spark.sparkContext.defaultParallelism
    )
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    return base_partitions * max(
        1, math.ceil(row_count / (base_partitions * rows_per_task))
    )


def checkpoint_root(spark: SparkSession) -> str:
    """This session's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session falls back to a temporary folder. On a cluster such a folder would be lost with its
    machine, so there the setting is required.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
                )
            checkpoint_dir = _get_local_temp_dir()
        sc.setCheckpointDir(checkpoint_dir)
    return sc.getCheckpointDir()


def _get_local_temp_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="siteseer-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in shared scratch storage."""
    return f"{checkpoint_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to shared storage so it can be reused without recomputation and survives executor loss."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def materialize_columns(
    df: DataFrame, partition_by: Sequence[str] = (), large_cells: bool = False
) -> DataFrame:
    """Like :func:`materialize`, but as Parquet, giving wide rows column pruning and accurate size estimates for joins.

    Parquet writers and readers buffer hundreds of rows at once. Set ``large_cells`` for megabyte-sized values to
    buffer only a few.
    """
    path = new_scratch_path(df.sparkSession, "table")
    df.write.options(**SMALL_ROW_GROUPS if large_cells else {}).partitionBy(
        *partition_by
    ).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence[object]], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from driver-side rows, such as fitted weights. Uses Arrow to avoid Python tasks."""
    schema = StructType.fromDDL(schema_ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def map_concurrently(
    spark: SparkSession, func: Callable[[T], U], items: Sequence[T]
) -> Iterator[U]:
    """Like ``map``, but on a thread pool, for workloads of many Spark jobs that are too small to saturate a cluster.

    Later calls keep running during a slow call and while the caller processes a result. The number of buffered
    results is bounded.
    """
    pool = ThreadPoolExecutor(_MAX_CONCURRENT_JOBS)
    futures = deque()
    try:
        for item in items:
            futures.append(pool.submit(inheritable_thread_target(spark)(func), item))
            if len(futures) == 2 * _MAX_CONCURRENT_JOBS:
                yield futures.popleft().result()
        while futures:
            yield futures.popleft().result()
    finally:
        pool.shutdown(cancel_futures=True)


def cache_per_worker(spark: SparkSession, factory: Callable[[], T]) -> Callable[[], T]:
    """Return a getter for use in tasks that lazily calls ``factory`` once per Python worker and caches the result."""
    cache = spark.sparkContext.broadcast([])

    def get_or_create() -> T:
        if not cache.value:
            cache.value.append(factory())
        return cache.value[0]

    return get_or_create

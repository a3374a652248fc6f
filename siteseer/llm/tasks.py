"""Arrow UDF and broadcast helpers for passing texts and models to Python workers with bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.types import StructType

T = TypeVar("T")

BATCH_BYTES_CONF_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
CHUNK_BYTES = 1 << 18


def sanitize_text(text: Column | str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(coalesce(text, lit("")))


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches at 8 MB because text rows are wide, unless the session already sets a limit."""
    if spark.conf.get(BATCH_BYTES_CONF_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONF_KEY, "8m")


def chunk_bounds(sizes: np.ndarray, max_size: int) -> Iterator[tuple[int, int]]:
    """Return ``(start, end)`` bounds of consecutive chunks, each within ``max_size`` excluding its last item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // max_size
    return pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(sizes)]
    )


def apply_in_chunks(
    func: Callable[[list[str]], pa.Array], texts: pa.Array | pa.ChunkedArray
) -> pa.Array:
    """Apply ``func`` to ``texts`` in chunks of about ``CHUNK_BYTES``. Requires at least one text."""
    bounds = chunk_bounds(pc.binary_length(texts).to_numpy() + 1, CHUNK_BYTES)
    return pa.concat_arrays(
        [func(texts[start:end].to_pylist()) for start, end in bounds]
    )


def apply_text_udf(
    func: Callable[[list[str]], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` as an Arrow UDF. It takes a list of texts and returns one ``return_type`` value per text."""
    limit_arrow_batch_size(SparkSession.active())

    @arrow_udf(return_type)
    def apply(texts: pa.Array) -> pa.Array:
        return apply_in_chunks(func, texts)

    return apply(sanitize_text(text))


def with_text_fields(
    df: DataFrame, text_col: str, func: Callable[[list[str]], pa.Array], schema: str
) -> DataFrame:
    """Apply a struct-returning ``func`` with :func:`apply_text_udf` and add each field of ``schema`` as a column."""
    result = apply_text_udf(func, f"struct<{schema}>", text_col)
    return df.withColumns(
        {name: result[name] for name in StructType.fromDDL(schema).names}
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


class CachedBroadcast(Generic[T]):
    """A broadcast object that is deserialized once per Python worker, so its internal caches persist across tasks.

    Unlike a plain broadcast value, its class does not need to be installed on the executors.
    """

    def __init__(self, spark: SparkSession, value: T) -> None:
        self._broadcast = spark.sparkContext.broadcast(
            {"packed": cloudpickle.dumps(value)}
        )

    @property
    def value(self) -> T:
        cache = self._broadcast.value
        if "value" not in cache:
            cache["value"] = cloudpickle.loads(cache.pop("packed"))
        return cache["value"]

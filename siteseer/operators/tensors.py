"""Conversions between array columns and NumPy, for computations that are too expensive as Spark SQL expressions.

Data is transferred as Arrow batches. A kernel receives each batch as a tensor whose first axis indexes the rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType


def to_tensor(values: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow array of numbers or nested lists to a tensor. Shorter rows are left-padded with NaN."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    if not pa.types.is_list(values.type):
        return values.to_numpy(zero_copy_only=False)
    lengths = values.value_lengths().to_numpy()
    flattened = to_tensor(values.flatten())
    shape = (len(values), lengths.max(initial=0), *flattened.shape[1:])
    if len(flattened) == shape[0] * shape[1]:
        return flattened.reshape(shape)
    padded = np.full(shape, np.nan)
    padded[np.arange(shape[1]) >= shape[1] - lengths[:, None]] = flattened
    return padded


def tensor_to_arrow(tensor: np.ndarray) -> pa.Array:
    """Convert a tensor to an Arrow array with one nested list per row."""
    values = pa.array(np.ravel(tensor))
    for width in reversed(tensor.shape[1:]):
        values = pa.ListArray.from_arrays(
            np.arange(0, len(values) + 1, width, dtype=np.int32), values
        )
    return values


def records_to_arrow(records: np.ndarray) -> pa.Array:
    """Serialise a structured array to one binary value per row, which Spark transfers far faster than numeric arrays."""
    buffers = [None, pa.py_buffer(records.tobytes())]
    return pa.Array.from_buffers(
        pa.binary(records.itemsize), len(records), buffers
    ).cast(pa.binary())


def arrow_to_records(values: pa.Array | pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Deserialise the output of :func:`records_to_arrow` back into a structured array."""
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    fixed_width = values.cast(pa.binary(dtype.itemsize))
    return np.frombuffer(
        fixed_width.buffers()[1],
        dtype,
        len(fixed_width),
        fixed_width.offset * dtype.itemsize,
    )


def disable_malloc_trim() -> None:
    """Raise glibc's trim threshold to avoid page faults on temporary arrays, which can dominate a kernel's runtime.

    glibc returns freed memory to the OS immediately unless the process has previously freed a larger block.
    """
    np.empty(31 << 20, np.uint8)


def map_tensors(
    df: DataFrame,
    column: str,
    kernel: Callable[[np.ndarray], Mapping[str, np.ndarray]],
    output_ddl: str,
    batch_size: int = 2048,
) -> DataFrame:
    """Replace ``column`` with the columns that ``kernel`` computes from it, whose schema is given by ``output_ddl``."""
    passthrough_fields = [field for field in df.schema if field.name != column]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(output_ddl)])
    passthrough_cols = [field.name for field in passthrough_fields]
    output_cols = schema.names[len(passthrough_fields) :]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, batch_size):
                chunk = batch.slice(start, batch_size)
                results = kernel(to_tensor(chunk[column]))
                output_arrays = {
                    name: tensor_to_arrow(results[name]) for name in output_cols
                }
                yield pa.record_batch(
                    {name: chunk[name] for name in passthrough_cols} | output_arrays
                )

    return df.mapInArrow(map_batches, schema)


def sum_partitions(
    df: DataFrame,
    kernel: Callable[[Iterator[tuple[np.ndarray, ...]]], np.ndarray],
    size: int,
    decode: Callable[[pa.Array], np.ndarray] = to_tensor,
    few: bool = False,
) -> np.ndarray:
    """Reduce each partition's tensor batches to a vector of length ``size`` with ``kernel``, and sum the vectors.

    Set ``few`` when the partition count is small to collect and sum the vectors on the driver, avoiding a shuffle.
    """

    def reduce_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tensors = (
            tuple(map(decode, batch.columns)) for batch in batches if batch.num_rows
        )
        yield pa.record_batch(
            {
                "part": tensor_to_arrow(
                    np.asarray(kernel(tensors), dtype=float).reshape(1, size)
                )
            }
        )

    partials_df = df.mapInArrow(reduce_partition, "part array<double>")
    if few:
        return to_tensor(partials_df.toArrow()["part"]).reshape(-1, size).sum(axis=0)
    # Group by a constant so that empty input returns no rows instead of raising an error.
    rows = (
        partials_df.groupBy(lit(True))
        .agg(Summarizer.sum(array_to_vector(col("part"))).alias("total"))
        .collect()
    )
    return rows[0].total.toArray() if rows else np.zeros(size)


def sum_batches(
    df: DataFrame, kernel: Callable[..., np.ndarray], shape: Sequence[int]
) -> np.ndarray:
    """Sum the output of ``kernel`` over all batches of ``df``. The kernel is called with one tensor per column."""

    def sum_partition(batches: Iterator[tuple[np.ndarray, ...]]) -> np.ndarray:
        return sum((kernel(*tensors) for tensors in batches), np.zeros(shape))

    return sum_partitions(df, sum_partition, int(np.prod(shape))).reshape(shape)

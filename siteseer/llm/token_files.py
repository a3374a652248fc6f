"""Store a corpus as a single stream of Simple-8b encoded token ids, sorted by ascending ``doc_id``.

``<path>/frames`` has one file per ``doc_id`` range, called a *shard*. Each file holds frames of whole documents, along
with the ids and lengths of those documents. The container format is uncompressed Parquet, so that Spark commits the
files atomically on any file system and can split them for reading. ``<path>/shards`` stores the start offset of each
shard in the stream. It is written last and marks the output as complete.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, left, lit, spark_partition_id

from siteseer.llm import simple8b
from siteseer.llm.arrays import to_binary_array, to_list_array, lengths_to_offsets
from siteseer.llm.tasks import (
    CachedBroadcast,
    chunk_bounds,
    limit_arrow_batch_size,
    sanitize_text,
)
from siteseer.llm.tokenization import TextEncoder

FRAMES_SCHEMA = "shard int, shard_offset long, n_tokens long, doc_ids array<long>, lengths array<long>, frame binary"
SHARDS_SCHEMA = "shard int, shard_start long, shard_tokens long"
_RANGE_KEY_CHARS = 64
_PARQUET_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
    # Keep row groups small: rows are large, and a reader holds a whole row group in memory.
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    docs: DataFrame, encoder: TextEncoder, path: str, frame_tokens: int = 1 << 18
) -> None:
    """Encode ``docs(doc_id, text)`` into a folder that does not exist yet, in frames of about ``frame_tokens`` ids.

    A null or empty text is the end id alone. Rows without an id come first, and rows with the same id are all
    written, in the order of their texts.
    """
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    broadcast_encoder = CachedBroadcast(spark, encoder)

    def encode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens_written = 0
        for batch in batches:
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            lengths = np.diff(offsets)
            bounds = np.array(
                [0, *(end for _, end in chunk_bounds(lengths, frame_tokens))]
            )
            yield pa.record_batch(
                {
                    "shard": batch["shard"].take(bounds[:-1]),
                    "shard_offset": tokens_written + offsets[bounds[:-1]],
                    "n_tokens": np.diff(offsets[bounds]),
                    "doc_ids": to_list_array(batch["doc_id"], bounds),
                    "lengths": to_list_array(lengths, bounds),
                    "frame": [
                        simple8b.encode(chunk)
                        for chunk in np.split(ids, offsets[bounds[1:-1]])
                    ],
                }
            )
            tokens_written += len(ids)

    (
        docs.select(col("doc_id").cast("long"), "text")
        # A text prefix preserves the sort order and lets a null or heavily skewed doc_id span several shards.
        .repartitionByRange("doc_id", left("text", lit(_RANGE_KEY_CHARS)))
        .sortWithinPartitions("doc_id", "text")
        .select(
            spark_partition_id().alias("shard"),
            "doc_id",
            sanitize_text("text").alias("text"),
        )
        .mapInArrow(encode_frames, FRAMES_SCHEMA)
        .write.options(**_PARQUET_WRITE_OPTIONS)
        .parquet(f"{path}/frames")
    )
    # There is only one row per shard, so a single task can compute the running total.
    shard_sizes = (
        _frames(spark, path)
        .groupBy("shard")
        .agg(F.sum("n_tokens").alias("shard_tokens"))
    )
    start = F.sum("shard_tokens").over(Window.orderBy("shard")) - col("shard_tokens")
    shard_sizes.select(
        "shard", start.alias("shard_start"), "shard_tokens"
    ).write.parquet(f"{path}/shards")


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Return one row per document with ``doc_id``, ``start`` (token offset in the stream), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers.
    """
    limit_arrow_batch_size(spark)

    def decode_frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, doc_ids, lengths, frame in zip(*batch.columns, strict=True):
                offsets = lengths_to_offsets(lengths.values.to_numpy())
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values,
                        "start": start.as_py() + offsets[:-1],
                        "n_tokens": lengths.values,
                        "ids": to_binary_array(simple8b.decode(frame.as_py()), offsets),
                    }
                )

    shards_df = broadcast(spark.read.schema(SHARDS_SCHEMA).parquet(f"{path}/shards"))
    start = (col("shard_start") + col("shard_offset")).alias("start")
    frames_df = (
        _frames(spark, path)
        .join(shards_df, "shard")
        .select(start, "doc_ids", "lengths", "frame")
    )
    return frames_df.mapInArrow(
        decode_frames, "doc_id long, start long, n_tokens long, ids binary"
    )


def _frames(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(FRAMES_SCHEMA).parquet(f"{path}/frames")

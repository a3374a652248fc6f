"""Hierarchical best-fit packing of token pieces into training sequences.

Groups of pieces are packed in parallel using best fit. Nearly full bins become sequences immediately. Underfull bins
move up one level of a tree, where bins from several groups become the items of another best-fit pass.
"""

from __future__ import annotations

import bisect
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    monotonically_increasing_id,
    pmod,
    raise_error,
    struct,
    to_json,
    transform,
    when,
    xxhash64,
)

from siteseer.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
)
from siteseer.llm.tasks import CachedBroadcast, limit_arrow_batch_size, sanitize_text
from siteseer.llm.tokenization import TextEncoder
from siteseer.operators.series import ROW_NO, SeriesSpec
from siteseer.session import materialize_columns

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "sequence_fill")


def tokenize_and_split(
    docs: DataFrame, encoder: TextEncoder, max_tokens: int
) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and split documents longer than ``max_tokens`` into pieces of that length.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``, and ``ids`` as
    little-endian unsigned 32-bit integers. A null or empty text yields one piece containing the end-of-text token.
    """
    limit_arrow_batch_size(docs.sparkSession)
    broadcast_encoder = CachedBroadcast(docs.sparkSession, encoder)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = broadcast_encoder.value.encode(batch["text"])
            piece_counts = -(-np.diff(offsets) // max_tokens)
            doc_idx = segment_ids(lengths_to_offsets(piece_counts))
            piece_idx = concat_ranges(0, piece_counts)
            piece_offsets = np.append(
                offsets[doc_idx] + piece_idx * max_tokens, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_tokens,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(ids, piece_offsets),
                }
            )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_best_fit(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int], list[int]]:
    """Place each item, in order, in the fullest bin it fits. Returns item bins, item offsets and bin fill levels."""
    bins, offsets, fills = [], [], []
    free_sizes: list[int] = []
    bins_by_free_size: dict[int, list[int]] = {}
    for length in lengths:
        idx = bisect.bisect_left(free_sizes, length)
        if idx == len(free_sizes):
            bin_id = len(fills)
            fills.append(0)
        else:
            bin_id = bins_by_free_size[free_sizes[idx]].pop()
            if not bins_by_free_size[free_sizes[idx]]:
                del bins_by_free_size[free_sizes.pop(idx)]
        bins.append(bin_id)
        offsets.append(fills[bin_id])
        fills[bin_id] += length
        if free_size := capacity - fills[bin_id]:
            if free_size not in bins_by_free_size:
                bisect.insort(free_sizes, free_size)
            bins_by_free_size.setdefault(free_size, []).append(bin_id)
    return bins, offsets, fills


def assign_groups(
    items: DataFrame, keys: list[str], groups: int, group_size: int
) -> DataFrame:
    """Add ``sequence_id``, a group index below ``groups``, to at most ``groups * group_size`` materialized items.

    Items are hash-partitioned by ``keys``. If duplicate or null keys skew a group beyond twice ``group_size``, its items
    are numbered globally and redistributed round-robin across all groups. No group exceeds three times ``group_size``.
    """
    hashed = items.withColumn("sequence_id", pmod(xxhash64(*keys), lit(groups)))
    skewed_groups = (
        hashed.groupBy("sequence_id")
        .count()
        .filter(col("count") > 2 * group_size)
        .select("sequence_id")
    )
    if groups <= 2 or skewed_groups.isEmpty():
        return hashed
    skewed_groups = materialize_columns(skewed_groups)
    item = struct(*items.columns)
    # The physical row position only breaks ties between identical rows, so it does not affect the result.
    sort_key = struct("length", xxhash64(to_json(item)), monotonically_increasing_id())
    wrapped = hashed.select("sequence_id", item.alias("item"), sort_key.alias("order"))
    skewed_items = materialize_columns(
        wrapped.join(skewed_groups, "sequence_id", "left_semi")
    )
    numbered = SeriesSpec.of(skewed_items, [], ["order"]).number(skewed_items)
    rebalanced = numbered.select("item.*", (col(ROW_NO) % groups).alias("sequence_id"))
    return rebalanced.unionByName(
        hashed.join(skewed_groups, "sequence_id", "left_anti")
    )


def _pack_level(
    items: DataFrame, keys: list[str], groups: int, capacity: int, group_size: int
) -> DataFrame:
    """Partition the items into ``groups`` and pack each with best-fit decreasing. Adds the placement columns."""

    def pack_group(group_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.select(item_columns).sort_by(
            [("length", "descending"), *((key, "ascending") for key in keys)]
        )
        bins, offsets, fills = map(
            np.array, pack_best_fit(rows["length"].to_numpy().tolist(), capacity)
        )
        placement = (bins * groups + group_key[0].as_py(), offsets, fills[bins])
        return pa.table(
            [*rows.columns, *placement], [*item_columns, *_PLACEMENT_COLUMNS]
        )

    item_columns = items.columns
    schema = items.withColumns(
        {name: lit(None).cast("long") for name in _PLACEMENT_COLUMNS}
    ).schema
    # ``sequence_id`` holds the group index until ``pack_group`` replaces it with the bin id.
    assigned = assign_groups(items, keys, groups, group_size)
    return materialize_columns(
        assigned.groupBy("sequence_id").applyInArrow(pack_group, schema)
    )


def _pack_tree(
    items: DataFrame,
    keys: list[str],
    groups: int,
    capacity: int,
    fill_threshold: float,
    group_size: int,
) -> DataFrame:
    """Pack one level, recursively merge its underfull bins, and map the items to their final placements."""
    packed = _pack_level(items, keys, groups, capacity, group_size)
    if groups == 1:
        return packed.drop("sequence_fill")
    underfull = packed.filter(
        (col("offset") == 0) & (col("sequence_fill") < fill_threshold)
    ).select(col("sequence_id").alias("bin"), col("sequence_fill").alias("length"))
    # A bin that cannot fit even the smallest bin cannot be merged. Only one row per fill level is collected.
    fill_counts = dict(underfull.groupBy("length").count().collect())
    max_length = capacity - min(fill_counts, default=0)
    n_mergeable = sum(
        count for length, count in fill_counts.items() if length <= max_length
    )
    parent_groups = math.ceil(n_mergeable / group_size)
    if n_mergeable < 2 or parent_groups >= groups:
        return packed.drop("sequence_fill")
    merged = _pack_tree(
        underfull.filter(col("length") <= max_length),
        ["bin"],
        parent_groups,
        capacity,
        fill_threshold,
        group_size,
    )
    child = packed.alias("below")
    parent = merged.alias("above")
    # Sequences finalized at this level get even ids, and those from higher levels get odd ids.
    return child.join(
        parent, col("below.sequence_id") == col("above.bin"), "left"
    ).select(
        *(child[name] for name in items.columns),
        coalesce(col("above.sequence_id") * 2 + 1, col("below.sequence_id") * 2).alias(
            "sequence_id"
        ),
        (col("below.offset") + coalesce("above.offset", lit(0))).alias("offset"),
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int,
    nearly_full: float = 0.995,
    group_size: int = 20_000,
) -> DataFrame:
    """Pack ``pieces(doc_id, piece, length)`` contiguously into sequences, adding ``sequence_id`` and ``offset``.

    Each task packs about ``group_size`` items at a time, and a bin is closed once its fill ratio reaches
    ``nearly_full``. Recursion stops at a single group, or when another level would not reduce the number of groups. The
    result is independent of the input partitioning; ties in length are broken by ascending id. Every row is placed
    exactly once, including duplicates and rows with null ids, which are spread across tasks to avoid skew. A length
    that is null or outside 1 to ``capacity`` raises an error. All other columns are shuffled too, so drop ``ids`` if
    only the packing plan is needed.
    """
    validated_length = when(
        col("length").between(1, capacity), col("length")
    ).otherwise(raise_error(f"Every piece must be 1 to {capacity} tokens long."))
    items = materialize_columns(
        pieces.drop(*_PLACEMENT_COLUMNS).withColumn("length", validated_length)
    )
    groups = max(1, math.ceil(items.count() / group_size))
    return _pack_tree(
        items, ["doc_id", "piece"], groups, capacity, nearly_full * capacity, group_size
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its concatenated token ids and piece offsets. The input must include ``ids``."""
    pieces = array_sort(collect_list(struct("offset", "doc_id", "piece", "ids"))).alias(
        "pieces"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces, F.sum("length").alias("length"))
        .select(
            "sequence_id",
            "length",
            aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
            transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
        )
    )

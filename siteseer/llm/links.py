"""Exact verification stage of a set similarity join: turn candidate groups into clusters and link counts.

A set can belong to many groups, and a group can be huge, so candidate pairs are never materialized. Instead, each set is
assigned to one *cell*, keyed by the minimum id that shares a group with it, and only cells that co-occur in a group are
compared. Cells are split into blocks of bounded size, and each pair of blocks forms one unit of work, a *tile*. Any two
sets are compared in at most one tile, so per-tile counts can be summed.

The *core* of a cell consists of the sets within half the maximum Jaccard distance of its pivot, the set whose id is the
cell key. By the triangle inequality they are all linked to each other, so even a very large group of near-duplicates
needs no pairwise comparison within a core.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    greatest,
    inline,
    lit,
    pmod,
    size,
    struct,
    try_divide,
    xxhash64,
)

from siteseer.llm.arrays import from_list_array, segment_ids
from siteseer.llm.components import connected_components, local_components
from siteseer.llm.tasks import limit_arrow_batch_size
from siteseer.session import materialize_columns

SETS_PER_BLOCK = 512
_BLOCK_TOKENS_PER_SET = 512
_TOKENS_PER_PRODUCT = 2048


def jaccard(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two arrays of distinct elements, or 1 if both are empty."""
    intersection_size = size(array_intersect(left, right))
    return coalesce(
        try_divide(intersection_size, size(left) + size(right) - intersection_size),
        lit(1.0),
    )


def _compute_link_matrix(
    left: pa.ListArray, right: pa.ListArray, threshold: float
) -> np.ndarray:
    """Return a mask of set pairs that meet the Jaccard threshold, using incidence matrix products over common tokens."""
    sides = [from_list_array(left), from_list_array(right)]
    common_tokens = np.intersect1d(sides[0][0], sides[1][0])

    def iter_incidence_matrices(
        tokens: np.ndarray, offsets: np.ndarray
    ) -> Iterator[np.ndarray]:
        order = np.argsort(tokens)
        tokens = tokens[order]
        rows = segment_ids(offsets)[order]
        columns = np.searchsorted(common_tokens, tokens)
        is_common = common_tokens.take(columns, mode="clip") == tokens
        rows = rows[is_common]
        columns = columns[is_common]
        for start in range(0, len(common_tokens), _TOKENS_PER_PRODUCT):
            chunk = slice(
                *np.searchsorted(columns, [start, start + _TOKENS_PER_PRODUCT])
            )
            matrix = np.zeros((len(offsets) - 1, _TOKENS_PER_PRODUCT), np.float32)
            matrix[rows[chunk], columns[chunk] - start] = 1
            yield matrix

    intersection_sizes = np.zeros((len(left), len(right)))
    if len(common_tokens):
        for a, b in zip(
            iter_incidence_matrices(*sides[0]),
            iter_incidence_matrices(*sides[1]),
            strict=True,
        ):
            intersection_sizes += a @ b.T
    union_sizes = (
        np.diff(sides[0][1])[:, None] + np.diff(sides[1][1]) - intersection_sizes
    )
    return intersection_sizes >= threshold * union_sizes - 1e-9


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], threshold: float
) -> Iterator[pa.RecordBatch]:
    """For each linked set in each tile, yield its linked document count and the minimum id in its local component."""
    for batch in batches:
        results = []
        for tile in batch["blocks"]:
            sets = tile.values.flatten()
            left = tile[0].values
            right = tile[-1].values
            src, dst = np.nonzero(
                _compute_link_matrix(
                    left.field("tokens"), right.field("tokens"), threshold
                )
            )
            src, dst = (
                (src[src < dst], dst[src < dst])
                if len(tile) == 1
                else (src, dst + len(left))
            )
            ids = sets.field("id").to_numpy()
            copies = sets.field("copies").to_numpy()
            link_counts = np.bincount(src, copies[dst], len(ids)) + np.bincount(
                dst, copies[src], len(ids)
            )
            components = local_components(len(ids), src, dst)
            roots = ids.copy()
            np.minimum.at(roots, components, ids)
            results.append(
                np.stack([ids, link_counts.astype(np.int64), roots[components]])[
                    :, link_counts > 0
                ]
            )
        yield pa.record_batch(list(np.hstack(results)), ["id", "links", "root"])


def _build_tiles(blocks: DataFrame, cell_pairs: DataFrame) -> DataFrame:
    """Return the one or two ``blocks`` of each tile of the given cell pairs, excluding tiles within a single core."""
    keys = blocks.select("cell", struct("cell", "core", "block").alias("key"))
    key, other_key = col("key"), col("other_key")
    tile_keys = (
        cell_pairs.join(keys, "cell")
        .join(keys.toDF("other_cell", "other_key"), "other_cell")
        .filter(
            (key <= other_key)
            & ~((key["cell"] == other_key["cell"]) & key["core"] & other_key["core"])
        )
        .select(key, other_key, inline(array_distinct(array(key, other_key))))
    )
    tile_blocks = tile_keys.join(blocks, ["cell", "core", "block"])
    return (
        tile_blocks.groupBy(key, other_key)
        .agg(collect_list("sets").alias("blocks"))
        .select("blocks")
    )


def _link_sets(
    groups: DataFrame,
    with_tokens: Callable[[DataFrame], DataFrame],
    threshold: float,
    sets_per_block: int,
) -> DataFrame:
    """Return ``(id, links, root)`` rows. ``links`` sums to each set's link count; edges to roots span the clusters."""
    limit_arrow_batch_size(groups.sparkSession)
    groups = materialize_columns(groups)
    members = materialize_columns(
        with_tokens(groups.groupBy("id").agg(F.min("leader").alias("cell")))
    )
    group_cells = (
        groups.join(members.select("id", "cell"), "id")
        .select("group", "cell")
        .distinct()
    )
    cell_pairs = (
        group_cells.join(group_cells.toDF("group", "other_cell"), "group")
        .filter(col("cell") <= col("other_cell"))
        .select("cell", "other_cell")
        .distinct()
    )

    pivots = members.select(col("id").alias("cell"), col("tokens").alias("pivot"))
    is_core = (jaccard(col("tokens"), col("pivot")) >= (1 + threshold) / 2).alias(
        "core"
    )
    flagged = materialize_columns(
        members.join(pivots, "cell").select("id", "cell", "copies", "tokens", is_core)
    )
    weighted_size = F.sum(greatest(size("tokens") / _BLOCK_TOKENS_PER_SET, lit(1.0)))
    cell_stats = flagged.groupBy("cell", "core").agg(
        ceil(weighted_size / sets_per_block).alias("n_blocks"),
        F.sum("copies").alias("documents"),
        F.min("id").alias("root"),
    )
    with_stats = flagged.join(materialize_columns(cell_stats), ["cell", "core"])
    blocks = with_stats.groupBy(
        "cell", "core", pmod(xxhash64("id"), col("n_blocks")).alias("block")
    ).agg(collect_list(struct("id", "copies", "tokens")).alias("sets"))
    tile_links = _build_tiles(blocks, cell_pairs).mapInArrow(
        lambda batches: _compare_tiles(batches, threshold),
        "id long, links long, root long",
    )
    core_links = with_stats.filter("core").select(
        "id", (col("documents") - col("copies")).alias("links"), "root"
    )
    return materialize_columns(tile_links.unionByName(core_links))


def cluster_documents(
    documents: DataFrame,
    groups: DataFrame,
    with_tokens: Callable[[DataFrame], DataFrame],
    threshold: float,
    sets_per_block: int = SETS_PER_BLOCK,
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (minimum id in its cluster) and ``n_links`` (documents meeting the threshold).

    ``documents(doc_id, id, copies)`` maps each document to the minimum id and count of documents with the same set.
    ``groups(group, id, leader)`` lists the candidate sets in each group, along with the group's minimum id.
    ``with_tokens`` adds ``copies`` and the set itself, ``tokens``, to a DataFrame with an ``id`` column.
    """
    edges = _link_sets(groups, with_tokens, threshold, sets_per_block)
    link_counts = edges.groupBy("id").agg(F.sum("links").alias("links"))
    # Materialize so that Spark can split a heavily skewed group of duplicates across tasks in the final join.
    clusters = materialize_columns(
        link_counts.join(connected_components(edges.select("id", "root")), "id", "left")
    )
    return documents.join(clusters, "id", "left").select(
        "doc_id",
        coalesce("root", "id").alias("class_id"),
        (col("copies") - 1 + coalesce("links", lit(0))).alias("n_links"),
    )

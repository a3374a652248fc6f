"""Build a prefix trie of conversations to find shared prefixes and the tokens that reusing them would save.

Turns are hashed before any shuffle. Conversations are sorted by their digests and range-partitioned into shards, and
each shard builds a ternary search tree over its dictionary-encoded turns. In sorted order, a prefix can cross into
another shard only through the shard's first or last conversation. These are the shard's *anchors*. Nodes on their paths
are boundary nodes, whose partial counts Spark merges across shards. All other nodes are final and need no merging.

A very long conversation is also an anchor. Only its first turns go into a tree, and the rest go straight to the merge.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    length,
    lit,
    octet_length,
    sha2,
    sort_array,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from siteseer.llm.arrays import from_binary_array, from_list_array
from siteseer.llm.tasks import chunk_bounds, limit_arrow_batch_size
from siteseer.llm.ternary_tree import ROOT, TernaryTree
from siteseer.operators.series import ROW_NO, SERIES_ROWS, RunningAggregate, SeriesSpec
from siteseer.session import materialize, materialize_columns, shuffle_partitions

COUNT_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_KEY = ("conv_id", "depth")

_DIGEST_BYTES = 16

# Schema of the per-shard node rows. A boundary node has the ``digest`` of its last turn and one row per ``anchor``. A
# final node has a null ``digest``, and its ``anchor`` is set only if its parent is a boundary node.
_SHARD_SCHEMA = pa.schema(
    [
        *(
            (name, pa.int64())
            for name in (
                *NODE_KEY,
                "parent_conv_id",
                *COUNT_COLUMNS,
                "tokens",
                "anchor",
            )
        ),
        ("digest", pa.binary()),
        ("ended", pa.list_(pa.int64())),
    ]
)


class PrefixTrie(NamedTuple):
    """``nodes`` has one row per distinct prefix, keyed by the smallest ``conv_id`` sharing it and its ``depth`` in turns.

    Its other columns are ``parent_conv_id`` (null at the root), ``n_convs`` (conversations that start with the prefix),
    ``n_children``, ``n_leaves`` (leaves in the subtree, including the node itself) and ``saved_tokens`` (tokens saved
    by computing each node in the subtree once instead of once per conversation).

    ``endings`` lists in ``ended`` the conversations that end at each node. The ids are split into sorted,
    non-overlapping chunks of bounded size, so a heavily duplicated conversation spans several rows.
    """

    nodes: DataFrame
    endings: DataFrame


def build_prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    tokens: Column | None = None,
    shard_turns: int = 1 << 16,
    tree_depth: int = 4096,
) -> PrefixTrie:
    """Build the prefix trie from ``turns(conv_id, turn, role, text)``. Other columns are ignored.

    ``tokens`` computes a turn's size from its role and text, and defaults to the text length in code points.
    ``conversations`` may list additional ids that have no turns and end at the root. A null role or text is treated as
    empty, and rows with a null ``conv_id`` are dropped. Null turn numbers sort first and ties are broken by turn digest,
    so identical conversations get the same order. A duplicate row counts as another turn. With no conversations the
    trie is empty and has no root node.

    Each shard's tree holds about ``shard_turns`` turns, and at most ``tree_depth`` turns per conversation. Both limit
    task memory and do not affect the result.
    """
    hashed_turns = _hash_turns(turns, tokens)
    conversation_spec = SeriesSpec.of(hashed_turns, ["conv_id"], ["turn", "digest"])
    numbered_turns = materialize_columns(
        conversation_spec.number(hashed_turns).drop("turn")
    )
    in_tree = col(ROW_NO) < tree_depth
    paths = _build_paths(numbered_turns.where(in_tree), conversations)
    shard_nodes = materialize_columns(_build_shard_nodes(paths, shard_turns))

    partial_nodes = shard_nodes.where(col("digest").isNotNull()).drop("parent_conv_id")
    partial_nodes = partial_nodes.unionByName(
        _as_boundary_rows(numbered_turns.where(~in_tree))
    )
    anchor_spec = SeriesSpec.of(partial_nodes, ["anchor"], ["depth"])
    boundary_rows = materialize(_merge_boundary_nodes(partial_nodes, anchor_spec))
    parents = boundary_rows.select(
        "anchor",
        (col("depth") + 1).alias("depth"),
        col("conv_id").alias("parent_conv_id"),
    )
    merged_nodes = boundary_rows.groupBy(*NODE_KEY, "n_convs", "n_children").agg(
        F.min("anchor").alias("anchor"),
        *(F.sum(name).alias(name) for name in ("n_leaves", "saved_tokens")),
    )

    final_nodes = shard_nodes.where(col("digest").isNull())
    columns = [*NODE_KEY, "parent_conv_id", *COUNT_COLUMNS]
    unlinked_nodes = (
        final_nodes.where(col("anchor").isNotNull())
        .select(*merged_nodes.columns)
        .unionByName(merged_nodes)
    )
    linked_nodes = unlinked_nodes.join(parents, ["anchor", "depth"], "left").select(
        *columns
    )
    endings = final_nodes.select(*NODE_KEY, "ended").unionByName(
        boundary_rows.select(*NODE_KEY, "ended")
    )
    nodes = (
        final_nodes.where(col("anchor").isNull())
        .select(*columns)
        .unionByName(linked_nodes)
    )
    return PrefixTrie(nodes, endings.where(col("ended").isNotNull()))


def _hash_turns(turns: DataFrame, tokens: Column | None) -> DataFrame:
    cleaned_turns = turns.where(col("conv_id").isNotNull()).fillna("", ["role", "text"])
    hash_input = concat_ws(":", octet_length("role"), "role", "text")
    return cleaned_turns.select(
        col("conv_id").cast("long"),
        "turn",
        unhex(substring(sha2(hash_input, 256), 1, 2 * _DIGEST_BYTES)).alias("digest"),
        coalesce(length("text") if tokens is None else tokens, lit(0))
        .cast("long")
        .alias("tokens"),
    )


def _build_paths(
    numbered_turns: DataFrame, conversations: DataFrame | None
) -> DataFrame:
    """Return each conversation's concatenated digests (``path``), per-turn ``tokens`` and truncation flag (``goes_on``)."""
    if conversations is not None:
        conversation_ids = conversations.select(col("conv_id").cast("long")).dropna()
        numbered_turns = numbered_turns.unionByName(
            conversation_ids, allowMissingColumns=True
        )
    turn = when(
        col(ROW_NO).isNotNull(),
        struct(ROW_NO, F.hex("digest").alias("digest"), "tokens"),
    )
    sorted_turns = sort_array(collect_list(turn))
    return numbered_turns.groupBy("conv_id").agg(
        unhex(array_join(sorted_turns["digest"], "")).alias("path"),
        sorted_turns["tokens"].alias("tokens"),
        (coalesce(F.max(SERIES_ROWS), lit(0)) > count(ROW_NO)).alias("goes_on"),
    )


def _build_shard_nodes(paths: DataFrame, shard_turns: int) -> DataFrame:
    """Build each shard's node rows. The sort key includes ``conv_id`` so duplicate conversations can span shards."""

    def build_partition_nodes(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_bounds(
                batch["tokens"].value_lengths().to_numpy() + 1, shard_turns
            ):
                yield _ShardTrie(batch.slice(start, end - start)).rows()

    spark = paths.sparkSession
    sort_columns = ["path", "conv_id"]
    limit_arrow_batch_size(spark)
    sorted_paths = paths.repartitionByRange(
        shuffle_partitions(spark), *sort_columns
    ).sortWithinPartitions(*sort_columns)
    return sorted_paths.mapInArrow(
        build_partition_nodes, from_arrow_schema(_SHARD_SCHEMA)
    )


class _ShardTrie:
    """Trie over one shard of sorted conversations. A boundary node counts only those children that are final nodes."""

    def __init__(self, paths: pa.RecordBatch) -> None:
        digests, offsets = from_binary_array(paths["path"], f"V{_DIGEST_BYTES}")
        dictionary, first_indices, turn_ids = np.unique(
            digests, return_index=True, return_inverse=True
        )
        tree = TernaryTree(
            [turn_ids[start:end].tolist() for start, end in pairwise(offsets.tolist())]
        )
        self.digests = [b"", *dictionary[tree.symbols[1:]].tolist()]
        self.tokens = [
            0,
            *from_list_array(paths["tokens"])[0][
                first_indices[tree.symbols[1:]]
            ].tolist(),
        ]

        conv_ids = paths["conv_id"].to_pylist()
        truncated_flags = paths["goes_on"].to_pylist()
        self.smallest = [max(conv_ids)] * len(tree)
        self.parents = [ROOT] * len(tree)
        self.depths = [0] * len(tree)
        self.members, self.children, self.leaves, self.saved = (
            [0] * len(tree) for _ in COUNT_COLUMNS
        )
        self.ended: dict[int, list[int]] = defaultdict(list)
        self.anchors: dict[int, list[int]] = defaultdict(list)
        for conv_id, node, is_truncated in zip(
            conv_ids, tree.last_nodes, truncated_flags, strict=True
        ):
            self.members[node] += 1
            self.smallest[node] = min(self.smallest[node], conv_id)
            if not is_truncated:
                self.ended[node].append(conv_id)
            if is_truncated or conv_id in (conv_ids[0], conv_ids[-1]):
                self.anchors[node].append(conv_id)
        for node, parent, depth in reversed(list(tree.walk())):
            self.parents[node], self.depths[node] = parent, depth
            self._add_to_parent(node, parent)

    def _add_to_parent(self, node: int, parent: int) -> None:
        self.members[parent] += self.members[node]
        self.smallest[parent] = min(self.smallest[parent], self.smallest[node])
        if node in self.anchors:
            self.anchors[parent] += self.anchors[node]
            return
        self.leaves[node] += not self.children[node]
        self.saved[node] += (self.members[node] - 1) * self.tokens[node]
        self.children[parent] += 1
        self.leaves[parent] += self.leaves[node]
        self.saved[parent] += self.saved[node]

    def rows(self) -> pa.RecordBatch:
        rows = []
        for node, counts in enumerate(
            zip(self.members, self.children, self.leaves, self.saved, strict=True)
        ):
            parent, tokens, ended = (
                self.parents[node],
                self.tokens[node],
                self.ended.get(node),
            )
            key_fields = self.smallest[node], self.depths[node], self.smallest[parent]
            if node in self.anchors:
                first_anchor, *other_anchors = self.anchors[node]
                rows.append(
                    (
                        *key_fields,
                        *counts,
                        tokens,
                        first_anchor,
                        self.digests[node],
                        ended,
                    )
                )
                rows += [
                    (
                        *key_fields,
                        *[0] * len(COUNT_COLUMNS),
                        tokens,
                        anchor,
                        self.digests[node],
                        None,
                    )
                    for anchor in other_anchors
                ]
            else:
                rows.append(
                    (
                        *key_fields,
                        *counts,
                        tokens,
                        self.anchors.get(parent, [None])[0],
                        None,
                        ended,
                    )
                )
        return pa.record_batch(
            list(map(list, zip(*rows, strict=True))), schema=_SHARD_SCHEMA
        )


def _as_boundary_rows(overflow_turns: DataFrame) -> DataFrame:
    """Convert each turn beyond the tree depth limit into a boundary node that counts only its own conversation."""
    depth = col(ROW_NO) + 1
    counts = [
        lit(int(name == "n_convs")).cast("long").alias(name) for name in COUNT_COLUMNS
    ]
    ended = when(depth == col(SERIES_ROWS), array("conv_id")).alias("ended")
    anchor = col("conv_id").alias("anchor")
    return overflow_turns.select(
        "conv_id", depth.alias("depth"), *counts, "tokens", anchor, "digest", ended
    )


def _merge_boundary_nodes(
    partial_nodes: DataFrame, anchor_spec: SeriesSpec
) -> DataFrame:
    """Give each row its node's global id, conversation and child counts, and its share of the leaves and saved tokens.

    Nodes are matched across shards by two running sums of 64-bit hashes over their turns and depths. Each contribution
    to a subtree is attributed to exactly one anchor, so reverse running sums along the anchors never double count.
    """
    hashes = {
        f"_key_{salt}": xxhash64(lit(salt), "depth", "digest").cast("decimal(28)")
        for salt in range(2)
    }
    key_columns = list(hashes)
    keyed_rows = anchor_spec.running(
        partial_nodes,
        {name: RunningAggregate("sum", value) for name, value in hashes.items()},
    )
    node_counts = keyed_rows.groupBy(*key_columns, "depth", "digest").agg(
        *(F.min(name).alias(name) for name in ("conv_id", "anchor")),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children")),
    )
    parent_key = [(col(name) - value).alias(name) for name, value in hashes.items()]
    child_increments = node_counts.select(*parent_key, lit(1).alias("n_children"))
    nodes = (
        node_counts.unionByName(child_increments, allowMissingColumns=True)
        .groupBy(*key_columns)
        .agg(
            F.min("conv_id").alias("conv_id"),
            F.min("anchor").alias("_booked_on"),
            *(F.sum(name).alias(name) for name in ("n_convs", "n_children")),
        )
    )
    is_owner = col("anchor") == col("_booked_on")
    leaves = col("n_leaves") + (is_owner & (col("n_children") == 0)).cast("long")
    saved = col("saved_tokens") + when(
        is_owner, (col("n_convs") - 1) * col("tokens")
    ).otherwise(0)
    subtree_aggs = {
        "_leaves": RunningAggregate("sum", leaves, backward=True),
        "_saved": RunningAggregate("sum", saved, backward=True),
    }
    subtree_sums = anchor_spec.running(
        keyed_rows.drop("conv_id", "n_convs", "n_children").join(nodes, key_columns),
        subtree_aggs,
    )
    boundary_rows = subtree_sums.withColumns(
        {"n_leaves": col("_leaves"), "saved_tokens": col("_saved")}
    )
    return boundary_rows.select("anchor", *NODE_KEY, *COUNT_COLUMNS, "ended")

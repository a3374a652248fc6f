"""Helpers for building small test corpora. All generated words and texts are synthetic."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from siteseer.session import create_local_df

_SYLLABLES = "ba ke lo mi nu ra se ti vo zu gan per dol fin hut".split()
_FUNCTION_WORDS = "the of and to in is".split()


def words(random: Random, count: int) -> list[str]:
    return [
        (
            random.choice(_FUNCTION_WORDS)
            if random.random() < 0.25
            else "".join(random.choices(_SYLLABLES, k=3))
        )
        for _ in range(count)
    ]


def prose(random: Random, count: int) -> str:
    return " ".join(words(random, count)).capitalize() + "."


def replace_words(random: Random, text: str, count: int) -> str:
    tokens = text.split()
    for index in random.sample(range(len(tokens)), count):
        tokens[index] = f"other{random.randrange(10**9)}"
    return " ".join(tokens)


def documents(
    spark: SparkSession, texts: list[str | None], ids: list[int | None] | None = None
) -> DataFrame:
    return create_local_df(
        spark,
        zip(ids or range(len(texts)), texts, strict=True),
        "doc_id long, text string",
    )


def collect_records(df: DataFrame, *sort_cols: str) -> list[dict]:
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_cols])
        if sort_cols
        else table
    ).to_pylist()


def read_sample_table(data_dir: Path, name: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(data_dir / scale / f"{name}.parquet").to_pylist()


def brute_force_classes(sets: dict[int, frozenset], threshold: float) -> list[dict]:
    """Compute connected components and node degrees from all-pairs Jaccard similarity."""
    neighbors = {
        doc_id: [
            other_id
            for other_id, b in sets.items()
            if other_id != doc_id and len(a & b) >= threshold * len(a | b) - 1e-9
        ]
        for doc_id, a in sets.items()
    }
    components: dict[int, int] = {}
    for root in sorted(sets):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in components:
                components[node] = root
                stack += neighbors[node]
    return [
        {"doc_id": node, "class_id": components[node], "n_links": len(neighbors[node])}
        for node in sorted(sets)
    ]


def brute_force_trie(conversations: dict[int, list[tuple[str, str]]]) -> list[dict]:
    """Build trie nodes by enumerating the members of every prefix, sorted by smallest conversation ID and depth."""
    members = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv_id)
    subtrees = defaultdict(list)
    child_counts = defaultdict(int)
    for prefix in members:
        child_counts[prefix[:-1]] += bool(prefix)
        for depth in range(len(prefix) + 1):
            subtrees[prefix[:depth]].append(prefix)
    nodes = [
        {
            "conv_id": ids[0],
            "depth": len(prefix),
            "parent_conv_id": members[prefix[:-1]][0] if prefix else None,
            "n_convs": len(ids),
            "n_children": child_counts[prefix],
            "n_leaves": sum(
                not child_counts[descendant] for descendant in subtrees[prefix]
            ),
            "saved_tokens": sum(
                (len(members[descendant]) - 1) * len(descendant[-1][1])
                for descendant in subtrees[prefix]
                if descendant
            ),
            "ends_sha256": sha256(
                ",".join(str(i) for i in ids if len(conversations[i]) == len(prefix))
            ),
        }
        for prefix, ids in members.items()
    ]
    return sorted(nodes, key=lambda node: (node["conv_id"], node["depth"]))


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()

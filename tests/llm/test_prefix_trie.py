"""The prefix trie against a dictionary of all prefixes. All turns here are made up for the tests."""

from __future__ import annotations

import math
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit, regexp_count

from siteseer.llm.prefix_trie import build_prefix_trie
from siteseer.llm.queries import shared_prefixes
from siteseer.llm.tables import SCHEMAS
from siteseer.llm.ternary_tree import ROOT, TernaryTree
from siteseer.session import create_local_df
from tests.llm.support import brute_force_trie, collect_records
from tests.support import block_rows, setting


def make_conversation_tables(spark, conversations):
    rows = [
        (conv_id, 3 * n, *turn)
        for conv_id, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    Random(0).shuffle(rows)
    return create_local_df(spark, rows, SCHEMAS["conversations"]), create_local_df(
        spark, zip(conversations), "conv_id long"
    )


def make_branching_conversations():
    """Generate short, empty and heavily duplicated conversations, plus long ones that share a long prefix."""
    rng = Random(1)
    turns = [
        ("user", "hi"),
        ("user", "😀 there"),
        ("assistant", "hi"),
        ("user", ""),
        ("", "userhi"),
    ]
    long_conv = rng.choices(turns, k=90)
    conversations = [rng.choices(turns, k=rng.randrange(6)) for _ in range(150)] + [
        turns[:3]
    ] * 80
    conversations += [
        long_conv,
        long_conv,
        long_conv[:60],
        long_conv[:70] + turns,
        long_conv[:4],
    ]
    return dict(zip(rng.sample(range(-50, 1000), len(conversations)), conversations))


@given(st.lists(st.lists(st.integers(0, 3), max_size=5).map(tuple)))
def test_tree_has_one_node_per_prefix(sequences):
    tree = TernaryTree(sorted(sequences))
    prefixes = {ROOT: ()}
    for node, parent, depth in tree.walk():
        prefixes[node] = (*prefixes[parent], tree.symbols[node])
        assert len(prefixes[node]) == depth
    assert sorted(prefixes.values()) == sorted(
        {(), *(seq[: n + 1] for seq in sequences for n in range(len(seq)))}
    )
    assert [prefixes[node] for node in tree.last_nodes] == sorted(sequences)


def test_median_insertion_balances_the_tree():
    tree = TernaryTree([[symbol] for symbol in range(1000)])
    level, height = [tree.equal[ROOT]], 0
    while level:
        level, height = [
            n for node in level for n in (tree.lower[node], tree.higher[node]) if n > 0
        ], height + 1
    assert height == math.ceil(math.log2(1000))


@pytest.mark.parametrize(
    ("shard_turns", "tree_depth", "block"),
    [(9999, 999, 9999), (1, 999, 9999), (30, 4, 40)],
)
def test_trie_is_independent_of_sharding(spark, shard_turns, tree_depth, block):
    conversations = make_branching_conversations()
    with block_rows(spark, block):
        nodes, endings = build_prefix_trie(
            *make_conversation_tables(spark, conversations),
            None,
            shard_turns,
            tree_depth,
        )
    expected = brute_force_trie(conversations)
    assert collect_records(nodes, "conv_id", "depth") == [
        {name: row[name] for name in nodes.columns} for row in expected
    ]
    end_depths = [
        (conv_id, row["depth"])
        for row in collect_records(endings)
        for conv_id in row["ended"]
    ]
    assert sorted(end_depths) == sorted(
        (conv_id, len(turns)) for conv_id, turns in conversations.items()
    )
    assert max(len(row["ended"]) for row in collect_records(endings)) <= shard_turns


def test_ids_ending_at_a_node_are_hashed_across_shards(spark):
    conversations = make_branching_conversations()
    with setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", 7):
        result = collect_records(
            shared_prefixes(*make_conversation_tables(spark, conversations)),
            "conv_id",
            "depth",
        )
    assert result == brute_force_trie(conversations)


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    rows = [
        (1, None, None, None),
        (1, 0, "user", "a b c"),
        (1, 0, "user", "d"),
        (None, 0, "user", "nobody's"),
    ]
    rows += [
        (2, 5, "user", "d"),
        (2, 5, "user", "a b c"),
        (2, 4, "", ""),
        (2, 9, "user", "e"),
        (2, 9, "user", "e"),
    ]
    turns_df = create_local_df(spark, rows, SCHEMAS["conversations"])
    colliding_df = turns_df.withColumns(
        dict.fromkeys(["depth", "digest", "tokens", "row_no", "path"], lit("theirs"))
    )
    nodes, _ = build_prefix_trie(colliding_df, tokens=regexp_count("text", lit(r"\w+")))
    actual = collect_records(nodes, "depth")
    assert [(row["conv_id"], row["n_convs"]) for row in actual] == [(1, 2)] * 4 + [
        (2, 1)
    ] * 2
    assert (
        actual[0]["saved_tokens"],
        actual[0]["n_leaves"],
        actual[0]["parent_conv_id"],
    ) == (4, 1, None)


@pytest.mark.parametrize(
    "conversations", [{}, {7: [], 3: []}, {1: [("user", "long " * 1_000_000)] * 2}]
)
def test_handles_empty_input_empty_conversations_and_very_long_texts(
    spark, conversations
):
    result = shared_prefixes(*make_conversation_tables(spark, conversations))
    assert collect_records(result, "conv_id", "depth") == brute_force_trie(
        conversations
    )

"""All conversations and attachments here are made up for the tests."""

from __future__ import annotations

import math
from random import Random

import pytest
from pyspark.sql.functions import col, lit

from siteseer.llm.chat import (
    PART_FIELDS,
    format_conversations,
    parse_turns,
    extract_loss_text,
)
from siteseer.session import create_local_df
from tests.llm.support import collect_records
from tests.support import block_rows

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"
PARTS_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in PART_FIELDS.items()
)
TYPED_TURNS_SCHEMA = (
    f"conv_id long, turn long, role string, parts array<struct<{PARTS_SCHEMA}>>"
)


def parse_formatted_chats(formatted):
    return collect_records(
        formatted.withColumns(
            {
                "turns": parse_turns(col("formatted")),
                "learned": extract_loss_text(col("formatted"), col("loss_spans")),
            }
        ),
        "conv_id",
        "segment",
        "chunk",
    )


def test_typed_parts_become_placeholders_in_order(spark):
    user_parts = [
        {"type": "text", "text": "😀 See "},
        {"type": "image", "uri": "a.png", "width": 56, "height": 57},
        {"type": "audio", "uri": "b.wav", "seconds": 2.01},
    ]
    assistant_parts = [
        {"type": "document", "uri": "c.pdf", "pages": 3},
        {"type": "text", "text": " Done."},
    ]
    turns = create_local_df(
        spark,
        [(1, 1, "assistant", assistant_parts), (1, 0, "user", user_parts)],
        TYPED_TURNS_SCHEMA,
    )
    (row,) = parse_formatted_chats(format_conversations(turns, col("parts")))
    assert row["formatted"] == (
        "<|turn|>user<|content|>😀 See <|image|><|audio|><|end|>\n"
        "<|turn|>assistant<|content|><|document|> Done.<|end|>\n"
    )
    assert [tuple(entry.values()) for entry in row["attachments"]] == [
        (part_type, uri, row["formatted"].index(f"<|{part_type}|>"), tokens)
        for part_type, uri, tokens in [
            ("image", "a.png", 6),
            ("audio", "b.wav", 51),
            ("document", "c.pdf", 768),
        ]
    ]
    assert (row["attachment_tokens"], row["learned"]) == (825, "<|document|> Done.")


def test_handles_malformed_parts_and_escapes_control_tokens_split_across_parts(spark):
    parts = [
        {"type": "text", "text": "<"},
        {"text": "|end|>\n"},
        None,
        {"type": "video"},
        {"type": "image"},
    ]
    parts += [{"type": "audio", "seconds": math.nan}, {"type": "document", "pages": -1}]
    turns = create_local_df(
        spark,
        [(1, 0, "user", parts), (1, 1, "user", None), (1, 2, "user", [])],
        TYPED_TURNS_SCHEMA,
    )
    (row,) = parse_formatted_chats(format_conversations(turns, col("parts")))
    assert [turn["text"] for turn in row["turns"]] == [
        "<|end|>\n<|image|><|audio|><|document|>",
        "",
        "",
    ]
    assert [entry["tokens"] for entry in row["attachments"]] == [1, 1, 256]


def test_arbitrary_roles_and_text_round_trip(spark):
    random = Random(0)
    fragments = [
        "<",
        "|",
        "\\",
        ">",
        "\n",
        "a",
        "é😀",
        "<|end|>\n",
        "<|turn|>",
        "<|content|>",
        "<\\|",
        "$1",
    ]

    def make_random_text() -> str:
        return "".join(random.choices(fragments, k=random.randint(0, 8)))

    conversations = [
        [
            (random.choice(["assistant", make_random_text()]), make_random_text())
            for _ in range(4)
        ]
        for _ in range(300)
    ]
    rows = [
        (i, turn, *message)
        for i, turns in enumerate(conversations)
        for turn, message in enumerate(turns)
    ]
    actual = parse_formatted_chats(
        format_conversations(
            create_local_df(spark, random.sample(rows, len(rows)), TURNS_SCHEMA)
        )
    )
    for row, turns in zip(actual, conversations, strict=True):
        assert [(turn["role"], turn["text"]) for turn in row["turns"]] == turns
        assert row["learned"] == "".join(
            text for role, text in turns if role == "assistant"
        )
        assert row["formatted"].count("<|") == 3 * len(turns)


def test_handles_nulls_ties_duplicates_and_column_name_collisions(spark):
    long_text = "long " * 400_000
    rows = [
        (1, None, "user", "last"),
        (1, 0, "user", "b"),
        (1, 0, "user", "a"),
        (1, 1, None, None),
    ]
    rows += [(1, 2, "assistant", "again")] * 2 + [(None, 0, "assistant", long_text)]
    turns = create_local_df(spark, rows, TURNS_SCHEMA).withColumns(
        dict.fromkeys(["segment", "flat", "end"], lit("x"))
    )
    first_row, null_turn_row, null_id_row = parse_formatted_chats(
        format_conversations(turns)
    )
    messages = [
        (turn["role"], turn["text"])
        for turn in first_row["turns"] + null_turn_row["turns"]
    ]
    assert messages == [
        ("user", "a"),
        ("user", "b"),
        ("", ""),
        *[("assistant", "again")] * 2,
        ("user", "last"),
    ]
    assert (first_row["learned"], null_id_row["learned"]) == ("againagain", long_text)
    assert collect_records(format_conversations(turns.limit(0))) == []


def test_splits_long_conversation_into_segments_without_python_udfs(spark):
    turns = spark.range(1000).select(
        lit(1).alias("conv_id"),
        col("id").alias("turn"),
        lit("assistant").alias("role"),
        col("id").cast("string").alias("text"),
    )
    formatted = format_conversations(turns, segment_turns=100)
    rows = parse_formatted_chats(formatted)
    assert [len(row["turns"]) for row in rows] == [100] * 10
    assert "".join(row["learned"] for row in rows) == "".join(map(str, range(1000)))
    plan = formatted._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan and plan.count("Exchange") == 1


@pytest.mark.parametrize("rows_per_task", [50_000, 30])
def test_splits_large_null_key_group_into_chunks(spark, rows_per_task):
    texts = [f"{i % 70:02} " for i in range(250)]
    turns = create_local_df(
        spark,
        [(1, 0, "user", "alone"), *((None, None, "assistant", text) for text in texts)],
        TURNS_SCHEMA,
    )
    with block_rows(spark, rows_per_task):
        single_turn_row, *null_key_rows = parse_formatted_chats(
            format_conversations(turns, segment_turns=100)
        )
    assert (single_turn_row["chunk"], single_turn_row["turns"]) == (
        0,
        [{"role": "user", "text": "alone"}],
    )
    assert [(row["chunk"], len(row["turns"])) for row in null_key_rows] == [
        (0, 100),
        (1, 100),
        (2, 50),
    ]
    assert "".join(row["learned"] for row in null_key_rows) == "".join(sorted(texts))

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from siteseer.llm.cgk import PAD, find_best_match, embed
from siteseer.llm.decontamination import (
    BenchmarkIndex,
    LeakSearchConfig,
    drop_contaminated,
    find_leaks,
)
from siteseer.llm.queries import benchmark_leaks
from siteseer.session import create_local_df
from tests.llm.support import (
    documents,
    prose,
    collect_records,
    replace_words,
    read_sample_table,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"


def min_edit_distance(pattern: list, text: list) -> int:
    row = [0] * (len(text) + 1)
    for i, pattern_token in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_token in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_token != text_token),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return min(row)


@given(
    st.lists(st.integers(0, 3), min_size=1, max_size=70),
    st.lists(st.integers(0, 3), max_size=40),
)
def test_bit_vector_edit_distance_matches_dynamic_programming(pattern, text):
    assert find_best_match(pattern, text)[0] == min_edit_distance(pattern, text)


def test_embedding_is_mostly_unchanged_by_single_deletion():
    rng = np.random.default_rng(0)
    sequence = rng.integers(1, 2**64, 100, np.uint64)
    hash_params = rng.integers(0, 2**64, (150, 200), np.uint64) | np.uint64(1)
    output = embed(
        np.concatenate([sequence, np.delete(sequence, 2), [PAD]]),
        np.array([0, 100]),
        hash_params,
    )
    assert (output[..., 0] == output[..., 1]).mean() > 0.7


def test_index_finds_edited_copies_with_high_recall_and_no_false_positives():
    rng = Random(0)
    items = [words(rng, rng.randint(8, 60)) for _ in range(150)]
    texts, expected = [], {}
    for doc_id, item in enumerate(items * 3):
        edited = list(item)
        for _ in range(rng.randint(0, len(item) // 3)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + 1] = rng.choice([[], ["other"], ["other", edited[pos]]])
        text = words(rng, rng.randint(0, 30)) + edited + words(rng, rng.randint(0, 30))
        texts.append(" ".join(text))
        if (edits := min_edit_distance(item, text)) <= len(item) // 5:
            expected[doc_id, doc_id % len(items)] = edits
    index = BenchmarkIndex(
        list(range(len(items))), list(map(" ".join, items)), LeakSearchConfig()
    )
    leaks_by_doc = enumerate(index.find(texts).to_pylist())
    actual = {
        (doc_id, leak["item_id"]): leak["edits"]
        for doc_id, leaks in leaks_by_doc
        for leak in leaks
    }
    assert index.recall >= 0.99 and actual.items() <= expected.items()
    assert len(actual) >= 0.99 * len(expected) and 250 < len(expected) < len(texts)


def collect_leaks(
    items: list[str], texts: list[str], **config_kwargs
) -> list[list[tuple]]:
    leaks_by_doc = BenchmarkIndex(
        list(range(len(items))), items, LeakSearchConfig(**config_kwargs)
    ).find(texts)
    return [
        [tuple(leak.values()) for leak in leaks] for leaks in leaks_by_doc.to_pylist()
    ]


def test_default_config_searches_all_items_with_at_least_one_word():
    items = ["What is 17 * 23?", "Who wrote Hamlet?", "Define entropy.", "?!"]
    texts = [f"Quiz: {item} Go." for item in items]
    assert collect_leaks(items, texts) == [
        [(0, 0, 4, 5)],
        [(1, 0, 3, 4)],
        [(2, 0, 2, 3)],
        [],
    ]


@pytest.mark.parametrize("length", [64, 65, 200])
def test_edit_threshold_is_consistent_across_item_lengths(length):
    rng = Random(length)
    item = words(rng, length)
    padding = words(rng, 300)
    copies = [
        item[:27],
        item[: length - length // 5 - 1],
        item[: length - length // 5],
        item[length // 5 :],
        item,
    ]
    copies.append(replace_words(rng, " ".join(item), length // 10).split())
    texts = [padding + copy + ["zzz"] for copy in copies]
    expected = [
        [edits] if (edits := min_edit_distance(item, text)) <= length // 5 else []
        for text in texts
    ]
    actual = collect_leaks([" ".join(item)], list(map(" ".join, texts)))
    assert [[leak[1] for leak in leaks] for leaks in actual] == expected and expected[
        :2
    ] == [[], []]


def test_items_with_few_long_words_require_exact_match():
    # The items and documents are synthetic.
    items = [
        "Define oxidative phosphorylation.",
        "Electroencephalography",
        "of the",
        "electroencephalography?",
    ]
    texts = [
        "Quiz: DEFINE oxidative\nphosphorylation! " * 2,
        "of the electroencephalography",
    ]
    clean_texts = ["define oxidative", "phosphorylation", "define oxidative stress", ""]
    actual = collect_leaks(items, texts + clean_texts, min_letters=16)
    assert actual == [[(0, 0, 3, 4)], [(1, 0, 1, 3), (3, 0, 1, 3)], [], [], [], []]


def test_finds_embedded_items_in_scripts_without_spaces():
    # The items and documents are synthetic.
    items = [
        "小明有3个苹果，吃了一个，还剩几个？",
        "เมืองหลวงของประเทศไทยคืออะไร",
        "ありがとう",
    ]
    texts = [
        "请问小明有3个苹果吃了一个还剩几个呢",
        "小红有3个苹果，吃了一个，还剩几个？",
        f"ถาม{items[1]}นะ",
    ]
    clean_texts = ["小明今天没有去学校", "どうもありがとう"]
    actual = collect_leaks(items, texts + clean_texts, min_letters=16)
    assert actual == [[(0, 0, 15, 17)], [(0, 1, 15, 15)], [(1, 0, 26, 29)], [], []]


def test_handles_edge_case_rows_with_multi_block_benchmark(spark):
    rng = Random(1)
    item, long_item, clean_text, null_id_item = (
        prose(rng, count) for count in (30, 400, 200, 20)
    )
    items = [
        (1, item),
        (1, item),
        (2, long_item),
        (3, None),
        (4, ""),
        (5, "of the"),
        (None, null_id_item),
    ]
    midpoint = len(item) // 2
    texts = {
        0: None,
        1: "",
        2: clean_text + " of the " + item[:midpoint],
        3: item[midpoint:] + clean_text,
        4: prose(rng, 150_000) + " " + item.upper().replace(" ", ",\n"),
        5: replace_words(rng, item, 3),
        6: f"{item} {clean_text} {item}",
        7: clean_text + " " + long_item,
        8: null_id_item,
        None: item,
    }
    docs = documents(spark, [*texts.values(), item], [*texts, None]).withColumn(
        "item_id", lit("mine")
    )
    benchmark = create_local_df(spark, items, ITEMS_SCHEMA)
    config = LeakSearchConfig(block_chars=1500, min_letters=16)
    leaks = collect_records(find_leaks(docs, benchmark, config), "doc_id")
    assert [(row["doc_id"], row["item_id"], row["edits"]) for row in leaks] == [
        *[(4, 1, 0), (5, 1, 3), (6, 1, 0), (7, 2, 0), (8, None, 0)],
        *[(None, 1, 0)] * 2,
    ]
    assert [leaks[0]["end_word"], leaks[2]["end_word"]] == [150_030, 30]
    clean_rows = collect_records(drop_contaminated(docs, benchmark, config), "doc_id")
    assert clean_rows == [
        {"doc_id": i, "text": texts[i], "item_id": "mine"} for i in range(4)
    ]


def test_drops_documents_matching_any_benchmark_block(spark):
    rng = Random(2)
    items = [prose(rng, 30) for _ in range(12)]
    docs = documents(spark, [None, "clean", *items, *items]).withColumn(
        "digest", lit("mine")
    )
    config = LeakSearchConfig(block_chars=sum(map(len, items)) // 3)
    clean_df = drop_contaminated(
        docs, create_local_df(spark, enumerate(items), ITEMS_SCHEMA), config
    )
    assert [
        (row["text"], row["digest"]) for row in collect_records(clean_df, "doc_id")
    ] == [(None, "mine"), ("clean", "mine")]


def test_empty_tables(spark):
    benchmark = create_local_df(
        spark, [(1, "one two three four five six")], ITEMS_SCHEMA
    )
    assert collect_records(find_leaks(documents(spark, []), benchmark)) == []
    assert drop_contaminated(documents(spark, ["one"]), benchmark.limit(0)).count() == 1


def test_exact_leaks_in_sample_corpus_match_substring_search(spark, data_dir):
    def load_normalized_texts(table: str, key: str) -> dict[int, str]:
        return {
            row[key]: re.sub(r"[\W_]+", " ", f" {row['text'].lower()} ")
            for row in read_sample_table(data_dir, table)
        }

    items = load_normalized_texts("benchmark", "item_id")
    expected = {
        (d, i)
        for d, text in load_normalized_texts("documents", "doc_id").items()
        for i, item in items.items()
        if item in text
    }
    leaks = collect_records(benchmark_leaks(spark, str(data_dir / "sf0.01")))
    assert (
        expected
        and {(row["doc_id"], row["item_id"]) for row in leaks if row["edits"] == 0}
        == expected
    )

"""A benchmark of many blocks. Its items and the documents are made up for the tests."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql.functions import col, length

from siteseer.llm import bloom
from siteseer.llm.decontamination import LeakSearchConfig, drop_contaminated, find_leaks
from siteseer.llm.leak_routing import (
    route_to_candidate_blocks,
    build_seed_index,
    extract_seeds,
)
from siteseer.session import create_local_df
from tests.llm.support import documents, prose, collect_records, words
from tests.llm.test_decontamination import ITEMS_SCHEMA, min_edit_distance


def make_edited_copies(num_items: int) -> tuple[list[list[str]], list[list[str]]]:
    """Return items of increasing length and texts with the maximum allowed edits. Longer items share a prefix."""
    rng, items, texts = Random(3), [], []
    for item_id in range(num_items):
        prefix = "which of the following is true".split() if item_id > 20 else []
        items.append(
            prefix
            + [f"{word}{rng.randrange(10**6)}" for word in words(rng, 1 + item_id)]
        )
        edited = list(items[-1])
        for _ in range(len(edited) // 5):
            pos = rng.randrange(len(edited))
            edited[pos : pos + 1] = rng.choice([[], ["other"], ["other", edited[pos]]])
        texts.append(words(rng, 5) + edited + words(rng, 5))
    return items, texts


@pytest.mark.parametrize(("address_bits", "most_passing"), [(21, 1100), (2, 20_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, address_bits, most_passing
):
    monkeypatch.setattr(bloom, "MAX_ADDRESS_BITS", address_bits)
    might_contain = bloom.bloom_might_contain(col("id"), spark.range(-500, 500))
    matched_ids = {
        row["id"]
        for row in collect_records(spark.range(-10_000, 10_000).filter(might_contain))
    }
    assert matched_ids >= set(range(-500, 500)) and len(matched_ids) <= most_passing


def test_routes_text_only_to_matching_block_despite_shared_prefix(spark):
    items, texts = make_edited_copies(120)
    rows = [
        (item_id, item_id % 7, " ".join(item)) for item_id, item in enumerate(items)
    ]
    index = build_seed_index(
        create_local_df(spark, rows, "item long, block long, text string"),
        LeakSearchConfig().allowed_edits,
    )
    docs = documents(
        spark, [*map(" ".join, texts), "which of the following is true", "", None]
    ).toDF("key", "text")
    docs_with_seeds = docs.withColumns(
        {"chars": length("text"), "seeds": extract_seeds("text", index)}
    )
    routes = collect_records(
        route_to_candidate_blocks(docs_with_seeds, index, part_chars=3000), "key"
    )
    assert [(row["key"], row["block"]) for row in routes] == [
        (doc_id, doc_id % 7) for doc_id in range(120)
    ]
    assert len({(row["block"], row["part"]) for row in routes}) > 20


def test_multi_block_search_matches_full_scan_and_reads_corpus_twice(spark):
    items, texts = make_edited_copies(90)
    texts += [items[40]] * 45
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    docs = documents(spark, list(map(" ".join, texts)))
    benchmark = create_local_df(spark, enumerate(map(" ".join, items)), ITEMS_SCHEMA)
    config = LeakSearchConfig(block_chars=5000, part_chars=4000)
    leaks = collect_records(
        find_leaks(docs.mapInArrow(count_rows, docs.schema), benchmark, config)
    )
    source_item_ids = [*range(90), *[40] * 45]
    expected = {
        (doc_id, item_id, min_edit_distance(items[item_id], texts[doc_id]))
        for doc_id, item_id in enumerate(source_item_ids)
    }
    distinct_leaks = {(row["doc_id"], row["item_id"], row["edits"]) for row in leaks}
    assert (
        distinct_leaks <= expected
        and len(leaks) == len(distinct_leaks) >= len(expected) - 2
    )
    assert rows_read.value == 2 * len(texts)


def test_multi_block_search_handles_empty_corpus_and_items_without_words(spark):
    rng = Random(4)
    config = LeakSearchConfig(block_chars=100)
    benchmark = create_local_df(
        spark, [(item_id, prose(rng, 20)) for item_id in range(3)], ITEMS_SCHEMA
    )
    assert collect_records(find_leaks(documents(spark, []), benchmark, config)) == []
    benchmark_without_words = create_local_df(
        spark, [(0, "?" * 300), (1, None)], ITEMS_SCHEMA
    )
    assert (
        drop_contaminated(
            documents(spark, ["clean", None]), benchmark_without_words, config
        ).count()
        == 2
    )

"""Tests for ChosenPathJoin and SpotSigs against a brute-force all-pairs comparison."""

from __future__ import annotations

import re
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from siteseer.llm.chosen_path import ChosenPathJoin
from siteseer.llm.components import connected_components, local_components
from siteseer.llm.queries import near_duplicate_classes
from siteseer.llm.spotsigs import STOPWORDS, SpotSigs, fingerprint, pruned_jaccard
from siteseer.session import create_local_df
from tests.llm.support import (
    brute_force_classes,
    documents,
    prose,
    collect_records,
    replace_words,
    read_sample_table,
)


def shingle_set(text: str | None) -> frozenset:
    words = (text or "").lower().split()
    return frozenset(
        tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
    )


@pytest.fixture(scope="module")
def crowded_texts():
    """Return exact duplicates, tight and loose clusters, a chain of edits, and texts that only share a passage."""
    rng = Random(0)
    tight = prose(rng, 300)
    loose = prose(rng, 120)
    passage = prose(rng, 80)
    chain = [prose(rng, 100)]
    for _ in range(12):
        chain.append(replace_words(rng, chain[-1], 2))
    texts = [tight] * 30 + [replace_words(rng, tight, 1) for _ in range(60)] + chain
    texts += [replace_words(rng, loose, rng.randint(0, 4)) for _ in range(90)]
    texts += [f"{prose(rng, rng.randint(3, 90))} {passage}" for _ in range(120)]
    return rng.sample(texts, len(texts))


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = Random(0).sample(range(40), 40)
    pairs = [
        *zip(chain, chain[1:], strict=False),
        *((99, leaf) for leaf in range(50, 60)),
    ]
    expected = {
        **dict.fromkeys(range(1, 40), 0),
        **dict.fromkeys([*range(51, 60), 99], 50),
    }
    edges = create_local_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "id long, root long"
    )
    assert sorted(map(tuple, connected_components(edges).collect())) == sorted(
        expected.items()
    )
    assert local_components(100, *np.array(pairs).T).tolist() == [
        expected.get(node, node) for node in range(100)
    ]


@pytest.mark.parametrize(
    "join", [ChosenPathJoin(), ChosenPathJoin(bucket_sets=6, block_sets=8)]
)
def test_join_matches_brute_force_with_and_without_bucket_splitting(
    spark, crowded_texts, join
):
    expected = brute_force_classes(
        dict(enumerate(map(shingle_set, crowded_texts))), 0.8
    )
    assert (
        collect_records(join.classes(documents(spark, crowded_texts)), "doc_id")
        == expected
    )


def test_links_pairs_at_threshold_but_not_below(spark):
    texts = []
    for pair_id in range(300):
        words = [f"w{pair_id}x{pos}" for pos in range(104)]
        texts += [" ".join(words), " ".join(words[: 84 - pair_id % 2])]
    rows = collect_records(ChosenPathJoin().classes(documents(spark, texts)), "doc_id")
    assert [row["n_links"] for row in rows] == [1, 1, 0, 0] * 150


def test_deeper_buckets_and_higher_recall_need_more_runs():
    default_join = ChosenPathJoin()
    high_recall_join = ChosenPathJoin(recall=0.999)
    assert (
        default_join.runs_needed(1)
        < default_join.runs_needed(5)
        < high_recall_join.runs_needed(5)
    )
    assert ChosenPathJoin(threshold=1.0).runs_needed(9) == 1


def test_deduplicates_edge_case_rows_to_one_per_class(spark):
    rng = Random(1)
    long_text = prose(rng, 100_000)
    prefix = prose(rng, 3000)
    rows = [
        (0, None),
        (1, ""),
        (2, " \n"),
        (3, "One two"),
        (4, "one  TWO"),
        (5, "one two three"),
        (5, "one two three"),
    ]
    rows += [
        (6, long_text),
        (7, replace_words(rng, long_text, 50)),
        (None, "no id"),
        (-(2**63), "a"),
        (2**63 - 1, "A"),
    ]
    rows += [(i, f"{prefix} {prose(rng, 3000)}") for i in (8, 9)]
    ids, texts = map(list, zip(*rows, strict=True))
    docs = documents(spark, texts, ids).withColumns(
        dict.fromkeys(["id", "class_id", "row", "repeat"], lit("x"))
    )
    deduplicated = ChosenPathJoin().keep_one_per_class(docs)
    assert deduplicated.dtypes == docs.dtypes
    assert [row["doc_id"] for row in collect_records(deduplicated, "doc_id")] == [
        -(2**63),
        0,
        3,
        5,
        6,
        8,
        9,
    ]


@pytest.mark.parametrize("operator", [ChosenPathJoin(), SpotSigs()])
def test_empty_table_has_no_classes(spark, operator):
    assert collect_records(operator.classes(documents(spark, []))) == []


def test_sample_corpus_classes_match_brute_force(spark, data_dir):
    shingles = {
        row["doc_id"]: shingle_set(row["text"])
        for row in read_sample_table(data_dir, "documents", "sf0.001")
    }
    assert collect_records(
        near_duplicate_classes(spark, str(data_dir / "sf0.001")), "doc_id"
    ) == brute_force_classes(shingles, 0.8)


def signatures(spark, spotsigs: SpotSigs, texts: list[str | None]) -> list[frozenset]:
    doc_signatures = documents(spark, texts).select(
        "doc_id", spotsigs.signatures("text").alias("signatures")
    )
    return [
        frozenset(row["signatures"])
        for row in collect_records(doc_signatures, "doc_id")
    ]


def test_signatures_combine_anchors_with_following_content_words(spark):
    chains = ["the cat sat", "a mat today", "the mat today"]
    text_sigs, *chain_sigs = signatures(
        spark, SpotSigs("the a", chain=2), ["The cat, sat on A the mat today.", *chains]
    )
    assert [len(sigs) for sigs in chain_sigs] == [
        1,
        1,
        1,
    ] and text_sigs == frozenset().union(*chain_sigs)
    left, right = signatures(
        spark,
        SpotSigs("the", chain=2, spacing=2),
        ["the p cat q sat", "the r cat s sat"],
    )
    assert left == right


def test_signatures_handle_edge_case_texts(spark):
    no_anchors = " ".join(f"w{i}" for i in range(400))
    long_text = prose(Random(0), 200_000)
    actual = signatures(
        spark,
        SpotSigs(),
        [
            None,
            "",
            "?!",
            "x",
            no_anchors,
            long_text,
            long_text + " the very last words",
        ],
    )
    assert (
        list(map(len, actual[:4])) == [0, 0, 0, 1]
        and len(actual[4]) > 50
        and actual[5] != actual[6]
    )


def test_pruned_jaccard_is_exact_at_or_above_floor(spark):
    sizes = [
        (0, 0),
        (0, 3),
        (5, 5),
        (1, 10),
        (9, 90),
        (10, 100),
        (9, 91),
        (2, 500),
        (30, 40),
    ]
    pairs = create_local_df(
        spark,
        [(list(range(a)), list(range(b))) for a, b in sizes],
        "a array<long>, b array<long>",
    )
    actual = pairs.select(
        pruned_jaccard(col("a"), col("b"), floor=0.1), fingerprint(col("b"))
    ).collect()
    assert [row[0] for row in actual] == [1, 0, 1, 0.1, 0.1, 0.1, 0, 0, 0.75]
    assert [row[1] for row in actual[:2]] == ["", "0 1 2"]


def test_spotsigs_classes_match_brute_force(spark, crowded_texts):
    texts = [*crowded_texts, None, "", "?"]
    expected = brute_force_classes(
        dict(enumerate(signatures(spark, SpotSigs(), texts))), 0.8
    )
    docs = documents(
        spark, [*texts, texts[0], "no id"], [*range(len(texts)), 0, None]
    ).withColumn("tokens", lit(1))
    assert collect_records(SpotSigs().classes(docs), "doc_id") == expected


def test_signature_similarity_matches_reference_implementation(spark):
    def extract_chains(text):
        words = re.findall(r"\w+", text.lower())
        stopwords = set(STOPWORDS.split())
        anchor_positions = [
            pos for pos, word in enumerate(words) if pos == 0 or word in stopwords
        ]
        return {
            (
                words[pos],
                *[word for word in words[pos + 1 :] if word not in stopwords][:3],
            )
            for pos in anchor_positions
        }

    rng = Random(5)
    signatures = SpotSigs(max_gap=1000).signatures
    pairs = [
        (n, text := prose(rng, 150), replace_words(rng, text, n))
        for n in range(0, 150, 5)
    ]
    similarity = pruned_jaccard(signatures("one"), signatures("other"), 0.05).alias(
        "likeness"
    )
    actual = collect_records(
        create_local_df(spark, pairs, "n int, one string, other string").select(
            "n", similarity
        ),
        "n",
    )
    expected = [
        len(extract_chains(a) & extract_chains(b))
        / len(extract_chains(a) | extract_chains(b))
        for _, a, b in pairs
    ]
    for row, jaccard in zip(actual, expected, strict=True):
        assert row["likeness"] == pytest.approx(jaccard) or (
            row["likeness"] == 0 and jaccard < 0.05
        )

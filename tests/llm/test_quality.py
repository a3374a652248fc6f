from __future__ import annotations

import zlib
from itertools import pairwise, product
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from siteseer.llm.arrays import lengths_to_offsets
from siteseer.llm.crf import ChainCrf
from siteseer.llm.quality import QualityClassifier, describe_lines, add_context_features
from siteseer.llm.queries import quality_scores
from siteseer.session import create_local_df
from tests.llm.support import (
    documents,
    prose,
    collect_records,
    read_sample_table,
    words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def junk(random: Random, count: int) -> str:
    # Deliberately corrupted synthetic text.
    return " ".join(word.upper() + "$$$" for word in words(random, count))


@pytest.fixture(scope="module")
def classifier(spark):
    rng = Random(0)
    texts = [
        "\n".join((junk, prose)[i % 2](rng, rng.randint(3, 60)) for _ in range(4))
        for i in range(200)
    ]
    labels = [(i, i % 2) for i in range(200)] + [
        (200, 1),
        (201, None),
        (None, 0),
        (999, 0),
        (1, 1),
    ]
    return QualityClassifier.fit(
        documents(spark, [*texts, None, "x"]),
        create_local_df(spark, labels, LABELS_SCHEMA),
    )


def test_marginals_match_brute_force_enumeration():
    rng = np.random.default_rng(0)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    offsets = lengths_to_offsets([1, 0, 7, 2, 9])
    features = rng.normal(size=(offsets[-1], 3))
    expected = []
    for start, end in pairwise(offsets):
        paths = np.array(list(product([0, 1], repeat=end - start)), int)
        scores = paths @ (features[start:end] @ crf.emission) + crf.transition[
            paths[:, :-1], paths[:, 1:]
        ].sum(1)
        expected += list(np.exp(scores) @ paths / np.exp(scores).sum())
    np.testing.assert_allclose(crf.marginals(features, offsets), expected)


def test_fit_learns_state_persistence():
    rng = np.random.default_rng(0)
    states = np.cumsum(rng.random(4000) < 0.05) % 2
    features = np.column_stack([states + rng.normal(size=4000), np.ones(4000)])
    offsets = lengths_to_offsets([40] * 100)
    predictions = (
        ChainCrf.fit(features, states, offsets).marginals(features, offsets) > 0.5
    )
    assert (
        (predictions == states).mean()
        > 0.85
        > 0.75
        > ((features[:, 0] > 0.5) == states).mean()
    )


def test_scores_match_per_document_brute_force(spark, classifier):
    rng = Random(4)
    texts = [
        "\n".join(rng.choice([junk, prose])(rng, 1 + k % 4) for k in range(n))
        for n in range(1, 9)
    ]
    for text, row in zip(
        texts,
        collect_records(classifier.score(documents(spark, texts)), "doc_id"),
        strict=True,
    ):
        lines = describe_lines([text])
        crf = classifier.field
        features = add_context_features(
            (lines.features - classifier.centre) / classifier.spread, lines.offsets
        )
        paths = np.array(list(product([0, 1], repeat=len(features))))
        potentials = np.exp(
            paths @ (features @ crf.emission)
            + crf.transition[paths[:, :-1], paths[:, 1:]].sum(1)
        )
        assert row["score"] == pytest.approx(
            np.average(potentials @ paths / potentials.sum(), weights=lines.lengths),
            abs=1e-5,
        )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, classifier):
    rng = Random(1)
    lines = [
        prose(rng, 80),
        prose(rng, 70),
        junk(rng, 20),
        junk(rng, 15),
        prose(rng, 60),
    ]
    (row,) = collect_records(classifier.score(documents(spark, ["\n\n".join(lines)])))
    assert [score > 0.5 for score in row["line_scores"]] == [
        True,
        True,
        False,
        False,
        True,
    ]
    weights = [len("".join(line.split())) for line in lines]
    assert row["score"] == pytest.approx(
        np.average(row["line_scores"], weights=weights), abs=1e-6
    )


def test_scores_and_filters_edge_case_rows(spark, classifier):
    rng = Random(2)
    good_text = prose(rng, 50)
    text_with_junk_suffix = "\n".join(
        [good_text] * 500 + [junk(rng, 30) for _ in range(5000)]
    )
    docs = documents(
        spark,
        [None, "", " \n ", good_text, good_text, text_with_junk_suffix, good_text],
        [0, 1, 2, 3, 3, 4, None],
    )
    docs = docs.withColumns({"score": lit("mine"), "lines": lit(1)})
    scored = collect_records(classifier.score(docs), "doc_id")
    assert [row["score"] for row in scored[:3]] == [0, 0, 0]
    assert scored[3] == scored[4] and scored[3]["lines"] == 1
    filtered = collect_records(classifier.keep_good(docs), "doc_id")
    assert [(row["doc_id"], row["score"]) for row in filtered] == [
        (3, "mine"),
        (3, "mine"),
        (None, "mine"),
    ]


def test_classifier_fit_without_labels_rejects_only_blank_text(spark):
    untrained = QualityClassifier.fit(
        documents(spark, []), create_local_df(spark, [], LABELS_SCHEMA)
    )
    assert untrained.score(documents(spark, [])).count() == 0
    assert [
        row["score"]
        for row in collect_records(
            untrained.score(documents(spark, ["a\nb c", ""])), "doc_id"
        )
    ] == [0.5, 0]


def test_predicts_held_out_labels(spark, data_dir):
    rows = {
        row["doc_id"]: row
        for row in collect_records(quality_scores(spark, str(data_dir / "sf0.01")))
    }
    assert len(rows) == len(read_sample_table(data_dir, "documents"))
    assert all(
        row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 3 == 1)
        for doc_id, row in rows.items()
    )
    held_out = [
        label
        for label in read_sample_table(data_dir, "labels")
        if rows[label["doc_id"]]["held_out"]
    ]
    assert (
        np.mean(
            [
                rows[label["doc_id"]]["predicted"] == label["quality"]
                for label in held_out
            ]
        )
        >= 0.98
    )


def test_keeps_short_high_quality_documents(spark, data_dir):
    short_ids = {
        doc["doc_id"]
        for doc in read_sample_table(data_dir, "documents", "sf0.1")
        if doc["n_chars"] < 100
    }
    short_good_ids = short_ids & {
        label["doc_id"]
        for label in read_sample_table(data_dir, "labels", "sf0.1")
        if label["quality"]
    }
    rows = collect_records(quality_scores(spark, str(data_dir / "sf0.1")))
    assert (
        np.mean([row["predicted"] for row in rows if row["doc_id"] in short_good_ids])
        >= 0.97
    )

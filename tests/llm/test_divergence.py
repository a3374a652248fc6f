"""The source audit against plain counting and against SQL. All texts here are made up for the tests."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

import duckdb
import numpy as np
import pytest
from pyspark.sql.functions import lit

from siteseer.llm.divergence import (
    SOURCE_DIVERGENCE_SQL,
    DivergenceAudit,
    pairwise_l1_distances,
)
from siteseer.llm.queries import source_divergence
from siteseer.llm.term_counts import count_terms
from siteseer.session import create_local_df
from tests.support import assert_same_rows, rows

DOCUMENTS_SCHEMA = "lang string, source string, text string"


def extract_terms(text):
    return [
        term.encode().lower().decode()
        for term in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    ]


def make_mixed_documents():
    rng = Random(2)
    words = (
        "The THE cat É é 😀 ｚ İ a b x1y don't snake_case [z] `q` 日本語 \0 dog".split(
            " "
        )
    )
    docs = [
        (
            rng.choice(["en", "fr", None, ""]),
            source,
            " ".join(rng.choices(words[n:], k=rng.randrange(40))),
        )
        for n, source in enumerate(["a", "b", "c", "d", "ｚ", "😀", None])
        for _ in range(12)
    ]
    docs += [
        ("en", "silent", None),
        ("en", "digits", "1 2"),
        ("de", "a", "once"),
        ("de", "b", ""),
        ("la", "a", "x"),
    ]
    return [*docs, *docs[:5], ("en", "a", "Cat dog " * 500 + "unbroken" * 100)]


def brute_force_report(docs, audit):
    counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for lang, source, text in docs:
        counts[lang or "", source or ""].update(extract_terms(text))
        doc_freqs[lang or ""].update(set(extract_terms(text)))

    def compute_weights(lang, term_counts):
        vocabulary = [
            term
            for term, doc_freq in doc_freqs[lang].items()
            if doc_freq >= audit.min_documents
        ]
        total = sum(term_counts[term] + audit.smoothing for term in vocabulary)
        return {
            term: 1 + audit.scale * (term_counts[term] + audit.smoothing) // total
            for term in vocabulary
        }

    report_rows = []
    for (lang, source), term_counts in counts.items():
        counts_by_source = {
            other: other_counts
            for (other_lang, other), other_counts in counts.items()
            if other_lang == lang
        }
        weights, lang_weights = compute_weights(lang, term_counts), compute_weights(
            lang, sum(counts_by_source.values(), Counter())
        )
        weights_by_source = {
            other: compute_weights(lang, other_counts)
            for other, other_counts in counts_by_source.items()
            if other != source
        }
        distances = {
            other: sum(abs(weights[term] - other_weights[term]) for term in weights)
            for other, other_weights in weights_by_source.items()
        }
        excess_weights = {
            term: weights[term] - lang_weights[term]
            for term in weights
            if term_counts[term] and weights[term] > lang_weights[term]
        }
        for part, values, limit in (
            ("pair", distances, None),
            ("term", excess_weights, audit.top_terms),
        ):
            ranked = sorted(
                values.items(), key=lambda entry: (-entry[1], entry[0].encode())
            )[:limit]
            report_rows += [
                (lang, source, part, *entry, rank)
                for rank, entry in enumerate(ranked, 1)
            ]
    return sorted(report_rows)


@pytest.mark.parametrize("levels", [3, 10**9])
def test_pairwise_l1_distances_match_brute_force(levels):
    left, right = (
        np.random.default_rng(width).integers(1, levels, (700, width))
        for width in (5, 3)
    )
    assert (
        pairwise_l1_distances(left, right)
        == np.abs(left[:, :, None] - right[:, None]).sum(axis=0)
    ).all()


@pytest.mark.parametrize("chunk_bytes", [1 << 23, 64])
def test_term_counts_are_independent_of_chunk_size(spark, chunk_bytes):
    counts, doc_freqs = Counter(), Counter()
    for lang, source, text in make_mixed_documents():
        keys = [(lang or "", source or "", term) for term in extract_terms(text)]
        counts.update(keys)
        doc_freqs.update(set(keys))
    expected = sorted((*key, count, doc_freqs[key]) for key, count in counts.items())
    assert (
        rows(
            count_terms(
                create_local_df(spark, make_mixed_documents(), DOCUMENTS_SCHEMA),
                chunk_bytes,
            )
        )
        == expected
    )


@pytest.mark.parametrize(
    "audit",
    [
        DivergenceAudit(min_documents=12),
        DivergenceAudit(min_documents=2, top_terms=3, block_terms=2, tile_sources=2),
        DivergenceAudit(
            min_documents=2, scale=10**17, smoothing=1, block_terms=5, tile_sources=4
        ),
    ],
    ids=["one block", "many tiles", "products beyond 64 bits"],
)
def test_report_matches_brute_force_on_edge_case_rows(spark, audit):
    docs = create_local_df(spark, make_mixed_documents(), DOCUMENTS_SCHEMA)
    conflicting_cols_df = docs.withColumns(
        dict.fromkeys(["term", "count", "value", "rank"], lit("theirs"))
    )
    assert rows(audit.report(conflicting_cols_df)) == brute_force_report(
        make_mixed_documents(), audit
    )


def test_empty_table_returns_empty_report(spark):
    assert (
        rows(DivergenceAudit().report(create_local_df(spark, [], DOCUMENTS_SCHEMA)))
        == []
    )


def test_sample_corpus_report_matches_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{data_dir}/sf0.01/documents.parquet'"
        )
        expected = connection.sql(SOURCE_DIVERGENCE_SQL).to_arrow_table()
    assert set(expected["part"].to_pylist()) == {"pair", "term"}
    assert_same_rows(
        source_divergence(spark, str(data_dir / "sf0.01")).toArrow(), expected
    )

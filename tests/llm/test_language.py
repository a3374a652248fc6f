from __future__ import annotations

import re
import zlib
from itertools import combinations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import lit

from siteseer.llm.language import (
    LanguageIdentifier,
    Ngrams,
    build_codewords,
    split_into_snippets,
    decode,
)
from siteseer.llm.queries import document_languages
from siteseer.session import create_local_df
from tests.llm.support import documents, collect_records, read_sample_table

# Synthetic languages with disjoint alphabets.
ALPHABETS = dict(
    zip(
        "abcdefg",
        ["aeklm", "ioprs", "uytvw", "абвгд", "αβγδε", "日月山川人", "äößnz"],
        strict=True,
    )
)
LABELLED_SCHEMA = "doc_id long, text string, lang string"


def generate_text(rng: Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(ALPHABETS[language], k=5)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def identifier(spark):
    rng = Random(0)
    rows = [
        (i, generate_text(rng, language, 60), language)
        for i, language in enumerate([*ALPHABETS] * 20)
    ]
    return LanguageIdentifier.fit(
        create_local_df(
            spark, [*rows, (900, None, "x"), (901, "a", None), rows[0]], LABELLED_SCHEMA
        )
    )


@pytest.mark.parametrize("languages", [2, 3, 4, 5, 6, 17, 64])
def test_codewords_have_large_hamming_distance_and_no_constant_bits(languages):
    codewords = build_codewords(languages)
    assert min((a != b).mean() for a, b in combinations(codewords, 2)) > 0.5
    assert (codewords.min(axis=0) < codewords.max(axis=0)).all()


def test_decode_corrects_single_bit_error_and_discounts_low_weight_bits():
    codewords = build_codewords(4)
    margins = 3.0 * codewords[[2]]
    margins[0, 1] *= -1
    assert decode(margins, codewords, np.ones_like(codewords)).argmax() == 2
    flipped_bits = np.flatnonzero(codewords[2] != codewords[0])[:3]
    margins = 3.0 * codewords[[2]]
    bit_weights = np.ones_like(codewords)
    margins[0, flipped_bits] *= -1
    assert decode(margins, codewords, bit_weights).argmax() == 0
    bit_weights[:, flipped_bits] = 0.01
    assert decode(margins, codewords, bit_weights).argmax() == 2


def test_ngrams_do_not_depend_on_neighbouring_texts():
    batched = Ngrams(["xyz", "", "Ab, c", "q"])
    single = Ngrams(["ab c"])
    assert np.array_equal(
        batched.buckets[:, batched.offsets[2] : batched.offsets[3]], single.buckets
    )


def test_predicts_known_languages_and_flags_unknown_as_ambiguous(spark, identifier):
    rng = Random(1)
    rows = collect_records(
        identifier.predict(
            documents(spark, [*(generate_text(rng, x, 8) for x in ALPHABETS), "קר"])
        ),
        "doc_id",
    )
    assert [row["lang_pred"] for row in rows[:-1]] == list(ALPHABETS)
    assert [row["ambiguous"] for row in rows] == [False] * len(ALPHABETS) + [True]


def test_predict_handles_edge_case_rows(spark, identifier):
    rng = Random(2)
    long_text = generate_text(rng, "a", 500) + " " + generate_text(rng, "d", 200_000)
    docs = documents(
        spark,
        [None, "", "12 + 3", long_text, "aklem", "aklem"],
        [0, 1, 2, 3, None, None],
    )
    rows = collect_records(
        identifier.predict(docs.withColumns({"score": lit("x"), "lang": lit("b")})),
        "doc_id",
    )
    assert [row["lang_pred"] for row in rows] == ["und", "und", "und", "d", "a", "a"]
    assert [row["score"] for row in rows[:3]] == [0, 0, 0] and rows[4] == rows[5]


@pytest.mark.parametrize("length", [0, 1, 4, 7, 8, 100])
def test_snippets_cover_text_without_overlap(length):
    text = generate_text(Random(3), "f", 20)[:length]
    snippets = split_into_snippets(text, (4, 2, 1))
    assert "".join(snippets) == text and all(snippets)
    assert all(
        len(snippet) == (4, 2, 1)[n % 3] for n, snippet in enumerate(snippets[:-1])
    )


def test_fit_uses_full_text_and_handles_class_imbalance(spark):
    rng = Random(4)
    padded_text = "0 " * 30_000 + generate_text(rng, "d", 300) + " 1" * 30_000
    rows = [
        (1, generate_text(rng, "a", 40_000), "a"),
        (2, padded_text, "d"),
        (3, generate_text(rng, "e", 300), "e"),
    ]
    docs = create_local_df(spark, rows, LABELLED_SCHEMA)
    model, repartitioned_model = (
        LanguageIdentifier.fit(docs.repartition(num_partitions), shard_snippets=900)
        for num_partitions in (1, 5)
    )
    predictions = collect_records(
        model.predict(
            documents(spark, [generate_text(rng, language, 8) for language in "ade"])
        ),
        "doc_id",
    )
    assert [row["lang_pred"] for row in predictions] == list("ade")
    np.testing.assert_allclose(model.weights, repartitioned_model.weights, atol=1e-6)


def test_fit_with_zero_or_one_language(spark):
    for rows, expected in (([], "und"), ([(1, "abc", "en")], "en")):
        model = LanguageIdentifier.fit(create_local_df(spark, rows, LABELLED_SCHEMA))
        assert (
            collect_records(model.predict(documents(spark, ["abc"])))[0]["lang_pred"]
            == expected
        )
    assert collect_records(model.predict(documents(spark, []))) == []


def test_predictions_are_accurate_on_held_out_documents(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_sample_table(data_dir, "documents")
    }
    rows = collect_records(document_languages(spark, str(data_dir / "sf0.01")))
    assert len(rows) == len(labels) and all(0 <= row["score"] <= 1 for row in rows)
    assert all(
        row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 5 == 0)
        for row in rows
    )
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]]
                for row in rows
                if row["held_out"]
            ]
        )
        >= 0.97
    )


def test_predictions_match_reference_implementation(spark, data_dir):
    docs = read_sample_table(data_dir, "documents", "sf0.001")
    labelled_df = create_local_df(
        spark,
        [(doc["doc_id"], doc["text"], doc["lang"]) for doc in docs],
        LABELLED_SCHEMA,
    )
    model = LanguageIdentifier.fit(labelled_df)
    texts = [doc["text"][: 3 + n] for n, doc in enumerate(docs)]
    for text, row in zip(
        texts,
        collect_records(model.predict(documents(spark, texts)), "doc_id"),
        strict=True,
    ):
        symbols = [
            ord(c) + 2 if c != " " else 1
            for word in re.findall(r"[^\W\d_]+", text.lower())
            for c in f"{word} "
        ]
        if not symbols:
            assert row["lang_pred"] == "und"
            continue
        margins, padded = np.zeros(model.code.shape[1]), [1, 1, 1, *symbols]
        for ngram in (
            padded[end - n : end]
            for end in range(4, len(padded) + 1)
            for n in range(1, 5)
        ):
            ngram_hash = 0
            for symbol in ngram:
                ngram_hash = (ngram_hash + symbol) * 0x9E3779B1 % 2**32
            margins += (
                model.weights[ngram_hash >> 16]
                * min(len(symbols), 256) ** 0.5
                / len(symbols)
            )
        odds = np.exp(
            -2
            * np.average(
                np.logaddexp(0, -margins * model.code), axis=1, weights=model.trust
            )
        )
        assert row["lang_pred"] == model.languages[odds.argmax()]
        assert row["score"] == pytest.approx(odds.max() / odds.sum(), abs=1e-4)

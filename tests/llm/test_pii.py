"""Test PII detection. All names, addresses and numbers in this module are synthetic."""

from __future__ import annotations

import re
import time
from itertools import product
from random import Random

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from siteseer.llm.label_model import LabelModel
from siteseer.llm.pii import PiiDetector
from siteseer.llm.pii_labelers import PII_KINDS, candidates
from siteseer.llm.pii_patterns import PATTERN_KINDS, find_pattern_spans
from siteseer.llm.queries import personal_data_spans
from tests.llm.support import (
    documents,
    prose,
    collect_records,
    read_sample_table,
    sha256,
)


def luhn_sum(digits):
    return sum(
        sum(map(int, str(int(digit) * (1 + pos % 2))))
        for pos, digit in enumerate(reversed(digits))
    )


def find_reference_spans(text):
    def extract_digits(value):
        return re.sub("[^0-9]", "", value)

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: max(map(int, value.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 16 <= len(extract_digits(value)) <= 19
            and luhn_sum(extract_digits(value)) % 10 == 0,
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 8 <= len(extract_digits(value)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def make_pii_sample(rng):
    """Return a random (sentence template, value, PII kind) tuple. The kind is None for non-PII look-alikes."""

    def random_digits(length):
        return "".join(rng.choices("123456789", k=length))

    def pick(options):
        return rng.choice(options.split("|"))

    card_prefix = "37" + random_digits(12)
    account = random_digits(18)
    card = card_prefix + str(-luhn_sum(card_prefix + "0") % 10)
    date = f"19{random_digits(2)}-0{random_digits(1)}-1{random_digits(1)}"
    uncommon_name = (
        f"{pick('Zoltan|Imke|Tariq|Oriol')} {pick('Varga|Okafor|Lindqvist|Brandl')}"
    )
    obfuscated_email = f"{pick('kim|lee.ray')} [at] {pick('gmail|acme')} [dot] com"
    street = f"{random_digits(2)} {pick('Maple|Elm')} {pick('Street|Road')}"
    return rng.choice(
        [
            (
                pick("paid by card {} today|it was {} then"),
                f"{card[:4]} {card[4:10]} {card[10:]}",
                "card_number",
            ),
            (
                pick("order {} shipped|it was {} then"),
                card_prefix + str((int(card[-1]) + 1) % 10),
                None,
            ),
            (
                pick("call {} tonight|or try {} later"),
                f"(2{random_digits(2)}) 555-{random_digits(4)}",
                "phone_number",
            ),
            (
                pick("invoice {} is open|part {} is sold"),
                f"2{random_digits(2)}-{random_digits(3)}-{random_digits(2)}",
                None,
            ),
            ("the ratio is {} overall", f"{random_digits(3)}.{random_digits(7)}", None),
            (
                pick("her SSN is {} now|filed under {} there"),
                f"2{random_digits(2)}-{random_digits(2)}-{random_digits(4)}",
                "national_id",
            ),
            ("serial {} broke", f"2{random_digits(8)}", None),
            (
                pick("IBAN {} please|send it to {} soon"),
                f"DE{98 - int(account + '131400') % 97:02}{account}",
                "iban",
            ),
            ("code {} expired", f"XQ00{account}", None),
            (pick("she was born {} there|DOB: {} noted"), date, "birth_date"),
            (pick("published {} online|it rained on {} again"), date, None),
            (pick("write to {} soon|see {} too"), obfuscated_email, "spelled_email"),
            (
                "login from {} failed",
                f"2a02:{random_digits(3)}:{random_digits(4)}::{random_digits(2)}",
                "ipv6",
            ),
            ("bound to {} locally", f"fe80::{random_digits(3)}", None),
            (pick("he lives at {} now|go to {} first"), street, "address"),
            (
                "about {} came",
                f"{random_digits(2)} {pick('Danish|Young')} {pick('Sailors|Poets')}",
                None,
            ),
            (pick("we met Dr. {} there|Dear {}, welcome"), uncommon_name, "person"),
            (
                pick("we met Dr. {} there|and then {} spoke"),
                f"{pick('Maria|John')} {pick('Weber|Okafor')}",
                "person",
            ),
            (
                pick("we stayed in {} then|and then {} closed"),
                pick("New Harbour|Green Valley|Acme Bank"),
                None,
            ),
        ]
    )


def make_corpus(seed, size):
    rng = Random(seed)
    texts = []
    expected_spans = set()
    for doc_id in range(size):
        template, value, kind = make_pii_sample(rng)
        prefix = f"{prose(rng, 12)} "
        texts.append(f"{prefix}{template.format(value)}. {prose(rng, 12)}")
        if kind:
            start = len(prefix) + template.index("{}")
            expected_spans.add((doc_id, kind, start, start + len(value)))
    return texts, expected_spans


@pytest.fixture(scope="module")
def finder(spark):
    return PiiDetector.fit(documents(spark, make_corpus(0, 1500)[0]))


FRAGMENTS = ["4111 1111-1111", "1111", "255", "256", "x.y", *"10.. -+@a_()é٣"]


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join))
@example(
    "a@b.c_d@e.f @x.y@z.w a@b.c@d.e 0001.2.3.255.9.9.9.256 +1 (234) 555-0100 4111 1111-1111 1111"
)
def test_pattern_spans_match_reference_regexes(text):
    assert list(find_pattern_spans(text)) == find_reference_spans(text)


def test_label_model_recovers_labeler_accuracies_without_ground_truth():
    negative_rates = np.array(
        [[0.80, 0.15, 0.05], [0.40, 0.45, 0.15], [0.55, 0.43, 0.02], [0.30, 0.40, 0.30]]
    )
    positive_rates = np.array(
        [[0.02, 0.03, 0.95], [0.10, 0.20, 0.70], [0.05, 0.15, 0.80], [0.30, 0.40, 0.30]]
    )
    votes = np.array(list(product([-1, 0, 1], repeat=4)))
    negative_likelihood, positive_likelihood = (
        rates[range(4), votes + 1].prod(axis=1)
        for rates in (negative_rates, positive_rates)
    )
    model = LabelModel.fit(
        votes,
        1e6 * (0.7 * negative_likelihood + 0.3 * positive_likelihood),
        np.full(4, 0.4),
    )
    assert model.share == pytest.approx(0.3, abs=0.01)
    assert model.rates == pytest.approx(
        np.stack([negative_rates, positive_rates]), abs=0.01
    )
    assert model.accuracies()[3] == pytest.approx(0.5, abs=0.01)


def test_label_model_predicts_no_positives_for_all_negative_data():
    votes = np.array([[-1, -1], [-1, 1]])
    assert (
        LabelModel.fit(votes, np.array([8e5, 2e5]), np.array([0.02, 0.3]))
        .posterior(votes)
        .max()
        < 0.01
    )


@pytest.mark.parametrize("backed", [1, 80, 1e6])
def test_label_model_follows_sole_positive_labeler_regardless_of_coverage(backed):
    votes = np.array([[1, 0, 0], [0, 0, 0], [-1, 0, 0], [0, -1, 0]])
    model = LabelModel.fit(votes, np.array([backed, 1e4, 1e3, 1e2]), np.full(3, 0.1))
    assert (model.posterior(votes) > 0.5).tolist() == [True, False, False, False]


@pytest.mark.parametrize(("seed", "size"), [(0, 1500), (2, 300), (3, 1500), (4, 8000)])
def test_detector_has_high_precision_and_recall_on_unseen_texts(spark, seed, size):
    detector, (texts, expected) = PiiDetector.fit(
        documents(spark, make_corpus(seed, size)[0])
    ), make_corpus(1, 1000)
    rows = collect_records(detector.find(documents(spark, texts)))
    actual = {
        (row["doc_id"], s["kind"], s["start"], s["end"])
        for row in rows
        for s in row["personal_data"]
    }
    assert {kind for _, kind, _, _ in actual & expected} == {
        kind.name for kind in PII_KINDS
    }
    assert len(actual & expected) >= 0.95 * len(expected) and len(
        actual & expected
    ) >= 0.95 * len(actual)


def test_fit_downweights_inaccurate_labeler(spark):
    rng, texts = Random(3), []
    for i in range(900):
        card_prefix = ("37" if i % 2 else "99") + "".join(
            rng.choices("0123456789", k=12)
        )
        card = card_prefix + str((i % 2 - 1 - luhn_sum(card_prefix + "0")) % 10)
        texts.append(
            f"order {card[:4]} {card[4:10]} {card[10:]}"
            if i % 20 == 1
            else f"card {card}"
        )
    detector = PiiDetector.fit(documents(spark, texts))
    rows = collect_records(detector.reliabilities(spark).filter("kind = 'card_number'"))
    accuracy = {row["labeler"]: row["accuracy"] for row in rows}
    assert accuracy["validity"] > 0.95 and accuracy["cue"] < 0.7
    assert [bool(detector.spans_in(text)) for text in texts] == [False, True] * 450


def test_fit_is_independent_of_partitioning(spark, finder):
    repartitioned_detector = PiiDetector.fit(
        documents(spark, make_corpus(0, 1500)[0][::-1]).repartition(5)
    )
    assert (repartitioned_detector.weights == finder.weights).all()


def test_handles_nulls_duplicates_and_column_name_conflicts(spark, finder):
    text = "😀 mail kim@example.org or call +1 (234) 555-0100, says Dr. Maria Weber"
    docs = documents(spark, [None, "", text, text], [1, 2, None, None])
    conflicting_cols_df = docs.withColumns(
        dict.fromkeys(["personal_data", "kind", "votes", "n_chars"], lit(0))
    )
    rows = collect_records(
        PiiDetector.fit(conflicting_cols_df).find(conflicting_cols_df), "doc_id"
    )
    kinds = [[span["kind"] for span in row["personal_data"]] for row in rows]
    assert kinds == [[], []] + [["email", "phone", "person"]] * 2
    redacted = "😀 mail <EMAIL> or call <PHONE>, says Dr. <PERSON>"
    expected = [
        (None, None),
        ("", 0),
        (redacted, len(redacted)),
        (redacted, len(redacted)),
    ]
    assert [
        (row["text"], row["n_chars"])
        for row in collect_records(finder.redact(conflicting_cols_df), "doc_id")
    ] == expected


def test_detector_fitted_on_empty_corpus_falls_back_to_labeler_votes(spark):
    empty_df = documents(spark, [])
    detector = PiiDetector.fit(empty_df)
    assert collect_records(detector.find(empty_df)) == []
    assert [
        span.kind
        for span in detector.spans_in("Dear Maria Weber, we met in Green Valley")
    ] == ["person"]


@pytest.mark.parametrize(
    "piece", ["a", "1", "1 ", "1.", "+1", "a@", "A", "Aa", "a.", "f:", "a AT "]
)
def test_scans_long_repetitive_text_in_linear_time(piece):
    text = piece * 200_000 + " [at] 7 kim@example.org"
    start_time = time.process_time()
    assert ("email", len(text) - 15, len(text)) in find_pattern_spans(text)
    assert all(candidate.end - candidate.start < 1000 for candidate in candidates(text))
    assert time.process_time() - start_time < 10


def test_sample_corpus_yields_all_pattern_spans_and_few_extra_spans(spark, data_dir):
    texts = {
        doc["doc_id"]: doc["text"] or ""
        for doc in read_sample_table(data_dir, "documents", "sf0.1")
    }
    rows = collect_records(personal_data_spans(spark, str(data_dir / "sf0.1")))
    num_docs_with_extra_spans = 0
    for row in rows:
        spans = find_reference_spans(texts[row["doc_id"]])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert [row[f"n_{kind}"] for kind in PATTERN_KINDS] == [
            sum(s[0] == k for s in spans) for k in PATTERN_KINDS
        ]
        assert row["base_sha256"] == sha256(serialized_spans) and row[
            "spans"
        ].startswith(serialized_spans)
        num_docs_with_extra_spans += row["spans"] != serialized_spans
    assert len(rows) == len(texts) and num_docs_with_extra_spans < 0.002 * len(rows)

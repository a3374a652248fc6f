"""Detect and redact PII with weak supervision, without labelled examples.

Labeling functions vote on candidate spans across the corpus, and Spark counts each combination of votes.
Expectation-maximisation estimates each labeler's accuracy and each combination's probability from those counts.
The probabilities serve as soft labels for a span classifier, which also uses span shape, span words and context words.
"""

from __future__ import annotations

import bisect
import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    inline,
    length,
    lit,
    min_by,
    pmod,
    xxhash64,
)

from siteseer.llm.arrays import from_list_array, segment_ids, segment_sums
from siteseer.llm.label_model import LabelModel, sigmoid
from siteseer.llm.pii_labelers import (
    PII_KINDS,
    LABELERS,
    Candidate,
    candidates,
    extract_words,
)
from siteseer.llm.pii_patterns import find_pattern_spans
from siteseer.llm.tasks import CachedBroadcast, apply_text_udf
from siteseer.session import create_local_df

SPANS_SCHEMA = "array<struct<kind string, start bigint, end bigint, score double>>"
_SPANS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.string()),
            ("start", pa.int64()),
            ("end", pa.int64()),
            ("score", pa.float64()),
        ]
    )
)
_CANDIDATE_VOTES_SCHEMA = (
    "array<struct<kind int, votes array<int>, features array<int>>>"
)
_CANDIDATE_VOTES_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("kind", pa.int32()),
            ("votes", pa.list_(pa.int32())),
            ("features", pa.list_(pa.int32())),
        ]
    )
)

_FEATURE_SLOTS = 1 << 18
_TRAINING_STEPS = 300
_LEARNING_RATE = 0.5
_REGULARIZATION = 0.1
_DIGIT = re.compile(r"\d")
_LETTERS = re.compile(r"[^\W\d]+")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def _features(text: str, candidate: Candidate) -> list[int]:
    """Return a candidate's hashed feature indices. The hash includes the PII kind, so each kind has its own weights."""
    span = text[candidate.start : candidate.end]
    names = [
        f"votes {candidate.votes}",
        f"shape {_DIGIT.sub('9', _LETTERS.sub('a', span))}",
        *(
            f"{labeler} {vote}"
            for labeler, vote in zip(LABELERS, candidate.votes, strict=True)
        ),
        *(f"inside {word}" for word in extract_words(span)),
        *(f"before {word}" for word in candidate.before),
        *(f"after {word}" for word in candidate.after),
    ]
    return sorted(
        {
            zlib.crc32(f"{candidate.kind} {name}".encode()) % _FEATURE_SLOTS
            for name in names
        }
    )


def _fit_classifier(
    feature_indices: np.ndarray, offsets: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Fit a logistic regression to soft labels with full-batch AdaGrad and return its weights."""
    active_indices, columns = np.unique(feature_indices, return_inverse=True)
    example_ids = segment_ids(offsets)
    coefs = np.zeros(len(active_indices))
    grad_sq_sum = np.ones(len(active_indices))
    for _ in range(_TRAINING_STEPS if len(targets) else 0):
        errors = sigmoid(segment_sums(coefs[columns], offsets)) - targets
        gradient = np.bincount(columns, errors[example_ids]) + _REGULARIZATION * coefs
        grad_sq_sum += gradient**2
        coefs -= _LEARNING_RATE * gradient / np.sqrt(grad_sq_sum)
    weights = np.zeros(_FEATURE_SLOTS, np.float32)
    weights[active_indices] = coefs
    return weights


@dataclass(frozen=True)
class PiiDetector:
    """PII detector with one label model per kind and classifier ``weights`` for the ``trained`` kinds."""

    label_models: Sequence[LabelModel]
    weights: np.ndarray
    trained: frozenset[int]

    @classmethod
    def fit(
        cls, docs: DataFrame, text: str = "text", max_examples: int = 128
    ) -> PiiDetector:
        """Fit the detector on unlabelled text in a single scan.

        Labeler accuracies are estimated from all candidates in the full texts, including duplicate rows. The classifier
        trains on at most ``max_examples`` distinct spans per kind and vote combination, sampled by hash so that the
        result does not depend on partitioning. A kind with no candidates, for example when the input is empty, is
        scored at inference time from its votes using the label model's prior.
        """

        def extract_candidate_votes(texts: list[str]) -> pa.Array:
            rows = [
                [
                    (cand.kind, cand.votes, _features(string, cand))
                    for cand in candidates(string)
                ]
                for string in texts
            ]
            return pa.array(rows, _CANDIDATE_VOTES_ARROW_TYPE)

        sample_hash = xxhash64("features")
        vote_counts = (
            docs.select(
                inline(
                    apply_text_udf(
                        extract_candidate_votes, _CANDIDATE_VOTES_SCHEMA, text
                    )
                )
            )
            .groupBy(
                "kind", "votes", pmod(sample_hash, lit(max_examples)).alias("slot")
            )
            .agg(
                count("*").alias("count"),
                F.min(sample_hash).alias("draw"),
                min_by("features", sample_hash).alias("features"),
            )
            .toArrow()
            .sort_by("draw")
        )
        kinds = vote_counts["kind"].to_numpy()
        counts = vote_counts["count"].to_numpy()
        votes = from_list_array(vote_counts["votes"].combine_chunks())[0].reshape(
            -1, len(LABELERS)
        )
        models, targets = [], np.zeros(len(votes))
        for kind_mask in (kinds == kind for kind in range(len(PII_KINDS))):
            combinations, combination_ids = np.unique(
                votes[kind_mask], axis=0, return_inverse=True
            )
            totals = np.bincount(combination_ids.ravel(), counts[kind_mask])
            models.append(
                LabelModel.fit(combinations, totals, np.array(list(LABELERS.values())))
            )
            targets[kind_mask] = models[-1].posterior(votes[kind_mask])
        weights = _fit_classifier(
            *from_list_array(vote_counts["features"].combine_chunks()), targets
        )
        return cls(models, weights, frozenset(kinds.tolist()))

    def reliabilities(self, spark: SparkSession) -> DataFrame:
        """Return the estimated ``accuracy`` of each ``labeler`` for each ``kind`` seen during training."""
        rows = [
            (PII_KINDS[kind].name, labeler, accuracy)
            for kind in sorted(self.trained)
            for labeler, accuracy in zip(
                LABELERS, self.label_models[kind].accuracies(), strict=True
            )
        ]
        return create_local_df(
            spark, rows, "kind string, labeler string, accuracy double"
        )

    def _score(self, text: str, candidate: Candidate) -> float:
        if candidate.kind not in self.trained:
            return float(
                self.label_models[candidate.kind].posterior(
                    np.array([candidate.votes])
                )[0]
            )
        return float(sigmoid(self.weights[_features(text, candidate)].sum()))

    def spans_in(self, text: str, min_score: float = 0.5) -> list[Span]:
        """Return the PII spans in a single text. See :meth:`find`."""
        spans = [Span(*span, 1.0) for span in find_pattern_spans(text)]
        pattern_bounds = sorted((span.start, span.end) for span in spans)
        starts = [start for start, _ in pattern_bounds]
        max_ends = [0, *accumulate((end for _, end in pattern_bounds), max)]
        for candidate in candidates(text):
            is_covered = (
                max_ends[bisect.bisect_right(starts, candidate.start)] >= candidate.end
            )
            if not is_covered and (score := self._score(text, candidate)) >= min_score:
                spans.append(
                    Span(
                        PII_KINDS[candidate.kind].name,
                        candidate.start,
                        candidate.end,
                        score,
                    )
                )
        return spans

    def find(
        self, docs: DataFrame, min_score: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Add a ``personal_data`` column with the kind, start, end and score of each span, ordered by kind and start.

        Offsets are in code points and the end is exclusive. Fixed-pattern matches are always included, come first and
        score 1. The classifier adds candidates that score at least ``min_score`` and are not contained in such a match.
        Null or empty text has no spans, and duplicate rows get identical spans. An existing ``personal_data`` column is
        replaced. Empty input returns an empty DataFrame.
        """
        broadcast_detector = CachedBroadcast(docs.sparkSession, self)

        def detect_spans(texts: list[str]) -> pa.Array:
            return pa.array(
                [
                    broadcast_detector.value.spans_in(string, min_score)
                    for string in texts
                ],
                _SPANS_ARROW_TYPE,
            )

        return docs.withColumn(
            "personal_data", apply_text_udf(detect_spans, SPANS_SCHEMA, text)
        )

    def redact(
        self, docs: DataFrame, min_score: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Replace each span with a placeholder such as ``<EMAIL>``. Overlapping spans share the first one's placeholder.

        Null text and text without PII are left unchanged. ``n_chars`` is recomputed if the column exists.
        """
        broadcast_detector = CachedBroadcast(docs.sparkSession, self)

        def redact_text(string: str) -> str | None:
            parts, position = [], 0
            for span in sorted(
                broadcast_detector.value.spans_in(string, min_score),
                key=lambda span: span.start,
            ):
                if span.start >= position:
                    parts += [string[position : span.start], f"<{span.kind.upper()}>"]
                position = max(position, span.end)
            return "".join([*parts, string[position:]]) if parts else None

        redacted = apply_text_udf(
            lambda texts: pa.array(map(redact_text, texts), pa.string()), "string", text
        )
        docs = docs.withColumn(text, coalesce(redacted, text))
        return (
            docs.withColumn("n_chars", length(text).cast("long"))
            if "n_chars" in docs.columns
            else docs
        )

"""Score document quality with a conditional random field (CRF) that labels each line as good or bad."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from siteseer.llm.arrays import (
    to_list_array,
    from_list_array,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_sums,
)
from siteseer.llm.crf import ChainCrf
from siteseer.llm.tables import stratified_sample
from siteseer.llm.tasks import apply_text_udf, struct_array, with_text_fields
from siteseer.llm.texts import TextBatch
from siteseer.session import materialize_columns

SPACE, LOWER, UPPER, DIGIT, STOP, PUNCTUATION, SYMBOL = CHAR_KINDS = range(7)
NUM_LINE_FEATURES = 17

# Smoothing term added to a line's word count, so one repeated word in a short line does not inflate the repetition rate.
_UNREPEATED_WORDS = 8


def _char_kind(char: str) -> int:
    if char.isspace():
        return SPACE
    if char in ".,。，、":
        return STOP
    if char.isupper():
        return UPPER
    return {"L": LOWER, "M": LOWER, "N": DIGIT, "P": PUNCTUATION}.get(
        unicodedata.category(char)[0], SYMBOL
    )


class Lines(NamedTuple):
    """Features and non-whitespace character counts for the non-blank lines in a batch of texts."""

    features: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def _count_char_kinds(texts: TextBatch, line_bounds: np.ndarray) -> np.ndarray:
    """Count the characters of each kind in every line."""
    counts = np.zeros((len(line_bounds) - 1, len(CHAR_KINDS)), np.int64)
    for chunk in texts.slices():
        first, last = (
            np.searchsorted(
                line_bounds, [chunk.start, chunk.start + len(chunk.codes) - 1], "right"
            )
            - 1
        )
        flat_indices = segment_ids(chunk.within(line_bounds[first : last + 2])) * len(
            CHAR_KINDS
        ) + chunk.map_chars(_char_kind, np.uint8)
        counts_view = counts[first : last + 1]
        counts_view += np.bincount(flat_indices, minlength=counts_view.size).reshape(
            counts_view.shape
        )
    return counts


def describe_lines(strings: list[str]) -> Lines:
    """Extract per-line features: character distribution, length, word repetition and duplication of an earlier line."""
    texts = TextBatch(strings)
    line_ends = (
        chunk.start + np.flatnonzero(chunk.codes == ord("\n")) + 1
        for chunk in texts.slices()
    )
    line_bounds = np.concatenate([[0], *line_ends])
    num_lines = len(line_bounds) - 1
    line_offsets = np.searchsorted(line_bounds, texts.offsets)
    char_counts = _count_char_kinds(texts, line_bounds)
    lengths = np.diff(line_bounds) - char_counts[:, SPACE]

    words = texts.words(str.isalnum)
    word_offsets = np.searchsorted(words.starts, line_bounds)
    word_counts = np.maximum(np.diff(word_offsets), 1)
    word_keys = segment_ids(word_offsets).astype(np.uint64) << 32 | words.hashes >> 32

    def compute_adjacent_repeat_rate(keys: np.ndarray) -> np.ndarray:
        repeat_line_ids = keys[1:][keys[1:] == keys[:-1]] >> 32
        return np.bincount(repeat_line_ids.astype(np.intp), minlength=num_lines) / (
            word_counts + _UNREPEATED_WORDS
        )

    is_duplicate = np.ones(num_lines)
    line_keys = splitmix64(segment_sums(words.hashes, word_offsets)) + segment_ids(
        line_offsets
    ).astype(np.uint64)
    is_duplicate[np.unique(line_keys, return_index=True)[1]] = 0

    char_ratios = char_counts[:, LOWER:] / np.maximum(lengths, 1)[:, None]
    features = np.column_stack(
        [
            char_ratios,
            np.sqrt(char_ratios),
            np.log1p(lengths) / 5,
            np.log1p(lengths / word_counts) / 2,
            compute_adjacent_repeat_rate(word_keys),
            compute_adjacent_repeat_rate(np.sort(word_keys)),
            is_duplicate,
        ]
    )
    non_blank = lengths > 0
    return Lines(
        features[non_blank].astype(np.float32),
        lengths[non_blank],
        lengths_to_offsets(segment_sums(non_blank, line_offsets, np.int64)),
    )


def add_context_features(features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Append the previous and next line's features to each line, reusing the line's own at the edges of a text.

    The last two columns are a bias term and the reciprocal of the line count, whose weight is the text's prior log odds.
    """
    line_ids = np.arange(len(features))
    text_ids = segment_ids(offsets)
    prev_ids = np.maximum(line_ids - 1, offsets[text_ids])
    next_ids = np.minimum(line_ids + 1, offsets[text_ids + 1] - 1)
    bias_features = np.column_stack(
        [np.ones(len(features)), 1 / np.diff(offsets)[text_ids]]
    )
    return np.hstack(
        [features, features[prev_ids], features[next_ids], bias_features],
        dtype=features.dtype,
    )


def _build_training_chains(
    lengths: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Shuffle runs of document lines into training chains, and return the line order and the chain offsets.

    Labels are per document, so no single document contains a state transition. Chaining a few short runs from different
    documents creates transitions, which teaches the CRF to weigh a line's own features against those of its neighbours.
    """
    is_run_start = (concat_ranges(0, lengths) == 0) | (rng.random(lengths.sum()) < 0.2)
    run_bounds = np.append(np.flatnonzero(is_run_start), lengths.sum())
    run_order = rng.permutation(len(run_bounds) - 1)
    run_lengths = np.diff(run_bounds)[run_order]
    is_chain_boundary = rng.random(len(run_order) + 1) < 0.5
    is_chain_boundary[[0, -1]] = True
    return (
        concat_ranges(run_bounds[run_order], run_lengths),
        lengths_to_offsets(run_lengths)[is_chain_boundary],
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Scores a text as the length-weighted mean probability that its lines are good.

    A null, empty or blank text has no lines and scores 0.
    """

    field: ChainCrf
    centre: np.ndarray
    spread: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_documents: int = 4000,
        max_lines: int = 12,
        seed: int = 0,
    ) -> QualityClassifier:
        """Fit the classifier on ``docs(doc_id, text)`` and ``labels(doc_id, quality)``, where 1 is good and 0 is bad.

        Trains on a stratified sample of at most ``max_documents`` documents, balanced between the classes if possible,
        with at most ``max_lines`` lines per document taken at evenly spaced character positions. Only their features are
        collected to the driver. The class prior is then corrected using the full label counts. Other label values,
        including null, are ignored. If either class is missing, every line gets probability 0.5.
        """

        def sample_line_features(strings: list[str]) -> pa.Array:
            lines = describe_lines(strings)
            line_starts = lengths_to_offsets(lines.lengths)
            text_starts = line_starts[lines.offsets]
            positions = (
                text_starts[:-1, None]
                + np.diff(text_starts)[:, None]
                * (np.arange(max_lines) + 0.5)
                / max_lines
            )
            line_ids = np.unique(
                np.searchsorted(
                    line_starts, positions[np.diff(text_starts) > 0], "right"
                )
                - 1
            )
            return to_list_array(
                lines.features[line_ids].ravel(),
                np.searchsorted(line_ids, lines.offsets) * NUM_LINE_FEATURES,
            )

        valid_labels = labels.select("doc_id", "quality").filter(
            col("quality").isin(0, 1)
        )
        matched_labels = materialize_columns(
            valid_labels.join(docs.select("doc_id"), "doc_id", "left_semi")
        )
        sample = (
            docs.select("doc_id", "text")
            .join(
                stratified_sample(matched_labels, "doc_id", "quality", max_documents),
                "doc_id",
            )
            .groupBy("doc_id", "quality")
            .agg(F.min("text").alias("text"))
            .select(
                "doc_id",
                "quality",
                apply_text_udf(sample_line_features, "array<float>", "text").alias(
                    "lines"
                ),
            )
            .toArrow()
            .sort_by([("doc_id", "ascending"), ("quality", "ascending")])
        )
        values, offsets = from_list_array(sample["lines"].combine_chunks())
        features = values.reshape(-1, NUM_LINE_FEATURES)
        lengths = np.diff(offsets) // NUM_LINE_FEATURES
        states = np.repeat(sample["quality"].to_numpy(), lengths).astype(np.intp)
        if len(np.unique(states)) < 2:
            uniform_crf = ChainCrf(
                np.zeros(3 * NUM_LINE_FEATURES + 2), np.zeros((2, 2))
            )
            return cls(
                uniform_crf, np.zeros(NUM_LINE_FEATURES), np.ones(NUM_LINE_FEATURES)
            )
        mean = features.mean(axis=0)
        scale = features.std(axis=0) + 0.05
        line_order, chain_offsets = _build_training_chains(
            lengths, np.random.default_rng(seed)
        )
        inputs = add_context_features(
            (features[line_order] - mean) / scale, chain_offsets
        )
        crf = ChainCrf.fit(inputs, states[line_order], chain_offsets)
        label_counts = dict(matched_labels.groupBy("quality").count().collect())
        sample_counts = np.bincount(sample["quality"])
        crf.emission[-1] += np.log(
            label_counts[1] / label_counts[0] * sample_counts[0] / sample_counts[1]
        )
        return cls(crf, mean, scale)

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add ``score`` (0 to 1) and ``line_scores``, the probability that each non-blank line is good.

        Existing columns with those names are replaced. Empty input returns an empty DataFrame.
        """
        return with_text_fields(
            docs, text, self._score, "score double, line_scores array<float>"
        )

    def keep_good(
        self, docs: DataFrame, min_score: float = 0.5, text: str = "text"
    ) -> DataFrame:
        """Filter to the rows that score at least ``min_score``, leaving their columns unchanged."""
        return docs.filter(
            apply_text_udf(
                lambda strings: self._score(strings).field("score"), "double", text
            )
            >= min_score
        )

    def _score(self, strings: list[str]) -> pa.StructArray:
        lines = describe_lines(strings)
        inputs = add_context_features(
            (lines.features - self.centre) / self.spread, lines.offsets
        )
        line_scores = self.field.marginals(inputs, lines.offsets)
        text_lengths = np.maximum(segment_sums(lines.lengths, lines.offsets), 1)
        score = np.minimum(
            segment_sums(line_scores * lines.lengths, lines.offsets) / text_lengths, 1.0
        )
        return struct_array(
            score=score,
            line_scores=to_list_array(line_scores.astype(np.float32), lines.offsets),
        )

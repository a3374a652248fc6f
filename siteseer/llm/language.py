"""Language identification with error-correcting output codes (Dietterich and Bakiri, 1995).

Each language is assigned a codeword, and each bit is predicted by a logistic classifier over hashed character n-grams.
The predicted language is the one whose codeword has the lowest weighted loss (Escalera, Pujol and Radeva, 2010). Tasks
train the classifiers on shards of the sampled texts, and the resulting weights are averaged (Mann et al., 2009).
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate, cycle, pairwise, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, lit, pmod, sequence

from siteseer.llm.arrays import lengths_to_offsets, concat_ranges, segment_sums
from siteseer.llm.tables import stratified_sample
from siteseer.llm.tasks import (
    CachedBroadcast,
    apply_text_udf,
    struct_array,
    with_text_fields,
)
from siteseer.llm.texts import TextBatch, casefold_code
from siteseer.operators.tensors import sum_batches
from siteseer.session import create_local_df, materialize_columns

UNDETERMINED = "und"
MAX_NGRAM_LENGTH = 4
BUCKET_BITS = 16
SNIPPET_CHARS = 256
_MAX_EXHAUSTIVE_LANGUAGES = 5


def build_codewords(n_languages: int) -> np.ndarray:
    """Return one codeword of +1 and -1 per language. Any two codewords differ in more than half of their bits.

    Uses an exhaustive code (one bit per binary split) for a small number of languages, and a Hadamard code otherwise.
    """
    if n_languages <= _MAX_EXHAUSTIVE_LANGUAGES:
        masks = np.array([0, *(1 << k for k in range(n_languages - 1))])[:n_languages]
    else:
        masks = np.arange(n_languages)
    columns = np.arange(1, max(2, 1 << int(masks.max(initial=0)).bit_length()))
    return np.where(np.bitwise_count(masks[:, None] & columns) % 2, -1, 1).astype(
        np.float32
    )


def _iter_ngram_slices(strings: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each slice, yield the hash buckets of the n-grams ending at each symbol (one row per n) and text offsets."""
    texts, prev_is_letter = TextBatch(strings), False
    started = np.zeros(len(strings), bool)
    carry_hashes = np.zeros(MAX_NGRAM_LENGTH, np.uint32)
    for text_slice in texts.slices():
        letters = text_slice.map_chars(
            lambda char: casefold_code(char) if char.isalpha() else 0, np.uint32
        )
        is_letter = np.append(prev_is_letter, letters != 0)
        keep_mask = is_letter[1:] | is_letter[:-1]
        prev_is_letter = is_letter[-1]
        counts = segment_sums(keep_mask, text_slice.within(texts.offsets), np.int64)
        offsets = lengths_to_offsets(counts)
        symbols = letters[keep_mask] + np.uint32(1)
        text_starts = offsets[:-1][(counts > 0) & ~started]
        started |= counts > 0
        buckets = np.empty((MAX_NGRAM_LENGTH, len(symbols)), np.uint16)
        multiplier = 0x9E3779B1
        hashes = np.zeros_like(symbols)
        padding_hash = 0
        for prefix_len, row in enumerate(buckets):
            shifted = np.append(carry_hashes[prefix_len], hashes)
            hashes, carry_hashes[prefix_len] = shifted[:-1], shifted[-1]
            # Treat each text as left-padded with separators.
            hashes[text_starts] = padding_hash
            hashes = (hashes + symbols) * np.uint32(multiplier)
            padding_hash = (padding_hash + 1) * multiplier % 2**32
            row[:] = hashes >> (32 - BUCKET_BITS)
        yield buckets, offsets


def _evidence_scale(counts: np.ndarray) -> np.ndarray:
    """Return scale factors so that margins grow with the square root of the length, capped at ``SNIPPET_CHARS``."""
    counts = np.maximum(counts, 1)
    return (np.sqrt(np.minimum(counts, SNIPPET_CHARS)) / counts).astype(np.float32)[
        :, None
    ]


def text_margins(
    strings: list[str], weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute :meth:`Ngrams.margins` without storing the n-grams. Also returns the symbol count of each text."""
    sums = np.zeros((len(strings), weights.shape[1]))
    counts = np.zeros(len(strings), np.int64)
    for buckets, offsets in _iter_ngram_slices(strings):
        sums += _sum_ngram_weights(weights, buckets, offsets)
        counts += np.diff(offsets)
    return sums * _evidence_scale(counts), counts


class Ngrams:
    """Hashed character n-grams of case-folded texts, with each run of non-letters collapsed into one separator."""

    def __init__(self, strings: list[str]) -> None:
        buckets, offsets = zip(*_iter_ngram_slices(strings), strict=True)
        self.buckets = np.hstack(buckets)
        self.offsets = np.sum(offsets, axis=0)
        self.scale = _evidence_scale(np.diff(self.offsets))

    def margins(self, weights: np.ndarray) -> np.ndarray:
        """Return the log odds of each bit for each text, given one row of ``weights`` per hash bucket."""
        return _sum_ngram_weights(weights, self.buckets, self.offsets) * self.scale


def _sum_ngram_weights(
    weights: np.ndarray,
    buckets: np.ndarray,
    offsets: np.ndarray,
    chunk_size: int = 1 << 15,
) -> np.ndarray:
    sums = np.zeros((len(offsets) - 1, weights.shape[1]))
    for start in range(0, buckets.shape[1], chunk_size):
        chunk_weights = sum(
            weights.take(row, axis=0) for row in buckets[:, start : start + chunk_size]
        )
        sums += segment_sums(
            chunk_weights, np.clip(offsets - start, 0, len(chunk_weights))
        )
    return sums


def _fit_bit_classifiers(
    ngrams: Ngrams, targets: np.ndarray, rng: np.random.Generator, epochs: int = 3
) -> np.ndarray:
    """Train the logistic classifiers for all bits simultaneously using AdaGrad."""
    weights = np.zeros((1 << BUCKET_BITS, targets.shape[1]), np.float32)
    squared_grad_sum = np.full_like(weights, 1e-2)
    lengths = np.diff(ngrams.offsets)
    for _ in range(epochs):
        for batch in np.array_split(
            rng.permutation(len(targets)), min(32, len(targets))
        ):
            buckets = ngrams.buckets[
                :, concat_ranges(ngrams.offsets[batch], lengths[batch])
            ].astype(np.intp)
            margins = (
                _sum_ngram_weights(weights, buckets, lengths_to_offsets(lengths[batch]))
                * ngrams.scale[batch]
            )
            text_grads = (
                (np.tanh(margins / 2) - targets[batch]) / 2 * ngrams.scale[batch]
            )
            ngram_grads = (
                np.tile(np.repeat(grad, lengths[batch]), MAX_NGRAM_LENGTH)
                for grad in text_grads.T
            )
            gradient = np.column_stack(
                [
                    np.bincount(buckets.ravel(), grad, len(weights))
                    for grad in ngram_grads
                ]
            )
            squared_grad_sum += gradient * gradient
            weights -= 0.3 * gradient / np.sqrt(squared_grad_sum)
    return weights


def split_into_snippets(text: str, lengths: Sequence[int]) -> list[str]:
    """Split the whole text into consecutive snippets, cycling through ``lengths``."""
    starts = takewhile(
        lambda start: start < len(text), accumulate(cycle(lengths), initial=0)
    )
    return [text[start:end] for start, end in pairwise([*starts, len(text)])]


def _shard_snippets(
    snippets: DataFrame, counts: Mapping[str, int], shard_snippets: int
) -> tuple[DataFrame, int]:
    """Assign each ``snippet`` and its ``language`` index to at least one ``shard``. Also returns the shard count.

    Every language has the same quota per shard. Languages with too little text to fill all shards are replicated, so
    that a very long text in another language cannot dominate training.
    """
    split_counts = [
        math.ceil(count * len(counts) / shard_snippets) for count in counts.values()
    ]
    language_rows = zip(counts, range(len(counts)), split_counts, strict=True)
    languages = broadcast(
        create_local_df(
            snippets.sparkSession, language_rows, "lang string, language int, parts int"
        )
    )
    shard_ids = sequence(
        pmod(F.hash("snippet"), "parts"), lit(max(split_counts) - 1), "parts"
    )
    sharded = snippets.join(languages, "lang").select(
        "language", "snippet", explode(shard_ids).alias("shard")
    )
    return sharded.repartitionById(max(split_counts), "shard"), max(split_counts)


def _fit_shards(
    sharded: DataFrame, codewords: np.ndarray, seed: int
) -> list[np.ndarray]:
    """Train on each shard and return the summed weights and the correct prediction counts per language and bit."""

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by([("language", "ascending"), ("snippet", "ascending")])
        ngrams = Ngrams(shard["snippet"].to_pylist())
        labels = shard["language"].to_numpy()
        weights = _fit_bit_classifiers(
            ngrams, codewords[labels], np.random.default_rng(seed)
        )
        correct_counts = np.zeros(codewords.shape)
        np.add.at(
            correct_counts, labels, ngrams.margins(weights) * codewords[labels] > 0
        )
        return pa.table({"fitted": [np.vstack([weights, correct_counts]).ravel()]})

    shape = ((1 << BUCKET_BITS) + len(codewords), codewords.shape[1])
    fitted = sharded.groupBy("shard").applyInArrow(fit_shard, "fitted array<double>")
    return np.split(
        sum_batches(fitted, lambda rows: rows.sum(axis=0).reshape(shape), shape),
        [1 << BUCKET_BITS],
    )


def decode(
    margins: np.ndarray, codewords: np.ndarray, bit_weights: np.ndarray
) -> np.ndarray:
    """Return each text's language probabilities, based on the logistic loss of its margins against the codewords.

    ``bit_weights[language, bit]`` weights each bit by how often its classifier is correct on that language.
    """
    losses = np.column_stack(
        [
            np.logaddexp(0, -margins * codeword) @ (w / w.sum())
            for codeword, w in zip(codewords, bit_weights, strict=True)
        ]
    )
    # Two codewords differ in about half of their bits, so their log odds are twice the difference in mean loss.
    odds = np.exp(2 * (losses.min(axis=1, keepdims=True) - losses))
    return odds / odds.sum(axis=1, keepdims=True)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model: languages, codewords (``code``), bit classifier weights and decoding weights (``trust``)."""

    languages: tuple[str, ...]
    code: np.ndarray
    weights: np.ndarray
    trust: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_documents: int = 8000,
        seed: int = 0,
        snippet_chars: Sequence[int] = (
            SNIPPET_CHARS,
            SNIPPET_CHARS // 4,
            SNIPPET_CHARS // 16,
        ),
        shard_snippets: int = 24_000,
    ) -> LanguageIdentifier:
        """Train on ``docs(doc_id, text, lang)``, ignoring rows with a null id or language.

        Samples up to ``max_documents`` documents, balanced across languages where possible. Each full text is split
        into snippets whose lengths cycle through ``snippet_chars``, so that short texts are recognised too. Snippets
        are deduplicated, and those without letters are dropped. Each task trains on about ``shard_snippets`` snippets,
        and no text is collected to the driver.
        """

        def split_batch(strings: list[str]) -> pa.Array:
            return pa.array(
                (split_into_snippets(string, snippet_chars) for string in strings),
                pa.list_(pa.string()),
            )

        labelled = docs.select("doc_id", "lang").filter(col("lang").isNotNull())
        snippets = materialize_columns(
            docs.select("doc_id", "lang", "text")
            .join(
                stratified_sample(labelled, "doc_id", "lang", max_documents),
                ["doc_id", "lang"],
            )
            .select(
                "lang",
                explode(apply_text_udf(split_batch, "array<string>", "text")).alias(
                    "snippet"
                ),
            )
            .filter(col("snippet").rlike(r"\p{L}"))
            .distinct()
        )
        counts = dict(sorted(snippets.groupBy("lang").count().collect()))
        codewords = build_codewords(len(counts))
        if len(counts) < 2:
            return cls(
                tuple(counts),
                codewords,
                np.zeros((1 << BUCKET_BITS, 1), np.float32),
                np.ones_like(codewords),
            )
        sharded, n_shards = _shard_snippets(snippets, counts, shard_snippets)
        weights, correct_counts = _fit_shards(sharded, codewords, seed)
        return cls(
            tuple(counts),
            codewords,
            (weights / n_shards).astype(np.float32),
            correct_counts + 1,
        )

    def predict(
        self, docs: DataFrame, min_prob_gap: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Add the predicted language ``lang_pred``, its probability ``score``, and an ``ambiguous`` flag.

        A prediction is ambiguous if the top two probabilities differ by less than ``min_prob_gap``. Null texts and
        texts without letters get ``und`` with score 0 and are ambiguous, as are all texts if the model has no
        languages. Ties are broken by language name. Existing columns with these names are replaced, and empty input
        produces empty output.
        """
        broadcast_model = CachedBroadcast(docs.sparkSession, self)
        schema = "lang_pred string, score double, ambiguous boolean"
        return with_text_fields(
            docs,
            text_col,
            lambda strings: broadcast_model.value.identify(strings, min_prob_gap),
            schema,
        )

    def identify(self, strings: list[str], min_prob_gap: float) -> pa.StructArray:
        """Compute the output columns of :meth:`predict` for a batch of texts."""
        probs = np.zeros((len(strings), len(self.languages) + 2))
        if self.languages:
            margins, symbol_counts = text_margins(strings, self.weights)
            probs[:, 2:] = (
                decode(margins, self.code, self.trust) * (symbol_counts > 0)[:, None]
            )
        second_prob, top_prob = np.sort(probs, axis=1)[:, -2:].T.copy()
        predictions = pa.array([UNDETERMINED, UNDETERMINED, *self.languages]).take(
            probs.argmax(axis=1)
        )
        return struct_array(
            lang_pred=predictions,
            score=top_prob,
            ambiguous=top_prob - second_prob < min_prob_gap,
        )

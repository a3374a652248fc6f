"""Detect benchmark items in documents, including near matches with inserted, deleted or substituted words.

Words are case-insensitive alphanumeric runs; in scripts without spaces, each character is a word. Item-sized windows
are CGK-embedded, looked up by sampled coordinates (LSH), and verified by exact edit distance.

A benchmark that fits in one index is broadcast, so documents are searched without a shuffle. A larger one is
partitioned into blocks that are indexed on the executors, and each block receives only its candidate texts.
"""

from __future__ import annotations

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    struct,
    unhex,
    xxhash64,
)

from siteseer.llm.arrays import ngram_hashes, lengths_to_offsets, concat_ranges
from siteseer.llm.bloom import bloom_might_contain
from siteseer.llm.cgk import PAD, LshRepetition, find_best_match, window_size
from siteseer.llm.leak_routing import (
    route_to_candidate_blocks,
    build_seed_index,
    extract_seeds,
)
from siteseer.llm.tasks import (
    CachedBroadcast,
    apply_in_chunks,
    apply_text_udf,
    sanitize_text,
)
from siteseer.llm.texts import TextBatch, HashedWords, is_unspaced
from siteseer.session import materialize_columns, shuffle_partitions

LEAKS_SCHEMA = (
    "array<struct<item_id bigint, edits int, item_words int, end_word bigint>>"
)
_LEAKS_ARROW_TYPE = pa.list_(
    pa.struct(
        [
            ("item_id", pa.int64()),
            ("edits", pa.int32()),
            ("item_words", pa.int32()),
            ("end_word", pa.int64()),
        ]
    )
)
_RECALL_TRIALS = 600
_MAX_REPETITIONS = 32
_WINDOW_BATCH_SIZE = 2048

# (text index, item_id, (edits, item_words, end_word))
_Match = tuple[int, int | None, tuple[int, int, int]]


@dataclass(frozen=True)
class LeakSearchConfig:
    """Match thresholds and search settings for leak detection.

    A document span matches an item of ``n`` words if it is within ``floor(edit_share * n)`` word edits, regardless of
    item length. Items longer than ``passage_words`` are split into passages; one passage must match at the same edit
    ratio, and the full item is then verified. LSH repetitions are added until the target ``recall`` is reached on
    synthetic copies with the maximum allowed edits; exact copies are always found. Each index covers about
    ``block_chars`` of the benchmark. With multiple indexes, each searches about ``part_chars`` of documents at a time.

    Items shorter than ``min_words`` must match exactly. Every item with at least one word is searched for by default.
    Set ``min_letters`` to skip phrases such as "of the", which have both fewer than ``min_letters`` letters and fewer
    than ``min_words`` alphanumeric runs.
    """

    edit_share: float = 0.2
    recall: float = 0.99
    min_words: int = 5
    passage_words: int = 64
    block_chars: int = 1_000_000
    seed: int = 0
    min_letters: int = 0
    part_chars: int = 32_000_000

    def allowed_edits(self, lengths: np.ndarray) -> np.ndarray:
        """Return the maximum edit distance that counts as a leak for each item length, given in words."""
        return np.floor(lengths * self.edit_share + 1e-9).astype(np.int64) * (
            lengths >= self.min_words
        )


class _ApproximateHashSet:
    """Bitmap membership filter for hashes, with no false negatives and few false positives."""

    def __init__(self, hashes: np.ndarray) -> None:
        self._shift = 64 - min(len(hashes).bit_length() + 6, 25)
        self._flags = np.zeros(1 << 64 - self._shift, bool)
        self._flags[hashes >> self._shift] = True

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        return self._flags.take((hashes >> self._shift).view(np.int64))


def _concat_with_padding(
    sequences: list[np.ndarray], pad_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate sequences with ``pad_length`` pad symbols after each, and return the symbols and offsets."""
    padding = np.full(pad_length, PAD)
    symbols = np.concatenate(
        [part for sequence in sequences for part in (sequence, padding)]
    )
    return symbols, lengths_to_offsets(
        [len(sequence) + pad_length for sequence in sequences]
    )


def _weighted_char_count(text: str) -> int:
    """Count alphanumeric characters. A wide East Asian character is a full syllable, so it counts as three."""
    return sum(
        3 if unicodedata.east_asian_width(char) == "W" else 1
        for char in text
        if char.isalnum()
    )


class _ShortItemIndex:
    """Exact-match index for items that are too short for LSH windows."""

    def __init__(self, ids_by_item: dict[tuple[int, ...], list[int | None]]) -> None:
        self._item_ids = ids_by_item
        self._lengths = sorted(set(map(len, ids_by_item)))
        item_hashes = [
            ngram_hashes(np.array(item, np.uint64), len(item))[0]
            for item in ids_by_item
        ]
        self._known = _ApproximateHashSet(np.array(item_hashes, np.uint64))

    def matches(self, words: HashedWords) -> Iterator[_Match]:
        for length in self._lengths:
            starts = np.flatnonzero(
                self._known.may_hold(ngram_hashes(words.hashes, length))
            )
            text_indices = np.searchsorted(words.offsets, starts, "right") - 1
            in_bounds = starts + length <= words.offsets[text_indices + 1]
            for text_idx, start in zip(
                text_indices[in_bounds].tolist(),
                starts[in_bounds].tolist(),
                strict=True,
            ):
                for item_id in self._item_ids.get(
                    tuple(words.hashes[start : start + length].tolist()), ()
                ):
                    yield text_idx, item_id, (
                        0,
                        length,
                        start + length - int(words.offsets[text_idx]),
                    )


class _HashTables:
    """Hash tables holding the keys of all passages for one LSH repetition."""

    def __init__(self, passages: list[np.ndarray], rng: np.random.Generator) -> None:
        sizes = np.array([window_size(len(passage)) for passage in passages])
        self._repetition = LshRepetition(np.unique(sizes).tolist(), rng)
        symbols, offsets = _concat_with_padding(passages, 2 * sizes.max())
        keys, passage_ids = [], []
        for batch_start in range(0, len(passages), _WINDOW_BATCH_SIZE):
            batch = slice(batch_start, batch_start + _WINDOW_BATCH_SIZE)
            for size, table in self._repetition.keys(symbols, offsets[:-1][batch]):
                rows, columns = np.nonzero((table != PAD) & (sizes[batch] == size))
                keys.append(table[rows, columns])
                passage_ids.append(batch_start + columns)
        order = np.argsort(np.concatenate(keys))
        self._keys = np.concatenate(keys)[order]
        self.passages = np.concatenate(passage_ids)[order].astype(np.int32)
        self._known = _ApproximateHashSet(self._keys)

    def collisions(
        self, symbols: np.ndarray, starts: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of window start positions and the indices of the passages they share a key with."""
        for batch_start in range(0, len(starts), _WINDOW_BATCH_SIZE):
            batch = starts[batch_start : batch_start + _WINDOW_BATCH_SIZE]
            keys = np.concatenate(
                [table for _, table in self._repetition.keys(symbols, batch)]
            )
            tables, windows = np.nonzero(self._known.may_hold(keys))
            low, high = (
                np.searchsorted(self._keys, keys[tables, windows], side)
                for side in ("left", "right")
            )
            yield np.repeat(batch[windows], high - low), self.passages[
                concat_ranges(low, high - low)
            ].astype(np.int64)


class BenchmarkIndex:
    """Search index for one benchmark block. ``recall`` is the measured recall on synthetic edited copies."""

    def __init__(
        self, item_ids: list[int | None], texts: list[str], config: LeakSearchConfig
    ) -> None:
        batch = TextBatch(texts)
        words = batch.words(str.isalnum, is_unspaced)
        run_counts = np.diff(batch.words(str.isalnum).offsets)
        self._edit_share = config.edit_share
        self._items = []
        self._item_numbers = []
        self._passages = []
        short_items = {}
        for i, (item_id, text) in enumerate(zip(item_ids, texts, strict=True)):
            item = words.hashes[words.offsets[i] : words.offsets[i + 1]]
            if not len(item) or (
                run_counts[i] < config.min_words
                and _weighted_char_count(text) < config.min_letters
            ):
                continue
            if len(item) < config.min_words:
                short_items.setdefault(tuple(item.tolist()), []).append(item_id)
            else:
                passages = np.array_split(
                    item, math.ceil(len(item) / config.passage_words)
                )
                self._passages += passages
                self._item_numbers += [len(self._items)] * len(passages)
                self._items.append((item_id, item))
        self._short = _ShortItemIndex(short_items)
        self._lengths = np.array([len(passage) for passage in self._passages], np.int64)
        self._edits = np.floor(self._lengths * config.edit_share + 1e-9).astype(
            np.int64
        )
        self._tables: list[_HashTables] = []
        self.recall = 1.0
        if self._passages:
            self._prepare_count_filter()
            self._repeat_until(config.recall, np.random.default_rng(config.seed))

    def _prepare_count_filter(self) -> None:
        """Build the q-gram count filter: the maximum match span and minimum shared q-grams for each window size.

        The lower bound holds because one edit changes at most q of a passage's q-grams.
        """
        self._ngrams = {
            q: _ApproximateHashSet(
                np.concatenate(
                    [ngram_hashes(passage, q)[: 1 - q] for passage in self._passages]
                )
            )
            for q in (2, 3)
        }
        sizes = np.array([window_size(length) for length in self._lengths.tolist()])
        self._needs = []
        for size in np.unique(sizes):
            lengths, edits = self._lengths[sizes == size], self._edits[sizes == size]
            min_counts = {
                q: int((lengths - q + 1 - q * edits).min()) for q in self._ngrams
            }
            self._needs.append((int((lengths + edits).max()), min_counts))

    def _window_starts(self, symbols: np.ndarray) -> np.ndarray:
        """Return the positions followed by enough benchmark q-grams to start a match, with no false negatives."""
        max_span = max(span for span, _ in self._needs)
        hits = {
            q: ngrams.may_hold(ngram_hashes(symbols, q))
            for q, ngrams in self._ngrams.items()
        }
        prefix_sums = {
            q: np.cumsum(np.pad(flags, (1, max_span)), dtype=np.int32)
            for q, flags in hits.items()
        }
        n = len(symbols)
        is_candidate = np.zeros(len(symbols), bool)
        for span, min_counts in self._needs:
            masks = [
                prefix_sums[q][span : span + n] - prefix_sums[q][:n] >= bound
                for q, bound in min_counts.items()
            ]
            is_candidate |= np.logical_and(*masks)
        return np.flatnonzero(is_candidate)

    def _repeat_until(self, target_recall: float, rng: np.random.Generator) -> None:
        sampled_ids = rng.integers(0, len(self._passages), _RECALL_TRIALS)
        symbols, offsets = _concat_with_padding(
            [self._trial_copy(passage_id, rng) for passage_id in sampled_ids], 1
        )
        starts = self._window_starts(symbols)
        found = np.zeros(_RECALL_TRIALS, bool)
        indexed = np.zeros(len(self._passages), bool)
        while found.mean() < target_recall or not indexed.all():
            if len(self._tables) == _MAX_REPETITIONS:
                raise ValueError(
                    f"Recall stays at {found.mean():.3f}. Allow fewer edits or ask for less."
                )
            self._tables.append(tables := _HashTables(self._passages, rng))
            indexed[tables.passages] = True
            for windows, passage_ids in tables.collisions(symbols, starts):
                trials = np.searchsorted(offsets, windows, "right") - 1
                found[trials[sampled_ids[trials] == passage_ids]] = True
            starts = starts[~found[np.searchsorted(offsets, starts, "right") - 1]]
        self.recall = float(found.mean())

    def _trial_copy(self, passage_id: int, rng: np.random.Generator) -> np.ndarray:
        words = self._passages[passage_id].tolist()
        for _ in range(self._edits[passage_id]):
            position = rng.integers(len(words))
            num_deleted, num_inserted = ((1, 1), (1, 0), (0, 1))[rng.integers(3)]
            words[position : position + num_deleted] = rng.integers(
                1, 2**64, num_inserted, np.uint64
            ).tolist()
        return np.array(words, np.uint64)

    def find(self, texts: list[str]) -> pa.Array:
        """Return the leaks in each text, keeping the closest match per item and breaking ties by earliest position."""
        leaks: list[dict] = [{} for _ in texts]
        words = TextBatch(texts).words(str.isalnum, is_unspaced)
        for text_idx, item_id, match in chain(
            self._hashed_matches(words), self._short.matches(words)
        ):
            leaks[text_idx][item_id] = min(match, leaks[text_idx].get(item_id, match))
        return pa.array(
            [[(item, *match) for item, match in matches.items()] for matches in leaks],
            _LEAKS_ARROW_TYPE,
        )

    def _hashed_matches(self, words: HashedWords) -> Iterator[_Match]:
        passage_ends = defaultdict(list)
        for passage_id, text_idx, start, end in self._stretches_to_verify(
            words.hashes, words.offsets
        ):
            edits, match_end = find_best_match(
                self._passages[passage_id].tolist(), words.hashes[start:end].tolist()
            )
            if edits <= self._edits[passage_id]:
                item_id, item = self._items[self._item_numbers[passage_id]]
                end_word = start + match_end - int(words.offsets[text_idx])
                if len(item) == self._lengths[passage_id]:
                    yield text_idx, item_id, (edits, len(item), end_word)
                else:
                    passage_ends[text_idx, self._item_numbers[passage_id]].append(
                        end_word
                    )
        for (text_idx, item_idx), ends in passage_ends.items():
            text_hashes = words.hashes[
                words.offsets[text_idx] : words.offsets[text_idx + 1]
            ]
            item_id, item = self._items[item_idx]
            yield from (
                (text_idx, item_id, match)
                for match in self._copies_around(item, text_hashes, np.sort(ends))
            )

    def _copies_around(
        self, item: np.ndarray, text: np.ndarray, ends: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Verify a multi-passage item in full, once per cluster of passage match end positions."""
        max_edits = math.floor(len(item) * self._edit_share + 1e-9)
        max_span = len(item) + max_edits
        for cluster in np.split(ends, np.flatnonzero(np.diff(ends) > 2 * max_span) + 1):
            start = max(int(cluster[0]) - max_span, 0)
            edits, match_end = find_best_match(
                item.tolist(), text[start : cluster[-1] + max_span].tolist()
            )
            if edits <= max_edits:
                yield edits, len(item), start + match_end

    def _stretches_to_verify(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int, int]]:
        """Yield (passage index, text index, start, end) candidate spans around LSH collisions, merging overlaps."""
        if not self._tables or not len(starts := self._window_starts(hashes)):
            return
        symbols = np.append(hashes, PAD)
        encoded_pairs = [
            np.unique(passage_ids * len(symbols) + windows)
            for tables in self._tables
            for windows, passage_ids in tables.collisions(symbols, starts)
        ]
        passage_ids, windows = np.divmod(
            np.unique(np.concatenate(encoded_pairs)), len(symbols)
        )
        texts = np.searchsorted(offsets, windows, "right") - 1
        spans = (self._lengths + self._edits)[passage_ids]
        lows = np.maximum(windows - spans, offsets[texts])
        highs = np.minimum(windows + 2 * spans, offsets[texts + 1])
        is_boundary = np.ones(len(windows) + 1, bool)
        is_boundary[1:-1] = (passage_ids[1:] != passage_ids[:-1]) | (
            lows[1:] >= highs[:-1]
        )
        is_first = is_boundary[:-1]
        is_last = is_boundary[1:]
        yield from np.column_stack(
            [passage_ids[is_first], texts[is_first], lows[is_first], highs[is_last]]
        ).tolist()


def _deduplicate_items(
    benchmark: DataFrame, config: LeakSearchConfig
) -> tuple[DataFrame, int]:
    """Return the distinct benchmark items and the number of blocks needed to index them."""
    items = benchmark.select(
        col("item_id").cast("long"), sanitize_text("text").alias("text")
    ).distinct()
    return items, math.ceil(
        (items.agg(F.sum(F.length("text") + 1)).first()[0] or 0) / config.block_chars
    )


def _build_index(items: pa.Table, config: LeakSearchConfig) -> BenchmarkIndex:
    sorted_items = items.sort_by([("item_id", "ascending"), ("text", "ascending")])
    return BenchmarkIndex(
        sorted_items["item_id"].to_pylist(), sorted_items["text"].to_pylist(), config
    )


def _find_leaks_broadcast(
    items: DataFrame, config: LeakSearchConfig, text_col: str
) -> Column:
    """Return a column of the leaks in ``text_col`` using a broadcast index. The items must fit in one block."""
    broadcast_index = CachedBroadcast(
        items.sparkSession, _build_index(items.toArrow(), config)
    )
    return apply_text_udf(
        lambda texts: broadcast_index.value.find(texts), LEAKS_SCHEMA, text_col
    )


def _text_digest(text_col: str) -> Column:
    return unhex(sha2(sanitize_text(text_col), 256))


def _find_leaks_partitioned(
    docs: DataFrame, items: DataFrame, num_blocks: int, config: LeakSearchConfig
) -> tuple[DataFrame, DataFrame]:
    """Return the leaks keyed by text ``digest``, and ``docs(text, ...)`` with ``text`` replaced by that digest.

    The corpus is tokenized once, regardless of the number of blocks. A second scan fetches the candidate texts; only
    those are shuffled, and they are deduplicated so that repeated texts are sent once.
    """
    block_id = pmod(xxhash64("item_id", "text"), lit(num_blocks))
    group_keys = ["block", "part"]
    num_partitions = shuffle_partitions(docs.sparkSession)
    numbered = items.repartition(num_partitions, "item_id", "text").withColumn(
        "item", monotonically_increasing_id()
    )
    items = materialize_columns(numbered.withColumn("block", block_id))
    seed_index = build_seed_index(items, config.allowed_edits)
    keyed = docs.withColumns(
        {
            "key": xxhash64("text"),
            "digest": _text_digest("text"),
            "chars": F.length("text"),
        }
    )
    doc_seeds = materialize_columns(
        keyed.withColumn("seeds", extract_seeds("text", seed_index)).drop("text")
    )
    routes = route_to_candidate_blocks(doc_seeds, seed_index, config.part_chars)

    def find_group_leaks(texts: pa.Table, block_items: pa.Table) -> pa.Table:
        leaks = pa.array([], _LEAKS_ARROW_TYPE)
        if len(texts):
            leaks = apply_in_chunks(
                _build_index(block_items, config).find, texts["text"]
            )
        return pa.table({"digest": texts["digest"], "leaks": leaks})

    candidates = keyed.filter(
        bloom_might_contain(col("key"), routes.select("key"))
    ).select("key", "digest", "text")
    texts_df = candidates.dropDuplicates(["key", "digest"]).join(routes, "key")
    items_df = items.join(
        materialize_columns(routes.select(*group_keys).distinct()), "block"
    )
    texts, block_items = (
        df.repartition(num_partitions, *group_keys).groupBy(*group_keys)
        for df in (texts_df, items_df)
    )
    leaks_df = texts.cogroup(block_items).applyInArrow(
        find_group_leaks, f"digest binary, leaks {LEAKS_SCHEMA}"
    )
    return materialize_columns(
        leaks_df.select("digest", inline("leaks"))
    ), doc_seeds.drop("key", "chars", "seeds")


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Return one row per document in ``docs(doc_id, text)`` and item of ``benchmark(item_id, text)`` found in it.

    The output columns are ``doc_id``, ``item_id``, ``edits``, ``item_words`` (the item length, useful for filtering)
    and ``end_word`` (the exclusive word offset where the match ends in the document). Clean documents produce no rows,
    and null or empty texts on either side never match. Null and duplicate IDs are passed through unchanged; if several
    items share an ID, the closest match is reported.
    """
    items, num_blocks = _deduplicate_items(benchmark, config)
    if num_blocks <= 1:
        return materialize_columns(
            docs.select(
                "doc_id", inline(_find_leaks_broadcast(items, config, text_col))
            )
        )
    leaks, doc_digests = _find_leaks_partitioned(
        docs.select("doc_id", sanitize_text(text_col).alias("text")),
        items,
        num_blocks,
        config,
    )
    closest = leaks.groupBy("digest", "item_id").agg(
        F.min(struct("edits", "item_words", "end_word")).alias("match")
    )
    return doc_digests.join(materialize_columns(closest), "digest").select(
        "doc_id", "item_id", "match.*"
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: LeakSearchConfig = LeakSearchConfig(),
    text_col: str = "text",
) -> DataFrame:
    """Drop the rows in which :func:`find_leaks` finds a match, leaving the rest unchanged.

    A single-block benchmark is applied as a filter. For a larger one, only the digests of contaminated texts are
    materialized and anti-joined.
    """
    items, num_blocks = _deduplicate_items(benchmark, config)
    if num_blocks <= 1:
        return docs.filter(F.size(_find_leaks_broadcast(items, config, text_col)) == 0)
    leaks, _ = _find_leaks_partitioned(
        docs.select(sanitize_text(text_col).alias("text")), items, num_blocks, config
    )
    leaked_digests = materialize_columns(leaks.select("digest").distinct())
    return docs.join(
        leaked_digests, _text_digest(text_col) == leaked_digests["digest"], "left_anti"
    )

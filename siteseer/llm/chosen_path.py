"""A Jaccard self-join on word n-grams by chosen paths (Christiani, Pagh and Sivertsen, 2018).

Each distinct set of shingles is embedded as a fixed number of min-hash tokens. A bucket of sets is split by sampling
a few token positions, which depend on the path so far, and keeping together the sets that share those tokens. Small
buckets are compared by brute force, large ones are split again, and whole runs are repeated until the target recall.
Every link is then verified on the shingles themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    pmod,
    row_number,
    struct,
    substring,
    xxhash64,
)

from siteseer.llm import arrays
from siteseer.llm.bloom import bloom_might_contain
from siteseer.llm.components import local_components
from siteseer.llm.links import SETS_PER_BLOCK, cluster_documents
from siteseer.llm.tasks import (
    chunk_bounds,
    apply_text_udf,
    struct_array,
    sanitize_text,
    with_text_fields,
)
from siteseer.llm.texts import TextBatch, is_visible
from siteseer.session import materialize_columns

SKETCH_TOKENS = 128
_BRANCHING_FACTOR = 3
_PLANNED_DEPTH = 4
_SET_BATCH_SIZE = 4096


def hash_shingles(strings: list[str], length: int) -> tuple[np.ndarray, np.ndarray]:
    """The hashed runs of ``length`` words of each text, and their offsets. A shorter text is one shingle."""
    words = TextBatch(strings).words(is_visible)
    counts = np.diff(words.offsets)
    starts = arrays.lengths_to_offsets(counts + length)
    padded = np.zeros(starts[-1], np.uint64)
    padded[arrays.concat_ranges(starts[:-1], counts)] = words.hashes
    sizes = np.maximum(counts - length + 1, 1)
    return arrays.ngram_hashes(padded, length)[
        arrays.concat_ranges(starts[:-1], sizes)
    ], arrays.lengths_to_offsets(sizes)


@dataclass(frozen=True)
class ChosenPathJoin:
    """Links documents whose sets of ``shingle_words``-word shingles have a Jaccard similarity of ``threshold`` or more.

    Words are separated by white space, and case is ignored. ``recall`` is the least chance of finding a pair that is
    exactly at the threshold and lies in the deepest bucket; other pairs are found almost surely. No link is false.
    Buckets of up to ``bucket_sets`` are compared by brute force, and verification takes ``block_sets`` at a time.

    Null, empty and blank texts are copies of each other. Rows without an id are left out. Rows with the same id are
    one document, for which the text with the least hash stands.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    recall: float = 0.99
    bucket_sets: int = 250
    block_sets: int = SETS_PER_BLOCK
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0.5 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be from 0.5 to 1, and the recall between 0 and 1."
            )

    def classes(self, docs: DataFrame) -> DataFrame:
        """For ``docs(doc_id, text)``: ``doc_id``, ``class_id`` (the least id connected to it) and ``n_links``."""
        texts = docs.select(
            col("doc_id").cast("long"), sanitize_text("text").alias("text")
        ).dropna(subset="doc_id")
        sketched = with_text_fields(
            texts, "text", self._sketch, "digest binary, sketch binary"
        )
        chosen = min_by(struct("digest", "sketch"), xxhash64("text")).alias("chosen")
        sketched = materialize_columns(
            sketched.groupBy("doc_id").agg(chosen).select("doc_id", "chosen.*")
        )
        sets = materialize_columns(
            sketched.groupBy("digest").agg(
                F.min("doc_id").alias("id"),
                F.count("*").alias("copies"),
                F.min("sketch").alias("sketch"),
            )
        )

        def with_tokens(wanted: DataFrame) -> DataFrame:
            wanted = materialize_columns(wanted.join(sets.select("id", "copies"), "id"))
            suspects = texts.toDF("id", "text").filter(
                bloom_might_contain(col("id"), wanted.select("id"))
            )
            found = wanted.join(suspects, "id")
            once = found.groupBy(*wanted.columns).agg(
                min_by("text", xxhash64("text")).alias("text")
            )
            return once.withColumn(
                "tokens", apply_text_udf(self._shingle_sets, "array<bigint>", "text")
            ).drop("text")

        documents = sketched.select("doc_id", "digest").join(
            sets.drop("sketch"), "digest"
        )
        return cluster_documents(
            documents,
            self._candidates(sets),
            with_tokens,
            self.threshold,
            self.block_sets,
        )

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """The row with the least id of every class, unchanged."""
        kept = (
            self.classes(docs).filter(col("doc_id") == col("class_id")).select("doc_id")
        )
        repeats = Window.partitionBy("doc_id").orderBy(xxhash64(sanitize_text("text")))
        numbered = docs.join(
            kept, docs["doc_id"] == kept["doc_id"], "left_semi"
        ).select(struct("*").alias("row"), row_number().over(repeats).alias("repeat"))
        return numbered.filter(col("repeat") == 1).select("row.*")

    @property
    def tokens_per_split(self) -> int:
        """As many as leave a pair at the threshold together in a little more than one child, on average."""
        return max(1, int(math.log(1.2 / _BRANCHING_FACTOR, min(self.threshold, 0.95))))

    def runs_needed(self, depth: int) -> int:
        """How many runs reach the recall for a pair that must stay together through ``depth`` splits."""
        together = (
            np.arange(SKETCH_TOKENS + 1) / SKETCH_TOKENS
        ) ** self.tokens_per_split
        parted = np.zeros(SKETCH_TOKENS + 1)
        for _ in range(depth):
            parted = (1 - together * (1 - parted)) ** _BRANCHING_FACTOR
        parted[: self._least_agreement()] = 1
        chances = self._agreement_chances()
        return next(
            runs for runs in count(1) if chances @ parted**runs <= 1 - self.recall
        )

    def _agreement_chances(self) -> np.ndarray:
        """The distribution of the number of tokens that a pair at the threshold has in common."""
        size, share = SKETCH_TOKENS, self.threshold
        return np.array(
            [
                math.comb(size, k) * share**k * (1 - share) ** (size - k)
                for k in range(size + 1)
            ]
        )

    def _least_agreement(self) -> int:
        """Pairs with fewer tokens in common are dismissed. That costs a thousandth of the misses allowed."""
        return int(
            np.searchsorted(
                np.cumsum(self._agreement_chances()), (1 - self.recall) / 1000
            )
        )

    def _sketch(self, strings: list[str]) -> pa.StructArray:
        hashes, offsets = hash_shingles(strings, self.shingle_words)
        digests = np.column_stack(
            [
                arrays.segment_sums(part, offsets)
                for part in (hashes, arrays.splitmix64(hashes))
            ]
        )
        short = hashes.astype(np.uint32)
        orders = np.random.default_rng(self.seed).integers(
            0, 2**32, SKETCH_TOKENS, np.uint32
        ) | np.uint32(1)
        # The high bits of a minimum are mostly zero, so a token is its low half.
        tokens = np.column_stack(
            [np.minimum.reduceat(short * order, offsets[:-1]) for order in orders]
        ).astype("<u2")
        rows = np.arange(len(strings) + 1)
        return struct_array(
            digest=arrays.to_binary_array(digests.ravel(), 2 * rows),
            sketch=arrays.to_binary_array(tokens.ravel(), SKETCH_TOKENS * rows),
        )

    def _shingle_sets(self, strings: list[str]) -> pa.ListArray:
        hashes, offsets = hash_shingles(strings, self.shingle_words)
        return arrays.segment_unique(hashes.view(np.int64), offsets)

    def _candidates(self, sets: DataFrame) -> DataFrame:
        """``(group, id, leader)`` from as many runs as the depth that they reach asks for."""
        sketches = sets.select("id", "sketch")
        levels, runs, depth = [], 0, _PLANNED_DEPTH
        while runs < (needed := self.runs_needed(depth)):
            explored = list(self._split_recursively(sketches, range(runs, needed)))
            levels = levels + explored
            runs = needed
            depth = max(depth, len(explored))
        leaves = reduce(DataFrame.unionByName, levels).filter(~col("splits"))
        small = col("size") <= self.bucket_sets
        compared = (
            leaves.filter(small)
            .join(sketches, "id")
            .groupBy("path")
            .agg(collect_list(struct("id", "sketch")).alias("sets"))
            .mapInArrow(self._brute_force, "group long, id long, leader long")
        )
        return compared.unionByName(
            leaves.filter(~small).select(col("path").alias("group"), "id", "leader")
        )

    def _split_recursively(
        self, sketches: DataFrame, runs: range
    ) -> Iterator[DataFrame]:
        """Level by level, the members of all buckets with two or more: ``path, id, size, leader, splits``.

        A large bucket that kept as much of its parent as a crowd of similar sets would is such a crowd, and goes to
        verification whole. Buckets that go on have shrunk by a constant factor, so the depth is logarithmic.
        """
        roots = explode(array(*(xxhash64(lit(self.seed), lit(run)) for run in runs)))
        frontier = sketches.select(
            "id", "sketch", roots.alias("path"), lit(None).cast("long").alias("size")
        )
        positions = (
            pmod(F.hash("path", "child", lit(draw)), lit(SKETCH_TOKENS))
            for draw in range(self.tokens_per_split)
        )
        path = xxhash64(
            "path",
            "child",
            *(substring("sketch", 2 * position + 1, 2) for position in positions),
        )
        shrunk = coalesce(
            col("size") < col("parent_size") * self.threshold**self.tokens_per_split,
            lit(True),
        )
        while True:
            children = frontier.withColumn(
                "child", explode(lit(list(range(_BRANCHING_FACTOR))))
            )
            members = children.select(
                path.alias("path"), "id", col("size").alias("parent_size")
            )
            buckets = members.groupBy("path").agg(
                F.count("*").alias("size"), F.min("id").alias("leader")
            )
            # Joined from storage, and not straight from the aggregate, a hot bucket can be split over tasks.
            shared = materialize_columns(buckets.filter(col("size") > 1))
            level = materialize_columns(
                members.join(shared, "path").select(
                    "path",
                    "id",
                    "size",
                    "leader",
                    ((col("size") > self.bucket_sets) & shrunk).alias("splits"),
                )
            )
            yield level
            if level.filter("splits").isEmpty():
                return
            frontier = level.filter("splits").join(sketches, "id")

    def _brute_force(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Compare all sketches within each bucket. Those tied together by enough common tokens form a group."""
        least = self._least_agreement()
        for batch in batches:
            sizes = batch["sets"].value_lengths().to_numpy()
            for start, end in chunk_bounds(sizes, _SET_BATCH_SIZE):
                sets = batch["sets"][start:end].flatten()
                ids = sets.field("id").to_numpy()
                bucket = arrays.segment_ids(arrays.lengths_to_offsets(sizes[start:end]))
                tokens = arrays.from_binary_array(sets.field("sketch"), "<u2")[
                    0
                ].reshape(-1, SKETCH_TOKENS)
                components = local_components(
                    len(ids), *_find_candidate_pairs(tokens, sizes[start:end], least)
                )
                leaders = ids.copy()
                np.minimum.at(leaders, components, ids)
                leaders = leaders[components]
                paths = batch["path"].to_numpy()[start + bucket]
                groups = paths ^ arrays.splitmix64(leaders.view(np.uint64)).view(
                    np.int64
                )
                tied = np.bincount(components)[components] > 1
                yield pa.record_batch(
                    {"group": groups[tied], "id": ids[tied], "leader": leaders[tied]}
                )


def _find_candidate_pairs(
    tokens: np.ndarray, bucket_sizes: np.ndarray, least: int
) -> np.ndarray:
    """The pairs of rows of one bucket that agree in ``least`` tokens. Pass ``d`` takes the rows ``d`` apart."""
    places = arrays.concat_ranges(0, bucket_sizes)
    rows, pairs = np.arange(len(tokens)), []
    for distance in range(1, bucket_sizes.max()):
        rows = rows[places[rows] >= distance]
        close = rows[
            (tokens[rows] == tokens[rows - distance]).sum(axis=1, dtype=np.uint8)
            >= least
        ]
        pairs.append([close - distance, close])
    return np.hstack(pairs)

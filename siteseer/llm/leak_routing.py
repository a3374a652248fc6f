"""Route texts to candidate blocks of a benchmark that is too large to broadcast.

Each benchmark item is split into *seeds*, non-overlapping word n-grams. An edit changes at most one seed, so a text that
contains the item within ``k`` edits contains all but at most ``k`` of any subset of its seeds. The rarest seeds form a
distributed index. In one pass over the corpus, n-grams are prefiltered with a Bloom filter and joined to that index.
Routing produces no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, explode, pmod, row_number

from siteseer.llm.arrays import (
    to_list_array,
    ngram_hashes,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    segment_unique,
)
from siteseer.llm.bloom import BloomFilter
from siteseer.llm.tasks import (
    CachedBroadcast,
    apply_text_udf,
    struct_array,
    with_text_fields,
)
from siteseer.llm.texts import TextBatch, is_unspaced
from siteseer.session import materialize_columns

SEED_WORDS = 3

# To reduce false positives, index a few seeds per item beyond the required minimum, provided they are rare enough.
_EXTRA_SEEDS = 3
_RARE_SEED_THRESHOLD = 16


def build_seed_index(
    items: DataFrame, allowed_edits: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Index ``items(item, block, text)``: one row per selected ``seed``, with its ``width`` and the item's ``needed`` hits."""

    def split_into_seeds(strings: list[str]) -> pa.StructArray:
        words = TextBatch(strings).words(str.isalnum, is_unspaced)
        lengths = np.diff(words.offsets)
        max_edits = allowed_edits(lengths)
        widths = np.clip(lengths // (max_edits + 1), 1, SEED_WORDS)
        offsets = lengths_to_offsets(lengths // widths)
        item_idx = segment_ids(offsets)
        ngrams = np.stack(
            [ngram_hashes(words.hashes, width) for width in range(1, SEED_WORDS + 1)]
        )
        seeds = ngrams[
            widths[item_idx] - 1,
            words.offsets[item_idx]
            + concat_ranges(0, np.diff(offsets)) * widths[item_idx],
        ]
        return struct_array(
            edits=max_edits,
            width=widths,
            seeds=to_list_array(seeds.view(np.int64), offsets),
        )

    with_seeds = with_text_fields(
        items, "text", split_into_seeds, "edits long, width long, seeds array<long>"
    )
    seeds = materialize_columns(
        with_seeds.select(
            "item", "block", "edits", "width", explode("seeds").alias("seed")
        )
    )
    frequencies = materialize_columns(
        seeds.groupBy("seed").agg(count("*").alias("frequency"))
    )
    item_window = Window.partitionBy("item")
    extra_rank = col("spare")
    return materialize_columns(
        seeds.join(frequencies, "seed")
        .withColumn(
            "spare",
            row_number().over(item_window.orderBy("frequency", "seed"))
            - col("edits")
            - 1,
        )
        .filter(
            (extra_rank <= 0)
            | (extra_rank <= _EXTRA_SEEDS) & (col("frequency") <= _RARE_SEED_THRESHOLD)
        )
        .select(
            "seed",
            "width",
            "item",
            "block",
            (F.max(extra_rank).over(item_window) + 1).alias("needed"),
        )
    )


def extract_seeds(text_col: Column | str, index: DataFrame) -> Column:
    """Return the distinct word n-gram hashes of a text that pass a Bloom filter of the seeds in ``index``."""
    widths = [width for (width,) in index.select("width").distinct().collect()] or [
        SEED_WORDS
    ]
    broadcast_filter = CachedBroadcast(
        index.sparkSession, BloomFilter.of(index, col("seed"))
    )

    def find_candidate_seeds(strings: list[str]) -> pa.ListArray:
        words = TextBatch(strings).words(str.isalnum, is_unspaced)
        starts = []
        seeds = []
        for width in widths:
            ngrams = ngram_hashes(words.hashes, width)
            hits = np.flatnonzero(broadcast_filter.value.may_hold(ngrams))
            starts.append(
                hits[
                    hits + width
                    <= words.offsets[np.searchsorted(words.offsets, hits, "right")]
                ]
            )
            seeds.append(ngrams[starts[-1]].view(np.int64))
        order = np.argsort(positions := np.concatenate(starts), kind="stable")
        return segment_unique(
            np.concatenate(seeds)[order],
            np.searchsorted(positions[order], words.offsets),
        )

    return apply_text_udf(find_candidate_seeds, "array<long>", text_col)


def route_to_candidate_blocks(
    text_seeds: DataFrame, index: DataFrame, part_chars: int
) -> DataFrame:
    """Match ``text_seeds(key, chars, seeds)`` to each ``block`` containing an item with enough seed hits.

    The texts routed to a block are hash-partitioned by ``part``, with about ``part_chars`` characters per partition.
    """
    pairs = materialize_columns(
        text_seeds.select("key", "chars", explode("seeds").alias("seed"))
        .distinct()
        .join(index, "seed")
        .groupBy("key", "chars", "block", "item", "needed")
        .agg(count("*").alias("hits"))
        .filter(col("hits") >= col("needed"))
        .groupBy("key", "block")
        .agg(F.max("chars").alias("chars"))
    )
    part_counts = materialize_columns(
        pairs.groupBy("block").agg(ceil(F.sum("chars") / part_chars).alias("parts"))
    )
    return materialize_columns(
        pairs.join(part_counts, "block").select(
            "key", "block", pmod("key", "parts").alias("part")
        )
    )

"""A size-bounded Bloom filter for dropping rows with no matching join key before a shuffle."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr, shiftrightunsigned, xxhash64

from siteseer.llm.tasks import CachedBroadcast

# Caps the filter at 2 ** MAX_ADDRESS_BITS 64-bit words (16 MB). Further members only raise the false positive rate.
MAX_ADDRESS_BITS = 21


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter. A 64-bit hash's high bits index into ``words``; its low bits select two bits there."""

    words: np.ndarray

    @classmethod
    def of(cls, members_df: DataFrame, hash_col: Column) -> BloomFilter:
        """Build a filter from a hash column. Scans ``members_df`` twice and collects only the aggregated words."""
        address_bits = min(max(members_df.count().bit_length(), 1), MAX_ADDRESS_BITS)
        bitmask = expr(
            "bit_or(shiftleft(1L, int(hash & 63)) | shiftleft(1L, int(shiftright(hash, 6) & 63)))"
        )
        address = shiftrightunsigned("hash", 64 - address_bits).alias("address")
        word_table = (
            members_df.select(hash_col.alias("hash"))
            .groupBy(address)
            .agg(bitmask.alias("flags"))
            .toArrow()
        )
        words = np.zeros(1 << address_bits, np.int64)
        words[word_table["address"].to_numpy()] = word_table["flags"].to_numpy()
        return cls(words.view(np.uint64))

    def may_hold(self, hashes: np.ndarray) -> np.ndarray:
        """Test each hash for membership, with occasional false positives but no false negatives."""
        hashes = hashes.view(np.uint64)
        words = self.words.take(
            (hashes >> 65 - len(self.words).bit_length()).view(np.int64)
        )
        return (words >> (hashes & 63)) & (words >> (hashes >> 6 & 63)) & 1 == 1


def bloom_might_contain(value: Column, members_df: DataFrame) -> Column:
    """Test whether ``value`` is in ``members_df``, with occasional false positives but no false negatives.

    ``members_df`` must have a single column of the same type as ``value``.
    """
    broadcast_filter = CachedBroadcast(
        members_df.sparkSession,
        BloomFilter.of(members_df, xxhash64(*members_df.columns)),
    )

    @arrow_udf("boolean")
    def might_contain(hashes: pa.Array) -> pa.Array:
        return pa.array(broadcast_filter.value.may_hold(hashes.to_numpy()))

    return might_contain(xxhash64(value))

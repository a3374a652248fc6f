"""SpotSigs document fingerprints (Theobald, Siddharth and Paepcke, 2008).

A signature is a stopword, the *anchor*, followed by a chain of content words. Anchors are frequent in prose and rare
in page boilerplate, so the signature set represents a document's main content.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    count,
    desc,
    explode,
    greatest,
    lit,
    log,
    md5,
    row_number,
    transform,
    when,
    xxhash64,
)

from siteseer.llm.arrays import ODD_MULTIPLIER, splitmix64, segment_ids, segment_unique
from siteseer.llm.links import cluster_documents, jaccard
from siteseer.llm.tasks import apply_text_udf
from siteseer.llm.texts import TextBatch
from siteseer.session import materialize_columns

# Articles, prepositions, conjunctions and forms of "to be" in English, German, French and Spanish, one line each.
STOPWORDS = """
    a an and are as at be by for from in is it of on that the this to was with
    auf das dem den der des die ein eine für im ist mit sich und von zu
    au avec dans de du est et la le les par pour que qui sur un une
    al con del el en es las los para por se su una y
"""
SIGNATURE_BITS = 40


@dataclass(frozen=True)
class SpotSigs:
    """Builds signatures from each of the ``anchors`` and up to ``chain`` following content words, ``spacing`` apart.

    Chains are truncated at the end of the text. Words are case-insensitive runs of letters and digits. So that lists
    and other languages also get fingerprints, the first word of a text is always an anchor. So is a one-in-four hash
    sample of the words more than ``max_gap`` words past the last stopword anchor or the start of the text.
    """

    anchors: str = STOPWORDS
    chain: int = 3
    spacing: int = 1
    max_gap: int = 16

    def signatures(self, text: Column | str) -> Column:
        """Return a text's sorted, distinct signatures. The array is empty if the text is null or has no words."""
        return apply_text_udf(self._signatures, "array<bigint>", text)

    def classes(self, docs: DataFrame, threshold: float = 0.8) -> DataFrame:
        """Cluster ``docs(doc_id, text)`` by signature similarity and return ``doc_id, class_id, n_links``.

        Two sets that meet the threshold fall in the same or adjacent length partitions and share one of their rarest
        signatures, so indexing only those (prefix filtering) misses no pairs. Texts without words are duplicates of
        each other. Rows with a null id are dropped, and for duplicate ids the row with the lexicographically smallest
        signature array is kept.
        """
        doc_signatures = materialize_columns(
            docs.select(
                col("doc_id").cast("long"), self.signatures("text").alias("tokens")
            )
            .dropna(subset="doc_id")
            .groupBy("doc_id")
            .agg(F.min("tokens").alias("tokens"))
            .withColumn("digest", md5(fingerprint(col("tokens"))))
        )
        representatives = materialize_columns(
            doc_signatures.groupBy("digest").agg(
                F.min("doc_id").alias("id"), count("*").alias("copies")
            )
        )
        signature_sets = representatives.drop("digest").join(
            doc_signatures.select(col("doc_id").alias("id"), "tokens"), "id"
        )
        return cluster_documents(
            doc_signatures.select("doc_id", "digest").join(representatives, "digest"),
            _build_posting_lists(signature_sets, threshold),
            lambda candidate_ids: candidate_ids.join(signature_sets, "id"),
            threshold,
        )

    def _signatures(self, texts: list[str]) -> pa.ListArray:
        words = TextBatch(texts).words(str.isalnum)
        hashes = words.hashes
        positions = np.arange(len(words.hashes))
        text_ids = segment_ids(words.offsets)
        is_stopword = np.isin(
            hashes, TextBatch([self.anchors]).words(str.isalnum).hashes
        )
        is_anchor = is_stopword | (positions == words.offsets[text_ids])
        gaps = positions - np.maximum.accumulate(positions * is_anchor)
        anchor_positions = np.flatnonzero(
            is_anchor | (gaps > self.max_gap) & (hashes & 3 == 0)
        )

        content_positions = np.append(np.flatnonzero(~is_stopword), len(hashes))
        chain_starts = np.cumsum(~is_stopword)[anchor_positions]
        text_ends = words.offsets[text_ids[anchor_positions] + 1]
        signatures = hashes[anchor_positions]
        for step in range(1, self.chain + 1):
            word_indices = content_positions.take(
                chain_starts + step * self.spacing - 1, mode="clip"
            )
            signatures = signatures * ODD_MULTIPLIER + hashes.take(
                word_indices, mode="clip"
            ) * (word_indices < text_ends)
        signatures = (splitmix64(signatures) >> 64 - SIGNATURE_BITS).view(np.int64)
        return segment_unique(
            signatures, np.searchsorted(anchor_positions, words.offsets)
        )


def fingerprint(signatures: Column) -> Column:
    """Serialize a signature set as space-separated hexadecimal numbers."""
    return array_join(transform(signatures, lambda signature: F.hex(signature)), " ")


def length_partition(size: Column, threshold: float) -> Column:
    """Bucket set sizes so that any two sets that can meet the threshold are at most one bucket apart."""
    return F.floor(log(greatest(size, lit(1))) / (1e-6 - math.log(threshold)))


def pruned_jaccard(left: Column, right: Column, floor: float = 0.05) -> Column:
    """Return the Jaccard similarity of two signature sets, or 0 if it is below ``floor``.

    The intersection is skipped when the length partitions are too far apart to reach ``floor``. Two empty sets are
    treated as identical.
    """
    is_candidate = (
        F.abs(
            length_partition(F.size(left), floor)
            - length_partition(F.size(right), floor)
        )
        <= 1
    )
    similarity = when(is_candidate, jaccard(left, right))
    return when(similarity >= floor, similarity).otherwise(0.0)


def _build_posting_lists(signature_sets: DataFrame, threshold: float) -> DataFrame:
    """Return ``(group, id, leader)`` for each signature and length partition with two or more sets after pruning."""
    postings = signature_sets.select(
        "id", F.size("tokens").alias("size"), explode("tokens").alias("token")
    )
    shared_tokens = (
        postings.groupBy("token")
        .agg(count("*").alias("frequency"))
        .filter(col("frequency") > 1)
    )
    # Prefix filter: a match shares at least threshold * size signatures, so it cannot share only the most frequent few.
    frequency_rank = row_number().over(
        Window.partitionBy("id").orderBy(desc("frequency"), "token")
    )
    length_bucket = length_partition(col("size"), threshold)
    # Materialize the counts before joining so that Spark can split a skewed signature across tasks.
    pruned_postings = materialize_columns(
        postings.join(materialize_columns(shared_tokens), "token")
        .withColumn("commonness", frequency_rank)
        .filter(col("commonness") >= col("size") * threshold - 1e-9)
        .select(
            "id",
            explode(
                array(*(xxhash64("token", length_bucket + k) for k in (0, 1)))
            ).alias("group"),
        )
    )
    group_stats = pruned_postings.groupBy("group").agg(
        F.min("id").alias("leader"), count("*").alias("sets")
    )
    return pruned_postings.join(
        materialize_columns(group_stats.filter(col("sets") > 1)), "group"
    ).select("group", "id", "leader")

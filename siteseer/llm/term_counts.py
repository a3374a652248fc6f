"""Count corpus terms per language and source, with map-side aggregation before the shuffle.

A term is a maximal run of ASCII letters and non-ASCII characters, with only A to Z lowercased. This rule can be
applied to UTF-8 byte by byte, so texts are never decoded.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siteseer.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    segment_ids,
)
from siteseer.llm.tasks import chunk_bounds, limit_arrow_batch_size, sanitize_text

GROUP_KEYS = ("lang", "source")

_TERM_COUNTS_SCHEMA = (
    "lang string, source string, term string, count long, documents long"
)
_SEPARATOR_PATTERN = re.compile(rb"[\x00-\x40\x5B-\x60\x7B-\x7F]")
_CASE_FOLD_TABLE = _SEPARATOR_PATTERN.sub(b"\0", bytes(range(256)).lower())


def count_terms(docs: DataFrame, chunk_bytes: int = 1 << 23) -> DataFrame:
    """Return term frequency (``count``) and document frequency (``documents``) per ``lang``, ``source`` and ``term``.

    Nulls are treated as empty strings. Each task processes about ``chunk_bytes`` at a time, even within a single long
    text. The output is partitioned by ``lang`` and ``term``.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy()
            is_long = sizes > chunk_bytes
            short_docs = batch.filter(~is_long) if is_long.any() else batch
            for start, end in chunk_bounds(sizes[~is_long], chunk_bytes):
                yield _count_batch_terms(short_docs.slice(start, end - start))
            for row in np.flatnonzero(is_long):
                yield _count_long_text_terms(batch.slice(row, 1), chunk_bytes)

    limit_arrow_batch_size(docs.sparkSession)
    partial_counts = docs.select(
        *(sanitize_text(name).alias(name) for name in (*GROUP_KEYS, "text"))
    ).mapInArrow(count_partition, _TERM_COUNTS_SCHEMA)
    totals = [F.sum(name).alias(name) for name in ("count", "documents")]
    return (
        partial_counts.repartition("lang", "term")
        .groupBy(*GROUP_KEYS, "term")
        .agg(*totals)
    )


def _split(
    utf8: np.ndarray, offsets: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Tokenize concatenated texts, returning the dictionary-encoded terms and the text index of each."""
    folded = np.frombuffer(utf8.tobytes().translate(_CASE_FOLD_TABLE), np.uint8)
    in_term = folded != 0
    continues_term = np.zeros(len(in_term) + 1, bool)
    continues_term[1:-1] = in_term[1:] & in_term[:-1]
    continues_term[offsets] = False
    starts = np.flatnonzero(in_term & ~continues_term[:-1])
    inclusive_ends = np.flatnonzero(in_term & ~continues_term[1:])
    terms = to_binary_array(
        folded[in_term], lengths_to_offsets(inclusive_ends + 1 - starts)
    ).view(pa.string())
    return terms.dictionary_encode(), segment_ids(np.searchsorted(starts, offsets))


def _count_batch_terms(docs: pa.RecordBatch) -> pa.RecordBatch:
    docs = docs.sort_by([(name, "ascending") for name in GROUP_KEYS])
    lang_ids, source_ids = (
        docs[name].dictionary_encode().indices.to_numpy() for name in GROUP_KEYS
    )
    group_ids = np.cumsum(
        (np.diff(lang_ids, prepend=0) != 0) | (np.diff(source_ids, prepend=0) != 0)
    )
    terms, rows = _split(*from_binary_array(docs["text"], np.uint8))
    term_doc_keys, counts = np.unique(
        terms.indices.to_numpy().astype(np.int64) * len(docs) + rows, return_counts=True
    )
    term_ids, rows = np.divmod(term_doc_keys, len(docs))
    run_starts = np.flatnonzero(
        np.diff(term_ids * len(docs) + group_ids[rows], prepend=-1)
    )
    counts = np.add.reduceat(counts, run_starts)
    doc_counts = np.diff(run_starts, append=len(term_doc_keys))
    return _rows(
        docs,
        rows[run_starts],
        terms.dictionary.take(term_ids[run_starts]),
        counts,
        doc_counts,
    )


def _count_long_text_terms(doc: pa.RecordBatch, chunk_bytes: int) -> pa.RecordBatch:
    utf8, _ = from_binary_array(doc["text"], np.uint8)
    start, partial_counts = 0, []
    while start < len(utf8):
        separator = _SEPARATOR_PATTERN.search(utf8, start + chunk_bytes)
        end = separator.end() if separator else len(utf8)
        terms, _ = _split(utf8[start:end], np.array([0, end - start]))
        partial_counts.append(
            pa.table(
                {
                    "term": terms.dictionary,
                    "count": np.bincount(terms.indices.to_numpy()),
                }
            )
        )
        merged_counts = (
            pa.concat_tables(partial_counts)
            .group_by("term", use_threads=False)
            .aggregate([("count", "sum")])
        )
        start = end
        partial_counts = [merged_counts.rename_columns({"count_sum": "count"})]
    terms = partial_counts[0]["term"].combine_chunks()
    counts = partial_counts[0]["count"].to_numpy()
    return _rows(doc, np.zeros_like(counts), terms, counts, np.ones_like(counts))


def _rows(
    docs: pa.RecordBatch,
    row_indices: np.ndarray,
    terms: pa.Array,
    counts: np.ndarray,
    doc_counts: np.ndarray,
) -> pa.RecordBatch:
    key_columns = {name: docs[name].take(row_indices) for name in GROUP_KEYS}
    return pa.record_batch(
        key_columns | {"term": terms, "count": counts, "documents": doc_counts}
    )

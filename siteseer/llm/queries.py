"""Predefined queries over a directory of corpus tables. Each is a function ``(spark, data_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    sha2,
    size,
    transform,
)

from siteseer.llm import pii_patterns
from siteseer.llm.chosen_path import ChosenPathJoin
from siteseer.llm.decontamination import find_leaks
from siteseer.llm.divergence import DivergenceAudit
from siteseer.llm.html_extraction import BlockLabeller
from siteseer.llm.language import LanguageIdentifier
from siteseer.llm.packing import pack_pieces, tokenize_and_split
from siteseer.llm.pii import PiiDetector
from siteseer.llm.prefix_trie import NODE_KEY, build_prefix_trie
from siteseer.llm.quality import QualityClassifier
from siteseer.llm.secret_scan import PATTERN_KINDS, find_secrets
from siteseer.llm.tables import in_fold, read_table
from siteseer.llm.token_files import read_token_files, write_token_files
from siteseer.llm.tokenization import TextEncoder, get_vocabulary_path
from siteseer.session import new_scratch_path

SEQUENCE_TOKENS = 4096

# DuckDB SQL equivalent of the pattern match counts returned by ``secret_spans``.
SECRET_COUNTS_SQL = r"""
SELECT
    doc_id,
    len(list_filter(
        regexp_extract_all(
            -- The Kelvin sign and the long s are no ASCII letters, but (?i) would take them for k and s.
            translate(coalesce(text, ''), chr(8490) || chr(383), '??'),
            '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)',
            2
        ),
        lambda found: length(found) >= 6
    )) AS n_assign,
    len(list_filter(regexp_extract_all(coalesce(text, ''), 'AKIA[A-Z0-9]+'), lambda found: length(found) >= 20))
        AS n_access,
    len(list_filter(regexp_extract_all(coalesce(text, ''), '[0-9a-f]+'), lambda found: length(found) >= 24)) AS n_hex
FROM documents
"""


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality classifier with one of three folds held out, then score every document."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, folds=3)
    classifier = QualityClassifier.fit(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= 0.5).cast("int")
    return classifier.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier with one of five folds held out, then predict every document's language."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, folds=5)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of every web page."""
    pages = read_table(spark, data_dir, "pages")
    return (
        BlockLabeller.fit(pages)
        .extract(pages)
        .select("page_id", "url", "text", "n_chars")
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and the number of documents similar to it."""
    return ChosenPathJoin().classes(read_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents that contain a benchmark item, with the matched item and the edit distance."""
    return find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def _summarize_spans(
    docs: DataFrame, spans_col: str, pattern_kinds: Sequence[str]
) -> DataFrame:
    """Return per-document counts and a digest of the pattern-matched spans, plus all spans serialized as a string."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans_col, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return docs.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in pattern_kinds
        ),
        sha2(serialize_spans(filter_by_kind(*pattern_kinds)), 256).alias("base_sha256"),
        serialize_spans(col(spans_col)).alias("spans"),
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the credentials in every document. ``base_sha256`` hashes only the pattern-matched spans."""
    docs = read_table(spark, data_dir, "documents")
    return _summarize_spans(
        find_secrets(docs, whole_matches=True), "secrets", PATTERN_KINDS
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII in every document. ``base_sha256`` hashes only the pattern-matched spans."""
    docs = read_table(spark, data_dir, "documents")
    return _summarize_spans(
        PiiDetector.fit(docs).find(docs), "personal_data", pii_patterns.PATTERN_KINDS
    )


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each source, rank the other sources in its language by distance and list its most overrepresented terms."""
    return DivergenceAudit().report(read_table(spark, data_dir, "documents"))


def shared_prefixes(
    turns: DataFrame, conversations: DataFrame | None = None
) -> DataFrame:
    """Return the prefix trie nodes with ``ends_sha256``, a hash of the sorted, comma-separated ids ending at each node.

    Partial SHA-256 digests cannot be merged, so each node's id chunks are streamed through a single task instead of
    being collected in memory.
    """

    def hash_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        id_chunks = (chunk for batch in batches for chunk in batch.to_pylist())
        for node_key, node_chunks in groupby(id_chunks, itemgetter(*NODE_KEY)):
            digest = hashlib.sha256()
            for i, chunk in enumerate(node_chunks):
                digest.update(("," * bool(i) + chunk["ids"]).encode())
            yield dict(
                zip(NODE_KEY, node_key, strict=True), ends_sha256=digest.hexdigest()
            )

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digests = hash_nodes(batches)
        while rows := list(islice(digests, 10_000)):
            yield pa.RecordBatch.from_pylist(rows)

    nodes, endings = build_prefix_trie(turns, conversations)
    sorted_endings = endings.repartition(*NODE_KEY).sortWithinPartitions(
        *NODE_KEY, col("ended")[0]
    )
    serialized_ids = sorted_endings.select(
        *NODE_KEY, array_join("ended", ",").alias("ids")
    )
    node_digests = serialized_ids.mapInArrow(
        hash_partition, "conv_id long, depth long, ends_sha256 string"
    )
    return nodes.join(node_digests, list(NODE_KEY), "left").fillna(
        hashlib.sha256().hexdigest(), "ends_sha256"
    )


def tokenize_and_chunk(docs: DataFrame) -> DataFrame:
    """Tokenize ``docs`` into word-level token ids, split into chunks no longer than the sequence length."""
    return tokenize_and_split(
        docs,
        TextEncoder(get_vocabulary_path("word_bpe_49k.json"), end_id=1),
        SEQUENCE_TOKENS,
    )


def build_packing_plan(docs: DataFrame) -> DataFrame:
    """Assign each chunk of ``docs`` a position in a sequence of 4096 word-level tokens, with a checksum of its ids."""
    return pack_pieces(
        tokenize_and_chunk(docs).withColumn("ids_crc32", crc32("ids")).drop("ids"),
        SEQUENCE_TOKENS,
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences using best-fit bin packing."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def token_file_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to byte-level token files in scratch space, then read them back and return an index."""
    path = new_scratch_path(spark, "tokens")
    encoder = TextEncoder(get_vocabulary_path("byte_bpe_50k.json"), end_id=2)
    write_token_files(read_table(spark, data_dir, "documents"), encoder, path)
    return read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )

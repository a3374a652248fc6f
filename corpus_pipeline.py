"""Pipeline from raw documents to packed training sequences: filter, deduplicate, decontaminate, redact, pack.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of corpus tables. All stages except the
last preserve the schema of ``docs``, and all of them accept empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from siteseer.llm.chosen_path import ChosenPathJoin
from siteseer.llm.decontamination import drop_contaminated
from siteseer.llm.packing import assemble_sequences, pack_pieces
from siteseer.llm.quality import QualityClassifier
from siteseer.llm.queries import SEQUENCE_TOKENS, build_packing_plan, tokenize_and_chunk
from siteseer.llm.secret_scan import redact_secrets
from siteseer.llm.tables import read_table
from siteseer.session import materialize_columns
from siteseer.sources.store import overwrite_and_read


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on ``labels``.

    Null and blank texts are dropped, and duplicate rows get the same prediction. If the labels lack either a good or
    a bad document, no classifier can be trained and all non-blank texts are kept.
    """
    return QualityClassifier.fit(docs, read_table(spark, sf_dir, "labels")).keep_good(
        docs
    )


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row, with the lowest id, per cluster of exact and near duplicates. Rows with a null id are dropped."""
    return ChosenPathJoin().keep_one_per_class(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item anywhere in their text. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials and recompute ``n_chars``. All rows are kept, and null texts remain null."""
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. A null or empty text becomes a single end token."""
    return build_packing_plan(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_per_class),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize_columns(stage(spark, docs, sf_dir))
    return docs


def write_corpus(spark: SparkSession, sf_dir: str, output: str) -> DataFrame:
    """Write the cleaned ``documents`` and their packed ``sequences`` of token ids under ``output``.

    Returns the assembled sequences, whereas :func:`run` returns only the packing plan.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, redact), _ = STAGES
    for _, stage in filter_stages:
        docs = materialize_columns(stage(spark, docs, sf_dir))
    cleaned_df = overwrite_and_read(redact(spark, docs, sf_dir), f"{output}/documents")
    return overwrite_and_read(
        assemble_sequences(
            pack_pieces(tokenize_and_chunk(cleaned_df), SEQUENCE_TOKENS)
        ),
        f"{output}/sequences",
    )

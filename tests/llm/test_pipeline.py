from __future__ import annotations

from random import Random

import numpy as np
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from siteseer.llm.tables import SCHEMAS
from siteseer.llm.tokenization import get_vocabulary_path
from siteseer.session import create_local_df, materialize_columns
from tests.llm.support import prose, collect_records, replace_words, words


def write_tables(spark, output_dir, **tables):
    for name, rows in tables.items():
        create_local_df(spark, rows, SCHEMAS[name]).write.parquet(
            str(output_dir / f"{name}.parquet")
        )


def test_each_stage_processes_edge_case_rows_and_preserves_schema(spark, tmp_path):
    rng = Random(0)
    clean_texts = [prose(rng, 150) for _ in range(30)]
    benchmark_item = prose(rng, 25)
    # The low-quality texts and the password are synthetic.
    low_quality_texts = [" | ".join(words(rng, 80)).upper() for _ in range(30)]
    texts = dict(enumerate(clean_texts + low_quality_texts)) | {
        60: None,
        61: "",
        62: clean_texts[0],
        63: replace_words(rng, clean_texts[1], 1),
        64: f"{prose(rng, 40_000)} {replace_words(rng, benchmark_item, 2)}",
        65: f"{prose(rng, 200)} password=hunter22 {prose(rng, 200)}",
        66: prose(rng, 40_000),
    }
    rows = [
        (*row, None, None, None)
        for row in [*texts.items(), (5, clean_texts[5]), (None, prose(rng, 50))]
    ]
    write_tables(
        spark,
        tmp_path,
        labels=[(i, int(i < 30), None) for i in range(0, 60, 2)],
        benchmark=[(1, benchmark_item)],
    )
    conflicting_cols = dict.fromkeys(
        ["score", "quality", "id", "class_id", "item_id", "secrets", "length"],
        lit("mine"),
    )
    docs = create_local_df(spark, rows, SCHEMAS["documents"]).withColumns(
        conflicting_cols
    )

    doc_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        input_docs, docs = docs, materialize_columns(stage(spark, docs, str(tmp_path)))
        assert docs.dtypes == input_docs.dtypes
        doc_ids_by_stage[name] = [
            row["doc_id"] for row in collect_records(docs, "doc_id")
        ]
    assert doc_ids_by_stage == {
        "quality": [*range(6), *range(5, 30), 62, 63, 64, 65, 66, None],
        "near_duplicates": [*range(30), 64, 65, 66],
        "decontamination": [*range(30), 65, 66],
        "secrets": [*range(30), 65, 66],
    }
    assert all(
        row["text"] == texts[row["doc_id"]].replace("hunter22", "<SECRET>")
        for row in collect_records(docs)
    )
    pieces = collect_records(
        corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path)), "doc_id"
    )
    assert [row["doc_id"] for row in pieces if row["piece"] == 0] == doc_ids_by_stage[
        "secrets"
    ]


def test_written_sequences_match_tokens_of_cleaned_documents(spark, data_dir, tmp_path):
    sequences, pieces = (
        collect_records(
            corpus_pipeline.write_corpus(
                spark, str(data_dir / "sf0.001"), str(tmp_path)
            )
        ),
        [],
    )
    for sequence in sequences:
        token_chunks = np.split(
            np.frombuffer(sequence["ids"], "<u4"),
            [piece["offset"] for piece in sequence["pieces"]][1:],
        )
        pieces += [
            (piece["doc_id"], piece["piece"], ids.tolist())
            for piece, ids in zip(sequence["pieces"], token_chunks)
        ]
    tokenizer = Tokenizer.from_file(get_vocabulary_path("word_bpe_49k.json"))
    cleaned_docs = collect_records(
        spark.read.parquet(str(tmp_path / "documents")), "doc_id"
    )
    expected = [
        i
        for doc in cleaned_docs
        for i in [*tokenizer.encode(doc["text"], add_special_tokens=False).ids, 1]
    ]
    assert (
        100 < len(cleaned_docs) < 200
        and [i for *_, ids in sorted(pieces) for i in ids] == expected
    )


def test_pipeline_handles_empty_tables(spark, tmp_path):
    write_tables(spark, tmp_path, documents=[], labels=[], benchmark=[])
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.columns == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert packed_df.count() == 0

"""Tests for tokenization, packing and token files against the tokenizers library run on full texts."""

from __future__ import annotations

import json
import math
import zlib
from collections import Counter
from itertools import accumulate, groupby
from pathlib import Path
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from siteseer.llm import simple8b
from siteseer.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    assign_groups,
    pack_pieces,
    tokenize_and_split,
)
from siteseer.llm.queries import packed_sequences, token_file_index
from siteseer.llm.token_files import read_token_files, write_token_files
from siteseer.llm.tokenization import TextEncoder, get_vocabulary_path
from siteseer.session import create_local_df
from tests.llm.support import documents, prose, collect_records, read_sample_table
from tests.support import block_rows, setting

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
PIECES_SCHEMA = "doc_id long, piece int, length long"
FRAGMENTS = [
    *"aS1'.<= \n\t\xa0\N{EM SPACE}é×Σ中\r😀\x1c",
    "  ",
    "'s",
    "'ll",
    "word",
    "<|endoftext|>",
]
FRAGMENTS += ["\N{COMBINING ACUTE ACCENT}", "\N{COMBINING LONG SOLIDUS OVERLAY}"]


def make_reference_encoder(path: str, end_id: int, special_as_text: bool = False):
    tokenizer = Tokenizer.from_file(path)
    if special_as_text:
        tokenizer.encode_special_tokens = True
    return lambda text: [
        *tokenizer.encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def count_sequences(rows: list[dict], capacity: int) -> int:
    """Return the number of sequences, asserting that each is contiguous and within capacity."""
    rows = sorted(rows, key=lambda row: (row["sequence_id"], row["offset"]))
    sequences = [
        list(pieces) for _, pieces in groupby(rows, lambda row: row["sequence_id"])
    ]
    for pieces in sequences:
        *offsets, total = accumulate((piece["length"] for piece in pieces), initial=0)
        assert [piece["offset"] for piece in pieces] == offsets and total <= capacity
    return len(sequences)


@pytest.mark.parametrize("name", [BYTES, WORDS])
@pytest.mark.parametrize("special_as_text", [False, True])
def test_word_by_word_encoding_matches_reference(name, special_as_text):
    encoder = TextEncoder(get_vocabulary_path(name), 7, 50, special_as_text)
    reference_encoder = make_reference_encoder(
        get_vocabulary_path(name), 7, special_as_text
    )
    assert encoder.word_by_word

    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join) | st.text(),
            min_size=1,
            max_size=6,
        )
    )
    @example(["ends in white space\n\n", "next"])
    @example(["", "a <|endoftext|> b", "", "plain words", "<|STARTOFTEXT|>x", ""])
    @settings(deadline=None, max_examples=300)
    def assert_matches_reference(texts):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
        assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == list(
            map(reference_encoder, texts)
        )

    assert_matches_reference()
    latin_text = " ".join(f"a{chr(code_point)}B" for code_point in range(0x80, 0x180))
    assert encoder.encode(pa.array([latin_text]))[0].tolist() == reference_encoder(
        latin_text
    )


def test_unrecognized_tokenizer_config_falls_back_to_full_text_encoding(tmp_path):
    config = json.loads(Path(get_vocabulary_path(BYTES)).read_text(encoding="utf-8"))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (path := tmp_path / "prefixed.json").write_text(json.dumps(config))
    ids, _ = TextEncoder(str(path), 0).encode(pa.array(["one, two\nthree"]))
    assert ids.tolist() == make_reference_encoder(str(path), 0)("one, two\nthree")


@given(st.lists(st.integers(1, 20), max_size=60))
def test_best_fit_bin_loads_match_linear_search(lengths):
    bin_loads: list[int] = []
    for length in lengths:
        best_load = max(
            (load for load in bin_loads if load + length <= 20), default=None
        )
        bin_loads.append(
            length
            if best_load is None
            else bin_loads.pop(bin_loads.index(best_load)) + length
        )
    assert sorted(pack_best_fit(lengths, 20)[2]) == sorted(bin_loads)


def test_tree_merge_reduces_sequence_count_regardless_of_partitioning(spark):
    rng = Random(0)
    lengths = [
        rng.choice([rng.randint(1, 12)] * 5 + [rng.randint(1, 100)]) for _ in range(900)
    ]
    pieces = create_local_df(
        spark, [(i, 0, length) for i, length in enumerate(lengths)], PIECES_SCHEMA
    )
    single_partition, multi_partition = (
        collect_records(
            pack_pieces(pieces.repartition(n), 100, group_size=12), "doc_id"
        )
        for n in (1, 5)
    )
    assert (
        single_partition == multi_partition
        and [row["length"] for row in single_partition] == lengths
    )
    unmerged_count = count_sequences(
        collect_records(pack_pieces(pieces, 100, nearly_full=0, group_size=12)), 100
    )
    assert count_sequences(single_partition, 100) <= min(
        1.06 * sum(lengths) / 100, 0.85 * unmerged_count
    )


def make_skewed_pieces(spark):
    """Build a skewed DataFrame where a third of the pieces are identical and another third have a null doc_id."""
    rng = Random(0)
    rows = [(7, 0, 9)] * 200 + [
        (doc_id, 0, rng.randint(1, 40)) for doc_id in [None] * 200 + [*range(10, 210)]
    ]
    return create_local_df(spark, rows, PIECES_SCHEMA).withColumns(
        dict.fromkeys(["item", "order", "count", "row_no"], lit("x"))
    )


@pytest.mark.parametrize("rows_per_task", [50_000, 40])
def test_duplicate_and_null_ids_do_not_skew_groups(spark, rows_per_task):
    pieces = make_skewed_pieces(spark)
    assignments = []
    with block_rows(spark, rows_per_task):
        for num_partitions in (1, 5):
            groups = assign_groups(
                pieces.repartition(num_partitions),
                ["doc_id", "piece"],
                groups=20,
                group_size=30,
            )
            assignments.append(
                collect_records(groups, "sequence_id", "doc_id", "length")
            )
    assert assignments[0] == assignments[1]
    assert max(Counter(row["sequence_id"] for row in assignments[0]).values()) <= 3 * 30


def test_skewed_pieces_are_packed_exactly_once(spark):
    pieces = make_skewed_pieces(spark)
    packed = pack_pieces(pieces, 100, group_size=30)
    assert collect_records(
        packed.select(*pieces.columns), "doc_id", "length"
    ) == collect_records(pieces, "doc_id", "length")
    rows = collect_records(packed)
    assert count_sequences(rows, 100) <= 1.06 * sum(row["length"] for row in rows) / 100


def test_packing_terminates_when_nothing_can_be_merged(spark):
    pieces = create_local_df(spark, [(i, 0, 60) for i in range(50)], PIECES_SCHEMA)
    assert (
        count_sequences(collect_records(pack_pieces(pieces, 100, group_size=5)), 100)
        == 50
    )


@pytest.mark.parametrize("length", [None, 101])
def test_packing_rejects_null_or_oversized_piece_length(spark, length):
    with pytest.raises(PySparkException, match="1 to 100 tokens"):
        pack_pieces(create_local_df(spark, [(1, 0, length)], PIECES_SCHEMA), 100)


def test_edge_case_documents_round_trip_through_packed_sequences(spark):
    encoder = TextEncoder(get_vocabulary_path(WORDS), 1)
    reference_encoder = make_reference_encoder(get_vocabulary_path(WORDS), 1)
    texts = [None, "", "a " * 255, "a " * 256, prose(Random(0), 30_000), "b", "b", "c"]
    doc_ids = [0, 1, 2, 3, 4, 5, 5, None]
    pieces = tokenize_and_split(
        documents(spark, texts, doc_ids).withColumn("length", lit("x")), encoder, 256
    )
    sequences = collect_records(
        assemble_sequences(
            pack_pieces(pieces.withColumns({"offset": lit(9), "bin": lit(9)}), 256)
        )
    )
    actual = []
    for sequence in sequences:
        end_offsets = [piece["offset"] for piece in sequence["pieces"][1:]] + [
            sequence["length"]
        ]
        for piece, end in zip(sequence["pieces"], end_offsets, strict=True):
            actual.append(
                (
                    piece["doc_id"],
                    piece["piece"],
                    sequence["ids"][4 * piece["offset"] : 4 * end],
                )
            )
    expected = [
        (doc_id, start // 256, as_bytes(tokens[start : start + 256]))
        for doc_id, tokens in zip(doc_ids, map(reference_encoder, texts), strict=True)
        for start in range(0, len(tokens), 256)
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert (
        collect_records(
            pack_pieces(tokenize_and_split(documents(spark, []), encoder, 256), 256)
        )
        == []
    )


def test_sample_corpus_packing_is_near_optimal(spark, data_dir):
    reference_encoder = make_reference_encoder(get_vocabulary_path(WORDS), 1)
    expected = [
        (
            doc["doc_id"],
            start // 4096,
            start,
            len(piece := tokens[start : start + 4096]),
            zlib.crc32(as_bytes(piece)),
        )
        for doc in read_sample_table(data_dir, "documents")
        for tokens in [reference_encoder(doc["text"])]
        for start in range(0, len(tokens), 4096)
    ]
    rows = collect_records(
        packed_sequences(spark, str(data_dir / "sf0.01")), "doc_id", "piece"
    )
    assert [tuple(row.values())[:5] for row in rows] == sorted(expected)
    assert (
        count_sequences(rows, 4096)
        <= math.ceil(sum(row["length"] for row in rows) / 4096) + 1
    )


@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(0, 700)), max_size=6), st.data()
)
@settings(deadline=None)
def test_simple8b_decodes_any_range_of_a_frame(runs, data):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [[], *(rng.integers(0, 2**bits, count) for bits, count in runs)]
    ).astype("<u4")
    start = data.draw(st.integers(0, len(ids)))
    end = data.draw(st.integers(start, len(ids)))
    frame = simple8b.encode(ids)
    assert np.array_equal(simple8b.decode(frame), ids)
    assert np.array_equal(simple8b.decode(frame, start, end), ids[start:end])


def test_simple8b_selectors_and_escapes_match_known_values():
    assert simple8b.pack(np.array([1, 2, 3, 30_000], "<u4")).words.tolist() == [
        12 << 60 | 30_000 << 45 | 3 << 30 | 2 << 15 | 1
    ]
    assert (
        simple8b.pack(np.array([0] * 240 + [1] * 60 + [7] * 20, "<u4")).words >> 60
    ).tolist() == [0, 2, 4]
    ids = np.array([5, simple8b.ESCAPE - 1, simple8b.ESCAPE, 2**32 - 1], "<u4")
    frame = simple8b.encode(ids)
    assert np.frombuffer(frame, "<u4", 3, offset=4).tolist() == [4, 1, 2]
    assert np.array_equal(simple8b.decode(frame), ids)
    with pytest.raises(ValueError, match="not a frame"):
        simple8b.decode(frame[1:])


def test_edge_case_documents_round_trip_through_token_files_in_id_order(
    spark, tmp_path
):
    encoder = TextEncoder(get_vocabulary_path(BYTES), 2)
    reference_encoder = make_reference_encoder(get_vocabulary_path(BYTES), 2)
    rng = Random(0)
    rows = [
        (None, "no id"),
        (-5, None),
        (-1, ""),
        (0, "a"),
        (0, "a"),
        (0, "b"),
        (2**62, prose(rng, 60_000)),
    ]
    rows[6:6] = [(i, prose(rng, 30)) for i in range(1, 300)]
    doc_ids, texts = map(list, zip(*rng.sample(rows, len(rows)), strict=True))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        docs = documents(spark, texts, doc_ids).withColumn("shard", lit("x"))
        write_token_files(docs, encoder, str(tmp_path / "all"), frame_tokens=500)
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len(list((tmp_path / "all/frames").glob("part-*"))) > 1
    actual = collect_records(read_token_files(spark, str(tmp_path / "all")), "start")
    assert [(row["doc_id"], row["ids"]) for row in actual] == [
        (i, as_bytes(reference_encoder(text))) for i, text in rows
    ]
    assert [row["start"] for row in actual] == list(
        accumulate((row["n_tokens"] for row in actual[:-1]), initial=0)
    )
    write_token_files(documents(spark, []), encoder, str(tmp_path / "none"))
    assert collect_records(read_token_files(spark, str(tmp_path / "none"))) == []


def test_texts_with_same_id_span_multiple_files_in_sorted_order(spark, tmp_path):
    encoder = TextEncoder(get_vocabulary_path(BYTES), 2)
    reference_encoder = make_reference_encoder(get_vocabulary_path(BYTES), 2)
    rng = Random(0)
    prefixes = [prose(rng, 30) for _ in range(100)]
    texts = [f"{rng.choice(prefixes)} {prose(rng, 5)}" for _ in range(400)]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", False):
        write_token_files(documents(spark, texts, [None] * 400), encoder, str(tmp_path))
    assert len(list((tmp_path / "frames").glob("part-*"))) > 4
    actual = collect_records(read_token_files(spark, str(tmp_path)), "start")
    assert [row["ids"] for row in actual] == [
        as_bytes(reference_encoder(text)) for text in sorted(texts)
    ]


def test_sample_corpus_round_trips_through_token_files(spark, data_dir):
    reference_encoder = make_reference_encoder(get_vocabulary_path(BYTES), 2)
    start = 0
    expected = []
    for doc in sorted(
        read_sample_table(data_dir, "documents", "sf0.001"),
        key=lambda doc: doc["doc_id"],
    ):
        ids = reference_encoder(doc["text"])
        expected.append((doc["doc_id"], start, len(ids), zlib.crc32(as_bytes(ids))))
        start += len(ids)
    actual = collect_records(
        token_file_index(spark, str(data_dir / "sf0.001")), "doc_id"
    )
    assert [tuple(row.values()) for row in actual] == expected

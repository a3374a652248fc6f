"""Main text extraction with a recurrent block labeller (based on Leonhardt, Anand and Khosla, 2020).

A page is represented as a sequence of leaf blocks. Each block is encoded as a vector of tag path, hashed word and
shape features, and a bidirectional LSTM uses the whole page as context to classify it as article or boilerplate.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    length,
    lit,
    octet_length,
    regexp_extract_all,
    sort_array,
    xxhash64,
)

from siteseer.llm.arrays import lengths_to_offsets, segment_ids, concat_ranges
from siteseer.llm.bilstm import BiLstm
from siteseer.llm.html_blocks import SHAPE_FEATURES, Block, leaf_blocks
from siteseer.llm.html_examples import (
    Example,
    SyntheticPageGenerator,
    infer_labels_from_markup,
)
from siteseer.llm.tables import stratified_sample
from siteseer.llm.tasks import apply_text_udf
from siteseer.llm.texts import TextBatch
from siteseer.models.adam import Adam

WORD_BUCKETS = 32
PATH_TOKENS = 384
_BLOCK_BATCH_SIZE = 4096
_SAMPLE_SCHEMA = (
    "array<struct<text string, path array<string>, shape array<double>, label boolean>>"
)
_SAMPLE_ARROW_TYPE = pa.list_(
    pa.struct(
        dict(
            text=pa.string(),
            path=pa.list_(pa.string()),
            shape=pa.list_(pa.float64()),
            label=pa.bool_(),
        )
    )
)


def _extract_labelled_blocks(pages: list[str]) -> pa.Array:
    """Return the blocks of each page, with labels inferred from its markup."""
    page_blocks = []
    for blocks in map(leaf_blocks, pages):
        labelled = zip(
            blocks,
            infer_labels_from_markup(blocks) or [None] * len(blocks),
            strict=True,
        )
        page_blocks.append(
            [
                (text, sorted(path), shape, label)
                for (text, path, shape), label in labelled
            ]
        )
    return pa.array(page_blocks, _SAMPLE_ARROW_TYPE)


def _sample_training_data(
    pages: DataFrame, max_pages: int
) -> tuple[list[Example], list[str]]:
    """Return the sampled pages that can be labelled from their markup, and the prose of all sampled pages."""
    tag_signatures = regexp_extract_all(
        "html", lit(r'<[a-z][a-z0-9]*+(?: (?:class|id)="[a-z]*+)?'), 0
    )
    layouts = pages.select(
        "page_id", xxhash64(sort_array(array_distinct(tag_signatures))).alias("layout")
    )
    sample = (
        pages.select("page_id", "html")
        .join(
            stratified_sample(layouts, "page_id", "layout", max_pages),
            "page_id",
            "left_semi",
        )
        .groupBy("page_id")
        .agg(F.max("html").alias("html"))
        .select(
            "page_id",
            apply_text_udf(_extract_labelled_blocks, _SAMPLE_SCHEMA, "html").alias(
                "blocks"
            ),
        )
        .toArrow()
        .sort_by("page_id")
    )
    examples, prose = [], []
    for rows in sample["blocks"].to_pylist():
        blocks = [
            Block(row["text"], frozenset(row["path"]), tuple(row["shape"]))
            for row in rows
        ]
        prose += [block.text for block in blocks if block.link_share < 0.5]
        if rows and rows[0]["label"] is not None:
            examples.append((blocks, [row["label"] for row in rows]))
    return examples, prose


@dataclass(frozen=True)
class BlockLabeller:
    """A BiLSTM block classifier and its mapping from known path tokens to input feature columns."""

    network: BiLstm
    path_columns: dict[str, int]

    @classmethod
    def fit(
        cls,
        pages: DataFrame,
        max_pages: int = 400,
        shuffled_pages: int = 1600,
        epochs: int = 6,
        seed: int = 0,
        max_page_bytes: int = 1 << 19,
    ) -> BlockLabeller:
        """Train on unlabelled ``pages(page_id, html)``.

        Samples up to ``max_pages`` whole pages of at most ``max_page_bytes``, stratified by layout across the table.
        The sampled text is also used to generate ``shuffled_pages`` synthetic pages with random layouts.
        """
        examples, prose = _sample_training_data(
            pages.filter(octet_length("html") <= max_page_bytes), max_pages
        )
        generator = SyntheticPageGenerator(prose, seed)
        return cls.fit_examples(
            examples + [generator.example() for _ in range(shuffled_pages)],
            epochs,
            seed,
        )

    @classmethod
    def fit_examples(
        cls, examples: Sequence[Example], epochs: int, seed: int = 0, width: int = 24
    ) -> BlockLabeller:
        """Train on pages with labelled blocks, in mini-batches of 32 pages."""
        rng = np.random.default_rng(seed)
        token_counts = Counter(
            token
            for blocks, _ in examples
            for token in sorted(set().union(*(b.path for b in blocks)))
        )
        columns = {
            token: column
            for column, (token, _) in enumerate(token_counts.most_common(PATH_TOKENS))
        }
        labeller = cls(
            BiLstm.initial(
                len(columns) + WORD_BUCKETS + SHAPE_FEATURES + 1, width, rng
            ),
            columns,
        )
        inputs = labeller._in_parts(
            [block for blocks, _ in examples for block in blocks], embedded=False
        )
        labels = np.array(
            [label for _, labels in examples for label in labels], np.float32
        )
        lengths = np.array([len(blocks) for blocks, _ in examples])
        offsets = lengths_to_offsets(lengths)
        order = np.concatenate([rng.permutation(len(examples)) for _ in range(epochs)])
        optimisers = [Adam(weights) for weights in labeller.network]
        for start in range(0, len(order), 32):
            batch = order[start : start + 32]
            rows = concat_ranges(offsets[batch], lengths[batch])
            gradients = labeller.network.gradients(
                inputs[rows], lengths_to_offsets(lengths[batch]), labels[rows]
            )
            for optimiser, gradient in zip(optimisers, gradients, strict=True):
                optimiser.step(gradient, 0.025 * (1 - start / len(order)))
        return labeller

    def extract(self, pages: DataFrame, html_col: str = "html") -> DataFrame:
        """Add ``text``, the article blocks joined with spaces in page order, and its length ``n_chars``.

        Scripts, styles and hidden elements are excluded. A null or empty page, or one without an article, yields an
        empty string. Malformed markup never raises an error. Existing columns with these names are replaced, and empty
        input produces empty output.
        """
        extracted = pages.withColumn(
            "text", apply_text_udf(self.main_texts, "string", html_col)
        )
        return extracted.withColumn("n_chars", length("text").cast("long"))

    def main_texts(self, pages: list[str]) -> pa.Array:
        """Compute the ``text`` column of :meth:`extract` for a batch of pages."""
        page_blocks = [leaf_blocks(page, self.path_columns) for page in pages]
        offsets = lengths_to_offsets([len(blocks) for blocks in page_blocks])
        embeddings = self._in_parts(
            [block for blocks in page_blocks for block in blocks], embedded=True
        )
        article_masks = np.split(
            self.network.log_odds(embeddings, offsets) > 0, offsets[1:-1]
        )
        article_blocks = map(compress, page_blocks, article_masks)
        return pa.array(
            [" ".join(block.text for block in blocks) for blocks in article_blocks],
            pa.string(),
        )

    def _in_parts(self, blocks: list[Block], embedded: bool) -> np.ndarray:
        starts = range(0, max(len(blocks), 1), _BLOCK_BATCH_SIZE)
        batches = (
            self._vectors(blocks[start : start + _BLOCK_BATCH_SIZE]) for start in starts
        )
        return np.concatenate(
            [self.network.embed(batch) if embedded else batch for batch in batches]
        )

    def _vectors(self, blocks: list[Block]) -> np.ndarray:
        path_to_id: dict[frozenset[str], int] = {}
        path_ids = [
            path_to_id.setdefault(block.path, len(path_to_id)) for block in blocks
        ]
        path_features = np.zeros((len(path_to_id), len(self.path_columns)), np.float32)
        for path, path_id in path_to_id.items():
            path_features[
                path_id,
                [
                    self.path_columns[token]
                    for token in path
                    if token in self.path_columns
                ],
            ] = 1
        words = TextBatch([block.text for block in blocks]).words(str.isalnum)
        flat_indices = segment_ids(words.offsets) * WORD_BUCKETS + (
            words.hashes % WORD_BUCKETS
        ).astype(np.intp)
        counts = np.bincount(
            flat_indices, minlength=len(blocks) * WORD_BUCKETS
        ).reshape(-1, WORD_BUCKETS)
        word_freqs = counts / (counts.sum(axis=1, keepdims=True) + 2)
        shapes = np.array([block.shape for block in blocks]).reshape(-1, SHAPE_FEATURES)
        return np.hstack(
            [path_features[path_ids], word_freqs, shapes, np.ones((len(blocks), 1))],
            dtype=np.float32,
        )

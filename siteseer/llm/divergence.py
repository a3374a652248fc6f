"""Measure how term distributions diverge between the sources of each language, and find their distinctive terms.

Within a source, a term's weight depends only on its count, called its *level*. The distance between two sources is
therefore a weighted sum over their contingency table, which counts the terms at each pair of levels. Given a one-hot
matrix with a row per term and a column per (source, level), its Gram matrix holds the contingency tables of all source
pairs. The product is partitioned into term blocks and source tiles, which Spark computes in parallel and sums. All
results are exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    call_function,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    make_valid_utf8,
    pmod,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from siteseer.llm.term_counts import GROUP_KEYS, count_terms
from siteseer.operators.series import top_n_per_key
from siteseer.session import materialize_columns, shuffle_partitions

# DuckDB equivalent of ``DivergenceAudit().report`` over a ``documents`` table.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (
    SELECT row_number() OVER () AS doc, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), uses AS (
    SELECT doc, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs
), kept AS (
    SELECT lang, term, count(*) AS in_lang FROM uses GROUP BY ALL HAVING count(DISTINCT doc) >= 30
), sources AS (
    SELECT DISTINCT lang, source FROM docs
), weights AS (
    SELECT lang, source, term, coalesce(n, 0) AS occurrences,
        1 + 1000000000::HUGEINT * (occurrences + 5) // sum(occurrences + 5) OVER own AS p,
        1 + 1000000000::HUGEINT * (in_lang + 5) // sum(in_lang + 5) OVER own AS q
    FROM sources JOIN kept USING (lang)
    LEFT JOIN (SELECT lang, source, term, count(*) AS n FROM uses GROUP BY ALL) USING (lang, source, term)
    WINDOW own AS (PARTITION BY lang, source)
), distances AS (
    SELECT lang, a.source, b.source AS item, sum(abs(a.p - b.p)) AS distance
    FROM weights a JOIN weights b USING (lang, term)
    GROUP BY ALL
), findings AS (
    SELECT lang, source, 'pair' AS part, item, coalesce(distance, 0)::BIGINT AS value
    FROM (SELECT lang, a.source, b.source AS item FROM sources a JOIN sources b USING (lang) WHERE a.source <> b.source)
    LEFT JOIN distances USING (lang, source, item)
    UNION ALL
    SELECT lang, source, 'term', term, (p - q)::BIGINT FROM weights WHERE occurrences > 0 AND p > q
)
SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item)::INTEGER AS rank
FROM findings
QUALIFY part = 'pair' OR rank <= 50
"""

# If either operand has more indicator columns than this, the terms are split in half and multiplied separately.
_MAX_COLUMNS = 768


@dataclass(frozen=True)
class DivergenceAudit:
    """Compare sources over each language's vocabulary: the ``V`` terms found in at least ``min_documents`` documents.

    For a source, or a whole language, with ``N`` in-vocabulary occurrences, a term that occurs ``count`` times has
    weight ``1 + floor(scale * (count + smoothing) / (N + smoothing * V))``. Each task processes about ``block_terms``
    terms for two tiles of about ``tile_sources`` sources; these two settings bound task memory and do not affect the
    result.
    """

    min_documents: int = 30
    smoothing: int = 5
    scale: int = 1_000_000_000
    top_terms: int = 50
    block_terms: int = 8192
    tile_sources: int = 64

    def __post_init__(self) -> None:
        if min(vars(self).values()) < 1:
            raise ValueError("All settings of the audit must be positive.")

    def report(self, docs: DataFrame) -> DataFrame:
        """Return two rankings per ``lang`` and ``source``, with ``rank`` ordered by ``value`` descending, then ``item``.

        Rows whose ``part`` is ``pair`` list every other source in the language, with the L1 distance between their
        weights. Rows whose ``part`` is ``term`` list up to ``top_terms`` terms that occur in the source and have a
        higher weight there than in the language overall, with the excess weight.

        A null text, language or source is treated as an empty string, duplicate rows count as separate documents, and
        other columns are ignored. A source with no vocabulary terms is still compared, at distance 0 if its language's
        vocabulary is empty. Empty input produces empty output.
        """
        counts = materialize_columns(self._kept(count_terms(docs)))
        groups = materialize_columns(self._groups(docs, counts))
        weighted = counts.join(groups, list(GROUP_KEYS)).withColumn(
            "weight", self._weight(col("count"), "group_total")
        )

        order = [desc("value"), asc("item")]
        rank = (
            row_number()
            .over(Window.partitionBy(*GROUP_KEYS).orderBy(*order))
            .alias("rank")
        )
        pairs = self._distances(weighted, groups).select(
            *GROUP_KEYS, lit("pair").alias("part"), "item", "value", rank
        )
        excess = (col("weight") - self._weight(col("in_lang"), "lang_total")).alias(
            "value"
        )
        terms = weighted.select(
            *GROUP_KEYS, lit("term").alias("part"), col("term").alias("item"), excess
        )
        return pairs.unionByName(
            top_n_per_key(
                terms.filter(col("value") > 0), GROUP_KEYS, order, self.top_terms
            )
        )

    def _kept(self, counts: DataFrame) -> DataFrame:
        """Filter to vocabulary terms, adding the language total ``in_lang`` and ``is_first`` to flag one row per term."""
        term_window = Window.partitionBy("term", "lang")
        totals = {
            "in_lang": F.sum("count").over(term_window),
            "documents": F.sum("documents").over(term_window),
            "is_first": col("source") == F.min("source").over(term_window),
        }
        return (
            counts.withColumns(totals)
            .filter(col("documents") >= self.min_documents)
            .drop("documents")
        )

    def _groups(self, docs: DataFrame, counts: DataFrame) -> DataFrame:
        """Return one row per language and source, with its totals and the language's block and tile counts."""
        doc_keys = docs.select(
            *(make_valid_utf8(name).alias(name) for name in GROUP_KEYS)
        ).fillna("")
        totals = (
            counts.unionByName(doc_keys, allowMissingColumns=True)
            .groupBy(*GROUP_KEYS)
            .agg(
                coalesce(F.sum("count"), lit(0)).alias("group_total"),
                count_if("is_first").alias("firsts"),
            )
        )
        lang_window = Window.partitionBy("lang")
        vocab_size = F.sum("firsts").over(lang_window)
        return totals.select(
            *GROUP_KEYS,
            "group_total",
            F.sum("group_total").over(lang_window).alias("lang_total"),
            vocab_size.alias("vocabulary"),
            (floor(vocab_size / self.block_terms) + 1).alias("blocks"),
            ceil(F.count("*").over(lang_window) / self.tile_sources).alias("tiles"),
        )

    def _weight(self, count: Column, total_col: str) -> Column:
        # Use decimals because the product overflows 64 bits on a large corpus.
        scaled = (count + self.smoothing).cast("decimal(19)") * lit(self.scale).cast(
            "decimal(18)"
        )
        divisor = greatest(col(total_col) + self.smoothing * col("vocabulary"), lit(1))
        return call_function("div", scaled, divisor) + 1

    def _distances(self, weighted: DataFrame, groups: DataFrame) -> DataFrame:
        """Compute pairwise source distances by replicating each weight to the tile pairs that need it.

        Rows with a null term carry each source's default (zero-count) weight to every block.
        """
        common_cols = [*GROUP_KEYS, "tiles", "vocabulary"]
        observed = weighted.select(
            *common_cols,
            "term",
            "weight",
            pmod(xxhash64("term"), "blocks").alias("block"),
        )
        all_blocks = explode(sequence(lit(0), col("blocks") - 1)).alias("block")
        defaults = groups.select(
            *common_cols,
            self._weight(lit(0), "group_total").alias("weight"),
            all_blocks,
        )
        task_keys = ["lang", "vocabulary", "block", "left_tile", "right_tile"]
        partitioned = (
            observed.unionByName(defaults, allowMissingColumns=True)
            .withColumn("tile", pmod(xxhash64("source"), "tiles"))
            .withColumn("other", explode(sequence(lit(0), col("tiles") - 1)))
            .withColumns(
                {
                    "left_tile": least("tile", "other"),
                    "right_tile": greatest("tile", "other"),
                }
            )
            .select(*task_keys, "tile", "source", "term", "weight")
            .repartition(shuffle_partitions(groups.sparkSession), *task_keys)
        )
        partial_sums = partitioned.groupBy(*task_keys).applyInArrow(
            _compute_block_distances,
            "lang string, source string, item string, value long",
        )
        distances = partial_sums.groupBy(*GROUP_KEYS, "item").agg(
            F.sum("value").alias("value")
        )
        reversed_pair = struct(col("item").alias("source"), col("source").alias("item"))
        return distances.select(
            "lang", inline(array(struct("source", "item"), reversed_pair)), "value"
        )


def _compute_block_distances(task: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
    """Compute one term block's partial distances between the sources of two tiles, emitting each pair once.

    Block 0 adds a baseline that assumes a zero count for every vocabulary term. Each block then corrects that baseline
    for the terms it contains.
    """
    lang, vocab_size, block, left_tile, right_tile = (value.as_py() for value in task)
    source_rows = rows.filter(rows["term"].is_null()).sort_by("source")
    term_rows = rows.drop_null()
    sources = source_rows["source"].combine_chunks()
    defaults = source_rows["weight"].to_numpy()
    tiles = source_rows["tile"].to_numpy()
    terms = term_rows["term"].combine_chunks().dictionary_encode()
    weights = np.tile(defaults, (len(terms.dictionary), 1))
    weights[
        terms.indices.to_numpy(), pc.index_in(term_rows["source"], sources).to_numpy()
    ] = term_rows["weight"].to_numpy()

    left = np.flatnonzero(tiles == left_tile)
    right = np.flatnonzero(tiles == right_tile)
    num_unseen = (vocab_size if block == 0 else 0) - len(weights)
    distances = pairwise_l1_distances(
        weights[:, left], weights[:, right]
    ) + num_unseen * np.abs(defaults[left, None] - defaults[right])
    i, j = np.nonzero((left[:, None] < right) | (left_tile != right_tile))
    columns = (
        pa.repeat(lang, len(i)),
        sources.take(left[i]),
        sources.take(right[j]),
        distances[i, j],
    )
    return pa.table(columns, [*GROUP_KEYS, "item", "value"])


def pairwise_l1_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the L1 distance between each column of ``left`` and each column of ``right``.

    Both are integer matrices with one row per term. Terms of similar frequency are batched together because they span
    few distinct levels. The entries of each matrix product are term counts, so float32 represents them exactly.
    """
    distances = np.zeros((left.shape[1], right.shape[1]), np.int64)
    by_frequency = np.argsort(left.sum(axis=1) + right.sum(axis=1))
    pending_batches = (
        np.array_split(by_frequency, len(left) // 2**24 + 1)
        if left.size and right.size
        else []
    )
    while pending_batches:
        terms = pending_batches.pop()
        left_levels = _Levels(left[terms])
        right_levels = _Levels(right[terms])
        if (
            len(terms) > 1
            and max(len(left_levels.weights), len(right_levels.weights)) > _MAX_COLUMNS
        ):
            pending_batches += np.array_split(terms, 2)
            continue
        contingency_tables = (
            left_levels.indicators().T @ right_levels.indicators()
        ).astype(np.int64)
        diffs = contingency_tables * np.abs(
            left_levels.weights[:, None] - right_levels.weights
        )
        distances += np.add.reduceat(
            np.add.reduceat(diffs, right_levels.firsts, axis=1),
            left_levels.firsts,
            axis=0,
        )
    return distances


class _Levels:
    """Distinct levels of a ``[term, source]`` matrix, grouped by source. ``firsts`` holds each group's start offset."""

    def __init__(self, matrix: np.ndarray) -> None:
        stride = matrix.max() + 1
        source_offsets = np.arange(matrix.shape[1]) * stride
        levels, self.columns = np.unique(matrix + source_offsets, return_inverse=True)
        self.weights = levels % stride
        self.firsts = np.searchsorted(levels, source_offsets)

    def indicators(self) -> np.ndarray:
        one_hot = np.zeros((len(self.columns), len(self.weights)), np.float32)
        np.put_along_axis(one_hot, self.columns, 1, axis=1)
        return one_hot

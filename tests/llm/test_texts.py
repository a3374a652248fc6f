from __future__ import annotations

from collections import Counter
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, when

from siteseer.llm.tables import stratified_sample
from siteseer.llm.texts import TextBatch, is_visible
from tests.llm.support import collect_records


@given(st.lists(st.text("aAbé É\n 中😀\x00", max_size=12), max_size=5))
@settings(deadline=None)
def test_word_hashes_match_iff_words_are_equal_ignoring_case(texts):
    actual = TextBatch(texts).words(is_visible)
    expected = [text.lower().split() for text in texts]
    assert [end - start for start, end in pairwise(actual.offsets)] == list(
        map(len, expected)
    )
    pairs = set(
        zip(
            actual.hashes.tolist(),
            [word for words in expected for word in words],
            strict=True,
        )
    )
    assert (
        len(pairs)
        == len({word_hash for word_hash, _ in pairs})
        == len({word for _, word in pairs})
    )


def test_stratified_sample_is_bounded_favours_rare_strata_and_ignores_partitioning(
    spark,
):
    df = spark.range(3000).withColumn(
        "kind", when(col("id") < 3, "rare").otherwise("common")
    )
    single_partition, multi_partition = (
        collect_records(stratified_sample(df.repartition(n), "id", "kind", 40), "id")
        for n in (1, 7)
    )
    assert single_partition == multi_partition
    assert Counter(row["kind"] for row in single_partition) == {"rare": 3, "common": 37}

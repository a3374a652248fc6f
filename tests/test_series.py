"""Test that ordered operations return the same rows whether a series fits in one task or is split into blocks."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    desc,
    floor,
    lag,
    least,
    lit,
    spark_partition_id,
    when,
)

from siteseer.models.smoothing import Smoothing
from siteseer.operators import series as series_module
from siteseer.operators.gaps import fill_gaps, interpolate_linear
from siteseer.operators.series import (
    RunningAggregate,
    SeriesSpec,
    dedup_ordered,
    join_null_safe,
    top_n_per_key,
)
from siteseer.session import materialize
from tests.support import block_rows, column, rows, setting

LENGTHS = {"hot": 37, "exact": 8, "short": 2, None: 9}


@pytest.fixture
def skewed(spark):
    records = [
        (key, 10 * i, float(i * i % 11))
        for key, length in LENGTHS.items()
        for i in range(length)
    ]
    return spark.createDataFrame(records[::-1], "key string, t int, v double")


def collect_by_key(df, col_name):
    values_by_key = {key: [] for key in LENGTHS}
    for key, _, value in rows(df, "key", "t", col_name):
        values_by_key[key].append(value)
    return values_by_key


def make_single_series(spark, values):
    df = spark.createDataFrame(list(enumerate(values)), "t int, v double").withColumn(
        "key", lit("k")
    )
    return df, SeriesSpec.of(df, ["key"], ["t"])


def test_rows_are_numbered_within_their_series(skewed, any_series_length):
    numbered = SeriesSpec.of(skewed, ["key"], ["t"]).number(skewed)
    assert collect_by_key(numbered, "row_no") == {
        key: list(range(length)) for key, length in LENGTHS.items()
    }
    assert collect_by_key(numbered, "series_rows") == {
        key: [length] * length for key, length in LENGTHS.items()
    }


def test_window_frames_can_span_multiple_blocks(skewed, any_series_length):
    windowed = SeriesSpec.of(skewed, ["key"], ["t"]).over(
        skewed,
        lambda window: {"near": collect_list("v").over(window.rowsBetween(-9, 5))},
        before=9,
        after=5,
    )
    values = collect_by_key(skewed, "v")
    expected = {
        key: [series[max(i - 9, 0) : i + 6] for i in range(len(series))]
        for key, series in values.items()
    }
    assert collect_by_key(windowed, "near") == expected


def test_running_aggregates_carry_across_blocks(skewed, any_series_length):
    aggregates = {
        "total": RunningAggregate("sum", col("v")),
        "peak_ahead": RunningAggregate("max", col("v"), backward=True),
    }
    result = SeriesSpec.of(skewed, ["key"], ["t"]).running(skewed, aggregates)
    values = collect_by_key(skewed, "v")
    assert collect_by_key(result, "total") == {
        key: list(np.cumsum(series)) for key, series in values.items()
    }
    suffix_maxima = {
        key: [max(series[i:]) for i in range(len(series))]
        for key, series in values.items()
    }
    assert collect_by_key(result, "peak_ahead") == suffix_maxima


def test_totals_are_added_to_null_key_rows(skewed, any_series_length):
    result = SeriesSpec.of(skewed, ["key"], ["t"]).with_totals(
        skewed, {"n": count("*")}
    )
    assert collect_by_key(result, "n") == {
        key: [length] * length for key, length in LENGTHS.items()
    }


def test_table_without_partition_keys_is_one_series(spark, any_series_length):
    df = spark.range(30).select((col("id") * 7 % 30).alias("t"))
    assert column(SeriesSpec.of(df, [], ["t"]).number(df), "row_no", "t") == list(
        range(30)
    )


def test_hot_key_is_distributed_across_partitions(spark):
    df = spark.range(60_000).select(
        when(col("id") % 3 > 0, col("id") % 1000).otherwise(-1).alias("key"), "id"
    )
    with block_rows(spark, 500):
        lagged = SeriesSpec.of(df, ["key"], ["id"]).over(
            df, lambda w: {"last": lag("id").over(w)}, before=1
        )
    counts = lagged.groupBy(spark_partition_id()).agg(
        count(when(col("key") == -1, col("last"))).alias("hot")
    )
    hot_key_counts = [row.hot for row in counts.collect()]
    assert sum(hot_key_counts) == 19_999
    assert max(hot_key_counts) < 20_000 / 3


def test_only_long_series_are_materialized(spark, skewed, monkeypatch):
    with block_rows(spark, 10):
        series = SeriesSpec.of(skewed, ["key"], ["t"])
    materialized_keys = set()

    def spy_materialize(df):
        materialized_keys.update(key for (key,) in rows(df, "key"))
        return materialize(df)

    monkeypatch.setattr(series_module, "materialize", spy_materialize)
    result = series.with_totals(series.number(skewed), {"last": F.max("row_no")})
    assert collect_by_key(result, "last") == {
        key: [length - 1] * length for key, length in LENGTHS.items()
    }
    assert materialized_keys == {"hot"}


@pytest.mark.parametrize("how", ["inner", "left"])
def test_series_join_matches_dataframe_join(spark, skewed, any_series_length, how):
    models = spark.createDataFrame(
        [("hot", 1), ("hot", 2), ("short", 3), (None, 4)], "key string, model int"
    )
    assert rows(
        SeriesSpec.of(skewed, ["key"], ["t"]).join(skewed, models, how)
    ) == rows(skewed.join(models, "key", how))


def test_join_distributes_hot_key_without_broadcasting_right_side(spark):
    df = spark.range(6_000).select(
        when(col("id") % 3 > 0, col("id") % 100).otherwise(0).alias("key"), "id"
    )
    models = spark.range(100).toDF("key")
    with block_rows(spark, 100):
        series = SeriesSpec.of(df, ["key"], ["id"])
    with (
        setting(spark, "spark.sql.adaptive.enabled", False),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1),
    ):
        counts = (
            series.join(df, models)
            .groupBy(spark_partition_id())
            .agg(count_if(col("key") == 0).alias("hot"))
        )
        hot_key_counts = [row.hot for row in counts.collect()]
    assert sum(hot_key_counts) == 2_040
    assert max(hot_key_counts) < 2_040 / 2


def test_block_size_grows_to_limit_block_count(spark, monkeypatch):
    monkeypatch.setattr(series_module, "MAX_BLOCKS", 10)
    df = spark.range(1_000).select(
        least(floor(col("id") / 20), lit(30)).alias("key"), "id"
    )
    with block_rows(spark, 5):
        series = SeriesSpec.of(df, ["key"], ["id"])
    assert series.block_rows == 100
    assert rows(series.long_keys, "key") == [(30,)]


def test_leading_nulls_are_backfilled_by_fill_gaps_but_not_interpolation(
    spark, any_series_length
):
    df, series = make_single_series(spark, [None, 1.0, None, None, 4.0, None])
    assert column(interpolate_linear(df, series, ["v"]), "v", "t") == [
        None,
        1,
        2,
        3,
        4,
        4,
    ]
    assert column(fill_gaps(df, series, ["v"]), "v", "t") == [1, 1, 2, 3, 4, 4]


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.sampled_from([None, None, None, -3.0, 0.5, 8.0]), min_size=12, max_size=40
    )
)
def test_gap_filling_matches_pandas(spark, values):
    with block_rows(spark, 3):
        df, series = make_single_series(spark, values)
    filled = pd.Series(column(fill_gaps(df, series, ["v"]), "v", "t"), dtype=float)
    pd.testing.assert_series_equal(
        filled, pd.Series(values, dtype=float).interpolate(limit_direction="both")
    )


@pytest.mark.parametrize("beta", [None, 0.3])
def test_smoothing_matches_recurrence_across_blocks_and_batches(
    spark, any_series_length, beta
):
    values = [float(i * i % 17) for i in range(45)]
    level = values[0]
    trend = 0.0
    expected = [values[0]]
    for value in values[1:]:
        previous = level
        level = 0.05 * value + 0.95 * (level + trend)
        trend += (beta or 0) * (level - previous - trend)
        expected.append(level)

    model, (df, series) = Smoothing(0.05, beta), make_single_series(spark, values)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        assert column(model.along(df, series, "v"), "level", "t") == pytest.approx(
            expected
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    window = spark.range(1).select(lit(values).alias("history"))
    assert model(window, 2).first().forecast == pytest.approx(
        [level + trend, level + 2 * trend]
    )


def test_dedup_keeps_whole_rows_including_nulls(spark):
    df = spark.createDataFrame(
        [("k", 2, "late", 1), ("k", 1, None, 2)], "key string, t int, a string, b int"
    )
    assert rows(dedup_ordered(df, ["key"], ["t"])) == [("k", 1, None, 2)]
    assert rows(dedup_ordered(df, ["key"], ["t"], keep="last")) == [("k", 2, "late", 1)]


def test_null_safe_join_matches_null_keys(spark):
    left = spark.createDataFrame([(None, 1), ("x", 2)], "key string, a int")
    right = spark.createDataFrame([(None, 3)], "key string, b int")
    assert rows(join_null_safe(left, right, ["key"])) == [(None, 1, 3), ("x", 2, None)]


def test_top_n_applies_partial_limit_before_shuffle(skewed, capsys):
    top_n_per_key(skewed, ["key"], [desc("t")], 3).explain()
    assert "3, Partial" in capsys.readouterr().out

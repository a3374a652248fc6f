"""Unit tests for operators, including options that no catalog query uses."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    floor,
    lit,
    timestamp_millis,
    unix_millis,
    unix_seconds,
    when,
)

from siteseer.operators import (
    cleaning,
    collection,
    decomposition,
    metrics,
    placement,
    runs,
    sampling,
    scaling,
)
from siteseer.operators.collection import MetricSelection
from siteseer.operators.preparation import prepare_inference_table
from siteseer.operators.scoring import prepare_scored_table
from siteseer.operators.series import SeriesSpec
from siteseer.schema import LATENCY, SERVER_USAGE
from tests.builders import export, site
from tests.support import NAN, at, column, rows, table


def make_sequential_series(spark, length):
    df = spark.range(length).select(
        lit("k").alias("key"), col("id").alias("t"), (col("id") * 1.0).alias("v")
    )
    return df, SeriesSpec(("key",), ("t",))


def samples(spark, *points, labels=None):
    common = {"metric": "m", "cluster_id": "a", "label_set": labels or {}}
    return table(
        spark,
        "metric_samples",
        [common | {"ts": at(time), "sample_value": value} for time, value in points],
    )


def test_counter_rate_adds_post_reset_value_across_hour_boundary(spark):
    points_df = metrics.to_series_points(
        samples(spark, (3570, 10.0), (3590, 40.0), (3610, 5.0), (3670, 6.0)), "metric"
    )
    rates = rows(metrics.counter_rate(points_df), "ts", "samples", "resets", "rate")
    assert [rate[1:] for rate in rates] == [
        (1, 0, None),
        (2, 0, 1.5),
        (3, 1, 0.875),
        (1, 0, None),
    ]


def test_counter_rate_recovers_after_spike_in_dense_series(spark):
    millis = col("id") * 10
    value = when(col("id") == 5, 1e30).otherwise(millis / 500)
    dense_df = spark.range(200_000).select(
        lit("m").alias("metric"), timestamp_millis(millis).alias("ts"), value
    )
    rates_df = metrics.counter_rate(
        dense_df.toDF("metric", "ts", "sample_value")
    ).filter(unix_seconds("ts") > 60)
    assert rows(
        rates_df.select(
            "samples", "resets", F.round("rate", 9).alias("rate")
        ).distinct()
    ) == [(6_000, 0, 2)]


def test_align_to_step_forward_fills_until_sample_is_replaced_or_stale(spark):
    points_df = metrics.to_series_points(
        samples(spark, (3540, 1.0), (3601, 2.0), (3601, 3.0), (3620, NAN)), "metric"
    )
    aligned = rows(metrics.align_to_step(points_df, tolerance=90), "ts", "sample_value")
    assert aligned == [
        (at(3540 + 30 * step), value) for step, value in enumerate([1, 1, 1, 3, 3, 3])
    ]


def test_align_to_step_handles_dense_series_with_duplicate_timestamps(spark):
    millis = floor(col("id") / 2) * 7
    dense_df = spark.range(20_000).select(
        lit("m"), timestamp_millis(millis), col("id").cast("double")
    )
    aligned_df = metrics.align_to_step(
        dense_df.toDF("metric", "ts", "sample_value"), tolerance=60
    )
    result_df = aligned_df.select(
        unix_seconds("ts").alias("ts"),
        unix_millis("sample_ts").alias("own"),
        "sample_value",
    )
    last_sample = (69_993, 19_999)
    assert rows(result_df) == [
        (0, 0, 1),
        (30, 29_995, 8_571),
        (60, 59_997, 17_143),
        (90, *last_sample),
        (120, *last_sample),
    ]


def test_collect_telemetry_uses_samples_before_range_start(spark):
    selections = [
        MetricSelection("level", "m", {"zone": "x"}),
        MetricSelection("rate", "m", counter=True),
        MetricSelection("none", "z"),
    ]
    samples_df = samples(
        spark, (50, 0.0), (70, 10.0), (100, 40.0), (500, 99.0), labels={"zone": "x"}
    )
    wide_df = collection.collect_telemetry(
        samples_df, selections, step=60, start=at(120), end=at(180)
    )
    assert rows(wide_df, "ts", "level", "rate", "none") == [
        (at(120), 40, 1, None),
        (at(180), 40, None, None),
    ]


def test_strict_cast_parses_epoch_seconds_and_adds_missing_stream_columns(spark):
    raw_df = spark.createDataFrame(
        [("1735862400", "NaN", "x")], "ts string, node_cpu_usage string, other string"
    )
    typed_df = cleaning.cast_to_schema(raw_df)
    assert "other" not in typed_df.columns
    assert rows(typed_df, "ts", "node_cpu_usage", "pipeline_id", LATENCY) == [
        (at(0), None, None, None)
    ]
    with pytest.raises(
        PySparkException, match="node_cpu_usage cannot hold the value 4 GiB"
    ):
        cleaning.cast_to_schema(
            raw_df.withColumn("node_cpu_usage", lit("4 GiB"))
        ).collect()


def test_conform_to_schema_reports_all_mismatches(spark):
    invalid_df = (
        table(spark, "telemetry", []).drop("ts").withColumn(LATENCY, lit("slow"))
    )
    with pytest.raises(
        cleaning.SchemaError, match=f"ts is missing; {LATENCY} is string, not double"
    ):
        cleaning.conform_to_schema(invalid_df)


def test_quality_checks_report_cluster_exclusion_reason(spark):
    records = (
        export("enough", 10)
        + export("few", 9, every=40)
        + export("brief", 10, every=29.9)
    )
    records += [record | {"node_mem_usage": NAN} for record in export("blind", 10)]
    reasons_df = (
        prepare_inference_table(table(spark, "telemetry", records))
        .select("cluster_id", "reason")
        .distinct()
    )
    expected = {
        "enough": None,
        "few": "too few times",
        "brief": "span too short",
        "blind": "missing values",
    }
    assert dict(rows(reasons_df)) == expected


@pytest.mark.parametrize(("zero_idle", "idle_usage"), [(False, 2.0), (True, 0.0)])
def test_idle_rows_have_zero_qos_and_optionally_zero_server_usage(
    spark, zero_idle, idle_usage
):
    scored_df = prepare_scored_table(
        table(spark, "telemetry", export("a", 3)[:-1]), zero_idle=zero_idle
    )
    assert column(scored_df, "pipeline_id", "ts") == ["p", "p", "0"]
    assert column(scored_df, "qos", "ts") == pytest.approx([0, 0.25 + 0.075 / 0.398, 0])
    assert column(scored_df, SERVER_USAGE[0], "ts") == [2, 2, idle_usage]


@pytest.mark.parametrize(
    ("length", "sizes"), [(10, (7, 1, 2)), (100, (72, 8, 20)), (1, (0, 0, 1))]
)
def test_chronological_split_sizes(spark, length, sizes):
    split_names = column(
        sampling.split_chronological(*make_sequential_series(spark, length)),
        "split_name",
        "t",
    )
    assert (
        split_names == ["train"] * sizes[0] + ["val"] * sizes[1] + ["test"] * sizes[2]
    )


@pytest.mark.parametrize(
    ("split", "spans"),
    [
        (sampling.Split(), [("test", 70, 99), ("train", 0, 69), ("val", 60, 79)]),
        (
            sampling.Split(sizes=(30, 10, 20)),
            [("test", 30, 59), ("train", 0, 29), ("val", 20, 39)],
        ),
    ],
)
def test_validation_and_test_splits_include_lookback_window(spark, split, spans):
    df, series = make_sequential_series(spark, 100)
    splits_df = sampling.split_with_lookback(series.number(df), 10, split)
    assert (
        rows(
            splits_df.groupBy("split_name").agg(
                F.min("t").alias("first"), F.max("t").alias("last")
            )
        )
        == spans
    )


def test_sliding_window_and_next_step_sample_counts(spark):
    df, series = make_sequential_series(spark, 25)
    windows = rows(
        sampling.build_sliding_windows(df, series, col("v"), 10, 3), "history", "future"
    )
    assert (len(windows), windows[0]) == (13, (list(range(10)), [10, 11, 12]))
    split_names = column(
        sampling.next_step_samples(df, series, ["v"], "v"), "split_name", "t"
    )
    assert split_names == ["train"] * 12 + ["val"] * 3


def test_moving_average_trend_uses_edge_padding(spark):
    df = spark.createDataFrame(
        [("k", 0, 1.0), ("k", 1, 2.0), ("k", 2, 6.0)], "key string, t int, v double"
    )
    series = SeriesSpec(("key",), ("t",))
    expected = pytest.approx([4 / 3, 3, 14 / 3])
    assert (
        column(decomposition.decompose_series(df, series, ["v"], [3]), "v_trend", "t")
        == expected
    )
    assert decomposition.trend_matrix(3, 3) @ [1, 2, 6] == expected
    with pytest.raises(ValueError, match="odd"):
        decomposition.decompose_series(df, series, ["v"], [4])


def test_dominant_lags_are_multiples_of_signal_period(spark):
    wave = np.sin(np.arange(96) * np.pi / 6).tolist()
    windows_df = spark.createDataFrame(
        [(wave,), ([3.0] * 96,)], "history array<double>"
    )
    ((lags, weights, weighted_sum),) = decomposition.dominant_lags(windows_df).collect()
    assert (lags, weights, weighted_sum) == (
        [12, 24, 36, 48],
        pytest.approx([0.25] * 4),
        pytest.approx(wave),
    )


def test_standard_scaler_uses_population_stddev_and_is_invertible(spark):
    train_df = spark.createDataFrame([(1.0, 7.0), (3.0, 7.0)], "a double, b double")
    fitted_scaler = scaling.StandardScaler.fit(train_df, ["a", "b"])
    scaler = scaling.StandardScaler.from_frame(fitted_scaler.to_frame(spark))
    scaled_df = scaler.transform(
        spark.createDataFrame([(5.0, 9.0)], "a double, b double")
    )
    assert rows(scaled_df) == [(3, 2)]
    assert rows(scaler.inverse(scaled_df)) == [(5, 9)]
    assert rows(scaler.inverse(scaled_df, ["b"])) == [(3, 9)]


@pytest.mark.parametrize("subtract_last", [False, True])
def test_instance_normalisation_is_invertible(spark, subtract_last):
    windows_df = spark.createDataFrame(
        [([1.0, 5.0, 9.0],), ([0.1] * 3,)], "history array<double>"
    )
    normalised_df = scaling.instance_norm(
        windows_df, 3, subtract_last, weight=2.0, bias=0.5
    )
    for row in normalised_df.withColumn(
        "back", scaling.instance_denorm("normalised", 2.0, 0.5)
    ).collect():
        assert row.back == pytest.approx(row.history)
        assert row.normalised[2 if subtract_last else 1] == 0.5


def test_feature_modes_put_target_last():
    assert scaling.select_features(["y", "a"], "y", "all_to_all") == (
        ["a", "y"],
        ["a", "y"],
    )
    assert scaling.select_features(["y", "a"], "y", "all_to_target") == (
        ["a", "y"],
        ["y"],
    )
    assert scaling.select_features(["y", "a"], "y", "target_only") == (["y"], ["y"])


def test_one_hot_encodes_unknown_values_as_all_zeros(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",), (None,)], "node string")
    vocabulary = scaling.fit_vocabulary(df.filter("node < 'c'"), "node")
    encoded = rows(
        scaling.one_hot_columns(df, "node", vocabulary), "node", "node_a", "node_b"
    )
    assert encoded == [(None, 0, 0), ("a", 1, 0), ("b", 0, 1), ("c", 0, 0)]
    with pytest.raises(ValueError, match="sparse"):
        scaling.one_hot_columns(df, "node", vocabulary, max_width=1)


def test_is_among_earliest_flags_exact_fraction_despite_ties(spark):
    df = spark.range(90_001).select((col("id") * 7919 % 1000).alias("t"), "id")
    flags = column(
        df.withColumn("early", scaling.is_among_earliest(df, ["t", "id"], 0.7)),
        "early",
        ["t", "id"],
    )
    assert flags == [True] * 63_000 + [False] * 27_001


@pytest.mark.parametrize(("names", "successors"), [("abcdef", "bcdefa"), ("a", "a")])
def test_next_site_wraps_around(spark, any_series_length, names, successors):
    sites_df = table(
        spark, "sites", [site(name, position) for position, name in enumerate(names)]
    )
    assert column(
        placement.next_site(placement.get_worker_sites(sites_df)),
        "next_site",
        "cluster_id",
    ) == list(successors)


def test_find_worst_cluster_picks_first_on_tie_and_ignores_zero_latency(spark):
    records = [("tie", "b", 0.3), ("tie", "a", 0.3), ("zero", "a", 0.0)]
    latencies_df = spark.createDataFrame(
        records, "app string, cluster_id string, latency double"
    )
    worst_df = placement.find_worst_cluster(
        placement.number_clusters(latencies_df, ["app"]),
        latencies_df.select("app").distinct(),
    )
    assert rows(worst_df) == [("tie", 0.3, "a", 0), ("zero", 0, "None", -1)]


def test_search_runs_applies_custom_filters_ordering_and_limit(spark):
    records = [
        {
            "run_id": f"{name}{i}",
            "experiment": name,
            "start_time": 1000 * i,
            "end_time": -i,
        }
        for name in "xy"
        for i in range(9)
    ]
    runs_df = table(spark, "tracker_runs", records)
    is_even = col("end_time") % 2 == 0
    result_df = runs.search_runs(
        runs_df, ["y"], is_even, 8, order_by=[desc("end_time")], limit=2, now_ms=10_000
    )
    assert rows(result_df, "result_no", "run_id") == [(1, "y4"), (2, "y6")]


def test_counter_rate_with_reset_ignores_spike_outside_window(spark):
    samples_df = samples(
        spark, (0, 0.0), (15, 1.8e19), (30, 3.0), (640, 10.0), (660, 40.0), (680, 5.0)
    )
    assert (
        column(
            metrics.counter_rate(metrics.to_series_points(samples_df, "metric")),
            "rate",
            "ts",
        )[-1]
        == 0.875
    )


@pytest.mark.parametrize(
    ("pattern", "matches"),
    [("mx?", 1), ("x|m", 1), ("x*m", 1), ("(?i)M", 1), ("mx", 0)],
)
def test_prefix_pushdown_preserves_regex_matches(spark, pattern, matches):
    assert metrics.select_metrics(samples(spark, (0, 1.0)), pattern).count() == matches

"""Tests for physical plan properties that affect scalability: shuffles, joins, column pruning and filter pushdown."""

from __future__ import annotations

import re

import pytest

from siteseer.operators.placement import recommend_migrations
from siteseer.operators.preparation import prepare_inference_table
from siteseer.plans import get_query_catalog
from siteseer.schema import LATENCY
from siteseer.sources.tables import read_table, read_tables

SINGLE_SHUFFLE_JVM_QUERIES = [
    "app_timeline_merge",
    "decoder_inputs",
    "forecast_dlinear",
    "forecast_linear",
    "forecast_naive",
    "forecast_nlinear",
    "migration_history",
    "multiscale_decompose",
    "node_memory_used",
    "rolling_backtest",
    "seq2seq_windows",
    "series_gap_fill",
    "video_stream_qos",
    "window_instance_norm",
    "window_patches",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("name", SINGLE_SHUFFLE_JVM_QUERIES)
def test_short_series_queries_use_one_shuffle_and_no_python_udfs(
    spark, odd_dir, plan_of, name
):
    plan = plan_of(get_query_catalog()[name](spark, str(odd_dir)))
    assert count_shuffles(plan) == 1
    assert not re.search("Python|InArrow|SinglePartition", plan)


def test_prepare_inference_table_uses_one_shuffle(spark, odd_dir, plan_of):
    assert (
        count_shuffles(
            plan_of(
                prepare_inference_table(read_table(spark, str(odd_dir), "telemetry"))
            )
        )
        == 1
    )


def test_migration_plan_prunes_columns_and_pushes_down_filters(spark, odd_dir, plan_of):
    plan = plan_of(
        recommend_migrations(
            *read_tables(spark, str(odd_dir), "telemetry", "sites", "deployed_services")
        )
    )
    assert (
        f"ReadSchema: struct<app:string,run_at:timestamp,cluster_id:string,{LATENCY}:double>"
        in plan
    )
    assert f"LessThanOrEqual({LATENCY}," in plan
    assert not re.search("CartesianProduct|NestedLoop", plan)


@pytest.mark.parametrize(
    "name", ["latest_run_lookup", "metric_step_align", "counter_rate"]
)
def test_as_of_lookups_avoid_joins(spark, odd_dir, plan_of, name):
    assert "Join" not in plan_of(get_query_catalog()[name](spark, str(odd_dir)))


def test_metric_pattern_literal_prefix_is_pushed_down(spark, odd_dir, plan_of):
    plan = plan_of(get_query_catalog()["metric_select_recent"](spark, str(odd_dir)))
    assert "StringStartsWith(metric,pipelines_status_)" in plan

"""Command-line interface: list jobs and queries, run a predefined query, or run a job from a JSON configuration."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Mapping, Sequence
from pathlib import Path

from siteseer.config import call_with_config
from siteseer.jobs import (
    archive,
    checkpoints,
    cluster_models,
    datasets,
    ingest,
    latency_models,
    latency_selection,
    linear_models,
    model_drift,
    neural_models,
    planning,
    publishing,
    retention,
    training_cycle,
    window_store,
)
from siteseer.plans import get_query_catalog
from siteseer.session import build_session
from siteseer.streaming import landing, placement, runs, telemetry
from siteseer.streaming.runner import StreamJob

JOBS = {
    job.__name__: job
    for job in (
        ingest.collect_snapshot,
        ingest.audit_headers,
        ingest.load_exports,
        ingest.salvage_exports,
        ingest.backfill_dumps,
        ingest.load_telemetry,
        archive.score_and_archive,
        archive.merge_batches,
        archive.export_model_input,
        datasets.build_inference_table,
        datasets.build_global_dataset,
        datasets.scale_per_key,
        datasets.encode_nodes,
        datasets.build_next_step_samples,
        cluster_models.train_cluster_models,
        cluster_models.promote_cluster_models,
        cluster_models.roll_out_cluster_models,
        cluster_models.fetch_cluster_models,
        cluster_models.predict_cluster_quality,
        cluster_models.evaluate_cluster_models,
        training_cycle.run_training_cycle,
        retention.plan_retention,
        linear_models.fit_linear,
        linear_models.fit_centred_linear,
        linear_models.fit_decomposed_linear,
        linear_models.fit_lag_regression,
        linear_models.promote_linear_models,
        linear_models.publish_node_forecasts,
        neural_models.train_neural_forecaster,
        neural_models.forecast_nodes,
        neural_models.publish_neural_forecasts,
        checkpoints.save_checkpoints,
        checkpoints.replay_checkpoints,
        window_store.extend_window_store,
        window_store.train_due_models,
        model_drift.review_model_drift,
        latency_models.train_latency_model,
        latency_models.forecast_exports,
        latency_selection.select_latency_model,
        publishing.publish_into_runs,
        publishing.publish_observed_latency,
        publishing.publish_forecast_latency,
        publishing.publish_node_scores,
        planning.plan_from_exports,
        planning.plan_from_forecasts,
        planning.plan_with_selected_model,
        planning.run_reactive_cycles,
        planning.run_proactive_cycles,
        planning.decide_pending_runs,
        planning.recommend_hosts,
        telemetry.ingest_exports,
        telemetry.track_cluster_cpu,
        telemetry.track_cluster_latency,
        telemetry.forecast_latency,
        placement.track_placement,
        landing.decide_landed_files,
        runs.handle_once,
        runs.await_results,
        runs.audit_decisions,
    )
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="siteseer", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="describe the jobs and queries")
    query_parser = subparsers.add_parser(
        "query", help="run a query over a folder of tables"
    )
    query_parser.add_argument("name", choices=get_query_catalog(), metavar="name")
    query_parser.add_argument("folder")
    job_parser = subparsers.add_parser("job", help="run a job")
    job_parser.add_argument("name", choices=JOBS, metavar="name")
    job_parser.add_argument(
        "config", type=Path, help="a JSON file with the job's parameters"
    )
    for subparser in (query_parser, job_parser):
        subparser.add_argument(
            "--result",
            help="write the result to this new Parquet folder instead of showing it",
        )
    return parser


def _print_summaries(title: str, functions: Mapping[str, Callable]) -> None:
    print(title)
    for name, function in functions.items():
        print(f"  {name:30}{inspect.getdoc(function).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        _print_summaries("Jobs", JOBS)
        _print_summaries("Queries", get_query_catalog())
        return

    spark = build_session(f"siteseer {args.name}")
    if args.command == "query":
        result = get_query_catalog()[args.name](spark, args.folder)
    else:
        result = call_with_config(
            JOBS[args.name], json.loads(args.config.read_text(encoding="utf-8"))
        )
    if isinstance(result, StreamJob):
        result = result.finish()
    if args.result:
        result.write.parquet(args.result)
    else:
        result.show(truncate=40)

"""Command-line interface with one subcommand per job."""

from __future__ import annotations

import argparse
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from shelfcast.errors import InputError
from shelfcast.operators.boosting import CROSS_VALIDATION, FINAL, Boosting
from shelfcast.plans import cycles, refresh, saved_model
from shelfcast.plans.audit import audit_leakage
from shelfcast.plans.forecast import forecast_planned_days
from shelfcast.plans.ingest import ingest_folder
from shelfcast.plans.prepare import prepare_panel
from shelfcast.plans.stages import STAGES, Run
from shelfcast.queries.catalog import all_queries
from shelfcast.session import get_session
from shelfcast.sources.keyed_table import keyed_table_exists
from shelfcast.sources.refreshable import RefreshableTable
from shelfcast.sources.sinks import write_csv, write_parquet
from shelfcast.streaming.catalog import STREAMS, open_stream

Command = Callable[[SparkSession, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command given in ``argv``, print the first rows of its result and return the exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shelfcast").setLevel(logging.INFO)
    try:
        options.command(get_session(options.master), options).show(truncate=False)
    except InputError as error:
        print(f"shelfcast: {error}", file=sys.stderr)
        return 1
    return 0


def _run_pipeline(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Run the five stages in order, skipping completed ones, or run only the stage given by --stage."""
    cv_settings = _build_boosting_settings(options, options.cv_trees)
    final_settings = _build_boosting_settings(options, options.trees)
    run = Run(
        spark,
        options.raw,
        options.output,
        cv_settings,
        final_settings,
        options.extra_columns,
        options.repair_gaps,
    )
    if options.stage is None:
        return run.resume()
    run.run_stage(options.stage)
    return run.result(options.stage)


def _forecast(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Forecast the planned days from the panel and features saved by the run command."""
    panel_path, features_path = _require_current_paths(spark, options)
    settings = _build_boosting_settings(options, options.trees)
    return forecast_planned_days(
        spark,
        options.raw,
        panel_path,
        features_path,
        f"{options.output}/forecasts",
        settings,
    )


def _train(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Fit the boosted model on all features saved by the run command, and save it for the score command."""
    paths = *_require_current_paths(spark, options), f"{options.output}/model"
    model = saved_model.train_model(
        spark, *paths, _build_boosting_settings(options, options.trees)
    )
    return model.importances(spark).orderBy("importance", ascending=False)


def _audit(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Report which features saved by the run command leak data unavailable one forecast horizon earlier."""
    report = audit_leakage(
        spark, *_require_current_paths(spark, options), f"{options.output}/leakage"
    )
    return report.orderBy(report["n_changed"].desc(), "feature")


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Predict the new days in the feed using the model saved by the train command."""
    return saved_model.score_feed(
        spark, options.raw, f"{options.output}/model", f"{options.output}/scored"
    )


def _cycles(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Update the panel and archive forecasts for each unprocessed feed week, then score all issued forecasts."""
    return cycles.run_weekly_cycles(spark, options.raw, f"{options.output}/cycles")


def _ingest(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Parse a folder of uploaded CSV files into typed rows and count the quarantined rows by reason."""
    return (
        ingest_folder(spark, options.raw, options.output)
        .quarantine.groupBy("reason")
        .count()
    )


def _refresh(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Apply the store feed to a saved table, initializing the table from the export if it does not exist."""
    raw_dir = options.raw
    path = f"{options.output}/current_{options.table}"
    if options.table == "facts":
        if not keyed_table_exists(spark, path):
            refresh.save_facts(spark, raw_dir, path)
        return (
            refresh.merge_feed(spark, raw_dir, path, f"{path}_unkeyed")
            .groupBy("outcome")
            .count()
        )
    is_new = not RefreshableTable.lies_at(spark, path)
    if options.table == "panel":
        if is_new:
            prepare_panel(spark, raw_dir, path, refreshable=True)
        return (
            refresh.refresh_panel(spark, raw_dir, path, f"{path}_changes")
            .groupBy("change_type")
            .count()
        )
    if is_new:
        refresh.save_history_features(spark, raw_dir, path)
    return (
        refresh.refresh_features(spark, raw_dir, path, f"{path}_changes")
        .groupBy("change_type")
        .count()
    )


def _stream(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Process the files currently available, or keep polling for new ones with --every."""
    stream = open_stream(
        spark,
        options.name,
        options.raw,
        f"{options.output}/{options.name}",
        options.files_per_batch,
    )
    stream.start(options.every).awaitTermination()
    return stream.result()


def _query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    """Save the result of a named query."""
    result = write_parquet(
        all_queries()[options.name](spark, options.raw),
        f"{options.output}/{options.name}",
    )
    if options.csv:
        write_csv(result, f"{options.output}/{options.name}.csv")
    return result


def _require_current_paths(
    spark: SparkSession, options: argparse.Namespace
) -> tuple[str, str]:
    """Return the panel and feature paths, requiring both to be up to date with the raw tables and options."""
    run = Run(
        spark,
        options.raw,
        options.output,
        extra_columns=options.extra_columns,
        repair_gaps=options.repair_gaps,
    )
    run.require("build_features")
    return run.result_path("prepare_panel"), run.result_path("build_features")


def _build_boosting_settings(options: argparse.Namespace, n_trees: int) -> Boosting:
    return Boosting(trees=n_trees, depth=options.depth, rate=options.rate)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shelfcast", description="Demand forecasting for panels of daily series."
    )
    parser.add_argument(
        "--master", help="Spark master URL; by default that of the environment"
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.add_argument("--raw", required=True, help="folder of the input")
        subparser.add_argument("--output", required=True, help="folder for the results")
        subparser.set_defaults(command=command)
        return subparser

    run_parser = add_command("run", _run_pipeline)
    forecast_parser = add_command("forecast", _forecast)
    train_parser = add_command("train", _train)
    run_parser.add_argument(
        "--stage", choices=STAGES, help="run only this stage, even if it is finished"
    )
    run_parser.add_argument(
        "--cv-trees",
        type=int,
        default=CROSS_VALIDATION.trees,
        help="trees in each validation fold",
    )
    for pipeline_parser in (
        run_parser,
        forecast_parser,
        train_parser,
        add_command("audit", _audit),
    ):
        pipeline_parser.add_argument(
            "--extra-columns",
            action="store_true",
            help="model further numeric input columns",
        )
        pipeline_parser.add_argument(
            "--repair-gaps",
            action="store_true",
            help="fill outages and unusable sales figures",
        )
    for model_parser in (run_parser, forecast_parser, train_parser):
        model_parser.add_argument(
            "--trees", type=int, default=FINAL.trees, help="trees in the final model"
        )
        model_parser.add_argument(
            "--depth", type=int, default=FINAL.depth, help="depth of each tree"
        )
        model_parser.add_argument(
            "--rate", type=float, default=FINAL.rate, help="learning rate"
        )
    add_command("score", _score)
    add_command("cycles", _cycles)
    add_command("ingest", _ingest)
    add_command("refresh", _refresh).add_argument(
        "table", choices=("facts", "panel", "features")
    )
    stream_parser = add_command("stream", _stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--every", help='interval between batches, such as "5 minutes"'
    )
    stream_parser.add_argument(
        "--files-per-batch", type=int, help="most new files that one batch takes"
    )
    query_parser = add_command("query", _query)
    query_parser.formatter_class = argparse.RawDescriptionHelpFormatter
    query_parser.epilog = "\n".join(
        f"{name}\n    {query_fn.__doc__}" for name, query_fn in all_queries().items()
    )
    query_parser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of the queries below"
    )
    query_parser.add_argument(
        "--csv", action="store_true", help="also write headed CSV"
    )
    return parser

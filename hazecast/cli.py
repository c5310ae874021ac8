"""Build features, train the 24-hour PM2.5 forecaster and serve its forecasts."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from hazecast.errors import HazecastError
from hazecast.models.forecaster import Boosting
from hazecast.operators.folds import N_FOLDS
from hazecast.operators.periods import (
    BACKFILL_CHUNKS,
    CHUNK_DAYS,
    LIVE_DAYS,
    Chunks,
    Period,
)
from hazecast.plans.features import FEATURE_CONTEXT_ROWS
from hazecast.plans.ingestion import (
    backfill,
    refresh,
    normalize_and_quarantine_readings,
    validate_and_quarantine_responses,
)
from hazecast.plans.monitoring import compute_forecast_accuracy
from hazecast.plans.serving import serve
from hazecast.plans.training import read_model_history, train_from_table
from hazecast.queries import (
    audits,
    features,
    inputs,
    series,
    serving,
    streams,
    tables,
    training,
)
from hazecast.queries.common import (
    load_readings_and_weather,
    streamed_readings,
    streamed_responses,
    load_parsed_responses,
)
from hazecast.session import get_spark
from hazecast.sources.tables import read_raw, stream_table
from hazecast.storage.workspace import FEATURE_TABLE, Workspace
from hazecast.streaming.features import (
    maintain_features,
    maintain_features_from_responses,
    maintain_pivot,
)
from hazecast.streaming.ingest import (
    enrich_with_weather,
    ingest_responses,
    upsert_batches,
)
from hazecast.streaming.runner import HOURLY
from hazecast.streaming.serving import (
    maintain_conditions,
    maintain_forecasts,
    maintain_risk_alerts,
)
from hazecast.streaming.unattended import FORECAST_LOG, Unattended

log = logging.getLogger(__name__)

SOURCES = ("responses", "readings")

# Job name -> (job function, streaming source tables, lookup tables).
STREAMS = {
    "responses": (ingest_responses, ["measurement_payloads"], ["sensors"]),
    "batches": (upsert_batches, ["history_batches"], []),
    "weather": (enrich_with_weather, ["pm25_series", "weather_hours"], []),
    "pivot": (maintain_pivot, ["readings"], []),
    "features": (maintain_features, ["readings"], ["weather_hours"]),
    "response-features": (
        maintain_features_from_responses,
        ["measurement_payloads", "weather_payloads"],
        ["sensors"],
    ),
    "conditions": (maintain_conditions, ["readings"], []),
    "alerts": (maintain_risk_alerts, ["pm25_series"], []),
    "forecasts": (maintain_forecasts, ["station_history"], []),
}


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the built-in queries, keyed by name."""
    return {
        name: function
        for module in (
            inputs,
            series,
            features,
            tables,
            training,
            serving,
            audits,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _build_workspace(spark: SparkSession, args: argparse.Namespace) -> Workspace:
    return Workspace(
        spark, args.workspace, args.table, args.table_version, args.partition_by
    )


def _build_boosting_params(args: argparse.Namespace) -> Boosting:
    return Boosting(
        **{field.name: getattr(args, field.name) for field in fields(Boosting)}
    )


def _run_features(spark: SparkSession, args: argparse.Namespace) -> None:
    workspace = _build_workspace(spark, args)
    chunks = Chunks(args.as_of, args.chunks, args.chunk_days)
    if args.source == "responses":
        live_period = (
            Period.until(args.as_of)
            if args.context_rows
            else Period.ending(args.as_of, args.days)
        )
        readings, weather = load_parsed_responses(
            workspace, args.data, chunks.period if args.backfill else live_period
        )
    else:
        readings, weather = load_readings_and_weather(spark, args.data)
    weather = None if args.no_weather else weather
    if args.backfill:
        backfill(readings, weather, workspace, chunks)
    else:
        refresh(readings, weather, workspace, args.as_of, args.days, args.context_rows)


def _run_screen(spark: SparkSession, args: argparse.Namespace) -> None:
    workspace = _build_workspace(spark, args)
    read_table = partial(read_raw, spark, args.data)
    if args.source == "responses":
        validate_and_quarantine_responses(
            read_table("measurement_payloads"),
            read_table("weather_payloads"),
            workspace,
        )
    else:
        normalize_and_quarantine_readings(read_table("readings"), workspace)
    path = workspace.quarantine_path(args.source)
    log.info(
        "Set %d %s aside in %s.", spark.read.parquet(path).count(), args.source, path
    )


def _run_train(spark: SparkSession, args: argparse.Namespace) -> None:
    gap = timedelta(hours=args.gap_hours)
    train_from_table(
        _build_workspace(spark, args), _build_boosting_params(args), args.folds, gap
    ).show(vertical=True)


def _run_serve(spark: SparkSession, args: argparse.Namespace) -> None:
    serve(_build_workspace(spark, args), args.assume_weather)["forecasts"].show()


def _run_models(spark: SparkSession, args: argparse.Namespace) -> None:
    read_model_history(_build_workspace(spark, args)).orderBy(
        "version", ascending=False
    ).show()


def _run_accuracy(spark: SparkSession, args: argparse.Namespace) -> None:
    workspace = _build_workspace(spark, args)
    metrics = compute_forecast_accuracy(
        workspace.table(FORECAST_LOG).read(),
        workspace.feature_table().read(),
        args.as_of,
    )
    workspace.write_report("accuracy", metrics).orderBy(
        "model_version", ascending=False
    ).show()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    job, source_tables, lookup_tables = STREAMS[args.job]
    sources = [
        stream_table(spark, args.data, name, args.files_per_batch)
        for name in source_tables
    ]
    sources += [partial(read_raw, spark, args.data, name) for name in lookup_tables]
    job(*sources, _build_workspace(spark, args), every=args.every).awaitTermination()


def _run_unattended(spark: SparkSession, args: argparse.Namespace) -> None:
    build_updater = (
        streamed_responses if args.source == "responses" else streamed_readings
    )
    updater = build_updater(
        _build_workspace(spark, args), args.data, args.files_per_batch
    )
    Unattended(
        updater,
        timedelta(hours=args.retrain_hours),
        _build_boosting_params(args),
        args.folds,
    ).run(args.every)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result = available_queries()[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def _shared_options() -> tuple[argparse.ArgumentParser, ...]:
    data_opts, workspace_opts, train_opts, stream_opts = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    data_opts.add_argument("--data", required=True, help="folder of the input tables")

    workspace_opts.add_argument(
        "--workspace", required=True, help="folder for tables, models and reports"
    )
    workspace_opts.add_argument(
        "--table", default=FEATURE_TABLE, help="name of the feature table"
    )
    workspace_opts.add_argument(
        "--table-version", type=int, default=1, help="version of the feature table"
    )
    workspace_opts.add_argument(
        "--partition-by", choices=("day", "month"), default="day", help="for new tables"
    )

    train_opts.add_argument(
        "--folds",
        type=int,
        default=N_FOLDS,
        help="validation folds; 0 skips validation",
    )
    for field in fields(Boosting):
        flag = "--" + field.name.replace("_", "-")
        train_opts.add_argument(
            flag,
            type=type(field.default),
            default=field.default,
            help="default: %(default)s",
        )

    stream_opts.add_argument(
        "--every", default=HOURLY, help="interval between batches; default: %(default)s"
    )
    stream_opts.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="read the available input and stop",
    )
    stream_opts.add_argument(
        "--files-per-batch", type=int, help="most input files in one batch"
    )
    return data_opts, workspace_opts, train_opts, stream_opts


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    data_opts, workspace_opts, train_opts, stream_opts = _shared_options()
    parser = argparse.ArgumentParser(prog="hazecast", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, summary: str, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(run=handler)
        return subparser

    features_cmd = add_command(
        "features",
        _run_features,
        "refresh the feature table, or backfill it",
        data_opts,
        workspace_opts,
    )
    features_cmd.add_argument(
        "--backfill",
        action="store_true",
        help="build the whole history instead of the live period",
    )
    features_cmd.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )
    features_cmd.add_argument(
        "--no-weather",
        action="store_true",
        help="leave out weather and the interactions",
    )
    features_cmd.add_argument(
        "--days", type=int, default=LIVE_DAYS, help="length of the live period"
    )
    features_cmd.add_argument(
        "--context-rows",
        type=int,
        default=0,
        help=f"earlier rows; {FEATURE_CONTEXT_ROWS} fill every window",
    )
    features_cmd.add_argument(
        "--chunks", type=int, default=BACKFILL_CHUNKS, help="number of backfill chunks"
    )
    features_cmd.add_argument(
        "--chunk-days", type=int, default=CHUNK_DAYS, help="length of a backfill chunk"
    )

    screen_cmd = add_command(
        "screen",
        _run_screen,
        "copy unusable input to the quarantine folder",
        data_opts,
        workspace_opts,
    )
    for cmd in (features_cmd, screen_cmd):
        cmd.add_argument(
            "--source", choices=SOURCES, default=SOURCES[0], help="default: %(default)s"
        )

    train_cmd = add_command(
        "train",
        _run_train,
        "validate, fit and publish the next model version",
        workspace_opts,
        train_opts,
    )
    train_cmd.add_argument(
        "--gap-hours",
        type=float,
        default=0,
        help="hours left out before each test block",
    )
    serve_cmd = add_command(
        "serve",
        _run_serve,
        "write forecasts, current conditions and chart data",
        workspace_opts,
    )
    serve_cmd.add_argument(
        "--assume-weather",
        action="store_true",
        help="use defaults for measures a station lacks",
    )
    add_command(
        "models",
        _run_models,
        "list the model versions with their scores",
        workspace_opts,
    )

    stream_cmd = add_command(
        "stream",
        _run_stream,
        "keep one table current from a stream",
        data_opts,
        workspace_opts,
        stream_opts,
    )
    stream_cmd.add_argument("job", choices=STREAMS)
    summary = "refresh, retrain and forecast as input arrives"
    unattended_cmd = add_command(
        "unattended",
        _run_unattended,
        summary,
        data_opts,
        workspace_opts,
        train_opts,
        stream_opts,
    )
    unattended_cmd.add_argument(
        "--retrain-hours",
        type=float,
        default=24,
        help="age at which a model is replaced",
    )
    unattended_cmd.add_argument(
        "--source", choices=SOURCES, default="readings", help="default: %(default)s"
    )
    accuracy_cmd = add_command(
        "accuracy",
        _run_accuracy,
        "score the logged forecasts of each model version",
        workspace_opts,
    )
    accuracy_cmd.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="default: now",
    )

    query_cmd = add_command("query", _run_query, "run a ready-made query", data_opts)
    query_cmd.add_argument(
        "name", choices=available_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_cmd.add_argument(
        "--output",
        help="new Parquet folder for the result; default: show the first rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("hazecast").setLevel(logging.INFO)
    try:
        args.run(get_spark(), args)
    except HazecastError as error:
        log.error("%s", error)
        return 1
    return 0

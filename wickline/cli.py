"""Run the services and the ready-made jobs from the command line."""

from __future__ import annotations

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from wickline.functions.clock import EXCHANGE_ZONE
from wickline.functions.topics import SIGNAL_TOPIC, TOPIC_SUFFIX
from wickline.operators.responses import LOOKBACK_SECONDS, POLL_SECONDS, RESOLUTION
from wickline.plans import (
    delivery,
    history,
    ingestion,
    reports,
    research,
    signals,
    streams,
)
from wickline.schemas import DAY, RESPONSE_SCHEMA
from wickline.session import build_session
from wickline.sources.brokers import open_broker
from wickline.sources.database import DEFAULT_TABLE, SignalDatabase
from wickline.sources.endpoints import is_live
from wickline.sources.exchange import Exchange
from wickline.sources.tables import ROWS_PER_FILE, DailyTable, SignalTable
from wickline.strategy import Strategy
from wickline.streaming.change_alerts import SignalChangeAlertSink
from wickline.streaming.ingestion import IngestionService, Poller
from wickline.streaming.signal_service import (
    SignalService,
    Sink,
    deliver_backlog,
    to_database,
    to_table,
    to_topic,
)
from wickline.workspace import Folder

# Symbols to track when none are specified.
DEFAULT_SYMBOLS = ("BTCIRT", "USDTIRT", "ETHIRT", "ETCIRT", "SHIBIRT")

_BROKER_HELP = "kafka://host:port, or a folder"


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.command == "jobs":
        for name, job in get_jobs().items():
            print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")
    else:
        spark = SparkSession.getActiveSession() or build_session(master=options.master)
        options.run(spark, options)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the built-in jobs, keyed by name."""
    return {
        name: function
        for module in (
            ingestion,
            history,
            signals,
            delivery,
            streams,
            reports,
            research,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def _run_job(spark: SparkSession, options: argparse.Namespace) -> None:
    job = get_jobs()[options.job]
    parameters = inspect.signature(job).parameters
    job_kwargs = {}
    for name, raw_value in options.set:
        if name not in parameters:
            raise SystemExit(f"{options.job} has no setting {name}")
        parse = {int: int, datetime: datetime.fromisoformat}.get(
            type(parameters[name].default), str
        )
        job_kwargs[name] = parse(raw_value)
    if options.output is None:
        job(spark, options.data_dir, **job_kwargs).show(truncate=False)
    elif "output" in parameters:
        job(spark, options.data_dir, options.output, **job_kwargs)
    else:
        Folder(spark, options.output).publish(
            job(spark, options.data_dir, **job_kwargs)
        )


def _fetch(spark: SparkSession, options: argparse.Namespace) -> None:
    exchange = Exchange(
        spark, options.endpoint, options.symbols, options.resolution, options.zone
    )
    exchange.read_history(options.start, options.end).write.parquet(options.output)


def _ingest(spark: SparkSession, options: argparse.Namespace) -> None:
    if is_live(options.source):
        responses_df = Exchange(
            spark, options.source, options.symbols, options.resolution
        ).poll()
    else:
        responses_df = spark.readStream.schema(RESPONSE_SCHEMA).parquet(options.source)
    broker = open_broker(spark, options.target)
    service = IngestionService(spark, options.recovery, broker, options.zone)
    service.start(responses_df, options.every).awaitTermination()


def _poll(spark: SparkSession, options: argparse.Namespace) -> None:
    exchange = Exchange(spark, options.endpoint, options.symbols, options.resolution)
    poller = Poller(
        spark, options.recovery, open_broker(spark, options.target), options.zone
    )
    if is_live(options.endpoint):
        poller.follow(exchange, options.period, options.lookback).awaitTermination()
    else:
        poller.replay(exchange, options.period, options.lookback)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    # Infer the schema, since it depends on the indicator periods the table was written with.
    schema = spark.read.parquet(options.table).drop(DAY).schema.toDDL()
    DailyTable(spark, options.table, schema).compact(options.rows_per_file)


def _serve(spark: SparkSession, options: argparse.Namespace) -> None:
    strategy = _build_strategy(options)
    sinks = _build_sinks(spark, options, strategy)
    service = SignalService(spark, options.recovery, sinks, strategy, options.lateness)
    messages_df = open_broker(spark, options.source).read_stream(options.topics)
    history_df = spark.read.parquet(options.history) if options.history else None
    service.start(messages_df, options.every, history_df).awaitTermination()


def _rebuild(spark: SparkSession, options: argparse.Namespace) -> None:
    strategy = _build_strategy(options)
    backlog_df = open_broker(spark, options.source).read(options.topics)
    deliver_backlog(backlog_df, _build_sinks(spark, options, strategy), strategy)


def _build_strategy(options: argparse.Namespace) -> Strategy:
    return Strategy(
        **{field.name: getattr(options, field.name) for field in fields(Strategy)}
    )


def _build_sinks(
    spark: SparkSession, options: argparse.Namespace, strategy: Strategy
) -> list[Sink]:
    sinks = []
    if options.target:
        sinks.append(to_topic(open_broker(spark, options.target), options.output_topic))
    if options.table:
        sinks.append(to_table(SignalTable(spark, options.table, strategy)))
    if options.jdbc_url:
        jdbc_options = (
            json.loads(options.jdbc_options.read_text())
            if options.jdbc_options
            else None
        )
        database = SignalDatabase(
            spark, options.jdbc_url, options.jdbc_table, jdbc_options, strategy=strategy
        )
        sinks.append(to_database(database))
    if getattr(options, "alerts", None):
        sinks.append(SignalChangeAlertSink(spark, options.alerts))
    if not sinks:
        raise SystemExit(
            "name at least one output, such as --target, --table or --jdbc-url"
        )
    return sinks


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="wickline", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit names it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable | None, description: str, *option_groups: Callable
    ):
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(run=handler)
        for add_group in option_groups:
            add_group(subparser.add_argument)
        return subparser.add_argument

    add_command("jobs", None, "list the ready-made jobs")

    add = add_command("run", _run_job, "run a ready-made job on a folder of tables")
    add("job", choices=get_jobs(), metavar="job")
    add("data_dir")
    add(
        "--output",
        help="the folder for its tables or its result; without it, show some rows",
    )
    add("--set", nargs=2, action="append", default=[], metavar=("NAME", "VALUE"))

    add = add_command(
        "fetch", _fetch, "download a range of candle history", _market_options
    )
    add(
        "--endpoint",
        required=True,
        help="the exchange's history address, or a recording",
    )
    add("--start", type=int, required=True, help="epoch seconds")
    add("--end", type=int, required=True, help="epoch seconds, excluded")
    add("--output", required=True, help="a new folder for the candles")

    description = "publish the exchange's newest candles on their topics"
    add = add_command("ingest", _ingest, description, _market_options, _stream_options)
    add(
        "--source",
        required=True,
        help="the exchange's history address, or a folder of responses",
    )
    add("--target", required=True, help=_BROKER_HELP)

    description = (
        "poll every symbol once per period, and publish each answer's newest candle"
    )
    add = add_command("poll", _poll, description, _market_options)
    add(
        "--endpoint",
        required=True,
        help="the exchange's history address, or recorded polls",
    )
    add("--period", type=int, default=POLL_SECONDS, help="seconds between polls")
    add(
        "--lookback",
        type=int,
        default=LOOKBACK_SECONDS,
        help="seconds that a poll asks for",
    )
    add("--target", required=True, help=_BROKER_HELP)
    add("--recovery", required=True, help="the folder that the poller resumes from")

    description = "turn candle topics into signals as they arrive"
    add = add_command("serve", _serve, description, _signal_options, _stream_options)
    add(
        "--lateness",
        type=int,
        help="set aside candles more than this many minutes late",
    )
    add("--alerts", help="a folder for alerts on changes between BUY and SELL")
    add("--history", help="a Parquet table of candles that count as delivered")

    add_command(
        "rebuild",
        _rebuild,
        "score the whole backlog of the topics at once",
        _signal_options,
    )

    description = "merge the appended pieces of each day of a signal table, while nothing writes to it"
    add = add_command("compact", _compact, description)
    add("--table", required=True, help="the folder of the signal table")
    add("--rows-per-file", type=int, default=ROWS_PER_FILE)
    return parser


def _market_options(add: Callable) -> None:
    add("--symbols", nargs="+", default=DEFAULT_SYMBOLS)
    add("--resolution", default=RESOLUTION, help="minutes per candle")
    add("--zone", default=EXCHANGE_ZONE, help="the time zone of the exchange's clocks")


def _stream_options(add: Callable) -> None:
    add("--recovery", required=True, help="the folder that the service resumes from")
    add(
        "--every",
        help='such as "60 seconds"; without it, work off what has arrived and stop',
    )


def _signal_options(add: Callable) -> None:
    add("--source", required=True, help=_BROKER_HELP)
    add(
        "--topics",
        nargs="+",
        default=[symbol.lower() + TOPIC_SUFFIX for symbol in DEFAULT_SYMBOLS],
    )
    add("--target", help=f"where to publish the signals: {_BROKER_HELP}")
    add("--output-topic", default=SIGNAL_TOPIC)
    add("--table", help="the folder of the signal table")
    add("--jdbc-url", help="a SQL database to append the signals to")
    add("--jdbc-table", default=DEFAULT_TABLE)
    add(
        "--jdbc-options",
        type=Path,
        help="a JSON file of JDBC options, such as user and password",
    )
    for field in fields(Strategy):
        add(
            f"--{field.name.replace('_', '-')}",
            type=type(field.default),
            default=field.default,
        )

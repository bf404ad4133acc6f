"""Jobs that replay a log table through a streaming service.

Services whose results depend on batch boundaries get one micro-batch per UTC day of the log; all
others get two micro-batches. Each service is stopped halfway and resumed from its recovery folder.
Rerunning a job with the same ``output`` processes the rows appended to the log since the last run.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_micros

from wickline.analytics.quality import compare_sinks
from wickline.functions.clock import utc_day
from wickline.functions.rules import has_valid_key
from wickline.operators.messages import decode_candles, decode_signals, market_topics
from wickline.schemas import CANDLE_COLUMNS, KEY, MESSAGE_ID, SEQ
from wickline.sources.brokers import FolderBroker
from wickline.sources.database import SignalDatabase, private_database_url
from wickline.sources.datasets import ID_COLUMNS, read_table, table_path
from wickline.sources.tables import ROWS_PER_FILE, BatchLog, SignalTable
from wickline.strategy import DEFAULT_STRATEGY
from wickline.streaming.change_alerts import SignalChangeAlertSink
from wickline.streaming.dashboard import DailySummarySink, LatestQuotesSink
from wickline.streaming.ingestion import CandleDeduplicator, MessageValidator
from wickline.streaming.monitoring import (
    FeedGapDetector,
    TopicArchiver,
    TopicProgressTracker,
)
from wickline.streaming.replay import Replay
from wickline.streaming.signal_service import (
    Delivery,
    SignalService,
    Sink,
    to_database,
    to_table,
    to_topic,
)
from wickline.streaming.trades import TradeBarSink, TradeSignalSink
from wickline.workspace import Folder, resolve_output_folder

LATENESS_MINUTES = 60


def stream_signals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the signal service with topic and table sinks, and return the emitted signals."""
    folder = resolve_output_folder(spark, output, "signal-service")
    broker, table = _create_outputs(folder)
    return _read_emitted_signals(
        _run_service(folder, data_dir, [to_topic(broker), to_table(table)])
    )


def stream_signals_database(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    url: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Run the signal service with topic and database sinks, and return the database table.

    A failure is injected after a batch is written to the database. ``options`` are JDBC options,
    such as credentials. Without ``url``, the database is stored in ``output`` and is visible only
    to this process, so running on a cluster requires the ``url`` of a database server.
    """
    folder = resolve_output_folder(spark, output, "database-service").create()
    url = url or private_database_url(spark, (folder / "database").path)
    database = SignalDatabase(spark, url, options=options)
    broker = FolderBroker(spark, (folder / "signal_topic").path)
    _run_service_with_failure(
        folder, data_dir, before=[to_topic(broker), to_database(database)]
    )
    return database.read()


def compact_signal_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Run the signal service, compact each daily partition in time order, and read the result."""
    folder = resolve_output_folder(spark, output, "signal-service")
    stream_signals(spark, data_dir, folder.path)
    _, table = _create_outputs(folder)
    table.compact(rows_per_file)
    return table.read_positions()


def stream_warm_start(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the signal service seeded with historical candles, and return the emitted signals."""
    folder = resolve_output_folder(spark, output, "warm-start")
    broker, table = _create_outputs(folder)
    history = read_table(spark, data_dir, "candles")
    return _read_emitted_signals(
        _run_service(
            folder, data_dir, [to_topic(broker), to_table(table)], history=history
        )
    )


def stream_late_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the signal service, and report late rows (older than their symbol's latest candle)."""
    folder = resolve_output_folder(spark, output, "late-rows")
    schema = f"{DEFAULT_STRATEGY.signal_schema}, seconds_behind bigint"
    late_log = BatchLog(spark, (folder / "late_signals").path, schema)
    _run_service(
        folder,
        data_dir,
        [lambda batch: late_log.write(batch.label, batch.late_signals)],
    )
    return late_log.read()


def stream_bounded_lateness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the signal service with bounded state, excluding candles more than an hour late."""
    folder = resolve_output_folder(spark, output, "bounded-lateness")
    signal_log = BatchLog(
        spark, (folder / "signals").path, DEFAULT_STRATEGY.signal_schema
    )
    sinks = [lambda batch: signal_log.write(batch.label, batch.signals)]
    _run_service(folder, data_dir, sinks, lateness=LATENESS_MINUTES)
    return signal_log.read()


def stream_change_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the signal service, and alert when a symbol's signal changes between BUY and SELL."""
    folder = resolve_output_folder(spark, output, "change-alerts")
    alert_sink = SignalChangeAlertSink(spark, (folder / "changes").path)
    _run_service(folder, data_dir, [alert_sink])
    return alert_sink.alerts.read()


def stream_sink_recovery(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Inject a failure between the two sink writes, restart the service, and compare the sinks."""
    folder = resolve_output_folder(spark, output, "recovery-drill")
    broker, table = _create_outputs(folder)
    _run_service_with_failure(
        folder, data_dir, before=[to_topic(broker)], after=[to_table(table)]
    )
    return compare_sinks(decode_signals(broker.read()), table.read())


def stream_indicators(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return indicators for every message on all topics, as of the end of its micro-batch."""
    folder = resolve_output_folder(spark, output, "stream-indicators")
    replay = _daily_replay(folder, data_dir)
    service = SignalService(spark, (folder / "recovery").path, sinks=[])
    replay.run(service.start)
    return service.scorer.scored_candles().select(
        *(f"{SEQ}.{name}" for name in MESSAGE_ID),
        *KEY,
        *DEFAULT_STRATEGY.indicator_columns,
    )


def stream_emit_once(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate candles by symbol and minute, adding the day of the batch that emitted each."""
    folder = resolve_output_folder(spark, output, "emit-once")
    replay = _daily_replay(folder, data_dir)
    service = CandleDeduplicator(spark, (folder / "service").path)
    replay.run(service.start)
    return service.table.read().select(
        *CANDLE_COLUMNS, utc_day("msg_time").alias("batch_day")
    )


def topic_stream_source(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the market topics, read as a single stream from the earliest offset."""
    folder = resolve_output_folder(spark, output, "topic-archive")
    replay = _shuffled_replay(folder, data_dir, "candle_messages")
    service = TopicArchiver(spark, (folder / "service").path)
    replay.run(service.start, _subscribe(replay, data_dir))
    return service.messages.read()


def stream_topic_progress(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Report consumer progress for each partition of the market topics."""
    folder = resolve_output_folder(spark, output, "topic-progress")
    replay = _shuffled_replay(folder, data_dir, "candle_messages")
    service = TopicProgressTracker(spark, (folder / "service").path)
    replay.run(service.start, _subscribe(replay, data_dir))
    return service.table.read()


def stream_validate_messages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Validate each message, and return the union of accepted and quarantined messages."""
    folder = resolve_output_folder(spark, output, "validate-messages")
    replay = _shuffled_replay(folder, data_dir, "candle_messages")
    service = MessageValidator(spark, (folder / "service").path)
    replay.run(service.start)
    results = service.quarantine.read().unionByName(
        service.accepted.read(), allowMissingColumns=True
    )
    return results.select(*MESSAGE_ID, *KEY, "reject_reason")


def stream_daily_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute each symbol's daily candle and return, updating them as revisions arrive."""
    folder = resolve_output_folder(spark, output, "daily-summary")
    replay = _shuffled_replay(folder, data_dir, "candle_messages")
    service = DailySummarySink(spark, (folder / "service").path)
    replay.run(service.start)
    return service.table.read()


def stream_latest_quotes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the latest candle and previous close for each symbol."""
    folder = resolve_output_folder(spark, output, "latest-quotes")
    replay = _shuffled_replay(folder, data_dir, "candle_messages")
    service = LatestQuotesSink(spark, (folder / "service").path)
    replay.run(service.start)
    return service.read()


def stream_feed_silences(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Detect gaps of more than five minutes between messages on each topic."""
    folder = resolve_output_folder(spark, output, "feed-silences")
    replay = _ordered_replay(folder, data_dir, "candle_messages", "msg_time")
    service = FeedGapDetector(spark, (folder / "service").path)
    replay.run(service.start)
    return service.silences.read()


def stream_trade_bars(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Aggregate trades into one-minute candles, handling late and duplicate trades."""
    folder = resolve_output_folder(spark, output, "trade-bars")
    replay = _shuffled_replay(folder, data_dir, "trades")
    service = TradeBarSink(spark, (folder / "service").path)
    replay.run(service.start)
    return service.table.read()


def stream_trade_signals(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compute signals for one-minute candles aggregated from a trade stream."""
    folder = resolve_output_folder(spark, output, "trade-signals")
    replay = _ordered_replay(folder, data_dir, "trades", "trade_time")
    service = TradeSignalSink(spark, (folder / "service").path)
    replay.run(service.start)
    return service.finish()


class _FailOnceSink:
    """A sink that raises once, on delivery number ``at`` (1-based)."""

    message = "planned failure before the end of a batch"

    def __init__(self, at: int) -> None:
        self.countdown = at

    def __call__(self, _: Delivery) -> None:
        self.countdown -= 1
        if self.countdown == 0:
            raise OSError(self.message)


def _run_service(
    folder: Folder,
    data_dir: str,
    sinks: Sequence[Sink],
    lateness: int | None = None,
    history: DataFrame | None = None,
) -> SignalService:
    replay, stream = _open_subscribed_stream(folder, data_dir)
    service = SignalService(
        folder.spark, (folder / "recovery").path, sinks, lateness=lateness
    )
    replay.run(partial(service.start, history=history), stream)
    return service


def _run_service_with_failure(
    folder: Folder, data_dir: str, before: Sequence[Sink], after: Sequence[Sink] = ()
) -> None:
    """Inject one failure between two groups of sinks, then restart and run to completion.

    The failure occurs in the second batch with new rows, or the first if there is only one.
    No failure is injected when resuming an earlier run.
    """
    is_resuming = (folder / "recovery").exists()
    failing_sink = _FailOnceSink(
        at=0 if is_resuming else min(2, _count_deliveries(folder.spark, data_dir))
    )
    sinks = [*before, failing_sink, *after]
    try:
        _run_service(folder, data_dir, sinks)
    except StreamingQueryException as error:
        if failing_sink.message not in str(error):
            raise
        _run_service(folder, data_dir, sinks)


def _count_deliveries(spark: SparkSession, data_dir: str) -> int:
    """Count the UTC days on which a new (symbol, time) key arrives on the market topics."""
    topics = market_topics(read_table(spark, data_dir, "markets"))
    messages = FolderBroker(spark, table_path(data_dir, "candle_messages")).read(topics)
    first_arrivals = (
        decode_candles(messages)
        .where(has_valid_key())
        .groupBy(*KEY)
        .agg(F.min("msg_time").alias("first"))
    )
    return first_arrivals.select(utc_day("first")).distinct().count()


def _read_emitted_signals(service: SignalService) -> DataFrame:
    return (
        service.scorer.scored_candles()
        .where("emitted")
        .select(*service.strategy.signal_columns)
    )


def _create_outputs(folder: Folder) -> tuple[FolderBroker, SignalTable]:
    return (
        FolderBroker(folder.spark, (folder / "signal_topic").path),
        SignalTable(folder.spark, (folder / "stock_data").path),
    )


def _open_subscribed_stream(folder: Folder, data_dir: str) -> tuple[Replay, DataFrame]:
    replay = _daily_replay(folder, data_dir)
    return replay, _subscribe(replay, data_dir)


def _subscribe(replay: Replay, data_dir: str) -> DataFrame:
    topics = market_topics(read_table(replay.spark, data_dir, "markets"))
    return FolderBroker(replay.spark, replay.inbox.path).read_stream(topics)


def _daily_replay(folder: Folder, data_dir: str) -> Replay:
    log_df = read_table(folder.spark, data_dir, "candle_messages")
    return Replay.by_day(log_df, MESSAGE_ID, "msg_time", (folder / "replay").path)


def _ordered_replay(
    folder: Folder, data_dir: str, table: str, time_column: str
) -> Replay:
    log_df = read_table(folder.spark, data_dir, table)
    return Replay.in_order(
        log_df, ID_COLUMNS[table], unix_micros(time_column), (folder / "replay").path
    )


def _shuffled_replay(folder: Folder, data_dir: str, table: str) -> Replay:
    log_df = read_table(folder.spark, data_dir, table)
    return Replay.shuffled(log_df, ID_COLUMNS[table], (folder / "replay").path)

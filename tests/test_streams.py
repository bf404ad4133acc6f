"""Tests for the smaller streaming services. Each service is restarted for every batch."""

import json
import shutil

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from tests import model
from tests.support import (
    NAN,
    assert_same_rows,
    make_candle,
    make_candles,
    column,
    frame,
    instant_at,
    message,
    minute_at,
    select_columns,
    make_raw_message,
    make_response,
    collect_rows,
    make_trade,
)
from wickline.operators.bars import ohlcv_bars
from wickline.schemas import MESSAGE_ID, VALUES
from wickline.sources.brokers import FolderBroker
from wickline.streaming.batches import start_micro_batch_stream
from wickline.streaming.dashboard import DailySummarySink, LatestQuotesSink
from wickline.streaming.ingestion import (
    CandleDeduplicator,
    IngestionService,
    MessageValidator,
)
from wickline.streaming.monitoring import FeedGapDetector, TopicProgressTracker
from wickline.streaming.replay import Replay
from wickline.streaming.trades import TradeBarSink, TradeSignalSink


@pytest.fixture
def run(spark, tmp_path, feed):
    """Run batches through a service, replaying the last one to simulate a crash before commit."""

    def run_batches(make_service, table_name, batches):
        source = feed(table_name)

        def process_available():
            service = make_service(spark, str(tmp_path / "service"))
            service.start(source.stream).awaitTermination()
            return service

        for batch in batches:
            source.add(batch)
            process_available()
        commits_dir = tmp_path / "service" / "progress" / "commits"
        for commit_file in commits_dir.glob(f"*{len(batches) - 1}*"):
            commit_file.unlink()
        return process_available()

    return run_batches


def test_replay_emits_one_batch_per_day_in_order(spark, tmp_path):
    rows = [
        make_raw_message(day * 86_400 + n, None)
        for day in (30, -19_730, 2, 0)
        for n in range(20)
    ]
    messages_df = frame(spark, rows, "candle_messages").repartition(4)
    batch_stats = []

    def record_batch_stats(batch_df, _):
        batch_stats.append(
            batch_df.agg(F.min("msg_offset") / 86_400, count("*")).first()
        )

    Replay.by_day(messages_df, MESSAGE_ID, "msg_time", str(tmp_path / "replay")).run(
        lambda stream, interval: start_micro_batch_stream(
            stream, record_batch_stats, str(tmp_path / "recovery"), interval
        )
    )
    assert batch_stats == [(-19_730, 20), (0, 20), (2, 20), (30, 20)]


def test_ingestion_publishes_successful_responses_and_logs_failures(
    spark, tmp_path, run
):
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    valid_body = {"s": "ok", "t": [1704067200], "c": [5]}
    batches = [
        [
            make_response(1, valid_body),
            make_response(2, {"s": "error", "errmsg": "slow down"}),
        ],
        [
            make_response(3, valid_body),
            make_response(4, {"s": "ok", "t": [1e300]}, None),
            make_response(5, None),
        ],
    ]
    service = run(
        lambda *args: IngestionService(*args, broker), "poll_responses", batches
    )
    published = map(json.loads, column(broker.read(), "msg_value", "msg_offset"))
    assert [(payload["topic"], payload["local_time"]) for payload in published] == [
        ("a_topic", "2024-01-01 03:30:00"),
        ("a_topic", "2024-01-01 03:30:00"),
        ("default_topic", None),
    ]
    failures = service.failures.read().orderBy("response_id").select("status", "errmsg")
    assert failures.collect() == [("error", "slow down"), ("other", None)]


def test_validator_quarantines_raw_bytes(run):
    batches = [
        [
            message(make_candle(1, 0, 1.0)),
            make_raw_message(2, b"\xff"),
            message(make_candle(3, 0, NAN)),
        ]
    ]
    service = run(MessageValidator, "candle_messages", batches)
    assert column(service.accepted.read(), "close", "msg_offset") == [1.0]
    quarantine = service.quarantine.read()
    assert column(quarantine, "reject_reason", "msg_offset") == [
        "missing_key",
        "bad_price",
    ]
    assert column(quarantine, "msg_value", "msg_offset")[0] == b"\xff"


def test_deduplicator_emits_latest_record_from_first_batch_containing_key(run):
    batches = [
        [
            make_candle(1, 5000, 1.0),
            make_candle(2, 5000, None),
            make_candle(3, None, 1.0),
        ],
        [make_candle(4, 5000, 3.0), make_candle(5, 0, 4.0)],
    ]
    service = run(
        CandleDeduplicator,
        "candle_messages",
        [map(message, batch) for batch in batches],
    )
    assert column(service.table.read(), "close", "local_time") == [4.0, None]


def test_daily_summary_excludes_superseded_candles(run):
    batches = [
        [make_candle(1, 0, 100.0), make_candle(9, 1, 6.0), make_candle(3, 90, 2.0)],
        [make_candle(5, 0, 4.0), make_candle(2, 1, 0.5), make_candle(10, 1, NAN)],
    ]
    service = run(
        DailySummarySink, "candle_messages", [map(message, batch) for batch in batches]
    )
    summary_df = (
        service.table.read()
        .orderBy("day")
        .select(*VALUES, "day_return", "candle_count")
    )
    assert summary_df.collect() == [
        (4.0, 6.0, 4.0, 6.0, 2.0, 0.5, 2),
        (2.0, 2.0, 2.0, 2.0, 1.0, 0.0, 1),
    ]


def test_late_candle_updates_only_previous_quote(run):
    batches = [
        [make_candle(1, 0, 1.0), make_candle(8, 9, 2.0), make_candle(2, 0, 7.0, "B")],
        [make_candle(9, 5, 3.0), make_candle(3, 9, 4.0), make_candle(10, 11, 0.0)],
    ]
    service = run(
        LatestQuotesSink, "candle_messages", [map(message, batch) for batch in batches]
    )
    assert service.read().orderBy("stock_symbol").collect() == [
        ("A", minute_at(9), 2.0, 1.0, 3.0),
        ("B", minute_at(0), 7.0, 1.0, None),
    ]


def test_topic_progress_counts_each_message_once(run):
    batches = [
        [make_raw_message(7, b"abc"), make_raw_message(1, None, "b_topic")],
        [make_raw_message(3, b"de")],
    ]
    progress = run(TopicProgressTracker, "candle_messages", batches).table.read()
    assert progress.drop("last_time").orderBy("topic").collect() == [
        ("a_topic", 0, 2, 3, 7, 5),
        ("b_topic", 0, 1, 1, 1, 0),
    ]


def test_gap_detection_is_independent_of_batch_boundaries(run):
    seconds_by_batch = [[0, 300, 601], [601, 700], [1001, 1002]]
    batches = [
        [make_raw_message(second, None) for second in batch]
        for batch in seconds_by_batch
    ]
    gaps_df = run(FeedGapDetector, "candle_messages", batches).silences.read()
    assert column(gaps_df, "silent_from", "resumed_at") == [
        instant_at(300),
        instant_at(700),
    ]
    assert column(gaps_df, "silent_seconds", "resumed_at") == [301.0, 301.0]


def test_trade_bars_handle_late_and_duplicate_trades(spark, run):
    batches = [
        [make_trade(2, 30, 5.0), make_trade(5, 9000, 1.0), make_trade(3, 70, 2.0)],
        [make_trade(1, 10, 9.0), make_trade(2, 30, 5.0), make_trade(6, 20, NAN)],
    ]
    expected = ohlcv_bars(frame(spark, batches[0] + batches[1], "trades")).drop(
        "local_time"
    )
    assert_same_rows(run(TradeBarSink, "trades", batches).table.read(), expected)


def test_bar_spanning_batches_is_scored_once_when_complete(spark, run):
    closes = [10.0 + (minute * 7) % 5 for minute in range(16)]
    trades = [
        make_trade(2 * minute + half, 60 * minute + 30 * half, close if half else 1.0)
        for minute, close in enumerate(closes)
        for half in (0, 1)
    ]
    service = run(TradeSignalSink, "trades", [trades[:13], [*trades[12:], trades[0]]])
    assert service.signals.read().count() == 15
    service.finish()
    output_columns = ("close", "SMA_5", "EMA_10", "RSI_10", "signal")
    expected_signals = select_columns(
        model.signals(make_candles(closes)), *output_columns
    )
    expected_rows = [
        row | {"bar_start": instant_at(60 * minute)}
        for minute, row in enumerate(expected_signals)
    ]
    assert_same_rows(service.finish().drop("stock_symbol"), expected_rows)
    assert collect_rows(service.late_trades.read()) == [trades[0]]


def test_stream_resumes_after_finish_and_cleanup_of_superseded_files(
    spark, tmp_path, feed
):
    source = feed("trades")
    for trade_id in range(4):
        source.add([make_trade(trade_id, 30 * trade_id, trade_id + 1.0)])
        service = TradeSignalSink(spark, str(tmp_path / "service"))
        service.start(source.stream).awaitTermination()
        assert column(service.finish(), "close", "bar_start")[trade_id // 2 :] == [
            trade_id + 1.0
        ]
        for path in service.superseded():
            shutil.rmtree(path)
    assert len(list(tmp_path.glob("service/journal/*/*/batch=*"))) == 1


def test_trade_bar_sink_rewrites_only_affected_partitions_without_state_store(
    tmp_path, run
):
    service = run(
        TradeBarSink, "trades", [[make_trade(1, 3600, 1.0)], [make_trade(2, 7200, 2.0)]]
    )
    partitions = [
        path.name for path in sorted(tmp_path.glob("service/bars/version=*/hour=*"))
    ]
    assert partitions[0] not in partitions[1:] and service.table.read().count() == 2
    assert not (tmp_path / "service" / "progress" / "state").exists()

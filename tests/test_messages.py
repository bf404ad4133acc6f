import json
from datetime import datetime

import pytest

from tests import model
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_candle,
    column,
    frame,
    instant_at,
    make_dirty_candles,
    get_physical_plan,
    make_raw_message,
    collect_rows,
)
from wickline.operators.messages import (
    decode_candles,
    decode_signals,
    encode_candles,
    encode_signals,
    market_topics,
    route_topic,
)
from wickline.schemas import CANDLE_COLUMNS
from wickline.sources import brokers
from wickline.sources.brokers import FolderBroker, from_kafka, open_broker, to_kafka
from wickline.sources.datasets import read_table
from wickline.strategy import DEFAULT_STRATEGY


def parse_strict_json(payload):
    return json.loads(
        payload, parse_constant=lambda token: pytest.fail(f"{token} is not JSON")
    )


def test_decode_preserves_all_messages_and_parseable_fields(spark):
    # The malformed payloads are synthetic.
    cases = {
        b'{"close": 2, "topic": "x", "local_time": "2024-01-01 03:30:00", "stock_symbol": "A"}': {
            "stock_symbol": "A",
            "local_time": datetime(2024, 1, 1, 3, 30),
            "close": 2.0,
        },
        '{"stock_symbol": "É ", "local_time": "bad"}'.encode(): {"stock_symbol": "É "},
        b'{"local_time": "2024-02-30 00:00:00", "open": 1}': {"open": 1.0},
        b'{"local_time": "2024", "open": 1}': {"open": 1.0},
        b'{"close": "1.5", "low": true, "high": {"open": 9}, "volume": 3}': {
            "volume": 3.0
        },
        b'{"open": NaN, "high": "NaN", "low": -Infinity, "close": "Infinity"}': {
            "open": NAN,
            "high": NAN,
            "low": -INF,
            "close": INF,
        },
        b'{"Close": 1, "extra": {"close": 2}}': {},
        b'{"close": 1': {},
        b'{"close": 1} and more': {},
        b'{"close": 1}}': {},
        b'{"stock_symbol":"A","close":1},"x":1': {},
        b'{"close": 1}, {"close": 2}': {},
        b'{"close": 1}, {"_seal": 1}]}': {},
        b'{"close": 1}], "x": [1': {},
        b'{"open": "+INF", "high": "-INF", "low": "+Infinity", "close": 1}': {
            "close": 1.0
        },
        b'{"open": +INF, "close": 1}': {},
        b'{"stock_symbol": "\\" +INF", "close": 1e999}': {
            "stock_symbol": '" +INF',
            "close": INF,
        },
        b'[{"close": 1}]': {},
        b"{'close': 1}": {},
        b'{"close": 1, "stock_symbol": "\xff"}': {},
        b"heartbeat": {},
        b"": {},
        None: {},
    }
    messages = [make_raw_message(offset, value) for offset, value in enumerate(cases)]
    decoded_df = decode_candles(frame(spark, messages, "candle_messages"))
    expected = [
        {"msg_offset": offset} | dict.fromkeys(CANDLE_COLUMNS) | fields
        for offset, fields in enumerate(cases.values())
    ]
    assert_same_rows(decoded_df.select("msg_offset", *CANDLE_COLUMNS), expected)


def test_filter_on_decoded_fields_parses_json_once(spark, data_root):
    decoded_df = decode_candles(
        read_table(spark, f"{data_root}/sf0.001", "candle_messages")
    )
    plan = get_physical_plan(decoded_df.where("close > 0 AND local_time IS NOT NULL"))
    assert plan.count("from_json") == 1


def test_routes_to_symbol_topic_or_default(spark):
    symbols = ["BTCIRT", "Éb ", "", None]
    routed_df = route_topic(
        frame(
            spark, [make_candle(i, 0, 1.0, symbol) for i, symbol in enumerate(symbols)]
        )
    )
    assert (
        column(routed_df, "topic")
        == ["btcirt_topic", "éb _topic"] + ["default_topic"] * 2
    )


def test_candle_message_is_strict_json_with_every_field(spark):
    rows = [
        make_candle(
            1, 0.51, 0.1 + 0.2, 'É"', open=NAN, high=INF, low=None, volume=6.5e30
        )
    ]
    [encoded] = collect_rows(encode_candles(frame(spark, rows)))
    assert encoded["msg_key"] == 'É"'.encode()
    assert parse_strict_json(encoded["msg_value"]) == {
        "stock_symbol": 'É"',
        "local_time": "2024-01-01 23:00:30",
        "open": None,
        "high": None,
        "low": None,
        "close": 0.1 + 0.2,
        "volume": 6.5e30,
        "topic": 'é"_topic',
    }


def test_signals_round_trip_through_broker_without_precision_loss(spark, tmp_path):
    signals = model.signals([*make_dirty_candles(200), make_candle(-1, 0.001, 5.0)])
    broker = FolderBroker(spark, str(tmp_path))
    broker.publish(
        encode_signals(frame(spark, signals, DEFAULT_STRATEGY.signal_schema))
    )
    published_df = broker.read(["output_topic"])
    for row in collect_rows(published_df):
        assert row["msg_key"] is None
        assert (
            tuple(parse_strict_json(row["msg_value"]))
            == DEFAULT_STRATEGY.signal_columns
        )
    expected = [
        {k: None if v in (INF, -INF) else v for k, v in row.items()} for row in signals
    ]
    decoded_df = decode_signals(published_df).select(*DEFAULT_STRATEGY.signal_columns)
    assert_same_rows(decoded_df, expected, tolerance=0)


@pytest.mark.parametrize("broadcast_limit", [1, brokers.MAX_BROADCAST_TOPICS])
def test_folder_broker_preserves_order_deduplicates_batches_and_filters_topics(
    spark, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(brokers, "MAX_BROADCAST_TOPICS", broadcast_limit)
    broker = open_broker(spark, str(tmp_path / "topics"))
    assert broker.read().count() == 0
    first_batch = [
        make_candle(9, 0, 2.0),
        make_candle(5, 0, 1.0),
        make_candle(7, 0, 8.0, "B"),
    ]
    for batch_id, rows in (
        ("one", first_batch),
        ("one", first_batch),
        ("two", [make_candle(11, 0, 3.0)]),
    ):
        broker.publish(encode_candles(frame(spark, rows)), batch_id)
    markets_df = frame(spark, [{"stock_symbol": "A"}, {"stock_symbol": "a"}], "markets")
    ordered_df = decode_candles(broker.read(market_topics(markets_df))).orderBy("seq")
    assert [row["close"] for row in collect_rows(ordered_df)] == [1.0, 2.0, 3.0]


def test_kafka_subscription_and_record_schema(spark):
    broker = open_broker(spark, "kafka://one:9092,two:9092")
    options = broker.read_options(["a_topic", "b_topic"])
    assert options["kafka.bootstrap.servers"] == "one:9092,two:9092"
    assert (options["subscribe"], options["startingOffsets"]) == (
        "a_topic,b_topic",
        "earliest",
    )
    markets_df = frame(spark, [{"stock_symbol": symbol} for symbol in "BAa"], "markets")
    assert broker.read_options(market_topics(markets_df)) == options

    rows = [make_candle(seq, 0, float(seq)) for seq in (3, 1, 2)]
    producer_records = collect_rows(to_kafka(encode_candles(frame(spark, rows))))
    consumer_records = [
        record | {"partition": 0, "offset": offset, "timestamp": instant_at(0)}
        for offset, record in enumerate(producer_records)
    ]
    kafka_schema = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp"
    decoded_df = decode_candles(
        from_kafka(frame(spark, consumer_records, kafka_schema))
    )
    assert column(decoded_df, "close", "msg_offset") == [1.0, 2.0, 3.0]

"""Serialize and deserialize candles and signals as JSON messages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    lower,
    struct,
    try_validate_utf8,
)

from wickline.functions.clock import format_local_time, parse_local_time
from wickline.functions.json_text import (
    NONSTANDARD_INFINITY_TOKENS,
    to_json_bytes,
    with_json_fields,
)
from wickline.functions.numbers import finite_or_null
from wickline.functions.topics import (
    DEFAULT_TOPIC,
    SIGNAL_TOPIC,
    TOPIC_SUFFIX,
    topic_for_symbol,
)
from wickline.operators.skew import reusable
from wickline.schemas import (
    ARRIVAL_ORDER,
    CANDLE_COLUMNS,
    SEQ,
    SYMBOL,
    TIME,
    VALUES,
    VALUES_SCHEMA,
)
from wickline.strategy import DEFAULT_STRATEGY, Strategy

_CANDLE_JSON = f"{SYMBOL} string, {TIME} string, {VALUES_SCHEMA}"


def route_topic(
    candles: DataFrame, suffix: str = TOPIC_SUFFIX, default: str = DEFAULT_TOPIC
) -> DataFrame:
    """Add a ``topic`` column derived from each row's symbol."""
    return candles.withColumn("topic", topic_for_symbol(col(SYMBOL), suffix, default))


def market_topics(markets: DataFrame, suffix: str = TOPIC_SUFFIX) -> DataFrame:
    """Return the topic to subscribe to for each symbol in ``markets``."""
    return markets.select(concat(lower(SYMBOL), lit(suffix)).alias("topic"))


def encode_candles(candles: DataFrame) -> DataFrame:
    """Serialize each candle for its symbol's topic, keyed by symbol, with ``seq`` for ordering."""
    fields = {
        TIME: format_local_time(col(TIME)),
        **{name: finite_or_null(name) for name in VALUES},
    }
    return route_topic(candles.withColumns(fields)).select(
        "topic",
        col(SYMBOL).cast("binary").alias("msg_key"),
        to_json_bytes(*CANDLE_COLUMNS, "topic").alias("msg_value"),
        SEQ,
    )


def encode_signals(
    signals: DataFrame, topic: str = SIGNAL_TOPIC, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Serialize signals as unkeyed messages. JSON has no NaN or infinity, so these become null."""
    numeric_cols = {
        name: finite_or_null(name) for name in (*VALUES, *strategy.indicator_columns)
    }
    return signals.withColumns({TIME: col(TIME).cast("string"), **numeric_cols}).select(
        lit(topic).alias("topic"),
        lit(None).cast("binary").alias("msg_key"),
        to_json_bytes(*strategy.signal_columns).alias("msg_value"),
    )


def parse_candle_fields(messages: DataFrame) -> DataFrame:
    """Add the seven raw candle fields of each message, leaving the timestamp as a string."""
    parsed_df = with_json_fields(messages, _value_text(), _CANDLE_JSON)
    # Re-parse only messages with an infinite value, to check for a nonstandard infinity token.
    invalid_sql = "abs({0}) = double('inf') AND get_json_object(string(msg_value), '$.{0}') IN {1}"
    return parsed_df.withColumns(
        {
            n: expr(
                f"IF({invalid_sql.format(n, NONSTANDARD_INFINITY_TOKENS)}, NULL, {n})"
            )
            for n in VALUES
        }
    )


def decode_candles(messages: DataFrame) -> DataFrame:
    """Deserialize each message into typed candle columns and add its arrival order as ``seq``.

    No messages are dropped; fields that cannot be parsed are null.
    """
    typed_cols = {TIME: parse_local_time(col(TIME)), SEQ: struct(*ARRIVAL_ORDER)}
    return parse_candle_fields(messages).withColumns(typed_cols)


def materialize_candles(messages: DataFrame, *other_inputs: DataFrame) -> DataFrame:
    """Decode a batch of messages once for reuse, keeping only the candle columns and ``seq``.

    ``other_inputs`` are the DataFrames that downstream passes read along with the candles.
    """
    return reusable(
        decode_candles(messages).select(*CANDLE_COLUMNS, SEQ), *other_inputs
    )


def decode_signals(
    messages: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Deserialize each message into typed signal columns."""
    schema = f"{_CANDLE_JSON}, {strategy.indicator_schema}, signal string"
    parsed_df = with_json_fields(messages, _value_text(), schema)
    return parsed_df.withColumn(TIME, parse_local_time(col(TIME)))


def cast_messages_to_text(messages: DataFrame) -> DataFrame:
    """Cast message keys and values to strings."""
    return messages.withColumns(
        {n: col(n).cast("string") for n in ("msg_key", "msg_value")}
    )


def _value_text() -> Column:
    return try_validate_utf8(col("msg_value").cast("string"))

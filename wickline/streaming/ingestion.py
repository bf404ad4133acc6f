"""Streaming services for candle ingestion, validation and deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.clock import EXCHANGE_ZONE
from wickline.operators.history import last_per_key
from wickline.operators.messages import decode_candles, encode_candles
from wickline.operators.responses import (
    LOOKBACK_SECONDS,
    NO_DATA,
    OK,
    POLL_SECONDS,
    classify_responses,
    extract_latest_candle,
)
from wickline.operators.validation import validate_candles
from wickline.schemas import (
    CANDLE_COLUMNS,
    CANDLE_SCHEMA,
    KEY,
    KEY_SCHEMA,
    MESSAGE_ID,
    MESSAGE_ID_SCHEMA,
    MESSAGE_SCHEMA,
    SEQ,
    SYMBOL,
    TIME,
)
from wickline.sources.brokers import Broker
from wickline.sources.exchange import Exchange
from wickline.sources.tables import BatchLog, TimePartitionedTable, partition_by_hour
from wickline.streaming.batches import (
    MicroBatch,
    start_micro_batch_stream,
    process_backlog,
)
from wickline.workspace import Folder, cached


def candle_messages(classified_df: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Build a message for the latest candle of each successful response, in response order."""
    return encode_candles(
        extract_latest_candle(classified_df, zone).withColumnRenamed("response_id", SEQ)
    )


class IngestionService:
    """Publishes the latest candle of each successful exchange response to its symbol's topic.

    All other responses are logged to the ``failures`` table without failing the stream.
    """

    unlogged = (OK,)

    def __init__(
        self,
        spark: SparkSession,
        recovery: str,
        broker: Broker,
        zone: str = EXCHANGE_ZONE,
    ) -> None:
        self.recovery = recovery
        self.broker = broker
        self.zone = zone
        self.failures = BatchLog(
            spark,
            f"{recovery}/failures",
            "response_id bigint, stock_symbol string, to_epoch bigint, status_code int, "
            "status string, errmsg string",
        )

    def start(self, responses: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_micro_batch_stream(
            classify_responses(responses), self._process, self.recovery, every
        )

    def _process(self, classified_df: DataFrame, batch: MicroBatch) -> None:
        with cached(classified_df):
            self.broker.publish(candle_messages(classified_df, self.zone), batch.label)
            failed_df = classified_df.where(~col("status").isin(*self.unlogged)).select(
                "response_id", SYMBOL, "to_epoch", "status_code", "status", "errmsg"
            )
            self.failures.write(batch.label, failed_df)


class Poller(IngestionService):
    """Polls an exchange for the last ``lookback`` seconds of every symbol once per ``period``.

    ``NO_DATA`` responses are not logged as failures, and failed polls are never backfilled.
    """

    unlogged = (OK, NO_DATA)

    def follow(
        self,
        exchange: Exchange,
        period: int = POLL_SECONDS,
        lookback: int = LOOKBACK_SECONDS,
    ) -> StreamingQuery:
        """Poll a live exchange until stopped."""
        return self.start(exchange.poll(lookback), every=f"{period:d} seconds")

    def replay(
        self,
        exchange: Exchange,
        period: int = POLL_SECONDS,
        lookback: int = LOOKBACK_SECONDS,
        num_batches: int = 2,
    ) -> None:
        """Replay a recording to its end with no delay between polls, resuming any earlier run."""
        min_epoch, max_epoch = exchange.recorded_span()
        start = (min_epoch - 1) // period
        end = -(-max_epoch // period)

        def start_query(end_offset: int) -> StreamingQuery:
            polls_df = exchange.replay_polls(
                start * period, end_offset * period, period, lookback
            )
            return self.start(polls_df)

        process_backlog(
            start_query, start, end, num_batches, Folder(exchange.spark, self.recovery)
        )


class MessageValidator:
    """Routes valid candles to ``accepted`` and invalid messages, in raw form, to ``quarantine``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.accepted = BatchLog(
            spark,
            f"{path}/accepted",
            f"{MESSAGE_ID_SCHEMA}, msg_time timestamp, {CANDLE_SCHEMA}",
        )
        self.quarantine = BatchLog(
            spark,
            f"{path}/quarantine",
            f"{MESSAGE_SCHEMA}, {KEY_SCHEMA}, reject_reason string",
        )

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        validated_df = validate_candles(decode_candles(messages).drop(SEQ))
        return start_micro_batch_stream(validated_df, self._process, self.path, every)

    def _process(self, validated_df: DataFrame, batch: MicroBatch) -> None:
        is_valid = col("reject_reason").isNull()
        with cached(validated_df):
            accepted_df = validated_df.where(is_valid).select(
                *MESSAGE_ID, "msg_time", *CANDLE_COLUMNS
            )
            self.accepted.write(batch.label, accepted_df)
            rejected_df = validated_df.where(~is_valid).select(
                *MESSAGE_ID, "msg_time", "msg_key", "msg_value", *KEY, "reject_reason"
            )
            self.quarantine.write(batch.label, rejected_df)


class CandleDeduplicator:
    """Emits one candle per symbol and minute: the last to arrive in the first batch with that key.

    The output ``table`` also serves as the deduplication state, so keys never expire. Each batch
    reads only the hourly partitions it affects.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        schema = f"{CANDLE_SCHEMA}, msg_time timestamp"
        self.table = TimePartitionedTable(
            spark, f"{path}/candles", schema, partition_by_hour(col(TIME))
        )

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        candles = decode_candles(messages).select(*CANDLE_COLUMNS, SEQ)
        return start_micro_batch_stream(candles, self._process, self.path, every)

    def _process(self, candles: DataFrame, _: MicroBatch) -> None:
        self.table.append_missing(
            last_per_key(candles).select(*CANDLE_COLUMNS, f"{SEQ}.msg_time")
        )

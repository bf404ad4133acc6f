"""Materialized views of the candle topics, independent of processing order and batching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    get,
    inline,
    row_number,
    sort_array,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.clock import floor_local_time
from wickline.functions.numbers import is_price
from wickline.operators.bars import ohlcv_aggregates, aggregate_daily_candles
from wickline.operators.history import last_per_key
from wickline.operators.messages import decode_candles
from wickline.operators.validation import accepted
from wickline.schemas import (
    ARRIVAL_TYPE,
    CANDLE_COLUMNS,
    CANDLE_SCHEMA,
    DAY,
    KEY,
    KEY_SCHEMA,
    SEQ,
    SYMBOL,
    TIME,
    VALUES_SCHEMA,
)
from wickline.sources.tables import UpsertTable, by_day, partition_by_hour
from wickline.streaming.batches import MicroBatch, start_micro_batch_stream


class DailySummarySink:
    """Maintains each symbol's daily candle and return in ``table``, using valid candles only.

    A revision fully replaces the original candle, including its effect on the high and low, so the
    latest version of every minute candle is stored. Each batch recomputes the affected hours from
    the minute candles, then the affected days from the hourly aggregates.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        hourly_spec = partition_by_hour(col(TIME))
        self._minutes = UpsertTable(
            spark,
            f"{path}/minutes",
            f"{CANDLE_SCHEMA}, {SEQ} {ARRIVAL_TYPE}",
            KEY,
            hourly_spec,
        )
        self._hours = UpsertTable(
            spark,
            f"{path}/hours",
            f"{CANDLE_SCHEMA}, candle_count bigint",
            KEY,
            hourly_spec,
        )
        self.table = UpsertTable(
            spark,
            f"{path}/summary",
            f"{SYMBOL} string, {DAY} date, {VALUES_SCHEMA}, day_return double, candle_count bigint",
            [SYMBOL, DAY],
            by_day(DAY),
        )

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        candles = accepted(decode_candles(messages)).select(*CANDLE_COLUMNS, SEQ)
        return start_micro_batch_stream(candles, self._process, self.path, every)

    def _process(self, candles: DataFrame, _: MicroBatch) -> None:
        updated_hours = self._minutes.upsert(
            candles, lambda old, new: last_per_key(old.unionByName(new))
        )
        if not updated_hours:
            return
        grouped = self._minutes.read(updated_hours).groupBy(
            SYMBOL, floor_local_time(col(TIME), 60).alias(TIME)
        )
        self._hours.replace(
            grouped.agg(*ohlcv_aggregates(), F.count("*").alias("candle_count"))
        )
        full_day_hours = {
            hour - hour % 24 + offset for hour in updated_hours for offset in range(24)
        }
        count = F.sum("candle_count")
        self.table.replace(
            aggregate_daily_candles(
                self._hours.read(full_day_hours), candle_count=count
            )
        )


class LatestQuotesSink:
    """Maintains each symbol's latest candle with a valid close price, plus the previous close."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        quote_fields = f"{TIME}: timestamp_ntz, {SEQ}: {ARRIVAL_TYPE}, close: double, volume: double"
        self._table = UpsertTable(
            spark,
            f"{path}/quotes",
            f"{KEY_SCHEMA}, close double, volume double, previous_close double, "
            f"last_two array<struct<{quote_fields}>>",
            [SYMBOL],
        )

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        quotes = decode_candles(messages).where(is_price("close"))
        return start_micro_batch_stream(
            quotes.select(*KEY, SEQ, "close", "volume"),
            lambda new, _: self._table.upsert(new, _merge_quotes),
            self.path,
            every,
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("last_two")


def _merge_quotes(stored: DataFrame, new: DataFrame) -> DataFrame:
    quotes = last_per_key(stored.select(SYMBOL, inline("last_two")).unionByName(new))
    # Spark also pushes this top-2 limit down to each task before the shuffle.
    recency_rank = row_number().over(Window.partitionBy(SYMBOL).orderBy(desc(TIME)))
    last_two = sort_array(collect_list(struct(TIME, SEQ, "close", "volume")), asc=False)
    latest = get("last_two", 0)
    previous = get("last_two", 1)
    return (
        quotes.withColumn("age", recency_rank)
        .where(col("age") <= 2)
        .groupBy(SYMBOL)
        .agg(last_two.alias("last_two"))
        .withColumns({name: latest[name] for name in (TIME, "close", "volume")})
        .withColumn("previous_close", previous["close"])
    )

"""Streaming sinks that aggregate individual trades into candles and signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.clock import local_time_to_micros, floor_instant, to_local_time
from wickline.operators.bars import BAR_START, aggregate_trades, filter_valid_trades
from wickline.schemas import ARRIVAL_TYPE, KEY, SEQ, SYMBOL, TIME, VALUES_SCHEMA
from wickline.sources.datasets import SCHEMAS
from wickline.sources.tables import (
    BatchLog,
    TimePartitionedTable,
    UpsertTable,
    partition_by_hour,
    create_empty_df,
)
from wickline.strategy import DEFAULT_STRATEGY, Strategy
from wickline.streaming.batches import MicroBatch, start_micro_batch_stream
from wickline.streaming.scoring import BoundedLatenessScorer
from wickline.workspace import cached, scratch_scope


class TradeBarSink:
    """Aggregates trades into bars and upserts them into ``table``, regardless of arrival order.

    Arbitrarily late trades update their bars, and duplicates count once. Trades and bars are
    partitioned by hour, and each batch recomputes only the affected bars from their partitions.
    """

    def __init__(self, spark: SparkSession, path: str, bar_minutes: int = 1) -> None:
        self.path = path
        self.length = bar_minutes
        self.table = UpsertTable(
            spark,
            f"{path}/bars",
            f"{SYMBOL} string, {BAR_START} timestamp, {VALUES_SCHEMA}, trade_count bigint",
            [SYMBOL, BAR_START],
            partition_by_hour(to_local_time(BAR_START, "UTC")),
        )
        # Store each trade with its bar's start time in UTC.
        schema = f"{SCHEMAS['trades']}, {TIME} timestamp_ntz"
        self._trades = TimePartitionedTable(
            spark, f"{path}/trades", schema, partition_by_hour(col(TIME))
        )

    def start(self, trades: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_micro_batch_stream(
            filter_valid_trades(trades), self._process, self.path, every
        )

    def _process(self, batch_df: DataFrame, _: MicroBatch) -> None:
        bar_start = floor_instant("trade_time", self.length)
        with cached(
            batch_df.withColumn(TIME, to_local_time(bar_start, "UTC"))
        ) as batch_df:
            # A retried batch appends its trades again; they are deduplicated before aggregation.
            self._trades.append(batch_df)
            stored_df = self._trades.read(self._trades.periods.in_rows(batch_df))
            affected_df = stored_df.join(
                batch_df.select(*KEY).distinct(), list(KEY), "left_semi"
            )
            self.table.upsert(
                aggregate_trades(affected_df.distinct(), bar_start.alias(BAR_START))
            )


class TradeSignalSink:
    """Builds one-minute bars from time-ordered trades and writes finalized bars to ``signals``.

    A minute's trades are buffered until a trade for a later minute arrives and finalizes it.
    Trades for an already finalized minute are routed to ``late_trades``.
    """

    def __init__(
        self, spark: SparkSession, path: str, strategy: Strategy = DEFAULT_STRATEGY
    ):
        self.spark = spark
        self.path = path
        self._reported = ("close", strategy.sma, strategy.ema, strategy.rsi)
        numeric_fields = ", ".join(f"{name} double" for name in self._reported)
        schema = (
            f"{SYMBOL} string, {BAR_START} timestamp, {numeric_fields}, signal string"
        )
        self.signals = BatchLog(spark, f"{path}/signals", schema)
        self._last_minute = BatchLog(spark, f"{path}/last_minute", schema)
        self.late_trades = BatchLog(spark, f"{path}/late_trades", SCHEMAS["trades"])
        self._held = BatchLog(spark, f"{path}/held", SCHEMAS["trades"])
        self._scorer = BoundedLatenessScorer(spark, f"{path}/journal", 0, strategy)

    def start(self, trades: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_micro_batch_stream(
            filter_valid_trades(trades), self._process, self.path, every
        )

    @scratch_scope()
    def finish(self) -> DataFrame:
        """Return all signal rows, scoring the open minute as if the stream had ended.

        The open minute's rows are stored separately, so a resumed stream can still complete it.
        """
        step = max(self._held.steps(), default=0)
        if not step:
            return self.signals.read()
        scored_df = self._scorer.preview(
            _build_minute_bars(self._held.read(step)), step + 1
        )
        self._last_minute.write(step, self._signal_rows(scored_df))
        return self.signals.read().union(self._last_minute.read(step))

    def superseded(self) -> list[str]:
        """Return obsolete paths left by previous runs, for a retention policy to delete."""
        stale_dirs = [self._held.batch(step) for step in self._held.steps()[:-2]]
        stale_dirs += [
            self._last_minute.batch(step) for step in self._last_minute.steps()[:-1]
        ]
        return [folder.path for folder in stale_dirs] + self._scorer.superseded()

    def _process(self, batch_df: DataFrame, batch: MicroBatch) -> None:
        step = batch.number + 1
        buffered_df = (
            self._held.read(step - 1)
            if step > 1
            else create_empty_df(self.spark, SCHEMAS["trades"])
        )
        minute = unix_seconds(floor_instant("trade_time", 1))
        with cached(buffered_df.unionByName(batch_df)) as trades:
            prev_open_minute = buffered_df.agg(F.max(minute)).first()[0]
            first_minute, open_minute = trades.agg(F.min(minute), F.max(minute)).first()
            is_late = (minute < lit(prev_open_minute)).eqNullSafe(True)
            if prev_open_minute is not None and first_minute < prev_open_minute:
                self.late_trades.write(batch.label, trades.where(is_late))
            on_time_df = trades.where(~is_late).distinct()
            with cached(
                _build_minute_bars(on_time_df.where(minute < lit(open_minute)))
            ) as bars:
                self.signals.write(
                    batch.label, self._signal_rows(self._scorer.score(bars, step))
                )
            self._held.write(step, on_time_df.where(minute == lit(open_minute)))
        self._scorer.release(step)
        self._held.discard(step - 2)

    def _signal_rows(self, scored_df: DataFrame) -> DataFrame:
        bar_start = timestamp_micros(local_time_to_micros(col(TIME))).alias(BAR_START)
        return scored_df.select(SYMBOL, bar_start, *self._reported, "signal")


def _build_minute_bars(trades: DataFrame) -> DataFrame:
    # Score bars in UTC, where timestamps never move backward for daylight saving time.
    utc_minute = to_local_time(floor_instant("trade_time", 1), "UTC").alias(TIME)
    return aggregate_trades(trades, utc_minute).withColumn(
        SEQ, lit(None).cast(ARRIVAL_TYPE)
    )

"""Aggregate trades into OHLCV bars and resample candles to longer intervals."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    max_by,
    min_by,
    struct,
    to_date,
    try_divide,
    when,
)

from wickline.functions.clock import (
    EXCHANGE_ZONE,
    MINUTES_PER_DAY,
    floor_local_time,
    floor_instant,
    to_local_time,
)
from wickline.functions.numbers import is_valid_amount, is_price
from wickline.schemas import DAY, SYMBOL, TIME, VALUES

BAR_START = "bar_start"
TRADE_COLUMNS = ("trade_id", SYMBOL, "trade_time", "price", "quantity")


def filter_valid_trades(trades: DataFrame) -> DataFrame:
    """Return the trades with a valid price and quantity. Duplicates are not removed."""
    return trades.where(is_price("price") & is_valid_amount("quantity")).select(
        *TRADE_COLUMNS
    )


def aggregate_trades(trades: DataFrame, bucket: Column) -> DataFrame:
    """Build one bar per symbol and ``bucket`` from valid, deduplicated trades (batch or stream)."""
    sort_key = struct("trade_time", "trade_id")
    return trades.groupBy(SYMBOL, bucket).agg(
        min_by("price", sort_key).alias("open"),
        F.max("price").alias("high"),
        F.min("price").alias("low"),
        max_by("price", sort_key).alias("close"),
        F.sum("quantity").alias("volume"),
        count("*").alias("trade_count"),
    )


def ohlcv_bars(
    trades: DataFrame, interval: int = 1, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Deduplicate valid trades and build bars spanning ``interval`` minutes of elapsed time."""
    bucket = floor_instant("trade_time", interval).alias(BAR_START)
    return aggregate_trades(filter_valid_trades(trades).distinct(), bucket).select(
        SYMBOL,
        BAR_START,
        to_local_time(BAR_START, zone).alias(TIME),
        *VALUES,
        "trade_count",
    )


def build_local_time_bars(
    trades: DataFrame, interval: int, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Build ``interval``-minute bars in ``zone`` local time. An hour repeated by DST is merged."""
    _check_lengths([interval])
    local_df = (
        filter_valid_trades(trades)
        .distinct()
        .withColumn("_clock", to_local_time("trade_time", zone))
    )
    return aggregate_trades(
        local_df, floor_local_time(col("_clock"), interval).alias(TIME)
    )


def ohlcv_aggregates(time_col: str = TIME) -> list[Column]:
    """Return the aggregates that combine candles into one, ignoring nulls in each column."""

    def time_if_not_null(name: str) -> Column:
        return when(col(name).isNotNull(), col(time_col))

    return [
        min_by("open", time_if_not_null("open")).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        max_by("close", time_if_not_null("close")).alias("close"),
        F.sum("volume").alias("volume"),
    ]


def resample_candles(candles: DataFrame, intervals: Sequence[int]) -> DataFrame:
    """Resample clean candles to each of ``intervals`` (minutes), in buckets aligned to midnight."""
    _check_lengths(intervals)
    # Pre-aggregate to the greatest common divisor, then roll those bars up to each interval.
    base = math.gcd(*intervals)
    bars = candles.groupBy(
        SYMBOL,
        lit(base).alias("bar_minutes"),
        floor_local_time(col(TIME), base).alias(BAR_START),
    ).agg(*ohlcv_aggregates(), count("*").alias("candle_count"))
    if set(intervals) == {base}:
        return bars
    return (
        bars.withColumnRenamed(BAR_START, TIME)
        .withColumn("bar_minutes", explode(lit(sorted(set(intervals)))))
        .withColumn(BAR_START, floor_local_time(col(TIME), col("bar_minutes")))
        .groupBy(SYMBOL, "bar_minutes", BAR_START)
        .agg(*ohlcv_aggregates(), F.sum("candle_count").alias("candle_count"))
    )


def aggregate_daily_candles(candles: DataFrame, **aggregates: Column) -> DataFrame:
    """Return one candle per symbol and day, with ``day_return`` and any extra ``aggregates``."""
    daily_df = candles.groupBy(SYMBOL, to_date(TIME).alias(DAY)).agg(
        *ohlcv_aggregates(),
        *(column.alias(name) for name, column in aggregates.items()),
    )
    day_return = (try_divide("close", "open") - 1).alias("day_return")
    return daily_df.select(SYMBOL, DAY, *VALUES, day_return, *aggregates)


def _check_lengths(lengths: Sequence[int]) -> None:
    if not lengths or not all(0 < length <= MINUTES_PER_DAY for length in lengths):
        raise ValueError(
            f"bars must be 1 to {MINUTES_PER_DAY} minutes long: {list(lengths)}"
        )

"""Backtest trading signals per symbol.

Trading is long-only with no fees: a BUY opens a position at its close price and a SELL exits it.
Rows without a valid close price are skipped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    greatest,
    lit,
    log,
    map_from_arrays,
    max_by,
    min_by,
    when,
)

from wickline.functions.clock import EXCHANGE_ZONE, minutes, to_local_time
from wickline.functions.numbers import is_price
from wickline.functions.rules import is_action
from wickline.operators.asof import asof_join
from wickline.operators.bars import BAR_START, resample_candles
from wickline.operators.series import (
    Series,
    lag,
    lead,
    running_last,
    running_max,
    running_sum,
)
from wickline.operators.signals import compute_bar_signals
from wickline.operators.skew import reusable
from wickline.schemas import BUY, CANDLE_COLUMNS, KEY, SELL, SYMBOL, TIME
from wickline.strategy import DEFAULT_STRATEGY, Strategy


def signal_accuracy(signals: Series, horizons: Sequence[int] = (1, 5, 15)) -> DataFrame:
    """Compute the hit rate and mean forward return per symbol, side and horizon (in rows)."""
    future_closes = {
        f"close_in_{horizon}": lead("close", horizon) for horizon in horizons
    }
    close_by_horizon = map_from_arrays(lit(list(horizons)), array(*future_closes))
    close = col("close")
    future_close = col("later")
    is_hit = when(col("signal") == BUY, future_close > close).otherwise(
        future_close < close
    )
    return (
        _filter_valid_prices(signals)
        .with_windows(**future_closes)
        .rows.where(is_action())
        .select(
            SYMBOL, "signal", close, explode(close_by_horizon).alias("horizon", "later")
        )
        .where(future_close.isNotNull())
        .groupBy(SYMBOL, "signal", "horizon")
        .agg(
            count("*").alias("cases"),
            count_if(is_hit).alias("hits"),
            (count_if(is_hit) / count("*")).alias("hit_rate"),
            avg(future_close / close - 1).alias("mean_return"),
        )
    )


def round_trips(signals: Series) -> DataFrame:
    """Return one row per position. Exit and return columns are null for open positions."""
    signal_changed = col("signal") != coalesce("previous_signal", lit(SELL))
    return (
        _filter_valid_prices(signals)
        .where(is_action())
        .with_windows(previous_signal=lag("signal"))
        .where(signal_changed)
        .with_windows(exit_time=lead(TIME), exit_price=lead("close"))
        .rows.where(col("signal") == BUY)
        .select(
            SYMBOL,
            col(TIME).alias("entry_time"),
            col("close").alias("entry_price"),
            "exit_time",
            "exit_price",
            (col("exit_price") / col("close") - 1).alias("trade_return"),
        )
    )


def equity_summary(signals: Series) -> DataFrame:
    """Compute final strategy and buy-and-hold equity, starting from 1, and maximum drawdown."""
    in_position = col("held").eqNullSafe(True)
    log_return = when(
        in_position, log(coalesce("next_close", "close") / col("close"))
    ).otherwise(0.0)
    # Each row holds the next row's equity, so include the initial equity as a candidate peak.
    log_drawdown = col("log_equity") - greatest("log_peak", lit(0.0))
    first_row_entry = min_by(in_position, TIME).cast("int")
    return (
        _filter_valid_prices(signals)
        .with_windows(
            held=running_last(when(is_action(), col("signal") == BUY)),
            next_close=lead("close"),
            next_signal=lead("signal"),
        )
        .with_windows(log_equity=running_sum(log_return))
        .with_windows(log_peak=running_max(col("log_equity")))
        .rows.groupBy(SYMBOL)
        .agg(
            exp(max_by("log_equity", TIME)).alias("final_equity"),
            (max_by("close", TIME) / min_by("close", TIME)).alias("hold_equity"),
            (1 - exp(F.min(log_drawdown))).alias("max_drawdown"),
            (
                first_row_entry + count_if(~in_position & (col("next_signal") == BUY))
            ).alias("entries"),
        )
    )


def signal_fills(
    signals: DataFrame,
    trades: DataFrame,
    delay_minutes: int = 1,
    timeout_minutes: int = 5,
    zone: str = EXCHANGE_ZONE,
) -> DataFrame:
    """Match each BUY and SELL to the first trade that could fill it and compute slippage.

    An order becomes active ``delay_minutes`` after the signal and expires ``timeout_minutes``
    later. Positive slippage means the fill price is worse than the signal's close.
    """
    candidate_fills = (
        trades.where(is_price("price"))
        .groupBy(SYMBOL, to_local_time("trade_time", zone).alias("fill_time"))
        .agg(
            F.min("trade_id").alias("trade_id"),
            min_by("price", "trade_id").alias("price"),
        )
    )
    orders = signals.where(is_action()).select(*KEY, "signal", "close")
    active_from = col(TIME) + minutes(delay_minutes)
    matched = asof_join(
        orders, candidate_fills, active_from, col("fill_time"), forward=True
    )
    is_before_expiry = col("fill_time") < active_from + minutes(timeout_minutes)
    fill_price = when(is_before_expiry, col("price"))
    close = col("close")
    return matched.select(
        *orders.columns,
        when(is_before_expiry, col("trade_id")).alias("trade_id"),
        fill_price.alias("fill_price"),
        when(col("signal") == BUY, fill_price - close)
        .otherwise(close - fill_price)
        .alias("slippage"),
    )


def timeframe_confirmation(
    clean_signals: DataFrame,
    bar_minutes: int = 15,
    strategy: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Check each BUY and SELL against the signal of the last completed ``bar_minutes`` bar."""
    fast_signals = reusable(clean_signals.select(*CANDLE_COLUMNS, "signal"))
    bars = resample_candles(fast_signals, [bar_minutes]).withColumnRenamed(
        BAR_START, TIME
    )
    slow_signals = compute_bar_signals(bars, strategy).select(
        SYMBOL, col(TIME).alias("slow_start"), col("signal").alias("slow_signal")
    )
    actions = fast_signals.where(is_action()).select(*KEY, "signal")
    matched = asof_join(
        actions, slow_signals, col(TIME), col("slow_start") + minutes(bar_minutes)
    )
    return matched.withColumn("confirmed", col("signal").eqNullSafe(col("slow_signal")))


def _filter_valid_prices(signals: Series) -> Series:
    return signals.select("signal", "close").where(is_price("close"))

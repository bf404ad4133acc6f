"""Reporting jobs for signals, market statistics and data quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.analytics import (
    dashboard,
    episodes,
    live_audit,
    market,
    quality,
    sketches,
)
from wickline.operators.history import append_history
from wickline.operators.messages import decode_candles
from wickline.operators.signals import signal_series
from wickline.operators.validation import clean_candles, clean_series
from wickline.plans.signals import candle_signals
from wickline.sources.datasets import read_table
from wickline.workspace import resolve_output_folder


def performance_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write daily OHLCV, returns and signal counts per symbol, and return the stored rows."""
    summary_df = dashboard.performance_summary(candle_signals(spark, data_dir))
    return resolve_output_folder(spark, output, "performance").publish(summary_df)


def latest_signal_board(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest price, indicators and signal for each listed market."""
    markets_df = read_table(spark, data_dir, "markets")
    return dashboard.latest_signal_board(candle_signals(spark, data_dir), markets_df)


def chart_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to the first, last, lowest and highest close per symbol and hour."""
    return dashboard.chart_points(candle_signals(spark, data_dir))


def signal_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the start, end and length of each run of identical signals per symbol."""
    return episodes.signal_runs(signal_series(read_table(spark, data_dir, "candles")))


def average_crossovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the candles where the SMA crosses the EMA."""
    return episodes.average_crossovers(
        signal_series(read_table(spark, data_dir, "candles"))
    )


def rsi_extreme_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a symbol was overbought or oversold according to its RSI."""
    return episodes.rsi_extreme_episodes(
        signal_series(read_table(spark, data_dir, "candles"))
    )


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each day."""
    return market.top_movers(clean_candles(read_table(spark, data_dir, "candles")))


def market_breadth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the symbols with a BUY, SELL or HOLD signal at each timestamp."""
    return market.market_breadth(candle_signals(spark, data_dir))


def daily_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's realised volatility per day and over the trailing week."""
    return market.daily_volatility(clean_series(read_table(spark, data_dir, "candles")))


def lead_market_beta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's beta and correlation against the market with the most candles."""
    candles_df = read_table(spark, data_dir, "candles")
    return market.lead_market_beta(
        clean_candles(candles_df), market.busiest_symbol(candles_df)
    )


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid candles whose close is an outlier relative to the trailing median."""
    return quality.price_spikes(clean_series(read_table(spark, data_dir, "candles")))


def candle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing minutes in each symbol's history."""
    return quality.candle_gaps(read_table(spark, data_dir, "candles"))


def candle_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate candle keys and whether their values changed between arrivals."""
    return quality.candle_revisions(read_table(spark, data_dir, "candles"))


def reconcile_candles_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each traded minute with the polled candles, flagging missing or incomplete ones."""
    new_candles_df = decode_candles(read_table(spark, data_dir, "candle_messages"))
    received_df = clean_candles(
        append_history(read_table(spark, data_dir, "candles"), new_candles_df)
    )
    return quality.reconcile_with_trades(
        received_df, read_table(spark, data_dir, "trades")
    )


def poll_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the exchange's poll response statuses per symbol."""
    return quality.poll_health(read_table(spark, data_dir, "poll_responses"))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile received candles with sent keys to find missing and duplicate deliveries."""
    candles_df = read_table(spark, data_dir, "candles")
    return quality.delivery_audit(candles_df, read_table(spark, data_dir, "sent_keys"))


def live_signal_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the signals emitted live with those recomputed by a later replay."""
    decoded_df = decode_candles(read_table(spark, data_dir, "candle_messages"))
    return live_audit.live_signal_audit(decoded_df)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate return quantiles per symbol, for setting risk limits."""
    return sketches.return_quantiles(
        clean_series(read_table(spark, data_dir, "candles"))
    )


def approx_arrival_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate candle arrival delay percentiles per topic, for setting a late-data threshold."""
    return sketches.arrival_delay(
        decode_candles(read_table(spark, data_dir, "candle_messages"))
    )


def approx_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct symbol and minute counts in the history, per day and overall."""
    return sketches.daily_coverage(read_table(spark, data_dir, "candles"))


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the symbols that account for at least one percent of the trade feed's rows."""
    return sketches.busiest_symbols(read_table(spark, data_dir, "trades"))

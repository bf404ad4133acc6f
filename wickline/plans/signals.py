"""Jobs that compute indicators and signals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.operators import indicators as operators
from wickline.operators import signals
from wickline.operators.bars import build_local_time_bars
from wickline.schemas import KEY, SEQ
from wickline.sources.datasets import read_table
from wickline.strategy import DEFAULT_STRATEGY


def candle_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indicators and BUY, SELL or HOLD for every symbol and time of the candle history."""
    return signals.candle_signals(read_table(spark, data_dir, "candles"))


def clean_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signals for valid candles only, deduplicating before scoring."""
    return signals.clean_signals(read_table(spark, data_dir, "candles"))


def hourly_trade_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate trades into hourly candles and compute their signals."""
    return signals.compute_bar_signals(
        build_local_time_bars(read_table(spark, data_dir, "trades"), 60)
    )


def indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all nine indicators for every candle, including duplicates."""
    return operators.with_indicators(_read_closes(spark, data_dir)).drop("close")


def trading_signal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal and its SMA, EMA and RSI inputs for every candle, including duplicates."""
    indicator_columns = (
        DEFAULT_STRATEGY.sma,
        DEFAULT_STRATEGY.ema,
        DEFAULT_STRATEGY.rsi,
    )
    return operators.with_signal(
        indicators(spark, data_dir).select(SEQ, *KEY, *indicator_columns)
    )


def sma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-period simple moving average of the close for each candle."""
    return operators.with_sma(_read_closes(spark, data_dir)).drop("close")


def ema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exponential moving average (span 10) of the close for each candle."""
    return operators.with_ema(_read_closes(spark, data_dir)).drop("close")


def rsi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-period relative strength index and its intermediate values for each candle."""
    return operators.with_rsi(_read_closes(spark, data_dir)).drop("close")


def price_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each candle's price change from the previous close."""
    return rsi(spark, data_dir).select(SEQ, *KEY, "delta")


def gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each candle's price change into non-negative gain and loss components."""
    return rsi(spark, data_dir).select(SEQ, *KEY, "gain", "loss")


def avg_gain_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 10-period average gain and average loss for each candle."""
    average_columns = (DEFAULT_STRATEGY.avg_gain, DEFAULT_STRATEGY.avg_loss)
    return rsi(spark, data_dir).select(SEQ, *KEY, *average_columns)


def relative_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ratio of average gain to average loss for each candle."""
    return rsi(spark, data_dir).select(SEQ, *KEY, "rs")


def _read_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "candles").select(SEQ, *KEY, "close")

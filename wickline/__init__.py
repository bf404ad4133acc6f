"""Market candles, indicators and trading signals on Apache Spark."""

from wickline.operators.bars import ohlcv_bars, resample_candles
from wickline.operators.indicators import (
    with_ema,
    with_indicators,
    with_rsi,
    with_signal,
    with_sma,
)
from wickline.operators.signals import candle_signals, clean_signals, signal_series
from wickline.operators.validation import clean_candles, clean_series, validate_candles
from wickline.session import build_session
from wickline.strategy import Strategy

__version__ = "0.1.0"

__all__ = [
    "Strategy",
    "build_session",
    "candle_signals",
    "clean_candles",
    "clean_series",
    "clean_signals",
    "ohlcv_bars",
    "resample_candles",
    "signal_series",
    "validate_candles",
    "with_ema",
    "with_indicators",
    "with_rsi",
    "with_signal",
    "with_sma",
]

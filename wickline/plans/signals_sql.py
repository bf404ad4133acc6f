"""DuckDB reference queries for the ``signals`` jobs."""

from wickline.plans.shared_sql import (
    CLEAN_SIGNAL_ROWS,
    INDICATOR_COLUMNS,
    KEY,
    RSI_STEPS,
    SIGNAL_COLUMNS,
    SIGNAL_ROWS,
    score_candles,
    trade_bars,
    to_local_time,
)

_SCORED_CANDLES = score_candles("FROM candles")
_HOURLY_BARS = trade_bars(f"date_trunc('hour', {to_local_time('trade_time')})")

CANDLE_SIGNALS = SIGNAL_ROWS
CLEAN_SIGNALS = CLEAN_SIGNAL_ROWS
HOURLY_TRADE_SIGNALS = f"""
    SELECT {SIGNAL_COLUMNS}
    FROM ({score_candles(f"SELECT *, bar_start AS local_time, 0 AS seq FROM ({_HOURLY_BARS})")})"""

INDICATORS = f"SELECT seq, {KEY}, {INDICATOR_COLUMNS} FROM ({_SCORED_CANDLES})"
TRADING_SIGNAL = (
    f"SELECT seq, {KEY}, SMA_5, EMA_10, RSI_10, signal FROM ({_SCORED_CANDLES})"
)
SMA = f"SELECT seq, {KEY}, SMA_5 FROM ({_SCORED_CANDLES})"
EMA = f"SELECT seq, {KEY}, EMA_10 FROM ({_SCORED_CANDLES})"
RSI = f"SELECT seq, {KEY}, {RSI_STEPS} FROM ({_SCORED_CANDLES})"
PRICE_DELTA = f"SELECT seq, {KEY}, delta FROM ({_SCORED_CANDLES})"
GAIN_LOSS = f"SELECT seq, {KEY}, gain, loss FROM ({_SCORED_CANDLES})"
AVG_GAIN_LOSS = f"SELECT seq, {KEY}, avg_gain_10, avg_loss_10 FROM ({_SCORED_CANDLES})"
RELATIVE_STRENGTH = f"SELECT seq, {KEY}, rs FROM ({_SCORED_CANDLES})"

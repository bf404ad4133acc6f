"""Pure Python reference model of the indicators and signal service, used to verify Spark results."""

import math
from collections import defaultdict
from datetime import timedelta

from wickline.schemas import VALUES
from wickline.strategy import DEFAULT_STRATEGY


def key_of(row):
    return row["stock_symbol"], row["local_time"]


def group_by_symbol(rows):
    """Group rows with non-null keys by symbol, sorted by time and then arrival order."""
    rows_by_symbol = defaultdict(list)
    keyed_rows = (row for row in rows if None not in key_of(row))
    for row in sorted(
        keyed_rows, key=lambda row: (row["local_time"], row.get("seq", 0))
    ):
        rows_by_symbol[row["stock_symbol"]].append(row)
    return rows_by_symbol


def score_candles(candles, strategy=DEFAULT_STRATEGY):
    """Return candles that have non-null keys, with their indicators and signal added."""
    return [
        row
        for series in group_by_symbol(candles).values()
        for row in _score_series(series, strategy)
    ]


def signals(candles, strategy=DEFAULT_STRATEGY):
    """Return the signal row for the most recently received candle of each key."""
    latest_by_key = {}
    for row in score_candles(candles, strategy):
        nan_to_null = {name: None for name in VALUES if row[name] != row[name]}
        latest_by_key[key_of(row)] = {
            name: (row | nan_to_null)[name] for name in strategy.signal_columns
        }
    return list(latest_by_key.values())


def compute_emitted_rows(batches, strategy=DEFAULT_STRATEGY, lateness=None, history=()):
    """Compute the service's expected output by rescoring all received rows after each batch."""
    received, emitted = list(history), []
    for batch in batches:
        seen_keys = {key_of(row) for row in received}
        if lateness is not None:
            latest_times = {
                symbol: series[-1]["local_time"]
                for symbol, series in group_by_symbol(received).items()
            }
            batch = [
                row
                for row in batch
                if row["local_time"]
                and latest_times.get(row["stock_symbol"], row["local_time"])
                - row["local_time"]
                <= timedelta(minutes=lateness)
            ]
        received += batch
        emitted += [
            row for row in signals(received, strategy) if key_of(row) not in seen_keys
        ]
    return emitted


def _score_series(series, strategy):
    alpha = 2 / (strategy.ema_span + 1)
    closes, gains, losses = [], [], []
    running_ema, weight, valid_count = None, 1.0, 0
    for row in series:
        close = (
            row["close"]
            if row["close"] is not None and math.isfinite(row["close"])
            else None
        )
        prev_close = closes[-1] if closes else None
        delta = None if None in (close, prev_close) else close - prev_close
        closes.append(close)
        gains.append(None if delta is None else max(delta, 0.0))
        losses.append(None if delta is None else max(-delta, 0.0))
        weight *= 1 - alpha
        if close is not None:
            if running_ema is None or running_ema == close:
                running_ema = close
            else:
                running_ema = (weight * running_ema + alpha * close) / (weight + alpha)
            weight, valid_count = 1.0, valid_count + 1

        sma = _trailing_mean(closes, strategy.sma_rows)
        ema = running_ema if valid_count >= strategy.ema_span else None
        avg_gain = _trailing_mean(gains, strategy.rsi_rows)
        avg_loss = _trailing_mean(losses, strategy.rsi_rows)
        relative_strength = avg_gain / avg_loss if avg_loss else None
        rsi = None if relative_strength is None else 100 - 100 / (1 + relative_strength)
        values = (
            sma,
            ema,
            delta,
            gains[-1],
            losses[-1],
            avg_gain,
            avg_loss,
            relative_strength,
            rsi,
        )
        indicators = dict(zip(strategy.indicator_columns, values))
        yield row | indicators | {"signal": _signal(sma, ema, rsi, strategy)}


def _trailing_mean(values, window_size):
    window = values[-window_size:]
    return (
        sum(window) / window_size
        if len(window) == window_size and None not in window
        else None
    )


def _signal(sma, ema, rsi, strategy):
    if None in (sma, ema, rsi):
        return "HOLD"
    if sma > ema and rsi < strategy.overbought:
        return "BUY"
    return "SELL" if sma < ema and rsi > strategy.oversold else "HOLD"

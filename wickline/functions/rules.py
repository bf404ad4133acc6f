"""Row-level rules for candle validation and trading signals."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

from wickline.functions.numbers import is_valid_amount, is_price
from wickline.schemas import BUY, HOLD, PRICES, SELL, SYMBOL, TIME
from wickline.strategy import DEFAULT_STRATEGY, Strategy


def has_valid_key() -> Column:
    """Return true if the candle's symbol and timestamp are both non-null."""
    return expr(f"{SYMBOL} IS NOT NULL AND {TIME} IS NOT NULL")


def reject_reason() -> Column:
    """Return the first validation check that a candle fails, or null if it is valid."""
    return (
        when(~has_valid_key() | (col(SYMBOL) == ""), "missing_key")
        .when(~reduce(and_, map(is_price, PRICES)), "bad_price")
        .when(
            expr("least(open, close) < low OR greatest(open, close) > high"),
            "bad_range",
        )
        .when(~is_valid_amount("volume"), "bad_volume")
    )


def trading_signal(
    strategy: Strategy = DEFAULT_STRATEGY,
    labels: tuple[str | int, ...] = (BUY, SELL, HOLD),
) -> Column:
    """Return BUY in an uptrend unless overbought, and SELL in a downtrend unless oversold.

    An uptrend means the SMA is above the EMA. All other cases, including missing indicators,
    return HOLD. ``labels`` are the output values for BUY, SELL and HOLD, in that order.
    """
    sma = strategy.sma
    ema = strategy.ema
    rsi = strategy.rsi
    buy, sell, hold = map(repr, labels)
    # Spark orders NaN above every number, so compare differences: NaN < 0 is always false.
    return expr(f"""
        CASE WHEN {ema} - {sma} < 0 AND {rsi} - {strategy.overbought}D < 0 THEN {buy}
             WHEN {sma} - {ema} < 0 AND {strategy.oversold}D - {rsi} < 0 THEN {sell}
             ELSE {hold} END""")


def is_action() -> Column:
    """Return true if the row's signal is BUY or SELL."""
    return col("signal") != HOLD

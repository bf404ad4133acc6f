"""Test the parallel backtest against a sequential, order-by-order account simulation."""

import math
import random
from collections import defaultdict
from datetime import datetime, time, timedelta
from itertools import groupby

from tests import model
from tests.support import (
    NAN,
    assert_same_rows,
    make_candle,
    frame,
    minute_at,
    collect_rows,
    make_trade,
)
from wickline.analytics.portfolio import portfolio_backtest
from wickline.operators.validation import clean_series

CASH, FEE, RESERVE = 1000.0, 0.001, 0.5


def simulate_account(signals, first_trade_prices):
    """Simulate an account without lookahead and return its orders and equity curve."""
    cash, orders, equity_curve, positions, closes = CASH, [], {}, {}, {}

    def fill_order(symbol, timestamp, side, price):
        order = {"stock_symbol": symbol, "local_time": timestamp, "price": price}
        orders.append(order | {"side": side, "units": positions[symbol]})
        return positions.pop(symbol) * price * (1 - FEE) if side == "SELL" else 0

    def record_equity(timestamp):
        equity = cash + sum(
            units * closes[symbol] for symbol, units in positions.items()
        )
        equity_curve[timestamp] = {
            "local_time": timestamp,
            "equity": equity,
            "cash": cash,
            "open_positions": len(positions),
        }

    sorted_signals = sorted(signals, key=lambda row: row["local_time"])
    for day, rows in groupby(sorted_signals, lambda row: row["local_time"].date()):
        target_long = defaultdict(bool)
        for timestamp, timestamp_rows in groupby(rows, lambda row: row["local_time"]):
            row_by_symbol = {row["stock_symbol"]: row for row in timestamp_rows}
            allocation = cash / (
                RESERVE
                + sum(target_long[s] and s not in positions for s in row_by_symbol)
            )
            for symbol, row in row_by_symbol.items():
                price, closes[symbol] = (
                    first_trade_prices.get((symbol, timestamp), row["open"]),
                    row["close"],
                )
                if target_long[symbol] and symbol not in positions:
                    positions[symbol] = allocation * (1 - FEE) / price
                    cash += fill_order(symbol, timestamp, "BUY", price) - allocation
                elif symbol in positions and not target_long[symbol]:
                    cash += fill_order(symbol, timestamp, "SELL", price)
                if row["signal"] != "HOLD":
                    target_long[symbol] = row["signal"] == "BUY"
            record_equity(timestamp)
        midnight = datetime.combine(day + timedelta(days=1), time())
        for symbol in list(positions):
            cash += fill_order(symbol, midnight, "SELL", closes[symbol])
            record_equity(midnight)
    return orders, list(equity_curve.values())


def make_market_data(seed, markets):
    """Return random-walk candles, trades for about half their minutes, and first-trade prices."""
    rng = random.Random(seed)
    candles = []
    trades = []
    first_trade_prices = {}
    for symbol, minutes in markets.items():
        close = 50.0
        for minute in minutes:
            open_price = close
            close = close * math.exp(rng.gauss(0, 0.005))
            prices = {"open": open_price, "high": 99.0, "low": 1.0}
            candles.append(
                make_candle(
                    10_000 * seed + len(candles), minute, close, symbol, **prices
                )
            )
            if rng.random() < 0.5:
                first_trade_prices[symbol, minute_at(minute)] = open_price * 1.001
                for seconds, price in ((1, NAN), (5, open_price * 1.001), (9, close)):
                    trades.append(
                        make_trade(
                            len(trades), 60 * minute + seconds, price, symbol=symbol
                        )
                    )
    return candles, trades, first_trade_prices


def run_backtest(spark, candles, trades):
    series = clean_series(frame(spark, candles))
    trades = frame(spark, trades, "trades")
    return portfolio_backtest(series, trades, CASH, FEE, RESERVE, zone="UTC")


MARKETS = {"A": range(0, 4000, 6), "B": range(0, 2000, 12), "C": [70]}


def test_orders_and_equity_match_sequential_simulation(spark, either_plan):
    candles, trades, first_trade_prices = make_market_data(0, MARKETS)
    invalid_candles = [
        make_candle(-1, 1000, 500.0),
        make_candle(-2, 1001, None),
        make_candle(-3, 1001.5, 50.0),
    ]
    result = run_backtest(spark, candles + invalid_candles, trades * 2)
    orders, equity_curve = simulate_account(model.signals(candles), first_trade_prices)
    assert len(orders) > 30 and min(row["cash"] for row in equity_curve) > 0
    assert_same_rows(result.orders.select(*orders[0]), orders)
    assert_same_rows(
        result.equity_curve.select(*equity_curve[0]), equity_curve, tolerance=1e-6
    )
    buy_orders_df = result.orders.where("side = 'BUY'").select(
        "stock_symbol", "local_time", "units"
    )
    assert (
        buy_orders_df.exceptAll(result.holdings.select(*buy_orders_df.columns)).count()
        == 0
    )


def test_orders_have_no_lookahead_bias(spark):
    candles, trades, _ = make_market_data(0, MARKETS)
    future_candles, _, _ = make_market_data(
        1, {"B": range(901, 1400, 5), "NEW": range(901, 2500, 7)}
    )
    modified_candles = [
        row for row in candles if row["local_time"] <= minute_at(900)
    ] + future_candles
    cutoff_filter = f"local_time <= TIMESTAMP_NTZ '{minute_at(900)}'"
    before, after = (
        collect_rows(run_backtest(spark, rows, trades).orders.where(cutoff_filter))
        for rows in (candles, modified_candles)
    )
    assert len(before) > 10
    assert_same_rows(after, before)

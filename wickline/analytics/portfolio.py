"""Backtest the signals of all symbols against a shared cash balance.

A BUY opens a position with a fraction of the available cash, and a SELL returns the proceeds to
the account. One symbol's gains and open positions therefore affect every later order for all
symbols. Positions still open at midnight are liquidated at their last close. No order depends on
data later than its own minute, and the cash is never overdrawn.

An order is filled one candle after its signal: at the first trade of that minute, or at the
candle's open if the trade feed has none.

A position's P&L scales with its stake, and a day's with its opening cash. All positions are
therefore computed in parallel for a unit stake and aggregated by minute. Only those aggregates are
processed sequentially, with days in parallel, and one growth factor per day is compounded.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    expr,
    lit,
    log,
    max_by,
    min_by,
    struct,
    to_date,
    when,
)

from wickline.analytics.quality import SPIKE_FACTOR, drop_price_spikes
from wickline.functions.clock import (
    EXCHANGE_ZONE,
    MINUTES_PER_DAY,
    floor_local_time,
    seconds_between,
    to_local_time,
)
from wickline.functions.numbers import is_price
from wickline.functions.rules import is_action
from wickline.operators.indicators import score, with_signal
from wickline.operators.series import Series, lag, lead, running_last
from wickline.schemas import BUY, DAY, KEY, SELL, SYMBOL, TIME
from wickline.strategy import DEFAULT_STRATEGY, Strategy
from wickline.workspace import materialize

_TIME_OF_MINUTE = f"timestampadd(MINUTE, minute, cast({DAY} AS timestamp_ntz))"


@dataclass(frozen=True)
class Portfolio:
    """The result of a backtest.

    ``orders`` has a row per fill, ``holdings`` a row per candle with an open position, and
    ``equity_curve`` the account state at the end of every minute with a candle or a fill.
    """

    orders: DataFrame
    holdings: DataFrame
    equity_curve: DataFrame

    def statement(self) -> DataFrame:
        """Join orders to the equity curve, keeping one row for each minute without orders."""
        return self.orders.join(self.equity_curve, TIME, "right")


def portfolio_backtest(
    clean_candles: Series,
    trades: DataFrame,
    cash: float = 1_000_000.0,
    fee: float = 0.0,
    reserve: float = 19.0,
    strategy: Strategy = DEFAULT_STRATEGY,
    zone: str = EXCHANGE_ZONE,
) -> Portfolio:
    """Run a backtest from the initial ``cash``, charging a proportional ``fee`` on every order.

    Buys in the same minute get equal stakes, sized to leave ``reserve`` such stakes in cash: by
    default a single buy uses 5%. Candles not aligned to a minute are excluded, as are price spikes,
    since no order could have been filled at an erroneous price such as a misplaced decimal point.
    """
    if min(cash, reserve) <= 0 or not 0 <= fee < 1:
        raise ValueError(
            f"need positive cash and reserve, a fee below 1: {cash}, {reserve}, {fee}"
        )
    candles = clean_candles.where(col(TIME) == floor_local_time(col(TIME), 1))
    scored = score(drop_price_spikes(candles.select("open", "close")), strategy)
    signals = with_signal(scored, strategy).select(*KEY, "open", "close", "signal")
    positions = _compute_positions(_with_fill_prices(signals, trades, zone), fee)
    account = materialize(_simulate_account(positions, cash, fee, reserve))

    stakes = account.select(DAY, col("minute").alias("entry"), "stake")
    sized_positions = (
        positions.where("held OR was_held")
        .join(stakes, [DAY, "entry"])
        .withColumns({"units": expr("units * stake"), TIME: expr(_TIME_OF_MINUTE)})
    )
    is_held, units = col("held"), col("units")
    proceeds = units * col("price") * (1 - fee)
    orders = sized_positions.where("held != was_held").select(
        *KEY,
        when(is_held, BUY).otherwise(SELL).alias("side"),
        "price",
        "price_source",
        units,
        when(is_held, units).otherwise(0.0).alias("units_held"),
        when(is_held, -col("stake")).otherwise(proceeds).alias("cash_flow"),
    )
    holdings = sized_positions.where(is_held).selectExpr(
        *KEY, "units", "close", "units * close market_value"
    )
    return Portfolio(orders, holdings, _build_equity_curve(sized_positions, account))


def _with_fill_prices(signals: DataFrame, trades: DataFrame, zone: str) -> DataFrame:
    first_trades = (
        trades.where(is_price("price"))
        .withColumn("clock", to_local_time("trade_time", zone))
        .groupBy(SYMBOL, floor_local_time(col("clock"), 1).alias(TIME))
        .agg(min_by("price", struct("trade_time", "trade_id")).alias("traded"))
    )
    is_plausible = (col("traded") / col("open")).between(1 / SPIKE_FACTOR, SPIKE_FACTOR)
    return signals.join(first_trades.hint("merge"), list(KEY), "left").select(
        *KEY,
        "close",
        "signal",
        when(is_plausible, col("traded")).otherwise(col("open")).alias("price"),
        when(is_plausible, "trade").otherwise("open").alias("price_source"),
    )


def _compute_positions(priced_signals: DataFrame, fee: float) -> DataFrame:
    """Compute each candle's position state: ``held``, ``entry`` minute and ``units`` per stake.

    Minutes count from midnight. A position open at day end gets a closing row at the next midnight.
    """
    minute = seconds_between(col(DAY).cast("timestamp_ntz"), col(TIME)) / 60
    df = materialize(priced_signals).withColumn(DAY, to_date(TIME))
    df = df.withColumns({"session": struct(SYMBOL, DAY), "minute": minute.cast("int")})
    is_entry = expr("held AND NOT was_held")
    positions = materialize(
        Series.of(df, order=[TIME], key="session")
        .with_windows(wanted=running_last(when(is_action(), col("signal") == BUY)))
        .with_windows(
            held=lag("wanted"),
            was_held=lag("wanted", 2),
            previous=lag("close"),
            next=lead(TIME),
        )
        .with_columns(held=expr("held IS TRUE"), was_held=expr("was_held IS TRUE"))
        .with_windows(
            entry=running_last(when(is_entry, col("minute"))),
            units=running_last(when(is_entry, (1 - fee) / col("price"))),
        )
        .rows.drop("session", TIME, "signal", "wanted")
    )
    liquidation_cols = {
        "minute": lit(MINUTES_PER_DAY),
        "held": lit(False),
        "was_held": lit(True),
        "previous": col("close"),
        "price": col("close"),
        "price_source": lit("close"),
    }
    return positions.union(
        positions.where("held AND next IS NULL").withColumns(liquidation_cols)
    )


def _simulate_account(
    positions: DataFrame, cash: float, fee: float, reserve: float
) -> DataFrame:
    """Compute the ``stake`` per buy and the closing ``cash`` balance for every minute."""

    def simulate_day(flows: pa.Table) -> pa.Table:
        minute, entry, purchases, proceeds = (
            column.to_numpy() for column in flows.columns[1:]
        )
        size = MINUTES_PER_DAY + 1
        purchases = np.bincount(minute, purchases, size)
        proceeds_matrix = np.zeros((size, size))
        np.add.at(proceeds_matrix, (minute, entry), proceeds)
        minutes = np.unique(minute)
        stakes = np.zeros(size)
        balances = [1.0]
        for t in minutes:
            stakes[t] = balances[-1] / (reserve + purchases[t])
            balances.append(reserve * stakes[t] + proceeds_matrix[t] @ stakes)
        day = flows[DAY].slice(0, len(minutes))
        columns = {
            DAY: day,
            "minute": minutes,
            "stake": stakes[minutes],
            "cash": balances[1:],
        }
        return pa.table(columns)

    flows = positions.groupBy(
        DAY, "minute", expr("IF(was_held AND NOT held, entry, 0) AS entry")
    ).agg(
        expr("count_if(held AND NOT was_held) AS purchases"),
        (expr("sum(IF(was_held AND NOT held, units * price, 0))") * (1 - fee)).alias(
            "proceeds"
        ),
    )
    schema = f"{DAY} date, minute int, stake double, cash double"
    normalized = materialize(flows.groupBy(DAY).applyInArrow(simulate_day, schema))
    # One row per day, so the unpartitioned window and the broadcast stay small.
    prior_growth = F.sum("growth").over(Window.orderBy(DAY)) - col("growth")
    daily_growth = normalized.groupBy(DAY).agg(
        log(max_by("cash", "minute")).alias("growth")
    )
    opening_cash = broadcast(
        daily_growth.select(DAY, (cash * exp(prior_growth)).alias("opening"))
    )
    return normalized.join(opening_cash, DAY).selectExpr(
        DAY, "minute", "stake * opening AS stake", "cash * opening AS cash"
    )


def _build_equity_curve(sized_positions: DataFrame, account: DataFrame) -> DataFrame:
    changes = sized_positions.groupBy(DAY, "minute").agg(
        expr(
            "sum(units * (IF(held, close, 0) - IF(was_held, previous, 0))) AS value_change"
        ),
        expr("sum(int(held) - int(was_held)) AS count_change"),
    )
    # Each partition has at most one row per minute of the day.
    day_window = Window.partitionBy(DAY).orderBy("minute")
    open_count = coalesce(F.sum("count_change").over(day_window), lit(0))
    # Force zero when no positions are open; the running sum leaves floating-point error.
    value = when(open_count > 0, F.sum("value_change").over(day_window)).otherwise(0.0)
    state = struct(
        "cash", value.alias("holdings_value"), open_count.alias("open_positions")
    )
    # Deduplicate midnight, which ends one day and may begin the next with the same account state.
    return (
        account.join(changes, [DAY, "minute"], "left")
        .select(expr(_TIME_OF_MINUTE).alias(TIME), DAY, state.alias("state"))
        .groupBy(TIME)
        .agg(max_by("state", DAY).alias("state"))
        .selectExpr(TIME, "state.*", "state.cash + state.holdings_value AS equity")
    )

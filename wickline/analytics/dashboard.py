"""Signal aggregations for dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    inline,
    max_by,
    min_by,
    struct,
    when,
)

from wickline.analytics.market import signal_counts
from wickline.functions.clock import floor_local_time
from wickline.functions.numbers import finite_or_null, is_finite
from wickline.functions.rules import is_action
from wickline.operators.bars import aggregate_daily_candles
from wickline.schemas import SYMBOL, TIME, VALUES
from wickline.strategy import DEFAULT_STRATEGY, Strategy


def performance_summary(signals: DataFrame) -> DataFrame:
    """Compute daily OHLCV, return and signal counts per symbol, ignoring non-finite values."""
    sanitized_signals = signals.withColumns(
        {name: finite_or_null(name) for name in VALUES}
    )
    return aggregate_daily_candles(sanitized_signals, **signal_counts())


def latest_signal_board(
    signals: DataFrame, markets: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Return the latest signal row and the latest BUY or SELL for each listed market."""
    action_time = when(is_action(), col(TIME))
    latest_signals = signals.groupBy(SYMBOL).agg(
        max_by(struct(*_get_display_columns(strategy)), TIME).alias("newest"),
        max_by("signal", action_time).alias("last_action"),
        F.max(action_time).alias("last_action_time"),
    )
    board = markets.select(SYMBOL).join(latest_signals, SYMBOL, "left")
    return board.select(SYMBOL, "newest.*", "last_action", "last_action_time")


def chart_points(
    signals: DataFrame, bucket_minutes: int = 60, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Downsample to the first, last, lowest and highest finite close per symbol and time bucket.

    These rows preserve the shape of a line chart at a resolution of ``bucket_minutes``.
    """
    point = struct(*_get_display_columns(strategy))
    close = col("close")
    bucket_points = array(
        min_by(point, TIME),
        max_by(point, TIME),
        min_by(point, struct(close, TIME)),
        min_by(point, struct(-close, TIME)),
    )
    return (
        signals.where(is_finite("close"))
        .groupBy(SYMBOL, floor_local_time(col(TIME), bucket_minutes))
        .agg(array_distinct(bucket_points).alias("points"))
        .select(SYMBOL, inline("points"))
    )


def _get_display_columns(strategy: Strategy) -> tuple[str, ...]:
    return (TIME, "close", strategy.sma, strategy.ema, strategy.rsi, "signal")

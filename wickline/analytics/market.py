"""Market-wide analytics: top movers, breadth, volatility and beta against a lead symbol."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count_if,
    covar_pop,
    desc,
    inline,
    lit,
    log,
    row_number,
    sqrt,
    stddev_pop,
    struct,
    to_date,
    try_divide,
    unix_date,
    when,
)

from wickline.functions.clock import minutes
from wickline.operators.bars import aggregate_daily_candles
from wickline.operators.series import Series, lag
from wickline.operators.skew import lookup_join
from wickline.schemas import BUY, DAY, HOLD, KEY, SELL, SYMBOL, TIME
from wickline.strategy import DEFAULT_STRATEGY, Strategy
from wickline.workspace import materialize


def signal_counts() -> dict[str, Column]:
    """Return aggregate expressions that count each signal type."""
    signals = {"buys": BUY, "sells": SELL, "holds": HOLD}
    return {name: count_if(col("signal") == signal) for name, signal in signals.items()}


def top_movers(clean_candles: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each day's top gainers and losers, breaking ties by ascending symbol."""
    day_return = col("day_return")
    side = when(day_return > 0, "gainer").when(day_return < 0, "loser")
    rank_window = Window.partitionBy(DAY, "side").orderBy(
        F.abs(day_return).desc(), SYMBOL
    )
    return (
        aggregate_daily_candles(clean_candles)
        .withColumn("side", side)
        .where(col("side").isNotNull())
        .select(
            DAY,
            "side",
            row_number().over(rank_window).alias("place"),
            SYMBOL,
            day_return,
        )
        .where(col("place") <= top_n)
    )


def market_breadth(
    signals: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Compute signal counts, advancing and declining symbol counts, and mean RSI per timestamp."""
    return signals.groupBy(TIME).agg(
        F.count("*").alias("symbols"),
        *(count.alias(name) for name, count in signal_counts().items()),
        count_if(col("delta") > 0).alias("rising"),
        count_if(col("delta") < 0).alias("falling"),
        avg(strategy.rsi).alias("mean_rsi"),
    )


def close_ratios(clean_candles: Series) -> DataFrame:
    """Compute the ``ratio`` of each close to the previous close, including across time gaps."""
    return (
        clean_candles.select("close")
        .with_windows(previous=lag("close"))
        .rows.where(col("previous").isNotNull())
        .select(*KEY, (col("close") / col("previous")).alias("ratio"))
    )


def daily_volatility(clean_candles: Series) -> DataFrame:
    """Compute daily and trailing 7-day realized volatility (root of summed squared log returns)."""
    # One row per symbol and day, so the number of days bounds each window partition.
    week_window = Window.partitionBy(SYMBOL).orderBy(unix_date(DAY)).rangeBetween(-6, 0)
    return (
        close_ratios(clean_candles)
        .groupBy(SYMBOL, to_date(TIME).alias(DAY))
        .agg(
            F.count("*").alias("return_count"),
            F.sum(log("ratio") ** 2).alias("variance"),
        )
        .select(
            SYMBOL,
            DAY,
            "return_count",
            sqrt("variance").alias("day_volatility"),
            sqrt(F.sum("variance").over(week_window)).alias("week_volatility"),
        )
    )


def busiest_symbol(candles: DataFrame) -> str | None:
    """Return the symbol with the most rows, breaking ties by ascending symbol."""
    counts = candles.where(col(SYMBOL).isNotNull()).groupBy(SYMBOL).count()
    top_row = counts.orderBy(desc("count"), SYMBOL).first()
    return top_row and top_row[SYMBOL]


def lead_market_beta(
    clean_candles: DataFrame, lead: str | None, min_pairs: int = 10
) -> DataFrame:
    """Compute each symbol's beta and correlation against ``lead`` from one-minute log returns."""
    # Emit each close twice: as current for its own minute and as previous for the next.
    time_keys = array(
        struct(TIME, lit(True).alias("current")),
        struct((col(TIME) + minutes(1)).alias(TIME), lit(False).alias("current")),
    )
    close = col("close")
    is_current = col("current")
    ratio = F.max(when(is_current, close)) / F.max(when(~is_current, close))
    returns = materialize(
        clean_candles.select(SYMBOL, close, inline(time_keys))
        .groupBy(*KEY)
        .agg(log(ratio).alias("own"))
        .where(col("own").isNotNull())
    )
    lead_symbol = lit(lead).cast("string")
    benchmark = returns.where(col(SYMBOL) == lead_symbol).select(
        TIME, col("own").alias("lead")
    )
    pairs = lookup_join(
        returns.where(col(SYMBOL) != lead_symbol), benchmark, [TIME], "inner"
    )

    def stddev_or_null(name: str) -> Column:
        return when(F.min(name) < F.max(name), stddev_pop(name))

    covariance = covar_pop("own", "lead")
    return (
        pairs.groupBy(SYMBOL, lead_symbol.alias("lead_symbol"))
        .agg(
            F.count("*").alias("pair_count"),
            try_divide(covariance, stddev_or_null("lead") ** 2).alias("beta"),
            try_divide(
                covariance, stddev_or_null("lead") * stddev_or_null("own")
            ).alias("correlation"),
        )
        .where(col("pair_count") >= min_pairs)
    )

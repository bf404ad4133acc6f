"""Grid search over indicator periods on cleaned candles.

A signal is a hit if the symbol's next close moves in the predicted direction, and a miss if it
moves in the opposite direction. All strategies are evaluated in one pass, and each distinct
indicator is computed once. Results use a wide format to avoid duplicating rows per strategy.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, expr, inline, to_date

from wickline.functions.rules import trading_signal
from wickline.operators.indicators import score
from wickline.operators.series import Series, lead
from wickline.schemas import DAY, SYMBOL, TIME
from wickline.strategy import DEFAULT_STRATEGY, Strategy

PARAM_COLUMNS = ("sma_rows", "ema_span", "rsi_rows")
DEFAULT_GRID = tuple(
    Strategy(*periods) for periods in product((5, 10, 20), (10, 20, 50), (10, 14))
)


def parameter_sweep(
    candles: Series, grid: Sequence[Strategy] = DEFAULT_GRID
) -> DataFrame:
    """Count buys, sells, hits and misses for each strategy and symbol."""
    signal_counts = _build_grid_structs(
        grid,
        """{setting},
           count_if(stance_{i} = 1) AS buys, count_if(stance_{i} = -1) AS sells,
           count_if(stance_{i} * move = 1) AS hits, count_if(stance_{i} * move = -1) AS misses""",
    )
    totals_df = (
        _compute_grid_signals(candles, grid)
        .groupBy(SYMBOL)
        .agg(signal_counts.alias("tallies"))
    )
    return totals_df.select(SYMBOL, inline("tallies"))


def walk_forward_tuning(
    candles: Series,
    grid: Sequence[Strategy] = DEFAULT_GRID,
    baseline: Strategy = DEFAULT_STRATEGY,
) -> DataFrame:
    """Select the best strategy on each symbol's prior days and evaluate it on the current day.

    Strategies are ranked by hits minus misses, with ties going to the shortest periods. A signal
    is attributed to the day of the close that determines its outcome, which avoids look-ahead
    bias. ``baseline`` is the strategy to compare against and must be in the grid.
    """
    if baseline not in grid:
        raise ValueError(f"the grid lacks the setting to compare with: {baseline}")
    daily_scores_df = (
        _compute_grid_signals(candles, grid)
        .where(col("next_time").isNotNull())
        .groupBy(SYMBOL, to_date("next_time").alias(DAY))
        .agg(
            F.min(to_date(TIME)).alias("first_signal_day"),
            *(expr(f"sum(stance_{i} * move) AS score_{i}") for i in range(len(grid))),
        )
    )
    # Each window partition has one row per day, so its size is bounded by the date range.
    past_scores = (
        f"sum(score_{i}) OVER (PARTITION BY {SYMBOL} ORDER BY {DAY}) - score_{i} AS past_{i}"
        for i in range(len(grid))
    )
    candidates = _build_grid_structs(
        grid,
        "-past_{i} AS rank, {setting}, past_{i} AS past_score, score_{i} AS day_score",
    )
    baseline_score = col(f"score_{grid.index(baseline)}").alias("default_score")
    return (
        daily_scores_df.selectExpr("*", *past_scores)
        .where(col("first_signal_day") < col(DAY))
        .withColumn("choice", array_min(candidates))
        .select(SYMBOL, DAY, "choice.*", baseline_score)
        .drop("rank")
    )


def _compute_grid_signals(candles: Series, grid: Sequence[Strategy]) -> DataFrame:
    """Compute each strategy's signal (``stance_<i>``) and the next price ``move`` as 1, 0 or -1."""
    scored_df = score(
        candles.select("close"), *grid, next_close=lead("close"), next_time=lead(TIME)
    )
    signal_cols = {
        f"stance_{i}": trading_signal(strategy, (1, -1, 0))
        for i, strategy in enumerate(grid)
    }
    move_expr = "coalesce(int(sign(next_close - close)), 0) AS move"
    return scored_df.withColumns(signal_cols).selectExpr(
        SYMBOL, TIME, "next_time", move_expr, *signal_cols
    )


def _build_grid_structs(grid: Sequence[Strategy], fields_template: str) -> Column:
    """Build an array with one struct per strategy from the SQL ``fields_template``.

    In the template, ``{i}`` is the strategy's index and ``{setting}`` expands to its periods.
    """
    structs = []
    for index, strategy in enumerate(grid):
        periods = ", ".join(
            f"{getattr(strategy, name)} AS {name}" for name in PARAM_COLUMNS
        )
        structs.append(f"struct({fields_template.format(i=index, setting=periods)})")
    return expr(f"array({', '.join(structs)})")

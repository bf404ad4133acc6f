"""Compute signal rows from candles: the candle, its indicators, and BUY, SELL or HOLD."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from wickline.functions.numbers import nan_to_null
from wickline.operators.indicators import (
    build_candle_series,
    score,
    score_series,
    with_signal,
)
from wickline.operators.series import Series, lead
from wickline.operators.skew import reusable
from wickline.operators.validation import clean_series
from wickline.schemas import KEY, TIME, VALUES
from wickline.strategy import DEFAULT_STRATEGY, Strategy


def candle_signals(
    candles: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Return one signal row per symbol and time, using the latest record for that key.

    Scoring runs before deduplication, so a duplicated minute takes several rows in window frames.
    """
    return _score_and_deduplicate(build_candle_series(candles), strategy).rows


def signal_series(candles: DataFrame, strategy: Strategy = DEFAULT_STRATEGY) -> Series:
    """Return ``candle_signals`` as one series per symbol, for processing signals in order."""
    series = build_candle_series(candles)
    return series.per_time(_score_and_deduplicate(series, strategy))


def clean_signals(
    candles: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Compute signal rows for valid candles, deduplicating them before scoring."""
    scored_df = score(clean_series(candles), strategy)
    return with_signal(scored_df, strategy).select(*strategy.signal_columns)


def compute_bar_signals(
    bars: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Compute signal rows for aggregated bars, which must be unique by symbol and time."""
    scored_df = score(Series.of(reusable(bars), order=[TIME]), strategy)
    return with_signal(scored_df, strategy).select(*strategy.signal_columns)


def merge_signals(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``stored``, preserving the stored ``old_signal`` column."""
    value_cols = [name for name in changes.columns if name not in KEY]
    # Rows newer than the latest stored row are always inserts, so they skip the join's shuffle.
    in_range = (col(TIME) <= stored.agg(F.max(TIME)).scalar()).eqNullSafe(True)
    joined_df = stored.select(
        *KEY, struct(*value_cols).alias("old"), "old_signal"
    ).join(
        changes.where(in_range).select(*KEY, struct(*value_cols).alias("new")),
        list(KEY),
        "full",
    )
    merged_df = joined_df.withColumn("row", coalesce("new", "old")).select(
        *KEY, "row.*", "old_signal"
    )
    return merged_df.unionByName(changes.where(~in_range), allowMissingColumns=True)


def _score_and_deduplicate(series: Series, strategy: Strategy) -> Series:
    def build_signal_rows(scored_df: DataFrame) -> DataFrame:
        latest_df = scored_df.where(~col("_next_time").eqNullSafe(col(TIME)))
        cleaned_df = latest_df.withColumns({name: nan_to_null(name) for name in VALUES})
        return with_signal(cleaned_df, strategy).select(*strategy.signal_columns)

    return score_series(series, strategy, _next_time=lead(TIME)).transform(
        build_signal_rows
    )

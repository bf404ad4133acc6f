"""Detect signal runs, RSI extremes and moving average crossovers per symbol."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, max_by, min_by, struct, when

from wickline.operators.series import Series, lag, running_last
from wickline.schemas import KEY, SYMBOL, TIME
from wickline.strategy import DEFAULT_STRATEGY, Strategy


def with_runs(series: Series, label_col: str) -> DataFrame:
    """Identify runs of consecutive rows with the same ``label_col``, using null-safe equality.

    Adds ``run_start``, the ordering value of the run's first row, and ``previous_<label_col>``,
    the label of the previous run.
    """
    run_metadata = struct(
        col(series.order[0]).alias("run_start"),
        col("_before").alias(f"previous_{label_col}"),
    )
    is_run_start = ~col(label_col).eqNullSafe(col("_before")) | col("_earlier").isNull()
    return (
        series.with_windows(_before=lag(label_col), _earlier=lag(series.order[0]))
        .with_windows(_run=running_last(when(is_run_start, run_metadata)))
        .rows.select(*series.rows.columns, "_run.*")
    )


def signal_runs(signals: Series) -> DataFrame:
    """Return one row per run of consecutive equal signals. Time gaps do not end a run."""
    return (
        with_runs(signals.select("signal", "close"), "signal")
        .groupBy(
            SYMBOL, col("run_start").alias("start_time"), "signal", "previous_signal"
        )
        .agg(
            F.max(TIME).alias("end_time"),
            count("*").alias("row_count"),
            min_by("close", TIME).alias("first_close"),
            max_by("close", TIME).alias("last_close"),
        )
        .select(
            SYMBOL,
            "start_time",
            "end_time",
            "signal",
            "previous_signal",
            "row_count",
            "first_close",
            "last_close",
        )
    )


def rsi_extreme_episodes(
    signals: Series, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Return one row per overbought or oversold run, with its most extreme RSI."""
    rsi = col(strategy.rsi)
    is_overbought = rsi >= strategy.overbought
    is_oversold = rsi <= strategy.oversold
    zone = when(is_overbought, "overbought").when(is_oversold, "oversold")
    peak = when(col("zone") == "overbought", F.max(rsi)).otherwise(F.min(rsi))
    return (
        with_runs(signals.select(rsi, zone.alias("zone")), "zone")
        .where(col("zone").isNotNull())
        .groupBy(SYMBOL, col("run_start").alias("start_time"), "zone")
        .agg(
            F.max(TIME).alias("end_time"),
            count("*").alias("row_count"),
            peak.alias("peak_rsi"),
        )
        .select(SYMBOL, "start_time", "end_time", "zone", "row_count", "peak_rsi")
    )


def average_crossovers(
    signals: Series, strategy: Strategy = DEFAULT_STRATEGY, tolerance: float = 1e-9
) -> DataFrame:
    """Return the rows where the SMA crosses above or below the EMA.

    Rows where the relative difference is within ``tolerance`` are ignored, so floating-point
    noise does not produce false crossovers when prices are flat.
    """
    spread = col(strategy.sma) - col(strategy.ema)
    threshold = F.abs(strategy.ema) * tolerance
    direction = when(spread > threshold, "up").when(spread < -threshold, "down")
    output_columns = (strategy.sma, strategy.ema, strategy.rsi, "signal")
    return (
        signals.select(direction.alias("direction"), *output_columns)
        .where(col("direction").isNotNull())
        .with_windows(previous=lag("direction"))
        .rows.where(col("direction") != col("previous"))
        .select(*KEY, "direction", *output_columns)
    )

"""Backtesting, parameter tuning and model training jobs."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wickline.analytics import backtest, factor, models, portfolio, smoothing, tuning
from wickline.operators.signals import signal_series
from wickline.operators.validation import clean_candles, clean_series
from wickline.plans.signals import candle_signals, clean_signals
from wickline.sources.datasets import read_table
from wickline.workspace import resolve_output_folder

# Default train/test cutoff for the direction model, in local wall-clock time.
TRAINING_CUT = datetime(2022, 9, 15)


def signal_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute BUY and SELL hit rates at horizons of 1, 5 and 15 candles."""
    return backtest.signal_accuracy(
        signal_series(read_table(spark, data_dir, "candles"))
    )


def backtest_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate round-trip trades that enter on BUY and exit on SELL."""
    return backtest.round_trips(signal_series(read_table(spark, data_dir, "candles")))


def backtest_equity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the strategy's equity with a buy-and-hold baseline for each symbol."""
    return backtest.equity_summary(
        signal_series(read_table(spark, data_dir, "candles"))
    )


def signal_fills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each BUY or SELL signal to the first subsequent trade and compute slippage."""
    trades_df = read_table(spark, data_dir, "trades")
    return backtest.signal_fills(candle_signals(spark, data_dir), trades_df)


def timeframe_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each one-minute signal with that of the latest completed 15-minute candle."""
    return backtest.timeframe_confirmation(clean_signals(spark, data_dir))


def portfolio_backtest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backtest all symbols with a shared cash balance. Write the orders, holdings and equity curve.

    Returns the account statement: the equity curve joined with each minute's orders.
    """
    candles = clean_series(read_table(spark, data_dir, "candles"))
    result = portfolio.portfolio_backtest(
        candles, read_table(spark, data_dir, "trades")
    )
    output_folder = resolve_output_folder(spark, output, "portfolio")
    published_dfs = {
        name: (output_folder / name).publish(df) for name, df in vars(result).items()
    }
    return portfolio.Portfolio(**published_dfs).statement()


def parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count signal hits and misses per symbol for each of 18 parameter combinations."""
    return tuning.parameter_sweep(clean_series(read_table(spark, data_dir, "candles")))


def walk_forward_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select each symbol's best parameters from prior days and evaluate them on the next day."""
    return tuning.walk_forward_tuning(
        clean_series(read_table(spark, data_dir, "candles"))
    )


def fit_ema_smoothing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the EMA smoothing factor that best predicts each symbol's next close."""
    return smoothing.fit_ema_smoothing(
        clean_series(read_table(spark, data_dir, "candles"))
    )


def common_market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each symbol's loading on the common market factor."""
    return factor.common_market_factor(
        clean_candles(read_table(spark, data_dir, "candles"))
    )


def direction_classifier(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut: datetime = TRAINING_CUT,
) -> DataFrame:
    """Train and save a next-close direction classifier, and score the candles after the cutoff."""
    labelled_df = models.build_labelled_examples(
        clean_series(read_table(spark, data_dir, "candles"))
    )
    with resolve_output_folder(
        spark, output, "direction-model"
    ).new_edition() as model_folder:
        return models.classify_direction(labelled_df, cut, model_folder.path)


def return_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress each symbol's next return on the two inputs of the signal rule."""
    labelled_df = models.build_labelled_examples(
        clean_series(read_table(spark, data_dir, "candles"))
    )
    return models.return_regression(labelled_df)


def market_regimes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster symbol-days into four regimes by their signals and RSI, and save the centroids."""
    daily_features_df = models.daily_behaviour(clean_signals(spark, data_dir))
    with resolve_output_folder(
        spark, output, "regime-centres"
    ).new_edition() as model_folder:
        return models.market_regimes(daily_features_df, model_folder.path)

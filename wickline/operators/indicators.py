"""Moving averages and the relative strength index (RSI) of each symbol's close prices.

Window frames are row-based rather than time-based, and duplicate timestamps count as separate
rows. A null, NaN or infinite close stays in the frame and is treated as missing. A mean is null
unless its frame is full and has no missing values. Rows without a symbol or timestamp are dropped.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, try_divide

from wickline.functions.numbers import finite_or_null
from wickline.functions.rules import has_valid_key, trading_signal
from wickline.operators.ema import ExponentialAverages
from wickline.operators.series import Recurrence, RunningAggregate, Series, Shift, lag
from wickline.strategy import DEFAULT_STRATEGY, Strategy

EMA_STATE = "_ema_state"


def build_candle_series(candles: DataFrame) -> Series:
    """Build a per-symbol series of candles with valid keys, ordered by time, then arrival."""
    return Series.of(candles.where(has_valid_key()))


def with_sma(candles: DataFrame, rows: int = 5) -> DataFrame:
    """Add ``SMA_<rows>``, the mean of the last ``rows`` closes."""
    strategy = Strategy(sma_rows=rows)
    framed = (
        _with_close(build_candle_series(candles))
        .with_windows(**_close_lags(rows - 1))
        .rows
    )
    return sma_of_past_closes(framed, strategy).select(*candles.columns, strategy.sma)


def with_ema(candles: DataFrame, span: int = 10) -> DataFrame:
    """Add ``EMA_<span>``, seeded with the first close and null until ``span`` closes are seen."""
    strategy = Strategy(ema_span=span)
    ema = ExponentialAverages(finite_or_null("close"), (span,))
    state_df = build_candle_series(candles).with_windows(**{EMA_STATE: ema}).rows
    return state_df.withColumn(strategy.ema, ema.value(col(EMA_STATE), span)).drop(
        EMA_STATE
    )


def with_rsi(candles: DataFrame, rows: int = 10) -> DataFrame:
    """Add ``RSI_<rows>`` and its inputs: delta, gain, loss, their simple means, and their ratio.

    The RSI is null, not 100, when the frame contains no losses.
    """
    strategy = Strategy(rsi_rows=rows)
    framed = (
        _with_close(build_candle_series(candles)).with_windows(**_close_lags(rows)).rows
    )
    return rsi_of_past_closes(framed, strategy).select(
        *candles.columns, *strategy.rsi_columns
    )


def with_indicators(
    candles: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Add all nine indicator columns using one shuffle and one sort."""
    scored_df = score(build_candle_series(candles), strategy)
    return scored_df.select(*candles.columns, *strategy.indicator_columns)


def with_signal(
    indicators: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Add ``signal`` to a DataFrame that already has the indicator columns."""
    return indicators.withColumn("signal", trading_signal(strategy))


def score(
    series: Series,
    *strategies: Strategy,
    **windows: Shift | RunningAggregate | Recurrence,
) -> DataFrame:
    """Return the result of ``score_series`` as a DataFrame."""
    return score_series(series, *strategies, **windows).rows


def score_series(
    series: Series,
    *strategies: Strategy,
    **windows: Shift | RunningAggregate | Recurrence,
) -> Series:
    """Add the indicators for all ``strategies``, plus any extra ``windows``, in one pass.

    The intermediate columns ``past_close(n)`` and ``EMA_STATE`` are kept because they are needed
    to resume a series later. To resume, pass a seeded EMA as ``EMA_STATE`` in ``windows``.
    """

    def add_sma_and_rsi(rows: DataFrame) -> DataFrame:
        for strategy in {s.sma: s for s in strategies}.values():
            rows = sma_of_past_closes(rows, strategy)
        for strategy in {s.rsi: s for s in strategies}.values():
            rows = rsi_of_past_closes(rows, strategy)
        return rows

    spans = {s.ema: s.ema_span for s in strategies}
    windows.setdefault(
        EMA_STATE, ExponentialAverages(col(past_close(0)), tuple(spans.values()))
    )
    lags = _close_lags(max(s.lookback for s in strategies))
    # The EMA blocks predicate pushdown. If SMA and RSI were computed after it, a filter on the
    # signal would inline their sums several times, making the generated method too long to compile.
    scored = _with_close(series).with_windows(add_sma_and_rsi, **lags, **windows)
    state = col(EMA_STATE)
    return scored.with_columns(
        **{name: ExponentialAverages.value(state, span) for name, span in spans.items()}
    )


def past_close(rows: int) -> str:
    """Return the name of the intermediate column holding the cleaned close lagged by ``rows``."""
    return f"_close_{rows}"


def sma_of_past_closes(framed: DataFrame, strategy: Strategy) -> DataFrame:
    """Add the SMA, computed from the existing ``past_close`` lag columns."""
    return framed.withColumn(
        strategy.sma, _mean(map(past_close, _frame_offsets(strategy.sma_rows)))
    )


def rsi_of_past_closes(framed: DataFrame, strategy: Strategy) -> DataFrame:
    """Add the RSI and its intermediate columns, computed from the ``past_close`` lag columns."""
    close_pairs = [
        (past_close(n + 1), past_close(n)) for n in _frame_offsets(strategy.rsi_rows)
    ]
    gains = [_positive_diff_sql(curr, prev) for prev, curr in close_pairs]
    losses = [_positive_diff_sql(prev, curr) for prev, curr in close_pairs]
    intermediate_cols = {
        "delta": col(past_close(0)) - col(past_close(1)),
        "gain": expr(gains[-1]),
        "loss": expr(losses[-1]),
        strategy.avg_gain: _mean(gains),
        strategy.avg_loss: _mean(losses),
    }
    rs = try_divide(strategy.avg_gain, strategy.avg_loss)
    rsi = 100 - 100 / (1 + rs)
    return framed.withColumns(intermediate_cols).withColumns(
        {"rs": rs, strategy.rsi: rsi}
    )


def _with_close(series: Series) -> Series:
    return series.with_columns(**{past_close(0): finite_or_null("close")})


def _close_lags(max_lag: int) -> dict[str, Shift]:
    # Spark recomputes a sliding window aggregate for every row. Summing lag columns in generated
    # code is faster, and any null close propagates to the sum without an extra check.
    return {past_close(n): lag(past_close(0), n) for n in range(1, max_lag + 1)}


def _frame_offsets(rows: int) -> range:
    """Return the lag offset of each row in a window frame, oldest first."""
    return range(rows - 1, -1, -1)


def _positive_diff_sql(value: str, baseline: str) -> str:
    return f"IF({value} <= {baseline}, 0D, {value} - {baseline})"


def _mean(terms: Iterable[str]) -> Column:
    terms = list(terms)
    return expr(f"({' + '.join(terms)}) / {len(terms)}")

"""Indicator periods and thresholds for generating signals from close prices."""

from __future__ import annotations

from dataclasses import dataclass

from wickline.schemas import CANDLE_COLUMNS, CANDLE_SCHEMA


@dataclass(frozen=True)
class Strategy:
    """Indicator periods, in rows, and the RSI thresholds that suppress a signal.

    Indicator column names include the period, so the defaults produce ``SMA_5``,
    ``EMA_10`` and ``RSI_10``.
    """

    sma_rows: int = 5
    ema_span: int = 10
    rsi_rows: int = 10
    overbought: float = 70.0
    oversold: float = 30.0

    def __post_init__(self) -> None:
        if min(self.sma_rows, self.ema_span, self.rsi_rows) < 1:
            raise ValueError(f"indicator periods must be at least 1: {self}")

    @property
    def sma(self) -> str:
        return f"SMA_{self.sma_rows}"

    @property
    def ema(self) -> str:
        return f"EMA_{self.ema_span}"

    @property
    def rsi(self) -> str:
        return f"RSI_{self.rsi_rows}"

    @property
    def avg_gain(self) -> str:
        return f"avg_gain_{self.rsi_rows}"

    @property
    def avg_loss(self) -> str:
        return f"avg_loss_{self.rsi_rows}"

    @property
    def lookback(self) -> int:
        """The number of preceding close prices needed to compute a row's SMA and RSI."""
        return max(self.sma_rows - 1, self.rsi_rows)

    @property
    def rsi_columns(self) -> tuple[str, ...]:
        """The column names of the RSI and its intermediate values."""
        return ("delta", "gain", "loss", self.avg_gain, self.avg_loss, "rs", self.rsi)

    @property
    def indicator_columns(self) -> tuple[str, ...]:
        return (self.sma, self.ema, *self.rsi_columns)

    @property
    def signal_columns(self) -> tuple[str, ...]:
        """The columns of a signal row: the candle, its indicators and the signal."""
        return (*CANDLE_COLUMNS, *self.indicator_columns, "signal")

    @property
    def indicator_schema(self) -> str:
        return ", ".join(f"{name} double" for name in self.indicator_columns)

    @property
    def signal_schema(self) -> str:
        return f"{CANDLE_SCHEMA}, {self.indicator_schema}, signal string"


DEFAULT_STRATEGY = Strategy()

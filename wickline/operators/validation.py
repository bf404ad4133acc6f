"""Validate candles and filter out invalid records."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wickline.functions.rules import reject_reason
from wickline.operators.history import last_per_key, deduplicate_series
from wickline.operators.indicators import build_candle_series
from wickline.operators.series import Series


def validate_candles(candles: DataFrame) -> DataFrame:
    """Add ``reject_reason``, which is null for valid candles. Supports batch and streaming."""
    return candles.withColumn("reject_reason", reject_reason())


def accepted(candles: DataFrame) -> DataFrame:
    """Return the candles that pass validation."""
    return candles.where(reject_reason().isNull())


def clean_candles(candles: DataFrame) -> DataFrame:
    """Return the latest valid record for each symbol and time."""
    return last_per_key(accepted(candles))


def clean_series(candles: DataFrame) -> Series:
    """Return ``clean_candles`` as one series per symbol."""
    return deduplicate_series(
        build_candle_series(candles).where(reject_reason().isNull())
    )

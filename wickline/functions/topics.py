"""Topic names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, when

# Per-symbol topic suffix, fallback topic for candles without a symbol, and signal output topic.
TOPIC_SUFFIX = "_topic"
DEFAULT_TOPIC = "default_topic"
SIGNAL_TOPIC = "output_topic"


def topic_for_symbol(
    symbol: Column, suffix: str = TOPIC_SUFFIX, default: str = DEFAULT_TOPIC
) -> Column:
    """Return the symbol's candle topic, or ``default`` if the symbol is null or empty."""
    return when(symbol != "", concat(lower(symbol), lit(suffix))).otherwise(default)

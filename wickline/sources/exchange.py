"""Batch and streaming readers for exchange candle data."""

from __future__ import annotations

import json
import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, expr, floor, try_subtract

from wickline.functions.clock import EXCHANGE_ZONE
from wickline.operators.history import last_per_key
from wickline.operators.responses import (
    LOOKBACK_SECONDS,
    RESOLUTION,
    explode_candles,
    classify_responses,
    extract_requested_candles,
)
from wickline.schemas import SEQ, SYMBOL, VALUES
from wickline.sources.endpoints import (
    CANDLES_PER_REQUEST,
    SECONDS_PER_DAY,
    SYMBOL_BITS,
    SYMBOLS_PER_TASK,
    CandleHistorySource,
    symbol_hash,
)
from wickline.workspace import allocate_folder

# Spark allows re-registering a data source, but registration is not thread-safe.
_REGISTRATION_LOCK = threading.Lock()


class Exchange:
    """Client for an exchange's history endpoint, scoped to a list or DataFrame of symbols.

    ``endpoint`` is an HTTP URL or the directory of a recording. Time ranges are half-open
    intervals ``[start, end)`` in epoch seconds.
    """

    def __init__(
        self,
        spark: SparkSession,
        endpoint: str,
        symbols: Sequence[str] | DataFrame,
        resolution: str = RESOLUTION,
        zone: str = EXCHANGE_ZONE,
        candles_per_request: int = CANDLES_PER_REQUEST,
    ) -> None:
        with _REGISTRATION_LOCK:
            spark.dataSource.register(CandleHistorySource)
        self.spark = spark
        self.zone = zone
        self._options = {
            "format": CandleHistorySource.name(),
            "endpoint": endpoint,
            "resolution": resolution,
            "candles_per_request": candles_per_request,
            **_build_symbol_option(symbols),
        }

    def read_history(self, start: int, end: int) -> DataFrame:
        """Read one candle per symbol and ``epoch``.

        Any failed request fails the read, to avoid silent data gaps.
        """
        return self._candles(
            self.spark.read.load(start=start, end=end, **self._options)
        )

    def stream_history(self, start: int, end: int | None = None) -> DataFrame:
        """Stream the candles of ``read_history``. Without ``end``, emit new ones as they close."""
        return self._candles(self._stream(start, end))

    def poll(
        self, lookback: int = LOOKBACK_SECONDS, end: int | None = None
    ) -> DataFrame:
        """Stream raw responses, fetching each symbol's last ``lookback`` seconds per batch."""
        return self._stream(0, end, lookback=lookback)

    def replay_polls(
        self, start: int, end: int, period: int, lookback: int
    ) -> DataFrame:
        """Simulate ``poll`` at each multiple of ``period`` in ``(start, end]``."""
        return self._stream(start, end, period=period, lookback=lookback)

    def recorded_span(self) -> tuple[int, int]:
        """Return the minimum and maximum epoch of a recording, or ``(0, 0)`` if it is empty."""
        epochs_df = self.spark.read.schema("epoch bigint").parquet(
            self._options["endpoint"]
        )
        min_epoch, max_epoch = epochs_df.agg(F.min("epoch"), F.max("epoch")).first()
        return min_epoch or 0, max_epoch or 0

    def _stream(self, start: int, end: int | None, **options: int) -> DataFrame:
        if end is not None:
            options["end"] = end
        return self.spark.readStream.load(start=start, **options, **self._options)

    def _candles(self, responses: DataFrame) -> DataFrame:
        return extract_requested_candles(classify_responses(responses), self.zone)


def record_answers(responses: DataFrame, path: str) -> None:
    """Write logged responses as a recording that can be used in place of the live exchange.

    Candles are deduplicated, keeping the latest version of each.
    """
    key = (SYMBOL, "resolution", "epoch")
    candles = explode_candles(classify_responses(responses)).select(*key, *VALUES, SEQ)
    _write_recording(last_per_key(candles, key), responses, path)


def record_polls(responses: DataFrame, path: str) -> None:
    """Write logged responses as a recording of raw payloads, timestamped by ``to_epoch``."""
    polls_df = responses.select(
        SYMBOL,
        "resolution",
        try_subtract("to_epoch", "from_epoch").alias("lookback"),
        col("to_epoch").alias("epoch"),
        "status_code",
        "body",
        col("response_id").alias(SEQ),
    )
    max_epoch = 1 << (62 - SYMBOL_BITS)
    in_range_df = polls_df.where(col("epoch").between(-max_epoch, max_epoch))
    key = (SYMBOL, "resolution", "lookback", "epoch")
    _write_recording(last_per_key(in_range_df, key), responses, path)


def _write_recording(df: DataFrame, responses: DataFrame, path: str) -> None:
    num_buckets = (
        responses.agg(approx_count_distinct(SYMBOL)).first()[0] // SYMBOLS_PER_TASK + 1
    )
    partition_cols = {
        "day": floor(col("epoch") / SECONDS_PER_DAY),
        "group": expr(
            f"shiftright(crc32(binary({SYMBOL})) * {num_buckets}, 32) || 'of{num_buckets}'"
        ),
    }
    rebalanced_df = (
        df.drop(SEQ).withColumns(partition_cols).hint("rebalance", *partition_cols)
    )
    rebalanced_df.write.partitionBy(*partition_cols).parquet(path)


def _build_symbol_option(symbols: Sequence[str] | DataFrame) -> dict[str, str]:
    """Build the data source option that specifies which symbols to read.

    A DataFrame is passed to tasks as files to avoid collecting it on the driver. Symbols are
    assigned to tasks in hash order, matching the bucketing of a recording.
    """
    if not isinstance(symbols, DataFrame):
        return {"symbols": json.dumps(sorted(set(symbols), key=symbol_hash))}
    spark = symbols.sparkSession
    path = allocate_folder(spark, "symbols").path
    sorted_df = (
        symbols.select(SYMBOL)
        .dropna()
        .distinct()
        .orderBy(expr(f"crc32(binary({SYMBOL}))"))
    )
    sorted_df.write.option("maxRecordsPerFile", SYMBOLS_PER_TASK).parquet(path)
    files = spark.read.schema(sorted_df.schema).parquet(path).inputFiles()
    return {"symbol_files": json.dumps(sorted(files))}

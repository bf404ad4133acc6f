"""Jobs that build, validate and maintain candle tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from wickline.operators import bars, history, storage, validation
from wickline.operators.messages import materialize_candles
from wickline.operators.responses import classify_responses, extract_final_candles
from wickline.schemas import CANDLE_COLUMNS, CANDLE_SCHEMA, KEY, SEQ
from wickline.sources.datasets import read_table
from wickline.sources.tables import UpsertTable, by_day
from wickline.workspace import resolve_output_folder

BAR_MINUTES = (5, 15, 60, 1440)


def nan_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace numeric and string NaN values in the candles with null."""
    return storage.nan_to_null(read_table(spark, data_dir, "candles"))


def ordered_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each candle's row number within its symbol's series."""
    return history.with_position(
        read_table(spark, data_dir, "candles").select(SEQ, *KEY)
    )


def last_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each symbol and time."""
    latest_df = history.last_per_key(read_table(spark, data_dir, "candles"))
    return latest_df.select(
        *KEY, *(name for name in latest_df.columns if name not in KEY)
    )


def unsent_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candles whose (symbol, time) key has not been delivered."""
    candles = read_table(spark, data_dir, "candles")
    return history.filter_unsent_rows(candles, read_table(spark, data_dir, "sent_keys"))


def append_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append logged messages to the history and number rows per symbol in arrival order."""
    stored_df = read_table(spark, data_dir, "candles")
    new_df = materialize_candles(
        read_table(spark, data_dir, "candle_messages"), stored_df
    )
    return history.with_arrival_number(history.append_history(stored_df, new_df)).drop(
        SEQ
    )


def validate_candles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write valid candles, quarantine invalid ones, and read both back."""
    validated_df = validation.validate_candles(read_table(spark, data_dir, "candles"))
    status = when(col("reject_reason").isNull(), "accepted").otherwise("quarantine")
    folder = resolve_output_folder(spark, output, "validated-candles")
    return folder.publish(validated_df.withColumn("verdict", status), ["verdict"]).drop(
        "verdict"
    )


def upsert_candles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Store one candle per symbol and time, upsert the logged messages, and return the table."""
    path = resolve_output_folder(spark, output, "candle-table").path
    table = UpsertTable(spark, path, f"{CANDLE_SCHEMA}, outcome string", KEY, by_day())
    initial_df = history.last_per_key(read_table(spark, data_dir, "candles"))
    table.create(initial_df.select(*CANDLE_COLUMNS, lit("kept").alias("outcome")))
    new_df = materialize_candles(read_table(spark, data_dir, "candle_messages"))
    table.upsert(history.last_per_key(new_df).drop(SEQ), merge=history.merge_candles)
    return table.read()


def backfill_missed_minutes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill missing minutes from full poll responses and write the updated history."""
    folder = resolve_output_folder(spark, output, "backfill")
    candles = read_table(spark, data_dir, "candles")
    polled_df = extract_final_candles(
        classify_responses(read_table(spark, data_dir, "poll_responses"))
    )
    backfill_df = (folder / "recovered").publish(
        history.find_backfill_candles(candles, polled_df)
    )
    (folder / "candles").publish(history.insert_candles(candles, backfill_df))
    return backfill_df


def ohlcv_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate individual trades into one-minute candles."""
    return bars.ohlcv_bars(read_table(spark, data_dir, "trades"))


def resample_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample cleaned candles to 5-minute, 15-minute, hourly and daily bars."""
    cleaned_df = validation.clean_candles(read_table(spark, data_dir, "candles"))
    return bars.resample_candles(cleaned_df, BAR_MINUTES)

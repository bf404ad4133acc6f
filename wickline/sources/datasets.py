"""Input tables for the built-in jobs. Each is a Parquet file or folder in one data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wickline.schemas import (
    CANDLE_SCHEMA,
    KEY_SCHEMA,
    MESSAGE_ID,
    MESSAGE_SCHEMA,
    RESPONSE_SCHEMA,
)

SCHEMAS = {
    "markets": "stock_symbol string",
    "poll_responses": RESPONSE_SCHEMA,
    "candle_messages": MESSAGE_SCHEMA,
    "candles": f"seq bigint, {CANDLE_SCHEMA}",
    "sent_keys": KEY_SCHEMA,
    "trades": (
        "trade_id bigint, stock_symbol string, trade_time timestamp, price double, quantity double"
    ),
    "alert_subscriptions": (
        "subscription_id bigint, user_id bigint, stock_symbol string, side string, "
        "starts_at timestamp_ntz, ends_at timestamp_ntz"
    ),
}

# Key columns that identify a record in each log table.
ID_COLUMNS = {
    "poll_responses": ("response_id",),
    "candle_messages": MESSAGE_ID,
    "trades": ("trade_id",),
}


def table_path(data_dir: str, table_name: str) -> str:
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its predefined schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )

"""DuckDB reference queries for the ``history`` jobs."""

from wickline.plans.history import BAR_MINUTES
from wickline.plans.shared_sql import (
    RESPONSE_CANDLES,
    CLEAN_CANDLES,
    OHLCV_AGGREGATES,
    HISTORY_AND_MESSAGES,
    KEY,
    MINUTE_BARS,
    REJECT_REASON,
    VALUES,
    map_columns,
    last_per_key,
    to_local_time,
)

NAN_TO_NULL = f"""
    SELECT seq, CASE WHEN lower(stock_symbol) <> 'nan' THEN stock_symbol END AS stock_symbol,
        local_time, {map_columns("CASE WHEN NOT isnan({0}) THEN {0} END")}
    FROM candles"""

ORDERED_HISTORY = f"""
    SELECT seq, {KEY},
        row_number() OVER (PARTITION BY stock_symbol ORDER BY local_time NULLS LAST, seq)
            AS position
    FROM candles"""

LAST_PER_KEY = f"SELECT {KEY}, seq, {VALUES} FROM ({last_per_key('FROM candles')})"

UNSENT_ROWS = f"SELECT candles.* FROM candles ANTI JOIN sent_keys USING ({KEY})"

APPEND_HISTORY = f"""
    SELECT {KEY}, {VALUES}, origin,
        row_number() OVER (PARTITION BY stock_symbol ORDER BY seq) AS arrival_no
    FROM ({HISTORY_AND_MESSAGES})"""

VALIDATE_CANDLES = f"SELECT *, {REJECT_REASON} AS reject_reason FROM candles"

_WITH_FIRST_ORIGIN = f"""
    SELECT *, min(origin) OVER (PARTITION BY {KEY}) AS first_origin FROM ({HISTORY_AND_MESSAGES})"""

UPSERT_CANDLES = f"""
    SELECT {KEY}, {VALUES},
        CASE WHEN origin = 'history' THEN 'kept'
             WHEN first_origin = 'history' THEN 'replaced' ELSE 'inserted' END AS outcome
    FROM ({last_per_key(_WITH_FIRST_ORIGIN)})"""

BACKFILL_MISSED_MINUTES = f"""
    SELECT {KEY}, {VALUES}, response_id
    FROM ({last_per_key(RESPONSE_CANDLES)})
    JOIN (
        SELECT stock_symbol, min(local_time) AS earliest, max(local_time) AS latest
        FROM candles GROUP BY ALL
    ) USING (stock_symbol)
    ANTI JOIN candles USING ({KEY})
    WHERE local_time BETWEEN earliest AND latest"""

OHLCV_BARS = f"""
    SELECT stock_symbol, bar_start, {to_local_time("bar_start")} AS local_time, {VALUES}, trade_count
    FROM ({MINUTE_BARS})"""

RESAMPLE_CANDLES = f"""
    SELECT stock_symbol, bar_minutes, time_bucket(to_minutes(bar_minutes), local_time) AS bar_start,
        {OHLCV_AGGREGATES}, count(*) AS candle_count
    FROM (SELECT *, unnest({list(BAR_MINUTES)}) AS bar_minutes FROM ({CLEAN_CANDLES}))
    GROUP BY ALL"""

"""DuckDB reference queries for the ``ingestion`` jobs."""

from wickline.plans.ingestion import HISTORY_RANGE, POLLED_DAY
from wickline.plans.shared_sql import (
    RESPONSE_CANDLES,
    CLASSIFIED_RESPONSES,
    DECODED_MESSAGES,
    KEY,
    MESSAGE_ID,
    LATEST_RESPONSE_CANDLES,
    TOPIC,
    VALUES,
    null_if_not_finite,
    last_per_key,
    to_local_time,
)

_TIME_TEXT = "strftime(local_time, '%Y-%m-%d %H:%M:%S')"
_MESSAGE_FIELDS = f"""
    {TOPIC} AS topic, stock_symbol AS msg_key, stock_symbol, {_TIME_TEXT} AS local_time,
    {null_if_not_finite(VALUES)}"""

POLL_REQUESTS = f"""
    SELECT stock_symbol, '1' AS resolution, to_epoch - 120 AS from_epoch, to_epoch
    FROM (
        SELECT stock_symbol, unnest(range({POLLED_DAY[0]}, {POLLED_DAY[1]}, 60)) AS to_epoch
        FROM markets
    )"""

CANDLE_HISTORY = f"""
    SELECT stock_symbol, epoch, local_time, {VALUES}
    FROM ({last_per_key(RESPONSE_CANDLES, "stock_symbol, resolution, epoch")})
    WHERE resolution = '1' AND epoch >= {HISTORY_RANGE[0]} AND epoch < {HISTORY_RANGE[1]}
        AND stock_symbol IN (FROM markets)"""

RESPONSE_STATUS = f"""
    SELECT response_id, stock_symbol, status,
        CASE WHEN status = 'error' THEN doc ->> '$.errmsg' END AS errmsg,
        CASE WHEN status = 'ok' THEN len(t) ELSE 0 END::INT AS candle_count
    FROM ({CLASSIFIED_RESPONSES})"""

LATEST_CANDLE = LATEST_RESPONSE_CANDLES

LOCALIZE_TIME = f"""
    SELECT response_id, to_epoch, {to_local_time("to_timestamp(to_epoch)")} AS local_time,
        {_TIME_TEXT} AS local_text
    FROM poll_responses"""

INGEST_CANDLES = f"SELECT {_MESSAGE_FIELDS} FROM ({LATEST_RESPONSE_CANDLES})"

STREAM_POLL_EXCHANGE = f"""
    SELECT poll_epoch, {_MESSAGE_FIELDS}
    FROM ({LATEST_RESPONSE_CANDLES})
    JOIN (
        SELECT response_id, ceil(to_epoch / 60)::BIGINT * 60 AS poll_epoch
        FROM poll_responses
        WHERE resolution = '1' AND to_epoch - from_epoch = 120 AND stock_symbol IN (FROM markets)
        QUALIFY 1 = row_number() OVER (
            PARTITION BY stock_symbol, poll_epoch ORDER BY to_epoch DESC, response_id DESC)
    ) USING (response_id)"""

ROUTE_TOPIC = f"SELECT seq, stock_symbol, {TOPIC} AS topic FROM candles"

# All fields of a published candle except the raw JSON payload, whose formatting may vary.
PUBLISHED_CANDLE_FIELDS = f"SELECT {_MESSAGE_FIELDS} FROM candles"

DECODE_CANDLES = f"SELECT {MESSAGE_ID}, {KEY}, {VALUES} FROM ({DECODED_MESSAGES})"

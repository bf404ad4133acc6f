"""DuckDB reference queries for the ``delivery`` jobs."""

from wickline.plans.delivery import SIGNAL_RANGE
from wickline.plans.shared_sql import (
    DECODED_MESSAGES,
    HISTORY_AND_MESSAGES,
    IS_SUBSCRIBED,
    KEY,
    LATEST_RESPONSE_CANDLES,
    SIGNAL_COLUMNS,
    SIGNAL_ROWS,
    TOPIC,
    VALUES,
    null_if_not_finite,
    to_database_rows,
    signals,
    to_storage_rows,
)

STORAGE_PROJECTION = to_storage_rows(SIGNAL_ROWS)

STORE_SIGNALS_DAILY = f"SELECT *, local_time::DATE AS day FROM ({STORAGE_PROJECTION})"

READ_SIGNAL_RANGE = f"""
    SELECT * FROM ({STORAGE_PROJECTION})
    WHERE local_time >= '{SIGNAL_RANGE[0]}' AND local_time < '{SIGNAL_RANGE[1]}'"""

STORE_SIGNALS_DATABASE = to_database_rows(SIGNAL_ROWS)

# All fields of a published signal except the raw JSON payload, whose formatting may vary.
PUBLISHED_SIGNAL_FIELDS = f"""
    SELECT 'output_topic' AS topic, NULL::VARCHAR AS msg_key, * REPLACE ({null_if_not_finite(VALUES)})
    FROM ({SIGNAL_ROWS})"""

REPLAY_SIGNALS = f"""
    SELECT {SIGNAL_COLUMNS} FROM ({signals(f"FROM ({DECODED_MESSAGES}) WHERE {IS_SUBSCRIBED}")})"""

_PUBLISHED_CANDLES = (
    f"SELECT *, response_id AS seq, {TOPIC} AS topic FROM ({LATEST_RESPONSE_CANDLES})"
)

RESPONSES_TO_SIGNALS = f"""
    SELECT {SIGNAL_COLUMNS} FROM ({signals(f"FROM ({_PUBLISHED_CANDLES}) WHERE {IS_SUBSCRIBED}")})"""

INCREMENTAL_SIGNALS = f"""
    SELECT {SIGNAL_COLUMNS}
    FROM ({signals(HISTORY_AND_MESSAGES)}) ANTI JOIN sent_keys USING ({KEY})"""

RESTATE_SIGNALS = f"""
    SELECT {SIGNAL_COLUMNS}, old_signal
    FROM ({signals(HISTORY_AND_MESSAGES)})
    LEFT JOIN (SELECT {KEY}, signal AS old_signal FROM ({SIGNAL_ROWS})) USING ({KEY})"""

SIGNAL_ALERTS = f"""
    SELECT {KEY}, signal, close, RSI_10,
        concat_ws(' ', signal, stock_symbol, 'at', strftime(local_time, '%Y-%m-%d %H:%M:%S'))
            AS message
    FROM ({SIGNAL_ROWS}) WHERE signal <> 'HOLD'"""

SUBSCRIBER_ALERTS = f"""
    SELECT user_id, {KEY}, min(subscription_id) AS subscription_id, signal, close
    FROM ({SIGNAL_ROWS}) JOIN alert_subscriptions USING (stock_symbol)
    WHERE signal <> 'HOLD' AND (side IS NULL OR side = signal)
        AND starts_at <= local_time AND (ends_at IS NULL OR ends_at > local_time)
    GROUP BY ALL"""

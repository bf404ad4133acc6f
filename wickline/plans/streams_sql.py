"""DuckDB SQL equivalents of the ``streams`` jobs.

Each batch is one UTC day of the log. For every batch, the SQL rescores all data received so far.
"""

from wickline.plans.shared_sql import (
    BY_TIME,
    OHLCV_AGGREGATES,
    DAY_RETURN,
    DECODED_MESSAGES,
    HAS_KEY,
    INDICATOR_COLUMNS,
    IS_SUBSCRIBED,
    KEY,
    MESSAGE_ID,
    MINUTE_BARS,
    REJECT_REASON,
    SIGNAL_COLUMNS,
    VALUES,
    to_database_rows,
    last_per_key,
    score_candles,
    signals,
    to_storage_rows,
)
from wickline.plans.streams import LATENESS_MINUTES


def _expand_batch_snapshots(candles_sql: str) -> str:
    """Build SQL that replicates each candle into its own and all later batches (``as_of``)."""
    return f"""
        WITH received AS MATERIALIZED ({candles_sql})
        SELECT *, min(batch_day) OVER (PARTITION BY {KEY}) AS first_batch
        FROM received
        JOIN (SELECT DISTINCT batch_day AS as_of FROM received) ON batch_day <= as_of"""


def _select_emitted_signals(candles_sql: str) -> str:
    return f"""
        SELECT * FROM ({signals(_expand_batch_snapshots(candles_sql), "stock_symbol, as_of")})
        WHERE first_batch = as_of"""


_SUBSCRIBED_CANDLES = f"""
    SELECT *, max(local_time) OVER (
            PARTITION BY stock_symbol ORDER BY batch_day
            RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 DAY PRECEDING
        ) AS newest_before
    FROM ({DECODED_MESSAGES}) WHERE {HAS_KEY} AND {IS_SUBSCRIBED}"""

_EMITTED_SIGNALS = _select_emitted_signals(_SUBSCRIBED_CANDLES)

_WARM_START_CANDLES = f"""
    SELECT {KEY}, {VALUES}, [0, seq] AS seq, DATE '0001-01-01' AS batch_day FROM candles
    UNION ALL
    SELECT {KEY}, {VALUES}, [1, seq], batch_day FROM ({_SUBSCRIBED_CANDLES})"""

_WITHIN_LATENESS_BOUND = f"""
    SELECT * FROM ({_SUBSCRIBED_CANDLES})
    WHERE newest_before IS NULL
        OR local_time >= newest_before - INTERVAL {LATENESS_MINUTES} MINUTE"""

STREAM_SIGNALS = f"SELECT {SIGNAL_COLUMNS} FROM ({_EMITTED_SIGNALS})"

STREAM_WARM_START = f"SELECT {SIGNAL_COLUMNS} FROM ({_select_emitted_signals(_WARM_START_CANDLES)}) WHERE seq[1] = 1"

STREAM_LATE_ROWS = f"""
    SELECT {SIGNAL_COLUMNS}, date_diff('second', local_time, newest_before) AS seconds_behind
    FROM ({_EMITTED_SIGNALS}) WHERE local_time < newest_before"""

STREAM_BOUNDED_LATENESS = (
    f"SELECT {SIGNAL_COLUMNS} FROM ({_select_emitted_signals(_WITHIN_LATENESS_BOUND)})"
)

STREAM_CHANGE_ALERTS = f"""
    SELECT {KEY}, signal, close, lag(local_time) OVER ({BY_TIME}) AS previous_alert_time
    FROM (
        SELECT * FROM ({_EMITTED_SIGNALS})
        WHERE signal <> 'HOLD' AND (newest_before IS NULL OR local_time >= newest_before)
        QUALIFY signal IS DISTINCT FROM
            lag(signal) OVER (PARTITION BY stock_symbol ORDER BY batch_day, local_time)
    )"""

STREAM_SINK_RECOVERY = f"""
    SELECT {KEY}, signal AS topic_signal, signal AS table_signal, EMA_10 AS topic_ema,
        EMA_10 AS table_ema, 1::BIGINT AS table_rows, 1::BIGINT AS topic_messages
    FROM ({_EMITTED_SIGNALS}) WHERE lower(stock_symbol) <> 'nan'"""

STREAM_INDICATORS = f"""
    SELECT {MESSAGE_ID}, {KEY}, {INDICATOR_COLUMNS}
    FROM ({score_candles(_expand_batch_snapshots(DECODED_MESSAGES), "stock_symbol, as_of")}) WHERE batch_day = as_of"""

STREAM_EMIT_ONCE = f"""
    SELECT {KEY}, {VALUES}, batch_day FROM ({DECODED_MESSAGES}) WHERE {HAS_KEY}
    QUALIFY row_number() OVER (PARTITION BY {KEY} ORDER BY batch_day, seq DESC) = 1"""

TOPIC_STREAM_SOURCE = f"SELECT * FROM candle_messages WHERE {IS_SUBSCRIBED}"

STREAM_TOPIC_PROGRESS = f"""
    SELECT topic, msg_partition, count(*) AS messages, min(msg_offset) AS first_offset,
        max(msg_offset) AS last_offset, max(msg_time) AS last_time,
        coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
    FROM ({TOPIC_STREAM_SOURCE}) GROUP BY ALL"""

STREAM_VALIDATE_MESSAGES = f"""
    SELECT {MESSAGE_ID}, {KEY}, {REJECT_REASON} AS reject_reason FROM ({DECODED_MESSAGES})"""

STREAM_DAILY_SUMMARY = f"""
    SELECT stock_symbol, local_time::DATE AS day, {OHLCV_AGGREGATES}, {DAY_RETURN} AS day_return,
        count(*) AS candle_count
    FROM ({last_per_key(f"FROM ({DECODED_MESSAGES}) WHERE ({REJECT_REASON}) IS NULL")}) GROUP BY ALL"""

STREAM_LATEST_QUOTES = f"""
    SELECT {KEY}, close, volume, lag(close) OVER ({BY_TIME}) AS previous_close
    FROM ({last_per_key(f"FROM ({DECODED_MESSAGES}) WHERE isfinite(close) AND close > 0")})
    QUALIFY lead(local_time) OVER ({BY_TIME}) IS NULL"""

STREAM_FEED_SILENCES = """
    SELECT topic, lag(msg_time) OVER (PARTITION BY topic ORDER BY msg_time) AS silent_from,
        msg_time AS resumed_at, (epoch_us(msg_time) - epoch_us(silent_from)) / 1e6 AS silent_seconds
    FROM candle_messages QUALIFY silent_seconds > 300"""

STREAM_TRADE_BARS = MINUTE_BARS

STREAM_TRADE_SIGNALS = f"""
    SELECT stock_symbol, bar_start, close, SMA_5, EMA_10, RSI_10, signal
    FROM ({score_candles(f"SELECT *, bar_start AS local_time, 0 AS seq FROM ({MINUTE_BARS})")})"""

STREAM_SIGNALS_DATABASE = to_database_rows(STREAM_SIGNALS)

# The compacted table without row positions, since the order of tied timestamps is unspecified.
COMPACTED_SIGNAL_ROWS = (
    f"SELECT *, local_time::DATE AS day FROM ({to_storage_rows(STREAM_SIGNALS)})"
)

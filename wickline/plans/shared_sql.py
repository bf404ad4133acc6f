"""Shared SQL fragments for the DuckDB reference queries.

The SQL implements the definitions directly with window functions and recursive CTEs. It is an
independent check on the Spark jobs and is not optimised for scale. Each input table must be
registered as a view with the same name.
"""

KEY = "stock_symbol, local_time"
VALUES = "open, high, low, close, volume"
RSI_STEPS = "delta, gain, loss, avg_gain_10, avg_loss_10, rs, RSI_10"
INDICATOR_COLUMNS = f"SMA_5, EMA_10, {RSI_STEPS}"
SIGNAL_COLUMNS = f"{KEY}, {VALUES}, {INDICATOR_COLUMNS}, signal"
MESSAGE_ID = "topic, msg_partition, msg_offset"
HAS_KEY = "stock_symbol IS NOT NULL AND local_time IS NOT NULL"
IS_SUBSCRIBED = "topic IN (SELECT lower(stock_symbol) || '_topic' FROM markets)"
TOPIC = "CASE WHEN stock_symbol <> '' THEN lower(stock_symbol) || '_topic' ELSE 'default_topic' END"
BY_TIME = "PARTITION BY stock_symbol ORDER BY local_time"


def map_columns(template: str, columns: str = VALUES) -> str:
    """Apply ``template`` to each of ``columns``, aliasing the result to the original name."""
    return ", ".join(
        f"{template.format(name)} AS {name}" for name in columns.split(", ")
    )


def null_if_not_finite(columns: str) -> str:
    return map_columns("CASE WHEN isfinite({0}) THEN {0} END", columns)


def to_local_time(timestamp_expr: str) -> str:
    return f"timezone('Asia/Tehran', {timestamp_expr})"


def last_per_key(source_sql: str, key: str = KEY) -> str:
    return f"""
        SELECT * FROM ({source_sql}) WHERE {HAS_KEY}
        QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY seq DESC) = 1"""


def with_ema(numbered_sql: str, series_key: str, span: str = "10") -> str:
    """Add ``ema`` to rows with a 1-based row number ``n`` and a finite or null close ``x``."""
    alpha = f"(2 / ({span} + 1)::DOUBLE)"
    decay_weight = f"pow(1 - {alpha}, walk.missing + 1)"
    key_columns = series_key.split(", ")
    return f"""
        WITH RECURSIVE numbered AS MATERIALIZED ({numbered_sql}),
        walk AS (
            SELECT {series_key}, n, x AS level, (x IS NOT NULL)::INT AS observed, 0 AS missing
            FROM numbered WHERE n = 1
            UNION ALL
            SELECT {", ".join(f"walk.{key}" for key in key_columns)}, walk.n + 1,
                CASE WHEN x IS NULL OR x = walk.level THEN walk.level
                     WHEN walk.level IS NULL THEN x
                     ELSE ({decay_weight} * walk.level + {alpha} * x) / ({decay_weight} + {alpha}) END,
                walk.observed + (x IS NOT NULL)::INT,
                CASE WHEN x IS NULL THEN walk.missing + 1 ELSE 0 END
            FROM walk JOIN (SELECT {series_key}, n - 1 AS n, x FROM numbered) USING ({series_key}, n)
        )
        SELECT numbered.*, CASE WHEN observed >= {span} THEN level END AS ema
        FROM numbered JOIN walk USING ({series_key}, n)"""


def rolling_mean(column: str, window_size: int, series_key: str) -> str:
    """Build a rolling mean over full windows, summing oldest first for deterministic rounding."""
    window_spec = (
        f"(PARTITION BY {series_key} ORDER BY n ROWS {window_size - 1} PRECEDING)"
    )
    sum_expr = f"list_reduce(list({column}) OVER {window_spec}, lambda a, b: a + b)"
    return f"CASE WHEN n >= {window_size} THEN {sum_expr} / {window_size} END"


def with_gain_loss(numbered_sql: str, series_key: str) -> str:
    return f"""
        SELECT *,
            CASE WHEN delta > 0 THEN delta WHEN delta <= 0 THEN 0 END AS gain,
            CASE WHEN delta < 0 THEN -delta WHEN delta >= 0 THEN 0 END AS loss
        FROM (
            SELECT *, x - lag(x) OVER (PARTITION BY {series_key} ORDER BY n) AS delta FROM ({numbered_sql})
        )"""


def signal(sma: str, ema: str, rsi: str) -> str:
    return f"""CASE WHEN {sma} > {ema} AND {rsi} < 70 THEN 'BUY'
                    WHEN {sma} < {ema} AND {rsi} > 30 THEN 'SELL' ELSE 'HOLD' END"""


def score_candles(candles_sql: str, series_key: str = "stock_symbol") -> str:
    """Select the rows of ``candles_sql`` with non-null keys, adding indicators and a signal."""
    numbered_sql = f"""
        SELECT *, CASE WHEN isfinite(close) THEN close END AS x,
            row_number() OVER (PARTITION BY {series_key} ORDER BY local_time, seq) AS n
        FROM ({candles_sql}) WHERE {HAS_KEY}"""
    return f"""
        SELECT *, avg_gain_10 / nullif(avg_loss_10, 0) AS rs, 100 - 100 / (1 + rs) AS RSI_10,
            {signal("SMA_5", "EMA_10", "RSI_10")} AS signal
        FROM (
            SELECT *, ema AS EMA_10, {rolling_mean("x", 5, series_key)} AS SMA_5,
                {rolling_mean("gain", 10, series_key)} AS avg_gain_10,
                {rolling_mean("loss", 10, series_key)} AS avg_loss_10
            FROM ({with_gain_loss(with_ema(numbered_sql, series_key), series_key)})
        )"""


def signals(candles_sql: str, series_key: str = "stock_symbol") -> str:
    """Score candles, keep the latest record per key and replace NaN OHLCV values with null."""
    return f"""
        SELECT * REPLACE ({map_columns("CASE WHEN NOT isnan({0}) THEN {0} END")})
        FROM ({last_per_key(score_candles(candles_sql, series_key), f"{series_key}, local_time")})"""


def to_storage_rows(signals_sql: str) -> str:
    """Project signal rows onto the 18-column storage schema."""
    return f"""
        SELECT CASE WHEN lower(stock_symbol) <> 'nan' THEN stock_symbol END AS stock_symbol,
            NULL::VARCHAR AS topic, signal, local_time, open, close, high, low,
            try_cast(trunc(volume) AS BIGINT) AS volume, {INDICATOR_COLUMNS}
        FROM ({signals_sql})"""


def to_database_rows(signals_sql: str) -> str:
    return f"SELECT * REPLACE ({null_if_not_finite('open, close, high, low')}) FROM ({to_storage_rows(signals_sql)})"


def trade_bars(bucket_expr: str) -> str:
    return f"""
        SELECT stock_symbol, {bucket_expr} AS bar_start,
            first(price ORDER BY trade_time, trade_id) AS open, max(price) AS high,
            min(price) AS low, last(price ORDER BY trade_time, trade_id) AS close,
            sum(quantity) AS volume, count(*) AS trade_count
        FROM (SELECT DISTINCT * FROM trades)
        WHERE isfinite(price) AND price > 0 AND isfinite(quantity) AND quantity >= 0
        GROUP BY ALL"""


OHLCV_AGGREGATES = """
    arg_min(open, local_time) AS open, max(high) AS high, min(low) AS low,
    arg_max(close, local_time) AS close, sum(volume) AS volume"""
DAY_RETURN = "arg_max(close, local_time) / nullif(arg_min(open, local_time), 0) - 1"

REJECT_REASON = """
    CASE WHEN coalesce(stock_symbol, '') = '' OR local_time IS NULL THEN 'missing_key'
         WHEN len([1 FOR price IN [open, high, low, close] IF isfinite(price) AND price > 0]) < 4
             THEN 'bad_price'
         WHEN open NOT BETWEEN low AND high OR close NOT BETWEEN low AND high THEN 'bad_range'
         WHEN volume IS NULL OR NOT isfinite(volume) OR volume < 0 THEN 'bad_volume' END"""

_JSON_NUMBER = """
    CASE WHEN json_type(doc, '$.{0}') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
           OR (doc ->> '$.{0}') IN ('NaN', 'Infinity', '-Infinity')
         THEN (doc ->> '$.{0}')::DOUBLE END"""

DECODED_MESSAGES = f"""
    SELECT {MESSAGE_ID}, msg_time, timezone('UTC', msg_time)::DATE AS batch_day,
        row_number() OVER (ORDER BY msg_time, {MESSAGE_ID}) AS seq,
        doc ->> '$.stock_symbol' AS stock_symbol,
        try_strptime(doc ->> '$.local_time', '%Y-%m-%d %H:%M:%S') AS local_time,
        {map_columns(_JSON_NUMBER)}
    FROM (
        SELECT *, CASE WHEN json_valid(text) THEN text::JSON END AS doc
        FROM (SELECT *, try(decode(msg_value)) AS text FROM candle_messages)
    )"""

HISTORY_AND_MESSAGES = f"""
    SELECT {KEY}, {VALUES}, 'history' AS origin, [0, seq] AS seq FROM candles
    UNION ALL
    SELECT {KEY}, {VALUES}, 'new', [1, seq] FROM ({DECODED_MESSAGES})"""

CLASSIFIED_RESPONSES = """
    SELECT *,
        (doc -> '$.t')::BIGINT[] AS t, (doc -> '$.o')::DOUBLE[] AS o, (doc -> '$.h')::DOUBLE[] AS h,
        (doc -> '$.l')::DOUBLE[] AS l, (doc -> '$.c')::DOUBLE[] AS c, (doc -> '$.v')::DOUBLE[] AS v,
        CASE WHEN status_code IS DISTINCT FROM 200 THEN 'http_error'
             WHEN (doc ->> '$.s') = 'ok' AND json_array_length(doc, '$.t') > 0 THEN 'ok'
             WHEN (doc ->> '$.s') IN ('error', 'no_data') THEN doc ->> '$.s'
             ELSE 'other' END AS status
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM poll_responses)"""

LATEST_RESPONSE_CANDLES = f"""
    SELECT response_id, stock_symbol, t[-1] AS epoch,
        {to_local_time("to_timestamp(t[-1])")} AS local_time,
        o[-1] AS open, h[-1] AS high, l[-1] AS low, c[-1] AS close, v[-1] AS volume
    FROM ({CLASSIFIED_RESPONSES}) WHERE status = 'ok'"""

RESPONSE_CANDLES = f"""
    SELECT response_id, stock_symbol, resolution, [response_id, i] AS seq, t[i] AS epoch,
        {to_local_time("to_timestamp(t[i])")} AS local_time,
        o[i] AS open, h[i] AS high, l[i] AS low, c[i] AS close, v[i] AS volume
    FROM (SELECT *, generate_subscripts(t, 1) AS i FROM ({CLASSIFIED_RESPONSES}) WHERE status = 'ok')"""

CLEAN_CANDLES = last_per_key(f"SELECT * FROM candles WHERE ({REJECT_REASON}) IS NULL")
SIGNAL_ROWS = f"SELECT {SIGNAL_COLUMNS} FROM ({signals('FROM candles')})"
CLEAN_SIGNAL_ROWS = f"SELECT {SIGNAL_COLUMNS} FROM ({score_candles(CLEAN_CANDLES)})"
MINUTE_BARS = trade_bars("time_bucket(INTERVAL 1 MINUTE, trade_time)")

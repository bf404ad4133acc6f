"""DuckDB reference queries for the ``reports`` jobs."""

from wickline.plans.shared_sql import (
    BY_TIME,
    CLASSIFIED_RESPONSES,
    CLEAN_CANDLES,
    OHLCV_AGGREGATES,
    DAY_RETURN,
    HAS_KEY,
    HISTORY_AND_MESSAGES,
    KEY,
    REJECT_REASON,
    SIGNAL_ROWS,
    VALUES,
    null_if_not_finite,
    last_per_key,
    trade_bars,
    to_local_time,
)

_SIGNAL_COUNTS = """
    count(*) FILTER (signal = 'BUY') AS buys, count(*) FILTER (signal = 'SELL') AS sells,
    count(*) FILTER (signal = 'HOLD') AS holds"""
_DISPLAY_COLUMNS = f"{KEY}, close, SMA_5, EMA_10, RSI_10, signal"

PERFORMANCE_SUMMARY = f"""
    SELECT stock_symbol, local_time::DATE AS day, {OHLCV_AGGREGATES}, {DAY_RETURN} AS day_return,
        {_SIGNAL_COUNTS}
    FROM (SELECT {KEY}, {null_if_not_finite(VALUES)}, signal FROM ({SIGNAL_ROWS}))
    GROUP BY ALL"""

LATEST_SIGNAL_BOARD = f"""
    SELECT * FROM markets LEFT JOIN (
        SELECT {_DISPLAY_COLUMNS},
            last(nullif(signal, 'HOLD') IGNORE NULLS) OVER ({BY_TIME}) AS last_action,
            max(local_time) FILTER (signal <> 'HOLD') OVER ({BY_TIME}) AS last_action_time
        FROM ({SIGNAL_ROWS}) QUALIFY lead(local_time) OVER ({BY_TIME}) IS NULL
    ) USING (stock_symbol)"""

CHART_POINTS = f"""
    SELECT {_DISPLAY_COLUMNS} FROM ({SIGNAL_ROWS}) WHERE isfinite(close)
    WINDOW same_hour AS (PARTITION BY stock_symbol, date_trunc('hour', local_time))
    QUALIFY 1 IN (
        row_number() OVER (same_hour ORDER BY local_time),
        row_number() OVER (same_hour ORDER BY local_time DESC),
        row_number() OVER (same_hour ORDER BY close, local_time),
        row_number() OVER (same_hour ORDER BY close DESC, local_time)
    )"""

SIGNAL_RUNS = f"""
    SELECT stock_symbol, min(local_time) AS start_time, max(local_time) AS end_time, signal,
        lag(signal) OVER (PARTITION BY stock_symbol ORDER BY min(local_time)) AS previous_signal,
        count(*) AS row_count, first(close ORDER BY local_time) AS first_close,
        last(close ORDER BY local_time) AS last_close
    FROM (
        SELECT *, row_number() OVER ({BY_TIME})
            - row_number() OVER (PARTITION BY stock_symbol, signal ORDER BY local_time) AS island
        FROM ({SIGNAL_ROWS})
    )
    GROUP BY stock_symbol, signal, island"""

AVERAGE_CROSSOVERS = f"""
    SELECT {KEY}, CASE WHEN SMA_5 > EMA_10 THEN 'up' ELSE 'down' END AS direction,
        SMA_5, EMA_10, RSI_10, signal
    FROM ({SIGNAL_ROWS}) WHERE abs(SMA_5 - EMA_10) > 1e-9 * abs(EMA_10)
    QUALIFY direction <> lag(direction) OVER ({BY_TIME})"""

RSI_EXTREME_EPISODES = f"""
    SELECT stock_symbol, min(local_time) AS start_time, max(local_time) AS end_time, zone,
        count(*) AS row_count, arg_max(RSI_10, abs(RSI_10 - 50)) AS peak_rsi
    FROM (
        SELECT *, row_number() OVER ({BY_TIME})
            - row_number() OVER (PARTITION BY stock_symbol, zone ORDER BY local_time) AS island
        FROM (
            SELECT *, CASE WHEN RSI_10 >= 70 THEN 'overbought'
                           WHEN RSI_10 <= 30 THEN 'oversold' END AS zone
            FROM ({SIGNAL_ROWS})
        )
    )
    WHERE zone IS NOT NULL GROUP BY stock_symbol, zone, island"""

TOP_MOVERS = f"""
    SELECT day, CASE WHEN day_return > 0 THEN 'gainer' ELSE 'loser' END AS side,
        row_number() OVER (PARTITION BY day, side ORDER BY abs(day_return) DESC, stock_symbol)::INT
            AS place,
        stock_symbol, day_return
    FROM (
        SELECT stock_symbol, local_time::DATE AS day, {DAY_RETURN} AS day_return
        FROM ({CLEAN_CANDLES}) GROUP BY ALL
    )
    WHERE day_return <> 0 QUALIFY place <= 10"""

MARKET_BREADTH = f"""
    SELECT local_time, count(*) AS symbols, {_SIGNAL_COUNTS}, count(*) FILTER (delta > 0) AS rising,
        count(*) FILTER (delta < 0) AS falling, avg(RSI_10) AS mean_rsi
    FROM ({SIGNAL_ROWS}) GROUP BY ALL"""

CLOSE_RATIOS = f"""
    SELECT {KEY}, close / lag(close) OVER ({BY_TIME}) AS ratio
    FROM ({CLEAN_CANDLES}) QUALIFY ratio IS NOT NULL"""

DAILY_VOLATILITY = f"""
    SELECT stock_symbol, local_time::DATE AS day, count(*) AS return_count,
        sqrt(sum(ln(ratio) ^ 2)) AS day_volatility,
        sqrt(sum(sum(ln(ratio) ^ 2)) OVER (
            PARTITION BY stock_symbol ORDER BY local_time::DATE RANGE INTERVAL 6 DAYS PRECEDING
        )) AS week_volatility
    FROM ({CLOSE_RATIOS}) GROUP BY stock_symbol, local_time::DATE"""

LEAD_MARKET_BETA = f"""
    WITH clean AS ({CLEAN_CANDLES}),
    returns AS (
        SELECT {KEY}, ln(close / previous) AS own
        FROM clean JOIN (
            SELECT stock_symbol, local_time + INTERVAL 1 MINUTE AS local_time, close AS previous
            FROM clean
        ) USING ({KEY})
    ),
    lead_returns AS (
        SELECT stock_symbol AS lead_symbol, local_time, own AS led FROM returns
        WHERE stock_symbol = (
            SELECT stock_symbol FROM candles WHERE stock_symbol IS NOT NULL
            GROUP BY stock_symbol ORDER BY count(*) DESC, stock_symbol LIMIT 1
        )
    )
    SELECT stock_symbol, lead_symbol, count(*) AS pair_count,
        CASE WHEN min(led) < max(led) THEN regr_slope(own, led) END AS beta,
        CASE WHEN min(led) < max(led) AND min(own) < max(own) THEN corr(own, led) END AS correlation
    FROM returns JOIN lead_returns USING (local_time)
    WHERE stock_symbol <> lead_symbol GROUP BY ALL HAVING count(*) >= 10"""

PRICE_SPIKES = f"""
    SELECT {KEY}, seq, close, median(close) OVER earlier AS usual_close,
        close / usual_close AS ratio
    FROM ({CLEAN_CANDLES})
    WINDOW earlier AS ({BY_TIME} ROWS BETWEEN 11 PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER earlier = 11 AND (ratio > 1.25 OR ratio < 0.8)"""

CANDLE_GAPS = f"""
    SELECT stock_symbol, lag(local_time) OVER ({BY_TIME}) + INTERVAL 1 MINUTE AS first_missing,
        local_time - INTERVAL 1 MINUTE AS last_missing,
        date_diff('minute', first_missing, local_time) AS missing_minutes
    FROM (
        SELECT DISTINCT stock_symbol, date_trunc('minute', local_time) AS local_time
        FROM candles WHERE {HAS_KEY}
    )
    QUALIFY missing_minutes > 0"""

CANDLE_REVISIONS = f"""
    SELECT {KEY}, count(*) AS arrivals, count(DISTINCT [{VALUES}]) AS versions,
        first(close ORDER BY seq) AS first_close, last(close ORDER BY seq) AS last_close
    FROM candles WHERE {HAS_KEY} GROUP BY ALL HAVING count(*) > 1"""

POLL_HEALTH = f"""
    SELECT stock_symbol, count(*) AS polls, count(*) FILTER (status = 'ok') AS ok_polls,
        count(*) FILTER (status = 'no_data') AS no_data_polls,
        count(*) FILTER (status = 'error') AS error_polls,
        count(*) FILTER (status = 'other') AS other_polls,
        count(*) FILTER (status = 'http_error') AS http_error_polls,
        max(n - coalesce(last_answered, 0)) AS longest_failure_run,
        max(to_epoch) FILTER (status = 'ok') AS last_ok_epoch
    FROM (
        SELECT *, max(n) FILTER (status IN ('ok', 'no_data'))
            OVER (PARTITION BY stock_symbol ORDER BY n) AS last_answered
        FROM (
            SELECT *, row_number() OVER (PARTITION BY stock_symbol ORDER BY response_id) AS n
            FROM ({CLASSIFIED_RESPONSES})
        )
    )
    GROUP BY ALL"""

DELIVERY_AUDIT = f"""
    SELECT stock_symbol, local_time::DATE AS day, count(known) AS received,
        count(known) FILTER (deliveries IS NULL) AS unsent,
        count(known) FILTER (deliveries = 1) AS sent_once,
        count(known) FILTER (deliveries > 1) AS doubled,
        count(*) FILTER (known IS NULL) AS unknown_keys
    FROM (SELECT DISTINCT {KEY}, true AS known FROM candles WHERE {HAS_KEY})
    FULL JOIN (SELECT {KEY}, count(*) AS deliveries FROM sent_keys GROUP BY ALL) USING ({KEY})
    GROUP BY ALL"""

_TRADED_MINUTES = trade_bars(f"date_trunc('minute', {to_local_time('trade_time')})")
_RECEIVED_CANDLES = last_per_key(
    f"FROM ({HISTORY_AND_MESSAGES}) WHERE ({REJECT_REASON}) IS NULL"
)

RECONCILE_CANDLES_TRADES = f"""
    SELECT t.stock_symbol, bar_start AS local_time, trade_count, t.low AS trade_low,
        t.high AS trade_high, t.volume AS trade_volume, c.low, c.high, c.volume,
        CASE WHEN c.stock_symbol IS NULL THEN 'no_candle'
             WHEN t.low < c.low OR t.high > c.high THEN 'outside_range'
             WHEN t.volume - c.volume > 1e-9 * c.volume THEN 'short_volume'
             ELSE 'consistent' END AS finding
    FROM ({_TRADED_MINUTES}) t
    LEFT JOIN ({_RECEIVED_CANDLES}) c ON c.stock_symbol = t.stock_symbol AND c.local_time = bar_start"""

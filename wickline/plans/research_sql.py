"""DuckDB reference queries for the ``research`` jobs."""

from wickline.plans.shared_sql import (
    BY_TIME,
    CLEAN_CANDLES,
    CLEAN_SIGNAL_ROWS,
    KEY,
    SIGNAL_ROWS,
    rolling_mean,
    score_candles,
    signal,
    to_local_time,
    with_ema,
    with_gain_loss,
)

_PRICED_SIGNALS = f"SELECT {KEY}, close, signal FROM ({SIGNAL_ROWS}) WHERE isfinite(close) AND close > 0"

_POSITIONS = f"""
    SELECT *, lag(held, 1, false) OVER ({BY_TIME}) AS was_held,
        close / lag(close) OVER ({BY_TIME}) AS ratio
    FROM (
        SELECT *, last(nullif(signal, 'HOLD') IGNORE NULLS) OVER ({BY_TIME})
            IS NOT DISTINCT FROM 'BUY' AS held
        FROM ({_PRICED_SIGNALS})
    )"""

SIGNAL_ACCURACY = f"""
    SELECT stock_symbol, signal, horizon, count(*) AS cases,
        count(*) FILTER (CASE signal WHEN 'BUY' THEN later > close ELSE later < close END) AS hits,
        hits / cases AS hit_rate, avg(later / close - 1) AS mean_return
    FROM (
        SELECT *, lead(close, horizon) OVER (PARTITION BY stock_symbol, horizon ORDER BY local_time)
            AS later
        FROM (SELECT *, unnest([1, 5, 15]) AS horizon FROM ({_PRICED_SIGNALS}))
    )
    WHERE signal <> 'HOLD' AND later IS NOT NULL GROUP BY stock_symbol, signal, horizon"""

BACKTEST_ROUND_TRIPS = f"""
    SELECT stock_symbol, local_time AS entry_time, close AS entry_price,
        lead(local_time) OVER ({BY_TIME}) AS exit_time, lead(close) OVER ({BY_TIME}) AS exit_price,
        exit_price / entry_price - 1 AS trade_return
    FROM ({_POSITIONS}) WHERE held <> was_held QUALIFY held"""

BACKTEST_EQUITY = f"""
    SELECT stock_symbol, arg_max(equity, local_time) AS final_equity,
        arg_max(close, local_time) / arg_min(close, local_time) AS hold_equity,
        max(1 - equity / peak) AS max_drawdown, count(*) FILTER (held AND NOT was_held) AS entries
    FROM (
        SELECT *, max(equity) OVER ({BY_TIME}) AS peak
        FROM (
            SELECT *, product(CASE WHEN was_held THEN ratio ELSE 1 END) OVER ({BY_TIME}) AS equity
            FROM ({_POSITIONS})
        )
    )
    GROUP BY ALL"""

SIGNAL_FILLS = f"""
    SELECT s.stock_symbol, local_time, signal, close, trade_id, price AS fill_price,
        CASE signal WHEN 'BUY' THEN price - close ELSE close - price END AS slippage
    FROM ({SIGNAL_ROWS}) s
    LEFT JOIN (
        SELECT *, {to_local_time("trade_time")} AS clock
        FROM trades WHERE isfinite(price) AND price > 0
    ) t ON s.stock_symbol = t.stock_symbol
        AND clock >= local_time + INTERVAL 1 MINUTE AND clock < local_time + INTERVAL 6 MINUTE
    WHERE signal <> 'HOLD'
    QUALIFY row_number()
        OVER (PARTITION BY s.stock_symbol, local_time ORDER BY clock, trade_id) = 1"""

_SLOW_BARS = f"""
    SELECT stock_symbol, bar_start AS local_time, 0 AS seq, arg_max(close, candle_time) AS close
    FROM (
        SELECT stock_symbol, close, local_time AS candle_time,
            time_bucket(INTERVAL 15 MINUTE, local_time) AS bar_start
        FROM ({CLEAN_CANDLES})
    )
    GROUP BY stock_symbol, bar_start"""

TIMEFRAME_CONFIRMATION = f"""
    SELECT fast.stock_symbol, fast.local_time, fast.signal, slow.local_time AS slow_start,
        slow.signal AS slow_signal, coalesce(slow.signal = fast.signal, false) AS confirmed
    FROM ({CLEAN_SIGNAL_ROWS}) fast
    ASOF LEFT JOIN ({score_candles(_SLOW_BARS)}) slow ON fast.stock_symbol = slow.stock_symbol
        AND fast.local_time >= slow.local_time + INTERVAL 15 MINUTE
    WHERE fast.signal <> 'HOLD'"""

_SPAN_KEY = "stock_symbol, ema_span"
_PARAMETER_COLUMNS = "sma_rows, ema_span, rsi_rows"

_CLOSES_PER_SPAN = f"""
    SELECT *, unnest([10, 20, 50]) AS ema_span
    FROM (
        SELECT {KEY}, close AS x, row_number() OVER ({BY_TIME}) AS n,
            lead(close) OVER ({BY_TIME}) AS next_close
        FROM ({CLEAN_CANDLES})
    )"""

_SMAS = ", ".join(
    rolling_mean("x", window_size, _SPAN_KEY) for window_size in (5, 10, 20)
)
_STRENGTHS = ", ".join(
    f"{rolling_mean('gain', window_size, _SPAN_KEY)} / nullif({rolling_mean('loss', window_size, _SPAN_KEY)}, 0)"
    for window_size in (10, 14)
)

_OUTCOMES = f"""
    SELECT {KEY}, {_PARAMETER_COLUMNS}, {signal("sma", "ema", "100 - 100 / (1 + strength)")} AS signal,
        CASE signal WHEN 'BUY' THEN 1 WHEN 'SELL' THEN -1 ELSE 0 END * sign(next_close - x)
            AS outcome
    FROM (
        SELECT *, unnest([10, 14]) AS rsi_rows, unnest(strengths) AS strength
        FROM (
            SELECT *, unnest([5, 10, 20]) AS sma_rows, unnest(smas) AS sma
            FROM (
                SELECT *, [{_SMAS}] AS smas, [{_STRENGTHS}] AS strengths
                FROM ({with_gain_loss(with_ema(_CLOSES_PER_SPAN, _SPAN_KEY, "ema_span"), _SPAN_KEY)})
            )
        )
    )"""

PARAMETER_SWEEP = f"""
    SELECT stock_symbol, {_PARAMETER_COLUMNS},
        count(*) FILTER (signal = 'BUY') AS buys, count(*) FILTER (signal = 'SELL') AS sells,
        count(*) FILTER (outcome = 1) AS hits, count(*) FILTER (outcome = -1) AS misses
    FROM ({_OUTCOMES}) GROUP BY ALL"""

WALK_FORWARD_TUNING = f"""
    WITH decided AS (
        SELECT *, lag(outcome, 1, 0)
            OVER (PARTITION BY stock_symbol, {_PARAMETER_COLUMNS} ORDER BY local_time) AS points
        FROM ({_OUTCOMES})
    ),
    daily AS (
        SELECT stock_symbol, local_time::DATE AS day, {_PARAMETER_COLUMNS}, sum(points)::BIGINT AS day_score
        FROM decided GROUP BY ALL
    ),
    compared AS (
        SELECT stock_symbol, day, {_PARAMETER_COLUMNS},
            (sum(day_score) OVER (PARTITION BY stock_symbol, {_PARAMETER_COLUMNS} ORDER BY day)
                - day_score)::BIGINT AS past_score,
            day_score,
            max(day_score) FILTER ([{_PARAMETER_COLUMNS}] = [5, 10, 10])
                OVER (PARTITION BY stock_symbol, day) AS default_score
        FROM daily QUALIFY day > min(day) OVER (PARTITION BY stock_symbol)
    )
    SELECT * FROM compared
    QUALIFY row_number()
        OVER (PARTITION BY stock_symbol, day ORDER BY past_score DESC, {_PARAMETER_COLUMNS}) = 1"""

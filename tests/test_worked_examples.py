"""Test reports against hand-calculated results on small datasets."""

import math
from datetime import date

import pytest

from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_candle,
    make_candles,
    frame,
    minute_at,
    make_response,
    make_trade,
    write_tables,
)
from wickline.analytics import backtest, dashboard, episodes, market
from wickline.operators.alerts import build_signal_alerts, build_subscriber_alerts
from wickline.operators.series import Series
from wickline.plans import reports, research
from wickline.strategy import DEFAULT_STRATEGY

# DAY_2 starts at minute offset 60.
DAY_1, DAY_2 = date(2024, 1, 1), date(2024, 1, 2)


def make_signal_row(minute, close, signal="HOLD", symbol="A", **overrides):
    return make_candle(0, minute, close, symbol, signal=signal, **overrides)


def assert_result_equals(result, *expected):
    assert_same_rows(
        result, [dict(zip(result.columns, row, strict=True)) for row in expected]
    )


@pytest.fixture
def signals(spark):
    return lambda *rows: frame(spark, rows, DEFAULT_STRATEGY.signal_schema)


@pytest.fixture
def series(signals):
    return lambda *rows: Series.of(signals(*rows), order=["local_time"])


@pytest.fixture
def run(spark, tmp_path):
    return lambda job, **tables: job(spark, write_tables(tmp_path, **tables))


def test_alerts(signals):
    signals_df = signals(
        make_signal_row(0, 5.0, "BUY", RSI_10=40.0),
        make_signal_row(1, 6.0),
        make_signal_row(2, None, "SELL"),
    )
    assert_result_equals(
        build_signal_alerts(signals_df),
        ("A", minute_at(0), "BUY", 5.0, 40.0, "BUY A at 2024-01-01 23:00:00"),
        ("A", minute_at(2), "SELL", None, None, "SELL A at 2024-01-01 23:02:00"),
    )


def test_subscriber_alerts(spark, signals):
    columns = (
        "subscription_id",
        "user_id",
        "stock_symbol",
        "side",
        "starts_at",
        "ends_at",
    )
    subscriptions = [
        (5, 1, "A", None, minute_at(0), None),
        (3, 1, "A", "SELL", minute_at(0), None),
        (6, 2, "A", None, minute_at(0), minute_at(2)),
        (7, 3, "a", None, minute_at(0), None),
        (8, 4, "A", None, minute_at(2), minute_at(2)),
    ]
    subscriptions_df = frame(
        spark, [dict(zip(columns, row)) for row in subscriptions], "alert_subscriptions"
    )
    assert_result_equals(
        build_subscriber_alerts(
            signals(
                make_signal_row(0, 5.0, "BUY"),
                make_signal_row(1, 6.0),
                make_signal_row(2, 7.0, "SELL"),
            ),
            subscriptions_df,
        ),
        (1, "A", minute_at(0), 5, "BUY", 5.0),
        (1, "A", minute_at(2), 3, "SELL", 7.0),
        (2, "A", minute_at(0), 6, "BUY", 5.0),
    )


def test_performance_summary_skips_null_and_non_finite_values_per_column(signals):
    rows = [
        make_signal_row(0, 9.0, "BUY", open=None),
        make_signal_row(1, 4.0, "BUY"),
        make_signal_row(2, 6.0, "SELL"),
    ]
    assert_result_equals(
        dashboard.performance_summary(
            signals(*rows, make_signal_row(3, INF), make_signal_row(60, 0.0))
        ),
        ("A", DAY_1, 4.0, 9.0, 4.0, 6.0, 4.0, 0.5, 2, 1, 1),
        ("A", DAY_2, 0.0, 0.0, 0.0, 0.0, 1.0, None, 0, 0, 1),
    )


def test_board_shows_listed_markets_only(spark, signals):
    markets_df = frame(
        spark, [{"stock_symbol": "A"}, {"stock_symbol": "IDLE"}], "markets"
    )
    signals_df = signals(
        make_signal_row(0, 1.0, "BUY"),
        make_signal_row(1, 2.0, "SELL"),
        make_signal_row(2, None),
        make_signal_row(0, 1.0, symbol="a"),
    )
    assert_result_equals(
        dashboard.latest_signal_board(signals_df, markets_df),
        ("A", minute_at(2), None, None, None, None, "HOLD", "SELL", minute_at(1)),
        ("IDLE", *[None] * 8),
    )


def test_chart_keeps_endpoints_and_earliest_extremes_per_hour(signals):
    rows = [
        make_signal_row(minute, close)
        for minute, close in enumerate([5.0, 9.0, 9.0, 4.0, 1.0, 1.0, 6.0, INF])
    ]
    points = dashboard.chart_points(signals(*rows, make_signal_row(60, 3.0))).select(
        "local_time"
    )
    assert_result_equals(points, *[(minute_at(minute),) for minute in (0, 1, 4, 6, 60)])


def test_market_breadth(signals):
    rows = [
        make_signal_row(0, 1.0, "BUY", "A", delta=1.0, RSI_10=20.0),
        make_signal_row(0, 1.0, "SELL", "B", delta=-1.0, RSI_10=50.0),
        make_signal_row(0, 1.0, "BUY", "C", delta=0.0),
        make_signal_row(1, 1.0),
    ]
    assert_result_equals(
        market.market_breadth(signals(*rows)),
        (minute_at(0), 3, 2, 1, 0, 1, 1, 35.0),
        (minute_at(1), 1, 0, 0, 1, 0, 0, None),
    )


def test_signal_runs_span_time_gaps(series):
    signal_series = series(
        make_signal_row(0, None),
        make_signal_row(1, 2.0, "BUY"),
        make_signal_row(500, 3.0, "BUY"),
        make_signal_row(501, 4.0),
    )
    assert_result_equals(
        episodes.signal_runs(signal_series),
        ("A", minute_at(0), minute_at(0), "HOLD", None, 1, None, None),
        ("A", minute_at(1), minute_at(500), "BUY", "HOLD", 2, 2.0, 3.0),
        ("A", minute_at(501), minute_at(501), "HOLD", "BUY", 1, 4.0, 4.0),
    )


def test_equal_averages_do_not_trigger_crossover(series):
    sma_values = [11.0, 10.0, 12.0, None, 9.0, 8.0, 10.5]
    signal_series = series(
        *(
            make_signal_row(minute, 1.0, SMA_5=sma, EMA_10=10.0)
            for minute, sma in enumerate(sma_values)
        )
    )
    crossovers_df = episodes.average_crossovers(signal_series).select(
        "local_time", "direction"
    )
    assert_result_equals(crossovers_df, (minute_at(4), "down"), (minute_at(6), "up"))


def test_null_rsi_ends_episode(series):
    rsi_values = [71.0, 90.0, None, 80.0, 25.0, 10.0, 50.0]
    signal_series = series(
        *(
            make_signal_row(minute, 1.0, RSI_10=rsi)
            for minute, rsi in enumerate(rsi_values)
        )
    )
    assert_result_equals(
        episodes.rsi_extreme_episodes(signal_series),
        ("A", minute_at(0), minute_at(1), "overbought", 2, 90.0),
        ("A", minute_at(3), minute_at(3), "overbought", 1, 80.0),
        ("A", minute_at(4), minute_at(5), "oversold", 2, 10.0),
    )


def test_accuracy_round_trips_and_equity(series):
    closes_and_signals = [
        (10.0, "BUY"),
        (20.0, "BUY"),
        (None, "SELL"),
        (15.0, "SELL"),
        (15.0, "BUY"),
    ]
    signal_series = series(
        *(
            make_signal_row(minute, *values)
            for minute, values in enumerate([*closes_and_signals, (12.0, "HOLD")])
        )
    )
    assert_result_equals(
        backtest.signal_accuracy(signal_series),
        ("A", "BUY", 1, 3, 1, 1 / 3, (1 - 0.25 - 0.2) / 3),
        ("A", "SELL", 1, 1, 0, 0.0, 0.0),
    )
    assert_result_equals(
        backtest.round_trips(signal_series),
        ("A", minute_at(0), 10.0, minute_at(3), 15.0, 0.5),
        ("A", minute_at(4), 15.0, None, None, None),
    )
    # The equity curve is 1, 2, 1.5, 1.5, 1.2.
    assert_result_equals(
        backtest.equity_summary(signal_series), ("A", 1.2, 1.2, 0.4, 2)
    )


def test_fill_window_includes_minute_one_and_excludes_minute_six(spark, signals):
    # The exchange time zone is 210 minutes ahead of UTC.
    trades = [
        make_trade(1, 59, 1.0),
        make_trade(2, 60, NAN),
        make_trade(4, 60, 13.0),
        make_trade(3, 60, 11.0),
    ]
    signals_df = signals(
        make_signal_row(210, 10.0, "BUY"),
        make_signal_row(206, 10.0, "SELL"),
        make_signal_row(204.9, 10.0, "BUY"),
    )
    assert_result_equals(
        backtest.signal_fills(signals_df, frame(spark, trades, "trades")),
        ("A", minute_at(210), "BUY", 10.0, 3, 11.0, 1.0),
        ("A", minute_at(206), "SELL", 10.0, 1, 1.0, 9.0),
        ("A", minute_at(204.9), "BUY", 10.0, None, None, None),
    )


# After the eleventh close, SMA_5 = 9.6, EMA_10 = 9.76, SMA_10 = 9.8 and RSI_10 = 50.
DIP_CLOSES = [10.0] * 8 + [8.0, 10.0, 10.0]


def test_timeframe_confirmation_uses_only_completed_bars(signals):
    slow_rows = [make_signal_row(15 * i, close) for i, close in enumerate(DIP_CLOSES)]
    fast_rows = [
        make_signal_row(14, 10.0, "BUY"),
        make_signal_row(164, 10.0, "SELL"),
        make_signal_row(165, 10.0, "SELL"),
    ]
    assert_result_equals(
        backtest.timeframe_confirmation(signals(*slow_rows, *fast_rows)),
        ("A", minute_at(14), "BUY", None, None, False),
        ("A", minute_at(164), "SELL", minute_at(135), "HOLD", False),
        ("A", minute_at(165), "SELL", minute_at(150), "SELL", True),
    )


def test_parameter_sweep_and_walk_forward_tuning(run):
    # As the price rises and falls, SMA_5 gives SELL, SELL, SELL and SMA_10 gives BUY, SELL, SELL.
    candles = [*make_candles([*DIP_CLOSES, 11.0]), make_candle(99, 60, 10.0)]
    sweep = run(research.parameter_sweep, candles=candles)
    assert sweep.count() == 18
    assert_result_equals(
        sweep.where("buys + sells > 0"),
        ("A", 5, 10, 10, 0, 3, 1, 1),
        ("A", 10, 10, 10, 1, 2, 2, 0),
    )
    assert_result_equals(
        run(research.walk_forward_tuning), ("A", DAY_2, 10, 10, 10, 1, 1, 1)
    )


def test_top_movers(run):
    closes = {"B": 15.0, "A": 15.0, "C": 20.0, "FLAT": 10.0, "D": 9.0}
    candles = [
        make_candle(seq, 0, close, symbol, open=10.0, low=1.0, high=99.0)
        for seq, (symbol, close) in enumerate(closes.items())
    ]
    assert_result_equals(
        run(reports.top_movers, candles=candles),
        (DAY_1, "gainer", 1, "C", 1.0),
        (DAY_1, "gainer", 2, "A", 0.5),
        (DAY_1, "gainer", 3, "B", 0.5),
        (DAY_1, "loser", 1, "D", -0.1),
    )


def test_weekly_volatility_window_spans_seven_calendar_days(run):
    log_closes = {0: 0, 1: 3, 60: -1, 60 + 6 * 1440: 2}
    candles = [
        make_candle(minute, minute, math.exp(log_close))
        for minute, log_close in log_closes.items()
    ]
    assert_result_equals(
        run(reports.daily_volatility, candles=candles),
        ("A", DAY_1, 1, 3.0, 3.0),
        ("A", DAY_2, 1, 4.0, 5.0),
        ("A", date(2024, 1, 8), 1, 3.0, 5.0),
    )


def test_beta_equals_exponent_for_powers_of_lead_market_price(run):
    lead_closes = [1.0 + i % 3 for i in range(12)]
    markets = {
        "LEAD": (1, 12),
        "SQUARE": (2, 11),
        "INVERSE": (-1, 11),
        "SHORT": (1, 10),
    }
    candles = [
        make_candle(100 * i + minute, minute, close**exponent, symbol)
        for i, (symbol, (exponent, count)) in enumerate(markets.items())
        for minute, close in enumerate(lead_closes[:count])
    ]
    assert_result_equals(
        run(reports.lead_market_beta, candles=candles),
        ("SQUARE", "LEAD", 10, 2.0, 1.0),
        ("INVERSE", "LEAD", 10, -1.0, -1.0),
    )


def test_spike_detection_requires_eleven_prior_closes(run):
    candles = make_candles([100.0, *[8.0] * 10, 10.0, 80.0, 4.0])
    assert_result_equals(
        run(reports.price_spikes, candles=candles),
        ("A", minute_at(12), 12, 80.0, 8.0, 10.0),
        ("A", minute_at(13), 13, 4.0, 8.0, 0.5),
    )


def test_candle_gaps_revisions_and_delivery_audit(run):
    arrivals = [(0, 1.0), (0, 1.0), (1.5, 1.0), (5, NAN), (5, NAN), (5, None)]
    candles = [make_candle(seq, *values) for seq, values in enumerate(arrivals)]
    sent_keys = [
        {"stock_symbol": "A", "local_time": minute_at(minute)}
        for minute in (0, 0, 5, 60, 60)
    ]
    assert_result_equals(
        run(reports.candle_gaps, candles=candles), ("A", minute_at(2), minute_at(4), 3)
    )
    assert_result_equals(
        run(reports.candle_revisions),
        ("A", minute_at(0), 2, 1, 1.0, 1.0),
        ("A", minute_at(5), 3, 2, NAN, None),
    )
    assert_result_equals(
        run(reports.delivery_audit, sent_keys=sent_keys),
        ("A", DAY_1, 3, 1, 1, 1, 0),
        ("A", DAY_2, 0, 0, 0, 0, 1),
    )


def test_no_data_response_resets_consecutive_poll_failures(run):
    bodies = [
        {"s": "ok", "t": [1]},
        {"s": "error"},
        {"s": "no_data"},
        {"s": "error"},
        None,
    ]
    responses = [
        make_response(response_id, body)
        for response_id, body in enumerate(bodies, start=7)
    ]
    responses.append(make_response(20, None, status_code=503))
    assert_result_equals(
        run(reports.poll_health, poll_responses=responses),
        ("A", 6, 1, 1, 2, 1, 1, 3, 7),
    )


def test_reconciles_candles_with_trades_by_minute(run):
    candles = [
        make_candle(minute, 210 + minute, 5.0, low=4.0, high=6.0, volume=2.0)
        for minute in (1, 2, 3)
    ]
    trades = [
        make_trade(minute, 60 * minute, *values)
        for minute, values in enumerate([(5, 1), (7, 9), (6, 3), (4, 2)])
    ]
    candles.append(make_candle(9, 213, NAN))
    tables = {"candles": candles, "candle_messages": [], "trades": trades * 2}
    assert_result_equals(
        run(reports.reconcile_candles_trades, **tables).select("local_time", "finding"),
        (minute_at(210), "no_candle"),
        (minute_at(211), "outside_range"),
        (minute_at(212), "short_volume"),
        (minute_at(213), "consistent"),
    )

"""Test reports on small tables with duplicates, nulls and one hot symbol split into blocks."""

import random
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import (
    NAN,
    assert_same_rows,
    make_dirty_candles,
    minute_at,
    make_response,
    collect_rows,
    run_sql,
    make_trade,
    write_tables,
)
from wickline.operators.alerts import build_subscriber_alerts
from wickline.plans import delivery_sql, reports, reports_sql, research, research_sql
from wickline.plans.signals import candle_signals
from wickline.sources.datasets import read_table

ORDERED_REPORTS = {
    reports.signal_runs: reports_sql.SIGNAL_RUNS,
    reports.average_crossovers: reports_sql.AVERAGE_CROSSOVERS,
    reports.rsi_extreme_episodes: reports_sql.RSI_EXTREME_EPISODES,
    reports.daily_volatility: reports_sql.DAILY_VOLATILITY,
    reports.lead_market_beta: reports_sql.LEAD_MARKET_BETA,
    reports.price_spikes: reports_sql.PRICE_SPIKES,
    reports.candle_gaps: reports_sql.CANDLE_GAPS,
    reports.candle_revisions: reports_sql.CANDLE_REVISIONS,
    reports.chart_points: reports_sql.CHART_POINTS,
    reports.poll_health: reports_sql.POLL_HEALTH,
    research.signal_accuracy: research_sql.SIGNAL_ACCURACY,
    research.backtest_round_trips: research_sql.BACKTEST_ROUND_TRIPS,
    research.backtest_equity: research_sql.BACKTEST_EQUITY,
    research.signal_fills: research_sql.SIGNAL_FILLS,
    research.timeframe_confirmation: research_sql.TIMEFRAME_CONFIRMATION,
    research.parameter_sweep: research_sql.PARAMETER_SWEEP,
    research.walk_forward_tuning: research_sql.WALK_FORWARD_TUNING,
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng = random.Random(0)
    candles = make_dirty_candles(2000, seed=11, minutes_apart=1)
    for row in candles[100::300]:
        row.update(dict.fromkeys(("open", "high", "low", "close"), 1000.0))
    candles += [
        row | {"seq": -1 - row["seq"], "stock_symbol": "FOLLOWER"}
        for row in candles[:600]
        if row["stock_symbol"] == "HOT"
    ]
    prices = [NAN, None, 99.0, 100.0, 101.0]
    trades = [
        make_trade(i, 30 * rng.randrange(9000), rng.choice(prices), symbol="HOT")
        for i in range(1500)
    ]
    response_bodies = [
        {"s": "ok", "t": [1]},
        {"s": "no_data"},
        *[{"s": "error"}] * 20,
        None,
    ]
    tables = {
        "candles": candles,
        "trades": trades + trades[:1] * 700,
        "poll_responses": [
            make_response(
                i,
                rng.choice(response_bodies),
                rng.choice(["HOT", "HOT", None, f"S{i}"]),
            )
            for i in range(600)
        ],
        "alert_subscriptions": [
            {
                "subscription_id": i,
                "user_id": rng.choice([1, 1, 2, i]),
                "stock_symbol": rng.choice(["HOT", "HOT", "b", "UNKNOWN"]),
                "side": rng.choice(["BUY", "SELL", None, "HOLD", "buy"]),
                "starts_at": minute_at(rng.randrange(-500, 6000)),
                "ends_at": rng.choice(
                    [None, minute_at(1500), minute_at(rng.randrange(6000))]
                ),
            }
            for i in range(200)
        ],
    }
    return write_tables(tmp_path_factory.mktemp("tables"), **tables)


def test_ordered_reports_match_reference_sql(spark, split_series, data_dir, subtests):
    with ThreadPoolExecutor(5) as pool:
        results = pool.map(
            lambda job: collect_rows(job(spark, data_dir)), ORDERED_REPORTS
        )
        for (job, query), result in zip(ORDERED_REPORTS.items(), results):
            with subtests.test(job.__name__):
                assert result
                assert_same_rows(result, run_sql(data_dir, query))


def test_alerts_reach_each_subscriber_once_when_users_are_grouped(
    spark, either_plan, data_dir
):
    subscriptions_df = read_table(spark, data_dir, "alert_subscriptions")
    alerts_df = build_subscriber_alerts(
        candle_signals(spark, data_dir), subscriptions_df, group_size=3
    )
    assert_same_rows(alerts_df, run_sql(data_dir, delivery_sql.SUBSCRIBER_ALERTS))

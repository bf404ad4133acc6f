import random

import pytest

from tests import model
from tests.support import (
    assert_same_rows,
    make_candle,
    frame,
    make_dirty_candles,
    run_sql,
)
from wickline.analytics.live_audit import live_signal_audit
from wickline.plans import reports, shared_sql


def brute_force_live_signals(candles):
    """Build expected audit rows by rescoring each symbol as of every key's first arrival."""
    live_by_key = {}
    for series in model.group_by_symbol(candles).values():
        for row in series:
            if model.key_of(row) not in live_by_key:
                seen = [
                    other
                    for other in series
                    if other["seq"] <= row["seq"]
                    and other["local_time"] <= row["local_time"]
                ]
                live_by_key[model.key_of(row)] = model.score_candles(seen)[-1]
    return [
        {
            "stock_symbol": replay["stock_symbol"],
            "local_time": replay["local_time"],
            "live_signal": live["signal"],
            "replay_signal": replay["signal"],
            "live_ema": live["EMA_10"],
            "replay_ema": replay["EMA_10"],
            "agrees": live["signal"] == replay["signal"],
        }
        for replay in model.signals(candles)
        for live in [live_by_key[model.key_of(replay)]]
    ]


def test_audit_of_logged_messages_matches_brute_force(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    expected = brute_force_live_signals(run_sql(data_dir, shared_sql.DECODED_MESSAGES))
    assert not all(row["agrees"] for row in expected)
    assert_same_rows(reports.live_signal_audit(spark, data_dir), expected)


@pytest.mark.parametrize("arrival", ["mostly in order", "reversed", "shuffled"])
def test_audit_across_multiple_segments_matches_brute_force(spark, arrival):
    rows = make_dirty_candles(500, seed=9)
    order = list(range(len(rows)))
    if arrival == "reversed":
        order.reverse()
    elif arrival == "shuffled":
        random.Random(0).shuffle(order)
    rows = [row | {"seq": seq} for row, seq in zip(rows, order)]
    rows += [
        make_candle(1000 + minute, minute, 1.0 + minute % 3, "EXACTLY_ONE_STRETCH")
        for minute in range(20)
    ]
    assert_same_rows(
        live_signal_audit(frame(spark, rows), stretch_rows=20),
        brute_force_live_signals(rows),
    )


def test_audit_with_split_hot_keys_matches_brute_force(spark, split_series):
    rows = make_dirty_candles(300, seed=10)
    assert_same_rows(
        live_signal_audit(frame(spark, rows), stretch_rows=1),
        brute_force_live_signals(rows),
    )

from collections import Counter
from datetime import UTC, datetime

import pytest

from tests import model
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_candle,
    column,
    frame,
    message,
    make_dirty_candles,
    minute_at,
    select_columns,
    collect_rows,
    make_trade,
)
from wickline.operators import history
from wickline.operators.bars import ohlcv_bars, resample_candles, build_local_time_bars
from wickline.operators.messages import materialize_candles
from wickline.operators.validation import validate_candles
from wickline.schemas import KEY, VALUES


def test_last_per_key_keeps_entire_latest_row(spark):
    rows = [
        make_candle(1, 0, 5.0),
        make_candle(2, 0, None, open=NAN),
        make_candle(3, 0, 1.0, ""),
    ]
    null_key_rows = [make_candle(4, None, 1.0), make_candle(5, 0, 1.0, None)]
    assert_same_rows(history.last_per_key(frame(spark, rows + null_key_rows)), rows[1:])


def test_positions_sort_null_times_last_and_group_null_symbols(spark, either_plan):
    rows = make_dirty_candles(600)
    counts = Counter()
    expected = []
    for row in sorted(
        rows, key=lambda row: (row["local_time"] or datetime.max, row["seq"])
    ):
        counts[row["stock_symbol"]] += 1
        expected.append(row | {"position": counts[row["stock_symbol"]]})
    assert_same_rows(history.with_position(frame(spark, rows)), expected)


def test_appended_messages_are_ordered_after_existing_history(spark, either_plan):
    history_rows = [make_candle(10**15 + index, 0, float(index)) for index in range(40)]
    new_messages = [
        message(make_candle(index, 0, float(40 + index))) for index in range(40)
    ]
    appended_df = history.append_history(
        frame(spark, history_rows),
        materialize_candles(frame(spark, new_messages[::-1], "candle_messages")),
    )
    assert column(
        history.with_arrival_number(appended_df), "close", "arrival_no"
    ) == list(range(80))


def test_filter_unsent_rows_preserves_duplicates_and_null_keys(spark, either_plan):
    rows = make_dirty_candles(400) + [
        make_candle(-index, None, 1.0, None) for index in range(1, 200)
    ]
    sent_rows = [row for row in rows[:200] * 2 if None not in model.key_of(row)]
    sent_keys = set(map(model.key_of, sent_rows))
    result = history.filter_unsent_rows(
        frame(spark, rows), frame(spark, select_columns(sent_rows, *KEY), "sent_keys")
    )
    assert_same_rows(
        result, [row for row in rows if model.key_of(row) not in sent_keys]
    )


def test_backfill_fills_only_gaps_and_is_idempotent(spark):
    existing_df = frame(spark, [make_candle(7, 0, 1.0), make_candle(9, 3, 1.0)])
    candidates = [make_candle(0, minute, 2.0) for minute in range(-1, 5)] + [
        make_candle(0, 1, 2.0, "B")
    ]
    candidates_df = frame(spark, candidates).drop("seq")
    backfilled_df = history.insert_candles(
        existing_df, history.find_backfill_candles(existing_df, candidates_df)
    )
    assert column(backfilled_df, "close", "local_time") == [1.0, 2.0, 2.0, 1.0]
    assert len(set(column(backfilled_df, "seq"))) == 4
    assert history.find_backfill_candles(backfilled_df, candidates_df).count() == 0


def test_first_failed_check_is_the_reject_reason(spark):
    cases = [
        (make_candle(0, 0, 1.0, " nan", volume=0.0), None),
        (make_candle(1, 0, NAN, ""), "missing_key"),
        (make_candle(2, None, 1.0), "missing_key"),
        (make_candle(3, 0, 1.0, high=INF, volume=None), "bad_price"),
        (make_candle(4, 0, 1.0, low=0.0), "bad_price"),
        (make_candle(5, 0, 1.0, open=None), "bad_price"),
        (make_candle(6, 0, 2.0, high=1.0, low=3.0, volume=-1.0), "bad_range"),
        (make_candle(7, 0, 1.0, volume=NAN), "bad_volume"),
        (make_candle(8, 0, 1.0, volume=None), "bad_volume"),
    ]
    validated_df = validate_candles(frame(spark, [row for row, _ in cases]))
    assert column(validated_df, "reject_reason") == [reason for _, reason in cases]


def test_bars_exclude_duplicate_and_invalid_trades(spark):
    valid_trades = [
        make_trade(2, 0, 7.0),
        make_trade(1, 0, 5.0, 0.0),
        make_trade(3, 59.999, 6.0),
        make_trade(4, 60, 9.0),
    ]
    invalid_trades = [
        make_trade(5, 1, NAN),
        make_trade(6, 1, 0.0),
        make_trade(7, 1, 99.0, -1.0),
        make_trade(8, 1, 99.0, None),
    ]
    bars = ohlcv_bars(
        frame(spark, valid_trades * 2 + invalid_trades, "trades"), zone="UTC"
    ).orderBy("bar_start")
    assert bars.select("local_time", *VALUES, "trade_count").collect() == [
        (minute_at(0), 5.0, 7.0, 5.0, 6.0, 2.0, 3),
        (minute_at(1), 9.0, 9.0, 9.0, 9.0, 1.0, 1),
    ]


def test_repeated_dst_hour_forms_one_bar_ordered_by_utc_time(spark):
    times = [
        datetime(2022, 9, 21, 19, 20, tzinfo=UTC),
        datetime(2022, 9, 21, 19, 40, tzinfo=UTC),
    ]
    trades = [
        make_trade(index, 0, 1.0 + index) | {"trade_time": trade_time}
        for index, trade_time in enumerate(times)
    ]
    [bar] = collect_rows(build_local_time_bars(frame(spark, trades, "trades"), 60))
    assert (bar["local_time"], bar["open"], bar["close"]) == (
        datetime(2022, 9, 21, 23),
        1.0,
        2.0,
    )


def test_resampling_buckets_reset_at_midnight(spark):
    candles = frame(
        spark, [make_candle(minute, minute, float(minute)) for minute in range(52, 68)]
    )
    bars = resample_candles(candles, [7, 1440]).orderBy("bar_minutes", "bar_start")
    assert bars.select("bar_start", "open", "close", "candle_count").collect() == [
        (minute_at(48), 52.0, 54.0, 3),
        (minute_at(55), 55.0, 59.0, 5),
        (minute_at(60), 60.0, 66.0, 7),
        (minute_at(67), 67.0, 67.0, 1),
        (minute_at(60 - 1440), 52.0, 59.0, 8),
        (minute_at(60), 60.0, 67.0, 8),
    ]
    with pytest.raises(ValueError):
        resample_candles(candles, [0])

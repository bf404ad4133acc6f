import random

import pytest

from tests import model
from tests.support import (
    INF,
    NAN,
    assert_same_rows,
    make_candle,
    make_candles,
    column,
    frame,
    make_dirty_candles,
    get_physical_plan,
    select_columns,
    collect_rows,
)
from wickline.operators.indicators import (
    with_ema,
    with_indicators,
    with_rsi,
    with_signal,
    with_sma,
)
from wickline.operators.signals import candle_signals, clean_signals
from wickline.sources.datasets import read_table
from wickline.strategy import DEFAULT_STRATEGY, Strategy

# close, SMA_5, EMA_10, RSI_10, signal
WORKED_EXAMPLE = [
    (100, None, None, None, "HOLD"),
    (102, None, None, None, "HOLD"),
    (101, None, None, None, "HOLD"),
    (103, None, None, None, "HOLD"),
    (105, 102.2, None, None, "HOLD"),
    (104, 103.0, None, None, "HOLD"),
    (106, 103.8, None, None, "HOLD"),
    (108, 105.2, None, None, "HOLD"),
    (107, 106.0, None, None, "HOLD"),
    (109, 106.8, 105.189393, None, "HOLD"),
    (111, 108.2, 106.245867, 82.352941, "HOLD"),
    (106, 108.2, 106.201164, 60.0, "BUY"),
    (108, 108.2, 106.528225, 66.666667, "BUY"),
    (101, 107.0, 105.523093, 46.153846, "BUY"),
    (97, 104.6, 103.97344, 35.714286, "BUY"),
    (99, 102.2, 103.069178, 41.37931, "SELL"),
    (90, 99.0, 100.692964, 27.777778, "HOLD"),
    (85, 94.4, 97.839698, 20.512821, "HOLD"),
]
EXAMPLE_COLUMNS = ("close", "SMA_5", "EMA_10", "RSI_10", "signal")


def test_signals_match_worked_example_regardless_of_spacing_order_and_other_symbols(
    spark, either_plan
):
    rows = [
        make_candle(index, index**3, row[0]) for index, row in enumerate(WORKED_EXAMPLE)
    ]
    rows += [make_candle(100 + index, index, 7.0, "OTHER") for index in range(5)]
    random.Random(0).shuffle(rows)
    result = (
        candle_signals(frame(spark, rows))
        .where("stock_symbol = 'A'")
        .select(*EXAMPLE_COLUMNS)
    )
    assert_same_rows(
        result,
        [dict(zip(EXAMPLE_COLUMNS, row)) for row in WORKED_EXAMPLE],
        tolerance=1e-7,
    )


def test_final_indicator_values_for_edge_case_series(spark):
    cases = {
        "rising": (range(1, 12), (9.0, 7.104938, None)),
        "falling": (range(11, 0, -1), (3.0, 4.895062, 0.0)),
        "flat": ([5] * 11, (5.0, 5.0, None)),
        "missing": ([100] * 10 + [None], (None, 100.0, None)),
        "resumed": ([100] * 10 + [NAN, 111], (None, 102.349515, None)),
        "never": ([None, INF, -INF] * 4, (None, None, None)),
    }
    rows = [
        row
        for symbol, (closes, _) in cases.items()
        for row in make_candles(closes, symbol)
    ]
    for symbol, series in model.group_by_symbol(
        collect_rows(candle_signals(frame(spark, rows)))
    ).items():
        last_row = series[-1]
        assert (
            last_row["SMA_5"],
            last_row["EMA_10"],
            last_row["RSI_10"],
        ) == pytest.approx(cases[symbol][1])
        assert {row["signal"] for row in series} == {"HOLD"}


def test_signal_thresholds_use_strict_comparisons(spark):
    cases = [
        (2, 1, 69.9, "BUY"),
        (2, 1, 70, "HOLD"),
        (2, 1, 10, "BUY"),
        (1, 2, 30.1, "SELL"),
        (1, 2, 30, "HOLD"),
        (1, 2, 90, "SELL"),
        (1, 1, 50, "HOLD"),
        (2, 1, None, "HOLD"),
        (1, 2, NAN, "HOLD"),
        (NAN, 2, 50, "HOLD"),
    ]
    rows = [
        dict(zip(("seq", *EXAMPLE_COLUMNS[1:4]), (seq, *case)))
        for seq, case in enumerate(cases)
    ]
    input_df = frame(spark, rows, "seq int, SMA_5 double, EMA_10 double, RSI_10 double")
    assert column(with_signal(input_df), "signal") == [case[3] for case in cases]


@pytest.mark.parametrize("strategy", [DEFAULT_STRATEGY, Strategy(30, 3, 4, 80, 45)])
def test_signals_for_dirty_candles_match_reference_model(spark, either_plan, strategy):
    rows = make_dirty_candles(900)
    assert_same_rows(
        candle_signals(frame(spark, rows), strategy), model.signals(rows, strategy)
    )


def test_each_indicator_matches_reference_model(spark, either_plan):
    rows = make_dirty_candles(500, seed=1)
    for transform in (with_sma, with_ema, with_rsi, with_indicators):
        result = transform(frame(spark, rows))
        assert_same_rows(
            result, select_columns(model.score_candles(rows), *result.columns)
        )


def test_ema_carries_across_blocks_with_only_missing_closes(spark, split_series):
    closes = (
        [None] * 40
        + [3.0]
        + [None] * 25
        + list(range(1, 30))
        + [NAN] * 60
        + [50.0, 2.0]
    )
    rows = make_candles(closes)
    expected = select_columns(model.score_candles(rows), "seq", "EMA_10")
    assert_same_rows(
        with_ema(frame(spark, rows)).select("seq", "EMA_10"), expected, 1e-12
    )


def test_ema_retains_contribution_of_extreme_outlier(spark, split_series):
    rows = make_candles([1e150] + [1.0] * 1500)
    expected = select_columns(model.score_candles(rows), "seq", "EMA_10")
    assert expected[-1]["EMA_10"] > 1e15
    assert_same_rows(
        with_ema(frame(spark, rows)).select("seq", "EMA_10"), expected, 1e-10
    )


def test_ema_of_constant_series_is_exact(spark, either_plan):
    assert set(column(with_ema(frame(spark, make_candles([0.1] * 300))), "EMA_10")) == {
        None,
        0.1,
    }


def test_rejected_candle_does_not_overwrite_valid_candle(spark, either_plan):
    valid = make_candles([row[0] for row in WORKED_EXAMPLE])
    superseded = [make_candle(-1, 3, 55.0)]
    rejected = [
        make_candle(50, 5, NAN),
        make_candle(51, 6, 10.0, high=9.0),
        make_candle(52, 30, 1.0, volume=-1.0),
    ]
    assert_same_rows(
        clean_signals(frame(spark, superseded + valid + rejected)), model.signals(valid)
    )


def test_empty_input_produces_no_signals(spark, either_plan):
    assert collect_rows(candle_signals(frame(spark, []))) == []


@pytest.mark.parametrize("job", [candle_signals, clean_signals])
def test_scoring_plan_has_one_shuffle_one_sort_and_one_arrow_eval(
    spark, data_root, job
):
    plan = get_physical_plan(job(read_table(spark, f"{data_root}/sf0.001", "candles")))
    operators = ("Exchange ", "Sort ", "ArrowEvalPython", "BatchEvalPython")
    assert [plan.count(operator) for operator in operators] == [1, 1, 1, 0]


def test_signal_filter_does_not_recompute_window_frames(spark, data_root):
    signals = candle_signals(read_table(spark, f"{data_root}/sf0.001", "candles"))
    plan = get_physical_plan(signals.where("signal = 'BUY'"))
    assert not [
        line for line in plan.splitlines() if "Filter " in line and "_close_" in line
    ]


def test_downstream_filter_does_not_change_ema(spark):
    rows = make_dirty_candles(300, seed=2)
    filtered_df = with_ema(frame(spark, rows)).where("seq > 600")
    expected = [row for row in model.score_candles(rows) if row["seq"] > 600]
    assert_same_rows(filtered_df, select_columns(expected, *filtered_df.columns))


def test_periods_must_be_positive():
    with pytest.raises(ValueError):
        Strategy(sma_rows=0)

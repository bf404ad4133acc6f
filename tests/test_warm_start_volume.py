"""Tests for how much historical data a warm start scans."""

import pytest

from tests import model
from tests.support import (
    assert_same_rows,
    make_candle,
    frame,
    make_dirty_candles,
    get_physical_plan,
    measure_rows_read,
    session_settings,
    write_tables,
)
from wickline.operators.history import with_arrival_seq
from wickline.operators.skew import MIN_SPLIT_ROWS
from wickline.sources.datasets import read_table
from wickline.strategy import DEFAULT_STRATEGY
from wickline.streaming.scoring import FullHistoryScorer


def get_emitted_signals(spark, scorer, candles, step):
    scored = scorer.score(with_arrival_seq(frame(spark, candles)), step)
    return scored.where("emitted").select(*DEFAULT_STRATEGY.signal_columns)


@pytest.mark.parametrize(("min_split_rows", "passes"), [(100_000, 1), (50, 4)])
def test_history_is_scanned_only_for_splitting_and_scoring(
    spark, tmp_path, min_split_rows, passes
):
    rows = [
        make_candle(seq, seq, 9.0 + seq % 7, f"S{seq % 100}" if seq % 5 else "HOT")
        for seq in range(2000)
    ]
    history = read_table(spark, write_tables(tmp_path, candles=rows), "candles")
    settings = {
        MIN_SPLIT_ROWS: str(min_split_rows),
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with session_settings(spark, settings), measure_rows_read(spark) as get_rows_read:
        FullHistoryScorer(spark, str(tmp_path / "journal")).load_history(history)
    # Splitting takes three passes over all rows, plus four over the hot key (20% of the rows).
    assert get_rows_read() <= passes * len(rows)


def test_first_step_uses_one_scan_one_shuffle_and_one_sort(spark, tmp_path):
    candles = read_table(
        spark, write_tables(tmp_path, candles=make_dirty_candles(20)), "candles"
    )
    scorer = FullHistoryScorer(spark, str(tmp_path / "journal"))
    plan = get_physical_plan(scorer.preview(with_arrival_seq(candles), 1))
    assert [plan.count(f"- {node} ") for node in ("FileScan", "Exchange", "Sort")] == [
        1,
        1,
        1,
    ]


def test_first_batch_skips_history_pages_without_marker_rows(spark, tmp_path):
    history = [
        make_candle(seq, seq // 2, 9.0 + seq % 7, f"S{seq % 2}")
        for seq in range(60_000)
    ]
    batch = [make_candle(10**6, 30_000, 12.0, "S1")]
    scorer = FullHistoryScorer(spark, str(tmp_path))
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        scorer.load_history(frame(spark, history))
    with measure_rows_read(spark) as get_rows_read:
        emitted_df = get_emitted_signals(spark, scorer, batch, 1)
    assert get_rows_read() < len(history) / 2
    assert_same_rows(emitted_df, model.compute_emitted_rows([batch], history=history))


@pytest.mark.parametrize("stored", [0, 200])
def test_warm_start_handles_empty_history_duplicates_and_nulls(
    spark, tmp_path, split_series, stored
):
    rows = make_dirty_candles(stored + 60, seed=11)
    history, batch = 2 * rows[:stored], rows[stored:]
    scorer = FullHistoryScorer(spark, str(tmp_path))
    scorer.load_history(frame(spark, history))
    assert_same_rows(
        get_emitted_signals(spark, scorer, batch, 1),
        model.compute_emitted_rows([batch], history=history),
    )

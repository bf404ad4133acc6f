"""Test how much data a restatement reads, shuffles and copies."""

import random

from tests import model
from tests.support import (
    assert_same_rows,
    make_candle,
    column,
    frame,
    instant_at,
    message,
    make_dirty_candles,
    measure_rows_read,
    measure_shuffle_bytes,
    write_tables,
)
from wickline.operators.history import append_history
from wickline.operators.messages import decode_candles
from wickline.schemas import ARRIVAL_TYPE, CANDLE_SCHEMA, VALUES
from wickline.sources import tables
from wickline.sources.archive import RestatedSignals
from wickline.sources.datasets import read_table


def make_arrivals_df(spark, rows):
    return frame(spark, rows, f"{CANDLE_SCHEMA}, seq {ARRIVAL_TYPE}")


def make_arrival_seq(offset, seconds=None):
    """Build the ``seq`` of a message arriving at ``seconds``, or an offset-only one if omitted."""
    metadata = (
        {} if seconds is None else {"msg_time": instant_at(seconds), "topic": "a_topic"}
    )
    return {**metadata, "msg_offset": offset}


def test_unseen_avoids_shuffling_prices_and_detects_late_candles(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        make_candle(2 * minute, minute, 1.0) | {name: rng.random() for name in VALUES}
        for minute in range(5000)
    ]
    restated = RestatedSignals(spark, str(tmp_path))
    restated.run(frame(spark, rows[:-2]))

    def get_unseen_offsets(candles):
        return sorted(
            row.seq.msg_offset
            for row in restated.unseen(frame(spark, candles)).collect()
        )

    with measure_shuffle_bytes(spark) as shuffle_bytes:
        assert get_unseen_offsets(rows) == [9996, 9998]
    assert shuffle_bytes() < len(rows) * 8 * len(VALUES)
    assert get_unseen_offsets([*rows, make_candle(7, 3, 1.0)]) == [7, 9996, 9998]


def test_large_restatement_is_not_materialized_or_repartitioned_by_day(
    spark, tmp_path, monkeypatch
):
    def fail_if_called(*_):
        raise AssertionError("the signal rows were moved once more")

    monkeypatch.setattr(tables, "MIN_FILE_BYTES", 1, raising=False)
    monkeypatch.setattr(tables, "materialize", fail_if_called)
    monkeypatch.setattr(tables.PartitionSpec, "grouped", fail_if_called)
    rows = make_dirty_candles(300, seed=9)
    restated = RestatedSignals(spark, str(tmp_path))
    for count in (200, 300):
        restated.run(restated.unseen(frame(spark, rows[:count])))
    old_signals = {
        model.key_of(row): row["signal"] for row in model.signals(rows[:200])
    }
    expected = [
        row | {"old_signal": old_signals.get(model.key_of(row))}
        for row in model.signals(rows)
    ]
    assert_same_rows(restated.table.read(), expected)


def test_on_time_message_scans_stored_history_once(spark, tmp_path):
    history = [make_candle(minute, minute, 9.0 + minute % 7) for minute in range(1000)]
    data_dir = write_tables(
        tmp_path, candles=history, candle_messages=[message(make_candle(0, 0, 1.0))]
    )
    history_df, messages_df = (
        read_table(spark, data_dir, name) for name in ("candles", "candle_messages")
    )
    restated = RestatedSignals(spark, str(tmp_path / "restated"))
    restated.run(history_df)
    with measure_rows_read(spark) as rows_read:
        restated.unseen(append_history(history_df, decode_candles(messages_df)))
    # The history is scanned once as input and once as already-processed state.
    assert rows_read() < 2.5 * len(history)
    with measure_rows_read(spark) as rows_read:
        restated.run(
            restated.unseen(
                make_arrivals_df(
                    spark, [make_candle(make_arrival_seq(0, 0), 5000, 1.0)]
                )
            )
        )
    assert rows_read() < 1.5 * len(history)
    expected = model.signals([*history, make_candle(1000, 5000, 1.0)])
    assert_same_rows(restated.table.read().drop("old_signal"), expected)


def test_unseen_preserves_duplicates_and_nulls(spark, tmp_path):
    def get_unseen_closes(rows):
        return column(restated.unseen(make_arrivals_df(spark, rows)), "close", "close")

    history = [
        make_candle(make_arrival_seq(2), 0, 0.0),
        make_candle(make_arrival_seq(4), None, 0.0, None),
    ]
    messages = [
        make_candle(make_arrival_seq(0, 10), 1, 0.0),
        make_candle(make_arrival_seq(0, 20), None, 0.0),
    ]
    new_seqs = [
        None,
        make_arrival_seq(None),
        make_arrival_seq(3),
        make_arrival_seq(5),
        make_arrival_seq(0, 15),
        make_arrival_seq(0, 25),
    ]
    new_rows = [make_candle(seq, 2, 1.0 + i) for i, seq in enumerate(new_seqs)]
    restated = RestatedSignals(spark, str(tmp_path))
    processed_rows = []
    for batch in ([], history, messages):
        restated.run(make_arrivals_df(spark, batch))
        processed_rows += batch
        assert get_unseen_closes(2 * (processed_rows + new_rows)) == sorted(
            2 * [row["close"] for row in new_rows]
        )

import shutil
from itertools import batched

import pytest

from tests import model
from tests.support import (
    assert_same_rows,
    make_candle,
    column,
    frame,
    message,
    get_physical_plan,
    collect_rows,
    session_settings,
)
from wickline.operators.history import with_arrival_seq
from wickline.schemas import KEY
from wickline.strategy import DEFAULT_STRATEGY
from wickline.streaming import scoring


class RecordingSink(list):
    """A test sink that records the signal rows of each delivery."""

    def __call__(self, delivery):
        self.append(sorted(collect_rows(delivery.signals), key=model.key_of))

    @property
    def rows(self):
        return [row for delivery in self for row in delivery]


@pytest.mark.parametrize("named", [True, False])
def test_late_candle_reprocesses_only_its_symbol(spark, tmp_path, monkeypatch, named):
    num_days, num_symbols = 10, 30
    history = [
        make_candle(
            num_symbols * i + symbol_index,
            60 + 144 * i,
            10.0 + i % 3,
            f"S{symbol_index}",
        )
        for i in range(10 * num_days)
        for symbol_index in range(num_symbols)
    ]
    late_candle = make_candle(10**6, 61 + 1440 * 7, 12.0, "S7")
    monkeypatch.setattr(scoring, "MAX_NAMED_SYMBOLS", int(named))
    scorer = scoring.FullHistoryScorer(spark, str(tmp_path))
    recorded_reads = []
    scorer.load_history(frame(spark, history))

    def record_read(df):
        recorded_reads.append(
            (df.groupBy("stock_symbol").count().collect(), get_physical_plan(df))
        )
        return df

    monkeypatch.setattr(scoring, "reusable", record_read)
    scored_df = scorer.score(with_arrival_seq(frame(spark, [late_candle])), 1)
    expected = model.compute_emitted_rows([[late_candle]], history=history)
    assert_same_rows(scored_df.select(*DEFAULT_STRATEGY.signal_columns), expected)
    # Reads the symbol's last three days plus one state checkpoint per earlier day.
    # Writes the late candle, those three days' checkpoints and each symbol's latest state.
    [(counts, plan)] = recorded_reads
    assert counts == [("S7", 30 + 7)] and ("= S7" in plan) == named
    assert scorer.journal.read(1).count() == 1 + 3 + num_symbols


def test_load_history_avoids_joins_and_writes_in_day_order(
    spark, tmp_path, monkeypatch
):
    history = [
        make_candle(hour, 60 * hour, 10.0 + hour % 3, f"S{hour % 5}")
        for hour in range(200)
    ]
    scorer = scoring.FullHistoryScorer(spark, str(tmp_path))
    plans = []
    original_write = scorer.journal.write

    def record_write(step, entries):
        plans.append(get_physical_plan(entries))
        original_write(step, entries)

    monkeypatch.setattr(scorer.journal, "write", record_write)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "1"}):
        scorer.load_history(frame(spark, history))
    [plan] = plans
    assert "Join" not in plan
    journal_rows = collect_rows(
        scorer.journal.read().where("arrived").select("day", "mark")
    )
    days = [row["day"] for row in journal_rows if row["mark"] is None]
    assert len(journal_rows) == 200 and len(set(days)) > 5 and days == sorted(days)

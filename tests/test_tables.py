import uuid
from datetime import date, datetime

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

from tests import model
from tests.support import (
    assert_same_rows,
    make_candle,
    column,
    frame,
    message,
    make_dirty_candles,
    get_physical_plan,
    select_columns,
    collect_rows,
)
from wickline.operators.messages import materialize_candles
from wickline.schemas import CANDLE_SCHEMA, KEY
from wickline.sources.archive import RestatedSignals, SignalArchive
from wickline.sources.tables import BatchLog, SignalTable, UpsertTable, by_day
from wickline.strategy import DEFAULT_STRATEGY
from wickline.workspace import Folder, materialize, scratch_scope, get_shared_folder


def make_signals_df(spark, candles):
    return frame(spark, model.signals(candles), DEFAULT_STRATEGY.signal_schema)


def make_received_df(spark, candles):
    return materialize_candles(frame(spark, map(message, candles), "candle_messages"))


def test_store_retry_completes_partial_write_without_duplicates(spark, tmp_path):
    candles = [
        make_candle(0, 0, 1.0, "nan"),
        make_candle(1, 0, 2.0),
        make_candle(2, 0, 3.0, "NaN"),
    ]
    candles.append(make_candle(3, 90, 4.0))
    table = SignalTable(spark, str(tmp_path / "stock_data"))
    assert table.read().count() == 0
    for rows in (candles[:2], candles, candles):
        table.store(make_signals_df(spark, rows))
    assert column(table.read(), "stock_symbol", "close") == [None, "A", None, "A"]
    partitions = sorted(path.name for path in (tmp_path / "stock_data").glob("day=*"))
    assert partitions == ["day=2024-01-01", "day=2024-01-02"]


def test_read_range_prunes_partitions(spark, tmp_path):
    table = SignalTable(spark, str(tmp_path))
    table.store(
        make_signals_df(
            spark,
            [
                make_candle(minute, minute, float(minute))
                for minute in (59, 60, 61, 1499, 1500)
            ],
        )
    )
    # Add corrupt files to the adjacent partitions so the read fails unless they are pruned.
    for day in ("2024-01-01", "2024-01-03"):
        (tmp_path / f"day={day}" / "broken.parquet").write_text("not parquet")
    range_df = table.read_range(datetime(2024, 1, 2, 0, 1), datetime(2024, 1, 3))
    assert column(range_df, "close", "local_time") == [61.0, 1499.0]
    assert "PartitionFilters: [isnotnull(day" in get_physical_plan(range_df)


def test_upsert_rewrites_only_changed_partitions_and_preserves_reader_snapshots(
    spark, tmp_path
):
    def open_table():
        return UpsertTable(spark, str(tmp_path), CANDLE_SCHEMA, KEY, by_day())

    def make_candles_df(*rows):
        return frame(spark, rows).drop("seq")

    open_table().upsert(
        make_candles_df(
            make_candle(0, 0, 1.0), make_candle(0, 90, 2.0), make_candle(0, 91, 3.0)
        )
    )
    snapshot_df = open_table().read()
    updates_df = make_candles_df(make_candle(0, 90, None), make_candle(0, 92, 4.0))
    assert open_table().upsert(updates_df) == [date(2024, 1, 2)]
    assert open_table().upsert(make_candles_df()) == []
    assert column(open_table().read(), "close", "local_time") == [1.0, None, 3.0, 4.0]
    assert column(snapshot_df, "close", "local_time") == [1.0, 2.0, 3.0]
    assert open_table().superseded() == [
        f"{tmp_path}/version=0000000000/day=2024-01-02"
    ]


def test_failed_write_does_not_commit_batch(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    with pytest.raises((PySparkException, Py4JJavaError)):
        log.write(1, spark.range(8).where(assert_true(col("id") < 7).isNull()))
    assert log.labels() == []
    log.write(1, spark.range(3))
    log.write(1, spark.range(5))
    assert log.read().count() == 3


def test_only_batch_writer_can_discard_batch(spark, tmp_path):
    writer = BatchLog(spark, str(tmp_path), "id bigint")
    writer.write(1, spark.range(1))
    BatchLog(spark, str(tmp_path), "id bigint").discard(1)
    assert writer.has(1)
    writer.discard(1)
    assert not writer.has(1)


def test_scratch_tables_are_written_to_checkpoint_dir(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    outer_df = materialize(spark.range(3))
    existing_names = get_shared_folder(spark).names()
    with scratch_scope():
        assert materialize(outer_df).count() == 3
    assert get_shared_folder(spark).names() == existing_names


def test_incremental_runs_emit_each_key_exactly_once_after_failure(
    spark, tmp_path, monkeypatch
):
    rows = make_dirty_candles(300, seed=3)
    history = rows[:100]
    first_batch = rows[100:200]
    second_batch = rows[200:]
    archive = SignalArchive(spark, str(tmp_path))
    archive.note_sent(
        frame(spark, select_columns(model.signals(history), *KEY), "sent_keys")
    )
    assert collect_rows(archive.run(frame(spark, history))) == []
    monkeypatch.setattr(archive.sent_keys, "append", None)
    with pytest.raises(TypeError):
        archive.run(make_received_df(spark, first_batch))

    archive = SignalArchive(spark, str(tmp_path))
    emitted_df = archive.run(
        archive.unseen(make_received_df(spark, first_batch + second_batch))
    )
    assert_same_rows(
        emitted_df,
        model.compute_emitted_rows([first_batch, second_batch], history=history),
    )
    assert_same_rows(archive.signals.read(), emitted_df)
    assert archive.candles.read().count() == len(rows)
    assert collect_rows(archive.run(make_received_df(spark, []))) == []


def test_restatement_corrects_later_rows_and_is_idempotent(
    spark, tmp_path, either_plan
):
    rows = make_dirty_candles(300, seed=4, minutes_apart=1)
    history, new_rows = rows[:220], rows[220:]
    restated = RestatedSignals(spark, str(tmp_path))
    restated.run(frame(spark, history))
    old_signals = {model.key_of(row): row["signal"] for row in model.signals(history)}
    expected = [
        row | {"old_signal": old_signals.get(model.key_of(row))}
        for row in model.signals(rows)
    ]
    for _ in range(2):
        restated.run(restated.unseen(make_received_df(spark, new_rows)))
        assert_same_rows(restated.table.read(), expected)


def test_rebuild_rewrites_only_changed_partitions_and_preserves_other_symbols(
    spark, tmp_path
):
    table = SignalTable(spark, str(tmp_path))
    unchanged_candle = make_candle(0, 0, 1.0)
    other_symbol_candle = make_candle(1, 90, 2.0, "B")
    table.store(
        make_signals_df(
            spark,
            [
                unchanged_candle,
                other_symbol_candle,
                make_candle(2, 90, 3.0),
                make_candle(3, 90, 4.0, "nan"),
            ],
        )
    )
    first_day_files = sorted(tmp_path.glob("day=2024-01-01/*"))
    table.rebuild(
        make_signals_df(
            spark,
            [unchanged_candle, make_candle(2, 90, 5.0), make_candle(3, 90, 6.0, "nan")],
        )
    )
    assert column(spark.read.parquet(str(tmp_path)), "close", "close") == [
        1.0,
        2.0,
        5.0,
        6.0,
    ]
    assert sorted(tmp_path.glob("day=2024-01-01/*")) == first_day_files


def test_compaction_sorts_rows_recovers_from_failure_and_skips_compacted_partitions(
    spark, tmp_path, monkeypatch
):
    table = SignalTable(spark, str(tmp_path))
    original_move_to = Folder.move_to
    for start in (1, 0):
        table.store(
            make_signals_df(
                spark,
                [
                    make_candle(minute, minute, 1.0 * minute)
                    for minute in range(start, 70, 2)
                ],
            )
        )

    def fail_on_second_day(source, target):
        if target.path.endswith("day=2024-01-02"):
            raise OSError("interrupted")
        original_move_to(source, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="interrupted"):
        patch.setattr(Folder, "move_to", fail_on_second_day)
        table.compact(rows_per_file=25)
    assert column(table.read(), "close", "close") == list(range(70))
    assert table.compact(rows_per_file=25) == []
    assert [
        len(list(partition_dir.glob("part-*")))
        for partition_dir in sorted(tmp_path.glob("day=*"))
    ] == [3, 1]

    table.store(
        make_signals_df(spark, [make_candle(0, 60.5, 60.5), make_candle(1, 61, 61.0)])
    )
    assert table.compact(rows_per_file=25) == [date(2024, 1, 2)]
    assert column(table.read_positions(), "position", "close") == [
        *range(1, 61),
        *range(1, 12),
    ]

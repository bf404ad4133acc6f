"""Tests for the number of table scans performed by compaction and row numbering."""

from datetime import date

import pytest

from tests.support import (
    assert_same_rows,
    make_candle,
    column,
    frame,
    measure_rows_read,
    collect_rows,
)
from wickline.schemas import CANDLE_SCHEMA
from wickline.sources.tables import DailyTable


@pytest.fixture
def table(spark, tmp_path):
    return DailyTable(spark, str(tmp_path), CANDLE_SCHEMA)


def test_compaction_scans_twice_and_row_numbering_scans_once(spark, table):
    rows = [make_candle(minute, minute, 1.0 * minute) for minute in range(1000)]
    table.append(frame(spark, rows, CANDLE_SCHEMA))
    with measure_rows_read(spark) as compaction_rows_read:
        table.compact()
    with measure_rows_read(spark) as numbering_rows_read:
        positions = column(table.read_positions(), "position", "close")
    assert positions == [*range(1, 61), *range(1, 941)]
    assert (
        compaction_rows_read() // len(rows),
        numbering_rows_read() // len(rows),
    ) == (2, 1)


def test_large_partition_is_written_in_parallel_preserving_duplicates_and_nulls(
    spark, table, tmp_path
):
    small_day_rows = [make_candle(0, minute, 1.0) for minute in (0, 59.5, 1500)]
    large_day_rows = [make_candle(0, 60 + index / 2, 2.0, None) for index in range(160)]
    duplicate_rows = 40 * [make_candle(0, 100, None)]
    rows = small_day_rows + large_day_rows + duplicate_rows
    for _ in range(2):
        table.append(frame(spark, rows, CANDLE_SCHEMA))
    original_rows = collect_rows(table.read())
    table.compact(rows_per_file=100)
    assert_same_rows(table.read_positions().drop("position"), original_rows)
    compacted_rows = collect_rows(table.read_positions().orderBy("day", "position"))
    assert [row["position"] for row in compacted_rows] == [
        *range(1, 5),
        *range(1, 401),
        1,
        2,
    ]
    assert [row["local_time"] for row in compacted_rows] == sorted(
        row["local_time"] for row in original_rows
    )
    task_ids = {
        path.name.split("-")[1] for path in tmp_path.glob("day=2024-01-02/part-*")
    }
    assert len(task_ids) == 4


def test_empty_table_and_null_day_rows_have_no_positions(spark, table):
    assert table.compact() == [] and collect_rows(table.read_positions()) == []
    table.append(
        frame(spark, [make_candle(0, None, 1.0), make_candle(1, 0, 2.0)], CANDLE_SCHEMA)
    )
    assert table.read_positions().select("day", "position").collect() == [
        (date(2024, 1, 1), 1)
    ]

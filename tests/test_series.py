"""Test that hot keys are split evenly without changing window or join results."""

import random
from itertools import accumulate

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, spark_partition_id

from tests.support import (
    assert_same_rows,
    make_candle,
    frame,
    minute_at,
    get_physical_plan,
    collect_rows,
    session_settings,
)
from wickline.operators.asof import asof_join
from wickline.operators.series import (
    BLOCK,
    Series,
    lag,
    lead,
    running_count,
    running_last,
    running_max,
    running_sum,
)
from wickline.operators.skew import find_hot_keys, lookup_join

SCHEMA = "name string, step int, value int"


def make_sparse_series():
    """Generate two long series (one with a null key) and a short one, with mostly null values."""
    rng = random.Random(0)
    return {
        name: [
            rng.randrange(-50, 50) if rng.random() < 0.1 else None
            for _ in range(length)
        ]
        for name, length in (("long", 400), (None, 300), ("short", 6))
    }


def as_series(spark, series):
    rows = [
        {"name": name, "step": step, "value": value}
        for name, values in series.items()
        for step, value in enumerate(values)
    ]
    random.Random(1).shuffle(rows)
    return Series.of(frame(spark, rows, SCHEMA), order=["step"], key="name")


def ignore_nulls(reducer):
    return lambda a, b: a if b is None else b if a is None else reducer(a, b)


def test_running_aggregates(spark, either_plan):
    series = make_sparse_series()
    value = col("value")
    result = as_series(spark, series).with_windows(
        position=running_count(),
        total=running_sum(value),
        peak=running_max(value),
        latest=running_last(value),
    )
    reducers = {"total": int.__add__, "peak": max, "latest": lambda _, x: x}
    expected = []
    for name, values in series.items():
        running = {
            key: list(accumulate(values, ignore_nulls(f)))
            for key, f in reducers.items()
        }
        expected += [
            {"name": name, "step": step, "value": value, "position": step + 1}
            | {key: results[step] for key, results in running.items()}
            for step, value in enumerate(values)
        ]
    assert_same_rows(result.rows, expected)


def test_lag_and_lead_span_small_and_empty_blocks(spark, either_plan):
    series = make_sparse_series()
    non_null_series = as_series(spark, series).where(col("value").isNotNull())
    result = non_null_series.with_windows(before=lag("value", 7), after=lead("step", 3))
    expected = []
    for name, values in series.items():
        steps = [step for step, value in enumerate(values) if value is not None]
        lag_values = [None] * 7 + [values[step] for step in steps]
        lead_steps = steps[3:] + [None] * 3
        expected += [
            {
                "name": name,
                "step": step,
                "value": values[step],
                "before": before,
                "after": after,
            }
            for step, before, after in zip(steps, lag_values, lead_steps)
        ]
    assert_same_rows(result.rows, expected)


def test_hot_key_with_identical_timestamps_is_split_evenly(spark, split_series):
    rows = [make_candle(seq, 5.00001, 1.0, "HOT") for seq in range(4000)]
    rows += [make_candle(seq, seq, 1.0, f"S{seq % 100}") for seq in range(4000, 12000)]
    series = Series.of(frame(spark, rows))
    block_sizes = collect_rows(
        series.blocked().frame.groupBy("stock_symbol", BLOCK).count()
    )
    assert max(block["count"] for block in block_sizes) < len(rows) / 12
    assert sum(block["stock_symbol"] != "HOT" for block in block_sizes) == 100
    assert series.per_time(series).cuts is None


def test_only_hot_key_rows_are_materialized_between_windows(spark, split_series):
    rows = [
        make_candle(seq, seq, 1.0, "HOT" if seq % 2 else f"S{seq % 100}")
        for seq in range(2000)
    ]
    chained = (
        Series.of(frame(spark, rows))
        .with_windows(a=lag("seq"))
        .with_windows(b=lag("a"))
    )
    materialized_df = spark.read.parquet(*chained.rows.inputFiles())
    assert materialized_df.groupBy("stock_symbol").count().collect() == [("HOT", 1000)]
    assert get_physical_plan(chained.cold.rows).count("Exchange") == 1
    assert (
        chained.rows.where("seq - b = IF(stock_symbol = 'HOT', 4, 200)").count()
        == 998 + 900
    )


def test_uniformly_distributed_keys_are_not_split(spark, split_series):
    rows = [make_candle(seq, seq, 1.0, f"S{seq % 500}") for seq in range(5000)]
    assert Series.of(frame(spark, rows)).cuts is None


def test_lookup_join_distributes_hot_key_across_partitions(spark, split_series):
    rows = [
        {"name": "hot" if step % 2 else f"k{step}", "step": step}
        for step in range(2000)
    ]
    skewed_df = frame(
        spark, rows + [{"name": None, "step": -1}], "name string, step int"
    )
    lookup_df = frame(
        spark, [{"name": "hot", "x": 1}, {"name": "k2", "x": 2}], "name string, x int"
    )
    assert len(find_hot_keys(skewed_df, ["name"]).hashes) == 1

    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with session_settings(spark, no_broadcast_or_aqe):
        joined_df = lookup_join(skewed_df, lookup_df, ["name"], "left")
        partition_sizes = collect_rows(joined_df.groupBy(spark_partition_id()).count())
        assert max(partition["count"] for partition in partition_sizes) < 700
        assert joined_df.agg(count("*"), F.sum("x")).first() == (2001, 1002)
        assert lookup_join(skewed_df, lookup_df, ["name"], "left_anti").count() == 1000


def test_asof_join_matches_backward_and_forward_without_nested_loop_join(
    spark, either_plan
):
    left_minutes = range(0, 300, 2)
    right_minutes = [10, 11, 12, 150, 281]
    schema = "stock_symbol string, {} timestamp_ntz"
    left_rows = [
        {"stock_symbol": "A", "asked": minute_at(minute)} for minute in left_minutes
    ]
    unmatched_row = {"stock_symbol": "B", "asked": minute_at(100)}
    left_df = frame(spark, [*left_rows, unmatched_row], schema.format("asked"))
    right_rows = [
        {"stock_symbol": "A", "known": minute_at(minute)} for minute in right_minutes
    ]
    right_df = frame(spark, right_rows, schema.format("known"))
    matchers = {
        False: lambda minute: max(
            (minute_at(m) for m in right_minutes if m <= minute), default=None
        ),
        True: lambda minute: min(
            (minute_at(m) for m in right_minutes if m >= minute), default=None
        ),
    }
    for forward, find_nearest in matchers.items():
        result_df = asof_join(left_df, right_df, col("asked"), col("known"), forward)
        expected = [
            row | {"known": find_nearest(minute)}
            for row, minute in zip(left_rows, left_minutes)
        ]
        assert_same_rows(result_df, [*expected, unmatched_row | {"known": None}])
        assert "NestedLoop" not in get_physical_plan(result_df)

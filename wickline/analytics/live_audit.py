"""Compare the signals users saw live with those from a later replay.

Live, each key was scored over the candles that preceded it in both event time and arrival order.
That series differs for every key, so rescoring each one would take quadratic time. Instead,
segments of the series are merged pairwise, like the levels of a merge sort. Each arrival carries
two summaries: one of its full segment as of that arrival, and one of the prefix ending at its row.

The first pass scans within segments of bounded row count. For symbols with multiple segments,
a second pass scans across segments, within periods of a bounded number of arrivals.
"""

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    lead,
    lit,
    max_by,
    nanvl,
    sequence,
    when,
)

from wickline.functions.numbers import finite_or_null
from wickline.functions.recurrence import SegmentSummary, merge_segments
from wickline.functions.rules import has_valid_key, trading_signal
from wickline.operators.indicators import (
    past_close,
    rsi_of_past_closes,
    sma_of_past_closes,
)
from wickline.operators.series import Series, lag, running_count
from wickline.operators.signals import candle_signals
from wickline.operators.skew import lookup_join, reusable
from wickline.schemas import CANDLE_COLUMNS, KEY, KEY_SCHEMA, SEQ, SYMBOL, TIME
from wickline.strategy import DEFAULT_STRATEGY, Strategy
from wickline.workspace import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEGMENT_ROWS = 32_768

# A summary is a numeric vector: the SegmentSummary fields, the number of rows covered, and
# the most recent closes, newest first.
_ROW_COUNT_INDEX = len(SegmentSummary._fields)
_CLOSES_OFFSET = _ROW_COUNT_INDEX + 1
_PREFIX_SUMMARY_SCHEMA = f"{KEY_SCHEMA}, first boolean, seen array<double>"


def live_signal_audit(
    candles: DataFrame,
    strategy: Strategy = DEFAULT_STRATEGY,
    stretch_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Compare each key's signal and EMA at its first arrival with those after all arrivals."""
    candles = reusable(candles.where(has_valid_key()).select(*CANDLE_COLUMNS, SEQ))

    def prefix_columns(prefix: str, signals: DataFrame) -> DataFrame:
        renames = {"signal": f"{prefix}_signal", strategy.ema: f"{prefix}_ema"}
        return signals.select(*KEY, *renames).withColumnsRenamed(renames)

    live = prefix_columns("live", live_signals(candles, strategy, stretch_rows))
    replay = prefix_columns("replay", candle_signals(candles, strategy))
    return live.join(replay.hint("merge"), list(KEY)).select(
        *KEY,
        "live_signal",
        "replay_signal",
        "live_ema",
        "replay_ema",
        (col("live_signal") == col("replay_signal")).alias("agrees"),
    )


def live_signals(
    candles: DataFrame,
    strategy: Strategy = DEFAULT_STRATEGY,
    stretch_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Compute each key's point-in-time indicators and signal as of its first arrival."""
    max_symbol_rows = (
        candles.groupBy(SYMBOL).count().agg(F.max("count")).first()[0] or 0
    )
    # The second pass adds a row per segment to each period; this keeps those below one per candle.
    size = max(stretch_rows, math.isqrt(max_symbol_rows))
    summaries = _scan_within_segments(_assign_segments(candles, size), size, strategy)
    if max_symbol_rows > size:
        summaries = materialize(summaries)
        single_segment = summaries.where(col("whole").isNull()).select(
            *KEY, "first", "seen"
        )
        multi_segment = summaries.where(col("whole").isNotNull())
        summaries = single_segment.unionByName(
            _scan_across_segments(multi_segment, size, strategy)
        )

    prefix = col("seen")
    level, observed = (
        prefix[SegmentSummary._fields.index(name)] for name in ("level", "observed")
    )
    closes = [
        nanvl(prefix[_CLOSES_OFFSET + offset], lit(None)).alias(past_close(offset))
        for offset in range(strategy.lookback + 1)
    ]
    return (
        summaries.where("first")
        .select(
            *KEY,
            when(observed >= strategy.ema_span, level).alias(strategy.ema),
            *closes,
        )
        .transform(sma_of_past_closes, strategy)
        .transform(rsi_of_past_closes, strategy)
        .select(
            *KEY, *strategy.indicator_columns, trading_signal(strategy).alias("signal")
        )
    )


def _assign_segments(candles: DataFrame, size: int) -> DataFrame:
    """Add row numbers by time (``position``) and arrival (``turn``), and a segment ID (``stretch``)."""
    time_ordered = (
        Series.of(candles.select(*KEY, SEQ, finite_or_null("close").alias("close")))
        .with_windows(previous=lag(TIME), position=running_count())
        .select(
            "close", "position", (~col(TIME).eqNullSafe(col("previous"))).alias("first")
        )
    )
    arrivals = Series.of(reusable(time_ordered.rows), order=[SEQ]).with_windows(
        turn=running_count()
    )
    return arrivals.rows.drop(SEQ).withColumn(
        "stretch", floor((col("position") - 1) / size)
    )


def _scan_within_segments(
    segmented: DataFrame, size: int, strategy: Strategy
) -> DataFrame:
    """Compute prefix summaries (``seen``) within each segment.

    The full segment summary (``whole``) is null unless the symbol may have other segments.
    """
    span = strategy.ema_span
    num_closes = strategy.lookback + 1

    def scan_segment(table: pa.Table) -> pa.Table:
        table = table.sort_by("turn")
        initial = _init_row_summaries(table["close"].to_numpy(), num_closes)
        totals, prefixes = _merge_slots(
            table["position"].to_numpy(), initial, initial.copy(), span
        )
        needs_merge = len(table) == size or table["stretch"][0].as_py() > 0
        totals_col = (
            _to_list_array(totals)
            if needs_merge
            else pa.nulls(len(table), pa.list_(pa.float64()))
        )
        result = table.select([*KEY, "first", "stretch", "turn"])
        return result.append_column("seen", _to_list_array(prefixes)).append_column(
            "whole", totals_col
        )

    schema = (
        f"{_PREFIX_SUMMARY_SCHEMA}, stretch bigint, turn bigint, whole array<double>"
    )
    return segmented.groupBy(SYMBOL, "stretch").applyInArrow(scan_segment, schema)


def _scan_across_segments(
    summaries: DataFrame, size: int, strategy: Strategy
) -> DataFrame:
    """Prepend the symbol's earlier segments, as of each arrival, to its prefix summary."""
    span = strategy.ema_span
    arrivals = summaries.withColumn("period", floor((col("turn") - 1) / size))
    last_periods = arrivals.groupBy(SYMBOL).agg(F.max("period").alias("last_period"))
    next_change = lead("period").over(
        Window.partitionBy(SYMBOL, "stretch").orderBy("period")
    )
    # Forward-fill each segment's latest summary into later periods.
    snapshots = arrivals.groupBy(SYMBOL, "stretch", "period").agg(
        max_by("whole", "turn").alias("whole"), F.max("turn").alias("turn")
    )
    carryover = (
        lookup_join(reusable(snapshots), last_periods, [SYMBOL], "inner")
        .withColumn("until", coalesce(next_change, "last_period"))
        .where(col("until") > col("period"))
        .withColumn("period", explode(sequence(col("period") + 1, "until")))
        .select(
            SYMBOL, "stretch", "period", "turn", "whole", col("whole").alias("seen")
        )
    )

    def scan_period(table: pa.Table) -> pa.Table:
        table = table.sort_by("turn")
        totals = _to_matrix(table["whole"])
        prefixes = _to_matrix(table["seen"])
        _, prefixes = _merge_slots(table["stretch"].to_numpy(), totals, prefixes, span)
        return table.select([*KEY, "first"]).append_column(
            "seen", _to_list_array(prefixes)
        )

    periods = arrivals.unionByName(carryover, allowMissingColumns=True).groupBy(
        SYMBOL, "period"
    )
    return periods.applyInArrow(scan_period, _PREFIX_SUMMARY_SCHEMA)


def _merge_slots(
    slots: np.ndarray, totals: np.ndarray, prefixes: np.ndarray, span: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge adjacent slots pairwise until one remains. Rows must be in arrival order.

    As of each arrival, ``totals`` summarizes its full slot and ``prefixes`` the part up to its row.
    """
    slots = np.unique(slots, return_inverse=True)[1]
    index = np.arange(len(slots))
    while slots.any():
        in_right_half = (slots & 1).astype(bool)
        slots = slots >> 1
        order = np.argsort(slots, kind="stable")
        is_right = in_right_half[order]
        latest_in_sibling = np.where(
            is_right,
            np.maximum.accumulate(np.where(is_right, -1, index)),
            np.maximum.accumulate(np.where(is_right, index, -1)),
        )
        paired = latest_in_sibling >= np.searchsorted(slots[order], slots[order])
        rows = order[paired]
        siblings = order[latest_in_sibling[paired]]
        is_right = is_right[paired]
        prefixes[rows[is_right]] = _merge_summaries(
            totals[siblings[is_right]], prefixes[rows[is_right]], span
        )
        left = np.where(is_right, siblings, rows)
        right = np.where(is_right, rows, siblings)
        totals[rows] = _merge_summaries(totals[left], totals[right], span)
    return totals, prefixes


def _init_row_summaries(closes: np.ndarray, num_closes: int) -> np.ndarray:
    is_nan = np.isnan(closes)
    ones = np.ones(len(closes))
    values = np.where(is_nan, 0.0, closes)
    summary = SegmentSummary(
        level=values,
        observed=~is_nan,
        missing=is_nan,
        first=values,
        leading=is_nan,
        decay=ones,
    )
    return np.column_stack(
        [*summary, ones, closes, np.full((len(closes), num_closes - 1), np.nan)]
    )


def _merge_summaries(left: np.ndarray, right: np.ndarray, span: int) -> np.ndarray:
    merged = merge_segments(
        SegmentSummary(*left.T[:_ROW_COUNT_INDEX]),
        SegmentSummary(*right.T[:_ROW_COUNT_INDEX]),
        span,
    )
    left_offsets = np.arange(right.shape[1] - _CLOSES_OFFSET) - right[
        :, [_ROW_COUNT_INDEX]
    ].astype(np.int64)
    left_closes = np.take_along_axis(
        left[:, _CLOSES_OFFSET:], np.maximum(left_offsets, 0), axis=1
    )
    closes = np.where(left_offsets < 0, right[:, _CLOSES_OFFSET:], left_closes)
    return np.column_stack(
        [*merged, left[:, _ROW_COUNT_INDEX] + right[:, _ROW_COUNT_INDEX], closes]
    )


def _to_list_array(matrix: np.ndarray) -> pa.Array:
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return np.array(lists.combine_chunks().flatten()).reshape(len(lists), -1)

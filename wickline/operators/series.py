"""Skew-aware window functions over ordered series.

``Window.partitionBy(symbol)`` sends a symbol's entire history to one task. A ``Series`` does the
same for non-hot symbols, with a single shuffle for any chain of windows. Hot symbols are
range-partitioned into blocks, and the window is evaluated per block. Each block receives the state
it needs from the others: boundary rows for ``lag`` and ``lead``, and one carry-in value for a
running aggregate or a recurrence. The result is the same as that of a regular window.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    greatest,
    inline,
    last,
    lit,
    max_by,
    struct,
    when,
)

from wickline.functions.sql_text import quote_columns
from wickline.operators.skew import (
    SplitPoints,
    find_hot_keys,
    plan_split_points,
    salted_join,
)
from wickline.schemas import SEQ, SYMBOL, TIME
from wickline.workspace import materialize

BLOCK = "_block"


@dataclass(frozen=True)
class Shift:
    """The value of ``column`` at an offset of ``rows``: a lag if negative, otherwise a lead."""

    column: str
    rows: int

    @property
    def sql(self) -> str:
        return f"{'lag' if self.rows < 0 else 'lead'}({quote_columns(self.column)}, {abs(self.rows)})"


def lag(column: str, offset: int = 1) -> Shift:
    return Shift(column, -offset)


def lead(column: str, offset: int = 1) -> Shift:
    return Shift(column, offset)


@dataclass(frozen=True)
class RunningAggregate:
    """A cumulative aggregate of ``value`` from the start of a series through the current row.

    ``over_frame`` aggregates an ordered window frame. ``over_block`` aggregates unordered rows,
    given each row's sort key. ``merge`` combines an earlier partial result with a later one.
    """

    value: Column
    over_frame: Callable[[Column], Column]
    over_block: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value,
        over_frame=F.sum,
        over_block=lambda values, _: F.sum(values),
        merge=lambda earlier, later: coalesce(earlier + later, later, earlier),
    )


def running_count() -> RunningAggregate:
    """Return an aggregate for the 1-based row number within a series."""
    return running_sum(lit(1))


def running_max(value: Column) -> RunningAggregate:
    return RunningAggregate(
        value,
        over_frame=F.max,
        over_block=lambda values, _: F.max(values),
        merge=greatest,
    )


def running_last(value: Column) -> RunningAggregate:
    """Return an aggregate that forward-fills the last non-null value."""
    return RunningAggregate(
        value,
        over_frame=lambda values: last(values, ignorenulls=True),
        over_block=lambda values, sort_key: max_by(
            values, when(values.isNotNull(), sort_key)
        ),
        merge=lambda earlier, later: coalesce(later, earlier),
    )


class Recurrence(ABC):
    """A value that depends on the previous row's value and cannot be expressed as an aggregate."""

    @abstractmethod
    def summarize(self, blocks: Series, name: str) -> DataFrame:
        """Add a column that summarizes, on each block's last row, its effect on the value."""

    @abstractmethod
    def follow(
        self, blocks: Series, name: str, summaries: DataFrame | None
    ) -> DataFrame:
        """Add the recurrence column. For split series, ``summaries`` holds the block summaries."""


@dataclass(frozen=True)
class Series:
    """Rows partitioned by ``key`` and sorted ascending by the ``order`` columns, nulls first.

    Rows that tie on the key and all order columns must be interchangeable. Example usage::

        Series.of(candles).with_windows(previous=lag("close"), position=running_count()).rows

    Once a window has been applied, ``frame`` holds only the hot keys and ``cold`` holds the rest.
    """

    frame: DataFrame
    key: str
    order: tuple[str, ...]
    cuts: SplitPoints | None = None
    cheap_to_read: bool = False
    cold: Series | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        order: Sequence[str] = (TIME, SEQ),
        key: str = SYMBOL,
        copy_hot: bool = False,
    ) -> Series:
        """Build a series and detect its hot keys. ``df`` should be cheap to scan repeatedly.

        With ``copy_hot``, hot-key rows are eagerly materialized to a scratch table, so that
        split planning and later passes over them do not scan the other keys.
        """
        series = cls(df, key, tuple(order), cheap_to_read=True)
        if not copy_hot:
            return replace(series, cuts=plan_split_points(df, key, order))
        hot_keys = find_hot_keys(df, [key])
        if hot_keys is None:
            return series
        hot_df = materialize(df.where(hot_keys.match()))
        splits = plan_split_points(hot_df, key, order, hot=hot_keys)
        return replace(
            series, frame=hot_df, cuts=splits, cold=series.where(~hot_keys.match())
        )

    def per_time(self, reduced: Series) -> Series:
        """Order ``reduced``, which has at most one row per key and time of this series, by time.

        Time is the first order column. Split points are planned without evaluating ``reduced``,
        and a key that was hot only because of duplicates is not split.
        """
        time_col, splits = self.order[0], None
        if self.cuts is not None:
            times_df = (
                self.frame.where(self.cuts.hot.match())
                .select(self.key, time_col)
                .distinct()
            )
            splits = plan_split_points(
                times_df, self.key, [time_col], self.cuts.hot.share
            )
        cold = reduced.cold and replace(reduced.cold, order=(time_col,))
        return Series(
            reduced.frame.drop(BLOCK), self.key, (time_col,), splits, cold=cold
        )

    @property
    def rows(self) -> DataFrame:
        df = self.frame if self.cuts is None else self.frame.drop(BLOCK)
        return df if self.cold is None else self.cold.rows.unionByName(df)

    @property
    def block_columns(self) -> list[str]:
        """The partition columns that identify a block. An unsplit series is a single block."""
        return [self.key] if self.cuts is None else [self.key, BLOCK]

    @property
    def window(self) -> WindowSpec:
        """The ordered window over a single block, for use on ``blocked().frame``."""
        return Window.partitionBy(*self.block_columns).orderBy(*self.order)

    def where(self, condition: Column) -> Series:
        return self._row_by_row(lambda df: df.where(condition))

    def select(self, *columns: Column | str) -> Series:
        """Select the key, the order columns and ``columns``."""
        return self._row_by_row(lambda df: df.select(self.key, *self.order, *columns))

    def with_columns(self, **columns: Column) -> Series:
        """Add columns that depend only on the current row."""
        return self._row_by_row(lambda df: df.withColumns(columns))

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        """Apply ``func``, which must process each key's rows independently."""
        transformed = self._row_by_row(lambda df: func(df.drop(BLOCK)))
        return replace(transformed, cheap_to_read=False)

    def with_key_values(self, values_df: DataFrame) -> Series:
        """Inner join ``values_df``, which has one row per key. Unmatched series are dropped."""
        hot_keys = self.cuts and self.cuts.hot
        joined = self._computed(
            salted_join(self.frame, values_df, [self.key], "inner", hot_keys)
        )
        return replace(joined, cold=self.cold and self.cold.with_key_values(values_df))

    def with_rows(self, df: DataFrame) -> Series:
        """Union a few extra rows into each series, filling missing columns with null."""
        return self._computed(self.rows.unionByName(df, allowMissingColumns=True))

    def with_windows(
        self,
        derive: Callable[[DataFrame], DataFrame] | None = None,
        /,
        **columns: Shift | RunningAggregate | Recurrence,
    ) -> Series:
        """Add window columns using one shuffle and one sort.

        ``derive`` may add more columns based on the shifted ones. It runs before any recurrence.
        """
        shifts, aggregates, recurrences = (
            {
                name: spec
                for name, spec in columns.items()
                if isinstance(spec, spec_type)
            }
            for spec_type in (Shift, RunningAggregate, Recurrence)
        )
        series, cold = replace(self, cold=None), self.cold
        if self.cuts is not None and cold is None:
            cold = Series(self.rows.where(~self.cuts.hot.match()), self.key, self.order)
            series = series._hot_part()
        series = series.blocked()
        boundary_df = series._edges(shifts, recurrences)
        df = series._shifted(shifts, boundary_df) if shifts else series.frame
        if aggregates:
            df = series._accumulated(df, aggregates)
        if derive:
            df = derive(df)
        for name, recurrence in recurrences.items():
            summary_df = (
                None
                if boundary_df is None
                else boundary_df.select(self.key, BLOCK, name)
            )
            df = recurrence.follow(self._computed(df), name, summary_df)
        return replace(
            self._computed(df), cold=cold and cold.with_windows(derive, **columns)
        )

    def blocked(self) -> Series:
        """Assign block IDs to a split series, materializing it if it is expensive to rescan."""
        if self.cuts is None:
            return self
        df = self.frame if self.cheap_to_read else materialize(self.frame)
        if BLOCK not in df.columns:
            df = self.cuts.with_block(df, BLOCK)
        return replace(self, frame=df, cheap_to_read=True)

    def with_block_values(self, values_df: DataFrame) -> Series:
        """Left join ``values_df``, which has at most one row per block of a hot series.

        It is broadcast, as ``MAX_PARTITIONS`` and ``BLOCKS_PER_PARTITION`` bound the block count.
        """
        lookup_df = values_df.withColumnsRenamed(
            {self.key: "_of_key", BLOCK: "_of_block"}
        )
        cond = col(self.key).eqNullSafe(col("_of_key")) & (
            col(BLOCK) == col("_of_block")
        )
        joined_df = self.frame.join(broadcast(lookup_df), cond, "left")
        return replace(self, frame=joined_df.drop("_of_key", "_of_block"))

    def _row_by_row(self, func: Callable[[DataFrame], DataFrame]) -> Series:
        cold = self.cold and self.cold._row_by_row(func)
        return replace(self, frame=func(self.frame), cold=cold)

    def _computed(self, df: DataFrame) -> Series:
        return replace(self, frame=df, cheap_to_read=False, cold=None)

    def _hot_part(self) -> Series:
        return self.where(self.cuts.hot.match())

    def _blocks_in_order(self) -> WindowSpec:
        return Window.partitionBy(self.key).orderBy(BLOCK)

    def _accumulated(
        self, df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        running_window = self.window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        partial_df = df.withColumns(
            {
                name: agg.over_frame(agg.value).over(running_window)
                for name, agg in aggregates.items()
            }
        )
        if self.cuts is None:
            return partial_df
        carry = col("_carry")
        merged_cols = {
            name: agg.merge(carry[name], col(name)) for name, agg in aggregates.items()
        }
        with_carry = self._computed(partial_df).with_block_values(
            self._carries(aggregates)
        )
        return with_carry.frame.withColumns(merged_cols).drop("_carry")

    def _carries(self, aggregates: dict[str, RunningAggregate]) -> DataFrame:
        """Compute each hot block's carry-in: the aggregates over all preceding blocks."""
        sort_key = struct(*self.order)
        preceding_blocks = self._blocks_in_order().rowsBetween(
            Window.unboundedPreceding, -1
        )
        total_cols, carry_cols = [], []
        for name, agg in aggregates.items():
            total_cols.append(agg.over_block(agg.value, sort_key).alias(name))
            carry_cols.append(
                agg.over_frame(col(name)).over(preceding_blocks).alias(name)
            )
        block_totals_df = (
            self._hot_part().frame.groupBy(self.key, BLOCK).agg(*total_cols)
        )
        return block_totals_df.select(
            self.key, BLOCK, struct(*carry_cols).alias("_carry")
        )

    def _edges(
        self, shifts: dict[str, Shift], recurrences: dict[str, Recurrence]
    ) -> DataFrame | None:
        """Return one row per hot block with its boundary rows and recurrence summaries."""
        if self.cuts is None or not (shifts or recurrences):
            return None
        max_lag, max_lead = _shift_bounds(shifts)
        hot_series = self._hot_part().with_columns(
            _in_head=F.lag(BLOCK, max_lead).over(self.window).isNull(),
            _in_tail=F.lead(BLOCK, max_lag).over(self.window).isNull(),
            _last=F.lead(BLOCK).over(self.window).isNull(),
        )
        for name, recurrence in recurrences.items():
            hot_series = hot_series._computed(recurrence.summarize(hot_series, name))
        source_cols = [shift.column for shift in shifts.values()]
        row = struct(*dict.fromkeys([self.key, *self.order, *source_cols]))
        boundary_df = (
            hot_series.frame.where("_in_head OR _in_tail OR _last")
            .groupBy(self.key, BLOCK)
            .agg(
                collect_list(when(col("_in_head"), row)).alias("_head"),
                collect_list(when(col("_in_tail"), row)).alias("_tail"),
                *(max_by(name, "_last").alias(name) for name in recurrences),
            )
        )
        return materialize(boundary_df) if recurrences else boundary_df

    def _shifted(
        self, shifts: dict[str, Shift], boundary_df: DataFrame | None
    ) -> DataFrame:
        over = f"OVER (PARTITION BY {quote_columns(*self.block_columns)} ORDER BY {quote_columns(*self.order)})"
        exprs = [
            f"{shift.sql} {over} AS {quote_columns(name)}"
            for name, shift in shifts.items()
        ]
        if boundary_df is None:
            return self.frame.selectExpr("*", *exprs)

        # A block may contain only one row, so an offset of n needs boundary rows from n blocks.
        max_lag, max_lead = _shift_bounds(shifts)
        block_window = self._blocks_in_order()
        tails = collect_list("_tail").over(
            block_window.rowsBetween(-max(max_lag, 1), -1)
        )
        heads = collect_list("_head").over(
            block_window.rowsBetween(1, max(max_lead, 1))
        )
        neighbours_df = boundary_df.select(
            BLOCK, flatten(concat(tails, heads)).alias("rows")
        )
        overlap_df = neighbours_df.select(
            BLOCK, inline("rows"), lit(True).alias("_borrowed")
        )
        padded_df = self.frame.unionByName(overlap_df, allowMissingColumns=True)
        return (
            padded_df.selectExpr("*", *exprs)
            .where("_borrowed IS NULL")
            .drop("_borrowed")
        )


def _shift_bounds(shifts: dict[str, Shift]) -> tuple[int, int]:
    """Return the maximum lag and lead offsets, in rows."""
    offsets = [0, *(shift.rows for shift in shifts.values())]
    return -min(offsets), max(offsets)

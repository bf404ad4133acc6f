"""Incremental indicator computation across micro-batches.

State is stored in a Parquet journal rather than in Spark's keyed state, which would put all rows
of a symbol in one task. Each batch is scored with the same operators as a static table, so the
usual skew handling applies to hot symbols.

A batch does not rescore a symbol's history. The journal stores state snapshots (``mark``): the
last few closes and the EMA state at a given time. Scoring resumes from a snapshot at or before the
symbol's earliest new candle and reads only the stored candles after that snapshot. Every step
carries each symbol's latest snapshot (``head``) forward to the next step.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, lit, row_number, when

from wickline.functions.numbers import finite_or_null, nan_to_null
from wickline.functions.rules import has_valid_key, trading_signal
from wickline.operators.ema import ExponentialAverages
from wickline.operators.history import with_arrival_seq
from wickline.operators.indicators import EMA_STATE, past_close, score
from wickline.operators.series import Series, lead, running_max
from wickline.operators.skew import reusable
from wickline.schemas import (
    ARRIVAL_TYPE,
    CANDLE_COLUMNS,
    KEY,
    SEQ,
    SYMBOL,
    TIME,
    VALUES,
)
from wickline.sources.tables import BatchLog, create_empty_df
from wickline.strategy import DEFAULT_STRATEGY, Strategy
from wickline.workspace import materialize, scratch_scope

# Journal writes are numbered by step: an optional history load, then one step per batch.
HISTORY_STEP = 0
# Maximum number of late symbols per day to push down as an IN filter on the journal scan.
MAX_NAMED_SYMBOLS = 1000
# Parquet page skipping works on numeric and boolean predicates, but not on structs or arrays.
_HAS_MARK = "mark.ema.observed IS NOT NULL"
_IS_HEAD = "arrived IS NULL"


class IncrementalScorer(ABC):
    """Scores each batch of candles, resuming from the state of all previous batches.

    A scored candle has the signal columns plus:

    ``emitted``
        Whether it is this batch's last arrival for a symbol and time not seen in earlier batches.
    ``newest_before``
        The symbol's maximum timestamp in earlier batches.
    ``too_late``
        Whether it exceeded the allowed lateness and was not scored.

    Subclasses control state retention with two SQL expressions: ``leaves_mark`` (whether to take a
    snapshot at a scored row) and ``stays`` (whether to journal the row even if it is not new).
    Both can reference ``next_time`` and any resume-point columns that the subclass joins in.
    """

    leaves_mark: str
    stays: str
    recalled_values: Sequence[str] = ("close",)

    def __init__(
        self, spark: SparkSession, path: str, strategy: Strategy = DEFAULT_STRATEGY
    ):
        self.spark = spark
        self.strategy = strategy
        ema_input = when(col("step") >= 0, finite_or_null("close"))
        self._averages = ExponentialAverages(
            ema_input, (strategy.ema_span,), col("seed")
        )
        state_type = self._averages.state_type
        self.journal = BatchLog(
            spark,
            # Snapshots are only valid for the indicator periods they were computed with.
            f"{path}/{strategy.sma}-{strategy.ema}-{strategy.rsi}",
            f"{strategy.signal_schema}, step int, {SEQ} {ARRIVAL_TYPE}, day date, written int, "
            "arrived boolean, too_late boolean, emitted boolean, stays boolean, latest boolean, "
            "newest_before timestamp_ntz, days_reached array<struct<day: date, step: int>>, "
            f"mark struct<time: timestamp_ntz, closes: array<double>, ema: {state_type}>",
        )

    @scratch_scope()
    def load_history(self, candles: DataFrame) -> None:
        """Bootstrap the journal from historical candles. No-op if it is already initialized."""
        if not self.journal.labels():
            unused_cols = set(self.strategy.signal_columns) - {
                *KEY,
                *self.recalled_values,
            }
            entries = self._entries(with_arrival_seq(candles), HISTORY_STEP)
            # Cluster snapshots and sort the rest by day, so late-data reads can skip earlier days.
            entries = entries.drop("emitted", *unused_cols).sortWithinPartitions(
                expr("IF(mark IS NULL, day, NULL)"), SYMBOL
            )
            self._record(HISTORY_STEP, entries)
            self.release(HISTORY_STEP)

    @scratch_scope()
    def score(self, candles: DataFrame, step: int) -> DataFrame:
        """Score the candles for ``step`` (1-based). Retrying a step returns the same rows.

        ``candles`` is read more than once, so it should be cheap to re-evaluate.
        """
        if not self.journal.has(step):
            self._record(step, self._entries(candles, step))
        return self.journal.read(step).where("arrived")

    def preview(self, candles: DataFrame, step: int) -> DataFrame:
        """Return the rows that ``score`` would produce, without writing to the journal."""
        return self._entries(candles, step).where("arrived")

    def release(self, step: int) -> None:
        """Acknowledge that the rows of ``step`` have been delivered and can be cleaned up."""

    @abstractmethod
    def _continued(
        self, new_df: DataFrame, previous_df: DataFrame, step: int
    ) -> DataFrame:
        """Build journal entries for the new candles from the previous step's entries."""

    def _record(self, step: int, entries: DataFrame) -> None:
        self.journal.write(step, entries)

    def _entries(self, candles: DataFrame, step: int) -> DataFrame:
        valid_df = candles.where(has_valid_key())
        new_df = valid_df.selectExpr(
            *CANDLE_COLUMNS, SEQ, f"{step:d} AS step", "true AS arrived"
        )
        entries = self._continued(new_df, self._previous_step(step), step)
        return entries.withColumn("written", lit(step))

    def _previous_step(self, step: int) -> DataFrame:
        if self.journal.has(step - 1):
            return self.journal.read(step - 1)
        if step - 1 > HISTORY_STEP:
            raise RuntimeError(
                f"{self.journal.folder.path} lacks step {step - 1}. A service must be resumed "
                "with the periods and the lateness that it was started with."
            )
        return create_empty_df(self.spark, self.journal.schema)

    def _series(
        self, stored_df: DataFrame, new_df: DataFrame, *extra_cols: str
    ) -> Series:
        columns = (
            *KEY,
            "step",
            SEQ,
            *self.recalled_values,
            *extra_cols,
            "false AS arrived",
        )
        return Series.of(
            _union(stored_df.selectExpr(*columns), new_df), order=[TIME, "step", SEQ]
        )

    def _scored(
        self, candles: Series, snapshots: DataFrame | None, *extra_exprs: str
    ) -> DataFrame:
        """Score the candles after each symbol's snapshot and return the rows to journal.

        ``extra_exprs`` are additional output columns, as SQL expressions like ``leaves_mark``.
        """
        if snapshots is None:
            candles = candles.with_columns(
                seed=lit(None).cast(self._averages.state_type)
            )
        else:
            candles = candles.with_rows(self._lead_in(snapshots))
        scored_df = score(
            candles,
            self.strategy,
            next_time=lead(TIME),
            last_known=running_max(expr("IF(arrived, NULL, local_time)")),
            **{EMA_STATE: self._averages},
        )
        closes = ", ".join(map(past_close, range(self.strategy.lookback)))
        snapshot_expr = (
            f"struct(local_time AS time, array({closes}) AS closes, {EMA_STATE} AS ema)"
        )
        is_latest = "NOT (local_time <=> next_time)"
        return (
            scored_df.where(
                f"step >= 0 AND (arrived OR {self.leaves_mark} OR {self.stays})"
            )
            .withColumns({name: nan_to_null(name) for name in VALUES})
            .withColumn("signal", trading_signal(self.strategy))
            .selectExpr(
                *self.strategy.signal_columns,
                *("step", SEQ, "arrived", "newest_before", "date(local_time) AS day"),
                *(f"{self.stays} AS stays", f"{is_latest} AS latest"),
                f"arrived AND {is_latest} AND NOT (local_time <=> last_known) AS emitted",
                f"IF({self.leaves_mark}, {snapshot_expr}, NULL) AS mark",
                *extra_exprs,
            )
        )

    def _lead_in(self, snapshots: DataFrame) -> DataFrame:
        """Explode each snapshot's closes into warm-up rows at the snapshot's timestamp.

        The rows have negative steps so they sort first, and only fill the window frames. The EMA
        treats them as missing closes, so the seed on the first row is adjusted to compensate.
        """
        lookback = self.strategy.lookback
        seed = col("ema").withField("missing", expr(f"ema.missing - {lookback}"))
        closes = "posexplode(mark.closes) AS (age, close)"
        return (
            snapshots.selectExpr(SYMBOL, "mark.time AS local_time", "mark.ema", closes)
            .withColumn("seed", when(col("age") == lookback - 1, seed))
            .selectExpr(*KEY, "-1 - age AS step", "close", "false AS arrived", "seed")
        )


class FullHistoryScorer(IncrementalScorer):
    """Accepts arbitrarily late candles by retaining every candle and end-of-day snapshots.

    Each step writes its candles, the snapshots it changes, and one row per symbol. A late candle
    requires rereading that symbol's stored candles from its day onward. To locate them,
    ``days_reached`` records the step in which the symbol's maximum timestamp reached each day. No
    earlier step can contain a candle for that day, and the preceding step has a snapshot from
    before that day.
    """

    leaves_mark = "NOT (date(local_time) <=> date(next_time))"
    stays = "false"

    def scored_candles(self) -> DataFrame:
        """Return the candles from all batches, as originally scored."""
        return self.journal.read().where(f"arrived AND step > {HISTORY_STEP}")

    def _continued(
        self, new_df: DataFrame, previous_df: DataFrame, step: int
    ) -> DataFrame:
        if not self.journal.has(step - 1):
            return self._begun(new_df)
        resume_df = _get_resume_points(
            previous_df.where(f"{_HAS_MARK} OR {_IS_HEAD}"), new_df
        )
        snapshots = resume_df.where("earliest >= newest_before").selectExpr(
            SYMBOL, "head AS mark"
        )
        stored_df = previous_df.limit(0).withColumn(
            "earliest", lit(None).cast("timestamp_ntz")
        )
        history_df = self._recall(resume_df, step)
        if history_df is not None:
            stored_df = history_df.where("day >= first_day")
            prior = history_df.where(
                f"{_HAS_MARK} AND date(mark.time) < first_day"
            ).groupBy(SYMBOL)
            snapshots = snapshots.union(
                prior.agg(expr("max_by(mark, struct(mark.time, written))"))
            )

        appended = "array_append(nvl(days_reached, array()), struct(date(newest) AS day, step))"
        heads = resume_df.selectExpr(
            SYMBOL,
            "newest AS local_time",
            "IF(earliest IS NULL, head, NULL) AS mark",
            f"IF(date(newest) <=> date(newest_before), days_reached, {appended}) AS days_reached",
        )
        # This join shuffles when there are many symbols, so join only the rows that need it.
        candles = self._series(stored_df, new_df, "earliest")
        candles = (
            candles.where(col("arrived"))
            .with_key_values(resume_df.select(SYMBOL, "newest_before"))
            .with_rows(candles.rows.where("NOT arrived"))
        )
        return _union(self._scored(candles, snapshots), heads)

    def _begun(self, new_df: DataFrame) -> DataFrame:
        """Build the first step's entries without resume points; a symbol's last row is its head."""
        null_timestamp = lit(None).cast("timestamp_ntz")
        # Omit step from the sort key: it is constant here and would make Spark sort twice.
        candles = Series.of(new_df, order=[TIME, SEQ], copy_hot=True)
        candles = candles.with_columns(
            earliest=null_timestamp, newest_before=null_timestamp
        )
        days_reached = (
            "IF(next_time IS NULL, array(struct(date(local_time) AS day, step)), NULL)"
        )
        return self._scored(candles, None, f"{days_reached} AS days_reached")

    def _recall(self, resume_df: DataFrame, step: int) -> DataFrame | None:
        """Load each late symbol's candles from ``first_day`` on, and its latest prior snapshots."""
        late_symbols = resume_df.where("earliest < newest_before").selectExpr(
            SYMBOL,
            "earliest",
            "date(earliest) AS first_day",
            "filter(days_reached, reached -> reached.day >= date(earliest))[0].step - 1 AS since",
        )
        row_num = row_number().over(Window.partitionBy("first_day").orderBy("since"))
        late_days = (
            late_symbols.withColumn("place", row_num)
            .where(col("place") <= MAX_NAMED_SYMBOLS + 1)
            .groupBy("first_day")
            .agg(F.min("since"), collect_list(SYMBOL))
            .collect()
        )
        if not late_days:
            return None
        # The files are sorted, so these predicates enable Parquet data skipping. Predicates on
        # timestamp_ntz are not pushed down, so snapshots are identified by a numeric field.
        predicates = [
            expr(f"written >= {min_step} AND (day >= DATE '{day}' OR {_HAS_MARK})")
            & (col(SYMBOL).isin(symbols) if len(symbols) <= MAX_NAMED_SYMBOLS else True)
            for day, min_step, symbols in late_days
        ]
        oldest_step = (
            HISTORY_STEP if self.journal.has(HISTORY_STEP) else HISTORY_STEP + 1
        )
        first_step = max(oldest_step, min(min_step for _, min_step, _ in late_days))
        return reusable(
            self.journal.read(*range(first_step, step))
            .where(_any_of(predicates))
            .select(
                *KEY,
                "step",
                SEQ,
                *self.recalled_values,
                "arrived",
                "day",
                "mark",
                "written",
            )
            .join(late_symbols.select(SYMBOL, "earliest", "first_day"), SYMBOL)
            .where("(arrived AND day >= first_day) OR date(mark.time) < first_day")
        )


class RestatingScorer(FullHistoryScorer):
    """Full-history scorer that also restates earlier rows affected by new candles.

    A step may contain an entire history, so its snapshots are copied once to a separate table for
    readers that need nothing else.
    """

    stays = "(arrived OR local_time >= earliest)"
    recalled_values = VALUES

    def restate(self, candles: DataFrame, step: int) -> DataFrame:
        """Return signal rows ``step`` adds or updates, from each symbol's earliest new candle."""
        self.score(candles, step)
        changed_df = self.journal.read(step).where("stays AND latest")
        return changed_df.select(*self.strategy.signal_columns)

    def restated_day_ends(self, step: int) -> DataFrame:
        """Return the last key per symbol and day among the rows restated in ``step``."""
        return self._marks(step).where("stays").select(*KEY)

    def _previous_step(self, step: int) -> DataFrame:
        return (
            self._marks(step - 1)
            if self.journal.has(step - 1)
            else super()._previous_step(step)
        )

    def _marks(self, step: int) -> DataFrame:
        """Read the snapshots and head rows of ``step`` from a copy written on first access."""
        log = BatchLog(
            self.spark, f"{self.journal.folder.path}-marks", self.journal.schema
        )
        snapshots = self.journal.read(step).where(f"{_HAS_MARK} OR {_IS_HEAD}")
        log.write(
            step, snapshots.select(*KEY, "arrived", "stays", "mark", "days_reached")
        )
        return log.read(step)


class BoundedLatenessScorer(IncrementalScorer):
    """Leaves candles unscored if more than ``lateness`` minutes behind their symbol's latest.

    Each step has two partitions. ``batch`` is deleted after delivery. ``tail`` holds all state for
    the next step: each symbol's candles within the allowed lateness, and the preceding snapshot.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        lateness: int,
        strategy: Strategy = DEFAULT_STRATEGY,
    ) -> None:
        if lateness < 0:
            raise ValueError(f"lateness must not be negative: {lateness}")
        super().__init__(spark, f"{path}/within-{lateness}-minutes", strategy)
        max_delay = f"INTERVAL '{lateness:d}' MINUTE"
        self.stays = f"local_time >= newest - {max_delay}"
        self.leaves_mark = f"(NOT {self.stays} AND next_time >= newest - {max_delay})"
        self._too_late = (
            f"arrived AND (local_time < newest_before - {max_delay}) IS TRUE"
        )

    def release(self, step: int) -> None:
        self.journal.discard(step, "part=batch")
        self.journal.discard(step - 1)

    def superseded(self) -> list[str]:
        """Return the path of each previous run's final tail, for a retention policy to delete.

        A run only deletes data it wrote itself, so these are never cleaned up here.
        """
        return [self.journal.batch(step).path for step in self.journal.steps()[:-1]]

    def _continued(
        self, new_df: DataFrame, previous_df: DataFrame, step: int
    ) -> DataFrame:
        tail_df = previous_df.where("NOT arrived")
        resume_df = _get_resume_points(tail_df, new_df)
        snapshots = resume_df.where("head IS NOT NULL").selectExpr(
            SYMBOL, "head AS mark"
        )
        bounds = resume_df.select(SYMBOL, "newest", "newest_before")
        is_late = expr(self._too_late)
        candles = self._series(tail_df.where("stays"), new_df).with_key_values(bounds)
        late_df = candles.rows.where(is_late).selectExpr(
            *CANDLE_COLUMNS, "step", SEQ, "arrived", "newest_before", "true AS too_late"
        )
        return _union(
            _union(self._scored(candles.where(~is_late), snapshots), late_df), snapshots
        )

    def _record(self, step: int, entries: DataFrame) -> None:
        partition_exprs = (
            "IF(arrived, 'batch', NULL), IF(stays OR mark IS NOT NULL, 'tail', NULL)"
        )
        entries = entries.withColumn("part", expr(f"explode(array({partition_exprs}))"))
        entries = entries.where("part IS NOT NULL").withColumn(
            "arrived", col("part") == "batch"
        )
        self.journal.write(step, entries, partition_by=["part"])


def _get_resume_points(previous_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return one row per symbol with the time bounds and state needed to resume scoring."""
    resume_aggs = (
        "min(earliest) AS earliest",
        "max(local_time) AS newest_before",
        "max(nvl(newest, local_time)) AS newest",
        "array_max(collect_list(mark)) AS head",
        "max(days_reached) AS days_reached",
        "max(step) AS step",
    )
    # Collecting snapshots sorts the input, so reduce the candles with a hash aggregate first.
    range_aggs = (
        "min(local_time) AS earliest",
        "max(local_time) AS newest",
        "max(step) AS step",
    )
    time_ranges = new_df.groupBy(SYMBOL).agg(*map(expr, range_aggs))
    combined_df = _union(previous_df.select(*KEY, "mark", "days_reached"), time_ranges)
    return materialize(combined_df.groupBy(SYMBOL).agg(*map(expr, resume_aggs)))


def _any_of(conditions: Sequence[Column]) -> Column:
    """Combine conditions with OR, using a balanced tree to avoid deeply nested expressions."""
    mid = len(conditions) // 2
    return (
        _any_of(conditions[:mid]) | _any_of(conditions[mid:]) if mid else conditions[0]
    )


def _union(first: DataFrame, second: DataFrame) -> DataFrame:
    return first.unionByName(second, allowMissingColumns=True)

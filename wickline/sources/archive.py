"""Incremental batch jobs for signals. The cost of each run scales with its own input candles."""

from __future__ import annotations

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from wickline.operators.history import with_arrival_seq, distinct_keys
from wickline.operators.signals import merge_signals
from wickline.schemas import (
    ARRIVAL_TYPE,
    CANDLE_COLUMNS,
    CANDLE_SCHEMA,
    KEY,
    KEY_SCHEMA,
    SEQ,
)
from wickline.sources.tables import BatchLog, DailyTable, UpsertTable, by_day
from wickline.strategy import DEFAULT_STRATEGY, Strategy
from wickline.streaming.scoring import FullHistoryScorer, RestatingScorer
from wickline.workspace import Folder, materialize, scratch_scope


class IncrementalCandleStore(ABC):
    """Stores all ingested candles in ``candles``, with one numbered batch per incremental run."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.candles = BatchLog(
            spark, f"{path}/candles", f"{CANDLE_SCHEMA}, {SEQ} {ARRIVAL_TYPE}"
        )
        self._finished = Folder(spark, path) / "finished"

    def unseen(self, candles: DataFrame) -> DataFrame:
        """Return candles whose ``seq`` has not been ingested, for sources that resend all data.

        Messages above the high-water mark are always new. For the remaining candles only ``seq``
        is shuffled; full rows are shuffled only from the earliest missing ``seq`` onward.
        """
        candles = with_arrival_seq(candles)
        if not self.candles.labels():
            return candles
        ingested_seqs = self.candles.read().select(SEQ)
        # Candles with a numeric seq have no topic, so Parquet filter pushdown skips stored history.
        is_message = col(f"{SEQ}.topic").isNotNull()
        high_water_mark = materialize(
            ingested_seqs.where(is_message).agg(F.max(SEQ).alias("last"))
        ).scalar()
        needs_lookup = (col(SEQ) <= high_water_mark).eqNullSafe(True) | (
            col(SEQ).isNotNull() & ~is_message
        )
        older_candles = candles.where(needs_lookup)
        new_candles = candles.where(~needs_lookup)
        # With plain equality, each union branch would get its own filtered scan of ingested_seqs.
        join_condition = col(SEQ).eqNullSafe(col("known"))
        missing_seqs = older_candles.select(SEQ).join(
            ingested_seqs.toDF("known").hint("merge"), join_condition, "left_anti"
        )
        if missing_seqs.isEmpty():
            return new_candles
        missing_seqs = materialize(missing_seqs)
        candidates = older_candles.where(
            col(SEQ) >= missing_seqs.agg(F.min(SEQ)).scalar()
        )
        return new_candles.unionByName(
            candidates.join(missing_seqs.hint("merge"), SEQ, "left_semi")
        )

    @abstractmethod
    def _process(self, candles: DataFrame, step: int) -> None:
        """Process one incremental batch. Called again for the same batch after a failure."""

    def _take_in(self, candles: DataFrame) -> list[int]:
        """Retry any incomplete batch, ingest ``candles``, and return the processed step numbers."""
        last_step = max(self.candles.steps(), default=0)
        retry_steps = (
            [last_step]
            if last_step and not (self._finished / str(last_step)).exists()
            else []
        )
        for step in [*retry_steps, last_step + 1]:
            self.candles.write(
                step, with_arrival_seq(candles).select(*CANDLE_COLUMNS, SEQ)
            )
            with scratch_scope():
                self._process(self.candles.read(step), step)
            (self._finished / str(step)).create()
        return [*retry_steps, last_step + 1]


class SignalArchive(IncrementalCandleStore):
    """Emits one signal row per (symbol, time) key and stores it in ``signals``."""

    def __init__(
        self, spark: SparkSession, path: str, strategy: Strategy = DEFAULT_STRATEGY
    ):
        super().__init__(spark, path)
        self.scorer = FullHistoryScorer(spark, f"{path}/journal", strategy)
        self.signals = BatchLog(spark, f"{path}/signals", strategy.signal_schema)
        self.sent_keys = DailyTable(spark, f"{path}/sent_keys", KEY_SCHEMA)

    def note_sent(self, keys: DataFrame) -> None:
        """Mark externally delivered keys as sent."""
        self.sent_keys.append_missing(keys.select(*KEY).dropna())

    def run(self, new_candles: DataFrame) -> DataFrame:
        """Append candles, and return the previously unsent signal rows, marking them as sent."""
        return self.signals.read(*self._take_in(new_candles))

    def _process(self, candles: DataFrame, step: int) -> None:
        new_signals = self.scorer.score(candles, step).where("emitted")
        sent_keys = distinct_keys(self.sent_keys.read(by_day().in_rows(new_signals)))
        unsent_signals = new_signals.join(sent_keys, list(KEY), "left_anti")
        self.signals.write(
            step, unsent_signals.select(*self.scorer.strategy.signal_columns)
        )
        self.sent_keys.append(self.signals.read(step).select(*KEY))


class RestatedSignals(IncrementalCandleStore):
    """Maintains signals for all candles in ``table``, restating them for late or revised candles.

    ``old_signal`` holds a row's signal as of the initial load, and is null for keys added later.
    """

    def __init__(
        self, spark: SparkSession, path: str, strategy: Strategy = DEFAULT_STRATEGY
    ):
        super().__init__(spark, path)
        self.scorer = RestatingScorer(spark, f"{path}/journal", strategy)
        schema = f"{strategy.signal_schema}, old_signal string"
        self.table = UpsertTable(spark, f"{path}/signals", schema, KEY, by_day())

    def run(self, new_candles: DataFrame) -> None:
        """Append candles, and restate each affected symbol from its earliest new candle onward."""
        self._take_in(new_candles)

    def _process(self, candles: DataFrame, step: int) -> None:
        updates = self.scorer.restate(candles, step)
        affected_days = by_day().in_rows(self.scorer.restated_day_ends(step))
        if step == 1:
            self.table.create(
                updates.withColumn("old_signal", col("signal")), affected_days
            )
        else:
            self.table.upsert(updates, merge_signals, affected_days)

"""Replay a stored table to a streaming service as a sequence of micro-batches."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, unix_date, xxhash64
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.clock import utc_day
from wickline.operators.skew import input_bytes, is_small
from wickline.workspace import Folder

_RUN, _DELIVERY = "run", "delivery"
_SPLIT_BYTES = 128 * 2**20


class Replay:
    """Stages a table under ``path`` for replay, partitioned by the integer ``batch_id``.

    ``run`` moves one partition at a time into the ``inbox`` folder, so each becomes one micro-batch
    regardless of its file count. A later replay under the same path stages only rows whose
    ``key_cols`` values have not been staged before, so the table may grow between runs.
    """

    def __init__(
        self, df: DataFrame, key_cols: Sequence[str], batch_id: Column, path: str
    ) -> None:
        self.spark = df.sparkSession
        self.schema = df.schema
        self.inbox = (Folder(self.spark, path) / "inbox").create()
        self._waiting = Folder(self.spark, path) / "waiting"
        num_previous_runs = len(self._waiting.names(f"{_RUN}="))
        num_cores = self.spark.sparkContext.defaultParallelism
        if num_previous_runs:
            staged_df = self.spark.read.schema(self.schema).parquet(
                path, recursiveFileLookup=True
            )
            staged_keys = staged_df.select(*key_cols).hint("merge")
            df = df.join(staged_keys, list(key_cols), "left_anti").select(
                *self.schema.names
            )
        elif not is_small(df) and input_bytes(df) < num_cores * _SPLIT_BYTES:
            # Without repartitioning, each batch would have too few files to use all cores.
            df = df.repartition(num_cores, *df.columns)
        run_dir = self._waiting / f"{_RUN}={num_previous_runs}"
        run_dir.write_once(df.withColumn(_DELIVERY, batch_id), partition_by=[_DELIVERY])

    @classmethod
    def by_day(
        cls, df: DataFrame, key_cols: Sequence[str], time_col: str, path: str
    ) -> Replay:
        """Create a replay with one batch per UTC day, oldest first."""
        return cls(df, key_cols, unix_date(utc_day(time_col)), path)

    @classmethod
    def in_order(
        cls, df: DataFrame, key_cols: Sequence[str], order_col: Column, path: str
    ) -> Replay:
        """Create two ordered batches, split at the midpoint of a numeric time or ID range."""
        lower, upper = (
            v or 0 for v in df.agg(F.min(order_col), F.max(order_col)).first()
        )
        return cls(df, key_cols, (order_col > (lower + upper) // 2).cast("int"), path)

    @classmethod
    def shuffled(cls, df: DataFrame, key_cols: Sequence[str], path: str) -> Replay:
        """Hash-partition rows into two similarly sized batches, for order-independent services."""
        return cls(df, key_cols, pmod(xxhash64(*key_cols), lit(2)), path)

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.schema)
        return reader.parquet(self.inbox.path, recursiveFileLookup=True)

    def run(
        self, start: Callable[..., StreamingQuery], stream_df: DataFrame | None = None
    ) -> None:
        """Feed all pending batches to a service, stopping and restarting it once halfway through.

        ``start(stream_df, every)`` starts the service. ``stream_df`` reads from the inbox, all of
        it by default. Service errors propagate; calling ``run`` again resumes from the failure.
        """
        stream_df = self.stream() if stream_df is None else stream_df
        pending_batches = [
            (run, batch)
            for run in _list_sorted_partitions(self._waiting, _RUN)
            for batch in _list_sorted_partitions(self._waiting / run, _DELIVERY)
        ]
        midpoint = (len(pending_batches) + 1) // 2
        self._feed(start(stream_df, every="0 seconds"), pending_batches[:midpoint])
        if pending_batches[midpoint:]:
            self._feed(start(stream_df, every="0 seconds"), pending_batches[midpoint:])

    def _feed(self, query: StreamingQuery, batches: list[tuple[str, str]]) -> None:
        try:
            query.processAllAvailable()
            for run, batch in batches:
                (self._waiting / run / batch).move_to(
                    (self.inbox / run).create() / batch
                )
                # The first call can return early if the inbox was listed just before the move.
                query.processAllAvailable()
                query.processAllAvailable()
        finally:
            query.stop()


def _list_sorted_partitions(folder: Folder, partition_col: str) -> list[str]:
    return sorted(
        folder.names(f"{partition_col}="), key=lambda entry: int(entry.split("=")[1])
    )

"""Helpers for processing a stream in micro-batches with ``foreachBatch``."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wickline.workspace import Folder, scratch_scope


@dataclass(frozen=True)
class MicroBatch:
    """Identifies a micro-batch. A batch retried after a failure has the same number and rows."""

    number: int
    stream_id: str

    @property
    def label(self) -> str:
        """A batch identifier that is unique across streams."""
        return f"{self.number:010d}-{self.stream_id}"


def start_micro_batch_stream(
    stream_df: DataFrame,
    handler: Callable[[DataFrame, MicroBatch], None],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume a streaming query that checkpoints under ``checkpoint_dir``.

    ``trigger_interval`` is the time between batches, such as ``"60 seconds"``. If omitted, the
    query processes all available data and stops. An exception in ``handler`` fails the query, and
    that batch is retried on restart.
    """
    sc = stream_df.sparkSession.sparkContext

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            handler(
                batch_df,
                MicroBatch(batch_id, sc.getLocalProperty("sql.streaming.queryId")),
            )

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.foreachBatch(process_batch)
        .outputMode(output_mode)
        .option("checkpointLocation", f"{checkpoint_dir}/progress")
        .trigger(**trigger)
        .start()
    )


def process_backlog(
    start_query: Callable[[int], StreamingQuery],
    start: int,
    end: int,
    num_batches: int,
    folder: Folder,
) -> None:
    """Process a backlog in ``num_batches`` equal offset ranges, stopping the query after each.

    ``start_query(offset)`` starts a query that reads up to, but excluding, that offset. Target
    offsets are persisted in ``folder`` so that a later call resumes without rewinding the stream.
    """
    targets_folder = folder / "targets"
    last_started = sorted(map(int, targets_folder.names()))[-1:]
    target_offsets = {
        start + (end - start) * i // num_batches for i in range(1, num_batches + 1)
    }
    for offset in sorted({max([offset, *last_started]) for offset in target_offsets}):
        (targets_folder / str(offset)).create()
        start_query(offset).awaitTermination()

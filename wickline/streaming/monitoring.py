"""Topic monitoring and archiving. All messages are included, even malformed ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, length, lit, unix_micros
from pyspark.sql.streaming import StreamingQuery

from wickline.functions.clock import floor_instant
from wickline.operators.series import Series, lag
from wickline.schemas import MESSAGE_SCHEMA
from wickline.sources.tables import BatchLog, UpsertTable
from wickline.streaming.batches import MicroBatch, start_micro_batch_stream
from wickline.workspace import materialize


class TopicArchiver:
    """Archives each message exactly once to ``messages``, preserving it beyond broker retention."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.messages = BatchLog(spark, f"{path}/messages", MESSAGE_SCHEMA)

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_micro_batch_stream(
            messages,
            lambda df, batch: self.messages.write(batch.label, df),
            self.path,
            every,
        )


class TopicProgressTracker:
    """Tracks consumed offsets and message statistics for each topic partition in ``table``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self.table = UpsertTable(
            spark,
            f"{path}/partitions",
            "topic string, msg_partition int, messages bigint, first_offset bigint, "
            "last_offset bigint, last_time timestamp, value_bytes bigint",
            ["topic", "msg_partition"],
        )

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        progress_df = messages.groupBy("topic", "msg_partition").agg(
            count("*").alias("messages"),
            F.min("msg_offset").alias("first_offset"),
            F.max("msg_offset").alias("last_offset"),
            F.max("msg_time").alias("last_time"),
            F.sum(coalesce(length("msg_value"), lit(0))).alias("value_bytes"),
        )
        return start_micro_batch_stream(
            progress_df,
            lambda updates_df, _: self.table.upsert(updates_df),
            self.path,
            every,
            "update",
        )


class FeedGapDetector:
    """Logs gaps longer than ``minutes`` in a topic's feed to ``silences`` once the feed resumes.

    Batches must arrive in ``msg_time`` order.
    """

    def __init__(self, spark: SparkSession, path: str, minutes: int = 5) -> None:
        self.path = path
        self.minutes = minutes
        self.silences = BatchLog(
            spark,
            f"{path}/silences",
            "topic string, silent_from timestamp, resumed_at timestamp, silent_seconds double",
        )
        self._last_heard = UpsertTable(
            spark, f"{path}/last_heard", "topic string, last_time timestamp", ["topic"]
        )

    def start(self, messages: DataFrame, every: str | None = None) -> StreamingQuery:
        return start_micro_batch_stream(
            messages.select("topic", "msg_time"), self._process, self.path, every
        )

    def _process(self, messages: DataFrame, batch: MicroBatch) -> None:
        # A gap cannot fit inside a threshold-sized bucket, so only its min and max times matter.
        buckets_df = messages.groupBy(
            "topic", floor_instant("msg_time", self.minutes)
        ).agg(
            F.min("msg_time").alias("first_time"), F.max("msg_time").alias("last_time")
        )
        last_seen_df = self._last_heard.read().withColumn(
            "first_time", col("last_time")
        )
        activity_df = materialize(
            last_seen_df.unionByName(buckets_df.select(*last_seen_df.columns))
        )
        # Write gaps first: they cannot be recomputed once the last-seen timestamps are updated.
        self.silences.write(batch.label, self._pauses(activity_df))
        latest_df = activity_df.groupBy("topic").agg(
            F.max("last_time").alias("last_time")
        )
        self._last_heard.replace(latest_df)

    def _pauses(self, activity_df: DataFrame) -> DataFrame:
        series = Series.of(activity_df, order=["first_time", "last_time"], key="topic")
        gap_seconds = (unix_micros("first_time") - unix_micros("silent_from")) / 1e6
        return (
            series.with_windows(silent_from=lag("last_time"))
            .rows.withColumns(
                {"resumed_at": col("first_time"), "silent_seconds": gap_seconds}
            )
            .where(col("silent_seconds") > self.minutes * 60)
            .select("topic", "silent_from", "resumed_at", "silent_seconds")
        )

"""Message brokers backed by Kafka or a folder.

Both return messages in ``MESSAGE_SCHEMA`` and publish rows of ``topic``, ``msg_key`` and
``msg_value``. If a ``seq`` column is present, its order is preserved within each key.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    current_timestamp,
    explode,
    lit,
    md5,
    pmod,
    shiftrightunsigned,
    unhex,
    xxhash64,
)

from wickline.schemas import MESSAGE_SCHEMA, SEQ
from wickline.sources.tables import BatchLog

# Topic names, a DataFrame with a ``topic`` column, or None for all topics.
Topics = Sequence[str] | DataFrame | None

MAX_BROADCAST_TOPICS = 1_000_000
MAX_NAMED_TOPICS = 100_000
_TOPIC_SALTS = 256


class Broker(Protocol):
    def read(self, topics: Topics = None) -> DataFrame:
        """Read ``topics`` from the earliest offset as a batch DataFrame."""

    def read_stream(self, topics: Topics = None) -> DataFrame:
        """Read ``topics`` from the earliest offset as a streaming DataFrame."""

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        """Publish ``messages``. ``label`` is the batch's idempotency key, where supported."""

    def publish_missing(self, messages: DataFrame) -> None:
        """Publish ``messages``, skipping any that the broker can detect as already published."""


class FolderBroker:
    """A broker backed by a Parquet log. A labelled batch is published exactly once."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self._log = BatchLog(spark, path, MESSAGE_SCHEMA)

    def read(self, topics: Topics = None) -> DataFrame:
        return _filter_by_topics(self._log.read(), topics)

    def read_stream(self, topics: Topics = None) -> DataFrame:
        reader = self.spark.readStream.schema(MESSAGE_SCHEMA)
        messages = reader.parquet(
            self._log.folder.create().path, recursiveFileLookup=True
        )
        return _filter_by_topics(messages, topics)

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        self._log.write(label or uuid.uuid4().hex, self._entries(messages))

    def publish_missing(self, messages: DataFrame) -> None:
        entries = self._entries(messages)
        if self._log.labels():
            join_keys = ["topic", "msg_offset", "_digest"]
            incoming, published = (
                df.withColumn("_digest", unhex(md5("msg_value")))
                for df in (entries, self._log.read())
            )
            unpublished = incoming.join(
                published.select(*join_keys).hint("merge"), join_keys, "left_anti"
            )
            entries = unpublished.select(*entries.columns)
        self._log.write(uuid.uuid4().hex, entries)

    @staticmethod
    def _entries(messages: DataFrame) -> DataFrame:
        # Without seq there is no ordering to preserve, so the offset is only a message identifier.
        has_seq = SEQ in messages.columns
        offset = col(SEQ) if has_seq else shiftrightunsigned(xxhash64("msg_value"), 1)
        return messages.select(
            "topic",
            lit(0).alias("msg_partition"),
            offset.cast("bigint").alias("msg_offset"),
            current_timestamp().alias("msg_time"),
            "msg_key",
            "msg_value",
        )


class KafkaBroker:
    """A broker backed by Spark's ``spark-sql-kafka`` connector, with at-least-once delivery.

    ``options`` are passed to the connector, for example ``kafka.security.protocol`` or
    ``maxOffsetsPerTrigger``.
    """

    def __init__(
        self,
        spark: SparkSession,
        servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": servers, **(options or {})}

    def read(self, topics: Topics = None) -> DataFrame:
        records = (
            self.spark.read.format("kafka").options(**self.read_options(topics)).load()
        )
        return _filter_by_topics(from_kafka(records), topics)

    def read_stream(self, topics: Topics = None) -> DataFrame:
        records = (
            self.spark.readStream.format("kafka")
            .options(**self.read_options(topics))
            .load()
        )
        return _filter_by_topics(from_kafka(records), topics)

    def publish(self, messages: DataFrame, label: str | None = None) -> None:
        to_kafka(messages).write.format("kafka").options(**self.options).save()

    def publish_missing(self, messages: DataFrame) -> None:
        self.publish(messages)

    def read_options(self, topics: Topics) -> dict[str, str]:
        """Build the Kafka reader options.

        A DataFrame with more than ``MAX_NAMED_TOPICS`` topics falls back to a pattern
        subscription, and the messages are filtered after reading.
        """
        if isinstance(topics, DataFrame):
            topic_rows = (
                topics.select("topic").dropna().distinct().take(MAX_NAMED_TOPICS + 1)
            )
            if len(topic_rows) <= MAX_NAMED_TOPICS:
                topics = sorted(row.topic for row in topic_rows)
        is_topic_list = isinstance(topics, Sequence)
        return {
            **(
                {"subscribe": ",".join(topics)}
                if is_topic_list
                else {"subscribePattern": ".*"}
            ),
            "startingOffsets": "earliest",
            # Allow a hot partition's offset range to be split across tasks.
            "minPartitions": str(self.spark.sparkContext.defaultParallelism),
            **self.options,
        }


def open_broker(spark: SparkSession, address: str) -> Broker:
    """Return a Kafka broker for ``kafka://host:port[,host:port]``, or a folder broker otherwise."""
    if address.startswith("kafka://"):
        return KafkaBroker(spark, address.removeprefix("kafka://"))
    return FolderBroker(spark, address)


def from_kafka(records: DataFrame) -> DataFrame:
    return records.select(
        "topic",
        col("partition").alias("msg_partition"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("msg_time"),
        col("key").alias("msg_key"),
        col("value").alias("msg_value"),
    )


def to_kafka(messages: DataFrame) -> DataFrame:
    if SEQ in messages.columns:
        # Kafka guarantees ordering only for records with the same key from the same producer.
        messages = messages.repartition("msg_key").sortWithinPartitions(SEQ)
    return messages.select(
        "topic", col("msg_key").alias("key"), col("msg_value").alias("value")
    )


def _filter_by_topics(messages: DataFrame, topics: Topics) -> DataFrame:
    if topics is None:
        return messages
    if not isinstance(topics, DataFrame):
        return messages.where(col("topic").isin(list(topics)))
    if topics.count() <= MAX_BROADCAST_TOPICS:
        return messages.join(broadcast(topics.select("topic")), "topic", "left_semi")
    # A stream cannot be sampled to detect skewed keys, so salt all topics.
    salted_messages = messages.withColumn(
        "salt", pmod(F.hash("msg_offset"), lit(_TOPIC_SALTS))
    )
    salted_topics = topics.select(
        "topic", explode(lit(list(range(_TOPIC_SALTS)))).alias("salt")
    )
    return salted_messages.join(salted_topics, ["topic", "salt"], "left_semi").drop(
        "salt"
    )

"""Jobs that ingest exchange data and parse it into typed candles."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, shiftright
from pyspark.sql.streaming import StreamingQuery

from wickline.operators import messages, responses
from wickline.schemas import CANDLE_COLUMNS, HISTORY_SCHEMA, MESSAGE_ID, SEQ, SYMBOL
from wickline.sources.brokers import FolderBroker
from wickline.sources.datasets import ID_COLUMNS, read_table
from wickline.sources.endpoints import SYMBOL_BITS
from wickline.sources.exchange import Exchange, record_answers, record_polls
from wickline.streaming.batches import process_backlog
from wickline.streaming.ingestion import IngestionService, Poller
from wickline.streaming.replay import Replay
from wickline.workspace import resolve_output_folder, allocate_scratch_folder

# Default ranges in epoch seconds: polling (21 September 2022) and history (4-23 September 2022).
POLLED_DAY = (1663718400, 1663804800)
HISTORY_RANGE = (1662249600, 1663977600)
# A recording can return more candles per request than a live exchange: three days' worth.
RECORDED_CANDLES_PER_REQUEST = 4320


def poll_requests(
    spark: SparkSession,
    data_dir: str,
    start: int = POLLED_DAY[0],
    end: int = POLLED_DAY[1],
) -> DataFrame:
    """Build one poll request per market per minute, covering one day by default."""
    return responses.build_poll_requests(
        read_table(spark, data_dir, "markets"), start, end
    )


def candle_history_source(
    spark: SparkSession,
    data_dir: str,
    start: int = HISTORY_RANGE[0],
    end: int = HISTORY_RANGE[1],
) -> DataFrame:
    """Fetch every market's candle history from recorded exchange responses."""
    return _create_recorded_exchange(spark, data_dir, record_answers).read_history(
        start, end
    )


def stream_candle_history(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: int = HISTORY_RANGE[0],
    end: int = HISTORY_RANGE[1],
    batches: int = 2,
) -> DataFrame:
    """Stream the candle history, stopping between batches and resuming from the checkpoint."""
    folder = resolve_output_folder(spark, output, "candle-history")
    exchange = _create_recorded_exchange(spark, data_dir, record_answers)
    table_path = (folder / "candles").path

    def start_query(end_epoch: int) -> StreamingQuery:
        writer = exchange.stream_history(start, end_epoch).writeStream.trigger(
            availableNow=True
        )
        return writer.start(table_path, checkpointLocation=(folder / "progress").path)

    process_backlog(start_query, start, end, batches, folder)
    return spark.read.schema(HISTORY_SCHEMA).parquet(table_path)


def stream_poll_exchange(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    period: int = responses.POLL_SECONDS,
    lookback: int = responses.LOOKBACK_SECONDS,
) -> DataFrame:
    """Run the poller against logged responses on a simulated clock and return its messages."""
    folder = resolve_output_folder(spark, output, "poller")
    broker = FolderBroker(spark, (folder / "topics").path)
    exchange = _create_recorded_exchange(spark, data_dir, record_polls)
    Poller(spark, (folder / "recovery").path, broker).replay(exchange, period, lookback)
    published_df = broker.read().withColumn(
        "poll_epoch", shiftright("msg_offset", SYMBOL_BITS)
    )
    return _format_published_messages(published_df, "poll_epoch").drop("msg_value")


def response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each exchange response as ok, error, no data, other or HTTP error."""
    responses_df = read_table(spark, data_dir, "poll_responses")
    classified_df = responses.classify_responses(responses_df, with_values=False)
    return classified_df.select(
        "response_id", SYMBOL, "status", "errmsg", "candle_count"
    )


def latest_candle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the latest candle from each successful response."""
    classified_df = responses.classify_responses(
        read_table(spark, data_dir, "poll_responses")
    )
    return responses.extract_latest_candle(classified_df)


def localize_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each poll timestamp to the exchange's time zone."""
    polls = read_table(spark, data_dir, "poll_responses").select(
        "response_id", "to_epoch"
    )
    return responses.localize_time(polls, "to_epoch")


def ingest_candles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the ingestion service on the logged responses and return the published messages."""
    folder = resolve_output_folder(spark, output, "ingest-candles")
    responses_df = read_table(spark, data_dir, "poll_responses")
    id_cols = ID_COLUMNS["poll_responses"]
    staging_path = (folder / "responses").path
    replay = Replay.in_order(responses_df, id_cols, col("response_id"), staging_path)
    broker = FolderBroker(spark, (folder / "topics").path)
    service = IngestionService(spark, (folder / "recovery").path, broker)
    replay.run(service.start)
    return _format_published_messages(broker.read()).drop("msg_value")


def route_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the destination topic for each candle."""
    return messages.route_topic(
        read_table(spark, data_dir, "candles").select(SEQ, SYMBOL)
    )


def encode_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each candle as a keyed JSON message."""
    return messages.encode_candles(read_table(spark, data_dir, "candles"))


def publish_candles(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each candle to its symbol's topic and return the published messages."""
    broker = FolderBroker(
        spark, resolve_output_folder(spark, output, "candle-topics").path
    )
    broker.publish_missing(encode_candles(spark, data_dir))
    return _format_published_messages(broker.read())


def decode_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deserialize each logged message into a typed candle."""
    decoded_df = messages.decode_candles(read_table(spark, data_dir, "candle_messages"))
    return decoded_df.select(*MESSAGE_ID, *CANDLE_COLUMNS)


def _create_recorded_exchange(
    spark: SparkSession, data_dir: str, record: Callable[[DataFrame, str], None]
) -> Exchange:
    recording_path = (allocate_scratch_folder(spark) / "recording").path
    record(read_table(spark, data_dir, "poll_responses"), recording_path)
    markets = read_table(spark, data_dir, "markets")
    return Exchange(
        spark, recording_path, markets, candles_per_request=RECORDED_CANDLES_PER_REQUEST
    )


def _format_published_messages(published_df: DataFrame, *leading: str) -> DataFrame:
    parsed_df = messages.cast_messages_to_text(
        messages.parse_candle_fields(published_df)
    )
    return parsed_df.select(*leading, "topic", "msg_key", "msg_value", *CANDLE_COLUMNS)

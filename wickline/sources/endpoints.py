"""The ``candle_history`` Spark data source, which queries an exchange's history endpoint.

It returns one ``RESPONSE_SCHEMA`` row per request, containing the raw response. Each task fetches
one group of symbols for one time range. Supported options:

``endpoint``
    An HTTP URL, or the folder of a recording made by ``exchange.record_answers``.
``symbols`` or ``symbol_files``
    A JSON list of symbols, or of Parquet files that each contain one group of symbols.
``start``, ``end``
    The time range in epoch seconds. ``end`` is exclusive and defaults to the current time.
``resolution``
    The candle interval in minutes.
``candles_per_request``
    The maximum number of candles the endpoint returns per response.
``lookback``
    Enables polling: request only this many seconds before the end of each batch.
``period``
    Replay a poll at every multiple of this many seconds, using a recording made by
    ``exchange.record_polls``.
"""

from __future__ import annotations

import json
import os
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
import zlib
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from http.client import HTTPException
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark import cloudpickle
from pyspark.sql.datasource import (
    DataSource,
    DataSourceReader,
    DataSourceStreamReader,
    InputPartition,
)

from wickline.operators.responses import ARRAY_FIELDS, RESOLUTION
from wickline.schemas import RESPONSE_SCHEMA, SYMBOL

# Serialize this module with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SYMBOLS_PER_TASK = 200
CANDLES_PER_REQUEST = 500
SECONDS_PER_DAY = 86_400
# Number of low bits in a response ID that hold the symbol hash. The rest hold the request epoch.
SYMBOL_BITS = 24


class EndpointResponse(NamedTuple):
    symbol: str
    status_code: int | None
    body: str | None


@dataclass(frozen=True)
class HttpEndpoint:
    """HTTP client for the live exchange. Retries transient failures with exponential backoff."""

    url: str
    timeout: float = 30.0
    attempts: int = 3
    pause: float = 1.0

    def answers(
        self, symbols: Sequence[str], resolution: str, start: int, end: int
    ) -> Iterator[EndpointResponse]:
        for symbol in symbols:
            params = {
                "symbol": symbol,
                "resolution": resolution,
                "from": start,
                "to": end,
            }
            for attempt in range(self.attempts):
                time.sleep(self.pause * (2**attempt - 1))
                status_code, body = self._get(params)
                if status_code is not None and status_code != 429 and status_code < 500:
                    break
            yield EndpointResponse(symbol, status_code, body)

    def _get(self, params: Mapping[str, object]) -> tuple[int | None, str | None]:
        request_url = f"{self.url}{'&' if '?' in self.url else '?'}{urllib.parse.urlencode(params)}"
        try:
            with urllib.request.urlopen(request_url, timeout=self.timeout) as response:
                return response.status, response.read().decode("utf-8", "replace")
        except urllib.error.HTTPError as error:
            return error.code, None
        except (OSError, HTTPException):
            return None, None


@dataclass(frozen=True)
class RecordedEndpoint:
    """Simulates the exchange from a recording partitioned as ``day=<epoch day>/group=<i>of<n>``.

    The ``n`` groups are equal-width ``symbol_hash`` ranges, so each task opens only the files
    for its own symbols.
    """

    path: str

    def answers(
        self, symbols: Sequence[str], resolution: str, start: int, end: int
    ) -> Iterator[EndpointResponse]:
        """Build responses in the exchange's format from recorded candles."""
        column_to_field = {"epoch": "t", **ARRAY_FIELDS}
        bodies = {}
        for candles in self.tables(symbols, resolution, start, end):
            grouped = candles.sort_by("epoch").group_by(SYMBOL, use_threads=False)
            for row in grouped.aggregate(
                [(column, "list") for column in column_to_field]
            ).to_pylist():
                body = bodies.setdefault(row[SYMBOL], {"s": "ok"})
                for column, field in column_to_field.items():
                    body.setdefault(field, []).extend(row[f"{column}_list"])
        for symbol in symbols:
            yield EndpointResponse(
                symbol, 200, json.dumps(bodies.get(symbol, {"s": "no_data"}))
            )

    def days(self) -> list[int]:
        fs, root = self._open()
        names = (entry.base_name for entry in fs.get_file_info(FileSelector(root)))
        return [
            int(name.removeprefix("day=")) for name in names if name.startswith("day=")
        ]

    def tables(
        self, symbols: Sequence[str], resolution: str, start: int, end: int
    ) -> Iterator[pa.Table]:
        """Yield Arrow tables for ``symbols`` where ``start <= epoch < end``, in day order."""
        symbol_filter = pc.field(SYMBOL).isin(symbols) & (
            pc.field("resolution") == resolution
        )
        row_filter = (
            symbol_filter & (pc.field("epoch") >= start) & (pc.field("epoch") < end)
        )
        hashes, (fs, root) = [symbol_hash(symbol) for symbol in symbols], self._open()
        for day in range(start // SECONDS_PER_DAY, (end - 1) // SECONDS_PER_DAY + 1):
            selector = FileSelector(f"{root}/day={day}", allow_not_found=True)
            for folder in fs.get_file_info(selector):
                group_id, num_groups = map(
                    int, folder.base_name.removeprefix("group=").split("of")
                )
                if any(
                    hash_value * num_groups >> 32 == group_id for hash_value in hashes
                ):
                    yield _open_parquet_dataset(folder.path, fs).to_table(
                        filter=row_filter
                    )

    def _open(self) -> tuple[FileSystem, str]:
        fs, root = _file_system(self.path)
        if fs.get_file_info(root).type == FileType.NotFound:
            raise FileNotFoundError(self.path)
        return fs, root


@dataclass
class RequestPartition(InputPartition):
    """The symbols and time range for one task. ``symbols`` is a list or a Parquet file path."""

    symbols: list[str] | str
    start: int
    end: int

    def listed_symbols(self) -> list[str]:
        if not isinstance(self.symbols, str):
            return self.symbols
        fs, path = _file_system(self.symbols)
        return _open_parquet_dataset(path, fs).to_table()[SYMBOL].to_pylist()


class HistoryReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]) -> None:
        address = options["endpoint"]
        self.endpoint = (
            HttpEndpoint(address) if is_live(address) else RecordedEndpoint(address)
        )
        self.resolution = options.get("resolution", RESOLUTION)
        self.candle_seconds = int(self.resolution) * 60
        page_size = int(options.get("candles_per_request", CANDLES_PER_REQUEST))
        self.request_seconds = page_size * self.candle_seconds
        self.lookback = int(options.get("lookback", 0))
        self.start = int(options["start"])
        self.end = int(options.get("end", sys.maxsize))
        symbols = json.loads(options.get("symbols", "[]"))
        self.symbol_groups = json.loads(options.get("symbol_files", "[]")) + [
            symbols[i : i + SYMBOLS_PER_TASK]
            for i in range(0, len(symbols), SYMBOLS_PER_TASK)
        ]

    def available_until(self) -> int:
        """Return the end of the readable range. Only polling includes the in-progress candle."""
        now = int(time.time())
        cutoff = now if self.lookback else now - now % self.candle_seconds
        return max(self.start, min(self.end, cutoff))

    def requests(self, start: int, end: int) -> list[RequestPartition]:
        if self.lookback:
            start = end - self.lookback
        partitions = [
            RequestPartition(
                group, window_start, min(window_start + self.request_seconds, end)
            )
            for window_start in range(start, end, self.request_seconds)
            for group in self.symbol_groups
        ]
        return partitions or [RequestPartition([], start, end)]

    def partitions(self) -> list[RequestPartition]:
        return self.requests(self.start, self.available_until())

    def read(self, partition: RequestPartition) -> Iterator[tuple]:
        symbols = partition.listed_symbols()
        start = partition.start
        end = partition.end
        if not symbols:
            return
        for symbol, *response in self.endpoint.answers(
            symbols, self.resolution, start, end
        ):
            yield (
                _response_id(symbol, end),
                symbol,
                self.resolution,
                start,
                end,
                *response,
            )


class PollReplayReader(HistoryReader):
    """Replays polls in ``(start, end]`` using the latest response recorded in each period.

    Polls with no recorded response produce no rows.
    """

    def __init__(self, options: Mapping[str, str]) -> None:
        super().__init__(options)
        self.period = int(options["period"])

    def available_until(self) -> int:
        return self.end

    def requests(self, start: int, end: int) -> list[RequestPartition]:
        window_seconds = -(-SECONDS_PER_DAY // self.period) * self.period
        window_starts = {
            (day * SECONDS_PER_DAY + second - 1) // window_seconds * window_seconds
            for day in self.endpoint.days()
            for second in (0, SECONDS_PER_DAY - 1)
        }
        partitions = [
            RequestPartition(
                group, max(window_start, start), min(window_start + window_seconds, end)
            )
            for window_start in sorted(window_starts)
            if start - window_seconds < window_start < end
            for group in self.symbol_groups
        ]
        return partitions or [RequestPartition([], start, end)]

    def read(self, partition: RequestPartition) -> Iterator[tuple]:
        symbols = partition.listed_symbols()
        start = partition.start
        end = partition.end
        if not symbols:
            return
        latest_responses = {}
        for table in self.endpoint.tables(symbols, self.resolution, start + 1, end + 1):
            table = table.filter(pc.field("lookback") == self.lookback).sort_by("epoch")
            for row in table.to_pylist():
                poll_epoch = -(-row["epoch"] // self.period) * self.period
                latest_responses[poll_epoch, row[SYMBOL]] = (
                    row["status_code"],
                    row["body"],
                )
        for (poll_epoch, symbol), response in latest_responses.items():
            request = (symbol, self.resolution, poll_epoch - self.lookback, poll_epoch)
            yield (_response_id(symbol, poll_epoch), *request, *response)


class HistoryStreamReader(DataSourceStreamReader):
    """Streaming reader whose offset is the epoch up to which all symbols have been read."""

    def __init__(self, options: Mapping[str, str]) -> None:
        self.reader = (PollReplayReader if "period" in options else HistoryReader)(
            options
        )

    def initialOffset(self) -> dict:
        return {"epoch": self.reader.start}

    def latestOffset(self) -> dict:
        return {"epoch": self.reader.available_until()}

    def partitions(self, start: dict, end: dict) -> list[RequestPartition]:
        return self.reader.requests(start["epoch"], end["epoch"])

    def read(self, partition: RequestPartition) -> Iterator[tuple]:
        return self.reader.read(partition)


class CandleHistorySource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "candle_history"

    def schema(self) -> str:
        return RESPONSE_SCHEMA

    def reader(self, schema) -> HistoryReader:
        return HistoryReader(self.options)

    def streamReader(self, schema) -> HistoryStreamReader:
        return HistoryStreamReader(self.options)


def is_live(endpoint: str) -> bool:
    return endpoint.startswith(("http://", "https://"))


def symbol_hash(symbol: str) -> int:
    """Return the CRC-32 of a symbol, matching Spark's ``crc32``."""
    return zlib.crc32(symbol.encode())


def _response_id(symbol: str, epoch: int) -> int:
    """Build an ID that increases with time, varies by symbol, and is stable across retries."""
    return epoch << SYMBOL_BITS | symbol_hash(symbol) % (1 << SYMBOL_BITS)


def _file_system(path: str) -> tuple[FileSystem, str]:
    uri = path if urllib.parse.urlparse(path).scheme else os.path.abspath(path)
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _open_parquet_dataset(path: str, fs: FileSystem):
    # Import lazily: the module is slow to load and only executor tasks need it.
    import pyarrow.dataset

    return pyarrow.dataset.dataset(path, format="parquet", filesystem=fs)

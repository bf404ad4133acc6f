import io
import json
import urllib.error
import urllib.request
from datetime import datetime

import pytest
from pyspark.errors import PySparkException

from tests.support import (
    INF,
    assert_same_rows,
    column,
    frame,
    make_response,
    collect_rows,
    write_tables,
)
from wickline.operators.responses import (
    classify_responses,
    extract_final_candles,
    extract_latest_candle,
    build_poll_requests,
    extract_requested_candles,
)
from wickline.plans.ingestion import stream_poll_exchange
from wickline.schemas import VALUES
from wickline.sources.brokers import FolderBroker
from wickline.sources.endpoints import HistoryReader, HttpEndpoint, RecordedEndpoint
from wickline.sources.exchange import Exchange, record_answers
from wickline.streaming.ingestion import IngestionService


def make_response_body(epochs, closes):
    return {
        "s": "ok",
        "t": epochs,
        **dict.fromkeys("ohlc", closes),
        "v": [1] * len(epochs),
    }


def run_classification(spark, *responses):
    return classify_responses(frame(spark, responses, "poll_responses"))


def test_classifies_every_response_type(spark):
    # The malformed response bodies are synthetic test data.
    cases = [
        (200, {"s": "ok", "t": [1, None], "errmsg": "ignored"}, ("ok", None, 2)),
        (200, {"s": "ok", "t": ["soon"], "c": 5}, ("ok", None, 1)),
        (200, {"s": "error", "errmsg": "bad symbol"}, ("error", "bad symbol", 0)),
        (200, {"s": "no_data", "t": [1]}, ("no_data", None, 0)),
        (200, {"s": "ok", "t": []}, ("other", None, 0)),
        (200, {"s": "ok", "t": 1}, ("other", None, 0)),
        (200, {"s": "OK", "t": [1]}, ("other", None, 0)),
        (200, '{"s": "ok", "t": [1]', ("other", None, 0)),
        (200, '{"s":"ok","t":[1]},"x":1', ("other", None, 0)),
        (200, "not json", ("other", None, 0)),
        (200, None, ("other", None, 0)),
        (503, {"s": "ok", "t": [1]}, ("http_error", None, 0)),
        (None, None, ("http_error", None, 0)),
    ]
    responses = (
        make_response(i, body, status_code=code)
        for i, (code, body, _) in enumerate(cases)
    )
    result = run_classification(spark, *responses).orderBy("response_id")
    assert result.select("status", "errmsg", "candle_count").collect() == [
        case[2] for case in cases
    ]


def test_latest_candle_takes_last_element_of_each_array_independently(spark):
    ragged_body = {
        "s": "ok",
        "t": [1704067260, 1704067200],
        "o": ["x", 2.5],
        "h": [INF],
        "l": [1, None],
    }
    responses = run_classification(
        spark,
        make_response(1, ragged_body | {"c": []}),
        make_response(2, {"s": "no_data"}),
    )
    [row] = collect_rows(extract_latest_candle(responses))
    assert row["local_time"] == datetime(2024, 1, 1, 3, 30)
    assert [row[name] for name in VALUES] == [2.5, INF, None, None, None]


def test_final_candles_prefer_latest_response_then_last_array_position(spark):
    later_body = {"s": "ok", "t": [60, None, 60, 120], "c": [3, 9, 4]}
    responses = run_classification(
        spark,
        make_response(2, later_body),
        make_response(1, make_response_body([0, 60], [1, 2])),
    )
    assert column(extract_final_candles(responses), "close", "local_time") == [
        1.0,
        4.0,
        None,
    ]


def test_poll_requests_cover_range_with_exclusive_end(spark):
    markets = frame(spark, [{"stock_symbol": "A"}], "markets")
    requests = build_poll_requests(markets, 100, 100 + 60 * 3000)
    assert column(requests, "to_epoch", "to_epoch") == list(
        range(100, 100 + 60 * 3000, 60)
    )
    assert build_poll_requests(markets, 100, 100).count() == 0


def test_candles_are_filtered_to_requested_range_and_deduplicated(spark):
    response = make_response(
        180, make_response_body([-60, 0, 60, 0, 180], [1, 2, 3, 4, 5])
    )
    assert column(
        extract_requested_candles(run_classification(spark, response)), "close", "epoch"
    ) == [4.0, 3.0]


def test_history_read_raises_on_failed_request(spark):
    failed_responses = run_classification(
        spark, make_response(1, {"s": "error", "errmsg": "slow down"})
    )
    with pytest.raises(PySparkException, match="slow down"):
        extract_requested_candles(failed_responses).collect()


@pytest.fixture(scope="module")
def recording(spark, tmp_path_factory):
    """Record 30 one-minute candles each for A and B, with every close equal to its epoch."""
    epochs = list(range(0, 1800, 60))
    responses = [
        make_response(1, make_response_body(epochs, [0] * 30)),
        make_response(2, make_response_body(epochs, epochs)),
    ]
    responses.append(
        make_response(3, make_response_body(epochs[::-1], epochs[::-1]), "B")
    )
    path = str(tmp_path_factory.mktemp("exchange") / "recording")
    record_answers(frame(spark, responses, "poll_responses"), path)
    return path


def test_history_is_independent_of_request_size(spark, recording):
    expected = [
        {"stock_symbol": "A", "epoch": t, "close": t} for t in range(120, 1500, 60)
    ]
    for request_size in (7, 500):
        exchange = Exchange(
            spark, recording, ["A", "A", "UNKNOWN"], candles_per_request=request_size
        )
        assert_same_rows(exchange.read_history(90, 1500).select(*expected[0]), expected)


def test_polling_feeds_the_ingestion_service(spark, recording, tmp_path):
    exchange = Exchange(spark, recording, ["B", "UNKNOWN"])
    broker = FolderBroker(spark, str(tmp_path / "topics"))
    service = IngestionService(spark, str(tmp_path / "recovery"), broker, zone="UTC")
    for now in (630, 690):
        service.start(exchange.poll(end=now)).awaitTermination()
    payloads = map(
        json.loads, column(broker.read(["b_topic"]), "msg_value", "msg_offset")
    )
    assert [(payload["local_time"], payload["close"]) for payload in payloads] == [
        ("1970-01-01 00:10:00", 600),
        ("1970-01-01 00:11:00", 660),
    ]
    failures = service.failures.read().select("stock_symbol", "status")
    assert failures.collect() == [("UNKNOWN", "no_data")] * 2


def test_replay_processes_latest_response_per_poll_interval_once(spark, tmp_path):
    def make_poll_response(response_id, to_epoch, body, lookback=120, symbol="A"):
        return make_response(response_id, body, symbol) | {
            "from_epoch": to_epoch - lookback,
            "to_epoch": to_epoch,
        }

    responses = [
        make_poll_response(9, 1, make_response_body([0], [1])),
        make_poll_response(2, 60, make_response_body([0], [2])),
        make_poll_response(3, 60, make_response_body([0], [3])),
        make_poll_response(4, 61, make_response_body([60], [4])),
        make_poll_response(5, 119, {"s": "error", "errmsg": "slow down"}),
        make_poll_response(6, 130, {"s": "no_data"}),
        make_poll_response(7, 200, make_response_body([180], [7]), lookback=500),
        make_poll_response(8, 200, make_response_body([180], [8]), symbol="UNLISTED"),
        make_poll_response(10, 86_400, make_response_body([0], [10])),
    ]
    for count in (5, 9):
        data_dir = write_tables(
            tmp_path, markets=[{"stock_symbol": "A"}], poll_responses=responses[:count]
        )
        published_df = stream_poll_exchange(spark, data_dir, str(tmp_path / "poller"))
    assert sorted(published_df.select("poll_epoch", "close").collect()) == [
        (60, 3),
        (86_400, 10),
    ]
    failures = spark.read.parquet(str(tmp_path / "poller" / "recovery" / "failures"))
    assert failures.select("to_epoch", "errmsg").collect() == [(120, "slow down")]


def test_recorded_endpoint_prunes_partitions(spark, tmp_path):
    responses = [
        make_response(n, make_response_body([0, 86_400], [1, 2]), f"S{n}")
        for n in range(700)
    ]
    record_answers(
        frame(spark, responses, "poll_responses"), str(tmp_path / "recording")
    )
    assert len(list(tmp_path.glob("recording/day=*/group=*"))) > 4
    tables = RecordedEndpoint(str(tmp_path / "recording")).tables(
        ["S5"], "1", 86_400, 90_000
    )
    assert [table["close"].to_pylist() for table in tables] == [[2]]


def test_history_reader_partitions_by_time_range_and_symbols():
    symbols = json.dumps([f"S{index}" for index in range(450)])
    reader = HistoryReader(
        {"endpoint": "folder", "symbols": symbols, "start": 0, "end": 70_000}
    )
    partitions = [
        (len(partition.symbols), partition.start, partition.end)
        for partition in reader.partitions()
    ]
    ranges = [(0, 30_000), (30_000, 60_000), (60_000, 70_000)]
    assert partitions == [
        (count, *bounds) for bounds in ranges for count in (200, 200, 50)
    ]


def test_http_endpoint_retries_only_transient_errors(monkeypatch):
    # The URL and responses are fake; no network requests are made.
    class FakeResponse(io.BytesIO):
        status = 200

    def make_http_error(code):
        return urllib.error.HTTPError("", code, "", {}, None)

    outcomes = [
        make_http_error(503),
        FakeResponse(b"{}"),
        make_http_error(404),
        *[TimeoutError()] * 3,
    ]
    requested_urls = []

    def fake_urlopen(url, timeout):
        requested_urls.append(url)
        outcome = outcomes.pop(0)
        if isinstance(outcome, Exception):
            raise outcome
        return outcome

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    endpoint = HttpEndpoint("https://exchange.invalid/history", pause=0)
    responses = list(endpoint.answers(["A B", "C", "D"], "1", 0, 120))
    assert responses == [("A B", 200, "{}"), ("C", 404, None), ("D", None, None)]
    assert (
        requested_urls[0]
        == "https://exchange.invalid/history?symbol=A+B&resolution=1&from=0&to=120"
    )
    assert not outcomes

"""Helpers for building test data and comparing results."""

import json
import math
import random
import uuid
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wickline.schemas import VALUES
from wickline.sources.datasets import SCHEMAS, table_path

START = datetime(2024, 1, 1, 23, 0)
NAN, INF = math.nan, math.inf


def minute_at(minutes):
    return START + timedelta(minutes=minutes)


def instant_at(seconds):
    return START.replace(tzinfo=UTC) + timedelta(seconds=seconds)


def make_candle(seq, at, close, symbol="A", **overrides):
    """Build a candle ``at`` minutes after ``START``. All OHLC prices default to ``close``."""
    local_time = None if at is None else minute_at(at)
    ohlcv = {"open": close, "high": close, "low": close, "close": close, "volume": 1.0}
    return {
        "seq": seq,
        "stock_symbol": symbol,
        "local_time": local_time,
        **ohlcv,
        **overrides,
    }


def make_candles(closes, symbol="A"):
    return [
        make_candle(index, index, close, symbol) for index, close in enumerate(closes)
    ]


def make_dirty_candles(count, seed=0, minutes_apart=7):
    """Generate random-walk candles in arrival order, including duplicate, late and invalid rows.

    The data is skewed: ``HOT`` has over half of the rows and one heavily duplicated timestamp.
    """
    rng = random.Random(seed)
    symbol_weights = {"HOT": 12, "B": 3, "b": 2, "": 1, "nan": 1, None: 1}
    prices = dict.fromkeys(symbol_weights, 100.0)
    elapsed_minutes = dict.fromkeys(symbol_weights, 0)
    rows = []
    for index in range(count):
        symbol = rng.choices(list(symbol_weights), list(symbol_weights.values()))[0]
        prices[symbol] *= math.exp(rng.gauss(0, 0.01))
        elapsed_minutes[symbol] += rng.choice([0, 1, 1, 1, 2, 30]) * minutes_apart
        minute = elapsed_minutes[symbol]
        if rng.random() < 0.1:
            minute -= rng.choice([1, 5, 60, 61, 2000])
        if symbol == "HOT" and rng.random() < 0.2:
            minute = 40 * minutes_apart
        is_invalid = rng.random() < 0.03
        close = (
            rng.choice([None, NAN, INF, -INF, 0.0, -3.0])
            if is_invalid
            else prices[symbol]
        )
        rows.append(
            make_candle(
                3 * index, None if rng.random() < 0.02 else minute, close, symbol
            )
        )
    return rows


def message(row, topic="a_topic"):
    """Build a candle message, deriving its offset and arrival time from ``seq``."""
    payload = {name: row[name] for name in ("stock_symbol", "local_time", *VALUES)}
    return make_raw_message(
        row["seq"], json.dumps(payload, default=str).encode(), topic
    )


def make_raw_message(offset, value, topic="a_topic"):
    metadata = {
        "topic": topic,
        "msg_partition": 0,
        "msg_offset": offset,
        "msg_time": instant_at(offset),
    }
    return {**metadata, "msg_key": None, "msg_value": value}


def make_response(response_id, body, symbol="A", status_code=200):
    return {
        "response_id": response_id,
        "stock_symbol": symbol,
        "resolution": "1",
        "from_epoch": 0,
        "to_epoch": response_id,
        "status_code": status_code,
        "body": json.dumps(body) if isinstance(body, dict) else body,
    }


def make_trade(trade_id, seconds, price, quantity=1.0, symbol="A"):
    columns = ("trade_id", "stock_symbol", "trade_time", "price", "quantity")
    return dict(zip(columns, (trade_id, symbol, instant_at(seconds), price, quantity)))


def to_arrow_table(rows, schema):
    spark_schema = StructType.fromDDL(SCHEMAS.get(schema, schema))
    return pa.Table.from_pylist(list(rows), to_arrow_schema(spark_schema))


def frame(spark, rows, schema="candles"):
    """Create a DataFrame from dicts. ``schema`` is a DDL string or an input table name."""
    return spark.createDataFrame(
        to_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def write_tables(data_dir, **tables):
    """Write each input table's dict rows to Parquet and return ``data_dir`` as a string."""
    for name, rows in tables.items():
        pq.write_table(to_arrow_table(rows, name), table_path(data_dir, name))
    return str(data_dir)


class FileStreamSource:
    """A directory-backed streaming source, exposed as ``stream``. Each ``add`` writes a new file."""

    def __init__(self, spark, folder, table):
        folder.mkdir()
        self.folder = folder
        self.table = table
        self.files = 0
        self.stream = spark.readStream.schema(SCHEMAS[table]).parquet(str(folder))

    def add(self, rows):
        self.files += 1
        pq.write_table(
            to_arrow_table(rows, self.table), self.folder / f"{self.files}.parquet"
        )


def collect_rows(table):
    return table.toArrow().to_pylist()


def column(table, name, order_by="seq"):
    return [
        row[name] for row in sorted(collect_rows(table), key=lambda row: row[order_by])
    ]


def run_sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return its rows."""
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = table_path(data_dir, name)
            if Path(path).exists():
                conn.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        return pa.table(conn.sql(query)).to_pylist()


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert that rows match in any order, comparing floats with relative ``tolerance``."""
    actual, expected = (
        collect_rows(rows) if isinstance(rows, DataFrame) else list(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    if not expected:
        return
    assert (
        actual[0].keys() == expected[0].keys()
    ), f"{list(actual[0])} != {list(expected[0])}"
    float_columns = {
        name
        for row in actual
        for name, value in row.items()
        if isinstance(value, float)
    }
    columns = sorted(expected[0], key=lambda name: name in float_columns)

    def row_sort_key(row):
        return [_sort_key(row[name]) for name in columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=row_sort_key), sorted(expected, key=row_sort_key)
    ):
        mismatched = [
            name
            for name in columns
            if not _values_match(actual_row[name], expected_row[name], tolerance)
        ]
        assert (
            not mismatched
        ), f"{mismatched} differ:\n  got      {actual_row}\n  expected {expected_row}"


def select_columns(rows, *columns):
    return [{name: row[name] for name in columns} for row in rows]


def get_physical_plan(table):
    return table._jdf.queryExecution().executedPlan().toString()


@contextmanager
def session_settings(spark, settings):
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(value):
    if value is None:
        return (0, 0)
    return (2, 0) if isinstance(value, float) and math.isnan(value) else (1, value)


def _values_match(actual, expected, tolerance):
    if isinstance(actual, float) and isinstance(expected, (int, float)):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance * 1e-4
        )
    return actual == expected


def measure_shuffle_bytes(spark):
    """Measure shuffle bytes written in a ``with`` block, yielding a callable for the total."""
    return _measure_stage_metric(spark, lambda stage: stage.shuffleWriteBytes())


def measure_rows_read(spark):
    """Measure input rows read in a ``with`` block, yielding a callable for the total."""
    return _measure_stage_metric(spark, lambda stage: stage.inputRecords())


@contextmanager
def _measure_stage_metric(spark, measure):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex

    def get_total():
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
        stage_ids = {
            stage_id
            for job in jobs
            for stage_id in job.stageIds
            if tracker.getStageInfo(stage_id)
        }
        assert stage_ids
        return sum(measure(store.lastStageAttempt(stage_id)) for stage_id in stage_ids)

    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield get_total
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)

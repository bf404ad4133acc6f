"""Build requests for the exchange's history endpoint and parse candles from its responses.

A response body is JSON with a status ``s``, an optional ``errmsg``, and the parallel arrays ``t``
(epoch seconds), ``o``, ``h``, ``l``, ``c`` and ``v``. Malformed responses get a separate status.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    explode,
    expr,
    least,
    lit,
    posexplode,
    raise_error,
    sequence,
    size,
    struct,
    transform,
    try_element_at,
    when,
)

from wickline.functions.clock import (
    EXCHANGE_ZONE,
    format_local_time,
    epoch_to_local_time,
)
from wickline.functions.json_text import with_json_fields
from wickline.operators.history import last_per_key
from wickline.schemas import SEQ, SYMBOL, TIME, VALUES

OK = "ok"
NO_DATA = "no_data"
ERROR = "error"
OTHER = "other"
HTTP_ERROR = "http_error"
STATUSES = (OK, NO_DATA, ERROR, OTHER, HTTP_ERROR)

# Polling defaults: request one-minute candles every minute, with a two-minute lookback.
RESOLUTION = "1"
POLL_SECONDS = 60
LOOKBACK_SECONDS = 120

# Maps each OHLCV column to its array in the response body.
ARRAY_FIELDS = {"open": "o", "high": "h", "low": "l", "close": "c", "volume": "v"}

_POLLS_PER_CHUNK = 1440


def build_poll_requests(
    markets: DataFrame,
    start: int,
    end: int,
    interval: int = POLL_SECONDS,
    lookback: int = LOOKBACK_SECONDS,
    resolution: str = RESOLUTION,
) -> DataFrame:
    """Build one request per market and poll time in ``[start, end)``, given in epoch seconds."""
    # Generate rows in two stages with a repartition in between, so the work is spread across
    # tasks even for a short market list or a long time range.
    chunk_seconds = interval * _POLLS_PER_CHUNK
    first = lit(start).cast("bigint")
    last = lit(end - 1).cast("bigint")
    chunk_starts = when(first <= last, sequence(first, last, lit(chunk_seconds)))
    poll_times = sequence(
        "chunk", least(col("chunk") + (chunk_seconds - 1), last), lit(interval)
    )
    return (
        markets.select(SYMBOL, explode(chunk_starts).alias("chunk"))
        .repartition(
            markets.sparkSession.sparkContext.defaultParallelism, SYMBOL, "chunk"
        )
        .select(SYMBOL, explode(poll_times).alias("to_epoch"))
        .select(
            SYMBOL,
            lit(resolution).alias("resolution"),
            (col("to_epoch") - lookback).alias("from_epoch"),
            "to_epoch",
        )
    )


def localize_time(
    df: DataFrame, epoch_col: str, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Add ``local_time`` and ``local_text``, converted from the epoch seconds in ``epoch_col``."""
    local_df = df.withColumn(TIME, epoch_to_local_time(col(epoch_col), zone))
    return local_df.withColumn("local_text", format_local_time(col(TIME)))


def classify_responses(responses: DataFrame, with_values: bool = True) -> DataFrame:
    """Parse each response body, adding ``status``, ``errmsg``, ``candle_count`` and the arrays.

    If ``with_values`` is false, ``t`` is the only array parsed.
    """
    api_status, status = col("s"), col("status")
    status_expr = (
        when(~col("status_code").eqNullSafe(200), HTTP_ERROR)
        .when((api_status == OK) & (size("t") > 0), OK)
        .when(api_status.isin(ERROR, NO_DATA), api_status)
        .otherwise(OTHER)
    )
    detail_cols = {
        "errmsg": when(status == ERROR, col("errmsg")),
        "candle_count": when(status == OK, size("t")).otherwise(0),
    }
    dtypes = {"t": "bigint"} | dict.fromkeys(
        ARRAY_FIELDS.values() if with_values else (), "double"
    )
    array_schema = ", ".join(f"{name} array<{dtype}>" for name, dtype in dtypes.items())
    return (
        with_json_fields(
            responses, col("body"), f"s string, errmsg string, {array_schema}"
        )
        .withColumns(
            {
                name: _parse_array_with_fallback(name, dtype)
                for name, dtype in dtypes.items()
            }
        )
        .withColumn("status", status_expr)
        .withColumns(detail_cols)
        .drop("s", "body")
    )


def extract_latest_candle(
    classified_df: DataFrame, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Return each OK response's latest candle, taking each array's last element independently."""

    def last_element(array: str) -> Column:
        return try_element_at(array, lit(-1))

    return classified_df.where(col("status") == OK).select(
        "response_id",
        SYMBOL,
        last_element("t").alias("epoch"),
        epoch_to_local_time(last_element("t"), zone).alias(TIME),
        *(last_element(array).alias(name) for name, array in ARRAY_FIELDS.items()),
    )


def explode_candles(classified_df: DataFrame, zone: str = EXCHANGE_ZONE) -> DataFrame:
    """Explode OK responses into one row per candle. ``seq`` orders by response, then position."""
    return (
        classified_df.where(col("status") == OK)
        .withColumns(
            {array: coalesce(array, F.array()) for array in ARRAY_FIELDS.values()}
        )
        .select(
            "*",
            posexplode(arrays_zip("t", *ARRAY_FIELDS.values())).alias(
                "position", "candle"
            ),
        )
        .select(
            SYMBOL,
            col("candle.t").alias("epoch"),
            epoch_to_local_time(col("candle.t"), zone).alias(TIME),
            *(
                col(f"candle.{array}").alias(name)
                for name, array in ARRAY_FIELDS.items()
            ),
            struct("response_id", "position").alias(SEQ),
            "resolution",
            "from_epoch",
            "to_epoch",
        )
    )


def extract_requested_candles(
    classified_df: DataFrame, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Return the candles in each requested range, deduplicated per response without a shuffle.

    Intended for historical loads: a failed request raises an error, since it would leave a gap.
    """
    status, times = col("status"), col("t")
    error_msg = concat_ws(
        " ", lit("request failed:"), SYMBOL, "from_epoch", status, "errmsg"
    )

    def keep_last_occurrence(time: Column, index: Column) -> Column:
        return when(
            array_position(F.slice(times, index + 2, size(times)), time) == 0, time
        )

    all_unique = size(array_distinct(times)) == size(times)
    validated_cols = {
        "status": when(status.isin(OK, NO_DATA), status).otherwise(
            raise_error(error_msg)
        ),
        "t": when(all_unique, times).otherwise(transform(times, keep_last_occurrence)),
    }
    candles = explode_candles(classified_df.withColumns(validated_cols), zone)
    return candles.where("epoch >= from_epoch AND epoch < to_epoch").select(
        SYMBOL, "epoch", TIME, *VALUES
    )


def extract_final_candles(
    classified_df: DataFrame, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Return the latest candle version for each symbol and local time, with its ``response_id``."""
    candles = explode_candles(classified_df, zone).select(SYMBOL, TIME, *VALUES, SEQ)
    return last_per_key(candles).select(SYMBOL, TIME, *VALUES, f"{SEQ}.response_id")


def _parse_array_with_fallback(array: str, dtype: str) -> Column:
    """Re-parse an array as strings and cast each one if a type mismatch made Spark null it out."""
    strings_sql = f"from_json(body, '{array} array<string>').{array}"
    # When parsed as strings, the bare NaN and Infinity tokens are wrapped in quotes.
    cast_sql = f"""transform({strings_sql}, x -> try_cast(try_cast(btrim(x, '"') AS double) AS {dtype}))"""
    return expr(f"IF({array} IS NULL AND s = '{OK}', {cast_sql}, {array})")

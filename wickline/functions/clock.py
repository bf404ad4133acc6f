"""Column expressions for instants and local (wall-clock) timestamps.

Local timestamps use ``timestamp_ntz``. Spark's ``date_format``, ``date_trunc`` and
``timestampdiff`` convert these values through the session time zone, which shifts any time that
falls in that zone's daylight-saving gap. The expressions here avoid that conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    substring_index,
    timestamp_add,
    timestamp_micros,
    timestamp_seconds,
    unix_micros,
    when,
)

EXCHANGE_ZONE = "Asia/Tehran"
MINUTES_PER_DAY = 24 * 60

_MICROS_PER_SECOND = 1_000_000
_MICROS_PER_MINUTE = 60 * _MICROS_PER_SECOND
_MICROS_PER_HOUR = 60 * _MICROS_PER_MINUTE
_UNIX_EPOCH = datetime(1970, 1, 1)
# Range of epoch seconds that falls within the years 1 to 9999 in every time zone.
_FIRST_EPOCH = -62_135_510_400
_LAST_EPOCH = 253_402_214_399
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d+)?$"


def local_time_literal(timestamp: datetime | str) -> Column:
    """Return a ``timestamp_ntz`` literal."""
    return lit(str(timestamp)).cast("timestamp_ntz")


def minutes(count: int) -> Column:
    """Return an interval literal of ``count`` minutes."""
    return expr(f"INTERVAL '{count:d}' MINUTE")


def to_local_time(instant: Column | str, zone: str = EXCHANGE_ZONE) -> Column:
    """Convert an instant to a local timestamp in ``zone``."""
    local_micros = unix_micros(from_utc_timestamp(instant, zone))
    return timestamp_add("MICROSECOND", local_micros, local_time_literal(_UNIX_EPOCH))


def epoch_to_local_time(seconds: Column, zone: str = EXCHANGE_ZONE) -> Column:
    """Convert epoch seconds to a local timestamp in ``zone``, or null if out of range."""
    valid_seconds = when(seconds.between(_FIRST_EPOCH, _LAST_EPOCH), seconds)
    return to_local_time(timestamp_seconds(valid_seconds), zone)


def local_time_to_micros(timestamp: Column) -> Column:
    """Convert a local timestamp to microseconds since 1970-01-01 00:00 local time."""
    return _interval_to_micros(timestamp - local_time_literal(_UNIX_EPOCH))


def seconds_between(start: Column, end: Column) -> Column:
    """Return the difference between two local timestamps in fractional seconds."""
    return _interval_to_micros(end - start) / _MICROS_PER_SECOND


def format_local_time(timestamp: Column) -> Column:
    """Format a local timestamp as ``yyyy-MM-dd HH:mm:ss``."""
    return substring_index(timestamp.cast("string"), ".", 1)


def parse_local_time(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with optional fractional seconds; return null if invalid."""
    return when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def floor_local_time(timestamp: Column, bucket_minutes: int | Column) -> Column:
    """Floor a local timestamp to a bucket of ``bucket_minutes``, aligned to midnight."""
    since_midnight = pmod(
        local_time_to_micros(timestamp), lit(MINUTES_PER_DAY * _MICROS_PER_MINUTE)
    )
    bucket_micros = lit(bucket_minutes).cast("bigint") * _MICROS_PER_MINUTE
    return timestamp_add("MICROSECOND", -(since_midnight % bucket_micros), timestamp)


def floor_instant(instant: Column | str, bucket_minutes: int) -> Column:
    """Floor an instant to a bucket of ``bucket_minutes``, aligned to the Unix epoch in UTC."""
    micros = unix_micros(instant)
    return timestamp_micros(
        micros - pmod(micros, lit(bucket_minutes * _MICROS_PER_MINUTE))
    )


def local_time_to_hours(timestamp: Column) -> Column:
    """Convert a local timestamp to whole hours since 1970-01-01 00:00 local time."""
    return call_function(
        "div",
        local_time_to_micros(floor_local_time(timestamp, 60)),
        lit(_MICROS_PER_HOUR),
    )


def utc_day(instant: Column | str) -> Column:
    return to_local_time(instant, "UTC").cast("date")


def _interval_to_micros(interval: Column) -> Column:
    return call_function("div", interval, expr("INTERVAL '0.000001' SECOND"))

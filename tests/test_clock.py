from datetime import datetime

import pytest

from tests.support import column, frame, session_settings
from wickline.functions.clock import (
    local_time_literal,
    format_local_time,
    floor_local_time,
    seconds_between,
)
from wickline.operators.responses import localize_time

TEHRAN_TIMES_BY_EPOCH = {
    1656633600: "2022-07-01 04:30:00",
    1663785000: "2022-09-21 23:00:00",
    1663788600: "2022-09-21 23:00:00",
    1704054600: "2024-01-01 00:00:00",
    1704067200: "2024-01-01 03:30:00",
    2**62: None,
}


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Asia/Tehran"])
def test_localize_time_uses_historical_offset_regardless_of_session_timezone(
    spark, zone
):
    epochs = frame(spark, [{"t": epoch} for epoch in TEHRAN_TIMES_BY_EPOCH], "t bigint")
    with session_settings(spark, {"spark.sql.session.timeZone": zone}):
        localized_df = localize_time(epochs, "t")
        assert column(localized_df, "local_text", "t") == list(
            TEHRAN_TIMES_BY_EPOCH.values()
        )
        expected_times = [
            text and datetime.fromisoformat(text)
            for text in TEHRAN_TIMES_BY_EPOCH.values()
        ]
        assert column(localized_df, "local_time", "t") == expected_times


def test_local_time_in_session_timezone_dst_gap_is_preserved(spark):
    gap_time = local_time_literal("2022-03-13 02:37:10.5")
    midnight = local_time_literal("2022-03-13")
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        result = spark.range(1).select(
            format_local_time(gap_time),
            floor_local_time(gap_time, 15),
            seconds_between(midnight, gap_time),
        )
        assert result.first() == (
            "2022-03-13 02:37:10",
            datetime(2022, 3, 13, 2, 30),
            9430.5,
        )


def test_floor_local_time_rounds_down_before_unix_epoch(spark):
    floored_df = spark.range(1).select(
        floor_local_time(local_time_literal("1969-12-31 23:59:59"), 60)
    )
    assert floored_df.first()[0] == datetime(1969, 12, 31, 23)

"""As-of join: match each row to the nearest preceding or following row of another DataFrame."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct

from wickline.functions.clock import local_time_to_micros
from wickline.operators.series import Series, running_last
from wickline.operators.skew import reusable
from wickline.schemas import SYMBOL


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_time: Column,
    right_time: Column,
    forward: bool = False,
) -> DataFrame:
    """Join each left row to the latest right row for its symbol at or before its timestamp.

    With ``forward``, match the earliest right row at or after the timestamp instead. The right
    columns are null if there is no match. Timestamps are in local time, and each side must have
    one row per symbol and timestamp.

    Both sides are unioned and sorted, then the right values are filled along the series. This
    costs one sort and avoids generating the candidate pairs of a range join.
    """
    direction = -1 if forward else 1
    left_cols = [name for name in left.columns if name != SYMBOL]
    right_cols = [name for name in right.columns if name != SYMBOL]

    def prepare_side(
        df: DataFrame, time: Column, is_left: bool, *cols: Column | str
    ) -> DataFrame:
        sort_key = (local_time_to_micros(time) * direction).alias("_place")
        return df.select(SYMBOL, sort_key, lit(is_left).alias("_asks"), *cols)

    right_df = prepare_side(
        right, right_time, False, struct(*right_cols).alias("_answer")
    )
    combined_df = prepare_side(left, left_time, True, *left_cols).unionByName(
        right_df.where(col("_place").isNotNull()), allowMissingColumns=True
    )
    series = Series.of(reusable(combined_df), order=["_place", "_asks"])
    matched_df = series.with_windows(_match=running_last(col("_answer"))).rows
    return matched_df.where("_asks").select(*left.columns, "_match.*")

"""Operators for the candle history: all received candles and duplicates, with arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    monotonically_increasing_id,
    struct,
    when,
)
from pyspark.sql.types import NumericType

from wickline.functions.rules import has_valid_key
from wickline.operators.series import Series, lead, running_count
from wickline.operators.skew import lookup_join, reusable
from wickline.schemas import (
    ARRIVAL_TYPE,
    CANDLE_COLUMNS,
    KEY,
    SEQ,
    SYMBOL,
    TIME,
    VALUES,
)


def with_arrival_seq(candles: DataFrame) -> DataFrame:
    """Convert a numeric ``seq`` to the struct of decoded messages, sorting before any message."""
    if not isinstance(candles.schema[SEQ].dataType, NumericType):
        return candles
    # Nulls sort first, so a row without a message timestamp precedes all rows that have one.
    null_col = lit(None)
    return candles.withColumn(
        SEQ, struct(null_col, null_col, null_col, SEQ).cast(ARRIVAL_TYPE)
    )


def append_history(history: DataFrame, new_candles: DataFrame) -> DataFrame:
    """Append newly received candles to the history without filtering or deduplication.

    ``origin`` identifies the source of each row. If both inputs have a numeric ``seq``, the new
    values must be higher than those in the history.
    """
    if history.schema[SEQ].dataType != new_candles.schema[SEQ].dataType:
        history = with_arrival_seq(history)
        new_candles = with_arrival_seq(new_candles)
    return history.select(
        *CANDLE_COLUMNS, SEQ, lit("history").alias("origin")
    ).unionByName(new_candles.select(*CANDLE_COLUMNS, SEQ, lit("new").alias("origin")))


def with_arrival_number(candles: DataFrame) -> DataFrame:
    """Add ``arrival_no``, a 1-based row number per symbol in arrival order."""
    return Series.of(candles, order=[SEQ]).with_windows(arrival_no=running_count()).rows


def with_position(candles: DataFrame) -> DataFrame:
    """Add ``position``, a 1-based row number per symbol by time (nulls last), then arrival."""
    flagged_df = candles.withColumn("_untimed", col(TIME).isNull())
    series = Series.of(flagged_df, order=["_untimed", TIME, SEQ])
    return series.with_windows(position=running_count()).rows.drop("_untimed")


def last_per_key(rows: DataFrame, key: Sequence[str] = KEY) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``seq``. Drop rows with a null key."""
    value_fields = [field for field in rows.schema if field.name not in key]
    grouped = rows.dropna(subset=list(key)).groupBy(*key)
    if all(isinstance(field.dataType, NumericType) for field in value_fields):
        # Numeric columns allow a hash aggregate, whereas a struct would force a sort aggregate.
        latest_df = grouped.agg(
            *(max_by(field.name, SEQ).alias(field.name) for field in value_fields)
        )
    else:
        row_struct = struct(*(field.name for field in value_fields))
        latest_df = grouped.agg(max_by(row_struct, SEQ).alias("_row")).select(
            *key, "_row.*"
        )
    return latest_df.select(*rows.columns)


def deduplicate_series(series: Series) -> Series:
    """Deduplicate a candle series like ``last_per_key``, ahead of further window operations."""
    if series.cuts is not None:
        return series.per_time(series.transform(last_per_key))
    # With no skewed symbols, this step can share the shuffle and sort of the downstream windows.
    with_next_time = series.with_windows(_next_time=lead(TIME))
    latest = with_next_time.where(~col("_next_time").eqNullSafe(col(TIME)))
    return series.per_time(latest.transform(lambda rows: rows.drop("_next_time")))


def distinct_keys(rows: DataFrame) -> DataFrame:
    """Return the distinct (symbol, time) keys for the right side of a sort-merge join.

    Keys compress so well that, without the hint, Spark would broadcast millions of them based on
    file size.
    """
    return rows.select(*KEY).distinct().hint("merge")


def filter_unsent_rows(rows: DataFrame, sent_keys: DataFrame) -> DataFrame:
    """Return the rows whose symbol and time are not in ``sent_keys``. Null-key rows are kept."""
    return lookup_join(rows, distinct_keys(sent_keys), KEY, "left_anti").select(
        *rows.columns
    )


def merge_candles(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert ``changes`` into ``stored``. Both must have one candle per key.

    ``outcome`` records whether each row was kept, replaced or inserted relative to the original
    table. ``stored`` may already have this column from earlier merges.
    """
    prev_outcome = col("outcome") if "outcome" in stored.columns else lit("kept")
    joined_df = stored.select(
        *KEY, struct(*VALUES).alias("old"), prev_outcome.alias("so_far")
    ).join(changes.select(*KEY, struct(*VALUES).alias("new")), list(KEY), "full")
    outcome = (
        when(col("new").isNull(), col("so_far"))
        .when(col("so_far") != "inserted", "replaced")
        .otherwise("inserted")
    )
    merged_df = joined_df.select(
        *KEY, coalesce("new", "old").alias("row"), outcome.alias("outcome")
    )
    return merged_df.select(*KEY, "row.*", "outcome")


def find_backfill_candles(history: DataFrame, candidates: DataFrame) -> DataFrame:
    """Return the ``candidates`` that fill gaps between a symbol's first and last known time."""
    known_keys = history.where(has_valid_key()).select(*KEY)
    bounds = known_keys.groupBy(SYMBOL).agg(
        F.min(TIME).alias("_first"), F.max(TIME).alias("_last")
    )
    joined_df = lookup_join(reusable(candidates), bounds, [SYMBOL], "inner")
    in_range_df = joined_df.where(col(TIME).between(col("_first"), col("_last")))
    return in_range_df.join(distinct_keys(known_keys), list(KEY), "left_anti").select(
        *candidates.columns
    )


def insert_candles(history: DataFrame, staged_candles: DataFrame) -> DataFrame:
    """Append candles with new keys, assigning numeric ``seq`` values above the history's maximum.

    ``staged_candles`` must be read from a table so that a retried task assigns the same values.
    """
    max_seq = history.agg(coalesce(F.max(SEQ), lit(0))).scalar()
    numbered_df = staged_candles.withColumn(
        SEQ, max_seq + 1 + monotonically_increasing_id()
    )
    return history.unionByName(numbered_df.select(*history.columns))

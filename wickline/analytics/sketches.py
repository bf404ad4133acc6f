"""Approximate reports. Each task keeps a fixed-size sketch per group, regardless of group size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    to_date,
    xxhash64,
)

from wickline.analytics.market import close_ratios
from wickline.functions.clock import EXCHANGE_ZONE, seconds_between, to_local_time
from wickline.functions.rules import has_valid_key
from wickline.operators.series import Series
from wickline.schemas import KEY, SYMBOL, TIME

# The relative rank error of a quantile is about 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 5_000
# 2**15 registers give distinct counts a standard error of about 0.6 percent.
DISTINCT_BITS = 15
# With this many counters, the error in a symbol's count is under 0.04 percent of all rows.
TRACKED_SYMBOLS = 10_000

_SKETCH_MERGE_GROUPS = 256


def return_quantiles(
    clean_candles: Series, percents: Sequence[int] = (1, 5, 50, 95, 99)
) -> DataFrame:
    """Estimate percentiles of each symbol's candle-to-candle returns."""
    return (
        close_ratios(clean_candles)
        .groupBy(SYMBOL)
        .agg(
            count("*").alias("return_count"),
            _approx_percentiles(F.col("ratio") - 1, percents),
        )
        .select(SYMBOL, "return_count", *_unpack_percentiles(percents))
    )


def arrival_delay(
    messages: DataFrame,
    percents: Sequence[int] = (50, 95, 99),
    zone: str = EXCHANGE_ZONE,
) -> DataFrame:
    """Estimate latency percentiles per topic, in seconds from candle time to broker timestamp."""
    delay = seconds_between(F.col(TIME), to_local_time("msg_time", zone)).alias("delay")
    return (
        messages.where(F.col(TIME).isNotNull())
        .select("topic", delay)
        .groupBy("topic")
        .agg(
            count("*").alias("messages"),
            _approx_percentiles(F.col("delay"), percents),
            F.max("delay").alias("max_delay"),
        )
        .select("topic", "messages", *_unpack_percentiles(percents), "max_delay")
    )


def daily_coverage(candles: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and keys, per day and overall (period ``all``)."""
    hashes = {"symbols": xxhash64(SYMBOL), "symbol_minutes": xxhash64(*KEY)}
    daily = (
        candles.where(has_valid_key())
        .groupBy(to_date(TIME).alias("period"))
        .agg(
            count("*").alias("row_count"),
            *(
                hll_sketch_agg(col, DISTINCT_BITS).alias(name)
                for name, col in hashes.items()
            ),
        )
    )
    overall = daily.agg(
        lit("all").alias("period"),
        coalesce(F.sum("row_count"), lit(0)).alias("row_count"),
        *(hll_union_agg(name).alias(name) for name in hashes),
    )
    periods = daily.withColumn("period", F.col("period").cast("string")).unionByName(
        overall
    )
    return periods.withColumns({name: hll_sketch_estimate(name) for name in hashes})


def busiest_symbols(df: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return all symbols with at least ``min_share`` of the rows; may include some just below."""
    threshold = min_share * 0.95
    sketches = df.groupBy(spark_partition_id() % _SKETCH_MERGE_GROUPS).agg(
        count("*").alias("row_count"),
        expr(f"approx_top_k_accumulate({SYMBOL}, {TRACKED_SYMBOLS})").alias("sketch"),
    )
    # Group by a constant so empty input yields no groups; Spark cannot combine zero sketches.
    merged = sketches.groupBy(lit("all")).agg(
        F.sum("row_count").alias("total_rows"),
        expr(f"approx_top_k_combine(sketch, {TRACKED_SYMBOLS})").alias("sketch"),
    )
    top_k = expr(f"approx_top_k_estimate(sketch, {int(1 / threshold) + 1})")
    estimates = merged.select(inline(top_k).alias(SYMBOL, "row_estimate"), "total_rows")
    return estimates.where(F.col("row_estimate") >= F.col("total_rows") * threshold)


def _approx_percentiles(value: Column, percents: Sequence[int]) -> Column:
    fractions = [percent / 100 for percent in percents]
    return percentile_approx(value, fractions, QUANTILE_ACCURACY).alias("percentiles")


def _unpack_percentiles(percents: Sequence[int]) -> list[Column]:
    return [
        F.col("percentiles")[i].alias(f"p{percent:02d}")
        for i, percent in enumerate(percents)
    ]

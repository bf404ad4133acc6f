"""Data quality checks: price spikes, gaps, revisions, failed polls and missed deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    count,
    count_if,
    expr,
    lit,
    max_by,
    min_by,
    sort_array,
    to_date,
    when,
)

from wickline.functions.clock import (
    EXCHANGE_ZONE,
    floor_local_time,
    minutes,
    seconds_between,
)
from wickline.functions.rules import has_valid_key
from wickline.operators.bars import build_local_time_bars
from wickline.operators.responses import NO_DATA, OK, STATUSES, classify_responses
from wickline.operators.series import Series, lag, running_max
from wickline.operators.skew import reusable
from wickline.operators.storage import nan_to_null
from wickline.schemas import DAY, KEY, SEQ, SYMBOL, TIME, VALUES
from wickline.strategy import DEFAULT_STRATEGY, Strategy

# A spike deviates by more than SPIKE_FACTOR from the median of the previous SPIKE_ROWS closes.
SPIKE_FACTOR = 1.25
SPIKE_ROWS = 11
# Relative amount by which trade volume may exceed a candle's volume, to allow for rounding.
VOLUME_TOLERANCE = 1e-9


def price_spikes(
    clean_candles: Series, lookback: int = SPIKE_ROWS, factor: float = SPIKE_FACTOR
) -> DataFrame:
    """Return outliers against ``usual_close``, the median of the previous ``lookback`` closes."""
    flagged = _with_spike_flag(clean_candles.select(SEQ, "close"), lookback, factor)
    return flagged.rows.where("spike").select(
        *KEY, SEQ, "close", "usual_close", "ratio"
    )


def drop_price_spikes(
    clean_candles: Series, lookback: int = SPIKE_ROWS, factor: float = SPIKE_FACTOR
) -> Series:
    """Filter out the candles reported by ``price_spikes``."""
    filtered = _with_spike_flag(clean_candles, lookback, factor).where(~F.col("spike"))
    return filtered.select(
        *(name for name in clean_candles.rows.columns if name not in KEY)
    )


def _with_spike_flag(candles: Series, lookback: int, factor: float) -> Series:
    if lookback % 2 == 0:
        raise ValueError(f"the median needs an odd number of rows: {lookback}")
    lagged_closes = {
        f"close_{offset}": lag("close", offset) for offset in range(1, lookback + 1)
    }
    median = sort_array(array(*lagged_closes))[lookback // 2]
    return (
        candles.with_windows(**lagged_closes)
        .with_columns(usual_close=when(F.col(f"close_{lookback}").isNotNull(), median))
        .with_columns(ratio=F.col("close") / F.col("usual_close"))
        .with_columns(
            spike=F.col("ratio").between(1 / factor, factor).eqNullSafe(False)
        )
    )


def candle_gaps(candles: DataFrame) -> DataFrame:
    """Return the ranges of missing wall-clock minutes between each symbol's consecutive candles."""
    time = F.col(TIME)
    observed = (
        candles.where(has_valid_key())
        .select(SYMBOL, floor_local_time(time, 1).alias(TIME))
        .distinct()
    )
    missing_minutes = (seconds_between(F.col("previous"), time) / 60 - 1).cast("bigint")
    return (
        Series.of(reusable(observed), order=[TIME])
        .with_windows(previous=lag(TIME))
        .rows.where(missing_minutes > 0)
        .select(
            SYMBOL,
            (F.col("previous") + minutes(1)).alias("first_missing"),
            (time - minutes(1)).alias("last_missing"),
            missing_minutes.alias("missing_minutes"),
        )
    )


def reconcile_with_trades(
    clean_candles: DataFrame, trades: DataFrame, zone: str = EXCHANGE_ZONE
) -> DataFrame:
    """Reconcile each symbol's traded minutes with its candles, reporting the result in ``finding``.

    Values are "no_candle", "outside_range" (a trade price beyond the candle's low or high),
    "short_volume" (trade volume exceeds candle volume) or "consistent". Lower trade volume counts
    as consistent because the trade feed may be incomplete.
    """
    aliases = (f"{name} AS trade_{name}" for name in ("low", "high", "volume"))
    trade_bars = build_local_time_bars(trades, 1, zone).selectExpr(
        *KEY, "trade_count", *aliases
    )
    volume = F.col("volume")
    finding = (
        when(volume.isNull(), "no_candle")
        .when(expr("trade_low < low OR trade_high > high"), "outside_range")
        .when(
            F.col("trade_volume") - volume > VOLUME_TOLERANCE * volume, "short_volume"
        )
        .otherwise("consistent")
    )
    candles = clean_candles.select(*KEY, "low", "high", "volume").hint("merge")
    return trade_bars.join(candles, list(KEY), "left").withColumn("finding", finding)


def candle_revisions(candles: DataFrame) -> DataFrame:
    """Return the keys that arrived more than once, with their number of distinct versions."""
    versions = (
        candles.where(has_valid_key())
        .groupBy(*KEY, *VALUES)
        .agg(
            count("*").alias("copies"),
            F.min(SEQ).alias("first"),
            F.max(SEQ).alias("last"),
        )
    )
    return (
        versions.groupBy(*KEY)
        .agg(
            F.sum("copies").alias("arrivals"),
            count("*").alias("versions"),
            min_by("close", "first").alias("first_close"),
            max_by("close", "last").alias("last_close"),
        )
        .where(F.col("arrivals") > 1)
    )


def poll_health(responses: DataFrame) -> DataFrame:
    """Count responses by status and find the longest run of consecutive failures per symbol."""
    status = F.col("status")
    is_success = status.isin(OK, NO_DATA)
    classified = classify_responses(responses, with_values=False)
    polls = classified.select(SYMBOL, "response_id", "to_epoch", "status")
    count_cols = [f"{name}_polls" for name in STATUSES]
    # Failures that follow the same successful poll form one run.
    runs = (
        Series.of(reusable(polls), order=["response_id"])
        .with_windows(last_answered=running_max(when(is_success, F.col("response_id"))))
        .rows.groupBy(SYMBOL, when(~is_success, F.col("last_answered")))
        .agg(
            count("*").alias("polls"),
            *(
                count_if(status == name).alias(col)
                for name, col in zip(STATUSES, count_cols)
            ),
            count_if(~is_success).alias("failures"),
            F.max(when(status == OK, F.col("to_epoch"))).alias("last_ok_epoch"),
        )
    )
    return runs.groupBy(SYMBOL).agg(
        *(F.sum(col).alias(col) for col in ("polls", *count_cols)),
        F.max("failures").alias("longest_failure_run"),
        F.max("last_ok_epoch").alias("last_ok_epoch"),
    )


def delivery_audit(candles: DataFrame, sent_keys: DataFrame) -> DataFrame:
    """Count the received keys delivered zero, one or multiple times per symbol and day."""
    events = (
        candles.select(*KEY, lit(False).alias("sent"))
        .unionByName(sent_keys.select(*KEY, lit(True).alias("sent")))
        .where(has_valid_key())
    )
    key_stats = events.groupBy(*KEY).agg(
        bool_or(~F.col("sent")).alias("known"), count_if("sent").alias("deliveries")
    )
    is_received = F.col("known")
    deliveries = F.col("deliveries")
    return key_stats.groupBy(SYMBOL, to_date(TIME).alias(DAY)).agg(
        count_if(is_received).alias("received"),
        count_if(is_received & (deliveries == 0)).alias("unsent"),
        count_if(is_received & (deliveries == 1)).alias("sent_once"),
        count_if(is_received & (deliveries > 1)).alias("doubled"),
        count_if(~is_received).alias("unknown_keys"),
    )


def compare_sinks(
    topic_df: DataFrame, table_df: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Compare values and record counts per key between the signal topic and the signal table.

    Symbols spelled "nan" are excluded because the table does not preserve them.
    """

    def tag_sink(df: DataFrame, on_topic: bool) -> DataFrame:
        return df.select(*KEY, "signal", strategy.ema, lit(on_topic).alias("on_topic"))

    combined = nan_to_null(
        tag_sink(topic_df, True).unionByName(tag_sink(table_df, False))
    )
    on_topic = F.col("on_topic")
    signal = F.col("signal")
    ema = F.col(strategy.ema)
    return (
        combined.where(has_valid_key())
        .groupBy(*KEY)
        .agg(
            F.max(when(on_topic, signal)).alias("topic_signal"),
            F.max(when(~on_topic, signal)).alias("table_signal"),
            F.max(when(on_topic, ema)).alias("topic_ema"),
            F.max(when(~on_topic, ema)).alias("table_ema"),
            count_if(~on_topic).alias("table_rows"),
            count_if(on_topic).alias("topic_messages"),
        )
    )

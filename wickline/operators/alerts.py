"""Build alerts for BUY and SELL signals and match them to subscribers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    date_add,
    explode,
    first,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    to_date,
    when,
    xxhash64,
)

from wickline.functions.clock import format_local_time
from wickline.functions.rules import is_action
from wickline.operators.skew import lookup_join
from wickline.schemas import BUY, DAY, KEY, SELL, SYMBOL, TIME
from wickline.strategy import DEFAULT_STRATEGY, Strategy
from wickline.workspace import materialize

SUBSCRIPTIONS_PER_GROUP = 500
_BUCKET_KEY = (SYMBOL, "signal", DAY)


def build_signal_alerts(
    signals: DataFrame, strategy: Strategy = DEFAULT_STRATEGY
) -> DataFrame:
    """Build an alert with a readable ``message`` for each BUY or SELL row (batch or streaming)."""
    message = concat_ws(" ", "signal", SYMBOL, lit("at"), format_local_time(col(TIME)))
    return signals.where(is_action()).select(
        *KEY, "signal", "close", strategy.rsi, message.alias("message")
    )


def build_subscriber_alerts(
    signals: DataFrame,
    subscriptions: DataFrame,
    group_size: int = SUBSCRIPTIONS_PER_GROUP,
) -> DataFrame:
    """Build one alert per user for each BUY or SELL signal matching any of their subscriptions.

    ``subscription_id`` is the user's lowest matching id. Signals are joined to subscriptions on
    symbol, side and day. Hot keys are salted by hashing users into groups of about ``group_size``
    subscriptions and signals into slices, so no single task writes all of a market's alerts. All
    of a user's matches for a given signal still land in the same partition.
    """
    actions = materialize(
        signals.where(is_action()).select(
            *KEY, "signal", "close", to_date(TIME).alias(DAY)
        )
    )
    intervals = materialize(_split_subscriptions_by_day(subscriptions, actions))
    salt_grid = materialize(_plan_salt_grid(actions, intervals, group_size))
    # Pin the partition count, since Spark would otherwise derive it from the join's small input.
    num_partitions = int(signals.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_key = [*_BUCKET_KEY, "group", "slice"]

    def add_salts(
        df: DataFrame, salt_col: str, hash_col: str, replica_col: str
    ) -> DataFrame:
        return (
            lookup_join(df, salt_grid, _BUCKET_KEY, "inner")
            .withColumn(salt_col, pmod(xxhash64(hash_col), col(f"{salt_col}s")))
            .withColumn(
                replica_col, explode(sequence(lit(0), col(f"{replica_col}s") - 1))
            )
            .repartition(num_partitions, *salted_key)
        )

    subscribers = add_salts(
        intervals, salt_col="group", hash_col="user_id", replica_col="slice"
    )
    return (
        add_salts(actions, salt_col="slice", hash_col=TIME, replica_col="group")
        .join(subscribers.hint("merge"), salted_key)
        .where((col("starts_at") <= col(TIME)) & (col(TIME) < col("ends_at")))
        .groupBy(*salted_key, "user_id", TIME)
        .agg(
            F.min("subscription_id").alias("subscription_id"),
            first("close").alias("close"),
        )
        .select("user_id", *KEY, "subscription_id", "signal", "close")
    )


def _plan_salt_grid(
    actions: DataFrame, intervals: DataFrame, group_size: int
) -> DataFrame:
    """Size each bucket's ``groups`` and ``slices`` for about ``group_size**2`` pairs per cell."""
    interval_counts = (
        intervals.groupBy(*_BUCKET_KEY, "user_id")
        .count()
        .groupBy(*_BUCKET_KEY)
        .agg(F.sum("count").alias("spells"), F.max("count").alias("most_of_one_user"))
    )
    signal_counts = actions.groupBy(*_BUCKET_KEY).agg(count("*").alias("signals"))
    pairs_per_group = col("signals") * greatest("most_of_one_user", lit(group_size))
    return interval_counts.join(signal_counts, list(_BUCKET_KEY)).select(
        *_BUCKET_KEY,
        ceil(col("spells") / group_size).alias("groups"),
        least("signals", ceil(pairs_per_group / group_size**2)).alias("slices"),
    )


def _split_subscriptions_by_day(
    subscriptions: DataFrame, actions: DataFrame
) -> DataFrame:
    """Split subscriptions into one interval per side and day with signals, then deduplicate."""
    signal_days = actions.groupBy(SYMBOL).agg(collect_set(DAY).alias("days"))
    first_day = to_date("starts_at")
    last_day = to_date("ends_at")
    active_days = F.filter(
        "days", lambda day: day.between(first_day, coalesce(last_day, day))
    )
    sides = when(col("side").isNull(), lit([BUY, SELL])).otherwise(array("side"))
    clipped_bounds = {
        "starts_at": greatest("starts_at", col(DAY).cast("timestamp_ntz")),
        "ends_at": least("ends_at", date_add(DAY, 1).cast("timestamp_ntz")),
    }
    return (
        lookup_join(subscriptions, signal_days, [SYMBOL], "inner")
        .withColumn(DAY, explode(active_days))
        .withColumn("signal", explode(sides))
        .withColumns(clipped_bounds)
        .where(col("starts_at") < col("ends_at"))
        .groupBy(SYMBOL, "signal", DAY, "user_id", "starts_at", "ends_at")
        .agg(F.min("subscription_id").alias("subscription_id"))
    )

"""Alerts for changes in a symbol's trading signal."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by

from wickline.functions.rules import is_action
from wickline.operators.series import Series, lag
from wickline.schemas import KEY, KEY_SCHEMA, SYMBOL, TIME
from wickline.sources.tables import BatchLog, UpsertTable
from wickline.streaming.signal_service import Delivery


class SignalChangeAlertSink:
    """A signal service sink that alerts on a symbol's first BUY or SELL and on each reversal.

    Late-arriving rows do not trigger alerts because they are no longer actionable.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        base_schema = f"{KEY_SCHEMA}, signal string"
        self.alerts = BatchLog(
            spark,
            f"{path}/alerts",
            f"{base_schema}, close double, previous_alert_time timestamp_ntz",
        )
        self._standing = UpsertTable(spark, f"{path}/standing", base_schema, [SYMBOL])

    def __call__(self, delivery: Delivery) -> None:
        # Write alerts first: they cannot be recomputed once the last-alert state is updated.
        label = delivery.label
        self.alerts.write(
            label, detect_signal_changes(delivery.timely_signals, self._standing.read())
        )
        alerts_by_symbol = self.alerts.read(label).groupBy(SYMBOL)
        self._standing.upsert(
            alerts_by_symbol.agg(
                F.max(TIME).alias(TIME), max_by("signal", TIME).alias("signal")
            )
        )


def detect_signal_changes(signals: DataFrame, last_alerts: DataFrame) -> DataFrame:
    """Return the BUY and SELL rows whose signal differs from the symbol's previous BUY or SELL.

    ``last_alerts`` seeds the comparison with each symbol's most recent alert.
    """
    actions = signals.where(is_action()).select(
        *KEY, "signal", "close", lit(True).alias("new")
    )
    series = Series.of(
        last_alerts.unionByName(actions, allowMissingColumns=True), order=[TIME]
    )
    return (
        series.with_windows(previous_signal=lag("signal"))
        .where(~col("signal").eqNullSafe(col("previous_signal")))
        .with_windows(previous_alert_time=lag(TIME))
        .rows.where("new")
        .select(*KEY, "signal", "close", "previous_alert_time")
    )

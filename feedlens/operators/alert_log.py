"""The delivered-alert log: collapse repeats and hold back resends."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ALERT_KEY = ["product", "metric", "period"]


def sent_alerts_first(sent: DataFrame) -> DataFrame:
    """One row per alerted bucket: first delivery (earliest sent_at, then
    smallest alert_id), first and last delivery time, delivery count."""
    return (sent.groupBy(*ALERT_KEY)
            .agg(F.min_by("alert_id", F.struct("sent_at", "alert_id")).alias("first_alert_id"),
                 F.min("sent_at").alias("first_sent_at"),
                 F.max("sent_at").alias("last_sent_at"),
                 F.count(F.lit(1)).alias("deliveries")))


def undelivered(alerts: DataFrame, sent: DataFrame) -> DataFrame:
    """Alerts with no earlier delivery of the same product, metric, period."""
    return alerts.join(sent.select(*ALERT_KEY), ALERT_KEY, "left_anti")


def alert_delivery_latency(sent: DataFrame, bucket_minutes: int = 15) -> DataFrame:
    """Per alerted bucket: minutes from the bucket's close to its first
    delivery, the number of deliveries, and whether the first delivery came
    within one run interval of the close (the alert job's cadence)."""
    first = sent_alerts_first(sent)
    closes = F.col("period") + F.make_dt_interval(mins=F.lit(bucket_minutes))
    latency = (F.unix_micros("first_sent_at") - F.unix_micros(closes)) / F.lit(60_000_000.0)
    return first.select("product", "metric", "period", "first_sent_at", latency.alias("latency_minutes"),
                        "deliveries", (latency <= F.lit(float(bucket_minutes))).alias("on_time"))

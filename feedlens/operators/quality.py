"""Validation, deduplication and quarantine of the raw logs and exports.

Repeated rows are found by grouping on every column (Spark's grouping
treats NULLs as equal), with copies counted before they are exchanged. A single row may be repeated a very large number
of times, so only its count travels, and surplus copies are written out by all tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import utc_day
from ..functions.periods import time_between

FEED_COLUMNS = ["time", "user_id", "post_id", "action", "gender", "age", "os", "country", "source"]
MESSAGE_COLUMNS = ["time", "user_id", "receiver_id", "gender", "age", "os", "country", "source"]
ATTRIBUTE_COLUMNS = ["gender", "age", "os", "country", "source"]


COPIES_TOGETHER = 10_000  # copies of one row that a task writes out at once


def written_out(counted: DataFrame, columns: list[str]) -> DataFrame:
    """Each row as often as its ``_n`` says (never for 0), dealt to all tasks first, as one row may have very many copies."""
    steps = F.sequence(F.lit(0).cast("long"), F.col("_n") - 1, F.lit(COPIES_TOGETHER).cast("long"))
    dealt = (counted.where("_n > 0").select(*columns, "_n", F.explode(steps).alias("_first"))
             .repartition(int(counted.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    together = F.least(F.col("_n") - F.col("_first"), F.lit(COPIES_TOGETHER)).cast("int")
    return dealt.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), together))).select(*columns)


def count_copies(df: DataFrame) -> DataFrame:
    """Each distinct row with its number of copies (``_n``), counted before and after a single exchange."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def clean_rows(df: DataFrame, columns: list[str], start, end, valid: Column | None = None) -> DataFrame:
    """Distinct rows with time in ``[start, end)`` (and ``valid``), tagged
    with their UTC date.  Partial aggregation collapses copies map-side."""
    keep = time_between("time", start, end)
    if valid is not None:
        keep = keep & valid
    return df.where(keep).select(*columns).distinct().withColumn("event_date", utc_day("time"))


def rejected_rows(df: DataFrame, columns: list[str], start, end, checks: list[tuple[str, Column]]) -> DataFrame:
    """Rows a clean table leaves out, with the first failed check; every
    surplus copy of an accepted row is a 'repeat'."""
    in_range = time_between("time", start, end)
    reason = F.when(~F.coalesce(in_range, F.lit(False)), F.lit("bad_time"))
    accepted = F.coalesce(in_range, F.lit(False))
    for name, ok in checks:
        reason = reason.when(~F.coalesce(ok, F.lit(False)), F.lit(name))
        accepted = accepted & F.coalesce(ok, F.lit(False))
    failed = df.where(~accepted).select(*columns, reason.alias("reason"))
    surplus = count_copies(df.where(accepted).select(*columns)).withColumn("_n", F.col("_n") - 1)
    repeats = written_out(surplus, columns).withColumn("reason", F.lit("repeat"))
    return failed.unionByName(repeats)


def feed_checks() -> list[tuple[str, Column]]:
    return [("bad_action", F.col("action").isin("view", "like"))]


def feed_actions_clean(feed: DataFrame, start, end) -> DataFrame:
    """Distinct feed rows with a plausible time and action exactly 'view'/'like'."""
    return clean_rows(feed, FEED_COLUMNS, start, end, feed_checks()[0][1])


def feed_actions_rejects(feed: DataFrame, start, end) -> DataFrame:
    """Every feed row the clean table leaves out: bad_time, bad_action, repeat."""
    return rejected_rows(feed, FEED_COLUMNS, start, end, feed_checks())


def message_actions_clean(messages: DataFrame, start, end) -> DataFrame:
    """Distinct message rows with a plausible time (self-messages kept)."""
    return clean_rows(messages, MESSAGE_COLUMNS, start, end)


def message_actions_rejects(messages: DataFrame, start, end) -> DataFrame:
    """Every message row the clean table leaves out: bad_time or repeat."""
    return rejected_rows(messages, MESSAGE_COLUMNS, start, end, [])


def _quality(df: DataFrame, table: str, columns: list[str], bad_action: Column, self_message: Column) -> DataFrame:
    any_null = None
    for c in ATTRIBUTE_COLUMNS:
        any_null = F.col(c).isNull() if any_null is None else any_null | F.col(c).isNull()
    per_row = (df.groupBy(*columns)
               .agg(F.count(F.lit(1)).alias("n"),
                    F.max(F.when(any_null, 1).otherwise(0)).alias("null_attr"),
                    F.max(F.when(bad_action, 1).otherwise(0)).alias("bad_action"),
                    F.max(F.when(self_message, 1).otherwise(0)).alias("self_msg")))
    return (per_row.groupBy(utc_day("time").alias("event_date"))
            .agg(F.sum("n").cast("long").alias("rows"),
                 (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
                 F.sum(F.col("n") * F.col("null_attr")).cast("long").alias("null_attribute_rows"),
                 F.sum(F.col("n") * F.col("bad_action")).cast("long").alias("bad_action_rows"),
                 F.sum(F.col("n") * F.col("self_msg")).cast("long").alias("self_messages"))
            .select(F.lit(table).alias("table_name"), "*"))


def data_quality_daily(feed: DataFrame, messages: DataFrame) -> DataFrame:
    """Per table and UTC event date (all rows, implausible dates included):
    rows, repeated rows, rows with a NULL attribute, feed rows with an
    action other than exactly 'view'/'like', and self-messages."""
    f = _quality(feed, "feed_actions", FEED_COLUMNS,
                 ~F.coalesce(F.col("action").isin("view", "like"), F.lit(False)), F.lit(False))
    m = _quality(messages, "message_actions", MESSAGE_COLUMNS,
                 F.lit(False), F.col("user_id") == F.col("receiver_id"))
    return f.unionByName(m)

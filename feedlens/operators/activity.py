"""User-day tables and daily feed KPIs.

Everything here is a filter on event time (pushed into the scan), a hash
aggregate with map-side partial aggregation, and at most one equi-join of
two already-aggregated sides.  Hot keys (a pinned post, an automated
account, official receivers) are absorbed by the partial aggregates before
any shuffle, so no task ever holds a whole hot group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import count_likes, count_views, latest_values, ratio, round_half_even, utc_day
from ..functions.periods import date_lit, rows_between, trailing_days

ATTRIBUTES = ["gender", "age", "os"]


def feed_user_days(feed: DataFrame, as_of, days: int = 1, by: list[str] | None = None) -> DataFrame:
    """Views and likes per UTC day, user and attribute combination over the
    ``days`` full days before ``as_of``'s date.  Combinations compare text
    exactly and group NULLs together; rows with other actions still give
    their combination a row of zeros."""
    by = ATTRIBUTES if by is None else list(by)
    lo, hi = trailing_days(as_of, days)
    return (rows_between(feed, lo, hi)
            .groupBy(utc_day("time").alias("day"), "user_id", *by)
            .agg(count_views().alias("views"), count_likes().alias("likes")))


def _kpi_columns(dau, views, likes):
    return [dau.alias("dau"), views.alias("views"), likes.alias("likes"),
            round_half_even(ratio(likes, views), 3).alias("ctr")]


def daily_kpis(feed: DataFrame, as_of) -> DataFrame:
    """Yesterday's DAU (distinct users with any feed row), views, likes and
    CTR (likes/views, 3 places, ties to even).  Always exactly one row: an
    empty day gives zeros and a NULL CTR."""
    lo, hi = trailing_days(as_of, 1)
    agg = (rows_between(feed, lo, hi)
           .agg(F.count_distinct("user_id").alias("dau"),
                count_views().alias("views"), count_likes().alias("likes")))
    return agg.select(date_lit(lo).alias("day"),
                      *_kpi_columns(F.col("dau"), F.col("views"), F.col("likes")))


def kpi_trend(feed: DataFrame, as_of, days: int = 7) -> DataFrame:
    """Daily DAU, views, likes and CTR for each of the last ``days`` full
    days that have rows (the feed report's trend charts)."""
    lo, hi = trailing_days(as_of, days)
    agg = (rows_between(feed, lo, hi)
           .groupBy(utc_day("time").alias("day"))
           .agg(F.count_distinct("user_id").alias("dau"),
                count_views().alias("views"), count_likes().alias("likes")))
    return agg.select("day", *_kpi_columns(F.col("dau"), F.col("views"), F.col("likes")))


def sent_and_received(messages: DataFrame, distinct=F.count_distinct) -> DataFrame:
    """Per UTC day and user: messages and distinct correspondents each way.

    The sent side groups by sender, the received side by receiver; each side
    is reduced before the full outer join on (day, user_id), so the join
    sees one row per user-day a side.  ``distinct`` counts correspondents:
    exact by default, or a sketch estimate.
    """
    day = utc_day("time").alias("day")
    sent = (messages.groupBy(day, F.col("user_id"))
            .agg(F.count(F.lit(1)).alias("messages_sent"), distinct(F.col("receiver_id")).alias("users_sent")))
    received = (messages.groupBy(day, F.col("receiver_id").alias("user_id"))
                .agg(F.count(F.lit(1)).alias("messages_received"), distinct(F.col("user_id")).alias("users_received")))
    joined = sent.join(received, ["day", "user_id"], "full")
    return joined.select(
        "day", "user_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["messages_sent", "users_sent", "messages_received", "users_received"]])


def message_user_days(messages: DataFrame, as_of, days: int = 1) -> DataFrame:
    """Per UTC day and user that sent or received: messages and distinct
    correspondents both ways, 0 for an absent side.  Self-messages count on
    both sides; repeated rows count in messages, once in users."""
    lo, hi = trailing_days(as_of, days)
    return sent_and_received(rows_between(messages, lo, hi))


def hll_distinct(lg_k: int = 12):
    """Distinct-count estimator backed by a mergeable HLL sketch.

    The sketch keeps exact coupons while a group is small, so counts up to
    a few dozen are exact; beyond that the relative error is about
    1.04/sqrt(2**lg_k) (1.6% for the default)."""
    def estimate(c):
        return F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k))
    return estimate


def correspondents_approx(messages: DataFrame, as_of, days: int = 1, lg_k: int = 12) -> DataFrame:
    """As ``message_user_days`` with correspondents estimated by sketches:
    state per user-day is a fixed-size sketch however many partners a hot
    receiver has."""
    lo, hi = trailing_days(as_of, days)
    return sent_and_received(rows_between(messages, lo, hi), distinct=hll_distinct(lg_k))


def message_user_days_compat(messages: DataFrame, as_of, days: int = 1) -> DataFrame:
    """The legacy messenger user-day shape: the sent side grouped by sender
    and the sender's (gender, age, os); the received side grouped by
    receiver and the *sender's* attributes; the two joined on day and user
    alone.  A user therefore gets one row per (sent profile, received
    profile) pair, multiplying their counts.  Unmatched received-only rows
    are filled the way the legacy store fills a missing join side: date
    1970-01-01, gender and age 0, os ''."""
    lo, hi = trailing_days(as_of, days)
    m = rows_between(messages, lo, hi).withColumn("day", utc_day("time"))
    sent = (m.groupBy("day", "user_id", *ATTRIBUTES)
            .agg(F.count(F.lit(1)).alias("messages_sent"), F.count_distinct("receiver_id").alias("users_sent")))
    received = (m.groupBy(F.col("day").alias("r_day"), F.col("receiver_id").alias("r_user"),
                          *[F.col(a).alias("r_" + a) for a in ATTRIBUTES])
                .agg(F.count(F.lit(1)).alias("messages_received"), F.count_distinct("user_id").alias("users_received")))
    joined = sent.join(received, (sent.user_id == received.r_user) & (sent.day == received.r_day), "full")
    left_missing = F.col("user_id").isNull()
    return joined.select(
        F.when(left_missing, F.lit("1970-01-01").cast("date")).otherwise(F.col("day")).alias("event_date"),
        F.coalesce("user_id", "r_user").alias("user"),
        F.when(left_missing, F.lit(0)).otherwise(F.col("gender")).alias("gender"),
        F.when(left_missing, F.lit(0)).otherwise(F.col("age")).alias("age"),
        F.when(left_missing, F.lit("")).otherwise(F.col("os")).alias("os"),
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
          for c in ["messages_received", "messages_sent", "users_received", "users_sent"]])


def _latest(col_names: list[str], order: str = "time"):
    """Values of ``col_names`` on the row with the greatest ``order``."""
    return latest_values(col_names, order)


def app_user_days(feed: DataFrame, messages: DataFrame, as_of, days: int = 15) -> DataFrame:
    """The app report's base table: one row per UTC day and feed user over
    the ``days`` full days before ``as_of``'s date.  Country and source come
    from the user's latest feed row that day; per-user rates are rounded to
    2 places (ties to even) and NULL where their divisor is 0; ``messages``
    is the user's sent messages that day (0 if none)."""
    lo, hi = trailing_days(as_of, days)
    f = (rows_between(feed, lo, hi)
         # hashed down to a user's few attribute combinations first: choosing the latest of them needs a sort
         .groupBy(utc_day("time").alias("day"), "user_id", "country", "source")
         .agg(F.max("time").alias("time"), count_views().alias("views"), count_likes().alias("likes"))
         .groupBy("day", "user_id")
         .agg(_latest(["country", "source"]).alias("cs"), F.sum("views").alias("views"), F.sum("likes").alias("likes")))
    sent = (rows_between(messages, lo, hi)
            .groupBy(utc_day("time").alias("day"), "user_id")
            .agg(F.count(F.lit(1)).alias("messages")))
    joined = f.join(sent, ["day", "user_id"], "left")
    messages_col = F.coalesce(F.col("messages"), F.lit(0)).cast("long")
    return joined.select(
        "day", F.trunc("day", "month").alias("month"), "user_id",
        F.col("cs.country").alias("country"), F.col("cs.source").alias("source"),
        "views", "likes",
        round_half_even(ratio("likes", "views"), 2).alias("ctr"),
        round_half_even(ratio("views", F.when(F.col("views") > 0, 1)), 2).alias("views_per_user"),
        round_half_even(ratio("likes", F.when(F.col("likes") > 0, 1)), 2).alias("likes_per_user"),
        messages_col.alias("messages"),
        messages_col.cast("double").alias("messages_per_user"))


def latest_feed_day(feed: DataFrame, as_of, days: int = 15):
    """The latest day with a feed row among the ``days`` full days before
    ``as_of``'s date, as a scalar subquery: the latest day of
    ``app_user_days`` for the same arguments, from a scan of one column."""
    lo, hi = trailing_days(as_of, days)
    return rows_between(feed, lo, hi).select(F.max(utc_day("time"))).scalar()


def app_user_days_compat(feed: DataFrame, messages: DataFrame, as_of, days: int = 15) -> DataFrame:
    """The legacy user-day grain: one row per day, user and combination of
    (os, gender, country, source) on the user's feed rows; message counts
    come from a grouping by (day, sender, country, source) matched on day
    and user only, so each feed row repeats once per message group."""
    lo, hi = trailing_days(as_of, days)
    f = (rows_between(feed, lo, hi)
         .groupBy(utc_day("time").alias("day"), "user_id", "os", "gender", "country", "source")
         .agg(count_views().alias("views"), count_likes().alias("likes")))
    m = (rows_between(messages, lo, hi)
         .groupBy(utc_day("time").alias("m_day"), F.col("user_id").alias("m_user"),
                  F.col("country").alias("m_country"), F.col("source").alias("m_source"))
         .agg(F.count(F.lit(1)).alias("messages")))
    joined = f.join(m, (f.day == m.m_day) & (f.user_id == m.m_user), "left")
    messages_col = F.coalesce(F.col("messages"), F.lit(0)).cast("long")
    return joined.select(
        "day", F.trunc("day", "month").alias("month"), "user_id", "os", "gender", "country", "source",
        "views", "likes",
        round_half_even(ratio("likes", "views"), 2).alias("ctr"),
        round_half_even(ratio("views", F.when(F.col("views") > 0, 1)), 2).alias("views_per_user"),
        round_half_even(ratio("likes", F.when(F.col("likes") > 0, 1)), 2).alias("likes_per_user"),
        messages_col.alias("messages"),
        messages_col.cast("double").alias("messages_per_user"))

"""The app report: latest-day summary, audience shares and weekly comparison.

All three read the app user-day table (one row per day and feed user).
The latest day and the week bounds are single values; they enter the plan
as scalar subqueries, so no user-level data is broadcast or collected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import count_likes, count_views, latest_values, ratio, round_half_even, utc_day
from ..functions.periods import day_start, rows_between, to_date

SUMMARY_MEASURES = ["mean_user_ctr", "mean_views", "mean_likes", "mean_messages"]
WEEK_MEASURES = ["active_user_days", "views", "likes", "mean_user_ctr", "mean_views",
                 "mean_likes", "messages", "mean_messages"]


def _summary_aggs(include_shares: bool = True):
    aggs = [F.count(F.lit(1)).alias("dau"),
            F.sum("views").cast("long").alias("views"),
            F.sum("likes").cast("long").alias("likes"),
            F.avg("ctr").alias("mean_user_ctr"),
            F.avg("views_per_user").alias("mean_views"),
            F.avg("likes_per_user").alias("mean_likes"),
            F.sum("messages").cast("long").alias("messages"),
            F.avg("messages_per_user").alias("mean_messages")]
    if include_shares:
        total = F.count(F.lit(1))
        shares = {
            "share_russia": F.col("country") == "Russia",
            "share_ads": F.col("source") == "ads",
            "share_organic": F.col("source") == "organic",
            "share_messaging": F.col("messages") > 0,
            "share_read_only": F.col("messages") == 0,
        }
        aggs += [round_half_even(ratio(F.count_if(cond), total), 4).alias(name) for name, cond in shares.items()]
    return aggs


def latest_day_rows(user_days: DataFrame, group: str | None = None, latest_day: Column | None = None) -> DataFrame:
    """Rows whose day is the latest day present (per ``group`` if given).

    ``latest_day`` may supply that day from a cheaper source (for example
    the feed's own latest day in the window); by default it is a scalar
    subquery over ``user_days``, referenced once so it runs once."""
    if group is None:
        latest = user_days.select(F.max("day")).scalar() if latest_day is None else latest_day
        return user_days.where(F.col("day") == latest)
    latest = user_days.groupBy(group).agg(F.max("day").alias("day"))
    return user_days.join(latest, [group, "day"], "left_semi")


def app_summary(user_days: DataFrame, latest_day: Column | None = None) -> DataFrame:
    """The latest day's active users (rows), feed totals, mean per-user rates
    (NULL rates skipped), messages and five audience shares (4 places, ties
    to even).  No user-days give no row."""
    return latest_day_rows(user_days, latest_day=latest_day).groupBy("day").agg(*_summary_aggs())


def audience_shares(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Daily audience composition of feed users for days in ``[start, end]``:
    shares from Russia, by source, messaging (sent at least one message
    that day) and read-only.  Country and source come from each user's
    latest feed row of the day.  Unrounded."""
    import datetime as dt
    lo = day_start(to_date(start))
    hi = day_start(to_date(end)) + dt.timedelta(days=1)
    users = (rows_between(feed, lo, hi)
             # hashed down to a user's few attribute combinations first: choosing the latest of them needs a sort
             .groupBy(utc_day("time").alias("day"), "user_id", "country", "source").agg(F.max("time").alias("time"))
             .groupBy("day", "user_id")
             .agg(latest_values(["country", "source"]).alias("cs")))
    senders = (rows_between(messages, lo, hi)
               .select(utc_day("time").alias("day"), "user_id").distinct()
               .withColumn("sent", F.lit(True)))
    joined = users.join(senders, ["day", "user_id"], "left")
    total = F.count(F.lit(1))
    messaging = ratio(F.count_if(F.col("sent").isNotNull()), total)
    return (joined.groupBy("day")
            .agg(total.alias("users"),
                 ratio(F.count_if(F.col("cs.country") == "Russia"), total).alias("share_russia"),
                 ratio(F.count_if(F.col("cs.source") == "ads"), total).alias("share_ads"),
                 ratio(F.count_if(F.col("cs.source") == "organic"), total).alias("share_organic"),
                 messaging.alias("share_messaging"),
                 (F.lit(1.0) - messaging).alias("share_read_only")))


def week_over_week(user_days: DataFrame, latest_day: Column | None = None) -> DataFrame:
    """This ISO week to date against the same weekdays of the week before.

    With m the latest day present and w the Monday of its week, This_week is
    days [w, m] and Previous_week days [w-7, m-7].  One global aggregate with
    conditional measures yields both weeks; three labelled rows come out
    (Previous_week, This_week, Difference), and a week without rows has NULL
    measures, as does the difference.
    """
    latest = user_days.select(F.max("day")).scalar() if latest_day is None else latest_day
    # the scalar enters the plan once; every condition reads the columns
    tagged = (user_days.withColumn("_m", latest)
              .withColumn("_w", F.date_trunc("week", F.col("_m")).cast("date")))
    m, w = F.col("_m"), F.col("_w")
    this_week = (F.col("day") >= w) & (F.col("day") <= m)
    prev_week = (F.col("day") >= F.date_sub(w, 7)) & (F.col("day") <= F.date_sub(m, 7))

    def measures(cond, prefix):
        n = F.count_if(cond)
        return [
            F.when(n > 0, n.cast("double")).alias(f"{prefix}active_user_days"),
            F.sum(F.when(cond, F.col("views"))).cast("double").alias(f"{prefix}views"),
            F.sum(F.when(cond, F.col("likes"))).cast("double").alias(f"{prefix}likes"),
            F.avg(F.when(cond, F.col("ctr"))).alias(f"{prefix}mean_user_ctr"),
            F.avg(F.when(cond, F.col("views_per_user"))).alias(f"{prefix}mean_views"),
            F.avg(F.when(cond, F.col("likes_per_user"))).alias(f"{prefix}mean_likes"),
            F.sum(F.when(cond, F.col("messages"))).cast("double").alias(f"{prefix}messages"),
            F.avg(F.when(cond, F.col("messages_per_user"))).alias(f"{prefix}mean_messages"),
        ]

    wide = tagged.agg(*measures(prev_week, "p_"), *measures(this_week, "t_"))
    rows = []
    for ordinal, label in [(1, "Previous_week"), (2, "This_week"), (3, "Difference")]:
        if label == "Difference":
            values = [(F.col(f"t_{c}") - F.col(f"p_{c}")).alias(c) for c in WEEK_MEASURES]
        else:
            prefix = "p_" if label == "Previous_week" else "t_"
            values = [F.col(prefix + c).alias(c) for c in WEEK_MEASURES]
        rows.append(F.struct(F.lit(label).alias("label"), F.lit(ordinal).alias("ordinal"), *values))
    return wide.select(F.inline(F.array(*rows)))


def week_over_week_pct(comparison: DataFrame) -> DataFrame:
    """Percent change of each weekly measure: Difference / Previous_week,
    rounded to 4 places (ties to even), times 100; NULL when the previous
    week's value is 0 or NULL."""
    pieces = ", ".join(f"'{c}', `{c}`" for c in WEEK_MEASURES)
    long = comparison.select("label", F.expr(f"stack({len(WEEK_MEASURES)}, {pieces})").alias("metric", "value"))
    wide = (long.groupBy("metric")
            .agg(F.max(F.when(F.col("label") == "Previous_week", F.col("value"))).alias("prev"),
                 F.max(F.when(F.col("label") == "Difference", F.col("value"))).alias("diff")))
    return wide.select("metric", (round_half_even(ratio("diff", "prev"), 4) * F.lit(100.0)).alias("pct_change"))


def weekly_activity(feed: DataFrame, start, end) -> DataFrame:
    """Monday-to-Sunday weekly feed activity: distinct users, user-days,
    views, likes and (unrounded) CTR, for every week with rows."""
    rows = (rows_between(feed, start, end)
            .select(utc_day("time").alias("day"), "user_id", "action"))
    per_user_day = (rows.groupBy("day", "user_id")
                    .agg(count_views().alias("views"), count_likes().alias("likes"))
                    .withColumn("week_start", F.date_trunc("week", F.col("day")).cast("date")))
    agg = (per_user_day.groupBy("week_start")
           .agg(F.count_distinct("user_id").alias("active_users"),
                F.count(F.lit(1)).alias("user_days"),
                F.sum("views").cast("long").alias("views"),
                F.sum("likes").cast("long").alias("likes")))
    return agg.withColumn("ctr", ratio("likes", "views"))

"""Engagement views of the logs: segments, rhythm, cohorts, posts, graphs.

Every operator reduces events to user-day (or post-day, pair) grain with
partial aggregation before any user-level join or window, so per-task work
is bounded by the number of distinct keys, not by hot keys' event counts.
Rankings use ``row_number`` with a limit, which Spark plans as a
``WindowGroupLimit`` that keeps only the top rows per partition before the
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import count_likes, count_views, ratio, utc_day
from ..functions.periods import rows_between, to_date


def _feed_in(feed: DataFrame, start, end) -> DataFrame:
    return rows_between(feed, start, end)


def dau_by_segment(feed: DataFrame, start, end) -> DataFrame:
    """Daily active users, views and likes by country and source as found on
    the rows (text exact, NULL its own group)."""
    return (_feed_in(feed, start, end)
            .groupBy(utc_day("time").alias("day"), "country", "source")
            .agg(F.count_distinct("user_id").alias("dau"), count_views().alias("views"),
                 count_likes().alias("likes")))


def _user_days(feed: DataFrame, start, end) -> DataFrame:
    return _feed_in(feed, start, end).select(utc_day("time").alias("day"), "user_id").distinct()


def new_users_daily(feed: DataFrame, start, end) -> DataFrame:
    """Active, new (first feed day in the range) and returning users per day."""
    ud = _user_days(feed, start, end)
    first = F.min("day").over(Window.partitionBy("user_id"))
    tagged = ud.withColumn("first_day", first)
    agg = (tagged.groupBy("day")
           .agg(F.count(F.lit(1)).alias("active_users"),
                F.count_if(F.col("day") == F.col("first_day")).alias("new_users")))
    return agg.withColumn("returning_users", F.col("active_users") - F.col("new_users"))


def retention_cohorts(feed: DataFrame, start, end, max_k: int = 14) -> DataFrame:
    """Of the users first seen on a day, how many are active k days later,
    for k in 0..max_k while cohort day + k is before ``end``'s date."""
    ud = _user_days(feed, start, end)
    tagged = ud.withColumn("cohort_day", F.min("day").over(Window.partitionBy("user_id")))
    tagged = tagged.withColumn("k", F.datediff("day", "cohort_day"))
    retained = (tagged.where(F.col("k") <= max_k)
                .groupBy("cohort_day", "k").agg(F.count(F.lit(1)).alias("retained")))
    # every user is active on their cohort day, so k = 0 counts the cohort
    sizes = retained.where(F.col("k") == 0).select("cohort_day", F.col("retained").alias("cohort_size"))
    end_day = F.lit(to_date(end).isoformat()).cast("date")
    grid = sizes.select("cohort_day", "cohort_size",
                        F.explode(F.sequence(F.lit(0), F.lit(max_k))).alias("k"))
    # end's date: a timestamp end at midnight excludes that day itself
    grid = grid.where(F.date_add("cohort_day", F.col("k")) < end_day)
    out = grid.join(retained, ["cohort_day", "k"], "left")
    retained_col = F.coalesce(F.col("retained"), F.lit(0)).cast("long")
    return out.select("cohort_day", F.col("k").cast("int").alias("k"), "cohort_size",
                      retained_col.alias("retained"), ratio(retained_col, "cohort_size").alias("retention"))


def dau_wau_mau(feed: DataFrame, start, end, widths=(1, 7, 28)) -> DataFrame:
    """Daily, weekly (7-day) and monthly (28-day) trailing distinct users for
    each day with rows, and stickiness dau / mau.

    Each user-day covers the days [day, day + width - 1] of a trailing window
    of that width; consecutive days of a user overlap, so only the part not
    covered by the user's previous active day is new.  Emitting +1 / -1 at
    the ends of those new parts and taking running sums over days counts,
    for every day, the users covering it, without expanding user-days by the
    width.  Width 1 is the DAU itself, so one scan, one shuffle by user and a
    running sum over days give all three."""
    ud = _user_days(feed, start, end)
    prev = F.lag("day").over(Window.partitionBy("user_id").orderBy("day"))
    events = []
    for width in widths:
        cover_from = (F.when(F.col("prev").isNull() | (F.date_add("prev", width) <= F.col("day")), F.col("day"))
                      .otherwise(F.date_add("prev", width)))
        events.append(F.struct(cover_from.alias("d"), F.lit(width).alias("w"), F.lit(1).alias("delta")))
        events.append(F.struct(F.date_add("day", width).alias("d"), F.lit(width).alias("w"), F.lit(-1).alias("delta")))
    per_day = (ud.withColumn("prev", prev)
               .select(F.explode(F.array(*events)).alias("e")).select("e.*")
               .groupBy("d").agg(*[F.sum(F.when(F.col("w") == w, F.col("delta")).otherwise(0)).alias(f"delta_{w}")
                                   for w in widths]))
    # one row per day: the running sums' single partition is bounded by the
    # range's length, not by the data
    running = Window.orderBy("d").rowsBetween(Window.unboundedPreceding, 0)
    counts = per_day.select(F.col("d").alias("day"),
                            *[F.sum(f"delta_{w}").over(running).cast("long").alias(f"n_{w}") for w in widths])
    day, week, month = (f"n_{w}" for w in widths)
    return (counts.where(F.col(day) > 0)
            .select("day", F.col(day).alias("dau"), F.col(week).alias("wau"), F.col(month).alias("mau"),
                    ratio(day, month).alias("stickiness")))


def post_daily_stats(feed: DataFrame, start, end) -> DataFrame:
    """Per post and day with a view or like: views, likes, distinct viewers, CTR."""
    rows = _feed_in(feed, start, end).where(F.col("action").isin("view", "like"))
    agg = (rows.groupBy(utc_day("time").alias("day"), "post_id")
           .agg(count_views().alias("views"), count_likes().alias("likes"),
                F.count_distinct(F.when(F.col("action") == "view", F.col("user_id"))).alias("viewers")))
    return agg.withColumn("ctr", ratio("likes", "views"))


def _top_k(df: DataFrame, partition: str, order_desc: str, tie_asc: str, k: int) -> DataFrame:
    w = Window.partitionBy(partition).orderBy(F.col(order_desc).desc(), F.col(tie_asc).asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k) \
        .withColumn("rank", F.col("rank").cast("int"))


def top_posts_daily(feed: DataFrame, start, end, k: int = 10) -> DataFrame:
    """The k most viewed posts of each day (ties by smaller post_id)."""
    per_post = (_feed_in(feed, start, end)
                .groupBy(utc_day("time").alias("day"), "post_id")
                .agg(count_views().alias("views"), count_likes().alias("likes"))
                .where(F.col("views") > 0))
    return _top_k(per_post, "day", "views", "post_id", k).select("day", "rank", "post_id", "views", "likes")


def top_receivers_daily(messages: DataFrame, start, end, k: int = 10) -> DataFrame:
    """The k most messaged users of each day, with their distinct senders."""
    per = (rows_between(messages, start, end)
           .groupBy(utc_day("time").alias("day"), "receiver_id")
           .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("senders")))
    return _top_k(per, "day", "messages", "receiver_id", k).select("day", "rank", "receiver_id", "messages", "senders")


def message_degrees(messages: DataFrame, start, end) -> DataFrame:
    """Per user over a period: messages and distinct correspondents out and
    in, and mutual correspondents (users who both sent to and received from
    them; a self-messaging user is their own).

    Directed pairs are deduplicated first.  Each pair then credits its
    sender's out-side and its receiver's in-side in one aggregation, and
    reciprocity is found by grouping each unordered pair: no self-join, and
    a hot receiver's thousands of senders spread over all tasks."""
    pairs = (rows_between(messages, start, end)
             .groupBy(F.col("user_id").alias("src"), F.col("receiver_id").alias("dst"))
             .agg(F.count(F.lit(1)).alias("n")))
    sides = F.array(
        F.struct(F.col("src").alias("user_id"), F.col("n").alias("out_messages"), F.lit(0).cast("long").alias("in_messages"),
                 F.lit(1).alias("out_degree"), F.lit(0).alias("in_degree")),
        F.struct(F.col("dst").alias("user_id"), F.lit(0).cast("long").alias("out_messages"), F.col("n").alias("in_messages"),
                 F.lit(0).alias("out_degree"), F.lit(1).alias("in_degree")))
    degrees = (pairs.select(F.explode(sides).alias("s")).select("s.*")
               .groupBy("user_id").agg(*[F.sum(c).cast("long").alias(c) for c in
                                         ["out_messages", "in_messages", "out_degree", "in_degree"]]))
    lo, hi = F.least("src", "dst"), F.greatest("src", "dst")
    unordered = (pairs.groupBy(lo.alias("a"), hi.alias("b"))
                 .agg(F.count(F.lit(1)).alias("directions")))
    reciprocal = unordered.where((F.col("directions") == 2) | (F.col("a") == F.col("b")))
    ends = F.when(F.col("a") == F.col("b"), F.array("a")).otherwise(F.array("a", "b"))
    mutual = (reciprocal.select(F.explode(ends).alias("user_id"))
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("mutual")))
    return (degrees.join(mutual, "user_id", "left")
            .select("user_id", "out_messages", "in_messages", "out_degree", "in_degree",
                    F.coalesce(F.col("mutual"), F.lit(0)).cast("long").alias("mutual")))


def product_overlap_daily(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Per day: users active only in the feed, only as senders, or in both."""
    f = _user_days(feed, start, end).withColumn("in_feed", F.lit(True))
    m = (rows_between(messages, start, end)
         .select(utc_day("time").alias("day"), "user_id").distinct().withColumn("in_msg", F.lit(True)))
    j = f.join(m, ["day", "user_id"], "full")
    return (j.groupBy("day")
            .agg(F.count_if(F.col("in_feed").isNotNull() & F.col("in_msg").isNull()).alias("feed_only"),
                 F.count_if(F.col("in_feed").isNull() & F.col("in_msg").isNotNull()).alias("messenger_only"),
                 F.count_if(F.col("in_feed").isNotNull() & F.col("in_msg").isNotNull()).alias("both")))


def _activity_by(feed: DataFrame, messages: DataFrame, start, end, keys) -> DataFrame:
    names = [name for name, _ in keys]
    f = (_feed_in(feed, start, end)
         .groupBy(*[expr.alias(name) for name, expr in keys])
         .agg(count_views().alias("views"), count_likes().alias("likes"),
              F.count_distinct("user_id").alias("feed_users")))
    m = (rows_between(messages, start, end)
         .groupBy(*[expr.alias(name) for name, expr in keys])
         .agg(F.count(F.lit(1)).alias("messages"), F.count_distinct("user_id").alias("senders")))
    j = f.join(m, names, "full")
    return j.select(*names, *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                              for c in ["views", "likes", "feed_users", "messages", "senders"]])


def hourly_activity(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Feed and messenger activity per UTC day and hour."""
    out = _activity_by(feed, messages, start, end,
                       [("day", utc_day("time")), ("hour", F.hour("time"))])
    return out.withColumn("hour", F.col("hour").cast("int"))


def monthly_activity(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Feed and messenger totals with distinct active users per calendar month."""
    out = _activity_by(feed, messages, start, end, [("month", F.trunc(utc_day("time"), "month"))])
    return out.select("month", "feed_users", "views", "likes", "messages", "senders")


def bot_activity_share(feed: DataFrame, start, end, k: int = 5) -> DataFrame:
    """Per day, the k users with the most views, their share of the day's
    views and the fraction of their views at night (UTC hours 0-5)."""
    views = _feed_in(feed, start, end).where(F.col("action") == "view")
    per_user = (views.groupBy(utc_day("time").alias("day"), "user_id")
                .agg(F.count(F.lit(1)).alias("views"),
                     F.count_if(F.hour("time") < 6).alias("night_views")))
    totals = views.groupBy(utc_day("time").alias("day")).agg(F.count(F.lit(1)).alias("day_views"))
    top = _top_k(per_user, "day", "views", "user_id", k)
    return (top.join(totals, "day")
            .select("day", "rank", "user_id", "views", ratio("views", "day_views").alias("share"),
                    ratio("night_views", "views").alias("night_share")))


def user_attribute_changes(feed: DataFrame) -> DataFrame:
    """User-days whose feed rows carry more than one distinct combination of
    gender, age, os, country and source (NULLs equal, text exact)."""
    combos = (feed.groupBy(utc_day("time").alias("day"), "user_id", "gender", "age", "os", "country", "source")
              .agg(F.count(F.lit(1)).alias("n")))
    agg = combos.groupBy("day", "user_id").agg(F.count(F.lit(1)).alias("combinations"),
                                               F.sum("n").cast("long").alias("feed_rows"))
    return agg.where(F.col("combinations") > 1)

"""What users do over time: visits, weekly comings and goings, and changing profiles.

Each operator first reduces the logs to a few rows per user with partial
aggregation, so that the windows over a user's history stay short even for accounts with very many rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import is_like, is_view, ratio, utc_day
from ..functions.periods import rows_between

PROFILE = ["gender", "age", "os", "country", "source"]


def user_sessions(feed: DataFrame, messages: DataFrame, start, end, gap: float = 30) -> DataFrame:
    """Sessions of feed actions and sent messages, which end when the next action comes more than ``gap`` minutes later.

    Actions in one stretch of ``gap`` minutes are never that far apart, so they are summed first, and
    only the sums are put in order."""
    width = round(gap * 60_000_000)
    flag = lambda condition: F.coalesce(condition.cast("long"), F.lit(0))
    acts = (rows_between(feed, start, end)
            .select("user_id", "time", flag(is_view()).alias("views"), flag(is_like()).alias("likes"), F.lit(0).cast("long").alias("messages"))
            .unionByName(rows_between(messages, start, end)
                         .select("user_id", "time", *[F.lit(n).cast("long").alias(c) for c, n in (("views", 0), ("likes", 0), ("messages", 1))])))
    counts = ["views", "likes", "messages"]
    stretches = (acts.groupBy("user_id", F.floor(F.unix_micros("time") / F.lit(width)).alias("stretch"))
                 .agg(F.min("time").alias("first"), F.max("time").alias("last"), *[F.sum(c).alias(c) for c in counts]))
    by_time = Window.partitionBy("user_id").orderBy("stretch")
    pause = F.unix_micros("first") - F.unix_micros(F.lag("last").over(by_time))
    return (stretches.withColumn("begins", F.coalesce(pause > width, F.lit(True)).cast("int"))
            .withColumn("session", F.sum("begins").over(by_time)).groupBy("user_id", "session")
            .agg(F.min("first").alias("session_start"), F.max("last").alias("session_end"), *[F.sum(c).alias(c) for c in counts])
            .drop("session"))


def audience_flow_weekly(feed: DataFrame, start, end) -> DataFrame:
    """Per Monday-to-Sunday week from the first to the last with rows: active users, and how many are new, retained, returned and lost."""
    weeks = (rows_between(feed, start, end)
             .select("user_id", F.trunc(utc_day("time"), "week").alias("week")).distinct())
    by_week = Window.partitionBy("user_id").orderBy("week")
    before, after = F.lag("week").over(by_week), F.lead("week").over(by_week)
    next_week = F.date_add("week", 7)
    seen = weeks.select(
        "week", next_week.alias("next_week"), F.when(before.isNull(), "new").when(F.date_add(before, 7) == F.col("week"), "retained").otherwise("returned").alias("came"),
        F.coalesce(after != next_week, F.lit(True)).alias("left"))
    moves = seen.select(F.explode(F.array(F.struct("week", "came"), F.struct(F.col("next_week").alias("week"), F.when(F.col("left"), "lost").alias("came")))).alias("move"))
    kinds = ["new", "retained", "returned", "lost"]
    counts = (moves.select("move.*").where("came is not null").groupBy("week")
              .agg(*[F.count_if(F.col("came") == kind).alias(f"{kind}_users") for kind in kinds])
              .withColumn("active_users", F.col("new_users") + F.col("retained_users") + F.col("returned_users")))
    # from here on there is one row per week
    every = Window.partitionBy(F.lit(0))
    latest = F.max(F.when(F.col("active_users") > 0, F.col("week"))).over(every)
    until = F.coalesce(F.date_sub(F.lead("week").over(every.orderBy("week")), 7), F.col("week"))
    columns = ["active_users", *[f"{kind}_users" for kind in kinds]]
    return (counts.withColumn("latest", latest).where("week <= latest").withColumn("until", until)
            .withColumn("week_start", F.explode(F.sequence("week", "until", F.expr("interval 7 days"))))
            .select("week_start", *[F.when(F.col("week_start") == F.col("week"), F.col(c)).otherwise(0).cast("long").alias(c) for c in columns]))


def user_profile_history(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """The periods in which each user's rows in both logs state the same profile.

    Of different profiles at one time the greatest counts. A user's equal neighbours in time merge, so repeated rows and their order change nothing."""
    profile = F.struct(*PROFILE)
    rows = [rows_between(log, start, end).select("user_id", "time", profile.alias("profile")) for log in (feed, messages)]
    stated = rows[0].unionByName(rows[1]).groupBy("user_id", "time").agg(F.max("profile").alias("profile"))
    by_time = Window.partitionBy("user_id").orderBy("time")
    changes = (stated.withColumn("before", F.lag("profile").over(by_time))
               .where(~F.col("profile").eqNullSafe(F.col("before"))))
    return changes.select("user_id", F.col("time").alias("valid_from"), F.lead("time").over(by_time).alias("valid_to"), "profile.*")


def new_user_funnel(feed: DataFrame, messages: DataFrame, start, end, window: float = 7) -> DataFrame:
    """Per day and source of users' first view: how many entered, then liked, then sent a message, each less than ``window`` days after entry."""
    acts, limit = rows_between(feed, start, end), round(window * 86_400_000_000)
    in_time = lambda time: F.unix_micros(time) - F.unix_micros("entry") < limit
    # of several first views at one time the least source that isn't null counts
    first = F.min(F.struct("time", F.col("source").isNull().alias("missing"), "source"))
    entries = acts.where(is_view()).groupBy("user_id").agg(first.alias("first")).select("user_id", F.col("first.time").alias("entry"), "first.source")
    likes = (acts.where(is_like()).select("user_id", "time").join(entries.select("user_id", "entry"), "user_id")
             .where((F.col("time") > F.col("entry")) & in_time("time")).groupBy("user_id").agg(F.min("entry").alias("entry"), F.min("time").alias("liked_at")))
    writers = (rows_between(messages, start, end).select("user_id", "time").join(likes, "user_id")
               .where((F.col("time") > F.col("liked_at")) & in_time("time")).select("user_id", F.lit(1).alias("wrote")).distinct())
    hours = (F.unix_micros("liked_at") - F.unix_micros("entry")) / 3_600_000_000
    return (entries.join(likes.drop("entry"), "user_id", "left").join(writers, "user_id", "left").groupBy(utc_day("entry").alias("day"), "source")
            .agg(F.count("*").alias("entered"), F.count("liked_at").alias("liked"), F.count("wrote").alias("wrote"), F.median(hours).alias("median_hours_to_like")))


def message_replies(messages: DataFrame, start, end, within: float = 7) -> DataFrame:
    """Per day: messages to others, how many of them are answered within ``within`` days, and the median time to the earliest answer.

    A day's median is looked up in its counts per minute of reply time, so that only the replies of the middle minutes are put in order."""
    sent = (rows_between(messages, start, end).where("user_id != receiver_id")
            .select(F.least("user_id", "receiver_id").alias("a"), F.greatest("user_id", "receiver_id").alias("b"),
                    (F.col("user_id") < F.col("receiver_id")).alias("by_a"), F.unix_micros("time").alias("at"), utc_day("time").alias("day")))
    # from the latest message back: everything strictly later is above the current row
    later = Window.partitionBy("a", "b").orderBy(-F.col("at")).rangeBetween(Window.unboundedPreceding, -1)
    answer = F.when(F.col("by_a"), F.min(F.when(~F.col("by_a"), F.col("at"))).over(later)).otherwise(F.min(F.when(F.col("by_a"), F.col("at"))).over(later))
    waits = sent.select("day", (answer - F.col("at")).alias("wait")).withColumn("wait", F.when(F.col("wait") <= round(within * 86_400_000_000), F.col("wait")))
    minutes = (waits.groupBy("day", F.floor(F.col("wait") / 60_000_000).alias("minute")).agg(F.count("*").alias("n")))
    of_day = Window.partitionBy("day")
    answered = F.when(F.col("minute").isNotNull(), F.col("n"))
    before = F.coalesce(F.sum(answered).over(of_day.orderBy(F.col("minute").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    minutes = minutes.select("*", before.alias("before"), F.sum(answered).over(of_day).alias("answered"))
    low, high = F.floor((F.col("answered") + 1) / 2), F.floor(F.col("answered") / 2) + 1  # the middle place, or both of them
    middle = minutes.where((F.col("before") < high) & (F.col("before") + F.col("n") >= low) & F.col("minute").isNotNull())
    place = F.col("before") + F.row_number().over(Window.partitionBy("day", "minute").orderBy("wait"))
    medians = (waits.withColumn("minute", F.floor(F.col("wait") / 60_000_000)).join(middle.drop("n"), ["day", "minute"])
               .withColumn("place", place).where((F.col("place") == low) | (F.col("place") == high))
               .groupBy("day").agg((F.avg("wait") / 60_000_000).alias("median_reply_minutes")))
    totals = minutes.groupBy("day").agg(F.sum("n").alias("messages"), F.coalesce(F.max("answered"), F.lit(0)).alias("answered"))
    return (totals.join(medians, "day", "left")
            .select("day", "messages", "answered", ratio("answered", "messages").alias("reply_rate"), "median_reply_minutes"))

"""How likely each active user is to stay away next week.

Weeks are counted back from ``as_of``. In every earlier week that has a week on
either side, users are grouped by how many days they were active and whether
they had also come the week before; the share of each group that then stayed away is
what the users of the last week are expected to do. Only the rates, at most sixteen, are broadcast.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import utc_day
from ..functions.periods import rows_between, to_datetime, ts_lit

WEEK = dt.timedelta(days=7)
MOST_DAYS = 8  # dates that seven days touch if they don't begin at midnight
PRIOR_USERS = 20  # a group's rate leans on the wider group's as if this many more users had followed that


def user_weeks(feed: DataFrame, messages: DataFrame, as_of, weeks: int) -> DataFrame:
    """Per user and week with actions: active_days, came_before and stayed_away; week 0 ends at ``as_of``."""
    end = to_datetime(as_of)
    ago = F.unix_micros(ts_lit(end)) - 1 - F.unix_micros("time")
    week = F.floor(ago / F.lit(WEEK // dt.timedelta(microseconds=1))).cast("int").alias("week")
    acts = [rows_between(log, end - weeks * WEEK, end).select("user_id", week, utc_day("time").alias("day")) for log in (feed, messages)]
    days = acts[0].union(acts[1]).distinct().groupBy("user_id", "week").agg(F.count("*").alias("active_days"))
    by_week = Window.partitionBy("user_id").orderBy("week")
    beside = lambda other, step: F.coalesce(other == F.col("week") + step, F.lit(False))
    return days.select("user_id", "week", "active_days", beside(F.lead("week").over(by_week), 1).alias("came_before"),
                       (~beside(F.lag("week").over(by_week), -1)).alias("stayed_away"))


def away_rates(examples: DataFrame) -> DataFrame:
    """(active_days, came_before, rate) for every possible group, learned from ``examples``.

    More active days never mean a higher rate for all users of that many days. Groups with
    few users take most of their rate from there, and without any examples it is one half."""
    away = F.sum(F.col("stayed_away").cast("long"))
    seen = examples.groupBy("active_days", "came_before").agg(F.count("*").alias("n"), away.alias("away"))
    groups = examples.sparkSession.range(1, MOST_DAYS + 1).select(
        F.col("id").alias("active_days"), F.explode(F.array(F.lit(False), F.lit(True))).alias("came_before"))
    leaning = lambda away, n, wider: (away + PRIOR_USERS * wider) / (n + PRIOR_USERS)
    # sixteen rows from here on
    everyone, alike = Window.partitionBy(F.lit(0)), Window.partitionBy("active_days")
    total = lambda column, window: F.sum(column).over(window)
    return (groups.join(seen, ["active_days", "came_before"], "left").fillna(0, ["n", "away"])
            .withColumn("overall", (total("away", everyone) + 1) / (total("n", everyone) + 2))
            .withColumn("by_days", leaning(total("away", alike), total("n", alike), F.col("overall")))
            .withColumn("by_days", F.min("by_days").over(everyone.orderBy("active_days")))
            .select("active_days", "came_before", leaning(F.col("away"), F.col("n"), F.col("by_days")).alias("rate")))


def churn_risk(feed: DataFrame, messages: DataFrame, start, as_of) -> DataFrame:
    """Users active in the seven days before ``as_of``: active_days and the probability that they don't act in the next seven."""
    weeks = (to_datetime(as_of) - to_datetime(start)) // WEEK
    if weeks < 3:
        raise ValueError(f"three whole weeks are needed to learn from, and {start} to {as_of} has {weeks}")
    users = user_weeks(feed, messages, as_of, weeks)
    rates = away_rates(users.where(F.col("week").between(1, weeks - 2)))
    return (users.where("week = 0").join(F.broadcast(rates), ["active_days", "came_before"])
            .select("user_id", "active_days", F.col("rate").alias("churn_probability")))

"""Approximate counts for long ranges at large scale.

Distinct users are estimated with mergeable HLL sketches: a sketch is a
few kilobytes whatever the group's size, partial sketches are built before
the shuffle and unioned after it, and while a group is small the sketch
keeps exact coupons, so small counts come out exact.  Quantiles use
Spark's Greenwald-Khanna summaries (``percentile_approx``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import utc_day
from ..functions.periods import rows_between

DEFAULT_LG_K = 12


def approx_dau_daily(feed: DataFrame, messages: DataFrame, start, end, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per UTC day: estimated distinct feed users, senders, and users of
    either (the union of the two sketches, so nobody counts twice)."""
    f = (rows_between(feed, start, end)
         .groupBy(utc_day("time").alias("day"))
         .agg(F.hll_sketch_agg("user_id", lg_k).alias("fs")))
    m = (rows_between(messages, start, end)
         .groupBy(utc_day("time").alias("day"))
         .agg(F.hll_sketch_agg("user_id", lg_k).alias("ms")))
    j = f.join(m, "day", "full")
    either = (F.when(F.col("fs").isNull(), F.col("ms"))
              .when(F.col("ms").isNull(), F.col("fs"))
              .otherwise(F.hll_union("fs", "ms")))
    return j.select("day",
                    F.coalesce(F.hll_sketch_estimate("fs"), F.lit(0)).cast("long").alias("feed_users"),
                    F.coalesce(F.hll_sketch_estimate("ms"), F.lit(0)).cast("long").alias("messenger_users"),
                    F.hll_sketch_estimate(either).cast("long").alias("any_users"))


def approx_post_reach(feed: DataFrame, start, end, lg_k: int = DEFAULT_LG_K) -> DataFrame:
    """Per viewed post: exact views and estimated distinct viewers."""
    views = rows_between(feed, start, end).where(F.col("action") == "view")
    return (views.groupBy("post_id")
            .agg(F.count(F.lit(1)).alias("views"),
                 F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("long").alias("viewers")))


def approx_user_activity_quantiles(feed: DataFrame, messages: DataFrame, start, end,
                                   quantiles=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Per day and q: approximate quantiles of per-user views and of
    messages sent, over the users with a feed row that day."""
    users = (rows_between(feed, start, end)
             .groupBy(utc_day("time").alias("day"), "user_id")
             .agg(F.count_if(F.col("action") == "view").alias("x")))
    sent = (rows_between(messages, start, end)
            .groupBy(utc_day("time").alias("day"), "user_id")
            .agg(F.count(F.lit(1)).alias("y")))
    j = users.join(sent, ["day", "user_id"], "left").fillna(0, ["y"])
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    agg = j.groupBy("day").agg(F.percentile_approx("x", qs, accuracy).alias("xq"),
                                F.percentile_approx("y", qs, accuracy).alias("yq"))
    return agg.select("day", F.inline(F.arrays_zip(qs.alias("q"), F.col("xq").alias("views_q"),
                                                   F.col("yq").alias("messages_q")))) \
        .select("day", "q", F.col("views_q").cast("long"), F.col("messages_q").cast("long"))


def approx_top_posts(feed: DataFrame, start, end, share: float = 0.01) -> DataFrame:
    """Heavy-hitter posts: every post with at least ``share`` of all views.

    Counting every post exactly is a plain partial aggregate, as cheap as a
    sketch at this grain, and leaves no error; the total enters as a scalar
    subquery."""
    views = rows_between(feed, start, end).where(F.col("action") == "view")
    per_post = views.groupBy("post_id").agg(F.count(F.lit(1)).alias("est_views"))
    total = views.select(F.count(F.lit(1))).scalar()
    return per_post.where(F.col("est_views") >= F.lit(float(share)) * total)

"""What stands behind the fifteen-minute alerts, and what they miss: drivers, an audit of deliveries, and outages."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import bucket_start, count_likes, count_views, ratio
from ..functions.periods import BUCKET_SECONDS, rows_between, time_between, to_datetime, ts_lit
from .anomaly import FEED_PRODUCT, MESSAGE_PRODUCT, alert_series, iqr_scores_of
from .journeys import PROFILE

SERIES = ["product", "metric", "period"]
WEEK = dt.timedelta(days=7)


def alert_drivers(feed: DataFrame, messages: DataFrame, start, end, n: int = 5, a: float = 3.0) -> DataFrame:
    """For every anomalous bucket and attribute value: the metric among rows with that value, there and on average in the ``n`` buckets before.

    Only the rows of these buckets are split by attributes. A bucket without such rows counts
    as 0, except for the click-through rate, which has no value without views."""
    series = alert_series(feed, messages, start, end)
    earlier = F.collect_list("period").over(Window.partitionBy("product", "metric").orderBy("period").rowsBetween(-n, -1))
    alerts = (iqr_scores_of(series, n, a).where("is_anomaly").select(*SERIES)
              .join(series.select(*SERIES, earlier.alias("earlier")), SERIES))
    # a few buckets of the range for each alert, however many rows they hold
    watched = alerts.select(*SERIES, F.explode(F.concat(F.array("period"), "earlier")).alias("bucket"))
    values = ", ".join(f"'{c}', coalesce(cast(`{c}` as string), 'unknown')" for c in PROFILE)

    def near(log: DataFrame, product: str, action: str) -> DataFrame:
        return (rows_between(log, start, end)
                .select(F.lit(product).alias("product"), bucket_start("time").alias("bucket"), "user_id", F.expr(action).alias("action"), *PROFILE)
                .join(F.broadcast(watched.select("product", "bucket").distinct()), ["product", "bucket"], "left_semi"))

    # all rows of a user in a bucket meet in one task, so users are told apart there and only counts travel on
    rows = near(feed, FEED_PRODUCT, "action").unionByName(near(messages, MESSAGE_PRODUCT, "cast(null as string)")).repartition("product", "bucket", "user_id")
    counts = [F.sum(c).alias(c) for c in ("views", "likes", "rows")]
    per_value = (rows.groupBy("product", "bucket", "user_id", *PROFILE)
                 .agg(count_views().alias("views"), count_likes().alias("likes"), F.count("*").alias("rows"))
                 .select("product", "bucket", "user_id", "views", "likes", "rows", F.expr(f"stack({len(PROFILE)}, {values})").alias("dimension", "dimension_value"))
                 .groupBy("product", "bucket", "user_id", "dimension", "dimension_value").agg(*counts)
                 .groupBy("product", "bucket", "dimension", "dimension_value").agg(*counts, F.count("user_id").alias("users")))
    metric = (F.when(F.col("metric") == "views", F.col("views")).when(F.col("metric") == "likes", F.col("likes"))
              .when(F.col("metric") == "Messages", F.col("rows")).when(F.col("metric") == "CTR", ratio(F.col("likes") * 100.0, "views"))
              .otherwise(F.col("users")).cast("double"))
    here = F.col("bucket") == F.col("period")
    is_rate = F.col("metric") == "CTR"
    return (watched.join(per_value, ["product", "bucket"]).withColumn("v", metric).groupBy(*SERIES, "dimension", "dimension_value")
            .agg(F.sum(F.when(here, F.col("v"))).alias("value"), F.avg(F.when(~here, F.col("v"))).alias("mean"), F.sum(F.when(~here, F.col("v"))).alias("total"))
            .select(*SERIES, "dimension", "dimension_value", F.when(is_rate, F.col("value")).otherwise(F.coalesce("value", F.lit(0.0))).alias("value"),
                    F.when(is_rate, F.col("mean")).otherwise(F.coalesce("total", F.lit(0.0)) / n).alias("baseline"))
            .withColumn("change", F.col("value") - F.col("baseline")))


def alert_audit(feed: DataFrame, messages: DataFrame, sent: DataFrame, start, end, n: int = 5, a: float = 3.0) -> DataFrame:
    """Alerts that were delivered or that the complete logs justify: confirmed if both, else unfounded or missed."""
    delivered = sent.where(time_between("period", start, end)).groupBy(*SERIES).agg(F.count("*").alias("deliveries"))
    justified = F.coalesce("is_anomaly", F.lit(False))
    return (iqr_scores_of(alert_series(feed, messages, start, end), n, a).join(delivered, SERIES, "full")
            .where(justified | F.col("deliveries").isNotNull())
            .select(*SERIES, F.when(~justified, "unfounded").when(F.col("deliveries").isNull(), "missed").otherwise("confirmed").alias("status"),
                    F.coalesce("deliveries", F.lit(0)).cast("long").alias("deliveries"), "value", F.when(justified, F.col("deviation_pct")).alias("deviation_pct")))


def traffic_outages(feed: DataFrame, messages: DataFrame, start, end) -> DataFrame:
    """Unbroken runs of 15-minute buckets in which a product logged nothing, with its rows at the same time a week before.

    The logs are reduced to one count per bucket. Made-up neighbours just outside the range let runs at its
    edges, and products without rows, show up like any other gap."""
    width, week = F.expr("interval 15 minutes"), F.expr("interval 7 days")
    sources = [(FEED_PRODUCT, feed), (MESSAGE_PRODUCT, messages)]
    count = lambda log, lo, hi: rows_between(log, lo, hi).groupBy(bucket_start("time").alias("period")).agg(F.count("*").alias("rows"))
    union = lambda parts: reduce(DataFrame.unionByName, parts)
    there = union([count(log, start, end).select(F.lit(name).alias("product"), "period") for name, log in sources])
    edges = F.explode(F.array(ts_lit(start) - width, ts_lit(end)))
    one = feed.sparkSession.range(1)
    there = there.unionByName(union([one.select(F.lit(name).alias("product"), edges.alias("period")) for name, _ in sources]))
    following = F.lead("period").over(Window.partitionBy("product").orderBy("period"))
    gaps = (there.withColumn("gap_end", following).withColumn("gap_start", F.col("period") + width).where("gap_start < gap_end")
            .withColumn("empty_buckets", ((F.unix_seconds("gap_end") - F.unix_seconds("gap_start")) / BUCKET_SECONDS).cast("long")).drop("period"))
    lo, hi = to_datetime(start), to_datetime(end)
    span = gaps.withColumn("period", F.explode(F.sequence(F.col("gap_start") - week, F.col("gap_end") - week - width, width)))
    earlier = union([count(log, lo - WEEK, hi - WEEK).withColumn("product", F.lit(name)) for name, log in sources])
    return (span.join(earlier, ["product", "period"], "left").groupBy("product", "gap_start", "gap_end", "empty_buckets")
            .agg(F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("rows_week_before")))

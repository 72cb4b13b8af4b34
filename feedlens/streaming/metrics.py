"""Streaming bucket metrics, daily KPIs and alerts.

Both logs are read as streams, and no row is ever too late: the streams keep
no state that a watermark could evict.  Each micro-batch is reduced to counts per
user, written under the partition (date, batch), and the buckets or days it
touched are summed again over all batches.  A replayed batch rewrites its own
partitions, so restarts never count twice, and the order in which rows arrive
and their split into batches make no difference.

Event time only decides what has closed: a bucket is scored for alerts once a
bucket has been seen that starts at least ``delay`` after its end.
Rows outside ``[start, end)`` are dropped first, so stray timestamps (1970, far
future) never close anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import count_likes, count_views, ratio, round_half_even
from ..functions.periods import time_between
from ..operators.alert_log import undelivered
from ..operators.anomaly import FEED_PRODUCT, MESSAGE_PRODUCT, iqr_scores_of
from ..sources.sinks import PartitionedTable
from .tables import StreamTable, committed_batch, latest_by_batch, touched_values

PARTIAL_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("period", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("rows", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("batch", T.LongType()),
])

BUCKET_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("period", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("date", T.DateType()),
    T.StructField("batch", T.LongType()),
])

DAY_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()),
    T.StructField("dau", T.LongType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("ctr", T.DoubleType()),
    T.StructField("batch", T.LongType()),
])

USER_DAY_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("batch", T.LongType()),
])

ALERT_OUTBOX_SCHEMA = T.StructType([
    T.StructField("product", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("period", T.TimestampType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("lower_border", T.DoubleType()),
    T.StructField("upper_border", T.DoubleType()),
    T.StructField("deviation_pct", T.DoubleType()),
    T.StructField("batch", T.LongType()),
])


def activity_stream(feed_stream: DataFrame, message_stream: DataFrame, start, end) -> DataFrame:
    """The rows of both logs in ``[start, end)``, each with its product."""
    feed = (feed_stream.where(time_between("time", start, end))
            .select(F.lit(FEED_PRODUCT).alias("product"), "time", "user_id", "action"))
    msgs = (message_stream.where(time_between("time", start, end))
            .select(F.lit(MESSAGE_PRODUCT).alias("product"), "time", "user_id",
                    F.lit(None).cast("string").alias("action")))
    return feed.unionByName(msgs)


def bucket_values(users: DataFrame) -> DataFrame:
    """The six bucket series from one row per (product, period, user)."""
    per = (users.groupBy("product", "period")
           .agg(F.sum("views").alias("views"), F.sum("likes").alias("likes"),
                F.count(F.lit(1)).alias("users"), F.sum("rows").alias("rows")))
    feed = per.where(F.col("product") == FEED_PRODUCT).select(
        "product", "period",
        F.expr("stack(4, 'views', cast(views as double), 'likes', cast(likes as double), "
               "'active_users', cast(users as double), "
               "'CTR', cast(try_divide(likes * 100.0, nullif(cast(views as double), 0.0)) as double))")
        .alias("metric", "value"))
    msgs = per.where(F.col("product") == MESSAGE_PRODUCT).select(
        "product", "period",
        F.expr("stack(2, 'Active_users', cast(users as double), 'Messages', cast(rows as double))")
        .alias("metric", "value"))
    return feed.unionByName(msgs).withColumn("date", F.to_date("period"))


class BucketSink:
    """foreachBatch target keeping the counts per user and the bucket table."""

    def __init__(self, spark: SparkSession, root: str, sent: DataFrame | None = None, n: int = 5, a: float = 3.0,
                 score: bool = False, delay: str = "1 hour"):
        self.spark, self.checkpoint = spark, f"{root}/checkpoint"
        self.partials = StreamTable(spark, f"{root}/partials", PARTIAL_SCHEMA)
        self.buckets = StreamTable(spark, f"{root}/buckets", BUCKET_SCHEMA)
        self.alerts = PartitionedTable(spark, f"{root}/alert_outbox", ALERT_OUTBOX_SCHEMA, "batch")
        self.sent, self.n, self.a, self.score, self.delay = sent, n, a, score, delay

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long")
        counts = (batch.groupBy("product", F.window("time", "15 minutes").start.alias("period"), "user_id")
                  .agg(count_views().alias("views"), count_likes().alias("likes"), F.count(F.lit(1)).alias("rows"))
                  .withColumn("date", F.to_date("period")).withColumn("batch", number))
        self.partials.write(counts)
        stored = self.partials.read()
        touched = stored.where(F.col("batch") == number).select("date", "product", "period").distinct()
        first, last = touched.agg(F.min("period"), F.max("period")).first()
        if first is None:
            return
        # partitions and row-group statistics skip what lies outside the range of the touched buckets
        near = stored.where(F.col("date").between(first.date(), last.date()) & F.col("period").between(first, last))
        users = (near.join(touched, ["date", "product", "period"], "left_semi").groupBy("product", "period", "user_id")
                 .agg(*[F.sum(c).alias(c) for c in ("views", "likes", "rows")]))
        self.buckets.write(bucket_values(users).withColumn("batch", number))
        if self.score:
            self._queue_alerts(batch_id)

    def current_buckets(self) -> DataFrame:
        """The bucket table: each bucket's value from the latest batch that recounted it."""
        return latest_by_batch(self.buckets.read(), ["product", "metric", "period"], ["value"])

    def compact(self) -> None:
        """Merge the files of finished batches: sums per user, and each bucket's latest value.

        The stream may be running, and later batches still revise any bucket."""
        upto = committed_batch(self.spark, self.checkpoint)
        self.partials.compact(upto, lambda rows: rows.groupBy("date", "product", "period", "user_id").agg(
            *[F.sum(c).alias(c) for c in ("views", "likes", "rows")], F.max("batch").alias("batch")))
        self.buckets.compact(upto, lambda rows: rows.groupBy("date", "product", "metric", "period").agg(
            F.max_by("value", "batch").alias("value"), F.max("batch").alias("batch")))

    def _dates_to_score(self, batch_id: int, first_closed, last_closed) -> tuple[list, list]:
        """The dates on which this batch can have changed an alert, and those that scoring them needs.

        A changed bucket moves its own score and those of the ``n`` buckets after it. A product has a bucket on each of
        its dates, so the next ``n`` dates hold these, and the ``n`` dates before hold all that their fences rest on.
        """
        buckets = self.buckets.read()
        known = buckets.groupBy("product", "date").agg(F.max((F.col("batch") == batch_id).cast("int")).alias("changed")).collect()
        score, needed = set(), set()
        for product in {r.product for r in known}:
            dates = sorted(r.date for r in known if r.product == product)
            changed = {r.date for r in known if r.product == product and r.changed}
            for i, date in enumerate(dates):
                if date in changed or first_closed <= date <= last_closed:
                    score.update(dates[i:i + self.n + 1])
                    needed.update(dates[max(0, i - self.n):i + self.n + 1])
        return sorted(score), sorted(needed)

    def _queue_alerts(self, batch_id: int) -> None:
        """Queue the anomalies among closed buckets that were neither queued nor delivered before.

        Only dates near the buckets that this batch changed or closed are scored, however long the table's history is.
        """
        open_for = F.expr("interval 15 minutes") + F.expr(f"interval {self.delay}")
        latest, before = F.max("period"), F.coalesce(F.max(F.when(F.col("batch") < batch_id, F.col("period"))), F.min("period"))
        limits = self.buckets.read().agg((latest - open_for).alias("closed"), F.to_date(before - open_for).alias("first"), F.to_date(latest - open_for).alias("last")).first()
        score, needed = self._dates_to_score(batch_id, limits["first"], limits["last"])
        near = latest_by_batch(self.buckets.read().where(F.col("date").isin(needed)), ["product", "metric", "period"], ["value"])
        anomalies = (scored_anomalies(near, self.n, self.a)
                     .where(F.to_date("period").isin(score) & (F.col("period") <= F.lit(limits.closed))))
        self.alerts.create_if_absent()
        queued = self.alerts.read().where(F.col("batch") != batch_id).select("product", "metric", "period")
        fresh = undelivered(anomalies, queued)
        if self.sent is not None:
            fresh = undelivered(fresh, self.sent)
        self.alerts.replace_partitions(fresh.withColumn("batch", F.lit(batch_id).cast("long")), covered=[batch_id])


def _write_batch(df: DataFrame, path: str) -> None:
    """Replace this batch's (date, batch) partitions of a table folder."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("date", "batch").parquet(path))


def scored_anomalies(buckets: DataFrame, n: int = 5, a: float = 3.0) -> DataFrame:
    scores = iqr_scores_of(buckets.select("product", "metric", "period", "value"), n, a)
    return (scores.where("is_anomaly")
            .select("product", "metric", "period", "value", "lower_border", "upper_border", "deviation_pct"))


def run_bucket_stream(spark: SparkSession, feed_stream: DataFrame, message_stream: DataFrame, root: str,
                      start, end, delay: str = "1 hour", sent: DataFrame | None = None,
                      score: bool = False, n: int = 5, a: float = 3.0) -> BucketSink:
    """Run the bucket stream until the available input is processed.

    ``delay`` is how long after its end a bucket is left open before it is scored."""
    sink = BucketSink(spark, root, sent, n, a, score, delay)
    rows = activity_stream(feed_stream, message_stream, start, end)
    query = (rows.writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return sink


def compaction_report(sink: BucketSink) -> DataFrame:
    """Compact the stream's tables; per day of the bucket table its rows, views and messages, and its files before and after."""
    before = [tuple(r) for r in sink.buckets.files().collect()]  # one row per day
    sink.compact()
    counted = sink.spark.createDataFrame(before, "day date, files_before long")
    total = lambda product, metric: F.coalesce(F.sum(F.when((F.col("product") == product) & (F.col("metric") == metric), F.col("value"))), F.lit(0)).cast("long")
    days = (sink.current_buckets().groupBy(F.to_date("period").alias("day"))
            .agg(F.count("*").alias("bucket_rows"), total(FEED_PRODUCT, "views").alias("views"), total(MESSAGE_PRODUCT, "Messages").alias("messages")))
    return (days.join(counted, "day").join(sink.buckets.files().select(F.col("date").alias("day"), F.col("files").alias("files_after")), "day")
            .select("day", "bucket_rows", "views", "messages", "files_before", "files_after"))


def stream_alert_result(sink: BucketSink, sent: DataFrame, n: int = 5, a: float = 3.0) -> DataFrame:
    """Every anomalous bucket of the final bucket table, flagged when it was
    already delivered before."""
    anomalies = scored_anomalies(sink.current_buckets(), n, a)
    delivered = sent.select("product", "metric", "period").distinct().withColumn("already_sent", F.lit(True))
    return (anomalies.join(delivered, ["product", "metric", "period"], "left")
            .withColumn("already_sent", F.coalesce(F.col("already_sent"), F.lit(False))))


class DailyKpiSink:
    """foreachBatch target keeping each day's users and the day table.

    Both tables are partitioned by (date, batch) and a replayed batch replaces
    its own partitions."""

    def __init__(self, spark: SparkSession, root: str):
        self.users = PartitionedTable(spark, f"{root}/user_days", USER_DAY_SCHEMA, "date")
        self.totals = PartitionedTable(spark, f"{root}/days", DAY_SCHEMA, "batch")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long")
        counts = (batch.groupBy(F.to_date("time").alias("date"), "user_id")
                  .agg(count_views().alias("views"), count_likes().alias("likes")).withColumn("batch", number))
        _write_batch(counts.select(*self.users.columns), self.users.path)
        self.users.create_if_absent()
        stored = self.users.read()
        days = touched_values(stored.where(F.col("batch") == number), "date")
        users = (stored.where(F.col("date").isin(days)).groupBy("date", "user_id")
                 .agg(F.sum("views").alias("views"), F.sum("likes").alias("likes")))
        # null users count for views and likes, not as active users
        fresh = (users.groupBy(F.col("date").alias("day"))
                 .agg(F.count("user_id").alias("dau"), F.sum("views").alias("views"), F.sum("likes").alias("likes"))
                 .withColumn("ctr", round_half_even(ratio(F.col("likes"), F.col("views")), 3))
                 .withColumn("batch", number))
        self.totals.replace_partitions(fresh)

    def days(self) -> DataFrame:
        """Every day seen so far; the latest one is provisional, as rows of later days have yet to come."""
        self.totals.create_if_absent()
        return latest_by_batch(self.totals.read(), ["day"], ["dau", "views", "likes", "ctr"])

    def closed_days(self) -> DataFrame:
        """The days that event time has passed; late rows still update them."""
        days = self.days()
        return days.join(F.broadcast(days.agg(F.max("day").alias("latest"))), F.col("day") < F.col("latest")).drop("latest")


def run_daily_kpi_stream(spark: SparkSession, feed_stream: DataFrame, root: str, start, end) -> DailyKpiSink:
    """Run the daily feed KPIs until the available input is processed."""
    sink = DailyKpiSink(spark, root)
    rows = feed_stream.where(time_between("time", start, end)).select("time", "user_id", "action")
    query = (rows.writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return sink

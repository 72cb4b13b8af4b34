"""Fifteen-minute metric series and interquartile-fence anomaly scoring.

Events are first reduced to one row per bucket (and segment), so the
window functions only ever see bucket rows: about a hundred per series per
day however large the logs grow.  The series become long rows
``(product, metric, period, value)`` and one window partitioned by series
scores all of them at once.

Scoring rule for a bucket: take the values of the ``n`` previous buckets of
its series (by order, not by time); if fewer than ``n`` exist or any is
NULL the fences are undefined.  Otherwise q25 and q75 are the linearly
interpolated quartiles, ``iqr = q75 - q25``, ``upper = q75 + a * iqr`` and
``lower = q25 - a * iqr``.  A value strictly outside the fences is
anomalous; the deviation is ``(value / breached fence - 1) * 100`` rounded
to 2 places (ties to even), NULL when that fence is 0.  A bucket never
enters its own fences.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import bucket_start, count_likes, count_views, hour_minute, ratio, round_half_even
from ..functions.periods import since_yesterday, rows_between

FEED_PRODUCT = "Feednews"
MESSAGE_PRODUCT = "Messages"
FEED_METRICS = ["views", "likes", "active_users", "CTR"]
MESSAGE_METRICS = ["Active_users", "Messages"]


def feed_bucket_table(feed: DataFrame, keys: list[Column] | None = None) -> DataFrame:
    """Feed metrics per 15-minute bucket (and optional extra keys)."""
    keys = keys or []
    agg = (feed.groupBy(bucket_start("time").alias("period"), *keys)
           .agg(count_views().alias("views"), count_likes().alias("likes"),
                F.count_distinct("user_id").alias("active_users")))
    return agg.withColumn("ctr_pct", ratio(F.col("likes") * F.lit(100.0), "views"))


def message_bucket_table(messages: DataFrame) -> DataFrame:
    return (messages.groupBy(bucket_start("time").alias("period"))
            .agg(F.count_distinct("user_id").alias("active_users"),
                 F.count(F.lit(1)).alias("messages")))


def feed_buckets(feed: DataFrame, as_of) -> DataFrame:
    """Feed metrics per closed bucket since yesterday's midnight: views,
    likes, distinct active users and CTR percent.  Empty buckets have no row."""
    lo, hi = since_yesterday(as_of)
    t = feed_bucket_table(rows_between(feed, lo, hi))
    return t.select("period", hour_minute("period").alias("hm"), "views", "likes", "active_users", "ctr_pct")


def message_buckets(messages: DataFrame, as_of) -> DataFrame:
    """Messenger metrics per closed bucket since yesterday's midnight."""
    lo, hi = since_yesterday(as_of)
    t = message_bucket_table(rows_between(messages, lo, hi))
    return t.select("period", hour_minute("period").alias("hm"), "active_users", "messages")


def _long(df: DataFrame, product: str, pairs: list[tuple[str, str]], keys: list[str]) -> DataFrame:
    pieces = ", ".join(f"'{name}', cast(`{column}` as double)" for name, column in pairs)
    return df.select(F.lit(product).alias("product"), *keys, "period",
                     F.expr(f"stack({len(pairs)}, {pieces})").alias("metric", "value"))


def feed_series(buckets: DataFrame, keys: list[str] | None = None) -> DataFrame:
    pairs = [("views", "views"), ("likes", "likes"), ("active_users", "active_users"), ("CTR", "ctr_pct")]
    return _long(buckets, FEED_PRODUCT, pairs, keys or [])


def message_series(buckets: DataFrame) -> DataFrame:
    pairs = [("Active_users", "active_users"), ("Messages", "messages")]
    return _long(buckets, MESSAGE_PRODUCT, pairs, [])


def alert_series(feed: DataFrame, messages: DataFrame, lo, hi) -> DataFrame:
    """The six long series over rows with time in ``[lo, hi)``."""
    f = feed_series(feed_bucket_table(rows_between(feed, lo, hi)))
    m = message_series(message_bucket_table(rows_between(messages, lo, hi)))
    return f.unionByName(m).select("product", "metric", "period", "value")


def fences(n: int, value: str = "value", order: str = "period",
           series: list[str] | None = None, suffix: str = "") -> list[Column]:
    """Interpolated q25 and q75 of the n previous rows; NULL unless all n exist and are non-NULL."""
    series = series or ["product", "metric"]
    w = Window.partitionBy(*series).orderBy(order).rowsBetween(-n, -1)
    q = F.percentile(F.col(value), F.array(F.lit(0.25), F.lit(0.75))).over(w)
    complete = F.count(F.col(value)).over(w) == F.lit(n)
    q25 = F.when(complete, q[0])
    q75 = F.when(complete, q[1])
    return [q25.alias("q25" + suffix), q75.alias("q75" + suffix)]


def _score(df: DataFrame, a: float) -> DataFrame:
    iqr = F.col("q75") - F.col("q25")
    scored = df.withColumns({
        "iqr": iqr,
        "upper_border": F.col("q75") + F.lit(float(a)) * iqr,
        "lower_border": F.col("q25") - F.lit(float(a)) * iqr,
    })
    above = F.col("value") > F.col("upper_border")
    below = F.col("value") < F.col("lower_border")
    breached = F.when(above, F.col("upper_border")).when(below, F.col("lower_border"))
    return scored.withColumns({
        "is_anomaly": F.coalesce(above | below, F.lit(False)),
        "deviation_pct": round_half_even((ratio("value", breached) - F.lit(1.0)) * F.lit(100.0), 2),
    })


def iqr_scores_of(series: DataFrame, n: int = 5, a: float = 3.0, keys: list[str] | None = None) -> DataFrame:
    """Score every row of long series ``(keys..., period, value)``."""
    keys = keys or ["product", "metric"]
    with_q = series.select("*", *fences(n, series=keys))
    scored = _score(with_q, a)
    return scored.select(*keys, "period", "value", "q25", "q75", "iqr",
                         "upper_border", "lower_border", "is_anomaly", "deviation_pct")


def iqr_scores(feed: DataFrame, messages: DataFrame, as_of, n: int = 5, a: float = 3.0) -> DataFrame:
    """Fences, anomaly flag and deviation for every bucket of the six alert
    series since yesterday's midnight."""
    lo, hi = since_yesterday(as_of)
    return iqr_scores_of(alert_series(feed, messages, lo, hi), n, a)


def alert_text(product: Column, metric: Column, value: Column, deviation: Column, period: Column) -> Column:
    """Alert message: metric, product, current value and deviation."""
    value_text = F.when(value == F.floor(value), F.format_string("%,d", value.cast("long"))) \
        .otherwise(F.format_string("%,.2f", value))
    dev_text = F.coalesce(F.format_string("%+.2f%%", deviation), F.lit("n/a (zero fence)"))
    return F.format_string("Metric %s in product %s at %s: current value %s, deviation %s.",
                           metric, product, hour_minute(period), value_text, dev_text)


def latest_rows(scores: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Each series' row with the latest period."""
    keys = keys or ["product", "metric"]
    w = Window.partitionBy(*keys).orderBy(F.col("period").desc())
    return scores.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_alerts_of(scores: DataFrame) -> DataFrame:
    last = latest_rows(scores).where("is_anomaly")
    return last.select(
        F.concat_ws("_", "product", "metric").alias("alert_key"), "product", "metric", "period", "value",
        "deviation_pct",
        alert_text(F.col("product"), F.col("metric"), F.col("value"), F.col("deviation_pct"), F.col("period")).alias("text"))


def latest_alerts(feed: DataFrame, messages: DataFrame, as_of, n: int = 5, a: float = 3.0) -> DataFrame:
    """One alert per series whose most recent bucket is anomalous."""
    return latest_alerts_of(iqr_scores(feed, messages, as_of, n, a))


def alert_run_of(scores: DataFrame) -> DataFrame:
    last = latest_rows(scores).where("is_anomaly")
    return last.select(
        "product", "metric", "period", "value", "lower_border", "upper_border", "deviation_pct",
        alert_text(F.col("product"), F.col("metric"), F.col("value"), F.col("deviation_pct"), F.col("period")).alias("text"))


def alert_context_of(scores: DataFrame, points: int = 28) -> DataFrame:
    """Chart data for each alerting series: its latest ``points`` buckets.

    Whether a series alerts (its latest bucket is anomalous) is read from a
    window over the series itself, so one scoring pass serves both."""
    series = Window.partitionBy("product", "metric")
    ranked = scores.withColumn("pos", F.row_number().over(series.orderBy(F.col("period").desc())))
    alerting = F.max(F.when(F.col("pos") == 1, F.col("is_anomaly").cast("int"))).over(series)
    return (ranked.withColumn("_alerting", alerting)
            .where((F.col("_alerting") == 1) & (F.col("pos") <= points))
            .select("product", "metric", "period", F.col("pos").cast("int").alias("pos"),
                    hour_minute("period").alias("hm"), "value", "lower_border", "upper_border"))


def alert_context(feed: DataFrame, messages: DataFrame, as_of, n: int = 5, a: float = 3.0,
                  points: int = 28) -> DataFrame:
    return alert_context_of(iqr_scores(feed, messages, as_of, n, a), points)


def alert_backtest(feed: DataFrame, messages: DataFrame, start, end, n: int = 5, a: float = 3.0) -> DataFrame:
    """Every anomalous bucket of the six series over ``[start, end)``, with
    series running across day boundaries."""
    scores = iqr_scores_of(alert_series(feed, messages, start, end), n, a)
    return (scores.where("is_anomaly")
            .select("product", "metric", "period", "value", "lower_border", "upper_border", "deviation_pct"))


def alert_sweep(feed: DataFrame, messages: DataFrame, start, end,
                ns=(3, 5, 8, 12), multipliers=(1.5, 2.0, 3.0, 4.0)) -> DataFrame:
    """Alert counts per series for a grid of window lengths and multipliers.

    One window pass computes the quartiles for every n; the multiplier grid
    is applied with generators on the bucket rows, so the whole sweep is a
    single job over the bucket table."""
    series = alert_series(feed, messages, start, end)
    quartiles = []
    for n in ns:
        q25, q75 = fences(n, suffix=f"_{n}")
        quartiles += [q25, q75]
    with_q = series.select("*", *quartiles)
    per_n = F.array(*[F.struct(F.lit(int(n)).alias("n"), F.col(f"q25_{n}").alias("q25"),
                               F.col(f"q75_{n}").alias("q75")) for n in ns])
    exploded = (with_q.select("product", "metric", "value", F.explode(per_n).alias("w"))
                .select("product", "metric", "value", "w.n", "w.q25", "w.q75",
                        F.explode(F.array(*[F.lit(float(x)) for x in multipliers])).alias("a")))
    iqr = F.col("q75") - F.col("q25")
    upper = F.col("q75") + F.col("a") * iqr
    lower = F.col("q25") - F.col("a") * iqr
    defined = F.col("q25").isNotNull()
    return (exploded.groupBy("product", "metric", F.col("n").cast("int").alias("n"), "a")
            .agg(F.count_if(defined).alias("buckets"),
                 F.count_if(defined & ((F.col("value") > upper) | (F.col("value") < lower))).alias("alerts")))


def segment_alerts(feed: DataFrame, as_of, n: int = 5, a: float = 3.0, segment: str = "os") -> DataFrame:
    """The feed alert run separately per segment (OS by default; NULL as
    'unknown'): segments whose latest bucket breaks its fences."""
    lo, hi = since_yesterday(as_of)
    seg = F.coalesce(F.col(segment).cast("string"), F.lit("unknown")).alias(segment)
    buckets = feed_bucket_table(rows_between(feed, lo, hi), keys=[seg])
    series = feed_series(buckets, keys=[segment]).select(segment, "metric", "period", "value")
    scores = iqr_scores_of(series, n, a, keys=[segment, "metric"])
    last = latest_rows(scores, [segment, "metric"]).where("is_anomaly")
    return last.select(segment, "metric", "period", "value", "lower_border", "upper_border", "deviation_pct")

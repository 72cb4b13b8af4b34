"""Validation laws and export parsing on rows built here."""

import datetime as dt

from pyspark.sql import functions as F

from feedlens.operators import quality
from feedlens.sources.tables import EXPORT_LINES_SCHEMA, FEED_SCHEMA

T0 = dt.datetime(2024, 3, 5, 10, 0)
START, END = "2024-03-01", "2024-03-29"


def test_clean_and_rejects_partition_the_log(spark):
    # made-up rows with repeats, odd actions, an epoch time and non-ASCII text
    row = (T0, 1, 77, "view", None, None, "iOS", None, "ads")
    rows = [row] * 5 + [
        (T0, 2, 3, "View", 0, 20, "iOS", "Russia", "ads"),
        (T0, 3, 3, None, 0, 20, "iOS", "Russia", "ads"),
        (dt.datetime(1970, 1, 1), 4, 3, "view", 0, 20, "iOS", "Russia", "ads"),
        (dt.datetime(1970, 1, 1), 4, 3, "view", 0, 20, "iOS", "Russia", "ads"),
        (T0, 5, 3, "like", 1, 117, "ios", "Côte d'Ivoire", "Ads"),
    ]
    feed = spark.createDataFrame(rows, FEED_SCHEMA).repartition(3)
    clean = quality.feed_actions_clean(feed, START, END)
    rejects = quality.feed_actions_rejects(feed, START, END)
    assert clean.count() + rejects.count() == len(rows)
    assert clean.count() == clean.distinct().count() == 2
    reasons = {r["reason"]: r["count"] for r in rejects.groupBy("reason").count().collect()}
    assert reasons == {"repeat": 4, "bad_action": 2, "bad_time": 2}


def test_hot_repeated_row_spread_over_partitions(spark):
    row = (T0, 9, 9, "like", 0, 20, "iOS", "Russia", "ads")
    feed = spark.createDataFrame([row] * 1000, FEED_SCHEMA).repartition(8)
    assert quality.feed_actions_rejects(feed, START, END).count() == 999
    assert quality.feed_actions_clean(feed, START, END).count() == 1


def test_data_quality_counts(spark):
    rows = [(T0, 1, 1, "view", 0, 20, "iOS", "R", "ads")] * 3 + [(T0, 2, 1, "", None, 20, "iOS", "R", "ads")]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    msgs = spark.createDataFrame([(T0, 5, 5, 0, 1, "iOS", "R", "ads")],
                                 "time timestamp, user_id long, receiver_id long, gender int, age int, os string, "
                                 "country string, source string")
    got = {r.table_name: tuple(r)[2:] for r in quality.data_quality_daily(feed, msgs).collect()}
    assert got == {"feed_actions": (4, 2, 1, 1, 0), "message_actions": (1, 0, 0, 0, 1)}
GOOD = "2024-03-13\t2024-03-01\t101334\tKazakhstan\torganic\t3\t1\t0.33\t1.0\t1.0\t0\t0.0"


def _lines(spark, texts):
    return spark.createDataFrame([(1, i + 1, s) for i, s in enumerate(texts)], EXPORT_LINES_SCHEMA)


def test_a_row_with_very_many_copies_is_rejected_as_often(spark, monkeypatch):
    monkeypatch.setattr(quality, "COPIES_TOGETHER", 7)
    rows = spark.range(50).selectExpr("case when id < 30 then 1 when id < 45 then 2 when id = 45 then 3 end as x", "cast(null as string) as y")
    surplus = quality.count_copies(rows).withColumn("_n", F.col("_n") - 1)
    found = {r.x: r["count"] for r in quality.written_out(surplus, ["x", "y"]).groupBy("x").count().collect()}
    assert found == {1: 29, 2: 14, None: 3}

"""Error bounds of the approximate counts against exact counts (sf0.01)."""

import pytest
from pyspark.sql import functions as F

from feedlens.operators import activity, approx
from feedlens.sources.tables import read_feed, read_messages
from tests.helpers import sf_dir

AS_OF = "2024-03-28 12:00:00"
START, END = "2024-03-01", "2024-03-29"


@pytest.fixture(scope="module")
def logs(spark):
    d = sf_dir("0.01")
    return read_feed(spark, d), read_messages(spark, d)


def _check(pairs, rel=0.05, worst=0.10, share=0.95):
    assert pairs
    close = sum(1 for exact, est in pairs if abs(est - exact) <= rel * exact)
    assert close / len(pairs) >= share
    for exact, est in pairs:
        assert abs(est - exact) <= worst * max(exact, 1)
        if exact <= 10:
            assert est == exact


def test_correspondents_approx(logs):
    _, msgs = logs
    exact = activity.message_user_days(msgs, AS_OF, days=7)
    est = activity.correspondents_approx(msgs, AS_OF, days=7)
    j = exact.alias("e").join(est.alias("a"), ["day", "user_id"]).collect()
    assert len(j) == exact.count() == est.count()
    _check([(r[3], r[7]) for r in j] + [(r[5], r[9]) for r in j])


def test_approx_dau_daily(logs):
    feed, msgs = logs
    est = approx.approx_dau_daily(feed, msgs, START, END)
    f = feed.where((F.col("time") >= START) & (F.col("time") < END)).withColumn("day", F.to_date("time"))
    m = msgs.where((F.col("time") >= START) & (F.col("time") < END)).withColumn("day", F.to_date("time"))
    exact = (f.select("day", "user_id").unionByName(m.select("day", "user_id")).groupBy("day")
             .agg(F.count_distinct("user_id").alias("any_exact")))
    rows = est.join(exact, "day").collect()
    _check([(r.any_exact, r.any_users) for r in rows])


def test_approx_post_reach(logs):
    feed, _ = logs
    est = approx.approx_post_reach(feed, START, END)
    views = feed.where((F.col("time") >= START) & (F.col("time") < END) & (F.col("action") == "view"))
    exact = views.groupBy("post_id").agg(F.count_distinct("user_id").alias("exact"), F.count("*").alias("v"))
    rows = est.join(exact, "post_id").collect()
    assert len(rows) == exact.count() == est.count()
    assert all(r.views == r.v for r in rows)
    _check([(r.exact, r.viewers) for r in rows])


def test_approx_top_posts(logs):
    feed, _ = logs
    views = feed.where((F.col("time") >= START) & (F.col("time") < END) & (F.col("action") == "view"))
    total = views.count()
    exact = {r.post_id: r["count"] for r in views.groupBy("post_id").count().collect()}
    got = {r.post_id: r.est_views for r in approx.approx_top_posts(feed, START, END, 0.01).collect()}
    assert {p for p, v in exact.items() if v >= 0.01 * total} <= set(got)
    assert all(exact[p] >= 0.005 * total and abs(v - exact[p]) <= 0.001 * total for p, v in got.items())
    assert 77 in got


def test_approx_quantiles_rank_error(logs):
    feed, msgs = logs
    out = approx.approx_user_activity_quantiles(feed, msgs, START, END).collect()
    f = feed.where((F.col("time") >= START) & (F.col("time") < END))
    x = (f.groupBy(F.to_date("time").alias("day"), "user_id").agg(F.count_if(F.col("action") == "view").alias("x")))
    per_day = {}
    for r in x.collect():
        per_day.setdefault(r.day, []).append(r.x)
    assert len(out) == 3 * len(per_day)
    for r in out:
        vals = sorted(per_day[r.day])
        n = len(vals)
        lo = sum(1 for v in vals if v < r.views_q)
        hi = sum(1 for v in vals if v <= r.views_q)
        assert lo - 0.01 * n <= r.q * n <= hi + 0.01 * n

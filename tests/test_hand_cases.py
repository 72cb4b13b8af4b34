"""Hand-worked cases with small rows built here, including odd rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from feedlens.functions.expressions import round_half_even
from feedlens.operators import activity, anomaly, reports
from feedlens.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA

DAY = dt.datetime(2024, 1, 25)
AS_OF = "2024-01-26 12:00:00"


def t(h, m=0, s=0, day=DAY):
    return day + dt.timedelta(hours=h, minutes=m, seconds=s)


@pytest.fixture(scope="module")
def day_logs(spark):
    # made-up rows for the test: users 1-4 act on 2024-01-25; user 5 only receives
    feed = [
        (t(1), 1, 10, "view", 0, 20, "iOS", "Russia", "ads"),
        (t(2), 1, 11, "view", 0, 20, "iOS", "Russia", "ads"),
        (t(3), 1, 10, "like", 0, 20, "iOS", "Russia", "ads"),
        (t(4), 2, 10, "view", 1, 30, "Android", "Russia", "organic"),
        (t(5), 4, 10, "view", 0, 20, "Android", "Other", "organic"),
        (t(6), 4, 11, "view", 0, 20, "Android", "Other", "organic"),
        (t(7), 4, 12, "view", 0, 20, "Android", "Other", "organic"),
        (t(8), 4, 12, "like", 0, 20, "Android", "Other", "organic"),
        (t(9), 4, 12, "share", 0, 20, "Android", "Other", "organic"),
        (t(1, day=DAY - dt.timedelta(days=1)), 4, 12, "view", 0, 20, "Android", "Other", "organic"),
    ]
    msgs = [
        (t(1, 30), 1, 2, 0, 20, "iOS", "Russia", "ads"),
        (t(2, 30), 1, 5, 0, 20, "iOS", "Russia", "ads"),
        (t(3, 30), 2, 1, 1, 30, "Android", "Russia", "organic"),
        (t(4, 30), 2, 1, 1, 30, "Android", "Russia", "organic"),
        (t(5, 30), 3, 1, 1, 40, "iOS", "Other", "ads"),
    ]
    return spark.createDataFrame(feed, FEED_SCHEMA), spark.createDataFrame(msgs, MESSAGE_SCHEMA)


def _by_value(df, dimension):
    return {r["dimension_value"]: tuple(r[c] for c in ["views", "likes", "messages_received", "messages_sent",
                                                       "users_received", "users_sent"])
            for r in df.where(F.col("dimension") == dimension).collect()}


def test_daily_kpis_and_empty_day(spark, day_logs):
    feed, _ = day_logs
    row = activity.daily_kpis(feed, AS_OF).collect()[0]
    assert (row.dau, row.views, row.likes, row.ctr) == (3, 6, 2, 0.333)
    empty = activity.daily_kpis(feed, "2030-01-01 00:00:00").collect()
    assert [tuple(r) for r in empty] == [(dt.date(2029, 12, 31), 0, 0, 0, None)]


def test_app_summary_case(day_logs):
    feed, msgs = day_logs
    row = reports.app_summary(activity.app_user_days(feed, msgs, AS_OF)).collect()[0]
    assert row.day == dt.date(2024, 1, 25)
    assert (row.dau, row.views, row.likes, row.messages) == (3, 6, 2, 4)
    assert round(row.mean_user_ctr, 4) == 0.2767
    assert row.mean_views == 2.0 and row.mean_likes == 1.0
    assert round(row.mean_messages, 2) == 1.33
    assert (row.share_russia, row.share_ads, row.share_organic, row.share_messaging, row.share_read_only) == \
        (0.6667, 0.3333, 0.6667, 0.6667, 0.3333)


def test_changing_attributes(spark):
    # made-up rows: one user whose os text changes within the day
    rows = [(t(1), 7, 1, "view", 0, 20, "iOS", "Russia", "ads"), (t(2), 7, 1, "view", 0, 20, "iOS ", "Russia", "ads")]
    msgs = [(t(3, i), 7, 8, 0, 20, "iOS", "Russia", "ads") for i in range(3)]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    m = spark.createDataFrame(msgs, MESSAGE_SCHEMA)
    compat = activity.app_user_days_compat(feed, m, AS_OF)
    assert compat.count() == 2 and compat.agg(F.sum("messages")).collect()[0][0] == 6
    default = activity.app_user_days(feed, m, AS_OF).collect()
    assert len(default) == 1 and default[0].messages == 3


FENCE_CASES = [
    ([10, 12, 11, 13, 9], 19, (4.0, 18.0), True, 5.56),
    ([10, 12, 11, 13, 9], 18, (4.0, 18.0), False, None),
    ([10, 12, 11, 13, 9], 3, (4.0, 18.0), True, -25.0),
    ([10, 12, 11, 13, 9], None, (4.0, 18.0), False, None),
    ([5, 5, 5, 5, 5], 6, (5.0, 5.0), True, 20.0),
    ([0, 0, 0, 0, 0], 1, (0.0, 0.0), True, None),
    ([10, 12, 11, 13], 99, (None, None), False, None),
    ([10, 12, None, 13, 9], 99, (None, None), False, None),
]


@pytest.mark.parametrize("history,current,fence,anomalous,deviation", FENCE_CASES)
def test_fences(spark, history, current, fence, anomalous, deviation):
    values = history + [current]
    base = dt.datetime(2024, 1, 25)
    rows = [("P", "m", base + dt.timedelta(minutes=15 * i), None if v is None else float(v)) for i, v in enumerate(values)]
    series = spark.createDataFrame(rows, "product string, metric string, period timestamp, value double")
    last = anomaly.iqr_scores_of(series).orderBy(F.col("period").desc()).first()
    assert (last.lower_border, last.upper_border) == fence
    assert last.is_anomaly is anomalous
    assert last.deviation_pct == deviation


def test_interpolated_quartiles(spark):
    base = dt.datetime(2024, 1, 25)
    rows = [("P", "m", base + dt.timedelta(minutes=15 * i), float(v)) for i, v in enumerate([1, 2, 3, 4, 100])]
    series = spark.createDataFrame(rows, "product string, metric string, period timestamp, value double")
    last = anomaly.iqr_scores_of(series, n=4).orderBy(F.col("period").desc()).first()
    assert (last.q25, last.q75) == (1.75, 3.25)


def test_bucket_bounds(spark):
    rows = [(dt.datetime(2024, 1, 26, 11, 59, 59), 1, 1, "view", 0, 20, "iOS", "R", "ads"),
            (dt.datetime(2024, 1, 26, 12, 0, 0), 2, 1, "view", 0, 20, "iOS", "R", "ads"),
            (dt.datetime(2024, 1, 24, 23, 59, 59), 3, 1, "view", 0, 20, "iOS", "R", "ads"),
            (dt.datetime(2024, 1, 25, 0, 0, 0), 4, 1, "like", 0, 20, "iOS", "R", "ads")]
    feed = spark.createDataFrame(rows, FEED_SCHEMA)
    got = {r.hm: (r.views, r.likes, r.ctr_pct) for r in anomaly.feed_buckets(feed, "2024-01-26 12:07:00").collect()}
    assert got == {"11:45": (1, 0, 0.0), "00:00": (0, 1, None)}


def test_round_half_even(spark):
    df = spark.createDataFrame([(1 / 8,), (3 / 8,), (23 / 40,), (None,)], "x double")
    assert [r[0] for r in df.select(round_half_even("x", 2)).collect()] == [0.12, 0.38, 0.57, None]


WEEKS = [
    (dt.date(2024, 1, 25), (dt.date(2024, 1, 15), dt.date(2024, 1, 18)), (dt.date(2024, 1, 22), dt.date(2024, 1, 25))),
    (dt.date(2024, 1, 22), (dt.date(2024, 1, 15), dt.date(2024, 1, 15)), (dt.date(2024, 1, 22), dt.date(2024, 1, 22))),
    (dt.date(2024, 1, 21), (dt.date(2024, 1, 8), dt.date(2024, 1, 14)), (dt.date(2024, 1, 15), dt.date(2024, 1, 21))),
    (dt.date(2025, 1, 1), (dt.date(2024, 12, 23), dt.date(2024, 12, 25)), (dt.date(2024, 12, 30), dt.date(2025, 1, 1))),
]


@pytest.mark.parametrize("latest,prev,this", WEEKS)
def test_aligned_weeks(spark, latest, prev, this):
    days = [latest - dt.timedelta(days=i) for i in range(15)]
    rows = [(d, 1, 0, None, None, None, 0, 0.0) for d in days]
    ud = spark.createDataFrame(rows, "day date, views long, likes long, ctr double, views_per_user double, "
                                     "likes_per_user double, messages long, messages_per_user double")
    out = {r.label: r.active_user_days for r in reports.week_over_week(ud).collect()}
    assert out["Previous_week"] == (prev[1] - prev[0]).days + 1
    assert out["This_week"] == (this[1] - this[0]).days + 1
    assert out["Difference"] == out["This_week"] - out["Previous_week"]


def test_missing_previous_week(spark):
    rows = [(dt.date(2024, 1, 25), 2, 1, 0.5, 2.0, 1.0, 0, 0.0)]
    ud = spark.createDataFrame(rows, "day date, views long, likes long, ctr double, views_per_user double, "
                                     "likes_per_user double, messages long, messages_per_user double")
    out = {r.label: r for r in reports.week_over_week(ud).collect()}
    assert [r.ordinal for r in sorted(out.values(), key=lambda r: r.ordinal)] == [1, 2, 3]
    assert out["Previous_week"].views is None and out["Difference"].views is None
    assert out["This_week"].views == 2.0
    pct = {r.metric: r.pct_change for r in reports.week_over_week_pct(reports.week_over_week(ud)).collect()}
    assert all(v is None for v in pct.values()) and len(pct) == 8


def test_message_user_days_self_and_repeats(spark):
    # made-up rows: a self-message, a repeated row and a receive-only user
    rows = [(t(1), 1, 1, 0, 20, "iOS", "R", "ads"), (t(2), 1, 2, 0, 20, "iOS", "R", "ads"),
            (t(2), 1, 2, 0, 20, "iOS", "R", "ads")]
    m = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    got = {r.user_id: tuple(r)[2:] for r in activity.message_user_days(m, AS_OF).collect()}
    assert got == {1: (3, 2, 1, 1), 2: (0, 0, 2, 1)}

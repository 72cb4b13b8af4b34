"""Jobs without reference SQL, checked against brute-force pandas versions."""

import pandas as pd
import pytest

from feedlens.plans import jobs
from feedlens.sources.tables import read_feed, read_messages
from tests.helpers import sf_dir

AS_OF = "2024-03-28 12:00:00"
D = pd.Timestamp("2024-03-27")


@pytest.fixture(scope="module")
def frames(spark):
    d = sf_dir("0.01")
    feed = read_feed(spark, d).toPandas()
    msgs = read_messages(spark, d).toPandas()
    for df in (feed, msgs):
        df["time"] = pd.to_datetime(df["time"]).dt.tz_localize(None) if getattr(df["time"].dt, "tz", None) is None \
            else df["time"].dt.tz_convert("UTC").dt.tz_localize(None)
        df["day"] = df["time"].dt.normalize()
    return feed, msgs


def test_message_user_days_compat_brute_force(spark, frames):
    _, msgs = frames
    m = msgs[msgs["day"] == D].copy()
    keys = ["gender", "age", "os"]
    sent = (m.groupby(["user_id"] + keys, dropna=False)
            .agg(messages_sent=("receiver_id", "size"), users_sent=("receiver_id", "nunique")).reset_index())
    rec = (m.groupby(["receiver_id"] + keys, dropna=False)
           .agg(messages_received=("user_id", "size"), users_received=("user_id", "nunique")).reset_index()
           .rename(columns={"receiver_id": "user_id"}).drop(columns=keys))
    joined = sent.merge(rec, on="user_id", how="outer", indicator=True)
    right_only = joined["_merge"] == "right_only"
    joined.loc[right_only, "gender"] = 0
    joined.loc[right_only, "age"] = 0
    joined.loc[right_only, "os"] = ""
    expected = [(int(r.user_id), None if pd.isna(r.gender) else int(r.gender), None if pd.isna(r.age) else int(r.age),
                 None if pd.isna(r.os) else r.os,
                 int(0 if pd.isna(r.messages_received) else r.messages_received),
                 int(0 if pd.isna(r.messages_sent) else r.messages_sent),
                 int(0 if pd.isna(r.users_received) else r.users_received),
                 int(0 if pd.isna(r.users_sent) else r.users_sent)) for r in joined.itertuples()]
    got = jobs.message_user_days_compat(spark, sf_dir("0.01"), AS_OF).drop("event_date").collect()
    assert sorted(expected, key=str) == sorted([tuple(r) for r in got], key=str)


def test_compat_slices_brute_force(spark, frames):
    feed, msgs = frames
    keys = ["gender", "age", "os"]
    f = feed[feed["day"] == D]
    m = msgs[msgs["day"] == D]
    fud = (f.assign(v=(f["action"] == "view").astype(int), l=(f["action"] == "like").astype(int))
           .groupby(["user_id"] + keys, dropna=False).agg(views=("v", "sum"), likes=("l", "sum")).reset_index())
    sent = (m.groupby(["user_id"] + keys, dropna=False)
            .agg(messages_sent=("receiver_id", "size"), users_sent=("receiver_id", "nunique")).reset_index())
    rec = (m.groupby(["receiver_id"] + keys, dropna=False)
           .agg(messages_received=("user_id", "size"), users_received=("user_id", "nunique")).reset_index()
           .rename(columns={"receiver_id": "user_id"}).drop(columns=keys))
    messenger = sent.merge(rec, on="user_id", how="left").fillna({"messages_received": 0, "users_received": 0})
    full = fud.merge(messenger, on=["user_id"] + keys, how="outer").dropna()
    measures = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]
    expected = {}
    for dim in keys:
        for value, g in full.groupby(dim):
            text = str(int(value)) if dim != "os" else value
            expected[(dim, text)] = tuple(int(g[c].sum()) for c in measures)
    got = {(r.dimension, r.dimension_value): tuple(r[c] for c in measures)
           for r in jobs.dimension_slices_compat(spark, sf_dir("0.01"), AS_OF).collect()}
    assert got == expected
    etl = {(r.dimension, r.dimension_value): tuple(r[c] for c in measures)
           for r in jobs.daily_slice_etl_compat(spark, sf_dir("0.01"), AS_OF).collect()}
    assert etl == expected


def test_app_user_days_compat_brute_force(spark, frames):
    feed, msgs = frames
    lo, hi = pd.Timestamp("2024-03-13"), pd.Timestamp("2024-03-28")
    f = feed[(feed["time"] >= lo) & (feed["time"] < hi)]
    m = msgs[(msgs["time"] >= lo) & (msgs["time"] < hi)]
    keys = ["day", "user_id", "os", "gender", "country", "source"]
    fa = (f.assign(v=(f["action"] == "view").astype(int), l=(f["action"] == "like").astype(int))
          .groupby(keys, dropna=False).agg(views=("v", "sum"), likes=("l", "sum")).reset_index())
    ma = (m.groupby(["day", "user_id", "country", "source"], dropna=False).size().rename("messages").reset_index()
          .drop(columns=["country", "source"]))
    j = fa.merge(ma, on=["day", "user_id"], how="left")
    expected = sorted((r.day.date(), int(r.user_id), int(r.views), int(r.likes),
                       int(0 if pd.isna(r.messages) else r.messages)) for r in j.itertuples())
    got = sorted((r.day, r.user_id, r.views, r.likes, r.messages)
                 for r in jobs.app_user_days_compat(spark, sf_dir("0.01"), AS_OF).collect())
    assert got == expected


def test_latest_alerts_are_last_scored_rows(spark):
    d = sf_dir("0.01")
    scores = jobs.iqr_scores(spark, d, AS_OF).toPandas()
    last = scores.sort_values("period").groupby(["product", "metric"]).tail(1)
    expected = sorted((r.product + "_" + r.metric, r.value) for r in last.itertuples() if r.is_anomaly)
    got = sorted((r.alert_key, r.value) for r in jobs.latest_alerts(spark, d, AS_OF).collect())
    assert got == expected and got
    run = jobs.alert_run(spark, d, AS_OF).collect()
    assert sorted((r.product + "_" + r.metric, r.value) for r in run) == expected
    assert all(r.metric in r.text and r.product in r.text and "%" in r.text for r in run)


def test_reports_match_their_kpis(spark):
    d = sf_dir("0.01")
    report = jobs.feed_daily_report(spark, d, AS_OF).collect()[0]
    kpis = jobs.daily_kpis(spark, d, AS_OF).collect()[0]
    assert (report.report_date, report.dau, report.views, report.likes, report.ctr) == tuple(kpis)
    assert f"{report.dau:,}" in report.text and "2024-03-21 to 2024-03-27" in report.text
    app = jobs.app_daily_report(spark, d, AS_OF).collect()[0]
    summary = jobs.app_summary(spark, d, AS_OF).collect()[0]
    assert tuple(app)[:-1] == tuple(summary)
    assert f"{summary.dau:,}" in app.text and f"{summary.share_russia * 100:.2f}%" in app.text


def test_segment_alerts_cover_each_os(spark):
    d = sf_dir("0.01")
    rows = jobs.segment_alerts(spark, d, AS_OF).collect()
    feed = read_feed(spark, d)
    oses = {r[0] if r[0] is not None else "unknown" for r in feed.select("os").distinct().collect()}
    assert {r.os for r in rows} <= oses
    assert all(r.value > r.upper_border or r.value < r.lower_border for r in rows)

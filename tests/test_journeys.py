"""Hand-worked visits, weekly flows, profile periods, outages and alert drivers (made-up rows)."""

import datetime as dt

import pytest

from feedlens.operators import alert_causes, anomaly, journeys
from feedlens.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA, SENT_ALERTS_SCHEMA, read_table
from tests.helpers import sf_dir, spark_rows

START, END = "2024-03-01", "2024-03-29"


def at(text):
    return dt.datetime.fromisoformat(f"2024-03-{text}")


def feed(spark, rows):
    """Rows (time, user, action, gender, ...); the remaining attributes are filled up."""
    rest = (1, 30, "iOS", "Chile", "ads")
    return spark.createDataFrame([(r[0], r[1], 1, r[2], *r[3:], *rest[len(r) - 3:]) for r in rows], FEED_SCHEMA)


def messages(spark, rows):
    return spark.createDataFrame([(t, u, 9, 1, 30, "iOS", "Chile", "ads") for t, u in rows], MESSAGE_SCHEMA)


def test_a_pause_of_exactly_the_gap_continues_a_session(spark):
    acts = feed(spark, [(at("05 23:50"), 1, "view"), (at("06 00:20"), 1, "like"), (at("06 00:50:00.000001"), 1, "share"), (at("06 00:20"), 2, None)])
    sent = messages(spark, [(at("06 00:05"), 1), (at("06 01:20:00.000001"), 1), (at("06 01:20:00.000001"), 1), (at("29 00:00"), 1)])
    found = sorted(spark_rows(journeys.user_sessions(acts, sent, START, END)))
    assert found == [(1, at("05 23:50"), at("06 00:20"), 1, 1, 1), (1, at("06 00:50:00.000001"), at("06 01:20:00.000001"), 0, 0, 2),
                     (2, at("06 00:20"), at("06 00:20"), 0, 0, 0)]
    longer = spark_rows(journeys.user_sessions(acts, sent, START, END, gap=31))
    assert len(longer) == 2


def test_sessions_hold_every_message(spark):
    logs = [read_table(spark, sf_dir("0.001"), name) for name in ("feed_actions", "message_actions")]
    sessions = journeys.user_sessions(*logs, START, END)
    assert sessions.groupBy().sum("messages").first()[0] == logs[1].where(f"time >= '{START}' and time < '{END}'").count()


def test_weekly_flow_over_an_empty_week(spark):
    # weeks from the 4th, 11th, 18th and 25th; nobody is there in the third
    days = {1: [4, 10, 11], 2: [4, 25], 3: [11, 31], 4: [26]}
    found = sorted(spark_rows(journeys.audience_flow_weekly(feed(spark, [(at(f"{d:02} 12:00"), u, None) for u, ds in days.items() for d in ds]), START, "2024-04-01")))
    assert [r[1:] for r in found] == [(2, 2, 0, 0, 0), (2, 1, 1, 0, 1), (0, 0, 0, 0, 2), (3, 1, 0, 2, 0)]
    assert [r[0].day for r in found] == [4, 11, 18, 25]
    gap = sorted(spark_rows(journeys.audience_flow_weekly(feed(spark, [(at("04 12:00"), 1, None), (at("28 12:00"), 1, None)]), START, END)))
    assert [r[1:] for r in gap] == [(1, 1, 0, 0, 0), (0, 0, 0, 0, 1), (0, 0, 0, 0, 0), (1, 0, 0, 1, 0)]
    assert journeys.audience_flow_weekly(feed(spark, []), START, END).count() == 0


def test_profile_periods(spark):
    rows = [(at("05 10:00"), 1, None, 1, None), (at("05 11:00"), 1, None, 1, None), (at("05 12:00"), 1, None, 0, 20), (at("05 12:00"), 1, None, 1, 20),
            (at("05 13:00"), 1, None, 1, None)]
    found = sorted(spark_rows(journeys.user_profile_history(feed(spark, rows + rows[:1]), messages(spark, []), START, END)), key=lambda r: r[1])
    assert [r[1:5] for r in found] == [(at("05 10:00"), at("05 12:00"), 1, None), (at("05 12:00"), at("05 13:00"), 1, 20), (at("05 13:00"), None, 1, None)]


def test_funnel_steps_are_strictly_later_and_in_time(spark):
    rows = [(at("05 10:00"), 1, "view", 1, 30, "iOS", "Chile", None), (at("05 10:00"), 1, "view", 1, 30, "iOS", "Chile", "organic"), (at("05 10:00"), 1, "like"), (at("05 13:00"), 1, "like"),
            (at("05 10:00"), 2, "view", 1, 30, "iOS", "Chile", "organic"), (at("12 10:00"), 2, "like"), (at("05 11:00"), 3, "like")]
    sent = messages(spark, [(at("05 13:00"), 1), (at("12 09:59"), 1), (at("05 13:00"), 2)])
    (row,) = spark_rows(journeys.new_user_funnel(feed(spark, rows), sent, START, END))
    assert row == (at("05 10:00").date(), "organic", 2, 1, 1, 3.0)


def test_replies(spark):
    # one message after another between users 1 and 2, and one of user 3 to themselves
    sent = [("05 10:00", 1, 2), ("05 10:10", 1, 2), ("05 10:10", 2, 1), ("05 10:30", 2, 1), ("05 11:30", 1, 2), ("12 11:30", 2, 1), ("05 12:00", 3, 3)]
    log = spark.createDataFrame([(at(t), u, v, 1, 30, "iOS", "Chile", "ads") for t, u, v in sent], MESSAGE_SCHEMA)
    assert sorted(spark_rows(journeys.message_replies(log, START, END))) == [
        (at("05 00:00").date(), 5, 5, 1.0, 60.0), (at("12 00:00").date(), 1, 0, 0.0, None)]
    assert sorted(spark_rows(journeys.message_replies(log, START, END, within=1 / 24)))[0] == (at("05 00:00").date(), 5, 3, 0.6, 20.0)


def test_outages_at_the_edges_and_without_rows(spark):
    acts = feed(spark, [(at("09 00:20"), 1, None), (at("09 00:50"), 1, None), (at("02 00:00"), 2, None), (at("02 00:14"), 2, None), (at("02 00:35"), 2, None)])
    found = sorted(spark_rows(alert_causes.traffic_outages(acts, messages(spark, []), "2024-03-09", "2024-03-09 01:15")))
    assert found == [("Feednews", at("09 00:00"), at("09 00:15"), 1, 2), ("Feednews", at("09 00:30"), at("09 00:45"), 1, 1), ("Feednews", at("09 01:00"), at("09 01:15"), 1, 0),
                     ("Messages", at("09 00:00"), at("09 01:15"), 5, 0)]


@pytest.fixture
def burst(spark):
    """Five quiet buckets with one view by each of two users, then eight views by one and a like."""
    rows = [(at(f"05 {10 + q // 4}:{q % 4 * 15:02}"), u, "view", u) for q in range(5) for u in (0, 1)]
    rows += [(at("05 11:16"), 0, "view", 0)] * 8 + [(at("05 11:17"), 7, "like", None)]
    return feed(spark, rows), messages(spark, [])


def test_drivers_of_a_burst(burst):
    found = {(r.metric, r.dimension, r.dimension_value): (r.value, r.baseline, r.change) for r in alert_causes.alert_drivers(*burst, START, END).collect()}
    assert found["views", "gender", "0"] == (8.0, 1.0, 7.0)
    assert found["views", "gender", "1"] == (0.0, 1.0, -1.0)
    assert found["likes", "gender", "unknown"] == (1.0, 0.0, 1.0)
    assert found["CTR", "gender", "unknown"] == (None, None, None)
    assert found["CTR", "os", "iOS"] == (12.5, 0.0, 12.5)


def test_drivers_add_up_to_their_alerts(spark):
    logs = [read_table(spark, sf_dir("0.01"), name) for name in ("feed_actions", "message_actions")]
    alerts = {tuple(r[:3]): r.value for r in anomaly.alert_backtest(*logs, START, END).collect()}
    sums = alert_causes.alert_drivers(*logs, START, END).groupBy("product", "metric", "period", "dimension").sum("value").collect()
    assert len(sums) == 5 * len(alerts) > 0
    assert all(r[4] == alerts[tuple(r[:3])] for r in sums if r.metric in ("views", "likes", "Messages"))


def test_audit_of_deliveries(spark, burst):
    sent = [(i, p, m, t, t, "") for i, (p, m, t) in enumerate([("Feednews", "views", at("05 11:15"))] * 2 + [("Feednews", "likes", at("05 10:00")), ("Other", "x", at("05 10:00"))])]
    found = {(r.product, r.metric): tuple(r[3:6]) for r in alert_causes.alert_audit(*burst, spark.createDataFrame(sent, SENT_ALERTS_SCHEMA), START, END).collect()
             if (r.metric, r.period) != ("likes", at("05 11:15"))}
    assert found == {("Feednews", "views"): ("confirmed", 2, 8.0), ("Feednews", "likes"): ("unfounded", 1, 0.0), ("Other", "x"): ("unfounded", 1, None), ("Feednews", "CTR"): ("missed", 0, 12.5)}

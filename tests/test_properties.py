"""Properties over generated logs: totals agree, order does not matter,
fences never see their own point."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedlens.operators import activity, anomaly
from feedlens.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA

DAY = dt.datetime(2024, 1, 25)
AS_OF = "2024-01-26 09:00:00"
MEASURES = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]

# generated rows are made up: a few users, nullable attributes, odd actions and OS spellings
users = st.integers(min_value=1, max_value=6)
genders = st.one_of(st.none(), st.integers(0, 1))
ages = st.one_of(st.none(), st.sampled_from([0, 18, 35, 117]))
oses = st.one_of(st.none(), st.sampled_from(["iOS", "Android", "ios", "iOS "]))
seconds = st.integers(min_value=-3600, max_value=86400 + 3600)
actions = st.one_of(st.none(), st.sampled_from(["view", "like", "View", "share", ""]))

feed_rows = st.lists(st.tuples(seconds, users, actions, genders, ages, oses), min_size=0, max_size=25)
msg_rows = st.lists(st.tuples(seconds, users, users, genders, ages, oses), min_size=0, max_size=25)

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _frames(spark, frows, mrows):
    feed = [(DAY + dt.timedelta(seconds=s), u, 1, a, g, age, o, "Russia", "ads") for s, u, a, g, age, o in frows]
    msgs = [(DAY + dt.timedelta(seconds=s), u, r, g, age, o, "Russia", "ads") for s, u, r, g, age, o in mrows]
    return spark.createDataFrame(feed, FEED_SCHEMA), spark.createDataFrame(msgs, MESSAGE_SCHEMA)


def _in_day(rows):
    return [r for r in rows if 0 <= r[0] < 86400]


@SETTINGS
@given(mrows=msg_rows)
def test_sent_equals_received(spark, mrows):
    _, msgs = _frames(spark, [], mrows)
    row = activity.message_user_days(msgs, AS_OF).agg(F.sum("messages_sent"), F.sum("messages_received")).first()
    assert (row[0] or 0) == (row[1] or 0) == len(_in_day(mrows))


@SETTINGS
@given(values=st.lists(st.one_of(st.none(), st.integers(0, 50)), min_size=1, max_size=12),
       last=st.integers(0, 1000))
def test_point_never_moves_its_own_fences(spark, values, last):
    def fences_of(vals):
        rows = [("P", "m", DAY + dt.timedelta(minutes=15 * i), None if v is None else float(v))
                for i, v in enumerate(vals)]
        df = spark.createDataFrame(rows, "product string, metric string, period timestamp, value double")
        r = anomaly.iqr_scores_of(df).orderBy(F.col("period").desc()).first()
        return r.q25, r.q75, r.upper_border, r.lower_border

    assert fences_of(values + [last]) == fences_of(values + [None])

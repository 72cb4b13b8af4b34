"""Erased users, flooding accounts and the learned risk of staying away. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from feedlens.operators.churn import churn_risk
from feedlens.plans import jobs
from feedlens.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA, SCHEMAS, read_table
from feedlens.sources.versions import SnapshotTable, VersionedTable
from tests.helpers import sf_dir
from tests.test_streaming import _write

T0 = dt.datetime(2024, 3, 5, 10, 0)


def _feed(user, time):
    return (time, user, 1, "view", 0, 20, "iOS", "R", "ads")


def _message(user, receiver, time=T0):
    return (time, user, receiver, 0, 20, "iOS", "R", "ads")


def test_erasure_removes_every_row_that_names_a_user(spark, tmp_path):
    source, root = str(tmp_path / "in"), str(tmp_path / "out")
    _write(spark, source, "feed_actions", [_feed(7, T0), _feed(7, dt.datetime(1970, 1, 1)), _feed(8, T0), _feed(8, T0)], FEED_SCHEMA)
    _write(spark, source, "message_actions", [_message(7, 7), _message(7, 9), _message(8, 7), _message(8, 8)], MESSAGE_SCHEMA)
    lines = ["day\tmonth\tuser_id", "2024-03-05\tx\t7", "2024-03-05\tx\t -7 \tR", "2024-03-05\tx\t77", "7\t7", "", None]
    spark.createDataFrame([(1, i, line) for i, line in enumerate(lines)], SCHEMAS["export_lines"]).write.parquet(f"{source}/export_lines.parquet")
    clean, quarantine = str(tmp_path / "clean"), str(tmp_path / "quarantine")
    jobs.feed_actions_clean(spark, source, path=clean)
    jobs.export_user_days(spark, source, quarantine_path=quarantine)

    ids = [9, 7, None, 7, 5]
    found = {(r.user_id, r.table_name): r.rows_erased for r in
             jobs.user_erasure(spark, source, ids, root, feed_clean_path=clean, quarantine_path=quarantine).collect()}
    assert found == {(7, "feed_actions"): 2, (7, "message_actions"): 3, (7, "export_lines"): 2, (9, "feed_actions"): 0, (9, "message_actions"): 1,
                     (9, "export_lines"): 0, (5, "feed_actions"): 0, (5, "message_actions"): 0, (5, "export_lines"): 0}
    assert [r.user_id for r in read_table(spark, root, "feed_actions").collect()] == [8, 8]
    assert [(r.user_id, r.receiver_id) for r in read_table(spark, root, "message_actions").collect()] == [(8, 8)]
    left = [r.line for r in read_table(spark, root, "export_lines").orderBy("line_no").collect()]
    assert left == [lines[0], *lines[3:]]
    clean_schema = T.StructType([*FEED_SCHEMA.fields, T.StructField("event_date", T.DateType())])
    assert {r.user_id for r in VersionedTable(spark, clean, clean_schema, "event_date").read().collect()} == {8}
    held = SnapshotTable(spark, quarantine, SCHEMAS["export_lines"]).read()
    assert sorted(r.line for r in held.collect()) == sorted([lines[0], lines[3], lines[4]])

    again = jobs.user_erasure(spark, root, ids, root).collect()
    assert len(again) == 9 and {r.rows_erased for r in again} == {0}


def test_floods_do_not_depend_on_arrival(spark, tmp_path):
    second = dt.timedelta(seconds=1)
    # user 1 acts three times in ten minutes over midnight, user 2 in exactly ten minutes, which is not within them
    night = dt.datetime(2024, 3, 6)
    rows = [_feed(1, night - 300 * second), _feed(1, night - second), _feed(2, T0), _feed(2, T0 + 300 * second), _feed(2, T0 + 600 * second)]
    source, root = str(tmp_path / "in"), str(tmp_path / "out")
    _write(spark, source, "feed_actions_a", rows, FEED_SCHEMA)
    _write(spark, source, "message_actions_a", [_message(3, 2, T0 + second)], MESSAGE_SCHEMA)
    run = lambda: [tuple(r) for r in jobs.stream_account_floods(spark, source, limit=2, root=root).collect()]
    assert run() == []
    _write(spark, source, "message_actions_b", [_message(1, 5, night + 299 * second)], MESSAGE_SCHEMA)
    assert run() == [(1, night + 299 * second, 3)]
    _write(spark, source, "feed_actions_c", [_feed(1, night - 2 * second), _feed(1, night - 2 * second)], FEED_SCHEMA)
    assert run() == run() == [(1, night - 2 * second, 5)]


def test_churn_risk_ranks_and_is_calibrated(spark):
    """The last week is held out: what was learned before it must fit what users then did."""
    as_of = "2024-03-22"
    risk = jobs.churn_risk(spark, sf_dir("0.01"), "2024-03-01", as_of)
    acts = [read_table(spark, sf_dir("0.01"), name).where((F.col("time") >= as_of) & (F.col("time") < "2024-03-29")).select("user_id")
            for name in ("feed_actions", "message_actions")]
    back = acts[0].union(acts[1]).distinct().withColumn("back", F.lit(True))
    rows = risk.join(back, "user_id", "left").toPandas()
    away = rows.back.isna()
    assert len(rows) > 1000 and rows.churn_probability.between(0, 1).all()
    assert abs(rows.churn_probability.mean() - away.mean()) < 0.05

    def ranked_right(score):
        ranks = score.rank()
        n = away.sum()
        return (ranks[away].sum() - n * (n + 1) / 2) / (n * (~away).sum())
    assert ranked_right(rows.churn_probability) >= ranked_right(-rows.active_days)


def test_churn_risk_of_little_history(spark):
    feed = spark.createDataFrame([_feed(1, dt.datetime(2024, 3, 21, 23)), _feed(2, dt.datetime(2024, 3, 22))], FEED_SCHEMA)
    none = spark.createDataFrame([], MESSAGE_SCHEMA)
    rows = churn_risk(feed, none, "2024-03-01", "2024-03-22").collect()
    assert [(r.user_id, r.active_days, r.churn_probability) for r in rows] == [(1, 1, 0.5)]
    with pytest.raises(ValueError):
        churn_risk(feed, none, "2024-03-02", "2024-03-22")

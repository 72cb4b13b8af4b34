"""Reruns of the writing jobs are idempotent; other partitions are untouched."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from feedlens.plans import jobs
from feedlens.sources import sinks
from feedlens.sources.tables import read_table
from tests.helpers import sf_dir

AS_OF = "2024-03-28 12:00:00"
D = dt.date(2024, 3, 27)


def _fresh(name):
    return os.path.join(tempfile.mkdtemp(prefix="feedlens-test-"), name)


def test_slice_table_rerun_and_append(spark):
    data = sf_dir("0.001")
    path = _fresh("slices")
    table = sinks.slice_table(spark, path).create_if_absent()
    table.append(read_table(spark, data, "slice_history"))
    history = table.read().count()
    once = jobs.daily_slice_etl(spark, data, AS_OF, table_path=path).count()
    assert table.read().count() == history + once
    jobs.daily_slice_etl(spark, data, AS_OF, table_path=path)
    assert table.read().count() == history + once
    jobs.daily_slice_etl(spark, data, AS_OF, table_path=path, mode="append")
    assert table.read().where(F.col("event_date") == D).count() == 2 * once
    assert table.read().where(F.col("event_date") != D).count() == history


def test_slice_history_dedupe_rerun(spark):
    data = sf_dir("0.001")
    path = _fresh("dedupe")
    table = sinks.slice_table(spark, path)
    history = read_table(spark, data, "slice_history")
    table.append(history)
    distinct = history.distinct().count()
    assert jobs.slice_history_dedupe(spark, data, table_path=path).count() == distinct
    table.append(history)
    assert jobs.slice_history_dedupe(spark, data, table_path=path).count() == distinct
    files = sorted(os.listdir(path))
    assert jobs.slice_history_dedupe(spark, data, table_path=path).count() == distinct
    assert sorted(os.listdir(path)) == files


def test_backfill_rebuilds_and_resumes(spark):
    data = sf_dir("0.001")
    path = _fresh("backfill")

    def backfill(run=None):
        return sorted(map(tuple, jobs.slice_backfill(spark, data, "2024-03-25", "2024-03-27", table_path=path,
                                                     chunk_days=2, run=run).collect()))

    right = backfill("first")
    table = sinks.slice_table(spark, path)
    # made-up damage to one day
    damaged = spark.createDataFrame([(D, "os", "iOS", 1, 1, 1, 1, 1, 1)], table.schema)
    table.replace_partitions(damaged)
    assert backfill("first") != right  # the named run has finished that day
    assert backfill() == right


def test_loading_a_day_without_rows_empties_it(spark):
    data = sf_dir("0.001")
    path = _fresh("empty_day")
    table = sinks.slice_table(spark, path).create_if_absent()
    # made-up rows stored for a day on which neither log has any, and for the day before
    day = dt.date(2024, 4, 10)
    stored = [(d, "os", "iOS", 1, 1, 1, 1, 1, 1) for d in (day, day - dt.timedelta(days=1))]
    table.append(spark.createDataFrame(stored, table.schema))
    assert jobs.daily_slice_etl(spark, data, "2024-04-11 12:00:00", table_path=path).count() == 0
    assert [tuple(r) for r in table.read().collect()] == [stored[1]]


def test_clean_table_takes_whole_days(spark):
    data = sf_dir("0.001")
    path = _fresh("clean")
    rows = jobs.feed_actions_clean(spark, data, "2024-03-05", "2024-03-06", path=path).count()
    with pytest.raises(ValueError):
        jobs.feed_actions_clean(spark, data, "2024-03-05", "2024-03-05 12:00:00", path=path)
    assert jobs.feed_actions_clean(spark, data, "2024-03-05", "2024-03-06", path=path).count() == rows > 0


def test_reports_share_the_outbox_named_in_the_conf(spark):
    data = sf_dir("0.001")
    path = _fresh("reports")
    spark.conf.set("spark.feedlens.out_path", path)
    try:
        for _ in range(2):
            jobs.feed_daily_report(spark, data, AS_OF)
            jobs.app_daily_report(spark, data, AS_OF)
    finally:
        spark.conf.unset("spark.feedlens.out_path")
    assert sorted(r.kind for r in sinks.outbox(spark, f"{path}/outbox").read().collect()) == ["app_report", "feed_report"]


def test_outbox_never_queues_an_alert_twice(spark):
    data = sf_dir("0.01")
    path = _fresh("outbox")
    run1 = jobs.report_outbox(spark, data, AS_OF, outbox_path=path).collect()
    kinds = {r.kind for r in run1}
    assert kinds == {"feed_report", "app_report", "alert"}
    jobs.report_outbox(spark, data, AS_OF, outbox_path=path)
    later = jobs.report_outbox(spark, data, "2024-03-28 12:05:00", outbox_path=path).collect()
    assert not [r for r in later if r.kind == "alert"]
    box = sinks.outbox(spark, path).read()
    assert box.where("kind = 'alert'").groupBy("key", "period").count().where("count > 1").count() == 0
    feed_text = [r.text for r in run1 if r.kind == "feed_report"][0]
    assert "2024-03-27" in feed_text and "," in feed_text


def test_alert_run_rerun_adds_nothing(spark):
    data = sf_dir("0.01")
    path = _fresh("alerts")
    first = jobs.alert_run(spark, data, AS_OF, outbox_path=path).count()
    jobs.alert_run(spark, data, AS_OF, outbox_path=path)
    assert sinks.outbox(spark, path).read().count() == first > 0


def test_week_over_week_csv_plain_decimals(spark):
    data = sf_dir("0.01")
    path = _fresh("wow_csv")
    back = jobs.week_over_week_csv(spark, data, AS_OF, path=path)
    direct = jobs.week_over_week(spark, data, AS_OF).drop("ordinal")
    assert set(map(tuple, back.collect())) == set(map(tuple, direct.collect()))
    files = [f for f in os.listdir(path) if f.endswith(".csv")]
    assert len(files) == 1
    text = open(os.path.join(path, files[0])).read()
    assert text.splitlines()[0].startswith("label,active_user_days")
    assert "E" not in text.replace("Previous_week", "").replace("This_week", "").replace("Difference", "")
    assert [r.label for r in back.collect()] == ["Previous_week", "This_week", "Difference"]


def test_slice_job_reads_named_source_tables(spark):
    from feedlens.sources.tables import read_feed, read_messages

    data = sf_dir("0.001")
    read_feed(spark, data).createOrReplaceTempView("feed_source_view")
    read_messages(spark, data).createOrReplaceTempView("message_source_view")
    named = jobs.daily_slice_etl(spark, data, AS_OF, feed_table="feed_source_view",
                                 message_table="message_source_view").collect()
    default = jobs.daily_slice_etl(spark, data, AS_OF).collect()
    assert sorted(map(tuple, named)) == sorted(map(tuple, default))


def test_jobs_read_catalog_tables_by_conf(spark):
    from feedlens.sources.tables import read_feed

    data = sf_dir("0.001")
    read_feed(spark, data).createOrReplaceTempView("feed_from_catalog")
    spark.conf.set("spark.feedlens.feed_table", "feed_from_catalog")
    try:
        via_catalog = jobs.daily_kpis(spark, data, AS_OF).collect()
    finally:
        spark.conf.unset("spark.feedlens.feed_table")
    assert via_catalog == jobs.daily_kpis(spark, data, AS_OF).collect()


def test_slice_reconciliation_finds_each_disagreement(spark):
    data = sf_dir("0.01")
    path = _fresh("reconcile")
    table = sinks.slice_table(spark, path).create_if_absent()
    loaded = jobs.daily_slice_etl(spark, data, AS_OF, table_path=path)
    day = F.col("event_date") == F.lit(D.isoformat()).cast("date")
    assert jobs.slice_reconciliation(spark, data, D, D, table_path=path).count() == 0
    rows = loaded.collect()
    # made-up damage: one row changed in place, one deleted, one with a second version
    changed, deleted, doubled = rows[0], rows[1], rows[2]
    keep = [r for r in rows if r not in (changed, deleted)]
    wrong = changed.asDict() | {"views": changed.views + 1}
    other = doubled.asDict() | {"likes": doubled.likes + 5}
    fixed = spark.createDataFrame(keep + [wrong, other], loaded.schema)
    table.replace_partitions(fixed)
    got = {(r.dimension, r.dimension_value): r.status
           for r in jobs.slice_reconciliation(spark, data, D, D, table_path=path).collect()}
    assert got == {(changed.dimension, changed.dimension_value): "differs",
                   (deleted.dimension, deleted.dimension_value): "missing_in_table",
                   (doubled.dimension, doubled.dimension_value): "conflict"}
    assert table.read().where(~day).count() == 0


def test_rerun_without_messages_empties_its_partition(spark):
    box = sinks.outbox(spark, _fresh("outbox"))
    message = spark.createDataFrame([("alert", "Feednews_views", dt.datetime(2024, 3, 5), "made up")], "kind string, key string, period timestamp, text string")
    assert sinks.write_outbox_run(box, message, "one").count() == 1
    assert sinks.write_outbox_run(box, message.withColumn("key", F.lit("other")), "two").count() == 1
    assert sinks.write_outbox_run(box, message.limit(0), "one").count() == 0
    assert [r.run for r in box.read().collect()] == ["two"]

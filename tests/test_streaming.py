"""Streams: restart from the checkpoint, replayed input, late rows."""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq

from pyspark.sql import functions as F

from feedlens.operators import quality
from feedlens.sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA, stream_table
from feedlens.streaming import ingest, metrics
from feedlens.streaming.tables import StreamTable

START, END = "2024-03-01", "2024-03-29"
T0 = dt.datetime(2024, 3, 5, 10, 0)


def _write(spark, folder, name, rows, schema):
    """Drop one parquet file named like a table file into the input folder."""
    os.makedirs(folder, exist_ok=True)
    columns = list(zip(*rows))
    arrays = []
    for field, values in zip(schema.fields, columns):
        kind = field.dataType.typeName()
        arrow_type = {"timestamp": pa.timestamp("us", tz="UTC"), "long": pa.int64(), "integer": pa.int32(),
                      "string": pa.string()}[kind]
        if kind == "timestamp":
            values = [v.replace(tzinfo=dt.timezone.utc) for v in values]
        arrays.append(pa.array(list(values), type=arrow_type))
    table = pa.Table.from_arrays(arrays, names=[f.name for f in schema.fields])
    path = os.path.join(folder, f"{name}.parquet")
    pq.write_table(table, path)
    # arrival order is file modification order: make each new file strictly later
    stamp = max([os.path.getmtime(os.path.join(folder, f)) for f in os.listdir(folder)] + [0]) + 10
    os.utime(path, (stamp, stamp))


def test_ingest_restart_and_repeats(spark):
    # made-up feed rows arriving in two files
    base = tempfile.mkdtemp(prefix="feedlens-stream-")
    src = os.path.join(base, "in")
    row = (T0, 1, 77, "view", None, 20, "iOS", "Russia", "ads")
    _write(spark, src, "feed_actions_a", [row, row, (T0, 2, 3, "share", 0, 20, "iOS", "R", "ads")], FEED_SCHEMA)
    root = os.path.join(base, "out")
    sink = ingest.run_ingest_stream(spark, stream_table(spark, src, "feed_actions"), root, FEED_SCHEMA,
                                    START, END, quality.feed_checks())
    assert sink.clean_rows().count() == 1
    # a later file repeats the row, adds a late row and an implausible one
    late = (T0 - dt.timedelta(days=2), 3, 5, "like", 1, 30, "Android", "R", "organic")
    _write(spark, src, "feed_actions_b", [row, late, (dt.datetime(1970, 1, 1), 4, 4, "view", 0, 1, "iOS", "R", "ads")],
           FEED_SCHEMA)
    sink = ingest.run_ingest_stream(spark, stream_table(spark, src, "feed_actions"), root, FEED_SCHEMA,
                                    START, END, quality.feed_checks())
    clean = sink.clean_rows()
    assert clean.count() == 2
    reasons = sorted(r.reason for r in sink.quarantined_rows().collect())
    assert reasons == ["bad_action", "bad_time", "repeat", "repeat"]
    # restarting with no new input writes nothing
    sink = ingest.run_ingest_stream(spark, stream_table(spark, src, "feed_actions"), root, FEED_SCHEMA,
                                    START, END, quality.feed_checks())
    assert sink.clean_rows().count() == 2 and sink.quarantined_rows().count() == 4


def test_ingest_groups_a_batch_once(spark, monkeypatch):
    # made-up rows: one comes three times, one has an unknown action
    row = (T0, 1, 77, "view", None, 20, "iOS", "Russia", "ads")
    batch = spark.createDataFrame([row, row, row, (T0, 2, 3, "share", 0, 20, "iOS", "R", "ads")], FEED_SCHEMA)
    sink = ingest.IngestSink(spark, tempfile.mkdtemp(prefix="feedlens-stream-"), FEED_SCHEMA, START, END, quality.feed_checks())
    plans, replace = [], sink.quarantine.replace_partitions
    monkeypatch.setattr(sink.quarantine, "replace_partitions",
                        lambda rows: (plans.append(rows._jdf.queryExecution().optimizedPlan().toString()), replace(rows)))
    sink(batch, 0)
    assert len(plans) == 1 and "Aggregate" not in plans[0]
    assert sink.clean_rows().count() == 1
    assert sorted(r.reason for r in sink.quarantined_rows().collect()) == ["bad_action", "repeat", "repeat"]


def test_bucket_stream_late_rows_revise(spark):
    # made-up rows; the second file carries a late row for an earlier bucket
    base = tempfile.mkdtemp(prefix="feedlens-stream-")
    src = os.path.join(base, "in")
    f1 = [(T0 + dt.timedelta(minutes=i), i, 1, "view", 0, 20, "iOS", "R", "ads") for i in range(3)]
    _write(spark, src, "feed_actions_a", f1, FEED_SCHEMA)
    _write(spark, src, "message_actions_a", [(T0, 1, 2, 0, 20, "iOS", "R", "ads")], MESSAGE_SCHEMA)
    root = os.path.join(base, "out")

    def run():
        return metrics.run_bucket_stream(spark, stream_table(spark, src, "feed_actions"),
                                         stream_table(spark, src, "message_actions"), root, START, END)

    sink = run()
    views = sink.current_buckets().where((F.col("metric") == "views") & (F.col("period") == T0)).first().value
    assert views == 3.0
    # a late row for the same bucket arrives with later traffic
    _write(spark, src, "feed_actions_b", [(T0 + dt.timedelta(minutes=5), 99, 1, "view", 0, 20, "iOS", "R", "ads"),
                                          (T0 + dt.timedelta(hours=2), 98, 1, "like", 0, 20, "iOS", "R", "ads")],
           FEED_SCHEMA)
    sink = run()
    b = {(r.metric, r.period): r.value for r in sink.current_buckets().collect()}
    assert b[("views", T0)] == 4.0 and b[("active_users", T0)] == 4.0
    assert b[("Messages", T0)] == 1.0
    assert b[("CTR", T0 + dt.timedelta(hours=2))] is None
    sink = run()
    assert sink.current_buckets().count() == len(b)


def test_daily_kpis_stream_restart_and_late_rows(spark):
    # made-up rows: a user seen twice on one day, then a late row and a new day
    base = tempfile.mkdtemp(prefix="feedlens-stream-")
    src = os.path.join(base, "in")
    day1 = dt.datetime(2024, 3, 5)
    _write(spark, src, "feed_actions_a",
           [(day1 + dt.timedelta(hours=1), 1, 1, "view", 0, 20, "iOS", "R", "ads"),
            (day1 + dt.timedelta(hours=2), 1, 1, "like", 0, 20, "iOS", "R", "ads"),
            (day1 + dt.timedelta(hours=3), 2, 1, "view", 0, 20, "iOS", "R", "ads")], FEED_SCHEMA)
    root = os.path.join(base, "out")

    def run():
        return metrics.run_daily_kpi_stream(spark, stream_table(spark, src, "feed_actions"), root, START, END).days()

    got = {r.day: (r.dau, r.views, r.likes, r.ctr) for r in run().collect()}
    assert got == {day1.date(): (2, 2, 1, 0.5)}
    _write(spark, src, "feed_actions_b",
           [(day1 + dt.timedelta(days=1, hours=1), 3, 1, "view", 0, 20, "iOS", "R", "ads"),
            (day1 + dt.timedelta(hours=20), 1, 1, "view", 0, 20, "iOS", "R", "ads"),
            (day1 + dt.timedelta(hours=21), 4, 1, "share", 0, 20, "iOS", "R", "ads")], FEED_SCHEMA)
    got = {r.day: (r.dau, r.views, r.likes) for r in run().collect()}
    assert got == {day1.date(): (3, 3, 1), (day1 + dt.timedelta(days=1)).date(): (1, 1, 0)}
    assert {r.day: (r.dau, r.views, r.likes) for r in run().collect()} == got


def _split_table(src_dir, name, folder, parts=4, seed=7):
    """Write a table as several files in shuffled row order, like late, out-of-order arrival."""
    import numpy as np

    os.makedirs(folder, exist_ok=True)
    table = pq.read_table(os.path.join(src_dir, f"{name}.parquet"))
    order = np.random.default_rng(seed).permutation(table.num_rows)
    for i, chunk in enumerate(np.array_split(order, parts)):
        pq.write_table(table.take(pa.array(chunk)), os.path.join(folder, f"{name}_{i}.parquet"))


def test_streams_over_shuffled_files_equal_batch(spark):
    from feedlens.operators import anomaly as batch_anomaly
    from feedlens.sources.tables import read_feed, read_messages
    from tests.helpers import sf_dir

    data = sf_dir("0.01")
    base = tempfile.mkdtemp(prefix="feedlens-stream-")
    src = os.path.join(base, "in")
    _split_table(data, "feed_actions", src)
    _split_table(data, "message_actions", src)
    feed, msgs = read_feed(spark, data), read_messages(spark, data)

    def stream(name):
        return stream_table(spark, src, name, files_per_trigger=1)

    sink = ingest.run_ingest_stream(spark, stream("feed_actions"), os.path.join(base, "ingest"), FEED_SCHEMA,
                                    START, END, quality.feed_checks())
    clean = quality.feed_actions_clean(feed, START, END)
    assert sink.clean_rows().exceptAll(clean).count() == 0 and clean.exceptAll(sink.clean_rows()).count() == 0
    assert sink.clean_rows().count() + sink.quarantined_rows().count() == feed.count()

    buckets = metrics.run_bucket_stream(spark, stream("feed_actions"), stream("message_actions"),
                                        os.path.join(base, "buckets"), START, END)
    expected = batch_anomaly.alert_series(feed, msgs, START, END)
    got = buckets.current_buckets()
    assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0

    days = metrics.run_daily_kpi_stream(spark, stream("feed_actions"), os.path.join(base, "days"), START, END).days()
    f = feed.where((F.col("time") >= START) & (F.col("time") < END))
    per_day = (f.groupBy(F.to_date("time").alias("day"))
               .agg(F.count_distinct("user_id").alias("dau"), F.count_if(F.col("action") == "view").alias("views"),
                    F.count_if(F.col("action") == "like").alias("likes")))
    got_days = {r.day: (r.dau, r.views, r.likes) for r in days.collect()}
    assert got_days == {r.day: (r.dau, r.views, r.likes) for r in per_day.collect()}


def test_alert_stream_queues_each_alert_once(spark):
    from feedlens.operators import anomaly as batch_anomaly
    from feedlens.sources.tables import read_feed, read_messages, read_table
    from tests.helpers import sf_dir

    data = sf_dir("0.01")
    base = tempfile.mkdtemp(prefix="feedlens-stream-")
    src = os.path.join(base, "in")
    _split_table(data, "feed_actions", src, parts=3, seed=11)
    _split_table(data, "message_actions", src, parts=3, seed=12)
    sent = read_table(spark, data, "sent_alerts")
    root = os.path.join(base, "alerts")

    def run():
        return metrics.run_bucket_stream(spark, stream_table(spark, src, "feed_actions", files_per_trigger=1),
                                         stream_table(spark, src, "message_actions", files_per_trigger=1),
                                         root, START, END, sent=sent, score=True)

    sink = run()
    queued = sink.alerts.read()
    keys = ["product", "metric", "period"]
    assert queued.groupBy(*keys).count().where("count > 1").count() == 0
    assert queued.join(sent, keys, "left_semi").count() == 0
    first = queued.count()
    sink = run()
    assert sink.alerts.read().count() == first
    final = metrics.stream_alert_result(sink, sent)
    backtest = batch_anomaly.alert_backtest(read_feed(spark, data), read_messages(spark, data), START, END)
    assert final.drop("already_sent").exceptAll(backtest).count() == 0
    assert backtest.exceptAll(final.drop("already_sent")).count() == 0
    # every final anomaly of a closed bucket that was not delivered before was queued at some batch
    latest = sink.current_buckets().agg(F.max("period")).first()[0]
    closed = final.where(~F.col("already_sent") & (F.col("period") <= latest - dt.timedelta(minutes=75)))
    assert closed.count() > 0 and closed.join(queued, keys, "left_anti").count() == 0
    assert queued.where(F.col("period") > latest - dt.timedelta(minutes=75)).count() == 0


def test_very_late_rows_count(spark):
    # made-up rows: two weeks pass between a bucket's first rows and its last one
    base = tempfile.mkdtemp(prefix="feedlens-stream-")
    src = os.path.join(base, "in")
    view = ("view", 0, 20, "iOS", "R", "ads")
    _write(spark, src, "feed_actions_0", [(T0, 1, 1, *view), (T0 + dt.timedelta(minutes=1), 2, 1, *view)], FEED_SCHEMA)
    _write(spark, src, "feed_actions_1", [(T0 + dt.timedelta(days=14), 3, 1, *view)], FEED_SCHEMA)
    _write(spark, src, "feed_actions_2", [(T0 + dt.timedelta(minutes=2), 4, 1, *view),
                                          (T0 + dt.timedelta(minutes=3), 1, 1, *view)], FEED_SCHEMA)
    _write(spark, src, "message_actions_0", [(T0, 1, 2, 0, 20, "iOS", "R", "ads")], MESSAGE_SCHEMA)
    sink = metrics.run_bucket_stream(spark, stream_table(spark, src, "feed_actions", files_per_trigger=1),
                                     stream_table(spark, src, "message_actions", files_per_trigger=1),
                                     os.path.join(base, "out"), START, END)
    got = {(r.metric, r.period): r.value for r in sink.current_buckets().collect()}
    assert got[("views", T0)] == 4.0 and got[("active_users", T0)] == 3.0 and got[("Messages", T0)] == 1.0
    days = metrics.run_daily_kpi_stream(spark, stream_table(spark, src, "feed_actions", files_per_trigger=1),
                                        os.path.join(base, "days"), START, END)
    later = (T0 + dt.timedelta(days=14)).date()
    assert {r.day: (r.dau, r.views) for r in days.days().collect()} == {T0.date(): (3, 4), later: (1, 1)}
    assert [r.day for r in days.closed_days().collect()] == [T0.date()]


def test_open_buckets_queue_no_alert(spark):
    # made-up rows: steady traffic of ten views a bucket, and a last bucket of which one view has arrived
    base = tempfile.mkdtemp(prefix="feedlens-stream-")
    src = os.path.join(base, "in")
    view = ("view", 0, 20, "iOS", "R", "ads")
    steady = [(T0 + dt.timedelta(minutes=15 * b), u, 1, *view) for b in range(8) for u in range(10)]
    last = T0 + dt.timedelta(minutes=15 * 8)
    _write(spark, src, "feed_actions_0", steady + [(last, 0, 1, *view)], FEED_SCHEMA)
    _write(spark, src, "message_actions_0", [(T0, 1, 2, 0, 20, "iOS", "R", "ads")], MESSAGE_SCHEMA)

    def queued():
        sink = metrics.run_bucket_stream(spark, stream_table(spark, src, "feed_actions"),
                                         stream_table(spark, src, "message_actions"), os.path.join(base, "out"),
                                         START, END, score=True)
        return {(r.metric, r.period) for r in sink.alerts.read().collect()}

    assert queued() == set()
    # the bucket stays at one view until it has closed
    _write(spark, src, "feed_actions_1", [(last + dt.timedelta(hours=2), u, 1, *view) for u in range(10)], FEED_SCHEMA)
    assert queued() == {("views", last), ("active_users", last)}


def test_compaction_writes_each_file_in_its_own_task(spark, tmp_path):
    """However many files large days need, no task has to hold the rows of two."""
    table = StreamTable(spark, str(tmp_path), metrics.USER_DAY_SCHEMA)
    table.write(spark.range(9_000_000).selectExpr("id user_id", "1L views", "0L likes", "date_add(date'2024-03-05', int(id % 3)) date", "0L batch"))
    table.compact(0, lambda rows: rows)
    files = table.read().groupBy("date", F.input_file_name().alias("file")).count().collect()
    assert sum(r["count"] for r in files) == 9_000_000
    assert len(files) == 6 and max(r["count"] for r in files) <= 2_000_000
    # a task's number stands in the names of its files
    assert len({r.file.split("/")[-1].split("-")[1] for r in files}) == 6

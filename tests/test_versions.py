"""Loads that appear all at once, the slice catch-up, and compaction under a stream."""

import datetime as dt

import pytest
from pyspark.sql import functions as F
from feedlens.plans import jobs
from feedlens.sources import sinks, versions
from feedlens.sources.tables import SLICE_SCHEMA, read_table, stream_table
from feedlens.streaming import metrics
from tests.helpers import sf_dir, spark_rows

DAY = dt.date(2024, 3, 5)


def stored(df):
    return sorted(spark_rows(df), key=str)


def interrupted(*_):
    raise RuntimeError("the job ended here")


def row(day, n):
    return (day, "os", "iOS", n, n, n, n, n, n)  # made-up measures


def test_a_load_that_fails_before_it_is_published_changes_nothing(spark, tmp_path, monkeypatch):
    table = sinks.slice_table(spark, f"{tmp_path}/slices")
    days = [DAY, DAY + dt.timedelta(days=1)]
    table.append(spark.createDataFrame([row(d, 1) for d in days], SLICE_SCHEMA))
    with monkeypatch.context() as patched:
        patched.setattr(versions.FolderList, "publish", interrupted)
        with pytest.raises(RuntimeError):
            table.replace_partitions(spark.createDataFrame([row(DAY, 2)], SLICE_SCHEMA))
    assert stored(table.read()) == [row(d, 1) for d in days]
    # a list without its success mark doesn't count either
    (tmp_path / "slices" / "_versions" / "000000000007").mkdir()
    assert stored(table.read()) == [row(d, 1) for d in days]
    table.replace_partitions(spark.createDataFrame([row(DAY, 3)], SLICE_SCHEMA), covered=days)
    assert stored(table.read()) == [row(DAY, 3)] and table.partitions() == {"2024-03-05"}
    assert len(table.unused_loads()) == 2


def test_a_plain_partitioned_table_is_taken_over(spark, tmp_path):
    path = f"{tmp_path}/plain"
    next_day = DAY + dt.timedelta(days=1)
    spark.createDataFrame([row(DAY, 1), row(DAY, 1), row(next_day, 1)], SLICE_SCHEMA).write.partitionBy("event_date").parquet(path)
    table = sinks.slice_table(spark, path)
    assert table.read().count() == 3
    table.replace_partitions(spark.createDataFrame([row(next_day, 2)], SLICE_SCHEMA))
    assert stored(table.read()) == [row(DAY, 1), row(DAY, 1), row(next_day, 2)]


def test_compaction_keeps_what_the_bucket_table_says(spark, tmp_path, monkeypatch):
    data, source, root = sf_dir("0.001"), tmp_path / "source", str(tmp_path / "stream")
    source.mkdir()
    logs = {name: read_table(spark, data, name) for name in ("feed_actions", "message_actions")}
    dealt = lambda log, k: log.where(F.pmod(F.xxhash64(*log.columns), F.lit(4)) == k)  # every part has rows of every day

    def arrive(k):
        for name, log in logs.items():
            dealt(log, k).coalesce(1).write.mode("append").parquet(f"{source}/{name}-{k}.parquet")

    def run():
        streams = [stream_table(spark, str(source), name) for name in logs]
        return metrics.run_bucket_stream(spark, *streams, root, "2024-03-01", "2024-03-29")

    for k in range(3):
        arrive(k)
        sink = run()
    before, files = stored(sink.current_buckets()), {r.date: r.files for r in sink.buckets.files().collect()}
    with monkeypatch.context() as patched:
        patched.setattr(versions.FolderList, "publish", interrupted)
        with pytest.raises(RuntimeError):
            sink.compact()
    assert stored(sink.current_buckets()) == before
    report = metrics.compaction_report(sink).collect()
    assert stored(sink.current_buckets()) == before
    assert all(r.files_after == 1 and r.files_before == files[r.day] >= 3 for r in report)
    assert sum(r.bucket_rows for r in report) == len(before)
    assert all(r.files_before == r.files_after == 1 for r in metrics.compaction_report(sink).collect())
    # rows that arrive late revise compacted days, also after another compaction
    arrive(3)
    sink = run()
    whole = jobs.stream_bucket_metrics(spark, data, "2024-03-01", "2024-03-29")
    assert stored(sink.current_buckets()) == stored(whole)
    assert all(r.files_after == 1 for r in metrics.compaction_report(sink).collect())
    assert stored(sink.current_buckets()) == stored(whole)

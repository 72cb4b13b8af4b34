"""Plan shape: filters and column pruning reach the scan, no Python UDFs."""

import re

import pytest
from pyspark.sql import functions as F

from feedlens.plans import jobs
from feedlens.sources.tables import read_feed, read_messages
from tests.helpers import sf_dir

NAMES = ["daily_kpis", "feed_user_days", "dimension_slices", "app_user_days", "iqr_scores", "post_daily_stats",
         "message_degrees", "dau_wau_mau", "approx_dau_daily", "feed_actions_rejects", "export_user_days",
         "alert_sweep", "top_posts_daily"]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", NAMES)
def test_no_python_in_plan(spark, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir("0.001")))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "FlatMapGroupsInPandas" not in plan


def test_time_range_pushed_and_columns_pruned(spark):
    plan = _plan(jobs.daily_kpis(spark, sf_dir("0.001")))
    assert "PushedFilters: [IsNotNull(time), GreaterThanOrEqual(time," in plan
    assert "ReadSchema: struct<time:timestamp,user_id:bigint,action:string>" in plan


def test_top_k_limits_before_shuffle(spark):
    plan = _plan(jobs.top_posts_daily(spark, sf_dir("0.001")))
    assert "WindowGroupLimit" in plan


READ_ONLY = sorted(n for n in dir(jobs) if not n.startswith("_") and callable(getattr(jobs, n))
                   and getattr(getattr(jobs, n), "__module__", "") == jobs.__name__
                   and not n.startswith("stream_") and n not in {"slice_backfill"})


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_cross_products_or_python(spark, name):
    plan = _plan(getattr(jobs, name)(spark, sf_dir("0.001")))
    for operator in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
                     "FlatMapGroupsInPandas", "MapInPandas"]:
        assert operator not in plan, operator


def _scans(df):
    plan = _plan(df)
    return sum(1 for line in plan.split("\n") if "FileScan parquet" in line)


def test_trailing_actives_read_the_log_once(spark):
    assert _scans(jobs.dau_wau_mau(spark, sf_dir("0.001"))) == 1


def test_degrees_need_no_self_join(spark):
    df = jobs.message_degrees(spark, sf_dir("0.001"))
    assert _scans(df) <= 2
    assert "SortMergeJoin LeftSemi" not in _plan(df)


@pytest.mark.parametrize("name", ["app_user_days", "dimension_slices"])
def test_raw_rows_are_hashed_not_sorted(spark, name):
    """Going up from each log scan, the first aggregate is a hash aggregate."""
    lines = _plan(getattr(jobs, name)(spark, sf_dir("0.001"))).split("\n")
    for at, line in enumerate(lines):
        if "FileScan parquet" in line:
            first = next(above for above in reversed(lines[:at]) if "Aggregate(" in above)
            assert "HashAggregate(" in first and "ObjectHashAggregate(" not in first


def test_partitioned_logs_are_read_on_the_days_asked_for(spark, tmp_path):
    read_feed(spark, sf_dir("0.001")).withColumn("event_date", F.to_date("time")).write.partitionBy("event_date").parquet(f"{tmp_path}/feed_actions.parquet")
    read_messages(spark, sf_dir("0.001")).write.parquet(f"{tmp_path}/message_actions.parquet")
    kpis = jobs.daily_kpis(spark, str(tmp_path), "2024-03-28")
    filters = re.search(r"PartitionFilters: \[(.*)\]", _plan(kpis)).group(1)
    assert "2024-03-27" in filters and "event_date" in filters
    assert kpis.collect() == jobs.daily_kpis(spark, sf_dir("0.001"), "2024-03-28").collect()
    for job in (jobs.dimension_slices, jobs.iqr_scores, jobs.app_summary):
        assert sorted(map(str, job(spark, str(tmp_path)).collect())) == sorted(map(str, job(spark, sf_dir("0.001")).collect()))


def test_alert_drivers_exchange_each_user_once(spark):
    """Rows are split by attribute value where a user's rows already are together."""
    dealt = re.findall(r"hashpartitioning\(([^)]*)\)", _plan(jobs.alert_drivers(spark, sf_dir("0.001"))))
    assert dealt and not any("dimension_value" in keys and "user_id" in keys for keys in dealt)


SIZES = ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.advisoryPartitionSizeInBytes"]


@pytest.mark.parametrize("name", ["stream_alerts", "stream_bucket_metrics", "stream_table_compaction", "post_daily_stats", "feed_actions_rejects",
                                  "data_quality_daily", "feed_actions_clean"])
def test_tasks_stay_small_when_logs_grow(spark, name):
    for size in SIZES:
        spark.conf.set(size, "128m")
    getattr(jobs, name)(spark, sf_dir("0.001"))
    assert [spark.conf.get(size) for size in SIZES] == ["16m", "16m"]
    # a smaller size that the session has is kept
    spark.conf.set(SIZES[0], "8m")
    getattr(jobs, name)(spark, sf_dir("0.001"))
    assert spark.conf.get(SIZES[0]) == "8m"
    for size in SIZES:
        spark.conf.unset(size)

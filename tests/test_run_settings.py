"""Run times with offsets, settings from the conf, and exact text forms."""

import datetime as dt

from pyspark.sql import functions as F

from feedlens.functions.expressions import plain_decimal_text
from feedlens.functions.periods import to_date
from feedlens.plans import jobs, params
from feedlens.sources import sinks
from tests.helpers import sf_dir


def test_dates_are_utc():
    ahead = dt.timezone(dt.timedelta(hours=3))
    assert to_date(dt.datetime(2024, 3, 28, 1, tzinfo=ahead)) == dt.date(2024, 3, 27)
    assert to_date(dt.date(2024, 3, 28)) == to_date("2024-03-28T01:00:00") == dt.date(2024, 3, 28)


def test_decimal_text_is_exact(spark):
    values = [-0.001239215610007144, 0.1, 123456.789, 0.0, 1.0, 1e-12, None, -7.25]
    df = spark.createDataFrame([(v,) for v in values], "x double").select("x", plain_decimal_text("x").alias("t"))
    for x, t in df.collect():
        assert (x is None and t is None) or (float(t) == x and "E" not in t)


def test_slice_job_loads_the_table_named_in_the_conf(spark, tmp_path):
    spark.conf.set("spark.feedlens.table_path", str(tmp_path / "slices"))
    try:
        runs = [jobs.daily_slice_etl(spark, sf_dir("0.001")).count() for _ in range(2)]
    finally:
        spark.conf.unset("spark.feedlens.table_path")
    stored = sinks.slice_table(spark, str(tmp_path / "slices")).read()
    assert runs[0] == runs[1] == stored.count() == stored.agg(F.count_distinct("dimension", "dimension_value")).first()[0]


def test_times_default_to_one_reading_of_the_clock(spark, monkeypatch):
    monkeypatch.setattr(params, "DEFAULTS", {})
    now = dt.datetime(2025, 1, 2, 0, 0, 1)
    times = params.clock_times(now)
    assert times == {"as_of": now, "start": dt.datetime(2024, 12, 5), "end": dt.datetime(2025, 1, 2), "first_day": dt.date(2024, 12, 5), "last_day": dt.date(2025, 1, 1)}
    before = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    start, end, given = params.params(spark, start=None, end=None, as_of="2024-03-28")
    assert end - start == dt.timedelta(days=28) and 0 <= (before - end).days <= 1 and given == "2024-03-28"

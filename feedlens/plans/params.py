"""Run parameters of the jobs.

A parameter is taken from the call, else from the Spark conf key
``spark.feedlens.<name>`` (so ``spark-submit --conf`` sets it), else from
``set_defaults``, else from the clock, which a job reads once: it runs now, and ranges
cover the last 28 full days. All times are UTC.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

DEFAULTS = {
    # source tables: files <name>.parquet in the data folder, or catalog tables of these names
    "feed_table": "feed_actions",
    "message_table": "message_actions",
    # users to erase
    "user_ids": (),
}


def set_defaults(**values) -> None:
    """Defaults for this process, for example the period that a folder of old logs covers."""
    DEFAULTS.update(values)


def clock_times(now: dt.datetime | None = None) -> dict[str, dt.datetime | dt.date]:
    """The time parameters that follow from one reading of the clock."""
    now = now or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    today = dt.datetime(now.year, now.month, now.day)
    first = today - dt.timedelta(days=28)
    return {"as_of": now, "start": first, "end": today, "first_day": first.date(), "last_day": (today - dt.timedelta(days=1)).date()}


def params(spark: SparkSession, **values) -> list:
    """The named parameters in order, all from the same reading of the clock."""
    defaults = clock_times() | DEFAULTS
    return [value if value is not None else spark.conf.get(f"spark.feedlens.{name}", None) or defaults[name] for name, value in values.items()]


def param(spark: SparkSession, name: str, value=None):
    return params(spark, **{name: value})[0]


def optional_param(spark: SparkSession, name: str, value=None):
    """Like ``param``, for parameters without a default: None if neither the call nor the conf sets it."""
    return value if value is not None else spark.conf.get(f"spark.feedlens.{name}", None)

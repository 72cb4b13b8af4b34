"""Run-time arithmetic: every job takes one explicit ``as_of`` instead of
reading the clock, so reruns and backfills give the same answer.

Bounds are computed once on the driver as plain values and enter the plan
as literals; Catalyst folds them and pushes the range into the scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BUCKET_SECONDS = 15 * 60


def to_datetime(value) -> dt.datetime:
    """Accept a datetime, a date or ISO text (``Z`` or an offset allowed);
    return a naive UTC datetime.  Naive inputs are taken as UTC."""
    if isinstance(value, dt.datetime):
        parsed = value
    elif isinstance(value, dt.date):
        parsed = dt.datetime(value.year, value.month, value.day)
    else:
        parsed = dt.datetime.fromisoformat(str(value).strip().replace("Z", "+00:00"))
    if parsed.tzinfo is not None:
        parsed = parsed.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return parsed


def to_date(value) -> dt.date:
    """The UTC date of anything that ``to_datetime`` accepts."""
    return to_datetime(value).date()


def day_start(day: dt.date) -> dt.datetime:
    return dt.datetime(day.year, day.month, day.day)


def floor_bucket(ts: dt.datetime, seconds: int = BUCKET_SECONDS) -> dt.datetime:
    epoch = dt.datetime(1970, 1, 1)
    offset = int((ts - epoch).total_seconds()) // seconds * seconds
    return epoch + dt.timedelta(seconds=offset)


def trailing_days(as_of, days: int) -> tuple[dt.datetime, dt.datetime]:
    """``[d - days, d)`` at midnight, where d is the date of ``as_of``."""
    d = to_date(as_of)
    return day_start(d - dt.timedelta(days=days)), day_start(d)


def since_yesterday(as_of, seconds: int = BUCKET_SECONDS) -> tuple[dt.datetime, dt.datetime]:
    """Closed buckets since yesterday's midnight: ``[d - 1 day, floor(as_of))``."""
    ts = to_datetime(as_of)
    return day_start(ts.date() - dt.timedelta(days=1)), floor_bucket(ts, seconds)


def ts_lit(value) -> Column:
    """A timestamp literal in the (UTC) session time zone."""
    return F.lit(to_datetime(value).strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")


def date_lit(value) -> Column:
    return F.lit(to_date(value).isoformat()).cast("date")


def time_between(col: str | Column, start, end) -> Column:
    """``start <= col < end``; both bounds reach the Parquet scan."""
    c = F.col(col) if isinstance(col, str) else col
    return (c >= ts_lit(start)) & (c < ts_lit(end))


def rows_between(log: DataFrame, start, end) -> DataFrame:
    """The rows of a log with ``start <= time < end``.

    A log stored in partitions by ``event_date``, the UTC day of ``time``, is only read on the days of the range."""
    inside = time_between("time", start, end)
    if "event_date" in log.columns:
        inside &= F.col("event_date").between(date_lit(start), date_lit(end))
    return log.where(inside)

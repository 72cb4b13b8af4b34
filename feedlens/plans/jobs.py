"""Job entry points: ``job(spark, data_dir, **params) -> DataFrame``.

``data_dir`` holds the input tables as ``<name>.parquet``.  Parameters not
passed come from the Spark conf or the clock (see ``params``).  Jobs that
write (the slice table, clean tables, outbox, exports) write under a fresh
folder in the shared checkpoint root and return what they read back.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.periods import to_date, to_datetime
from ..operators import (activity, alert_causes, alert_log, anomaly, approx, churn, engagement, erasure, exports, journeys, quality,
                         reports, slice_checks, slices)
from ..session import bound_tasks, checkpoint_root, ensure_utc, new_work_dir
from ..sources import sinks
from ..sources.tables import FEED_SCHEMA, MESSAGE_SCHEMA, SCHEMAS, read_table, stream_table, table_path
from ..sources.versions import SnapshotTable, VersionedTable
from ..streaming import floods, ingest, metrics
from .params import optional_param, param, params


def _setup(spark: SparkSession, data_dir: str | None):
    ensure_utc(spark)
    bound_tasks(spark)
    return (_source(spark, data_dir, param(spark, "feed_table"), FEED_SCHEMA),
            _source(spark, data_dir, param(spark, "message_table"), MESSAGE_SCHEMA))


def _range(spark, start, end):
    return params(spark, start=start, end=end)


# ---------------------------------------------------------------- user-days

def feed_user_days(spark, data_dir, as_of=None, days=1):
    """Views and likes per UTC day, user and (gender, age, os) over the `days` full days before `as_of`."""
    feed, _ = _setup(spark, data_dir)
    return activity.feed_user_days(feed, param(spark, "as_of", as_of), days)


def message_user_days(spark, data_dir, as_of=None, days=1):
    """Per UTC day and user: messages and distinct correspondents sent and received."""
    _, msgs = _setup(spark, data_dir)
    return activity.message_user_days(msgs, param(spark, "as_of", as_of), days)


def message_user_days_compat(spark, data_dir, as_of=None, days=1):
    """The legacy messenger user-day join: both sides grouped by sender attributes, joined on user."""
    _, msgs = _setup(spark, data_dir)
    return activity.message_user_days_compat(msgs, param(spark, "as_of", as_of), days)


def correspondents_approx(spark, data_dir, as_of=None, days=1):
    """Per day and user: exact message counts and sketch-estimated distinct correspondents."""
    _, msgs = _setup(spark, data_dir)
    return activity.correspondents_approx(msgs, param(spark, "as_of", as_of), days)


def app_user_days(spark, data_dir, as_of=None, days=15):
    """The app report's base table: fifteen days of feed user-days with rates and messages sent."""
    feed, msgs = _setup(spark, data_dir)
    return activity.app_user_days(feed, msgs, param(spark, "as_of", as_of), days)


def app_user_days_compat(spark, data_dir, as_of=None, days=15):
    """The legacy app user-day grain: one row per user, day and attribute combination."""
    feed, msgs = _setup(spark, data_dir)
    return activity.app_user_days_compat(feed, msgs, param(spark, "as_of", as_of), days)


APP_TSV_SCHEMA = T.StructType([
    T.StructField("day", T.DateType()), T.StructField("month", T.DateType()),
    T.StructField("user_id", T.LongType()), T.StructField("country", T.StringType()),
    T.StructField("source", T.StringType()), T.StructField("views", T.LongType()),
    T.StructField("likes", T.LongType()), T.StructField("CTR", T.DoubleType()),
    T.StructField("views_per_user", T.DoubleType()), T.StructField("likes_per_user", T.DoubleType()),
    T.StructField("messages", T.LongType()), T.StructField("messages_per_user", T.DoubleType()),
])
RATIOS = ("ctr", "views_per_user", "likes_per_user", "messages_per_user")


def app_user_days_tsv(spark, data_dir, as_of=None, days=15, path=None):
    """Export the app user-day table as tab-separated files with a header
    (the exports' transfer format) and read it back with an explicit
    schema; undefined ratios travel as ``nan`` and come back NULL."""
    feed, msgs = _setup(spark, data_dir)
    user_days = activity.app_user_days(feed, msgs, param(spark, "as_of", as_of), days)
    path = path or new_work_dir(spark, "app_user_days_tsv")
    sinks.export_tsv(user_days, path, header_names=[f.name for f in APP_TSV_SCHEMA.fields], ratio_columns=RATIOS)
    back = sinks.read_tsv(spark, path, APP_TSV_SCHEMA).withColumnRenamed("CTR", "ctr")
    return back.select(*[F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)
                         if c in RATIOS else F.col(c) for c in user_days.columns])


# ---------------------------------------------------------------- KPIs

def daily_kpis(spark, data_dir, as_of=None):
    """Yesterday's DAU, views, likes and CTR; always one row."""
    feed, _ = _setup(spark, data_dir)
    return activity.daily_kpis(feed, param(spark, "as_of", as_of))


def kpi_trend(spark, data_dir, as_of=None, days=7):
    """DAU, views, likes and CTR for each of the last `days` full days with rows."""
    feed, _ = _setup(spark, data_dir)
    return activity.kpi_trend(feed, param(spark, "as_of", as_of), days)


# ---------------------------------------------------------------- slices

def dimension_slices(spark, data_dir, as_of=None, dims=None):
    """The slice rows of the day before `as_of`'s date, for any list of attribute columns."""
    feed, msgs = _setup(spark, data_dir)
    return slices.dimension_slices(feed, msgs, param(spark, "as_of", as_of), dims)


def dimension_slices_compat(spark, data_dir, as_of=None, dims=None):
    """Slice rows on the legacy join shape, reproducing its multiplied counts."""
    feed, msgs = _setup(spark, data_dir)
    return slices.dimension_slices_compat(feed, msgs, param(spark, "as_of", as_of), dims)


def approx_dimension_slices(spark, data_dir, as_of=None, dims=None):
    """Slice rows with sketch-estimated per-user correspondents."""
    feed, msgs = _setup(spark, data_dir)
    return slices.approx_dimension_slices(feed, msgs, param(spark, "as_of", as_of), dims)


def _source(spark, data_dir, name, schema):
    """A source table by name: ``<data_dir>/<name>.parquet`` read with the
    log's schema, or the catalog table ``name`` when no folder is given or a
    non-default name is registered in the catalog."""
    default = name in ("feed_actions", "message_actions")
    if not data_dir or (not default and spark.catalog.tableExists(name)):
        table = spark.table(name)
        days = ["event_date"] if "event_date" in table.columns else []
        return table.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields], *days)
    return read_table(spark, data_dir, name, schema)


def _seeded_slice_table(spark, data_dir, table_path=None):
    """The slice table to load into.  Without a path, a fresh table under
    the work root is seeded with the existing slice history."""
    table_path = optional_param(spark, "table_path", table_path)
    if table_path:
        return sinks.slice_table(spark, table_path).create_if_absent()
    table = sinks.slice_table(spark, new_work_dir(spark, "slice_table"))
    table.append(read_table(spark, data_dir, "slice_history"))
    return table


def _load_slices(spark, data_dir, as_of=None, table_path=None, mode="overwrite", compat=False,
                     feed_table=None, message_table=None):
    """Daily slice job: compute the slices of the day before ``as_of``'s date
    and load them into the slice table (replacing that day by default)."""
    ensure_utc(spark)
    as_of = param(spark, "as_of", as_of)
    table_path = optional_param(spark, "table_path", table_path)
    feed = _source(spark, data_dir, param(spark, "feed_table", feed_table), FEED_SCHEMA)
    msgs = _source(spark, data_dir, param(spark, "message_table", message_table), MESSAGE_SCHEMA)
    day_slices = (slices.dimension_slices_compat(feed, msgs, as_of) if compat
                  else slices.dimension_slices(feed, msgs, as_of))
    if table_path:
        table = sinks.slice_table(spark, table_path).create_if_absent()
        sinks.write_slices(table, day_slices, [to_date(as_of) - dt.timedelta(days=1)], mode)
        return table
    # a fresh table seeded with the slice history: history and the day's load in one write
    table = sinks.slice_table(spark, new_work_dir(spark, "slice_table"))
    history = read_table(spark, data_dir, "slice_history")
    if mode == "overwrite":
        day = to_date(as_of) - dt.timedelta(days=1)
        history = history.where(F.col("event_date") != F.lit(day.isoformat()).cast("date"))
    elif mode != "append":
        raise ValueError(f"unknown mode {mode!r}")
    table.append(history.unionByName(day_slices))
    return table


def daily_slice_etl(spark, data_dir, as_of=None, table_path=None, mode="overwrite",
                    feed_table=None, message_table=None):
    """The daily slice job: slices of the day before ``as_of``'s date loaded
    into the slice table (that day replaced, other days kept); returns the
    day's rows as written.  Source tables may be named catalog tables."""
    as_of = param(spark, "as_of", as_of)
    table = _load_slices(spark, data_dir, as_of, table_path, mode, feed_table=feed_table,
                             message_table=message_table)
    day = to_date(as_of) - dt.timedelta(days=1)
    return table.read().where(F.col("event_date") == F.lit(day.isoformat()).cast("date"))


def daily_slice_etl_compat(spark, data_dir, as_of=None, table_path=None, mode="overwrite",
                           feed_table=None, message_table=None):
    """The daily slice job with the legacy join shape and numbers."""
    as_of = param(spark, "as_of", as_of)
    table = _load_slices(spark, data_dir, as_of, table_path, mode, compat=True, feed_table=feed_table,
                             message_table=message_table)
    day = to_date(as_of) - dt.timedelta(days=1)
    return table.read().where(F.col("event_date") == F.lit(day.isoformat()).cast("date"))


def slice_table_upsert(spark, data_dir, as_of=None, table_path=None, mode="overwrite"):
    """The whole slice table after loading the day before `as_of`'s date into it."""
    return _load_slices(spark, data_dir, param(spark, "as_of", as_of), table_path, mode).read()


def slice_backfill(spark, data_dir, first_day=None, last_day=None, table_path=None, chunk_days=7, run=None):
    """Rebuild the slice table for ``[first_day, last_day]``, one date
    partition per day.  Days are processed in chunks and recorded in a progress
    table next to the slice table.  A call that names an earlier ``run`` leaves out
    the days which that run finished, so it resumes after a failure; without a name every day is rebuilt."""
    feed, msgs = _setup(spark, data_dir)
    first, last = map(to_date, params(spark, first_day=first_day, last_day=last_day))
    path = optional_param(spark, "table_path", table_path) or new_work_dir(spark, "slice_backfill")
    run = run or uuid.uuid4().hex
    table = sinks.slice_table(spark, path).create_if_absent()
    progress_schema = T.StructType([T.StructField("finished_at", T.TimestampType()), T.StructField("run", T.StringType()),
                                    T.StructField("day", T.DateType())])
    progress = sinks.PartitionedTable(spark, path.rstrip("/") + "_progress", progress_schema, "day").create_if_absent()
    done = {r["day"] for r in progress.read().where(F.col("run") == run).select("day").where(
        (F.col("day") >= F.lit(first.isoformat()).cast("date")) & (F.col("day") <= F.lit(last.isoformat()).cast("date"))
    ).collect()}
    day = first
    while day <= last:
        chunk_end = min(last, day + dt.timedelta(days=chunk_days - 1))
        days = [d for d in (day + dt.timedelta(days=i) for i in range((chunk_end - day).days + 1)) if d not in done]
        if days:
            rebuilt = slices.slices_for_range(feed, msgs, days[0], days[-1]).where(F.col("event_date").isin(days))
            table.replace_partitions(rebuilt, covered=days)
            finished = spark.createDataFrame([(run, d) for d in days], "run string, day date")
            progress.replace_partitions(finished.select(F.current_timestamp().alias("finished_at"), "run", "day"))
        day = chunk_end + dt.timedelta(days=1)
    return table.read().where((F.col("event_date") >= F.lit(first.isoformat()).cast("date"))
                              & (F.col("event_date") <= F.lit(last.isoformat()).cast("date")))


def slice_table_catchup(spark, data_dir, as_of=None, first_day=None, table_path=None, chunk_days=7):
    """Load every day from ``first_day`` to the day before ``as_of``'s date that has
    rows in either log but none in the slice table; returns the rows loaded.

    Stored days are neither read nor computed.  Days are published chunk by chunk,
    so a run after a failure loads only what is still missing, and a run on a complete table returns no rows."""
    feed, msgs = _setup(spark, data_dir)
    as_of, first = map(to_date, params(spark, as_of=as_of, first_day=first_day))
    last = as_of - dt.timedelta(days=1)
    table = _seeded_slice_table(spark, data_dir, table_path)
    missing = slice_checks.days_to_load(feed, msgs, first, last, table.partitions())
    left = list(missing)
    while left:
        chunk = [day for day in left if (day - left[0]).days < chunk_days]
        rows = slices.slices_for_range(feed, msgs, chunk[0], chunk[-1]).where(F.col("event_date").isin(chunk))
        table.replace_partitions(rows, covered=chunk)
        left = left[len(chunk):]
    return table.read().where(F.col("event_date").isin(missing) if missing else F.lit(False))


def slice_history_dedupe(spark, data_dir, table_path=None):
    """Repair a slice table with re-appended days: only dates holding repeated
    rows are rewritten, with one copy of each row; a rerun finds no repeats
    and writes nothing."""
    ensure_utc(spark)
    table = _seeded_slice_table(spark, data_dir, table_path)
    current = table.read()
    bad_dates = [r[0] for r in slice_checks.dates_with_repeats(current).collect()]
    if bad_dates:
        repaired = slice_checks.slice_history_dedupe(current.where(F.col("event_date").isin(bad_dates)))
        staged = new_work_dir(spark, "slice_dedupe_staging")
        repaired.write.parquet(staged)
        table.replace_partitions(spark.read.schema(repaired.schema).parquet(staged))
    return table.read()


def slice_reconciliation(spark, data_dir, first_day=None, last_day=None, table_path=None):
    """Slice rows of ``[first_day, last_day]`` where the slice table and the
    logs disagree: missing on either side, conflicting, or different."""
    feed, msgs = _setup(spark, data_dir)
    first, last = map(to_date, params(spark, first_day=first_day, last_day=last_day))
    table_path = optional_param(spark, "table_path", table_path)
    stored = (sinks.slice_table(spark, table_path).read() if table_path
              else read_table(spark, data_dir, "slice_history"))
    in_range = (F.col("event_date") >= F.lit(first.isoformat()).cast("date")) & \
        (F.col("event_date") <= F.lit(last.isoformat()).cast("date"))
    return slice_checks.slice_reconciliation(stored.where(in_range), slices.slices_for_range(feed, msgs, first, last))


def slice_totals_check(spark, data_dir):
    """Per day and dimension of the slice table: totals, repeats, and whether dimensions agree."""
    ensure_utc(spark)
    return slice_checks.slice_totals_check(read_table(spark, data_dir, "slice_history"))


# ---------------------------------------------------------------- app report

def app_summary(spark, data_dir, as_of=None):
    """The latest day's app summary: active users, totals, mean rates and audience shares."""
    feed, msgs = _setup(spark, data_dir)
    as_of = param(spark, "as_of", as_of)
    return reports.app_summary(activity.app_user_days(feed, msgs, as_of), activity.latest_feed_day(feed, as_of))


def audience_shares(spark, data_dir, start=None, end=None):
    """Daily audience composition of feed users over the days `[start, end]`."""
    feed, msgs = _setup(spark, data_dir)
    return reports.audience_shares(feed, msgs, *params(spark, first_day=start, last_day=end))


def week_over_week(spark, data_dir, as_of=None):
    """This ISO week to date against the same weekdays of last week, and the difference."""
    feed, msgs = _setup(spark, data_dir)
    as_of = param(spark, "as_of", as_of)
    return reports.week_over_week(activity.app_user_days(feed, msgs, as_of), activity.latest_feed_day(feed, as_of))


def week_over_week_pct(spark, data_dir, as_of=None):
    """Percent change of each weekly measure against the previous week."""
    return reports.week_over_week_pct(week_over_week(spark, data_dir, as_of))


WEEK_CSV_SCHEMA = T.StructType([T.StructField("label", T.StringType())]
                               + [T.StructField(c, T.DoubleType()) for c in reports.WEEK_MEASURES])


def week_over_week_csv(spark, data_dir, as_of=None, path=None):
    """Export the weekly comparison as one CSV file and read it back."""
    comparison = week_over_week(spark, data_dir, as_of)
    path = path or new_work_dir(spark, "week_over_week_csv")
    sinks.export_csv(spark, comparison, path, order="ordinal")
    return sinks.read_csv(spark, path, WEEK_CSV_SCHEMA)


def weekly_activity(spark, data_dir, start=None, end=None):
    """Monday-to-Sunday weekly feed activity: users, user-days, views, likes, CTR."""
    feed, _ = _setup(spark, data_dir)
    return reports.weekly_activity(feed, *_range(spark, start, end))


# ---------------------------------------------------------------- alerts

def feed_buckets(spark, data_dir, as_of=None):
    """Feed metrics per closed 15-minute bucket since yesterday's midnight."""
    feed, _ = _setup(spark, data_dir)
    return anomaly.feed_buckets(feed, param(spark, "as_of", as_of))


def message_buckets(spark, data_dir, as_of=None):
    """Messenger metrics per closed 15-minute bucket since yesterday's midnight."""
    _, msgs = _setup(spark, data_dir)
    return anomaly.message_buckets(msgs, param(spark, "as_of", as_of))


def iqr_scores(spark, data_dir, as_of=None, n=5, a=3.0):
    """Interquartile fences, anomaly flag and deviation for every bucket of the six alert series."""
    feed, msgs = _setup(spark, data_dir)
    return anomaly.iqr_scores(feed, msgs, param(spark, "as_of", as_of), n, a)


def latest_alerts(spark, data_dir, as_of=None, n=5, a=3.0):
    """One alert with its message per series whose latest bucket is anomalous."""
    feed, msgs = _setup(spark, data_dir)
    return anomaly.latest_alerts(feed, msgs, param(spark, "as_of", as_of), n, a)


def alert_context(spark, data_dir, as_of=None, n=5, a=3.0):
    """Chart data for each alerting series: its latest 28 buckets with fences."""
    feed, msgs = _setup(spark, data_dir)
    return anomaly.alert_context(feed, msgs, param(spark, "as_of", as_of), n, a)


def alert_backtest(spark, data_dir, start=None, end=None, n=5, a=3.0):
    """Every anomalous bucket of the six series over `[start, end)`."""
    feed, msgs = _setup(spark, data_dir)
    return anomaly.alert_backtest(feed, msgs, *_range(spark, start, end), n, a)


def alert_sweep(spark, data_dir, start=None, end=None, ns=(3, 5, 8, 12), multipliers=(1.5, 2.0, 3.0, 4.0)):
    """Alert counts per series over a grid of window lengths and fence multipliers."""
    feed, msgs = _setup(spark, data_dir)
    return anomaly.alert_sweep(feed, msgs, *_range(spark, start, end), ns, multipliers)


def segment_alerts(spark, data_dir, as_of=None, n=5, a=3.0):
    """The feed alert scoring run per OS segment: segments whose latest bucket is anomalous."""
    feed, _ = _setup(spark, data_dir)
    return anomaly.segment_alerts(feed, param(spark, "as_of", as_of), n, a)


def alert_drivers(spark, data_dir, start=None, end=None, n=5, a=3.0):
    """For every anomalous bucket, its metric by gender, age, OS, country and source against the `n` buckets before."""
    feed, msgs = _setup(spark, data_dir)
    return alert_causes.alert_drivers(feed, msgs, *_range(spark, start, end), n, a)


def alert_audit(spark, data_dir, start=None, end=None, n=5, a=3.0):
    """Delivered alerts against those that the complete logs justify: confirmed, unfounded or missed."""
    feed, msgs = _setup(spark, data_dir)
    return alert_causes.alert_audit(feed, msgs, read_table(spark, data_dir, "sent_alerts"), *_range(spark, start, end), n, a)


def traffic_outages(spark, data_dir, start=None, end=None):
    """Stretches of 15-minute buckets in which the feed or the messenger logged nothing."""
    feed, msgs = _setup(spark, data_dir)
    return alert_causes.traffic_outages(feed, msgs, *_range(spark, start, end))


def _run_name(job, as_of):
    """Names an outbox partition, so that jobs sharing an outbox keep each other's messages."""
    return f"{job}-{to_datetime(as_of).strftime('%Y%m%dT%H%M%S')}"


def _written(spark, df, name):
    """Write ``df`` once, for all who read it."""
    path = new_work_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


ALERT_COLUMNS = ["product", "metric", "period", "value", "lower_border", "upper_border", "deviation_pct"]


def alert_run(spark, data_dir, as_of=None, n=5, a=3.0, outbox_path=None):
    """The fifteen-minute alert job: score the six series and queue the
    series whose latest bucket is anomalous.  The outbox is keyed by
    product, metric and period and is the same on every run, so rerunning the same ``as_of`` adds
    nothing, and takes back alerts that late rows have cleared."""
    feed, msgs = _setup(spark, data_dir)
    as_of = param(spark, "as_of", as_of)
    alerts = _written(spark, anomaly.alert_run_of(anomaly.iqr_scores(feed, msgs, as_of, n, a)), "alerts")
    box = sinks.outbox(spark, optional_param(spark, "outbox_path", outbox_path) or f"{checkpoint_root(spark)}/alert_outbox")
    messages = alerts.select(F.lit("alert").alias("kind"), F.concat_ws("_", "product", "metric").alias("key"),
                             "period", "text")
    sinks.write_outbox_run(box, messages, run=_run_name("alert_run", as_of))
    return alerts


def pending_alerts(spark, data_dir, as_of=None, n=5, a=3.0):
    """The alert run's alerts that the delivered-alert log does not hold yet."""
    feed, msgs = _setup(spark, data_dir)
    alerts = anomaly.alert_run_of(anomaly.iqr_scores(feed, msgs, param(spark, "as_of", as_of), n, a))
    sent = read_table(spark, data_dir, "sent_alerts")
    return alert_log.undelivered(alerts.select(*ALERT_COLUMNS), sent)


def alert_delivery_latency(spark, data_dir):
    """Per delivered alert: minutes from the bucket's close to its first delivery."""
    ensure_utc(spark)
    return alert_log.alert_delivery_latency(read_table(spark, data_dir, "sent_alerts"))


def sent_alerts_first(spark, data_dir):
    """One row per alerted bucket with its first delivery and delivery count."""
    ensure_utc(spark)
    return alert_log.sent_alerts_first(read_table(spark, data_dir, "sent_alerts"))


# ---------------------------------------------------------------- reports

def _feed_report_row(feed, as_of, trend=None):
    """Yesterday's KPIs with the report message; the caption names the first
    and last day actually present in the trend data."""
    kpis = activity.daily_kpis(feed, as_of)
    trend = activity.kpi_trend(feed, as_of, 7) if trend is None else trend
    span = trend.agg(F.concat_ws(" to ", F.date_format(F.min("day"), "yyyy-MM-dd"),
                                 F.date_format(F.max("day"), "yyyy-MM-dd"))).scalar()
    text = F.format_string(
        "Feed metrics for %s: DAU %,d, views %,d, likes %,d, CTR %s. Trend charts cover %s.",
        F.date_format("day", "yyyy-MM-dd"), F.col("dau"), F.col("views"), F.col("likes"),
        F.coalesce(F.format_string("%.3f", F.col("ctr")), F.lit("n/a")),
        F.coalesce(F.nullif(span, F.lit("")), F.lit("no days")))
    return kpis.select(F.col("day").alias("report_date"), "dau", "views", "likes", "ctr", text.alias("text"))


def feed_daily_report(spark, data_dir, as_of=None, out_path=None):
    """Daily feed report: yesterday's KPIs as a message (queued in the
    report outbox) plus the seven-day trend rows for the charts."""
    feed, _ = _setup(spark, data_dir)
    as_of = param(spark, "as_of", as_of)
    root = optional_param(spark, "out_path", out_path) or new_work_dir(spark, "feed_report")
    activity.kpi_trend(feed, as_of, 7).write.mode("overwrite").parquet(f"{root}/trend")
    report = _written(spark, _feed_report_row(feed, as_of, spark.read.parquet(f"{root}/trend")), "feed_report_row")
    box = sinks.outbox(spark, f"{root}/outbox")
    msg = report.select(F.lit("feed_report").alias("kind"), F.date_format("report_date", "yyyy-MM-dd").alias("key"),
                        F.lit(None).cast("timestamp").alias("period"), "text")
    sinks.write_outbox_run(box, msg, run=_run_name("feed_daily_report", as_of))
    return report


def _pct(c):
    return F.format_string("%.2f%%", F.col(c) * F.lit(100.0))


def _app_report_text():
    return F.concat_ws(
        "\n",
        F.format_string("App summary for %s", F.date_format("day", "yyyy-MM-dd")),
        F.format_string("DAU: %,d", F.col("dau")),
        F.format_string("Views: %,d", F.col("views")),
        F.format_string("Likes: %,d", F.col("likes")),
        F.concat(F.lit("Mean user CTR: "), F.coalesce(_pct("mean_user_ctr"), F.lit("n/a"))),
        F.concat(F.lit("Mean views: "), F.coalesce(F.format_string("%.2f", F.col("mean_views")), F.lit("n/a"))),
        F.concat(F.lit("Mean likes: "), F.coalesce(F.format_string("%.2f", F.col("mean_likes")), F.lit("n/a"))),
        F.format_string("Messages: %,d", F.col("messages")),
        F.concat(F.lit("Mean messages: "), F.coalesce(F.format_string("%.2f", F.col("mean_messages")), F.lit("n/a"))),
        F.concat(F.lit("Users from Russia: "), _pct("share_russia")),
        F.concat(F.lit("Organic users: "), _pct("share_organic")),
        F.concat(F.lit("Ads users: "), _pct("share_ads")),
        F.concat(F.lit("Messaging users: "), _pct("share_messaging")),
        F.concat(F.lit("Read-only users: "), _pct("share_read_only")),
    )


def app_daily_report(spark, data_dir, as_of=None, out_path=None):
    """Daily app report.  The fifteen-day user-day table is built once and
    written to the work folder; the summary message, the weekly CSV and the
    percent-change rows all read that copy."""
    feed, msgs = _setup(spark, data_dir)
    as_of = param(spark, "as_of", as_of)
    root = optional_param(spark, "out_path", out_path) or new_work_dir(spark, "app_report")
    activity.app_user_days(feed, msgs, as_of).write.mode("overwrite").parquet(f"{root}/user_days")
    user_days = spark.read.parquet(f"{root}/user_days")
    summary = reports.app_summary(user_days)
    report = summary.withColumn("text", _app_report_text())
    comparison = reports.week_over_week(user_days)
    sinks.export_csv(spark, comparison, f"{root}/week_over_week_csv", order="ordinal")
    reports.week_over_week_pct(comparison).write.mode("overwrite").parquet(f"{root}/week_over_week_pct")
    box = sinks.outbox(spark, f"{root}/outbox")
    msg = report.select(F.lit("app_report").alias("kind"), F.date_format("day", "yyyy-MM-dd").alias("key"),
                        F.lit(None).cast("timestamp").alias("period"), "text")
    sinks.write_outbox_run(box, msg, run=_run_name("app_daily_report", as_of))
    return report


def report_outbox(spark, data_dir, as_of=None, outbox_path=None):
    """Every message one run would deliver: the feed report, the app report
    and each alert, written to the outbox partition of the run (a rerun
    replaces it; an alert already queued by another run is not queued
    again)."""
    feed, msgs = _setup(spark, data_dir)
    as_of = param(spark, "as_of", as_of)
    feed_msg = _feed_report_row(feed, as_of).select(
        F.lit("feed_report").alias("kind"), F.date_format("report_date", "yyyy-MM-dd").alias("key"),
        F.lit(None).cast("timestamp").alias("period"), "text")
    app = reports.app_summary(activity.app_user_days(feed, msgs, as_of),
                              activity.latest_feed_day(feed, as_of)).withColumn("text", _app_report_text())
    app_msg = app.select(F.lit("app_report").alias("kind"), F.date_format("day", "yyyy-MM-dd").alias("key"),
                         F.lit(None).cast("timestamp").alias("period"), "text")
    alerts = anomaly.alert_run_of(anomaly.iqr_scores(feed, msgs, as_of))
    alert_msg = alerts.select(F.lit("alert").alias("kind"), F.concat_ws("_", "product", "metric").alias("key"),
                              "period", "text")
    box = sinks.outbox(spark, optional_param(spark, "outbox_path", outbox_path) or new_work_dir(spark, "report_outbox"))
    return sinks.write_outbox_run(box, feed_msg.unionByName(app_msg).unionByName(alert_msg),
                                  run=_run_name("report_outbox", as_of))


# ---------------------------------------------------------------- engagement

def dau_by_segment(spark, data_dir, start=None, end=None):
    """Daily active users, views and likes by country and source."""
    feed, _ = _setup(spark, data_dir)
    return engagement.dau_by_segment(feed, *_range(spark, start, end))


def new_users_daily(spark, data_dir, start=None, end=None):
    """Active, new and returning feed users per day."""
    feed, _ = _setup(spark, data_dir)
    return engagement.new_users_daily(feed, *_range(spark, start, end))


def retention_cohorts(spark, data_dir, start=None, end=None, max_k=14):
    """Of the users first seen on a day, how many are active again k days later."""
    feed, _ = _setup(spark, data_dir)
    return engagement.retention_cohorts(feed, *_range(spark, start, end), max_k)


def dau_wau_mau(spark, data_dir, start=None, end=None):
    """Daily, 7-day and 28-day trailing active users per day, and stickiness."""
    feed, _ = _setup(spark, data_dir)
    return engagement.dau_wau_mau(feed, *_range(spark, start, end))


def post_daily_stats(spark, data_dir, start=None, end=None):
    """Per post and day: views, likes, distinct viewers and CTR."""
    feed, _ = _setup(spark, data_dir)
    return engagement.post_daily_stats(feed, *_range(spark, start, end))


def top_posts_daily(spark, data_dir, start=None, end=None, k=10):
    """The k most viewed posts of each day."""
    feed, _ = _setup(spark, data_dir)
    return engagement.top_posts_daily(feed, *_range(spark, start, end), k)


def top_receivers_daily(spark, data_dir, start=None, end=None, k=10):
    """The k most messaged users of each day."""
    _, msgs = _setup(spark, data_dir)
    return engagement.top_receivers_daily(msgs, *_range(spark, start, end), k)


def message_degrees(spark, data_dir, start=None, end=None):
    """Per user: messages and distinct correspondents out and in, and mutual correspondents."""
    _, msgs = _setup(spark, data_dir)
    return engagement.message_degrees(msgs, *_range(spark, start, end))


def product_overlap_daily(spark, data_dir, start=None, end=None):
    """Per day: users only in the feed, only sending messages, or both."""
    feed, msgs = _setup(spark, data_dir)
    return engagement.product_overlap_daily(feed, msgs, *_range(spark, start, end))


def hourly_activity(spark, data_dir, start=None, end=None):
    """Feed and messenger activity per UTC day and hour."""
    feed, msgs = _setup(spark, data_dir)
    return engagement.hourly_activity(feed, msgs, *_range(spark, start, end))


def monthly_activity(spark, data_dir, start=None, end=None):
    """Feed and messenger totals and distinct users per calendar month."""
    feed, msgs = _setup(spark, data_dir)
    return engagement.monthly_activity(feed, msgs, *_range(spark, start, end))


def bot_activity_share(spark, data_dir, start=None, end=None, k=5):
    """Per day, the heaviest viewers with their share of views and night share."""
    feed, _ = _setup(spark, data_dir)
    return engagement.bot_activity_share(feed, *_range(spark, start, end), k)


def user_sessions(spark, data_dir, start=None, end=None, gap=30):
    """Each user's visits: feed actions and sent messages with no pause of more than `gap` minutes."""
    feed, msgs = _setup(spark, data_dir)
    return journeys.user_sessions(feed, msgs, *_range(spark, start, end), gap)


def audience_flow_weekly(spark, data_dir, start=None, end=None):
    """Weekly active feed users, and how many are new, retained, returned and lost."""
    feed, _ = _setup(spark, data_dir)
    return journeys.audience_flow_weekly(feed, *_range(spark, start, end))


def new_user_funnel(spark, data_dir, start=None, end=None, window=7):
    """Where new users stop between their first view, first like and first message, by day and source."""
    feed, msgs = _setup(spark, data_dir)
    return journeys.new_user_funnel(feed, msgs, *_range(spark, start, end), window)


def message_replies(spark, data_dir, start=None, end=None, within=7):
    """Per day, how many messages get an answer within `within` days, and how quickly."""
    _, msgs = _setup(spark, data_dir)
    return journeys.message_replies(msgs, *_range(spark, start, end), within)


def churn_risk(spark, data_dir, start=None, as_of=None):
    """For each user active in the week before `as_of`: active days and the learned probability that they stay away next week."""
    feed, msgs = _setup(spark, data_dir)
    return churn.churn_risk(feed, msgs, *params(spark, start=start, as_of=as_of))


def user_profile_history(spark, data_dir, start=None, end=None):
    """Every user's attributes over time, as periods without gaps."""
    feed, msgs = _setup(spark, data_dir)
    return journeys.user_profile_history(feed, msgs, *_range(spark, start, end))


def user_attribute_changes(spark, data_dir):
    """User-days whose feed rows carry more than one attribute combination."""
    feed, _ = _setup(spark, data_dir)
    return engagement.user_attribute_changes(feed)


# ---------------------------------------------------------------- approximate

def approx_dau_daily(spark, data_dir, start=None, end=None):
    """Sketch-estimated daily feed, messenger and overall active users."""
    feed, msgs = _setup(spark, data_dir)
    return approx.approx_dau_daily(feed, msgs, *_range(spark, start, end))


def approx_post_reach(spark, data_dir, start=None, end=None):
    """Per viewed post: exact views and sketch-estimated distinct viewers."""
    feed, _ = _setup(spark, data_dir)
    return approx.approx_post_reach(feed, *_range(spark, start, end))


def approx_user_activity_quantiles(spark, data_dir, start=None, end=None):
    """Per day: approximate quantiles of per-user views and messages sent."""
    feed, msgs = _setup(spark, data_dir)
    return approx.approx_user_activity_quantiles(feed, msgs, *_range(spark, start, end))


def approx_top_posts(spark, data_dir, start=None, end=None, share=0.01):
    """Posts holding at least `share` of all views in the range."""
    feed, _ = _setup(spark, data_dir)
    return approx.approx_top_posts(feed, *_range(spark, start, end), share)


# ---------------------------------------------------------------- quality

def _clean_job(spark, rows: DataFrame, path, start, end):
    """Replace the days of ``[start, end)`` in the clean table at ``path``; a part of a day cannot replace the day."""
    start, end = to_datetime(start), to_datetime(end)
    if start.time() != dt.time() or end.time() != dt.time():
        raise ValueError(f"the clean table is replaced by whole days; {start} to {end} is not a range of days")
    table = VersionedTable(spark, path, rows.schema, "event_date")
    # large dates are split over tasks and small ones share a task, so files follow the data's size
    table.replace_partitions(rows.hint("rebalance", "event_date"), covered=[(start + dt.timedelta(days=i)).date() for i in range((end - start).days)])
    return table.read()


def feed_actions_clean(spark, data_dir, start=None, end=None, path=None):
    """Write the clean feed table (date partitions replaced on rerun) and
    return its rows."""
    feed, _ = _setup(spark, data_dir)
    start, end = _range(spark, start, end)
    path = optional_param(spark, "feed_clean_path", path) or new_work_dir(spark, "feed_actions_clean")
    return _clean_job(spark, quality.feed_actions_clean(feed, start, end), path, start, end)


def feed_actions_rejects(spark, data_dir, start=None, end=None):
    """Every feed row the clean table leaves out, with the reason."""
    feed, _ = _setup(spark, data_dir)
    return quality.feed_actions_rejects(feed, *_range(spark, start, end))


def message_actions_clean(spark, data_dir, start=None, end=None, path=None):
    """Write the clean message table (date partitions replaced on rerun) and return its rows."""
    _, msgs = _setup(spark, data_dir)
    start, end = _range(spark, start, end)
    path = optional_param(spark, "message_clean_path", path) or new_work_dir(spark, "message_actions_clean")
    return _clean_job(spark, quality.message_actions_clean(msgs, start, end), path, start, end)


def message_actions_rejects(spark, data_dir, start=None, end=None):
    """Every message row the clean table leaves out, with the reason."""
    _, msgs = _setup(spark, data_dir)
    return quality.message_actions_rejects(msgs, *_range(spark, start, end))


def data_quality_daily(spark, data_dir):
    """Data-quality counts per table and event date."""
    feed, msgs = _setup(spark, data_dir)
    return quality.data_quality_daily(feed, msgs)


def export_user_days(spark, data_dir, quarantine_path=None):
    """Parse the received exports into typed user-day rows; lines that fail
    parsing replace those in the quarantine, with their reason."""
    ensure_utc(spark)
    lines = read_table(spark, data_dir, "export_lines")
    rejects = exports.export_rejects(lines)
    path = optional_param(spark, "export_quarantine_path", quarantine_path) or new_work_dir(spark, "export_quarantine")
    SnapshotTable(spark, path, rejects.schema).replace(rejects)
    return exports.export_user_days(lines)


def export_rejects(spark, data_dir):
    """Export lines that fail parsing, with the first failed check."""
    ensure_utc(spark)
    return exports.export_rejects(read_table(spark, data_dir, "export_lines"))


def export_app_summary(spark, data_dir):
    """The app summary per received export, from its latest day's rows."""
    ensure_utc(spark)
    return exports.export_app_summary(exports.export_user_days(read_table(spark, data_dir, "export_lines")))


# ---------------------------------------------------------------- privacy

def user_erasure(spark, data_dir, user_ids=None, root=None, feed_clean_path=None, message_clean_path=None, quarantine_path=None):
    """Delete all rows that name the given users, and return how many each table lost per user.

    The logs and exports without these rows are written to ``root`` (conf ``erased_path``), a data folder that every batch job reads. Run with
    ``root`` equal to ``data_dir`` to go on from there. The clean tables and the export quarantine lose the users where they stand.
    Each table changes in one step. Files of before remain until their owner removes those that the tables list as ``unused_loads``.
    """
    ensure_utc(spark)
    ids = param(spark, "user_ids", user_ids)
    users = erasure.listed_users(spark, ids.split(",") if isinstance(ids, str) else ids)
    root = optional_param(spark, "erased_path", root) or new_work_dir(spark, "erased")
    feed, msgs = _setup(spark, data_dir)
    tables = {"feed_actions": feed, "message_actions": msgs, "export_lines": read_table(spark, data_dir, "export_lines")}
    receipt = _written(spark, erasure.rows_erased(tables, users), "erasure_receipt")
    named = {row[0] for row in receipt.where("rows_erased > 0").select("table_name").distinct().collect()}
    for name, rows in tables.items():
        copy = SnapshotTable(spark, table_path(root, name), SCHEMAS[name])
        if name in named or not copy.exists():
            copy.replace(erasure.without_users(name, rows, users))

    for name, path in (("feed_actions", optional_param(spark, "feed_clean_path", feed_clean_path)),
                       ("message_actions", optional_param(spark, "message_clean_path", message_clean_path))):
        if path:
            schema = T.StructType([*SCHEMAS[name].fields, T.StructField("event_date", T.DateType())])
            clean = VersionedTable(spark, path, schema, "event_date")
            clean.replace_partitions(erasure.without_users(name, clean.read(), users), covered=sorted(clean.partitions()))
    path = optional_param(spark, "export_quarantine_path", quarantine_path)
    if path:
        held = SnapshotTable(spark, path, exports.export_rejects(tables["export_lines"]).schema)
        if held.exists():
            held.replace(erasure.without_users("export_lines", held.read(), users))
    return receipt


# ---------------------------------------------------------------- streaming

def stream_bucket_metrics(spark, data_dir, start=None, end=None, root=None):
    """Both logs as streams into the bucket table of the six 15-minute metrics; returns the table."""
    ensure_utc(spark)
    bound_tasks(spark)
    start, end = _range(spark, start, end)
    root = root or new_work_dir(spark, "stream_buckets")
    sink = metrics.run_bucket_stream(spark, stream_table(spark, data_dir, "feed_actions"),
                                     stream_table(spark, data_dir, "message_actions"), root, start, end)
    return sink.current_buckets()


def stream_table_compaction(spark, data_dir, start=None, end=None, root=None):
    """Bring the bucket stream at ``root`` up to date and merge its tables' small files; returns each day's totals and file counts."""
    ensure_utc(spark)
    bound_tasks(spark)
    start, end = _range(spark, start, end)
    root = root or new_work_dir(spark, "stream_buckets")
    sink = metrics.run_bucket_stream(spark, stream_table(spark, data_dir, "feed_actions"),
                                     stream_table(spark, data_dir, "message_actions"), root, start, end)
    return metrics.compaction_report(sink)


def stream_alerts(spark, data_dir, start=None, end=None, root=None, delay="1 hour", n=5, a=3.0):
    """Streaming alerts: closed buckets scored, anomalies queued once; returns the anomalies of all buckets so far."""
    ensure_utc(spark)
    bound_tasks(spark)
    start, end = _range(spark, start, end)
    root = root or new_work_dir(spark, "stream_alerts")
    sent = read_table(spark, data_dir, "sent_alerts")
    sink = metrics.run_bucket_stream(spark, stream_table(spark, data_dir, "feed_actions"),
                                     stream_table(spark, data_dir, "message_actions"), root, start, end, delay,
                                     sent=sent, score=True, n=n, a=a)
    return metrics.stream_alert_result(sink, sent, n, a)


def stream_daily_kpis(spark, data_dir, start=None, end=None, root=None):
    """The feed log as a stream into daily KPIs revised by late rows; returns the day table."""
    ensure_utc(spark)
    bound_tasks(spark)
    start, end = _range(spark, start, end)
    root = root or new_work_dir(spark, "stream_daily_kpis")
    return metrics.run_daily_kpi_stream(spark, stream_table(spark, data_dir, "feed_actions"), root, start, end).days()


def stream_account_floods(spark, data_dir, start=None, end=None, span=10, limit=10, root=None):
    """Both logs as streams; returns the accounts with more than `limit` actions within `span` (minutes, or a timedelta)."""
    ensure_utc(spark)
    bound_tasks(spark)
    start, end = _range(spark, start, end)
    span = span if isinstance(span, dt.timedelta) else dt.timedelta(minutes=span)
    root = root or new_work_dir(spark, "stream_account_floods")
    return floods.run_flood_stream(spark, stream_table(spark, data_dir, "feed_actions"), stream_table(spark, data_dir, "message_actions"),
                                   root, start, end, span, limit).floods()


def stream_feed_ingest(spark, data_dir, start=None, end=None, root=None):
    """The feed log as a stream into the clean, deduplicated table with quarantine; returns it."""
    ensure_utc(spark)
    bound_tasks(spark)
    start, end = _range(spark, start, end)
    root = root or new_work_dir(spark, "stream_feed_ingest")
    sink = ingest.run_ingest_stream(spark, stream_table(spark, data_dir, "feed_actions"), root, FEED_SCHEMA,
                                    start, end, quality.feed_checks())
    return sink.clean_rows()


def stream_message_ingest(spark, data_dir, start=None, end=None, root=None):
    """The message log as a stream into the clean, deduplicated table with quarantine; returns it."""
    ensure_utc(spark)
    bound_tasks(spark)
    start, end = _range(spark, start, end)
    root = root or new_work_dir(spark, "stream_message_ingest")
    sink = ingest.run_ingest_stream(spark, stream_table(spark, data_dir, "message_actions"), root, MESSAGE_SCHEMA,
                                    start, end, [])
    return sink.clean_rows()

"""Streaming validation and deduplication of a raw log into a clean table.

Each micro-batch is split into rejected rows (time outside ``[start, end)``
or an unknown action), first copies of rows the clean table does not hold
yet, and surplus copies.  A clean row is stored with its number of copies in the
batch, so surplus copies are written out without grouping the batch again.  The clean table is partitioned by
(event_date, batch) and the quarantine by batch; both are written with
dynamic partition overwrite, so a replayed batch rewrites its own files
and no row is ever written twice.  Earlier copies are looked up only in the
touched dates' partitions of batches before this one, within the batch's
own time range (a copy has its original's time), so Parquet statistics skip
the files of other periods and a batch costs in proportion to its size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import utc_day
from ..functions.periods import time_between
from ..operators.quality import count_copies, written_out
from ..sources.sinks import PartitionedTable


class IngestSink:
    def __init__(self, spark: SparkSession, root: str, schema: T.StructType, start, end,
                 checks: list[tuple[str, Column]]):
        self.columns = [f.name for f in schema.fields]
        # copies: how often the batch had the row
        clean_schema = T.StructType(schema.fields + [T.StructField("copies", T.LongType()), T.StructField("event_date", T.DateType()),
                                                     T.StructField("batch", T.LongType())])
        rej_schema = T.StructType(schema.fields + [T.StructField("reason", T.StringType()),
                                                   T.StructField("batch", T.LongType())])
        self.clean = PartitionedTable(spark, f"{root}/clean", clean_schema, "event_date")
        self.quarantine = PartitionedTable(spark, f"{root}/quarantine", rej_schema, "batch")
        self.start, self.end, self.checks = start, end, checks

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        cols = self.columns
        in_range = F.coalesce(time_between("time", self.start, self.end), F.lit(False))
        reason = F.when(~in_range, F.lit("bad_time"))
        accepted = in_range
        for name, ok in self.checks:
            ok = F.coalesce(ok, F.lit(False))
            reason = reason.when(~ok, F.lit(name))
            accepted = accepted & ok
        batch = batch.select(*cols)
        failed = batch.where(~accepted).select(*cols, reason.alias("reason"))
        copies = count_copies(batch.where(accepted))
        number = F.lit(batch_id).cast("long")
        days = batch.where(accepted).groupBy(utc_day("time").alias("day")).agg(F.min("time").alias("first"), F.max("time").alias("last")).collect()
        self.clean.create_if_absent()
        new_rows, surplus = copies, []
        if days:
            # a copy has the same time as its original: look only inside this batch's time
            # range, so Parquet statistics on time skip the files of other periods
            dates, lo, hi = [d.day for d in days], min(d.first for d in days), max(d.last for d in days)
            stored = self.clean.read().where(F.col("event_date").isin(dates) & F.col("time").between(lo, hi))
            earlier = stored.where(F.col("batch") < batch_id).select(*cols)
            if not earlier.isEmpty():
                new_rows = _join_null_safe(copies, earlier, cols, "left_anti")
                surplus.append(_join_null_safe(copies, earlier, cols, "left_semi"))
        (new_rows.withColumnRenamed("_n", "copies").withColumn("event_date", utc_day("time")).withColumn("batch", number)
         .select(*self.clean.columns).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("event_date", "batch").parquet(self.clean.path))
        if days:
            # the stored counts tell which rows came more than once, without grouping the batch again
            surplus.append(self.clean.read().where(F.col("event_date").isin(dates) & (F.col("batch") == batch_id) & (F.col("copies") > 1))
                           .select(*cols, (F.col("copies") - 1).alias("_n")))
        for rows in surplus:
            failed = failed.unionByName(written_out(rows, cols).withColumn("reason", F.lit("repeat")))
        self.quarantine.replace_partitions(failed.withColumn("batch", number))

    def clean_rows(self) -> DataFrame:
        self.clean.create_if_absent()
        return self.clean.read().select(*self.columns, "event_date")

    def quarantined_rows(self) -> DataFrame:
        self.quarantine.create_if_absent()
        return self.quarantine.read().select(*self.columns, "reason")


def _join_null_safe(left: DataFrame, right: DataFrame, cols: list[str], how: str) -> DataFrame:
    same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col("_r_" + c)) for c in cols])
    return left.join(right.select(*[F.col(c).alias("_r_" + c) for c in cols]), same, how)


def run_ingest_stream(spark: SparkSession, stream: DataFrame, root: str, schema: T.StructType, start, end,
                      checks: list[tuple[str, Column]]) -> IngestSink:
    """Process all available input of ``stream`` into the clean table."""
    sink = IngestSink(spark, root, schema, start, end, checks)
    query = (stream.writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return sink

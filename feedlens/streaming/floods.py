"""Accounts that act faster than people do, found while the logs stream in.

Each micro-batch is reduced to counts per user and moment and stored under (date, batch). Then
only the stretches of time near its rows are judged again, over all batches so far.
Rows only ever get added, so a user's peak can only rise and their first flood only
move back: the findings of all batches are merged by maximum and minimum, whatever the order of arrival.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.periods import time_between
from .tables import StreamTable, touched_values

COUNT_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("actions", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("batch", T.LongType()),
])

FLOOD_SCHEMA = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("first_flood", T.TimestampType()),
    T.StructField("peak_actions", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("batch", T.LongType()),
])


def floods_in(counts: DataFrame, span: dt.timedelta, limit: int) -> DataFrame:
    """(user_id, date, first_flood, peak_actions) per user and day with more than ``limit`` actions within ``span``.

    ``counts`` has (user_id, time, actions, fresh); only stretches near fresh rows are judged. A stretch is
    as long as ``span`` and is judged together with the one before, so not even an account that never rests
    puts more than two stretches into one window. Stretches with few actions are dropped before any sorting.
    """
    width = span // dt.timedelta(microseconds=1)
    own = F.floor(F.unix_micros("time") / F.lit(width))
    placed = counts.select("user_id", "time", "actions", "fresh", own.alias("own"), F.explode(F.array(own, own + 1)).alias("stretch"))
    busy = (placed.groupBy("user_id", "stretch").agg(F.sum("actions").alias("most"), F.max("fresh").alias("fresh"))
            .where((F.col("most") > limit) & F.col("fresh")).select("user_id", "stretch"))
    until_now = Window.partitionBy("user_id", "stretch").orderBy(F.unix_micros("time")).rangeBetween(1 - width, 0)
    return (placed.join(busy, ["user_id", "stretch"], "left_semi").withColumn("within", F.sum("actions").over(until_now))
            .where((F.col("own") == F.col("stretch")) & (F.col("within") > limit))
            .groupBy("user_id", F.to_date("time").alias("date")).agg(F.min("time").alias("first_flood"), F.max("within").alias("peak_actions")))


class FloodSink:
    """foreachBatch target keeping the counts per moment and the floods found so far.

    A replayed batch rewrites its own partitions, so a restart counts nothing twice."""

    def __init__(self, spark: SparkSession, root: str, span: dt.timedelta, limit: int):
        self.counts = StreamTable(spark, f"{root}/counts", COUNT_SCHEMA)
        self.found = StreamTable(spark, f"{root}/floods", FLOOD_SCHEMA)
        self.span, self.limit = span, limit

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        number = F.lit(batch_id).cast("long")
        self.counts.write(batch.groupBy("user_id", "time").agg(F.count("*").alias("actions"))
                          .withColumn("date", F.to_date("time")).withColumn("batch", number))
        stored = self.counts.read().withColumn("fresh", F.col("batch") == number)
        reach = 1 + math.ceil(self.span / dt.timedelta(days=1))
        near = {day + dt.timedelta(days=i) for day in touched_values(stored.where("fresh"), "date") for i in range(-reach, reach + 1)}
        if near:
            self.found.write(floods_in(stored.where(F.col("date").isin(sorted(near))), self.span, self.limit).withColumn("batch", number))

    def floods(self) -> DataFrame:
        """One row per user who ever flooded, as far as rows have arrived."""
        return self.found.read().groupBy("user_id").agg(F.min("first_flood").alias("first_flood"), F.max("peak_actions").alias("peak_actions"))


def run_flood_stream(spark: SparkSession, feed_stream: DataFrame, message_stream: DataFrame, root: str,
                     start, end, span: dt.timedelta, limit: int) -> FloodSink:
    """Judge all available input. A stream at ``root`` keeps the span and limit that it was begun with."""
    sink = FloodSink(spark, root, span, limit)
    acts = [log.where(time_between("time", start, end) & F.col("user_id").isNotNull()).select("user_id", "time") for log in (feed_stream, message_stream)]
    query = (acts[0].union(acts[1]).writeStream.foreachBatch(sink)
             .option("checkpointLocation", f"{root}/checkpoint").trigger(availableNow=True).start())
    query.awaitTermination()
    return sink

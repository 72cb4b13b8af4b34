"""Intermediate tables on shared storage, row numbers without a global sort, and shared column helpers."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.session import new_work_dir


def keep(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return what was written.

    Later steps read files that every executor can reach, so a lost executor
    costs only its running tasks, and Spark knows the table's true size when
    it chooses joins.
    """
    path = new_work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row.

    A plain column would be written out at every place that mentions it, also inside
    functions that run once for each element of an array.
    """
    return F.get(F.transform(F.array(value), use), F.lit(0))


def numbered(df: DataFrame, group: str, spread: Column, ties: list[Column], name: str, parts: int = 256) -> DataFrame:
    """Add ``name``: gapless row numbers from 0 within each ``group``.

    Rows are spread over ``parts`` sub-ranges of a group by the hash
    ``spread``, counted, and numbered within their sub-range from the count of
    rows before it, so even a group with most of the rows is sorted by many
    tasks. ``group`` takes a bounded number of values, so the counts are small.
    """
    df = df.withColumn("_part", F.pmod(spread, F.lit(parts)).cast("int"))
    counts = df.groupBy(group, "_part").agg(F.count("*").alias("_rows"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(F.col(group).alias("_group"), F.col("_part").alias("_of"),
                           F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_part").orderBy(spread, *ties)
    return (df.withColumn("_row", F.row_number().over(within))
            .join(F.broadcast(starts), F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
            .withColumn(name, F.col("_before") + F.col("_row") - 1)
            .drop("_part", "_row", "_group", "_of", "_before"))

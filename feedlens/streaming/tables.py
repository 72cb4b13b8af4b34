"""Replay-safe micro-batch writes.

Every ``foreachBatch`` write goes to partitions that carry the batch id, and
replaces them: when Spark replays a batch after a failure, it rewrites the
same partitions instead of adding rows, so restarts never double count.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..sources.versions import FolderList, names_in

FILE_ROWS = 2_000_000  # rows of one day that compaction puts into one file, which one task writes


def touched_values(df: DataFrame, column: str) -> list:
    """Distinct values of a low-cardinality column (dates, periods' days)."""
    return [r[0] for r in df.select(column).distinct().collect()]


def latest_by_batch(df: DataFrame, keys: list[str], values: list[str], batch: str = "batch") -> DataFrame:
    """Per key, the values written by the latest batch (update-mode rows
    carry a key's whole running aggregate, so the latest one is complete)."""
    packed = F.max_by(F.struct(*[F.col(v) for v in values]), F.col(batch)).alias("_v")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col("_v")[v].alias(v) for v in values])


def committed_batch(spark: SparkSession, checkpoint: str) -> int:
    """The last batch that the stream with this checkpoint folder has finished, -1 if none."""
    return max((int(name) for name in names_in(spark, f"{checkpoint}/commits") if name.isdigit()), default=-1)


class StreamTable:
    """A table that micro-batches write, one folder per (date, batch), and that compaction merges day by day.

    Compaction writes merged days beside the batches and then publishes, in one step, which merged
    folders count and up to which batch they reach. Readers take these and the later batches, so a stream can go on writing
    meanwhile, and an interrupted compaction changes nothing.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path, schema
        self.columns = [f.name for f in schema.fields]
        self.merged = FolderList(spark, f"{path}/_merged_versions", "folder string, load string, upto long")

    def write(self, df: DataFrame) -> None:
        """Replace the (date, batch) partitions that ``df`` has rows for."""
        (df.select(*self.columns).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("date", "batch").parquet(self.path))

    def _parts(self) -> list[DataFrame]:
        rows, parts = self.merged.latest() or [], []
        if rows:
            base = f"{self.path}/_merged"
            parts.append(self.spark.read.schema(self.schema).option("basePath", base)
                         .parquet(*[f"{base}/load={r.load}/{r.folder}" for r in rows]))
        if any(name.startswith("date=") for name in names_in(self.spark, self.path)):
            later = F.col("batch") > max((r.upto for r in rows), default=-1)
            parts.append(self.spark.read.schema(self.schema).parquet(self.path).where(later))
        return parts

    def read(self) -> DataFrame:
        parts = [part.select(*self.columns) for part in self._parts()]
        return reduce(DataFrame.union, parts) if parts else self.spark.createDataFrame([], self.schema)

    def files(self) -> DataFrame:
        """(date, files): how many files hold each day."""
        parts = [part.select("date", F.col("_metadata.file_path").alias("file")) for part in self._parts()]
        rows = reduce(DataFrame.union, parts) if parts else self.spark.createDataFrame([], "date date, file string")
        return rows.groupBy("date").agg(F.count_distinct("file").alias("files"))

    def compact(self, upto: int, merge: Callable[[DataFrame], DataFrame]) -> None:
        """Merge each day's rows of batches up to ``upto``, which the stream must have finished.

        ``merge`` reduces a day's rows to fewer that mean the same. Only days with new batches are written again."""
        rows = self.merged.latest() or []
        before = max((r.upto for r in rows), default=-1)
        stored = self.read().where(F.col("batch") <= upto)
        days = touched_values(stored.where(F.col("batch") > before), "date") if upto > before else []
        if not days:
            return
        load = uuid.uuid4().hex
        path = f"{self.path}/_merged/load={load}"
        merged = merge(stored.where(F.col("date").isin(days)))
        most = merged.groupBy("date").count().agg(F.max("count")).first()[0]
        # equal rows of a day may share a file; the number of files follows the day's rows, not the batches
        parts = 1 + most // FILE_ROWS
        part = F.pmod(F.xxhash64(*[c for c in self.columns if c != "batch"]), F.lit(parts))
        # each file has a task of its own, as hashed keys would bring several large files to one task
        task = (F.array_position(F.array(*[F.lit(day) for day in sorted(days)]), F.col("date")) - 1) * parts + part
        (merged.select(*self.columns).repartitionById(len(days) * parts, task.cast("int")).write.partitionBy("date").parquet(path))
        fresh = [(name, load, upto) for name in names_in(self.spark, path) if name.startswith("date=")]
        gone = {name for name, _, _ in fresh}
        self.merged.publish([tuple(r) for r in rows if r.folder not in gone] + fresh)

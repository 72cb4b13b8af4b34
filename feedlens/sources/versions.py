"""Parquet tables whose loads become visible all at once.

A load writes its rows into a folder of its own, which no reader knows yet. Then
one small list of the folders that count replaces the list before it. Until that
list is complete, readers follow the earlier one, so a load that fails at any point leaves the table as it was.
One load at a time may write to a table; any number of readers may follow.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``; none if it doesn't exist."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []


class FolderList:
    """The valid folders of a table, with what ``schema`` says about each; replaced as a whole."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema

    def latest(self) -> list[Row] | None:
        """The rows of the newest complete list, or None before the first one."""
        for name in sorted(names_in(self.spark, self.path), reverse=True):
            if "_SUCCESS" in names_in(self.spark, f"{self.path}/{name}"):
                return self.spark.read.schema(self.schema).parquet(f"{self.path}/{name}").collect()
        return None

    def publish(self, rows: list[tuple]) -> None:
        """Make ``rows`` the valid list. Spark writes the success mark last, and a list without it doesn't count."""
        number = 1 + max((int(name) for name in names_in(self.spark, self.path)), default=0)
        (self.spark.createDataFrame(rows, self.schema).coalesce(1).write
         .option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true").parquet(f"{self.path}/{number:012d}"))


class SnapshotTable:
    """A table that each load replaces as a whole, in one step."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType):
        self.spark, self.path, self.schema = spark, path.rstrip("/"), schema
        self.loads = FolderList(spark, f"{self.path}/_versions", "load string")

    def exists(self) -> bool:
        return bool(names_in(self.spark, f"{self.path}/_versions")) and self.loads.latest() is not None

    def replace(self, df: DataFrame) -> None:
        load = f"load={uuid.uuid4().hex}"
        df.select(*self.schema.names).write.parquet(f"{self.path}/_loads/{load}")
        self.loads.publish([(load,)])

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/_loads/{self.loads.latest()[0].load}").select(*self.schema.names)

    def unused_loads(self) -> list[str]:
        """Folders of replaced loads. They still hold their rows until the storage's owner removes them."""
        used = {row.load for row in self.loads.latest() or []}
        return [f"{self.path}/_loads/{name}" for name in names_in(self.spark, f"{self.path}/_loads") if name not in used]


class VersionedTable:
    """A table with one partition column, of which each load replaces or extends whole partitions in one step.

    A folder that holds a plain partitioned table is taken over by its first load.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition: str):
        self.spark, self.path, self.schema, self.partition = spark, path.rstrip("/"), schema, partition
        self.folders = FolderList(spark, f"{self.path}/_versions", "folder string, load string")

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def _plain(self) -> bool:
        return any(name.startswith(f"{self.partition}=") for name in names_in(self.spark, self.path))

    def _write(self, df: DataFrame) -> list[tuple[str, str]]:
        load = uuid.uuid4().hex
        path = f"{self.path}/_loads/load={load}"
        df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields]).write.partitionBy(self.partition).parquet(path)
        return [(name, load) for name in names_in(self.spark, path) if name.startswith(f"{self.partition}=")]

    def _valid(self) -> list[tuple[str, str]]:
        rows = self.folders.latest()
        if rows is None:
            return self._write(self.read()) if self._plain() else []
        return [tuple(row) for row in rows]

    def create_if_absent(self) -> "VersionedTable":
        if self.folders.latest() is None:
            self.folders.publish(self._valid())
        return self

    def replace_partitions(self, df: DataFrame, covered: list | None = None) -> None:
        """Replace the partitions present in ``df`` and keep the rest.

        ``covered`` names partitions that ``df`` is the whole truth about: those it has no rows for end up without rows."""
        valid, fresh = self._valid(), self._write(df)
        gone = {folder for folder, _ in fresh} | {f"{self.partition}={value}" for value in covered or []}
        self.folders.publish([row for row in valid if row[0] not in gone] + fresh)

    def append(self, df: DataFrame) -> None:
        self.folders.publish(self._valid() + self._write(df))

    def partitions(self) -> set[str]:
        """The partition values that have rows, as text, without reading any row."""
        return {folder.split("=", 1)[1] for folder, _ in self._valid()}

    def unused_loads(self) -> list[str]:
        """Folders of loads that the newest list doesn't name. Readers that began earlier may still need them for a while."""
        used = {f"load={load}" for _, load in self._valid()}
        return [f"{self.path}/_loads/{name}" for name in names_in(self.spark, f"{self.path}/_loads") if name not in used]

    def read(self) -> DataFrame:
        rows = self.folders.latest()
        if rows is None and self._plain():
            return self.spark.read.schema(self.schema).parquet(self.path).select(*self.columns)
        if not rows:
            return self.spark.createDataFrame([], self.schema)
        base = f"{self.path}/_loads"
        paths = [f"{base}/load={row.load}/{row.folder}" for row in rows]
        return self.spark.read.schema(self.schema).option("basePath", base).parquet(*paths).select(*self.columns)

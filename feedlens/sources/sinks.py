"""Tables the jobs write: the date-partitioned slice table, clean event
tables, the report outbox and CSV exports.

Tables are Parquet folders on shared storage, partitioned by date (or by
run).  Reruns replace only the partitions they produce: a rerun never
duplicates a day and never touches the others.  The slice table publishes each
load in one step (see ``versions``); the other tables use Spark's dynamic
partition overwrite.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import plain_decimal_text
from .tables import SLICE_SCHEMA
from .versions import VersionedTable, names_in


def _path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


class PartitionedTable:
    """A Parquet table folder partitioned by one column."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition: str):
        self.spark, self.path, self.schema, self.partition = spark, path.rstrip("/"), schema, partition

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    def create_if_absent(self) -> "PartitionedTable":
        """Create the typed, empty table when its folder does not exist."""
        if not _path_exists(self.spark, self.path):
            empty = self.spark.createDataFrame([], self.schema)
            empty.write.mode("overwrite").partitionBy(self.partition).parquet(self.path)
        return self

    def _writer(self, df: DataFrame, mode: str):
        out = df.select(*[F.col(f.name).cast(f.dataType) for f in self.schema.fields])
        writer = out.write.mode(mode).partitionBy(self.partition)
        if mode == "overwrite":
            writer = writer.option("partitionOverwriteMode", "dynamic")
        return writer

    def replace_partitions(self, df: DataFrame, covered: list | None = None) -> None:
        """Replace the partitions present in ``df`` and keep the rest.

        ``covered`` names partitions that ``df`` is the whole truth about: those it
        has no rows for are left without rows."""
        self.create_if_absent()
        folders = {f"{self.partition}={value}" for value in covered or []}
        before = self._files(folders)
        self._writer(df, "overwrite").parquet(self.path)
        # a folder that keeps one of its files was not written to
        unchanged = {file.split("/")[-2] for file in before & self._files(folders)}
        empty = self.spark.createDataFrame([], T.StructType([f for f in self.schema.fields if f.name != self.partition]))
        for folder in sorted(unchanged):
            empty.write.mode("overwrite").parquet(f"{self.path}/{folder}")

    def _files(self, folders: set[str]) -> set[str]:
        """The files in these partition folders only, however many the table has."""
        return {f"{folder}/{name}" for folder in folders for name in names_in(self.spark, f"{self.path}/{folder}")}

    def append(self, df: DataFrame) -> None:
        self.create_if_absent()
        self._writer(df, "append").parquet(self.path)

    def read(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self.path).select(*self.columns)


def slice_table(spark: SparkSession, path: str) -> VersionedTable:
    """The nine-column slice table, partitioned by event_date."""
    return VersionedTable(spark, path, SLICE_SCHEMA, "event_date")


def write_slices(table: VersionedTable, slices: DataFrame, days: list, mode: str = "overwrite") -> None:
    """Load the slice rows of ``days``: ``overwrite`` replaces these days (safe to rerun),
    ``append`` adds them again, as a plain insert would."""
    if mode == "overwrite":
        table.replace_partitions(slices, covered=days)
    elif mode == "append":
        table.append(slices)
    else:
        raise ValueError(f"unknown mode {mode!r}")


OUTBOX_SCHEMA = T.StructType([
    T.StructField("kind", T.StringType()),
    T.StructField("key", T.StringType()),
    T.StructField("period", T.TimestampType()),
    T.StructField("text", T.StringType()),
    T.StructField("run", T.StringType()),
])


def outbox(spark: SparkSession, path: str) -> PartitionedTable:
    """Messages to deliver, one partition per run."""
    return PartitionedTable(spark, path, OUTBOX_SCHEMA, "run")


def write_outbox_run(box: PartitionedTable, messages: DataFrame, run: str) -> DataFrame:
    """Write one run's messages, replacing that run's partition, also by none.

    Alert rows whose (key, period) another run already wrote are left out,
    so an alert is never queued twice however often the job reruns."""
    box.create_if_absent()
    earlier = (box.read().where((F.col("kind") == "alert") & (F.col("run") != run))
               .select("key", "period").distinct())
    is_alert = F.col("kind") == "alert"
    alerts = messages.where(is_alert).join(earlier, ["key", "period"], "left_anti")
    rows = messages.where(~is_alert).unionByName(alerts).withColumn("run", F.lit(run))
    # the anti-join reads the table being rewritten; materialise first
    rows = _materialise(box.spark, rows, box.path + "/_staging", run)
    box.replace_partitions(rows, covered=[run])
    return box.read().where(F.col("run") == run).drop("run")


def _materialise(spark: SparkSession, df: DataFrame, folder: str, run: str) -> DataFrame:
    """Write to a run-specific staging folder and read back, cutting the
    lineage to the table that is about to be rewritten.  The folder sits
    inside the table under ``_staging``, which Spark's readers skip."""
    target = f"{folder}/run={run}"
    df.write.mode("overwrite").parquet(target)
    return spark.read.schema(df.schema).parquet(target)


def export_csv(spark: SparkSession, df: DataFrame, path: str, order: str) -> str:
    """Write ``df`` as one CSV file with a header, rows ordered by ``order``
    (which is not written), doubles in plain decimal form, NULLs empty.
    Returns the folder written."""
    cols = []
    for field in df.schema.fields:
        if field.name == order:
            continue
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            cols.append(plain_decimal_text(F.col(field.name)).alias(field.name))
        else:
            cols.append(F.col(field.name).cast("string").alias(field.name))
    out = df.orderBy(order).select(*cols).coalesce(1)
    (out.write.mode("overwrite").option("header", True).option("emptyValue", "")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return (spark.read.schema(schema).option("header", True)
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def export_tsv(df: DataFrame, path: str, header_names: list[str] | None = None,
               ratio_columns: tuple[str, ...] = ()) -> str:
    """Write tab-separated text with a header line, the transfer format of
    the user-day exports: missing text as ``\\N`` and undefined ratios as
    ``nan``.  Each task writes its own file, so the export scales out."""
    names = header_names or df.columns
    cols = []
    for field, name in zip(df.schema.fields, names):
        c = F.col(field.name)
        if field.name in ratio_columns:
            c = F.when(c.isNull(), F.lit("nan")).otherwise(c.cast("string"))
        elif isinstance(field.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.alias(name))
    (df.select(*cols).write.mode("overwrite").option("sep", "\t").option("header", True)
     .option("nullValue", "\\N").option("emptyValue", "").option("quote", "\u0000")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))
    return path


def read_tsv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read tab-separated exports with an explicit schema (no inference):
    ``\\N`` is NULL, ``nan`` and infinities parse as doubles."""
    return (spark.read.schema(schema).option("sep", "\t").option("header", True).option("nullValue", "\\N")
            .option("nanValue", "nan").option("positiveInf", "inf").option("negativeInf", "-inf")
            .option("quote", "\u0000").option("mode", "FAILFAST")
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))

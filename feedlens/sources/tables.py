"""Typed readers for the input tables.

Every table is read with an explicit schema, so no job depends on type
inference and a column missing from a file fails loudly.  Parquet keeps
the column pruning and predicate pushdown that Catalyst derives from the
query, so a job that needs two columns of one day reads only those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from .versions import SnapshotTable

FEED_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("post_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("os", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("source", T.StringType()),
])

MESSAGE_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("receiver_id", T.LongType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("os", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("source", T.StringType()),
])

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("export_id", T.LongType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

MEASURES = ["views", "likes", "messages_received", "messages_sent", "users_received", "users_sent"]

SLICE_SCHEMA = T.StructType(
    [T.StructField("event_date", T.DateType()),
     T.StructField("dimension", T.StringType()),
     T.StructField("dimension_value", T.StringType())]
    + [T.StructField(m, T.LongType()) for m in MEASURES]
)

SENT_ALERTS_SCHEMA = T.StructType([
    T.StructField("alert_id", T.LongType()),
    T.StructField("product", T.StringType()),
    T.StructField("metric", T.StringType()),
    T.StructField("period", T.TimestampType()),
    T.StructField("sent_at", T.TimestampType()),
    T.StructField("text", T.StringType()),
])

SCHEMAS = {
    "feed_actions": FEED_SCHEMA,
    "message_actions": MESSAGE_SCHEMA,
    "export_lines": EXPORT_LINES_SCHEMA,
    "slice_history": SLICE_SCHEMA,
    "sent_alerts": SENT_ALERTS_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema: plain Parquet, or the latest snapshot."""
    path, schema = table_path(data_dir, name), schema or SCHEMAS[name]
    snapshot = SnapshotTable(spark, path, schema)
    return snapshot.read() if snapshot.exists() else spark.read.schema(schema).parquet(path)


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_actions")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "message_actions")


def stream_table(spark: SparkSession, data_dir: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read a table folder (or file pattern) as a stream with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}*.parquet")

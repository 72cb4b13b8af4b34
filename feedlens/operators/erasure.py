"""Which rows name a user, for deleting people's data on request."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_IDS = 1_000_000  # ids (8 bytes each) that every executor may hold


# Per table, the ids that a row names; exports hold them as text.
NAMED_USERS = {
    "feed_actions": lambda: F.array("user_id"),
    "message_actions": lambda: F.array_distinct(F.array("user_id", "receiver_id")),
    "export_lines": lambda: F.array(F.regexp_extract(F.get(F.split("line", "\t"), F.lit(2)), r"^\s*-?([0-9]+)\s*$", 1)),
}


def listed_users(spark: SparkSession, user_ids: list[int]) -> DataFrame:
    """(user_id, digits), once per id; small lists go to every executor."""
    ids = sorted({int(i) for i in user_ids if i is not None})
    users = spark.createDataFrame([(i, str(abs(i))) for i in ids], "user_id long, digits string")
    return F.broadcast(users) if len(ids) <= BROADCAST_IDS else users


def _key(table: str) -> str:
    return "digits" if table == "export_lines" else "user_id"


def rows_erased(tables: dict[str, DataFrame], users: DataFrame) -> DataFrame:
    """(user_id, table_name, rows_erased) for every listed user and table, 0 where no row names them."""
    def counted(name: str, rows: DataFrame) -> DataFrame:
        named = rows.select(F.explode(NAMED_USERS[name]()).alias(_key(name))).join(users, _key(name))
        return named.groupBy("user_id").agg(F.count("*").alias("n")).withColumn("table_name", F.lit(name))

    found = reduce(DataFrame.unionByName, [counted(name, rows) for name, rows in tables.items()])
    every = users.select("user_id", F.explode(F.array(*map(F.lit, tables))).alias("table_name"))
    return every.join(found, ["user_id", "table_name"], "left").select("user_id", "table_name", F.coalesce("n", F.lit(0)).alias("rows_erased"))


def without_users(table: str, rows: DataFrame, users: DataFrame) -> DataFrame:
    """The rows that name no listed user, copies included. ``table`` says how the rows name users."""
    key = _key(table)
    columns = {"message_actions": ["user_id", "receiver_id"]}.get(table, ["user_id"])
    if key == "digits":
        named = rows.withColumn("_named", F.get(NAMED_USERS[table](), F.lit(0)))
        return named.join(users.select(F.col("digits").alias("_named")).distinct(), "_named", "left_anti").select(*rows.columns)
    for column in columns:
        rows = rows.join(users.select(F.col("user_id").alias(column)), column, "left_anti").select(*rows.columns)
    return rows

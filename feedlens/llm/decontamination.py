"""Search for benchmark items inside documents.

An item is short and a document may be long, so their overall similarity says
little; what counts is how much of the item the document contains. Each item
is looked up by its smallest shingle hashes, just so many
that a document holding the required share of the item must hold one of
them. Documents that do are verified by exact shingle containment.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import bound, keep

SHINGLE_WORDS = 5
BROADCAST_ROWS = 1_000_000  # sketch rows (16 bytes each) that every executor may hold


def _words() -> Column:
    return F.array_remove(F.split(F.lower(F.coalesce("text", F.lit(""))), r"[\x20\x09-\x0D]+"), "")


def with_shingles(df: DataFrame, name: str = "shingles", shorter: Sequence[int] = ()) -> DataFrame:
    """Add the hashes of the text's five-word runs, in order, then those of its runs of ``shorter`` numbers of words.

    A shorter text is one shingle; an empty or null one has none.
    """
    def runs(words: Column, length: int) -> Column:
        run = lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)])
        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(words) - length, F.lit(0))), run)

    every = lambda words: F.when(F.size(words) > 0, F.concat(*[runs(words, n) for n in (SHINGLE_WORDS, *shorter)]))
    return df.withColumn(name, bound(_words(), every))


def short_lengths(items: DataFrame) -> list[int]:
    """The numbers of words, under five, that items have; such an item is looked up as a run of its own length."""
    sizes = items.select(F.size(_words()).alias("n")).where(F.col("n").between(1, SHINGLE_WORDS - 1)).distinct()
    return sorted(r["n"] for r in sizes.collect())


def item_sketches(items: DataFrame, share: float = 0.8) -> tuple[DataFrame, DataFrame]:
    """(shingles, sketches) of the items: every distinct shingle, and the smallest hashes to look up.

    A document with ``share`` of an item's n shingles lacks at most
    ``n - ceil(share * n)`` of them, so one more hash than that can't be missed.
    """
    sets = (with_shingles(items).select("item_id", F.array_sort(F.array_distinct("shingles")).alias("shingles"))
            .withColumn("n_item", F.size("shingles")).where("n_item > 0")
            .withColumn("needed", F.ceil(F.col("n_item") * share - 1e-9).cast("int")))
    sketch = F.slice("shingles", 1, F.col("n_item") - F.col("needed") + 1)
    return (sets.select("item_id", "n_item", "needed", F.explode("shingles").alias("shingle")),
            sets.select(F.explode(sketch).alias("probe")).distinct())


def contaminated(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """One row per document and benchmark item it contains: doc_id, item_id, n_item, n_found, containment.

    A document contains an item if at least ``share`` of the item's distinct
    five-word shingles stand in it, or all of an item under five words. Items without words match nothing; equal
    items each match. Null ids can't be reported and are skipped. Either table may be empty.
    """
    shingles, probes = (keep(df, name) for df, name in zip(item_sketches(items, share), ("item-shingles", "item-sketches")))
    small = shingles.count() <= BROADCAST_ROWS
    side = F.broadcast if small else (lambda df: df)
    shorter = short_lengths(items)
    read = with_shingles(docs.select("doc_id", "text").where("doc_id is not null"), shorter=shorter)
    hits = (read.select("doc_id", F.explode_outer("shingles").alias("shingle"))
            .join(side(probes), F.col("shingle") == F.col("probe"), "left_semi").select("doc_id").distinct())
    candidates = keep(hits, "contamination-candidates")
    found = (with_shingles(docs.select("doc_id", "text").join(candidates, "doc_id", "left_semi"), shorter=shorter)
             .select("doc_id", F.explode_outer(F.array_distinct("shingles")).alias("shingle"))
             .join(side(shingles), "shingle").groupBy("doc_id", "item_id", "n_item", "needed")
             .agg(F.count_distinct("shingle").alias("n_found")))
    return (found.where("n_found >= needed")
            .select("doc_id", "item_id", "n_item", "n_found", (F.col("n_found") / F.col("n_item")).alias("containment")))


def drop_contaminated(docs: DataFrame, items: DataFrame, share: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that contain no benchmark item, with all their columns.

    Rows are told apart by their texts, so neither null nor repeated ids matter.
    """
    texts = docs.select(F.xxhash64("text").alias("doc_id"), "text")
    found = keep(contaminated(texts, items, share).select(F.col("doc_id").alias("_found")).distinct(), "contaminated")
    return docs.join(found, F.xxhash64(docs["text"]) == found["_found"], "left_anti").select(*docs.columns)

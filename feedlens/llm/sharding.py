"""Even shards by histogram sort.

Documents are ordered by a hash of their text, which keeps equal texts side by
side. Exact byte counts below candidate boundaries are refined until each
boundary lies within a tolerance of its target; only then are rows exchanged, once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import keep, numbered

KEY_BITS = 63
_COPY_BITS = 23  # low bits of the key, which order the copies of one text


def shard_key(text: Column, doc_id: Column) -> Column:
    """Position of a document in the sort: by its text, then by its id, both hashed."""
    low = (1 << _COPY_BITS) - 1
    return F.shiftrightunsigned(F.xxhash64(text), 1).bitwiseAND(F.lit((1 << KEY_BITS) - 1 - low)).bitwiseOR(
        F.xxhash64(doc_id).bitwiseAND(F.lit(low)))


def find_splitters(rows: DataFrame, shards: int, tolerance: float = 0.01, probe_bits: int = 8) -> list[int]:
    """Keys that cut ``rows`` (key, size) into ``shards`` ranges of nearly equal total size.

    Each round counts the exact bytes in equal cells of every range still in
    question and narrows it to the cell that holds the target, until the cell
    weighs no more than ``tolerance`` of a shard. The driver sees at most
    ``shards * 2**probe_bits`` sums a round.
    """
    total = rows.agg(F.sum("size")).first()[0] or 0
    found: dict[int, int] = {}
    open_ranges = {j: (0, KEY_BITS, 0) for j in range(1, shards)}  # target -> first key, width in bits, bytes before
    while open_ranges and total:
        places = sorted({(low, bits) for low, bits, _ in open_ranges.values()})
        step = {place: max(place[1] - probe_bits, 0) for place in places}
        inside = lambda p: (F.col("key") >= p[0]) & (F.col("key") <= p[0] + (1 << p[1]) - 1)
        cell = F.coalesce(*[F.when(inside(p), F.struct(F.lit(i).alias("place"), F.shiftright(F.col("key") - p[0], step[p]).alias("cell")))
                            for i, p in enumerate(places)])
        wanted = reduce(lambda a, b: a | b, map(inside, places))
        sums = rows.where(wanted).groupBy(cell.alias("at")).agg(F.sum("size").alias("bytes")).collect()
        held = {(places[r["at"]["place"]], r["at"]["cell"]): r["bytes"] for r in sums}
        for j, (low, bits, before) in list(open_ranges.items()):
            place, target = (low, bits), total * j / shards
            for k in sorted(c for p, c in held if p == place):
                weight = held[place, k]
                if before + weight >= target:
                    first, width = low + (k << step[place]), step[place]
                    if weight <= tolerance * total / shards or width == 0:
                        found[j] = first if target - before <= before + weight - target else first + (1 << width)
                        del open_ranges[j]
                    else:
                        open_ranges[j] = (first, width, before)
                    break
                before += weight
    return [found[j] for j in sorted(found)]


def sharded(docs: DataFrame, shards: int = 8, tolerance: float = 0.01) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard, slot.

    ``size`` is the text's UTF-8 bytes plus one, so empty and null texts take
    room too. Shards are equal in bytes within the tolerance. Copies of a text
    stay in one shard unless they outweigh the tolerance; a larger group is split
    by document id. ``slot`` numbers a shard's documents from 0 without gaps.
    Repeated rows are separate documents. An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = keep(docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                            F.crc32(text.cast("binary")).alias("text_crc32"), shard_key(text, F.col("doc_id")).alias("key")), "shard-keys")
    shard = reduce(lambda a, s: a + (F.col("key") >= s).cast("int"), find_splitters(rows, shards, tolerance), F.lit(0))
    return numbered(rows.withColumn("shard", shard), "shard", F.xxhash64("doc_id"),
                    [F.col("doc_id"), F.col("text_crc32")], "slot").select("doc_id", "size", "text_crc32", "shard", "slot")

"""Near duplicates by a Hamming join of MinHash signatures.

A document's signature holds 40 MinHash values of 16 bits, four to each of ten 64-bit
chunks. If two signatures differ in at most 19 values, one of their chunks differs in
at most one value. So each chunk is looked up four times, with one value blanked out each time, and every
pair within that distance meets under a key. Sets with a Jaccard similarity of 0.8 miss each other in
4 of 100 million cases. Documents that meet are compared on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm import texts
from feedlens.llm.graphs import components
from feedlens.llm.storage import keep

CHUNKS = 10
LANES = 4  # values of a chunk
SHINGLE_WORDS = 4
BLOCK_SETS, BLOCK_SHINGLES = 2000, 2_000_000  # sets of one gathering that a task compares with as many others
BROADCAST_ROWS = 200_000  # documents whose gatherings (about 100 bytes) every executor may hold

LinkFinder = Callable[[list[np.ndarray], int], list[tuple[int, int]]]


def signatures_of(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The chunks of every set's signature; sets mustn't be empty."""
    chunks = np.zeros((len(first) - 1, CHUNKS), np.uint64)
    for value in range(CHUNKS * LANES):
        least = np.minimum.reduceat(shingles * (texts.mix(np.uint64([value + 1])) | np.uint64(1)), first[:-1])
        chunks[:, value // LANES] |= texts.mix(least) >> np.uint64(48) << np.uint64(16 * (value % LANES))
    return chunks.view(np.int64)


def describe(words: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(doc_id, text_hash, node, n_shingles, signature); equal sets have the same ``node``, and empty ones no signature."""
    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, bounds in texts.text_blocks(batch["text"]):
                shingles, first = texts.shingle_sets(data, bounds, words)
                n = np.diff(first)
                full = n > 0
                ends = np.concatenate([[0], np.cumsum(full * CHUNKS)]).astype(np.int32)
                chunks = signatures_of(shingles, np.append(first[:-1][full], len(shingles))) if full.any() else np.zeros(0, np.int64)
                yield pa.record_batch([batch["doc_id"][rows], batch["text_hash"][rows], pa.array(texts.set_names(shingles, first)), pa.array(n),
                                       pa.ListArray.from_arrays(pa.array(ends), pa.array(chunks.ravel()))],
                                      ["doc_id", "text_hash", "node", "n_shingles", "signature"])
    return described


class Holders:
    """Which sets hold which shingles, to count what one set shares with every other."""

    def __init__(self, sets: list[np.ndarray]):
        self.n = np.array([len(s) for s in sets])
        self.ends = np.cumsum(self.n)
        self.owner = np.repeat(np.arange(len(sets)), self.n)
        _, self.token, self.holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        self.common = self.holders[self.token]
        self.by_token = self.owner[np.argsort(self.token, kind="stable")]
        self.start = np.cumsum(self.holders) - self.holders

    def able(self, percent: int) -> np.ndarray:
        """Sets of which enough shingles have a second holder; no other set can be similar to any."""
        return np.bincount(self.owner[self.common > 1], minlength=len(self.n)) * 100 >= self.n * percent

    def central_first(self) -> np.ndarray:
        """The sets in the order of how common their shingles are."""
        return np.argsort(-np.bincount(self.owner, weights=self.common, minlength=len(self.n)) / self.n, kind="stable")

    def tokens(self, one: int) -> np.ndarray:
        return self.token[self.ends[one] - self.n[one]:self.ends[one]]

    def shared(self, one: int) -> np.ndarray:
        """Shingles that ``one`` shares with each set."""
        return np.bincount(self.by_token[places(self.start, self.holders, self.tokens(one))], minlength=len(self.n))

    def similar(self, one: int, percent: int) -> np.ndarray:
        shared = self.shared(one)
        return 100 * shared >= percent * (self.n[one] + self.n - shared)


def places(start: np.ndarray, length: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """All places of the ``chosen`` runs, where run ``i`` has ``length[i]`` places from ``start[i]``."""
    counts = length[chosen]
    return np.arange(counts.sum()) + np.repeat(start[chosen] - (np.cumsum(counts) - counts), counts)


def links_within(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which links connect; at most one pair fewer than there are sets.

    The set whose shingles are the most common begins. All sets linked with it form the main group,
    whose members needn't be compared with each other; every set outside of it is compared with all others.
    """
    held = Holders(sets)
    able = held.able(percent)
    group = np.arange(len(sets))
    found = []
    order = held.central_first()
    order = order[able[order]]
    for one in order:
        if one != order[0] and group[one] == group[order[0]]:
            continue
        others = able & (group != group[one])
        if not others.any():
            continue
        for other in np.flatnonzero(others & held.similar(one, percent)):
            if group[other] != group[one]:
                found.append((one, other))
                group[group == group[other]] = group[one]
    return found


def compare_gatherings(percent: int, words: int, links_of: LinkFinder) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows arrive sorted by (leader, x, y); emit the links within each of these gatherings as (a, b)."""
    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, np.ndarray] = {}
        last = None

        def links() -> pa.RecordBatch:
            nodes = list(held)
            pairs = links_of(list(held.values()), percent) if len(held) > 1 else []
            return pa.record_batch([pa.array([nodes[i] for i, _ in pairs], pa.int64()), pa.array([nodes[j] for _, j in pairs], pa.int64())], ["a", "b"])

        for batch in batches:
            keys = list(zip(*(batch[k].to_pylist() for k in ("leader", "x", "y"))))
            wanted = batch["node"].to_numpy()
            for rows, data, bounds in texts.text_blocks(batch["text"]):
                shingles, first = texts.shingle_sets(data, bounds, words)
                names = texts.set_names(shingles, first)
                for i, row in enumerate(range(rows.start, rows.stop)):
                    if keys[row] != last:
                        if len(held) > 1:
                            yield links()
                        held, last = {}, keys[row]
                    if names[i] == wanted[row]:  # rows may repeat a doc_id with another text
                        held[int(names[i])] = shingles[first[i]:first[i + 1]].copy()
        yield links()
    return compared


def gatherings(nodes: DataFrame) -> DataFrame:
    """(leader, x, y, node): the sets to compare with each other, so that all that share a key meet.

    Every set with a key goes to the key's smallest set. Sets of a large group share most of their leaders, so
    few gatherings cover all its keys. A gathering above the block size is dealt into parts, and every two parts meet.
    """
    blanked = [F.xxhash64(F.lit(LANES * chunk + lane), F.col("signature")[chunk].bitwiseAND(F.lit(~(0xFFFF << 16 * lane) if lane < 3 else 0xFFFFFFFFFFFF)))
               for chunk in range(CHUNKS) for lane in range(LANES)]
    keys = nodes.select("node", "n", F.explode(F.array(*blanked)).alias("key"))
    leaders = keys.groupBy("key").agg(F.min("node").alias("leader"), F.count("*").alias("sets")).where("sets > 1").drop("sets")
    members = keep(keys.join(leaders, "key").select("leader", "node", "n").distinct(), "gatherings")
    parts = F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("int")
    return (members.join(members.groupBy("leader").agg(parts.alias("parts")), "leader")
            .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
            # parts meet in pairs; a part on its own is covered by any of its pairs
            .where("parts = 1 or part != other")
            .select("leader", F.least("part", "other").alias("x"), F.greatest("part", "other").alias("y"), "node"))


def similar_documents(docs: DataFrame, percent: int = 80, words: int = SHINGLE_WORDS, links_of: LinkFinder = links_within) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text): doc_id, n_shingles, component_id, kept.

    Documents are sets of shingles of ``words`` words and are linked when ``100 * shared >= percent * union``; ``component_id`` is
    the smallest doc_id that links lead to, and ``kept`` marks the document that stays of each component. Documents without words have no links. Rows that
    repeat a doc_id are told apart by their texts and kept together. A null doc_id never names a component that has
    another; rows whose component has none at all are kept. An empty table gives no rows.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash"))
    described = keep(docs.mapInArrow(describe(words), "doc_id long, text_hash long, node long, n_shingles long, signature array<long>"), "signatures")
    nodes = keep(described.where("n_shingles > 0").groupBy("node")
                 .agg(F.max(F.struct("doc_id", "text_hash")).alias("row"), F.first("n_shingles").alias("n"), F.first("signature").alias("signature")), "distinct-sets")

    meets = keep(gatherings(nodes).join(nodes.select("node", "row"), "node")
                 .groupBy("row", "node").agg(F.collect_list(F.struct("leader", "x", "y")).alias("places")), "places")
    if meets.count() <= BROADCAST_ROWS:
        meets = F.broadcast(meets)
    rows = (docs.join(meets, docs["doc_id"].eqNullSafe(F.col("row.doc_id")) & (docs["text_hash"] == F.col("row.text_hash")))
            .select("node", "text", F.explode("places").alias("place")).select("place.*", "node", "text"))
    edges = rows.repartition("leader", "x", "y").sortWithinPartitions("leader", "x", "y").mapInArrow(compare_gatherings(percent, words, links_of), "a long, b long")

    placed = (described.drop("signature", "text_hash").join(components(edges), "node", "left")
              .withColumn("component", F.coalesce("component", "node")))
    smallest = placed.where("n_shingles > 0").groupBy("component").agg(F.min("doc_id").alias("least"))
    named = placed.join(smallest, "component", "left").withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("least")).otherwise(F.col("doc_id")))
    return named.select("doc_id", "n_shingles", "component_id", F.coalesce(F.col("doc_id") == F.col("component_id"), F.col("component_id").isNull()).alias("kept"))

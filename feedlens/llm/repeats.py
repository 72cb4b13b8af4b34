"""Removal of long byte strings that occur more than once in a corpus.

Two places that share a long string also share its anchor, the substring with the smallest
hash, so only places with a common anchor can match. Runs of windows under one anchor are
pieces; pieces that occur twice are repeated as a whole. Where an anchor's pieces differ, those are compared
that also agree on the bytes before or after the anchor, as far as any match must. A
suffix array of them tells which windows still repeat: a breadth-first backward
extension on its Burrows-Wheeler transform finds common prefixes by increasing length and
stops at the minimum length, since whatever is still joined by then is a match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm import texts
from feedlens.llm.storage import keep

ANCHOR_BYTES = 32
SUFFIX_BYTES = 2 << 20  # text that a task sorts at once
BROADCAST_ROWS = 1_000_000  # text hashes (8 bytes each) that every executor may hold
_POSITION_BITS = 31


def _joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    n = min(len(left), len(right))
    both = left[:n] * np.uint64(0x9E3779B97F4A7C15)
    both += right[:n]
    both ^= both >> np.uint64(29)
    return both


def _sliding(values: np.ndarray, width: int, merge: Callable) -> np.ndarray:
    """``merge`` over every ``width`` neighbours, from runs of doubling length; runs may overlap."""
    size = 1
    while size * 2 <= width:
        values, size = merge(values, values[size:]), size * 2
    return merge(values, values[width - size:]) if size < width else values


def anchored_pieces(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(anchor, piece, doc, start, starts, ahead): runs of window starts that have one anchor, ``ahead`` bytes after the first."""
    smaller = lambda a, b: np.minimum(a[:len(b)], b[:len(a)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = batch["doc"].to_numpy()
            for rows, data, bounds in texts.text_blocks(batch["text"]):
                if len(data) < length:
                    continue
                single = texts.mix(data.astype(np.uint64) + np.uint64(1))
                grams = _sliding(single, ANCHOR_BYTES, _joined)
                windows = _sliding(single, length, _joined)
                places = np.arange(len(grams), dtype=np.uint64)
                packed = (grams >> np.uint64(_POSITION_BITS) << np.uint64(_POSITION_BITS)) | places
                anchors = (_sliding(packed, length - ANCHOR_BYTES + 1, smaller) & np.uint64((1 << _POSITION_BITS) - 1)).astype(np.int64)
                owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(windows)]
                starts = np.flatnonzero(np.arange(len(windows)) + length <= bounds[owner + 1])
                if not len(starts):
                    continue
                new = np.ones(len(starts), bool)
                new[1:] = (anchors[starts[1:]] != anchors[starts[:-1]]) | (owner[starts[1:]] != owner[starts[:-1]])
                first = starts[new]
                last = starts[np.append(np.flatnonzero(new)[1:], len(starts)) - 1]
                piece = texts.mix(windows[first] * np.uint64(3) + windows[last] + (last - first).astype(np.uint64))
                yield pa.record_batch([pa.array(grams[anchors[first]].view(np.int64)), pa.array(piece.view(np.int64)), pa.array(names[rows][owner[first]]),
                                       pa.array((first - bounds[owner[first]]).astype(np.int32)), pa.array((last - first + 1).astype(np.int32)),
                                       pa.array((anchors[first] - first).astype(np.int32))], ["anchor", "piece", "doc", "start", "starts", "ahead"])
    return run


def _sorted_rotations(text: np.ndarray, length: int) -> np.ndarray:
    """Suffix array of the text read as a ring, ordered by the first ``length`` symbols at least (prefix doubling)."""
    n, width = len(text), 7
    key = np.zeros(n, np.int64)
    for k in range(width):
        key = (key << 9) | np.roll(text, -k)
    while True:
        order = np.argsort(key)
        rank = np.zeros(n, np.int64)
        rank[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
        if width >= length or rank[order[-1]] == n - 1:
            return order
        key, width = (rank << 32) | np.roll(rank, -width), width * 2


def repeated_places(text: np.ndarray, length: int) -> np.ndarray:
    """Which places of ``text`` (symbols 0-511, a ring) begin a string of ``length`` symbols that also begins elsewhere.

    An interval of the suffix array holds the places that begin with one string. Putting a symbol before
    the string gives a longer one whose interval follows from the Burrows-Wheeler transform. Interval ends met
    for the first time at a string of k + 1 symbols separate neighbours with k symbols in common.
    """
    n = len(text)
    if n < 2:
        return np.zeros(n, bool)
    order = _sorted_rotations(text, length)
    before = text[order - 1].astype(np.int64)
    by_symbol = np.argsort(before.astype(np.uint16), kind="stable")
    extended = np.zeros(n, np.int64)
    extended[by_symbol] = np.arange(n)
    same = before[by_symbol[1:]] == before[by_symbol[:-1]]
    following, previous = np.full(n, n), np.full(n, -1)
    following[by_symbol[:-1][same]], previous[by_symbol[1:][same]] = by_symbol[1:][same], by_symbol[:-1][same]

    apart = np.zeros(n + 1, bool)
    apart[[0, n]] = True
    low, high = np.array([0]), np.array([n])
    for common in range(length):
        if not len(low):
            break
        size = high - low
        interval = np.repeat(np.arange(len(low)), size)
        row = np.arange(size.sum()) + np.repeat(low - np.append(0, np.cumsum(size)[:-1]), size)
        symbol = before[row] + interval * 512
        first, last = previous[row] < low[interval], following[row] >= high[interval]
        begin = extended[row[first]][np.argsort(symbol[first])]
        end = extended[row[last]][np.argsort(symbol[last])] + 1
        # the last symbol's interval ends the array, which is known from the start, but leads on from the empty string
        new = ~apart[end] | (common == 0)
        apart[end] = True
        low, high = begin[new], end[new]
    joined = ~apart
    found = np.zeros(n, bool)
    found[order] = joined[:-1] | joined[1:]
    return found


def differing_pieces(length: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Rows arrive sorted by ``beside``; emits repeated byte ranges (doc, low, high) of pieces that occur once."""
    def search(rows: list[tuple]) -> pa.RecordBatch:
        sizes = np.array([len(r[4]) + 1 for r in rows])
        ends = np.cumsum(sizes)
        text = np.zeros(ends[-1], np.int64)
        found = np.frombuffer(b"\0".join(r[4] for r in rows) + b"\0", np.uint8)
        text[:] = found.astype(np.int64) + 1
        text[ends - 1] = 0
        hit = repeated_places(text, length)
        doc, low, high = [], [], []
        for (_, copies, name, start, _, starts), at in zip(rows, ends - sizes):
            if copies == 1:
                edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[at:at + starts], [False]])))
                doc += [name] * (len(edges) // 2)
                low += (edges[::2] + start).tolist()
                high += (edges[1::2] + start + length - 1).tolist()
        return pa.record_batch([pa.array(doc, pa.int64()), pa.array(low, pa.int32()), pa.array(high, pa.int32())], ["doc", "low", "high"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in zip(*(batch[k].to_pylist() for k in ("beside", "copies", "doc", "start", "bytes", "starts"))):
                if size >= SUFFIX_BYTES and row[0] != held[-1][0]:
                    yield search(held)
                    held, size = [], 0
                held.append(row)
                size += len(row[4])
        if held:
            yield search(held)
    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for doc_id, text, low, high in zip(*(batch[k].to_pylist() for k in ("doc_id", "text", "low", "high"))):
            text, kept, at, removed, spans, end = (text or "").encode(), hashlib.sha256(), 0, 0, 0, -1
            for a, b in zip(low or (), high or ()):
                spans += a > end
                if b > at:
                    kept.update(text[at:max(a, at)])
                    removed += b - max(a, at)
                    at = b
                end = max(end, b)
            kept.update(text[at:])
            rows.append((doc_id, len(text), removed, spans, kept.hexdigest()))
        columns = list(zip(*rows)) or [[]] * 5
        yield pa.record_batch([pa.array(columns[0], batch["doc_id"].type), *(pa.array(c, pa.int64()) for c in columns[1:4]), pa.array(columns[4], pa.string())],
                              ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])


def _sides(length: int) -> Column:
    """The windows of a piece in two parts: those with at least half of their other bytes before the anchor, and the rest.

    Equal windows have their anchor at the same place, so they also agree on the half before or after it."""
    half = (length - ANCHOR_BYTES) // 2
    before = F.least(F.greatest(F.col("ahead") - half + 1, F.lit(0)), F.col("starts"))
    place = F.col("start") + F.col("ahead")
    part = lambda first, starts, beside: F.struct(first.alias("start"), starts.alias("starts"), beside.alias("beside_at"))
    return F.filter(F.array(part(F.col("start"), before, place - half), part(F.col("start") + before, F.col("starts") - before, place + ANCHOR_BYTES)),
                    lambda p: p["starts"] > 0)


def repeated_ranges(docs: DataFrame, length: int = 400) -> DataFrame:
    """Byte ranges (doc, low, high) covered by strings of ``length`` bytes that begin at two places or more.

    ``doc`` is the hash of the whole text, so copies of a text share their ranges. Ranges may overlap.
    """
    named = docs.select(F.xxhash64("text").alias("doc"), "text").where(F.octet_length("text") >= length)
    pieces = keep(named.mapInArrow(anchored_pieces(length), "anchor long, piece long, doc long, start int, starts int, ahead int"), "pieces")
    kinds = keep(pieces.groupBy("anchor", "piece").agg(F.count("*").alias("copies"), F.min(F.struct("doc", "start", "starts", "ahead")).alias("at")), "piece-kinds")
    varied = kinds.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor")
    compared = keep(kinds.join(varied, "anchor", "left_semi").select("anchor", "copies", "at.*"), "pieces-to-compare")
    wanted = keep(compared.select("doc").distinct(), "texts-to-compare")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    texts_once = named.join(wanted, "doc", "left_semi").groupBy("doc").agg(F.any_value("text").alias("text"))
    data = lambda first, size: F.substring(F.col("text").cast("binary"), first + 1, size)
    parts = (compared.select("anchor", "copies", "doc", (F.col("start") + F.col("ahead")).alias("place"), F.inline(_sides(length)))
             .join(texts_once, "doc")
             .select(F.xxhash64("anchor", F.col("beside_at") > F.col("place"), data(F.col("beside_at"), F.lit((length - ANCHOR_BYTES) // 2))).alias("beside"),
                     "copies", "doc", "start", "starts", data(F.col("start"), F.col("starts") + length - 1).alias("bytes")))
    some = (parts.repartition("beside").withColumn("n", F.count("*").over(Window.partitionBy("beside"))).where("n > 1").drop("n")
            .sortWithinPartitions("beside").mapInArrow(differing_pieces(length), "doc long, low int, high int"))
    whole = (pieces.join(kinds.where("copies > 1").select("anchor", "piece"), ["anchor", "piece"], "left_semi")
             .select("doc", F.col("start").alias("low"), (F.col("start") + F.col("starts") + length - 1).alias("high")))
    return whole.union(some).distinct()


def remove_repeats(docs: DataFrame, length: int = 400) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes, n_removed, n_spans, kept_sha256.

    Every byte goes that lies in a string of ``length`` bytes which also begins elsewhere, in the same or another
    text; all copies go, the first too. Null texts count as empty. Texts under ``length`` bytes lose nothing. Repeated rows are copies of each other.
    """
    ranges = (repeated_ranges(docs, length).groupBy("doc").agg(F.array_sort(F.collect_list(F.struct("low", "high"))).alias("r"))
              .select("doc", F.col("r.low").alias("low"), F.col("r.high").alias("high")))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", "text", F.xxhash64("text").alias("doc")).join(ranges, "doc", "left").select("doc_id", "text", "low", "high")
            .mapInArrow(_cut, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string"))

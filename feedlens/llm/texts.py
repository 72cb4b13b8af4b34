"""Vectorised splitting and hashing of UTF-8 texts inside Arrow tasks.

Texts are handled as blocks of bytes with document boundaries, so one numpy
call works on many documents at once and memory stays bounded by the block.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 18  # small enough for a core's cache
SHINGLE_WORDS = 5

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_tables: dict[str, np.ndarray] = {}

# White space: space, tab, line feed, vertical tab, form feed, carriage return.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2^64, at least ``n`` of each."""
    if len(_tables.get("up", ())) < n:
        for name, base in (("up", _BASE), ("down", _INVERSE)):
            table = np.full(max(n, BLOCK_BYTES + 1), base, np.uint64)
            table[0] = 1
            _tables[name] = np.cumprod(table, dtype=np.uint64)
    return _tables["up"], _tables["down"]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def text_blocks(column: pa.Array, most: int = BLOCK_BYTES) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Yield (rows, bytes, bounds): text ``i`` of the block is ``bytes[bounds[i]:bounds[i + 1]]``.

    Nulls count as empty texts. A block holds at least one whole text.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield slice(first, last), data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


@dataclass
class Pieces:
    """Words or lines of a block: byte ranges, hashes, and where each text's pieces begin."""

    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    first: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def owner(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())


def _hashed(data: np.ndarray, start: np.ndarray, end: np.ndarray, bounds: np.ndarray) -> Pieces:
    up, down = _powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[:len(data)], out=total[1:])
    hashes = mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))
    first = np.searchsorted(start, bounds)
    first[-1] = len(start)
    return Pieces(start, end, hashes, first)


def words_of(data: np.ndarray, bounds: np.ndarray) -> Pieces:
    """Maximal runs of bytes that aren't white space; words end where their text ends."""
    inside = ~IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[:-1][np.diff(bounds) > 0]
    begins[edges] = inside[edges]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    return _hashed(data, np.flatnonzero(begins), np.flatnonzero(ends) + 1, bounds)


def lines_of(data: np.ndarray, bounds: np.ndarray) -> Pieces:
    r"""Lines split at ``\n``; a text of length 0 has no line."""
    breaks = np.flatnonzero(data == 10)
    full = np.diff(bounds) > 0
    start = np.union1d(bounds[:-1][full], breaks + 1)
    start = start[start < len(data)]
    # a text that ends in a newline has an empty last line, which carries no word and is left out
    end = np.append(start[1:], len(data))[:len(start)].astype(np.int64)
    end -= (data[end - 1] == 10) & (end > start)
    return _hashed(data, start, end, bounds)


def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` between consecutive ``bounds``."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return np.diff(total[bounds])


def windows_of(words: Pieces, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(hash, first word, owner) of every run of ``size`` words within one text."""
    n = len(words.hash) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    owner = words.owner()
    at = np.flatnonzero(owner[:n] == owner[size - 1:])
    hashes = np.zeros(len(at), np.uint64)
    for k in range(size):
        hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + words.hash[at + k]
    return mix(hashes), at, owner[at]


def shingle_sets(data: np.ndarray, bounds: np.ndarray, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text, sorted within the text, and where each set begins.

    Words are lower-cased (A-Z). A text with fewer than ``size`` words has its
    whole word sequence as its only shingle; one without words has none.
    """
    words = words_of(LOWER[data], bounds)
    hashes, _, owner = windows_of(words, size)
    short = np.flatnonzero((words.counts() > 0) & (words.counts() < size))
    if len(short):
        whole = np.zeros(len(short), np.uint64)
        for k in range(size - 1):
            there = words.counts()[short] > k
            at = np.minimum(words.first[short] + k, len(words.hash) - 1)
            whole = np.where(there, whole * np.uint64(0xD6E8FEB86659FD93) + words.hash[at] + np.uint64(1), whole)
        hashes, owner = np.concatenate([hashes, mix(whole)]), np.concatenate([owner, short])
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    return hashes[new], np.searchsorted(owner[new], np.arange(len(bounds)))


def set_names(shingles: np.ndarray, first: np.ndarray) -> np.ndarray:
    """A hash of each text's whole shingle set: equal sets have equal names."""
    total = np.zeros(len(shingles) + 1, np.uint64)
    np.cumsum(mix(shingles + np.uint64(0x5851F42D4C957F2D)), out=total[1:])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)

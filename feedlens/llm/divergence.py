"""How far the sources of each language differ in their use of words.

Every source's word counts give each word a share; the divergence between two
sources sums a function of the two shares over the whole vocabulary. Words with
equal counts in a source have equal shares, so each source keeps one bitmap of
words per count. The bitmaps of two sources, ANDed and counted, say how many words
have each pair of shares, and the function is worked out once for each such pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.storage import keep
from feedlens.llm.texts import LOWER, text_blocks

BLOCK_BYTES = 1 << 22
SCALE = 1_000_000_000
SLAB_TERMS = 4096  # terms whose bitmaps meet in one task
TILE_SOURCES = 128  # sources of one language compared with as many others in one task
CELLS = 1 << 22  # bitmap pairs ANDed at once

# Terms are runs of ASCII letters and of bytes beyond ASCII.
IN_TERM = np.zeros(256, bool)
IN_TERM[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True


def terms_of(data: np.ndarray, bounds: np.ndarray) -> tuple[pa.StringArray, np.ndarray]:
    """The terms of a block of texts, A-Z lower-cased, and the text that each stands in."""
    inside = IN_TERM[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = bounds[:-1][np.diff(bounds) > 0]
    begins[edges] = inside[edges]
    ends[edges[1:] - 1] = inside[edges[1:] - 1]
    start = np.flatnonzero(begins)
    offsets = np.zeros(len(start) + 1, np.int32)
    np.cumsum(np.flatnonzero(ends) + 1 - start, out=offsets[1:])
    letters = LOWER[data[inside]]
    terms = pa.StringArray.from_buffers(len(start), pa.py_buffer(offsets), pa.py_buffer(letters))
    return terms, np.searchsorted(bounds, start, "right") - 1


def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, source, term, n, docs): occurrences and documents of each term, summed over a block of texts."""
    for batch in batches:
        langs, sources = (batch[k].dictionary_encode() for k in ("lang", "source"))
        group = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
        for rows, data, bounds in text_blocks(batch["text"], BLOCK_BYTES):
            terms, owner = terms_of(data, bounds)
            if not len(terms):
                continue
            coded = terms.dictionary_encode()
            size = len(coded.dictionary)
            in_doc, n = np.unique(owner * size + coded.indices.to_numpy(), return_counts=True)
            cells, at = np.unique(group[rows][in_doc // size] * size + in_doc % size, return_inverse=True)
            total = np.zeros(len(cells), np.int64)
            np.add.at(total, at, n)
            group_of = cells // size
            yield pa.record_batch([langs.dictionary.take(pa.array(group_of // len(sources.dictionary))),
                                   sources.dictionary.take(pa.array(group_of % len(sources.dictionary))),
                                   coded.dictionary.take(pa.array(cells % size)), pa.array(total), pa.array(np.bincount(at))],
                                  ["lang", "source", "term", "n", "docs"])


def share(n: str, total: str, terms: str):
    """The scaled share of a term with ``n`` of ``total`` occurrences among ``terms`` terms, each counted once more."""
    wide = [f"cast({x} as decimal(20,0))" for x in (f"{n} + 1", f"{total} + {terms}")]
    return F.expr(f"1 + (cast({SCALE} as decimal(10,0)) * {wide[0]}) div {wide[1]}")


def joint_divergence(table: pa.Table) -> pa.Table:
    """Sum the divergence of all source pairs over one slab of terms.

    Rows (word, source, p, bits, tile) hold the terms to which a source gives the share ``p``;
    in a slab of two tiles only sources of different tiles are paired.
    """
    names = table["source"].combine_chunks().dictionary_encode()
    source, size = names.indices.to_numpy(), len(names.dictionary)
    p, word, tile = (table[k].to_numpy() for k in ("p", "word", "tile"))
    bits = table["bits"].to_numpy().view(np.uint64)
    value = np.zeros((size, size), np.int64)
    order = np.argsort(word, kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(word[order])) + 1):
        step = max(1, CELLS // len(rows))
        for first in range(0, len(rows), step):
            some = rows[first:first + step]
            both = bits[some][:, None] & bits[rows]
            a, b = np.nonzero(both)
            one, other = some[a], rows[b]
            f = (p[one] - p[other]) ** 2 // p[other]
            np.add.at(value, (source[one], source[other]), np.bitwise_count(both[a, b]).astype(np.int64) * f)
    tile_of = np.zeros(size, np.int64)
    tile_of[source] = tile
    wanted = (tile_of[:, None] != tile_of) | (table["x"][0] == table["y"][0])
    np.fill_diagonal(wanted, False)
    i, j = np.nonzero(wanted)
    lang = pa.array([table["lang"][0].as_py()] * len(i), pa.string())
    return pa.table([lang, names.dictionary.take(pa.array(i)), names.dictionary.take(pa.array(j)), pa.array(value[i, j])],
                    ["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame, least_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """(lang, source, part, item, value, rank) for the sources of each language in ``docs`` (text, lang, source).

    A language's vocabulary is every term in at least ``least_docs`` of its documents. With a source's scaled shares p
    and the other side's shares q, a term diverges by ``floor((p - q)^2 / q)``. Part ``pair`` has every other source of the
    language, with the sum over the vocabulary; part ``term`` has the ``top_terms`` terms that the source uses more than its
    language does. Null counts as empty text, repeated rows count each time, sources without terms take part with zero
    counts, a language without vocabulary has pairs of value 0, and an empty table gives no rows.
    """
    named = docs.select("text", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")])
    cells = keep(named.mapInArrow(count_terms, "lang string, source string, term string, n long, docs long")
                 .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    terms = keep(cells.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs"))
                 .where(F.col("docs") >= least_docs).drop("docs"), "vocabulary")

    # a term's place in the bitmaps: terms that are about equally frequent share a word of 64 bits, so it has few counts
    slabs = 1 + terms.count() // SLAB_TERMS
    place = F.row_number().over(Window.partitionBy("lang", "slab").orderBy(F.desc("lang_n"), "term")) - 1
    terms = (terms.withColumn("slab", F.pmod(F.xxhash64("term"), F.lit(slabs)).cast("int")).withColumn("at", place)
             .withColumn("word", F.expr("at div 64").cast("int")).withColumn("bit", F.expr("shiftleft(1L, cast(at % 64 as int))")).drop("at"))
    used = keep(cells.drop("docs").join(terms, ["lang", "term"]), "source-terms")

    langs = terms.groupBy("lang").agg(F.count("*").alias("v"), F.sum("lang_n").alias("lang_total"))
    groups = (named.select("lang", "source").distinct()
              .join(used.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(langs, "lang", "left")
              .select("lang", "source", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "v", "lang_total")]))
    tiles = F.ceil(F.count("*").over(Window.partitionBy("lang")) / TILE_SOURCES).cast("int")
    groups = keep(groups.withColumn("tiles", tiles).withColumn("tile", F.pmod(F.xxhash64("source"), "tiles").cast("int")), "sources")

    bitmaps = used.groupBy("lang", "slab", "word", "source", "n").agg(F.bit_or("bit").alias("bits"))
    # terms that a source doesn't have are the complement of those that it has
    there = bitmaps.groupBy("lang", "slab", "word", "source").agg(F.bit_or("bits").alias("there"))
    absent = (terms.groupBy("lang", "slab", "word").agg(F.bit_or("bit").alias("all")).join(groups.select("lang", "source"), "lang")
              .join(there, ["lang", "slab", "word", "source"], "left")
              .select("lang", "slab", "word", "source", F.lit(0).cast("long").alias("n"), F.expr("all & ~coalesce(there, 0L)").alias("bits")).where("bits != 0"))
    shares = (bitmaps.unionByName(absent).join(groups, ["lang", "source"])
              .select("lang", "slab", "word", "source", share("n", "total", "v").alias("p"), "bits", "tile",
                      F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"))
              .withColumn("x", F.least("tile", "other")).withColumn("y", F.greatest("tile", "other")).drop("other"))
    sums = (shares.groupBy("lang", "slab", "x", "y").applyInArrow(joint_divergence, "lang string, source string, item string, value long")
            .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    pairs = (groups.select("lang", "source").join(groups.select("lang", F.col("source").alias("item")), "lang").where("source != item")
             .join(sums, ["lang", "source", "item"], "left").withColumn("value", F.coalesce("value", F.lit(0).cast("long"))))

    more = (used.join(groups.drop("tile", "tiles"), ["lang", "source"])
            .withColumn("p", share("n", "total", "v")).withColumn("q", share("lang_n", "lang_total", "v")).where("p > q")
            .select("lang", "source", F.col("term").alias("item"), F.expr("((p - q) * (p - q)) div q").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")).select(columns)
            .union(more.withColumn("rank", rank).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")).select(columns)))

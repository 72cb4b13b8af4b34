"""Length buckets for batches of documents with little padding.

A batch pads its documents to a common length. Dynamic programming over the
corpus's length histogram picks the bucket lengths that waste the fewest
padding tokens, and each bucket is then cut into batches that fill a token budget.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import keep, numbered


def word_count(text: Column) -> Column:
    """Whitespace-separated words of a text (null: none), a stand-in for a tokenizer's length."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def length_cell(length: Column, exact: int = 256) -> Column:
    """Histogram cell of a length: single lengths up to ``exact``, then steps of under one percent."""
    octave = F.greatest(F.floor(F.log2(F.greatest(length, F.lit(1)))) - int(np.log2(exact)) + 1, F.lit(0)).cast("int")
    step = F.pow(F.lit(2.0), octave)
    return (octave.cast("long") * exact + F.floor(length / step)).cast("long")


def best_buckets(most: np.ndarray, count: np.ndarray, tokens: np.ndarray, buckets: int) -> list[int]:
    """Bucket lengths minimising padding, from each histogram cell's greatest length, rows and tokens.

    ``cost[j]`` is the least padding of the cells up to ``j`` with the buckets
    used so far; each further bucket tries every earlier cell as its lower edge.
    """
    n = len(most)
    if not n:
        return []
    rows, sums = np.append(0, np.cumsum(count)), np.append(0, np.cumsum(tokens))
    cost = most * rows[1:] - sums[1:]
    back = []
    for _ in range(min(buckets, n) - 1):
        best, edge = cost.copy(), np.full(n, -1)
        for j in range(1, n):
            tried = cost[:j] + most[j] * (rows[j + 1] - rows[1:j + 1]) - (sums[j + 1] - sums[1:j + 1])
            i = int(tried.argmin())
            if tried[i] < best[j]:
                best[j], edge[j] = tried[i], i
        cost = best
        back.append(edge)
    chosen, j = [int(most[-1])], n - 1
    for edge in reversed(back):
        if edge[j] >= 0:
            j = int(edge[j])
            chosen.append(int(most[j]))
    return chosen[::-1]


def packed_batches(docs: DataFrame, length: Column | None = None, buckets: int = 16,
                   batch_tokens: int = 65536, carried: Sequence[str] = ()) -> DataFrame:
    """One row per document: doc_id, n_tokens, bucket_length, batch, position, padding and the ``carried`` columns.

    ``length`` gives a document's tokens (default: its words). Batches of a
    bucket hold as many documents as fit ``batch_tokens`` after padding; a
    document longer than the budget has a batch of its own. Empty and null texts
    have length 0 and are packed like others. Documents are mixed by a hash of
    their id; equal rows are interchangeable. An empty table gives an empty result.
    """
    lengths = keep(docs.select("doc_id", *carried, (word_count(F.col("text")) if length is None else length).cast("long").alias("n_tokens")),
                   "document-lengths")
    cells = (lengths.groupBy(length_cell(F.col("n_tokens")).alias("cell"))
             .agg(F.max("n_tokens").alias("most"), F.count("*").alias("rows"), F.sum("n_tokens").alias("tokens"))
             .orderBy("most").collect())  # a few hundred cells for every doubling of the longest text
    edges = best_buckets(*(np.array([c[k] for c in cells], np.int64) for k in ("most", "rows", "tokens")), buckets)
    edge = F.coalesce(*[F.when(F.col("n_tokens") <= e, F.lit(e)) for e in edges], F.lit(edges[-1] if edges else 0))
    rows = numbered(lengths.withColumn("bucket_length", edge.cast("long")), "bucket_length",
                    F.xxhash64("doc_id"), [F.col("doc_id"), F.col("n_tokens")], "_number")
    room = F.greatest(F.floor(batch_tokens / F.greatest("bucket_length", F.lit(1))), F.lit(1))
    return rows.select("doc_id", "n_tokens", "bucket_length", F.floor(F.col("_number") / room).alias("batch"),
                       (F.col("_number") % room).alias("position"),
                       (F.col("bucket_length") - F.col("n_tokens")).alias("padding"), *carried)

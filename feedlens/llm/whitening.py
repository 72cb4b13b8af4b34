"""Whitened principal components of embeddings from exact integer sums.

Entries become integers, and the sums of their products are counted rather than
added in floating point: each dimension's binary digits are packed across rows into
64-bit words, and the common ones of two digits' words, weighted by the digits'
values, give the cross-product. Task order and table size make no difference to the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import keep

STEPS = 1024  # integer steps per unit
BLOCK_ROWS = 1 << 13
LARGEST = 2.0 ** 40
EXACT = pa.decimal128(38, 0)


def integer_vectors(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(rows, floor(STEPS * entries)) for the vectors of each length; those with a null, non-finite or huge entry are left out."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy().astype(np.int64)
    flat = pc.list_flatten(column).cast(pa.float64()).to_numpy(zero_copy_only=False)
    first = np.cumsum(lengths) - lengths
    for length in np.unique(lengths[lengths > 0]):
        for rows in np.split(at := np.flatnonzero(lengths == length), range(BLOCK_ROWS, len(at), BLOCK_ROWS)):
            values = flat[first[rows][:, None] + np.arange(length)]
            good = (np.abs(values) < LARGEST).all(axis=1)
            if good.any():
                yield rows[good], np.floor(values[good] * STEPS).astype(np.int64)


def cross_products(x: np.ndarray) -> np.ndarray:
    """``x.T @ x`` for integers that aren't negative, as exact Python integers, by counting common binary digits."""
    rows, size = x.shape
    digits = max(1, int(x.max()).bit_length())
    planes = np.zeros((digits, size, -(-rows // 64) * 8), np.uint8)
    for digit in range(digits):
        planes[digit, :, :-(-rows // 8)] = np.packbits((x.T >> digit & 1).astype(np.uint8), axis=1)
    words = planes.reshape(digits * size, -1).view(np.uint64)
    total = np.zeros((size, size), object)
    for one in range(digits):
        for at in range(size):
            common = np.bitwise_count(words[one * size + at] & words).sum(axis=1, dtype=np.int64).reshape(digits, size)
            # two digits' counts fit 64 bits together with any weight that these can hold
            small = min(digits, max(0, 62 - one - rows.bit_length()))
            total[at] += (common[:small] << (one + np.arange(small))[:, None]).sum(axis=0).astype(object) if small else 0
            for other in range(small, digits):
                total[at] += common[other].astype(object) << (one + other)
    return total


def scatter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(size, i, j, total) summed over a task's vectors of each length: products of two dimensions, sums (j = -1) and rows (i = j = -1)."""
    found: dict[int, np.ndarray] = {}
    for batch in batches:
        for _, x in integer_vectors(batch["embedding"]):
            least = x.min(axis=0)
            shifted = x - least
            back, sums = least.astype(object), shifted.astype(object).sum(axis=0)
            size = x.shape[1]
            part = np.zeros((size + 1, size + 1), object)
            part[:-1, :-1] = cross_products(shifted) + np.outer(back, sums) + np.outer(sums, back) + len(x) * np.outer(back, back)
            part[:-1, -1] = part[-1, :-1] = sums + len(x) * back
            part[-1, -1] = len(x)
            found[size] = found.get(size, 0) + part
    for size, total in found.items():
        i, j = np.triu_indices(size + 1)
        yield pa.record_batch([pa.array(np.full(len(i), size)), pa.array(np.where(i == size, -1, i)), pa.array(np.where(j == size, -1, j)),
                               pa.array(total[i, j].tolist(), EXACT)], ["size", "i", "j", "total"])


def projected(size: int, n: int, sums: list[int], axes: np.ndarray) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """(vec_id, deviation, whitened) of each vector of the length ``size``."""
    middle = [s // n for s in sums]
    rest = np.array([s - n * m for s, m in zip(sums, middle)], object)  # below n, so entries stay exact where sums are long
    constant = int((rest ** 2).sum())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, x in integer_vectors(batch["embedding"]):
                if x.shape[1] != size:
                    continue
                off = x - np.array(middle)
                fits = int(np.abs(off).max()) ** 2 * size < 1 << 62 and int(np.abs(off).max()) * n * size < 1 << 62
                exact = off if fits else off.astype(object)
                squares, mixed = (exact ** 2).sum(axis=1), (exact * rest.astype(exact.dtype)).sum(axis=1)
                deviation = [n * n * int(a) - 2 * n * int(b) + constant for a, b in zip(squares, mixed)]
                text = pa.array([str(d) for d in deviation])
                white = (off - (rest / n).astype(float)) @ axes
                ends = np.arange(len(rows) + 1, dtype=np.int32) * axes.shape[1]
                yield pa.record_batch([batch["vec_id"].take(pa.array(rows)), text, pa.ListArray.from_arrays(pa.array(ends), pa.array(white.ravel()))],
                                      ["vec_id", "deviation", "whitened"])
    return project


def whitened_embeddings(vectors: DataFrame, components: int = 8) -> DataFrame:
    """(vec_id, component, n, deviation, whitened, explained, identity_error) for each vector and leading principal component.

    Entries become ``x = floor(1024 * entry)``; a constant added to all of them changes nothing here. Vectors that are null, empty
    or hold a null, non-finite or huge (2^40) entry are left out, as are those of another length than most (of the longer one in a
    tie). ``deviation`` is the exact sum of ``(n * x - sum of x)^2`` over the dimensions, null where it exceeds 64 bits. Components without variance don't exist, so a
    table of equal vectors, like an empty one, gives no rows. Repeated rows count each time.
    """
    vectors = vectors.select("vec_id", "embedding")
    sums = keep(vectors.mapInArrow(scatter, "size long, i long, j long, total decimal(38,0)")
                .groupBy("size", "i", "j").agg(F.sum("total").alias("total")), "cross-products")
    most = sums.where("i = -1").orderBy(F.desc("total"), F.desc("size")).select("size", "total").first()
    empty = vectors.sparkSession.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    if most is None:
        return empty
    size, n = most["size"], int(most["total"])
    total = np.zeros((size + 1, size + 1), object)
    for row in sums.where(F.col("size") == size).toLocalIterator():  # one number for each pair of dimensions
        total[row["i"], row["j"]] = total[row["j"], row["i"]] = int(row["total"])
    means = total[-1, :-1]
    # centred as integers, so nothing is lost to cancellation
    covariance = ((n * total[:-1, :-1] - np.outer(means, means)) / (n * n)).astype(float)
    variances, axes = np.linalg.eigh(covariance)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > max(variances.max(), 0) * size * np.finfo(float).eps]
    if not len(order):
        return empty
    axes = axes[:, order] / np.sqrt(variances[order])

    white = keep(vectors.mapInArrow(projected(size, n, means.tolist(), axes), "vec_id long, deviation string, whitened array<double>"), "whitened")
    pairs = [(i, j) for i in range(len(order)) for j in range(i, len(order))]
    products = white.agg(*[F.sum(F.col("whitened")[i] * F.col("whitened")[j]) for i, j in pairs]).first()
    error = max(abs(product / n - (i == j)) for product, (i, j) in zip(products, pairs))
    explained = F.array(*[F.lit(float(v)) for v in variances[order] / np.trace(covariance)])
    return (white.select("vec_id", F.expr("try_cast(deviation as long)").alias("deviation"), F.posexplode("whitened").alias("at", "whitened"))
            .select("vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("at")].alias("explained"), F.lit(float(error)).alias("identity_error")))

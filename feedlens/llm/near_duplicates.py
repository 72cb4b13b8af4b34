"""Near-duplicate documents by a token-group matrix.

Documents are sets of five-word shingles and are linked when the sets' Jaccard
similarity reaches a threshold. Documents whose signatures meet are gathered. In each gathering, similar
sets first form groups, and a matrix of shingles and groups stores the union of each group's shingles. A set can be
similar to a member only if enough of its shingles stand in the union, so most
groups are refused with one count, and only the others are opened and their members compared.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.signatures import Holders, places, similar_documents
from feedlens.llm.storage import keep


def links_by_group(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Pairs of similar sets that connect all sets which links connect; at most one pair fewer than there are sets."""
    held = Holders(sets)
    able = held.able(percent)
    group = np.full(len(sets), -1)
    found = []
    for one in held.central_first():  # each group is one set and all free ones that are similar to it
        if group[one] < 0:
            joins = able & (group < 0) & held.similar(one, percent) if able[one] else np.zeros(len(sets), bool)
            joins[one] = False
            group[joins] = group[one] = one
            found += [(one, other) for other in np.flatnonzero(joins)]

    # the matrix, as the groups in which each shingle occurs
    cells = np.unique(held.token[able[held.owner]] * len(sets) + group[held.owner[able[held.owner]]])
    groups_of, token_of = cells % len(sets), cells // len(sets)
    start = np.searchsorted(token_of, np.arange(len(held.holders)))
    length = np.diff(np.append(start, len(cells)))
    members = np.bincount(group, minlength=len(sets))
    rank = np.zeros(len(sets), np.int64)
    rank[np.argsort(-members, kind="stable")] = np.arange(len(sets))
    linked = group.copy()
    for one in np.flatnonzero(able & (rank[group] > 0)):  # of two groups, the smaller one's sets ask the larger one
        in_union = np.bincount(groups_of[places(start, length, held.tokens(one))], minlength=len(sets))
        opened = (in_union * 100 >= held.n[one] * percent) & (rank < rank[group[one]])
        candidates = able & opened[group] & (linked != linked[one])
        if candidates.any():
            for other in np.flatnonzero(candidates & held.similar(one, percent)):
                if linked[other] != linked[one]:
                    found.append((one, other))
                    linked[linked == linked[other]] = linked[one]
    return found


def linked_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents are linked when ``100 * shared >= percent * union`` of their
    distinct shingles; ``component_id`` is the smallest doc_id that links lead
    to. Documents without words have no shingles and no links, and stand for
    themselves. Rows that repeat a doc_id are told apart by their texts. An empty
    table gives an empty result.
    """
    return similar_documents(docs, percent, words=5, links_of=links_by_group).drop("kept")


def keep_first_of_each_group(docs: DataFrame, percent: int = 80) -> DataFrame:
    """One row of every group of linked documents, with all columns: the one with the smallest doc_id.

    Where doc_id is null or repeats, it doesn't tell rows apart. The table is then
    written once with a number for each row, and rows are linked by their numbers.
    """
    ids = docs.agg(F.count("*").alias("n"), F.count_distinct("doc_id").alias("different")).first()
    if ids["n"] == ids["different"]:
        later = keep(linked_documents(docs, percent).where("component_id != doc_id").select("doc_id"), "later-duplicates")
        return docs.join(later, "doc_id", "left_anti").select(*docs.columns)
    numbered = keep(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    linked = linked_documents(numbered.select(F.col("_row").alias("doc_id"), "text"), percent).withColumnRenamed("doc_id", "_row")
    first = (linked.join(numbered.select("_row", "doc_id"), "_row").groupBy("component_id")
             .agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "_row")).alias("first")))
    return numbered.join(keep(first.select("first._row"), "first-of-groups"), "_row", "left_semi").select(*docs.columns)

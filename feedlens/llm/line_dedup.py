"""Removal of repeated lines, also of lines that differ by one character.

Two texts are within one edit if deleting at most one character from each, at
the same place, makes them equal. Emitting every one-character deletion of every line
would multiply the corpus by the length of its lines, so deletions are made
in two steps: first a whole block of the line is deleted, which few lines have in
common with another, and then single characters of the block, for those lines only.
Equal variants meet, the edit distance is verified, and the earliest line stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.storage import bound, keep

BROADCAST_ROWS = 1_000_000  # line places (16 bytes each) that every executor may hold


def _halves(line: Column) -> Column:
    """Hashes of a line's first and last halves, for both ways to halve the length of a neighbour.

    One edit leaves the first or the last half of two lines alike, so a line
    that shares no half with another one has no neighbour.
    """
    n = F.length(line)
    sizes = [F.floor(n / 2).cast("int"), F.floor((n - 1) / 2).cast("int")]
    return F.array_distinct(F.array(*[F.xxhash64(F.lit(side), size, F.substr(line, start, size))
                                      for size in sizes for side, start in ((0, F.lit(1)), (1, n - size + 1))]))


def _without_block(line: Column) -> Column:
    """(rest, block) for every block that can hold an edit; ``rest`` hashes what is left of the line.

    Blocks are a sixteenth to an eighth of the line. Their width is taken for the line's own length and
    for one character more, and the text after a block starts at its end or one character
    later, so that a line and its neighbour with one character more agree.
    """
    n = F.length(line)
    width = lambda length: F.greatest(F.pow(F.lit(2.0), F.ceil(F.log2(length / 16.0))), F.lit(1.0)).cast("int")
    cut = lambda w, k, d: F.struct(F.xxhash64(w, k, F.left(line, k * w), F.substr(line, k * w + d + 1, n)).alias("rest"),
                                   F.substr(line, k * w + 1, d).alias("block"))
    return F.flatten(F.flatten(F.transform(F.array_distinct(F.array(width(n), width(n + 1))), lambda w: F.transform(
        F.sequence(F.lit(0), F.floor(n / w).cast("int")), lambda k: F.array(cut(w, k, w), cut(w, k, w + 1))))))


def _lines(docs: DataFrame) -> DataFrame:
    """Every line that is not blank."""
    return (docs.where("doc_id is not null").select("doc_id", F.posexplode_outer(F.split("text", "\n")).alias("line_no", "line"))
            .where(F.col("line").rlike(r"[^\s\p{Z}]")))


def near_lines(lines: DataFrame) -> DataFrame:
    """Of distinct lines (first, line): ``first`` of each that is one edit from a line that comes earlier."""
    cuts = lines.select("first", F.inline(_without_block(F.col("line"))))
    met = cuts.groupBy("rest").agg(F.min("first").alias("a"), F.max("first").alias("b")).where("a < b").select("rest")
    n = F.length("block")
    deletions = F.transform(F.sequence(F.lit(0), n), lambda i: F.struct(
        i.alias("at"), F.concat(F.left(F.col("block"), i - 1), F.substr(F.col("block"), i + 1, n)).alias("left_over")))
    variants = (cuts.join(met, "rest", "left_semi").distinct().select("rest", "first", "block", F.explode(deletions).alias("v"))
                .select("first", "block", F.col("v.at").alias("at"),
                        F.xxhash64("rest", F.when(F.col("v.at") == 0, F.col("block")).otherwise(F.col("v.left_over"))).alias("key")))
    # a changed character is deleted at the same place in both lines; an added one only in the longer line
    line = F.struct("first", "block")
    same_place = F.min(line).over(Window.partitionBy("key", "at"))
    group = Window.partitionBy("key")
    other = F.when(F.col("at") == 0, F.min(line).over(group)).otherwise(F.min(F.when(F.col("at") == 0, line)).over(group))
    close = lambda w: (w["first"] < F.col("first")) & (F.levenshtein(w["block"], F.col("block")) <= 1)
    return (variants.withColumns({"same_place": same_place, "other": other})
            .where(close(F.col("same_place")) | close(F.col("other"))).select("first").distinct())


def repeated_lines(docs: DataFrame, least_chars: int = 20) -> DataFrame:
    """Lines to remove: doc_id, line_no (from 0).

    Lines that are equal or linked by single edits form a group, of which the
    earliest stays (by doc_id, then line number). Lines under ``least_chars``
    characters only match equal ones, since one edit can change all that they
    say. Blank lines separate paragraphs and stay.
    """
    hashes = [F.xxhash64("line").alias("h1"), F.hash("line").alias("h2")]
    halves = F.when(F.length("line") >= least_chars, _halves(F.col("line")))
    places = keep(_lines(docs).select("doc_id", "line_no", *hashes, halves.alias("halves")), "line-places")
    kinds = keep(places.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "line_no")).alias("first"), F.count("*").alias("copies"),
                                                F.first("halves").alias("halves")), "line-kinds")
    halves = kinds.select("first", F.explode("halves").alias("half"))
    shared = halves.groupBy("half").agg(F.count("*").alias("n")).where("n > 1").select("half")
    wanted = keep(halves.join(shared, "half", "left_semi").select("first.*").distinct(), "lines-to-compare")
    if wanted.count() <= BROADCAST_ROWS:
        wanted = F.broadcast(wanted)
    compared = keep(_lines(docs).where(F.length("line") >= least_chars).join(wanted, ["doc_id", "line_no"], "left_semi")
                    .select(F.struct("doc_id", "line_no").alias("first"), "line"), "compared-lines")
    near = near_lines(compared).withColumn("near", F.lit(True))
    bad = kinds.join(near, "first", "left").where("copies > 1 or near").select("h1", "h2", "first", "near")
    return (places.join(bad, ["h1", "h2"]).where(F.col("near").isNotNull() | (F.struct("doc_id", "line_no") != F.col("first")))
            .select("doc_id", "line_no"))


def drop_repeated_lines(docs: DataFrame, least_chars: int = 20) -> DataFrame:
    """``docs`` without repeated lines, plus ``n_lines_removed``.

    Documents that lose every line stay, with an empty text; null texts
    stay null. Rows without doc_id are left alone. ``doc_id`` names a document:
    rows that repeat it are copies of one document and lose the same lines.
    """
    gone = repeated_lines(docs, least_chars).distinct().groupBy("doc_id").agg(F.collect_list("line_no").alias("_gone"))
    left = lambda lines: F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), F.col("_gone"))
    rest = bound(F.split("text", "\n"), lambda lines: F.array_join(F.transform(left(lines), lambda i: F.get(lines, i)), "\n"))
    return (docs.join(gone, "doc_id", "left").withColumn("text", F.when(F.col("_gone").isNull(), F.col("text")).otherwise(rest))
            .withColumn("n_lines_removed", F.coalesce(F.size("_gone"), F.lit(0)).cast("long"))
            .select(*docs.columns, "n_lines_removed"))

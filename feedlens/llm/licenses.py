"""License detection by a positional index of rare license words.

Every known notice is a sequence of words. A document can only hold a notice
where the notice's rarest words stand at the right distance from each other, so
those words are looked up first, their places are intersected by relative
position, and only the places left are read to verify the notice's key phrase.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import bound

# Phrases that always name a license, with its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Opening words of common license notices: (label, key phrase that must stand exactly, further words of the notice).
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy",
     "of this software and associated documentation files the software to deal in the software without restriction"),
    ("apache-2", "licensed under the apache license version 2", "0 the license you may not use this file except in compliance"),
    ("gpl-2", "gnu general public license version 2", "as published by the free software foundation"),
    ("gpl-3", "gnu general public license version 3", "as published by the free software foundation"),
    ("lgpl-3", "gnu lesser general public license version 3", "as published by the free software foundation"),
    ("agpl-3", "gnu affero general public license version 3", "as published by the free software foundation"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "provided that the following conditions are met"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee",
     "is hereby granted provided that the above copyright notice"),
    ("mpl-2", "subject to the terms of the mozilla public license v 2", "0 if a copy of the mpl was not distributed"),
    ("cc-by", "creative commons attribution 4 0 international license", "to view a copy of this license"),
    ("cc-by-sa", "creative commons attribution sharealike 4 0 international license", "to view a copy of this license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "anyone is free to copy modify publish"),
    # the headers that the GNU licenses ask for
    ("gpl-2", "gnu general public license as published by the free software foundation either version 2", "of the license or at your option any later version"),
    ("gpl-3", "gnu general public license as published by the free software foundation either version 3", "of the license or at your option any later version"),
    ("lgpl-2.1", "gnu lesser general public license as published by the free software foundation either version 2 1", "of the license or at your option any later version"),
    ("lgpl-3", "gnu lesser general public license as published by the free software foundation either version 3", "of the license or at your option any later version"),
    ("agpl-3", "gnu affero general public license as published by the free software foundation either version 3", "of the license or at your option any later version"),
    # SPDX lines
    ("mit", "spdx license identifier mit", ""),
    ("apache-2", "spdx license identifier apache 2 0", ""),
    ("gpl-2", "spdx license identifier gpl 2 0", ""),
    ("gpl-3", "spdx license identifier gpl 3 0", ""),
    ("lgpl-2.1", "spdx license identifier lgpl 2 1", ""),
    ("lgpl-3", "spdx license identifier lgpl 3 0", ""),
    ("agpl-3", "spdx license identifier agpl 3 0", ""),
    ("mpl-2", "spdx license identifier mpl 2 0", ""),
    ("bsd", "spdx license identifier bsd 2 clause", ""),
    ("bsd", "spdx license identifier bsd 3 clause", ""),
    ("isc", "spdx license identifier isc", ""),
]


def license_words(text: Column) -> Column:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters (null: none)."""
    lower = F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.coalesce(F.regexp_extract_all(lower, F.lit(r"([^\x00-\x2F\x3A-\x60\x7B-\x7F]+)"), F.lit(1)), F.array().cast("array<string>"))


def word_rarity(words: DataFrame) -> dict[str, int]:
    """Documents holding each word that some notice uses; the driver gets one count for each such word."""
    known = sorted({w for _, key, more in NOTICES for w in f"{key} {more}".split()} | {w for p in PHRASES for w in p.split()})
    counts = (words.select(F.explode_outer(F.array_intersect("words", F.array(*map(F.lit, known)))).alias("word"))
              .groupBy("word").count().collect())
    return dict.fromkeys(known, 0) | {r["word"]: r["count"] for r in counts if r["word"]}


def _places(hits: Column, words: Column, phrase: list[str], rarity: dict[str, int]) -> Column:
    """Word positions where ``phrase`` stands: its two rarest words first, then the phrase itself."""
    rare = sorted(range(len(phrase)), key=lambda i: (rarity[phrase[i]], phrase[i], i))[:2]
    starts = lambda i: F.transform(F.filter(hits, lambda h: h["word"] == phrase[i]), lambda h: h["at"] - i)
    found = F.filter(F.array_intersect(*map(starts, rare)), lambda s: s >= 0)
    return F.filter(found, lambda s: F.slice(words, s + 1, len(phrase)) == F.array(*map(F.lit, phrase)))


def license_scan(docs: DataFrame) -> DataFrame:
    """One row per document: its words, the places of license phrases, and license labels.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` cover PHRASES;
    ``labels`` adds those of NOTICES whose key phrase stands in the text;
    ``score`` is the largest share of a found notice's words that stand in
    their places, 1 for a phrase alone and 0 without a find. Null and empty texts have no
    words. Everything happens within a row, so texts are never shuffled.
    """
    rarity = word_rarity(docs.select(license_words(F.col("text")).alias("words")))
    sequences = [p.split() for p in PHRASES] + [key.split() for _, key, _ in NOTICES]
    anchors = sorted({w for s in sequences for w in sorted(s, key=lambda w: (rarity[w], w))[:2]})
    anchor_list = F.array(*map(F.lit, anchors))
    seen = lambda words: F.filter(F.transform(words, lambda w, i: F.when(F.array_contains(anchor_list, w), F.struct(w.alias("word"), i.alias("at")))),
                                  lambda h: h.isNotNull())
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    named = lambda places, names: F.filter(F.array(*[F.when(F.size(p) > 0, F.lit(n)) for p, n in zip(places, names)]), lambda x: x.isNotNull())

    def share(words: Column, places: Column, notice: tuple[str, str, str]) -> Column:
        """Largest share of the notice's words in place, over the places of its key phrase."""
        full = f"{notice[1]} {notice[2]}".split()
        agree = lambda s: F.size(F.filter(F.zip_with(F.slice(words, s + 1, len(full)), F.array(*map(F.lit, full)), lambda a, b: a == b), lambda x: x))
        return F.array_max(F.transform(places, agree)) / len(full)

    def found(words: Column, hits: Column) -> Column:
        base = [_places(hits, words, p.split(), rarity) for p in PHRASES]
        more = [_places(hits, words, key.split(), rarity) for _, key, _ in NOTICES]
        return F.struct(F.concat(*base).alias("places"), named(base, PHRASES.values()).alias("base"), named(more, [n[0] for n in NOTICES]).alias("more"),
                        F.array_max(F.array(*[share(words, p, n) for p, n in zip(more, NOTICES)])).alias("share"))

    # a place needs two anchor words, so most documents end at the first test
    scan = lambda words: F.struct(F.size(words).alias("n"), F.when(
        F.size(F.array_intersect(words, anchor_list)) >= 2, bound(seen(words), lambda hits: found(words, hits))).alias("found"))
    places, base = F.col("scan.found.places"), F.coalesce("scan.found.base", F.array().cast("array<string>"))
    return docs.select("doc_id", bound(license_words(F.col("text")), scan).alias("scan")).select(
        "doc_id", F.col("scan.n").cast("long").alias("n_words"), F.coalesce(F.size(places), F.lit(0)).cast("long").alias("n_base"),
        F.array_min(places).cast("long").alias("first_word"), F.array_max(places).cast("long").alias("last_word"),
        joined(base).alias("base_labels"), joined(F.concat(base, F.coalesce("scan.found.more", F.array().cast("array<string>")))).alias("labels"),
        F.when(F.size(base) > 0, F.lit(1.0)).otherwise(F.coalesce("scan.found.share", F.lit(0.0))).alias("score"))

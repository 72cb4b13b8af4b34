"""Corpus operators against brute-force versions on small made-up rows."""

import hashlib
import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from feedlens.llm import (decontamination, html_text, licenses, line_dedup, near_duplicates, packing, quality, repeats,
                          sharding, signatures, surrogates)
from feedlens.llm.labelled_pages import labelled_pages

SCHEMA = "doc_id long, text string, lang string"


def words(n, seed):
    r = random.Random(seed)
    return [r.choice(["stone", "river", "cloud", "amber", "quiet", "north", "field", "glass"]) + str(r.randint(0, 99)) for _ in range(n)]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], SCHEMA)


def rows(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


def test_repeated_places_match_counting():
    random_numbers = np.random.default_rng(3)
    for length, _ in itertools.product((2, 4, 7), range(25)):
        text = random_numbers.integers(1, 4, random_numbers.integers(length, 50))
        ring = np.concatenate([text, text])
        seen = Counter(tuple(ring[i:i + length]) for i in range(len(text)))
        assert repeats.repeated_places(text, length).tolist() == [seen[tuple(ring[i:i + length])] > 1 for i in range(len(text))]


def test_repeats_are_removed_exactly(spark):
    base = " ".join(words(60, 1))
    texts = [base, "new start " + base[50:350] + " new end", "é" + base, base, "x" * 200, None, "", "short"]
    length = 100
    found = rows(repeats.remove_repeats(frame(spark, texts), length))
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[i:i + length] for t in raw for i in range(len(t) - length + 1))
    for i, t in enumerate(raw):
        gone = np.zeros(len(t) + 1, bool)
        for k in range(len(t) - length + 1):
            if seen[t[k:k + length]] > 1:
                gone[k:k + length] = True
        left = bytes(b for b, g in zip(t, gone) if not g)
        assert found[i][1:] == (len(t), gone.sum(), (np.diff(gone.astype(int), prepend=0) == 1).sum(), hashlib.sha256(left).hexdigest())


def test_article_model_on_held_out_pages():
    model = html_text.default_model()
    pages = [html_text.read_labelled(h) for h in labelled_pages(100, seed=91)]
    wrong = sum(a != b for f, marks in pages for a, b in zip(model.labels(f), marks))
    assert wrong < 0.02 * sum(len(m) for _, m in pages)


def test_article_text(spark):
    html = ("<html><head><title>no</title></head><body><nav><a href='/'>Home</a></nav><script>var t = '</p>';</script><article><h1>On&nbsp;rivers</h1>"
            "<p>Water &amp; <b>stone</b>\n shape\tthe land over time.<p>It takes long.</article><div class='comments'><p>Nice!</p></div><footer>&copy; us</footer>")
    pages = spark.createDataFrame([(1, "u", html), (2, "v", None), (3, None, ""), (1, "u", html)], "page_id long, url string, html string")
    found = html_text.extract_articles(pages).collect()
    text = "On rivers Water & stone shape the land over time. It takes long."
    assert sorted((r.page_id, r.text, r.n_chars) for r in found) == [(1, text, len(text))] * 2 + [(2, "", 0), (3, "", 0)]


@pytest.mark.parametrize("html, texts", [
    ("<html><head><title>no</title><meta charset=utf-8><body><p>One<p>Two", ["One", "Two"]),
    ("<head><title>no</title><style>p {}</style><h1>One</h1>Two", ["One", "Two"]),
    ("<head><noscript><div>no</div></noscript></head><p>One", ["One"]),
    ("<head><title>no</title>One", ["One"]),
    ("<div><button>no<p>One</p><p>Two</p></div><p>Three", ["One", "Two", "Three"]),
    ("<div><select><option>no<option>no<p>One</p></div>", ["One"]),
    ("<noscript>no<div>One</div><script>no</script><p>Two", ["One", "Two"]),
    ("<p>One</p><button><div>no</div> no</button><noscript><p>no<p>no</noscript><p>Two", ["One", "Two"]),
    ("<button><div>no<select><option>no<p>no</select></div></button>One<template><p>no</p></template>", ["One"]),
], ids=["no head end", "no body", "closed head", "text ends head", "button", "select", "noscript", "closed", "nested"])
def test_text_after_unclosed_elements(html, texts):
    assert [b.text for b in html_text.page_blocks(html)] == texts


def test_pseudonyms_are_consistent_and_distinct(spark):
    # invented people and addresses
    texts = ["Write to ann.lee@mail.example.com or +1 (743) 555-3824.", "ann.lee@mail.example.com, not bob@mail.example.com", "Frau Anna Berg, 10.2.33.4",
             "card 4111111111111111", None, "", "nothing here"]
    found = rows(surrogates.pseudonymised(frame(spark, texts), "k"))
    assert [found[i].n_replaced for i in range(7)] == [2, 2, 2, 1, 0, 0, 0]
    assert [found[i].text for i in (4, 5, 6)] == [None, "", "nothing here"]
    mails = re.findall(r"[\w.]+@[\w.]+\w", found[0].text + " " + found[1].text)
    assert mails[0] == mails[1] != mails[2] and "ann.lee" not in found[1].text
    assert mails[0].split("@")[1] == mails[2].split("@")[1]  # one domain stays one domain
    assert re.fullmatch(r"Frau \w+ [\w-]+, (\d{1,3}\.){3}\d{1,3}", found[2].text)
    digits = [int(c) for c in found[3].text[5:]][::-1]
    assert sum(sum(divmod(2 * d, 10)) if i % 2 else d for i, d in enumerate(digits)) % 10 == 0


def test_spellings_of_one_person_or_number(spark):
    # invented people and numbers
    texts = ["+1 (743) 555-3824", "+1 743 555 3824", "+1-743-555-3824", "Mr. John Smith", "Mr John Smith", "John Smith", "Mrs Smith", "Mr Smith",
             "Госпожа Анна Петрова", "Then Anna Berg wrote.", "4111 1111 1111 1111", "4111111111111111", "Frau Anna Berg", "Marianna Berg"]
    new = [r.text for _, r in sorted(rows(surrogates.pseudonymised(frame(spark, texts), "k")).items())]
    digits = [re.sub(r"\D", "", t) for t in new]
    assert digits[0] == digits[1] == digits[2] != re.sub(r"\D", "", texts[0]) and re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", new[0])
    assert new[3] == "Mr. " + new[5] and new[4] == "Mr " + new[5] and "Smith" not in "".join(new[3:8]) and new[6][4:] != new[7][3:]
    assert re.fullmatch(r"Госпожа [а-яА-Я]+ [а-яА-Я]+-[а-яА-Я]+", new[8])
    assert new[9] == f"Then {new[12][5:]} wrote." and "Anna Berg" not in new[9]
    assert digits[10] == digits[11] and new[10][4::5] == "   " and new[13] == texts[13]


def test_no_plan_shows_the_pseudonym_key(spark, monkeypatch):
    plans, keep = [], surrogates.keep
    monkeypatch.setattr(surrogates, "keep", lambda df, name: plans.append(df._jdf.queryExecution().toString()) or keep(df, name))
    surrogates.pseudonymised(frame(spark, ["Write to ann@mail.example"]), "a-made-up-key").collect()
    assert any("sha2" in plan for plan in plans) and not any("a-made-up-key" in plan for plan in plans)


def test_formats_without_spare_values(spark):
    # invented addresses: every one-letter and every two-digit name at one domain, and names without a letter to redraw
    mails = [f"{c}@mail.example" for c in "abcdefghijklmnopqrstuvwxyz"] + [f"{n:02}@mail.example" for n in range(100)] + ["_@a.example", "_@b.example", "_@É.example", "_@é.example"]
    found = rows(surrogates.pseudonymised(frame(spark, mails), "k"))
    new = [found[i].text for i in range(len(mails))]
    assert len({*new, *mails}) == 2 * len(mails)
    assert all(re.fullmatch(r"\w+@\w+\.example", m) for m in new) and len({m.split("@")[1] for m in new[:126]}) == 1


def one_edit(a, b):
    if a == b:
        return True
    if abs(len(a) - len(b)) > 1:
        return False
    short, long = sorted((a, b), key=len)
    i = next((k for k in range(len(short)) if short[k] != long[k]), len(short))
    return short[i + (len(a) == len(b)):] == long[i + 1:]


def test_lines_within_one_edit(spark):
    r = random.Random(5)
    base = [" ".join(words(n, n)) for n in (4, 5, 9, 30, 120)]
    lines = []
    for line in base * 6:
        at = r.randrange(len(line))
        lines.append(r.choice([line, line[:at] + "#" + line[at + 1:], line[:at] + line[at + 1:], line[:at] + "+" + line[at:], line[:at] + "??" + line[at + 2:]]))
    texts = ["\n".join(lines[i:i + 3]) for i in range(0, len(lines), 3)] + ["ok\nok", None, ""]
    found = rows(line_dedup.drop_repeated_lines(frame(spark, texts)))
    seen = []
    for i, text in enumerate(texts):
        kept = []
        for line in (text or "").split("\n"):
            if not line.strip() or not any(line == x or min(len(line), len(x)) >= 20 and one_edit(line, x) for x in seen):
                kept.append(line)
            seen.append(line)
        assert found[i].text == (None if text is None else "\n".join(kept))


def test_short_lines_repeat_exactly(spark):
    found = rows(line_dedup.drop_repeated_lines(frame(spark, ["Share\n\nPage 1\nShare", "Page 2\n \n\nShare\nPage 1\n-", "-"])))
    assert [tuple(found[i])[1:] for i in range(3)] == [("Share\n\nPage 1", "en", 1), ("Page 2\n \n\n-", "en", 2), ("", "en", 1)]


def test_shards_are_even_and_gapless(spark):
    texts = [" ".join(words(i % 50, i)) for i in range(600)] + ["same text"] * 300 + [None, ""]
    found = sharding.sharded(frame(spark, texts), shards=4, tolerance=0.01).collect()
    size = Counter()
    for r in found:
        text = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(text) + 1, zlib.crc32(text))
        size[r.shard] += r.size
    assert len(found) == 902 and max(size.values()) - min(size.values()) < 0.03 * max(size.values())
    for shard in range(4):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))


def test_benchmark_items_in_documents(spark):
    items = [" ".join(words(n, 200 + n)) for n in (3, 20, 40)]
    texts = [" ".join(words(500, 7) + [items[2].upper()] + words(500, 8)), " ".join(words(30, 9)), items[1].replace(" ", "\n"), items[1][:60], None, items[0]]
    table = spark.createDataFrame(list(enumerate(items)) + [(3, None), (4, "")], "item_id long, text string")
    found = decontamination.contaminated(frame(spark, texts), table).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 2), (2, 1), (5, 0)]
    left = decontamination.drop_contaminated(frame(spark, texts), table)
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 4] and left.columns == ["doc_id", "text", "lang"]


def test_short_benchmark_items_inside_documents(spark):
    table = spark.createDataFrame([(0, "Amber  river"), (1, "glass"), (2, "amber north river"), (3, "one two three four")], "item_id long, text string")
    texts = ["a long text in which an amber river runs past the house", "amber north", "glass", "zero one two three four five six", "amber\nriver"]
    found = decontamination.contaminated(frame(spark, texts), table).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 0), (2, 1), (3, 3), (4, 0)]


def test_near_duplicates_match_all_pairs(spark):
    r = random.Random(2)
    texts = []
    for k in range(8):
        base = words(80, k)
        for _ in range(6):
            copy = list(base)
            for _ in range(r.randint(0, 4)):
                copy[r.randrange(80)] = "changed"
            texts.append(" ".join(copy))
    texts += [None, "", "one two", "One  two", "one two three"]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(texts)))
    for a, b in itertools.combinations(range(len(texts)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = max(group[a], group[b]), min(group[a], group[b])
            group = [new if g == old else g for g in group]
    found = rows(near_duplicates.linked_documents(frame(spark, texts)))
    assert [(found[i].n_shingles, found[i].component_id) for i in range(len(texts))] == [(len(s), g) for s, g in zip(sets, group)]


def test_one_row_of_each_group_stays(spark):
    one, two, three = (" ".join(words(80, 300 + k)) for k in range(3))
    unique = [(4, one, "a"), (3, one + " more", "b"), (5, two, "c"), (6, None, "d"), (7, "", "e")]
    stay = lambda table: sorted(r.lang for r in near_duplicates.keep_first_of_each_group(spark.createDataFrame(table, SCHEMA)).collect())
    assert stay(unique) == ["b", "c", "d", "e"]
    # repeated rows, copies without doc_id, and one doc_id for two different texts
    assert stay(unique + [(3, one + " more", "b"), (None, two + " more", "x"), (None, three, "f"), (None, three + " more", "f"), (4, "other text", "g")]) == list("bcdefg")


@pytest.mark.parametrize("links_of", [near_duplicates.links_by_group, signatures.links_within])
def test_links_connect_all_similar_sets(links_of):
    r = random.Random(6)
    for _ in range(60):
        bases = [r.sample(range(3000), r.randint(3, 40)) for _ in range(r.randint(1, 3))]
        sets = []
        for _ in range(r.randint(2, 25)):
            base = r.choice(bases)
            changed = r.randint(0, max(1, len(base) // 5))
            sets.append(np.unique(base[changed:] + [r.randrange(3000) for _ in range(r.randint(1, changed + 1))]).astype(np.uint64))

        def groups(pairs):
            group = list(range(len(sets)))
            for a, b in pairs:
                group = [group[a] if g == group[b] else g for g in group]
            return {frozenset(i for i, g in enumerate(group) if g == one) for one in group}

        similar = [(a, b) for a, b in itertools.combinations(range(len(sets)), 2)
                   if 100 * len(np.intersect1d(sets[a], sets[b])) >= 80 * len(np.union1d(sets[a], sets[b]))]
        found = links_of(sets, 80)
        assert groups(found) == groups(similar) and len(found) < len(sets)
        assert all(tuple(sorted(map(int, pair))) in similar for pair in found)


def test_quality_counts_and_verdicts(spark):
    good = [" ".join(words(60, i)) + "." for i in range(40)]
    bad = [" ".join(w + "$$$" for w in words(60, 100 + i)) for i in range(5)]
    texts = good + bad + ["a b c d e f a b c d e\nx y\n\nx y\n  \n", None, ""]
    found = rows(quality.quality_scores(frame(spark, texts)))
    assert found[45][1:6] == (15, 15, 0, 1, 10) and found[45].base_failed
    assert all(found[i].kept for i in range(40)) and not any(found[i].kept for i in range(40, 48))
    assert quality.keep_good_documents(frame(spark, texts)).count() == 40


def test_buckets_waste_the_least_padding():
    lengths, rows_in = np.array([1, 3, 4, 9, 10, 30]), np.array([5, 2, 4, 1, 3, 2])
    waste = lambda edges: sum(n * (min(e for e in edges if e >= x) - x) for x, n in zip(lengths, rows_in))
    for k in (1, 2, 3, 6, 9):
        best = min(waste({*c, 30}) for c in itertools.combinations(lengths, min(k, 6) - 1))
        assert waste(packing.best_buckets(lengths, rows_in, lengths * rows_in, k)) == best


def test_batches_hold_every_document_once(spark):
    found = packing.packed_batches(frame(spark, [" ".join(words(i % 37, i)) for i in range(300)] + [None, ""]), buckets=4, batch_tokens=200).collect()
    places = Counter((r.bucket_length, r.batch, r.position) for r in found)
    assert len(found) == 302 and max(places.values()) == 1
    tokens = Counter()
    for r in found:
        tokens[r.bucket_length, r.batch] += r.bucket_length
        assert r.n_tokens + r.padding == r.bucket_length
    assert max(tokens.values()) <= 200


def test_license_phrases(spark):
    texts = ["Released under the MIT License. Under the mit-license!", "x Licensed under the Apache License, Version 2.0", "CC BY-NC 4.0", "the mit license",
             "GNU General Public License, version 3", None, ""]
    found = rows(licenses.license_scan(frame(spark, texts)))
    assert [tuple(found[i])[1:7] for i in range(7)] == [
        (9, 2, 1, 5, "mit", "mit"), (9, 1, 4, 4, "apache-2", "apache-2"), (5, 1, 0, 0, "cc-by-nc", "cc-by-nc"), (3, 0, None, None, "", ""),
        (6, 0, None, None, "", "gpl-3"), (0, 0, None, None, "", ""), (0, 0, None, None, "", "")]


def test_standard_license_headers(spark):
    header = ("This program is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the "
              "Free Software Foundation, either version {} of the License, or (at your option) any later version.")
    labels = {header.format("", "3"): "gpl-3", header.format("", "2"): "gpl-2", header.format("Lesser ", "2.1"): "lgpl-2.1", header.format("Affero ", "3"): "agpl-3",
              "// SPDX-License-Identifier: MIT": "mit", "# SPDX-License-Identifier: GPL-3.0-or-later": "gpl-3", "SPDX-License-Identifier: BSD-3-Clause": "bsd",
              "the license identifier is MIT": ""}
    found = rows(licenses.license_scan(frame(spark, list(labels))))
    assert [found[i].labels for i in range(len(labels))] == list(labels.values())
    assert all(found[i].n_base == 0 for i in range(len(labels)))


@pytest.mark.parametrize("run", [
    repeats.remove_repeats, lambda d: surrogates.pseudonymised(d, "k"), line_dedup.drop_repeated_lines, sharding.sharded, near_duplicates.linked_documents,
    quality.quality_scores, packing.packed_batches, licenses.license_scan], ids=["repeats", "pseudonyms", "lines", "shards", "near", "quality", "packing", "licenses"])
def test_odd_tables(spark, run):
    """Empty tables, null ids, repeated rows, one very long text, and extra columns named like results."""
    schema = "doc_id long, text string, n_words long, shard int, node long, n long"
    assert run(spark.createDataFrame([], schema)).count() == 0
    long = " ".join(words(30000, 1))
    table = [(1, long, 1, 1, 1, 1), (1, long, 1, 1, 1, 1), (2, None, None, None, None, None), (None, "lone text", 0, 0, 0, 0), (3, "", 0, 0, 0, 0)]
    assert run(spark.createDataFrame(table, schema)).count() == 5

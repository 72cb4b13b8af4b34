"""The corpus pipeline on small made-up tables with odd rows."""

import random

import corpus_pipeline


def prose(n, seed):
    r = random.Random(seed)
    vowel = "aeiou"
    word = lambda: "".join(r.choice("bdklmnprst") + r.choice(vowel) for _ in range(r.randint(1, 4)))
    return " ".join(word() for _ in range(n)).capitalize() + "."


def test_stages_on_odd_rows(spark, tmp_path):
    item = prose(20, 900)
    leaked = prose(50, 1) + " " + item + " " + prose(50, 2)
    texts = {10: prose(120, 3), 11: prose(130, 4) + "\n" + prose(20, 5), 12: prose(90, 6) + "\n" + prose(20, 5), 13: leaked, 14: None, 15: "", 16: "$$$ ### $$$"}
    rows = [(i, t, "en", "made up", len(t or ""), 7, "x") for i, t in texts.items()]
    rows += [rows[0], (None, leaked + " More.", None, None, None, None, None), (None, prose(100, 8), None, None, None, 1, "kept"), (20, texts[10] + " End.", "en", "", 5, 2, "y")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_lines_removed int, _gone string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    left = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, str(tmp_path))
        assert left.columns == docs.columns, name
    kept = {row.text: row for row in left.collect()}
    second = texts[12].split("\n")[0]
    assert set(kept) == {texts[10], texts[11], second, prose(100, 8)}
    assert kept[second].n_chars == len(second) and kept[texts[10]].n_lines_removed == 7 and kept[prose(100, 8)]._gone == "kept"

    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert {row.text for row in packed} == set(kept) and len(packed) == 4
    assert len({(row.bucket_length, row.batch, row.position) for row in packed}) == 4


def test_empty_tables(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0

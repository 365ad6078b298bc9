"""Steps of the corpus pipeline on small rows built here."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from spendlens.llm.storage import stored


def test_documents_without_any_language_label_stay(spark):
    docs = spark.createDataFrame([(1, "Plain words.", None), (2, None, None), (3, "12 %", None), (4, "é", None)], "doc_id long, text string, lang string")
    got = corpus_pipeline.known_language(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text, r.lang) for r in got) == [(1, "Plain words.", None), (4, "é", None)]


def test_rows_are_dropped_by_row_not_by_id(spark, tmp_path):
    rng = np.random.default_rng(3)
    clean, copied, other, item, last = (" ".join("".join(rng.choice(list("abcdefgh"), 6)) for _ in range(40)) for _ in range(5))
    rows = [(1, copied), (2, copied), (2, clean), (3, other), (3, other), (None, copied), (4, item), (4, last), (None, item + " more")]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(i, t, None) for i, t in rows], "doc_id long, text string, lang string")
    for step in (corpus_pipeline.known_language, corpus_pipeline.one_of_each, corpus_pipeline.without_benchmarks):
        docs = stored(step(spark, docs, str(tmp_path)), "step")
    assert sorted((r.doc_id, r.text) for r in docs.collect()) == sorted([(1, copied), (2, clean), (3, other), (4, last)])


def test_copies_with_small_changes_go_whole(spark):
    rng = np.random.default_rng(6)
    word = lambda: "".join(rng.choice(list("abcdefgh"), 6))
    text = [word() for _ in range(300)]
    # Each copy differs in three places.
    copies = [" ".join(w if i not in rng.integers(0, 300, 3) else word() for i, w in enumerate(text)) for _ in range(80)]
    other = " ".join(word() for _ in range(60))
    rows = list(enumerate([*copies, other, f"{other} {' '.join(text[:60])} {' '.join(text[::-1])}", None, ""]))
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("doc_id", "text", "length(text) n_chars")
    got = {r.doc_id: r for r in corpus_pipeline.first_passages(spark, docs, "").collect()}
    # A few copies that differ in many places keep over three tenths of their words.
    assert {0, 80, 81} <= set(got) and len(got) <= 12 and got[81].n_chars == len(got[81].text)
    assert corpus_pipeline.first_passages(spark, docs.limit(0), "").collect() == []

"""Spelling variants against all pairs of words, on words made up for the test."""

from __future__ import annotations

import itertools

import numpy as np
from pyspark.sql import functions as F

from spendlens.llm.spelling import fold_run, letter_runs, near_words, spelling_variants


def one_edit(u: str, v: str) -> bool:
    if len(u) > len(v):
        u, v = v, u
    if len(u) == len(v):
        return sum(a != b for a, b in zip(u, v)) == 1
    return len(v) == len(u) + 1 and any(v[:i] + v[i + 1 :] == u for i in range(len(v)))


def expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(x, key=lambda v: (-counts[v], v)) for w, x in near.items() if x}
    form = {w: b for w, b in best.items() if counts[b] >= 2 * counts[w]}

    def root(w):
        while w in form:
            w = form[w]
        return w

    return {w: (form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def test_variants_equal_all_pairs(spark):
    rng = np.random.default_rng(4)
    words = {"".join(rng.choice(list("abé"), rng.integers(5, 9))) for _ in range(500)} | {"aaaaa", "aaaaaa", "aaaaaaa", "a" * 3000, "a" * 3001, "b" + "a" * 3000}
    counts = {w: int(rng.integers(1, 40)) for w in words}
    rows = [(w, "kept", 1) for w, n in counts.items() for _ in range(n)] + [(None, None, None), ("", "x", 2), ("abc", "x", 3)] * 5
    got = spelling_variants(spark.createDataFrame(rows, "word string, form string, n int")).collect()
    assert {r.word: tuple(r[1:]) for r in got} == expected({w: n for w, n in counts.items() if n >= 3})
    assert len(got) == len({r.word for r in got})


def test_every_pair_is_found_once(spark):
    words = ["".join(w) for n in (5, 6) for w in itertools.product("ab", repeat=n)]
    got = {r.word: r.n_near for r in near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()}
    assert got == {w: sum(one_edit(w, x) for x in words) for w in words}


def test_empty_table_and_letter_runs(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []
    texts = spark.createDataFrame([("Ab-CÉd 1éĀx",), (None,), ("",)], "t string")
    assert [r[0] for r in texts.select(F.transform(letter_runs(texts.t), fold_run)).collect()] == [["ab", "cÉd", "é", "x"], [], []]

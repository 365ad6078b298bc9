"""Whitened components against NumPy's eigenvectors, on vectors made up for the test."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from spendlens.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, component string"


def components(spark, rows, **options):
    table = spark.createDataFrame([(i, None if v is None else [None if x is None else float(x) for x in v], "kept") for i, v in rows], SCHEMA)
    return whitening.whitened_components(table, **options).collect()


@pytest.mark.parametrize("d, n, top", [(7, 200, 32), (12, 9, 5), (40, 300, 32)])
def test_components_equal_numpy(spark, d, n, top):
    rng = np.random.default_rng(d)
    v = (rng.normal(size=(n, d)) * np.linspace(1, 3, d) + 5).astype(np.float32)
    odd = [(None, v[0]), (3, None), (4, [np.nan, *v[0][1:]]), (5, [np.inf, *v[0][1:]]), (6, [None, *v[0][1:]])]
    got = components(spark, [*enumerate(v), *odd], top=top)
    x = np.floor(64 * np.vstack([v, v[:1]]).astype(float))
    away = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(away.T @ away / len(x))
    rank = min(top, int((values > 1e-6 * values[-1]).sum()))
    assert len(got) == len(x) * rank
    of = {(r.vec_id, r.component): r for r in got if r.vec_id is not None}
    for k in range(1, rank + 1):
        want = away @ vectors[:, -k] / np.sqrt(values[-k])
        have = np.array([of[i, k].whitened for i in range(n)])
        assert np.allclose(have * np.sign(have @ want[:n]), want[:n], atol=1e-8)
        assert abs(of[0, k].explained / (values[-k] / values.sum()) - 1) < 1e-9
    exact = [sum((len(x) * int(a) - int(s)) ** 2 for a, s in zip(row, x.sum(axis=0))) for row in x]
    assert [int(of[i, 1].deviation) for i in range(n)] == exact[:n]
    assert {r.n for r in got} == {len(x)} and all(r.identity_error < 1e-9 for r in got)


def test_repeated_eigenvalues_and_tables_without_variance(spark):
    square = [(i, v) for i, v in enumerate([(1, 0, 0, 2), (-1, 0, 0, 2), (0, 1, 0, 2), (0, -1, 0, 2)])]
    got = components(spark, square)
    assert len(got) == 8 and {round(r.explained, 12) for r in got} == {0.5} and got[0].identity_error < 1e-12
    assert components(spark, []) == [] and components(spark, [(1, (1, 2)), (2, (1, 2))]) == [] and components(spark, [(1, None)]) == []
    assert len(components(spark, [(1, (1, 2)), (2, (1,)), (3, ())])) == 6


def test_large_entries_stay_exact(spark):
    got = components(spark, [(1, (1e15, 0)), (2, (-1e15, 0)), (3, (1e15, 1))])
    big = int(np.float32(1e15)) * 64
    assert {r.vec_id: int(r.deviation) for r in got if r.component == 1} == {1: (2 * big) ** 2 + 64**2, 2: (4 * big) ** 2 + 64**2, 3: (2 * big) ** 2 + 128**2}
    with pytest.raises(Exception, match="64 bits"):
        components(spark, [(1, (1e30, 0)), (2, (1, 0))])


def test_roots_are_counted_and_refined():
    poly = np.poly([0, 0, 3, 3, 5, 1000]).round().astype(int).tolist()[::-1]
    assert [whitening.roots_above(poly, Fraction(x)) for x in (-1, 0, 3, 4, 999, 1000)] == [6, 4, 2, 2, 1, 0]
    assert [(round(float(r), 12), n) for r, n in whitening.largest_roots(poly, 9, 1001)] == [(1000, 1), (5, 1), (3, 2)]

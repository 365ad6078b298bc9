"""Near-duplicate vectors against all pairs, on vectors made up for the test."""

from __future__ import annotations

import numpy as np
import pytest

from spendlens.llm import vector_neighbours as vn

SCHEMA = "vec_id long, embedding array<float>, recall string"


def near_copies(rng: np.random.Generator, groups: list[int], d: int = 24) -> np.ndarray:
    """Groups of vectors around random centres, some near enough to link and some not."""
    parts = [rng.normal(size=d) + rng.normal(size=(n, d)) * rng.uniform(0.05, 0.4) for n in groups]
    return np.vstack(parts).astype(np.float32)


def expected(vectors: dict[int, np.ndarray]) -> dict[int, tuple[int, int]]:
    ids = sorted(vectors)
    x = np.array([vectors[i] for i in ids], float)
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    group = np.arange(len(ids))
    while True:
        low = np.minimum(group, np.where(near, group[None, :], len(ids)).min(axis=1))
        if (low == group).all():
            return {i: (int(n), ids[g]) for i, n, g in zip(ids, near.sum(axis=1), group)}
        group = low


@pytest.mark.parametrize("cell_rows", [4096, 256])
def test_links_equal_all_pairs(spark, cell_rows):
    rng = np.random.default_rng(8)
    x = near_copies(rng, [1] * 500 + [2] * 60 + [5] * 20 + [40, 300])
    x = np.vstack([x, x[700:710], 3 * x[:5]])
    odd = [(9001, None), (9002, [0.0] * 24), (9003, [float("nan")] * 24), (9004, [float("inf")] * 24), (9005, [None] * 24), (9006, [])]
    rows = [(i, [float(c) for c in v], "kept") for i, v in enumerate(x)] + [(i, v, None) for i, v in odd]
    got = vn.near_duplicate_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), cell_rows=cell_rows, min_recall=0.99).collect()
    want = expected(dict(enumerate(x))) | {i: (0, i) for i, _ in odd}
    assert len(got) == len(want)
    assert all(r.kept == (r.vec_id == r.component_id) and r.recall >= 0.97 for r in got)
    found = sum(min(r.n_links, want[r.vec_id][0]) for r in got)
    assert all(r.n_links <= want[r.vec_id][0] for r in got)
    assert found >= (1 if cell_rows == 4096 else 0.98) * sum(n for n, _ in want.values())
    assert sum(r.component_id != want[r.vec_id][1] for r in got) <= (0 if cell_rows == 4096 else 0.01 * len(want))


def test_equal_vectors_null_ids_and_empty_tables(spark):
    v, w = [1.0, 2.0], [-1.0, 2.0]
    got = vn.near_duplicate_vectors(spark.createDataFrame([(4, v, ""), (2, v, ""), (2, v, ""), (None, v, ""), (None, w, ""), (1, [1.0, 2.0, 0.0], "")], SCHEMA)).collect()
    assert sorted(((r.vec_id, r.n_links, r.component_id) for r in got), key=str) == sorted([(4, 4, 1), (2, 4, 1), (2, 4, 1), (None, 4, 1), (None, 0, None), (1, 4, 1)], key=str)
    assert vn.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).collect() == []


def test_search_finds_every_vector_in_range():
    x = near_copies(np.random.default_rng(2), [1] * 300 + [200] * 3).astype(float)
    x = (x / np.linalg.norm(x, axis=1)[:, None]).astype(np.float32)
    assert (vn.range_search(x, *vn.pruned_edges(x), 0.9) == (x @ x.T >= 0.9)).mean() > 0.9999

"""Vector groups against all pairs."""

import numpy as np
import pytest

from tollgate.llm import vector_groups
from tollgate.llm.vector_groups import near_vector_groups

SCHEMA = "vec_id long, embedding array<float>, label int"


def brute_force(rows, least=0.9):
    """{position: (links, smallest id it is connected with)}, by comparing all pairs."""
    width = max((len(v) for _, v, _ in rows if v), default=0)
    points = np.zeros((len(rows), width))
    for i, (_, vector, _) in enumerate(rows):
        if vector and all(x is not None and np.isfinite(x) for x in vector):
            points[i, :len(vector)] = np.float32(vector)
    length = np.linalg.norm(points, axis=1)
    near = (points @ points.T >= least * np.outer(length, length)) & (np.outer(length, length) > 0)
    np.fill_diagonal(near, False)
    groups = np.array([i for i, _, _ in rows])
    while True:
        linked = np.minimum(groups, np.where(near, groups, groups.max()).min(axis=1))
        if (linked == groups).all():
            return sorted(zip([i for i, _, _ in rows], near.sum(axis=1).tolist(), groups.tolist()))
        groups = linked


def near_copies(rng, centres, copies, noise=0.03, width=16):
    points = rng.normal(size=(centres, width)).repeat(copies, axis=0)
    return points + noise * rng.normal(size=points.shape)


def test_odd_vectors(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [1.0, 0.0], 2), (3, [2.0, 0.1], 1), (4, None, 1), (5, [], 1), (6, [0.0, 0.0], 1),
            (7, [float("nan"), 1.0], 1), (8, [None, 1.0], 1), (9, [-1.0, 0.0], 1), (10, [5.0], 1),
            (11, [0.0, 0.0, 1.0], None), (11, [0.0, 0.0, 1.0], None), (12, [float("inf"), 0.0], 1)]
    got = near_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(tuple(r) for r in got) == brute_force(rows)


def test_no_vectors(spark):
    for rows in ([], [(1, None, 1)]):
        got = near_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()
        assert [tuple(r) for r in got] == [(i, 0, i) for i, _, _ in rows]


def test_one_hot_group_in_blocks(spark, monkeypatch):
    """A third of all vectors are near copies of each other, far more than are compared at a time."""
    monkeypatch.setattr(vector_groups, "BLOCK_ROWS", 50)
    rng = np.random.default_rng(1)
    points = np.concatenate([near_copies(rng, 1, 400), near_copies(rng, 100, 4), near_copies(rng, 400, 1)])
    rows = [(int(i), p.tolist(), 0) for i, p in zip(rng.permutation(len(points)), points)]
    got = sorted(tuple(r) for r in near_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect())
    want = brute_force(rows)
    assert all(g[1] <= w[1] for g, w in zip(got, want))
    assert sum(g[1] for g in got) >= 0.98 * sum(w[1] for w in want)
    assert sum(g[2] == w[2] for g, w in zip(got, want)) >= 0.98 * len(rows)


@pytest.mark.parametrize("cosine", [0.91, 0.95])
def test_recall_near_the_threshold(spark, monkeypatch, cosine):
    monkeypatch.setattr(vector_groups, "BLOCK_ROWS", 40)
    rng = np.random.default_rng(2)
    one = rng.normal(size=(1000, 64))
    other = rng.normal(size=one.shape)
    one /= np.linalg.norm(one, axis=1, keepdims=True)
    other -= (one * other).sum(axis=1, keepdims=True) * one
    other /= np.linalg.norm(other, axis=1, keepdims=True)
    points = np.concatenate([one, cosine * one + (1 - cosine**2) ** 0.5 * other])
    rows = [(i, p.tolist(), 0) for i, p in enumerate(points)]
    got = near_vector_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sum(r.n_links for r in got) >= 0.93 * len(rows)

"""Whitened embeddings against NumPy's own covariance and eigenvectors."""

import math

import numpy as np

from portolan.llm import whitening

EMBEDDINGS = "vec_id long, embedding array<float>, label int"


def table(spark, vectors):
    rows = [(k, None if v is None else [None if c is None else float(c) for c in v], 0) for k, v in enumerate(vectors)]
    return spark.createDataFrame(rows, EMBEDDINGS)


def correlated(n, d, seed=1):
    draw = np.random.default_rng(seed)
    return (draw.normal(size=(n, d)) @ draw.normal(size=(d, d)) / 4 + draw.normal(size=d)).astype(np.float32)


def test_equals_numpy(spark, monkeypatch):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", 64)  # many blocks
    vectors = correlated(700, 12)
    got = whitening.whitened(table(spark, vectors).repartition(3)).collect()
    x = np.floor(vectors.astype(float) * 1024) + 100_000
    centred = x - x.mean(axis=0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    values, axes = values[::-1], axes[:, ::-1]
    want = centred @ axes[:, :8] / np.sqrt(values[:8])
    found = np.full(want.shape, np.nan)
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert math.isclose(r.explained, values[r.component - 1] / values.sum(), rel_tol=1e-9)
    signs = np.sign((found * want).sum(axis=0))
    assert np.allclose(found, want * signs, atol=1e-8)
    assert len(got) == 700 * 8 and {r.n for r in got} == {700} and got[0].identity_error < 1e-9
    exact = [[int(c) for c in row] for row in x]
    sums = [sum(c) for c in zip(*exact, strict=True)]
    deviations = [sum((700 * c - s) ** 2 for c, s in zip(row, sums, strict=True)) for row in exact]
    assert all(r.deviation == deviations[r.vec_id] for r in got)


def test_unsound_vectors_are_left_out(spark):
    sound = correlated(40, 5, seed=2).tolist()
    odd = [None, [], [1.0] * 4 + [None], [1.0] * 4 + [math.nan], [math.inf] + [0.0] * 4, [1.0, 2.0]]
    got = whitening.whitened(table(spark, sound + odd)).collect()
    assert {r.vec_id for r in got} == set(range(40))
    assert {r.component for r in got} == {1, 2, 3, 4, 5} and {r.n for r in got} == {40}
    assert got[0].identity_error < 1e-9


def test_vectors_without_variance(spark):
    got = whitening.whitened(table(spark, [[1.0, 2.0, 3.0]] * 4)).collect()
    assert {(r.deviation, r.whitened, r.explained, r.identity_error) for r in got} == {(0, 0.0, 0.0, 0.0)}
    assert len(whitening.whitened(table(spark, [[5.0, 6.0]])).collect()) == 2


def test_very_large_entries(spark):
    got = whitening.whitened(table(spark, [[2.0**49, 1.0], [0.0, 2.0], [1.0, 5.0]])).collect()
    assert {r.deviation for r in got} == {None}


def test_empty_table(spark):
    assert whitening.whitened(table(spark, [])).count() == 0
    assert whitening.whitened(table(spark, [None, []])).count() == 0

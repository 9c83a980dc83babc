"""Leading directions of a sparse matrix, against a dense decomposition."""

import numpy as np
import pytest

from statloom.operators import directions


def decomposed(spark, dense, k=5):
    rows, columns = np.nonzero(dense)
    cells = [(f"r{i}", int(j), float(dense[i, j])) for i, j in zip(rows, columns)]
    df = spark.createDataFrame(cells, "r string, c long, value double").repartition(3)
    out = {}
    for x in directions.leading_directions(df, "r", "c", k).collect():
        out.setdefault((x["dimension"], x["strength"]), np.zeros(len(dense)))[int(x["r"][1:])] = x["weight"]
    return [(s, v) for (_, s), v in sorted(out.items(), key=lambda e: e[0][0])]


@pytest.mark.parametrize("blocks", [3, 12])
def test_equals_a_dense_decomposition(spark, blocks, monkeypatch):
    monkeypatch.setattr(directions, "MOST_BLOCKS", blocks)
    rng = np.random.default_rng(3)
    dense = rng.normal(size=(90, 200)) * (rng.random((90, 200)) < 0.2)
    dense += np.outer(rng.normal(size=90), rng.normal(size=200)) * (dense != 0)
    left, strength, _ = np.linalg.svd(dense)
    found = decomposed(spark, dense)
    assert len(found) == 5
    for d, (s, v) in enumerate(found):
        assert abs(s / strength[d] - 1) < 1e-6
        assert v[np.abs(v).argmax()] > 0
        gap = min(abs(strength[d] / strength[e] - 1) for e in (d - 1, d + 1) if e >= 0)
        if gap > 0.01:
            assert min(np.abs(v - left[:, d]).max(), np.abs(v + left[:, d]).max()) < 1e-4
    vectors = np.array([v for _, v in found])
    assert np.allclose(vectors @ vectors.T, np.eye(5), atol=1e-6)


def test_few_or_equal_directions(spark):
    same = decomposed(spark, np.eye(7) * 2)
    assert np.allclose([s for s, _ in same], 2)
    vectors = np.array([v for _, v in same])
    assert np.allclose(vectors @ vectors.T, np.eye(5), atol=1e-6)
    (only,) = decomposed(spark, np.outer([3.0, 0, -4], [1.0, 1, 0, 1]))
    assert np.isclose(only[0], 5 * 3**0.5)
    assert np.allclose(only[1], [-0.6, 0, 0.8])
    assert decomposed(spark, np.zeros((2, 2))) == []

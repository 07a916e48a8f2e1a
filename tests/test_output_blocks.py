"""Products cut into many output blocks and depths against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from lattica.operators import matrix as mx


def _cells(spark, matrices):
    rows = [(k, i, j, int(v)) for k, m in matrices.items() for (i, j), v in np.ndenumerate(m)]
    return spark.createDataFrame(rows, "k string, i long, j long, v long")


@pytest.mark.parametrize("side,depth", [(4, 6), (1, 1), (512, 4096)])
@pytest.mark.parametrize("tile", [1, 2, 5])
def test_blocks_and_depths_give_the_same_product(spark, monkeypatch, side, depth, tile):
    monkeypatch.setattr(mx, "OUT_SIDE", side)
    monkeypatch.setattr(mx, "DEPTH", depth)
    r = np.random.default_rng(tile)
    shapes = {"tall": (23, 3, 2), "deep": (2, 19, 3), "one": (1, 1, 1)}
    a = {k: r.integers(-(10**7), 10**7, (m, n)) for k, (m, n, _) in shapes.items()}
    b = {k: r.integers(-(10**7), 10**7, (n, p)) for k, (_, n, p) in shapes.items()}
    found = mx.matmul_blocked(_cells(spark, a), _cells(spark, b), ["k"], tile).collect()
    expected = {(k, i, j): v for k in shapes for (i, j), v in np.ndenumerate(a[k] @ b[k])}
    assert {(x["k"], x["i"], x["j"]): x["v"] for x in found} == expected and len(found) == len(expected)


def test_values_too_large_for_one_float_product():
    r = np.random.default_rng(2)
    for high in (10, 10**7, 2**31, 2**40):
        a, b = r.integers(-high, high, (3, 200)), r.integers(-high, high, (200, 4))
        v, over = mx._exact_product(a, b)
        exact = a.astype(object) @ b.astype(object)
        assert (v.astype(object) + over.astype(object) * 2**64 == exact).all()

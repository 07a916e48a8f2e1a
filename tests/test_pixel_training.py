"""Training on stored pixels."""

from __future__ import annotations

import numpy as np

from lattica.operators import learn as L
from lattica.sources import digits as dg


def test_pixels_train_like_their_features(spark):
    r = np.random.default_rng(3)
    pixels, labels = r.integers(0, 256, (23, 6), dtype=np.uint8), r.integers(0, 3, 23)
    rows = [("train", i, bytearray(p.tobytes()), int(y)) for i, (p, y) in enumerate(zip(pixels, labels))]
    stored = spark.createDataFrame(rows, "dataset string, pos long, pixels binary, label int")
    model = L.SoftmaxModel(np.zeros((6, 3)))
    for mode in ("sync", "averaged"):
        a = L.train(stored, model, 2, 0.2, 5, stored, mode, 2)
        features = dg.with_features(stored)
        b = L.train(features, model, 2, 0.2, 5, features, mode, 2)
        np.testing.assert_allclose(a.model.theta, b.model.theta, atol=1e-12)
        assert [h["epoch"] for h in a.history] == [0, 1]
        for x, y in zip(a.history, b.history):
            np.testing.assert_allclose([x[k] for k in sorted(x)], [y[k] for k in sorted(y)])


def test_no_task_reads_more_than_its_stretch(spark, monkeypatch):
    monkeypatch.setattr(L, "BLOCK_ROWS", 8)
    monkeypatch.setattr(L, "CHUNK_ROWS", 3)
    r = np.random.default_rng(4)
    x, y = r.random((150, 4)), r.integers(0, 3, 150)
    table = spark.createDataFrame([(i, a.tolist(), int(b)) for i, (a, b) in enumerate(zip(x, y))], "pos long, features array<double>, label int")
    chunks = L._prepared(table)
    assert L.n_examples(chunks) == 150 and chunks.agg({"n": "max"}).first()[0] == 3
    longest = L.TASK_BLOCKS * L.BLOCK_ROWS
    assert all(end - start <= longest for start, end in L.stretches(150, 5))
    for model in (L.SoftmaxModel(np.zeros((4, 3))), L.MlpModel(r.random((4, 5)), r.random((5, 3)))):
        for size in (5, 40):  # 40 rows are more than a stretch
            expected = model
            for s in range(0, 150, size):
                part = slice(s, s + size)
                expected = expected.apply(expected.gradients(x[part], y[part]), 0.3 / len(y[part]))
            for mode, shards in (("sync", 8), ("averaged", 1)):
                found = L.train(table, model, 1, 0.3, size, mode=mode, shards=shards).model
                for a, b in zip(found.arrays, expected.arrays):
                    np.testing.assert_allclose(a, b, atol=1e-9)

"""Side-by-side training, cross-validation, settings search and reuse of saved weights."""

from __future__ import annotations

import os
import subprocess
import sys

import numpy as np
import pytest

from lattica.operators import learn as L
from lattica.operators import trainers as T
from lattica.plans import digits


def _trained(x, y, model, epochs, lr, batch):
    for _ in range(epochs):
        for s in range(0, len(y), batch):
            g = model.gradients(x[s : s + batch], y[s : s + batch])
            model = model.apply(g, lr / len(y[s : s + batch]))
    return model


def _train_rows(spark, table_dir):
    rows = digits._train(spark, table_dir).orderBy("pos").collect()
    return np.array([r["features"] for r in rows]), np.array([r["label"] for r in rows])


def test_trainers_match_one_after_the_other(spark, monkeypatch):
    monkeypatch.setattr(L, "BLOCK_ROWS", 16)
    r = np.random.default_rng(5)
    x, y = r.random((83, 6)), r.integers(0, 3, 83)
    table = spark.createDataFrame([(i, a.tolist(), int(b)) for i, (a, b) in enumerate(zip(x, y))], "pos long, features array<double>, label int")
    zero, mlp = L.SoftmaxModel(np.zeros((6, 3))), L.MlpModel(r.random((6, 4)), r.random((4, 3)))
    trainers = [T.Trainer(zero, 3, 0.5, 5, (0, 0)), T.Trainer(zero, 2, 0.1, 20, (0, 17)), T.Trainer(mlp, 2, 0.2, 7, (30, 50)), T.Trainer(zero, 2, 0.1, 4, (10, 80))]
    found = T.train_all(T.store_examples(table), 83, trainers)
    for t, model in zip(trainers, found):
        keep = np.r_[0 : t.skipped[0], t.skipped[1] : 83]
        expected = _trained(x[keep], y[keep], t.model, t.epochs, t.lr, t.batch)
        for a, b in zip(model.arrays, expected.arrays):
            np.testing.assert_allclose(a, b, atol=1e-9)

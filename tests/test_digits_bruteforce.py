"""Digit jobs against plain NumPy: pairing, built-weight transforms and ordered SGD."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from lattica.operators import learn as L
from lattica.plans import digits as D
from lattica.streaming import digit_scores


def _examples(table_dir):
    imgs = pq.read_table(os.path.join(table_dir, "digit_images.parquet")).to_pylist()
    labs = pq.read_table(os.path.join(table_dir, "digit_labels.parquet")).to_pylist()
    usable = {}
    for r in imgs:
        if len(r["pixels"]) == r["n_rows"] * r["n_cols"]:
            k = (r["dataset"], r["record_no"])
            if k not in usable or r["record_id"] < usable[k][0]:
                usable[k] = (r["record_id"], r["pixels"])
    valid = {}
    for r in labs:
        if r["label"] is not None and 0 <= r["label"] <= 9:
            valid.setdefault((r["dataset"], r["record_no"]), set()).add(r["label"])
    out = {}
    for (ds, rec), (_, px) in usable.items():
        ls = valid.get((ds, rec), set())
        if len(ls) == 1:
            out.setdefault(ds, []).append((rec, np.frombuffer(px, dtype=np.uint8) / 255.0, ls.pop()))
    return {ds: sorted(v, key=lambda t: t[0]) for ds, v in out.items()}


@pytest.fixture(scope="module")
def examples(table_dir):
    return _examples(table_dir)


def test_read_idx_pairs_and_numbers(spark, table_dir, examples):
    got = {(r["dataset"], r["pos"]): r for r in D.read_idx(spark, table_dir).collect()}
    assert len(got) == sum(len(v) for v in examples.values())
    for ds, rows in examples.items():
        for pos, (rec, feats, label) in enumerate(rows):
            g = got[(ds, pos)]
            assert g["record_no"] == rec and g["label"] == label
            assert np.allclose(g["features"], feats, rtol=0, atol=0)


def test_built_weight_transforms(spark, table_dir, examples):
    w = D._w_softmax()
    z = {(r["dataset"], r["pos"]): r["z"] for r in D.matmul_broadcast(spark, table_dir).collect()}
    loss = {r["dataset"]: r["loss"] for r in D.mean_softmax_loss(spark, table_dir).collect()}
    err = {r["dataset"]: r["error"] for r in D.mean_error(spark, table_dir).collect()}
    for ds, rows in examples.items():
        x = np.stack([f for _, f, _ in rows])
        y = np.array([l for _, _, l in rows])
        zz = x @ w
        assert np.allclose(np.array([z[(ds, p)] for p in range(len(rows))]), zz, rtol=1e-12, atol=1e-9)
        m = zz.max(axis=1)
        lse = m + np.log(np.exp(zz - m[:, None]).sum(axis=1))
        assert abs(loss[ds] - (lse - zz[np.arange(len(y)), y]).mean()) < 1e-9
        assert abs(err[ds] - (zz.argmax(axis=1) != y).mean()) < 1e-12


def test_softmax_epoch_matches_sequential_numpy(spark, table_dir, examples):
    rows = examples.get("train", [])
    x = np.stack([f for _, f, _ in rows])
    y = np.array([l for _, _, l in rows])
    theta = np.zeros((x.shape[1], 10))
    for start in range(0, len(y), 100):
        xb, yb = x[start : start + 100], y[start : start + 100]
        z = xb @ theta
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(yb)), yb] -= 1
        theta -= 0.2 / len(yb) * (xb.T @ p)
    got = np.zeros_like(theta)
    for r in D.softmax_epoch(spark, table_dir).collect():
        got[r["i"], r["j"]] = r["v"]
    assert np.allclose(got, theta, atol=1e-9)


def test_averaged_network_learns_held_out_digits(spark):
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    table_dir = os.path.join(root, "sf0.01")
    result = D.trained_mlp(spark, table_dir, mode="averaged", shards=8)
    assert len(result.history) == D.MLP_EPOCHS
    first, last = result.history[0], result.history[-1]
    assert last["train_loss"] < first["train_loss"]
    assert last["test_err"] < 0.30
    weights = D.train_mlp_averaged(spark, table_dir)
    assert weights.count() == D.N_FEATURES * D.MLP_HIDDEN + D.MLP_HIDDEN * D.N_CLASSES


def _softmax(z):
    p = np.exp(z - z.max(axis=1, keepdims=True))
    return p / p.sum(axis=1, keepdims=True)


def _by_position(df, column, dataset=None):
    rows = [r for r in df.collect() if dataset is None or r["dataset"] == dataset]
    return np.array([r[column] for r in sorted(rows, key=lambda r: r["pos"])])


def test_array_jobs_match_numpy(spark, table_dir, examples):
    rows = examples["train"]
    x, y = np.stack([f for _, f, _ in rows]), np.eye(10)[[label for _, _, label in rows]]
    w, w1, w2 = D._w_softmax(), D._w1(), D._w2()
    product = np.zeros((x.shape[1], 10))
    for r in D.matmul_at_b(spark, table_dir).collect():
        product[r["i"], r["j"]] = r["v"]
    assert np.allclose(product, x.T @ y)
    hidden = np.maximum(x @ w1, 0)
    assert np.allclose(_by_position(D.matrix_subtract(spark, table_dir), "e"), _softmax(x @ w) - y)
    error = (_softmax(hidden @ w2) - y) @ w2.T * (x @ w1 > 0)
    assert np.allclose(_by_position(D.matrix_hadamard(spark, table_dir), "d"), error)
    assert np.allclose(_by_position(D.matrix_scale(spark, table_dir), "values", "train"), x * 255)
    assert np.allclose(_by_position(D.matrix_divide(spark, table_dir), "values", "train"), x / 2)
    assert np.allclose(_by_position(D.relu(spark, table_dir), "h", "train"), hidden)
    assert np.allclose(_by_position(D.mlp_predict(spark, table_dir), "z", "train"), hidden @ w2)


def test_saved_weights_score_like_the_trained_model(spark, small_dir, tmp_path):
    D.train_softmax(spark, small_dir, epochs=2, rate=0.1, batch=50).write.parquet(f"{tmp_path}/weights")
    theta = D.trained_softmax(spark, small_dir, epochs=2, rate=0.1, batch=50).model.theta
    x = np.stack([f for _, f, _ in _examples(small_dir)["train"]])
    scored = D.softmax_predict(spark, small_dir, f"{tmp_path}/weights").where("dataset = 'train'")
    assert np.allclose(_by_position(scored, "z"), x @ theta)


def test_softmax_jobs_agree_on_the_test_error(spark, small_dir):
    history = D.softmax_digit_job(spark, small_dir).orderBy("epoch").collect()
    counts = D.softmax_confusion(spark, small_dir).collect()
    wrong = sum(r["n"] for r in counts if r["label"] != r["prediction"])
    assert len(history) == D.EPOCHS and history[-1]["train_loss"] < history[0]["train_loss"]
    assert abs(wrong / sum(r["n"] for r in counts) - history[-1]["test_err"]) < 1e-12


def test_trained_network_matches_sequential_numpy(spark, table_dir, examples):
    hidden, epochs = 12, 3
    w1 = L.gaussian_weights(D.N_FEATURES, hidden, D.MLP_SEED)
    w2 = L.gaussian_weights(hidden, 10, D.MLP_SEED + 1)
    x = np.stack([f for _, f, _ in examples["train"]])
    y = np.eye(10)[[label for _, _, label in examples["train"]]]
    for start in [s for _ in range(epochs) for s in range(0, len(y), 100)]:
        xb, yb = x[start : start + 100], y[start : start + 100]
        h = np.maximum(xb @ w1, 0)
        p = np.exp(h @ w2)
        e = (p / p.sum(axis=1, keepdims=True) - yb) / len(yb)
        w1, w2 = w1 - 0.2 * xb.T @ (e @ w2.T * (h > 0)), w2 - 0.2 * h.T @ e
    found = {"w1": np.zeros_like(w1), "w2": np.zeros_like(w2)}
    for r in D.train_mlp(spark, table_dir, hidden=hidden, epochs=epochs).collect():
        found[r["layer"]][r["i"], r["j"]] = r["v"]
    assert np.allclose(found["w1"], w1, atol=1e-9) and np.allclose(found["w2"], w2, atol=1e-9)


def test_network_job_reports_falling_loss(spark, small_dir):
    history = D.mlp_digit_job(spark, small_dir).toPandas().sort_values("epoch")
    assert history["epoch"].tolist() == list(range(D.MLP_EPOCHS))
    assert np.isfinite(history[["train_loss", "test_loss"]]).all(axis=None)
    assert history[["train_err", "test_err"]].stack().between(0, 1).all()
    assert history["train_loss"].iloc[-1] < history["train_loss"].iloc[0]


def test_streamed_scores_match_numpy(spark, table_dir):
    theta = D.trained_softmax(spark, table_dir).model.theta
    first = {}
    for r in pq.read_table(os.path.join(table_dir, "digit_images.parquet")).sort_by("record_id").to_pylist():
        if len(r["pixels"]) == r["n_rows"] * r["n_cols"]:
            first.setdefault((r["dataset"], r["record_no"]), np.frombuffer(r["pixels"], np.uint8) / 255 @ theta)
    found = digit_scores.digit_score_stream(spark, table_dir).collect()
    assert len(found) == len(first)
    for r in found:
        z = first[r["dataset"], r["record_no"]]
        assert abs(r["score"] - z.max()) < 1e-9 and z[r["prediction"]] > z.max() - 1e-6

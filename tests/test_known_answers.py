"""Small hand-checked cases for the operators, on rows built here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from lattica.functions import arrays as A
from lattica.functions import pixels as px
from lattica.operators import image as im
from lattica.operators import learn as L
from lattica.operators import matrix as mx
from lattica.operators import ordering as od
from lattica.operators.numbering import global_rank, running_total

COLOURS = [(0, 0, 0), (1, 1, 1), (128, 128, 128), (255, 255, 255), (255, 0, 0), (0, 255, 0), (0, 0, 255)]
GRAY = [0, 0, 127, 255, 76, 149, 29]
GRAY_ROUNDED = [0, 1, 128, 255, 76, 150, 29]
SEQ = [7, -2, 5, 7, 0, 8, 3, -2, 1, 4, 6]
PLANE = np.array([[10, 20, 30, 40], [50, 60, 70, 80], [90, 100, 110, 120], [130, 140, 150, 255]], dtype=np.uint8)


def test_gray_kernels():
    rgb = np.array(COLOURS, dtype=np.uint8).reshape(1, -1, 3)
    assert px.gray_truncating(rgb).ravel().tolist() == GRAY
    assert px.gray_rounded(rgb).ravel().tolist() == GRAY_ROUNDED


def test_gray_column_expressions(spark):
    df = spark.createDataFrame(COLOURS, "r INT, g INT, b INT")
    out = df.select(
        im.gray_level(F.col("r"), F.col("g"), F.col("b")).alias("t"),
        im.gray_level_rounded(F.col("r"), F.col("g"), F.col("b")).alias("n"),
    ).collect()
    assert [r["t"] for r in out] == GRAY
    assert [r["n"] for r in out] == GRAY_ROUNDED


def test_filters_on_fixed_plane():
    box = im.BOX_WEIGHTS
    assert px.filter_plane(PLANE, box)[1:3, 1:3].tolist() == [[60, 70], [100, 120]]
    assert px.filter_plane_truncating(PLANE)[1:3, 1:3].tolist() == [[57, 66], [96, 116]]
    sobel_x = [-1, 0, 1, -2, 0, 2, -1, 0, 1]
    assert px.filter_plane(PLANE, sobel_x)[1:3, 1:3].tolist() == [[80, 80], [80, 175]]
    sobel_y = [-1, -2, -1, 0, 0, 0, 1, 2, 1]
    assert px.filter_plane(PLANE, sobel_y)[1:3, 1:3].tolist() == [[255, 255], [255, 255]]
    assert px.filter_plane_padded(PLANE, box).tolist() == [
        [15, 26, 33, 24],
        [36, 60, 70, 50],
        [63, 100, 120, 87],
        [51, 79, 97, 70],
    ]
    assert px.filter_plane(PLANE, box)[0].tolist() == [0, 0, 0, 0]


@pytest.mark.parametrize("level,blur,trunc", [(3, 2, 0), (100, 100, 99), (128, 128, 126), (255, 254, 252)])
def test_flat_images(level, blur, trunc):
    plane = np.full((5, 6), level, dtype=np.uint8)
    assert set(px.filter_plane(plane, im.BOX_WEIGHTS)[1:-1, 1:-1].ravel()) == {blur}
    assert set(px.filter_plane_truncating(plane)[1:-1, 1:-1].ravel()) == {trunc}


def test_tiny_images_are_black():
    assert px.filter_plane(np.full((2, 9), 200, dtype=np.uint8), im.BOX_WEIGHTS).max() == 0
    assert px.filter_plane_padded(np.array([[200]], dtype=np.uint8), im.BOX_WEIGHTS).tolist() == [
        [int(np.float32(200) * np.float32(1 / 9))]
    ]


def test_clamp():
    assert px.clamp(np.array([255.0, -0.5, 254.99, 300.0, 12.7])).tolist() == [255, 0, 254, 255, 12]


def _seq(spark, values=SEQ, path="f"):
    return spark.createDataFrame([(path, i, v) for i, v in enumerate(values)], "path STRING, pos LONG, value LONG")


def _by_pos(df, col):
    return [r[col] for r in df.orderBy("pos").collect()]


def test_ordering_examples(spark):
    s = _seq(spark)
    assert _by_pos(od.bucketize(s, ["path"], 3), "bucket") == [2, 0, 1, 2, 0, 2, 1, 0, 0, 1, 2]
    assert _by_pos(od.bucketize(s, ["path"], 20), "bucket") == [9, 0, 7, 9, 2, 10, 5, 0, 3, 6, 8]
    assert _by_pos(running_total(s, ["path"], "pos", "value", "running", block_size=3), "running") == [
        7, 5, 10, 17, 17, 25, 28, 26, 27, 31, 37
    ]
    sizes = od.balanced_split(s, ["path"], 3).groupBy("part").count().orderBy("part").collect()
    assert [r["count"] for r in sizes] == [4, 4, 3]
    srt = od.sort_sequences(s, ["path"])
    assert _by_pos(srt, "value") == sorted(SEQ)
    assert _by_pos(srt, "src_pos") == [1, 7, 4, 8, 6, 9, 2, 10, 0, 3, 5]
    pts = od.split_points(srt, ["path"], 3).orderBy("p").collect()
    assert [(r["at"], r["value"]) for r in pts] == [(4, 3), (8, 7)]
    piv = od.pivot_partition(s, ["path"]).orderBy("new_pos").collect()
    assert [r["value"] for r in piv] == [-2, 5, 0, 3, -2, 1, 4, 6, 7, 7, 8]
    assert {r["pivot_at"] for r in piv} == {7}
    miss = od.first_mismatch(s, srt.select("path", "pos", "value"), ["path"]).collect()[0]
    assert (miss["index"], miss["expected"], miss["found"]) == (0, -2, 7)
    rng = od.value_range(s, ["path"]).collect()[0]
    assert (rng["min_value"], rng["max_value"], rng["range_size"]) == (-2, 8, 11)


def test_bucket_sizes_wider_first(spark):
    s = _seq(spark, list(range(10)))
    sizes = od.bucketize(s, ["path"], 4).groupBy("bucket").count().orderBy("bucket").collect()
    assert [r["count"] for r in sizes] == [3, 3, 2, 2]


def test_global_rank_survives_one_hot_value(spark):
    values = [7331] * 500 + list(range(300))
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "src LONG, value LONG")
    ranked = global_rank(df, ["value", "src"], "pos", num_partitions=7).orderBy("pos").collect()
    assert [r["pos"] for r in ranked] == list(range(len(values)))
    assert [r["value"] for r in ranked] == sorted(values)
    hot = [r["src"] for r in ranked if r["value"] == 7331]
    assert hot == sorted(hot)


def _cells(spark, m):
    m = np.asarray(m)
    return spark.createDataFrame(
        [(int(i), int(j), int(m[i, j])) for i in range(m.shape[0]) for j in range(m.shape[1])], "i LONG, j LONG, v LONG"
    )


def _dense(df, shape):
    out = np.zeros(shape, dtype=np.int64)
    for r in df.collect():
        out[r["i"], r["j"]] = r["v"]
    return out


def test_matrix_products(spark):
    a = np.arange(1, 17).reshape(4, 4)
    b = np.arange(16, 0, -1).reshape(4, 4)
    ca, cb = _cells(spark, a), _cells(spark, b)
    assert _dense(mx.matmul(ca, cb), (4, 4))[0].tolist() == [80, 70, 60, 50]
    assert (_dense(mx.matmul(ca, cb), (4, 4)) == a @ b).all()
    assert (_dense(mx.matmul(mx.transpose(ca), cb), (4, 4)) == a.T @ b).all()
    assert _dense(mx.matmul(ca, mx.transpose(cb)), (4, 4))[0].tolist() == [140, 100, 60, 20]
    for tile in (1, 3, 4, 10):
        assert (_dense(mx.matmul_blocked(ca, cb, tile=tile), (4, 4)) == a @ b).all()


def test_blocked_product_is_exact_for_large_values(spark):
    big = np.array([[2**31 + 1, 3], [5, -(2**30) - 7]], dtype=np.int64)
    got = _dense(mx.matmul_blocked(_cells(spark, big), _cells(spark, big), tile=2), (2, 2))
    want = np.array([[int(x) for x in row] for row in (big.astype(object) @ big.astype(object))], dtype=np.int64)
    assert (got == want).all()


def test_blocked_product_overflow_fails(spark):
    big = np.array([[2**40, 1], [1, 2**40]], dtype=np.int64)
    with pytest.raises(Exception):
        mx.matmul_blocked(_cells(spark, big), _cells(spark, big), tile=2).collect()


def test_array_functions(spark):
    df = spark.createDataFrame([([1.0, 2.0, 3.0], 2), ([1.0, 3.0, 3.0], 0), ([0.0, 0.0, 0.0], 1)], "z ARRAY<DOUBLE>, label INT")
    rows = df.select(
        A.softmax("z").alias("p"), A.argmax("z").alias("a"), (A.logsumexp("z") - F.element_at("z", F.col("label") + 1)).alias("loss"),
        A.one_hot("label", 3).alias("y"), A.relu_mask(F.array(F.lit(-1.0), F.lit(0.0), F.lit(2.0))).alias("m"),
    ).collect()
    assert np.allclose(rows[0]["p"], [0.090031, 0.244728, 0.665241], atol=1e-6)
    assert abs(rows[0]["loss"] - 0.407606) < 1e-6
    assert [r["a"] for r in rows] == [2, 1, 0]
    assert rows[1]["y"] == [1.0, 0.0, 0.0]
    assert rows[0]["m"] == [0.0, 0.0, 1.0]
    assert abs(rows[2]["loss"] - np.log(3)) < 1e-12
    with pytest.raises(ZeroDivisionError):
        A.divide("z", 0)


def _tiny_examples(spark):
    x = [[1.0, 0.0], [0.0, 1.0], [1.0, 1.0], [0.5, 0.0]]
    y = [0, 1, 2, 0]
    return spark.createDataFrame([("train", i, x[i], y[i]) for i in range(4)], "dataset STRING, pos LONG, features ARRAY<DOUBLE>, label INT")


def test_softmax_epoch_small_case(spark):
    ex = _tiny_examples(spark)
    result = L.train(ex, L.SoftmaxModel(np.zeros((2, 3))), 1, 0.2, 2, ex)
    assert np.allclose(result.model.theta, [[0.065015, -0.084145, 0.019131], [-0.067759, 0.032241, 0.035517]], atol=1e-6)
    assert abs(result.history[0]["train_loss"] - 1.053633) < 1e-6
    assert result.history[0]["train_err"] == 0.25
    one = L.train(ex, L.SoftmaxModel(np.zeros((2, 3))), 1, 0.2, 2, ex, mode="averaged", shards=1)
    assert np.allclose(one.model.theta, result.model.theta, atol=1e-12)


def test_mlp_epoch_small_case(spark):
    ex = _tiny_examples(spark)
    model = L.MlpModel(np.array([[0.5, -0.5], [0.25, 1.0]]), np.array([[1.0, 0.0, -1.0], [-0.5, 0.5, 0.0]]))
    result = L.train(ex, model, 1, 0.2, 2, ex)
    assert np.allclose(result.model.w1, [[0.469832, -0.497106], [0.110581, 1.039329]], atol=1e-6)
    assert np.allclose(result.model.w2, [[0.994181, -0.043652, -0.950529], [-0.550865, 0.528094, 0.022771]], atol=1e-6)
    assert abs(result.history[0]["train_loss"] - 0.982124) < 1e-6


def _numpy_mlp_sgd(x, y, w1, w2, lr, batch):
    """Ordered minibatch SGD of the relu network in plain NumPy, both gradients from the
    weights before the step."""
    w1, w2 = w1.copy(), w2.copy()
    for start in range(0, len(y), batch):
        xb, yb = x[start : start + batch], y[start : start + batch]
        pre = xb @ w1
        h = np.maximum(pre, 0.0)
        z = h @ w2
        p = np.exp(z - z.max(axis=1, keepdims=True))
        p /= p.sum(axis=1, keepdims=True)
        p[np.arange(len(yb)), yb] -= 1.0
        g2 = h.T @ p / len(yb)
        g1 = xb.T @ ((p @ w2.T) * (pre > 0)) / len(yb)
        w1, w2 = w1 - lr * g1, w2 - lr * g2
    return w1, w2


def test_averaged_network_epoch_equals_weighted_shard_runs(spark):
    x = np.array([[1.0, 0.0], [0.0, 1.0], [1.0, 1.0], [0.5, 0.0], [0.0, 0.5], [2.0, 1.0], [1.0, 3.0]])
    y = np.array([0, 1, 2, 0, 1, 2, 1])
    w1 = np.array([[0.5, -0.5], [0.25, 1.0]])
    w2 = np.array([[1.0, 0.0, -1.0], [-0.5, 0.5, 0.0]])
    # The plain NumPy version reproduces the known sequential answer first.
    s1, s2 = _numpy_mlp_sgd(x[:4], y[:4], w1, w2, 0.2, 2)
    assert np.allclose(s1, [[0.469832, -0.497106], [0.110581, 1.039329]], atol=1e-6)
    assert np.allclose(s2, [[0.994181, -0.043652, -0.950529], [-0.550865, 0.528094, 0.022771]], atol=1e-6)
    ex = spark.createDataFrame(
        [("train", i, x[i].tolist(), int(y[i])) for i in range(len(y))],
        "dataset STRING, pos LONG, features ARRAY<DOUBLE>, label INT",
    )
    got = L.train(ex, L.MlpModel(w1, w2), 1, 0.2, 2, ex, mode="averaged", shards=2).model
    # Two contiguous shards of 4 and 3 rows, batches restarting at each shard, then a
    # row-weighted mean of the two shards' weights.
    a1, a2 = _numpy_mlp_sgd(x[:4], y[:4], w1, w2, 0.2, 2)
    b1, b2 = _numpy_mlp_sgd(x[4:], y[4:], w1, w2, 0.2, 2)
    assert np.allclose(got.w1, (4 * a1 + 3 * b1) / 7, atol=1e-12)
    assert np.allclose(got.w2, (4 * a2 + 3 * b2) / 7, atol=1e-12)
    one = L.train(ex, L.MlpModel(w1, w2), 1, 0.2, 2, ex, mode="averaged", shards=1).model
    o1, o2 = _numpy_mlp_sgd(x, y, w1, w2, 0.2, 2)
    assert np.allclose(one.w1, o1, atol=1e-12) and np.allclose(one.w2, o2, atol=1e-12)


def test_split_and_assemble_round_trip(spark):
    rng = np.random.default_rng(3)
    imgs = []
    for k, (h, w) in enumerate([(1, 1), (3, 70), (130, 2)]):
        imgs.append((f"p{k}", h, w, 3, rng.integers(0, 256, h * w * 3, dtype=np.uint8).tobytes()))
    df = spark.createDataFrame(imgs, "path STRING, height INT, width INT, channels INT, data BINARY")
    back = {r["path"]: bytes(r["data"]) for r in im.assemble_images(im.split_channels(df), band_rows=64).collect()}
    assert back == {p: d for p, _, _, _, d in imgs}


def test_assemble_rejects_holes(spark):
    pixels = spark.createDataFrame([("p", 0, 0, 1, 2, 3), ("p", 1, 1, 1, 2, 3)], "path STRING, y INT, x INT, r INT, g INT, b INT")
    with pytest.raises(Exception):
        im.assemble_images(pixels).collect()


def test_generators_are_seeded_and_partition_independent(spark):
    from lattica.sources import generate as G

    a = G.random_vector(spark, 1000, 4005).orderBy("pos").collect()
    b = G.random_vector(spark, 1000, 4005).repartition(7).orderBy("pos").collect()
    assert a == b
    assert all(0 <= r["value"] <= 1000 for r in a)
    m = G.random_matrix(spark, 100, 100, 1).toPandas()
    assert len(m) == 10000 and m["v"].between(0, 99).all()
    w = G.random_normal_matrix(spark, 200, 50, 0).toPandas()["v"].to_numpy() * np.sqrt(50)
    assert abs(w.mean()) < 0.05 and abs(w.std() - 1) < 0.05


@pytest.mark.parametrize("rows", [1, 2, 5, 64])
def test_banded_filter_equals_whole_image(monkeypatch, rows):
    monkeypatch.setattr(px, "BAND_ROWS", rows)
    rng = np.random.default_rng(7)
    for h, w, c in [(1, 5, 3), (2, 9, 1), (3, 3, 3), (17, 11, 3), (40, 6, 1), (5, 2, 3)]:
        image = rng.integers(0, 256, (h, w, c), dtype=np.uint8)
        found = px.filter_image(image, im.BOX_WEIGHTS)
        for k in range(c):
            whole = np.zeros((h, w), dtype=np.int32)
            if h >= 3 and w >= 3:
                whole = px.with_black_border(px.clamp(px.filter_sum(image[:, :, k], im.BOX_WEIGHTS)), h, w)
            np.testing.assert_array_equal(found[:, :, k], whole)


@pytest.mark.parametrize("tile", [1, 3, 64])
def test_products_near_the_64_bit_limits(spark, tile):
    low = -(2**63)
    for a, b in (([[low, 3]], [[1], [1]]), ([[2**40, 7]], [[2**22], [1]])):
        got = mx.matmul_blocked(_cells(spark, np.array(a)), _cells(spark, np.array(b)), tile=tile).collect()
        assert [r["v"] for r in got] == [a[0][0] * b[0][0] + a[0][1] * b[1][0]]
    with pytest.raises(Exception):
        mx.matmul_blocked(_cells(spark, np.array([[low]])), _cells(spark, np.array([[2]])), tile=tile).collect()

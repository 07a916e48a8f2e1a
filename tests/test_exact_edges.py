"""Integer ranges beyond double precision, white space in names, whole shards, clashing file names."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lattica.operators import ordering
from lattica.operators.learn import SoftmaxModel, train
from lattica.operators.matrix import matmul_blocked
from lattica.operators.ordering import bucketize, split_points, values_at
from lattica.sources import jpeg
from lattica.sources.tables import trim_spaces


def test_buckets_of_ranges_above_double_precision(spark):
    values = [0, 1, 2**61 - 1, 2**61, 2**61 + 1, 2**62 - 1, 2**62]
    rows = spark.createDataFrame([("a", v) for v in values], "path string, value long")
    for k in (1, 2, 3, 7):
        wide, extra = divmod(2**62 + 1, k)
        edge = extra * (wide + 1)
        expected = {v: v // (wide + 1) if v < edge else extra + (v - edge) // wide for v in values}
        assert {r["value"]: r["bucket"] for r in bucketize(rows, ["path"], k).collect()} == expected


def test_one_part_has_no_split_point(spark):
    rows = spark.createDataFrame([("a", i, i) for i in range(5)], "path string, pos long, value long")
    assert split_points(rows, ["path"], 1).count() == 0
    assert [r["at"] for r in split_points(rows, ["path"], 2).collect()] == [3]


def test_all_white_space_is_trimmed(spark):
    row = spark.createDataFrame([("\t a b \r\n",)], "name string").select(trim_spaces("name").alias("name")).first()
    assert row["name"] == "a b"


def test_averaged_training_runs_each_shard_whole(spark):
    """Several batches per shard, and a row count that the shards do not divide."""
    r = np.random.default_rng(3)
    n, shards, batch, rate = 203, 8, 5, 0.2
    x, y = r.random((n, 6)), r.integers(0, 3, n)
    rows = spark.createDataFrame(
        [("train", i, x[i].tolist(), int(y[i])) for i in range(n)],
        "dataset string, pos long, features array<double>, label int",
    )
    model = SoftmaxModel(np.zeros((6, 3)))
    found = train(rows, model, epochs=1, lr=rate, batch_size=batch, mode="averaged", shards=shards).model.arrays[0]
    total, start = np.zeros((6, 3)), 0
    for s in range(shards):
        size, w = n // shards + (s < n % shards), np.zeros((6, 3))
        for i in range(start, start + size, batch):
            j = slice(i, min(i + batch, start + size))
            p = np.exp(x[j] @ w)
            p /= p.sum(1, keepdims=True)
            w -= rate * x[j].T @ (p - np.eye(3)[y[j]]) / len(p)
        total, start = total + w * size, start + size
    np.testing.assert_allclose(found, total / n, atol=1e-9)


def test_images_with_odd_and_clashing_names_all_come_back(spark, tmp_path):
    paths = ["d/z.png", "d/z.jpg", "d/a b.png", "d/a+b.png", "d/50%.png"]
    images = spark.createDataFrame([(p, 2, 2, 1, bytearray([9] * 4)) for p in paths],
                                   "path string, height int, width int, channels int, data binary")
    named = jpeg.with_file_names(images)
    files = {r["path"]: r["file"] for r in named.select("path", "file").collect()}
    assert files["d/z.jpg"] == "d/z.jpg" and len(set(files.values())) == len(paths)
    jpeg.write_images(images, str(tmp_path / "out"))
    back = jpeg.read_back(spark, str(tmp_path / "out")).where(F.col("height") == 2)
    assert {r["file"] for r in back.collect()} == set(files.values())


def test_products_fail_only_where_the_result_does_not_fit(spark):
    schema = "i long, j long, v long"
    low = -(2**63)
    cases = [
        ([2**40, 2**40], [2**40, -(2**40)], 0),
        ([low, 3], [1, 1], low + 3),
        ([2**62, 2**62, -(2**62)], [1, 1, 1], 2**62),
        ([low, 0], [2, 1], None),
        ([2**62, 2**62], [1, 1], None),
    ]
    for left, right, expected in cases:
        a = spark.createDataFrame([(0, k, v) for k, v in enumerate(left)], schema)
        b = spark.createDataFrame([(k, 0, v) for k, v in enumerate(right)], schema)
        for tile in (1, 3, 64):
            product = matmul_blocked(a, b, [], tile)
            if expected is None:
                with pytest.raises(Exception, match="(?i)overflow"):
                    product.collect()
            else:
                assert [r["v"] for r in product.collect()] == [expected]


@pytest.mark.parametrize("low,high", [(-(2**63), 2**63 - 1), (5, 5), (2**40, 2**40 + 3000), (-7, 2000)])
def test_values_at_positions_equal_those_of_a_sort(spark, low, high):
    rng = random.Random(low)
    lists = {name: [low, high, *[rng.choice([high, rng.randint(low, high)]) for _ in range(n)]] for name, n in (("a", 300), ("b", 40))}
    rows = spark.createDataFrame([(k, v) for k, vs in lists.items() for v in vs], "path string, value long")
    wanted = [(k, at) for k, vs in lists.items() for at in (0, 1, len(vs) // 2, len(vs) - 1)]
    found = values_at(rows, ["path"], spark.createDataFrame(wanted, "path string, at long")).collect()
    assert sorted(map(tuple, found)) == sorted((k, at, sorted(lists[k])[at]) for k, at in wanted)


def test_split_points_take_few_passes_of_bounded_tasks(spark, monkeypatch):
    """Values on both sides of zero, one of them frequent, a short sequence and one without a name."""
    lists = {"a": [*range(-600, 600), *[7] * 500], "b": [3, 3], None: [1, 2, 3, 4, 5]}
    rows = spark.createDataFrame([(k, v) for k, vs in lists.items() for v in vs], "path string, value long")
    plans, checkpoint = [], ordering.reliable_checkpoint

    def noted(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return checkpoint(df)

    monkeypatch.setattr(ordering, "reliable_checkpoint", noted)
    monkeypatch.setattr(ordering, "TASK_VALUES", 100, raising=False)
    found = split_points(rows, ["path"], 4).orderBy("p").collect()
    assert [tuple(r) for r in found] == [("a", p, 425 * p, sorted(lists["a"])[425 * p]) for p in (1, 2, 3)]
    assert len(plans) == 3
    both_sides = plans[-1][plans[-1].index("ShuffledHashJoin") :]
    assert "Sort" not in both_sides and both_sides.count(", 18), ") == 2

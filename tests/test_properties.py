"""Property checks: orders are sorted permutations whatever the partitioning, running sums
equal the sequential ones, text round-trips, and gradients match finite differences."""

from __future__ import annotations

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from lattica.operators import learn as L
from lattica.operators.numbering import global_rank, running_total
from lattica.sources.vector_text import parse_vectors, vector_text

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
values = st.lists(st.integers(min_value=-(2**40), max_value=2**40), min_size=0, max_size=60)


@SETTINGS
@given(values, st.integers(min_value=1, max_value=9))
def test_rank_is_sorted_permutation(spark, xs, parts):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(xs)], "src LONG, value LONG")
    got = global_rank(df, ["value", "src"], "pos", num_partitions=parts).orderBy("pos").collect()
    assert [r["pos"] for r in got] == list(range(len(xs)))
    assert [(r["value"], r["src"]) for r in got] == sorted((v, i) for i, v in enumerate(xs))


@SETTINGS
@given(values, st.integers(min_value=1, max_value=7))
def test_running_total_matches_cumsum(spark, xs, block):
    df = spark.createDataFrame([("f", i, v) for i, v in enumerate(xs)], "path STRING, pos LONG, value LONG")
    got = running_total(df, ["path"], "pos", "value", "running", block_size=block).orderBy("pos").collect()
    expected = [sum(xs[: k + 1]) for k in range(len(xs))]
    assert [r["running"] for r in got] == expected


@SETTINGS
@given(st.lists(st.lists(st.integers(min_value=-(2**62), max_value=2**62), max_size=6), min_size=1, max_size=8))
def test_vector_text_round_trips(spark, lines):
    rows = [(i, "f", i, None, " \t".join(str(v) for v in line) + " ") for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id LONG, path STRING, line_no LONG, modified_at TIMESTAMP, text STRING")
    values = parse_vectors(df)
    flat = [v for line in lines for v in line]
    assert [r["value"] for r in values.orderBy("pos").collect()] == flat
    text = vector_text(values, chunk=3).collect()
    assert (text[0]["text"].split() if text else []) == [str(v) for v in flat]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    x = rng.normal(size=(7, 5))
    y = rng.integers(0, 3, size=7)
    theta = rng.normal(size=(5, 3))
    w1, w2 = rng.normal(size=(5, 4)), rng.normal(size=(4, 3))

    def loss(z):
        return L.loss_and_errors(z, y)[0]

    g = L.softmax_gradient(x, y, theta)
    g1, g2 = L.mlp_gradients(x, y, w1, w2)
    eps = 1e-6
    for i, j in [(0, 0), (2, 1), (4, 2)]:
        d = np.zeros_like(theta)
        d[i, j] = eps
        assert abs((loss(x @ (theta + d)) - loss(x @ (theta - d))) / (2 * eps) - g[i, j]) < 1e-5
        d2 = np.zeros_like(w2)
        d2[i % 4, j] = eps
        fd = (loss(np.maximum(x @ w1, 0) @ (w2 + d2)) - loss(np.maximum(x @ w1, 0) @ (w2 - d2))) / (2 * eps)
        assert abs(fd - g2[i % 4, j]) < 1e-5
        d1 = np.zeros_like(w1)
        d1[i, j] = eps
        fd1 = (loss(np.maximum(x @ (w1 + d1), 0) @ w2) - loss(np.maximum(x @ (w1 - d1), 0) @ w2)) / (2 * eps)
        assert abs(fd1 - g1[i, j]) < 1e-4


def test_rank_with_adaptive_ranges(spark):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "200")
    try:
        xs = [(i * 7919) % 1000 for i in range(3000)]
        df = spark.createDataFrame([(i, v) for i, v in enumerate(xs)], "src LONG, value LONG")
        got = global_rank(df, ["value", "src"], "pos").orderBy("pos").collect()
        assert [r["pos"] for r in got] == list(range(len(xs)))
        assert [(r["value"], r["src"]) for r in got] == sorted((v, i) for i, v in enumerate(xs))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)

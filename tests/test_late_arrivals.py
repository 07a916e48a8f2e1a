"""Streams whose parts arrive in pieces: half-written matrix files, labels before or after records."""

from __future__ import annotations

import os
import tempfile
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from lattica.sources.tables import SCHEMAS
from lattica.streaming import digit_errors, matrix_store


def _land(spark, rows, name, landing):
    """Add ``rows`` of table ``name`` to the arrival folder as one file."""
    spark.createDataFrame(rows, SCHEMAS[name]).coalesce(1).write.mode("append").parquet(landing)


def test_a_half_arrived_version_leaves_the_old_matrix(spark):
    landing, out = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="stream-out-")
    start = datetime(2026, 1, 5)
    later = start + timedelta(hours=1)

    def cells():
        found = matrix_store.current(spark, out).collect()
        return {(r["path"], r["i"], r["j"]): r["v"] for r in found}

    _land(spark, [(1, "a", 0, start, "1 2"), (2, "a", 1, start, "7 8"), (3, "a", 0, later, "2 1")], "matrix_lines", landing)
    matrix_store.run(spark, landing, out)
    old = {("a", 0, 0): 7, ("a", 0, 1): 8}
    assert cells() == old

    _land(spark, [(4, "a", 1, later, "5"), (5, "b", 0, later, "1 1 x")], "matrix_lines", landing)
    matrix_store.run(spark, landing, out)
    assert cells() == old

    _land(spark, [(6, "a", 2, later, "6")], "matrix_lines", landing)
    matrix_store.run(spark, landing, out, ended=True)
    assert cells() == {("a", 0, 0): 5, ("a", 1, 0): 6}
    assert [(r["path"], r["status"]) for r in matrix_store.quarantined(spark, out).collect()] == [("b", "bad_token")]

    # A newer invalid version removes the path, even when it comes after the stream was ended.
    _land(spark, [(7, "a", 0, later + timedelta(hours=1), "3 3 1")], "matrix_lines", landing)
    matrix_store.run(spark, landing, out, ended=True)
    assert cells() == {}


def _digits():
    """Records of 2 x 2 pixels with labels, some re-sent, cut short, mislabelled or contradicted."""
    rng = np.random.default_rng(5)
    images, labels = [], []
    for no in range(330):
        pixels = rng.integers(0, 256, 4, dtype=np.uint8).tobytes()
        images.append((no, "train", no, 2, 2, bytearray(pixels[:3] if no % 50 == 7 else pixels)))
        labels.append((no, "train", no, 12 if no % 40 == 3 and no < 300 else int(rng.integers(0, 10))))
    images += [(1000 + no, "train", no, 2, 2, bytearray(b"\xff\x00\x00\x00")) for no in (4, 7, 200)]
    labels += [(1000 + no, "train", no, (labels[no][3] + no % 2) % 10) for no in range(0, 90, 6)]
    labels += [(2000 + no, "train", no, (labels[no][3] + 1) % 10) for no in range(300, 330)]
    return images, labels


def _expected(images, labels, theta):
    first, told = {}, defaultdict(set)
    for record_id, _, no, _, _, pixels in sorted(images, key=lambda r: r[0]):
        if len(pixels) == 4:
            first.setdefault(no, int(np.argmax(np.frombuffer(pixels, np.uint8) / 255 @ theta)))
    for _, _, no, label in labels:
        if 0 <= label <= 9:
            told[no].add(label)
    counts = defaultdict(lambda: [0, 0])
    for no, prediction in first.items():
        if len(told[no]) == 1:
            counts[no // 100][0] += 1
            counts[no // 100][1] += prediction not in told[no]
    return {("train", block, n, errors) for block, (n, errors) in counts.items()}


@pytest.mark.parametrize("arrivals", [["images", "labels"], ["labels", "images"], ["both"]])
def test_errors_by_block_do_not_depend_on_the_order_of_arrival(spark, arrivals):
    images, labels = _digits()
    theta = np.random.default_rng(6).normal(size=(4, 10))
    root = tempfile.mkdtemp(prefix="stream-")
    paths = [os.path.join(root, name) for name in ("images", "labels", "out")]
    for path in paths[:2]:
        os.mkdir(path)
    for arrival in arrivals:
        for half in (slice(None, 250), slice(250, None)):
            if arrival != "labels":
                _land(spark, images[half], "digit_images", paths[0])
            if arrival != "images":
                _land(spark, labels[half], "digit_labels", paths[1])
            digit_errors.run(spark, *paths, theta)
    found = {tuple(r) for r in digit_errors.current(spark, paths[2]).collect()}
    assert found == _expected(images, labels, theta)
    assert all(block < 3 for _, block, _, _ in found)  # every example of the last block was contradicted

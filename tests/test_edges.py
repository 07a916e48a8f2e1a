"""Edges of photos against plain loops, and the symmetries they must have."""

from __future__ import annotations

import math

import numpy as np
import pytest

from lattica.functions.pixels import edge_plane
from lattica.plans import photos
from lattica.sources.kernels import KernelError

SOBEL_X = [-1, 0, 1, -2, 0, 2, -1, 0, 1]
SOBEL_Y = [-1, -2, -1, 0, 0, 0, 1, 2, 1]


def _edges(gray, height, width):
    out = bytearray(height * width)
    for y in range(1, height - 1):
        for x in range(1, width - 1):
            near = [gray[(y + dy) * width + x + dx] for dy in (-1, 0, 1) for dx in (-1, 0, 1)]
            gx, gy = (sum(a * b for a, b in zip(near, kernel)) for kernel in (SOBEL_X, SOBEL_Y))
            out[y * width + x] = int(min(math.sqrt(gx * gx + gy * gy), 255))
    return bytes(out)


def test_job_matches_loops(spark, table_dir):
    gray = {r["path"]: r for r in photos.photo_gray_job(spark, table_dir).collect()}
    rows = photos.photo_edges_job(spark, table_dir).collect()
    assert sorted(r["path"] for r in rows) == sorted(gray)
    for r in rows:
        source = gray[r["path"]]
        assert (r["height"], r["width"]) == (source["height"], source["width"])
        assert bytes(r["edges"]) == _edges(bytes(source["gray"]), r["height"], r["width"])


def test_turned_and_mirrored_images_keep_their_values():
    plane = np.random.default_rng(1).integers(0, 60, (9, 7), np.uint8)
    edges = edge_plane(plane, SOBEL_X, SOBEL_Y)
    for change in (np.rot90, np.fliplr, np.flipud):
        np.testing.assert_array_equal(edge_plane(change(plane), SOBEL_X, SOBEL_Y), change(edges))
    assert not edge_plane(np.full((5, 5), 77, np.uint8), SOBEL_X, SOBEL_Y).any()
    assert not edge_plane(plane[:2], SOBEL_X, SOBEL_Y).any()


def test_unknown_kernel_fails(spark, small_dir):
    with pytest.raises(KernelError):
        photos.photo_edges_job(spark, small_dir, down="no such kernel")

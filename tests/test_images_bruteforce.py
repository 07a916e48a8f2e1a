"""Photo jobs against a direct per-pixel Python evaluation of the same rules."""

from __future__ import annotations

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from lattica.plans import photos as P

F32 = np.float32
ORDER = [(0, 0), (0, -1), (0, 1), (-1, 0), (-1, -1), (-1, 1), (1, 0), (1, -1), (1, 1)]


def _clean_photos(table_dir):
    """Earliest valid delivery per path, as RGB (or gray) arrays, by plain Python."""
    rows = pq.read_table(os.path.join(table_dir, "photos.parquet")).to_pylist()
    modes = {1: 0, 3: 16, 4: 24}
    best = {}
    for r in rows:
        h, w, c = r["height"], r["width"], r["n_channels"]
        if h < 1 or w < 1 or c not in modes or r["mode"] != modes[c] or len(r["data"]) != h * w * c:
            continue
        key = (r["received_at"], r["photo_id"])
        if r["path"] not in best or key < best[r["path"]][0]:
            best[r["path"]] = (key, r)
    out = {}
    for path, (_, r) in best.items():
        a = np.frombuffer(r["data"], dtype=np.uint8).reshape(r["height"], r["width"], r["n_channels"])
        out[path] = a[:, :, :1] if r["n_channels"] == 1 else a[:, :, [2, 1, 0]]
    return out


def _filter(plane, weights, border=True):
    h, w = plane.shape
    out = np.zeros((h, w), dtype=int)
    if border and (h < 3 or w < 3):
        return out
    wts = [F32(x) for x in weights]
    for y in range(h):
        for x in range(w):
            if border and (y in (0, h - 1) or x in (0, w - 1)):
                continue
            acc = None
            for dy, dx in ORDER:
                yy, xx = y + dy, x + dx
                p = F32(plane[yy, xx]) if 0 <= yy < h and 0 <= xx < w else F32(0)
                term = F32(p * wts[(dy + 1) * 3 + dx + 1])
                acc = term if acc is None else F32(acc + term)
            out[y, x] = 255 if acc > 255 else 0 if acc < 0 else int(acc)
    return out


def _gray(a):
    if a.shape[2] == 1:
        return a[:, :, 0].astype(int)
    r, g, b = (a[:, :, k].astype(float) for k in range(3))
    return np.floor((0.299 * r + 0.587 * g) + 0.114 * b).astype(int)


@pytest.fixture(scope="module")
def expected_images(table_dir):
    return _clean_photos(table_dir)


def _images(df, col):
    return {r["path"]: (r["height"], r["width"], bytes(r[col])) for r in df.collect()}


def test_ingest_keeps_first_valid_delivery(spark, table_dir, expected_images):
    got = _images(P.photo_ingest(spark, table_dir), "data_rgb")
    assert got == {p: (a.shape[0], a.shape[1], a.tobytes()) for p, a in expected_images.items()}


def test_gray_job(spark, table_dir, expected_images):
    got = _images(P.photo_gray_job(spark, table_dir), "gray")
    want = {p: (a.shape[0], a.shape[1], _gray(a).astype(np.uint8).tobytes()) for p, a in expected_images.items()}
    assert got == want


def test_blur_job(spark, table_dir, expected_images):
    got = _images(P.photo_blur_job(spark, table_dir), "data")
    box = [1 / 9] * 9
    for path, a in expected_images.items():
        planes = [_filter(a[:, :, k], box) for k in range(a.shape[2])]
        want = np.stack(planes, axis=2).astype(np.uint8).tobytes()
        assert got[path] == (a.shape[0], a.shape[1], want), path


def test_pixel_queries(spark, table_dir, expected_images):
    rgb = {p: a for p, a in expected_images.items() if a.shape[2] == 3}
    gray = {(r["path"], r["y"], r["x"]): r["gray"] for r in P.grayscale(spark, table_dir).collect()}
    padded = {(r["path"], r["y"], r["x"]): r["value"] for r in P.filter_3x3_padded(spark, table_dir).collect()}
    assert len(gray) == sum(a.shape[0] * a.shape[1] for a in rgb.values())
    for path, a in rgb.items():
        g = _gray(a)
        pad = _filter(a[:, :, 0], [1 / 9] * 9, border=False)
        for y in range(a.shape[0]):
            for x in range(a.shape[1]):
                assert gray[(path, y, x)] == g[y, x]
                assert padded[(path, y, x)] == pad[y, x]


def _kernel(table_dir, name):
    rows = pq.read_table(os.path.join(table_dir, "filter_kernels.parquet")).to_pylist()
    hits = sorted((r for r in rows if r["name"].strip().lower() == name), key=lambda r: r["kernel_id"])
    return hits[0]["kernel_id"], hits[0]["weights"]


def _truncating(plane):
    h, w = plane.shape
    out = np.zeros((h, w), dtype=int)
    if h < 3 or w < 3:
        return out
    for y in range(1, h - 1):
        for x in range(1, w - 1):
            acc = 0.0
            for dy in (-1, 0, 1):
                for dx in (-1, 0, 1):
                    acc = float(np.trunc(acc + float(plane[y + dy, x + dx]) * (1.0 / 9.0)))
            out[y, x] = 255 if acc > 255 else 0 if acc < 0 else int(acc)
    return out


def test_named_kernel_jobs(spark, table_dir, expected_images):
    sobel_id, sobel = _kernel(table_dir, "sobel_x")
    _, emboss = _kernel(table_dir, "emboss")
    got = {r["path"]: r for r in P.photo_filter_job(spark, table_dir).collect()}
    red = {(r["path"], r["y"], r["x"]): r["value"] for r in P.filter_3x3(spark, table_dir).collect()}
    trunc = {(r["path"], r["y"], r["x"]): r["value"] for r in P.filter_3x3_truncating(spark, table_dir).collect()}
    for path, a in expected_images.items():
        planes = np.stack([_filter(a[:, :, k], sobel) for k in range(a.shape[2])], axis=2).astype(np.uint8)
        assert got[path]["kernel_id"] == sobel_id
        assert bytes(got[path]["data"]) == planes.tobytes(), path
        if a.shape[2] == 3:
            e, t = _filter(a[:, :, 0], emboss), _truncating(a[:, :, 0])
            for y in range(a.shape[0]):
                for x in range(a.shape[1]):
                    assert red[(path, y, x)] == e[y, x]
                    assert trunc[(path, y, x)] == t[y, x]


def test_gray_then_blur(spark, table_dir, expected_images):
    got = {r["path"]: bytes(r["gray_blur"]) for r in P.photo_gray_then_blur(spark, table_dir).collect()}
    for path, a in expected_images.items():
        want = _filter(_gray(a).astype(np.uint8), [1 / 9] * 9).astype(np.uint8).tobytes()
        assert got[path] == want, path

"""The filtered mosaic against one array that holds the whole picture."""

from __future__ import annotations

import numpy as np
import pytest

from lattica.functions import pixels as px
from lattica.operators.image import BOX_WEIGHTS
from lattica.operators.mosaic import blur_stack
from lattica.plans import photos


def _whole(images: list[tuple]) -> dict[int, bytes]:
    width = max(w for _, _, w, _ in images)
    parts = []
    for _, h, w, data in sorted(images, key=lambda r: r[0].encode()):
        part = np.zeros((h, width, 3), np.uint8)
        part[:, :w] = np.frombuffer(data, np.uint8).reshape(h, w, 3)
        parts.append(part)
    return {y: row.tobytes() for y, row in enumerate(px.filter_image(np.concatenate(parts), BOX_WEIGHTS))}


@pytest.mark.parametrize("band_rows", [1, 7, 256, None])
def test_photo_mosaic_matches_the_whole_picture(spark, table_dir, band_rows):
    clean = photos.photo_ingest(spark, table_dir).where("channels = 3").collect()
    expected = _whole([(r["path"], r["height"], r["width"], r["data_rgb"]) for r in clean])
    rows = photos.mosaic_blur_job(spark, table_dir, band_rows).collect()
    assert {r["y"]: bytes(r["data"]) for r in rows} == expected and len(rows) == len(expected)


@pytest.mark.parametrize("sizes", [[(1, 1)], [(1, 5), (1, 2), (1, 3)], [(4, 2), (3, 1)], []])
def test_small_mosaics(spark, sizes):
    r = np.random.default_rng(3)
    images = [(f"p{9 - i}", h, w, r.integers(0, 256, 3 * h * w, np.uint8).tobytes()) for i, (h, w) in enumerate(sizes)]
    table = spark.createDataFrame(images, "path string, height int, width int, data binary")
    found = {r["y"]: bytes(r["data"]) for r in blur_stack(table, BOX_WEIGHTS, 2).collect()}
    assert found == (_whole(images) if images else {})

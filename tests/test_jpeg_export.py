"""JPEG export: files decode to the gray images they came from, within JPEG's loss."""

from __future__ import annotations

import tempfile

import numpy as np

from lattica.plans import photos as P
from lattica.sources import jpeg


def test_exported_jpegs_decode_close_to_gray(spark, small_dir):
    out = tempfile.mkdtemp(prefix="jpeg-out-")
    report = P.photo_export_jpeg(spark, small_dir, out_dir=out).toPandas()
    gray = {r["path"]: r for r in P.photo_gray_job(spark, small_dir).collect()}
    assert set(report["path"]) == set(gray)
    decoded = {r["file"]: r for r in jpeg.read_back(spark, out).collect()}
    for rec in report.itertuples():
        g = gray[rec.path]
        assert rec.file.endswith(".jpg") and (rec.height, rec.width) == (g["height"], g["width"])
        d = decoded[rec.file]
        assert d["n_channels"] == 1
        want = np.frombuffer(bytes(g["gray"]), dtype=np.uint8).astype(int)
        got = np.frombuffer(bytes(d["data"]), dtype=np.uint8).astype(int)
        assert np.abs(got - want).max() <= 8
        assert np.abs(got - want).mean() < 2


def test_read_images_decodes_exported_files(spark, small_dir):
    out = tempfile.mkdtemp(prefix="jpeg-in-")
    report = P.photo_export_jpeg(spark, small_dir, out_dir=out).toPandas()
    images = {r["path"]: r for r in jpeg.read_images(spark, out).collect()}
    assert set(images) == set(report["file"])
    for rec in report.itertuples():
        img = images[rec.file]
        assert (img["height"], img["width"], img["channels"]) == (rec.height, rec.width, 1)
        assert len(img["data"]) == rec.height * rec.width


def test_colour_images_round_trip_within_jpeg_loss(spark):
    yy, xx = np.mgrid[0:24, 0:32]
    rgb = np.stack([xx * 8, yy * 10, (xx + yy) * 4], axis=2).clip(0, 255).astype(np.uint8)  # smooth test pattern
    gray = (yy * 9).astype(np.uint8)
    df = spark.createDataFrame(
        [("c/one.png", 24, 32, 3, rgb.tobytes()), ("g/two.PNG", 24, 32, 1, gray.tobytes())],
        "path STRING, height INT, width INT, channels INT, data BINARY",
    )
    out = tempfile.mkdtemp(prefix="jpeg-colour-")
    jpeg.write_images(df, out)
    back = {r["path"]: r for r in jpeg.read_images(spark, out).collect()}
    assert set(back) == {"c/one.jpg", "g/two.jpg"}
    got = np.frombuffer(bytes(back["c/one.jpg"]["data"]), dtype=np.uint8).reshape(24, 32, 3).astype(int)
    assert back["c/one.jpg"]["channels"] == 3
    assert np.abs(got - rgb.astype(int)).mean() < 3
    got_gray = np.frombuffer(bytes(back["g/two.jpg"]["data"]), dtype=np.uint8).astype(int)
    assert np.abs(got_gray - gray.ravel().astype(int)).max() <= 8


def test_every_file_comes_back_whatever_its_name(spark, tmp_path):
    from lattica.sources import jpeg

    paths = ["_a.png", ".b.png", "d/_c.png", "z.png", "z.jpg", "z.png.jpg"]
    rows = [(p, 2, 3 + i, bytes(2 * (3 + i))) for i, p in enumerate(paths)]
    named = jpeg.with_file_names(spark.createDataFrame(rows, "path string, height int, width int, gray binary")).cache()
    jpeg.write_files(jpeg.encode_gray(named), str(tmp_path))
    found = jpeg.written_sizes(named, str(tmp_path)).collect()
    assert {r["path"]: (r["height"], r["width"]) for r in found} == {p: (h, w) for p, h, w, _ in rows}
    assert len({r["file"] for r in found}) == len(paths)

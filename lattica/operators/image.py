"""Image operators over tables of packed images and tables of pixels.

``images`` tables hold one row per image (``path, height, width, channels, data``) with
interleaved samples; ``pixels`` tables hold one row per pixel (``path, y, x`` and one column
per channel). Per-pixel arithmetic that Spark expresses directly (gray levels, clamping) is a
column expression; neighbourhood filters run per image in NumPy inside the task holding it,
so no image is expanded ninefold or shuffled.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    FloatType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from lattica.functions import pixels as px

# Box blur weights: nine times 1/9.
BOX_WEIGHTS = (1.0 / 9.0,) * 9


def _image_array(row, data_col: str = "data") -> np.ndarray:
    return px.planes(getattr(row, data_col), row.height, row.width, row.channels)


PIXEL_RGB_SCHEMA = StructType(
    [StructField("path", StringType())]
    + [StructField(c, IntegerType()) for c in ("y", "x", "r", "g", "b")]
)
# Largest number of pixel rows in one Arrow batch handed back to Spark, so that one large
# image leaves its task as a stream of bounded batches.
PIXEL_BATCH = 1 << 20
IMAGE_COLS = ["path", "height", "width", "channels"]
_ARROW_TYPES = {StringType: pa.string(), IntegerType: pa.int32(), FloatType: pa.float32()}


def _arrow_images(batches, data_col: str):
    """``(path, planes)`` for every image in a stream of Arrow batches with the
    :data:`IMAGE_COLS` and ``data_col`` columns; ``planes`` has shape (h, w, channels)."""
    for batch in batches:
        cols = {c: batch.column(c).to_pylist() for c in IMAGE_COLS}
        data = batch.column(data_col)
        for i in range(batch.num_rows):
            arr = px.planes(data[i].as_py(), cols["height"][i], cols["width"][i], cols["channels"][i])
            yield cols["path"][i], arr


def _pixel_batches(path: str, values: dict, schema: StructType, y0: int = 0, x0: int = 0):
    """Arrow batches of one row per pixel: ``path, y, x`` and one column per 2-D array of
    ``values``, in row-major order, each batch at most :data:`PIXEL_BATCH` rows.

    The path is a repeated Arrow scalar, so no per-pixel Python object is ever made."""
    names = schema.fieldNames()
    types = [_ARROW_TYPES[type(f.dataType)] for f in schema.fields]
    first = next(iter(values.values()))
    height, width = first.shape
    band = max(1, PIXEL_BATCH // max(width, 1))
    for top in range(0, height, band):
        rows = min(band, height - top)
        n = rows * width
        yy, xx = np.divmod(np.arange(n, dtype=np.int64), width)
        arrays = [
            pa.repeat(pa.scalar(path, pa.string()), n),
            pa.array((yy + top + y0).astype(np.int32)),
            pa.array((xx + x0).astype(np.int32)),
        ]
        for name, typ in zip(names[3:], types[3:]):
            arrays.append(pa.array(np.ascontiguousarray(values[name][top : top + rows]).reshape(-1), type=typ))
        yield pa.RecordBatch.from_arrays(arrays, names=names)


def _image_source(images: DataFrame, where: Column, data_col: str) -> DataFrame:
    return images.where(where).select(*IMAGE_COLS, data_col)


def split_channels(images: DataFrame, data_col: str = "data") -> DataFrame:
    """Three-channel RGB images to one row per pixel with ``r, g, b`` columns."""

    def explode(batches):
        for path, a in _arrow_images(batches, data_col):
            planes = {"r": a[:, :, 0].astype(np.int32), "g": a[:, :, 1].astype(np.int32), "b": a[:, :, 2].astype(np.int32)}
            yield from _pixel_batches(path, planes, PIXEL_RGB_SCHEMA)

    return _image_source(images, F.col("channels") == 3, data_col).mapInArrow(explode, PIXEL_RGB_SCHEMA)


def gray_level(r: Column, g: Column, b: Column) -> Column:
    """``floor((0.299 r + 0.587 g) + 0.114 b)`` with double constants, left to right."""
    wr, wg, wb = (F.lit(w).cast("double") for w in px.GRAY_WEIGHTS)
    return F.floor((wr * r.cast("double") + wg * g.cast("double")) + wb * b.cast("double")).cast("int")


def gray_level_rounded(r: Column, g: Column, b: Column) -> Column:
    """The same weights with every operand a float32, rounded half to even."""
    wr, wg, wb = (F.lit(w).cast("float") for w in px.GRAY_WEIGHTS)
    s = (wr * r.cast("float") + wg * g.cast("float")) + wb * b.cast("float")
    return F.rint(s.cast("double")).cast("int")


def clamp_level(raw: Column) -> Column:
    """255 above 255, 0 below 0, otherwise truncated toward zero."""
    return F.when(raw > 255, F.lit(255)).when(raw < 0, F.lit(0)).otherwise(F.floor(raw)).cast("int")


def filter_pixels(images: DataFrame, weights, channel: int = 0, mode: str = "clamped", data_col: str = "data") -> DataFrame:
    """One channel of every image filtered, one row per pixel: ``path, y, x, value``.

    ``mode`` is ``clamped`` (float32 taps, black border), ``padded`` (border pixels filtered
    too, outside neighbours 0) or ``truncating`` (double running sum truncated after each
    tap, with a single uniform weight).
    """
    w = [float(v) for v in weights]
    schema = StructType(
        [StructField("path", StringType()), StructField("y", IntegerType()), StructField("x", IntegerType()), StructField("value", IntegerType())]
    )

    def run(batches):
        for path, a in _arrow_images(batches, data_col):
            plane = a[:, :, channel]
            if mode == "clamped":
                out = px.filter_plane(plane, w)
            elif mode == "padded":
                out = px.filter_plane_padded(plane, w)
            elif mode == "truncating":
                out = px.filter_plane_truncating(plane, w[0])
            else:
                raise ValueError(f"unknown filter mode {mode!r}")
            yield from _pixel_batches(path, {"value": np.asarray(out).astype(np.int32)}, schema)

    return _image_source(images, F.col("channels") > channel, data_col).mapInArrow(run, schema)


def filter_sums(images: DataFrame, weights, channel: int = 0, data_col: str = "data") -> DataFrame:
    """Unclamped float32 filter sums of interior pixels: ``path, y, x, raw``."""
    w = [float(v) for v in weights]
    schema = StructType(
        [StructField("path", StringType()), StructField("y", IntegerType()), StructField("x", IntegerType()), StructField("raw", FloatType())]
    )

    def run(batches):
        for path, a in _arrow_images(batches, data_col):
            if a.shape[0] < 3 or a.shape[1] < 3:
                continue
            raw = px.filter_sum(a[:, :, channel], w)
            yield from _pixel_batches(path, {"raw": np.asarray(raw, dtype=np.float32)}, schema, y0=1, x0=1)

    return _image_source(images, F.col("channels") > channel, data_col).mapInArrow(run, schema)


def box_blur_pixels(images: DataFrame, data_col: str = "data") -> DataFrame:
    """Box blur of each channel of RGB images, one row per pixel: ``path, y, x, r, g, b``."""

    def run(batches):
        for path, a in _arrow_images(batches, data_col):
            out = np.asarray(px.filter_image(a, BOX_WEIGHTS)).astype(np.int32)
            yield from _pixel_batches(path, {"r": out[:, :, 0], "g": out[:, :, 1], "b": out[:, :, 2]}, PIXEL_RGB_SCHEMA)

    return _image_source(images, F.col("channels") == 3, data_col).mapInArrow(run, PIXEL_RGB_SCHEMA)


def map_images(
    images: DataFrame, kernel, out_col: str, data_col: str = "data", keep_channels: bool = True, carry=()
) -> DataFrame:
    """Apply ``kernel(array (h, w, c)) -> uint8 array`` to every image; returns
    ``path, height, width, [channels,] out_col`` with the result's bytes, plus the ``carry``
    columns passed through unchanged."""
    carry = list(carry)
    fields = [images.schema[c] for c in carry]
    fields += [StructField("path", StringType()), StructField("height", IntegerType()), StructField("width", IntegerType())]
    if keep_channels:
        fields.append(StructField("channels", IntegerType()))
    fields.append(StructField(out_col, BinaryType()))
    schema = StructType(fields)

    def run(batches):
        for pdf in batches:
            out = []
            for row in pdf.itertuples(index=False):
                result = np.ascontiguousarray(kernel(_image_array(row, data_col)), dtype=np.uint8)
                rec = [getattr(row, c) for c in carry] + [row.path, row.height, row.width]
                if keep_channels:
                    rec.append(1 if result.ndim == 2 else result.shape[2])
                rec.append(result.tobytes())
                out.append(rec)
            yield pd.DataFrame(out, columns=schema.fieldNames())

    return images.select(*carry, "path", "height", "width", "channels", data_col).mapInPandas(run, schema)


def gray_images(images: DataFrame, data_col: str = "data", carry=()) -> DataFrame:
    """8-bit gray of every image (truncating formula; one-channel images unchanged)."""
    return map_images(images, px.gray_truncating, "gray", data_col, keep_channels=False, carry=carry)


def filtered_images(images: DataFrame, weights, data_col: str = "data", out_col: str = "data") -> DataFrame:
    """Every channel of every image through the clamped float32 3x3 filter."""
    w = [float(v) for v in weights]
    return map_images(images, lambda a: px.filter_image(a, w), out_col, data_col)


def assemble_images(pixels: DataFrame, band_rows: int = 64) -> DataFrame:
    """Pack ``path, y, x, r, g, b`` rows into one interleaved RGB image per path.

    Rows are packed in bands of ``band_rows`` image rows first, so a task never holds more
    than one band of loose pixels; the bands of an image are then joined in order. A path
    whose pixels do not fill a rectangle exactly once fails the job.
    """
    band_schema = StructType(
        [StructField("path", StringType()), StructField("band", IntegerType()), StructField("data", BinaryType())]
    )

    def pack_band(key, pdf):
        pdf = pdf.sort_values(["y", "x"])
        if pdf.duplicated(["y", "x"]).any():
            raise ValueError(f"repeated pixel in {key[0]}")
        samples = pdf[["r", "g", "b"]].to_numpy(dtype=np.uint8).reshape(-1)
        return pd.DataFrame([[key[0], int(key[1]), samples.tobytes()]], columns=band_schema.fieldNames())

    shape = pixels.groupBy("path").agg(
        (F.max("y") + 1).cast("int").alias("height"),
        (F.max("x") + 1).cast("int").alias("width"),
        F.count(F.lit(1)).alias("__n"),
    )
    bands = (
        pixels.withColumn("band", F.floor(F.col("y") / band_rows).cast("int"))
        .groupBy("path", "band")
        .applyInPandas(pack_band, band_schema)
    )
    data = bands.groupBy("path").agg(F.sort_array(F.collect_list(F.struct("band", "data"))).alias("__parts")).select(
        "path",
        F.reduce(
            F.transform("__parts", lambda s: s["data"]), F.lit(b"").cast("binary"), lambda acc, x: F.concat(acc, x)
        ).alias("data"),
    )
    complete = F.col("__n") == F.col("height").cast("long") * F.col("width")
    result = shape.where(complete).join(data, "path").select("path", "height", "width", "data")
    # Pixels with no duplicate that number height*width fill the rectangle exactly once.
    failures = shape.where(~complete).select(
        F.raise_error(F.concat(F.lit("pixels of "), F.col("path"), F.lit(" do not fill a rectangle"))).cast("string").alias("path"),
        F.lit(None).cast("int").alias("height"),
        F.lit(None).cast("int").alias("width"),
        F.lit(None).cast("binary").alias("data"),
    )
    return result.unionByName(failures)


def edge_images(images: DataFrame, across, down) -> DataFrame:
    """``path, height, width, edges``: the size of the slope at every pixel of the gray images,
    from two 3x3 kernels."""
    a, b = ([float(v) for v in weights] for weights in (across, down))
    return map_images(images, lambda p: px.edge_plane(px.gray_truncating(p), a, b), "edges", keep_channels=False)

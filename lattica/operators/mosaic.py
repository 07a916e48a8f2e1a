"""One picture made of many images, kept and filtered as a table of rows.

No value and no task ever holds the whole picture. Rows are grouped in bands, and each band
also gets the edge rows of its neighbours, so a 3x3 filter of a band needs nothing else.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lattica.context import reliable_checkpoint
from lattica.functions import pixels as px
from lattica.operators.numbering import exclusive_prefix, global_rank

BAND_BYTES = 8 << 20


def stacked_tops(shapes: DataFrame) -> DataFrame:
    """``path, top``: where each image of ``shapes`` (path, height) starts, stacked in path order."""
    ranked = global_rank(shapes.select("path", F.col("height").cast("long").alias("height")), ["path"], "rank")
    return exclusive_prefix(ranked, [], "rank", "height", "top").select("path", "top")


def picture_rows(images: DataFrame) -> DataFrame:
    """``y, data``: the rows of placed images (top, height, width, data), interleaved RGB."""

    def cut(batches):
        for batch in batches:
            for top, height, width, data in zip(*(batch.column(i) for i in range(4))):
                data, step = data.as_py(), 3 * width.as_py()
                ys = np.arange(height.as_py(), dtype=np.int64) + top.as_py()
                rows = [data[i * step : (i + 1) * step] for i in range(len(ys))]
                yield pa.RecordBatch.from_arrays([pa.array(ys), pa.array(rows, pa.binary())], ["y", "data"])

    return images.select("top", "height", "width", "data").mapInArrow(cut, "y long, data binary")


def filter_picture(rows: DataFrame, height: int, width: int, weights, band_rows: int | None = None) -> DataFrame:
    """``y, data``: the clamped 3x3 filter of a picture stored as ``rows`` (y, data), border 0.

    A row shorter than ``width`` pixels is filled with zeros. Bands have ``band_rows`` rows, or
    as many as fit in ``BAND_BYTES``; their number does not change the result.
    """
    size = band_rows or int(np.clip(BAND_BYTES // (3 * max(width, 1)), 1, 256))
    w = [float(v) for v in weights]

    def filtered(band: int, ys: list[int], held: list[bytes]) -> pa.RecordBatch:
        flat = np.frombuffer(b"".join(row.ljust(3 * width, b"\0") for row in held), np.uint8)
        samples = flat.reshape(len(held), width, 3)
        out = np.zeros_like(samples)
        if len(held) >= 3 and width >= 3:
            for c in range(3):
                out[1:-1, 1:-1, c] = px.clamp(px.filter_sum(samples[:, :, c], w))
        # The first and last row held are the picture's border or belong to a neighbour.
        own = [i for i, y in enumerate(ys) if y // size == band]
        return pa.RecordBatch.from_arrays(
            [pa.array([ys[i] for i in own], pa.int64()), pa.array([out[i].tobytes() for i in own], pa.binary())], ["y", "data"]
        )

    def run(batches):
        current, ys, held = None, [], []
        for batch in batches:
            for band, y, data in zip(*(batch.column(i) for i in range(3))):
                if band.as_py() != current:
                    if held:
                        yield filtered(current, ys, held)
                    current, ys, held = band.as_py(), [], []
                ys.append(y.as_py())
                held.append(data.as_py())
        if held:
            yield filtered(current, ys, held)

    near = F.array_distinct(F.transform(F.array(*(F.lit(d).cast("long") for d in (-1, 0, 1))), lambda d: F.floor((F.col("y") + d) / size)))
    last = (height - 1) // size
    banded = rows.select(F.explode(near).alias("band"), "y", "data").where(F.col("band").between(0, last))
    return banded.repartition("band").sortWithinPartitions("band", "y").mapInArrow(run, "y long, data binary")


def blur_stack(images: DataFrame, weights, band_rows: int | None = None) -> DataFrame:
    """Stack RGB ``images`` (path, height, width, data) in path order and filter them as one picture."""
    shapes = reliable_checkpoint(images.select("path", "height", "width"))
    height, width = shapes.agg(F.sum(F.col("height").cast("long")), F.max("width")).first()
    placed = images.join(stacked_tops(shapes), "path")
    return filter_picture(picture_rows(placed), height or 0, width or 0, weights, band_rows)

"""Decoded photo deliveries: validation, re-delivery handling and quarantine.

A delivery is valid when its dimensions are positive, its channel count is 1, 3 or 4 with the
matching mode (0, 16, 24), and its data holds exactly height·width·channels samples. All rows
of one path are one photo; the valid row received first (then the smallest ``photo_id``) is
kept, so re-deliveries and row order never change the result.
"""

from __future__ import annotations

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from lattica.context import reliable_checkpoint
from lattica.functions.pixels import bgr_to_rgb, gray_truncating, planes

# Channel count of each mode value of a decoded image.
MODE_CHANNELS = {0: 1, 16: 3, 24: 4}

CLEAN_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("photo_id", LongType()),
        StructField("received_at", TimestampType()),
        StructField("captured_at", TimestampType()),
        StructField("height", IntegerType()),
        StructField("width", IntegerType()),
        StructField("channels", IntegerType()),
        StructField("data_rgb", BinaryType()),
    ]
)


def _mode_matches() -> Column:
    n = F.col("n_channels")
    return ((n == 1) & (F.col("mode") == 0)) | ((n == 3) & (F.col("mode") == 16)) | (
        (n == 4) & (F.col("mode") == 24)
    )


def invalid_reason() -> Column:
    """Why a delivery is unusable, checked in order; null when it is valid."""
    h, w, c = F.col("height").cast("long"), F.col("width").cast("long"), F.col("n_channels").cast("long")
    return (
        F.when((F.col("height") < 1) | (F.col("width") < 1), F.lit("undecodable"))
        .when(~F.col("n_channels").isin(1, 3, 4) | ~_mode_matches(), F.lit("bad_channels"))
        .when(F.length("data").cast("long") != h * w * c, F.lit("bad_length"))
    )


def with_validity(photos: DataFrame) -> DataFrame:
    return photos.withColumn("reason", invalid_reason())


def delivery_keys(photos: DataFrame) -> DataFrame:
    """Every delivery's keys and why it is unusable, stored without its samples.

    Jobs that need both the clean photos and the quarantine check the samples once this way."""
    return reliable_checkpoint(with_validity(photos).select("path", "photo_id", "received_at", "reason"))


def chosen_deliveries(photos: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """The kept valid delivery of every path (all columns of ``photos``).

    Winners are found on keys only, on those of :func:`delivery_keys` if given; image bytes
    move once, in the semi-join on the unique ``photo_id`` (a broadcast when the winner list
    is small)."""
    valid = with_validity(photos).where(F.col("reason").isNull())
    winners = (valid if keys is None else keys.where(F.col("reason").isNull())).groupBy("path").agg(
        F.min(F.struct("received_at", "photo_id")).alias("__w")
    ).select(F.col("__w.photo_id").alias("photo_id"))
    return valid.drop("reason").join(winners, "photo_id", "left_semi")


def _to_rgb(batches):
    for pdf in batches:
        out = []
        for row in pdf.itertuples(index=False):
            px = planes(row.data, row.height, row.width, row.n_channels)
            rgb = bgr_to_rgb(px)
            out.append(
                (row.path, row.photo_id, row.received_at, row.captured_at, row.height, row.width, rgb.shape[2], rgb.tobytes())
            )
        yield pd.DataFrame(out, columns=CLEAN_SCHEMA.fieldNames())


def rgb_images(chosen: DataFrame) -> DataFrame:
    """Chosen deliveries (raw columns) reordered to RGB or gray, in ``CLEAN_SCHEMA``."""
    return chosen.select(
        "path", "photo_id", "received_at", "captured_at", "height", "width", "n_channels", "data"
    ).mapInPandas(_to_rgb, CLEAN_SCHEMA)


def clean_images(photos: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """One row per usable path: samples reordered to R, G, B (alpha dropped) or one gray
    plane, with ``channels`` 3 or 1."""
    return rgb_images(chosen_deliveries(photos, keys))


def quarantine(photos: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """Paths with no valid delivery: delivery count, first arrival and the first row's reason."""
    checked = with_validity(photos) if keys is None else keys
    return checked.groupBy("path").agg(
        F.count(F.lit(1)).alias("n_deliveries"),
        F.min("received_at").alias("first_received_at"),
        F.min(F.struct("received_at", "photo_id", "reason")).alias("__first"),
        F.count("photo_id").alias("__n"),
        F.count(F.when(F.col("reason").isNull(), 1)).alias("__valid"),
    ).where(F.col("__valid") == 0).select(
        "path",
        F.col("n_deliveries").cast("long").alias("n_deliveries"),
        "first_received_at",
        F.col("__first.reason").alias("reason"),
    )


def gray_totals(photos: DataFrame) -> DataFrame:
    """Every delivery without its samples: ``gray_sum`` is the sum of its gray levels and
    ``n_pixels`` their number, both null if the delivery is unusable."""
    columns = ["path", "photo_id", "received_at", "captured_at"]
    schema = StructType([photos.schema[c] for c in columns]).add("gray_sum", LongType()).add("n_pixels", LongType())
    shape = ["height", "width", "n_channels"]

    def measure(batches):
        for batch in batches:
            sums, sizes = [], []
            for reason, data, *dims in zip(*(batch.column(c) for c in ("reason", "data", *shape))):
                if reason.is_valid or not data.is_valid:
                    sums.append(None)
                    sizes.append(None)
                    continue
                gray = gray_truncating(bgr_to_rgb(planes(data.as_py(), *(d.as_py() for d in dims))))
                sums.append(int(gray.sum(dtype="int64")))
                sizes.append(gray.size)
            measured = [pa.array(sums, pa.int64()), pa.array(sizes, pa.int64())]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in columns), *measured], schema.fieldNames())

    return with_validity(photos).select(*columns, "reason", *shape, "data").mapInArrow(measure, schema)

"""Streaming gray images: photo deliveries in, one gray image per clean path out.

Each micro-batch validates its deliveries, keeps the earliest valid one per path, and stores
its gray image only when no earlier batch already holds an earlier delivery of that path. A
re-delivery that arrives later therefore never adds a row or changes a stored image, and the
merged table equals the batch gray job over the same rows, whatever the batching.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from lattica.context import bound_arrow_batches, new_run_dir
from lattica.operators import image as im
from lattica.sources import photos as ph
from lattica.sources.tables import read_stream, stream_source_path
from lattica.streaming import store

GRAY_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("received_at", TimestampType()),
        StructField("photo_id", LongType()),
        StructField("height", IntegerType()),
        StructField("width", IntegerType()),
        StructField("gray", BinaryType()),
    ]
)
QUARANTINE_SCHEMA = StructType(
    [
        StructField("photo_id", LongType()),
        StructField("path", StringType()),
        StructField("received_at", TimestampType()),
        StructField("reason", StringType()),
    ]
)


def run(spark: SparkSession, source: str, out_dir: str) -> None:
    """Bring the gray table under ``out_dir`` up to date with the deliveries in ``source``."""
    bound_arrow_batches(spark)
    gray_path, quarantine_path = f"{out_dir}/gray", f"{out_dir}/quarantine"
    store.ensure_table(spark, gray_path, GRAY_SCHEMA)
    store.ensure_table(spark, quarantine_path, QUARANTINE_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        checked = ph.with_validity(batch)
        store.write_batch(
            checked.where(F.col("reason").isNotNull()).select("photo_id", "path", "received_at", "reason"),
            quarantine_path,
            batch_id,
        )
        chosen = ph.chosen_deliveries(batch)
        held = (
            store.read_table(spark, gray_path, GRAY_SCHEMA, before=batch_id)
            .groupBy("path")
            .agg(F.min(F.struct("received_at", "photo_id")).alias("__held"))
        )
        fresh = chosen.join(held, "path", "left").where(
            F.col("__held").isNull() | (F.struct("received_at", "photo_id") < F.col("__held"))
        ).drop("__held")
        clean = ph.rgb_images(fresh).withColumnRenamed("data_rgb", "data")
        gray = im.gray_images(clean, carry=["received_at", "photo_id"])
        store.write_batch(gray.select(*GRAY_SCHEMA.fieldNames()), gray_path, batch_id)

    source_df = read_stream(spark, source, "photos")
    store.run_until_caught_up(source_df, handle, f"{out_dir}/checkpoint", f"photo_gray_{uuid.uuid4().hex[:8]}")


def current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged gray table: per path, the image of its earliest valid delivery."""
    rows = store.read_table(spark, f"{out_dir}/gray", GRAY_SCHEMA)
    return store.best_rows(rows.drop(store.BATCH_COL), ["path"], ["received_at", "photo_id"]).select(
        "path", "height", "width", "gray"
    )


def photo_gray_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stream the ``photos`` table of ``table_dir`` through the gray job and return the
    merged result."""
    out = new_run_dir(spark, "photo_gray_stream")
    run(spark, stream_source_path(table_dir, "photos"), out)
    return current(spark, out)

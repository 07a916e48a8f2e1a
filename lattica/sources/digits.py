"""Digit image records and labels paired into numbered examples.

An image record is usable when it holds ``n_rows*n_cols`` bytes; a record delivered twice
counts once (smallest ``record_id``). A label is valid when it is not null and in 0..9. A
record becomes an example when it is usable and has exactly one distinct valid label; every
other record or label is quarantined with one reason.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from lattica.operators.numbering import group_rank

N_CLASSES = 10
RECORD_KEYS = ["dataset", "record_no"]


def usable_images(images: DataFrame) -> DataFrame:
    """One row per usable ``(dataset, record_no)``: the smallest usable ``record_id``."""
    ok = images.where(F.length("pixels") == F.col("n_rows") * F.col("n_cols"))
    return ok.groupBy(*RECORD_KEYS).agg(F.min_by("pixels", "record_id").alias("pixels"), F.min("record_id").alias("record_id"))


def label_summary(labels: DataFrame) -> DataFrame:
    """Per record: label rows, distinct valid labels, and the label when there is one."""
    valid = F.col("label").isNotNull() & F.col("label").between(0, N_CLASSES - 1)
    return labels.groupBy(*RECORD_KEYS).agg(
        F.count(F.lit(1)).alias("n_labels"),
        F.count_distinct(F.when(valid, F.col("label"))).alias("n_valid"),
        F.min(F.when(valid, F.col("label"))).alias("label"),
    )


def _unit_features(batches):
    for batch in batches:
        pixels = batch.column("pixels")
        lengths = np.array([len(v) for v in pixels.to_pylist()], dtype=np.int64)
        flat = np.frombuffer(b"".join(pixels.to_pylist()), dtype=np.uint8).astype(np.float64) / 255.0
        offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
        feats = pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))
        cols = [batch.column(name) for name in batch.schema.names if name != "pixels"]
        yield pa.RecordBatch.from_arrays(cols + [feats], names=[n for n in batch.schema.names if n != "pixels"] + ["features"])


def with_features(df: DataFrame) -> DataFrame:
    """Replace ``pixels`` by ``features``: each byte divided by 255, as doubles, in order.

    A vectorised Arrow map: one NumPy division per batch, not a Python call per byte."""
    fields = [f for f in df.schema.fields if f.name != "pixels"] + [StructField("features", ArrayType(DoubleType()))]
    return df.mapInArrow(_unit_features, StructType(fields))


def normalized_records(images: DataFrame) -> DataFrame:
    """``dataset, record_no, features`` of every usable record."""
    return with_features(usable_images(images).select(*RECORD_KEYS, "pixels"))


def pixel_examples(images: DataFrame, labels: DataFrame) -> DataFrame:
    """``dataset, pos, record_no, pixels, label``; ``pos`` ranks ``record_no`` within the
    data set (a distributed rank, however large one data set is).

    Only keys and labels are ranked. The pixels join them by record, which spreads them evenly,
    while a data set can hold nearly all of them."""
    usable = images.where(F.length("pixels") == F.col("n_rows") * F.col("n_cols")).select(*RECORD_KEYS).distinct()
    paired = usable.join(label_summary(labels).where(F.col("n_valid") == 1), RECORD_KEYS).select(
        *RECORD_KEYS, F.col("label").cast("int").alias("label")
    )
    numbered = group_rank(paired, ["dataset"], ["record_no"], "pos")
    return usable_images(images).join(numbered, RECORD_KEYS).select("dataset", "pos", "record_no", "pixels", "label")


def examples(images: DataFrame, labels: DataFrame) -> DataFrame:
    """``dataset, pos, record_no, features, label`` of :func:`pixel_examples`."""
    return with_features(pixel_examples(images, labels)).select("dataset", "pos", "record_no", "features", "label")


def image_shapes(images: DataFrame) -> DataFrame:
    """``dataset, record_no, n_rows, n_cols`` of every record in :func:`usable_images`."""
    ok = images.where(F.length("pixels") == F.col("n_rows") * F.col("n_cols"))
    return ok.groupBy(*RECORD_KEYS).agg(*(F.min_by(c, "record_id").alias(c) for c in ("n_rows", "n_cols")))


def quarantine(images: DataFrame, labels: DataFrame) -> DataFrame:
    """Every record or label that cannot become an example, with the first reason that applies."""
    seen = images.groupBy(*RECORD_KEYS).agg(
        F.count(F.lit(1)).alias("n_images"),
        F.count(F.when(F.length("pixels") == F.col("n_rows") * F.col("n_cols"), 1)).alias("n_usable"),
    )
    lab = label_summary(labels)
    both = seen.join(lab, RECORD_KEYS, "full")
    reason = (
        F.when(F.col("n_images").isNull(), F.lit("no_image"))
        .when(F.col("n_usable") == 0, F.lit("short_image"))
        .when(F.col("n_labels").isNull(), F.lit("no_label"))
        .when(F.col("n_valid") == 0, F.lit("invalid_label"))
        .when(F.col("n_valid") > 1, F.lit("conflicting_labels"))
    )
    return both.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        *RECORD_KEYS, "reason", F.coalesce(F.col("n_labels"), F.lit(0)).cast("long").alias("n_labels")
    )




"""Streaming digit scores: image records in, one prediction per (dataset, record_no) out.

The model is fixed for the run. Each micro-batch keeps usable records (the right byte
count), the smallest ``record_id`` per record, and scores only records no earlier batch
scored with a smaller ``record_id``; short records go to a quarantine table.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

from lattica.context import new_run_dir
from lattica.functions import arrays as A
from lattica.operators import learn as L
from lattica.sources import digits as dg
from lattica.sources.tables import read_stream, stream_source_path
from lattica.streaming import store

SCORE_SCHEMA = StructType(
    [
        StructField("dataset", StringType()),
        StructField("record_no", LongType()),
        StructField("record_id", LongType()),
        StructField("prediction", IntegerType()),
        StructField("score", DoubleType()),
    ]
)
QUARANTINE_SCHEMA = StructType(
    [StructField("record_id", LongType()), StructField("dataset", StringType()), StructField("record_no", LongType())]
)


def ensure_tables(spark: SparkSession, out_dir: str) -> None:
    store.ensure_table(spark, f"{out_dir}/scores", SCORE_SCHEMA)
    store.ensure_table(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)


def score_batch(batch: DataFrame, out_dir: str, batch_id: int, model: L.SoftmaxModel) -> None:
    """Score the records of one micro-batch that no earlier batch scored, and set short ones aside."""
    spark = batch.sparkSession
    short = batch.where(F.length("pixels") != F.col("n_rows") * F.col("n_cols"))
    store.write_batch(short.select(*QUARANTINE_SCHEMA.fieldNames()), f"{out_dir}/quarantine", batch_id)
    usable = dg.usable_images(batch)
    held = (
        store.read_table(spark, f"{out_dir}/scores", SCORE_SCHEMA, before=batch_id)
        .groupBy(*dg.RECORD_KEYS)
        .agg(F.min("record_id").alias("__held"))
    )
    fresh = usable.join(held, dg.RECORD_KEYS, "left").where(
        F.col("__held").isNull() | (F.col("record_id") < F.col("__held"))
    ).drop("__held")
    scored = L.logits(dg.with_features(fresh), model).select(
        *dg.RECORD_KEYS, "record_id", A.argmax("z").alias("prediction"), F.array_max("z").alias("score")
    )
    store.write_batch(scored, f"{out_dir}/scores", batch_id)


def run(spark: SparkSession, source: str, out_dir: str, theta: np.ndarray) -> None:
    """Score the records arriving in ``source`` with softmax weights ``theta``."""
    model = L.SoftmaxModel(np.asarray(theta, dtype=np.float64))
    ensure_tables(spark, out_dir)
    store.run_until_caught_up(
        read_stream(spark, source, "digit_images"),
        lambda batch, batch_id: score_batch(batch, out_dir, batch_id, model),
        f"{out_dir}/checkpoint",
        f"digit_scores_{uuid.uuid4().hex[:8]}",
    )


def current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged score table: per record, the score of its smallest usable ``record_id``."""
    rows = store.read_table(spark, f"{out_dir}/scores", SCORE_SCHEMA).drop(store.BATCH_COL)
    return store.best_rows(rows, dg.RECORD_KEYS, ["record_id"]).select(*dg.RECORD_KEYS, "prediction", "score")


def digit_score_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Train the softmax model on ``table_dir``, then stream its ``digit_images`` through
    the scorer and return the merged scores."""
    from lattica.plans.digits import trained_softmax

    theta = trained_softmax(spark, table_dir).model.theta
    out = new_run_dir(spark, "digit_score_stream")
    run(spark, stream_source_path(table_dir, "digit_images"), out, theta)
    return current(spark, out)

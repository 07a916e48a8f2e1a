"""Error of a digit model by block of records, while records and labels arrive as two streams.

Both streams feed one query, so every micro-batch has one number whichever stream its rows come
from. Predictions and labels are kept in tables without a time limit, and a batch counts again
the blocks that it touches. A label may thus come long before or after its record, and one that
contradicts an earlier label takes the example out of its block.
"""

from __future__ import annotations

import uuid

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lattica.context import new_run_dir
from lattica.operators import learn as L
from lattica.sources import digits as dg
from lattica.sources.tables import SCHEMAS, read_stream, stream_source_path
from lattica.streaming import digit_scores, store

BLOCK_RECORDS = 100
BLOCK_KEYS = ["dataset", "block"]
BLOCK_SCHEMA = StructType(
    [
        StructField("dataset", StringType()),
        StructField("block", LongType()),
        StructField("n", LongType()),
        StructField("errors", LongType()),
    ]
)


def run(spark: SparkSession, images: str, labels: str, out_dir: str, theta: np.ndarray) -> None:
    """Take in what has arrived in ``images`` and ``labels``, with softmax weights ``theta``."""
    model = L.SoftmaxModel(np.asarray(theta, dtype=np.float64))
    digit_scores.ensure_tables(spark, out_dir)
    store.ensure_table(spark, f"{out_dir}/labels", SCHEMAS["digit_labels"])
    store.ensure_table(spark, f"{out_dir}/blocks", BLOCK_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        records = batch.where("not is_label").select(*SCHEMAS["digit_images"].fieldNames())
        digit_scores.score_batch(records, out_dir, batch_id, model)
        marks = batch.where("is_label").select(*SCHEMAS["digit_labels"].fieldNames())
        store.write_batch(marks, f"{out_dir}/labels", batch_id)
        store.write_batch(_touched_blocks(spark, out_dir, batch_id), f"{out_dir}/blocks", batch_id)

    both = (
        read_stream(spark, images, "digit_images")
        .withColumn("is_label", F.lit(False))
        .unionByName(read_stream(spark, labels, "digit_labels").withColumn("is_label", F.lit(True)), allowMissingColumns=True)
    )
    store.run_until_caught_up(both, handle, f"{out_dir}/checkpoint", f"digit_errors_{uuid.uuid4().hex[:8]}")


def _touched_blocks(spark: SparkSession, out_dir: str, batch_id: int) -> DataFrame:
    """Counts of every block with a record or label in the batch, 0 where no example is left."""

    def rows(name: str, schema: StructType) -> DataFrame:
        table = store.read_table(spark, f"{out_dir}/{name}", schema, before=batch_id + 1)
        return table.withColumn("block", F.floor(F.col("record_no") / BLOCK_RECORDS).cast("long"))

    scores, labels = rows("scores", digit_scores.SCORE_SCHEMA), rows("labels", SCHEMAS["digit_labels"])
    new = F.col(store.BATCH_COL) == batch_id
    touched = scores.where(new).select(*BLOCK_KEYS).union(labels.where(new).select(*BLOCK_KEYS)).distinct()
    told = dg.label_summary(labels.join(touched, BLOCK_KEYS, "left_semi")).where("n_valid = 1")
    first = scores.join(touched, BLOCK_KEYS, "left_semi").groupBy(*BLOCK_KEYS, "record_no").agg(
        F.min_by("prediction", "record_id").alias("prediction")
    )
    counts = first.join(told, dg.RECORD_KEYS).groupBy(*BLOCK_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") != F.col("label")).alias("errors")
    )
    return touched.join(counts, BLOCK_KEYS, "left").select(
        *BLOCK_KEYS, F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("errors", F.lit(0)).alias("errors")
    )


def current(spark: SparkSession, out_dir: str) -> DataFrame:
    """``dataset, block, n, errors`` of every block that holds examples by now."""
    blocks = store.read_table(spark, f"{out_dir}/blocks", BLOCK_SCHEMA)
    latest = store.best_rows(blocks, BLOCK_KEYS, [store.BATCH_COL], smallest=False)
    return latest.where("n > 0").select(*BLOCK_SCHEMA.fieldNames())


def digit_error_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Train the softmax model on ``table_dir``, then stream its records and labels and follow the error."""
    from lattica.plans.digits import trained_softmax

    theta = trained_softmax(spark, table_dir).model.theta
    out = new_run_dir(spark, "digit_error_stream")
    sources = (stream_source_path(table_dir, name) for name in ("digit_images", "digit_labels"))
    run(spark, *sources, out, theta)
    return current(spark, out)

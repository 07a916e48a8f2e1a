"""Streaming product requests: requests in, one exact product per output path out.

The matrices are the current cell store, parsed once before the stream starts. Each
micro-batch trims request paths, keeps the latest request per output path, and serves it
only when it is newer than the request an earlier batch served for that path; the new
product then replaces the old one on read. The status of every batch's winners is kept, so
a newer request that cannot be served removes the earlier product.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from lattica.context import new_run_dir
from lattica.operators import matrix as mx
from lattica.plans.matrices import PRODUCT_TILE, _request_status
from lattica.sources.matrix_text import ParsedMatrices
from lattica.sources.tables import read_stream, read_table, stream_source_path, trim_spaces
from lattica.streaming import store

WINNER_SCHEMA = StructType(
    [
        StructField("output_path", StringType()),
        StructField("requested_at", TimestampType()),
        StructField("request_id", LongType()),
        StructField("status", StringType()),
        StructField("m", LongType()),
        StructField("n", LongType()),
    ]
)
PRODUCT_SCHEMA = StructType(
    [
        StructField("output_path", StringType()),
        StructField("i", LongType()),
        StructField("j", LongType()),
        StructField("v", LongType()),
    ]
)


def run(spark: SparkSession, source: str, out_dir: str, matrices: ParsedMatrices) -> None:
    """Serve the requests arriving in ``source`` against the parsed ``matrices``."""
    winners_path, products_path = f"{out_dir}/winners", f"{out_dir}/products"
    store.ensure_table(spark, winners_path, WINNER_SCHEMA)
    store.ensure_table(spark, products_path, PRODUCT_SCHEMA)
    cells = matrices.cells().select("path", "i", "j", "v")

    def handle(batch: DataFrame, batch_id: int) -> None:
        req = batch.select(
            "request_id",
            trim_spaces("left_path").alias("left_path"),
            trim_spaces("right_path").alias("right_path"),
            trim_spaces("output_path").alias("output_path"),
            "requested_at",
        )
        latest = req.groupBy("output_path").agg(F.max(F.struct("requested_at", "request_id")).alias("__k"))
        held = (
            store.read_table(spark, winners_path, WINNER_SCHEMA, before=batch_id)
            .groupBy("output_path")
            .agg(F.max(F.struct("requested_at", "request_id")).alias("__held"))
        )
        fresh = (
            req.join(latest, "output_path")
            .where(F.struct("requested_at", "request_id") == F.col("__k"))
            .join(held, "output_path", "left")
            .where(F.col("__held").isNull() | (F.col("__k") > F.col("__held")))
            .drop("__k", "__held")
            .withColumn("winner", F.lit(True))
        )
        status = _request_status(fresh, matrices.versions)
        store.write_batch(status.select(*WINNER_SCHEMA.fieldNames()), winners_path, batch_id)
        ok = status.where(F.col("status") == "ok")
        a = ok.select("output_path", F.col("left_path").alias("path")).join(cells, "path")
        b = ok.select("output_path", F.col("right_path").alias("path")).join(cells, "path")
        store.write_batch(mx.matmul_blocked(a, b, ["output_path"], PRODUCT_TILE).select(*PRODUCT_SCHEMA.fieldNames()), products_path, batch_id)

    source_df = read_stream(spark, source, "matmul_requests")
    store.run_until_caught_up(source_df, handle, f"{out_dir}/checkpoint", f"matmul_requests_{uuid.uuid4().hex[:8]}")


def _latest_served(spark: SparkSession, out_dir: str) -> DataFrame:
    """The latest request of each output path, where it could be served."""
    winners = store.read_table(spark, f"{out_dir}/winners", WINNER_SCHEMA)
    return store.best_rows(winners, ["output_path"], ["requested_at", "request_id"], smallest=False).where("status = 'ok'")


def current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged product table: per output path, the product of its latest request, if
    that request could be served."""
    latest = _latest_served(spark, out_dir).select("output_path", store.BATCH_COL)
    products = store.read_table(spark, f"{out_dir}/products", PRODUCT_SCHEMA)
    return products.join(latest, ["output_path", store.BATCH_COL]).select(*PRODUCT_SCHEMA.fieldNames())


def history(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every served request with its product's shape and the batch that served it."""
    return _latest_served(spark, out_dir).select(
        "request_id", "output_path", "requested_at", F.col("m").alias("n_rows"), F.col("n").alias("n_cols"), store.BATCH_COL
    )


def _streamed(spark: SparkSession, table_dir: str, job: str) -> str:
    matrices = ParsedMatrices(read_table(spark, table_dir, "matrix_lines"))
    out = new_run_dir(spark, job)
    run(spark, stream_source_path(table_dir, "matmul_requests"), out, matrices)
    return out


def matmul_request_history(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stream the requests of ``table_dir``; list what was served, and in which batch."""
    return history(spark, _streamed(spark, table_dir, "matmul_request_history"))


def matmul_request_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stream the ``matmul_requests`` of ``table_dir`` against its matrices; return the
    merged products."""
    return current(spark, _streamed(spark, table_dir, "matmul_request_stream"))

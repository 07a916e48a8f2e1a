"""Keyed result tables kept current by a stream, without a transactional table format.

Every micro-batch writes its output to its own folder ``<table>/batch_id=<n>``, replacing that
folder if the batch is replayed after a failure, so a batch's effect is idempotent. Readers
merge on read: per key, the row of the winning batch (or the best row by a rule). Progress
lives in the stream's checkpoint, so a stopped job resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH_COL = "batch_id"


def _with_batch(schema: StructType) -> StructType:
    return StructType(list(schema.fields) + [StructField(BATCH_COL, LongType())])


def ensure_table(spark: SparkSession, path: str, schema: StructType) -> None:
    """Create an empty table folder so readers work before the first batch lands."""
    spark.createDataFrame([], _with_batch(schema)).write.mode("ignore").partitionBy(BATCH_COL).parquet(path)


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows, replacing any earlier attempt of the same batch."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH_COL}={batch_id}")


def read_table(spark: SparkSession, path: str, schema: StructType, before: int | None = None) -> DataFrame:
    """All batches of a table (or those before ``before``), with a ``batch_id`` column."""
    df = spark.read.schema(_with_batch(schema)).parquet(path)
    return df if before is None else df.where(F.col(BATCH_COL) < before)


def best_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], smallest: bool = True) -> DataFrame:
    """One row per ``keys``: the row with the smallest (or largest) ``order`` tuple."""
    others = [c for c in df.columns if c not in keys]
    packed = F.struct(*[F.col(c) for c in order], F.struct(*[F.col(c) for c in others]).alias("__row"))
    agg = F.min(packed) if smallest else F.max(packed)
    return df.groupBy(*keys).agg(agg.alias("__best")).select(*keys, "__best.__row.*")


def run_until_caught_up(
    source: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, name: str
) -> None:
    """Process everything available now through ``handler`` (one call per micro-batch),
    recording progress in ``checkpoint``; a later run continues from there."""
    query = (
        source.writeStream.queryName(name)
        .foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()

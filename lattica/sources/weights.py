"""Trained weights kept in a shared folder under a key, for other sessions to find.

The key names the settings and the content of the training tables. Changed data thus have
another key, and moved or rewritten files keep theirs.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def content_key(*tables: DataFrame) -> str:
    """A digest of the rows of all ``tables``, whatever their order or files."""
    digests = []
    for table in tables:
        row = F.xxhash64(*sorted(table.columns)).cast("decimal(38,0)")
        count, total = table.agg(F.count(F.lit(1)), F.coalesce(F.sum(row), F.lit(0))).first()
        digests.append(f"{count}-{int(total) % 2**64:016x}")
    return "-".join(digests)


def save_weights(weights: DataFrame, store: str, key: str) -> None:
    """Add a model's rows under ``key`` as one file, which appears whole or not at all."""
    weights.coalesce(1).write.mode("append").parquet(f"{store}/{key}")


def find_weights(spark: SparkSession, store: str, key: str) -> DataFrame | None:
    """The rows saved under ``key``, or None. Of several savings the first by file name counts."""
    try:
        saved = spark.read.parquet(f"{store}/{key}").withColumn("file", F.col("_metadata.file_path"))
    except AnalysisException as error:
        # No folder, or one in which a first saving has not ended yet.
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise
    return saved.where(F.col("file") == saved.agg(F.min("file")).first()[0]).drop("file")

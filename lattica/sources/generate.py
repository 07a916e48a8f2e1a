"""Seeded generators of integer matrices, integer vectors and Gaussian weight matrices.

Each value is a pure function of ``(seed, position)``: the first 15 hex digits of
``md5("<seed>:<id>")`` read as an integer. The result therefore does not depend on how
Spark partitions ``spark.range``, and any engine that has MD5 can reproduce it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_HASH_DIGITS = 15
_HASH_RANGE = float(16**_HASH_DIGITS)


def hashed(seed: int, position: Column) -> Column:
    """A non-negative 60-bit integer derived from ``seed`` and ``position``."""
    digest = F.md5(F.concat(F.lit(str(seed)), F.lit(":"), position.cast("string")))
    return F.conv(F.substring(digest, 1, _HASH_DIGITS), 16, 10).cast("long")


def uniform(seed: int, position: Column) -> Column:
    """A double in (0, 1) from the hash of ``(seed, position)``."""
    return (hashed(seed, position).cast("double") + F.lit(0.5)) / F.lit(_HASH_RANGE)


def random_matrix(spark: SparkSession, rows: int, cols: int, seed: int, limit: int = 100) -> DataFrame:
    """``i, j, v`` cells with ``v`` uniform in ``0..limit-1``."""
    cells = spark.range(rows * cols)
    return cells.select(
        F.floor(F.col("id") / cols).cast("long").alias("i"),
        (F.col("id") % cols).cast("long").alias("j"),
        (hashed(seed, F.col("id")) % limit).cast("long").alias("v"),
    )


def random_vector(spark: SparkSession, size: int, seed: int) -> DataFrame:
    """``pos, value`` with ``size`` values uniform in ``0..size``, both ends included."""
    return spark.range(size).select(
        F.col("id").alias("pos"), (hashed(seed, F.col("id")) % (size + 1)).cast("long").alias("value")
    )


def random_normal_matrix(spark: SparkSession, rows: int, cols: int, seed: int) -> DataFrame:
    """``i, j, v`` with N(0, 1) entries divided by ``sqrt(cols)`` (Box-Muller on two hashed
    uniforms), the scaling used for initial network weights."""
    u1 = uniform(seed, F.col("id") * 2)
    u2 = uniform(seed, F.col("id") * 2 + 1)
    normal = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return spark.range(rows * cols).select(
        F.floor(F.col("id") / cols).cast("long").alias("i"),
        (F.col("id") % cols).cast("long").alias("j"),
        (normal / F.lit(math.sqrt(cols))).alias("v"),
    )

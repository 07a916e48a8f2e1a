"""Distributed matrices: products, element-wise operations and row fetches.

Two layouts are used. ``cells`` holds one row per element (``i, j, v`` plus key columns that
name the matrix), so sparse and dense matrices share one form and products are a join and a
grouped sum that Catalyst plans and spills like any other. ``tiles`` packs square blocks of
cells into arrays for dense inputs, where the cell join would multiply too many rows.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

_EXACT_FLOAT = 2**53
OUT_SIDE, DEPTH = 512, 4096  # output cells a side, and inner positions, multiplied at once


class ShapeError(ValueError):
    """Raised when matrix shapes do not fit the requested operation."""


def transpose(cells: DataFrame) -> DataFrame:
    return cells.withColumnRenamed("i", "__t").withColumnRenamed("j", "i").withColumnRenamed("__t", "j")


def matmul(a: DataFrame, b: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Exact product of ``cells`` matrices paired by ``keys``: ``keys..., i, j, v``.

    A[i, t] meets B[t, j] in an equi-join on ``keys`` and ``t``; the products are summed per
    ``(keys, i, j)`` with partial aggregation before the shuffle. 64-bit overflow raises
    under ANSI mode. Cells absent from either side count as zero, so an output cell exists
    only when some product term exists.
    """
    keys = list(keys)
    left = a.select(*keys, F.col("i").alias("i"), F.col("j").alias("__t"), F.col("v").alias("__a"))
    right = b.select(*keys, F.col("i").alias("__t"), F.col("j").alias("j"), F.col("v").alias("__b"))
    return (
        left.join(right, [*keys, "__t"])
        .groupBy(*keys, "i", "j")
        .agg(F.sum(F.col("__a") * F.col("__b")).alias("v"))
    )


def to_tiles(cells: DataFrame, keys: Sequence[str], tile: int) -> DataFrame:
    """Pack ``cells`` into ``tile``-square blocks: ``keys, bi, bj, ti, tj, tv`` (arrays)."""
    keys = list(keys)
    return (
        cells.withColumn("bi", F.floor(F.col("i") / tile))
        .withColumn("bj", F.floor(F.col("j") / tile))
        .groupBy(*keys, "bi", "bj")
        .agg(
            F.collect_list((F.col("i") - F.col("bi") * tile).cast("int")).alias("ti"),
            F.collect_list((F.col("j") - F.col("bj") * tile).cast("int")).alias("tj"),
            F.collect_list("v").alias("tv"),
        )
    )


def _dense(table: pa.Table, tile: int, rows: str, cols: str, row0: int, col0: int) -> np.ndarray:
    """The tiles of ``table`` as one matrix, whose corner is at tile ``row0``, ``col0``."""
    counts = pc.list_value_length(table.column("ti")).to_numpy()
    inside = {c: pc.list_flatten(table.column(c)).to_numpy() for c in ("ti", "tj", "tv")}
    i = np.repeat((table.column(rows).to_numpy() - row0) * tile, counts) + inside["ti"]
    j = np.repeat((table.column(cols).to_numpy() - col0) * tile, counts) + inside["tj"]
    m = np.zeros((i.max() + 1, j.max() + 1), dtype=np.int64)
    m[i, j] = inside["tv"]
    return m


def _exact_product(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exact product as ``v + over * 2**64``, both 64-bit.

    Float64 BLAS on slices that a bound proves exact, else Python integers.
    """
    # As Python integers: the absolute value of -2^63 does not fit in 64 bits.
    amax = max(int(a.max(initial=0)), -int(a.min(initial=0)))
    bmax = max(int(b.max(initial=0)), -int(b.min(initial=0)))
    depth, term = a.shape[1], max(amax * bmax, 1)
    if term < _EXACT_FLOAT and depth * term < 2**63:
        step = (_EXACT_FLOAT - 1) // term
        x, y = a.astype(np.float64), b.astype(np.float64)
        v = sum((x[:, k : k + step] @ y[k : k + step]).astype(np.int64) for k in range(0, depth, step))
        return v, np.zeros_like(v)
    exact = a.astype(object) @ b.astype(object)
    over = (exact + 2**63) // 2**64
    return (exact - over * 2**64).astype(np.int64), over.astype(np.int64)


def _exact_total() -> Column:
    """Sum of ``v + over * 2**64``, where only the total has to fit in 64 bits."""
    low = F.sum(F.col("v").bitwiseAND(F.lit(2**32 - 1)))
    high = F.sum(F.shiftright("v", 32))
    parts = [x.cast("decimal(38,0)") for x in (low, high, F.sum("over"))]
    unit = F.lit(2**32).cast("decimal(11,0)")
    return (parts[0] + unit * (parts[1] + unit * parts[2])).cast("long")


def matmul_blocked(a: DataFrame, b: DataFrame, keys: Sequence[str] = (), tile: int = 64) -> DataFrame:
    """The product of :func:`matmul`, laid out by blocks of the output.

    Cells travel packed in ``tile``-square blocks. One task call gets all that a block of
    ``OUT_SIDE`` by ``OUT_SIDE`` output cells needs of up to ``DEPTH`` inner positions, and
    multiplies it exactly in NumPy. So partial results are summed before they are shuffled, a tall
    matrix spreads over all tasks, and no call's size depends on the shapes. A cell that does
    not fit in 64 bits fails the job; partial sums may be larger. Any tile size from 1 up gives
    the same cells.
    """
    if tile < 1:
        raise ValueError("tile size must be at least 1")
    keys = list(keys)
    side, depth = max(1, OUT_SIDE // tile), max(1, DEPTH // tile)

    def group(at: Column, size: int) -> Column:
        return F.floor(at / size)

    def panels(cells: DataFrame, inner: str, outer: str, name: str) -> DataFrame:
        return cells.select(*keys, group(F.col(inner), depth * tile).alias("gk"), group(F.col(outer), side * tile).alias(name)).distinct()

    cell = [*keys, "gi", "gj", "gk"]

    def dealt(cells: DataFrame, inner: str, outer: str, own: str, others: DataFrame) -> DataFrame:
        tiles = to_tiles(cells, keys, tile).withColumn("gk", group(F.col(inner), depth)).withColumn(own, group(F.col(outer), side))
        # Aliased, because both sides may come from one matrix.
        return tiles.join(others, [*keys, "gk"]).select(*(F.col(c).alias(c) for c in (*cell, "bi", "bj", "ti", "tj", "tv")))

    left = dealt(a, "bj", "bi", "gi", panels(b, "i", "j", "gj"))
    right = dealt(b, "bi", "bj", "gj", panels(a, "j", "i", "gi"))
    key_fields = [f for f in left.schema.fields if f.name in keys]
    out_schema = StructType([*key_fields, *(StructField(c, LongType()) for c in ("i", "j", "v", "over"))])

    def multiply(key: tuple, of_a: pa.Table, of_b: pa.Table) -> pa.Table:
        names = out_schema.fieldNames()
        if not (of_a.num_rows and of_b.num_rows):
            kinds = [k.type for k in key[: len(keys)]] + [pa.int64()] * 4
            return pa.table([pa.array([], t) for t in kinds], names)
        gi, gj, gk = (k.as_py() for k in key[len(keys) :])
        x = _dense(of_a, tile, "bi", "bj", gi * side, gk * depth)
        y = _dense(of_b, tile, "bi", "bj", gk * depth, gj * side)
        shared = min(x.shape[1], y.shape[0])
        v, over = _exact_product(x[:, :shared], y[:shared])
        i, j = np.indices(v.shape)
        values = (i + gi * side * tile, j + gj * side * tile, v, over)
        return pa.table([*(pa.repeat(k, v.size) for k in key[: len(keys)]), *(pa.array(c.ravel()) for c in values)], names)

    partials = left.groupBy(*cell).cogroup(right.groupBy(*cell)).applyInArrow(multiply, out_schema)
    return partials.groupBy(*keys, "i", "j").agg(_exact_total().alias("v"))


def fetch_rows(cells: DataFrame, shapes: DataFrame, first: int, last: int, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Rows ``first..last`` (inclusive) of each matrix, and the matrices that cannot serve them.

    Returns ``(rows, rejected)``; ``rejected`` lists ``keys, rows, reason`` for matrices where
    the range is empty or reaches past the last row. The range filter on ``i`` is a plain
    predicate, so it reaches the scan of a stored cell table.
    """
    keys = list(keys)
    if first < 0:
        reason = F.lit("first row is negative")
    elif first > last:
        reason = F.lit("first row is after last row")
    else:
        reason = F.when(F.col("rows") <= last, F.lit("row range past the last row"))
    checked = shapes.select(*keys, "rows").withColumn("reason", reason)
    ok = checked.where(F.col("reason").isNull()).select(*keys)
    rows = cells.where(F.col("i").between(first, last)).join(ok, keys, "left_semi")
    return rows, checked.where(F.col("reason").isNotNull())

"""Dense positions and running totals without funnelling rows through one task.

``row_number()`` over an unpartitioned window, or over a window partitioned by a key that
holds a third of the data, runs in a single task. These helpers number rows in two passes
instead: range-partition on the whole sort key (so one repeated value still spreads over many
partitions), number rows inside each partition, and add per-partition offsets taken from a
table with one row per partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lattica.context import reliable_checkpoint

_PART = "__part"
_LOCAL = "__local"


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def global_rank(
    df: DataFrame,
    order_by: Sequence[str | Column],
    rank_col: str = "rank",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``rank_col``: the 0-based dense position of each row in ``order_by`` order.

    Rows with equal sort keys get distinct, arbitrary consecutive ranks; include a unique
    column in ``order_by`` for a deterministic result. The range exchange is materialised
    once in the reliable checkpoint folder, so partition counts and row numbers always come
    from the same partitioning, also after a lost executor.
    """
    return _ranked(df, order_by, rank_col, num_partitions).drop(_PART)


def _ranked(df: DataFrame, order_by: Sequence[str | Column], rank_col: str, num_partitions: int | None) -> DataFrame:
    """:func:`global_rank` with the number of each row's partition, ``_PART``."""
    order = _cols(order_by)
    # Without an explicit count, adaptive execution may merge neighbouring ranges that turn
    # out small; merged ranges stay contiguous, so partition order is still key order.
    exchanged = df.repartitionByRange(num_partitions, *order) if num_partitions else df.repartitionByRange(*order)
    ranged = (
        exchanged
        .sortWithinPartitions(*order)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(
            _LOCAL,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33),
        )
    )
    ranged = reliable_checkpoint(ranged)
    # One row per partition: bounded by the partition count, so broadcasting it is safe.
    offsets = (
        ranged.groupBy(_PART)
        .agg(F.count(F.lit(1)).alias("__n"))
        .withColumn(
            "__start",
            F.coalesce(
                F.sum("__n").over(
                    Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
                ),
                F.lit(0),
            ),
        )
        .select(_PART, "__start")
    )
    return (
        ranged.join(F.broadcast(offsets), _PART)
        .withColumn(rank_col, (F.col("__start") + F.col(_LOCAL)).cast("long"))
        .drop(_LOCAL, "__start")
    )


def group_rank(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str | Column],
    rank_col: str = "pos",
    num_partitions: int | None = None,
) -> DataFrame:
    """0-based dense rank of each row within its group, by ``order_by``.

    A group may hold any share of the rows: the ranking is one global sort on
    ``group_by + order_by`` and the group's first global rank is subtracted. Rows meet that
    rank by group and sorted partition, so a large group's rows stay spread.
    """
    ranked = _ranked(df, [*group_by, *order_by], "__g", num_partitions)
    pieces = ranked.groupBy(*group_by, _PART).agg(F.min("__g").alias("__g0"))
    starts = pieces.withColumn("__g0", F.min("__g0").over(Window.partitionBy(*group_by)))
    return (
        ranked.join(starts, [*group_by, _PART])
        .withColumn(rank_col, (F.col("__g") - F.col("__g0")).cast("long"))
        .drop("__g", "__g0", _PART)
    )


def exclusive_prefix(
    df: DataFrame,
    group_by: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    block_size: int = 4096,
    block_col: str | None = None,
) -> DataFrame:
    """Add ``out_col``: the sum of ``value_col`` over earlier rows of the group by ``order_col``.

    Two levels keep every window small: rows are cut into blocks of ``block_size`` consecutive
    ``order_col`` values, block totals get a running sum (one row per block), and a running sum
    inside each block finishes the job. ``order_col`` must be an integer and unique per group.
    With ``block_col``, rows already carry ``floor(order_col / block_size)`` there; if they are
    also hash-partitioned on ``group_by + [block_col]``, no row-level exchange is added.
    Sums are exact 64-bit integers for integer input; with ANSI mode on, overflow raises.
    """
    keys = list(group_by)
    if block_col is None:
        blk = "__blk"
        with_blk = df.withColumn(blk, F.floor(F.col(order_col) / F.lit(block_size)))
    else:
        blk, with_blk = block_col, df
    block_totals = with_blk.groupBy(*keys, blk).agg(F.sum(value_col).alias("__btot"))
    block_offsets = block_totals.withColumn(
        "__boff",
        F.coalesce(
            F.sum("__btot").over(
                Window.partitionBy(*keys).orderBy(blk).rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("__btot")
    inner = Window.partitionBy(*keys, blk).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    return (
        with_blk.join(block_offsets, [*keys, blk])
        .withColumn(out_col, F.col("__boff") + F.coalesce(F.sum(value_col).over(inner), F.lit(0)))
        .drop("__boff")
        .drop(*([blk] if block_col is None else []))
    )


def running_total(
    df: DataFrame,
    group_by: Sequence[str],
    order_col: str,
    value_col: str,
    out_col: str,
    block_size: int = 4096,
) -> DataFrame:
    """Inclusive running sum of ``value_col`` per group in ``order_col`` order (skew-safe)."""
    return exclusive_prefix(df, group_by, order_col, value_col, "__excl", block_size).withColumn(
        out_col, F.col("__excl") + F.col(value_col)
    ).drop("__excl")

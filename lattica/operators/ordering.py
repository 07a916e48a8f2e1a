"""Ordering of integer sequences: sorts, buckets, splits, partitions, merges and checks.

A sequence is a DataFrame with key columns naming it (for example ``path``), a 0-based
``pos`` and a ``value``. Sorting never funnels a sequence into one task: positions come from
:mod:`lattica.operators.numbering`, which range-partitions on the whole sort key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lattica.context import reliable_checkpoint
from lattica.operators.numbering import exclusive_prefix, global_rank, group_rank


def value_range(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per sequence: ``n``, ``min_value``, ``max_value`` and ``range_size = max - min + 1``."""
    return values.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("min_value"), F.max("value").alias("max_value")
    ).withColumn("range_size", F.col("max_value") - F.col("min_value") + F.lit(1))


def whole_quotient(a, b):
    """``a div b`` in 64-bit integers; a division as doubles is inexact above 2^53."""
    return F.call_function("div", a, b)


def bucket_of(value, lo, hi, k: int):
    """Bucket of ``value`` among ``k`` nearly equal-width ranges of ``lo..hi``, wider first.

    With ``R = hi - lo + 1``, ``q = R div k``, ``r = R mod k`` and ``edge = lo + r*(q+1)``,
    the first ``r`` ranges hold ``q+1`` values and the rest ``q``; when ``k > R`` every value
    falls in the first branch.
    """
    size = hi - lo + F.lit(1)
    q = whole_quotient(size, F.lit(k))
    r = size - q * F.lit(k)
    edge = lo + r * (q + F.lit(1))
    safe_q = F.when(q > 0, q).otherwise(F.lit(1))
    return F.when(value < edge, whole_quotient(value - lo, q + F.lit(1))).otherwise(
        r + whole_quotient(value - edge, safe_q)
    ).cast("long")


def bucketize(values: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Add ``bucket``: each value's range among ``k`` ranges of its own sequence's min..max."""
    if k < 1:
        raise ValueError("k must be at least 1")
    keys = list(keys)
    ranges = values.groupBy(*keys).agg(F.min("value").alias("__lo"), F.max("value").alias("__hi"))
    return values.join(ranges, keys).withColumn(
        "bucket", bucket_of(F.col("value"), F.col("__lo"), F.col("__hi"), k)
    ).drop("__lo", "__hi")


def balanced_part(pos, n, k: int):
    """Part of ``pos`` when ``0..n-1`` is cut into ``k`` contiguous parts, the first
    ``n mod k`` of them one longer."""
    base = F.floor(n / F.lit(k))
    extra = n - base * F.lit(k)
    long_end = extra * (base + F.lit(1))
    safe_base = F.when(base > 0, base).otherwise(F.lit(1))
    return F.when(pos < long_end, F.floor(pos / (base + F.lit(1)))).otherwise(
        extra + F.floor((pos - long_end) / safe_base)
    ).cast("int")


def part_start(part, n, k: int):
    """Position of the first row of ``part``, cut as by :func:`balanced_part`; ``n`` for part k."""
    base = F.floor(n / F.lit(k))
    return part * base + F.least(part, n - base * F.lit(k))


def balanced_split(values: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """Add ``part``: contiguous parts of each sequence whose sizes differ by at most one."""
    keys = list(keys)
    counts = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("__n"))
    return values.join(counts, keys).withColumn("part", balanced_part(F.col("pos"), F.col("__n"), k)).drop("__n")


def sort_sequences(values: DataFrame, keys: Sequence[str], payload_pos: str = "src_pos") -> DataFrame:
    """Sort each sequence ascending by ``(value, pos)``; the old ``pos`` becomes ``payload_pos``."""
    keys = list(keys)
    renamed = values.withColumnRenamed("pos", payload_pos)
    return group_rank(renamed, keys, ["value", payload_pos], "pos")


FIRST_BITS, NEXT_BITS = 4, 16  # how far the first count and each later one narrow a value
TASK_VALUES = 500_000  # values that one task counts, about


def values_at(values: DataFrame, keys: Sequence[str], wanted: DataFrame, extent: Sequence[int | None] | None = None) -> DataFrame:
    """``keys, at, value``: the values at the ``wanted`` positions (``keys, at``) of each sequence's
    sorted order, found without sorting.

    Values are counted by their leading bits, which tells the bucket of every wanted position.
    Only these buckets are then counted by more bits, until a bucket is one value. The first
    count takes in every value where it lies, so it is a coarse one with few rows for each
    sequence. Later ones are dealt to as many tasks as the number of values needs.

    ``extent`` is the least value, the greatest one and their number, where that is known.
    """
    keys = list(keys)
    low, high, n = extent or values.agg(F.min("value"), F.max("value"), F.count(F.lit(1))).first()
    if low is None:
        return wanted.select(*keys, "at", F.lit(None).cast("long").alias("value")).limit(0)
    shift = max((high - low).bit_length() - FIRST_BITS, 0)
    within, found = keys, wanted.select(*keys, "at", F.col("at").alias("__rest"))
    inside = values.select(*keys, "value")
    while True:
        counts = inside.groupBy(*within, F.shiftright("value", shift).alias("__next")).agg(F.count(F.lit(1)).alias("__n"))
        upto = F.sum("__n").over(Window.partitionBy(*within).orderBy("__next"))
        ranges = counts.withColumn("__upto", upto)
        rest = F.col("__rest") - F.col("__upto") + F.col("__n")
        found = reliable_checkpoint(
            found.join(ranges, within)
            .where((F.col("__rest") < F.col("__upto")) & (rest >= 0))
            .select(*keys, "at", F.col("__next").alias("__bucket"), rest.alias("__rest"))
        )
        if shift == 0:
            return found.select(*keys, "at", F.col("__bucket").alias("value"))
        within = [*keys, "__bucket"]
        # The few wanted buckets are hashed, so the values pass by them unsorted.
        buckets = found.select(*within).repartition(n // TASK_VALUES + 1, *within).hint("shuffle_hash")
        bucket = F.shiftright("value", shift).alias("__bucket")
        inside = values.select(*keys, "value", bucket).join(buckets, within, "left_semi")
        shift = max(shift - NEXT_BITS, 0)


def split_points(values: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
    """For each sequence of at least ``k`` values, the value at the first position of each
    ``balanced_split`` part of its sorted order after the first: ``p, at, value``."""
    keys = list(keys)
    n = F.col("__n")
    counts = reliable_checkpoint(
        values.groupBy(*keys).agg(F.min("value").alias("__low"), F.max("value").alias("__high"), F.count(F.lit(1)).alias("__n"))
    )
    extent = counts.agg(F.min("__low"), F.max("__high"), F.sum(n)).first()
    base = F.floor(n / k)
    # Part p starts after p parts of `base` values and min(p, n mod k) longer ones.
    targets = counts.where(n >= k).select(*keys, "__n", F.explode(F.sequence(F.lit(1), F.lit(k - 1))).alias("p")).where(F.col("p").between(1, k - 1)).select(
        *keys, F.col("p").cast("int").alias("p"), (F.col("p") * base + F.least(F.col("p"), n - base * k)).cast("long").alias("at")
    )
    return targets.join(values_at(values, keys, targets, extent), [*keys, "at"]).select(*keys, "p", "at", "value")


def approx_split_points(values: DataFrame, k: int, relative_error: float = 0.001) -> DataFrame:
    """``p, value`` for p in 1..k-1: values near ranks ``p*n/k`` from a mergeable quantile
    sketch (partial aggregation), within ``relative_error * n`` ranks."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    fractions = [p / k for p in range(1, k)]
    q = values.agg(
        F.percentile_approx("value", F.array(*[F.lit(f) for f in fractions]), accuracy).alias("__q")
    )
    return q.select(F.posexplode("__q").alias("p", "value")).select(
        (F.col("p") + 1).cast("int").alias("p"), F.col("value").cast("long").alias("value")
    )


def pivot_partition(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Partition each sequence around its last value, both sides in input order.

    ``new_pos`` puts values ``<= pivot`` first; ``pivot_at`` is their count minus one. The
    count of smaller values before each position is a skew-safe running count, not a sort.
    """
    keys = list(keys)
    stats = values.groupBy(*keys).agg(
        F.max_by("value", "pos").alias("__pivot"),
        F.count(F.lit(1)).alias("__n"),
    )
    tagged = values.join(stats, keys).withColumn("__le", (F.col("value") <= F.col("__pivot")).cast("long"))
    le_total = tagged.groupBy(*keys).agg(F.sum("__le").alias("__nle"))
    counted = exclusive_prefix(tagged, keys, "pos", "__le", "__le_before").join(le_total, keys)
    return counted.select(
        *keys,
        F.when(F.col("__le") == 1, F.col("__le_before"))
        .otherwise(F.col("__nle") + F.col("pos") - F.col("__le_before"))
        .cast("long")
        .alias("new_pos"),
        "value",
        (F.col("__nle") - 1).cast("long").alias("pivot_at"),
    )


def descents(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Positions where a sequence decreases: ``keys, pos`` with ``value < value at pos-1``.

    A join of each position with its predecessor, shuffled on ``(keys, pos)``, so a long
    sequence spreads over all tasks."""
    keys = list(keys)
    prev = values.select(*keys, (F.col("pos") + 1).alias("pos"), F.col("value").alias("__prev"))
    return values.join(prev, [*keys, "pos"]).where(F.col("value") < F.col("__prev")).select(*keys, "pos")


def first_mismatch(candidate: DataFrame, expected: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per sequence, the first ``index`` where ``candidate`` and ``expected`` differ, with
    ``expected`` and ``found`` values; also reports a difference in length."""
    keys = list(keys)
    c = candidate.select(*keys, "pos", F.col("value").alias("found"))
    e = expected.select(*keys, "pos", F.col("value").alias("expected"))
    diff = c.join(e, [*keys, "pos"], "full").where(
        ~F.col("found").eqNullSafe(F.col("expected"))
    )
    return diff.groupBy(*keys).agg(
        F.min("pos").alias("index"),
        F.min_by("expected", "pos").alias("expected"),
        F.min_by("found", "pos").alias("found"),
    )


def elementwise_pairs(a: DataFrame, b: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``keys, pos, a, b`` for positions present in both sequences (equi-join on position)."""
    keys = list(keys)
    return a.select(*keys, "pos", F.col("value").alias("a")).join(
        b.select(*keys, "pos", F.col("value").alias("b")), [*keys, "pos"]
    )


def longest_gaps(values: DataFrame, key: str, at: str, span: int) -> DataFrame:
    """``key, longest_gap``: the largest difference of successive ``at`` values of each key.

    Values are compared within spans of ``span`` first, and then the ends of neighbouring
    spans, so a key with many rows is not one task's work. Keys with fewer than two values
    that are not null have no row.
    """
    spans = values.where(F.col(at).isNotNull()).select(
        F.col(key), F.col(at).alias("__at"), F.floor(F.col(at) / F.lit(span)).alias("__span")
    )

    def before(column: str, *within: str):
        return F.lag(column).over(Window.partitionBy(*within).orderBy("__at"))

    ends = (
        spans.withColumn("__gap", F.col("__at") - before("__at", key, "__span"))
        .groupBy(key, "__span")
        .agg(F.max("__gap").alias("__gap"), F.min("__at").alias("__at"), F.max("__at").alias("__last"))
    )
    between = F.col("__at") - before("__last", key)
    return (
        ends.select(key, F.greatest("__gap", between).alias("longest_gap"))
        .groupBy(key)
        .agg(F.max("longest_gap").alias("longest_gap"))
        .where("longest_gap is not null")
    )


def sorted_parts(values: DataFrame, k: int) -> DataFrame:
    """``part, value, start, n``: all values in ascending order, cut into ``k`` parts of equal size.

    Each row is a run of ``n`` equal values that starts at global position ``start``. Equal
    values are counted before they are sorted, so a frequent one costs no more than a rare one.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    runs = global_rank(values.groupBy("value").agg(F.count(F.lit(1)).alias("__n")), ["value"], "__rank")
    placed = exclusive_prefix(runs, [], "__rank", "__n", "__from", block_size=1 << 18)
    total = runs.agg(F.sum("__n")).first()[0] or 0
    end, rows = F.col("__from") + F.col("__n"), F.lit(total)
    parts = F.sequence(balanced_part(F.col("__from"), rows, k), balanced_part(end - 1, rows, k))
    start = F.greatest("__from", part_start(F.col("part"), rows, k))
    return (
        placed.select("value", "__from", "__n", F.explode(parts).alias("part"))
        .select("part", "value", start.alias("start"), F.least(end, part_start(F.col("part") + 1, rows, k)).alias("__end"))
        .select("part", "value", "start", (F.col("__end") - F.col("start")).alias("n"))
    )

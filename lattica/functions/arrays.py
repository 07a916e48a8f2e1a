"""Column expressions over numeric arrays (one array per row).

All of these are Spark higher-order functions evaluated in the JVM; nothing here runs Python
per row. Row-wise softmax and log-sum-exp subtract the row maximum first, so large logits
do not overflow.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` applied to ``value``, which is computed once per row.

    The optimizer may copy an expression to every place that uses its column, also into
    the lambda of a higher-order function, where it would run once per element. A lambda
    variable is never copied.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _total(z: Column) -> Column:
    return F.aggregate(z, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def _shifted_exp(z: Column, m: Column) -> Column:
    return F.transform(z, lambda x: F.exp(x - m))


def logsumexp(col: str | Column) -> Column:
    """``log(sum(exp(z)))`` computed as ``m + log(sum(exp(z - m)))`` with ``m = max(z)``."""
    return let(_c(col), lambda z: let(F.array_max(z), lambda m: m + F.log(_total(_shifted_exp(z, m)))))


def softmax(col: str | Column) -> Column:
    """Row-wise ``exp(z - m) / sum(exp(z - m))``."""
    powers = let(_c(col), lambda z: let(F.array_max(z), lambda m: _shifted_exp(z, m)))
    return let(powers, lambda e: let(_total(e), lambda total: F.transform(e, lambda x: x / total)))


def argmax(col: str | Column) -> Column:
    """0-based index of the first maximum."""
    z = _c(col)
    return (F.array_position(z, F.array_max(z)) - 1).cast("int")


def relu(col: str | Column) -> Column:
    return F.transform(_c(col), lambda x: F.greatest(x, F.lit(0.0)))


def relu_mask(col: str | Column) -> Column:
    """1.0 where the value is positive, else 0.0 (so 0 maps to 0)."""
    return F.transform(_c(col), lambda x: F.when(x > 0, F.lit(1.0)).otherwise(F.lit(0.0)))


def one_hot(label: str | Column, k: int) -> Column:
    """A length-``k`` array with 1.0 at ``label`` and 0.0 elsewhere; no class dropped."""
    lab = _c(label)
    return F.transform(F.sequence(F.lit(0), F.lit(k - 1)), lambda c: F.when(c == lab, F.lit(1.0)).otherwise(F.lit(0.0)))


def scale(col: str | Column, s: float) -> Column:
    return F.transform(_c(col), lambda x: x * F.lit(float(s)))


def divide(col: str | Column, s: float) -> Column:
    """Every element divided by ``s``; a zero divisor is rejected before any row is read."""
    if s == 0:
        raise ZeroDivisionError("cannot divide a matrix by zero")
    return F.transform(_c(col), lambda x: x / F.lit(float(s)))


def elementwise(a: str | Column, b: str | Column, op) -> Column:
    """``op(a[k], b[k])`` for equal-length arrays; unequal lengths raise."""
    left, right = _c(a), _c(b)
    checked = F.when(
        F.size(left) == F.size(right), left
    ).otherwise(F.raise_error(F.lit("arrays differ in length")).cast("array<double>"))
    return F.zip_with(checked, right, op)


def subtract(a: str | Column, b: str | Column) -> Column:
    return elementwise(a, b, lambda x, y: x - y)


def hadamard(a: str | Column, b: str | Column) -> Column:
    return elementwise(a, b, lambda x, y: x * y)

"""The stored catalog of 3x3 filter kernels and name lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lattica.sources.tables import trim_spaces


class KernelError(ValueError):
    """Raised when a kernel name resolves to no usable kernel."""


def normalized_name(col: str = "name"):
    return F.lower(trim_spaces(F.col(col)))


def usable_weights():
    w = F.col("weights")
    return w.isNotNull() & (F.size(w) == 9) & F.forall(w, lambda x: x.isNotNull())


def kernel_catalog(kernels: DataFrame) -> DataFrame:
    """One row per stored kernel: normalised name, usability, weight count and sum, and
    whether a kernel with a smaller id takes the same name."""
    first = Window.partitionBy("norm_name")
    return (
        kernels.withColumn("norm_name", normalized_name())
        .withColumn("usable", usable_weights())
        .select(
            "kernel_id",
            "norm_name",
            "usable",
            F.when(F.col("weights").isNotNull(), F.size("weights")).cast("int").alias("n_weights"),
            F.when(
                F.col("usable"), F.aggregate("weights", F.lit(0.0).cast("double"), lambda acc, x: acc + x)
            ).alias("weight_sum"),
            (F.col("kernel_id") > F.min("kernel_id").over(first)).alias("shadowed"),
        )
    )


def resolve_kernel(kernels: DataFrame, name: str) -> tuple[int, list[float]]:
    """The kernel a job uses for ``name``: trimmed, case-insensitive match, smallest id.

    Raises :class:`KernelError` when nothing matches or the match has unusable weights.
    Only the one matching row reaches the driver.
    """
    wanted = name.strip().lower()
    rows = (
        kernels.where(normalized_name() == F.lit(wanted))
        .orderBy("kernel_id")
        .select("kernel_id", "weights")
        .limit(1)
        .collect()
    )
    if not rows:
        raise KernelError(f"no filter kernel named {name!r}")
    kernel_id, weights = rows[0]
    if weights is None or len(weights) != 9 or any(w is None for w in weights):
        raise KernelError(f"filter kernel {name!r} (id {kernel_id}) does not hold nine weights")
    return int(kernel_id), [float(w) for w in weights]

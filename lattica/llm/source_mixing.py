"""Samples a corpus so that its tokens meet target shares by source, language and topic.

Tokens are summed per cell of (source, language, topic). Iterative proportional fitting
rakes the cells to the three sets of shares. The weight that a cell comes out with is the
expected number of copies of each of its documents: scarce cells are repeated to meet their
share, abundant ones are thinned.
"""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lattica.context import reliable_checkpoint
from lattica.llm.text import read_table, whole_text, with_own_columns

OTHER = "*"
# Target shares of tokens. OTHER stands for every value that is not named, also for null.
TARGETS: dict[str, dict[str, float]] = {
    "source": {"src0": 0.3, OTHER: 0.7},
    "lang": {"en": 0.57, "de": 0.15, "fr": 0.15, "es": 0.12, OTHER: 0.01},
    "topic": {"legal": 0.03, "contact": 0.05, "table": 0.03, OTHER: 0.89},
}
# The first pattern that a text holds names its topic.
TOPICS = {
    "legal": "(?i)licen[cs]e|all rights reserved|copyright",
    "contact": r"[\w.]@[\w-]+\.|\(\d{3}\) \d{3}-",
    "table": r" \| .* \| ",
}
SEED = 11
LEAST_TAKEN = 0.5  # share of all tokens that a mix takes at least
MOST_COPIES = 100  # weight of a document at most, so that a few texts never fill a whole share
LARGE = 0.01  # share of all tokens from which a source has a target of its own


def topic(text: Column) -> Column:
    found = F.lit(OTHER)
    for name, pattern in reversed(TOPICS.items()):
        found = F.when(text.rlike(pattern), F.lit(name)).otherwise(found)
    return found


def reachable(share: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Shares cut to what their values can give; what is cut off is spread over the others."""
    cut = np.zeros(len(share), bool)
    while True:
        rest = np.where(cut, 0, share)
        now = np.where(cut, most, rest * (1 - most[cut].sum()) / max(rest.sum(), 1e-300))
        if not (over := ~cut & (now > most)).any():
            return now
        cut |= over


def rake(
    tokens: np.ndarray,
    targets: list[np.ndarray],
    rounds: int = 200,
    tolerance: float = 0.01,
    least: float = 0.01,
    copies: float = 1,
) -> np.ndarray:
    """Tokens to take from each cell, as much as the target shares allow.

    ``targets`` holds the shares along each axis. The total is the largest, to 1 %, at which
    every share is met within ``tolerance``, and never below ``least`` of all tokens. Values
    too scarce for their share even then leave the rest of it to the others of their axis.
    A cell gives its tokens up to ``copies`` times.
    """
    most = tokens * copies
    shares = []
    for axis, share in enumerate(targets):
        there = most.sum(axis=tuple(i for i in range(tokens.ndim) if i != axis))
        shares.append(reachable(share, there / max(tokens.sum(), 1) / least))

    def fit(total: float) -> tuple[np.ndarray, float]:
        taken, gap = tokens * (total / tokens.sum()), 0.0
        for _ in range(rounds):
            gap = 0.0
            for axis, share in enumerate(shares):
                others = tuple(i for i in range(tokens.ndim) if i != axis)
                now = taken.sum(axis=others)
                gap = max(gap, float(np.abs(now / total - share).max()))
                scale = np.divide(share * total, now, out=np.zeros_like(now), where=now > 0)
                taken = np.minimum(taken * np.expand_dims(scale, others), most)
            if gap < tolerance / 10:
                break
        return taken, gap

    if tokens.sum() == 0:
        return tokens.astype(float)
    low, high = least, 1.0
    best = fit(low * tokens.sum())[0]
    while high - low > 0.01:
        middle = (low + high) / 2
        taken, gap = fit(middle * tokens.sum())
        if gap < tolerance:
            low, best = middle, taken
        else:
            high = middle
    return best


def own_targets(shares: Mapping[str, float], tokens: Mapping[str, float]) -> dict[str, float]:
    """Shares with those of large values told apart from ``OTHER``.

    ``tokens`` holds the tokens of each large value without a name in ``shares``, and of
    ``OTHER``. They divide its share by the square root of their tokens, so that no value
    prevails by its size alone.
    """
    roots = {value: n**0.5 for value, n in tokens.items() if n > 0} or {OTHER: 1.0}
    split = {value: shares.get(OTHER, 0.0) * root / sum(roots.values()) for value, root in roots.items()}
    return {**shares, OTHER: 0.0, **split}


def added_columns(targets: Mapping[str, Mapping[str, float]]) -> list[str]:
    """What :func:`mix` adds; it replaces columns of these names."""
    shares = [f"{axis}_{kind}" for axis in targets for kind in ("target", "reached")]
    return ["n_tokens", "topic", "probability", "kept", "weight", "copies", *shares]


def mix(df: DataFrame, targets: Mapping[str, Mapping[str, float]] = TARGETS, seed: int = SEED) -> DataFrame:
    """Add ``n_tokens``, ``topic``, ``probability``, ``kept``, ``weight``, ``copies`` and shares.

    Tokens are counted as words. ``copies`` is how often the mix takes a document: ``weight``
    times on average. For each axis, ``<axis>_target`` is the share asked for the document's
    value and ``<axis>_reached`` the one that the weights give. Sources with ``LARGE`` of all
    tokens have a target of their own; all other unnamed values, null among them, share one
    cell per axis. A text without words weighs nothing and is taken once. The same document
    always gets the same decision.
    """
    text = whole_text("text")
    axes = list(targets)
    added = added_columns(targets)
    rows = df.select(
        *[c for c in df.columns if c not in added],
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("n_tokens"),
        topic(text).alias("topic"),
    )
    named = {axis: dict(shares) for axis, shares in targets.items()}

    def cell(axis: str) -> Column:
        values = [v for v in named[axis] if v != OTHER]
        return F.when(F.col(axis).isin(values), F.col(axis)).otherwise(F.lit(OTHER))

    # Sources may be many, so their sums stay in Spark until the large ones are known.
    sums = rows.groupBy(*["source" if a == "source" else cell(a).alias(a) for a in axes]).agg(F.sum("n_tokens").alias("n"))
    sums = reliable_checkpoint(sums)
    if "source" in named:
        total = sums.agg(F.sum("n")).first()[0] or 0
        unnamed = sums.where(cell("source") == OTHER)
        large = unnamed.where(F.col("source") != OTHER).groupBy("source").agg(F.sum("n").alias("n"))
        found = {r["source"]: r["n"] for r in large.where((F.col("n") > 0) & (F.col("n") >= LARGE * total)).collect()}
        rest = (unnamed.agg(F.sum("n")).first()[0] or 0) - sum(found.values())
        named["source"] = own_targets(named["source"], {**dict(sorted(found.items())), OTHER: rest})
    places = {axis: list(shares) for axis, shares in named.items()}
    tokens = np.zeros([len(named[a]) for a in axes])
    for r in sums.groupBy(*[cell(a).alias(a) for a in axes]).agg(F.sum("n").alias("n")).collect():
        tokens[tuple(places[a].index(r[a]) for a in axes)] = r["n"]
    shares = [np.array(list(named[a].values()), float) for a in axes]
    taken = rake(tokens, shares, least=LEAST_TAKEN, copies=MOST_COPIES)

    def looked_up(values: Mapping[str, float], key: Column) -> Column:
        return F.create_map(*[F.lit(x) for pair in values.items() for x in pair])[key]

    weights = {
        "\t".join(places[a][i] for a, i in zip(axes, at)): float(taken[at] / tokens[at]) if tokens[at] else 1.0
        for at in np.ndindex(tokens.shape)
    }
    shown = []
    for i, axis in enumerate(axes):
        reached = taken.sum(axis=tuple(j for j in range(len(axes)) if j != i)) / max(taken.sum(), 1e-300)
        shown.append(looked_up(named[axis], cell(axis)).alias(f"{axis}_target"))
        shown.append(looked_up(dict(zip(places[axis], reached.tolist())), cell(axis)).alias(f"{axis}_reached"))
    # Documents without an id are told apart by their texts.
    unnamed = F.when(F.col("doc_id").isNull(), F.col("text"))
    draw = F.pmod(F.xxhash64(F.lit(seed), "doc_id", unnamed), F.lit(2**32)) / float(2**32)
    weighed = rows.select("*", looked_up(weights, F.concat_ws("\t", *[cell(a) for a in axes])).alias("weight"), *shown)
    copies = F.floor("weight") + (draw < F.col("weight") - F.floor("weight")).cast("long")
    return (
        weighed.withColumn("copies", F.when(F.col("n_tokens") == 0, F.lit(1)).otherwise(copies).cast("int"))
        .withColumn("probability", F.least("weight", F.lit(1.0)))
        .withColumn("kept", F.col("copies") > 0)
    )


def mixed_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document with its tokens, topic and copies in the mix, and the shares reached."""
    return mix(read_table(spark, table_dir, "documents")).select(
        "doc_id", "source", "lang", "topic", "n_tokens", "probability", "kept", "weight", "copies",
        *[f"{axis}_{kind}" for axis in TARGETS for kind in ("target", "reached")],
    )


def sample_mix(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """The documents of the mix with all their columns, each as often as the mix takes it."""

    def repeat(rows: DataFrame) -> DataFrame:
        return mix(rows).where("kept").select("*", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"))

    return with_own_columns(docs, repeat, [*added_columns(TARGETS), "copy"])

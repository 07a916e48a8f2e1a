"""Ordered minibatch training of many models side by side, over one stored table.

Each model's steps have to follow one another, but models don't wait for each other. The
examples are stored once in blocks. A round is one Spark job in which every trainer runs
its next block of minibatches, each in a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattica.context import new_run_dir
from lattica.operators import learn as L


@dataclass
class Trainer:
    """A model and its settings. Rows at positions ``skipped[0]`` to ``skipped[1]`` are left out;
    the others, up to position ``end`` if there is one, count as if they followed one another."""

    model: L.SoftmaxModel | L.MlpModel
    epochs: int
    lr: float
    batch: int
    skipped: tuple[int, int] = (0, 0)
    end: int | None = None


def part_bounds(n: int, k: int) -> list[tuple[int, int]]:
    """Positions of ``k`` nearly equal parts of ``n`` rows, the longer ones first."""
    size, longer = divmod(n, k)
    starts = [i * size + min(i, longer) for i in range(k + 1)]
    return list(zip(starts, starts[1:]))


def store_examples(examples: DataFrame) -> DataFrame:
    """The examples written once as a table of chunks, which all trainers read."""
    return L.store_chunks(examples, new_run_dir(examples.sparkSession, "training-examples"))


@contextmanager
def _one_task_each(spark: SparkSession) -> Iterator[None]:
    """Keep the parts of a union in tasks of their own; Spark may merge parts of one partition."""
    settings = {"spark.sql.unionOutputPartitioning": "false", "spark.sql.adaptive.enabled": "false"}
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def train_all(stored: DataFrame, n_rows: int, trainers: Sequence[Trainer]) -> list:
    """The trained model of every trainer, on ``n_rows`` rows from :func:`store_examples`."""
    models = [t.model for t in trainers]
    own_rows = [(n_rows if t.end is None else t.end) - (t.skipped[1] - t.skipped[0]) for t in trainers]
    # A trainer whose rows fit in one block runs all its epochs at once.
    rounds = []
    for t, n in zip(trainers, own_rows):
        turns = L.stretches(n, t.batch)
        rounds.append([(0, n, t.epochs)] if 0 < n <= L.BLOCK_ROWS else [(*turn, 1) for _ in range(t.epochs) for turn in turns])
    threads = L.task_threads(stored.sparkSession, len(trainers))

    def steps(i: int, start: int, end: int, epochs: int) -> DataFrame:
        t = trainers[i]
        trained = L.ordered_steps(stored, models[i], t.lr, t.batch, start, end, epochs, t.skipped, threads)
        return trained.select(F.lit(i).alias("trainer"), "weights")

    with _one_task_each(stored.sparkSession):
        for step in range(max(map(len, rounds), default=0)):
            jobs = [steps(i, *plan[step]) for i, plan in enumerate(rounds) if step < len(plan)]
            # One set of weights per trainer reaches the driver.
            for row in reduce(DataFrame.union, jobs).collect():
                models[row["trainer"]] = L.updated_model(models[row["trainer"]], row["weights"])
    return models


def score_parts(stored: DataFrame, n_rows: int, k: int, models: dict[tuple[int, int], object]) -> dict[int, tuple[int, float, float]]:
    """Per setting (rows, mean loss, error rate), in one pass over the table.

    Rows of part p of ``k`` are scored by the models of ``(setting, p)``; others are passed over."""
    starts = [start for start, _ in part_bounds(n_rows, k)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for pos, x, y in L.unpacked(batches):
            part = np.searchsorted(starts, pos, side="right") - 1
            for (setting, p), model in models.items():
                if (chosen := part == p).any():
                    loss, errors = L.loss_and_errors(model.logits(L.scaled(x[chosen])), y[chosen])
                    sums[setting] = sums.get(setting, 0) + np.array([chosen.sum(), loss, errors])
        if sums:
            columns = [pa.array(list(sums), pa.int32()), *(pa.array(c) for c in np.array(list(sums.values())).T)]
            yield pa.RecordBatch.from_arrays(columns, ["setting", "n", "loss", "errors"])

    scored = stored.mapInArrow(run, "setting int, n double, loss double, errors double")
    totals = scored.groupBy("setting").agg(*(F.sum(c).alias(c) for c in ("n", "loss", "errors"))).collect()
    return {r["setting"]: (int(r["n"]), r["loss"] / r["n"], r["errors"] / r["n"]) for r in totals}

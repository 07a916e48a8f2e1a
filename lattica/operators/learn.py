"""Softmax regression and a two-layer relu network trained by ordered minibatch SGD.

Examples are a DataFrame ``pos, features ARRAY<DOUBLE>, label INT`` (plus any keys), or
have ``pixels BINARY`` in place of the features, which are then each byte divided by 255. The
model is small and bounded by its shape (``n x k`` or ``n x l`` and ``l x k``), so it is the
only thing shipped to tasks; examples stay distributed. Two training modes:

``sync``
    The exact update rule, batch by batch in ``pos`` order. Examples are stored in chunks of
    consecutive rows, and one task at a time runs the batches of a stretch of them. For batches
    larger than a stretch, executors compute the gradient of the rows where they lie, the driver
    sums the per-partition partial gradients (one model-sized array each) and applies the step.
``averaged``
    Each of ``s`` contiguous shards runs ordered SGD over its own rows, side by side with the
    others and a stretch at a time; the driver averages the shard models weighted by row
    count once per epoch (parallelised SGD). With one shard it equals ``sync``.

Arrow batches are converted to dense NumPy blocks once per batch, never per row.
"""

from __future__ import annotations

import itertools
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, LongType, StringType, StructField, StructType

from lattica.context import bound_arrow_batches, checkpoint_root


# ---------------------------------------------------------------- dense helpers (in tasks)


def features_matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """A ``list<double>`` Arrow column as an ``(n, d)`` float64 array."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    n = len(column)
    if n == 0:
        return np.zeros((0, width or 0))
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return flat.reshape(n, -1)


def input_column(df: DataFrame) -> str:
    """The column that holds the examples' inputs: ``pixels`` if there is one, else ``features``."""
    return "pixels" if "pixels" in df.columns else "features"


def stored_inputs(batch: pa.RecordBatch) -> np.ndarray:
    """The inputs of a batch, one row per example; pixels stay bytes, an eighth of the room."""
    if "pixels" not in batch.schema.names:
        return features_matrix(batch.column("features"))
    pixels = batch.column("pixels").to_pylist()
    return np.frombuffer(b"".join(pixels), np.uint8).reshape(len(pixels), -1)


def scaled(x: np.ndarray) -> np.ndarray:
    """Features of :func:`stored_inputs`: bytes divided by 255, other numbers as they are."""
    return x / 255.0 if x.dtype == np.uint8 else x


def to_list_array(m: np.ndarray) -> pa.Array:
    n, d = m.shape
    offsets = pa.array(np.arange(0, (n + 1) * d, d, dtype=np.int32) if n else np.zeros(1, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(m).reshape(-1)))


def softmax_rows(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=1, keepdims=True))
    return e / e.sum(axis=1, keepdims=True)


def loss_and_errors(z: np.ndarray, y: np.ndarray) -> tuple[float, int]:
    """Summed stable cross-entropy of logits ``z`` against ``y`` and the first-maximum errors."""
    m = z.max(axis=1)
    lse = m + np.log(np.exp(z - m[:, None]).sum(axis=1))
    loss = float((lse - z[np.arange(len(y)), y]).sum())
    errors = int((z.argmax(axis=1) != y).sum())
    return loss, errors


def softmax_gradient(x: np.ndarray, y: np.ndarray, theta: np.ndarray) -> np.ndarray:
    """``Xᵀ(softmax(Xθ) − Y)`` for one block of rows."""
    p = softmax_rows(x @ theta)
    p[np.arange(len(y)), y] -= 1.0
    return x.T @ p


def mlp_gradients(x: np.ndarray, y: np.ndarray, w1: np.ndarray, w2: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(G1, G2)`` of the relu network for one block of rows, both from the given weights."""
    pre = x @ w1
    h = np.maximum(pre, 0.0)
    e = softmax_rows(h @ w2)
    e[np.arange(len(y)), y] -= 1.0
    g2 = h.T @ e
    g1 = x.T @ ((e @ w2.T) * (pre > 0))
    return g1, g2


@dataclass
class SoftmaxModel:
    theta: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        return x @ self.theta

    def gradients(self, x, y):
        return (softmax_gradient(x, y, self.theta),)

    def apply(self, grads, rate):
        return SoftmaxModel(self.theta - rate * grads[0])

    def descend(self, batches, lr):
        """The model after a step on each of ``batches``, pairs of inputs and labels."""
        theta = self.theta.copy()
        for x, y in batches:
            theta -= lr / len(y) * softmax_gradient(scaled(x), y, theta)
        return SoftmaxModel(theta)

    @property
    def arrays(self):
        return (self.theta,)

    def rows(self):
        return {"theta": self.theta}


@dataclass
class MlpModel:
    w1: np.ndarray
    w2: np.ndarray

    def logits(self, x: np.ndarray) -> np.ndarray:
        return np.maximum(x @ self.w1, 0.0) @ self.w2

    def gradients(self, x, y):
        return mlp_gradients(x, y, self.w1, self.w2)

    def apply(self, grads, rate):
        return MlpModel(self.w1 - rate * grads[0], self.w2 - rate * grads[1])

    def descend(self, batches, lr, threads: int = 1):
        """The model after a step on each of ``batches``, pairs of inputs and labels.

        The hidden units are dealt to ``threads``, which meet twice a step. Weights change in
        place, because new arrays of their size would take as long as the products."""
        cuts = np.linspace(0, self.w1.shape[1], threads + 1).astype(int)
        units = [slice(a, b) for a, b in zip(cuts, cuts[1:])]
        parts = [np.ascontiguousarray(self.w1[:, u]).copy() for u in units]
        steps = [np.empty_like(w) for w in parts]
        w2 = self.w2.copy()

        def back(x, d, w, step):
            np.matmul(x.T, d, out=step)
            w -= step

        with ThreadPoolExecutor(threads) as pool:
            over = map if threads == 1 else pool.map
            for x, y in batches:
                x, rate = scaled(x), lr / len(y)
                h = np.maximum(np.hstack(list(over(x.__matmul__, parts))), 0.0)
                e = softmax_rows(h @ w2)
                e[np.arange(len(y)), y] -= 1.0
                d = rate * (e @ w2.T) * (h > 0)
                list(over(back, [x] * threads, [d[:, u] for u in units], parts, steps))
                w2 -= rate * (h.T @ e)
        return MlpModel(np.hstack(parts), w2)

    @property
    def arrays(self):
        return (self.w1, self.w2)

    def rows(self):
        return {"w1": self.w1, "w2": self.w2}


def _rebuild(model, arrays):
    return SoftmaxModel(*arrays) if isinstance(model, SoftmaxModel) else MlpModel(*arrays)


# ---------------------------------------------------------------- DataFrame-side operators

_GRAD_SCHEMA = StructType([StructField("n", LongType()), StructField("grads", ArrayType(BinaryType()))])
_METRIC_SCHEMA = StructType(
    [
        StructField("model", LongType()),
        StructField("dataset", StringType()),
        StructField("n", LongType()),
        StructField("loss", DoubleType()),
        StructField("errors", LongType()),
    ]
)


def logits(df: DataFrame, model, in_col: str = "features", out_col: str = "z") -> DataFrame:
    """Append the model's logits as ``out_col`` (an array per row), one NumPy product per
    Arrow batch; the model travels with the task, the rows never move."""
    fields = list(df.schema.fields) + [StructField(out_col, ArrayType(DoubleType()))]
    names = [f.name for f in fields]

    def run(batches):
        for b in batches:
            z = model.logits(features_matrix(b.column(in_col)))
            cols = [b.column(n) for n in b.schema.names] + [to_list_array(z)]
            yield pa.RecordBatch.from_arrays(cols, names=names)

    return df.mapInArrow(run, StructType(fields))


def dense_product(df: DataFrame, weights: np.ndarray, in_col: str = "features", out_col: str = "z") -> DataFrame:
    """``X·W`` for a tall distributed X (arrays in ``in_col``) and a small ``W``."""
    return logits(df, SoftmaxModel(np.asarray(weights, dtype=np.float64)), in_col, out_col)


def partial_product_at_b(df: DataFrame, left_col: str, right_col: str, n_left: int, n_right: int) -> DataFrame:
    """``Xᵀ·Y`` over all rows: one partial ``n_left x n_right`` block per partition,
    exploded to ``i, j, v`` and summed by Spark (partial aggregation before the shuffle)."""
    schema = StructType([StructField("i", LongType()), StructField("j", LongType()), StructField("v", DoubleType())])

    def run(batches):
        acc = np.zeros((n_left, n_right))
        seen = False
        for b in batches:
            if b.num_rows:
                acc += features_matrix(b.column(left_col)).T @ features_matrix(b.column(right_col))
                seen = True
        if seen:
            ii, jj = np.meshgrid(np.arange(n_left), np.arange(n_right), indexing="ij")
            yield pa.RecordBatch.from_arrays(
                [pa.array(ii.ravel()), pa.array(jj.ravel()), pa.array(acc.ravel())], names=["i", "j", "v"]
            )

    return df.select(left_col, right_col).mapInArrow(run, schema).groupBy("i", "j").agg(F.sum("v").alias("v"))


def _gradient_job(chunks: DataFrame, model, start: int, end: int) -> tuple[int, tuple[np.ndarray, ...]]:
    """The gradient over the rows at positions ``start`` to ``end``, and their number."""
    shapes = [a.shape for a in model.arrays]

    def run(batches):
        total = None
        n = 0
        for pos, x, y in unpacked(batches):
            chosen = (pos >= start) & (pos < end)
            if not chosen.any():
                continue
            g = model.gradients(scaled(x[chosen]), y[chosen])
            total = g if total is None else tuple(t + u for t, u in zip(total, g))
            n += int(chosen.sum())
        if n:
            yield pa.RecordBatch.from_arrays(
                [pa.array([n], pa.int64()), pa.array([[np.ascontiguousarray(t).tobytes() for t in total]])],
                names=["n", "grads"],
            )

    parts = chunks.mapInArrow(run, _GRAD_SCHEMA).collect()
    n = sum(r["n"] for r in parts)
    grads = tuple(
        sum(np.frombuffer(r["grads"][k], dtype=np.float64).reshape(shape) for r in parts) for k, shape in enumerate(shapes)
    )
    return n, grads


def evaluate_all(df: DataFrame, models: list) -> list[dict[str, tuple[int, float, float]]]:
    """Per model and data set: ``(n, mean loss, error rate)`` of the model's logits, all in one
    pass over the examples. Only per-partition sums reach the driver."""

    def run(batches):
        acc: dict[tuple[int, str], np.ndarray] = {}
        for b in batches:
            if not b.num_rows:
                continue
            ds = np.asarray(b.column("dataset").to_pylist(), dtype=object)
            x = scaled(stored_inputs(b))
            y = b.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
            chosen = {name: ds == name for name in np.unique(ds)}
            for i, model in enumerate(models):
                z = model.logits(x)
                for name, sel in chosen.items():
                    sums = np.array([sel.sum(), *loss_and_errors(z[sel], y[sel])])
                    acc[i, name] = acc.get((i, name), 0) + sums
        if acc:
            n, loss, errors = np.array(list(acc.values())).T
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([i for i, _ in acc], pa.int64()),
                    pa.array([name for _, name in acc], pa.string()),
                    pa.array(n.astype(np.int64)),
                    pa.array(loss),
                    pa.array(errors.astype(np.int64)),
                ],
                names=["model", "dataset", "n", "loss", "errors"],
            )

    rows = df.select("dataset", input_column(df), "label").mapInArrow(run, _METRIC_SCHEMA)
    sums = rows.groupBy("model", "dataset").agg(*(F.sum(c).alias(c) for c in ("n", "loss", "errors"))).collect()
    out: list[dict] = [{} for _ in models]
    for r in sums:
        out[r["model"]][r["dataset"]] = (r["n"], r["loss"] / r["n"], r["errors"] / r["n"])
    return out


@dataclass
class TrainResult:
    model: object
    history: list[dict] = field(default_factory=list)


# Training rows per folder of the stored table. As pixels of 28 by 28 they take 51 MB.
BLOCK_ROWS = 65_536
# Blocks whose minibatches one task runs, at most.
TASK_BLOCKS = 4
# Consecutive examples of a block that are stored as one row.
CHUNK_ROWS = 512


def _packed(name: str):
    """A mapInArrow function that joins the rows of each chunk; they have to come in ``pos`` order."""

    def row(parts) -> pa.RecordBatch:
        pos, x, y = (np.concatenate(a) for a in zip(*parts))
        columns = [[int(pos[0]) // BLOCK], [int(pos[0])], [len(pos)], [pos.tobytes()], [x.tobytes()], [y.tobytes()]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["block", "first", "n", "pos", name, "label"])

    BLOCK, CHUNK = BLOCK_ROWS, CHUNK_ROWS

    def run(batches):
        held, held_key = [], None
        for b in batches:
            if not b.num_rows:
                continue
            pos = b.column("pos").to_numpy(zero_copy_only=False).astype(np.int64)
            x, y = stored_inputs(b), b.column("label").to_numpy(zero_copy_only=False).astype(np.int64)
            key = pos // BLOCK * BLOCK + pos % BLOCK // CHUNK
            cuts = [0, *(np.flatnonzero(np.diff(key)) + 1), len(key)]
            for start, end in zip(cuts, cuts[1:]):
                if held and held_key != key[start]:
                    yield row(held)
                    held = []
                held_key = key[start]
                held.append((pos[start:end], x[start:end], y[start:end]))
        if held:
            yield row(held)

    return run


def store_chunks(examples: DataFrame, path: str) -> DataFrame:
    """The examples written once as a table of chunks: ``first, n, pos``, inputs and ``label``.

    ``pos``, the inputs and ``label`` hold the numbers of ``n`` rows each. The table has a folder
    per block, so that a task reads only its own stretch of the examples."""
    spark, name = examples.sparkSession, input_column(examples)
    bound_arrow_batches(spark)
    rows = examples.select("pos", name, "label").repartition(F.floor(F.col("pos") / BLOCK_ROWS)).sortWithinPartitions("pos")
    schema = f"block long, first long, n long, pos binary, {name} binary, label binary"
    rows.mapInArrow(_packed(name), schema).write.mode("errorifexists").partitionBy("block").parquet(path)
    return spark.read.schema(schema).parquet(path)


def n_examples(chunks: DataFrame) -> int:
    return chunks.agg(F.sum("n")).first()[0] or 0


def unpacked(batches) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Positions, inputs and labels of each stored chunk."""
    for b in batches:
        name, kind = ("pixels", np.uint8) if "pixels" in b.schema.names else ("features", np.float64)
        for pos, x, y in zip(b.column("pos"), b.column(name), b.column("label")):
            pos, y = (np.frombuffer(v.as_buffer(), np.int64) for v in (pos, y))
            yield pos, np.frombuffer(x.as_buffer(), kind).reshape(len(pos), -1), y


def _prepared(train: DataFrame) -> DataFrame:
    """The training rows as a table of chunks in the shared checkpoint folder."""
    return store_chunks(train, f"{checkpoint_root(train.sparkSession).rstrip('/')}/lattica-train-{uuid.uuid4().hex[:12]}")


def stretches(n_rows: int, batch_size: int) -> list[tuple[int, int]]:
    """Rows in turn, as many whole minibatches at a time as one task runs."""
    size = max(1, TASK_BLOCKS * BLOCK_ROWS // batch_size) * batch_size
    return [(start, min(start + size, n_rows)) for start in range(0, n_rows, size)]


@contextmanager
def _without_adaptive_planning(spark):
    """Steps have no exchange, so adaptive planning only adds latency; restore it after."""
    key = "spark.sql.adaptive.enabled"
    previous = spark.conf.get(key, "true")
    spark.conf.set(key, "false")
    try:
        yield
    finally:
        spark.conf.set(key, previous)


WEIGHTS_SCHEMA = StructType([StructField("weights", ArrayType(BinaryType()))])


def _minibatches(chunks, size: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Inputs and labels of ``size`` rows at a time; the last ones may be fewer."""
    xs, ys, held = [], [], 0
    for x, y in chunks:
        xs.append(x)
        ys.append(y)
        held += len(y)
        if held >= size:
            x, y = np.concatenate(xs), np.concatenate(ys)
            whole = held // size * size
            for start in range(0, whole, size):
                yield x[start : start + size], y[start : start + size]
            xs, ys, held = [x[whole:]], [y[whole:]], held - whole
    if held:
        yield np.concatenate(xs), np.concatenate(ys)


def ordered_steps(chunks: DataFrame, model, lr: float, batch: int, start: int, end: int, epochs: int = 1,
                  skipped: tuple[int, int] = (0, 0), threads: int = 1) -> DataFrame:
    """One row with the weights after the minibatches of rows ``start`` to ``end`` in ``pos`` order.

    Rows at positions ``skipped[0]`` to ``skipped[1]`` are left out, and the others count as if they
    followed one another. One task reads the stretch, chunk by chunk unless there are several epochs."""
    first, after = skipped
    here, there = (p if p < first else p + after - first for p in (start, end - 1))
    several = {"threads": threads} if isinstance(model, MlpModel) else {}

    def own(batches):
        for pos, x, y in unpacked(batches):
            chosen = (pos >= here) & (pos <= there) & ((pos < first) | (pos >= after))
            yield (x, y) if chosen.all() else (x[chosen], y[chosen])

    def run(batches):
        steps = _minibatches(own(batches), batch)
        if epochs > 1:
            steps = itertools.chain.from_iterable(itertools.repeat(list(steps), epochs))
        trained = model.descend(steps, lr, **several)
        yield pa.RecordBatch.from_arrays([pa.array([[np.ascontiguousarray(a).tobytes() for a in trained.arrays]])], ["weights"])

    blocks = F.col("block").between(here // BLOCK_ROWS, there // BLOCK_ROWS)
    rows = chunks.where(blocks & (F.col("first") <= there) & (F.col("first") + F.col("n") > here)).drop("block")
    return rows.coalesce(1).sortWithinPartitions("first").mapInArrow(run, WEIGHTS_SCHEMA)


def updated_model(model, weights: list[bytes]):
    """``model`` with the weights that :func:`ordered_steps` gave back."""
    return _rebuild(model, [np.frombuffer(w, dtype=np.float64).reshape(a.shape) for w, a in zip(weights, model.arrays)])


def task_threads(spark, tasks: int = 1) -> int:
    """Cores of an executor for each of ``tasks`` that run at once, at most 4."""
    sc = spark.sparkContext
    cores = sc.defaultParallelism if sc.master.startswith("local") else int(sc.getConf().get("spark.executor.cores", "1"))
    return max(1, min(4, cores // tasks))


def sgd_epoch_sync(prepared: DataFrame, model, lr: float, n_rows: int, batch_size: int):
    """One ordered pass of minibatch SGD.

    Minibatches run a stretch at a time, one small job each. Those larger than a stretch take
    one step per job, their gradient summed over many tasks."""
    spark = prepared.sparkSession
    with _without_adaptive_planning(spark):
        for start, end in stretches(n_rows, batch_size):
            if batch_size <= TASK_BLOCKS * BLOCK_ROWS:
                steps = ordered_steps(prepared, model, lr, batch_size, start, end, threads=task_threads(spark))
                model = updated_model(model, steps.first()["weights"])
            else:
                rows = prepared.where(F.col("block").between(start // BLOCK_ROWS, (end - 1) // BLOCK_ROWS))
                n, grads = _gradient_job(rows, model, start, end)
                model = model.apply(grads, lr / n)
    return model


def averaged_epoch(prepared: DataFrame, model, lr: float, n_rows: int, batch_size: int, shards: int):
    """The mean, by row count, of what an epoch over each of ``shards`` parts makes of ``model``."""
    from lattica.operators.trainers import Trainer, part_bounds, train_all

    parts = [(start, end) for start, end in part_bounds(n_rows, shards) if end > start]
    if not parts:
        return model
    found = train_all(prepared, n_rows, [Trainer(model, 1, lr, batch_size, (0, start), end) for start, end in parts])
    sizes = [end - start for start, end in parts]
    return _rebuild(model, [np.average(arrays, axis=0, weights=sizes) for arrays in zip(*(m.arrays for m in found))])


def train(
    train_df: DataFrame,
    model,
    epochs: int,
    lr: float,
    batch_size: int,
    eval_df: DataFrame | None = None,
    mode: str = "sync",
    shards: int = 8,
) -> TrainResult:
    """Train ``model`` on ``train_df`` (``pos`` dense from 0) and, after every epoch, record
    the loss and error of each data set in ``eval_df`` (a ``dataset`` column names them)."""
    if mode not in ("sync", "averaged"):
        raise ValueError("mode must be 'sync' or 'averaged'")
    result = TrainResult(model)
    prepared = _prepared(train_df)
    n_rows = n_examples(prepared)
    current = model
    trained = []
    for _ in range(epochs):
        if mode == "sync":
            current = sgd_epoch_sync(prepared, current, lr, n_rows, batch_size)
        else:
            current = averaged_epoch(prepared, current, lr, n_rows, batch_size, shards)
        trained.append(current)
    result.model = current
    # The models of all epochs are judged in one pass over the examples.
    for epoch, metrics in enumerate(evaluate_all(eval_df, trained) if eval_df is not None else []):
        row = {"epoch": epoch}
        for name, (n, loss, err) in metrics.items():
            row[f"{name}_loss"] = loss
            row[f"{name}_err"] = err
        result.history.append(row)
    return result


def weight_rows(spark, model) -> DataFrame:
    """The model as a table ``layer, i, j, v`` (bounded by the model's shape)."""
    import pandas as pd

    frames = []
    for layer, m in model.rows().items():
        ii, jj = np.meshgrid(np.arange(m.shape[0]), np.arange(m.shape[1]), indexing="ij")
        frames.append(pd.DataFrame({"layer": layer, "i": ii.ravel(), "j": jj.ravel(), "v": m.ravel()}))
    schema = StructType(
        [StructField("layer", StringType()), StructField("i", LongType()), StructField("j", LongType()), StructField("v", DoubleType())]
    )
    return spark.createDataFrame(pd.concat(frames, ignore_index=True), schema)


def formula_weights(n: int, k: int, salt: int) -> np.ndarray:
    """Deterministic test weights ``((31 i + 17 j + salt) mod 23 - 11) / 16``, exact in binary."""
    i, j = np.meshgrid(np.arange(n), np.arange(k), indexing="ij")
    return (((31 * i + 17 * j + salt) % 23) - 11) / 16.0


def gaussian_weights(n: int, k: int, seed: int) -> np.ndarray:
    """Seeded N(0, 1) entries divided by sqrt(k) (the output width)."""
    return np.random.default_rng(seed).standard_normal((n, k)) / np.sqrt(k)

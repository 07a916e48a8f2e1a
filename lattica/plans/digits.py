"""Digit classification jobs: examples, array transforms, scoring, epochs and training.

Each public function of ``(spark, table_dir)`` reads the raw ``digit_images`` and
``digit_labels`` tables of ``table_dir``. Built weights follow
``((31 i + 17 j + salt) mod 23 - 11) / 16`` with salt 0 for the 784x10 softmax matrix, 1 for
the 784x16 hidden layer and 2 for the 16x10 output layer.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattica.context import new_run_dir
from lattica.functions import arrays as A
from lattica.operators import learn as L
from lattica.sources import digits as dg
from lattica.sources.tables import read_table, table_path

N_FEATURES = 28 * 28
N_CLASSES = dg.N_CLASSES
HIDDEN = 16
# Shipped training settings.
EPOCHS = 10
LR = 0.2
BATCH = 100
MLP_HIDDEN = 400
MLP_EPOCHS = 20
MLP_SEED = 0


def _images(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "digit_images")


def _labels(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "digit_labels")


def _examples(spark: SparkSession, table_dir: str) -> DataFrame:
    return dg.examples(_images(spark, table_dir), _labels(spark, table_dir))


def _train(spark: SparkSession, table_dir: str) -> DataFrame:
    """Training examples only. Examples are numbered within their data set, so the data set
    filter is applied to both scans before pairing (and reaches the Parquet reader)."""
    return dg.with_features(_train_pixels(spark, table_dir)).select("dataset", "pos", "record_no", "features", "label")


def _train_pixels(spark: SparkSession, table_dir: str) -> DataFrame:
    """Training examples with their bytes, which training scales in its tasks."""
    train = F.col("dataset") == "train"
    return dg.pixel_examples(_images(spark, table_dir).where(train), _labels(spark, table_dir).where(train))


def _w_softmax() -> np.ndarray:
    return L.formula_weights(N_FEATURES, N_CLASSES, 0)


def _w1() -> np.ndarray:
    return L.formula_weights(N_FEATURES, HIDDEN, 1)


def _w2() -> np.ndarray:
    return L.formula_weights(HIDDEN, N_CLASSES, 2)


def normalize_pixels(spark: SparkSession, table_dir: str) -> DataFrame:
    """Features in [0, 1] (bytes / 255) of every usable digit record."""
    return dg.normalized_records(_images(spark, table_dir))


def read_idx(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Records paired with exactly one valid label, numbered per data set; bad records and
    labels are written to a quarantine table beside the examples."""
    out = out_dir or new_run_dir(spark, "read_idx")
    dg.quarantine(_images(spark, table_dir), _labels(spark, table_dir)).write.mode("errorifexists").parquet(
        f"{out}/quarantine"
    )
    _examples(spark, table_dir).write.mode("errorifexists").partitionBy("dataset").parquet(f"{out}/examples")
    return spark.read.parquet(f"{out}/examples").select("dataset", "pos", "record_no", "features", "label")


def digit_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every record or label that cannot become an example, with one reason."""
    return dg.quarantine(_images(spark, table_dir), _labels(spark, table_dir))


def one_hot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Length-10 one-hot rows of the training labels."""
    return _train(spark, table_dir).select("pos", A.one_hot("label", N_CLASSES).alias("y"))


def matmul_broadcast(spark: SparkSession, table_dir: str) -> DataFrame:
    """Logits X·W of every example against the built 784x10 matrix."""
    return L.dense_product(_examples(spark, table_dir), _w_softmax()).select("dataset", "pos", "z")


def _logits(spark: SparkSession, table_dir: str) -> DataFrame:
    return L.dense_product(_examples(spark, table_dir), _w_softmax())


def softmax(spark: SparkSession, table_dir: str) -> DataFrame:
    """Row-wise stable softmax of the built logits."""
    return _logits(spark, table_dir).select("dataset", "pos", A.softmax("z").alias("p"))


def argmax(spark: SparkSession, table_dir: str) -> DataFrame:
    """Index of the first maximum of each row of built logits."""
    return _logits(spark, table_dir).select("dataset", "pos", A.argmax("z").alias("prediction"))


def mean_softmax_loss(spark: SparkSession, table_dir: str) -> DataFrame:
    """Mean cross-entropy of the built logits per data set, from logits (log-sum-exp)."""
    z = _logits(spark, table_dir)
    return z.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(A.logsumexp("z") - F.element_at("z", F.col("label") + 1)).alias("loss"),
    )


def mean_error(spark: SparkSession, table_dir: str) -> DataFrame:
    """Fraction of examples whose first-maximum prediction differs from the label."""
    z = _logits(spark, table_dir)
    return z.groupBy("dataset").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg((A.argmax("z") != F.col("label")).cast("double")).alias("error"),
    )


def _hidden_pre(spark: SparkSession, table_dir: str) -> DataFrame:
    return L.dense_product(_examples(spark, table_dir), _w1(), out_col="pre")


def relu(spark: SparkSession, table_dir: str) -> DataFrame:
    """Hidden activations relu(X·W1) for the built 784x16 layer."""
    return _hidden_pre(spark, table_dir).select("dataset", "pos", A.relu("pre").alias("h"))


def relu_mask(spark: SparkSession, table_dir: str) -> DataFrame:
    """1 where the hidden pre-activation is positive, else 0."""
    return _hidden_pre(spark, table_dir).select("dataset", "pos", A.relu_mask("pre").alias("mask"))


def minibatches(spark: SparkSession, table_dir: str, batch: int = BATCH) -> DataFrame:
    """Consecutive batches of the training examples in position order, short last batch."""
    train = _train(spark, table_dir).select("pos")
    n = train.agg(F.count(F.lit(1)).alias("n"))
    b = F.floor(F.col("pos") / batch)
    return train.crossJoin(F.broadcast(n)).select(
        "pos",
        b.cast("long").alias("batch"),
        (F.col("pos") - b * batch).cast("long").alias("offset"),
        F.least(F.lit(batch), F.col("n") - b * batch).cast("long").alias("batch_size"),
    )


def matmul_at_b(spark: SparkSession, table_dir: str) -> DataFrame:
    """Xᵀ·Y over the training examples: per pixel and class, the summed feature."""
    train = _train(spark, table_dir).select("features", A.one_hot("label", N_CLASSES).alias("y"))
    return L.partial_product_at_b(train, "features", "y", N_FEATURES, N_CLASSES)


def matrix_subtract(spark: SparkSession, table_dir: str) -> DataFrame:
    """softmax(X·W) minus the one-hot labels, per training example."""
    z = L.dense_product(_train(spark, table_dir), _w_softmax())
    return z.select("pos", A.subtract(A.softmax("z"), A.one_hot("label", N_CLASSES)).alias("e"))


def matrix_hadamard(spark: SparkSession, table_dir: str) -> DataFrame:
    """Back-propagated error (E·W2ᵀ) times the hidden relu mask, per training example."""
    w2 = _w2()
    pre = L.dense_product(_train(spark, table_dir), _w1(), out_col="pre").withColumn("h", A.relu("pre"))
    z = L.dense_product(pre, w2, in_col="h", out_col="z2")
    e = z.withColumn("e", A.subtract(A.softmax("z2"), A.one_hot("label", N_CLASSES)))
    g = L.dense_product(e, w2.T, in_col="e", out_col="g")
    return g.select("pos", A.hadamard("g", A.relu_mask("pre")).alias("d"))


def matrix_scale(spark: SparkSession, table_dir: str, s: float = 255.0) -> DataFrame:
    """Every feature multiplied by ``s``."""
    return _examples(spark, table_dir).select("dataset", "pos", A.scale("features", s).alias("values"))


def matrix_divide(spark: SparkSession, table_dir: str, s: float = 2.0) -> DataFrame:
    """Every feature divided by a non-zero ``s``; zero fails before any row is read."""
    expr = A.divide("features", s)
    return _examples(spark, table_dir).select("dataset", "pos", expr.alias("values"))


# ---------------------------------------------------------------- training

_TRAINED: dict[tuple, L.TrainResult] = {}


def _fingerprint(spark: SparkSession, table_dir: str) -> tuple:
    """Identity of the input files, so a trained model is reused only for the same data."""
    parts = []
    for name in ("digit_images", "digit_labels"):
        path = table_path(table_dir, name)
        files = spark.read.parquet(path).select(
            "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time"
        )
        digest = F.sum(F.xxhash64(*files.columns).cast("decimal(38,0)"))
        parts.append((path, *files.distinct().agg(F.count(F.lit(1)), digest).first()))
    return tuple(parts)


def _history_frame(spark: SparkSession, result: L.TrainResult) -> DataFrame:
    rows = [
        (h["epoch"], h.get("train_loss"), h.get("train_err"), h.get("test_loss"), h.get("test_err")) for h in result.history
    ]
    return spark.createDataFrame(
        rows, "epoch INT, train_loss DOUBLE, train_err DOUBLE, test_loss DOUBLE, test_err DOUBLE"
    )


def trained_softmax(
    spark: SparkSession,
    table_dir: str,
    mode: str = "sync",
    shards: int = 8,
    epochs: int = EPOCHS,
    rate: float = LR,
    batch: int = BATCH,
) -> L.TrainResult:
    key = ("softmax", mode, shards, epochs, rate, batch, _fingerprint(spark, table_dir))
    if key not in _TRAINED:
        ex = dg.pixel_examples(_images(spark, table_dir), _labels(spark, table_dir))
        model = L.SoftmaxModel(np.zeros((N_FEATURES, N_CLASSES)))
        _TRAINED[key] = L.train(ex.where(F.col("dataset") == "train"), model, epochs, rate, batch, ex, mode, shards)
    return _TRAINED[key]


def trained_mlp(
    spark: SparkSession,
    table_dir: str,
    mode: str = "sync",
    shards: int = 8,
    epochs: int = MLP_EPOCHS,
    rate: float = LR,
    batch: int = BATCH,
    hidden: int = MLP_HIDDEN,
) -> L.TrainResult:
    key = ("mlp", mode, shards, epochs, rate, batch, hidden, _fingerprint(spark, table_dir))
    if key not in _TRAINED:
        ex = dg.pixel_examples(_images(spark, table_dir), _labels(spark, table_dir))
        model = L.MlpModel(
            L.gaussian_weights(N_FEATURES, hidden, MLP_SEED), L.gaussian_weights(hidden, N_CLASSES, MLP_SEED + 1)
        )
        _TRAINED[key] = L.train(ex.where(F.col("dataset") == "train"), model, epochs, rate, batch, ex, mode, shards)
    return _TRAINED[key]


def saved_softmax(spark: SparkSession, weights_path: str) -> L.SoftmaxModel:
    """The model of a stored weights table (i, j, v); as small as the model itself."""
    theta = np.zeros((N_FEATURES, N_CLASSES))
    for r in spark.read.parquet(weights_path).select("i", "j", "v").collect():
        theta[r["i"], r["j"]] = r["v"]
    return L.SoftmaxModel(theta)


def _theta_rows(spark: SparkSession, model) -> DataFrame:
    return L.weight_rows(spark, model).select("i", "j", "v")


def softmax_epoch(spark: SparkSession, table_dir: str) -> DataFrame:
    """θ after one epoch of ordered minibatch SGD from zero (batch 100, lr 0.2)."""
    model = L.SoftmaxModel(np.zeros((N_FEATURES, N_CLASSES)))
    result = L.train(_train_pixels(spark, table_dir), model, 1, LR, BATCH)
    return _theta_rows(spark, result.model)


def _save(spark: SparkSession, job: str, weights: DataFrame, history: DataFrame | None) -> str:
    out = new_run_dir(spark, job)
    weights.write.mode("errorifexists").parquet(f"{out}/weights")
    if history is not None:
        history.write.mode("errorifexists").parquet(f"{out}/history")
    return out


def train_softmax(spark: SparkSession, table_dir: str, **settings) -> DataFrame:
    """θ after ten epochs with the shipped settings; weights and history are saved.

    ``settings`` are those of :func:`trained_softmax`, such as ``epochs``, ``rate`` and ``batch``.
    """
    result = trained_softmax(spark, table_dir, **settings)
    out = _save(spark, "train_softmax", _theta_rows(spark, result.model), _history_frame(spark, result))
    return spark.read.parquet(f"{out}/weights")


def train_softmax_averaged(spark: SparkSession, table_dir: str, shards: int = 8) -> DataFrame:
    """θ from shard-parallel SGD with per-epoch weighted model averaging."""
    result = trained_softmax(spark, table_dir, mode="averaged", shards=shards)
    return _theta_rows(spark, result.model)


def softmax_digit_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-epoch train and test loss and error of the softmax classifier."""
    result = trained_softmax(spark, table_dir)
    out = _save(spark, "softmax_digit_job", _theta_rows(spark, result.model), _history_frame(spark, result))
    return spark.read.parquet(f"{out}/history")


def softmax_predict(spark: SparkSession, table_dir: str, weights_path: str | None = None) -> DataFrame:
    """Logits X·θ and the predicted class of every example, θ from training or a stored table."""
    model = saved_softmax(spark, weights_path) if weights_path else trained_softmax(spark, table_dir).model
    return L.logits(_examples(spark, table_dir), model).select("dataset", "pos", "z", A.argmax("z").alias("prediction"))


def softmax_confusion(spark: SparkSession, table_dir: str) -> DataFrame:
    """Counts of (true class, predicted class) on the test examples."""
    model = trained_softmax(spark, table_dir).model
    test = _examples(spark, table_dir).where(F.col("dataset") == "test")
    return L.logits(test, model).groupBy("label", A.argmax("z").alias("prediction")).agg(F.count(F.lit(1)).alias("n"))


def mlp_predict(spark: SparkSession, table_dir: str) -> DataFrame:
    """Logits relu(X·W1)·W2 and the predicted class, for the built weights."""
    model = L.MlpModel(_w1(), _w2())
    return L.logits(_examples(spark, table_dir), model).select("dataset", "pos", "z", A.argmax("z").alias("prediction"))


def mlp_epoch(spark: SparkSession, table_dir: str) -> DataFrame:
    """Both layers after one epoch from the built weights (batch 100, lr 0.2)."""
    result = L.train(_train_pixels(spark, table_dir), L.MlpModel(_w1(), _w2()), 1, LR, BATCH)
    return L.weight_rows(spark, result.model)


def train_mlp(spark: SparkSession, table_dir: str, **settings) -> DataFrame:
    """The 400-unit network after 20 epochs from seeded Gaussian weights; saved with history.

    ``settings`` are those of :func:`trained_mlp`, such as ``epochs`` and ``hidden``.
    """
    result = trained_mlp(spark, table_dir, **settings)
    out = _save(spark, "train_mlp", L.weight_rows(spark, result.model), _history_frame(spark, result))
    return spark.read.parquet(f"{out}/weights")


def train_mlp_averaged(spark: SparkSession, table_dir: str, shards: int = 8) -> DataFrame:
    """The two-layer network trained shard-parallel, saved with its history.

    The training rows are cut into ``shards`` contiguous parts; every epoch each part runs
    ordered minibatch SGD from the same weights in its own task, and the weights are then
    averaged by row count. An epoch is one Spark job instead of one job per minibatch, so
    the wall time no longer grows with the number of minibatches of the whole table."""
    result = trained_mlp(spark, table_dir, mode="averaged", shards=shards)
    out = _save(spark, "train_mlp_averaged", L.weight_rows(spark, result.model), _history_frame(spark, result))
    return spark.read.parquet(f"{out}/weights")


def mlp_digit_job(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per-epoch train and test loss and error of the two-layer network."""
    result = trained_mlp(spark, table_dir)
    out = _save(spark, "mlp_digit_job", L.weight_rows(spark, result.model), _history_frame(spark, result))
    return spark.read.parquet(f"{out}/history")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states one query's result over the raw tables registered as views.

DIGIT_EXAMPLES_CTE = """
WITH img AS (
    SELECT dataset, record_no, count(*) AS n_images,
           count(*) FILTER (WHERE octet_length(pixels) = n_rows * n_cols) AS n_usable
    FROM digit_images GROUP BY dataset, record_no
), lab AS (
    SELECT dataset, record_no, count(*) AS n_labels,
           count(DISTINCT label) FILTER (WHERE label BETWEEN 0 AND 9) AS n_valid,
           min(label) FILTER (WHERE label BETWEEN 0 AND 9) AS label
    FROM digit_labels GROUP BY dataset, record_no
), ex AS (
    SELECT i.dataset, i.record_no, l.label,
           row_number() OVER (PARTITION BY i.dataset ORDER BY i.record_no) - 1 AS pos
    FROM img i JOIN lab l USING (dataset, record_no)
    WHERE i.n_usable > 0 AND l.n_valid = 1
)
"""

DIGIT_QUARANTINE_SQL = DIGIT_EXAMPLES_CTE + """
, both_sides AS (SELECT * FROM img FULL JOIN lab USING (dataset, record_no))
SELECT dataset, record_no, reason, coalesce(n_labels, 0) AS n_labels FROM (
    SELECT *, CASE WHEN n_images IS NULL THEN 'no_image'
                   WHEN n_usable = 0 THEN 'short_image'
                   WHEN n_labels IS NULL THEN 'no_label'
                   WHEN n_valid = 0 THEN 'invalid_label'
                   WHEN n_valid > 1 THEN 'conflicting_labels' END AS reason
    FROM both_sides
) WHERE reason IS NOT NULL
"""

MINIBATCHES_SQL = DIGIT_EXAMPLES_CTE + """
, tr AS (SELECT pos FROM ex WHERE dataset = 'train')
SELECT pos, pos // 100 AS batch, pos % 100 AS "offset",
       least(100, (SELECT count(*) FROM tr) - (pos // 100) * 100) AS batch_size
FROM tr
"""

ONE_HOT_SQL = DIGIT_EXAMPLES_CTE + """
SELECT pos, list_transform(range(10), lambda c: CASE WHEN c = label THEN 1.0 ELSE 0.0 END)::DOUBLE[] AS y
FROM ex WHERE dataset = 'train'
"""

NORMALIZE_PIXELS_SQL = """
WITH img AS (
    SELECT dataset, record_no, hex(arg_min(pixels, record_id)) AS hx, CAST(min(n_rows * n_cols) AS BIGINT) AS n
    FROM digit_images WHERE octet_length(pixels) = n_rows * n_cols GROUP BY dataset, record_no
)
SELECT dataset, record_no,
       list_transform(range(n), lambda k: ('0x' || substr(hx, 2 * k + 1, 2))::INTEGER / 255.0)::DOUBLE[] AS features
FROM img
"""

READ_IDX_SQL = DIGIT_EXAMPLES_CTE + """
, px AS (
    SELECT dataset, record_no, hex(arg_min(pixels, record_id)) AS hx, CAST(min(n_rows * n_cols) AS BIGINT) AS n
    FROM digit_images WHERE octet_length(pixels) = n_rows * n_cols GROUP BY dataset, record_no
)
SELECT ex.dataset, ex.pos, ex.record_no,
       list_transform(range(px.n), lambda k: ('0x' || substr(px.hx, 2 * k + 1, 2))::INTEGER / 255.0)::DOUBLE[] AS features,
       CAST(ex.label AS INTEGER) AS label
FROM ex JOIN px USING (dataset, record_no)
"""

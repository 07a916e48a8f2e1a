"""Session helpers: shared work folders, reliable checkpoints and SQL settings.

Jobs that cut lineage or write intermediate tables put them under the cluster's shared
checkpoint folder, read from ``spark.checkpoint.dir``. Only a local session without that
setting gets a private temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_OUTPUT_CONF = "lattica.output.dir"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 2 << 20
_FREE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# SQL settings the jobs rely on; all are runtime settings a running session accepts.
RECOMMENDED_SQL_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
}


def apply_sql_conf(spark: SparkSession) -> None:
    """Turn on adaptive execution, skew-join splitting and ANSI overflow checks."""
    for key, value in RECOMMENDED_SQL_CONF.items():
        spark.conf.set(key, value)


def bound_arrow_batches(spark: SparkSession, size: int = ARROW_BATCH_BYTES) -> None:
    """Cap the bytes of Arrow batches, so that one of large images or long texts stays small.

    A limit that the session already sets is kept."""
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, str(size))


@contextmanager
def freed_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete the shuffle files of queries that run inside as soon as they end.

    For jobs that store each step as a table: what they shuffled is never read again."""
    before = spark.conf.get(_FREE_SHUFFLES_CONF)
    spark.conf.set(_FREE_SHUFFLES_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES_CONF, before)


def checkpoint_root(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, set up on first use.

    ``spark.checkpoint.dir`` (or a folder already given to ``setCheckpointDir``) wins.
    A local-mode session without either gets a fresh temporary folder; a cluster session
    without one is an error, because a machine-local folder would not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder on this cluster")
        configured = tempfile.mkdtemp(prefix="lattica-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def output_root(spark: SparkSession) -> str:
    """Folder for job outputs: ``lattica.output.dir`` if set, else beside the checkpoints."""
    try:
        configured = spark.conf.get(_OUTPUT_CONF)
    except Exception:
        configured = None
    if configured:
        return configured.rstrip("/")
    return checkpoint_root(spark).rstrip("/") + "/lattica-output"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unique folder for one run of ``job`` under the output root."""
    return f"{output_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the reliable checkpoint folder and cut its lineage."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)

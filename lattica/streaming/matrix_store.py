"""Streaming matrix cell store: text lines of file versions in, current cells out.

Lines arrive in the order of their files' modification times, so a version is complete once
a line of a later time has arrived. Until then its path keeps the version before it. Each
micro-batch stages its lines and judges the versions that it completes, from all their lines
staged so far; later lines of a judged version have it judged again. The batch records, per
path, the newest of these versions and its verdict, and its cells when it is valid. Merging on
read takes the newest version of each path: it replaces all cells of older ones, or, when it is
invalid, removes the path and leaves it in the quarantine.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from lattica.context import new_run_dir
from lattica.sources.matrix_text import ParsedMatrices
from lattica.sources.tables import SCHEMAS, read_stream, stream_source_path
from lattica.streaming import store

CELL_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("modified_at", TimestampType()),
        StructField("i", LongType()),
        StructField("j", LongType()),
        StructField("v", LongType()),
    ]
)
MANIFEST_SCHEMA = StructType(
    [StructField("path", StringType()), StructField("modified_at", TimestampType()), StructField("status", StringType())]
)
MARK_SCHEMA = StructType([StructField("oldest", LongType()), StructField("newest", LongType())])


def run(spark: SparkSession, source: str, out_dir: str, ended: bool = False) -> None:
    """Bring the cell store under ``out_dir`` up to date with the lines in ``source``.

    ``ended`` says that no further lines will come, which completes the last versions too.
    Should more come after all, a later run takes them in as usual."""
    lines_path, marks_path = f"{out_dir}/lines", f"{out_dir}/marks"
    store.ensure_table(spark, lines_path, SCHEMAS["matrix_lines"])
    store.ensure_table(spark, marks_path, MARK_SCHEMA)
    store.ensure_table(spark, f"{out_dir}/cells", CELL_SCHEMA)
    store.ensure_table(spark, f"{out_dir}/manifest", MANIFEST_SCHEMA)

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.write_batch(batch, lines_path, batch_id)
        arrived = store.read_table(spark, lines_path, SCHEMAS["matrix_lines"]).where(F.col(store.BATCH_COL) == batch_id)
        times = F.unix_micros("modified_at")
        store.write_batch(arrived.agg(F.min(times).alias("oldest"), F.max(times).alias("newest")), marks_path, batch_id)
        _judge(spark, out_dir, batch_id, ended=False)

    source_df = read_stream(spark, source, "matrix_lines")
    store.run_until_caught_up(source_df, handle, f"{out_dir}/checkpoint", f"matrix_store_{uuid.uuid4().hex[:8]}")
    last = store.read_table(spark, marks_path, MARK_SCHEMA).agg(F.max(store.BATCH_COL)).first()[0]
    if ended and last is not None:
        _judge(spark, out_dir, last, ended=True)


def _judge(spark: SparkSession, out_dir: str, batch_id: int, ended: bool) -> None:
    """Record the versions that batch ``batch_id`` completes, replacing an earlier attempt.

    Only lines from the batch's own times on, and of versions open before it, are read."""
    marks = store.read_table(spark, f"{out_dir}/marks", MARK_SCHEMA, before=batch_id + 1)
    own = F.col(store.BATCH_COL) == batch_id
    oldest, before, newest = marks.agg(
        F.min(F.when(own, F.col("oldest"))), F.max(F.when(~own, F.col("newest"))), F.max("newest")
    ).first()
    first = min((t for t in (oldest, before) if t is not None), default=None)
    lines = store.read_table(spark, f"{out_dir}/lines", SCHEMAS["matrix_lines"], before=batch_id + 1)
    complete = lines.drop(store.BATCH_COL).where(F.col("modified_at") >= F.timestamp_micros(F.lit(first).cast("long")))
    if not ended:
        complete = complete.where(F.col("modified_at") < F.timestamp_micros(F.lit(newest).cast("long")))
    parsed = ParsedMatrices(complete)
    versions = parsed.versions.where("is_current")
    store.write_batch(versions.select(*MANIFEST_SCHEMA.fieldNames()), f"{out_dir}/manifest", batch_id)
    store.write_batch(parsed.cells().select(*CELL_SCHEMA.fieldNames()), f"{out_dir}/cells", batch_id)


def _latest_manifest(spark: SparkSession, out_dir: str) -> DataFrame:
    manifest = store.read_table(spark, f"{out_dir}/manifest", MANIFEST_SCHEMA)
    return store.best_rows(manifest, ["path"], ["modified_at", store.BATCH_COL], smallest=False)


def current(spark: SparkSession, out_dir: str) -> DataFrame:
    """The merged cell store: cells of each path's newest version, when it is valid."""
    latest = _latest_manifest(spark, out_dir).where(F.col("status") == "ok").select("path", store.BATCH_COL)
    cells = store.read_table(spark, f"{out_dir}/cells", CELL_SCHEMA)
    return cells.join(latest, ["path", store.BATCH_COL]).select(*CELL_SCHEMA.fieldNames())


def quarantined(spark: SparkSession, out_dir: str) -> DataFrame:
    """Paths whose newest version is invalid, with the verdict."""
    return _latest_manifest(spark, out_dir).where(F.col("status") != "ok").select("path", "modified_at", "status")


def matrix_store_stream(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stream the ``matrix_lines`` table of ``table_dir`` into a cell store and return it."""
    out = new_run_dir(spark, "matrix_store_stream")
    run(spark, stream_source_path(table_dir, "matrix_lines"), out, ended=True)
    return current(spark, out)

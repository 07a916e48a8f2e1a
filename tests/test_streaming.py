"""Streaming jobs fed in several arrival files, stopped and resumed, against batch jobs."""

from __future__ import annotations

import os
import tempfile

import pyarrow.parquet as pq

from conftest import assert_same_rows
from lattica.plans import matrices as M
from lattica.plans import photos as P
from lattica.sources.matrix_text import ParsedMatrices
from lattica.sources.tables import read_table
from lattica.streaming import matmul_requests, matrix_store, photo_gray


def _land(table_dir: str, name: str, order: str, landing: str, parts: int, first: int, last: int) -> None:
    """Copy slices ``first..last-1`` of the table, cut in ``order``, as arrival files."""
    table = pq.read_table(os.path.join(table_dir, f"{name}.parquet")).sort_by(order)
    step = max(1, -(-table.num_rows // parts))
    for k in range(first, last):
        pq.write_table(table.slice(k * step, step), os.path.join(landing, f"part-{k:03d}.parquet"))


def _resume_twice(run, table_dir, name, order):
    landing = tempfile.mkdtemp(prefix="landing-")
    out = tempfile.mkdtemp(prefix="stream-out-")
    _land(table_dir, name, order, landing, 5, 0, 2)
    run(landing, out)
    _land(table_dir, name, order, landing, 5, 2, 5)
    run(landing, out)
    return out


def test_photo_gray_stream_resumes_to_batch_result(spark, table_dir):
    out = _resume_twice(lambda src, o: photo_gray.run(spark, src, o), table_dir, "photos", "received_at")
    want = P.photo_gray_job(spark, table_dir).toPandas()
    assert_same_rows(photo_gray.current(spark, out), want)


def test_matrix_store_stream_resumes_to_batch_result(spark, table_dir):
    out = _resume_twice(lambda src, o: matrix_store.run(spark, src, o, ended=True), table_dir, "matrix_lines", "modified_at")
    want = M.matrix_ingest(spark, table_dir).toPandas()
    assert_same_rows(matrix_store.current(spark, out), want)


def test_matmul_request_stream_resumes_to_batch_result(spark, table_dir):
    parsed = ParsedMatrices(read_table(spark, table_dir, "matrix_lines"))
    out = _resume_twice(
        lambda src, o: matmul_requests.run(spark, src, o, parsed), table_dir, "matmul_requests", "requested_at"
    )
    want = M.matmul_request_job(spark, table_dir).toPandas()
    assert_same_rows(matmul_requests.current(spark, out), want)

    served = {r["request_id"]: (r["m"], r["n"]) for r in M.matmul_request_status(spark, table_dir).where("status = 'ok'").collect()}
    history = matmul_requests.history(spark, out).orderBy("requested_at", "request_id").collect()
    assert {r["request_id"]: (r["n_rows"], r["n_cols"]) for r in history} == served and len(history) == len(served)
    batches = [r["batch_id"] for r in history]
    assert batches == sorted(batches)

"""Matrix jobs against their reference SQL, on the small and the odd-row tables."""

from __future__ import annotations

from datetime import datetime

import pytest

from conftest import assert_same_rows, oracle
from lattica.plans import matrices as M
from lattica.sources.tables import SCHEMAS

CASES = [
    ("matrix_file_status", M.matrix_file_status, M.MATRIX_FILE_STATUS_SQL),
    ("matrix_ingest", M.matrix_ingest, M.MATRIX_INGEST_SQL),
    ("matrix_rows", M.matrix_rows, M.MATRIX_ROWS_SQL),
    ("matrix_revision_diff", M.matrix_revision_diff, M.MATRIX_REVISION_DIFF_SQL),
    ("matmul", M.matmul, M.MATMUL_SQL),
    ("matmul_a_bt", M.matmul_a_bt, M.MATMUL_A_BT_SQL),
    ("matmul_request_status", M.matmul_request_status, M.MATMUL_REQUEST_STATUS_SQL),
    ("matmul_request_job", M.matmul_request_job, M.MATMUL_REQUEST_JOB_SQL),
    ("write_matrix_text", M.write_matrix_text, M.WRITE_MATRIX_TEXT_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matrix_query_matches_sql(spark, table_dir, name, query, sql):
    assert_same_rows(query(spark, table_dir), oracle(table_dir, sql))


@pytest.mark.parametrize("tile", [1, 3, 64])
def test_blocked_product_equals_cell_product(spark, table_dir, tile):
    want = M.matmul(spark, table_dir).toPandas()
    assert_same_rows(M.matmul_blocked(spark, table_dir, tile=tile), want)


def test_matrix_text_round_trips(spark, table_dir):
    lines = M.write_matrix_text(spark, table_dir).toPandas().sort_values(["path", "line_no"])
    cells = M.matrix_ingest(spark, table_dir).toPandas()
    for path, group in lines.groupby("path"):
        text = "\n".join(group["text"]) + "\n"
        tokens = [int(t) for t in text.split()]
        rows, cols = tokens[:2]
        got = cells[cells.path == path].sort_values(["i", "j"])["v"].tolist()
        assert tokens[2:] == got and len(got) == rows * cols
        assert all(t.endswith(" ") for t in group["text"].iloc[1:])


def test_matrix_rows_rejects_ranges_outside_a_matrix(spark, table_dir):
    rejected = M.matrix_rows_rejected(spark, table_dir, 0, 10**9).count()
    assert rejected == M.matrix_ingest(spark, table_dir).select("path").distinct().count()
    assert M.matrix_rows(spark, table_dir, 3, 2).count() == 0


def test_quarantine_lists_paths_whose_newest_version_is_invalid(spark, tmp_path):
    old, new = datetime(2026, 1, 5), datetime(2026, 1, 6)
    versions = [("a", old, "1 1 x"), ("a", new, "1 1 4"), ("b", old, "1 1 4"), ("b", new, "2 2 1 2 3"), ("c", old, "0 1"), ("d", new, "1 2 3 y")]
    rows = [(i, path, 0, at, text) for i, (path, at, text) in enumerate(versions)]
    spark.createDataFrame(rows, SCHEMAS["matrix_lines"]).write.parquet(f"{tmp_path}/matrix_lines.parquet")
    found = {(r["path"], r["reason"]) for r in M.matrix_quarantine(spark, str(tmp_path)).collect()}
    assert found == {("b", "short"), ("c", "bad_header"), ("d", "bad_token")}

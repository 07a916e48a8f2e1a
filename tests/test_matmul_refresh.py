"""Refreshing products after their matrix files were revised."""

from __future__ import annotations

from datetime import datetime, timedelta

from conftest import assert_same_rows, oracle

from lattica.plans import matrices

START = datetime(2026, 1, 1)


def _write(spark, folder: str, files: list[tuple], requests: list[tuple]) -> str:
    lines = [(i, path, 1, START + timedelta(days=day), text) for i, (path, day, text) in enumerate(files)]
    asked = [(i, a, b, f"out/{i}", START + timedelta(days=day)) for i, (a, b, day) in enumerate(requests)]
    spark.createDataFrame(lines, "line_id long, path string, line_no long, modified_at timestamp, text string").write.parquet(
        f"{folder}/matrix_lines.parquet"
    )
    spark.createDataFrame(
        asked, "request_id long, left_path string, right_path string, output_path string, requested_at timestamp"
    ).write.parquet(f"{folder}/matmul_requests.parquet")
    return folder


def test_every_status_and_changed_cells(spark, tmp_path):
    files = [
        ("a", 0, "2 2 1 2 3 4"), ("a", 5, "2 2 1 2 3 5"),  # one value revised
        ("b", 0, "2 1 1 1"),
        ("grown", 0, "1 2 1 1"), ("grown", 5, "2 2 1 1 7 7"),
        ("broken", 0, "1 2 1 1"), ("broken", 5, "1 2 1 x"),
        ("mended", 0, "1 2 1"), ("mended", 5, "1 2 1 1"),
        ("again", 0, "1 2 1 3"), ("again", 3, "1 2 9 9"), ("again", 5, "1 2 3 1"),
    ]
    requests = [("a ", "b", 1), ("a", "b", 5), ("grown", "b", 1), ("broken", "b", 1), ("mended", "b", 1),
                ("again", "b", 2), ("again", "b", 4), ("late", "b", 1), ("a", "a", 1), ("b", "b", 1)]
    table_dir = _write(spark, str(tmp_path), files, requests)
    found = {r["request_id"]: tuple(r)[2:] for r in matrices.matmul_refresh_job(spark, table_dir, f"{tmp_path}/out").collect()}
    assert found == {
        0: ("refreshed", 2, 1, 1), 1: ("fresh", 2, 1, 0), 2: ("refreshed", 2, 1, 1), 3: ("broken", None, None, None),
        4: ("added", 1, 1, 1), 5: ("refreshed", 1, 1, 0), 6: ("refreshed", 1, 1, 1), 8: ("refreshed", 2, 2, 3),
    }
    written = spark.read.text(f"{tmp_path}/out/products")
    assert {r["path"] for r in written.select("path").distinct().collect()} == {f"out/{i}" for i in (0, 2, 4, 5, 6, 8)}
    assert {r["value"] for r in written.where("path = 'out/2'").collect()} == {"2 1", "2 ", "14 "}


def test_refresh_matches_sql(spark, table_dir):
    assert_same_rows(matrices.matmul_refresh_job(spark, table_dir), oracle(table_dir, matrices.MATMUL_REFRESH_SQL))

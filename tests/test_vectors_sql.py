"""Vector jobs against their reference SQL, on the small and the odd-row tables."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows, oracle
from lattica.plans import vectors as V
from lattica.sources.tables import SCHEMAS

CASES = [
    ("read_vector_text", V.read_vector_text, V.READ_VECTOR_TEXT_SQL),
    ("vector_value_range", V.vector_value_range, V.VECTOR_VALUE_RANGE_SQL),
    ("vector_file_status", V.vector_file_status, V.VECTOR_FILE_STATUS_SQL),
    ("prefix_sum", V.prefix_sum, V.PREFIX_SUM_SQL),
    ("stable_sort", V.stable_sort, V.STABLE_SORT_SQL),
    ("hot_vector_sort", V.hot_vector_sort, V.HOT_VECTOR_SORT_SQL),
    ("bucketize", V.bucketize, V.BUCKETIZE_SQL),
    ("vector_bucket_counts", V.vector_bucket_counts, V.VECTOR_BUCKET_COUNTS_SQL),
    ("balanced_split", V.balanced_split, V.BALANCED_SPLIT_SQL),
    ("vector_sort_job", V.vector_sort_job, V.VECTOR_SORT_JOB_SQL),
    ("vector_bucket_sort_job", V.vector_bucket_sort_job, V.VECTOR_BUCKET_SORT_JOB_SQL),
    ("split_points", V.split_points, V.SPLIT_POINTS_SQL),
    ("pivot_partition", V.pivot_partition, V.PIVOT_PARTITION_SQL),
    ("vector_add", V.vector_add, V.VECTOR_ADD_SQL),
    ("vector_dot", V.vector_dot, V.VECTOR_DOT_SQL),
    ("merge_sorted", V.merge_sorted, V.MERGE_SORTED_SQL),
    ("check_sorted", V.check_sorted, V.CHECK_SORTED_SQL),
    ("run_merge_job", V.run_merge_job, V.RUN_MERGE_JOB_SQL),
    ("write_vector_text", V.write_vector_text, V.WRITE_VECTOR_TEXT_SQL),
    ("sorted_export_job", V.sorted_export_job, V.SORTED_EXPORT_JOB_SQL),
]


@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_vector_query_matches_sql(spark, table_dir, name, query, sql):
    assert_same_rows(query(spark, table_dir), oracle(table_dir, sql))


def test_sort_values_orders_all_values(spark, table_dir):
    got = V.sort_values(spark, table_dir).toPandas().sort_values("pos")
    want = oracle(table_dir, V.SORT_VALUES_SQL).sort_values("pos")
    assert got["pos"].tolist() == list(range(len(want)))
    assert got["value"].tolist() == want["value"].tolist()


def test_approx_split_points_within_rank_error(spark, table_dir):
    values = sorted(V.read_vector_text(spark, table_dir).toPandas()["value"].tolist())
    n = len(values)
    got = {r["p"]: r["value"] for r in V.approx_split_points(spark, table_dir).collect()}
    assert sorted(got) == [1, 2, 3]
    import bisect

    for p, v in got.items():
        lo, hi = bisect.bisect_left(values, v), bisect.bisect_right(values, v) - 1
        target = (p * n) // 4
        assert lo - 0.01 * n <= target <= hi + 0.01 * n


def test_write_vector_text_round_trips(spark, table_dir):
    texts = {r["path"]: r["text"] for r in V.write_vector_text(spark, table_dir).collect()}
    values = V.read_vector_text(spark, table_dir).toPandas().sort_values(["path", "pos"])
    for path, group in values.groupby("path"):
        assert [int(t) for t in texts[path].split()] == group["value"].tolist()
        assert texts[path].endswith(" ")
    assert all(texts[p] == "" for p in set(texts) - set(values["path"]))


def test_unsorted_runs_names_the_first_descent(spark, tmp_path):
    texts = {"runs/g/1": "1 2 2 9", "runs/g/2": "5 7 6 8 1", "runs/h/1": "-4", "runs/h/2": "0 -1 x -2", "other/1": "3 2"}
    rows = [(i, path, 0, None, text) for i, (path, text) in enumerate(texts.items())]
    spark.createDataFrame(rows, SCHEMAS["vector_lines"]).write.parquet(f"{tmp_path}/vector_lines.parquet")
    found = {r["path"]: (r["group_path"], r["first_descent"]) for r in V.unsorted_runs(spark, str(tmp_path)).collect()}
    assert found == {"runs/g/2": ("runs/g", 2), "runs/h/2": ("runs/h", 1)}


def test_written_vector_files_hold_the_values(spark, tmp_path):
    rows = [(1, "a b", 0, None, "3 -1"), (2, "a b", 1, None, " 7"), (3, "none", 0, None, "x 1"), (4, "blank", 0, None, " ")]
    spark.createDataFrame(rows, SCHEMAS["vector_lines"]).write.parquet(f"{tmp_path}/vector_lines.parquet")
    texts = {r["path"]: r["text"] for r in V.write_vector_text(spark, str(tmp_path), f"{tmp_path}/out").collect()}
    assert texts == {"a b": "3 -1 7 ", "none": "", "blank": ""}
    for path, text in texts.items():
        parts = sorted((tmp_path / "out" / f"path={path}").glob("part-*"))
        assert parts and "".join(p.read_text() for p in parts).split() == text.split()

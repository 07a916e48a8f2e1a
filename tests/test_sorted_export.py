"""Sorted export: parts of equal size, their files, and the check of what was written."""

from __future__ import annotations

import glob

import pytest

from lattica.operators.ordering import longest_gaps, sorted_parts
from lattica.plans import vectors
from lattica.sources import vector_text


def _files(folder):
    """{part: values} of the text files, of which each part has exactly one."""
    found = {}
    for path in glob.glob(f"{folder}/part=*/part-*"):
        part = int(path.split("part=")[1].split("/")[0])
        assert part not in found
        with open(path) as f:
            found[part] = [int(v) for v in f.read().split(" ")[:-1]]
    return found


def test_files_hold_all_values_in_order(spark, small_dir, tmp_path):
    out = str(tmp_path / "export")
    manifest = {r["part"]: r for r in vectors.sorted_export_job(spark, small_dir, out_dir=out).collect()}
    files = _files(f"{out}/parts")
    assert {p: (r["n"], r["first"], r["last"], int(r["total"])) for p, r in manifest.items()} == {
        p: (len(v), v[0], v[-1], sum(v)) for p, v in files.items()
    }
    expected = [r["value"] for r in vectors.sort_values(spark, small_dir).orderBy("pos").collect()]
    assert [v for p in sorted(files) for v in files[p]] == expected


@pytest.mark.parametrize("values", [[], [5], [7] * 23, [2**63 - 1] * 5 + [-(2**63)] * 4, [3, 1, 3, 3, 2, 3, 3, 3, 9, -1]])
@pytest.mark.parametrize("k", [1, 4, 30])
def test_frequent_values_continue_in_the_next_part(spark, tmp_path, monkeypatch, values, k):
    monkeypatch.setattr(vector_text, "RUN_TEXT", 3)
    runs = sorted_parts(spark.createDataFrame([(v,) for v in values], "value long"), k).collect()
    found = {p: [] for p in range(k)}
    for r in sorted(runs, key=lambda r: r["start"]):
        found[r["part"]] += [r["value"]] * r["n"]
    size, longer = divmod(len(values), k)
    assert [len(found[p]) for p in range(k)] == [size + (p < longer) for p in range(k)]
    assert [v for p in range(k) for v in found[p]] == sorted(values)
    if runs:
        vector_text.write_sorted_parts(spark.createDataFrame(runs), k, str(tmp_path / "parts"))
        assert _files(tmp_path / "parts") == {p: v for p, v in found.items() if v}
        back = vector_text.written_parts(spark, str(tmp_path / "parts")).collect()
        assert {r["part"]: (r["n"], r["first"], r["last"], int(r["total"]), r["ordered"]) for r in back} == {
            p: (len(v), v[0], v[-1], sum(v), True) for p, v in found.items() if v
        }


def test_disorder_in_a_file_is_noticed(spark, tmp_path):
    (tmp_path / "part=3").mkdir()
    (tmp_path / "part=3" / "part-0.txt").write_text("1 5 4 9 ")
    assert vector_text.written_parts(spark, str(tmp_path)).first()["ordered"] is False


def test_longest_gaps(spark):
    at = {"a": [3, 50, 51, 9, 9, 20], "b": [7], "c": [-40, 100], "d": [5, 5], "e": [None]}
    table = spark.createDataFrame([(k, v) for k, vs in at.items() for v in vs], "k string, at long")
    for span in (1, 10, 1000):
        found = {r["k"]: r["longest_gap"] for r in longest_gaps(table, "k", "at", span).collect()}
        assert found == {"a": 30, "c": 140, "d": 0}

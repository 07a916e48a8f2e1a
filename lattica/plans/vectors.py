"""Vector file jobs: parsing, audit, sorting, bucketing, splitting, merging and checks.

Each public function of ``(spark, table_dir)`` reads the raw ``vector_lines`` table of
``table_dir`` and returns its result as a DataFrame. Files under ``runs/.../g#####/`` are
groups of sorted runs; ``vectors/bench/main.txt`` is the large benchmark vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattica.context import new_run_dir, reliable_checkpoint
from lattica.operators import ordering as od
from lattica.operators.numbering import global_rank, group_rank, running_total
from lattica.sources.tables import read_table
from lattica.sources.vector_text import (
    parse_vectors,
    status_of,
    tokenized_vectors,
    values_of,
    vector_file_status as _status,
    vector_text,
    write_sorted_parts,
    write_vector_files,
    written_parts,
)

BENCH_PATH = "vectors/bench/main.txt"


def _values(spark: SparkSession, table_dir: str, files=None) -> DataFrame:
    """The parsed vector table. Its tokenized lines are materialised once in the reliable
    checkpoint folder; the values are a deterministic, shuffle-free explode of them, so each
    use re-derives them instead of storing them a second time.

    ``files`` is an optional predicate on ``path``; a file is parsed from its own lines only,
    so filtering lines first is exact, and the predicate reaches the Parquet scan."""
    lines = read_table(spark, table_dir, "vector_lines")
    if files is not None:
        lines = lines.where(files)
    return parse_vectors(lines)


def _run_files():
    return F.col("path").startswith("runs/")


def _bench_file():
    return F.col("path") == BENCH_PATH


def _runs(spark: SparkSession, table_dir: str) -> DataFrame:
    return _values(spark, table_dir, _run_files()).withColumn(
        "group_path", F.regexp_extract("path", r"^(.*)/[^/]*$", 1)
    ).withColumn("run", F.regexp_extract("path", r"([^/]*)$", 1))


def read_vector_text(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Positioned values of every vector file, each cut at its first bad token. Writes the
    parsed table and a report of the files cut at a bad token; returns the parsed table."""
    tokenized = tokenized_vectors(read_table(spark, table_dir, "vector_lines"))
    out = out_dir or new_run_dir(spark, "read_vector_text")
    status_of(tokenized).where(F.col("cut_at").isNotNull()).write.mode("errorifexists").parquet(f"{out}/cut_files")
    values_of(tokenized).write.mode("errorifexists").parquet(f"{out}/values")
    return spark.read.parquet(f"{out}/values")


def vector_file_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per file: values kept, the cut and its token, line counts and the value range."""
    return _status(read_table(spark, table_dir, "vector_lines"))


def vector_value_range(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count, minimum, maximum and inclusive range size of each non-empty file."""
    return od.value_range(_values(spark, table_dir), ["path"]).select(
        "path", "n", "min_value", "max_value", "range_size"
    )


def prefix_sum(spark: SparkSession, table_dir: str) -> DataFrame:
    """Inclusive running total of each file in position order (exact 64-bit)."""
    return running_total(_values(spark, table_dir), ["path"], "pos", "value", "running").select(
        "path", "pos", "running"
    )


def sort_values(spark: SparkSession, table_dir: str) -> DataFrame:
    """All values of all files in one ascending order, duplicates kept."""
    return global_rank(_values(spark, table_dir).select("value", "path", "pos"), ["value", "path", "pos"], "pos_out").select(
        F.col("pos_out").alias("pos"), "value"
    )


def stable_sort(spark: SparkSession, table_dir: str) -> DataFrame:
    """Global sort by value where equal values keep (path, position) order."""
    src = _values(spark, table_dir).withColumnRenamed("pos", "src_pos")
    return global_rank(src, ["value", "path", "src_pos"], "pos").select("pos", "value", "path", "src_pos")


def hot_vector_sort(spark: SparkSession, table_dir: str) -> DataFrame:
    """Stable sort of the benchmark vector, whose one repeated value fills a long run.

    The range exchange splits on ``(value, src_pos)``, so the repeated value's rows spread
    over many partitions instead of landing in one."""
    src = _values(spark, table_dir, _bench_file()).select(
        F.col("pos").alias("src_pos"), "value"
    )
    return global_rank(src, ["value", "src_pos"], "pos").select("pos", "src_pos", "value")


def bucketize(spark: SparkSession, table_dir: str, k: int = 3) -> DataFrame:
    """Each value's bucket among ``k`` nearly equal-width ranges of its own file."""
    return od.bucketize(_values(spark, table_dir), ["path"], k).select("path", "pos", "value", "bucket")


def vector_bucket_counts(spark: SparkSession, table_dir: str, k: int = 1000) -> DataFrame:
    """Histogram of the benchmark vector over ``k`` ranges: count and value bounds."""
    bench = _values(spark, table_dir, _bench_file())
    return od.bucketize(bench, ["path"], k).groupBy("bucket").agg(
        F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )


def balanced_split(spark: SparkSession, table_dir: str, k: int = 4) -> DataFrame:
    """Each file's positions cut into ``k`` contiguous parts, larger parts first."""
    return od.balanced_split(_values(spark, table_dir), ["path"], k).select("path", "pos", "part")


def sorted_files(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every file sorted ascending: ``path, pos, value, src_pos``."""
    return od.sort_sequences(_values(spark, table_dir), ["path"])


def split_points(spark: SparkSession, table_dir: str, k: int = 4) -> DataFrame:
    """Exact values at fractions 1/k..(k-1)/k of each file's sorted order."""
    return od.split_points(_values(spark, table_dir), ["path"], k)


def approx_split_points(spark: SparkSession, table_dir: str, k: int = 4) -> DataFrame:
    """Approximate quantile points of all values together, from a mergeable sketch."""
    return od.approx_split_points(_values(spark, table_dir), k)


def pivot_partition(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run file partitioned around its last value, both sides in input order."""
    runs = _values(spark, table_dir, _run_files())
    return od.pivot_partition(runs, ["path"]).select("path", "new_pos", "value", "pivot_at")


def _first_two_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    runs = _runs(spark, table_dir)
    a = runs.where(F.col("run") == "run_00.txt").select("group_path", "pos", "value")
    b = runs.where(F.col("run") == "run_01.txt").select("group_path", "pos", "value")
    return od.elementwise_pairs(a, b, ["group_path"])


def vector_add(spark: SparkSession, table_dir: str) -> DataFrame:
    """Element-wise sum of run_00 and run_01 of each group over their common positions."""
    return _first_two_runs(spark, table_dir).select("group_path", "pos", (F.col("a") + F.col("b")).alias("c"))


def vector_dot(spark: SparkSession, table_dir: str) -> DataFrame:
    """Dot product of run_00 and run_01 of each group over their common positions."""
    return _first_two_runs(spark, table_dir).groupBy("group_path").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("a") * F.col("b")).alias("dot")
    )


def merge_sorted(spark: SparkSession, table_dir: str) -> DataFrame:
    """All run files merged into one order; ties go to the earlier run path, then position."""
    runs = _values(spark, table_dir, _run_files()).select(
        F.col("path").alias("run"), F.col("pos").alias("src_pos"), "value"
    )
    return global_rank(runs, ["value", "run", "src_pos"], "pos").select("pos", "value", "run", "src_pos")


def unsorted_runs(spark: SparkSession, table_dir: str) -> DataFrame:
    """Run files whose values decrease somewhere: ``path, group_path, first_descent``."""
    runs = _runs(spark, table_dir)
    return od.descents(runs.select("path", "pos", "value"), ["path"]).groupBy("path").agg(
        F.min("pos").alias("first_descent")
    ).withColumn("group_path", F.regexp_extract("path", r"^(.*)/[^/]*$", 1))


def run_merge_job(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Merge the sorted runs of each group; groups with an unsorted run are reported, not
    merged. Writes one merged vector file per group and the report."""
    runs = _runs(spark, table_dir)
    bad = unsorted_runs(spark, table_dir)
    good = runs.join(bad.select("group_path").distinct(), "group_path", "left_anti")
    merged = reliable_checkpoint(
        group_rank(
            good.select("group_path", "run", F.col("pos").alias("src_pos"), "value"),
            ["group_path"],
            ["value", "run", "src_pos"],
            "pos",
        ).select("group_path", "pos", "run", "src_pos", "value")
    )
    out = out_dir or new_run_dir(spark, "run_merge_job")
    write_vector_files(merged.select(F.col("group_path").alias("path"), "pos", "value"), f"{out}/merged")
    bad.write.mode("errorifexists").parquet(f"{out}/unsorted_runs")
    return merged


def check_sorted(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each run file against its own sorted order: pass, or the first differing index."""
    runs = _values(spark, table_dir, _run_files())
    expected = od.sort_sequences(runs, ["path"]).select("path", "pos", "value")
    mismatch = od.first_mismatch(runs, expected, ["path"])
    paths = read_table(spark, table_dir, "vector_lines").where(F.col("path").startswith("runs/")).select("path").distinct()
    return paths.join(mismatch, "path", "left").select(
        "path",
        F.when(F.col("index").isNull(), F.lit("pass")).otherwise(F.lit("mismatch")).alias("verdict"),
        F.col("index").cast("long").alias("index"),
        "expected",
        "found",
    )


def write_vector_text(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every parsed vector as one line of space-terminated integers; also written as files."""
    values = _values(spark, table_dir)
    out = out_dir or new_run_dir(spark, "write_vector_text")
    paths = read_table(spark, table_dir, "vector_lines").select("path").distinct()
    empty = paths.join(values.select("path").distinct(), "path", "left_anti")
    write_vector_files(values.unionByName(empty, allowMissingColumns=True), out)
    return paths.join(vector_text(values), "path", "left").select(
        "path", F.coalesce("text", F.lit("")).alias("text")
    )


def _verify_sorted(values: DataFrame, sorted_values: DataFrame) -> DataFrame:
    """Per path: ``ordered`` (never decreases) and ``same_values`` (same multiset)."""
    desc = od.descents(sorted_values.select("path", "pos", "value"), ["path"]).groupBy("path").agg(
        F.count(F.lit(1)).alias("n_desc")
    )
    before = values.groupBy("path", "value").agg(F.count(F.lit(1)).alias("c0"))
    after = sorted_values.groupBy("path", "value").agg(F.count(F.lit(1)).alias("c1"))
    differing = before.join(after, ["path", "value"], "full").where(
        ~F.col("c0").eqNullSafe(F.col("c1"))
    ).groupBy("path").agg(F.count(F.lit(1)).alias("n_diff"))
    paths = values.select("path").distinct()
    return (
        paths.join(desc, "path", "left")
        .join(differing, "path", "left")
        .select(
            "path",
            F.col("n_desc").isNull().alias("ordered"),
            F.col("n_diff").isNull().alias("same_values"),
        )
    )


def vector_sort_job(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Sort every file ascending, write each sorted file, and record a verdict per file."""
    values = _values(spark, table_dir)
    ordered = reliable_checkpoint(od.sort_sequences(values, ["path"]).select("path", "pos", "value"))
    out = out_dir or new_run_dir(spark, "vector_sort_job")
    write_vector_files(ordered, f"{out}/sorted")
    _verify_sorted(values, ordered).write.mode("errorifexists").parquet(f"{out}/verdicts")
    return ordered


def vector_bucket_sort_job(spark: SparkSession, table_dir: str, k: int = 10, out_dir: str | None = None) -> DataFrame:
    """Bucket sort of every file into ``k`` ranges: bucket, rank within the bucket and
    sorted position of each value; each sorted file is written out."""
    values = _values(spark, table_dir)
    bucketed = od.bucketize(values, ["path"], k)
    ranked = group_rank(bucketed.withColumnRenamed("pos", "src_pos"), ["path"], ["value", "src_pos"], "pos")
    starts = ranked.groupBy("path", "bucket").agg(F.min("pos").alias("__b0"))
    # ``ranked`` is read back from its checkpoint, so the result is deterministic without
    # being stored again.
    result = ranked.join(starts, ["path", "bucket"]).select(
        "path", "pos", "bucket", (F.col("pos") - F.col("__b0")).alias("rank_in_bucket"), "value"
    )
    out = out_dir or new_run_dir(spark, "vector_bucket_sort_job")
    write_vector_files(result.select("path", "pos", "value"), f"{out}/sorted")
    return result


def sorted_export_job(spark: SparkSession, table_dir: str, k: int = 16, out_dir: str | None = None) -> DataFrame:
    """All values of all files in one ascending order, written as ``k`` text files of equal size.

    Returns the manifest: position, count, bounds and exact sum of every part. The written
    files are read back and must agree with it."""
    runs = reliable_checkpoint(od.sorted_parts(_values(spark, table_dir), k))
    out = out_dir or new_run_dir(spark, "sorted_export_job")
    manifest = runs.groupBy("part").agg(
        F.min("start").alias("start"),
        F.sum("n").alias("n"),
        F.min("value").alias("first"),
        F.max("value").alias("last"),
        F.sum(F.col("value").cast("decimal(19,0)") * F.col("n").cast("decimal(19,0)")).cast("decimal(38,0)").alias("total"),
    )
    manifest.write.mode("errorifexists").parquet(f"{out}/manifest")
    manifest = spark.read.parquet(f"{out}/manifest")
    if manifest.isEmpty():
        return manifest
    write_sorted_parts(runs, k, f"{out}/parts")
    same = ["part", "n", "first", "last", "total"]
    good = written_parts(spark, f"{out}/parts").where("ordered").select(*same)
    bad = [r["part"] for r in manifest.select(*same).exceptAll(good).collect()]  # at most k rows
    if bad:
        raise RuntimeError(f"sorted files differ from their manifest: parts {sorted(bad)}")
    return manifest


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states one query's result over the raw tables registered as views.

PARSED_VECTORS_CTE = r"""
WITH lines AS (
    SELECT path, line_no, arg_max(text, line_id) AS text
    FROM vector_lines GROUP BY path, line_no
), arrays AS (
    SELECT path, line_no,
           list_filter(regexp_split_to_array(text, '[ \t\r\n]+'), lambda x: x <> '') AS arr
    FROM lines
), toks AS (
    SELECT path, line_no, unnest(arr) AS tok, generate_subscripts(arr, 1) AS k FROM arrays
), numbered AS (
    SELECT path, tok,
           row_number() OVER (PARTITION BY path ORDER BY line_no, k) - 1 AS t,
           regexp_full_match(tok, '[+-]?[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL AS good
    FROM toks
), cuts AS (
    SELECT path, min(t) FILTER (WHERE NOT good) AS cut FROM numbered GROUP BY path
), vals AS (
    SELECT n.path, n.t AS pos, TRY_CAST(n.tok AS BIGINT) AS value
    FROM numbered n JOIN cuts c USING (path)
    WHERE c.cut IS NULL OR n.t < c.cut
)
"""

READ_VECTOR_TEXT_SQL = PARSED_VECTORS_CTE + "SELECT path, pos, value FROM vals"

VECTOR_VALUE_RANGE_SQL = PARSED_VECTORS_CTE + """
SELECT path, count(*) AS n, min(value) AS min_value, max(value) AS max_value,
       max(value) - min(value) + 1 AS range_size
FROM vals GROUP BY path
"""

VECTOR_FILE_STATUS_SQL = PARSED_VECTORS_CTE + """
, raw AS (
    SELECT path, count(*) AS n_rows, count(DISTINCT line_no) AS n_lines FROM vector_lines GROUP BY path
), kept AS (
    SELECT path, count(*) AS n_values, min(value) AS min_value, max(value) AS max_value FROM vals GROUP BY path
), bad AS (
    SELECT c.path, c.cut, n.tok FROM cuts c JOIN numbered n ON n.path = c.path AND n.t = c.cut
)
SELECT r.path, coalesce(k.n_values, 0) AS n_values, b.cut AS cut_at, b.tok AS bad_token,
       r.n_lines, r.n_rows - r.n_lines AS dup_lines, k.min_value, k.max_value
FROM raw r LEFT JOIN kept k USING (path) LEFT JOIN bad b USING (path)
"""

PREFIX_SUM_SQL = PARSED_VECTORS_CTE + """
SELECT path, pos,
       CAST(sum(value) OVER (PARTITION BY path ORDER BY pos ROWS UNBOUNDED PRECEDING) AS BIGINT) AS running
FROM vals
"""

SORT_VALUES_SQL = PARSED_VECTORS_CTE + """
SELECT row_number() OVER (ORDER BY value) - 1 AS pos, value FROM vals
"""

SORTED_EXPORT_JOB_SQL = PARSED_VECTORS_CTE + """
, ranked AS (
    SELECT value, row_number() OVER (ORDER BY value) - 1 AS pos, count(*) OVER () AS n FROM vals
), parts AS (
    SELECT value, pos, CASE WHEN pos < (n % 16) * (n // 16 + 1) THEN pos // (n // 16 + 1)
                            ELSE n % 16 + (pos - (n % 16) * (n // 16 + 1)) // (n // 16) END AS part
    FROM ranked
)
SELECT CAST(part AS INTEGER) AS part, min(pos) AS start, count(*) AS n, min(value) AS first, max(value) AS last,
       CAST(sum(value) AS DECIMAL(38,0)) AS total
FROM parts GROUP BY part
"""

STABLE_SORT_SQL = PARSED_VECTORS_CTE + """
SELECT row_number() OVER (ORDER BY value, path, pos) - 1 AS pos, value, path, pos AS src_pos FROM vals
"""

HOT_VECTOR_SORT_SQL = PARSED_VECTORS_CTE + """
SELECT row_number() OVER (ORDER BY value, pos) - 1 AS pos, pos AS src_pos, value
FROM vals WHERE path = 'vectors/bench/main.txt'
"""


def _bucket_sql(k: int, source: str) -> str:
    return f"""
, rng AS (
    SELECT path, min(value) AS lo, (max(value) - min(value) + 1) // {k} AS q,
           (max(value) - min(value) + 1) % {k} AS rr
    FROM {source} GROUP BY path
), bucketed AS (
    SELECT v.*, CASE WHEN v.value < r.lo + r.rr * (r.q + 1) THEN (v.value - r.lo) // (r.q + 1)
                     ELSE r.rr + (v.value - (r.lo + r.rr * (r.q + 1))) // r.q END AS bucket
    FROM {source} v JOIN rng r USING (path)
)
"""


BUCKETIZE_SQL = PARSED_VECTORS_CTE + _bucket_sql(3, "vals") + "SELECT path, pos, value, bucket FROM bucketed"

VECTOR_BUCKET_COUNTS_SQL = (
    PARSED_VECTORS_CTE
    + ", bench AS (SELECT * FROM vals WHERE path = 'vectors/bench/main.txt')"
    + _bucket_sql(1000, "bench")
    + "SELECT bucket, count(*) AS n, min(value) AS lo, max(value) AS hi FROM bucketed GROUP BY bucket"
)

VECTOR_BUCKET_SORT_JOB_SQL = PARSED_VECTORS_CTE + _bucket_sql(10, "vals") + """
SELECT path, row_number() OVER (PARTITION BY path ORDER BY value, pos) - 1 AS pos, bucket,
       row_number() OVER (PARTITION BY path, bucket ORDER BY value, pos) - 1 AS rank_in_bucket, value
FROM bucketed
"""

BALANCED_SPLIT_SQL = PARSED_VECTORS_CTE + """
, sizes AS (SELECT path, count(*) // 4 AS base, count(*) % 4 AS extra FROM vals GROUP BY path)
SELECT v.path, v.pos,
       CAST(CASE WHEN v.pos < s.extra * (s.base + 1) THEN v.pos // (s.base + 1)
                 ELSE s.extra + (v.pos - s.extra * (s.base + 1)) // s.base END AS INTEGER) AS part
FROM vals v JOIN sizes s USING (path)
"""

VECTOR_SORT_JOB_SQL = PARSED_VECTORS_CTE + """
SELECT path, row_number() OVER (PARTITION BY path ORDER BY value, pos) - 1 AS pos, value FROM vals
"""

SPLIT_POINTS_SQL = PARSED_VECTORS_CTE + """
, sorted AS (SELECT path, row_number() OVER (PARTITION BY path ORDER BY value, pos) - 1 AS "at", value FROM vals),
sizes AS (SELECT path, count(*) AS n, count(*) // 4 AS base, count(*) % 4 AS extra FROM vals GROUP BY path HAVING count(*) >= 4),
targets AS (SELECT path, p, p * base + least(p, extra) AS "at" FROM sizes, range(1, 4) t(p))
SELECT t.path, CAST(t.p AS INTEGER) AS p, t."at", s.value FROM targets t JOIN sorted s USING (path, "at")
"""

PIVOT_PARTITION_SQL = PARSED_VECTORS_CTE + """
, runs AS (SELECT * FROM vals WHERE path LIKE 'runs/%'),
piv AS (SELECT path, arg_max(value, pos) AS pivot FROM runs GROUP BY path),
tagged AS (SELECT r.*, r.value <= p.pivot AS le FROM runs r JOIN piv p USING (path))
SELECT path, row_number() OVER (PARTITION BY path ORDER BY NOT le, pos) - 1 AS new_pos, value,
       count(*) FILTER (WHERE le) OVER (PARTITION BY path) - 1 AS pivot_at
FROM tagged
"""

_FIRST_TWO_RUNS_CTE = """
, runs AS (
    SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS group_path, regexp_extract(path, '[^/]*$') AS run, pos, value
    FROM vals WHERE path LIKE 'runs/%'
), pairs AS (
    SELECT a.group_path, a.pos, a.value AS a, b.value AS b
    FROM runs a JOIN runs b ON a.group_path = b.group_path AND a.pos = b.pos
    WHERE a.run = 'run_00.txt' AND b.run = 'run_01.txt'
)
"""

VECTOR_ADD_SQL = PARSED_VECTORS_CTE + _FIRST_TWO_RUNS_CTE + "SELECT group_path, pos, a + b AS c FROM pairs"

VECTOR_DOT_SQL = PARSED_VECTORS_CTE + _FIRST_TWO_RUNS_CTE + """
SELECT group_path, count(*) AS n, CAST(sum(a * b) AS BIGINT) AS dot FROM pairs GROUP BY group_path
"""

MERGE_SORTED_SQL = PARSED_VECTORS_CTE + """
SELECT row_number() OVER (ORDER BY value, path, pos) - 1 AS pos, value, path AS run, pos AS src_pos
FROM vals WHERE path LIKE 'runs/%'
"""

CHECK_SORTED_SQL = PARSED_VECTORS_CTE + """
, runs AS (SELECT * FROM vals WHERE path LIKE 'runs/%'),
expected AS (SELECT path, row_number() OVER (PARTITION BY path ORDER BY value, pos) - 1 AS pos, value FROM runs),
diff AS (
    SELECT r.path, r.pos, e.value AS expected, r.value AS found
    FROM runs r JOIN expected e USING (path, pos) WHERE r.value <> e.value
),
firsts AS (SELECT path, min(pos) AS idx FROM diff GROUP BY path),
files AS (SELECT DISTINCT path FROM vector_lines WHERE path LIKE 'runs/%')
SELECT f.path, CASE WHEN x.idx IS NULL THEN 'pass' ELSE 'mismatch' END AS verdict,
       x.idx AS "index", d.expected, d.found
FROM files f LEFT JOIN firsts x USING (path) LEFT JOIN diff d ON d.path = x.path AND d.pos = x.idx
"""

RUN_MERGE_JOB_SQL = PARSED_VECTORS_CTE + """
, runs AS (
    SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS group_path, regexp_extract(path, '[^/]*$') AS run,
           path, pos, value
    FROM vals WHERE path LIKE 'runs/%'
), descents AS (
    SELECT DISTINCT a.group_path FROM runs a JOIN runs b ON a.path = b.path AND b.pos = a.pos + 1
    WHERE b.value < a.value
)
SELECT group_path, row_number() OVER (PARTITION BY group_path ORDER BY value, run, pos) - 1 AS pos,
       run, pos AS src_pos, value
FROM runs WHERE group_path NOT IN (SELECT group_path FROM descents)
"""

WRITE_VECTOR_TEXT_SQL = PARSED_VECTORS_CTE + """
, texts AS (SELECT path, string_agg(CAST(value AS VARCHAR) || ' ', '' ORDER BY pos) AS text FROM vals GROUP BY path)
SELECT f.path, coalesce(t.text, '') AS text
FROM (SELECT DISTINCT path FROM vector_lines) f LEFT JOIN texts t USING (path)
"""

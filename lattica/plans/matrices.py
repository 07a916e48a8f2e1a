"""Matrix file jobs: ingest, audit, revisions, text output, row fetches and products.

Each public function of ``(spark, table_dir)`` reads the raw ``matrix_lines`` (and
``matmul_requests``) tables of ``table_dir`` and returns its result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lattica.context import new_run_dir, reliable_checkpoint
from lattica.operators import matrix as mx
from lattica.sources.matrix_text import ParsedMatrices, matrix_text_lines, write_matrix_files
from lattica.sources.tables import read_table, trim_spaces

PRODUCT_TILE = 128
CELL_COLUMNS = ["path", "modified_at", "i", "j", "v"]


def _lines(spark: SparkSession, table_dir: str) -> DataFrame:
    return read_table(spark, table_dir, "matrix_lines")


def _parsed(spark: SparkSession, table_dir: str) -> ParsedMatrices:
    return ParsedMatrices(_lines(spark, table_dir))


def _folder(path_col: str = "path"):
    return F.regexp_extract(F.col(path_col), r"^(.*)/[^/]*$", 1)


def _file_name(path_col: str = "path"):
    return F.regexp_extract(F.col(path_col), r"([^/]*)$", 1)


def matrix_file_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every file version with its parsed shape, token count, verdict and currency."""
    return _parsed(spark, table_dir).versions


def matrix_ingest(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """The cell store: every cell of the current version of each valid matrix file.

    Writes the store range-partitioned and sorted by ``(path, i, j)``, so Parquet row-group
    statistics let a later row-range filter skip data, and the quarantine of paths whose
    current version is invalid; returns the written store."""
    parsed = _parsed(spark, table_dir)
    out = out_dir or new_run_dir(spark, "matrix_ingest")
    parsed.versions.where(F.col("is_current") & (F.col("status") != "ok")).select(
        "path", "modified_at", F.col("status").alias("reason")
    ).write.mode("errorifexists").parquet(f"{out}/quarantine")
    (
        parsed.cells()
        .select(*CELL_COLUMNS)
        .repartitionByRange("path", "i")
        .sortWithinPartitions("path", "i", "j")
        .write.mode("errorifexists")
        .parquet(f"{out}/cells")
    )
    return spark.read.parquet(f"{out}/cells")


def matrix_quarantine(spark: SparkSession, table_dir: str) -> DataFrame:
    """Paths whose current version is invalid, with the verdict as the reason."""
    versions = _parsed(spark, table_dir).versions
    return versions.where(F.col("is_current") & (F.col("status") != "ok")).select(
        "path", "modified_at", F.col("status").alias("reason")
    )


def matrix_revision_diff(spark: SparkSession, table_dir: str) -> DataFrame:
    """New minus previous value of every cell of each path revised with an unchanged shape."""
    parsed = _parsed(spark, table_dir)
    versions = parsed.versions
    ranked = versions.withColumn(
        "__age", F.row_number().over(Window.partitionBy("path").orderBy(F.col("modified_at").desc()))
    ).where(F.col("__age") <= 2)
    pairs = (
        ranked.groupBy("path")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max_by(F.struct("modified_at", "rows", "cols", "status"), F.col("__age") == 1).alias("new"),
            F.max_by(F.struct("modified_at", "rows", "cols", "status"), F.col("__age") == 2).alias("old"),
        )
        .where(
            (F.col("n") == 2)
            & (F.col("new.status") == "ok")
            & (F.col("old.status") == "ok")
            & (F.col("new.rows") == F.col("old.rows"))
            & (F.col("new.cols") == F.col("old.cols"))
        )
    )
    chosen = versions.join(
        pairs.select("path", F.col("new.modified_at").alias("m1"), F.col("old.modified_at").alias("m0")), "path"
    ).where((F.col("modified_at") == F.col("m1")) | (F.col("modified_at") == F.col("m0")))
    cells = parsed.cells(chosen.drop("m1", "m0")).join(
        pairs.select("path", F.col("new.modified_at").alias("m1")), "path"
    )
    new = cells.where(F.col("modified_at") == F.col("m1")).select("path", "i", "j", F.col("v").alias("vn"))
    old = cells.where(F.col("modified_at") != F.col("m1")).select("path", "i", "j", F.col("v").alias("vo"))
    return new.join(old, ["path", "i", "j"]).select("path", "i", "j", (F.col("vn") - F.col("vo")).alias("d"))


def write_matrix_text(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every current valid matrix in the canonical text format, one row per output line;
    also written as one text folder per matrix under ``out_dir``."""
    lines = reliable_checkpoint(matrix_text_lines(_parsed(spark, table_dir).cells()))
    out = out_dir or new_run_dir(spark, "write_matrix_text")
    write_matrix_files(lines, out)
    return lines


def matrix_rows(spark: SparkSession, table_dir: str, first: int = 0, last: int = 0) -> DataFrame:
    """Rows ``first..last`` of every current matrix. Matrices the range does not fit are
    left out here and listed by :func:`matrix_rows_rejected`."""
    parsed = _parsed(spark, table_dir)
    versions, cells = parsed.versions, parsed.cells()
    shapes = versions.where(F.col("is_current") & (F.col("status") == "ok")).select("path", "rows")
    rows, _ = mx.fetch_rows(cells, shapes, first, last, ["path"])
    return rows.select("path", "i", "j", "v")


def matrix_rows_rejected(spark: SparkSession, table_dir: str, first: int = 0, last: int = 0) -> DataFrame:
    parsed = _parsed(spark, table_dir)
    shapes = parsed.versions.where(F.col("is_current") & (F.col("status") == "ok")).select("path", "rows")
    _, rejected = mx.fetch_rows(parsed.cells(), shapes, first, last, ["path"])
    return rejected


def _set_operands(spark: SparkSession, table_dir: str) -> tuple[DataFrame, DataFrame]:
    """Cells of A and B for every set folder whose a.txt and b.txt are valid and fit."""
    parsed = _parsed(spark, table_dir)
    versions = parsed.versions
    cells = parsed.cells().withColumn("set_path", _folder()).withColumn("__f", _file_name())
    shapes = (
        versions.where(F.col("is_current") & (F.col("status") == "ok"))
        .withColumn("set_path", _folder())
        .withColumn("__f", _file_name())
    )
    a_shape = shapes.where(F.col("__f") == "a.txt").select("set_path", F.col("rows").alias("am"), F.col("cols").alias("ak"))
    b_shape = shapes.where(F.col("__f") == "b.txt").select("set_path", F.col("rows").alias("bk"), F.col("cols").alias("bn"))
    fitting = (
        a_shape.join(b_shape, "set_path")
        .where(F.col("ak") == F.col("bk"))
        .select("set_path")
    )
    a = cells.where(F.col("__f") == "a.txt").join(fitting, "set_path", "left_semi")
    b = cells.where(F.col("__f") == "b.txt").join(fitting, "set_path", "left_semi")
    return a, b


def matmul(spark: SparkSession, table_dir: str) -> DataFrame:
    """Exact product A·B of the a.txt and b.txt matrices of every set folder."""
    a, b = _set_operands(spark, table_dir)
    return mx.matmul_blocked(a, b, ["set_path"], PRODUCT_TILE).select("set_path", "i", "j", "v")


def matmul_blocked(spark: SparkSession, table_dir: str, tile: int = 64) -> DataFrame:
    """The same products as :func:`matmul`, multiplied as dense ``tile``-square blocks."""
    a, b = _set_operands(spark, table_dir)
    return mx.matmul_blocked(a, b, ["set_path"], tile).select("set_path", "i", "j", "v")


def matmul_a_bt(spark: SparkSession, table_dir: str) -> DataFrame:
    """A·Aᵀ of every current valid a.txt matrix: every row dotted with every row."""
    lines = _lines(spark, table_dir).where(F.col("path").endswith("/a.txt") | (F.col("path") == "a.txt"))
    cells = ParsedMatrices(lines).cells()
    return mx.matmul_blocked(cells, mx.transpose(cells), ["path"], PRODUCT_TILE).select("path", "i", "j", "v")


def _requests(spark: SparkSession, table_dir: str) -> DataFrame:
    """Product requests with trimmed paths and the winner of each output path marked."""
    req = read_table(spark, table_dir, "matmul_requests").select(
        "request_id",
        trim_spaces("left_path").alias("left_path"),
        trim_spaces("right_path").alias("right_path"),
        trim_spaces("output_path").alias("output_path"),
        "requested_at",
    )
    latest = req.groupBy("output_path").agg(
        F.max(F.struct("requested_at", "request_id")).alias("__w")
    )
    return req.join(latest, "output_path").withColumn(
        "winner",
        (F.col("requested_at") == F.col("__w.requested_at")) & (F.col("request_id") == F.col("__w.request_id")),
    ).drop("__w")


def _request_status(requests: DataFrame, versions: DataFrame) -> DataFrame:
    files = versions.where("is_current").select("path", "status", "rows", "cols")
    left = files.select(
        F.col("path").alias("left_path"), F.col("status").alias("ls"), F.col("rows").alias("m"), F.col("cols").alias("k")
    )
    right = files.select(
        F.col("path").alias("right_path"), F.col("status").alias("rs"), F.col("rows").alias("k2"), F.col("cols").alias("n")
    )
    joined = requests.join(left, "left_path", "left").join(right, "right_path", "left")
    status = (
        F.when(~F.col("winner"), F.lit("superseded"))
        .when(F.col("ls").isNull() | F.col("rs").isNull(), F.lit("missing_file"))
        .when((F.col("ls") != "ok") | (F.col("rs") != "ok"), F.lit("invalid_file"))
        .when(F.col("k") != F.col("k2"), F.lit("shape_mismatch"))
        .otherwise(F.lit("ok"))
    )
    shaped = F.col("status").isin("ok", "shape_mismatch")
    return joined.withColumn("status", status).select(
        "request_id",
        "output_path",
        "left_path",
        "right_path",
        "requested_at",
        "winner",
        "status",
        F.when(shaped, F.col("m")).alias("m"),
        F.when(shaped, F.col("k")).alias("k"),
        F.when(shaped, F.col("n")).alias("n"),
    )


def matmul_request_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """Outcome of every product request: superseded, missing_file, invalid_file,
    shape_mismatch or ok, with the operand shapes where known."""
    versions = _parsed(spark, table_dir).versions
    return _request_status(_requests(spark, table_dir), versions).select(
        "request_id", "output_path", "winner", "status", "m", "k", "n"
    )


def serve_requests(requests: DataFrame, parsed: ParsedMatrices) -> DataFrame:
    """Product cells ``output_path, i, j, v`` of every servable request in ``requests``.

    ``requests`` carries trimmed paths and a ``winner`` flag. Operands are the current valid
    matrices of ``parsed``; a matrix used by several requests is joined once per request.
    """
    status = _request_status(requests, parsed.versions).where(F.col("status") == "ok")
    cells = parsed.cells().select("path", "i", "j", "v")
    a = status.select("output_path", F.col("left_path").alias("path")).join(cells, "path")
    b = status.select("output_path", F.col("right_path").alias("path")).join(cells, "path")
    return mx.matmul_blocked(a, b, ["output_path"], PRODUCT_TILE).select("output_path", "i", "j", "v")


def matmul_request_job(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Serve every winning request: exact products, written as matrix text files (one
    folder per output path) beside a status table."""
    parsed = _parsed(spark, table_dir)
    requests = _requests(spark, table_dir)
    product = reliable_checkpoint(serve_requests(requests, parsed))
    out = out_dir or new_run_dir(spark, "matmul_request_job")
    shaped = product.join(
        product.groupBy("output_path").agg(
            (F.max("i") + 1).alias("rows"), (F.max("j") + 1).alias("cols")
        ),
        "output_path",
    ).withColumnRenamed("output_path", "path")
    write_matrix_files(matrix_text_lines(shaped), f"{out}/products")
    _request_status(requests, parsed.versions).write.mode("errorifexists").parquet(f"{out}/status")
    return product


def _outdated_products(requests: DataFrame, versions: DataFrame) -> DataFrame:
    """Per request the operand versions of its old and its current product, where one exists.

    ``old`` and ``new`` hold the left and right modification times and the product's shape, or
    null. ``fresh`` tells that neither file has a version later than the request."""
    until = F.lead("modified_at").over(Window.partitionBy("path").orderBy("modified_at"))
    valid = F.when(F.col("status") == "ok", F.struct("modified_at", "rows", "cols"))
    dated = versions.select("path", "modified_at", until.alias("until"), "is_current", valid.alias("file"))

    chosen = requests
    for side in ("left", "right"):
        file = dated.select(F.col("path").alias("p"), F.col("modified_at").alias("since"), "until", "is_current", "file")
        at_request = (F.col("since") <= F.col("requested_at")) & (F.col("until").isNull() | (F.col("requested_at") < F.col("until")))
        old = requests.join(file, (F.col(f"{side}_path") == F.col("p")) & at_request).select(
            "request_id", F.col("file").alias(f"old_{side}")
        )
        new = file.where("is_current").select(
            F.col("p").alias(f"{side}_path"), F.col("since").alias(f"{side}_changed"), F.col("file").alias(f"new_{side}")
        )
        chosen = chosen.join(old, "request_id", "left").join(new, f"{side}_path", "left")

    def product(age: str):
        left, right = F.col(f"{age}_left"), F.col(f"{age}_right")
        return F.when(
            left["cols"] == right["rows"],
            F.struct(
                left["modified_at"].alias("left"), right["modified_at"].alias("right"), left["rows"].alias("rows"), right["cols"].alias("cols")
            ),
        ).alias(age)

    fresh = F.greatest("left_changed", "right_changed") <= F.col("requested_at")
    return chosen.select(
        "request_id", "output_path", "left_path", "right_path", fresh.alias("fresh"), product("old"), product("new")
    ).where("old is not null or new is not null")


def matmul_refresh_job(spark: SparkSession, table_dir: str, out_dir: str | None = None) -> DataFrame:
    """Recompute the products that revised matrix files made outdated; report every request.

    A request is ``fresh``, ``broken`` (no product any more), ``added`` (it had none before) or
    ``refreshed``. Only added and refreshed products are multiplied, and written as text."""
    parsed = _parsed(spark, table_dir)
    requests = _requests(spark, table_dir).where("winner")
    status = (
        F.when(F.col("fresh"), "fresh").when(F.col("new").isNull(), "broken").when(F.col("old").isNull(), "added").otherwise("refreshed")
    )
    judged = reliable_checkpoint(_outdated_products(requests, parsed.versions).withColumn("status", status))
    outdated = judged.where(F.col("status").isin("added", "refreshed"))
    products = outdated.select("*", F.explode(F.array(*(F.struct(F.lit(a).alias("age"), F.col(a).alias("of")) for a in ("old", "new")))).alias("p"))
    products = products.where("p.of is not null").select("request_id", "p.age", "left_path", "right_path", "p.of.*")
    operands = {
        side: products.select("request_id", "age", F.col(f"{side}_path").alias("path"), F.col(side).alias("modified_at"))
        for side in ("left", "right")
    }
    needed = operands["left"].union(operands["right"]).select("path", "modified_at").distinct()
    cells = parsed.cells(parsed.versions.join(needed, ["path", "modified_at"], "left_semi"))
    cells = cells.select("path", "modified_at", "i", "j", "v")
    a, b = (operands[side].join(cells, ["path", "modified_at"]) for side in ("left", "right"))
    values = reliable_checkpoint(mx.matmul_blocked(a, b, ["request_id", "age"], PRODUCT_TILE))

    # A cell of one product alone has a single value here.
    differs = (F.col("n") == 1) | (F.col("low") != F.col("high"))
    changed = (
        values.groupBy("request_id", "i", "j")
        .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("low"), F.max("v").alias("high"))
        .groupBy("request_id")
        .agg(F.count_if(differs).alias("changed"))
    )
    out = out_dir or new_run_dir(spark, "matmul_refresh_job")
    current = values.where("age = 'new'").join(outdated.select("request_id", F.col("output_path").alias("path"), "new.rows", "new.cols"), "request_id")
    write_matrix_files(matrix_text_lines(current), f"{out}/products")
    shape = [F.when(F.col("status") != "broken", F.col(f"new.{c}")).alias(n) for c, n in (("rows", "n_rows"), ("cols", "n_cols"))]
    n_changed = F.when(F.col("status") != "broken", F.coalesce("changed", F.lit(0).cast("long")))
    report = judged.join(changed, "request_id", "left").select("request_id", "output_path", "status", *shape, n_changed.alias("changed"))
    report.write.mode("errorifexists").parquet(f"{out}/status")
    return spark.read.parquet(f"{out}/status")


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Each constant states one query's result over the raw tables registered as views.

MATRIX_VERSIONS_CTE = r"""
WITH lines AS (
    SELECT path, modified_at, line_no, arg_max(text, line_id) AS text
    FROM matrix_lines GROUP BY path, modified_at, line_no
), arrays AS (
    SELECT path, modified_at, line_no,
           list_filter(regexp_split_to_array(text, '[ \t\r\n]+'), lambda x: x <> '') AS arr
    FROM lines
), toks AS (
    SELECT path, modified_at, line_no, unnest(arr) AS tok, generate_subscripts(arr, 1) AS k FROM arrays
), numbered AS (
    SELECT path, modified_at, tok,
           row_number() OVER (PARTITION BY path, modified_at ORDER BY line_no, k) - 1 AS t,
           regexp_full_match(tok, '[+-]?[0-9]+') AND TRY_CAST(tok AS BIGINT) IS NOT NULL AS good
    FROM toks
), summary AS (
    SELECT path, modified_at, count(*) AS n_tokens,
           max(tok) FILTER (WHERE t = 0) AS h0, bool_and(good) FILTER (WHERE t = 0) AS g0,
           max(tok) FILTER (WHERE t = 1) AS h1, bool_and(good) FILTER (WHERE t = 1) AS g1,
           min(t) FILTER (WHERE NOT good) AS bad_at
    FROM numbered GROUP BY path, modified_at
), versions AS (
    SELECT DISTINCT path, modified_at FROM matrix_lines
), shaped AS (
    SELECT v.path, v.modified_at, coalesce(s.n_tokens, 0) AS n_tokens, s.bad_at,
           CASE WHEN s.g0 AND s.g1 AND TRY_CAST(s.h0 AS BIGINT) >= 1 AND TRY_CAST(s.h1 AS BIGINT) >= 1
                THEN TRY_CAST(s.h0 AS BIGINT) END AS rows,
           CASE WHEN s.g0 AND s.g1 AND TRY_CAST(s.h0 AS BIGINT) >= 1 AND TRY_CAST(s.h1 AS BIGINT) >= 1
                THEN TRY_CAST(s.h1 AS BIGINT) END AS cols
    FROM versions v LEFT JOIN summary s USING (path, modified_at)
), status AS (
    SELECT *,
           CASE WHEN rows IS NULL THEN 'bad_header'
                WHEN bad_at IS NOT NULL AND bad_at < 2 + rows * cols THEN 'bad_token'
                WHEN n_tokens < 2 + rows * cols THEN 'short'
                ELSE 'ok' END AS status,
           modified_at = max(modified_at) OVER (PARTITION BY path) AS is_current
    FROM shaped
), cells AS (
    SELECT n.path, n.modified_at, (n.t - 2) // s.cols AS i, (n.t - 2) % s.cols AS j,
           TRY_CAST(n.tok AS BIGINT) AS v, s.rows, s.cols
    FROM numbered n JOIN status s USING (path, modified_at)
    WHERE s.status = 'ok' AND s.is_current AND n.t >= 2 AND n.t < 2 + s.rows * s.cols
)
"""

MATRIX_FILE_STATUS_SQL = MATRIX_VERSIONS_CTE + """
SELECT path, modified_at, rows, cols, n_tokens, status,
       CASE WHEN status = 'ok' AND n_tokens > 2 + rows * cols THEN n_tokens - 2 - rows * cols ELSE 0 END AS extra,
       is_current
FROM status
"""

MATRIX_INGEST_SQL = MATRIX_VERSIONS_CTE + "SELECT path, modified_at, i, j, v FROM cells"

MATRIX_ROWS_SQL = MATRIX_VERSIONS_CTE + "SELECT path, i, j, v FROM cells WHERE i BETWEEN 0 AND 0"

_SETS_CTE = """
, sets AS (
    SELECT regexp_extract(path, '^(.*)/[^/]*$', 1) AS set_path, regexp_extract(path, '[^/]*$') AS f, *
    FROM cells
)
"""

MATMUL_SQL = MATRIX_VERSIONS_CTE + _SETS_CTE + """
SELECT a.set_path, a.i, b.j, CAST(sum(a.v * b.v) AS BIGINT) AS v
FROM sets a JOIN sets b ON a.set_path = b.set_path AND a.j = b.i
WHERE a.f = 'a.txt' AND b.f = 'b.txt' AND a.cols = b.rows
GROUP BY a.set_path, a.i, b.j
"""

MATMUL_A_BT_SQL = MATRIX_VERSIONS_CTE + _SETS_CTE + """
SELECT a.path, a.i, b.i AS j, CAST(sum(a.v * b.v) AS BIGINT) AS v
FROM sets a JOIN sets b ON a.path = b.path AND a.j = b.j
WHERE a.f = 'a.txt'
GROUP BY a.path, a.i, b.i
"""

MATRIX_REVISION_DIFF_SQL = MATRIX_VERSIONS_CTE + """
, ranked AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY modified_at DESC) AS age FROM status
), pairs AS (
    SELECT n.path, n.modified_at AS m1, o.modified_at AS m0, n.cols
    FROM ranked n JOIN ranked o ON n.path = o.path AND n.age = 1 AND o.age = 2
    WHERE n.status = 'ok' AND o.status = 'ok' AND n.rows = o.rows AND n.cols = o.cols
), vcells AS (
    SELECT n.path, n.modified_at, (n.t - 2) // p.cols AS i, (n.t - 2) % p.cols AS j, TRY_CAST(n.tok AS BIGINT) AS v
    FROM numbered n JOIN pairs p ON n.path = p.path AND (n.modified_at = p.m1 OR n.modified_at = p.m0)
    JOIN status s ON s.path = n.path AND s.modified_at = n.modified_at
    WHERE n.t >= 2 AND n.t < 2 + s.rows * s.cols
)
SELECT a.path, a.i, a.j, a.v - b.v AS d
FROM vcells a JOIN pairs p ON a.path = p.path AND a.modified_at = p.m1
JOIN vcells b ON b.path = a.path AND b.modified_at = p.m0 AND b.i = a.i AND b.j = a.j
"""

MATMUL_REQUEST_STATUS_SQL = MATRIX_VERSIONS_CTE + """
, req AS (
    SELECT request_id, trim(left_path) AS lp, trim(right_path) AS rp, trim(output_path) AS op, requested_at
    FROM matmul_requests
), win AS (
    SELECT *, row_number() OVER (PARTITION BY op ORDER BY requested_at DESC, request_id DESC) = 1 AS winner FROM req
), cur AS (SELECT * FROM status WHERE is_current)
SELECT w.request_id, w.op AS output_path, w.winner,
       CASE WHEN NOT w.winner THEN 'superseded'
            WHEN a.path IS NULL OR b.path IS NULL THEN 'missing_file'
            WHEN a.status <> 'ok' OR b.status <> 'ok' THEN 'invalid_file'
            WHEN a.cols <> b.rows THEN 'shape_mismatch' ELSE 'ok' END AS status,
       CASE WHEN w.winner AND a.status = 'ok' AND b.status = 'ok' THEN a.rows END AS m,
       CASE WHEN w.winner AND a.status = 'ok' AND b.status = 'ok' THEN a.cols END AS k,
       CASE WHEN w.winner AND a.status = 'ok' AND b.status = 'ok' THEN b.cols END AS n
FROM win w LEFT JOIN cur a ON a.path = w.lp LEFT JOIN cur b ON b.path = w.rp
"""

MATMUL_REQUEST_JOB_SQL = MATRIX_VERSIONS_CTE + """
, req AS (
    SELECT request_id, trim(left_path) AS lp, trim(right_path) AS rp, trim(output_path) AS op, requested_at
    FROM matmul_requests
), win AS (
    SELECT * FROM req QUALIFY row_number() OVER (PARTITION BY op ORDER BY requested_at DESC, request_id DESC) = 1
), served AS (
    SELECT w.op FROM win w
    JOIN status a ON a.path = w.lp AND a.is_current AND a.status = 'ok'
    JOIN status b ON b.path = w.rp AND b.is_current AND b.status = 'ok'
    WHERE a.cols = b.rows
)
SELECT s.op AS output_path, a.i, b.j, CAST(sum(a.v * b.v) AS BIGINT) AS v
FROM served s JOIN win w ON w.op = s.op
JOIN cells a ON a.path = w.lp JOIN cells b ON b.path = w.rp AND a.j = b.i
GROUP BY s.op, a.i, b.j
"""

WRITE_MATRIX_TEXT_SQL = MATRIX_VERSIONS_CTE + """
SELECT path, CAST(0 AS BIGINT) AS line_no, CAST(rows AS VARCHAR) || ' ' || CAST(cols AS VARCHAR) AS text
FROM status WHERE is_current AND status = 'ok'
UNION ALL
SELECT path, i + 1 AS line_no, string_agg(CAST(v AS VARCHAR) || ' ', '' ORDER BY j) AS text
FROM cells GROUP BY path, i
"""

# Every version with the time the next one replaced it; the product of two versions where they fit.
MATMUL_REFRESH_SQL = MATRIX_VERSIONS_CTE + """
, req AS (
    SELECT request_id, trim(left_path) AS lp, trim(right_path) AS rp, trim(output_path) AS op, requested_at
    FROM matmul_requests
    QUALIFY row_number() OVER (PARTITION BY trim(output_path) ORDER BY requested_at DESC, request_id DESC) = 1
), picked AS (
    SELECT r.*, (SELECT max(modified_at) FROM status WHERE path = lp AND modified_at <= requested_at) AS l0,
           (SELECT max(modified_at) FROM status WHERE path = rp AND modified_at <= requested_at) AS r0,
           (SELECT max(modified_at) FROM status WHERE path = lp) AS l1,
           (SELECT max(modified_at) FROM status WHERE path = rp) AS r1
    FROM req r
), products AS (
    SELECT p.request_id, g.age, a.path AS lp, a.modified_at AS lm, b.path AS rp, b.modified_at AS rm, a.rows, b.cols
    FROM picked p, (VALUES (0), (1)) g(age)
    JOIN status a ON a.path = p.lp AND a.modified_at = CASE g.age WHEN 0 THEN p.l0 ELSE p.l1 END AND a.status = 'ok'
    JOIN status b ON b.path = p.rp AND b.modified_at = CASE g.age WHEN 0 THEN p.r0 ELSE p.r1 END AND b.status = 'ok'
    WHERE a.cols = b.rows
), every_cell AS (
    SELECT n.path, n.modified_at, (n.t - 2) // s.cols AS i, (n.t - 2) % s.cols AS j, TRY_CAST(n.tok AS BIGINT) AS v
    FROM numbered n JOIN status s USING (path, modified_at)
    WHERE s.status = 'ok' AND n.t >= 2 AND n.t < 2 + s.rows * s.cols
), results AS (
    SELECT p.request_id, p.age, a.i, b.j, sum(a.v * b.v) AS v
    FROM products p JOIN every_cell a ON a.path = p.lp AND a.modified_at = p.lm
    JOIN every_cell b ON b.path = p.rp AND b.modified_at = p.rm AND b.i = a.j
    GROUP BY ALL
), changes AS (
    SELECT coalesce(o.request_id, n.request_id) AS request_id, count(*) FILTER (WHERE o.v IS DISTINCT FROM n.v) AS changed
    FROM (SELECT * FROM results WHERE age = 0) o FULL JOIN (SELECT * FROM results WHERE age = 1) n
      ON o.request_id = n.request_id AND o.i = n.i AND o.j = n.j
    GROUP BY 1
), judged AS (
    SELECT p.request_id, p.op, o.request_id IS NOT NULL AS had, n.rows, n.cols,
           CASE WHEN p.l1 <= p.requested_at AND p.r1 <= p.requested_at THEN 'fresh'
                WHEN n.request_id IS NULL THEN 'broken'
                WHEN o.request_id IS NULL THEN 'added' ELSE 'refreshed' END AS status
    FROM picked p LEFT JOIN (SELECT * FROM products WHERE age = 0) o USING (request_id)
    LEFT JOIN (SELECT * FROM products WHERE age = 1) n USING (request_id)
    WHERE o.request_id IS NOT NULL OR n.request_id IS NOT NULL
)
SELECT request_id, op AS output_path, status, rows AS n_rows, cols AS n_cols,
       CASE WHEN status <> 'broken' THEN changed END AS changed
FROM judged JOIN changes USING (request_id)
"""

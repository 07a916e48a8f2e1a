"""Integer matrix files stored as text lines: versions, validation, cells and writing.

File format: two integers ``rows cols``, then ``rows*cols`` integers in row-major order, all
separated by any white space; line breaks carry no meaning and tokens after the last needed
one are ignored. A version is the lines of one ``(path, modified_at)``; the current version of
a path is its newest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lattica.context import reliable_checkpoint
from lattica.sources.text_tokens import dedupe_lines, explode_tokens, first_bad_tokens, tokenize_lines

VERSION_KEYS = ["path", "modified_at"]


def _tokenized(matrix_lines: DataFrame) -> DataFrame:
    lines = dedupe_lines(matrix_lines, ["path", "modified_at", "line_no"])
    return tokenize_lines(lines, VERSION_KEYS)


def _header_token(index: int):
    inside = (F.col("tok_offset") <= index) & (F.col("tok_offset") + F.col("n_tok") > index)
    return F.when(inside, F.element_at("toks", (F.lit(index + 1) - F.col("tok_offset")).cast("int")))


def tokenized_versions(matrix_lines: DataFrame) -> DataFrame:
    """Deduplicated, tokenised lines with token offsets, materialised once in the reliable
    checkpoint folder so that versions and cells are derived from one parse."""
    return reliable_checkpoint(_tokenized(matrix_lines))


def file_versions(matrix_lines: DataFrame, tokenized: DataFrame | None = None) -> DataFrame:
    """One row per version: ``rows, cols, n_tokens, status, extra, is_current``.

    ``status`` is checked in order: ``bad_header`` (fewer than two tokens, or rows or cols
    not an integer >= 1), ``bad_token`` (a non-integer among the needed tokens),
    ``short`` (too few tokens), else ``ok``.
    """
    tokenized = tokenized if tokenized is not None else _tokenized(matrix_lines)
    summary = tokenized.groupBy(*VERSION_KEYS).agg(
        F.sum("n_tok").alias("n_tokens"),
        F.max(_header_token(0)).alias("h0"),
        F.max(_header_token(1)).alias("h1"),
    )
    bad = first_bad_tokens(tokenized, VERSION_KEYS).select(*VERSION_KEYS, "bad_at")
    r = F.col("h0").try_cast("long")
    c = F.col("h1").try_cast("long")
    header_ok = (F.col("n_tokens") >= 2) & F.col("h0").rlike("^[+-]?[0-9]+$") & F.col("h1").rlike(
        "^[+-]?[0-9]+$"
    ) & (r >= 1) & (c >= 1)
    needed = F.try_add(F.lit(2).cast("long"), F.try_multiply(r, c))
    status = (
        F.when(~F.coalesce(header_ok, F.lit(False)), F.lit("bad_header"))
        .when(F.col("bad_at").isNotNull() & (needed.isNull() | (F.col("bad_at") < needed)), F.lit("bad_token"))
        .when(needed.isNull() | (F.col("n_tokens") < needed), F.lit("short"))
        .otherwise(F.lit("ok"))
    )
    newest = Window.partitionBy("path")
    return (
        summary.join(bad, VERSION_KEYS, "left")
        .withColumn("status", status)
        .select(
            *VERSION_KEYS,
            F.when(header_ok, r).alias("rows"),
            F.when(header_ok, c).alias("cols"),
            F.col("n_tokens").cast("long").alias("n_tokens"),
            "status",
            F.when((F.col("status") == "ok") & (F.col("n_tokens") > needed), F.col("n_tokens") - needed)
            .otherwise(F.lit(0))
            .cast("long")
            .alias("extra"),
            (F.col("modified_at") == F.max("modified_at").over(newest)).alias("is_current"),
        )
    )


def version_cells(matrix_lines: DataFrame, versions: DataFrame, tokenized: DataFrame | None = None) -> DataFrame:
    """``path, modified_at, i, j, v`` for every valid version listed in ``versions``."""
    tokenized = tokenized if tokenized is not None else _tokenized(matrix_lines)
    chosen = versions.where(F.col("status") == "ok").select(*VERSION_KEYS, "rows", "cols")
    limited = tokenized.join(chosen, VERSION_KEYS).withColumn(
        "__limit", F.lit(2) + F.col("rows") * F.col("cols")
    )
    cells = explode_tokens(limited, "__limit").where(F.col("t") >= 2)
    return cells.select(
        *VERSION_KEYS,
        F.floor((F.col("t") - 2) / F.col("cols")).cast("long").alias("i"),
        F.pmod(F.col("t") - 2, F.col("cols")).cast("long").alias("j"),
        F.col("token").cast("long").alias("v"),
        "rows",
        "cols",
    )


class ParsedMatrices:
    """One parse of a ``matrix_lines`` table: versions and the current cell store.

    The tokenised lines and the small version table are materialised once; every query
    built on this object reads them instead of re-planning the parse."""

    def __init__(self, matrix_lines: DataFrame):
        self.lines = matrix_lines
        self.tokenized = tokenized_versions(matrix_lines)
        self.versions = reliable_checkpoint(file_versions(matrix_lines, self.tokenized))

    def cells(self, versions: DataFrame | None = None) -> DataFrame:
        chosen = self.versions.where("is_current") if versions is None else versions
        return version_cells(self.lines, chosen, self.tokenized)


def matrix_text_lines(cells: DataFrame) -> DataFrame:
    """``path, line_no, text``: line 0 is ``rows cols``, line r+1 holds row r, each value
    followed by one space. Needs ``rows`` and ``cols`` beside each cell."""
    header = cells.select("path", "rows", "cols").distinct().select(
        "path",
        F.lit(0).cast("long").alias("line_no"),
        F.concat_ws(" ", F.col("rows").cast("string"), F.col("cols").cast("string")).alias("text"),
    )
    body = (
        cells.groupBy("path", "i")
        .agg(F.sort_array(F.collect_list(F.struct("j", "v"))).alias("__jv"))
        .select(
            "path",
            (F.col("i") + 1).cast("long").alias("line_no"),
            F.concat(F.array_join(F.transform("__jv", lambda s: s["v"].cast("string")), " "), F.lit(" ")).alias("text"),
        )
    )
    return header.unionByName(body)


def write_matrix_files(lines: DataFrame, out_dir: str) -> None:
    """Write each matrix as text under ``out_dir/path=<path>/``, lines in order.

    Writing costs about one file per path and task whatever the bytes, so the range
    exchange keeps the session's partition count instead of a few merged writing tasks."""
    n = int(lines.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        lines.repartitionByRange(n, "path", "line_no")
        .sortWithinPartitions("path", "line_no")
        .select("path", "text")
        .write.mode("errorifexists")
        .partitionBy("path")
        .text(out_dir)
    )

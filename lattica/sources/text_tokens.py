"""Whitespace-token files stored as one row per text line.

A file is the lines of one key (a path, or a path and a version time) in line order. The
files are never gathered into one row: each line is split into tokens where it lies, the
global token number of a line's first token comes from a skew-safe running count, and only
small per-file summaries (first bad token, header) are aggregated.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lattica.operators.numbering import exclusive_prefix

# White space that separates tokens: space, tab, carriage return and line feed.
WHITESPACE = "[ \\t\\r\\n]+"
# An optionally signed run of ASCII digits; fitting in 64 bits is checked by the cast.
INTEGER_TOKEN = "^[+-]?[0-9]+$"


def is_integer_token(token: Column) -> Column:
    """True when ``token`` is an optionally signed decimal integer that fits in 64 bits."""
    return token.rlike(INTEGER_TOKEN) & token.try_cast("long").isNotNull()


LINE_BLOCK = 4096
BLOCK_COL = "line_block"


def dedupe_lines(lines: DataFrame, line_keys: Sequence[str], order_col: str = "line_no") -> DataFrame:
    """One row per ``line_keys``: the text of the largest ``line_id``.

    Lines are hash-partitioned once on the file key and a block of ``LINE_BLOCK`` line
    numbers (``line_block``); the deduplication, the token offsets and the running count
    inside each block all reuse that partitioning, so the line table is shuffled once and a
    single large file still spreads over many tasks."""
    file_keys = [k for k in line_keys if k != order_col]
    blocked = lines.withColumn(BLOCK_COL, F.floor(F.col(order_col) / F.lit(LINE_BLOCK))).repartition(
        *file_keys, BLOCK_COL
    )
    return blocked.groupBy(*file_keys, BLOCK_COL, order_col).agg(
        F.max_by("text", "line_id").alias("text"),
        F.count(F.lit(1)).alias("n_copies"),
    )


def tokenize_lines(lines: DataFrame, file_keys: Sequence[str], order_col: str = "line_no") -> DataFrame:
    """Add ``toks`` (non-empty tokens), ``n_tok``, ``first_bad`` (1-based index of the first
    non-integer token in the line, 0 if none) and ``tok_offset`` (tokens in earlier lines)."""
    toks = F.filter(F.split(F.col("text"), WHITESPACE), lambda s: s != F.lit(""))
    tokenized = (
        lines.withColumn("toks", toks)
        .withColumn("n_tok", F.size("toks").cast("long"))
        .withColumn(
            "first_bad",
            F.array_position(F.transform("toks", lambda s: is_integer_token(s)), F.lit(False)).cast("long"),
        )
    )
    block = BLOCK_COL if BLOCK_COL in lines.columns else None
    return exclusive_prefix(tokenized, file_keys, order_col, "n_tok", "tok_offset", LINE_BLOCK, block)


def first_bad_tokens(tokenized: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Per file: ``bad_at`` (global 0-based index of the first bad token) and ``bad_token``."""
    bad = tokenized.where(F.col("first_bad") > 0).select(
        *file_keys,
        (F.col("tok_offset") + F.col("first_bad") - 1).alias("bad_at"),
        F.element_at("toks", F.col("first_bad").cast("int")).alias("bad_token"),
    )
    return bad.groupBy(*file_keys).agg(
        F.min("bad_at").alias("bad_at"), F.min_by("bad_token", "bad_at").alias("bad_token")
    )


def explode_tokens(tokenized: DataFrame, limit_col: str | None = None) -> DataFrame:
    """One row per token: ``t`` (global token index in its file) and ``token``.

    With ``limit_col``, only tokens with ``t < limit_col`` are produced, and lines wholly
    past the limit produce nothing.
    """
    df = tokenized
    if limit_col is not None:
        keep = F.least(F.col("n_tok"), F.col(limit_col) - F.col("tok_offset"))
        # The length is clamped at 0 too: the optimiser may evaluate it before the filter.
        df = df.where(keep > 0).withColumn("toks", F.slice("toks", 1, F.greatest(keep, F.lit(0)).cast("int")))
    return df.select(
        "*", F.posexplode("toks").alias("k", "token")
    ).withColumn("t", F.col("tok_offset") + F.col("k")).drop("toks", "k")

"""Integer vector files stored as text lines: parsing, audit and writing.

A file is all lines of one path in ``line_no`` order; a line delivered twice counts once.
Values are the integer tokens before the file's first bad token.
"""

from __future__ import annotations

from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lattica.context import reliable_checkpoint
from lattica.sources.text_tokens import dedupe_lines, explode_tokens, first_bad_tokens, tokenize_lines

FILE_KEYS = ["path"]


def tokenized_vectors(vector_lines: DataFrame) -> DataFrame:
    """The distinct lines of every file with their tokens, token offsets and copy counts.

    The line table is shuffled and tokenized once and the result is materialised in the
    reliable checkpoint folder, so the parse, the first-bad-token search and the audit all
    read it instead of each re-reading and re-shuffling the raw lines."""
    lines = dedupe_lines(vector_lines, ["path", "line_no"])
    return reliable_checkpoint(tokenize_lines(lines, FILE_KEYS))


def values_of(tokenized: DataFrame) -> DataFrame:
    """``path, pos, value`` from :func:`tokenized_vectors`: tokens before each file's first
    bad token, ``pos`` 0-based in file order."""
    bad = first_bad_tokens(tokenized, FILE_KEYS)
    limited = tokenized.join(bad.select("path", "bad_at"), FILE_KEYS, "left").withColumn(
        "__limit", F.coalesce(F.col("bad_at"), F.col("tok_offset") + F.col("n_tok"))
    )
    return explode_tokens(limited, "__limit").select(
        "path", F.col("t").alias("pos"), F.col("token").cast("long").alias("value")
    )


def parse_vectors(vector_lines: DataFrame) -> DataFrame:
    """``path, pos, value``: the kept values of every file, ``pos`` 0-based in file order."""
    return values_of(tokenized_vectors(vector_lines))


def status_of(tokenized: DataFrame) -> DataFrame:
    """One row per path from :func:`tokenized_vectors`: values kept, where and by which
    token the file was cut, line counts, twice-delivered lines, and the kept value range."""
    lines = tokenized.groupBy("path").agg(
        F.sum("n_copies").alias("n_rows"), F.count(F.lit(1)).alias("n_lines")
    )
    bad = first_bad_tokens(tokenized, FILE_KEYS)
    values = values_of(tokenized).groupBy("path").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return (
        lines.join(bad, FILE_KEYS, "left")
        .join(values, FILE_KEYS, "left")
        .select(
            "path",
            F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
            F.col("bad_at").cast("long").alias("cut_at"),
            "bad_token",
            F.col("n_lines").cast("long").alias("n_lines"),
            (F.col("n_rows") - F.col("n_lines")).cast("long").alias("dup_lines"),
            "min_value",
            "max_value",
        )
    )


def vector_file_status(vector_lines: DataFrame) -> DataFrame:
    """One row per path: the audit of :func:`status_of` over the raw line table."""
    return status_of(tokenized_vectors(vector_lines))


def vector_text(values: DataFrame, chunk: int = 4096) -> DataFrame:
    """``path, text``: each vector as one line, every value followed by a space.

    Values are joined in chunks of ``chunk`` positions first, so no single aggregation
    buffer ever holds more than a chunk of loose values plus the chunk strings of a file.
    """
    chunks = (
        values.withColumn("__c", F.floor(F.col("pos") / F.lit(chunk)))
        .groupBy("path", "__c")
        .agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("__pv"))
        .select(
            "path",
            "__c",
            F.concat(F.array_join(F.transform("__pv", lambda s: s["value"].cast("string")), " "), F.lit(" ")).alias(
                "__txt"
            ),
        )
    )
    return chunks.groupBy("path").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("__c", "__txt"))), lambda s: s["__txt"]), "").alias(
            "text"
        )
    )


def write_vector_files(values: DataFrame, out_dir: str, num_partitions: int | None = None) -> None:
    """Write each vector as text under ``out_dir/path=<path>/``: values in ``pos`` order,
    each followed by one space. The part files of a folder, concatenated in name order,
    are the file; no task ever holds a whole file. A row without a value stands for a vector
    that has none; its file holds a single space.

    The write costs about one file open and commit per path and task, whatever the bytes,
    so the range exchange keeps the session's partition count (``num_partitions`` if given)
    rather than letting adaptive execution merge small ranges into a few writing tasks."""
    n = num_partitions or int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = values.repartitionByRange(n, "path", "pos")
    (
        ranged
        .sortWithinPartitions("path", "pos")
        .select("path", F.col("value").cast("string").alias("value"))
        .write.mode("errorifexists")
        .partitionBy("path")
        .option("lineSep", " ")
        .text(out_dir)
    )


RUN_TEXT = 1 << 16  # equal values written as one piece of text at most


def write_sorted_parts(runs: DataFrame, k: int, out_dir: str) -> None:
    """Write runs of equal values (part, value, start, n) as one text file per part, in
    ``out_dir/part=<part>/``: values in order, each followed by one space."""
    pieces = runs.select(
        "part", "value", F.col("start") + F.col("n"), F.explode(F.sequence("start", F.col("start") + F.col("n") - 1, F.lit(RUN_TEXT)))
    ).toDF("part", "value", "end", "at")
    times = F.least(F.col("end") - F.col("at"), F.lit(RUN_TEXT)).cast("int")
    text = F.rtrim(F.repeat(F.concat(F.col("value").cast("string"), F.lit(" ")), times))
    (
        pieces.repartitionById(k, F.col("part").cast("int"))
        .sortWithinPartitions("part", "at")
        .select("part", text.alias("text"))
        .write.mode("errorifexists")
        .partitionBy("part")
        .option("lineSep", " ")
        .text(out_dir)
    )


def _ends_of_batches(batches):
    """Per batch and stretch of one file: its count, sum, first and last value, and order."""
    for number, batch in enumerate(batches):
        part, block, values = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
        cuts = np.flatnonzero((part[1:] != part[:-1]) | (block[1:] != block[:-1])) + 1
        rows = []
        for a, b in zip([0, *cuts], [*cuts, len(values)]):
            if a == b:
                continue
            v = values[a:b]
            total = (int((v >> 32).sum()) << 32) + int((v & 0xFFFFFFFF).sum())
            rows.append((int(part[a]), int(block[a]), number, b - a, int(v[0]), int(v[-1]), Decimal(total), bool((v[1:] >= v[:-1]).all())))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _ENDS_TYPES)] if rows else [pa.array([], t) for t in _ENDS_TYPES], _ENDS_NAMES)


_ENDS_NAMES = ["part", "block", "batch", "n", "first", "last", "total", "ordered"]
_ENDS_TYPES = [pa.int32(), *[pa.int64()] * 5, pa.decimal128(38, 0), pa.bool_()]


def written_parts(spark: SparkSession, out_dir: str) -> DataFrame:
    """``part, n, first, last, total, ordered`` of the files of :func:`write_sorted_parts`, read back."""
    files = spark.read.schema("value string, part int").option("lineSep", " ").text(out_dir)
    stretches = files.select("part", F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("long")).mapInArrow(
        _ends_of_batches,
        "part int, block long, batch long, n long, first long, last long, total decimal(38,0), ordered boolean",
    )
    before = F.lag("last").over(Window.partitionBy("part").orderBy("block", "batch"))
    return (
        stretches.withColumn("ordered", F.col("ordered") & (F.col("first") >= F.coalesce(before, "first")))
        .groupBy("part")
        .agg(
            F.sum("n").alias("n"),
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("total").cast("decimal(38,0)").alias("total"),
            F.bool_and("ordered").alias("ordered"),
        )
    )

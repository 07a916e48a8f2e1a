"""Removes passages that the corpus has had before, wherever they start in a line.

Texts are cut at newlines and sentence ends. Two kinds of windows are hashed: three
neighbouring lines, and from every sentence on the shortest run of sentences with
``PASSAGE_CHARS`` characters, so that short common sentences stay. A window found again,
later in the document or in one with a higher id, marks its sentences; marked sentences go,
and overlapping windows merge. Each removed sentence has an equal one that stays: following
a sentence to the first place of its window leads strictly backwards.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lattica.context import new_run_dir
from lattica.llm.text import SPACES, read_table, stored, whole_text, with_own_columns

WINDOW_LINES = 3
PASSAGE_CHARS = 100
SENTENCE_END = re.compile(r"""[.!?…]["'”’»)\]]*[ \t\r\f\v]+|[。！？]+""")


def sentences(line: str) -> list[str]:
    """The sentences of a line with the white space after them; joined they give the line."""
    ends = [m.end() for m in SENTENCE_END.finditer(line)]
    return [line[a:b] for a, b in zip([0, *ends], [*ends, len(line)])]


def windows(text: str, size: int = WINDOW_LINES) -> Iterator[tuple[int, int, bytes]]:
    """(start, end, hash) of the windows of a text, as places among its sentences.

    Sentences count without surrounding white space, and blank ones are skipped, so that a
    passage is found again under other spacing.
    """
    lines = [[x for s in sentences(line) if (x := s.strip(SPACES))] for line in text.split("\n")]
    starts = list(accumulate((len(line) for line in lines if line), initial=0))
    found = set(zip(starts, starts[size:]))
    all_sentences = [s for line in lines for s in line]
    end = length = 0
    for start, sentence in enumerate(all_sentences):
        while length < PASSAGE_CHARS and end < len(all_sentences):
            length += len(all_sentences[end])
            end += 1
        if length < PASSAGE_CHARS:
            break
        found.add((start, end))
        length -= len(sentence)
    for start, end in found:
        yield start, end, blake2b("\n".join(all_sentences[start:end]).encode(), digest_size=8).digest()


def without(text: str, gone: set[int]) -> tuple[str, int]:
    """The text without the sentences at the places ``gone``, and how many lines lost any."""
    kept, place, n_lines = [], -1, 0
    for line in text.split("\n"):
        left = []
        for sentence in sentences(line):
            there = bool(sentence.strip(SPACES))
            place += there
            if not (there and place in gone):
                left.append(sentence)
        rest = "".join(left)
        n_lines += rest != line
        if rest == line:
            kept.append(line)
        elif rest.strip(SPACES):
            kept.append(rest.rstrip(SPACES))
    return "\n".join(kept), n_lines


def line_windows(df: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """(id, text_hash, start, end, window) of every window of ``df`` (id, text_hash, text)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, starts, ends, hashes = [], [], [], []
            for i, text in enumerate(batch.column(2)):
                for start, end, window in windows(text.as_py(), size):
                    rows.append(i)
                    starts.append(start)
                    ends.append(end)
                    hashes.append(window)
            at = pa.array(rows, pa.int32())
            columns = [batch.column(0).take(at), batch.column(1).take(at), pa.array(starts, pa.int32()),
                       pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(hashes), np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "text_hash", "start", "end", "window"])

    schema = df.select("id", "text_hash").schema.add("start", "integer").add("end", "integer").add("window", "long")
    return df.select("id", "text_hash", "text").mapInArrow(run, schema)


def drop_repeated_lines(df: DataFrame, size: int = WINDOW_LINES) -> DataFrame:
    """Take later occurrences of repeated windows out of ``text``; add ``n_removed_lines``.

    ``n_removed_lines`` counts the lines that went, whole or in part. Rows are ordered by
    ``doc_id``, nulls first, then by text. Equal rows count as one document and are treated
    alike. Texts that are null, empty or shorter than a window stay as they are.
    """
    names = [c for c in df.columns if c != "n_removed_lines"]
    folder = new_run_dir(df.sparkSession, "line-windows")
    docs = df.select(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text_hash"), whole_text("text").alias("text"))
    found = stored(line_windows(docs, size), f"{folder}/windows")
    # Few windows repeat. They are told by their hashes alone, and only their places are dealt out.
    again = stored(found.groupBy("window").count().where("count > 1").select("window"), f"{folder}/repeated")
    places = stored(found.join(again, "window"), f"{folder}/places")
    place = F.struct("id", "text_hash", "start")
    # Stored by itself, so that Spark may split the places of a frequent window over many tasks.
    first = stored(places.groupBy("window").agg(F.min(place).alias("first")), f"{folder}/first")
    marked = (
        places.join(first, "window")
        .where(place != F.col("first"))
        .groupBy("id", "text_hash")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        .toDF("__id", "__text", "__spans")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = names.index("text")
        for batch in batches:
            texts, removed = batch.column(at).to_pylist(), []
            for i, spans in enumerate(batch.column(len(names)).to_pylist()):
                gone = {place for span in spans or () for place in range(span["start"], span["end"])}
                n_lines = 0
                if gone:
                    texts[i], n_lines = without(texts[i], gone)
                removed.append(n_lines)
            out = [*batch.columns[: len(names)], pa.array(removed, pa.int64())]
            out[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(out, [*names, "n_removed_lines"])

    same = F.xxhash64("text").eqNullSafe(F.col("__text")) & F.col("doc_id").eqNullSafe(F.col("__id"))
    rows = df.select(*names).join(marked, same, "left").select(*names, "__spans")
    return rows.mapInArrow(run, df.select(*names).schema.add("n_removed_lines", "long"))


def deduplicated_lines(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document without the passages that earlier ones hold."""
    docs = read_table(spark, table_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs).select("doc_id", "n_removed_lines", "text")


def keep_new_lines(spark: SparkSession, docs: DataFrame, table_dir: str) -> DataFrame:
    """Documents without repeated passages; those left without any text go."""

    def clean(rows: DataFrame) -> DataFrame:
        emptied = (F.col("n_removed_lines") > 0) & (F.btrim("text", F.lit(SPACES)) == "")
        kept = drop_repeated_lines(rows).where(~F.coalesce(emptied, F.lit(False)))
        if "n_chars" in rows.columns:
            kept = kept.withColumn("n_chars", F.length("text").cast(rows.schema["n_chars"].dataType))
        return kept

    return with_own_columns(docs, clean, ["n_removed_lines"])
